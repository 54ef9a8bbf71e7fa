"""Substring deduplication by prefix-partitioned suffix trees.

Every run of `size` words that also starts in a document with a smaller id is removed,
wherever it lies in the text. The suffixes of all documents (one for each word) are sorted
into subtrees that fit in memory:

1. *Prefix lengths.* One pass counts suffixes by their first 1, 2 and 4 words, in hashed tables
   that grow with the text (up to `MOST_SLOTS`, enough for some 500 GB). A suffix is routed by the shortest prefix that few enough suffixes share; a
   prefix that stays frequent, such as "of the", is extended. Suffixes with equal windows
   share each prefix, so they always meet.
2. *Subtrees.* A task gets the suffixes of some prefixes and sorts them below the prefix.
   Only nodes at least `size` words deep matter, so the path down to that depth is kept as one
   hash of 56 bits. It is compared within a subtree only, so a chance match stays as rare
   (about 1 in 10**10 suffixes) however many documents there are. A node there with more than
   one document is a repeat: all of its suffixes but those of the smallest id start a removed
   window. Overlapping windows join to the maximal repeats.
3. *Texts.* The starts found go back to their documents, which drop the covered words.

A window that many documents share is combined first: of the suffixes in one block of
texts with equal windows, only that of the smallest id is sent on; the others are known to be
repeats already. So a subtree gets such a window once from each block, not from each document.

Defined results: a null text is empty; texts under `size` words are never cut; a null id
counts as larger than all others; rows that share an id do not remove each other's words;
an empty table gives an empty result. Other columns may have any name.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee.llm import words as w

SUFFIXES = 3_000_000
"""About how many suffixes a subtree task holds, at some 60 bytes each."""
PREFIXES = (1, 2, 4)
_SLOTS = 4096
MOST_SLOTS = 1 << 20
"""The largest table of prefix counts that a task keeps, 24 bytes a slot."""
_BLOCK_WORDS = 2_000_000
_NO_ID = 2**63 - 1
_KEY = np.dtype([("id", "<i8"), ("tag", "<i4")])

Batches = Iterator[pa.RecordBatch]


def _pack(values: np.ndarray, width: int | None = None) -> bytes:
    """The values' bytes, all first bytes first, which compress well where high bytes repeat."""
    rows = np.ascontiguousarray(values).view(np.uint8).reshape(len(values), -1)
    return np.ascontiguousarray(rows[:, :width].T).tobytes()


def _unpack(data: bytes, kind: str, width: int | None = None) -> np.ndarray:
    size = np.dtype(kind).itemsize
    planes = np.frombuffer(data, dtype=np.uint8).reshape(width or size, -1)
    rows = np.zeros((planes.shape[1], size), dtype=np.uint8)
    rows[:, : planes.shape[0]] = planes.T
    return rows.view(kind).ravel()


def _whole_windows(first: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Where windows of `size` words start, among all words, and the text of each."""
    counts = np.maximum(np.diff(first) - size + 1, 0)
    text = np.repeat(np.arange(len(counts)), counts)
    return np.arange(len(text)) + (first[:-1] - np.cumsum(counts) + counts)[text], text


def _slots(hashes: np.ndarray, slots: int) -> np.ndarray:
    return (hashes % np.uint64(slots)).astype(np.int64)


def _table_size(text_bytes: int, suffixes: int) -> int:
    """Slots for prefix counts, a power of two: with words of 6 bytes, one holds a 64th of a subtree task on average."""
    wanted = 64 * text_bytes // (6 * suffixes)
    return min(max(_SLOTS, 1 << wanted.bit_length()), MOST_SLOTS)


def _prefix_counts(size: int, slots: int) -> Callable[[Batches], Batches]:
    def count(batches: Batches) -> Batches:
        totals = np.zeros((len(PREFIXES), slots), dtype=np.int64)
        for _, data, offsets in w.slices(batches, "body"):
            found = w.cut(data, offsets)
            hashes = found.hashes()
            at, _ = _whole_windows(found.first, size)
            for level, length in enumerate(PREFIXES):
                totals[level] += np.bincount(_slots(w.windows(hashes, length)[at], slots), minlength=slots)
        level, slot = np.nonzero(totals)
        yield pa.RecordBatch.from_arrays([pa.array(level, pa.int32()), pa.array(slot, pa.int32()), pa.array(totals[level, slot])], ["level", "slot", "n"])

    return count


def _send(size: int, frequent: np.ndarray, parts: int) -> Callable[[Batches], Batches]:
    """Suffixes packed by subtree: for each text its key and count, then where they start and their windows."""
    def block(keys: np.ndarray, hashes: np.ndarray, first: np.ndarray) -> Batches:
        at, text = _whole_windows(first, size)
        if not len(at):
            return
        window = w.windows(hashes, size)[at]
        route = window.copy()
        undecided = np.ones(len(at), dtype=bool)
        for level, length in enumerate(PREFIXES):
            prefix = w.windows(hashes, length)[at]
            take = undecided & ~frequent[level, _slots(prefix, frequent.shape[1])]
            route[take] = prefix[take]
            undecided &= ~take
        part = (w.mix(route ^ np.uint64(0x5DEECE66D)) % np.uint64(parts)).astype(np.int32)
        order = np.argsort(window)
        node = np.flatnonzero(np.r_[True, window[order][1:] != window[order][:-1]])
        ids = keys["id"][text]
        known = np.empty(len(at), dtype=bool)
        known[order] = ids[order] > np.repeat(np.minimum.reduceat(ids[order], node), np.diff(np.r_[node, len(order)]))
        start = (at - first[text]).astype(np.uint32)
        if known.any():
            yield _row(int(part[known][0]), keys, text[known], start[known], None)
        rest = np.flatnonzero(~known)
        rest = rest[np.argsort(part[rest], kind="stable")]
        cuts = np.searchsorted(part[rest], np.arange(parts + 1))
        for number in np.flatnonzero(np.diff(cuts)).tolist():
            own = rest[cuts[number]:cuts[number + 1]]
            yield _row(number, keys, text[own], start[own], window[own])

    def send(batches: Batches) -> Batches:
        held, count = [], 0
        for batch, data, offsets in w.slices(batches, "body"):
            found = w.cut(data, offsets)
            keys = np.empty(batch.num_rows, dtype=_KEY)
            keys["id"], keys["tag"] = batch.column("id").to_numpy(), batch.column("tag").to_numpy()
            held.append((keys, found.hashes(), found.counts()))
            count += len(found.starts)
            if count >= _BLOCK_WORDS:
                yield from block(*_joined(held))
                held, count = [], 0
        if held:
            yield from block(*_joined(held))

    return send


def _joined(held: list) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    keys, hashes, counts = (np.concatenate(x) for x in zip(*held))
    return keys, hashes, np.r_[0, np.cumsum(counts)]


def _row(part: int, keys: np.ndarray, text: np.ndarray, start: np.ndarray, window: np.ndarray | None) -> pa.RecordBatch:
    """`text` is in order; starts go as steps from the suffix before. Without windows, all are known repeats."""
    cuts = np.flatnonzero(np.r_[True, text[1:] != text[:-1]])
    steps = np.diff(start, prepend=np.uint32(0))
    steps[cuts] = start[cuts]
    own = keys[text[cuts]]
    fields = {"part": part, "ids": _pack(own["id"]), "tags": own["tag"].tobytes(), "counts": _pack(np.diff(np.r_[cuts, len(text)]).astype(np.uint32)),
              "steps": _pack(steps), "windows": None if window is None else _pack(window, 7)}
    return pa.RecordBatch.from_pylist([fields], schema=_SENT)


_SENT = pa.schema([("part", pa.int32()), *((name, pa.binary()) for name in ("ids", "tags", "counts", "steps", "windows"))])


def _read(batches: Batches) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray | None]]:
    """For each packed row: its texts' keys, then text number, start and window of each suffix."""
    for batch in batches:
        for number in range(batch.num_rows):
            row = {name: batch.column(name)[number].as_py() for name in _SENT.names[1:]}
            keys = np.empty(len(row["tags"]) // 4, dtype=_KEY)
            keys["id"], keys["tag"] = _unpack(row["ids"], "<i8"), np.frombuffer(row["tags"], dtype="<i4")
            counts = _unpack(row["counts"], "<u4").astype(np.int64)
            sums = np.cumsum(_unpack(row["steps"], "<u4"), dtype=np.int64)
            start = (sums - np.repeat(np.r_[0, sums[np.cumsum(counts)[:-1] - 1]], counts)).astype(np.uint32)
            text = np.repeat(np.arange(len(keys), dtype=np.uint32), counts)
            yield keys, text, start, None if row["windows"] is None else _unpack(row["windows"], "<u8", 7)


def _subtree(parts: int) -> Callable[[Batches], Batches]:
    """Finds the nodes with several documents among a task's suffixes; packs their suffixes by document."""
    def by_document(keys: np.ndarray, text: np.ndarray, start: np.ndarray) -> Batches:
        part = (w.mix(keys["id"].astype(np.uint64) ^ keys["tag"].astype(np.uint64)) % np.uint64(parts)).astype(np.int32)[text]
        order = np.argsort(part, kind="stable")
        cuts = np.searchsorted(part[order], np.arange(parts + 1))
        for number in np.flatnonzero(np.diff(cuts)).tolist():
            own = order[cuts[number]:cuts[number + 1]]
            yield _row(number, keys, text[own], start[own], None)

    def search(batches: Batches) -> Batches:
        held, seen = [], 0
        for keys, text, start, window in _read(batches):
            if window is None:
                yield from by_document(keys, text, start)
            else:
                held.append((keys, text + np.uint32(seen), start, window))
                seen += len(keys)
        if not held:
            return
        keys, text, start, window = (np.concatenate(x) for x in zip(*held))
        held.clear()
        order = np.argsort(window)
        window = window[order]
        equal = np.zeros(len(window) + 1, dtype=bool)
        np.equal(window[1:], window[:-1], out=equal[1:-1])
        inner = equal[:-1] | equal[1:]
        order, window = order[inner], window[inner]
        if len(order):
            node = np.flatnonzero(np.r_[True, window[1:] != window[:-1]])
            ids = keys["id"][text[order]]
            first = np.repeat(np.minimum.reduceat(ids, node), np.diff(np.r_[node, len(order)]))
            repeats = np.sort(order[ids > first])
            yield from by_document(keys, text[repeats], start[repeats])

    return search


def _gather(batches: Batches) -> Batches:
    """Joins what the subtrees found for each document."""
    held = [(keys[text], start) for keys, text, start, _ in _read(batches)]
    if held:
        keys, start = (np.concatenate(x) for x in zip(*held))
        order = np.lexsort((keys["tag"], keys["id"]))
        keys = keys[order]
        yield _found(keys, np.cumsum(np.r_[False, keys[1:] != keys[:-1]]), start[order])


def _found(keys: np.ndarray, text: np.ndarray, starts: np.ndarray) -> pa.RecordBatch:
    """The starts of removed windows, a row for each text; `keys` has one for each start."""
    cuts = np.flatnonzero(np.r_[True, text[1:] != text[:-1]])
    own = keys[cuts]
    offsets = (np.r_[cuts, len(text)] * 4).astype(np.int32)
    packed = pa.Array.from_buffers(pa.binary(), len(cuts), [None, pa.py_buffer(offsets.tobytes()), pa.py_buffer(starts.astype("<u4").tobytes())])
    return pa.RecordBatch.from_arrays([pa.array(own["id"].copy()), pa.array(own["tag"].copy()), packed], ["id", "tag", "starts"])


def _cut_texts(size: int) -> Callable[[Batches], Batches]:
    """Texts without the words that the listed windows cover; each goes with the space after it."""
    def cut(batches: Batches) -> Batches:
        for batch, data, offsets in w.slices(batches, "body"):
            found = w.cut(data, offsets)
            packed, ends = w.text_bytes(batch.column("starts"))
            starts = np.frombuffer(packed.tobytes(), dtype="<u4") + np.repeat(found.first[:-1], np.diff(ends) // 4)
            room = len(found.starts) + 1
            gone = np.cumsum(np.bincount(starts, minlength=room) - np.bincount(starts + size, minlength=room))[:-1] > 0
            text = found.texts()
            next_word = np.r_[found.starts[1:], len(data)]
            after = np.minimum(next_word, offsets[1:][text])
            room = len(data) + 1
            inside = np.cumsum(np.bincount(found.starts[gone], minlength=room) - np.bincount(after[gone], minlength=room))[:-1] > 0
            left = np.r_[0, np.cumsum(~inside)][offsets].astype(np.int64)
            texts = pa.Array.from_buffers(pa.large_string(), len(offsets) - 1, [None, pa.py_buffer(left.tobytes()), pa.py_buffer(data[~inside].tobytes())])
            yield pa.RecordBatch.from_arrays(
                [batch.column("rest"), texts.cast(pa.string()), pa.array(found.counts().astype(np.int64)), pa.array(np.bincount(text[gone], minlength=len(offsets) - 1).astype(np.int64))],
                ["rest", "body", "n_words", "n_removed"])

    return cut


def cut_repeats(docs: DataFrame, size: int = 13, id_col: str = "doc_id", text_col: str = "text", suffixes: int = SUFFIXES) -> DataFrame:
    """For every row: `row` with the repeated runs of words cut from its text, `n_words` before, and `n_removed`."""
    body = F.coalesce(F.col(text_col), F.lit(""))
    rows = docs.select(F.struct(*(c for c in docs.columns if c != text_col)).alias("rest"), body.alias("body"),
                       F.coalesce(F.col(id_col).cast("bigint"), F.lit(_NO_ID)).alias("id"), F.hash(body).alias("tag"))
    slots = _table_size(rows.agg(F.sum(F.octet_length("body"))).first()[0] or 0, suffixes)
    # Of the counts, only frequent slots reach the driver, and the total of each level.
    is_frequent = F.col("n") > suffixes // 16
    counted = (rows.select("body").mapInArrow(_prefix_counts(size, slots), "level int, slot int, n bigint")
               .groupBy("level", "slot").agg(F.sum("n").alias("n"))
               .groupBy("level", F.when(is_frequent, F.col("slot")).alias("slot")).agg(F.sum("n").alias("n")).collect())
    frequent = np.zeros((len(PREFIXES), slots), dtype=bool)
    for level, slot, _ in counted:
        if slot is not None:
            frequent[level, slot] = True
    parts = 1 + sum(n for level, _, n in counted if level == 0) // suffixes
    sent = "part int, ids binary, tags binary, counts binary, steps binary, windows binary"
    found = (rows.select("id", "tag", "body").mapInArrow(_send(size, frequent, parts), sent)
             .repartition(parts, "part").mapInArrow(_subtree(parts), sent)
             .repartition(parts, "part").mapInArrow(_gather, "id bigint, tag int, starts binary"))
    joined = rows.join(found, ["id", "tag"], "left").select("rest", "body", "starts")
    kinds = f"rest {rows.schema['rest'].dataType.simpleString()}, body string, n_words bigint, n_removed bigint"
    cut = joined.mapInArrow(_cut_texts(size), kinds)
    columns = [F.col("body").alias(c) if c == text_col else F.col("rest").getField(c).alias(c) for c in docs.columns]
    return cut.select(F.struct(*columns).alias("row"), "n_words", "n_removed")


def document_repeats(spark: SparkSession, folder: str) -> DataFrame:
    """For every document, how many words repeat passages of earlier ones, and the digest of the rest."""
    docs = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text")
    kept = F.regexp_replace(F.trim("row.text", F.lit(" \t\n\x0b\f\r")), "[\\x20\\x09-\\x0D]+", " ")
    return cut_repeats(docs).select("row.doc_id", "n_words", "n_removed", F.sha2(kept, 256).alias("kept_sha256"))
