"""Near-duplicate groups by an exact Jaccard join over a token-group matrix.

Two texts are linked if the sets of their `size`-word shingles have a Jaccard similarity of
`percent` / 100 or more. Links are found without comparing all pairs:

1. *Segments.* Each shingle belongs to one of K segments of its text's set, by its hash. Linked sets
   differ in at most D shingles, which touch at most D segments, so with K > D they have at least
   K - D segments in common. D follows from the sizes alone; sets are therefore handled by classes of
   size, each with its neighbour. The hash of a segment is a token that stands for some six shingles
   at once, so texts that only share a passage hardly ever share one.
2. *Groups.* All texts with an equal segment join the group of the smallest of them. Any two linked
   texts thus meet in at least one group. A group over `GROUP` texts is split into blocks, and every two
   blocks meet in a task, so no task gets an unbounded group.
3. *Matrix.* A task sorts a group's texts by similarity into bundles, and stores the union of each
   bundle's shingles. The overlap of a text with the union bounds its overlap with every member; only
   bundles that reach the needed overlap are opened, and members are compared exactly. Texts that are
   connected already are not compared again.
4. *Components.* Links are merged to connected components, in rounds of Spark joins.

Equal sets are handled as one text until the end, so copies cost nothing.

Defined results: null, blank and empty texts have no shingles and no links; a text with fewer words
than a shingle has one, of all its words; rows that share an id count as one document; rows with a
null id are never linked and have a null component; an empty table gives an empty result. Other
columns may have any name.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee.llm import words as w
from marquee.session import new_run_dir

SEGMENTS = 1_500_000
"""About how many segments a task compares, at some 60 bytes each."""
GROUP = 1000
BUNDLE = 16

Batches = Iterator[pa.RecordBatch]


def shingles(data: np.ndarray, offsets: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Each text's distinct shingles as sorted hashes, one text after the other, and where they start and end."""
    found = w.cut(data, offsets)
    hashes, counts = found.hashes(lower=True), found.counts()
    short = np.flatnonzero((counts > 0) & (counts < size))
    runs = w.windows(hashes, size)
    text = found.texts()
    whole = np.arange(len(text)) + size <= found.first[1:][text]
    for number in short:
        first, last = found.first[number], found.first[number + 1]
        runs[first] = w.mix(w.windows(hashes[first:last], last - first)[:1] + np.uint64(last - first))[0]
        whole[first] = True
    runs, text = runs[whole], text[whole]
    order = np.lexsort((runs, text))
    runs, text = runs[order], text[order]
    fresh = np.ones(len(runs), dtype=bool)
    fresh[1:] = (runs[1:] != runs[:-1]) | (text[1:] != text[:-1])
    runs, text = runs[fresh], text[fresh]
    return runs, np.searchsorted(text, np.arange(len(offsets)))


def _digests(sets: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """A 64-bit digest of each set."""
    sums = np.r_[np.uint64(0), np.cumsum(w.mix(sets ^ np.uint64(0xA5A5A5A5)), dtype=np.uint64)]
    return w.mix((sums[bounds[1:]] - sums[bounds[:-1]]) + np.diff(bounds).astype(np.uint64))


def size_classes(percent: int, most: int) -> np.ndarray:
    """The smallest size of each class; sets two classes apart cannot be linked."""
    starts = [1]
    while starts[-1] <= most:
        starts.append(starts[-1] * 100 // percent + 1)
    return np.array(starts + [starts[-1] * 100 // percent + 1] * 2)


def segments(sets: np.ndarray, bounds: np.ndarray, percent: int) -> tuple[np.ndarray, np.ndarray]:
    """Segment hashes and the text of each.

    A set has segments for the pair of classes it opens and for the pair it closes. Empty segments
    don't count. A thin set has so many of them that another thin set linked to it might agree in
    empty ones alone; such sets also send their smallest shingles, of which linked sets share one.
    """
    sizes = np.diff(bounds)
    starts = size_classes(percent, int(sizes.max(initial=1)))
    own = np.searchsorted(starts, sizes, side="right") - 1
    out, texts = [], []
    text = np.repeat(np.arange(len(sizes)), sizes)
    thin = np.zeros(len(sizes), dtype=bool)
    for pair in (own - 1, own):
        largest = starts[np.minimum(pair + 2, len(starts) - 1)] - 1
        differ = 2 * largest * (100 - percent) // (100 + percent)
        count = differ + 1 + differ // 8
        first = np.cumsum(count) - count
        segment = first[text] + (sets % count.astype(np.uint64)[text]).astype(np.int64)
        total = np.zeros(count.sum(), dtype=np.uint64)
        np.add.at(total, segment, w.mix(sets ^ np.uint64(0x1234567)))
        filled = np.zeros(len(total), dtype=bool)
        filled[segment] = True
        owner = np.repeat(np.arange(len(sizes)), count)
        empty = count - np.bincount(owner[filled], minlength=len(sizes))
        thin |= empty >= count - differ
        place = (np.arange(len(total)) - first[owner]).astype(np.uint64)
        salt = w.mix(place + (pair + 2).astype(np.uint64)[owner] * np.uint64(1 << 32))
        out.append(w.mix(total + salt)[filled])
        texts.append(owner[filled])
    fewest = sizes + (-percent * sizes) // 100 + 1
    small = thin[text] & (np.arange(len(sets)) - bounds[:-1][text] < fewest[text])
    out.append(w.mix(sets[small]))
    texts.append(text[small])
    return np.concatenate(out), np.concatenate(texts)


def _sets(size: int) -> Callable[[Batches], Batches]:
    def sets(batches: Batches) -> Batches:
        for batch, data, offsets in w.slices(batches, "body"):
            found, bounds = shingles(data, offsets, size)
            yield pa.RecordBatch.from_arrays([batch.column("id"), pa.array(np.diff(bounds)), pa.array(_digests(found, bounds).view(np.int64))], ["id", "n", "digest"])

    return sets


def _send(size: int, percent: int, parts: int) -> Callable[[Batches], Batches]:
    """Segments packed by part; a block of texts sends each distinct set once."""
    def send(batches: Batches) -> Batches:
        for batch, data, offsets in w.slices(batches, "body", 3 * w.SLICE_BYTES // 2):
            found, bounds = shingles(data, offsets, size)
            digests = _digests(found, bounds)
            _, first = np.unique(digests, return_index=True)
            once = np.zeros(len(digests), dtype=bool)
            once[first] = True
            segment, text = segments(found, bounds, percent)
            segment, text = segment[once[text]], text[once[text]]
            part = (segment % np.uint64(parts)).astype(np.int64)
            order = np.lexsort((text, part))
            cuts = np.searchsorted(part[order], np.arange(parts + 1))
            for number in np.flatnonzero(np.diff(cuts)).tolist():
                own = order[cuts[number]:cuts[number + 1]]
                texts, counts = np.unique(text[own], return_counts=True)
                yield pa.RecordBatch.from_arrays([
                    pa.array([number], pa.int32()), pa.array([digests[texts].tobytes()], pa.binary()),
                    pa.array([counts.astype("<u4").tobytes()], pa.binary()), pa.array([segment[own].tobytes()], pa.binary())], ["part", "digests", "counts", "segments"])

    return send


def _meetings(batches: Batches) -> Batches:
    """For each set that shares a segment: the smallest set that has it."""
    digests, found = [], []
    for batch in batches:
        for number in range(batch.num_rows):
            own, counts, segment = (np.frombuffer(batch.column(k)[number].as_py(), dtype=kind) for k, kind in ((1, "<u8"), (2, "<u4"), (3, "<u8")))
            digests.append(np.repeat(own, counts))
            found.append(segment)
    if not found:
        return
    segment, digest = np.concatenate(found), np.concatenate(digests)
    order = np.argsort(segment)
    segment = segment[order]
    equal = np.zeros(len(segment) + 1, dtype=bool)
    np.equal(segment[1:], segment[:-1], out=equal[1:-1])
    inner = equal[:-1] | equal[1:]
    segment, digest = segment[inner], digest[order[inner]]
    if not len(segment):
        return
    run = np.flatnonzero(np.r_[True, segment[1:] != segment[:-1]])
    head = np.repeat(np.minimum.reduceat(digest, run), np.diff(np.r_[run, len(segment)]))
    pairs = np.unique(np.stack([digest, head], axis=1)[digest != head], axis=0)
    yield pa.RecordBatch.from_arrays([pa.array(pairs[:, 0].copy().view(np.int64)), pa.array(pairs[:, 1].copy().view(np.int64))], ["digest", "head"])


class _Forest:
    """Connected texts within one task."""

    def __init__(self, size: int):
        self.parent = list(range(size))

    def root(self, x: int) -> int:
        while self.parent[x] != x:
            self.parent[x] = self.parent[self.parent[x]]
            x = self.parent[x]
        return x

    def join(self, a: int, b: int) -> bool:
        a, b = self.root(a), self.root(b)
        self.parent[max(a, b)] = min(a, b)
        return a != b


def links(sets: np.ndarray, bounds: np.ndarray, percent: int, blocks: np.ndarray | None = None) -> list[tuple[int, int]]:
    """Links that connect all linked texts of a group. With `blocks`, those within a block are left out."""
    sizes = np.diff(bounds)
    count = len(sizes)
    tokens, place = np.unique(sets, return_inverse=True)
    text = np.repeat(np.arange(count), sizes)
    # Similar texts mostly share their smallest hash: sort by it, and bundle neighbours.
    order = np.lexsort((sizes, sets[bounds[:-1]]))
    forest, out = _Forest(count), []
    mark = np.zeros(len(tokens), dtype=bool)
    for begin in range(0, count, BUNDLE):
        bundle = order[begin:begin + BUNDLE]
        mark[:] = False
        for member in bundle:
            mark[place[bounds[member]:bounds[member + 1]]] = True
        reach = np.bincount(text[mark[place]], minlength=count)
        queries = np.flatnonzero(100 * reach >= percent * sizes)  # a link needs that much of the text in the union
        for member in bundle.tolist():
            home = forest.root(member)
            near = np.array([q for q in queries.tolist() if forest.root(q) != home], dtype=np.int64)
            near = near[(100 * sizes[near] >= percent * sizes[member]) & (100 * sizes[member] >= percent * sizes[near])]
            if blocks is not None:
                near = near[blocks[near] != blocks[member]]
            if not len(near):
                continue
            mark[:] = False
            mark[place[bounds[member]:bounds[member + 1]]] = True
            spans = np.arange(sizes[near].sum()) + np.repeat(bounds[near] - np.cumsum(sizes[near]) + sizes[near], sizes[near])
            same = np.add.reduceat(mark[place[spans]].astype(np.int64), np.cumsum(sizes[near]) - sizes[near])
            for other in near[100 * same >= percent * (sizes[near] + sizes[member] - same)].tolist():
                if forest.join(member, other):
                    out.append((member, other))
    return out


def _open(size: int, percent: int) -> Callable[[Batches], Batches]:
    """Links within each group of a task; rows come sorted by group."""
    def compare(rows: list[pa.RecordBatch]) -> Batches:
        table = pa.Table.from_batches(rows).combine_chunks()
        ids, blocks = table.column("id").to_numpy(), table.column("block").to_numpy()
        data, offsets = w.text_bytes(table.column("body").chunk(0))
        sets, bounds = shingles(data, offsets, size)
        apart = blocks if table.column("apart")[0].as_py() else None
        found = links(sets, bounds, percent, apart)
        if found:
            pairs = ids[np.array(found)]
            yield pa.RecordBatch.from_arrays([pa.array(pairs.min(axis=1)), pa.array(pairs.max(axis=1))], ["a", "b"])

    def groups(batches: Batches) -> Batches:
        held, group = [], None
        for batch in batches:
            keys = batch.column("task").to_numpy()
            cuts = np.r_[0, np.flatnonzero(keys[1:] != keys[:-1]) + 1, len(keys)]
            for a, b in zip(cuts[:-1].tolist(), cuts[1:].tolist()):
                if a == b:
                    continue
                if held and keys[a] != group:
                    yield from compare(held)
                    held = []
                group = keys[a]
                held.append(batch.slice(a, b - a))
        if held:
            yield from compare(held)

    return groups


def _written(rows: DataFrame) -> DataFrame:
    """The rows, written to the shared working folder and read again."""
    path = new_run_dir(rows.sparkSession, "near-duplicates")
    rows.write.parquet(path)
    return rows.sparkSession.read.parquet(path)


def _state(edges: DataFrame) -> tuple:
    """Equal for equal sets of edges."""
    return tuple(edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first())


def components(edges: DataFrame) -> DataFrame:
    """For every node of the edges (a, b): the smallest node that it is connected with, as (id, component).

    Each round joins every node to the smallest neighbour of its neighbourhood, then lets the neighbours
    point there, until nothing changes. Each round is written, so the next one reads it alone.
    """
    edges = _written(edges.where("a <> b").select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct())
    state = _state(edges)
    while True:
        both = edges.select("a", "b").union(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        # Larger neighbours of a node point to the smallest of its neighbourhood.
        least = both.groupBy("a").agg(F.least(F.min("b"), F.first("a")).alias("m"))
        wide = both.join(least, "a").where("b > a").select(F.col("m").alias("a"), "b").where("a <> b").distinct()
        # Then smaller neighbours, and the node itself, do.
        least = wide.groupBy("b").agg(F.min("a").alias("m"))
        narrow = wide.join(least, "b").select(F.explode(F.array(F.struct("m", F.col("a").alias("n")), F.struct("m", F.col("b").alias("n")))).alias("e"))
        following = narrow.select(F.col("e.m").alias("a"), F.col("e.n").alias("b")).where("a <> b").distinct()
        edges, before = _written(following), state
        state = _state(edges)
        if state == before:
            return edges.select(F.col("b").alias("id"), F.col("a").alias("component"))


def near_groups(docs: DataFrame, size: int = 5, percent: int = 80, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """For every row: its id, `n_shingles` and `component_id`, the smallest id that links lead to."""
    rows = docs.select(F.col(id_col).cast("bigint").alias("id"), F.coalesce(F.col(text_col), F.lit("")).alias("body"))
    sets = rows.mapInArrow(_sets(size), "id bigint, n bigint, digest bigint")
    sets = _written(sets)
    total = sets.agg(F.coalesce(F.sum("n"), F.lit(0))).first()[0]
    parts = 1 + int(total * 0.6 * (100 - percent) / 15) // SEGMENTS
    # One text stands for all with an equal set.
    first = sets.where("id IS NOT NULL AND n > 0").groupBy("digest").agg(F.min("id").alias("id"))
    meet = _written(rows.where("id IS NOT NULL").select("body").mapInArrow(_send(size, percent, parts), "part int, digests binary, counts binary, segments binary")
            .repartition(parts, "part").mapInArrow(_meetings, "digest bigint, head bigint").distinct())
    members = meet.union(meet.select(F.col("head").alias("digest"), "head").distinct())
    blocks = members.groupBy("head").agg(F.ceil(F.count("*") / GROUP).cast("int").alias("blocks"))
    placed = members.join(blocks, "head").join(first, "digest").withColumn("block", F.pmod(F.xxhash64("digest"), F.col("blocks")).cast("int"))
    # Block i meets every block j in the task of (i, j); within itself in (i, i).
    met = placed.select("id", "head", "block", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)).alias("other")).select(
        "id", "block", (F.col("block") != F.col("other")).alias("apart"),
        F.xxhash64("head", F.least("block", "other"), F.greatest("block", "other")).alias("task"))
    texts = rows.join(met, "id").select("id", "block", "apart", "task", "body")
    edges = texts.repartition("task").sortWithinPartitions("task").mapInArrow(_open(size, percent), "a bigint, b bigint")
    joined = first.join(components(edges), "id", "left").select("digest", F.coalesce("component", "id").alias("component"))
    return sets.join(joined, "digest", "left").select(
        F.col("id").alias(id_col), F.col("n").alias("n_shingles"), F.when(F.col("id").isNotNull(), F.when(F.col("n") > 0, F.col("component")).otherwise(F.col("id"))).alias("component_id"))


def keep_one(docs: DataFrame, size: int = 5, percent: int = 80, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The rows of the smallest id in each near-duplicate group, and all rows without an id, unchanged."""
    gone = near_groups(docs, size, percent, id_col, text_col).where(F.col("component_id") < F.col(id_col)).select(F.col(id_col).alias("gone")).distinct()
    rows = docs.select(F.struct("*").alias("row"), F.col(id_col).alias("gone"))
    return rows.join(gone, "gone", "left_anti").select("row.*")


def document_groups(spark: SparkSession, folder: str) -> DataFrame:
    """The near-duplicate group of every document: 4-word shingles, similarity 0.85 or more."""
    return near_groups(spark.read.parquet(f"{folder}/documents.parquet"), size=4, percent=85)
