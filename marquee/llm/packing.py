"""Packing of tokenised documents into training sequences of several lengths.

Each task packs the documents it reads, so nothing is shuffled:

1. a document goes to the tier of its size: as many whole windows of the longest tier as
   it fills, and its rest to the shortest tier that holds it;
2. tiers are packed from the longest to the shortest. A document opens a window of its tier, and
   the gap behind it is filled from the next shorter tiers, then from its own; what does not fit
   is cut off and goes on to the tier of its new size. So every window is full while
   there are documents;
3. what remains open at the end of a slice of texts starts the next one. At the end of the task,
   the rest is cut to the tiers that it still fills, and one sequence per task stays short;
4. windows of a tier are numbered into step groups that hold `STEP_TOKENS` each, so training
   steps have equal work whatever the tier.

A sequence whose length is a tier needs no padding; the short one is padded to the longest.

Defined results: a null text is empty and has only the end token; null ids and repeated rows are
packed like others; an empty table gives an empty result. Other columns play no part.
"""

from __future__ import annotations

from collections import deque
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee.llm import words as w
from marquee.llm.bpe import Vocabulary, default_vocabulary, encode

TIERS = (128, 256, 512, 1024)
STEP_TOKENS = 65_536
END = 0
_SEQUENCE_BITS = 36

_FIELDS = ("doc_id bigint, start bigint, length bigint, doc_tokens bigint, sequence_id bigint, offset bigint, "
           "tier int, step_id bigint, ids binary")


class Packer:
    """Assigns pieces of documents to windows. A document is [number, position, tokens left]."""

    def __init__(self, tiers: Sequence[int] = TIERS):
        self.tiers = sorted(tiers)
        self.waiting: dict[int, deque] = {tier: deque() for tier in self.tiers}
        self.windows = dict.fromkeys(self.tiers, 0)
        self.sequences = 0

    def _wait(self, number: int, position: int, left: int) -> None:
        if left:
            self.waiting[next(t for t in self.tiers if left <= t)].append((number, position, left))

    def _next(self, tier: int) -> tuple[int, int, int] | None:
        """A document to fill a gap in a window of this tier: from the shorter tiers, the longest first."""
        for other in [*reversed([t for t in self.tiers if t < tier]), tier]:
            if self.waiting[other]:
                return self.waiting[other].popleft()
        return None

    def pack(self, lengths: Sequence[int]) -> tuple[list[tuple], list[tuple[int, int, int]]]:
        """Pieces (number, position, length, sequence, offset, tier, window) of full windows, and what remains."""
        out, top = [], self.tiers[-1]
        for number, length in enumerate(lengths):
            position = 0
            while length - position >= top:
                out.append((number, position, top, *self._open(top)))
                position += top
            self._wait(number, position, length - position)
        for tier in reversed(self.tiers):
            while self.waiting[tier]:
                pieces, gap, found = [], tier, self.waiting[tier].popleft()
                while found:
                    number, position, left = found
                    taken = min(left, gap)
                    pieces.append((number, position, taken, tier - gap))
                    self._wait(number, position + taken, left - taken)
                    gap -= taken
                    found = self._next(tier) if gap else None
                if gap:
                    return out, [piece[:3] for piece in pieces]
                sequence, _, _, window = self._open(tier)
                out += [(number, position, taken, sequence, offset, tier, window) for number, position, taken, offset in pieces]
        return out, []

    def _open(self, tier: int) -> tuple[int, int, int, int]:
        self.sequences += 1
        self.windows[tier] += 1
        return self.sequences - 1, 0, tier, self.windows[tier] - 1

    def close(self, rest: list[tuple[int, int, int]]) -> list[tuple]:
        """Cuts less than one window of documents to the tiers it fills; the last sequence may be short."""
        out, left = [], sum(length for _, _, length in rest)
        rest = deque(rest)
        while left:
            tier = next((t for t in reversed(self.tiers) if t <= left), self.tiers[-1])
            sequence, _, _, window = self._open(tier)
            room = min(tier, left)
            left -= room
            offset = 0
            while offset < room:
                number, position, length = rest.popleft()
                taken = min(length, room - offset)
                out.append((number, position, taken, sequence, offset, tier, window))
                if taken < length:
                    rest.appendleft((number, position + taken, length - taken))
                offset += taken
        return out


def step_groups(first: int, tier: np.ndarray, window: np.ndarray, tiers: Sequence[int]) -> np.ndarray:
    """The step group of each window, from the `first` number of its task; no two tiers share one."""
    return (first + window // (STEP_TOKENS // tier)) * len(tiers) + np.searchsorted(tiers, tier)


def pack_documents(docs: DataFrame, vocabulary: str | None = None, tiers: Sequence[int] = TIERS, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per piece of a document: where it lies in the document and in its sequence, and its tokens.

    `ids` holds little-endian unsigned 32-bit integers. Each document ends with the token `END`.
    """
    shared = docs.sparkSession.sparkContext.broadcast(Vocabulary(vocabulary or default_vocabulary()))

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        packer, task = Packer(tiers), TaskContext.get().partitionId() << _SEQUENCE_BITS
        # Documents in hand: id, tokens in all, tokens already packed, and the tokens of those that remain.
        ids, totals, before, tokens, bounds = [], np.empty(0, np.int64), np.empty(0, np.int64), np.empty(0, np.int32), np.zeros(1, np.int64)

        def rows(pieces: list[tuple]) -> pa.RecordBatch:
            number, position, length, sequence, offset, tier, window = np.array(pieces, dtype=np.int64).T
            data = tokens.astype("<u4").tobytes()
            starts = (bounds[number] + position) * 4
            blobs = [data[a:b] for a, b in zip(starts.tolist(), (starts + length * 4).tolist())]
            step = step_groups(task, tier, window, packer.tiers)
            return pa.RecordBatch.from_arrays([
                pa.array([ids[n] for n in number.tolist()], pa.int64()), pa.array(before[number] + position), pa.array(length),
                pa.array(totals[number]), pa.array(task + sequence), pa.array(offset), pa.array(tier, pa.int32()), pa.array(step), pa.array(blobs, pa.binary())],
                ["doc_id", "start", "length", "doc_tokens", "sequence_id", "offset", "tier", "step_id", "ids"])

        rest: list[tuple[int, int, int]] = []
        for batch, data, offsets in w.slices(batches, "body"):
            fresh, ends = encode(shared.value, data, offsets)
            kept = [(ids[n], int(totals[n]), int(before[n] + p), tokens[bounds[n] + p:bounds[n] + p + k]) for n, p, k in rest]
            fresh = np.insert(fresh, ends[1:], END)
            ends = ends + np.arange(len(ends))
            ids = [x[0] for x in kept] + batch.column("id").to_pylist()
            totals = np.r_[np.array([x[1] for x in kept], dtype=np.int64), np.diff(ends)]
            before = np.r_[np.array([x[2] for x in kept], dtype=np.int64), np.zeros(batch.num_rows, np.int64)]
            tokens = np.concatenate([*(x[3] for x in kept), fresh])
            bounds = np.cumsum(np.r_[0, np.array([len(x[3]) for x in kept], dtype=np.int64), np.diff(ends)])
            pieces, rest = packer.pack(np.diff(bounds).tolist())
            if pieces:
                yield rows(pieces)
        if rest:
            yield rows(packer.close(rest))

    return docs.select(F.col(id_col).cast("bigint").alias("id"), F.coalesce(F.col(text_col), F.lit("")).alias("body")).mapInArrow(pack, _FIELDS)


def document_pieces(spark: SparkSession, folder: str) -> DataFrame:
    """Where every document's tokens lie in the packed sequences."""
    pieces = pack_documents(spark.read.parquet(f"{folder}/documents.parquet"))
    return pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset", "tier", "step_id")
