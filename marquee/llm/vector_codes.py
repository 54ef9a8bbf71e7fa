"""Compression of vectors to one short code for each of their parts.

A vector is cut into equal parts, and each part is replaced by the number of the nearest entry
of a codebook; every part position has a codebook of its own. Components become integers, so
results do not depend on how rows are spread over tasks.

Entries are searched along a trie. A task sorts the distinct parts at a position; parts that
begin alike share a path, and the squared distances from that path to all entries are summed
up once. Leaves are visited depth first, `LEAVES` at a time, which bounds the memory. Each
takes its nearest entry and adds itself to that entry's sum, weighted by how often the part
occurs. While codebooks are fitted, only these sums leave a task: a fixed number of them,
however many vectors there are. No vector is shuffled.

Defined results: vectors that are null or hold a null, infinite or undefined component are left
out, and so are those with a component beyond `LARGEST` or with another length than the vector
with the smallest id. Ties go to the entry with the lower number. Repeated rows are all coded; a
null id comes last. An empty table gives an empty result. Other columns stay with their row.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructType

from marquee.session import new_run_dir

SCALE = 256
PARTS = 16
ENTRIES = 64
ROUNDS = 2
LARGEST = 2**22
"""Squared distances of larger components would not fit 64 bits."""
ROWS = 65_536
"""How many vectors a task sorts at once."""
LEAVES = 8192

Batches = Iterator[pa.RecordBatch]


def nearest(parts: np.ndarray, entries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The nearest entry of each part and its squared distance; parts are distinct and sorted."""
    found, errors = np.empty(len(parts), dtype=np.int64), np.empty(len(parts), dtype=np.int64)
    for start in range(0, len(parts), LEAVES):
        leaves = parts[start : start + LEAVES]
        branch = np.r_[0, (leaves[1:] != leaves[:-1]).argmax(axis=1)]
        sums, node = np.zeros((1, len(entries)), dtype=parts.dtype), np.zeros(len(leaves), dtype=np.int64)
        for depth in range(parts.shape[1]):
            opens = branch <= depth
            opens[0] = True
            first = np.flatnonzero(opens)
            sums = sums[node[first]] + (leaves[first, depth, None] - entries[:, depth]) ** 2
            node = np.cumsum(opens) - 1
        best = sums.argmin(axis=1)
        found[start : start + LEAVES] = best
        errors[start : start + LEAVES] = sums[np.arange(len(best)), best]
    return found, errors


def _distinct(parts: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The distinct rows in lexicographic order, which of them each row is, and how often each occurs."""
    order = np.lexsort(parts.T[::-1])
    ordered = parts[order]
    fresh = np.r_[True, (ordered[1:] != ordered[:-1]).any(axis=1)]
    which = np.empty(len(parts), dtype=np.int64)
    which[order] = np.cumsum(fresh) - 1
    return ordered[fresh], which, np.bincount(which)


def _integers(vectors: pa.Array, parts: int) -> np.ndarray:
    """Scaled components by vector, part and position in the part, in a type that keeps squared distances exact."""
    flat = np.floor(vectors.flatten().to_numpy(zero_copy_only=False).astype(np.float64) * SCALE)
    kind = np.float64 if np.abs(flat).max(initial=0) < 2**24 else np.longdouble
    return flat.astype(kind).reshape(len(vectors), parts, -1)


def _blocks(batches: Batches) -> Iterator[pa.Table]:
    held: list[pa.RecordBatch] = []
    for batch in batches:
        held.append(batch)
        if sum(b.num_rows for b in held) >= ROWS:
            yield pa.Table.from_batches(held).combine_chunks()
            held = []
    if sum(b.num_rows for b in held):
        yield pa.Table.from_batches(held).combine_chunks()


def _column(table: pa.Table, name: str) -> pa.Array:
    return pa.concat_arrays(table.column(name).chunks)


def _sums(codebooks: np.ndarray) -> Callable[[Batches], Batches]:
    """For every entry, the sum and the number of the parts that are nearest to it."""
    def add(batches: Batches) -> Batches:
        parts, entries, width = codebooks.shape
        totals = np.zeros((parts, entries, width + 1), dtype=np.int64)
        for table in _blocks(batches):
            values = _integers(_column(table, "vector"), parts)
            for part in range(parts):
                distinct, _, weights = _distinct(values[:, part])
                found, _ = nearest(distinct, codebooks[part])
                np.add.at(totals[part], found, np.c_[distinct.astype(np.int64), np.ones(len(distinct), np.int64)] * weights[:, None])
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(totals.size)), pa.array(totals.ravel())], ["cell", "total"])

    return add


def usable(vectors: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding") -> DataFrame:
    """The rows that can be coded."""
    vector = F.col(vector_col)
    sound = vectors.where(F.coalesce(F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < LARGEST)), F.lit(False)))
    first = sound.select(F.size(vector).alias("length")).orderBy(F.col(id_col).asc_nulls_last()).first()
    return sound.where(F.size(vector) == (first["length"] if first else 0))


def fit(vectors: DataFrame, parts: int = PARTS, entries: int = ENTRIES, rounds: int = ROUNDS,
        id_col: str = "vec_id", vector_col: str = "embedding") -> np.ndarray:
    """Codebooks by part, entry and position in the part; they start as the vectors with the smallest ids."""
    start = vectors.orderBy(F.col(id_col).asc_nulls_last()).select(vector_col).limit(entries).toArrow()
    if not start.num_rows:
        return np.zeros((parts, 0, 0), dtype=np.int64)
    codebooks = _integers(_column(start, vector_col), parts).transpose(1, 0, 2).astype(np.int64)
    rows = vectors.select(F.col(vector_col).alias("vector"))
    for _ in range(rounds):
        cells = (rows.mapInArrow(_sums(codebooks), "cell bigint, total bigint")
                 .groupBy("cell").agg(F.sum(F.col("total").cast("decimal(38,0)")).alias("total")).collect())
        totals = np.zeros(codebooks.size // codebooks.shape[2] * (codebooks.shape[2] + 1), dtype=object)
        for cell in cells:
            totals[cell["cell"]] = int(cell["total"])
        totals = totals.reshape(*codebooks.shape[:2], -1)
        used = totals[:, :, -1] > 0
        codebooks[used] = totals[used][:, :-1] // totals[used][:, -1:]
    return codebooks


def encode(vectors: DataFrame, codebooks: np.ndarray, vector_col: str = "embedding") -> DataFrame:
    """Every row with its code, two hex digits for each part, and its squared distance from what the code stands for."""
    digits = np.array([f"{n:02x}" for n in range(256)])

    def code(batches: Batches) -> Batches:
        for table in _blocks(batches):
            values = _integers(_column(table, vector_col), len(codebooks))
            codes, errors = np.empty(values.shape[:2], dtype=np.int64), np.zeros(len(values), dtype=np.int64)
            for part, entries in enumerate(codebooks):
                distinct, which, _ = _distinct(values[:, part])
                found, error = nearest(distinct, entries)
                codes[:, part] = found[which]
                errors += error[which]
            text = np.ascontiguousarray(digits[codes]).view(f"<U{2 * len(codebooks)}").ravel()
            table = table.append_column("code", pa.array(text.tolist(), pa.string())).append_column("error", pa.array(errors))
            yield from table.to_batches()

    return vectors.mapInArrow(code, StructType([*vectors.schema.fields]).add("code", StringType()).add("error", LongType()))


def digest(codebooks: np.ndarray) -> str:
    """SHA-256 of all components in order, as decimal numbers joined by commas."""
    return hashlib.sha256(",".join(map(str, codebooks.ravel().tolist())).encode()).hexdigest()


def with_group_error(coded: DataFrame, label: str) -> DataFrame:
    """Adds the error summed over all rows of a label; null is a label too."""
    sums = coded.groupBy(F.col(label).alias("_label")).agg(F.sum("error").alias("label_error"))
    return coded.join(sums, F.col(label).eqNullSafe(F.col("_label"))).drop("_label")


def embedding_codes(spark: SparkSession, folder: str) -> DataFrame:
    """Every embedding's code, its error, and the error of its label."""
    vectors = usable(spark.read.parquet(f"{folder}/embeddings.parquet").select("vec_id", "embedding", "label"))
    codebooks = fit(vectors)
    path = new_run_dir(spark, "vector-codes")
    encode(vectors, codebooks).drop("embedding").write.parquet(path)
    coded = with_group_error(spark.read.parquet(path), "label")
    return coded.select("vec_id", "code", "error", "label_error", F.lit(digest(codebooks)).alias("codebooks_sha256"))
