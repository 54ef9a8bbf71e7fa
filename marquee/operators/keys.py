"""Dense generated keys: auto-increment ids and prefixed string keys.

A global ``row_number()`` over an unpartitioned window moves every row into one
task, and ``monotonically_increasing_id()`` leaves gaps. Instead the rows are
range-partitioned on the requested total order and sorted within partitions;
each row's position inside its partition comes from
``monotonically_increasing_id()`` (partition index in the upper bits, position
in the lower 33 bits). The frame is checkpointed so that positions are stable,
the per-partition row counts (one small row per partition) give each
partition's offset, and a broadcast join adds the offset. The work is fully
distributed and the ids do not depend on how the input was partitioned.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from marquee.functions.text import prefixed_key
from marquee.operators.materialize import checkpoint
from marquee.schemas import MAX_KEY_NUMBER

_POS_BITS = 33
_POS_MASK = (1 << _POS_BITS) - 1


class KeyOverflowError(ValueError):
    """Raised when a generated id would not fit the 8-digit key."""


def _sort_cols(order: Sequence[Column | str]) -> list[Column]:
    return [F.col(c).asc_nulls_first() if isinstance(c, str) else c for c in order]


def max_id(existing: DataFrame | None, id_col: str = "id") -> int:
    """Largest stored id, 0 for an empty or absent table (one-row aggregate)."""
    if existing is None:
        return 0
    row = existing.agg(F.max(id_col).alias("m")).first()
    return int(row["m"]) if row and row["m"] is not None else 0


def assign_ids(df: DataFrame, order: Sequence[Column | str], start: int = 0,
               id_col: str = "id", limit: int | None = MAX_KEY_NUMBER,
               num_partitions: int | None = None) -> DataFrame:
    """Number rows ``start + 1, start + 2, ...`` in the given total order.

    ``order`` lists columns (ascending, NULL first) or sort Columns. Raises
    :class:`KeyOverflowError` before returning when the last id would exceed
    ``limit``. The result is materialised.
    """
    spark = df.sparkSession
    sort = _sort_cols(order)
    n = num_partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    positioned = checkpoint(
        df.repartitionByRange(n, *sort)
        .sortWithinPartitions(*sort)
        .withColumn("_mid", F.monotonically_increasing_id())
    )
    counts = (positioned.groupBy(F.shiftright(F.col("_mid"), _POS_BITS).alias("_part"))
              .agg(F.count(F.lit(1)).alias("_n")))
    # One row per partition: the running total is a tiny single-task window.
    offsets = counts.withColumn(
        "_offset",
        F.coalesce(F.sum("_n").over(Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)),
                   F.lit(0)),
    ).drop("_n")
    offsets = checkpoint(offsets)
    if limit is not None:
        n_rows = counts.agg(F.coalesce(F.sum("_n"), F.lit(0)).alias("n")).first()["n"]
        if start + n_rows > limit:
            raise KeyOverflowError(f"id {start + n_rows} would exceed {limit}")
    return (positioned
            .join(F.broadcast(offsets), F.shiftright(F.col("_mid"), _POS_BITS) == F.col("_part"))
            .withColumn(id_col, (F.lit(start) + F.col("_offset") + (F.col("_mid").bitwiseAND(_POS_MASK)) + 1)
                        .cast("long"))
            .drop("_mid", "_part", "_offset"))


def assign_keys(df: DataFrame, order: Sequence[Column | str], prefix: str, start: int = 0,
                id_col: str = "id", key_col: str = "key",
                num_partitions: int | None = None) -> DataFrame:
    """Dense ids as :func:`assign_ids`, plus ``prefix`` + 8-digit string keys."""
    numbered = assign_ids(df, order, start=start, id_col=id_col, num_partitions=num_partitions)
    return numbered.withColumn(key_col, prefixed_key(prefix, id_col))
