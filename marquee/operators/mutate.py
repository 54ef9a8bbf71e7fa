"""DELETE and UPDATE as DataFrame in, DataFrame out.

Parquet files are immutable, so a mutation returns the new content, which the
caller writes to the table's location (materialising it first when the frame
reads that same location).
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def delete_where(df: DataFrame, cond: Column) -> DataFrame:
    """Remove rows where ``cond`` is true; rows where it is NULL stay."""
    return df.where(~F.coalesce(cond, F.lit(False)))


def update_where(df: DataFrame, cond: Column, assignments: Mapping[str, Column]) -> DataFrame:
    """Set columns where ``cond`` is true; every assignment sees the old values."""
    hit = F.coalesce(cond, F.lit(False))
    return df.withColumns({c: F.when(hit, v).otherwise(F.col(c)) for c, v in assignments.items()})


def update_from(df: DataFrame, lookup: DataFrame, on: Sequence[str], assignments: Mapping[str, str]) -> DataFrame:
    """Update through a join: matched rows take ``lookup`` columns, unmatched rows keep theirs.

    ``assignments`` maps a target column to a lookup column. ``lookup`` must
    hold at most one row per key (aggregate it first), so the join never fans out.
    """
    renamed = lookup.select(*on, *[F.col(src).alias(f"_new_{dst}") for dst, src in assignments.items()],
                            F.lit(True).alias("_matched"))
    joined = df.join(renamed, list(on), "left")
    return (joined.withColumns({dst: F.when(F.col("_matched"), F.col(f"_new_{dst}")).otherwise(F.col(dst))
                                for dst in assignments})
            .select(*df.columns))
