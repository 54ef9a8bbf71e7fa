"""Write-time derivations of the original schema, as batch transforms.

The relational schema filled in values per inserted row (triggers and column
defaults). Here each rule is a Column expression applied to a whole batch, so
it runs inside the same codegen stage as the rest of the load.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marquee.functions.calendar import monday_week, weekday_name
from marquee.schemas import DEFAULT_CURRENCY

# Columns that default to the house currency when a batch omits them.
CURRENCY_DEFAULTS = {"revenue": ["currency"], "details": ["budget_currency"]}


def _lit_ts(now: dt.datetime | Column) -> Column:
    return now if isinstance(now, Column) else F.lit(now).cast("timestamp_ntz")


def _lit_date(as_of: dt.date | dt.datetime | Column) -> Column:
    if isinstance(as_of, Column):
        return F.to_date(as_of)
    if isinstance(as_of, dt.datetime):
        as_of = as_of.date()
    return F.lit(as_of)


def fill_film_name(df: DataFrame) -> DataFrame:
    """A missing local title falls back to the original title."""
    return df.withColumn("name", F.coalesce("name", "original_name"))


def fill_category(df: DataFrame) -> DataFrame:
    """A missing category falls back to the award name (the award keeps its name)."""
    return df.withColumn("category", F.coalesce("category", "event_award_name"))


def with_day_of_week(df: DataFrame) -> DataFrame:
    """Overwrite the weekday name from ``date``; a NULL date gives NULL."""
    return df.withColumn("day_of_week", weekday_name("date"))


def fill_year(df: DataFrame, as_of: dt.date | dt.datetime | Column) -> DataFrame:
    """A missing year becomes the year of ``as_of`` (not the year of the report's date)."""
    return df.withColumn("year", F.coalesce(F.col("year"), F.year(_lit_date(as_of))))


def fill_week(df: DataFrame, as_of: dt.date | dt.datetime | Column) -> DataFrame:
    """A missing week becomes the Monday-first week number of ``as_of``."""
    return df.withColumn("week", F.coalesce(F.col("week"), monday_week(_lit_date(as_of))))


def apply_defaults(df: DataFrame, table: str) -> DataFrame:
    """Columns a batch omits get their default; an explicit NULL stays NULL."""
    for c in CURRENCY_DEFAULTS.get(table, []):
        if c not in df.columns:
            df = df.withColumn(c, F.lit(DEFAULT_CURRENCY))
    return df


def stamp_insert(df: DataFrame, now: dt.datetime | Column) -> DataFrame:
    """Both audit times are the insert time."""
    ts = _lit_ts(now)
    return df.withColumns({"created_at": ts, "updated_at": ts})


def stamp_update(updated: DataFrame, value_cols: list[str], now: dt.datetime | Column,
                 old_prefix: str = "_old_") -> DataFrame:
    """Move ``updated_at`` to ``now`` only when some value changed (NULL-safe comparison).

    ``updated`` carries the new values and, for each value column, the old
    value under ``old_prefix + column``.
    """
    changed = F.lit(False)
    for c in value_cols:
        changed = changed | ~F.col(c).eqNullSafe(F.col(old_prefix + c))
    return updated.withColumn("updated_at", F.when(changed, _lit_ts(now)).otherwise(F.col("updated_at")))
