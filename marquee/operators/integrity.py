"""Integrity rules of the relational schema as distributed data-quality checks.

Parquet enforces no keys, NOT NULL or domains, so each rule is a job that
returns the offending rows. Row-level rules (not-null, enum, range) run in one
pass per table: every failing column of a row becomes one element of an array
that is exploded, so a table is scanned once however many rules it has.
Key rules aggregate first (partial aggregation keeps hot keys cheap) and only
the small aggregated key sets are joined.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T


def as_text(c: Column | str) -> Column:
    """A value rendered as text (numbers in decimal, dates as yyyy-MM-dd)."""
    return (F.col(c) if isinstance(c, str) else c).cast("string")


def _exploded(df: DataFrame, table: str, key_col: str, items: list[tuple[Column, Column]],
              fields: list[str]) -> DataFrame:
    """One output row per (row, failing item); ``items`` pair a failure condition with a struct."""
    arr = F.array_compact(F.array(*[F.when(cond, value) for cond, value in items]))
    return (df.select(F.lit(table).alias("table_name"), as_text(key_col).alias("row_key"),
                      F.explode(arr).alias("_f"))
            .select("table_name", "row_key", *[F.col(f"_f.{f}").alias(f) for f in fields]))


def not_null_violations(df: DataFrame, table: str, cols: Sequence[str], key_col: str) -> DataFrame:
    """(table_name, row_key, column_name) for each row and required column that is NULL."""
    items = [(F.col(c).isNull(), F.struct(F.lit(c).alias("column_name"))) for c in cols]
    return _exploded(df, table, key_col, items, ["column_name"])


def range_violations(df: DataFrame, table: str, key_col: str, text_limits: dict[str, int],
                     ranges: dict[str, tuple[int | None, int | None]]) -> DataFrame:
    """(table_name, row_key, column_name, value) for over-long texts and out-of-range numbers."""
    items = []
    for c, n in text_limits.items():
        if c in df.columns:
            items.append((F.length(c) > n, F.struct(F.lit(c).alias("column_name"), as_text(c).alias("value"))))
    for c, (lo, hi) in ranges.items():
        if c not in df.columns:
            continue
        bad = F.lit(False)
        if lo is not None:
            bad = bad | (F.col(c) < lo)
        if hi is not None:
            bad = bad | (F.col(c) > hi)
        items.append((bad, F.struct(F.lit(c).alias("column_name"), as_text(c).alias("value"))))
    if not items:
        return _empty(df, ["column_name", "value"])
    return _exploded(df, table, key_col, items, ["column_name", "value"])


def declared_spelling(c: str, values: Sequence[str]) -> Column:
    """The member of a closed domain that equals the value ignoring case, NULL when there is none."""
    lowered = F.lower(F.col(c))
    return F.coalesce(*[F.when(lowered == v.lower(), F.lit(v)) for v in values])


def enum_violations(df: DataFrame, table: str, key_col: str, domains: dict[str, list[str]]) -> DataFrame:
    """Values outside a closed domain: conformed is the declared spelling when only case differs, else NULL."""
    items = []
    for c, values in domains.items():
        items.append((F.col(c).isNotNull() & ~F.col(c).isin(*values),
                      F.struct(F.lit(c).alias("column_name"), F.col(c).alias("value"),
                               declared_spelling(c, values).alias("conformed"))))
    return _exploded(df, table, key_col, items, ["column_name", "value", "conformed"])


def row_rule_counts(df: DataFrame, null_checks: Sequence[Column], text_limits: dict[str, int],
                    ranges: dict[str, tuple[int | None, int | None]],
                    domains: dict[str, list[str]]) -> DataFrame:
    """One row with the number of not-null, range and rejected-enum violations of a table.

    ``null_checks`` are the conditions of a required value being missing.

    The same rules as :func:`not_null_violations`, :func:`range_violations`
    and :func:`enum_violations`, counted in one scan and one global aggregate
    (partial counts per task, so nothing is exploded or shuffled).
    """
    def total(conds: list[Column]) -> Column:
        terms = [F.coalesce(c, F.lit(False)).cast("long") for c in conds]
        return F.coalesce(F.sum(sum(terms[1:], terms[0])), F.lit(0)) if terms else F.lit(0).cast("long")

    nulls = list(null_checks)
    bad_ranges = [F.length(c) > n for c, n in text_limits.items() if c in df.columns]
    for c, (lo, hi) in ranges.items():
        if c in df.columns:
            bad = F.lit(False)
            if lo is not None:
                bad = bad | (F.col(c) < lo)
            if hi is not None:
                bad = bad | (F.col(c) > hi)
            bad_ranges.append(bad)
    rejected = [F.col(c).isNotNull() & ~F.lower(F.col(c)).isin(*[v.lower() for v in values])
                for c, values in domains.items()]
    return df.agg(total(nulls).alias("not_null"), total(bad_ranges).alias("range"),
                  total(rejected).alias("enum"))


def _empty(df: DataFrame, fields: list[str]) -> DataFrame:
    schema = T.StructType([T.StructField(n, T.StringType()) for n in ["table_name", "row_key", *fields]])
    return df.sparkSession.createDataFrame([], schema)


def _key_parts(df: DataFrame, cols: Sequence[str], fold_text: bool) -> list[Column]:
    parts = []
    for i, c in enumerate(cols):
        is_text = isinstance(df.schema[c].dataType, T.StringType)
        parts.append((F.lower(F.col(c)) if (fold_text and is_text) else F.col(c)).alias(f"_k{i}"))
    return parts


def duplicate_keys(df: DataFrame, cols: Sequence[str], fold_text: bool = False) -> DataFrame:
    """(key_value, rows) for key values held by more than one row; keys with a NULL part are skipped.

    Text parts are lower-cased when ``fold_text``; ``key_value`` renders the
    parts as text joined by '|'. Grouping is on the typed parts themselves.
    """
    complete = F.lit(True)
    for c in cols:
        complete = complete & F.col(c).isNotNull()
    keys = [f"_k{i}" for i in range(len(cols))]
    return (df.where(complete).select(*_key_parts(df, cols, fold_text))
            .groupBy(*keys).agg(F.count(F.lit(1)).alias("rows"))
            .where(F.col("rows") > 1)
            .select(F.concat_ws("|", *[as_text(k) for k in keys]).alias("key_value"), "rows"))


def orphan_references(child: DataFrame, child_col: str, parent: DataFrame, parent_col: str) -> DataFrame:
    """(value, rows) for non-NULL child values that match no parent value (exact comparison)."""
    counts = (child.where(F.col(child_col).isNotNull())
              .groupBy(F.col(child_col).alias("_v")).agg(F.count(F.lit(1)).alias("rows")))
    parents = parent.select(F.col(parent_col).alias("_v")).where(F.col("_v").isNotNull()).distinct()
    return counts.join(parents, "_v", "left_anti").select(as_text("_v").alias("value"), "rows")


def type_problem(df: DataFrame, schema: T.StructType) -> Column:
    """``bad_type:<column>`` for the first declared column of ``df`` whose value does not convert, else NULL."""
    return F.coalesce(F.lit(None).cast("string"), *[
        F.when(F.col(f.name).isNotNull() & F.col(f.name).try_cast(f.dataType).isNull(), F.lit(f"bad_type:{f.name}"))
        for f in schema.fields if f.name in df.columns])


def conform_types(df: DataFrame, schema: T.StructType) -> tuple[DataFrame, DataFrame]:
    """Cast every declared column with ``try_cast``: (typed rows, rejected rows with a reason).

    A value that is present but does not convert (a date such as
    '1950-01-00', a number with too many decimals for its scale) rejects
    the row instead of failing the job; missing columns become NULL.
    """
    casts = [(F.col(f.name).try_cast(f.dataType) if f.name in df.columns else F.lit(None).cast(f.dataType))
             .alias(f.name) for f in schema.fields]
    checked = df.withColumn("_reason", type_problem(df, schema))
    typed = checked.where(F.col("_reason").isNull()).select(*casts)
    rejected = checked.where(F.col("_reason").isNotNull()).withColumnRenamed("_reason", "reason")
    return typed, rejected
