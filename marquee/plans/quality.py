"""Integrity reports over the stored catalogue, awards and box-office tables.

Each report applies one family of rules from :mod:`marquee.schemas` to every
table it concerns and returns the violations; ``integrity_report`` counts them
per table and rule.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee import schemas
from marquee.operators import integrity
from marquee.sources.tables import TableStore

CHECKED_TABLES = ["films", "details", "genres", "film_genres", "persons", "credits", "collections",
                  "film_collections", "ratings", "award_categories", "nominations", "revenue"]


def row_key_column(table: str) -> str:
    """A table's first declared column, used to point at a row in reports."""
    return schemas.TABLES[table].fields[0].name


def _union(frames: list[DataFrame]) -> DataFrame:
    return reduce(lambda a, b: a.unionByName(b), frames)


def _with_title_fallback(films: DataFrame) -> DataFrame:
    return films.withColumn("name", F.coalesce("name", "original_name"))


def not_null_violations(store: TableStore) -> DataFrame:
    frames = []
    for t in CHECKED_TABLES:
        df = store.read_declared(t)
        if t == "films":
            df = _with_title_fallback(df)
        frames.append(integrity.not_null_violations(df, t, schemas.REQUIRED[t], row_key_column(t)))
    return _union(frames)


def primary_key_violations(store: TableStore) -> DataFrame:
    frames = []
    for t, cols in schemas.PRIMARY_KEYS.items():
        dup = integrity.duplicate_keys(store.read_declared(t), cols)
        frames.append(dup.select(F.lit(t).alias("table_name"), "key_value", "rows"))
    return _union(frames)


def unique_key_violations(store: TableStore) -> DataFrame:
    frames = []
    for t, cols in schemas.UNIQUE_KEYS:
        dup = integrity.duplicate_keys(store.read_declared(t), cols, fold_text=True)
        frames.append(dup.select(F.lit(t).alias("table_name"), F.lit(",".join(cols)).alias("key_columns"),
                                 "key_value", "rows"))
    return _union(frames)


def foreign_key_violations(store: TableStore) -> DataFrame:
    frames = []
    for child, ccol, parent, pcol in schemas.FOREIGN_KEYS:
        orphans = integrity.orphan_references(store.read_declared(child), ccol, store.read_declared(parent), pcol)
        frames.append(orphans.select(F.lit(child).alias("child_table"), F.lit(ccol).alias("child_column"),
                                     "value", "rows"))
    return _union(frames)


def enum_conformance(store: TableStore) -> DataFrame:
    by_table: dict[str, dict[str, list[str]]] = {}
    for t, c, values in schemas.ENUMS:
        by_table.setdefault(t, {})[c] = values
    return _union([integrity.enum_violations(store.read_declared(t), t, row_key_column(t), domains)
                   for t, domains in by_table.items()])


def type_range_violations(store: TableStore) -> DataFrame:
    tables = [t for t in CHECKED_TABLES if t in schemas.TEXT_LIMITS or t in schemas.NUMERIC_RANGES]
    return _union([integrity.range_violations(store.read_declared(t), t, row_key_column(t),
                                              schemas.TEXT_LIMITS.get(t, {}), schemas.NUMERIC_RANGES.get(t, {}))
                   for t in tables])


def integrity_report(store: TableStore) -> DataFrame:
    """Violation counts per table and rule (only rules with at least one violation).

    Row-level rules (not-null, range, enum) are counted in one pass per table;
    key rules aggregate their key values first.
    """
    domains: dict[str, dict[str, list[str]]] = {}
    for t, c, values in schemas.ENUMS:
        domains.setdefault(t, {})[c] = values
    row_counts = []
    for t in CHECKED_TABLES:
        df = store.read_declared(t)
        # films.name is required after the fallback to the original title.
        nulls = [(F.coalesce("name", "original_name") if (t, c) == ("films", "name") else F.col(c)).isNull()
                 for c in schemas.REQUIRED[t]]
        counted = integrity.row_rule_counts(df, nulls, schemas.TEXT_LIMITS.get(t, {}),
                                            schemas.NUMERIC_RANGES.get(t, {}), domains.get(t, {}))
        row_counts.append(counted.select(
            F.lit(t).alias("table_name"),
            F.explode(F.array(*[F.struct(F.lit(r).alias("rule"), F.col(r).alias("violations"))
                                for r in ["not_null", "range", "enum"]])).alias("_v"))
            .select("table_name", "_v.rule", "_v.violations"))
    keyed = [
        primary_key_violations(store).groupBy("table_name").agg(F.sum("rows").alias("violations"))
        .withColumn("rule", F.lit("primary_key")),
        unique_key_violations(store).groupBy("table_name").agg(F.sum("rows").alias("violations"))
        .withColumn("rule", F.lit("unique")),
        foreign_key_violations(store).groupBy(F.col("child_table").alias("table_name"))
        .agg(F.sum("rows").alias("violations")).withColumn("rule", F.lit("foreign_key")),
    ]
    return (_union([p.select("table_name", "rule", F.col("violations").cast("long").alias("violations"))
                    for p in row_counts + keyed])
            .where(F.col("violations") > 0))


def not_null_violations_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return not_null_violations(TableStore(spark, source_dir))


def primary_key_violations_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return primary_key_violations(TableStore(spark, source_dir))


def unique_key_violations_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return unique_key_violations(TableStore(spark, source_dir))


def foreign_key_violations_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return foreign_key_violations(TableStore(spark, source_dir))


def enum_conformance_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return enum_conformance(TableStore(spark, source_dir))


def type_range_violations_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return type_range_violations(TableStore(spark, source_dir))


def integrity_report_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return integrity_report(TableStore(spark, source_dir))
