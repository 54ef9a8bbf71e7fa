"""Loading batches into the catalogue and box-office tables, and maintaining them.

A load validates a batch, quarantines rejected records with the reason,
generates dense keys for the accepted ones and appends them. Validation is
one pass of Column expressions per batch; the only wide operations are the
natural-key check (an aggregate of the smallest id per key, joined back) and
the reference checks (anti-joins against the distinct parent keys).
"""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee import schemas
from marquee.functions.calendar import weekday_name
from marquee.functions.text import prefixed_key, strip
from marquee.operators import derive
from marquee.operators.keys import MAX_KEY_NUMBER, KeyOverflowError, assign_ids, max_id
from marquee.operators.materialize import checkpoint
from marquee.operators.mutate import delete_where
from marquee.plans.quality import row_key_column
from marquee.session import new_run_dir, work_dir
from marquee.sources.tables import TableStore

_YEAR_LO, _YEAR_HI = schemas.YEAR_RANGE


def first_failure(checks: list[tuple[Column, str]]) -> Column:
    """The name of the first failing check, or NULL."""
    return F.coalesce(*[F.when(F.coalesce(cond, F.lit(False)), F.lit(name)) for cond, name in checks])


def missing(cols: list[str]) -> list[tuple[Column, str]]:
    return [(F.col(c).isNull(), f"missing:{c}") for c in cols]


def too_long(limits: dict[str, int]) -> list[tuple[Column, str]]:
    return [(F.length(c) > n, f"too_long:{c}") for c, n in limits.items()]


def later_repeats(df: DataFrame, key: list[Column], order_col: str, stored: DataFrame | None = None,
                  among: Column | None = None) -> DataFrame:
    """Flag ``_repeat`` on rows whose key is held by a row with a smaller ``order_col`` or by a ``stored`` row.

    With ``among``, only rows where it is true can hold a key; the flags of the others mean nothing.
    The smallest value per key is a partial/final aggregate joined back on the
    key, so a key held by many rows is combined map-side, never buffered in one task.
    Stored rows are cut to the batch's keys first; only those are shuffled.
    """
    keyed = df.select("*", *[k.alias(f"_nk{i}") for i, k in enumerate(key)])
    names = [f"_nk{i}" for i in range(len(key))]
    complete = reduce(lambda a, b: a & b, [F.col(n).isNotNull() for n in names] + ([] if among is None else [among]))
    firsts = keyed.where(complete).groupBy(*names).agg(F.min(order_col).alias("_first"))
    if stored is None:
        firsts = firsts.withColumn("_stored", F.lit(False))
    else:
        held = (stored.select(*[k.alias(n) for k, n in zip(key, names)])
                .join(firsts.select(*names), names, "left_semi").distinct().withColumn("_held", F.lit(True)))
        firsts = firsts.join(held, names, "left").withColumn("_stored", F.col("_held").isNotNull()).drop("_held")
    return (keyed.join(firsts, names, "left")
            .withColumn("_repeat", F.coalesce(F.col("_stored") | (F.col(order_col) != F.col("_first")), F.lit(False)))
            .drop(*names, "_first", "_stored"))


def split_rejected(df: DataFrame, reason: Column, materialize: bool = False) -> tuple[DataFrame, DataFrame]:
    """(rows without a failure, rows with their failure ``reason``).

    With ``materialize`` the checked rows are written once to a reliable
    checkpoint in the shared working folder, so that the accepted and the rejected half
    do not each recompute the shuffles behind ``df``: natural-key checks, and joins to
    parents that are too large to broadcast. Rows that get new ids go through
    :func:`number_accepted` instead.
    """
    checked = df.withColumn("_reason", reason)
    if materialize:
        checked = checkpoint(checked)
    accepted = checked.where(F.col("_reason").isNull()).drop("_reason")
    rejected = checked.where(F.col("_reason").isNotNull()).withColumnRenamed("_reason", "reason")
    return accepted, rejected


def number_accepted(df: DataFrame, reason: Column, stored: DataFrame | None, prefix: str | None = None,
                    key_col: str | None = None) -> tuple[DataFrame, DataFrame]:
    """(rows without a failure under new ids, rows with their failure ``reason``).

    Ids continue from the largest stored one; tables with string keys get these too. Rejected rows are
    sorted behind the accepted ones, which leaves no gap and lets one checkpoint hold both halves: the
    checks behind ``df`` run once, however large the joined parents are.
    """
    numbered = assign_ids(df.withColumn("_reason", reason), [F.col("_reason").isNotNull(), F.col("source_id").asc_nulls_first()],
                          start=max_id(stored), limit=None)
    accepted = numbered.where(F.col("_reason").isNull()).drop("_reason")
    rejected = numbered.where(F.col("_reason").isNotNull()).drop("id").withColumnRenamed("_reason", "reason")
    if prefix:
        # Only string keys have a fixed number of digits; plain ids go on.
        last = max_id(accepted)
        if last > MAX_KEY_NUMBER:
            raise KeyOverflowError(f"id {last} would exceed {MAX_KEY_NUMBER}")
        accepted = accepted.withColumn(key_col, prefixed_key(prefix, "id"))
    return accepted, rejected


def film_natural_key() -> list[Column]:
    return [F.lower("original_name"), F.col("year"), F.col("runtime_min")]


def film_failure() -> Column:
    """The rule a film record breaks on its own, or NULL."""
    return first_failure(missing(["original_name", "year", "country", "runtime_min"])
                         + [(~F.col("year").between(_YEAR_LO, _YEAR_HI), "year_out_of_range")]
                         + too_long({"name": 120, "original_name": 120, "country": 100}))


def prepare_films(batch: DataFrame, stored: DataFrame | None = None) -> tuple[DataFrame, DataFrame]:
    """Validate a batch of film records: (accepted with new keys, rejected with reason).

    Here and in the other ``prepare_`` functions, ``stored`` holds the rows of earlier loads:
    ids continue from theirs, and a natural key that they hold is a repeat.
    """
    films = derive.fill_film_name(batch).withColumnRenamed("id", "source_id")
    valid, rejected = split_rejected(films, film_failure())
    flagged = later_repeats(valid, film_natural_key(), "source_id", stored)
    accepted, repeats = number_accepted(flagged.drop("film_id"), F.when(F.col("_repeat"), F.lit("duplicate_natural_key")),
                                        stored, schemas.KEY_PREFIX["films"], "film_id")
    cols = ["source_id", "id", "film_id", "name", "original_name", "year", "country", "runtime_min"]
    rejected = rejected.drop("film_id").unionByName(repeats.drop("_repeat"))
    return accepted.select(*cols), rejected


def person_natural_key() -> list[Column]:
    return [F.lower("name_local"), F.col("birthday")]


def person_failure() -> Column:
    """The rule a person record breaks on its own, or NULL."""
    return first_failure(missing(["name_local", "name_eng"])
                         + too_long({"name_local": 120, "name_eng": 120, "birth_place": 160, "imdb_reference": 10}))


def prepare_persons(batch: DataFrame, stored: DataFrame | None = None) -> tuple[DataFrame, DataFrame]:
    """Validate a batch of person records; a NULL birthday never makes a repeat."""
    persons = batch.withColumnRenamed("id", "source_id")
    valid, rejected = split_rejected(persons, person_failure())
    flagged = later_repeats(valid, person_natural_key(), "source_id", stored)
    accepted, repeats = number_accepted(flagged.drop("person_id"), F.when(F.col("_repeat"), F.lit("duplicate_name_and_birthday")),
                                        stored, schemas.KEY_PREFIX["persons"], "person_id")
    cols = ["source_id", "id", "person_id", "name_local", "name_eng", "birthday", "birth_place", "imdb_reference"]
    rejected = rejected.drop("person_id").unionByName(repeats.drop("_repeat"))
    return accepted.select(*cols), rejected


def with_known(df: DataFrame, col: str, parent: DataFrame, parent_col: str, flag: str) -> DataFrame:
    """``flag`` is the stored key of the ``parent`` that ``col`` names, NULL where it names none.

    A ``parent`` with a column ``_stored`` has one row per incoming key and there its new one;
    otherwise parents are stored under the keys that they have.
    """
    keys = parent.where(F.col(parent_col).isNotNull())
    if "_stored" in parent.columns:
        keys = keys.select(F.col(parent_col).alias(col), F.col("_stored").alias(flag))
    else:
        keys = keys.select(F.col(parent_col).alias(col)).distinct().withColumn(flag, F.col(col))
    return df.join(keys, col, "left")


def under_stored_keys(df: DataFrame, reason: Column, keys: dict[str, str]) -> DataFrame:
    """Rows with their failure in ``_reason``; those without one take the stored keys.

    ``keys`` maps a column to the flag that :func:`with_known` gave it; the flags are dropped, so
    that each reference is moved once by later shuffles.
    """
    return (df.withColumn("_reason", reason)
            .withColumns({c: F.when(F.col("_reason").isNull(), F.col(flag)).otherwise(F.col(c)) for c, flag in keys.items()})
            .drop(*keys.values()))


def prepare_credits(batch: DataFrame, films: DataFrame, persons: DataFrame,
                    stored: DataFrame | None = None) -> tuple[DataFrame, DataFrame]:
    """Validate credits: both references must name stored films and people, whose stored keys they take; repeats are legal."""
    credits = batch.withColumnRenamed("id", "source_id")
    credits = with_known(credits, "film_id", films, "film_id", "_film_ok")
    credits = with_known(credits, "person_id", persons, "person_id", "_person_ok")
    checks = (missing(["film_id", "person_id"])
              + [(F.col("_film_ok").isNull(), "unknown_film"), (F.col("_person_ok").isNull(), "unknown_person")]
              + too_long({"role_in_team": 120, "role_in_film": 150}))
    credits = under_stored_keys(credits, first_failure(checks), {"film_id": "_film_ok", "person_id": "_person_ok"})
    accepted, rejected = number_accepted(credits, F.col("_reason"), stored)
    cols = ["source_id", "id", "film_id", "person_id", "role_in_team", "role_in_film"]
    return accepted.select(*cols), rejected


REVENUE_OUTPUT = ["source_id", "id"] + [f.name for f in schemas.REVENUE.fields if f.name != "id"]
_NON_NEGATIVE = ["week", "gross_profit", "gross_up_to_date", "screens", "viewers",
                 "days_in_theaters", "weeks_in_theaters"]


def prepare_revenue(batch: DataFrame, films: DataFrame, now: dt.datetime,
                    stored: DataFrame | None = None, keep_times: bool = False) -> tuple[DataFrame, DataFrame]:
    """Derive weekday, missing year and week and audit times; validate; number in incoming order.

    Accepted reports take their film's stored key. With ``keep_times`` the reports keep the audit
    times they come with. No check needs weekday and new audit times, so these are added last and
    never shuffled.
    """
    reports = derive.apply_defaults(batch, "revenue").withColumnRenamed("id", "source_id")
    reports = reports.drop("day_of_week", *([] if keep_times else ["created_at", "updated_at"]))
    reports = with_known(reports, "film_id", films, "film_id", "_film_ok")
    reports = derive.fill_week(derive.fill_year(reports, now), now)
    checks = (missing(["film_id", "country", "gross_profit", "gross_up_to_date"])
              + [(F.col("_film_ok").isNull(), "unknown_film"),
                 (~F.col("year").between(_YEAR_LO, _YEAR_HI), "year_out_of_range")]
              + [(F.col(c) < 0, f"negative:{c}") for c in _NON_NEGATIVE]
              + too_long({"currency": 3}))
    reports = under_stored_keys(reports, first_failure(checks), {"film_id": "_film_ok"})
    accepted, rejected = number_accepted(reports, F.col("_reason"), stored)

    def completed(rows: DataFrame) -> DataFrame:
        rows = derive.with_day_of_week(rows)
        return rows if keep_times else derive.stamp_insert(rows, now)

    return completed(accepted).select(*REVENUE_OUTPUT), completed(rejected)


class RejectedRecordsError(ValueError):
    """Raised by a strict load when the batch holds rejected records."""


def load_batch(store: TableStore, table: str, accepted: DataFrame, rejected: DataFrame,
               strict: bool = False) -> DataFrame:
    """Quarantine rejected records and append accepted ones; returns what was appended.

    Numbering already ran (and would have raised on overflow) before any
    write. With ``strict`` a batch holding any rejected record fails before
    anything is written, as a constraint violation aborts a whole insert.
    """
    if strict and not rejected.isEmpty():
        raise RejectedRecordsError(f"{table}: batch holds rejected records")
    store.write_batch(f"{table}_rejected", rejected)
    # Numbering left the accepted rows in a checkpoint: they can be written and read again as they are.
    store.append(table, accepted)
    return accepted


# ---------------------------------------------------------------------------
# Maintenance


def merge_revenue_corrections(stored: DataFrame, corrections: DataFrame, now: dt.datetime) -> DataFrame:
    """Apply corrections (``id`` plus the corrected columns) to stored reports.

    Corrected rows take the new values, get their weekday recomputed from the
    (possibly corrected) date, and move ``updated_at`` only when some value
    actually changed. Rows without a correction are unchanged. ``corrections``
    holds at most one row per id, so the join never fans out.
    """
    value_cols = [c for c in corrections.columns if c != "id"]
    compared = value_cols + ["day_of_week"]
    fixes = corrections.select("id", *[F.col(c).alias(f"_new_{c}") for c in value_cols],
                               F.lit(True).alias("_hit"))
    joined = stored.join(fixes, "id", "left")
    hit = F.coalesce(F.col("_hit"), F.lit(False))
    updated = joined.withColumns({f"_old_{c}": F.col(c) for c in compared})
    updated = updated.withColumns({c: F.when(hit, F.col(f"_new_{c}")).otherwise(F.col(c)) for c in value_cols})
    updated = updated.withColumn("day_of_week", F.when(hit, weekday_name("date")).otherwise(F.col("day_of_week")))
    return derive.stamp_update(updated, compared, now).select(*stored.columns)


def correct_reports(store: TableStore, corrections: DataFrame, now: dt.datetime) -> None:
    """Apply corrections to the stored reports; only years that hold a corrected report are read and rewritten."""
    if "year" in corrections.columns:
        raise ValueError("a correction cannot move a report to another year")
    stored = store.read("revenue")
    # Declared years span 255 values, so this list stays small.
    years = [r["year"] for r in stored.join(corrections, "id", "left_semi").select("year").distinct().collect()]
    of_years = F.coalesce(F.col("year").isin([y for y in years if y is not None]), F.lit(None in years))
    store.overwrite_partitions("revenue", checkpoint(merge_revenue_corrections(stored.where(of_years), corrections, now)))


def country_spelling_corrections(revenue: DataFrame) -> DataFrame:
    """Corrections for reports whose country is not trimmed and in upper case, or whose weekday is out of date.

    Only these reports are joined to the stored ones; the rest need no change.
    """
    country = F.upper(strip("country"))
    stale = ~F.col("day_of_week").eqNullSafe(weekday_name("date"))
    return revenue.where(~F.col("country").eqNullSafe(country) | stale).select("id", country.alias("country"))


def film_key_mapping(films: DataFrame) -> DataFrame:
    """old_film_id -> new_film_id for records repeating a natural key, mapped to the smallest-id record."""
    key = [F.lower("original_name").alias("_n"), F.col("year").alias("_y"), F.col("runtime_min").alias("_r")]
    keyed = (films.select("id", "film_id", *key)
             .where(F.col("_n").isNotNull() & F.col("_y").isNotNull() & F.col("_r").isNotNull()))
    survivors = keyed.groupBy("_n", "_y", "_r").agg(
        F.min_by("film_id", "id").alias("new_film_id"), F.min("id").alias("_first"))
    return (keyed.join(survivors, ["_n", "_y", "_r"])
            .where((F.col("id") != F.col("_first")) & (F.col("film_id") != F.col("new_film_id")))
            .groupBy(F.col("film_id").alias("old_film_id")).agg(F.min("new_film_id").alias("new_film_id")))


def repointed_rows(children: dict[str, DataFrame], mapping: DataFrame) -> DataFrame:
    """One row per child row whose film_id is re-pointed: table_name, row_key, old and new key."""
    frames = []
    for name, df in children.items():
        frames.append(df.select(F.lit(name).alias("table_name"),
                                F.col(row_key_column(name)).cast("string").alias("row_key"),
                                F.col("film_id").alias("old_film_id"))
                      .join(mapping, "old_film_id")
                      .select("table_name", "row_key", "old_film_id", "new_film_id"))
    return reduce(lambda a, b: a.unionByName(b), frames)


def cascade_film_keys(df: DataFrame, mapping: DataFrame) -> DataFrame:
    """A child table with every mapped film_id replaced by its new key."""
    m = mapping.withColumnRenamed("old_film_id", "film_id")
    return (df.join(m, "film_id", "left")
            .withColumn("film_id", F.coalesce("new_film_id", "film_id"))
            .select(*df.columns))


def delete_requests(films: DataFrame) -> DataFrame:
    """Film records requested for deletion: year outside the declared range."""
    return films.where(~F.col("year").between(_YEAR_LO, _YEAR_HI)).select("id", "film_id")


def guard_deletions(requests: DataFrame, children: dict[str, DataFrame]) -> DataFrame:
    """Each requested record with the number of child rows referring to it; blocked when any."""
    wanted = requests.select("film_id").distinct()
    refs = reduce(lambda a, b: a.unionByName(b),
                  [df.select("film_id").join(wanted, "film_id", "left_semi") for df in children.values()])
    counts = refs.groupBy("film_id").agg(F.count(F.lit(1)).alias("referencing_rows"))
    return (requests.join(counts, "film_id", "left")
            .select("id", "film_id",
                    F.coalesce("referencing_rows", F.lit(0)).cast("long").alias("referencing_rows"))
            .withColumn("blocked", F.col("referencing_rows") > 0)
            .select("id", "film_id", "blocked", "referencing_rows"))


def assign_film_keys(films: DataFrame) -> DataFrame:
    """Dense ids in ascending current id and their ``ff`` keys; raises above 99,999,999 rows."""
    numbered = assign_ids(films.select(F.col("id").alias("old_id")), ["old_id"])
    return numbered.select("old_id", "id", prefixed_key(schemas.KEY_PREFIX["films"], "id").alias("film_id"))


# ---------------------------------------------------------------------------
# Schema setup


def _column_ddl(field) -> str:
    return f"`{field.name}` {field.dataType.simpleString()}"


def create_tables(spark: SparkSession, location: str, namespace: str = "boxoffice") -> list[str]:
    """Create the namespace and every declared table (external Parquet tables at ``location``).

    Existing table definitions are replaced; dropping an external table never
    removes its files.
    """
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {namespace} LOCATION '{work_dir(spark)}/catalog/{namespace}.db'")
    created = []
    for name, schema in schemas.TABLES.items():
        parts = schemas.PARTITION_COLUMNS.get(name, [])
        cols = ", ".join(_column_ddl(f) for f in schema.fields)
        partition = f" PARTITIONED BY ({', '.join(parts)})" if parts else ""
        spark.sql(f"DROP TABLE IF EXISTS {namespace}.{name}")
        spark.sql(f"CREATE TABLE {namespace}.{name} ({cols}) USING parquet{partition} "
                  f"LOCATION '{location.rstrip('/')}/{name}.parquet'")
        created.append(name)
    return created


# ---------------------------------------------------------------------------
# Jobs over the delivered tables (the delivered table is the incoming batch).


def _now() -> dt.datetime:
    return dt.datetime.now(dt.timezone.utc).replace(tzinfo=None, microsecond=0)


def films_ingest_job(spark: SparkSession, source_dir: str) -> DataFrame:
    src, wh = TableStore(spark, source_dir), TableStore(spark, new_run_dir(spark, "films_ingest"))
    accepted, rejected = prepare_films(src.read("films"))
    return load_batch(wh, "films", accepted, rejected)


def persons_ingest_job(spark: SparkSession, source_dir: str) -> DataFrame:
    src, wh = TableStore(spark, source_dir), TableStore(spark, new_run_dir(spark, "persons_ingest"))
    accepted, rejected = prepare_persons(src.read("persons"))
    return load_batch(wh, "persons", accepted, rejected)


def credits_ingest_job(spark: SparkSession, source_dir: str) -> DataFrame:
    src, wh = TableStore(spark, source_dir), TableStore(spark, new_run_dir(spark, "credits_ingest"))
    accepted, rejected = prepare_credits(src.read("credits"), src.read("films"), src.read("persons"))
    return load_batch(wh, "credits", accepted, rejected)


def revenue_reports_ingest_job(spark: SparkSession, source_dir: str) -> DataFrame:
    src, wh = TableStore(spark, source_dir), TableStore(spark, new_run_dir(spark, "revenue_ingest"))
    accepted, rejected = prepare_revenue(src.read("revenue"), src.read("films"), _now())
    return load_batch(wh, "revenue", accepted, rejected)


def revenue_corrections_merge_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Normalise country spellings in place and return the rewritten revenue table."""
    src, wh = TableStore(spark, source_dir), TableStore(spark, new_run_dir(spark, "revenue_corrections"))
    wh.copy_from(src, "revenue")
    correct_reports(wh, country_spelling_corrections(src.read("revenue")), _now())
    return wh.read("revenue")


def _children(store: TableStore) -> dict[str, DataFrame]:
    return {name: store.read_declared(name) for name in schemas.FILM_CHILDREN}


def film_dedupe_cascade_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Merge natural-key repeats into the earliest record, rewrite the children, report re-pointed rows."""
    src, wh = TableStore(spark, source_dir), TableStore(spark, new_run_dir(spark, "film_dedupe"))
    films = src.read("films")
    mapping = checkpoint(film_key_mapping(films))
    children = _children(src)
    report = wh.write_batch("film_repointed_rows", repointed_rows(children, mapping))
    for name, df in children.items():
        wh.overwrite(name, cascade_film_keys(df, mapping))
    # By record, not by film_id: repeats may share one.
    wh.overwrite("films", later_repeats(films, film_natural_key(), "id").where(~F.col("_repeat")).drop("_repeat"))
    return report


def film_delete_guard_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Delete out-of-range film records unless referenced; returns the request report."""
    src, wh = TableStore(spark, source_dir), TableStore(spark, new_run_dir(spark, "film_delete_guard"))
    films = src.read("films")
    report = wh.write_batch("film_delete_requests", guard_deletions(delete_requests(films), _children(src)))
    removable = report.where(~F.col("blocked")).select("id", F.lit(True).alias("_gone"))
    kept = delete_where(films.join(removable, "id", "left"), F.col("_gone")).drop("_gone")
    wh.overwrite("films", kept)
    return report


def assign_film_keys_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return assign_film_keys(TableStore(spark, source_dir).read("films"))


def catalog_schema_setup_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Create the namespace and declared tables, and report each with its delivered row count."""
    location = new_run_dir(spark, "catalog")
    src = TableStore(spark, source_dir)
    rows = []
    for name in create_tables(spark, location):
        delivered = "awards_staging" if name == "awards_staging_typed" else name
        counted = src.read_declared(delivered).groupBy().agg(F.count(F.lit(1)).alias("delivered_rows"))
        rows.append(counted.select(F.lit(name).alias("table_name"),
                                   F.lit(len(schemas.TABLES[name].fields)).alias("columns"),
                                   F.lit(f"{location}/{name}.parquet").alias("location"),
                                   "delivered_rows"))
    return reduce(lambda a, b: a.unionByName(b), rows)

