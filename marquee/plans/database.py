"""Building the whole film-market database from one delivery of all its tables.

Parents are stored before what refers to them. Each table is checked under the keys it came with, where
only keys of stored records count as known; accepted rows take the new keys found by that check. So a row that names a
rejected record is rejected with it, and the stored tables keep every declared rule.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee import schemas
from marquee.operators.materialize import checkpoint
from marquee.plans import catalog, ingest, reference_loads, revenue
from marquee.plans.quality import integrity_report
from marquee.session import new_run_dir
from marquee.sources.tables import TableStore

TABLES = ["films", "persons", "details", "genres", "film_genres", "collections", "film_collections", "credits",
          "award_categories", "nominations", "revenue"]


def _record_keys(batch: DataFrame, accepted: DataFrame, key: str) -> DataFrame:
    """For each incoming key its ``_stored`` one; of several records with one key, the smallest incoming id counts."""
    came = batch.select(F.col("id").alias("source_id"), F.col(key).alias("_came"))
    return checkpoint(accepted.select("source_id", key).join(came, "source_id")
                      .groupBy(F.col("_came").alias(key)).agg(F.min_by(key, "source_id").alias("_stored")))


def _links(links: DataFrame, keys: DataFrame, key: str, films: DataFrame) -> tuple[DataFrame, DataFrame]:
    known = ingest.with_known(ingest.with_known(links, key, keys, key, "_ok"), "film_id", films, "film_id", "_film_ok")
    accepted, rejected = ingest.split_rejected(known, ingest.first_failure([(F.col("_ok").isNull(), f"unknown:{key}"), (F.col("_film_ok").isNull(), "unknown:film_id")]),
                                               materialize=True)
    return accepted.withColumns({key: F.col("_ok"), "film_id": F.col("_film_ok")}), rejected.drop("_ok", "_film_ok")


def _outside_limits() -> list[tuple]:
    """Limits of a report's texts and numbers; its film key and weekday are replaced on the way in."""
    texts = {c: n for c, n in schemas.TEXT_LIMITS["revenue"].items() if c not in ("film_id", "day_of_week")}
    numbers = [(F.col(c) > most, f"too_large:{c}") for c, (_, most) in schemas.NUMERIC_RANGES["revenue"].items() if most is not None]
    return ingest.too_long(texts) + numbers


def build_database(source: TableStore, target: TableStore, now: dt.datetime) -> DataFrame:
    """Store the delivery of ``source`` in the empty ``target``, with its reports; rows received, stored and rejected per table."""
    batch = {table: source.read(table) for table in TABLES}
    refused: dict[str, int] = {}

    def store(table: str, accepted: DataFrame, *rejected: DataFrame) -> None:
        refused[table] = sum(target.write_batch(f"{table}_rejected", rows).count() for rows in rejected)
        target.append(table, accepted)

    accepted, rejected = ingest.prepare_films(batch["films"])
    films = _record_keys(batch["films"], accepted, "film_id")
    store("films", accepted, rejected)
    accepted, rejected = ingest.prepare_persons(batch["persons"])
    persons = _record_keys(batch["persons"], accepted, "person_id")
    store("persons", accepted, rejected)

    accepted, rejected = reference_loads.prepare_details(batch["details"], films)
    store("details", accepted, rejected)
    for table, (key, _, link_table, link_key) in reference_loads.GROUPS.items():
        accepted, rejected = reference_loads.prepare_groups(table, batch[table], target.read_or_empty(table))
        keys = checkpoint(accepted.groupBy(F.col("_incoming").alias(link_key)).agg(F.min_by(key, "source_id").alias("_stored")))
        store(table, accepted, rejected)
        store(link_table, *_links(batch[link_table], keys, link_key, films))
    accepted, rejected = ingest.prepare_credits(batch["credits"], films, persons)
    store("credits", accepted, rejected)

    categories, rejected = reference_loads.prepare_categories(batch["award_categories"])
    store("award_categories", categories, rejected)
    accepted, rejected = reference_loads.prepare_nominations(batch["nominations"], reference_loads.award_keys(categories), films, persons)
    store("nominations", accepted, rejected)

    within, outside = ingest.split_rejected(batch["revenue"], ingest.first_failure(_outside_limits()))
    accepted, rejected = ingest.prepare_revenue(within, films, now)
    store("revenue", accepted, outside, rejected)

    rows = [(table, batch[table].count(), target.read(table).count(), refused[table]) for table in TABLES]
    return source.spark.createDataFrame(rows, "table_name string, received bigint, stored bigint, rejected bigint")


def write_reports(store: TableStore) -> None:
    """Film cards, monthly revenue, the seasonal matrix and broken rules, computed from the stored tables."""
    store.write("film_cards", catalog.film_cards_from(store))
    monthly = store.write("monthly_gross", revenue.monthly_gross(store.read("revenue")))
    store.write("seasonal_gross_5_years", revenue.seasonal_matrix(monthly))
    store.write("integrity_report", integrity_report(store))


def database_build_job(spark: SparkSession, source_dir: str) -> DataFrame:
    target = TableStore(spark, new_run_dir(spark, "database"))
    report = build_database(TableStore(spark, source_dir), target, dt.datetime.now(dt.timezone.utc).replace(tzinfo=None, microsecond=0))
    write_reports(target)
    return report
