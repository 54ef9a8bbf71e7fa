"""Loading successive deliveries of films, people and box-office reports onto what is stored.

Each delivery goes through the checks of a first load, and ids continue from the
largest stored one. Records that repeat a stored film or person are recognised by
their natural key, so links of a delivery can be stored under the keys that the
earlier records received. Delivering the same records again adds none.
"""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee.operators import derive
from marquee.operators.materialize import checkpoint
from marquee.plans import ingest
from marquee.plans.revenue import SERIES, monthly_gross
from marquee.session import new_run_dir
from marquee.sources.tables import TableStore

FILM_LINKS = {"film_genres": "genre_links", "credits": "credits", "film_collections": "collection_links"}
MONTHLY_REPORT = "monthly_gross"


def numbered_deliveries(deliveries: list[DataFrame]) -> DataFrame:
    """The rows that each delivery stored, with the delivery's number from 1."""
    return reduce(DataFrame.unionByName, [d.withColumn("delivery", F.lit(n)) for n, d in enumerate(deliveries, 1)])


def load_films(store: TableStore, batch: DataFrame) -> DataFrame:
    """Add a delivery's new films to the store; returns them."""
    return ingest.load_batch(store, "films", *ingest.prepare_films(batch, store.read_or_empty("films")))


def load_persons(store: TableStore, batch: DataFrame) -> DataFrame:
    """Add a delivery's new people to the store; returns them."""
    return ingest.load_batch(store, "persons", *ingest.prepare_persons(batch, store.read_or_empty("persons")))


def stored_keys(batch: DataFrame, stored: DataFrame, natural_key: list[Column], key: str) -> DataFrame:
    """For each ``key`` of sound ``batch`` records (of the smallest id, if several): the ``_stored`` key of the same natural key."""
    parts = [f"_n{i}" for i in range(len(natural_key))]
    named = [k.alias(n) for k, n in zip(natural_key, parts)]
    first = (batch.where(F.col(key).isNotNull()).groupBy(key)
             .agg(F.min_by(F.struct("id", *named), "id").alias("_r")).select(key, "_r.*"))
    held = stored.select(*named, F.col(key).alias("_stored")).groupBy(*parts).agg(F.min("_stored").alias("_stored"))
    return first.join(held, parts, "left").select(key, "id", "_stored")


def load_links(store: TableStore, table: str, links: DataFrame, keys: DataFrame, key: str,
               films: DataFrame | None = None) -> DataFrame:
    """Store links under the ``_stored`` keys and quarantine those without one; returns the links per stored key.

    With ``films``, links of films that it does not hold are quarantined too.
    """
    checks = [(F.col("_stored").isNull(), f"unknown:{key}")]
    links = links.join(keys.select(key, "_stored"), key, "left")
    if films is not None:
        links = ingest.with_known(links, "film_id", films, "film_id", "_film_ok")
        checks.append((F.col("_film_ok").isNull(), "unknown:film_id"))
    accepted, rejected = ingest.split_rejected(links, ingest.first_failure(checks), materialize=True)
    store.write_batch(f"{table}_rejected", rejected.drop("_stored", "_film_ok"))
    loaded = accepted.withColumn(key, F.col("_stored"))
    store.append(table, loaded)
    return loaded.groupBy(key).agg(F.count(F.lit(1)).alias("_links"))


def load_catalogue(store: TableStore, deliveries: list[DataFrame], links: dict[str, DataFrame]) -> DataFrame:
    """Load film deliveries, then the links of the last one; one row per stored film with its links."""
    films = numbered_deliveries([load_films(store, batch) for batch in deliveries])
    sound = derive.fill_film_name(deliveries[-1]).where(ingest.film_failure().isNull())
    keys = checkpoint(stored_keys(sound, store.read("films"), ingest.film_natural_key(), "film_id"))
    for table, column in FILM_LINKS.items():
        counts = load_links(store, table, links[table], keys, "film_id").withColumnRenamed("_links", column)
        films = films.join(counts, "film_id", "left").withColumn(column, F.coalesce(column, F.lit(0)))
    return films.select("source_id", "delivery", "id", "film_id", *FILM_LINKS.values())


def load_people(store: TableStore, deliveries: list[DataFrame], credits: DataFrame) -> DataFrame:
    """Load deliveries of people, then the credits of the last one; one row per stored person with its credits.

    A person without a birthday never repeats another, so it stands for the record just stored from it.
    """
    loaded = [load_persons(store, batch) for batch in deliveries]
    sound = deliveries[-1].where(ingest.person_failure().isNull())
    own = loaded[-1].groupBy(F.col("source_id").alias("id")).agg(F.min("person_id").alias("_own"))
    keys = (stored_keys(sound, store.read("persons").where(F.col("birthday").isNotNull()),
                        ingest.person_natural_key(), "person_id")
            .join(own, "id", "left").withColumn("_stored", F.coalesce("_stored", "_own")))
    counts = load_links(store, "credits", credits, keys, "person_id")
    return (numbered_deliveries(loaded).join(counts, "person_id", "left")
            .select("source_id", "delivery", "id", "person_id", F.coalesce("_links", F.lit(0)).alias("credits")))


def refresh_monthly_report(store: TableStore, delivered: DataFrame) -> None:
    """Recompute the stored monthly report for the films and countries that a delivery reports on."""
    touched = delivered.select(*SERIES).distinct()
    report = monthly_gross(store.read("revenue").join(touched, SERIES, "left_semi"))
    if store.exists(MONTHLY_REPORT):
        report = report.unionByName(store.read(MONTHLY_REPORT, report.schema).join(touched, SERIES, "left_anti"))
    store.overwrite(MONTHLY_REPORT, checkpoint(report))


def load_reports(store: TableStore, deliveries: list[DataFrame], films: DataFrame, now: dt.datetime) -> DataFrame:
    """Load deliveries of reports, keeping the monthly report current; one row per stored report."""
    loaded = []
    for batch in deliveries:
        accepted, rejected = ingest.prepare_revenue(batch, films, now, store.read_or_empty("revenue"), keep_times=True)
        loaded.append(ingest.load_batch(store, "revenue", accepted, rejected))
        refresh_monthly_report(store, loaded[-1])
    return numbered_deliveries(loaded).select("source_id", "delivery", "id", *SERIES, "year", "week", "date", "day_of_week",
                                    "gross_profit", "gross_up_to_date", "created_at", "updated_at")


# ---------------------------------------------------------------------------
# Jobs: the delivered tables arrive at an empty store in two deliveries.

SECOND_FILM_YEAR = 2020
SECOND_REPORTS_FROM = dt.datetime(2024, 1, 1)


def catalogue_deliveries_load_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Films before 2020 arrive first, then all films with their links."""
    src, wh = TableStore(spark, source_dir), TableStore(spark, new_run_dir(spark, "catalogue_deliveries"))
    films = src.read("films")
    return load_catalogue(wh, [films.where(F.col("year") < SECOND_FILM_YEAR), films],
                          {table: src.read(table) for table in FILM_LINKS})


def people_deliveries_load_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """People with a birthday arrive first, then all people with their credits."""
    src, wh = TableStore(spark, source_dir), TableStore(spark, new_run_dir(spark, "people_deliveries"))
    persons = src.read("persons")
    return load_people(wh, [persons.where(F.col("birthday").isNotNull()), persons], src.read("credits"))


def revenue_deliveries_load_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Reports created before 2024, or at an unknown time, arrive first, then the others."""
    src, wh = TableStore(spark, source_dir), TableStore(spark, new_run_dir(spark, "revenue_deliveries"))
    revenue = src.read("revenue")
    later = F.coalesce(F.col("created_at") >= F.lit(SECOND_REPORTS_FROM).cast("timestamp_ntz"), F.lit(False))
    now = dt.datetime.now(dt.timezone.utc).replace(tzinfo=None, microsecond=0)
    return load_reports(wh, [revenue.where(~later), revenue.where(later)], src.read("films"), now)
