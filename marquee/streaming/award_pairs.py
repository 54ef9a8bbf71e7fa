"""Nominations paired as their rows arrive, without reading received rows again.

A person's nomination is a title row and a person row, in any order and any number of batches apart.
The export is read as two streams, and Spark joins them: each side's rows are kept as state until
the end, since a partner may come at any time. A title row is expanded to the people credited on its film
first, so the join finds single partners instead of all people of a category.

State grows with the rows received. It lies in the checkpoint folder; on a cluster, keep it on local disks with
``spark.sql.streaming.stateStore.providerClass`` set to the RocksDB provider. Details, credits and people are
read as they are when the stream starts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from marquee.functions.text import fold
from marquee.operators.keys import max_id
from marquee.operators.materialize import checkpoint
from marquee.plans.awards import (LOAD_TARGETS, TRIPLE, append_load, clean_awards, ingest_awards, new_categories, not_stored, title_refs,
                                  win_or_not, with_category_keys)
from marquee.session import new_run_dir
from marquee.sources.awards_export import stream_awards_export
from marquee.sources.tables import TableStore
from marquee.streaming.awards import appended_since
from marquee.streaming.monthly import single_file_glob

_KEYS = ["_t0", "_t1", "_t2", "year", "isWinner", "person_ref"]


def award_candidates(export: DataFrame, details: DataFrame, credits: DataFrame, persons: DataFrame) -> DataFrame:
    """The award of every row, and the nominations that rows stand for, alone or in pairs: the award's texts, film_id, year, isWinner, person_id."""
    rows = clean_awards(ingest_awards(export)[0]).select(*TRIPLE, *[fold(c).alias(k) for c, k in zip(TRIPLE, _KEYS)], "year", "isWinner", "isPrimary", "const")
    output = [*TRIPLE, "film_id", "year", "isWinner", "person_id"]
    nobody = F.lit(None).cast("string").alias("person_id")
    awards = rows.select(*TRIPLE, F.lit(None).cast("string").alias("film_id"), "year", "isWinner", nobody)
    films = rows.where(F.col("isPrimary") & F.col("year").isNotNull()).join(title_refs(details), "const").withColumn("person_id", nobody)

    people = (credits.select("film_id", "person_id").distinct()
              .join(persons.select("person_id", F.col("imdb_reference").alias("person_ref")).dropna().distinct(), "person_id"))
    titles = rows.where(~F.col("isPrimary")).join(title_refs(details), "const").join(people, "film_id").select(*TRIPLE, *_KEYS, "film_id", "person_id")
    listed = rows.withColumnRenamed("const", "person_ref").select(*_KEYS)
    pairs = titles.join(listed, _KEYS)
    return awards.unionByName(films.select(*output)).unionByName(pairs.select(*output))


class AwardPairsSink:
    """foreachBatch target: append what the candidates of a batch add to the stored tables."""

    def __init__(self, store: TableStore):
        self.store = store

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        rows = checkpoint(batch.distinct())
        categories, nominations = (self.store.read_or_empty(table) for table in ("award_categories", "nominations"))
        added = new_categories(rows, categories)
        found = checkpoint(with_category_keys(rows, categories.unionByName(added)).where(F.col("film_id").isNotNull() & F.col("category_key").isNotNull())
                           .select("film_id", "year", F.col("category_key").alias("award_id"), win_or_not("isWinner").alias("award_result"), "person_id").distinct())
        new = (not_stored(found.where(F.col("person_id").isNull()), nominations, match_person=False, film_only=True)
               .unionByName(not_stored(found.where(F.col("person_id").isNotNull()), nominations, match_person=True)))
        append_load(self.store, added, new, nominations)


def start_award_pairs(store: TableStore, source: str, checkpoint_dir: str, reference: TableStore | None = None, fmt: str = "parquet",
                      files_per_trigger: int | None = None, available_now: bool = True) -> list[StreamingQuery]:
    """Start the load of export files at ``source`` into ``store``, and the quarantine of their rejected rows."""
    reference = reference or store
    export = stream_awards_export(store.spark, source, fmt, files_per_trigger)
    candidates = award_candidates(export, *[reference.read(table) for table in ("details", "credits", "persons")])
    writers = [candidates.writeStream.foreachBatch(AwardPairsSink(store)).option("checkpointLocation", f"{checkpoint_dir}/pairs"),
               ingest_awards(export)[1].writeStream.format("parquet").option("path", f"{store.root}/awards_rejected").option("checkpointLocation", f"{checkpoint_dir}/rejected")]
    return [(writer.trigger(availableNow=True) if available_now else writer).start() for writer in writers]


def award_pairs_stream_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Stream the delivered export into tables that start from the delivered ones; returns the nominations added."""
    src, run = TableStore(spark, source_dir), new_run_dir(spark, "award_pairs_stream")
    wh = TableStore(spark, f"{run}/tables")
    for name in LOAD_TARGETS:
        wh.copy_from(src, name)
    start = max_id(wh.read("nominations"))
    for query in start_award_pairs(wh, single_file_glob(source_dir, "awards_staging"), f"{run}/checkpoint", reference=src):
        query.awaitTermination()
    return appended_since(wh, start)
