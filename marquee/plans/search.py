"""Search through an index instead of all cards.

The index holds one row for each run of three letters and each card with that run in a field.
It is partitioned and sorted by run, so a search reads only the runs of its own text. Cards that have
them all are then checked like in a full scan, because the runs may be spread over the field. Cards are
partitioned by film, and only the partitions that hold such cards are read.

A text without three letters in a row between its wildcards has no run; it scans all cards.
"""

from __future__ import annotations

import re
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee.plans.catalog import SEARCH_FIELDS, film_cards_from, search_all_fields, search_by_title
from marquee.session import new_run_dir
from marquee.sources.tables import TableStore

RUN = 3
BUCKETS = 32
TITLES = ["name", "original_name"]


def _bucket(key: Column) -> Column:
    return F.pmod(F.xxhash64(key), F.lit(BUCKETS)).cast("int")


def _runs(fields: list[str]) -> Column:
    """The distinct runs of letters in these fields, in lower case."""
    def of(field: str) -> Column:
        text = F.lower(F.col(field).cast("string"))
        starts = F.when(F.length(text) >= RUN, F.sequence(F.lit(1), F.length(text) - RUN + 1)).otherwise(F.array().cast("array<int>"))
        return F.coalesce(F.transform(starts, lambda at: F.substring(text, at, F.lit(RUN))), F.array().cast("array<string>"))

    return F.array_distinct(F.flatten(F.array(*[of(field) for field in fields])))


def build_index(cards: DataFrame, root: str) -> None:
    """Write the cards and their index to a new folder."""
    (cards.withColumn("card_bucket", _bucket(F.col("film_id"))).repartition("card_bucket").sortWithinPartitions("card_bucket", "film_id")
     .write.partitionBy("card_bucket").parquet(f"{root}/cards"))
    titles = _runs(TITLES)
    others = F.array_except(_runs(SEARCH_FIELDS), titles)
    found = F.concat(F.transform(titles, lambda r: F.struct(r.alias("run"), F.lit(True).alias("in_title"))),
                     F.transform(others, lambda r: F.struct(r.alias("run"), F.lit(False).alias("in_title"))))
    rows = cards.select("film_id", F.explode(found).alias("found")).select("found.run", "film_id", "found.in_title")
    bucketed = rows.withColumn("run_bucket", _bucket(F.col("run")))
    # Common runs make large buckets; a rebalance splits them between tasks.
    (bucketed.hint("rebalance", F.col("run_bucket")).sortWithinPartitions("run_bucket", "run")
     .write.partitionBy("run_bucket").parquet(f"{root}/runs"))


def text_runs(spark: SparkSession, text: str) -> list[str]:
    """The runs that every match of a search text has; ``%`` and ``_`` are wildcards."""
    folded = spark.sql("SELECT lower(:text) AS folded", args={"text": text}).first()["folded"]
    pieces = re.split("[%_]", folded)
    return sorted({piece[at:at + RUN] for piece in pieces for at in range(len(piece) - RUN + 1)})


def search(spark: SparkSession, root: str, text: str | None, titles_only: bool = True) -> DataFrame:
    """The cards that :func:`search_by_title` or :func:`search_all_fields` finds, read through the index."""
    check = search_by_title if titles_only else search_all_fields
    cards = spark.read.parquet(f"{root}/cards")
    runs = text_runs(spark, text) if text else []
    if runs:
        wanted = reduce(Column.__or__, [F.col("run_bucket") == _bucket(F.lit(run)) for run in runs])
        index = spark.read.parquet(f"{root}/runs").where(wanted & F.col("run").isin(runs))
        if titles_only:
            index = index.where("in_title")
        hits = index.groupBy("film_id").agg(F.count("*").alias("n")).where(F.col("n") == len(runs))
        cards = cards.join(hits.select("film_id", _bucket(F.col("film_id")).alias("card_bucket")), ["card_bucket", "film_id"], "left_semi")
    return check(cards, text).drop("card_bucket")


# The search text of the registered job.
DEFAULT_TEXT = "love"


def indexed_title_search_job(spark: SparkSession, source_dir: str, text: str | None = DEFAULT_TEXT) -> DataFrame:
    """Index the catalogue, then search its titles."""
    root = new_run_dir(spark, "search_index")
    build_index(film_cards_from(TableStore(spark, source_dir)), root)
    return search(spark, root, text)
