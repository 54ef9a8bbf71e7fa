"""Merging people, genres, franchises and awards entered twice, and deleting records that nothing refers to."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee.functions.text import trim_fold
from marquee.operators.materialize import checkpoint
from marquee.operators.skew import join_lookup
from marquee.session import new_run_dir
from marquee.sources.tables import TableStore

PERSON_CHILDREN = ["credits", "nominations"]


def person_merges(persons: DataFrame) -> DataFrame:
    """Each person repeating an earlier local name and birthday, with the earliest such person.

    Of records that share a person_id, the one with the smallest id speaks for the person.
    """
    people = (persons.where(F.col("person_id").isNotNull()).groupBy("person_id")
              .agg(F.min_by(F.struct("id", trim_fold("name_local").alias("_name"), "birthday"), "id").alias("_r"))
              .select("person_id", "_r.*").where(F.col("_name").isNotNull() & F.col("birthday").isNotNull()))
    heads = (people.groupBy("_name", "birthday")
             .agg(F.min(F.struct("id", "person_id")).alias("_head"), F.count(F.lit(1)).alias("_people"))
             .where(F.col("_people") > 1))
    return (people.join(heads, ["_name", "birthday"]).where(F.col("person_id") != F.col("_head.person_id"))
            .select("id", "person_id", F.col("_head.id").alias("surviving_id"),
                    F.col("_head.person_id").alias("surviving_person_id")))


def repoint_persons(rows: DataFrame, merges: DataFrame) -> DataFrame:
    """``rows`` with each merged person_id replaced by the surviving one."""
    return (rows.join(merges.select("person_id", "surviving_person_id"), "person_id", "left")
            .withColumn("person_id", F.coalesce("surviving_person_id", "person_id")).select(*rows.columns))


# table -> (its key, the texts that name a record, the table that refers to it, and by which column)
GROUPS = {
    "genres": ("id", ["name"], "film_genres", "genre_id"),
    "collections": ("collection_id", ["name"], "film_collections", "collection_id"),
    "award_categories": ("event_id", ["event_name", "event_award_name", "category"], "nominations", "award_id"),
}


def group_merges(records: DataFrame, key: str, texts: list[str]) -> DataFrame:
    """Each record that repeats the texts of an earlier one: id, record_key and surviving_key.

    Texts are compared without surrounding white space and ignoring case; a record that lacks one never merges.
    Of records that share a key, only the one with the smallest id takes part.
    """
    names = [f"_t{i}" for i in range(len(texts))]
    folded = [trim_fold(text).alias(name) for text, name in zip(texts, names)]
    firsts = checkpoint(records.where(F.col(key).isNotNull()).groupBy(F.col(key).alias("record_key"))
                        .agg(F.min(F.struct("id", *folded)).alias("_r")).select("record_key", "_r.*").dropna(subset=names))
    heads = (firsts.groupBy(*names).agg(F.min_by("record_key", "id").alias("surviving_key"), F.count("*").alias("_members"))
             .where(F.col("_members") > 1))
    return (join_lookup(firsts, heads, names, "_members", firsts.count())
            .where(F.col("record_key") != F.col("surviving_key")).select("id", "record_key", "surviving_key"))


def merge_groups(source: TableStore, target: TableStore) -> DataFrame:
    """Write the merged tables and what refers to them; returns each merged record with the rows re-pointed from it."""
    reports = []
    for table, (key, texts, child, column) in GROUPS.items():
        records, rows = source.read(table), source.read(child)
        merges = checkpoint(group_merges(records, key, texts))
        target.overwrite(table, records.join(merges, "id", "left_anti"))
        moved = merges.select(F.col("record_key").alias(column), "surviving_key")
        counts = rows.join(moved, column, "left_semi").groupBy(F.col(column).alias("record_key")).agg(F.count("*").alias("_rows"))
        target.overwrite(child, rows.join(moved, column, "left").withColumn(column, F.coalesce("surviving_key", column)).select(*rows.columns))
        reports.append(merges.join(counts, "record_key", "left").select(
            F.lit(table).alias("table_name"), "id", F.col("record_key").cast("string").alias("record_key"),
            F.col("surviving_key").cast("string").alias("surviving_key"), F.coalesce("_rows", F.lit(0)).alias("repointed")))
    return reduce(DataFrame.unionByName, reports)


# table -> (its key, its name column, the columns that refer to it)
REFERENCES = {
    "persons": ("person_id", "name_local", [("credits", "person_id"), ("nominations", "person_id")]),
    "collections": ("collection_id", "name", [("film_collections", "collection_id")]),
    "award_categories": ("event_id", "event_name", [("nominations", "award_id")]),
}


def keys_in_use(store: TableStore, table: str) -> DataFrame:
    """The distinct keys of ``table`` that some row of the tables referring to it names."""
    key, _, children = REFERENCES[table]
    return reduce(DataFrame.unionByName,
                  [store.read(child).select(F.col(column).alias(key)) for child, column in children]).distinct()


# ---------------------------------------------------------------------------
# Jobs over the delivered tables; the changed tables go to a new store.


def person_dedupe_cascade_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Merge people, re-point what names them, and report each merged person with the rows re-pointed."""
    src, wh = TableStore(spark, source_dir), TableStore(spark, new_run_dir(spark, "person_dedupe"))
    merges = checkpoint(person_merges(src.read("persons")))
    report = merges
    for table in PERSON_CHILDREN:
        rows = src.read(table)
        counts = (rows.join(merges.select("person_id"), "person_id", "left_semi")
                  .groupBy("person_id").agg(F.count(F.lit(1)).alias(table)))
        report = report.join(counts, "person_id", "left").withColumn(table, F.coalesce(table, F.lit(0)))
        wh.overwrite(table, repoint_persons(rows, merges))
    wh.overwrite("persons", src.read("persons").join(merges, "id", "left_anti"))
    return report.select("id", "person_id", "surviving_id", "surviving_person_id", *PERSON_CHILDREN)


def group_dedupe_cascade_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return merge_groups(TableStore(spark, source_dir), TableStore(spark, new_run_dir(spark, "group_dedupe")))


def unused_records_purge_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Delete people, franchises and award categories that nothing refers to; returns the deleted records."""
    src, wh = TableStore(spark, source_dir), TableStore(spark, new_run_dir(spark, "unused_records"))
    deleted = []
    for table, (key, name, _) in REFERENCES.items():
        used = checkpoint(keys_in_use(src, table))
        wh.overwrite(table, src.read(table).join(used, key, "left_semi"))
        deleted.append(src.read(table).join(used, key, "left_anti")
                       .select(F.lit(table).alias("table_name"), "id", F.col(key).alias("record_key"),
                               F.col(name).alias("name")))
    return reduce(DataFrame.unionByName, deleted)
