"""Merging film and person records that are one through different keys.

Two records may share a title, a third may share only a title reference with one of them; all
three are the same film. Records with a common key are linked to the first of them, links are followed
to the end, and each group keeps its earliest record. What refers to the others is
re-pointed.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee import schemas
from marquee.functions.text import trim_fold
from marquee.operators.components import connected_components
from marquee.operators.materialize import checkpoint
from marquee.operators.skew import join_lookup
from marquee.session import new_run_dir
from marquee.sources.tables import TableStore

# table -> (its key, the tables that refer to it by a column of that name)
CHILDREN = {"films": ("film_id", schemas.FILM_CHILDREN), "persons": ("person_id", ["credits", "nominations"])}


def _key(kind: str, *parts: Column) -> Column:
    """A key of several parts; NULL if one of them is."""
    texts = [part.cast("string") for part in parts]
    return F.when(reduce(Column.__and__, [text.isNotNull() for text in texts]), F.array(F.lit(kind), *texts))


def _reference(column: str = "imdb_reference") -> Column:
    return F.nullif(trim_fold(column), F.lit(""))


def film_record_keys(films: DataFrame, details: DataFrame) -> DataFrame:
    """id and each key of a film record: its film_id, its title with year and runtime, and its title references."""
    own = films.select("id", F.explode(F.array(_key("film_id", F.col("film_id")), _key("title", trim_fold("original_name"), F.col("year"), F.col("runtime_min")))).alias("key"))
    references = films.select("id", "film_id").join(details.select("film_id", _key("reference", _reference()).alias("key")), "film_id").select("id", "key")
    return own.unionByName(references).where(F.col("key").isNotNull()).distinct()


def person_record_keys(persons: DataFrame) -> DataFrame:
    """id and each key of a person record: its person_id, its name with birthday, and its reference."""
    keys = F.array(_key("person_id", F.col("person_id")), _key("name", trim_fold("name_local"), F.col("birthday")), _key("reference", _reference()))
    return persons.select("id", F.explode(keys).alias("key")).where(F.col("key").isNotNull()).distinct()


def record_merges(records: DataFrame, keys: DataFrame, key_col: str) -> DataFrame:
    """Each record that is not the earliest of its group, with the earliest: id, record_key, surviving_id, surviving_key."""
    keys = checkpoint(keys)
    firsts = keys.groupBy("key").agg(F.min("id").alias("first"), F.count("*").alias("members")).where("members > 1")
    links = join_lookup(keys, firsts, ["key"], "members", keys.count()).select("id", "first")
    groups = checkpoint(connected_components(links).join(records.select(F.col("id").alias("node"), F.col(key_col).alias("record_key")), "node"))
    survivors = (groups.groupBy("component").agg(F.min_by("record_key", "node").alias("surviving_key"), F.count("*").alias("members")))
    return (join_lookup(groups, survivors, ["component"], "members", groups.count()).where("node <> component")
            .select(F.col("node").alias("id"), "record_key", F.col("component").alias("surviving_id"), "surviving_key"))


def repoint(rows: DataFrame, key_col: str, merges: DataFrame) -> DataFrame:
    """``rows`` with the keys of merged records replaced by those of the surviving ones."""
    moved = merges.where("record_key <> surviving_key").select(F.col("record_key").alias(key_col), "surviving_key").distinct()
    return rows.join(moved, key_col, "left").withColumn(key_col, F.coalesce("surviving_key", key_col)).select(*rows.columns)


def merge_records(source: TableStore, target: TableStore) -> DataFrame:
    """Write all tables of films and persons with merged records, and return one row for each merged record."""
    films, persons, details = source.read("films"), source.read("persons"), source.read("details")
    found = {"films": record_merges(films, film_record_keys(films, details), "film_id"), "persons": record_merges(persons, person_record_keys(persons), "person_id")}
    found = {table: checkpoint(merges) for table, merges in found.items()}
    reports = []
    for table, merges in found.items():
        key_col, children = CHILDREN[table]
        target.overwrite(table, source.read(table).join(merges, "id", "left_anti"))
        named = reduce(DataFrame.unionByName, [source.read_declared(child).select(F.col(key_col).alias("record_key")) for child in children])
        counts = named.join(merges, "record_key", "left_semi").groupBy("record_key").agg(F.count("*").alias("n"))
        reports.append(merges.join(counts, "record_key", "left").select(
            F.lit(table).alias("table_name"), "id", "record_key", "surviving_id", "surviving_key", F.coalesce("n", F.lit(0)).alias("referencing_rows")))
    for child in schemas.FILM_CHILDREN:
        rows = repoint(source.read_declared(child), "film_id", found["films"])
        if child in CHILDREN["persons"][1]:
            rows = repoint(rows, "person_id", found["persons"])
        target.overwrite(child, rows)
    return reports[0].unionByName(reports[1])


def record_identity_merge_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return merge_records(TableStore(spark, source_dir), TableStore(spark, new_run_dir(spark, "record_identity")))
