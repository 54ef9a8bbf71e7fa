"""Exact deduplication that withstands hot texts.

Equal texts are merged in three steps, each of which compares whole texts:

1. every task merges its own rows (Spark's partial aggregate);
2. the winners meet by digest. A digest that many rows share is hot: its rows are spread
   over several salts, so no task gets them all;
3. the winners of a hot digest's salts are merged. Other winners are final by then, and
   pass without their text.

The list of hot digests is broadcast; a digest is hot if it has more than one in
`HOT_SHARE` of all rows, so there are fewer than `HOT_SHARE` of them at any input size.

Defined results: null counts as an empty text; of equal texts the row with the largest id
stays (a null id counts as the smallest), and of rows that share that id too, one. An empty
table gives an empty result. Other columns may have any name; they stay with their row.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

HOT_SHARE = 1000
SALTS = 64


def _body(text_col: str) -> Column:
    return F.coalesce(F.col(text_col), F.lit(""))


def _has_repeated_ids(docs: DataFrame, id_col: str) -> bool:
    return not docs.groupBy(F.col(id_col)).count().where("count > 1").isEmpty()


def text_groups(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per distinct text: digest (SHA-256, lowercase hex), keep_id, group_size."""
    rows = docs.select(F.col(id_col).alias("id"), _body(text_col).alias("body"), F.sha2(_body(text_col), 256).alias("digest"))
    total = rows.count()
    hot = (rows.groupBy(F.col("digest").alias("hot")).agg(F.count("*").alias("n"))
           .where((F.col("n") > 1) & (F.col("n") * HOT_SHARE > total)).select("hot"))
    rows = rows.join(F.broadcast(hot), F.col("digest") == F.col("hot"), "left")
    rows = rows.withColumn("salt", F.when(F.col("hot").isNotNull(), F.pmod(F.xxhash64("id"), F.lit(SALTS))))
    winners = rows.groupBy("digest", "salt", "body").agg(F.max("id").alias("keep_id"), F.count("*").alias("size"))
    final = F.col("salt").isNull()
    return (winners
            .groupBy("digest", F.when(final, F.col("keep_id")).alias("alone"), F.when(~final, F.col("body")).alias("shared"))
            .agg(F.max("keep_id").alias("keep_id"), F.sum("size").alias("group_size"))
            .select("digest", "keep_id", "group_size"))


def group_members(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Every row's id, the id that stays, its group's size and digest, and whether it stays."""
    groups = text_groups(docs, id_col, text_col)
    members = docs.select(F.col(id_col).alias("id"), F.sha2(_body(text_col), 256).alias("digest"))
    first = F.lit(True)
    if _has_repeated_ids(docs, id_col):
        members = members.withColumn("copy", F.row_number().over(Window.partitionBy("id", "digest").orderBy("id")))
        first = F.col("copy") == 1
    return members.join(groups, "digest").select(
        F.col("id").alias(id_col), "keep_id", "group_size", (F.col("id").eqNullSafe(F.col("keep_id")) & first).alias("kept"),
        F.col("digest").alias("text_sha256"))


def keep_one(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The rows that stay, unchanged: one for each distinct text."""
    groups = text_groups(docs, id_col, text_col)
    rows = docs.select(F.struct("*").alias("row"), F.col(id_col).alias("id"), F.sha2(_body(text_col), 256).alias("digest"))
    kept = rows.join(groups, (rows.digest == groups.digest) & rows.id.eqNullSafe(groups.keep_id), "left_semi")
    if _has_repeated_ids(docs, id_col):
        kept = kept.dropDuplicates(["id", "digest"])
    return kept.select("row.*")


def document_copies(spark: SparkSession, folder: str) -> DataFrame:
    """For every document, which of its exact copies stays."""
    return group_members(spark.read.parquet(f"{folder}/documents.parquet"))
