"""From raw documents to packed training sequences.

Each stage works on all rows that the stage before it kept, written as Parquet and read
again, so a lost executor never repeats an earlier stage. All stages but the last return
the columns of `documents`.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee.llm import exact_dedup, jaccard_join, packing, quality_rules, substring_dedup
from marquee.session import new_run_dir


def quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Rejects texts of symbols, of repeated lines or of repeated words; short clean texts stay."""
    rules = ("odd_word_length", "symbol_heavy", "duplicate_lines", "repetitive")
    return quality_rules.keep_good(docs, rules=rules, sample=quality_rules.first_files(docs))


def exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keeps one document of each text."""
    return exact_dedup.keep_one(docs)


def near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keeps one document of each group with a 5-word shingle similarity of 0.8 or more."""
    return jaccard_join.keep_one(docs)


def repeated_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cuts passages of 50 words or more that an earlier document has; drops documents with nothing left."""
    cut = substring_dedup.cut_repeats(docs, size=50).where("n_removed = 0 OR n_removed < n_words").select("row.*")
    return cut.withColumn("n_chars", F.length("text").cast("bigint"))


def packed(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token sequences for training."""
    return packing.pack_documents(docs)


STAGES = [
    ("quality rules", quality),
    ("exact dedup", exact_copies),
    ("near-duplicate groups", near_copies),
    ("substring dedup", repeated_passages),
    ("packing", packed),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The last stage's result for the documents in `sf_dir`."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    folder = new_run_dir(spark, "corpus")
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{number}")
        docs = spark.read.parquet(f"{folder}/{number}")
    return docs
