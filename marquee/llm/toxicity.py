"""Toxicity scores from FTRL-proximal logistic regression on hashed word n-grams and skip-grams.

A text's features are the distinct words, word pairs, and pairs with one word between, each
hashed to one of 2**20 places; whether a feature occurs counts, not how often. Words are runs of
letters in lower case, so marks around an insult do not hide it.

The model learns in one process from at most `TRAIN_ROWS` labelled texts (those with the smallest
id hashes; the features are computed by Spark tasks). FTRL gives each weight its own rate and
drives most of them to zero by its L1 term. What is left, some hundred weights, is broadcast, and
every text is scored where it lies.

Defined results: a null or empty text has no features and gets the score of the bias alone;
without usable labels all scores are 0; repeated rows get equal scores; an empty table gives an
empty result. Columns other than id and text play no part in a score.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee.llm import words as w

BITS = 20
TRAIN_ROWS = 12_000
_LETTER = np.zeros(256, dtype=bool)
_LETTER[[*range(65, 91), *range(97, 123), *range(128, 256)]] = True


def _words(data: np.ndarray, offsets: np.ndarray) -> w.Words:
    """Runs of ASCII letters and of bytes of other characters."""
    plain = np.where(_LETTER[data], data, np.uint8(0x20))
    return w.cut(plain, offsets)


def features(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each feature that occurs: the text's number and the feature's place. May repeat."""
    found = _words(data, offsets)
    hashes, text = found.hashes(lower=True), found.texts()
    places, texts = [hashes], [text]
    for step in (1, 2):
        if len(hashes) > step:
            same = text[step:] == text[:-step]
            places.append(w.mix(hashes[:-step] * np.uint64(2 * step + 1) + hashes[step:])[same])
            texts.append(text[step:][same])
    return np.concatenate(texts), (np.concatenate(places) >> np.uint64(64 - BITS)).astype(np.int64)


class FTRL:
    """Logistic regression with per-coordinate rates and L1 sparsity, on sets of features."""

    def __init__(self, bits: int = BITS, alpha: float = 1.0, beta: float = 1.0, l1: float = 10.0, l2: float = 1.0):
        self.z, self.n = np.zeros((1 << bits) + 1), np.zeros((1 << bits) + 1)
        self.alpha, self.beta, self.l1, self.l2 = alpha, beta, l1, l2

    def weights(self, places: np.ndarray) -> np.ndarray:
        z = self.z[places]
        return np.where(np.abs(z) <= self.l1, 0.0, -(z - np.sign(z) * self.l1) / ((self.beta + np.sqrt(self.n[places])) / self.alpha + self.l2))

    def learn(self, places: np.ndarray, label: int) -> None:
        """One step on one text; the last place is the bias."""
        weights = self.weights(places)
        gradient = 1 / (1 + np.exp(-np.clip(weights.sum(), -35, 35))) - label
        n = self.n[places]
        self.z[places] += gradient - (np.sqrt(n + gradient * gradient) - np.sqrt(n)) / self.alpha * weights
        self.n[places] = n + gradient * gradient


def _feature_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch, data, offsets in w.slices(batches, "body"):
        text, place = features(data, offsets)
        both = np.unique((text << BITS) + place)
        cuts = np.searchsorted(both >> BITS, np.arange(batch.num_rows + 1))
        own = (both & ((1 << BITS) - 1)).astype("<u4")
        yield pa.RecordBatch.from_arrays([batch.column("label"), pa.array([own[a:b].tobytes() for a, b in zip(cuts, cuts[1:])], pa.binary())], ["label", "places"])


def train(texts: DataFrame, labels: DataFrame, rows: int = TRAIN_ROWS, passes: int = 6) -> tuple[np.ndarray, np.ndarray, float]:
    """Places and values of the weights that are not zero, and the bias.

    `texts` has id and body, `labels` has id and label (0 or 1). At most `rows` labelled texts are used.
    """
    chosen = (labels.where("id IS NOT NULL AND label IS NOT NULL").groupBy("id").agg(F.max("label").alias("label"))
              .orderBy(F.xxhash64("id"), "id").limit(rows))
    found = texts.join(F.broadcast(chosen), "id").select("id", "label", "body").mapInArrow(_feature_rows, "label int, places binary").collect()
    model, bias = FTRL(), 1 << BITS
    examples = [(np.append(np.frombuffer(row.places, dtype="<u4").astype(np.int64), bias), row.label) for row in found]
    examples.sort(key=lambda x: (len(x[0]), x[1], x[0][:8].tolist()))  # Spark returns rows in any order
    order = np.random.default_rng(7)
    for _ in range(passes):
        for number in order.permutation(len(examples)):
            model.learn(*examples[number])
    weights = model.weights(np.arange(bias + 1))
    places = np.flatnonzero(weights[:-1])
    return places, weights[places], float(weights[-1]) if examples else -np.inf


def score(docs: DataFrame, model: tuple[np.ndarray, np.ndarray, float], id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Every row's id and score, from 0 to 1."""
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def scores(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        places, values, bias = shared.value
        weights = np.zeros(1 << BITS)
        weights[places] = values
        for batch, data, offsets in w.slices(batches, "body"):
            text, place = features(data, offsets)
            heavy = weights[place] != 0
            both = np.unique((text[heavy] << BITS) + place[heavy])
            total = bias + np.bincount(both >> BITS, weights=weights[both & ((1 << BITS) - 1)], minlength=batch.num_rows)
            yield pa.RecordBatch.from_arrays([batch.column("id"), pa.array(1 / (1 + np.exp(-np.clip(total, -700, 700))))], ["id", "score"])

    kind = docs.schema[id_col].dataType.simpleString()
    return docs.select(F.col(id_col).alias("id"), F.coalesce(F.col(text_col), F.lit("")).alias("body")).mapInArrow(scores, f"id {kind}, score double").withColumnRenamed("id", id_col)


def _held_out() -> Column:
    return F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0, F.lit(False))


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """A toxicity score for every document; ids whose crc32 is a multiple of 5 are held out from learning."""
    docs = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text")
    labels = spark.read.parquet(f"{folder}/labels.parquet").where(~_held_out()).select(F.col("doc_id").alias("id"), F.col("toxic").alias("label"))
    texts = docs.select(F.col("doc_id").alias("id"), F.coalesce("text", F.lit("")).alias("body"))
    return score(docs, train(texts, labels)).select(
        "doc_id", _held_out().alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))
