"""Language identification by a byte convolutional network.

A text is read as its UTF-8 bytes in windows of `WINDOW` bytes, all of them, so long texts count in
full. In each window, filters of 2, 3 and 4 bytes slide over the bytes; the strongest answer of each
filter (max pooling) goes to a softmax over the languages. A text's scores are the mean of its
windows' log scores, each counted by its bytes.

The network is trained in numpy in one process, on at most `TRAIN_ROWS` labelled texts (those with the
smallest id hashes) and at most `TRAIN_WINDOWS` windows spread over each of them. A filter has a weight
for each byte at each place, so its answer is a sum of table entries; for scoring, the tables of
neighbouring bytes are joined to tables of byte pairs, which halves the look-ups.

Defined results: a null text, and one without a letter, is `und` with score 0; repeated rows get equal
results; an empty table gives an empty result. Columns other than the text play no part in a prediction.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee.llm import words as w

WINDOW = 256
WIDTHS = (2, 3, 4)
FILTERS = 8
TRAIN_ROWS = 2_000
TRAIN_WINDOWS = 3
_LEAST = 16


def windows(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Rows of `WINDOW` bytes, zeros behind a text's end, and each row's text."""
    lengths = np.diff(offsets)
    counts = -(-lengths // WINDOW)
    text = np.repeat(np.arange(len(lengths)), counts)
    starts = offsets[:-1][text] + WINDOW * (np.arange(len(text)) - np.repeat(np.cumsum(counts) - counts, counts))
    padded = np.r_[data, np.zeros(WINDOW, np.uint8)]
    rows = np.lib.stride_tricks.sliding_window_view(padded, WINDOW)[starts].copy()
    rows[np.arange(WINDOW) >= (offsets[1:][text] - starts)[:, None]] = 0
    return rows, text


class ByteNetwork:
    """Filters as tables [place in the filter, byte, filter]; dense weights [filters, languages]."""

    def __init__(self, languages: list[str], seed: int = 5):
        random = np.random.default_rng(seed)
        self.languages = languages
        self.tables = [random.normal(0, 0.3, (width, 256, FILTERS)).astype(np.float32) for width in WIDTHS]
        self.dense = random.normal(0, 0.1, (FILTERS * len(WIDTHS), len(languages))).astype(np.float32)
        self.bias = np.zeros(len(languages), dtype=np.float32)

    def _pooled(self, rows: np.ndarray) -> tuple[np.ndarray, list[np.ndarray]]:
        """Each filter's strongest answer in each row, and where it is."""
        values, places = [], []
        for table in self.tables:
            span = WINDOW - len(table) + 1
            answers = sum(part[rows[:, place:place + span]] for place, part in enumerate(table))
            where = answers.argmax(axis=1)
            places.append(where)
            values.append(np.take_along_axis(answers, where[:, None], axis=1)[:, 0])
        return np.concatenate(values, axis=1), places

    def train(self, rows: np.ndarray, labels: np.ndarray, passes: int = 12, batch: int = 64, rate: float = 0.01, seed: int = 6) -> None:
        """Adam on the cross-entropy of the windows."""
        random = np.random.default_rng(seed)
        weights = [*self.tables, self.dense, self.bias]
        first, second = [np.zeros_like(x) for x in weights], [np.zeros_like(x) for x in weights]
        step = 0
        for _ in range(passes):
            order = random.permutation(len(rows))
            for begin in range(0, len(order), batch):
                own = order[begin:begin + batch]
                pooled, places = self._pooled(rows[own])
                hidden = np.maximum(pooled, 0)
                error = _softmax(hidden @ self.dense + self.bias)
                error[np.arange(len(own)), labels[own]] -= 1
                error /= len(own)
                back = (error @ self.dense.T) * (pooled > 0)
                gradients = []
                for number, table in enumerate(self.tables):
                    gradient = np.zeros_like(table)
                    part = back[:, number * FILTERS:(number + 1) * FILTERS]
                    for place in range(len(table)):
                        bytes_ = np.take_along_axis(rows[own], places[number] + place, axis=1)
                        np.add.at(gradient[place], (bytes_, np.arange(FILTERS)), part)
                    gradients.append(gradient)
                step += 1
                for weight, gradient, m, v in zip(weights, [*gradients, hidden.T @ error, error.sum(axis=0)], first, second):
                    m += 0.1 * (gradient - m)
                    v += 0.001 * (gradient * gradient - v)
                    weight -= rate * (m / (1 - 0.9**step)) / (np.sqrt(v / (1 - 0.999**step)) + 1e-8)

    def pair_tables(self) -> list[list[np.ndarray]]:
        """For each width: one table for each pair of bytes, and one for a single byte if the width is odd."""
        out = []
        for table in self.tables:
            parts = [(table[i][None, :, :] + table[i + 1][:, None, :]).reshape(65536, FILTERS) for i in range(0, len(table) - 1, 2)]
            out.append(parts + ([table[-1]] if len(table) % 2 else []))
        return out

    def log_scores(self, rows: np.ndarray, tables: list[list[np.ndarray]]) -> np.ndarray:
        """Log probabilities of the languages for each row."""
        pairs = rows[:, :-1].astype(np.uint16) | (rows[:, 1:].astype(np.uint16) << 8)
        pooled = []
        for width, parts in zip(WIDTHS, tables):
            span = WINDOW - width + 1
            answers = parts[0].take(pairs[:, :span], axis=0)
            if len(parts) > 1:
                answers += parts[1].take((rows if width % 2 else pairs)[:, 2:2 + span], axis=0)
            pooled.append(answers.max(axis=1))
        return np.log(_softmax(np.maximum(np.concatenate(pooled, axis=1), 0) @ self.dense + self.bias) + 1e-9)


def _softmax(x: np.ndarray) -> np.ndarray:
    x = np.exp(x - x.max(axis=1, keepdims=True))
    return x / x.sum(axis=1, keepdims=True)


def _sample(most: int):
    """A few windows of each text, spread evenly over it."""
    def sample(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, data, offsets in w.slices(batches, "body"):
            rows, text = windows(data, offsets)
            first = np.searchsorted(text, np.arange(batch.num_rows + 1))
            count = np.diff(first)
            taken = np.minimum(count, most)
            own = np.repeat(np.arange(batch.num_rows), taken)
            rank = np.arange(len(own)) - np.repeat(np.cumsum(taken) - taken, taken)
            chosen = first[:-1][own] + rank * count[own] // taken[own]
            yield pa.RecordBatch.from_arrays([batch.column("lang").take(pa.array(own)), pa.array([x.tobytes() for x in rows[chosen]], pa.binary())], ["lang", "bytes"])

    return sample


def train(texts: DataFrame, rows: int = TRAIN_ROWS, per_text: int = TRAIN_WINDOWS) -> ByteNetwork:
    """A network for the languages in `texts` (id, lang, body), from at most `rows` of them."""
    labelled = texts.where("id IS NOT NULL AND lang IS NOT NULL")
    chosen = labelled.select("id").distinct().orderBy(F.xxhash64("id"), "id").limit(rows)
    found = labelled.join(F.broadcast(chosen), "id").select("lang", "body").mapInArrow(_sample(per_text), "lang string, bytes binary").collect()
    found = sorted((row.lang, bytes(row.bytes)) for row in found)  # Spark returns rows in any order
    languages = sorted({lang for lang, _ in found})
    network = ByteNetwork(languages)
    if len(languages) > 1:
        network.train(np.frombuffer(b"".join(x for _, x in found), dtype=np.uint8).reshape(-1, WINDOW), np.array([languages.index(lang) for lang, _ in found]))
    return network


def predict(docs: DataFrame, network: ByteNetwork, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Every row's id, `lang_pred` and `score`."""
    shared = docs.sparkSession.sparkContext.broadcast(network)

    def languages(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        network = shared.value
        names, tables = np.array([*network.languages, "und"], dtype=object), network.pair_tables()
        for batch, data, offsets in w.slices(batches, "body", 1 << 20):
            rows, text = windows(data, offsets)
            if not network.languages:
                best, score = np.full(batch.num_rows, -1), np.zeros(batch.num_rows)
            else:
                logs = np.concatenate([network.log_scores(rows[i:i + _LEAST], tables) for i in range(0, len(rows), _LEAST)] or [np.zeros((0, len(network.languages)))])
                weight = (rows != 0).sum(axis=1)
                total = np.stack([np.bincount(text, weights=column * weight, minlength=batch.num_rows) for column in logs.T], axis=1)
                scores = _softmax(total / np.maximum(np.diff(offsets), 1)[:, None])
                best, score = scores.argmax(axis=1), scores.max(axis=1)
                letters = batch.column("letters").to_numpy(zero_copy_only=False)
                best, score = np.where(letters, best, -1), np.where(letters, score, 0.0)
            yield pa.RecordBatch.from_arrays([batch.column("id"), pa.array(names[best], pa.string()), pa.array(score)], ["id", "lang_pred", "score"])

    kind = docs.schema[id_col].dataType.simpleString()
    body = F.coalesce(F.col(text_col), F.lit(""))
    found = docs.select(F.col(id_col).alias("id"), body.alias("body"), body.rlike(r"\p{L}").alias("letters")).mapInArrow(languages, f"id {kind}, lang_pred string, score double")
    return found.withColumnRenamed("id", id_col)


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The language of every document; ids whose crc32 leaves 1 when divided by 3 are held out from learning."""
    docs = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text", "lang")
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 3 == 1, F.lit(False))
    texts = docs.where(~held_out).select(F.col("doc_id").alias("id"), "lang", F.coalesce("text", F.lit("")).alias("body"))
    return predict(docs.select("doc_id", "text"), train(texts)).select("doc_id", held_out.alias("held_out"), "lang_pred", "score")
