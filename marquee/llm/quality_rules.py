"""Quality rules as a short-circuit cascade.

Each rule rejects a text by measures of it. A few rows tell how long a rule takes and how
many texts it rejects; the rules are then applied in the order of rejections per second,
and a text that one rule rejects is not measured for the next ones. The order changes the
time that the filter takes, never its result.

All expressions are Spark SQL functions. A word is a maximal run of characters other than
space, tab, line feed, vertical tab, form feed and carriage return.

Defined results: a null or blank text has no words and fails `too_short`; null ids are kept
as they are; repeated rows are judged one by one and stay repeated; an empty table gives an
empty result. Columns other than the text play no part and may have any name.
"""

from __future__ import annotations

import time
from collections.abc import Callable, Mapping, Sequence
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

SPACES = " \t\n\x0b\f\r"
_POSITION_BITS = 31
_END = 1 << 40


def _words() -> Column:
    trimmed = F.trim("body", F.lit(SPACES))
    return F.when(trimmed == "", F.array().cast("array<string>")).otherwise(F.split(trimmed, "[\\x20\\x09-\\x0D]+"))


def _windows() -> Column:
    """The 3-word windows in the order of their hashes: 33 bits of hash, then the position.

    Both share one long, so a plain sort brings windows with equal hashes together.
    """
    return F.sort_array(F.transform("hashes", lambda x, i: F.shiftleft(
        F.xxhash64(x, F.get("hashes", i + 1), F.get("hashes", i + 2)), _POSITION_BITS).bitwiseOR(i.cast("long"))))


def _equal_hashes() -> Column:
    """The windows whose hash equals that of a neighbour, in the order of their words."""
    def near(x: Column, i: Column) -> Column:
        return F.shiftright(x.bitwiseXOR(F.get("windows", i)), _POSITION_BITS) == 0

    def window(x: Column) -> Column:
        at = x.bitwiseAND(F.lit((1 << _POSITION_BITS) - 1)).cast("int")
        return F.struct(*(F.get("hashes", at + k).alias(f"word{k}") for k in range(3)), at.cast("long").alias("at"))

    return F.sort_array(F.transform(F.filter("windows", lambda x, i: near(x, i + 1) | near(x, i - 1)), window))


def _repeated() -> Column:
    """Where the windows start that have the same three words as a neighbour in `found`."""
    def same(x: Column, i: Column) -> Column:
        other = F.get("found", i)
        return F.coalesce((x["word0"] == other["word0"]) & (x["word1"] == other["word1"]) & (x["word2"] == other["word2"]), F.lit(False))

    return F.sort_array(F.transform(F.filter("found", lambda x, i: same(x, i + 1) | same(x, i - 1)), lambda x: x["at"]))


def _covered() -> Column:
    """The number of words in the 3-word windows at `starts`."""
    later = F.concat(F.slice("starts", F.lit(2), F.greatest(F.size("starts"), F.lit(1))), F.array(F.lit(_END)))
    reach = F.zip_with("starts", later, lambda a, b: F.when(a.isNotNull(), F.least(b - a, F.lit(3))).otherwise(0))
    return F.aggregate(reach, F.lit(0).cast("long"), lambda total, x: total + x)


MEASURES: Mapping[str, Sequence[Callable[[], Mapping[str, Column]]]] = {
    "words": [lambda: {"words": _words()}, lambda: {"n_words": F.size("words").cast("long")}],
    "word_chars": [lambda: {"word_chars": F.length(F.array_join("words", "")).cast("long")}],
    "n_symbols": [lambda: {"n_symbols": (F.length("body") - F.length(F.regexp_replace("body", "[#*$%&|<>]+", ""))).cast("long")}],
    "n_dup_lines": [
        lambda: {"lines": F.filter(F.split("body", "\n"), lambda x: F.trim(x, F.lit(SPACES)) != "")},
        lambda: {"n_lines": F.size("lines").cast("long"), "n_dup_lines": (F.size("lines") - F.size(F.array_distinct("lines"))).cast("long")}],
    "n_repeat_words": [
        lambda: {"hashes": F.transform("words", lambda x: F.xxhash64(x))},
        lambda: {"windows": _windows()},
        lambda: {"found": _equal_hashes()},
        lambda: {"starts": _repeated()},
        lambda: {"n_repeat_words": _covered()}],
    "n_letter_words": [lambda: {"n_letter_words": F.regexp_count("body", F.lit("\\p{L}[^\\x20\\x09-\\x0D]*")).cast("long")}],
    "n_cut_lines": [lambda: {"n_cut_lines": F.size(F.filter("lines", lambda x: F.rtrim(x, F.lit(SPACES)).rlike("(\\.\\.\\.|…)$"))).cast("long")}],
}
"""How to measure the text in `body`: columns to add, step by step. Each step reads those before it.

`n_repeat_words` counts the words in 3-word windows that occur twice or more in the text.
Words are compared by 64-bit hashes. `n_letter_words` counts words with
a letter, `n_cut_lines` lines that end in dots.
"""

RULES: Mapping[str, tuple[Sequence[str], Callable[[], Column]]] = {
    "too_short": (["words"], lambda: F.col("n_words") < 50),
    "odd_word_length": (["words", "word_chars"], lambda: ~F.col("word_chars").between(2 * F.col("n_words"), 20 * F.col("n_words"))),
    "symbol_heavy": (["words", "n_symbols"], lambda: 10 * F.col("n_symbols") > F.col("n_words")),
    "duplicate_lines": (["n_dup_lines"], lambda: 10 * F.col("n_dup_lines") > 3 * F.col("n_lines")),
    "repetitive": (["words", "n_repeat_words"], lambda: 100 * F.col("n_repeat_words") > 50 * F.col("n_words")),
    "few_letters": (["words", "n_letter_words"], lambda: 10 * F.col("n_letter_words") < 8 * F.col("n_words")),
    "cut_lines": (["n_dup_lines", "n_cut_lines"], lambda: (F.col("n_lines") > 2) & (10 * F.col("n_cut_lines") > 3 * F.col("n_lines"))),
}
"""By name: the measures that a rule needs, and when it rejects a text."""


def _held(docs: DataFrame, text_col: str) -> DataFrame:
    """Each row as one column, so that no name of its own clashes with a measure."""
    return docs.select(F.struct("*").alias("row"), F.coalesce(F.col(text_col), F.lit("")).alias("body"))


def _measured(rows: DataFrame, names: Sequence[str], active: Column | None = None) -> DataFrame:
    """Adds the measures that are not there yet; where `active` is false they are null and cost nothing."""
    for name in names:
        for step in MEASURES[name]:
            columns = step()
            if not set(columns) <= set(rows.columns):
                rows = rows.withColumns({k: v if active is None else F.when(active, v) for k, v in columns.items()})
    return rows


def _judged(rows: DataFrame, order: Sequence[str], failed: Column | None = None) -> DataFrame:
    """Adds `failed`: the first rule in this order that rejects the text, or null."""
    rows = rows.withColumn("failed", F.lit(None).cast("string") if failed is None else failed)
    for name in order:
        needs, rejects = RULES[name]
        rows = _measured(rows, needs, F.col("failed").isNull())
        rows = rows.withColumn("failed", F.when(F.col("failed").isNull() & rejects(), F.lit(name)).otherwise(F.col("failed")))
    return rows


def first_files(docs: DataFrame, most: int = 4) -> DataFrame:
    """The rows in the first few files of a Parquet table, to sample it without a look at each file."""
    files = [unquote(file) for file in docs.inputFiles()[:most]]
    return docs.sparkSession.read.schema(docs.schema).parquet(*files) if files else docs


def cascade_order(docs: DataFrame, text_col: str = "text", rules: Sequence[str] = tuple(RULES), sample_rows: int = 1000, known: Sequence[str] = ()) -> list[str]:
    """Rule names by rejections per second on `sample_rows` rows, best first.

    The rows are those that Spark reads first; they steer the order alone. Measures that are `known` cost a rule nothing.
    """
    sample = _measured(_held(docs.select(text_col), text_col).drop("row").limit(sample_rows), known).persist()
    try:
        sample.count()
        worth = {}
        for name in rules:
            began = time.perf_counter()
            rejected = _judged(sample, [name]).agg(F.count("failed")).first()[0]
            worth[name] = rejected / (time.perf_counter() - began)
    finally:
        sample.unpersist()
    return sorted(rules, key=worth.get, reverse=True)


def keep_good(docs: DataFrame, text_col: str = "text", rules: Sequence[str] = tuple(RULES), sample_rows: int = 1000, sample: DataFrame | None = None) -> DataFrame:
    """The rows whose text no rule rejects, unchanged. The order of rules is found on `sample`, or else on `docs`."""
    order = cascade_order(docs if sample is None else sample, text_col, rules, sample_rows)
    # A filter on a row number is not moved below the cascade, where each rule would be written out many times.
    judged = _judged(_held(docs, text_col), order).withColumn("place", F.monotonically_increasing_id())
    return judged.where("failed IS NULL AND place >= 0").select("row.*")


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Measures and verdict for every document.

    `base_failed` marks texts under 50 words and those with over half of their words in
    repeated windows; the cascade judges the others by the remaining rules, and takes the measures
    that are not returned only of texts still standing.
    """
    docs = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text")
    measures = ["words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
    rest = [name for name in RULES if name not in ("too_short", "repetitive")]
    base = (F.col("n_words") < 50) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))
    rows = _measured(_held(docs, "text"), measures).withColumn("base_failed", base)
    rows = _judged(rows, cascade_order(first_files(docs), rules=rest, known=measures), F.when(F.col("base_failed"), F.lit("base")))
    return rows.select("row.doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
                       "base_failed", F.col("failed").isNull().alias("kept"))
