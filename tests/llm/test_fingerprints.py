"""Fingerprints against the full sets of shingles, on texts made up for this test."""

from __future__ import annotations

from pyspark.sql import functions as F

from marquee.llm.fingerprints import FEWEST, containment, fingerprint, merge


def prose(seed: int, count: int) -> list[str]:
    return [f"w{(seed * 7919 + i * i * 31 + i) % 50021}" for i in range(count)]


def shares(spark, pairs: list[tuple]) -> list[float]:
    rows = spark.createDataFrame([(n, *pair) for n, pair in enumerate(pairs)], "n int, a string, b string")
    prints = rows.select("n", fingerprint(F.col("a")).alias("a"), fingerprint(F.col("b")).alias("b"))
    return [row.share for row in prints.select("n", containment(F.col("a"), F.col("b")).alias("share")).orderBy("n").collect()]


def test_a_page_is_found_in_a_book(spark):
    book, page = prose(1, 60_000), prose(2, 3000)
    inside = " ".join(book[:30_000] + page + book[30_000:])
    found = shares(spark, [(" ".join(page), inside), (" ".join(page), " ".join(book)), (inside, " ".join(page)), (" ".join(page[:1500] + prose(3, 1500)), inside)])
    assert found[0] > 0.98 and found[1] == 0
    assert abs(found[2] - 3000 / 63_000) < 0.02 and abs(found[3] - 0.5) < 0.15


def test_short_and_odd_texts(spark):
    few = " ".join(prose(4, FEWEST))
    pairs = [(None, ""), ("", "  \n"), ("One Word", "one word"), ("one", "two"), ("", "one"), ("one", ""), (few, few + " more"), (few, few)]
    assert shares(spark, pairs) == [1, 1, 1, 0, 0, 0, 1, 1]


def test_merging_gives_the_fingerprint_of_all_shingles(spark):
    rows = []
    for seed, (count, cut) in enumerate([(9, 2), (20, 10), (400, 30), (9000, 8000), (9000, 3)]):
        text = prose(seed + 5, count)
        rows.append((" ".join(text[: cut + 4]), " ".join(text[cut:]), " ".join(text)))  # four words in common, so no shingle is lost or new
    prints = spark.createDataFrame(rows, "head string, tail string, whole string").select(
        merge(fingerprint(F.col("head")), fingerprint(F.col("tail"))).alias("merged"), fingerprint(F.col("whole")).alias("whole")).collect()
    assert all(row.merged == row.whole and row.whole for row in prints)
