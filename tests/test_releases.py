import datetime as dt

import pytest

from marquee.plans.releases import release_competition, release_competition_job
from marquee.plans.releases_sql import RELEASE_COMPETITION
from tests.oracle import assert_same_rows, duck, rows_of_duck, rows_of_spark


def test_rivals(spark):
    # Invented openings: A and B two weeks apart, C a day later than that from A; D opens in another country.
    revenue = spark.createDataFrame(
        [("A", "USA", dt.date(2020, 3, 1), 2020, 9, 50), ("A", " usa", dt.date(2020, 3, 9), 2020, 10, 90),
         ("B", "USA", dt.date(2020, 3, 15), 2020, 11, 70), ("C", "USA", dt.date(2020, 3, 16), 2020, 11, 70),
         ("D", "PERU", None, 2020, 2, 5)],
        "film_id string, country string, date date, year int, week int, gross_up_to_date long")
    genres = spark.createDataFrame([("A", 1), ("A", 2), ("A", 2), ("B", 1), ("B", 2), ("C", 3), ("C", None)], "film_id string, genre_id long")
    assert {tuple(r) for r in release_competition(revenue, genres).collect()} == {
        ("A", "USA", dt.date(2020, 3, 1), 1, 1, "B", 70), ("B", "USA", dt.date(2020, 3, 15), 2, 1, "A", 90),
        ("C", "USA", dt.date(2020, 3, 16), 1, 0, "B", 70), ("D", "PERU", dt.date(2020, 1, 14), 0, 0, None, None)}


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_equals_all_pairs(spark, data_root, folder):
    path = f"{data_root}/{folder}"
    found = release_competition_job(spark, path)
    assert_same_rows(rows_of_spark(found), rows_of_duck(duck(path), RELEASE_COMPETITION, found.columns))
