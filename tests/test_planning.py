import datetime as dt
import math
from statistics import median

import pytest
from pyspark.sql import functions as F

from marquee.plans import planning as pl
from marquee.plans import planning_sql as sql
from marquee.sources.tables import TableStore
from tests.oracle import assert_same_rows, duck, rows_of_duck, rows_of_spark

REPORTS = "film_id string, country string, year int, week int, gross_profit long, gross_up_to_date long"


def test_payback_adds_up_countries_and_survives_falling_counters(spark):
    # Invented reports: week 2 of 2021 is 12 January. 60 + 45 cover the budget of A in week 4; B never pays back.
    details = spark.createDataFrame([("A", 100, "usd"), ("B", 100, "USD"), ("C", 1, "EUR")],
                                    "film_id string, budget long, budget_currency string")
    revenue = spark.createDataFrame(
        [("A", "UK", 2021, 2, 0, 60), ("A", "Peru", 2021, 3, 0, 30), ("A", "uk ", 2021, 3, 0, 50),
         ("A", "PERU", 2021, 4, 0, 45), ("B", "UK", 2021, 2, 0, 9), ("C", "UK", 2021, 2, 0, 9)], REPORTS)
    got = {r[0]: tuple(r[1:]) for r in pl.budget_payback(details, revenue).collect()}
    assert got == {"A": (100, 105, 1.05, dt.date(2021, 1, 26), 2), "B": (100, 9, 0.09, None, None)}


def test_chart_of_two_weeks(spark):
    # Invented reports: B overtakes A in week 3; C has no gross and is not ranked.
    films = spark.createDataFrame([(1, "A", None, "Noon"), (2, "B", "Tide", "x")],
                                  "id long, film_id string, name string, original_name string")
    revenue = spark.createDataFrame(
        [("A", "UK", 2021, 2, 0, 60), ("B", "uk", 2021, 2, 0, 50), ("A", " UK", 2021, 3, 0, 65),
         ("B", "UK", 2021, 3, 0, 90), ("C", "UK", 2021, 3, 0, 0)], REPORTS)
    got = [tuple(r)[2:] for r in pl.weekly_gross_chart(revenue, films).orderBy("week_date", "rank").collect()]
    assert got == [(1, "A", "Noon", 60, None, 1), (2, "B", "Tide", 50, None, 1),
                   (1, "B", "Tide", 40, 2, 2), (2, "A", "Noon", 5, 1, 2)]


def test_festival_winner_gross_counts_a_film_once(spark):
    # Invented nominations: A wins once and is nominated once at Fest; the category of the last is unknown.
    categories = spark.createDataFrame([(1, "e1", "Fest"), (2, "e2", "Fest")], "id long, event_id string, event_name string")
    nominations = spark.createDataFrame(
        [("A", 2021, "e1", "Winner"), ("A", 2021, "e2", "Nominee"), ("B", 2021, "e1", "Nominee"), ("A", 2021, "e9", None)],
        "film_id string, year int, award_id string, award_result string")
    revenue = spark.createDataFrame([("A", "UK", 2021, 2, 0, 60), ("A", "uk ", 2021, 2, 0, 50), ("A", "Peru", 2021, 2, 0, 1)],
                                    REPORTS)
    got = {r[0]: tuple(r[1:]) for r in pl.festival_winner_gross(nominations, categories, revenue).collect()}
    assert got == {"Fest": (2021, 1, 61, 1, None), None: (2021, 0, None, 1, 61)}


def test_forecast_beats_the_median(spark, data_root):
    s = TableStore(spark, f"{data_root}/sf0.1")
    inputs = pl.forecast_inputs(s.read("revenue"), s.read("films"), s.read("details"), s.read("film_genres"), s.read("credits"))
    rows = pl.gross_forecast(inputs).collect()
    usual = median(r[0] for r in inputs.where(F.col("start_date") < F.lit(pl.FORECAST_FROM)).select("lifetime_gross").collect())

    def error(value):
        return sum(abs(math.log1p(value(r)) - math.log1p(r["lifetime_gross"])) for r in rows) / len(rows)

    assert len(rows) >= 50
    assert error(lambda r: r["predicted_gross"]) <= 0.8 * error(lambda r: usual)


def test_forecast_knows_only_the_first_two_weeks_of_a_film(spark, sf01):
    s = TableStore(spark, sf01)
    others = [s.read(t) for t in ("films", "details", "film_genres", "credits")]
    revenue = s.read("revenue")
    first = pl.forecast_inputs(revenue, *others)
    starts = first.select("film_id", "start_date")
    cut = (revenue.join(starts, "film_id").where(F.datediff("date", "start_date") < pl.FORECAST_DAYS).drop("start_date"))
    columns = ["film_id", "first_gross", *[c for c in pl.FORECAST_INPUTS]]
    assert_same_rows(rows_of_spark(first, columns), rows_of_spark(pl.forecast_inputs(cut, *others), columns))


def test_forecast_without_earlier_films(spark, sf001):
    inputs = pl.forecast_inputs(*[TableStore(spark, sf001).read(t)
                                  for t in ("revenue", "films", "details", "film_genres", "credits")])
    rows = pl.gross_forecast(inputs, since=dt.date(1900, 1, 1)).collect()
    assert rows and all(r["predicted_gross"] >= 0 for r in rows)


CASES = [
    ("festival_winner_gross", pl.festival_winner_gross_job, sql.FESTIVAL_WINNER_GROSS),
    ("budget_payback", pl.budget_payback_job, sql.BUDGET_PAYBACK),
    ("weekly_gross_chart", pl.weekly_gross_chart_job, sql.WEEKLY_GROSS_CHART),
]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name,job,oracle", CASES, ids=[c[0] for c in CASES])
def test_against_oracle(spark, data_root, folder, name, job, oracle):
    path = f"{data_root}/{folder}"
    df = job(spark, path)
    assert_same_rows(rows_of_spark(df), rows_of_duck(duck(path), oracle, df.columns))
