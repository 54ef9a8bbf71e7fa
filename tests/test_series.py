import datetime as dt
import os
import random
from collections import defaultdict

import pytest

from marquee.plans import film_counts, film_counts_sql, series
from marquee.plans.revenue import monthly_gross
from marquee.sources.tables import TableStore
from tests.oracle import assert_same_rows, duck, rows_of_duck, rows_of_spark

REVENUE = "film_id string, country string, year int, week int, date date, gross_profit bigint, gross_up_to_date bigint, created_at timestamp_ntz"


def made_reports(count: int) -> list[tuple]:
    """Reports made up for these tests, many of them late, resent or created together."""
    draw, rows = random.Random(3), []
    for _ in range(count):
        week, year = draw.randrange(0, 54), draw.choice([2019, 2020])
        created = draw.choice([None, dt.datetime(2020, 1, 1) + dt.timedelta(days=draw.randrange(30))])
        rows.append((draw.choice(["f1", "f2", "f3"]), draw.choice(["A", " a "]), year, week, None, draw.randrange(50), draw.randrange(1000), created))
    return rows + rows[:40]


def test_history_gives_the_report_of_any_day(spark):
    revenue = spark.createDataFrame(made_reports(500), REVENUE).cache()
    history = series.monthly_gross_history(revenue).cache()
    for day in (dt.datetime(2019, 1, 1), *(dt.datetime(2020, 1, 1) + dt.timedelta(days=n) for n in (0, 3, 11, 28, 40))):
        known = revenue.where(f"created_at IS NULL OR created_at <= TIMESTAMP_NTZ'{day}'")
        assert sorted(series.monthly_gross_as_of(history, day).collect()) == sorted(monthly_gross(known).collect())
    spans = defaultdict(list)
    for row in history.collect():
        spans[row[:4]].append((row.valid_from or dt.datetime.min, row.valid_to or dt.datetime.max, row.monthly_gross))
    for found in spans.values():
        found.sort()
        assert found[-1][1] == dt.datetime.max
        assert all(a[1] == b[0] and a[2] != b[2] for a, b in zip(found, found[1:]))


def test_history_of_delivered_reports(spark, sf01):
    revenue = TableStore(spark, sf01).read("revenue")
    history = series.monthly_gross_history_job(spark, sf01).cache()
    day = dt.datetime(2020, 6, 15, 12)
    for at, known in ((day, revenue.where(f"created_at IS NULL OR created_at <= TIMESTAMP_NTZ'{day}'")), (dt.datetime(2100, 1, 1), revenue)):
        assert sorted(series.monthly_gross_as_of(history, at).collect()) == sorted(monthly_gross(known).collect())


def nearest(values: list[int]) -> list[float]:
    """The least-squares series that never falls, by its min-max formula."""
    def mean(a, b):
        return sum(values[a:b + 1]) / (b - a + 1)

    return [max(min(mean(a, b) for b in range(at, len(values))) for a in range(at + 1)) for at in range(len(values))]


def test_counters_are_repaired(spark):
    draw = random.Random(8)
    runs = {"sound": [1, 1, 5, 9], "falls": [9, 5, 1], "restated": [10, 50, 90, 40, 60, 95, 95], "one": [7], "noisy": [draw.randrange(100) + 3 * n for n in range(40)]}
    rows = [(film, " a ", 2020, 1, dt.date(2020, 1, 1) + dt.timedelta(days=n), 0, value, None) for film, values in runs.items() for n, value in enumerate(values)]
    found = defaultdict(list)
    for row in sorted(series.gross_counter_repair(spark.createDataFrame(rows + rows[:5], REVENUE)).collect()):
        assert row.country == "A"
        found[row.film_id].append((row.reported, row.repaired))
    for film, values in runs.items():
        assert [reported for reported, _ in found[film]] == values
        assert [repaired for _, repaired in found[film]] == pytest.approx(nearest(values))


def test_delivered_counters_never_fall(spark, sf01):
    rows = sorted(series.gross_counter_repair_job(spark, sf01).collect())
    totals = defaultdict(lambda: [0, 0.0])
    for before, row in zip([None, *rows], rows):
        assert before is None or before[:2] != row[:2] or before.repaired <= row.repaired
        totals[row[:2]][0] += row.reported
        totals[row[:2]][1] += row.repaired
    assert all(repaired == pytest.approx(reported) for reported, repaired in totals.values())


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_film_counts(spark, data_root, folder):
    path = os.path.join(data_root, folder)
    if not os.path.exists(path):
        pytest.skip("no such table folder")
    columns = ["country", "year", "season", "month", "films", "releases"]
    assert_same_rows(rows_of_spark(film_counts.market_film_counts_job(spark, path), columns), rows_of_duck(duck(path), film_counts_sql.MARKET_FILM_COUNTS, columns))
