import datetime as dt

import pytest

from marquee import schemas
from marquee.plans import revenue as rv
from marquee.plans import revenue_sql as sql
from marquee.sources.tables import TableStore, conform_to_schema
from tests.oracle import assert_same_rows, duck, rows_of_duck, rows_of_spark

# Invented reports of one film in three markets, covering every branch of the
# monthly rules (rising, falling, flat, gaps, year end, week 0 and week 53).
GOLDEN = [
    ("AA", 2021, 10, 100, 100), ("AA", 2021, 11, 50, 150), ("AA", 2021, 14, 30, 200),
    ("AA", 2021, 19, 5, 190), ("AA", 2021, 20, 2, 195), ("AA", 2021, 23, 3, 195),
    ("AA", 2021, 32, 4, 210), ("AA", 2021, 49, 10, 230), ("AA", 2022, 2, 6, 240),
    ("BB", 2021, 10, 10, 10), ("BB", 2022, 10, 5, 40),
    ("CC", 2021, 0, 8, 8), ("CC", 2021, 53, 4, 20),
]


def golden_revenue(spark, countries=("AA", "BB", "CC")):
    rows = [(i + 1, "ff00000001", c, y, w, gp, gu) for i, (c, y, w, gp, gu) in enumerate(GOLDEN)
            if c in countries]
    df = spark.createDataFrame(rows, "id long, film_id string, country string, year int, week int, "
                                     "gross_profit long, gross_up_to_date long")
    return conform_to_schema(df, schemas.REVENUE)


def as_dict(df):
    return {(r["country"], r["year"], r["month"]): r["monthly_gross"] for r in df.collect()}


def test_monthly_gross_golden(spark):
    got = as_dict(rv.monthly_gross(golden_revenue(spark)))
    assert got == {
        ("AA", 2021, 3): 150, ("AA", 2021, 4): 50, ("AA", 2021, 5): 7, ("AA", 2021, 6): 0,
        ("AA", 2021, 8): 15, ("AA", 2021, 12): 20, ("AA", 2022, 1): 10,
        ("BB", 2021, 3): 10, ("BB", 2022, 3): 30,
        ("CC", 2020, 12): 8, ("CC", 2022, 1): 12,
    }


def test_monthly_gross_compat_golden(spark):
    got = as_dict(rv.monthly_gross_compat(golden_revenue(spark)))
    assert got == {
        ("AA", 2021, 3): 150, ("AA", 2021, 4): 50, ("AA", 2021, 5): 7, ("AA", 2021, 6): None,
        ("AA", 2021, 8): 210, ("AA", 2021, 12): 230, ("AA", 2022, 1): 240,
        ("BB", 2021, 3): 40,
        ("CC", 2021, None): 8, ("CC", 2021, 1): 20,
    }


def test_seasonal_golden(spark):
    aa = golden_revenue(spark, ("AA",))
    as_of = dt.date(2022, 6, 30)
    default = [tuple(r) for r in rv.seasonal_gross_5_years(aa, as_of).collect()]
    assert default == [("Winter", None, None, None, 20, 10), ("Spring", None, None, None, 207, None),
                       ("Summer", None, None, None, 15, None)]
    compat = [tuple(r) for r in rv.seasonal_gross_5_years_compat(aa, as_of).collect()]
    assert compat == [("Winter", None, None, None, 230, 240), ("Spring", None, None, None, 207, None),
                      ("Summer", None, None, None, 210, None)]


def test_monthly_sum_equals_final_counter_when_rising(spark):
    # A counter that never falls: the monthly figures add up to its final value.
    rows = [(i, "ff00000002", "DD", 2020, w, 10, 10 * (i + 1)) for i, w in enumerate(range(1, 50, 3))]
    df = conform_to_schema(spark.createDataFrame(
        rows, "id long, film_id string, country string, year int, week int, gross_profit long, "
              "gross_up_to_date long"), schemas.REVENUE)
    total = sum(r["monthly_gross"] for r in rv.monthly_gross(df).collect())
    assert total == 10 * len(rows)


CASES = [
    ("monthly_gross", rv.monthly_gross_job, sql.MONTHLY_GROSS),
    ("monthly_gross_compat", rv.monthly_gross_compat_job, sql.MONTHLY_GROSS_COMPAT),
    ("seasonal_gross_5_years", rv.seasonal_gross_5_years_job, sql.SEASONAL_GROSS_5_YEARS),
    ("seasonal_gross_5_years_compat", rv.seasonal_gross_5_years_compat_job, sql.SEASONAL_GROSS_5_YEARS_COMPAT),
    ("revenue_report_dates", rv.revenue_report_dates_job, sql.REVENUE_REPORT_DATES),
    ("country_monthly_gross", rv.country_monthly_gross_job, sql.COUNTRY_MONTHLY_GROSS),
    ("film_monthly_gross", rv.film_monthly_gross_job, sql.FILM_MONTHLY_GROSS),
    ("country_seasonal_gross", rv.country_seasonal_gross_job, sql.COUNTRY_SEASONAL_GROSS),
    ("film_lifetime_gross", rv.film_lifetime_gross_job, sql.FILM_LIFETIME_GROSS),
    ("revenue_calendar_mismatch", rv.revenue_calendar_mismatch_job, sql.REVENUE_CALENDAR_MISMATCH),
    ("gross_counter_drops", rv.gross_counter_drops_job, sql.GROSS_COUNTER_DROPS),
    ("revenue_duplicate_reports", rv.revenue_duplicate_reports_job, sql.REVENUE_DUPLICATE_REPORTS),
    ("revenue_weekdays", rv.revenue_weekdays_job, sql.REVENUE_WEEKDAYS),
    ("country_spelling_variants", rv.country_spelling_variants_job, sql.COUNTRY_SPELLING_VARIANTS),
    ("assign_revenue_ids", rv.assign_revenue_ids_job, sql.ASSIGN_REVENUE_IDS),
]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name,job,oracle", CASES, ids=[c[0] for c in CASES])
def test_against_oracle(spark, data_root, folder, name, job, oracle):
    path = f"{data_root}/{folder}"
    df = job(spark, path)
    cols = df.columns
    assert_same_rows(rows_of_spark(df), rows_of_duck(duck(path), oracle, cols))


def test_seasonal_rows_are_ordered(spark, sf01):
    seasons = [r["season"] for r in rv.seasonal_gross_5_years_job(spark, sf01).collect()]
    order = ["Winter", "Spring", "Summer", "Autumn"]
    assert seasons == [s for s in order if s in seasons]


def test_monthly_plan_scans_revenue_once_without_python(spark, sf01):
    df = rv.seasonal_gross_5_years(TableStore(spark, sf01).read("revenue"), dt.date(2024, 6, 30))
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert plan.count("FileScan parquet") == 1
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan


def test_late_months_turn_the_early_report_into_the_full_one(spark):
    # Invented reports. A: a late report lowers nothing but raises January and so changes February;
    # B: only late reports; C: only early ones.
    early, late = dt.datetime(2021, 1, 1), dt.datetime(2022, 1, 1)
    rows = [("A", 2021, 2, 10, 10, early), ("A", 2021, 6, 15, 25, None), ("A", 2021, 3, 9, 19, late),
            ("A", 2021, 15, 5, 20, early), ("B", 2021, 2, 7, 7, late), ("C", 2021, 2, 3, 3, early)]
    revenue = spark.createDataFrame(
        [(i, film, "UK", *rest) for i, (film, *rest) in enumerate(rows)],
        "id long, film_id string, country string, year int, week int, gross_profit long, gross_up_to_date long, "
        "created_at timestamp_ntz")
    cutoff = dt.datetime(2021, 6, 1)
    changed = rv.monthly_gross_late_months(revenue, cutoff)
    got = {(r["film_id"], r["month"]): (r["before_gross"], r["after_gross"]) for r in changed.collect()}
    assert got == {("A", 1): (10, 19), ("A", 2): (15, 6), ("B", 1): (None, 7)}
    assert changed._jdf.queryExecution().optimizedPlan().toString().count("LogicalRDD") == 1
