import pytest

from marquee.plans import market as mk
from marquee.plans import market_sql as sql
from marquee.sources.tables import TableStore
from tests.oracle import assert_same_rows, duck, rows_of_duck, rows_of_spark


def test_top_markets_brute_force(spark, sf01):
    revenue = TableStore(spark, sf01).read("revenue")
    pdf = revenue.select("film_id", "country", "gross_up_to_date").toPandas()
    life = pdf.groupby(["film_id", "country"], dropna=False)["gross_up_to_date"].max().reset_index()
    expected = set()
    for film, grp in life.groupby("film_id"):
        grp = grp.sort_values(["gross_up_to_date", "country"], ascending=[False, True])
        for rank, (_, row) in enumerate(grp.head(3).iterrows(), start=1):
            expected.add((film, rank, row["country"], int(row["gross_up_to_date"])))
    got = {tuple(r) for r in mk.film_top_markets(revenue).collect()}
    assert got == expected


def test_shares_add_up_per_year(spark, sf01):
    df = mk.country_market_share_job(spark, sf01)
    sums = df.groupBy("year").sum("share").collect()
    assert all(abs(r[1] - 1.0) < 1e-9 for r in sums if r[1] is not None)


def test_award_gross_lift_golden(spark):
    import datetime as dt

    # Invented wins and reports: film A wins in 2020 (twice, one a person award)
    # and 2022; film B is only nominated; film C wins but has no dated report.
    nominations = spark.createDataFrame(
        [("A", 2022, "ec1", "Winner", None), ("A", 2020, "ec1", "Winner", None), ("A", 2020, "ec2", "Winner", "p1"),
         ("A", 2020, "ec2", "Nominee", "p2"), ("B", 2020, "ec1", "Nominee", None), ("C", 2021, "ec1", "Winner", None)],
        "film_id string, year int, award_id string, award_result string, person_id string")
    revenue = spark.createDataFrame(
        [("A", "USA", dt.date(2019, 5, 1), 100), ("A", "USA", dt.date(2019, 12, 31), 90),
         ("A", "USA", dt.date(2020, 1, 1), 150), ("A", "USA ", dt.date(2021, 2, 1), 40),
         ("A", "PERU", dt.date(2018, 3, 3), 7), ("B", "USA", dt.date(2019, 1, 1), 5),
         ("C", "USA", None, 9)],
        "film_id string, country string, date date, gross_up_to_date long")
    got = [tuple(r) for r in mk.award_gross_lift(nominations, revenue).collect()]
    # USA: 100 before, 150 lifetime; 'USA ' is its own market: 0 before, 40; PERU: 7 before and lifetime.
    assert got == [("A", 2020, 3, 107, 90, 197, 3, 2)]


def test_opening_week_golden(spark):
    import datetime as dt

    # Invented reports: USA opens on 1 March (a drop inside the week, a NULL-date
    # row, and a later peak); PERU opens and never grows; NIL has a zero counter.
    revenue = spark.createDataFrame(
        [("A", "USA", dt.date(2020, 3, 1), 10), ("A", "USA", dt.date(2020, 3, 7), 40),
         ("A", "USA", dt.date(2020, 3, 7), 35), ("A", "USA", dt.date(2020, 3, 8), 55),
         ("A", "USA", None, 999), ("A", "USA", dt.date(2020, 3, 20), 80),
         ("A", "PERU", dt.date(2021, 1, 1), 5), ("A", "NIL", dt.date(2021, 1, 1), 0)],
        "film_id string, country string, date date, gross_up_to_date long")
    got = {r["country"]: (r["first_date"], r["opening_gross"], r["lifetime_gross"], r["opening_share"])
           for r in mk.opening_week_gross(revenue).collect()}
    assert got == {"USA": (dt.date(2020, 3, 1), 40, 80, 0.5), "PERU": (dt.date(2021, 1, 1), 5, 5, 1.0),
                   "NIL": (dt.date(2021, 1, 1), 0, 0, None)}


def test_market_similarity_golden(spark):
    # Invented grosses: B earns ten times as much as A with each film; C earns the same with all; D shares no film with A.
    rows = [(f"f{n}", country, gross) for n, g in enumerate([10, 20, 50]) for country, gross in (("A", g), ("b ", 10 * g), ("C", 7), ("A", 1))]
    revenue = spark.createDataFrame([*rows, ("f9", "D", 5), ("f9", "B", 0)], "film_id string, country string, gross_up_to_date long")
    found = {(r.country_a, r.country_b): (r.films, r.gross_a, r.gross_b, r.correlation) for r in mk.market_similarity(revenue).collect()}
    assert found.keys() == {("A", "B"), ("A", "C"), ("B", "C")}
    assert found["A", "B"] == (3, 80, 800, pytest.approx(1.0))
    assert found["A", "C"] == (3, 80, 21, None)


CASES = [
    ("market_similarity", mk.market_similarity_job, sql.MARKET_SIMILARITY),
    ("film_top_markets", mk.film_top_markets_job, sql.FILM_TOP_MARKETS),
    ("country_market_share", mk.country_market_share_job, sql.COUNTRY_MARKET_SHARE),
    ("award_gross_lift", mk.award_gross_lift_job, sql.AWARD_GROSS_LIFT),
    ("opening_week_gross", mk.opening_week_gross_job, sql.OPENING_WEEK_GROSS),
    ("weekend_report_share", mk.weekend_report_share_job, sql.WEEKEND_REPORT_SHARE),
]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name,job,oracle", CASES, ids=[c[0] for c in CASES])
def test_against_oracle(spark, data_root, folder, name, job, oracle):
    path = f"{data_root}/{folder}"
    df = job(spark, path)
    assert_same_rows(rows_of_spark(df), rows_of_duck(duck(path), oracle, df.columns))
