import uuid

from marquee.plans.awards import award_winner_gross
from marquee.plans.catalog import director_gross
from marquee.plans.revenue import film_gross, monthly_gross
from marquee.session import new_run_dir
from marquee.sources.bucketed import write_bucketed
from marquee.sources.tables import TableStore
from tests.oracle import assert_same_rows, rows_of_spark


def shuffles(df) -> int:
    return df._jdf.queryExecution().executedPlan().toString().count("Exchange ")


def test_reports_do_not_shuffle_bucketed_revenue(spark, sf01):
    src = TableStore(spark, sf01)
    plain = src.read("revenue")
    revenue = write_bucketed(plain, f"revenue_{uuid.uuid4().hex}", new_run_dir(spark, "bucketed"), buckets=8)
    assert shuffles(monthly_gross(revenue)) == 0 < shuffles(monthly_gross(plain))
    assert shuffles(film_gross(revenue)) == 1  # one row per film and country, to sum up films
    assert_same_rows(rows_of_spark(monthly_gross(revenue)), rows_of_spark(monthly_gross(plain)))
    nominations, credits, persons = (src.read(table) for table in ("nominations", "credits", "persons"))
    for report in (lambda rows: award_winner_gross(nominations, rows), lambda rows: director_gross(rows, credits, persons)):
        assert shuffles(report(revenue)) == shuffles(report(plain)) - 1
        assert_same_rows(rows_of_spark(report(revenue)), rows_of_spark(report(plain)))
