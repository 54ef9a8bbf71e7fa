"""Property tests on small invented inputs."""

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from marquee import schemas
from marquee.operators.keys import assign_ids
from marquee.plans.revenue import monthly_gross
from marquee.sources.tables import conform_to_schema

SETTINGS = settings(max_examples=8, deadline=None, suppress_health_check=list(HealthCheck))


@SETTINGS
@given(st.lists(st.tuples(st.integers(2016, 2023), st.integers(0, 53), st.integers(0, 1000)),
                min_size=1, max_size=40))
def test_non_falling_counter_sums_to_final_value(spark, reports):
    # Sort invented reports in calendar order and give them a rising counter.
    reports = sorted(reports, key=lambda r: (r[0], r[1]))
    total, rows = 0, []
    for i, (year, week, amount) in enumerate(reports):
        total += amount
        rows.append((i, "ff00000001", "AA", year, week, amount, total))
    df = conform_to_schema(spark.createDataFrame(
        rows, "id long, film_id string, country string, year int, week int, gross_profit long, "
              "gross_up_to_date long"), schemas.REVENUE)
    got = sum(r["monthly_gross"] for r in monthly_gross(df).collect())
    assert got == total


@SETTINGS
@given(st.lists(st.integers(-1000, 1000), min_size=1, max_size=200, unique=True), st.integers(1, 9))
def test_ids_are_dense_in_order_for_any_partitioning(spark, values, parts):
    df = spark.createDataFrame([(v,) for v in values], "v long").repartition(parts)
    got = {r["v"]: r["id"] for r in assign_ids(df, ["v"], start=10, num_partitions=parts).collect()}
    assert got == {v: 11 + i for i, v in enumerate(sorted(values))}


def test_search_title_subset_of_all_fields(spark, data_root):
    from marquee.plans import catalog as cat
    from marquee.sources.tables import TableStore

    cards = cat.film_cards_from(TableStore(spark, f"{data_root}/sf0.01"))
    for text in ["a", "о", "19", "%", "_", ", ", " мин", ""]:
        title = {r[0] for r in cat.search_by_title(cards, text).select("film_id").collect()}
        every = {r[0] for r in cat.search_all_fields(cards, text).select("film_id").collect()}
        assert title <= every
    assert cat.search_all_fields(cards, None).count() == 0
    assert cards.where(F.col("runtime").isNotNull()).count() > 0


@SETTINGS
@given(st.lists(st.tuples(st.sampled_from(["Ann Lee", " ann lee", "ANN LEE ", "Bo", "bo", "Дина", " ДИНА", None]),
                          st.sampled_from([None, 1, 2])), min_size=1, max_size=30))
def test_duplicate_persons_match_brute_force(spark, people):
    import datetime as dt

    # Invented people: a few names in case and space variants, some birthdays missing.
    rows = [(i + 1, f"pp{i + 1:08d}", name, None if day is None else dt.date(1980, 1, day))
            for i, (name, day) in enumerate(people)]
    df = conform_to_schema(spark.createDataFrame(rows, "id long, person_id string, name_local string, birthday date"),
                           schemas.PERSONS)
    groups = {}
    for pid, person_id, name, day in rows:
        if name is not None and day is not None:
            groups.setdefault((name.strip(" ").lower(), day), []).append((pid, person_id))
    expected = set()
    for members in groups.values():
        head = min(members)
        expected |= {(head[0], m[0], head[1], m[1]) for m in members if m != head}
    from marquee.plans.catalog import person_duplicate_links

    got = [tuple(r) for r in person_duplicate_links(df).collect()]
    assert len(got) == len(set(got))
    assert set(got) == expected
