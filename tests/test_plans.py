"""Plan shape: pruned scans, no Python in the plan, no nested loops, no single-task windows."""

import datetime as dt

import pytest

from marquee.plans import awards as aw
from marquee.plans import catalog as cat
from marquee.plans import quality as q
from marquee.plans import revenue as rv
from marquee.sources.tables import TableStore

PYTHON_NODES = ["BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas", "PythonUDF"]


def plan_of(df):
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.fixture(scope="module")
def store(spark, data_root):
    return TableStore(spark, f"{data_root}/sf0.01")


def frames(spark, store):
    rev = store.read("revenue")
    keyed, _, _ = aw.prepare_staging(aw._raw(spark, store.root), store.read("award_categories"))
    return {
        "monthly_gross": rv.monthly_gross(rev),
        "monthly_gross_compat": rv.monthly_gross_compat(rev),
        "seasonal": rv.seasonal_gross_5_years(rev, dt.date(2024, 6, 30)),
        "drops": rv.gross_counter_drops(rev),
        "duplicates": rv.revenue_duplicate_reports(rev),
        "cards": cat.film_cards_from(store),
        "film_nominations": aw.new_film_nominations(keyed, store.read("details"), store.read("nominations")),
        "person_nominations": aw.new_person_nominations(keyed, store.read("details"), store.read("credits"),
                                                        store.read("persons"), store.read("nominations")),
        "integrity": q.integrity_report(store),
    }


def test_no_python_and_no_nested_loops(spark, store):
    for name, df in frames(spark, store).items():
        plan = plan_of(df)
        assert not any(node in plan for node in PYTHON_NODES), name
        assert "NestedLoopJoin" not in plan and "CartesianProduct" not in plan, name


def test_revenue_windows_are_clustered_and_scans_pruned(spark, store):
    rev = store.read("revenue")
    for df in [rv.monthly_gross(rev), rv.monthly_gross_compat(rev), rv.gross_counter_drops(rev)]:
        plan = df._jdf.queryExecution().executedPlan().toString()
        assert "SinglePartition" not in plan
        assert "hashpartitioning(film_id" in plan
    plan = plan_of(rv.monthly_gross(rev))
    read_schema = plan[plan.index("ReadSchema"):].split("\n")[0]
    for unused in ["city", "date_comment", "screens", "viewers", "created_at"]:
        assert unused not in read_schema


def test_genres_broadcast_only_under_the_size_threshold(spark, store):
    def plan():
        df = cat.genre_lists(store.read("film_genres"), store.read("genres"))
        df.write.format("noop").mode("overwrite").save()
        return plan_of(df)

    assert "BroadcastHashJoin" in plan()
    old = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        assert "BroadcastHashJoin" not in plan()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", old)
