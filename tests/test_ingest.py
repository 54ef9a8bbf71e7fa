import datetime as dt

import pytest
from pyspark.sql import functions as F

from marquee import schemas
from marquee.operators import derive
from marquee.operators.keys import KeyOverflowError, assign_keys, max_id
from marquee.operators.mutate import delete_where, update_from, update_where
from marquee.plans import ingest as ing
from marquee.plans import ingest_sql as sql
from marquee.sources.tables import TableStore, conform_to_schema
from tests.oracle import assert_same_rows, duck, rows_of_duck, rows_of_spark


def test_keys_continue_from_stored_max(spark):
    new = spark.createDataFrame([("b",), ("a",)], "name string")
    empty = spark.createDataFrame([], "id long")
    got = [(r["name"], r["key"]) for r in assign_keys(new, ["name"], "ff", start=max_id(empty)).orderBy("id").collect()]
    assert got == [("a", "ff00000001"), ("b", "ff00000002")]
    stored = spark.createDataFrame([(1,), (7,)], "id long")
    one = spark.createDataFrame([("c",)], "name string")
    assert assign_keys(one, ["name"], "ff", start=max_id(stored)).first()["key"] == "ff00000008"
    with pytest.raises(KeyOverflowError):
        assign_keys(one, ["name"], "ff", start=99_999_999)


def test_ids_do_not_depend_on_partitioning(spark):
    df = spark.range(0, 5000).select((F.col("id") * 7919 % 5000).alias("v"))
    a = assign_keys(df.repartition(1), ["v"], "pp", num_partitions=1)
    b = assign_keys(df.repartition(16), ["v"], "pp", num_partitions=16)
    ra = {r["v"]: r["id"] for r in a.collect()}
    rb = {r["v"]: r["id"] for r in b.collect()}
    assert ra == rb and sorted(ra.values()) == list(range(1, 5001))
    assert all(ra[v] == v + 1 for v in ra)


def test_derivations(spark):
    df = spark.sql("SELECT * FROM VALUES (DATE'2021-06-03', 'Monday', CAST(NULL AS INT), CAST(NULL AS INT)),"
                   " (CAST(NULL AS DATE), 'Friday', 2020, 5) AS t(date, day_of_week, year, week)")
    got = [tuple(r) for r in derive.with_day_of_week(df).select("day_of_week").collect()]
    assert got == [("Thursday",), (None,)]
    for as_of, expected in [(dt.date(2021, 1, 1), (2021, 0)), (dt.date(2021, 6, 3), (2021, 22)),
                            (dt.date(2024, 12, 30), (2024, 53))]:
        filled = derive.fill_week(derive.fill_year(df, as_of), as_of).collect()
        assert (filled[0]["year"], filled[0]["week"]) == expected
        assert (filled[1]["year"], filled[1]["week"]) == (2020, 5)
    omitted = derive.apply_defaults(df.select("year"), "revenue").first()["currency"]
    explicit = derive.apply_defaults(df.withColumn("currency", F.lit(None).cast("string")), "revenue")
    assert omitted == "USD" and explicit.first()["currency"] is None


def test_mutations(spark):
    df = spark.createDataFrame([(1, 10), (2, None), (3, 30)], "id long, v int")
    kept = delete_where(df, F.col("v") > 15)
    assert sorted(r["id"] for r in kept.collect()) == [1, 2]
    swapped = update_where(df, F.col("id") == 1, {"id": F.col("v").cast("long"), "v": F.col("id").cast("int")})
    assert sorted(tuple(r) for r in swapped.collect())[-1] == (10, 1)
    lookup = spark.createDataFrame([(3, 99)], "id long, nv int")
    updated = {r["id"]: r["v"] for r in update_from(df, lookup, ["id"], {"v": "nv"}).collect()}
    assert updated == {1: 10, 2: None, 3: 99}


def _films(spark, rows):
    return conform_to_schema(spark.createDataFrame(
        rows, "id long, name string, original_name string, year int, country string, runtime_min int"),
        schemas.FILMS)


def test_films_ingest_rules(spark):
    accepted, rejected = ing.prepare_films(_films(spark, [
        (5, None, "Low Tide", 2020, "UK", 101),
        (3, "Полдень", "Noon", 2021, "Peru", 88),
        (4, "Другой", "NOON", 2021, "Chile", 88),
        (6, "X", None, 2021, "Peru", 88),
        (7, "Y", "Old", 1800, "Peru", 88),
    ]))
    got = [(r["source_id"], r["id"], r["film_id"], r["name"]) for r in accepted.orderBy("id").collect()]
    assert got == [(3, 1, "ff00000001", "Полдень"), (5, 2, "ff00000002", "Low Tide")]
    reasons = {r["source_id"]: r["reason"] for r in rejected.collect()}
    assert reasons == {4: "duplicate_natural_key", 6: "missing:original_name", 7: "year_out_of_range"}


def test_second_film_load_continues_keys_and_rejects_stored_films(spark, tmp_dir):
    wh = TableStore(spark, tmp_dir)
    first = [(1, None, "Noon", 2021, "Peru", 88), (2, None, "Low Tide", 2020, "UK", 101)]
    second = [(1, None, "NOON", 2021, "Peru", 88), (2, None, "Noon", 2022, "Peru", 88), (3, None, "noon", 2022, "UK", 88)]
    ing.load_batch(wh, "films", *ing.prepare_films(_films(spark, first), wh.read_or_empty("films")))
    for expected in (1, 0):
        accepted, rejected = ing.prepare_films(_films(spark, second), wh.read("films"))
        assert rejected.count() == 3 - expected
        assert ing.load_batch(wh, "films", accepted, rejected).count() == expected
    got = [(r["film_id"], r["original_name"], r["year"]) for r in wh.read("films").orderBy("id").collect()]
    assert got == [("ff00000001", "Noon", 2021), ("ff00000002", "Low Tide", 2020), ("ff00000003", "Noon", 2022)]


def test_second_person_load(spark):
    def persons(rows):
        return conform_to_schema(spark.createDataFrame(rows, "id long, name_local string, name_eng string, birthday date"),
                                 schemas.PERSONS)

    born = dt.date(1970, 5, 1)
    stored = persons([(7, "Ana", "Ana", born), (8, "Bo", "Bo", None)])
    accepted, rejected = ing.prepare_persons(persons([(1, "ANA", "Ana", born), (2, "Bo", "Bo", None)]), stored)
    assert [(r["source_id"], r["person_id"]) for r in accepted.collect()] == [(2, "pp00000009")]
    assert [(r["source_id"], r["reason"]) for r in rejected.collect()] == [(1, "duplicate_name_and_birthday")]


def test_only_string_keys_run_out(spark, monkeypatch):
    monkeypatch.setattr(ing, "MAX_KEY_NUMBER", 1)
    films = _films(spark, [(1, None, "A", 2020, "UK", 90), (2, None, "B", 2020, "UK", 90)])
    with pytest.raises(KeyOverflowError):
        ing.prepare_films(films)
    films = films.withColumn("film_id", F.lit("ff00000001"))
    persons = spark.createDataFrame([("pp00000001",)], "person_id string")
    batch = conform_to_schema(spark.createDataFrame([(i, "ff00000001", "pp00000001") for i in (1, 2, 3)],
                                                    "id long, film_id string, person_id string"), schemas.CREDITS)
    accepted, _ = ing.prepare_credits(batch, films, persons, stored=batch)
    assert sorted(r["id"] for r in accepted.collect()) == [4, 5, 6]
    reports = conform_to_schema(spark.createDataFrame([(i, "ff00000001", "UK", 5, 5) for i in (1, 2, 3)],
                                "id long, film_id string, country string, gross_profit long, gross_up_to_date long"),
                                schemas.REVENUE)
    accepted, _ = ing.prepare_revenue(reports, films, dt.datetime(2024, 1, 1), stored=reports)
    assert sorted(r["id"] for r in accepted.collect()) == [4, 5, 6]


def test_revenue_ingest_stamps_and_rejects(spark):
    films = _films(spark, [(1, None, "A", 2020, "UK", 90)]).withColumn("film_id", F.lit("ff00000001"))
    batch = conform_to_schema(spark.createDataFrame(
        [(9, "ff00000001", "UK", None, None, dt.date(2021, 6, 3), 5, 5),
         (8, "ff00000002", "UK", 2021, 3, None, 5, 5),
         (7, "ff00000001", "UK", 2021, 3, None, -1, 5)],
        "id long, film_id string, country string, year int, week int, date date, gross_profit long, "
        "gross_up_to_date long"), schemas.REVENUE)
    now = dt.datetime(2024, 12, 30, 10, 0)
    accepted, rejected = ing.prepare_revenue(batch, films, now)
    row = accepted.first()
    assert (row["source_id"], row["id"], row["year"], row["week"], row["day_of_week"]) == (9, 1, 2024, 53, "Thursday")
    assert row["created_at"] == now and row["updated_at"] == now and row["currency"] is None
    assert sorted(r["reason"] for r in rejected.collect()) == ["negative:gross_profit", "unknown_film"]


def test_large_parents_are_joined_once_and_give_the_new_keys(spark):
    # Invented keys: ff1 and pp1 are stored under new ones, ff9 is unknown.
    films = spark.createDataFrame([("ff1", "ff00000007")], "film_id string, _stored string")
    persons = spark.createDataFrame([("pp1", "pp00000008")], "person_id string, _stored string")
    credits = conform_to_schema(spark.createDataFrame([(1, "ff9", "pp1"), (2, "ff1", "pp1")],
                                                      "id long, film_id string, person_id string"), schemas.CREDITS)
    reports = conform_to_schema(spark.createDataFrame([(1, "ff9", "UK", 5, 5), (2, "ff1", "UK", 5, 5)],
                                "id long, film_id string, country string, gross_profit long, gross_up_to_date long"),
                                schemas.REVENUE)
    limit = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        for accepted, rejected in [ing.prepare_credits(credits, films, persons),
                                   ing.prepare_revenue(reports, films, dt.datetime(2024, 1, 1))]:
            for half in (accepted, rejected):
                assert "hashpartitioning" not in half._jdf.queryExecution().executedPlan().toString()
            assert [(r["source_id"], r["id"], r["film_id"]) for r in accepted.collect()] == [(2, 1, "ff00000007")]
            assert [(r["source_id"], r["film_id"], r["reason"]) for r in rejected.collect()] == [(1, "ff9", "unknown_film")]
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", limit)


def test_corrections_move_updated_at_only_on_change(spark):
    stamp = dt.datetime(2020, 1, 1)
    stored = conform_to_schema(spark.createDataFrame(
        [(1, "UK", dt.date(2021, 6, 3), "Monday", stamp), (2, "USA", dt.date(2021, 6, 4), "Friday", stamp),
         (3, " usa", None, None, stamp)],
        "id long, country string, date date, day_of_week string, updated_at timestamp_ntz"), schemas.REVENUE)
    now = dt.datetime(2024, 1, 1)
    merged = ing.merge_revenue_corrections(stored, ing.country_spelling_corrections(stored), now)
    got = {r["id"]: (r["country"], r["day_of_week"], r["updated_at"]) for r in merged.collect()}
    assert got == {1: ("UK", "Thursday", now), 2: ("USA", "Friday", stamp), 3: ("USA", None, now)}


def test_corrections_rewrite_only_their_years(spark, tmp_dir):
    stamp, now = dt.datetime(2020, 1, 1), dt.datetime(2024, 1, 1)
    wh = TableStore(spark, tmp_dir)
    wh.append("revenue", spark.createDataFrame(
        [(1, "UK", 2020, stamp), (2, "USA", 2021, stamp), (3, " usa\t", 2021, stamp), (4, "peru", None, stamp)],
        "id long, country string, year int, updated_at timestamp_ntz"))

    def files():
        return {r[0] for r in wh.read("revenue").select(F.input_file_name()).distinct().collect()}

    before = files()
    ing.correct_reports(wh, ing.country_spelling_corrections(wh.read("revenue")), now)
    got = {r["id"]: (r["country"], r["updated_at"]) for r in wh.read("revenue").collect()}
    assert got == {1: ("UK", stamp), 2: ("USA", stamp), 3: ("USA", now), 4: ("PERU", now)}
    assert [f.split("/")[-2] for f in before & files()] == ["year=2020"]


def test_merged_films_go_by_record_even_with_a_shared_key(spark, tmp_dir):
    # Invented films: the second repeats the first and has its film_id too.
    films = _films(spark, [(1, None, "Noon", 2021, "Peru", 88), (2, None, "noon", 2021, "Peru", 88)])
    flagged = ing.later_repeats(films.withColumn("film_id", F.lit("ff1")), ing.film_natural_key(), "id")
    assert {r["id"]: r["_repeat"] for r in flagged.collect()} == {1: False, 2: True}


def test_cascade_and_guard(spark):
    films = _films(spark, [(1, None, "Noon", 2021, "Peru", 88), (2, None, "noon", 2021, "Peru", 88),
                           (3, None, "Old", 1800, "Peru", 88), (4, None, "Older", 1700, "Peru", 88)]) \
        .withColumn("film_id", F.concat(F.lit("ff0000000"), F.col("id").cast("string")))
    revenue = conform_to_schema(spark.createDataFrame([(10, "ff00000002"), (11, "ff00000003")],
                                                      "id long, film_id string"), schemas.REVENUE)
    mapping = ing.film_key_mapping(films)
    assert [tuple(r) for r in mapping.collect()] == [("ff00000002", "ff00000001")]
    moved = {r["id"]: r["film_id"] for r in ing.cascade_film_keys(revenue, mapping).collect()}
    assert moved == {10: "ff00000001", 11: "ff00000003"}
    guard = {r["id"]: (r["blocked"], r["referencing_rows"]) for r in
             ing.guard_deletions(ing.delete_requests(films), {"revenue": revenue}).collect()}
    assert guard == {3: (True, 1), 4: (False, 0)}


def test_catalog_schema_setup(spark, sf001):
    rows = {r["table_name"]: r for r in ing.catalog_schema_setup_job(spark, sf001).collect()}
    assert set(rows) == set(schemas.TABLES)
    cols = [c.name for c in spark.catalog.listColumns("boxoffice.revenue")]
    assert cols[:3] == ["id", "film_id", "country"]


def test_load_appends_and_quarantines(spark, sf001, tmp_dir):
    src, wh = TableStore(spark, sf001), TableStore(spark, tmp_dir)
    accepted, rejected = ing.prepare_persons(src.read("persons"))
    written = ing.load_batch(wh, "persons", accepted, rejected)
    assert wh.read("persons").count() == written.count() > 0


CASES = [
    ("films_ingest", ing.films_ingest_job, sql.FILMS_INGEST),
    ("persons_ingest", ing.persons_ingest_job, sql.PERSONS_INGEST),
    ("credits_ingest", ing.credits_ingest_job, sql.CREDITS_INGEST),
    ("film_dedupe_cascade", ing.film_dedupe_cascade_job, sql.FILM_DEDUPE_CASCADE),
    ("film_delete_guard", ing.film_delete_guard_job, sql.FILM_DELETE_GUARD),
    ("assign_film_keys", ing.assign_film_keys_job, sql.ASSIGN_FILM_KEYS),
]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name,job,oracle", CASES, ids=[c[0] for c in CASES])
def test_against_oracle(spark, data_root, folder, name, job, oracle):
    path = f"{data_root}/{folder}"
    df = job(spark, path)
    assert_same_rows(rows_of_spark(df), rows_of_duck(duck(path), oracle, df.columns))


def test_revenue_jobs_run(spark, sf001):
    ingested = ing.revenue_reports_ingest_job(spark, sf001)
    assert ingested.count() > 0
    merged = ing.revenue_corrections_merge_job(spark, sf001)
    assert merged.count() == TableStore(spark, sf001).read("revenue").count()
