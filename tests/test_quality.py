import pytest

from marquee.operators import integrity
from marquee.plans import quality as q
from marquee.plans import quality_sql as sql
from tests.oracle import assert_same_rows, duck, rows_of_duck, rows_of_spark


def test_rules_pass_and_fail(spark):
    df = spark.createDataFrame(
        [(1, "pg-13", None, 5), (2, "PG", "x", -1), (3, "X", "toolong", 7), (3, "18+ ", "y", 0)],
        "id long, mpaa_rating string, name string, budget long")
    nn = [(r["row_key"], r["column_name"]) for r in integrity.not_null_violations(df, "t", ["name"], "id").collect()]
    assert nn == [("1", "name")]
    enum = {(r["value"], r["conformed"]) for r in
            integrity.enum_violations(df, "t", "id", {"mpaa_rating": ["G", "PG", "PG-13"]}).collect()}
    assert enum == {("pg-13", "PG-13"), ("X", None), ("18+ ", None)}
    rng = {(r["row_key"], r["column_name"]) for r in
           integrity.range_violations(df, "t", "id", {"name": 3}, {"budget": (0, None)}).collect()}
    assert rng == {("2", "budget"), ("3", "name")}
    dup = [(r["key_value"], r["rows"]) for r in integrity.duplicate_keys(df, ["id"]).collect()]
    assert dup == [("3", 2)]


def test_unique_ignores_keys_with_null_parts(spark):
    # Invented people: the same name twice without birthdays, twice with equal birthdays.
    df = spark.sql("""SELECT * FROM VALUES ('Ann', NULL), ('ann', NULL), ('Bo', DATE'2000-01-01'),
                      ('BO', DATE'2000-01-01') AS t(name_local, birthday)""")
    got = [(r["key_value"], r["rows"]) for r in
           integrity.duplicate_keys(df, ["name_local", "birthday"], fold_text=True).collect()]
    assert got == [("bo|2000-01-01", 2)]


def test_orphans_pass_null_children(spark):
    child = spark.createDataFrame([("a",), (None,), ("z",), ("z",)], "person_id string")
    parent = spark.createDataFrame([("a",)], "person_id string")
    got = [(r["value"], r["rows"]) for r in
           integrity.orphan_references(child, "person_id", parent, "person_id").collect()]
    assert got == [("z", 2)]


CASES = [
    ("not_null_violations", q.not_null_violations_job, sql.NOT_NULL_VIOLATIONS),
    ("primary_key_violations", q.primary_key_violations_job, sql.PRIMARY_KEY_VIOLATIONS),
    ("unique_key_violations", q.unique_key_violations_job, sql.UNIQUE_KEY_VIOLATIONS),
    ("foreign_key_violations", q.foreign_key_violations_job, sql.FOREIGN_KEY_VIOLATIONS),
    ("enum_conformance", q.enum_conformance_job, sql.ENUM_CONFORMANCE),
    ("type_range_violations", q.type_range_violations_job, sql.TYPE_RANGE_VIOLATIONS),
    ("integrity_report", q.integrity_report_job, sql.INTEGRITY_REPORT),
]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name,job,oracle", CASES, ids=[c[0] for c in CASES])
def test_against_oracle(spark, data_root, folder, name, job, oracle):
    path = f"{data_root}/{folder}"
    df = job(spark, path)
    assert_same_rows(rows_of_spark(df), rows_of_duck(duck(path), oracle, df.columns))


def test_ratings_checked_when_delivered_and_empty_when_absent(spark, sf001, tmp_dir):
    import decimal

    from marquee import schemas
    from marquee.sources.tables import TableStore, conform_to_schema

    src = TableStore(spark, sf001)
    assert q.foreign_key_violations(src).where("child_table = 'ratings'").count() == 0
    store = TableStore(spark, tmp_dir)
    for t in q.CHECKED_TABLES:
        if t != "ratings":
            store.overwrite(t, src.read(t))
    film = src.read("films").select("film_id").first()[0]
    d = decimal.Decimal
    # Invented scores: an unknown film, out-of-range values, and a film rated twice.
    ratings = conform_to_schema(spark.createDataFrame(
        [("ff99999999", d("7.5"), 80, 90), (film, d("10.5"), 101, -1), (film, d("6.0"), 50, 50)],
        "film_id string, imdb decimal(3,1), rottentomatos int, metacritics int"), schemas.RATINGS)
    store.overwrite("ratings", ratings)
    fk = [(r["value"], r["rows"]) for r in q.foreign_key_violations(store).where("child_table = 'ratings'").collect()]
    assert fk == [("ff99999999", 1)]
    pk = [(r["key_value"], r["rows"]) for r in q.primary_key_violations(store).where("table_name = 'ratings'").collect()]
    assert pk == [(film, 2)]
    rng = sorted(r["column_name"] for r in q.type_range_violations(store).where("table_name = 'ratings'").collect())
    assert rng == ["imdb", "metacritics", "rottentomatos"]
    report = {(r["rule"], r["violations"]) for r in q.integrity_report(store).where("table_name = 'ratings'").collect()}
    assert report == {("foreign_key", 1), ("primary_key", 2), ("range", 3)}
