import pytest
from pyspark.sql import functions as F

from marquee import schemas
from marquee.operators.keys import KeyOverflowError
from marquee.operators.materialize import checkpoint
from marquee.plans import awards as aw
from marquee.plans import awards_sql as sql
from marquee.sources.tables import TableStore, conform_to_schema
from tests.oracle import assert_same_rows, duck, rows_of_duck, rows_of_spark

# Invented awards export: (awardName, year, categoryName, isWinner, isPrimary, const).
EXPORT = [
    ("Prize", 2021, "Best Film", "TRUE", "TRUE", "tt0000001"),
    ("Prize", 2021, "Best Film", "TRUE", "TRUE", "tt0000001"),
    ("Prize", 2021, "Best Actor", "FALSE", "FALSE", "tt0000001"),
    ("Prize", 2021, "Best Actor", "FALSE", "TRUE", "nm0000001"),
    ("Prize", 2019, "Best Actor", "FALSE", "TRUE", "nm0000002"),
    (None, 2021, "Best Film", "TRUE", "TRUE", "tt0000002"),
    ("Jury", 2021, None, None, "TRUE", "tt0000002"),
    ("Prize", 2021, "Best Actor", "FALSE", "FALSE", "tt0000002"),
    ("Prize", 2021, "Best Film", "false", " True ", "tt9999999"),
]


def raw_export(spark, rows=EXPORT):
    df = spark.createDataFrame(
        [("ev0000001", "Fest", a, y, c, w, p, k) for a, y, c, w, p, k in rows],
        "eventId string, eventName string, awardName string, year int, categoryName string, "
        "isWinner string, isPrimary string, const string")
    return conform_to_schema(df, schemas.AWARDS_EXPORT)


@pytest.fixture()
def store(spark, tmp_dir):
    s = TableStore(spark, tmp_dir)
    s.overwrite("details", conform_to_schema(spark.createDataFrame(
        [("ff00000001", "tt0000001"), ("ff00000002", "tt0000002")],
        "film_id string, imdb_reference string"), schemas.DETAILS))
    s.overwrite("persons", conform_to_schema(spark.createDataFrame(
        [(1, "pp00000001", "A", "A", "nm0000001"), (2, "pp00000002", "B", "B", "nm0000002")],
        "id long, person_id string, name_local string, name_eng string, imdb_reference string"),
        schemas.PERSONS))
    s.overwrite("credits", conform_to_schema(spark.createDataFrame(
        [(1, "ff00000001", "pp00000001", "актер"), (2, "ff00000001", "pp00000002", "актриса")],
        "id long, film_id string, person_id string, role_in_team string"), schemas.CREDITS))
    return s


def nkeys(df):
    return sorted((r["film_id"], r["year"], r["award_id"], r["award_result"], r["person_id"] or "")
                  for r in df.collect())


def test_ingest_types_flags_and_rejects(spark):
    rows = EXPORT[:2] + [("Prize", 2021, "Best Film", "yes", "TRUE", "tt1"),
                         ("Prize", 1800, "Best Film", "TRUE", "TRUE", "tt1"),
                         ("Prize", 2021, "Best Film", "", "TRUE", "tt1")]
    accepted, rejected = aw.ingest_awards(raw_export(spark, rows))
    assert accepted.count() == 3
    assert [r["isWinner"] for r in accepted.collect()] == [True, True, None]
    reasons = sorted(r["reason"] for r in rejected.collect())
    assert reasons == ["invalid_flag:isWinner", "year_out_of_range"]
    assert accepted.columns == [f.name for f in schemas.AWARDS_STAGING.fields]


def test_load_golden_and_laws(spark, store):
    res = aw.load_awards(store, raw_export(spark))
    cats = sorted((r["event_id"], r["event_award_name"], r["category"]) for r in res.categories.collect())
    assert cats == [("ee00000001", "Fest - Jury", "Jury"), ("ee00000002", "Prize", "Best Actor"),
                    ("ee00000003", "Prize", "Best Film")]
    assert nkeys(res.nominations) == [
        ("ff00000001", 2021, "ee00000002", "Nominee", "pp00000001"),
        ("ff00000001", 2021, "ee00000003", "Winner", ""),
        ("ff00000002", 2021, "ee00000001", "Nominee", ""),
    ]
    assert sorted(r["id"] for r in res.nominations.collect()) == [1, 2, 3]
    assert store.read("awards_staging_typed").count() == 0
    # A second run over the same export appends nothing.
    again = aw.load_awards(store, raw_export(spark))
    assert again.categories.count() == 0 and again.nominations.count() == 0
    # Deleting film 1's nominations and reloading restores the same natural keys.
    kept = store.read("nominations").where(F.col("film_id") != "ff00000001")
    store.overwrite("nominations", checkpoint(kept))
    restored = aw.load_awards(store, raw_export(spark))
    assert nkeys(restored.nominations) == nkeys(res.nominations)[:2]
    assert nkeys(store.read("nominations")) == nkeys(res.nominations)


def test_load_compat_golden(spark, store):
    res = aw.load_awards(store, raw_export(spark), compat=True)
    assert nkeys(res.nominations) == [
        ("ff00000001", 2021, "ee00000002", "Nominee", "pp00000001"),
        ("ff00000001", 2021, "ee00000002", "Nominee", "pp00000002"),
        ("ff00000001", 2021, "ee00000003", "Winner", ""),
        ("ff00000002", 2021, "ee00000001", "Nominee", ""),
    ]


def test_unmatched_golden(spark, store):
    keyed, _, _ = aw.prepare_staging(raw_export(spark), store.read_or_empty("award_categories"))
    got = sorted((r["const"], r["reason"]) for r in
                 aw.unmatched_title_rows(keyed, store.read("details"), store.read("credits"),
                                         store.read("persons")).collect())
    assert got == [("tt0000002", "no_person"), ("tt9999999", "unknown_title")]


def test_win_or_not_sql(spark):
    aw.register_award_functions(spark)
    got = spark.sql("SELECT win_or_not(true), win_or_not(false), win_or_not(NULL)").first()
    assert tuple(got) == ("Winner", "Nominee", "Nominee")


CASES = [
    ("awards_staging_ingest", aw.awards_staging_ingest_job, sql.AWARDS_STAGING_INGEST),
    ("awards_staging_clean", aw.awards_staging_clean_job, sql.AWARDS_STAGING_CLEAN),
    ("award_categories_load", aw.award_categories_load_job, sql.AWARD_CATEGORIES_LOAD),
    ("staging_category_keys", aw.staging_category_keys_job, sql.STAGING_CATEGORY_KEYS),
    ("film_nominations", aw.film_nominations_job, sql.FILM_NOMINATIONS),
    ("film_nominations_compat", aw.film_nominations_compat_job, sql.FILM_NOMINATIONS_COMPAT),
    ("person_nominations", aw.person_nominations_job, sql.PERSON_NOMINATIONS),
    ("person_nominations_compat", aw.person_nominations_compat_job, sql.PERSON_NOMINATIONS_COMPAT),
    ("awards_load", aw.awards_load_job, sql.AWARDS_LOAD),
    ("awards_load_compat", aw.awards_load_compat_job, sql.AWARDS_LOAD_COMPAT),
    ("awards_unmatched_rows", aw.awards_unmatched_rows_job, sql.AWARDS_UNMATCHED_ROWS),
    ("nomination_result_conflicts", aw.nomination_result_conflicts_job, sql.NOMINATION_RESULT_CONFLICTS),
    ("person_award_summary", aw.person_award_summary_job, sql.PERSON_AWARD_SUMMARY),
    ("festival_year_summary", aw.festival_year_summary_job, sql.FESTIVAL_YEAR_SUMMARY),
    ("award_winner_gross", aw.award_winner_gross_job, sql.AWARD_WINNER_GROSS),
]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name,job,oracle", CASES, ids=[c[0] for c in CASES])
def test_against_oracle(spark, data_root, folder, name, job, oracle):
    path = f"{data_root}/{folder}"
    df = job(spark, path)
    assert_same_rows(rows_of_spark(df), rows_of_duck(duck(path), oracle, df.columns))


def test_preview(spark, sf01):
    df = aw.nominations_preview_job(spark, sf01)
    rows = df.collect()
    total = TableStore(spark, sf01).read("nominations")
    assert len(rows) == min(100, total.count())
    assert len({r["id"] for r in rows}) == len(rows)


def test_overflow_fails_before_any_append(spark, store):
    # A stored nomination already holds the last 8-digit id.
    full = conform_to_schema(spark.createDataFrame(
        [(99_999_999, "ec99999999", "ff00000009", 2000, "ee00000099", "Winner")],
        "id long, nomination_id string, film_id string, year int, award_id string, award_result string"),
        schemas.NOMINATIONS)
    store.overwrite("nominations", full)
    with pytest.raises(KeyOverflowError):
        aw.load_awards(store, raw_export(spark))
    assert not store.exists("award_categories")
    assert store.read("nominations").count() == 1
