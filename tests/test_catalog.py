import pytest

from marquee import schemas
from marquee.functions.text import trim_fold
from marquee.plans import catalog as cat
from marquee.plans import catalog_sql as sql
from marquee.sources.tables import conform_to_schema
from tests.oracle import assert_same_rows, duck, rows_of_duck, rows_of_spark


@pytest.fixture(scope="module")
def golden(spark):
    # Invented catalogue: three films, two genres (one linked twice), two directors.
    films = spark.createDataFrame(
        [(1, "ff00000001", "Бумажный змей", "Paper Kite", 2021, "France", 95),
         (2, "ff00000002", None, "Low Tide", 2020, "UK", 101),
         (3, "ff00000003", "Полдень", "Noon", 2021, "Peru", 88)],
        "id long, film_id string, name string, original_name string, year int, country string, runtime_min int")
    genres = spark.createDataFrame([(1, "Drama"), (2, "Comedy")], "id long, name string")
    links = spark.createDataFrame([("ff00000001", 1), ("ff00000001", 2), ("ff00000001", 1), ("ff00000002", 1)],
                                  "film_id string, genre_id long")
    persons = conform_to_schema(spark.createDataFrame(
        [(1, "pp00000001", "Zoe Lund", "Zoe Lund"), (2, "pp00000002", "Ada Moss", "Ada Moss")],
        "id long, person_id string, name_local string, name_eng string"), schemas.PERSONS)
    credits = spark.createDataFrame(
        [(1, "ff00000001", "pp00000001", "режиссер", None), (2, "ff00000001", "pp00000002", " Режиссер ", None),
         (3, "ff00000002", "pp00000002", "актриса", "Eve"), (4, "ff00000003", "pp00000002", "режиссер", None)],
        "id long, film_id string, person_id string, role_in_team string, role_in_film string")
    return cat.film_cards(films, links, genres, credits, persons)


def test_cards_golden(golden):
    got = {r["film_id"]: (r["name"], r["genres"], r["directors"], r["runtime"]) for r in golden.collect()}
    assert got == {
        "ff00000001": ("Бумажный змей", "Comedy, Drama", "Ada Moss, Zoe Lund", "95 мин"),
        "ff00000002": ("Low Tide", "Drama", "", "101 мин"),
        "ff00000003": ("Полдень", None, "Ada Moss", "88 мин"),
    }


@pytest.mark.parametrize("text,title,every", [
    ("k", {1}, {1, 2}),
    ("ЗМЕЙ", {1}, {1}),
    ("moss", set(), {1, 3}),
    ("2021", set(), {1, 3}),
    ("y, d", set(), {1}),
    ("n__n", {3}, {3}),
    ("", {1, 2, 3}, {1, 2, 3}),
    (None, set(), set()),
])
def test_search_golden(golden, text, title, every):
    def ids(df):
        return {int(r["film_id"][2:]) for r in df.collect()}
    assert ids(cat.search_by_title(golden, text)) == title
    assert ids(cat.search_all_fields(golden, text)) == every
    assert title <= every


def test_search_rejects_backslash(golden):
    with pytest.raises(ValueError):
        cat.search_by_title(golden, "a\\b")


def test_search_callable_from_sql(spark, golden):
    golden.createOrReplaceTempView("film_cards")
    cat.register_search_functions(spark)
    rows = spark.sql("SELECT film_id FROM search_all_fields(:t)", args={"t": "moss"}).collect()
    assert sorted(r[0] for r in rows) == ["ff00000001", "ff00000003"]
    rows = spark.sql("SELECT film_id FROM search_by_title('k')").collect()
    assert [r[0] for r in rows] == ["ff00000001"]


def test_duplicate_persons_link_to_group_head(spark):
    import datetime as dt

    day, other = dt.date(1970, 1, 2), dt.date(1971, 3, 4)
    # Invented people: one name entered three times (case and spaces vary),
    # plus records that must not pair (NULL birthday, NULL name, other birthday).
    persons = conform_to_schema(spark.createDataFrame(
        [(7, "pp00000007", "Анна Ли", day), (3, "pp00000003", " анна ли", day), (9, "pp00000009", "АННА ЛИ ", day),
         (4, "pp00000004", "Анна Ли", None), (5, "pp00000005", None, day), (6, "pp00000006", "Анна Ли", other),
         (8, "pp00000008", "Bo Ek", other)],
        "id long, person_id string, name_local string, birthday date"), schemas.PERSONS)
    got = sorted(tuple(r) for r in cat.person_duplicate_links(persons).collect())
    assert got == [(3, 7, "pp00000003", "pp00000007"), (3, 9, "pp00000003", "pp00000009")]


def test_search_jobs_leave_functions_for_sql(spark, sf001):
    for job, function in [(cat.search_by_title_job, "search_by_title"), (cat.search_all_fields_job, "search_all_fields")]:
        spark.sql(f"DROP TEMPORARY FUNCTION IF EXISTS {function}")
        found = job(spark, sf001, "a")
        assert found.count() == spark.sql(f"SELECT * FROM {function}('a')").count() > 0
        assert job(spark, sf001, None).count() == 0


def test_tabs_and_line_breaks_are_white_space(spark):
    got = spark.createDataFrame([("\tusa\r\n",), (" USA ",)], "c string").select(trim_fold("c")).distinct().collect()
    assert [r[0] for r in got] == ["usa"]


CASES = [
    ("film_cards", cat.film_cards_job, sql.FILM_CARDS),
    ("search_by_title", cat.search_by_title_job, sql.SEARCH_BY_TITLE),
    ("search_all_fields", cat.search_all_fields_job, sql.SEARCH_ALL_FIELDS),
    ("film_genre_lists", cat.film_genre_lists_job, sql.FILM_GENRE_LISTS),
    ("film_director_lists", cat.film_director_lists_job, sql.FILM_DIRECTOR_LISTS),
    ("catalogue_gaps", cat.catalogue_gaps_job, sql.CATALOGUE_GAPS),
    ("person_duplicate_links", cat.person_duplicate_links_job, sql.PERSON_DUPLICATE_LINKS),
    ("director_gross", cat.director_gross_job, sql.DIRECTOR_GROSS),
    ("collection_gross", cat.collection_gross_job, sql.COLLECTION_GROSS),
    ("genre_seasonal_gross", cat.genre_seasonal_gross_job, sql.GENRE_SEASONAL_GROSS),
]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name,job,oracle", CASES, ids=[c[0] for c in CASES])
def test_against_oracle(spark, data_root, folder, name, job, oracle):
    path = f"{data_root}/{folder}"
    df = job(spark, path)
    assert_same_rows(rows_of_spark(df), rows_of_duck(duck(path), oracle, df.columns))
