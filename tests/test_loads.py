import datetime as dt

import pytest

from marquee import schemas
from marquee.plans import deliveries, deliveries_sql, reference_loads, upkeep, upkeep_sql
from marquee.plans.revenue import monthly_gross
from marquee.session import new_run_dir
from marquee.sources.tables import TableStore, conform_to_schema
from tests.oracle import assert_same_rows, duck, rows_of_duck, rows_of_spark

def frame(spark, schema, rows, columns):
    """Rows with the given columns as a table of ``schema``; the other columns are NULL."""
    types = ", ".join(f"{c} {schema[c].dataType.simpleString()}" for c in columns.split())
    return conform_to_schema(spark.createDataFrame(rows, types), schema)


def test_links_follow_films_stored_by_an_earlier_delivery(spark, tmp_dir):
    # Invented films: x2 is Noon again; x9 is not in the catalogue.
    films = frame(spark, schemas.FILMS, [(1, "x1", "Noon", 2019, "UK", 90), (2, "x2", "NOON", 2019, "Peru", 90),
                                         (3, "x3", "Tide", 2021, "UK", 80)], "id film_id original_name year country runtime_min")
    links = {t: frame(spark, schemas.TABLES[t], [], "film_id") for t in deliveries.FILM_LINKS}
    links["film_genres"] = frame(spark, schemas.FILM_GENRES, [("x1", 5), ("x2", 6), ("x9", 5)], "film_id genre_id")
    store = TableStore(spark, tmp_dir)
    got = deliveries.load_catalogue(store, [films.where("year < 2020"), films], links)
    assert sorted(tuple(r) for r in got.collect()) == [(1, 1, 1, "ff00000001", 2, 0, 0), (3, 2, 2, "ff00000002", 0, 0, 0)]
    assert sorted(tuple(r) for r in store.read("film_genres").collect()) == [("ff00000001", 5), ("ff00000001", 6)]
    assert deliveries.load_films(store, films).count() == 0


def test_monthly_report_stays_current(spark, sf001, tmp_dir):
    src, store = TableStore(spark, sf001), TableStore(spark, tmp_dir)
    revenue = src.read("revenue")
    parts = [revenue.where(f"id % 3 = {i}") for i in range(3)]
    loaded = deliveries.load_reports(store, parts, src.read("films"), dt.datetime(2024, 1, 1))
    expected = monthly_gross(store.read("revenue"))
    assert_same_rows(rows_of_spark(store.read("monthly_gross", expected.schema)), rows_of_spark(expected))
    assert sorted(r["id"] for r in loaded.collect()) == list(range(1, store.read("revenue").count() + 1))


def test_details_are_stored_in_declared_spelling(spark):
    # Invented details; the film f9 is unknown, and f3 repeats the title reference of f1.
    films = frame(spark, schemas.FILMS, [(f"f{i}",) for i in range(6)], "film_id")
    details = frame(spark, schemas.DETAILS,
                    [("f1", "18+", "pg-13", 5, "tt1"), ("f2", "18+ ", None, 5, None), ("f3", None, "R", 5, "TT1"),
                     ("f4", None, None, -1, None), ("f9", None, None, None, None)],
                    "film_id age_rating mpaa_rating budget imdb_reference")
    accepted, rejected = reference_loads.prepare_details(details, films)
    assert [(r["film_id"], r["mpaa_rating"]) for r in accepted.collect()] == [("f1", "PG-13")]
    assert {r["film_id"]: r["reason"] for r in rejected.collect()} == {
        "f2": "not_in_domain:age_rating", "f3": "duplicate_title_reference", "f4": "negative:budget", "f9": "unknown_film"}


def test_archived_category_without_a_name_takes_the_award(spark):
    # Invented awards; the second category repeats the first once its name is filled.
    categories = frame(spark, schemas.AWARD_CATEGORIES, [(4, "e4", "Fest", "Prize", None), (5, "e5", "fest", "prize", "PRIZE")],
                       "id event_id event_name event_award_name category")
    nominations = frame(spark, schemas.NOMINATIONS, [(7, "f1", 2021, "e4", "WINNER"), (8, "f1", 2021, "e5", None)],
                        "id film_id year award_id award_result")
    films = frame(spark, schemas.FILMS, [("f1",)], "film_id")
    accepted, rejected = reference_loads.prepare_categories(categories)
    assert [(r["event_id"], r["category"]) for r in accepted.collect()] == [("ee00000001", "Prize")]
    assert [r["reason"] for r in rejected.collect()] == ["duplicate_category"]
    kept, dropped = reference_loads.prepare_nominations(nominations, reference_loads.award_keys(accepted), films, frame(spark, schemas.PERSONS, [], "id"))
    assert [(r["source_id"], r["award_id"], r["award_result"]) for r in kept.collect()] == [(7, "ee00000001", "Winner")]
    assert [r["reason"] for r in dropped.collect()] == ["unknown_category"]


def test_merging_people_twice_changes_nothing_more(spark):
    # Invented people: 2 and 3 repeat 1; p2 has a second record; the last two have no birthday.
    born = dt.date(1970, 5, 1)
    persons = frame(spark, schemas.PERSONS, [(1, "p1", "Ann", born), (2, "p2", " ANN\t", born), (3, "p3", "ann", born),
                                             (4, "p2", "Ann", born), (5, "p5", "Bo", None), (6, "p6", "Bo", None)],
                    "id person_id name_local birthday")
    merges = upkeep.person_merges(persons)
    assert sorted(tuple(r) for r in merges.collect()) == [(2, "p2", 1, "p1"), (3, "p3", 1, "p1")]
    credits = frame(spark, schemas.CREDITS, [(1, "p2"), (2, "p5"), (3, None)], "id person_id")
    assert {r["id"]: r["person_id"] for r in upkeep.repoint_persons(credits, merges).collect()} == {1: "p1", 2: "p5", 3: None}
    assert upkeep.person_merges(persons.join(merges, "person_id", "left_anti")).isEmpty()


CASES = [
    ("catalogue_deliveries_load", deliveries.catalogue_deliveries_load_job, deliveries_sql.CATALOGUE_DELIVERIES_LOAD),
    ("people_deliveries_load", deliveries.people_deliveries_load_job, deliveries_sql.PEOPLE_DELIVERIES_LOAD),
    ("revenue_deliveries_load", deliveries.revenue_deliveries_load_job, deliveries_sql.REVENUE_DELIVERIES_LOAD),
    ("details_ingest", reference_loads.details_ingest_job, upkeep_sql.DETAILS_INGEST),
    ("film_groups_ingest", reference_loads.film_groups_ingest_job, upkeep_sql.FILM_GROUPS_INGEST),
    ("awards_archive_ingest", reference_loads.awards_archive_ingest_job, upkeep_sql.AWARDS_ARCHIVE_INGEST),
    ("film_facts_deliveries_load", reference_loads.film_facts_deliveries_load_job, deliveries_sql.FILM_FACTS_DELIVERIES_LOAD),
    ("awards_archive_deliveries_load", reference_loads.awards_archive_deliveries_load_job, deliveries_sql.AWARDS_ARCHIVE_DELIVERIES_LOAD),
    ("group_dedupe_cascade", upkeep.group_dedupe_cascade_job, upkeep_sql.GROUP_DEDUPE_CASCADE),
    ("person_dedupe_cascade", upkeep.person_dedupe_cascade_job, upkeep_sql.PERSON_DEDUPE_CASCADE),
    ("unused_records_purge", upkeep.unused_records_purge_job, upkeep_sql.UNUSED_RECORDS_PURGE),
]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name,job,oracle", CASES, ids=[c[0] for c in CASES])
def test_against_oracle(spark, data_root, folder, name, job, oracle):
    path = f"{data_root}/{folder}"
    df = job(spark, path)
    assert_same_rows(rows_of_spark(df), rows_of_duck(duck(path), oracle, df.columns))


def test_loading_again_adds_nothing(spark, sf01):
    src, store = TableStore(spark, sf01), TableStore(spark, new_run_dir(spark, "reload-test"))
    films, persons = src.read("films"), src.read("persons")
    groups = {table: src.read(table) for table in reference_loads.GROUPS}
    links = {table: src.read(table) for table in ("film_genres", "film_collections")}
    counts = []
    for _ in range(2):
        reference_loads.load_details(store, src.read("details"), films)
        reference_loads.load_groups(store, [groups], links, films)
        reference_loads.load_archive(store, src.read("award_categories"), src.read("nominations"), films, persons)
        counts.append([store.read(table).count() for table in ("details", *groups, "award_categories", "nominations")])
    assert counts[0] == counts[1] and all(counts[0])


def test_merging_groups_again_changes_nothing(spark, sf01):
    merged, again = (TableStore(spark, new_run_dir(spark, "groups-test")) for _ in range(2))
    source = TableStore(spark, sf01)
    report = upkeep.merge_groups(source, merged)
    assert report.count() and upkeep.merge_groups(merged, again).isEmpty()
    for table in ("film_genres", "film_collections", "nominations"):
        assert merged.read(table).count() == source.read(table).count()
