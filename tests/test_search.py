import pytest

from marquee.plans import catalog, search
from marquee.session import new_run_dir
from marquee.sources.tables import TableStore

COLUMNS = ("film_id string, name string, original_name string, year int, country string, genres string, directors string, runtime string")
# Made-up cards with short titles, wildcards in titles, missing fields and letters whose lower case is longer.
CARDS = [("f1", "Любовь и голуби", "Love and Doves", 1985, "USSR", "драма", "", "107 мин"),
         ("f2", "ЛЮБОВЬ", None, 2001, None, None, "Ada", None),
         ("f3", None, "Up", 2009, "USA", None, "", "96 мин"),
         ("f4", "100% love_story", "l o v e", 1999, "France", "love", "Love", "90 мин"),
         ("f5", "İstanbul", "ΟΔΟΣ", 1985, "Turkey", "драма", "Ovel Lov", "9 мин"),
         ("f6", "lovlove", "ove lov", 2009, "USA", None, "", "96 мин")]
TEXTS = ["love", "LOVE", "любовь", "lov%ve", "l_ve", "100%", "up", "", "%", None, "i̇st", "ΟΔΟΣ", "1985", "мин", "драма", "not there", "love and doves"]


@pytest.fixture(scope="module")
def index(spark):
    root = new_run_dir(spark, "search-test")
    search.build_index(spark.createDataFrame(CARDS, COLUMNS), root)
    return root


@pytest.mark.parametrize("titles_only", [True, False])
def test_index_finds_what_a_scan_finds(spark, index, titles_only):
    cards = spark.createDataFrame(CARDS, COLUMNS)
    scan = catalog.search_by_title if titles_only else catalog.search_all_fields
    for text in TEXTS:
        found = search.search(spark, index, text, titles_only)
        assert found.columns == cards.columns
        assert sorted(found.collect(), key=str) == sorted(scan(cards, text).collect(), key=str), text


def test_only_matching_runs_are_read(spark, index):
    plan = search.search(spark, index, "love")._jdf.queryExecution().executedPlan().toString()
    scans = [line for line in plan.splitlines() if "FileScan" in line]
    runs = next(line for line in scans if "in_title" in line)
    cards = next(line for line in scans if "original_name" in line)
    assert "run_bucket" in runs.split("PartitionFilters")[1].split("]")[0] and "In(run, [lov,ove])" in runs
    assert "dynamicpruning" in cards


def test_delivered_titles(spark, sf01):
    cards = catalog.film_cards_from(TableStore(spark, sf01))
    assert sorted(search.indexed_title_search_job(spark, sf01).collect()) == sorted(catalog.search_by_title(cards, "love").collect())
