import pytest
from pyspark.sql import functions as F

from marquee.plans import awards
from marquee.plans.title_repair import find_references, title_reference_repair_job, with_references
from marquee.plans.title_repair_sql import TITLE_REFERENCE_REPAIR
from marquee.sources.tables import TableStore
from tests.oracle import assert_same_rows, duck, rows_of_duck, rows_of_spark


def test_found_and_ambiguous(spark):
    # Invented titles. tt1 means f1 by both titles; tt2 and tt3 both match f2; tt4 matches f3 and f4; tt5 is known; tt6 has no title.
    staged = spark.createDataFrame(
        [("tt1", "Sea ", "MORE"), ("tt1", "sea", None), ("tt2", "Two", None), ("tt3", None, "two"), ("tt4", "Twin", "Pair"),
         ("tt5", "Sea", None), ("tt6", " ", None), ("nm1", "Sea", None)], "const string, name string, originalName string")
    films = spark.createDataFrame(
        [("f1", "More", "Sea"), ("f2", None, "Two"), ("f3", "Twin", "Pair"), ("f4", "Pair", "Other"), ("f5", "Sea", "Sea"), ("f6", "", " ")],
        "film_id string, name string, original_name string")
    details = spark.createDataFrame([("f5", "tt5"), ("f2", None)], "film_id string, imdb_reference string")
    found = find_references(staged, films, details)
    assert {tuple(r) for r in found.collect()} == {
        ("tt1", 2, 1, "f1"), ("tt2", 1, 1, None), ("tt3", 1, 1, None), ("tt4", 1, 2, None), ("tt6", 1, 0, None)}
    assert {(r.film_id, r.imdb_reference) for r in with_references(details, found).collect()} == {("f5", "tt5"), ("f2", None), ("f1", "tt1")}


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_equals_all_pairs(spark, data_root, folder):
    path = f"{data_root}/{folder}"
    found = title_reference_repair_job(spark, path)
    assert_same_rows(rows_of_spark(found), rows_of_duck(duck(path), TITLE_REFERENCE_REPAIR, found.columns))


def test_found_titles_are_no_longer_unknown(spark, sf01):
    source = TableStore(spark, sf01)
    found = title_reference_repair_job(spark, sf01).where(F.col("film_id").isNotNull())
    details = with_references(source.read("details"), found)
    assert details.groupBy("film_id").count().where("count > 1").join(found, "film_id").isEmpty()
    keyed, _, _ = awards.prepare_staging(source.read("awards_staging"), source.read("award_categories"))
    unmatched = awards.unmatched_title_rows(keyed, details, source.read("credits"), source.read("persons"))
    assert unmatched.where("reason = 'unknown_title'").join(found, "const").isEmpty()
