import os

import pytest

from marquee.plans import related, related_sql
from marquee.sources.tables import TableStore
from tests.oracle import assert_same_rows, duck, rows_of_duck, rows_of_spark

COLUMNS = ["film_id", "rank", "related_film_id", "shared_people", "shared_genres"]


@pytest.mark.parametrize("open_limit, most_busy", [(related.OPEN, related.MOST_BUSY), (12, 6)])
@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_equals_all_pairs(spark, data_root, monkeypatch, folder, open_limit, most_busy):
    """Low limits make most people busy, so that the files decide."""
    path = os.path.join(data_root, folder)
    if not os.path.exists(path):
        pytest.skip("no such table folder")
    monkeypatch.setattr(related, "MOST_BUSY", most_busy)
    s = TableStore(spark, path)
    found = related.related_films(s.read("films"), s.read("credits"), s.read("film_genres"), open_limit=open_limit)
    assert_same_rows(rows_of_spark(found, COLUMNS), rows_of_duck(duck(path), related_sql.RELATED_FILMS, COLUMNS))


def test_ties_and_a_person_in_every_film(spark):
    """Made-up films that all share one busy person: genres decide, then ids."""
    films = spark.createDataFrame([(f"f{n:03}",) for n in range(60)] + [("alone",), (None,)], "film_id string")
    credits = spark.createDataFrame([(f"f{n:03}", "busy") for n in range(60)] * 2 + [("f050", "pp1"), ("f059", "pp1"), ("unknown", "busy"), ("alone", None)],
                                    "film_id string, person_id string")
    genres = spark.createDataFrame([(f"f{n:03}", n % 7) for n in range(60)] + [("f007", 3), ("f010", 0)], "film_id string, genre_id bigint")
    rows = related.related_films(films, credits, genres, open_limit=10).collect()
    found = {}
    for row in sorted(rows):
        found.setdefault(row.film_id, []).append((row.related_film_id, row.shared_people, row.shared_genres))
    assert len(rows) == 300 and "alone" not in found
    assert found["f050"][0] == ("f059", 2, 0) and found["f050"][1] == ("f001", 1, 1)
    assert found["f010"] == [("f007", 1, 2), ("f000", 1, 1), ("f003", 1, 1), ("f014", 1, 1), ("f017", 1, 1)]
