import datetime as dt
import os
from collections import Counter, defaultdict

import pytest

from marquee import schemas
from marquee.operators.components import connected_components
from marquee.plans import identity
from marquee.session import new_run_dir
from marquee.sources.tables import TableStore


def groups(keys: dict[int, set]) -> dict[int, int]:
    """The smallest record that each record is linked with, by plain union-find."""
    root = {record: record for record in keys}

    def find(x):
        while root[x] != x:
            x = root[x]
        return x

    first = {}
    for record in sorted(keys):
        for key in keys[record]:
            a, b = find(first.setdefault(key, record)), find(record)
            root[max(a, b)] = min(a, b)
    return {record: find(record) for record in keys}


def test_components(spark):
    links = [(n, n + 1) for n in range(40)] + [(100, n) for n in range(101, 160)] + [(7, 7), (None, 3), (300, 299), (299, 301), (160, 100)]
    found = {row.node: row.component for row in connected_components(spark.createDataFrame(links, "a bigint, b bigint")).collect()}
    assert found == {**{n: 0 for n in range(41)}, **{n: 100 for n in range(100, 161)}, 299: 299, 300: 299, 301: 299}
    assert connected_components(spark.createDataFrame([], "a bigint, b bigint")).count() == 0


def test_a_chain_of_different_keys_is_one_record(spark):
    """Made-up films: 3 and 1 share a title, 3 and 2 a reference, 4 nothing."""
    store = TableStore(spark, new_run_dir(spark, "identity-test"))
    rows = {"films": [(3, "ff3", " Up ", 2009, 96), (1, "ff1", "UP", 2009, 96), (2, "ff2", "Oben", 2009, 96), (4, "ff4", "Up", 2010, 96)],
            "details": [("ff3", "TT1"), ("ff2", "tt1 "), ("ff4", " "), ("ff1", None)],
            "persons": [(1, "pp1", "Ада", dt.date(1980, 1, 1), None), (2, "pp2", "ада ", dt.date(1980, 1, 1), "nm1"), (5, "pp5", "Ada", None, "NM1"), (6, "pp6", "Ada", None, "")],
            "credits": [(1, "ff3", "pp5"), (2, "ff3", "pp5"), (3, "ff4", "pp6")], "revenue": [(1, "ff2"), (2, "unknown")],
            "film_genres": [("ff3", 1)], "film_collections": [("ff1", "cc1")], "nominations": [(1, "ff2", "pp2")]}
    columns = {"films": "id bigint, film_id string, original_name string, year int, runtime_min int", "details": "film_id string, imdb_reference string",
               "persons": "id bigint, person_id string, name_local string, birthday date, imdb_reference string", "credits": "id bigint, film_id string, person_id string",
               "revenue": "id bigint, film_id string", "film_genres": "film_id string, genre_id bigint", "film_collections": "film_id string, collection_id string",
               "nominations": "id bigint, film_id string, person_id string"}
    for table, values in rows.items():
        store.overwrite(table, spark.createDataFrame(values, columns[table]))
    merged = TableStore(spark, new_run_dir(spark, "identity-test"))
    report = identity.merge_records(store, merged).collect()
    assert {tuple(row) for row in report} == {("films", 2, "ff2", 1, "ff1", 3), ("films", 3, "ff3", 1, "ff1", 4),
                                              ("persons", 2, "pp2", 1, "pp1", 1), ("persons", 5, "pp5", 1, "pp1", 2)}
    assert sorted(row.id for row in merged.read("films").collect()) == [1, 4]
    assert sorted((row.film_id, row.person_id) for row in merged.read("credits").collect()) == [("ff1", "pp1"), ("ff1", "pp1"), ("ff4", "pp6")]
    assert sorted(row.film_id for row in merged.read("revenue").collect()) == ["ff1", "unknown"]
    again = identity.merge_records(merged, TableStore(spark, new_run_dir(spark, "identity-test")))
    assert again.count() == 0


@pytest.mark.parametrize("folder", ["odd"])
def test_equals_union_find(spark, data_root, folder):
    path = os.path.join(data_root, folder)
    if not os.path.exists(path):
        pytest.skip("no such table folder")
    s = TableStore(spark, path)

    def fold(text):
        return None if text is None else text.strip(" \t\n\x0b\x0c\r").lower()

    references = defaultdict(set)
    for row in s.read("details").collect():
        references[row.film_id].add(fold(row.imdb_reference) or None)
    films = {row.id: (row.film_id, {row.film_id, (fold(row.original_name), row.year, row.runtime_min), *((r,) for r in references[row.film_id] if r)}) for row in s.read("films").collect()}
    persons = {row.id: (row.person_id, {row.person_id, (fold(row.name_local), row.birthday), (fold(row.imdb_reference) or None,)}) for row in s.read("persons").collect()}
    expected = set()
    for table, records, children in (("films", films, schemas.FILM_CHILDREN), ("persons", persons, ["credits", "nominations"])):
        named = Counter(row[0] for child in children for row in s.read_declared(child).select(identity.CHILDREN[table][0]).collect())
        linked = groups({n: {k for k in keys if k is not None and not (isinstance(k, tuple) and None in k)} for n, (_, keys) in records.items()})
        expected |= {(table, n, records[n][0], first, records[first][0], named[records[n][0]]) for n, first in linked.items() if n != first}
    found = [tuple(row) for row in identity.record_identity_merge_job(spark, path).collect()]
    assert len(found) == len(expected) and set(found) == expected and expected
