"""Vector codes against a plain version, on vectors made up for this test."""

from __future__ import annotations

import math
import random

import numpy as np

from marquee.llm import vector_codes

COLUMNS = "vec_id bigint, embedding array<float>, label int, code_ string"


def plain(rows: list[tuple], parts: int, entries: int, rounds: int) -> tuple[dict, list]:
    cut = {number: [[math.floor(256 * x) for x in vector[p::1][:len(vector) // parts]] for p in range(0, len(vector), len(vector) // parts)] for number, vector, *_ in rows}
    books = [[cut[number][p] for number in sorted(cut)[:entries]] for p in range(parts)]

    def nearest(part: list[int], book: list) -> tuple[int, int]:
        return min((sum((a - b) ** 2 for a, b in zip(part, entry)), n) for n, entry in enumerate(book))

    for _ in range(rounds):
        for p in range(parts):
            groups = [[] for _ in books[p]]
            for vector in cut.values():
                groups[nearest(vector[p], books[p])[1]].append(vector[p])
            books[p] = [[sum(x) // len(group) for x in zip(*group)] if group else old for group, old in zip(groups, books[p])]
    coded = {number: [nearest(vector[p], books[p]) for p in range(parts)] for number, vector in cut.items()}
    return {number: ("".join(f"{n:02x}" for _, n in found), sum(e for e, _ in found)) for number, found in coded.items()}, books


def test_codes_and_codebooks(spark, monkeypatch):
    monkeypatch.setattr(vector_codes, "LEAVES", 7)
    draw = random.Random(5)
    rows = [(n, [float(np.float32(draw.choice([-0.5, 0.01, 0.25, draw.gauss(0, 0.2)]))) for _ in range(12)], n % 3 or None, "x") for n in range(90)]
    rows += [(200, rows[3][1], 1, "x"), (201, [70000.0] * 12, 1, "x")]
    odd = [(-9, None, 1, "x"), (-8, [None] * 12, 1, "x"), (-7, [float("nan")] * 12, 1, "x"), (-6, [float("inf")] * 12, 1, "x"), (300, [0.5] * 3, 1, "x"), (301, [1e30] * 12, 1, "x")]
    vectors = vector_codes.usable(spark.createDataFrame(rows + odd, COLUMNS).repartition(4))
    books = vector_codes.fit(vectors, parts=4, entries=9)
    codes, expected = plain(rows, 4, 9, 2)
    assert books.tolist() == expected
    coded = vector_codes.with_group_error(vector_codes.encode(vectors, books), "label").collect()
    assert {row.vec_id: (row.code, row.error) for row in coded} == codes and len(coded) == len(rows)
    for row in coded:
        assert row.label_error == sum(codes[n][1] for n, _, label, _ in rows if label == row.label)


def test_no_vectors(spark):
    vectors = vector_codes.usable(spark.createDataFrame([(1, None, 1, "x")], COLUMNS))
    books = vector_codes.fit(vectors)
    assert vector_codes.encode(vectors, books).count() == 0 and vector_codes.digest(books)
