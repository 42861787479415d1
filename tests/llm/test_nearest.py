"""Exact search for the highest products against brute force."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F

from attendflow.llm import nearest


def expected(rows, k):
    """Products of vectors padded with zeros, highest first, then the smaller id."""
    usable = [(i, v) for i, v in rows if i is not None and v is not None]
    found = []
    for query, asked in usable:
        if query % 5 == 0:
            scores = sorted((-sum(a * b for a, b in zip(asked, v)), i) for i, v in usable if i != query)
            found += [(query, rank, i, -score) for rank, (score, i) in enumerate(scores[:k], 1)]
    return sorted(found)


def vectors(size, largest):
    """Vectors made up for the test: ties, copies, zeros, short, long, empty and missing ones."""
    r = random.Random(size)
    rows = [(i, [r.randint(-largest, largest) for _ in range(6)]) for i in range(size)]
    rows += [(size + i, rows[7][1]) for i in range(40)]
    return rows + [(900, [0] * 6), (905, [largest]), (910, []), (915, None), (None, [1] * 6), (920, [largest] * 9)]


@pytest.mark.parametrize("largest", [3, 60, 5000, nearest.LARGEST])
def test_equals_brute_force(spark, monkeypatch, largest):
    monkeypatch.setattr(nearest, "CANDIDATE_BLOCK", 150)
    monkeypatch.setattr(nearest, "QUERY_BLOCK", 30)
    monkeypatch.setattr(nearest, "FIRST_WAVE", 20)
    monkeypatch.setattr(nearest, "SAMPLE", 64)
    rows = vectors(400, largest)
    table = spark.createDataFrame([(*row, 1, "x") for row in rows], "vec_id bigint, vector array<bigint>, score int, block string")
    found = nearest.highest_products(table, F.col("vec_id") % 5 == 0, 7)
    assert sorted(tuple(r) for r in found.collect()) == expected(rows, 7)


def test_few_rows_and_none(spark):
    table = spark.createDataFrame([(0, [1, 2]), (1, [3, 4]), (2, [0, 0])], "vec_id bigint, vector array<bigint>")
    found = nearest.highest_products(table, F.col("vec_id") == 0)
    assert [tuple(r) for r in found.orderBy("rank").collect()] == [(0, 1, 1, 11), (0, 2, 2, 0)]
    assert nearest.highest_products(table, F.lit(False)).count() == 0
    assert nearest.highest_products(table.limit(0), F.lit(True)).count() == 0
    assert nearest.highest_products(table.limit(1), F.lit(True)).count() == 0


def test_repeated_rows_each_count(spark):
    table = spark.createDataFrame([(0, [1]), (0, [1]), (1, [5]), (1, [5])], "vec_id bigint, vector array<bigint>")
    found = nearest.highest_products(table, F.col("vec_id") == 1, 3)
    assert {(r.vec_id, r.score) for r in found.collect()} == {(0, 5)}


def test_whole_components(spark):
    rows = [([0.5, -0.01],), ([1.0, None],), ([float("nan")],), ([float("inf")],), (None,), ([],), ([1e30],)]
    table = spark.createDataFrame(rows, "v array<float>")
    found = [r[0] for r in table.select(nearest.whole_components(F.col("v"))).collect()]
    assert found == [[32, -1], None, None, None, None, [], [nearest.LARGEST]]
