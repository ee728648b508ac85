"""Inner-product search against scoring every pair."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F

from wellpath.llm import vector_search
from wellpath.llm.vector_search import best_matches


def brute(rows, asks, count=5):
    """(query_id, rank, vec_id, score) of all pairs, sorted."""
    usable = [(k, key, [int(256 * x // 1) for x in vector]) for k, (key, vector) in enumerate(rows)]
    found = []
    for k, key, vector in usable:
        if asks(key):
            scored = sorted((-sum(a * b for a, b in zip(vector, other)), other_key)
                            for j, other_key, other in usable if j != k)
            found += [(key, rank, other, -score) for rank, (score, other) in
                      enumerate(scored[:count], 1)]
    return sorted(found)


@pytest.mark.parametrize("spread", [1.0, 1e6])
def test_matches_equal_a_scan_of_all_pairs(spark, monkeypatch, spread):
    monkeypatch.setattr(vector_search, "BLOCK", 150)
    monkeypatch.setattr(vector_search, "QUERY_BLOCK", 20)
    rnd = random.Random(11)
    rows = [(k, [rnd.gauss(0, spread) for _ in range(40)]) for k in range(500)]
    # One vector many times over: all its copies tie.
    rows += [(k, rows[10][1]) for k in range(500, 700)]
    # A repeated row counts as another row.
    rows.append(rows[20])
    df = spark.createDataFrame(rows, "vec_id bigint, embedding array<double>").withColumn("row", F.lit(1))
    got = best_matches(df.repartition(4), F.expr("vec_id % 10 = 0"))
    assert sorted(tuple(r) for r in got.collect()) == brute(rows, lambda key: key % 10 == 0)


def test_odd_vectors(spark):
    schema = "vec_id bigint, embedding array<float>"
    rows = [(0, [1.0, 1.0]), (1, [2.0]), (None, [2.0, 0.0]), (2, None), (3, [None]),
            (50, [float("inf")]), (100, [])]
    got = best_matches(spark.createDataFrame(rows, schema), F.expr("vec_id % 50 = 0"))
    unit = 256 * 512
    assert sorted(((r.query_id, r["rank"], r.vec_id, r.score) for r in got.collect()), key=str) == [
        (0, 1, 1, unit), (0, 2, None, unit), (0, 3, 100, 0),
        (100, 1, 0, 0), (100, 2, 1, 0), (100, 3, None, 0)]
    alone = spark.createDataFrame(rows[:1], schema)
    assert best_matches(alone, F.expr("vec_id % 50 = 0")).isEmpty()
    assert best_matches(alone, F.lit(False)).isEmpty()
    assert best_matches(alone.limit(0), F.expr("vec_id % 50 = 0")).isEmpty()
