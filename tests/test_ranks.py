"""Exact nearest-rank quantiles against a brute-force sort."""

from __future__ import annotations

import math
import random

from wellpath.operators.ranks import nearest_rank


def brute(values, q):
    values = sorted(values)
    return values[math.ceil(q * len(values) - 1e-12) - 1]


def test_nearest_rank_matches_sorting(spark):
    rnd = random.Random(7)
    rows = []
    for g in range(6):
        n = [1, 2, 3, 10, 500, 4000][g]
        for _ in range(n):
            # Few distinct values in some groups, so ties are common.
            v = float(rnd.randint(0, 5)) if g % 2 else rnd.gauss(100, 30)
            rows.append((g, v))
    df = spark.createDataFrame(rows, "g int, v double")
    qs = {"p0": "0", "p10": "0.1", "p50": "0.5", "p90": "0.9", "p100": "1"}
    got = {r.g: r for r in nearest_rank(df, ["g"], "v", qs).collect()}
    for g in range(6):
        values = [v for gg, v in rows if gg == g]
        assert got[g].n == len(values)
        for name, q in qs.items():
            want = min(values) if float(q) == 0 else brute(values, float(q))
            assert got[g][name] == want, (g, name)


def test_single_group_lower_median(spark):
    df = spark.createDataFrame([(i,) for i in [5, 1, 9, 7, 3, 3]], "v long")
    out = nearest_rank(df, [], "v", {"m": "0.5"}).collect()
    assert out[0].m == 3 and out[0].n == 6


def test_heavy_ties_and_no_rows(spark):
    ties = spark.range(20_000).selectExpr("CAST(IF(id % 2 = 0, 7, id) AS bigint) AS v")
    values = sorted(7 if i % 2 == 0 else i for i in range(20_000))
    out = nearest_rank(ties, [], "v", {"m": "0.5", "h": "0.9"}).first()
    assert (out.n, out.m, out.h) == (20_000, brute(values, 0.5), brute(values, 0.9))
    assert nearest_rank(ties.limit(0), [], "v", {"m": "0.5"}).isEmpty()
