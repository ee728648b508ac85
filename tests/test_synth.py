"""Sampling declarations and synthesising activities: counts, ranges, determinism."""

from __future__ import annotations

import datetime as dt
import re

from pyspark.sql import functions as F

from wellpath.operators import activities as act
from wellpath.operators import synth
from wellpath.plans import jobs

DECL = "id_duo long, id_salarie long, type_activity string"


def _declared(spark):
    """Made-up declarations, with the placeholder, a NULL and a repeated employee."""
    rows = [(1, 10, "Tennis"), (2, 11, "NaN"), (3, 12, None), (4, 13, "Runing"),
            (5, 13, "Natation"), (6, 14, "Randonnée"), (7, 15, "nan")]
    return act.declared_sports(spark.createDataFrame(rows, DECL))


def test_sample_draws_only_real_declarations_uniformly(spark):
    declared = _declared(spark)
    real = {(r.id_salarie, r.type_activity) for r in declared.collect()}
    n = 6000
    sample = synth.sample_declarations(spark, declared, n, seed=3)
    rows = sample.collect()
    assert len(rows) == n and len({r.draw for r in rows}) == n
    counts = {}
    for r in rows:
        assert (r.id_salarie, r.type_activity) in real
        counts[(r.id_salarie, r.type_activity)] = counts.get((r.id_salarie, r.type_activity), 0) + 1
    assert set(counts) == real
    expected = n / len(real)
    # Each of the 5 declarations is drawn 1,200 times on average; 5 sigma is ~160.
    assert all(abs(c - expected) < 200 for c in counts.values()), counts


def test_sample_is_independent_of_partitioning(spark):
    declared = _declared(spark)
    a = synth.sample_declarations(spark, declared, 500, seed=9)
    b = synth.sample_declarations(spark, declared.repartition(5), 500, seed=9)
    assert a.exceptAll(b).isEmpty() and b.exceptAll(a).isEmpty()
    c = synth.sample_declarations(spark, declared, 500, seed=10)
    assert not a.exceptAll(c).isEmpty()


def test_synthetic_activities_follow_the_generator_rules(spark):
    start, end = dt.datetime(2025, 1, 1), dt.datetime(2026, 2, 14)
    samples = synth.sample_declarations(spark, _declared(spark), 3000, seed=1)
    acts = synth.synthesize_activities(samples, start, end, seed=1, first_id=100).collect()
    assert sorted(a.id_activity for a in acts) == list(range(100, 3100))
    speeds = {"Randonnée": (3000, 6000), "Runing": (5000, 15000), "Natation": (600, 2500)}
    for a in acts:
        minutes = (a.date_end - a.date_start).total_seconds() / 60
        assert minutes == int(minutes) and 30 <= minutes <= 180
        assert start <= a.date_start < end
        assert re.fullmatch(r"Score: (10|[0-9])/10", a.comments)
        if a.type_activity in speeds:
            lo, hi = speeds[a.type_activity]
            assert round(lo / 60 * minutes) - 1 <= a.distance_m <= round(hi / 60 * minutes) + 1
        else:
            assert a.distance_m is None
    minutes_seen = {int((a.date_end - a.date_start).total_seconds() // 60) for a in acts}
    assert {30, 180} <= minutes_seen


def test_registered_synthesis_grows_with_the_declarations(spark, tiny_dir):
    declared = act.declared_sports(jobs.raw(spark, tiny_dir, "sport_enterprise")).count()
    out = jobs.synthesize_activities(spark, tiny_dir)
    assert out.count() == 10 * declared
    assert out.where(F.col("date_end") <= F.col("date_start")).isEmpty()
