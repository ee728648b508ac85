"""Streams equal their batch results, across a stop and a restart."""

from __future__ import annotations

import datetime as dt
import os
import shutil
import tempfile

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from wellpath.operators import activities as act
from wellpath.operators import awards, commute
from wellpath.sources.tables import read_table, table_path
from wellpath.streaming import streams


def _split_into_files(data_dir: str, name: str, parts: int) -> list[str]:
    """The table cut into ``parts`` files in arrival (row) order, in a new folder."""
    table = pq.read_table(table_path(data_dir, name))
    out = tempfile.mkdtemp(prefix=f"split-{name}-")
    size = -(-table.num_rows // parts)
    paths = []
    for i in range(parts):
        path = os.path.join(out, f"part-{i:03d}.parquet")
        pq.write_table(table.slice(i * size, size), path)
        paths.append(path)
    return paths


def _arrive(paths: list[str], folder: str) -> None:
    for p in paths:
        shutil.copy(p, os.path.join(folder, os.path.basename(p)))


def _same(a, b):
    assert a.exceptAll(b).isEmpty() and b.exceptAll(a).isEmpty()


@pytest.fixture()
def work():
    return tempfile.mkdtemp(prefix="stream-test-")


def test_stream_activities_survives_restart(spark, small_dir, work):
    parts = _split_into_files(small_dir, "sport_activities_history", 4)
    source = os.path.join(work, "in")
    os.makedirs(source)
    staff = commute.clean_employees(read_table(spark, small_dir, "rh_info")).cache()
    sink, ckpt = os.path.join(work, "out"), os.path.join(work, "ckpt")
    _arrive(parts[:2], source)
    streams.stream_activities(spark, source, staff, sink, ckpt, max_files_per_trigger=1)
    _arrive(parts[2:], source)
    streams.stream_activities(spark, source, staff, sink, ckpt, max_files_per_trigger=1)
    got = spark.read.parquet(sink).drop("dbt_loaded_at")
    assert got.count() == got.select("id_activity").distinct().count()
    want = (act.enrich_activities(read_table(spark, small_dir, "sport_activities_history"),
                                  staff).drop("dbt_loaded_at").distinct())
    _same(got, want)


def test_stream_awards_survive_restart(spark, small_dir, work):
    parts = _split_into_files(small_dir, "sport_activities_history", 3)
    source = os.path.join(work, "in")
    os.makedirs(source)
    staff = commute.clean_employees(read_table(spark, small_dir, "rh_info")).cache()
    silver = os.path.join(work, "silver")
    sink = os.path.join(work, "awards")
    as_of = dt.date(2026, 2, 15)
    for batch in (parts[:1], parts[1:]):
        _arrive(batch, source)
        streams.stream_activities(spark, source, staff, silver, os.path.join(work, "c1"))
        streams.stream_awards(spark, silver, sink, os.path.join(work, "c2"), as_of)
    got = streams.read_awards(spark, sink).drop("dbt_loaded_at")
    once = spark.read.parquet(silver)
    want = awards.prorated_award(once, as_of).drop("dbt_loaded_at")
    _same(got, want)


def test_stream_event_counts_survive_restart(spark, small_dir, work):
    parts = _split_into_files(small_dir, "metric_events", 3)
    source = os.path.join(work, "in")
    os.makedirs(source)
    sink, ckpt = os.path.join(work, "out"), os.path.join(work, "ckpt")
    for batch in (parts[:2], parts[2:]):
        _arrive(batch, source)
        streams.stream_event_counts(spark, source, sink, ckpt, max_files_per_trigger=1)
    got = streams.read_event_counts(spark, sink)
    events = read_table(spark, small_dir, "metric_events")
    want = (events.groupBy("host", "name", F.date_trunc("minute", "ts")
                           .cast("timestamp_ntz").alias("minute"))
            .agg(F.count(F.lit(1)).alias("events"),
                 F.sum(F.when(~F.isnan("value"), F.col("value"))).alias("value_sum")))
    _same(got, want)


def test_compacted_upserts_equal_the_log(spark, small_dir, work):
    parts = _split_into_files(small_dir, "metric_events", 3)
    source = os.path.join(work, "in")
    os.makedirs(source)
    sink, ckpt = os.path.join(work, "out"), os.path.join(work, "ckpt")
    keys = ["host", "name", "minute"]
    _arrive(parts[:2], source)
    streams.stream_event_counts(spark, source, sink, ckpt, max_files_per_trigger=1)
    first = streams.compact_upserts(spark, sink, keys, os.path.join(work, "snap1"))
    _arrive(parts[2:], source)
    streams.stream_event_counts(spark, source, sink, ckpt, max_files_per_trigger=1)
    second = streams.compact_upserts(spark, sink, keys, os.path.join(work, "snap2"),
                                     previous_snapshot=first)
    cols = ["host", "name", "minute", "events", "value_sum", "dbt_loaded_at"]
    _same(spark.read.parquet(second).select(*cols),
          streams.read_upserts(spark, sink, keys).select(*cols))
