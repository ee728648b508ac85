"""Runs that build on each other: monthly folders, resuming, and the catch-up's result."""

from __future__ import annotations

import datetime as dt
import os

import pytest

from tests.sqlcheck import assert_same, connect
from wellpath.plans import jobs, nightly
from wellpath.session import new_location
from wellpath.sources.delivery import DeliveryError
from wellpath.sources.monthly import MonthlyTables
from wellpath.sources.sinks import write_table

LAST_BUILD = dt.date(2026, 1, 26)
NIGHTS = [dt.date(2026, 1, day) for day in (27, 28, 29)]
ROWS = "id long, day timestamp_ntz, note string"


def files_under(root: str) -> dict[str, int]:
    """Every data file with its time of change."""
    root = root.removeprefix("file:")
    return {os.path.join(folder, name): os.stat(os.path.join(folder, name)).st_mtime_ns
            for folder, _, names in os.walk(root) for name in names if name.startswith("part-")}


def rows_of(df) -> list[tuple]:
    return sorted((r.id, r.day.month, r.note) for r in df.collect())


def test_a_batch_leaves_other_months_alone(spark):
    root = new_location(spark, "monthly")
    tables = MonthlyTables(spark, root)
    first = [(k, dt.datetime(2026, 1 + k % 4, 5), "old") for k in range(12)]
    tables.put("t", spark.createDataFrame(first, ROWS), "day")
    tables.commit("first")
    before, folders = files_under(f"{root}/t"), tables.folders("t")

    # Row 1 changes within February, row 2 moves from March to February, row 20 is new.
    batch = spark.createDataFrame([(k, dt.datetime(2026, 2, 9), "new") for k in (1, 2, 20)], ROWS)
    tables.replace("t", batch, ["id"], "day")
    assert rows_of(MonthlyTables(spark, root).read("t")) == sorted((k, d.month, n) for k, d, n in first)
    tables.commit("second")

    after = tables.folders("t")
    assert {m for m in after if after[m] != folders[m]} == {"2026-02-01", "2026-03-01"}
    assert before.items() <= files_under(f"{root}/t").items()
    untouched = {f for f in before if "2026-01-01" in f or "2026-04-01" in f}
    assert untouched == {f.removeprefix("file:") for f in map(
        lambda uri: uri.replace("file:///", "/"),
        tables.read("t", ["2026-01-01", "2026-04-01"]).inputFiles())}
    want = [(k, d.month, n) for k, d, n in first if k not in (1, 2)] + [(k, 2, "new") for k in (1, 2, 20)]
    again = MonthlyTables(spark, root)
    assert again.runs == ["first", "second"]
    assert rows_of(again.read("t")) == sorted(want)


def test_tables_may_be_empty_or_lose_a_month(spark):
    tables = MonthlyTables(spark, new_location(spark, "monthly"))
    tables.put("t", spark.createDataFrame([], ROWS), "day")
    assert tables.read("t").isEmpty()
    tables.replace("t", spark.createDataFrame([(1, None, "x"), (2, dt.datetime(2026, 1, 1), "x")], ROWS),
                   ["id"], "day")
    tables.replace("t", spark.createDataFrame([(1, dt.datetime(2026, 1, 3), "y")], ROWS), ["id"], "day")
    assert list(tables.folders("t")) == ["2026-01-01"]
    assert rows_of(tables.read("t")) == [(1, 1, "y"), (2, 1, "x")]


def catch_up(spark, data_dir, root, log, nights, sender=lambda payload: 200):
    return nightly.catch_up(spark, data_dir, root, LAST_BUILD, nights, sender, log)


def test_catch_up_matches_its_sql(spark, data_dir):
    log = write_table(jobs.raw(spark, data_dir, "sent_log"), new_location(spark, "sent_log"))
    got = catch_up(spark, data_dir, new_location(spark, "nightly"), log, NIGHTS)
    assert_same(got, connect(data_dir), nightly.CATCH_UP_SQL)


def test_runs_read_no_more_than_they_need(spark, tiny_dir, monkeypatch):
    read, put, written = {}, MonthlyTables.put, jobs.written

    def recording_put(tables, name, rows, date=None):
        read.setdefault(name, []).append(rows.inputFiles())
        put(tables, name, rows, date)

    def recording_written(spark, rows, name):
        read.setdefault(name, []).append(rows.inputFiles())
        return written(spark, rows, name)

    monkeypatch.setattr(MonthlyTables, "put", recording_put)
    monkeypatch.setattr(jobs, "written", recording_written)
    log = write_table(jobs.raw(spark, tiny_dir, "sent_log"), new_location(spark, "sent_log"))
    # A night named twice runs once.
    got = catch_up(spark, tiny_dir, new_location(spark, "nightly"), log, NIGHTS + NIGHTS[:1])
    assert got.count() == len(read["activity_batch"]) == len(NIGHTS)

    for name in (nightly.ACTIVITIES, nightly.AWARDS):
        assert all(f"/{name}/" in file for files in read[f"checks_{name}"] for file in files)
    assert all("/_month=2026-" in file for file in read[nightly.AWARDS][0])
    assert not any("sport_activities_history.parquet" in file
                   for files in read["activity_batch"] for file in files)


def test_a_stopped_series_resumes(spark, tiny_dir):
    # No message was delivered yet, so every night has some to post.
    log = write_table(jobs.raw(spark, tiny_dir, "sent_log").limit(0), new_location(spark, "sent_log"))
    root = new_location(spark, "nightly")

    def refuse(payload):
        return 503

    with pytest.raises(DeliveryError):
        catch_up(spark, tiny_dir, root, log, NIGHTS[:1], refuse)
    got = catch_up(spark, tiny_dir, root, log, NIGHTS[:2]).orderBy("run_date").collect()
    sent = [r.id_activity for r in spark.read.parquet(log).where("http_status = 200").collect()]
    assert len(sent) == len(set(sent)) == sum(r.messages_due for r in got) > 0
    assert MonthlyTables(spark, root).runs == [f"build {LAST_BUILD}", *[f"night {d}" for d in NIGHTS[:2]]]

    whole = write_table(jobs.raw(spark, tiny_dir, "sent_log").limit(0), new_location(spark, "sent_log"))
    assert catch_up(spark, tiny_dir, new_location(spark, "nightly"), whole, NIGHTS[:2]).orderBy(
        "run_date").collect() == got
