"""The daily run announces the day before and reports every checked table."""

from __future__ import annotations

import datetime as dt

from wellpath.plans.daily_run import daily_run
from wellpath.sources.tables import read_table


def test_announces_yesterday_and_lists_failed_checks(spark, tiny_dir):
    summary = {r.table_name: r for r in daily_run(spark, tiny_dir, dt.date(2026, 2, 15)).collect()}
    sent = {r.id_activity for r in spark.read.parquet(summary["outbox"].path).collect()}
    activities = read_table(spark, tiny_dir, "sport_activities_history")
    yesterday = activities.where("to_date(date_start) = DATE'2026-02-14'")
    assert sent == {r.id_activity for r in yesterday.collect()} and sent
    failed = spark.read.parquet(summary["quality_report"].path).where("status = 'fail'")
    assert sum(r.failed_checks for r in summary.values()) == failed.count()
