"""Cleaned activities, summaries, awards, the feed and incremental loads."""

from __future__ import annotations

import pytest

from tests.sqlcheck import assert_same, connect
from wellpath.operators import activities as act
from wellpath.operators import awards, feed, incremental
from wellpath.plans import jobs

LOADED = ("dbt_loaded_at",)

CASES = [
    ("declared_sports", jobs.declared_sports, act.DECLARED_SPORTS_SQL, LOADED),
    ("enrich_activities", jobs.enrich_activities, act.ENRICH_ACTIVITIES_SQL, LOADED),
    ("activity_summary", jobs.activity_summary, act.ACTIVITY_SUMMARY_SQL, ()),
    ("monthly_activity_by_unit", jobs.monthly_activity_by_unit,
     act.MONTHLY_ACTIVITY_BY_UNIT_SQL, ()),
    ("sport_participation", jobs.sport_participation, act.SPORT_PARTICIPATION_SQL, ()),
    ("annual_award", jobs.annual_award, awards.ANNUAL_AWARD_SQL, ()),
    ("prorated_award", jobs.prorated_award, awards.PRORATED_AWARD_SQL, LOADED),
    ("award_leaderboard", jobs.award_leaderboard, awards.AWARD_LEADERBOARD_SQL, ()),
    ("award_days_by_unit", jobs.award_days_by_unit, awards.AWARD_DAYS_BY_UNIT_SQL, ()),
    ("refresh_annual_award", jobs.refresh_annual_award, awards.REFRESH_ANNUAL_AWARD_SQL, ()),
    ("refresh_prorated_award", jobs.refresh_prorated_award,
     awards.REFRESH_PRORATED_AWARD_SQL, LOADED),
    ("daily_feed", jobs.daily_feed, feed.DAILY_FEED_SQL, LOADED),
    ("refresh_daily_feed", jobs.refresh_daily_feed, feed.REFRESH_DAILY_FEED_SQL, LOADED),
    ("render_messages", jobs.render_messages, feed.RENDER_MESSAGES_SQL, ()),
    ("message_outbox", jobs.message_outbox, feed.DELIVER_MESSAGES_SQL, ()),
    ("delivery_report", jobs.delivery_report, feed.DELIVERY_REPORT_SQL, ()),
    ("delivery_latency", jobs.delivery_latency, feed.DELIVERY_LATENCY_SQL, ()),
    ("weekly_activity_trend", jobs.weekly_activity_trend, act.WEEKLY_ACTIVITY_TREND_SQL, ()),
    ("activity_high_water_mark", jobs.activity_high_water_mark,
     incremental.ACTIVITY_HIGH_WATER_MARK_SQL, ()),
    ("late_arrivals", jobs.late_arrivals, incremental.LATE_ARRIVALS_SQL, ()),
    ("rows_of_changed_employees", jobs.rows_of_changed_employees,
     incremental.ROWS_OF_CHANGED_EMPLOYEES_SQL, LOADED),
    ("refresh_silver_activities", jobs.refresh_silver_activities,
     incremental.REFRESH_SILVER_ACTIVITIES_SQL, LOADED),
]


@pytest.mark.parametrize("name,job,sql,drop", CASES, ids=[c[0] for c in CASES])
def test_matches_result_sql(spark, data_dir, name, job, sql, drop):
    assert_same(job(spark, data_dir), connect(data_dir), sql, drop)


def test_leaderboard_is_ordered(spark, small_dir):
    positions = [r["position"] for r in jobs.award_leaderboard(spark, small_dir).collect()]
    assert positions == sorted(positions)


def test_late_rows_kept_equals_full_build(spark, small_dir):
    """With late rows kept, the incremental load equals the full build."""
    full = jobs.enrich_activities(spark, small_dir).drop("dbt_loaded_at")
    kept = jobs.refresh_silver_activities(spark, small_dir, late="keep").drop("dbt_loaded_at")
    assert full.exceptAll(kept).isEmpty() and kept.exceptAll(full).isEmpty()
