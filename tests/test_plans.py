"""Plan properties: no Python in the hot path, no single-partition window over
rows, no nested-loop or Cartesian joins.

Every job is planned (not run) over the small data set and its physical
plan inspected. Python runs only where the outside world is reached
(workbook decoding, routing requests, chat delivery), none of which is a
job here. The only window without a partition key runs over the histogram of
activity counts in the leaderboard, whose size is bounded by the square root
of twice the number of activities.
"""

from __future__ import annotations

import re

import pytest

from wellpath.operators import quality
from wellpath.plans import daily_run, jobs

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "MapInPandas", "PythonMapInArrow",
                "FlatMapGroupsInPandas", "AggregateInPandas", "WindowInPandas",
                "FlatMapCoGroupsInPandas")
UNPARTITIONED_WINDOW_ALLOWED = {"award_leaderboard"}

JOBS = {name: getattr(jobs, name) for name in (
    "daily_feed", "render_messages", "message_outbox", "delivery_report", "mobility_bonus",
    "incorrect_commutes", "potential_mobility_bonus", "bonus_cost_by_unit", "commute_mode_share",
    "sport_participation", "activity_summary", "annual_award", "prorated_award",
    "award_leaderboard", "award_days_by_unit", "monthly_activity_by_unit", "parse_route_replies",
    "unresolved_routes", "backfill_distances", "redact_addresses", "duration_quantiles",
    "approx_duration_quantiles", "mean_task_duration", "series_summary", "database_status",
    "target_outages", "run_time_bands", "map_metric_names", "select_series", "latest_value",
    "resample_series", "counter_increase", "counter_rate", "counter_resets",
    "task_outcomes_last_20m", "failed_runs_last_hour", "status_distribution", "null_failures",
    "unique_failures", "accepted_value_failures", "activity_range_failures",
    "activity_expression_failures", "table_row_counts", "activity_high_water_mark",
    "late_arrivals", "shortest_unique_name", "name_candidates", "display_name_collisions",
    "validate_commute", "clean_employees", "declared_sports", "enrich_activities",
    "rows_of_changed_employees", "synthesize_activities", "weekly_activity_trend")}


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def unpartitioned_windows(plan: str) -> list[str]:
    """Window lines fed by a single-partition exchange (through sorts and projections)."""
    lines = plan.splitlines()
    found = []
    for i, line in enumerate(lines):
        if not re.search(r"\bWindow \[", line):
            continue
        for below in lines[i + 1:]:
            op = below.lstrip(" :+-")
            if op.startswith("Exchange SinglePartition"):
                found.append(line.strip())
                break
            if not op.startswith(("Sort ", "Project ", "Filter ")):
                break
    return found


@pytest.mark.parametrize("name", sorted(JOBS))
def test_plan_stays_in_the_jvm(spark, tiny_dir, name):
    plan = plan_text(JOBS[name](spark, tiny_dir))
    assert not [n for n in PYTHON_NODES if n in plan], plan
    assert "NestedLoopJoin" not in plan and "CartesianProduct" not in plan, plan
    if name not in UNPARTITIONED_WINDOW_ALLOWED:
        assert not unpartitioned_windows(plan), plan


def test_leaderboard_window_runs_over_the_histogram(spark, tiny_dir):
    plan = plan_text(jobs.award_leaderboard(spark, tiny_dir))
    windows = unpartitioned_windows(plan)
    assert len(windows) == 1 and "_n" in windows[0]


def test_daily_run_is_registered_as_a_job():
    assert callable(daily_run.daily_run)


def test_quality_rules_scan_each_table_once(spark, tiny_dir):
    tables = {name: jobs.raw(spark, tiny_dir, name) for name in quality.RAW_RULE_TABLES}
    rules = [r for r in quality.RULES if r.table in tables]
    plan = plan_text(quality.evaluate_rules(tables, rules, jobs.AS_OF))
    assert plan.count("FileScan parquet") == len(tables)
