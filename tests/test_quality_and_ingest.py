"""Data checks, the quality report, workbook loading and row counts."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from tests.sqlcheck import assert_same, connect
from wellpath.operators import quality
from wellpath.plans import jobs
from wellpath.sources import workbooks

CASES = [
    ("null_failures", jobs.null_failures, quality.NULL_FAILURES_SQL),
    ("unique_failures", jobs.unique_failures, quality.UNIQUE_FAILURES_SQL),
    ("accepted_value_failures", jobs.accepted_value_failures,
     quality.ACCEPTED_VALUE_FAILURES_SQL),
    ("activity_range_failures", jobs.activity_range_failures,
     quality.ACTIVITY_RANGE_FAILURES_SQL),
    ("activity_expression_failures", jobs.activity_expression_failures,
     quality.ACTIVITY_EXPRESSION_FAILURES_SQL),
    ("enforce_activity_contract", jobs.enforce_activity_contract,
     quality.ENFORCE_ACTIVITY_CONTRACT_SQL),
    ("table_row_counts", jobs.table_row_counts, quality.TABLE_ROW_COUNTS_SQL),
    ("quality_report", jobs.quality_report, quality.QUALITY_REPORT_SQL),
    ("load_hr_workbooks", jobs.load_hr_workbooks, workbooks.LOAD_HR_WORKBOOKS_SQL),
    ("load_sport_workbooks", jobs.load_sport_workbooks, workbooks.LOAD_SPORT_WORKBOOKS_SQL),
]


@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
def test_matches_result_sql(spark, data_dir, name, job, sql):
    assert_same(job(spark, data_dir), connect(data_dir), sql)


def test_report_has_every_rule(spark, small_dir):
    report = jobs.quality_report(spark, small_dir)
    assert report.count() == 89
    kinds = {r["check_name"] for r in report.select("check_name").distinct().collect()}
    assert kinds == {"not_null", "unique", "accepted_values", "accepted_range", "expression"}


def test_strict_mode_raises(spark, small_dir):
    tables = jobs.build_layers(spark, small_dir)
    with pytest.raises(quality.QualityError):
        quality.quality_report(tables, dt.date(2026, 2, 15), strict=True)


def test_each_check_kind_catches_a_planted_fault(spark):
    df = spark.createDataFrame(
        [(1, "CDI", 25, 10.0), (1, "cdi", 40, -1.0), (None, None, None, None)],
        "id long, contract string, days long, km double")
    assert quality.check_not_null(df, "id").count() == 1
    assert quality.check_unique(df, "id").first()["occurrences"] == 2
    assert quality.check_accepted_values(df, "contract", ("CDI", "CDD")).first()[0] == "cdi"
    assert quality.check_range(df, "days", 20, 30, as_of=dt.date(2026, 2, 15)).count() == 1
    assert quality.check_range(df, "km", 0, inclusive=False,
                               as_of=dt.date(2026, 2, 15)).count() == 1
    assert quality.check_expression(df, "km > 0").count() == 1


def test_rules_compile(spark, small_dir):
    tables = {"sport_activities_history": jobs.raw(spark, small_dir, "sport_activities_history")}
    rules = [r for r in quality.RULES if r.table in tables]
    report = quality.evaluate_rules(tables, rules, dt.date(2026, 2, 15))
    plan = report._jdf.queryExecution().executedPlan().toString()
    # Spark interprets lambda functions row by row.
    assert "inline(" in plan and "lambda" not in plan


def test_workbook_integers_accept_trailing_zero_decimals(spark):
    cells = [["ID salarié", "Pratique d'un sport"], ["52000.0", "Tennis"], ["12", None],
             ["#N/A", "Boxe"], ["7.5", "Judo"], [None, "Rugby"]]
    rows = spark.createDataFrame([("sport_a.xlsx", i, c) for i, c in enumerate(cells)],
                                 "file_name string, row_index long, cells array<string>")
    accepted, rejected = workbooks.load_sport_workbooks(rows)
    got = sorted(tuple(r) for r in accepted.collect())
    assert got == [(1, 52000, "Tennis"), (2, 12, "NaN")]
    assert rejected.count() == 3
    assert rejected.where(F.array_contains("reasons", "integer:id_salarie")).count() == 3


def test_daily_run_checks_each_layer(spark, tiny_dir):
    from wellpath.plans import daily_run
    summary = {r.table_name: r for r in daily_run.daily_run(spark, tiny_dir).collect()}
    for name in ("rh_info", "route_requests", "silver_rh_info",
                 "silver_sport_activities_history", "gold_rh_info",
                 "gold_sport_activities_prime_last_year", "outbox", "quality_report"):
        assert name in summary
    assert summary["quality_report"].rows == 89
    # The raw tables carry NULL distances, so strict mode stops at the raw layer.
    with pytest.raises(quality.QualityError, match="rh_info.distance_to_office_km"):
        daily_run.daily_run(spark, tiny_dir, strict=True)
