"""Reports for HR: employees and bonuses over time, statements and award audits.

Like all jobs, each takes a session and the folder of raw tables.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from wellpath.operators import audits, hr_history
from wellpath.plans import jobs
from wellpath.sources.tables import HR_LOADS, table_path


def _loads(spark: SparkSession, data_dir: str) -> DataFrame:
    return spark.read.schema(HR_LOADS).parquet(table_path(data_dir, "hr_loads"))


def bonus_history(spark, data_dir):
    """The mobility bonus of each employee at each monthly load, with its change."""
    return hr_history.bonus_history(_loads(spark, data_dir))


def employee_history(spark, data_dir):
    """Unit, contract, salary, leave and commute of each employee, with validity periods."""
    return hr_history.employee_history(_loads(spark, data_dir))


def benefits_statement(spark, data_dir, as_of: dt.date = jobs.AS_OF):
    """Every benefit that each employee has or could have."""
    return audits.benefits_statement(
        jobs.raw(spark, data_dir, "rh_info"), jobs.materialized_employees(spark, data_dir),
        jobs.annual_award(spark, data_dir), jobs.prorated_award(spark, data_dir, as_of))


def award_drift(spark, data_dir, as_of: dt.date = jobs.AS_OF):
    """Awards that the incremental refreshes left different from a full rebuild."""
    last_year = audits.award_drift(
        jobs.refresh_annual_award(spark, data_dir), jobs.annual_award(spark, data_dir),
        as_of.year - 1, "nombre_activites_2025")
    this_year = audits.award_drift(
        jobs.refresh_prorated_award(spark, data_dir, as_of=as_of),
        jobs.prorated_award(spark, data_dir, as_of), as_of.year, "nombre_activites_this_year")
    return last_year.unionByName(this_year)


def award_overlap_audit(spark, data_dir):
    """Whether the 2025 wellness days hold when overlapping recordings count once."""
    return audits.award_overlap_audit(jobs.annual_award(spark, data_dir),
                                      jobs.raw(spark, data_dir, "sport_activities_history"))


def activities_at_their_time(spark, data_dir):
    """The activity table with each employee's unit, contract and commute of that day."""
    activities = jobs.raw(spark, data_dir, "sport_activities_history")
    return jobs.written(spark, hr_history.activities_at_their_time(activities, _loads(spark, data_dir)),
                        "activities_at_their_time")
