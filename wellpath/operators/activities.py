"""Declarations and activities: the cleaned layer and its summaries."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wellpath.functions import vocab
from wellpath.functions.columns import duration_minutes, loaded_at, ntz
from wellpath.operators.commute import CLEAN_EMPLOYEES_SQL

SILVER_ACTIVITY_COLUMNS = [
    "id_activity", "id_salarie", "name_salarie", "bu_salarie", "date_start", "type_activity",
    "distance_m", "date_end", "comments", "dbt_loaded_at",
]

GROUP_KEYS = ["id_salarie", "name_salarie", "bu_salarie"]


def declared_sports(raw: DataFrame, run_ts: dt.datetime | None = None) -> DataFrame:
    """Real sport declarations: drops the `NaN` placeholder and missing values."""
    return (raw.where(F.col("type_activity") != F.lit(vocab.NO_SPORT))
            .select("id_duo", "id_salarie", "type_activity",
                    loaded_at(run_ts).alias("dbt_loaded_at")))


def enrich_activities(activities: DataFrame, employees: DataFrame,
                      run_ts: dt.datetime | None = None) -> DataFrame:
    """Every activity with the employee's display name and business unit.

    A left join keeps activities of unknown employees with NULL name and
    unit. Give employees as a written table: adaptive execution can then
    broadcast them if they are small, or else split an employee with very many
    activities across tasks.
    """
    names = employees.select("id_salarie", "name_salarie", "bu_salarie")
    return (activities.join(names, "id_salarie", "left")
            .withColumn("dbt_loaded_at", loaded_at(run_ts))
            .select(*SILVER_ACTIVITY_COLUMNS))


def filter_period(df: DataFrame, column: str, start: dt.datetime | None = None,
                  end: dt.datetime | None = None) -> DataFrame:
    """Inclusive range on a timestamp column; either bound may be absent."""
    cond = F.lit(True)
    if start is not None:
        cond = cond & (F.col(column) >= ntz(start))
    if end is not None:
        cond = cond & (F.col(column) <= ntz(end))
    return df.where(cond)


def summarize(activities: DataFrame, count_name: str = "activities",
              sports_name: str = "sports", latest_name: str = "latest_start",
              employees: DataFrame | None = None) -> DataFrame:
    """Per (employee, name, unit): rows, distinct sports and the latest start.

    With ``employees``, ``activities`` are raw ones: they are counted per
    employee inside each task first, and only the counts are joined with names
    and units. An employee listed several times counts as often, as after a join
    of the activities themselves.
    """
    keys = GROUP_KEYS if employees is None else ["id_salarie"]
    counts = activities.groupBy(*keys).agg(
        F.count(F.lit(1)).alias(count_name),
        F.count_distinct("type_activity").alias(sports_name),
        F.max("date_start").alias(latest_name),
    )
    if employees is None:
        return counts
    names = employees.groupBy(*GROUP_KEYS).agg(F.count(F.lit(1)).alias("_listed"))
    listed = F.coalesce("_listed", F.lit(1))
    return (counts.join(names, "id_salarie", "left")
            .withColumn(count_name, F.col(count_name) * listed)
            .select(*GROUP_KEYS, count_name, sports_name, latest_name))


def activity_summary(activities: DataFrame, employees: DataFrame | None = None) -> DataFrame:
    """Activity count, distinct sports and latest start over all activities."""
    return summarize(activities, employees=employees)


def monthly_activity_by_unit(activities: DataFrame) -> DataFrame:
    """Monthly volume per business unit and sport for the dashboards."""
    return (activities
            .withColumn("month", F.trunc(F.to_date("date_start"), "month"))
            .groupBy("month", "bu_salarie", "type_activity")
            .agg(F.count(F.lit(1)).alias("activities"),
                 F.count_distinct("id_salarie").alias("employees"),
                 F.sum(F.col("distance_m") / F.lit(1000.0)).alias("distance_km"),
                 F.sum(duration_minutes()).alias("minutes")))


def sport_participation(employees: DataFrame, declared: DataFrame, activities: DataFrame,
                        start: dt.datetime, end: dt.datetime) -> DataFrame:
    """Per business unit: employees, those declaring a sport, those active in a period.

    ``declared`` are real declarations; ``activities`` count when they start
    in [start, end). Both become distinct employee ids (partially
    aggregated) before they meet the employee table, so a very active
    employee adds one row, not thousands.
    """
    who_declared = declared.select("id_salarie").distinct() \
        .withColumn("_declared", F.lit(True))
    who_active = (activities.where((F.col("date_start") >= ntz(start))
                                   & (F.col("date_start") < ntz(end)))
                  .select("id_salarie").distinct().withColumn("_active", F.lit(True)))
    flags = (employees.select("id_salarie", "bu_salarie")
             .join(who_declared, "id_salarie", "left")
             .join(who_active, "id_salarie", "left"))
    declared_flag = F.coalesce(F.col("_declared"), F.lit(False))
    active_flag = F.coalesce(F.col("_active"), F.lit(False))
    return flags.groupBy("bu_salarie").agg(
        F.count(F.lit(1)).alias("employees"),
        F.count_if(declared_flag).alias("declared"),
        F.count_if(active_flag).alias("active"),
        F.count_if(declared_flag & ~active_flag).alias("declared_inactive"))


def weekly_activity_trend(activities: DataFrame) -> DataFrame:
    """Per week (starting Monday) and business unit: activities, active employees
    and the change in activities from the previous calendar week (0 when the
    unit had none that week).

    The window runs over the small weekly table, partitioned by unit.
    """
    weekly = (activities
              .withColumn("week", F.to_date(F.date_trunc("week", F.col("date_start"))))
              .groupBy("week", "bu_salarie")
              .agg(F.count(F.lit(1)).alias("activities"),
                   F.count_distinct("id_salarie").alias("employees")))
    w = Window.partitionBy("bu_salarie").orderBy("week")
    previous = F.when(F.lag("week").over(w) == F.date_sub(F.col("week"), 7),
                      F.lag("activities").over(w)).otherwise(F.lit(0))
    return weekly.select("week", "bu_salarie", "activities", "employees",
                         (F.col("activities") - previous).alias("change"))


# Result SQL: what the queries return, stated in DuckDB SQL over the raw tables
# (registered as views); the tests compare the Spark results with it.
DECLARED_SPORTS_SQL = """
SELECT id_duo, id_salarie, type_activity, now() AS dbt_loaded_at
FROM sport_enterprise WHERE type_activity <> 'NaN'
"""

ENRICH_ACTIVITIES_SQL = f"""
WITH e AS ({CLEAN_EMPLOYEES_SQL})
SELECT a.id_activity, a.id_salarie, e.name_salarie, e.bu_salarie, a.date_start,
       a.type_activity, a.distance_m, a.date_end, a.comments, now() AS dbt_loaded_at
FROM sport_activities_history a LEFT JOIN e ON e.id_salarie = a.id_salarie
"""

# Fractional minutes from date_start to date_end.
DURATION_MINUTES_SQL = "(epoch_us(date_end) - epoch_us(date_start)) / 60000000.0"

ACTIVITY_SUMMARY_SQL = f"""
WITH s AS ({ENRICH_ACTIVITIES_SQL})
SELECT id_salarie, name_salarie, bu_salarie, count(*) AS activities,
       count(DISTINCT type_activity) AS sports, max(date_start) AS latest_start
FROM s GROUP BY id_salarie, name_salarie, bu_salarie
"""

MONTHLY_ACTIVITY_BY_UNIT_SQL = f"""
WITH s AS ({ENRICH_ACTIVITIES_SQL})
SELECT CAST(date_trunc('month', date_start) AS DATE) AS month, bu_salarie, type_activity,
       count(*) AS activities, count(DISTINCT id_salarie) AS employees,
       sum(CAST(distance_m AS DOUBLE) / 1000) AS distance_km,
       sum({DURATION_MINUTES_SQL}) AS minutes
FROM s GROUP BY 1, 2, 3
"""

SPORT_PARTICIPATION_SQL = f"""
WITH e AS ({CLEAN_EMPLOYEES_SQL}),
d AS (SELECT DISTINCT id_salarie FROM sport_enterprise WHERE type_activity <> 'NaN'),
a AS (SELECT DISTINCT id_salarie FROM sport_activities_history
      WHERE date_start >= TIMESTAMP '2025-01-01' AND date_start < TIMESTAMP '2026-01-01'),
f AS (SELECT e.bu_salarie, d.id_salarie IS NOT NULL AS declared,
             a.id_salarie IS NOT NULL AS active
      FROM e LEFT JOIN d ON d.id_salarie = e.id_salarie
             LEFT JOIN a ON a.id_salarie = e.id_salarie)
SELECT bu_salarie, count(*) AS employees, count(*) FILTER (WHERE declared) AS declared,
       count(*) FILTER (WHERE active) AS active,
       count(*) FILTER (WHERE declared AND NOT active) AS declared_inactive
FROM f GROUP BY bu_salarie
"""

# Lower median of the distinct activity ids: the split between the two runs.
CUT_SQL = """
SELECT id_activity AS cut FROM (
    SELECT id_activity, row_number() OVER (ORDER BY id_activity) AS rn, count(*) OVER () AS n
    FROM (SELECT DISTINCT id_activity FROM sport_activities_history)) WHERE rn = (n + 1) // 2
"""

WEEKLY_ACTIVITY_TREND_SQL = f"""
WITH s AS ({ENRICH_ACTIVITIES_SQL}),
w AS (SELECT CAST(date_trunc('week', date_start) AS DATE) AS week, bu_salarie,
             count(*) AS activities, count(DISTINCT id_salarie) AS employees
      FROM s GROUP BY 1, 2)
SELECT w.week, w.bu_salarie, w.activities, w.employees,
       w.activities - coalesce(p.activities, 0) AS change
FROM w LEFT JOIN w p
  ON p.bu_salarie IS NOT DISTINCT FROM w.bu_salarie AND p.week = w.week - INTERVAL 7 DAY
"""
