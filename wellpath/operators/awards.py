"""Wellness-day awards for last year and for the current year so far."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wellpath.functions.columns import as_date, loaded_at, ntz
from wellpath.operators import incremental
from wellpath.operators.activities import (CUT_SQL, ENRICH_ACTIVITIES_SQL, GROUP_KEYS,
                                          filter_period, summarize)

AWARD_DAYS = 5
ANNUAL_MIN_ACTIVITIES = 3      # more than 3 activities to appear
ANNUAL_AWARD_ABOVE = 14        # more than 14 activities earn the days
PRORATA_DIVISOR_DAYS = 365

ANNUAL_COLUMNS = GROUP_KEYS + ["nombre_activites_2025", "nombre_types_activites",
                               "derniere_activite", "journee_bien_etre"]
PRORATED_COLUMNS = GROUP_KEYS + ["nombre_activites_this_year", "nombre_types_activites",
                                 "derniere_activite", "journee_bien_etre", "dbt_loaded_at"]


def year_bounds(year: int, full_last_day: bool = False) -> tuple[dt.datetime, dt.datetime]:
    """Start and inclusive end of an award year.

    By default the year ends at 31 December 00:00:00, so the rest of that day
    falls in no year; ``full_last_day`` ends it one microsecond before 1 January.
    """
    start = dt.datetime(year, 1, 1)
    end = dt.datetime(year, 12, 31)
    if full_last_day:
        end = dt.datetime(year + 1, 1, 1) - dt.timedelta(microseconds=1)
    return start, end


def annual_award(activities: DataFrame, year: int = 2025, full_last_day: bool = False,
                 count_name: str = "nombre_activites_2025",
                 employees: DataFrame | None = None) -> DataFrame:
    """Employees with more than 3 activities in the year; 5 days above 14.

    Takes cleaned activities, or raw ones together with the employee table.
    """
    start, end = year_bounds(year, full_last_day)
    summary = summarize(filter_period(activities, "date_start", start, end),
                        count_name, "nombre_types_activites", "derniere_activite", employees)
    return (summary.where(F.col(count_name) > ANNUAL_MIN_ACTIVITIES)
            .withColumn("journee_bien_etre",
                        F.when(F.col(count_name) > ANNUAL_AWARD_ABOVE, F.lit(AWARD_DAYS))
                        .otherwise(F.lit(0)).cast("int"))
            .select(*GROUP_KEYS, count_name, "nombre_types_activites", "derniere_activite",
                    "journee_bien_etre"))


def prorated_flag(count: F.Column, as_of: dt.date, year: int) -> F.Column:
    """5 days when count > elapsed days / 365 x 14, compared in whole numbers."""
    elapsed = (as_date(as_of) - dt.date(year, 1, 1)).days
    return (F.when(count * F.lit(PRORATA_DIVISOR_DAYS) > F.lit(elapsed * ANNUAL_AWARD_ABOVE),
                   F.lit(AWARD_DAYS)).otherwise(F.lit(0)).cast("int"))


def prorated_award(activities: DataFrame, as_of: dt.date, year: int | None = None,
                   run_ts: dt.datetime | None = None,
                   employees: DataFrame | None = None) -> DataFrame:
    """Current-year award with a threshold prorated to the days elapsed.

    Counts every activity from 1 January on, with no upper bound. Takes cleaned
    activities, or raw ones together with the employee table.
    """
    as_of = as_date(as_of)
    year = year or as_of.year
    summary = summarize(filter_period(activities, "date_start", dt.datetime(year, 1, 1)),
                        "nombre_activites_this_year", "nombre_types_activites",
                        "derniere_activite", employees)
    return (summary
            .withColumn("journee_bien_etre",
                        prorated_flag(F.col("nombre_activites_this_year"), as_of, year))
            .withColumn("dbt_loaded_at", loaded_at(run_ts))
            .select(*PRORATED_COLUMNS))


def award_leaderboard(awards: DataFrame, count_name: str = "nombre_activites_2025") -> DataFrame:
    """Award rows ranked by activity count, most active first; ties share a position.

    The position of a count is 1 + the number of rows with a larger count. It
    is computed from the per-count histogram (one row per distinct count, a
    small table) instead of one global window over every award row.
    """
    hist = awards.groupBy(count_name).agg(F.count(F.lit(1)).alias("_n"))
    # The histogram has one row per distinct activity count. Distinct counts
    # sum to at most the number of activities N, so there are fewer than
    # sqrt(2N) of them: the window and the broadcast stay small.
    w = Window.orderBy(F.col(count_name).desc()).rowsBetween(Window.unboundedPreceding, -1)
    positions = hist.select(
        count_name,
        (F.coalesce(F.sum("_n").over(w), F.lit(0)) + 1).cast("bigint").alias("position"))
    return (awards.join(F.broadcast(positions), count_name)
            .select(*awards.columns, "position")
            .orderBy("position", *GROUP_KEYS))


def award_days_by_unit(annual: DataFrame, prorated: DataFrame) -> DataFrame:
    """Wellness days granted and employees awarded per business unit."""
    a = annual.select("bu_salarie", F.col("journee_bien_etre").alias("d"),
                      F.lit(0).alias("t"))
    p = prorated.select("bu_salarie", F.col("journee_bien_etre").alias("d"),
                        F.lit(1).alias("t"))
    both = a.unionByName(p)
    return both.groupBy("bu_salarie").agg(
        F.coalesce(F.sum(F.when(F.col("t") == 0, F.col("d"))), F.lit(0)).cast("bigint")
        .alias("days_2025"),
        F.count_if((F.col("t") == 0) & (F.col("d") == AWARD_DAYS)).cast("bigint")
        .alias("awarded_2025"),
        F.coalesce(F.sum(F.when(F.col("t") == 1, F.col("d"))), F.lit(0)).cast("bigint")
        .alias("days_this_year"),
        F.count_if((F.col("t") == 1) & (F.col("d") == AWARD_DAYS)).cast("bigint")
        .alias("awarded_this_year"),
    )


def replace_employees(previous: DataFrame, rows: DataFrame, changed: DataFrame) -> DataFrame:
    """Drop every previous row of the changed employees, then add their new rows."""
    kept = previous.join(changed.select("id_salarie"), "id_salarie", "left_anti")
    return kept.select(*previous.columns).unionByName(rows.select(*previous.columns))


def refresh_annual_award(previous: DataFrame, activities: DataFrame,
                         year: int = 2025) -> DataFrame:
    """Next annual award table: rescore employees active after the table's mark.

    The mark is the table's latest derniere_activite (1900-01-01 when empty).
    Every activity of an employee with a start after it is re-aggregated;
    other rows stay as they were, so a late row of an unchanged employee is
    not counted until that employee is active again.
    """
    mark = incremental.mark_value(previous, "derniere_activite")
    changed = incremental.changed_employees(activities, mark)
    rows = activities.join(changed, "id_salarie", "left_semi")
    return replace_employees(previous, annual_award(rows, year), changed)


def refresh_prorated_award(previous: DataFrame, activities: DataFrame, as_of: dt.date,
                           rescore: bool = False, run_ts: dt.datetime | None = None
                           ) -> DataFrame:
    """Next current-year award table: changed employees rescored at ``as_of``.

    Unchanged employees keep their row, award included, although the
    threshold rises every day. ``rescore=True`` also re-applies today's
    threshold to their stored counts, so runs over in-order data equal a
    full rebuild.
    """
    as_of = as_date(as_of)
    mark = incremental.mark_value(previous, "derniere_activite")
    changed = incremental.changed_employees(activities, mark)
    rows = activities.join(changed, "id_salarie", "left_semi")
    nxt = replace_employees(previous, prorated_award(rows, as_of, run_ts=run_ts), changed)
    if rescore:
        nxt = nxt.withColumn("journee_bien_etre",
                             prorated_flag(F.col("nombre_activites_this_year"), as_of,
                                           as_of.year))
    return nxt


def award_days_by_unit_from_activities(activities: DataFrame, as_of: dt.date,
                                       year: int = 2025) -> DataFrame:
    """:func:`award_days_by_unit` of both award tables in one pass over the activities.

    Each employee's count in the closed year and in the current year come
    from one grouped aggregation (map-side combined, so a very active
    employee adds one row per task); the award rules are then applied to
    those counts and summed per unit.
    """
    as_of = as_date(as_of)
    start, end = year_bounds(year)
    in_year = (F.col("date_start") >= ntz(start)) & (F.col("date_start") <= ntz(end))
    in_current = F.col("date_start") >= ntz(dt.datetime(as_of.year, 1, 1))
    per = (activities.where(in_year | in_current)
           .groupBy(*GROUP_KEYS)
           .agg(F.count_if(in_year).alias("_n_year"), F.count_if(in_current).alias("_n_now")))
    listed_year = F.col("_n_year") > ANNUAL_MIN_ACTIVITIES
    days_year = F.when(F.col("_n_year") > ANNUAL_AWARD_ABOVE, F.lit(AWARD_DAYS)).otherwise(0)
    listed_now = F.col("_n_now") > 0
    days_now = prorated_flag(F.col("_n_now"), as_of, as_of.year)
    return (per.where(listed_year | listed_now)
            .groupBy("bu_salarie")
            .agg(F.sum(F.when(listed_year, days_year).otherwise(0)).cast("bigint")
                 .alias("days_2025"),
                 F.count_if(listed_year & (days_year == AWARD_DAYS)).alias("awarded_2025"),
                 F.sum(F.when(listed_now, days_now).otherwise(0)).cast("bigint")
                 .alias("days_this_year"),
                 F.count_if(listed_now & (days_now == AWARD_DAYS)).alias("awarded_this_year")))


# Result SQL: what the queries return, stated in DuckDB SQL over the raw tables
# (registered as views); the tests compare the Spark results with it.
def _award_sql(source: str, where: str, count_name: str, award_when: str,
               having: str = "", loaded: bool = False) -> str:
    """Per (employee, name, unit) award row over ``source`` rows matching ``where``."""
    return f"""
SELECT id_salarie, name_salarie, bu_salarie, count(*) AS {count_name},
       count(DISTINCT type_activity) AS nombre_types_activites,
       max(date_start) AS derniere_activite,
       CAST(CASE WHEN {award_when} THEN 5 ELSE 0 END AS INTEGER) AS journee_bien_etre
       {", now() AS dbt_loaded_at" if loaded else ""}
FROM {source} WHERE {where}
GROUP BY id_salarie, name_salarie, bu_salarie {having}
"""


ANNUAL_AWARD_SQL = f"""
WITH s AS ({ENRICH_ACTIVITIES_SQL})
{_award_sql("s", "date_start BETWEEN TIMESTAMP '2025-01-01' AND TIMESTAMP '2025-12-31'",
            "nombre_activites_2025", "count(*) > 14", "HAVING count(*) > 3")}
"""

# 2026-01-01 to 2026-02-15 is 45 days: 5 days when count x 365 > 45 x 14.
PRORATED_AWARD_SQL = f"""
WITH s AS ({ENRICH_ACTIVITIES_SQL})
{_award_sql("s", "date_start >= TIMESTAMP '2026-01-01'", "nombre_activites_this_year",
            "count(*) * 365 > 45 * 14", loaded=True)}
"""

AWARD_LEADERBOARD_SQL = f"""
WITH a AS ({ANNUAL_AWARD_SQL})
SELECT *, rank() OVER (ORDER BY nombre_activites_2025 DESC) AS position FROM a
"""

AWARD_DAYS_BY_UNIT_SQL = f"""
WITH a AS ({ANNUAL_AWARD_SQL}), p AS ({PRORATED_AWARD_SQL}),
both_years AS (
    SELECT bu_salarie, journee_bien_etre AS d, 0 AS t FROM a
    UNION ALL SELECT bu_salarie, journee_bien_etre, 1 FROM p)
SELECT bu_salarie,
       CAST(coalesce(sum(d) FILTER (WHERE t = 0), 0) AS BIGINT) AS days_2025,
       count(*) FILTER (WHERE t = 0 AND d = 5) AS awarded_2025,
       CAST(coalesce(sum(d) FILTER (WHERE t = 1), 0) AS BIGINT) AS days_this_year,
       count(*) FILTER (WHERE t = 1 AND d = 5) AS awarded_this_year
FROM both_years GROUP BY bu_salarie
"""


REFRESH_ANNUAL_AWARD_SQL = f"""
WITH s AS ({ENRICH_ACTIVITIES_SQL}),
first_rows AS (SELECT * FROM s WHERE id_activity <= ({CUT_SQL})),
run1 AS ({_award_sql("first_rows",
                     "date_start BETWEEN TIMESTAMP '2025-01-01' AND TIMESTAMP '2025-12-31'",
                     "nombre_activites_2025", "count(*) > 14", "HAVING count(*) > 3")}),
mark AS (SELECT coalesce(max(derniere_activite), TIMESTAMP '1900-01-01') AS m FROM run1),
changed AS (SELECT DISTINCT id_salarie FROM s WHERE date_start > (SELECT m FROM mark)),
changed_rows AS (SELECT * FROM s WHERE id_salarie IN (SELECT id_salarie FROM changed)),
rescored AS ({_award_sql("changed_rows",
                         "date_start BETWEEN TIMESTAMP '2025-01-01' AND TIMESTAMP '2025-12-31'",
                         "nombre_activites_2025", "count(*) > 14", "HAVING count(*) > 3")})
SELECT * FROM run1
WHERE NOT EXISTS (SELECT 1 FROM changed c WHERE c.id_salarie = run1.id_salarie)
UNION ALL SELECT * FROM rescored
"""

# Run 1 at 2026-01-20 (19 days: count x 365 > 19 x 14) over rows before that day;
# run 2 rescores the changed employees at 2026-02-15 (45 days).
REFRESH_PRORATED_AWARD_SQL = f"""
WITH s AS ({ENRICH_ACTIVITIES_SQL}),
first_rows AS (SELECT * FROM s WHERE date_start < TIMESTAMP '2026-01-20'),
run1 AS ({_award_sql("first_rows", "date_start >= TIMESTAMP '2026-01-01'",
                     "nombre_activites_this_year", "count(*) * 365 > 19 * 14", loaded=True)}),
mark AS (SELECT coalesce(max(derniere_activite), TIMESTAMP '1900-01-01') AS m FROM run1),
changed AS (SELECT DISTINCT id_salarie FROM s WHERE date_start > (SELECT m FROM mark)),
changed_rows AS (SELECT * FROM s WHERE id_salarie IN (SELECT id_salarie FROM changed)),
rescored AS ({_award_sql("changed_rows", "date_start >= TIMESTAMP '2026-01-01'",
                         "nombre_activites_this_year", "count(*) * 365 > 45 * 14",
                         loaded=True)})
SELECT * FROM run1
WHERE NOT EXISTS (SELECT 1 FROM changed c WHERE c.id_salarie = run1.id_salarie)
UNION ALL SELECT * FROM rescored
"""
