"""Incremental maintenance: marks, changed keys and delete-then-insert.

Each refresh is a pure function ``(previous, input) -> next``; the caller
writes the result to a new location, since a Parquet path cannot be
overwritten while it is being read.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wellpath.functions.columns import FLOOR_MARK, ntz
from wellpath.operators.activities import CUT_SQL, ENRICH_ACTIVITIES_SQL, enrich_activities


def high_water_mark(df: DataFrame, column: str, floor: dt.datetime = FLOOR_MARK) -> DataFrame:
    """One row: the column's maximum, or ``floor`` when the table is empty."""
    return df.agg(F.coalesce(F.max(column), ntz(floor)).alias("mark"))


def mark_value(df: DataFrame, column: str, floor: dt.datetime = FLOOR_MARK) -> dt.datetime:
    """The high-water mark as a Python value, to pass on as a literal filter."""
    return high_water_mark(df, column, floor).first()["mark"]


def rows_after_mark(source: DataFrame, mark: dt.datetime, column: str = "date_start") -> DataFrame:
    """Rows strictly later than the mark; the comparison reaches the scan."""
    return source.where(F.col(column) > ntz(mark))


def rows_of_changed_keys(df: DataFrame, changes: DataFrame, key: str) -> DataFrame:
    """Every row whose key occurs among the changes (a left semi join)."""
    return df.join(changes.select(key).distinct(), key, "left_semi")


def replace_by_key(previous: DataFrame, batch: DataFrame, keys: list[str]) -> DataFrame:
    """Delete previous rows whose key occurs in the batch, then insert all batch rows.

    The batch is never deduplicated; NULL keys never match, so such previous
    rows stay.
    """
    keyset = batch.select(*keys).distinct()
    kept = previous.join(keyset, keys, "left_anti").select(*previous.columns)
    return kept.unionByName(batch.select(*previous.columns))


def activity_batch(previous: DataFrame, raw: DataFrame, employees: DataFrame,
                   late: str = "drop", run_ts: dt.datetime | None = None) -> DataFrame:
    """The raw activities to load next into the cleaned table, enriched.

    ``late="drop"`` takes the rows starting strictly after the table's latest
    start, so a row arriving after a later-starting one is never loaded;
    ``late="keep"`` takes every id not yet in the table.
    """
    if late == "keep":
        fresh = raw.join(previous.select("id_activity"), "id_activity", "left_anti")
    elif late == "drop":
        fresh = rows_after_mark(raw, mark_value(previous, "date_start"))
    else:
        raise ValueError("late is 'drop' or 'keep'")
    return enrich_activities(fresh, employees, run_ts)


def refresh_activities(previous: DataFrame, raw: DataFrame, employees: DataFrame,
                       late: str = "drop", run_ts: dt.datetime | None = None) -> DataFrame:
    """Next cleaned activity table: the batch replaces rows by activity id, repeats kept."""
    batch = activity_batch(previous, raw, employees, late, run_ts)
    return replace_by_key(previous, batch, ["id_activity"])


def changed_employees(activities: DataFrame, mark: dt.datetime) -> DataFrame:
    """Distinct employees with some activity starting strictly after the mark."""
    return rows_after_mark(activities, mark).select("id_salarie").distinct()


def rows_of_changed_employees(activities: DataFrame, mark: dt.datetime) -> DataFrame:
    """Every activity of the employees active after the mark, whatever its date."""
    return activities.join(changed_employees(activities, mark), "id_salarie", "left_semi") \
        .select(*activities.columns)


def late_rows(activities: DataFrame, cut: int, mark: dt.datetime) -> DataFrame:
    """Rows arriving after the cut that start at or before the mark.

    A high-water-mark load never picks these up. lag_days is the whole
    number of days from the start to the mark.
    """
    lag = F.floor(F.timestamp_diff("MICROSECOND", F.col("date_start"), ntz(mark))
                  / F.lit(86_400_000_000)).cast("bigint")
    return (activities.where((F.col("id_activity") > F.lit(cut))
                             & (F.col("date_start") <= ntz(mark)))
            .select("id_activity", "id_salarie", "date_start", lag.alias("lag_days")))


# Result SQL: what the queries return, stated in DuckDB SQL over the raw tables
# (registered as views); the tests compare the Spark results with it.
ACTIVITY_HIGH_WATER_MARK_SQL = """
SELECT coalesce(max(date_start), TIMESTAMP '1900-01-01') AS mark FROM sport_activities_history
"""

LATE_ARRIVALS_SQL = f"""
WITH c AS ({CUT_SQL}),
mark AS (SELECT max(date_start) AS m FROM sport_activities_history
         WHERE id_activity <= (SELECT cut FROM c))
SELECT id_activity, id_salarie, date_start,
       CAST(floor((epoch_us((SELECT m FROM mark)) - epoch_us(date_start)) / 86400000000.0)
            AS BIGINT) AS lag_days
FROM sport_activities_history
WHERE id_activity > (SELECT cut FROM c) AND date_start <= (SELECT m FROM mark)
"""

ROWS_OF_CHANGED_EMPLOYEES_SQL = f"""
WITH s AS ({ENRICH_ACTIVITIES_SQL})
SELECT * FROM s
WHERE id_salarie IN (SELECT id_salarie FROM s WHERE date_start > TIMESTAMP '2026-02-07')
"""

REFRESH_SILVER_ACTIVITIES_SQL = f"""
WITH s AS ({ENRICH_ACTIVITIES_SQL}),
run1 AS (SELECT * FROM s WHERE id_activity <= ({CUT_SQL})),
mark AS (SELECT coalesce(max(date_start), TIMESTAMP '1900-01-01') AS m FROM run1),
batch AS (SELECT * FROM s WHERE date_start > (SELECT m FROM mark))
SELECT * FROM run1
WHERE NOT EXISTS (SELECT 1 FROM batch b WHERE b.id_activity = run1.id_activity)
UNION ALL SELECT * FROM batch
"""
