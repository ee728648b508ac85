"""The nightly job as a series of runs, each building on the tables of the one before.

A run adds the activities that started since the last load, rescores the employees
they concern, checks both tables, and commits them together with the day's outbox
and a summary. Only then are the messages posted. After a stop, runs already
committed are not repeated; messages of theirs that were not delivered are sent.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wellpath.functions.columns import ntz
from wellpath.operators import awards, feed, quality
from wellpath.operators.activities import ENRICH_ACTIVITIES_SQL, enrich_activities
from wellpath.operators.incremental import activity_batch, mark_value, rows_after_mark
from wellpath.plans import jobs
from wellpath.session import new_location
from wellpath.sources.delivery import deliver
from wellpath.sources.monthly import MonthlyTables
from wellpath.sources.sinks import read_written

ACTIVITIES = "silver_sport_activities_history"
AWARDS = "gold_sport_activities_history_current_year"

RUN_SCHEMA = ("run_date date, activities_loaded bigint, messages_due bigint, "
              "awarded_employees bigint")


def _check(tables: MonthlyTables, names: list[str], as_of: dt.date, strict: bool) -> None:
    """Evaluate the declared checks of the tables just written; keep the report."""
    for name in names:
        rules = [r for r in quality.RULES if r.table == name]
        tables.put(f"checks_{name}", quality.quality_report({name: tables.read(name)}, as_of, rules))
        if strict:
            quality.raise_on_failures(tables.read(f"checks_{name}"))


def _this_year(tables: MonthlyTables, as_of: dt.date) -> DataFrame:
    """The cleaned activities of the current year."""
    return tables.read(ACTIVITIES, [f"{as_of.year}-{m:02d}-01" for m in range(1, 13)])


def _latest_month(tables: MonthlyTables) -> DataFrame:
    """The cleaned activities of the last month with any; it holds the latest start."""
    return tables.read(ACTIVITIES, [max(tables.folders(ACTIVITIES), default="")])


def full_build(tables: MonthlyTables, activities: DataFrame, staff: DataFrame, as_of: dt.date,
               strict: bool = False) -> None:
    """Build and commit both tables from the activities starting before ``as_of``."""
    before = activities.where(F.col("date_start") < ntz(as_of))
    tables.put(ACTIVITIES, enrich_activities(before, staff), "date_start")
    tables.put(AWARDS, awards.prorated_award(_this_year(tables, as_of), as_of))
    _check(tables, [ACTIVITIES, AWARDS], as_of, strict)
    tables.commit(f"build {as_of}")


def nightly_run(tables: MonthlyTables, activities: DataFrame, staff: DataFrame,
                sent_log: DataFrame, run_date: dt.date, strict: bool = False) -> None:
    """One night's load on top of the current tables, committed as a whole.

    Activities starting after the latest one loaded are added, as far as they
    started before ``run_date``; employees active since the last award are rescored,
    others keep their award. The outbox holds the previous day's unsent messages.
    """
    spark = tables.spark
    seen = activities.where(F.col("date_start") < ntz(run_date))
    batch = jobs.written(spark, activity_batch(_latest_month(tables), seen, staff), "activity_batch")
    tables.replace(ACTIVITIES, batch, ["id_activity"], "date_start")
    _check(tables, [ACTIVITIES], run_date, strict)

    silver = _this_year(tables, run_date)
    tables.put(AWARDS, awards.refresh_prorated_award(tables.read(AWARDS), silver, run_date))
    _check(tables, [AWARDS], run_date, strict)

    day = run_date - dt.timedelta(days=1)
    recent = tables.read(ACTIVITIES, [f"{day:%Y-%m}-01"]).where(F.col("date_start") < ntz(run_date))
    messages = feed.render_messages(feed.daily_feed(recent, run_date, with_activity_id=True), run_date)
    tables.put("outbox", feed.outbox(messages, sent_log))

    summary = spark.createDataFrame([(
        run_date, batch.count(), tables.read("outbox").count(),
        tables.read(AWARDS).where(F.col("journee_bien_etre") == awards.AWARD_DAYS).count())], RUN_SCHEMA)
    if "runs" in tables:
        summary = tables.read("runs").unionByName(summary)
    tables.put("runs", summary.coalesce(1))
    tables.commit(f"night {run_date}")


def post_outbox(tables: MonthlyTables, sender: Callable[[str], int], sent_log_path: str) -> None:
    """Post the current outbox's messages that the sent log doesn't show as delivered."""
    log = read_written(tables.spark, sent_log_path)
    delivered = log.where(F.col("http_status") == 200).select("id_activity")
    due = jobs.written(tables.spark, tables.read("outbox").join(delivered, "id_activity", "left_anti"),
                       "due_messages")
    deliver(due, sender, sent_log_path, new_location(tables.spark, "attempts"))


def catch_up(spark: SparkSession, data_dir: str, root: str, last_build: dt.date,
             run_dates: list[dt.date], sender: Callable[[str], int], sent_log_path: str,
             strict: bool = False) -> DataFrame:
    """Run every missed night in turn; one row per run.

    ``root`` holds the tables; an empty one first gets a full build as of
    ``last_build``. Runs found there are not repeated, so a stopped series can be
    resumed by the same call. Each day's messages go to ``sender``, and every
    attempt to the log at ``sent_log_path``.
    """
    activities = jobs.raw(spark, data_dir, "sport_activities_history")
    staff = jobs.materialized_employees(spark, data_dir)
    tables = MonthlyTables(spark, root)
    if not tables.runs:
        full_build(tables, activities, staff, last_build, strict)
    elif "outbox" in tables:
        post_outbox(tables, sender, sent_log_path)
    missed = [day for day in dict.fromkeys(run_dates) if f"night {day}" not in tables.runs]
    if len(missed) > 1:
        # A night only loads activities after the latest one loaded, so one scan finds those of all nights.
        waiting = rows_after_mark(activities, mark_value(_latest_month(tables), "date_start"))
        activities = jobs.written(spark, waiting.where(F.col("date_start") < ntz(max(missed))),
                                  "waiting_activities")
    for run_date in missed:
        nightly_run(tables, activities, staff, read_written(spark, sent_log_path), run_date, strict)
        post_outbox(tables, sender, sent_log_path)
    return tables.read("runs").where(F.col("run_date").isin(run_dates))


# Result SQL of a catch-up after 2026-01-26, in DuckDB SQL over the raw tables (registered as
# views). An employee keeps the award of the last night that loaded activities of theirs.
CATCH_UP_SQL = f"""
WITH s AS ({ENRICH_ACTIVITIES_SQL}),
nights AS (SELECT DATE '2026-01-26' + CAST(i AS INTEGER) AS d FROM range(1, 4) t(i)),
scored AS (
    SELECT n.d, s.id_salarie, s.name_salarie, s.bu_salarie,
           greatest(max(CAST(s.date_start AS DATE)) + 1, DATE '2026-01-26') AS as_of
    FROM nights n JOIN s ON s.date_start >= TIMESTAMP '2026-01-01' AND s.date_start < n.d
    GROUP BY ALL),
awarded AS (
    SELECT d, count(*) AS awarded FROM (
        SELECT c.d, c.id_salarie, c.name_salarie, c.bu_salarie, c.as_of, count(*) AS activities
        FROM scored c JOIN s ON s.id_salarie = c.id_salarie
         AND s.name_salarie IS NOT DISTINCT FROM c.name_salarie
         AND s.bu_salarie IS NOT DISTINCT FROM c.bu_salarie
         AND s.date_start >= TIMESTAMP '2026-01-01' AND s.date_start < c.as_of
        GROUP BY ALL)
    WHERE activities * 365 > date_diff('day', DATE '2026-01-01', as_of) * 14
    GROUP BY d)
SELECT CAST(n.d AS DATE) AS run_date,
       (SELECT count(*) FROM s WHERE date_start >= n.d - INTERVAL 1 DAY AND date_start < n.d)
           AS activities_loaded,
       (SELECT count(DISTINCT id_activity) FROM s
        WHERE date_start >= n.d - INTERVAL 1 DAY AND date_start < n.d AND id_activity NOT IN
              (SELECT id_activity FROM sent_log WHERE http_status = 200)) AS messages_due,
       coalesce(a.awarded, 0) AS awarded_employees
FROM nights n LEFT JOIN awarded a USING (d)
"""
