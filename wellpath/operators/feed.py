"""The notification feed, message rendering, outbox and delivery report."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wellpath.functions import vocab
from wellpath.functions.columns import (as_date, duration_minutes, loaded_at, lookup,
                                       micros_between, ntz)
from wellpath.operators.activities import DURATION_MINUTES_SQL, ENRICH_ACTIVITIES_SQL
from wellpath.operators.incremental import replace_by_key
from wellpath.operators.ranks import nearest_rank

FEED_COLUMNS = ["id_salarie", "name_salarie", "activity_date", "duration_minutes",
                "type_activity", "distance_m", "dbt_loaded_at"]


def daily_feed(activities: DataFrame, as_of: dt.date, run_ts: dt.datetime | None = None,
               with_activity_id: bool = False) -> DataFrame:
    """Activities from yesterday 00:00 on, with date and fractional minutes.

    There is no upper bound, so future-dated rows appear too. The date filter
    is a plain comparison on the start column and reaches the Parquet scan.
    ``with_activity_id`` keeps id_activity for delivery bookkeeping.
    """
    since = as_date(as_of) - dt.timedelta(days=1)
    cols = FEED_COLUMNS + (["id_activity"] if with_activity_id else [])
    return (activities.where(F.col("date_start") >= ntz(since))
            .select("*",
                    F.to_date("date_start").alias("activity_date"),
                    duration_minutes().alias("duration_minutes"))
            .withColumn("dbt_loaded_at", loaded_at(run_ts))
            .select(*cols))


def refresh_daily_feed(previous: DataFrame, activities: DataFrame, as_of: dt.date,
                       run_ts: dt.datetime | None = None) -> DataFrame:
    """Next feed table: today's feed replaces every (employee, day) it holds.

    Older days stay; two activities of one employee on one day both stay.
    """
    batch = daily_feed(activities, as_of, run_ts)
    return replace_by_key(previous, batch, ["id_salarie", "activity_date"])


def kilometres_text(meters: F.Column) -> F.Column:
    """metres / 1000 written as Python writes that double, e.g. `5.0` or `23.863`.

    For a whole number of metres the shortest text that reads back as the
    double is the exact decimal with three places, trailing zeros removed
    down to one fractional digit, so exact decimal arithmetic gives it.
    """
    exact = (meters.cast("decimal(20,0)") / F.lit(1000)).cast("decimal(23,3)").cast("string")
    return F.regexp_replace(exact, r"(\.[0-9]*?[0-9])0+$", "$1")


def render_text(name: F.Column, sport: F.Column, minutes: F.Column,
                meters: F.Column) -> F.Column:
    """The notifier's message: emoji, name, article, sport, minutes, distance suffix."""
    emoji = lookup(sport, vocab.SPORT_EMOJI, vocab.DEFAULT_EMOJI)
    article = lookup(sport, vocab.SPORT_ARTICLE, vocab.DEFAULT_ARTICLE)
    rounded = F.bround(minutes, 0).cast("bigint").cast("string")
    suffix = F.when(meters.isNull(), F.lit("")).otherwise(
        F.concat(F.lit("Bravo pour avoir parcouru "),
                 kilometres_text(meters), F.lit(" kms !")))
    return F.concat(emoji, F.lit(" "), F.coalesce(name, F.lit("None")), F.lit(" a fait "),
                    article, F.lit(" "), F.lower(sport), F.lit(" pendant "), rounded,
                    F.lit(" minutes. "), suffix)


def render_messages(feed: DataFrame, as_of: dt.date) -> DataFrame:
    """One message per feed row dated exactly yesterday; repeats stay."""
    day = as_date(as_of) - dt.timedelta(days=1)
    extra = ["id_activity"] if "id_activity" in feed.columns else []
    return (feed.where(F.col("activity_date") == F.lit(day))
            .select("id_salarie", "activity_date", "type_activity", *extra,
                    render_text(F.col("name_salarie"), F.col("type_activity"),
                                F.col("duration_minutes"), F.col("distance_m")).alias("text")))


def outbox(messages: DataFrame, sent_log: DataFrame) -> DataFrame:
    """Messages not yet delivered: one per activity, none with a 200 in the log.

    Failed attempts alone do not count as sent, so a rerun retries them.
    """
    delivered = sent_log.where(F.col("http_status") == 200).select("id_activity")
    per_activity = (messages.groupBy("id_activity")
                    .agg(F.min("text").alias("text")))
    return (per_activity.join(delivered, "id_activity", "left_anti")
            .select("id_activity", F.to_json(F.struct("text")).alias("payload")))


def delivery_report(activities: DataFrame, sent_log: DataFrame, start: dt.date,
                    end: dt.date) -> DataFrame:
    """Per activity day: announced, failed, announced twice and never announced.

    The sent log is first reduced to one row per activity (partial
    aggregation), then joined to the distinct activities of the period.
    """
    days = (activities
            .where((F.col("date_start") >= ntz(as_date(start)))
                   & (F.col("date_start") < ntz(as_date(end) + dt.timedelta(days=1))))
            .select("id_activity", F.to_date("date_start").alias("activity_date"))
            .distinct())
    attempts = sent_log.groupBy("id_activity").agg(
        F.count_if(F.col("http_status") == 200).alias("ok"),
        F.count_if(F.col("http_status") != 200).alias("bad"))
    joined = days.join(attempts, "id_activity", "left")
    return joined.groupBy("activity_date").agg(
        F.count(F.lit(1)).alias("activities"),
        F.count_if(F.col("ok") >= 1).alias("delivered"),
        F.count_if(F.col("ok") >= 2).alias("repeated"),
        F.coalesce(F.sum("bad"), F.lit(0)).cast("bigint").alias("failed_attempts"),
        (F.count(F.lit(1)) - F.count_if(F.col("ok") >= 1)).alias("undelivered"),
    )


def delivery_latency(activities: DataFrame, sent_log: DataFrame, start: dt.date,
                     end: dt.date) -> DataFrame:
    """Per activity day: delivered activities and the exact median and 90th
    percentile (nearest rank) of minutes from an activity's end to its first
    successful message.
    """
    first_ok = (sent_log.where(F.col("http_status") == 200)
                .groupBy("id_activity").agg(F.min("sent_at").alias("_first")))
    done = (activities
            .where((F.col("date_start") >= ntz(as_date(start)))
                   & (F.col("date_start") < ntz(as_date(end) + dt.timedelta(days=1))))
            .select("id_activity", F.to_date("date_start").alias("activity_date"), "date_end")
            .distinct()
            .join(first_ok, "id_activity")
            .select("activity_date",
                    (micros_between("date_end", "_first") / F.lit(60_000_000.0))
                    .alias("minutes")))
    ranked = nearest_rank(done, ["activity_date"], "minutes", {"p50": "0.5", "p90": "0.9"})
    return ranked.select("activity_date", F.col("n").alias("delivered"),
                         F.col("p50").alias("p50_minutes"), F.col("p90").alias("p90_minutes"))


# Result SQL: what the queries return, stated in DuckDB SQL over the raw tables
# (registered as views); the tests compare the Spark results with it.
def _feed_sql(since: str) -> str:
    """The feed from ``since`` 00:00 on, over the cleaned activities."""
    return f"""
WITH s AS ({ENRICH_ACTIVITIES_SQL})
SELECT id_salarie, name_salarie, CAST(date_start AS DATE) AS activity_date,
       {DURATION_MINUTES_SQL} AS duration_minutes, type_activity, distance_m,
       now() AS dbt_loaded_at, id_activity
FROM s WHERE date_start >= TIMESTAMP '{since}'
"""


FEED_COLUMNS_SQL = ("id_salarie, name_salarie, activity_date, duration_minutes, type_activity, "
                    "distance_m, dbt_loaded_at")

DAILY_FEED_SQL = f"SELECT {FEED_COLUMNS_SQL} FROM ({_feed_sql('2026-02-14')})"

REFRESH_DAILY_FEED_SQL = f"""
WITH run1 AS ({_feed_sql('2026-02-13')}), batch AS ({_feed_sql('2026-02-14')})
SELECT {FEED_COLUMNS_SQL} FROM run1
WHERE NOT EXISTS (SELECT 1 FROM batch b WHERE b.id_salarie = run1.id_salarie
                                          AND b.activity_date = run1.activity_date)
UNION ALL SELECT {FEED_COLUMNS_SQL} FROM batch
"""


def _lookup_sql(column: str, mapping: dict, default: str) -> str:
    cases = " ".join(
        "WHEN '{}' THEN '{}'".format(k.replace("'", "''"), v.replace("'", "''"))
        for k, v in mapping.items())
    return f"CASE {column} {cases} ELSE '{default}' END"


def _render_sql(feed_sql: str, day: str, extra: str = "") -> str:
    emoji = _lookup_sql("type_activity", vocab.SPORT_EMOJI, vocab.DEFAULT_EMOJI)
    article = _lookup_sql("type_activity", vocab.SPORT_ARTICLE, vocab.DEFAULT_ARTICLE)
    return f"""
SELECT id_salarie, activity_date, type_activity, {extra}
       {emoji} || ' ' || coalesce(name_salarie, 'None') || ' a fait ' || {article} || ' '
       || lower(type_activity) || ' pendant '
       || CAST(CAST(round_even(duration_minutes, 0) AS BIGINT) AS VARCHAR) || ' minutes. '
       || CASE WHEN distance_m IS NULL THEN ''
               ELSE 'Bravo pour avoir parcouru '
                    || CAST(CAST(distance_m AS DOUBLE) / 1000 AS VARCHAR) || ' kms !' END
       AS text
FROM ({feed_sql}) WHERE activity_date = DATE '{day}'
"""


RENDER_MESSAGES_SQL = _render_sql(_feed_sql("2026-02-14"), "2026-02-14")

DELIVER_MESSAGES_SQL = f"""
WITH m AS ({_render_sql(_feed_sql("2026-02-13"), "2026-02-13", "id_activity,")})
SELECT id_activity, CAST(json_object('text', min(text)) AS VARCHAR) AS payload
FROM m
WHERE NOT EXISTS (SELECT 1 FROM sent_log l
                  WHERE l.id_activity = m.id_activity AND l.http_status = 200)
GROUP BY id_activity
"""

DELIVERY_REPORT_SQL = """
WITH days AS (
    SELECT DISTINCT id_activity, CAST(date_start AS DATE) AS activity_date
    FROM sport_activities_history
    WHERE date_start >= TIMESTAMP '2026-01-10' AND date_start < TIMESTAMP '2026-02-14'),
attempts AS (
    SELECT id_activity, count(*) FILTER (WHERE http_status = 200) AS ok,
           count(*) FILTER (WHERE http_status <> 200) AS bad
    FROM sent_log GROUP BY id_activity)
SELECT activity_date, count(*) AS activities,
       count(*) FILTER (WHERE ok >= 1) AS delivered,
       count(*) FILTER (WHERE ok >= 2) AS repeated,
       CAST(coalesce(sum(bad), 0) AS BIGINT) AS failed_attempts,
       count(*) - count(*) FILTER (WHERE ok >= 1) AS undelivered
FROM days LEFT JOIN attempts USING (id_activity)
GROUP BY activity_date
"""

DELIVERY_LATENCY_SQL = """
WITH first_ok AS (SELECT id_activity, min(sent_at) AS first_at FROM sent_log
                  WHERE http_status = 200 GROUP BY id_activity),
done AS (
    SELECT DISTINCT a.id_activity, CAST(a.date_start AS DATE) AS activity_date, a.date_end,
           f.first_at
    FROM sport_activities_history a JOIN first_ok f USING (id_activity)
    WHERE a.date_start >= TIMESTAMP '2026-01-10' AND a.date_start < TIMESTAMP '2026-02-14'),
m AS (SELECT activity_date, (epoch_us(first_at) - epoch_us(date_end)) / 60000000.0 AS minutes
      FROM done),
r AS (SELECT *, row_number() OVER (PARTITION BY activity_date ORDER BY minutes) AS rn,
             count(*) OVER (PARTITION BY activity_date) AS n FROM m)
SELECT activity_date, n AS delivered,
       max(minutes) FILTER (WHERE rn = CAST(ceil(n * 0.5) AS BIGINT)) AS p50_minutes,
       max(minutes) FILTER (WHERE rn = CAST(ceil(n * 0.9) AS BIGINT)) AS p90_minutes
FROM r GROUP BY activity_date, n
"""
