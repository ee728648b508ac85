"""Exported metric series rebuilt from datagrams, with quantiles over sliding windows.

Datagrams are first reduced to one row per series and hour; a timer's hour keeps a
mergeable quantile sketch of its values. Any window of whole hours is then answered
by merging stored sketches, without going back to the datagrams.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wellpath.functions.columns import epoch_micros, not_nan, ntz
from wellpath.operators.metrics import MAP_METRIC_NAMES_SQL

SERIES = ["kind", "metric", "labels"]
HOUR_MICROS = 3_600_000_000
# Size of the sketches: ranks are off by about 0.35% of a window's values, most likely by less.
SKETCH_SIZE = 1000


def labels_text(labels: Column) -> Column:
    """A label map as `{k="v",...}` with sorted keys; empty text without labels."""
    pairs = F.transform(F.array_sort(F.map_entries(labels)), lambda e: F.concat(
        e["key"], F.lit('="'), e["value"], F.lit('"')))
    return F.when(F.size(labels) == 0, F.lit("")).otherwise(
        F.concat(F.lit("{"), F.array_join(pairs, ","), F.lit("}")))


def hour_of(ts: Column, origin: dt.datetime) -> Column:
    """Number of the first full hour from ``origin`` on that is not before ``ts``."""
    micros = epoch_micros(ts) - epoch_micros(ntz(origin))
    # Whole numbers throughout: rounding must not move an event into another hour.
    return ((micros + F.pmod(-micros, F.lit(HOUR_MICROS))) / HOUR_MICROS).cast("bigint")


def hourly_series(mapped: DataFrame, origin: dt.datetime) -> DataFrame:
    """Mapped datagrams per series and hour, the form to store.

    One row per (kind, metric, labels, hour): ``events``, ``total``, ``latest`` (time
    and value; the largest on equal times) and, for timers, ``sketch``. Datagrams
    without a number, and kinds other than counter, gauge and timer, are left out.
    """
    value = F.col("value")
    return (mapped.where(F.col("kind").isin("c", "g", "ms") & not_nan(value))
            .groupBy("kind", "metric", labels_text(F.col("labels")).alias("labels"),
                     hour_of(F.col("ts"), origin).alias("hour"))
            .agg(F.count(F.lit(1)).alias("events"), F.sum("value").alias("total"),
                 F.max(F.struct("ts", "value")).alias("latest"),
                 F.kll_sketch_agg_double(F.when(F.col("kind") == "ms", value), SKETCH_SIZE).alias("sketch")))


def window_quantiles(hourly: DataFrame, hours: int, last: int,
                     quantiles: dict[str, float] | None = None) -> DataFrame:
    """Quantiles of every timer over the ``hours`` up to each hour from 0 to ``last``.

    One row per series and hour whose window holds a value. The results are observed
    values; up to a thousand values in a window are ranked exactly.
    """
    quantiles = quantiles or {"p50": 0.5, "p90": 0.9}
    reached = F.sequence(F.greatest(F.col("hour"), F.lit(0)), F.least(F.col("hour") + hours - 1, F.lit(last)))
    merged = (hourly.where((F.col("kind") == "ms") & (F.col("hour") > -hours) & (F.col("hour") <= last))
              .select(*SERIES, "sketch", F.explode(reached).alias("hour"))
              .groupBy(*SERIES, "hour").agg(F.kll_merge_agg_double("sketch", SKETCH_SIZE).alias("sketch")))
    return merged.select(*SERIES, "hour", *[
        F.kll_sketch_get_quantile_double("sketch", F.lit(q)).alias(name) for name, q in quantiles.items()])


def exported_series(hourly: DataFrame, origin: dt.datetime, last: int, hours: int = 6) -> DataFrame:
    """Every series at each hour from its first event on, as an exporter would show it.

    ``value`` adds up counters and timers since their start and is a gauge's latest
    value; ``events`` counts the datagrams so far. ``p50`` and ``p90`` cover a timer's
    last ``hours`` and are NULL if these are empty.
    """
    so_far = Window.partitionBy(*SERIES).orderBy("hour")
    running = hourly.where(F.col("hour") <= last).select(
        *SERIES, F.greatest(F.col("hour"), F.lit(0)).alias("from"),
        (F.coalesce(F.lead("hour").over(so_far), F.lit(last + 1)) - 1).alias("to"),
        F.sum("events").over(so_far).alias("events"), F.sum("total").over(so_far).alias("total"),
        F.max("latest").over(so_far)["value"].alias("latest"))
    filled = running.where(F.col("from") <= F.col("to")).select(
        *SERIES, F.explode(F.sequence("from", "to")).alias("hour"), "events",
        F.when(F.col("kind") == "g", F.col("latest")).otherwise(F.col("total")).alias("value"))
    return (filled.join(window_quantiles(hourly, hours, last), [*SERIES, "hour"], "left")
            .select(*SERIES, (ntz(origin) + F.make_dt_interval(hours=F.col("hour").cast("int"))).alias("t"),
                    "events", "value", "p50", "p90"))


# Result SQL (DuckDB) without the quantiles, which may differ within their bound.
EXPORTED_SERIES_SQL = f"""
WITH mapped AS ({MAP_METRIC_NAMES_SQL}),
e AS MATERIALIZED (
    SELECT kind, metric, CASE WHEN cardinality(labels) = 0 THEN '' ELSE '{{' || list_aggregate(list_transform(
               list_sort(map_keys(labels)), lambda k: k || '="' || labels[k] || '"'), 'string_agg', ',') || '}}' END
               AS labels, ts, value
    FROM mapped WHERE kind IN ('c', 'g', 'ms') AND (isfinite(value) OR isinf(value))),
grid AS (
    SELECT TIMESTAMP '2026-02-01 01:00:00' + to_hours(CAST(k AS INTEGER)) AS t FROM range(0, 2000) r(k)
    WHERE k = 0 OR TIMESTAMP '2026-02-01 00:00:00' + to_hours(CAST(k AS INTEGER))
                   < (SELECT max(ts) FROM metric_events))
SELECT kind, metric, labels, t, count(*) AS events,
       CASE WHEN kind = 'g' THEN max(struct_pack(ts := ts, value := value)).value ELSE sum(value) END AS value
FROM grid JOIN e ON e.ts <= t GROUP BY kind, metric, labels, t
"""
