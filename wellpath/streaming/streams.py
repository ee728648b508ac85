"""Structured Streaming versions of the daily loads and metric views.

Sources are folders of arriving Parquet files. Every query keeps a
checkpoint, so a stop and restart resumes where it left off. Two sink styles:

* append: a Parquet folder sink, exactly once per input row;
* upsert: aggregated rows are written per micro-batch under
  ``batch_id=<n>`` (overwritten when a batch is replayed, so idempotent), and
  the current table is the latest batch's row per key.

No watermark is set on purpose: late rows must still change the totals, so
state (kept in RocksDB) grows with the number of keys, not with the rows.
"""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from wellpath.functions.columns import as_date, not_nan, ntz
from wellpath.operators.activities import SILVER_ACTIVITY_COLUMNS
from wellpath.operators.awards import PRORATED_COLUMNS, prorated_flag
from wellpath.operators.metrics import map_metric_names
from wellpath.sources.tables import read_stream


def _run(writer, available_now: bool = True, timeout: float | None = None) -> StreamingQuery:
    query = (writer.trigger(availableNow=True) if available_now else writer).start()
    query.awaitTermination(timeout)
    return query


def upsert_writer(sink: str):
    """foreachBatch function writing each micro-batch's updated rows by batch id."""
    def write(batch: DataFrame, batch_id: int) -> None:
        (batch.withColumn("dbt_loaded_at", F.current_timestamp())
         .write.mode("overwrite").parquet(os.path.join(sink, f"batch_id={batch_id}")))
    return write


def read_upserts(spark: SparkSession, sink: str, keys: list[str]) -> DataFrame:
    """Current rows of an upsert sink: per key, the row of the latest batch."""
    log = spark.read.parquet(sink)
    cols = [c for c in log.columns if c != "batch_id"]
    rest = [c for c in cols if c not in keys]
    latest = log.groupBy(*keys).agg(F.max(F.struct("batch_id", *rest)).alias("_r"))
    return latest.select(*keys, *[F.col(f"_r.{c}").alias(c) for c in rest])


def compact_upserts(spark: SparkSession, sink: str, keys: list[str], snapshot: str,
                    previous_snapshot: str | None = None) -> str:
    """Write the current rows of an upsert sink once, as a plain table.

    Readers then scan the snapshot plus the batches after it instead of the
    whole log. The snapshot records the last batch id it covers; with
    ``previous_snapshot`` only the batches after that one are read, so each
    compaction costs the changes since the last one, not the whole history.
    Returns the snapshot path; the log itself is left to its owner.
    """
    log = spark.read.parquet(sink)
    if previous_snapshot is not None:
        before = spark.read.parquet(previous_snapshot)
        covered = before.agg(F.max("batch_id")).first()[0]
        log = log.where(F.col("batch_id") > F.lit(covered)).unionByName(before)
    cols = [c for c in log.columns if c != "batch_id"]
    rest = [c for c in cols if c not in keys]
    latest = log.groupBy(*keys).agg(F.max(F.struct("batch_id", *rest)).alias("_r"))
    current = latest.select(*keys, F.col("_r.batch_id").alias("batch_id"),
                            *[F.col(f"_r.{c}").alias(c) for c in rest])
    current.write.mode("errorifexists").parquet(snapshot)
    return snapshot


def stream_activities(spark: SparkSession, source: str, employees: DataFrame, sink: str,
                      checkpoint: str, max_files_per_trigger: int | None = None,
                      available_now: bool = True) -> StreamingQuery:
    """Enrich each arriving activity once and append it to a Parquet folder.

    Copies of an id arriving later are dropped by keyed deduplication; late
    activities (early start, high id) are kept. The employee side is a
    static table joined to each micro-batch.

    Every id seen stays in the deduplication state, which grows with the table.
    """
    names = employees.select("id_salarie", "name_salarie", "bu_salarie")
    stream = read_stream(spark, source, "sport_activities_history", max_files_per_trigger)
    enriched = (stream.dropDuplicates(["id_activity"])
                .join(names, "id_salarie", "left")
                .withColumn("dbt_loaded_at", F.current_timestamp())
                .select(*SILVER_ACTIVITY_COLUMNS))
    writer = (enriched.writeStream.format("parquet").option("path", sink)
              .option("checkpointLocation", checkpoint).outputMode("append"))
    return _run(writer, available_now)


def stream_awards(spark: SparkSession, silver: str, sink: str, checkpoint: str,
                  as_of: dt.date, year: int | None = None,
                  max_files_per_trigger: int | None = None,
                  available_now: bool = True) -> StreamingQuery:
    """Keep current-year award totals per employee as cleaned activities arrive.

    Reads the append-only cleaned activity folder, keeps per-(employee,
    name, unit) count, sport set and latest start in state, and upserts the
    changed rows each micro-batch. The sport set is bounded by the number of
    sports, so state stays proportional to employees.
    """
    as_of = as_date(as_of)
    year = year or as_of.year
    schema = spark.read.parquet(silver).schema
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    stream = reader.parquet(silver).where(F.col("date_start") >= ntz(dt.datetime(year, 1, 1)))
    totals = (stream.groupBy("id_salarie", "name_salarie", "bu_salarie")
              .agg(F.count(F.lit(1)).alias("nombre_activites_this_year"),
                   F.size(F.collect_set("type_activity")).cast("bigint")
                   .alias("nombre_types_activites"),
                   F.max("date_start").alias("derniere_activite"))
              .withColumn("journee_bien_etre",
                          prorated_flag(F.col("nombre_activites_this_year"), as_of, year)))
    writer = (totals.writeStream.outputMode("update").foreachBatch(upsert_writer(sink))
              .option("checkpointLocation", checkpoint))
    return _run(writer, available_now)


def read_awards(spark: SparkSession, sink: str) -> DataFrame:
    """The current-year award table kept by :func:`stream_awards`."""
    return read_upserts(spark, sink, ["id_salarie", "name_salarie", "bu_salarie"]) \
        .select(*PRORATED_COLUMNS)


def stream_event_counts(spark: SparkSession, source: str, sink: str, checkpoint: str,
                        max_files_per_trigger: int | None = None,
                        available_now: bool = True) -> StreamingQuery:
    """Per-minute datagram counts and value sums per host and name."""
    stream = read_stream(spark, source, "metric_events", max_files_per_trigger)
    counts = (stream.groupBy("host", "name", F.window("ts", "1 minute").alias("minute"))
              .agg(F.count(F.lit(1)).alias("events"),
                   F.sum(F.when(not_nan(F.col("value")), F.col("value"))).alias("value_sum"))
              .withColumn("minute", F.col("minute.start")))
    writer = (counts.writeStream.outputMode("update").foreachBatch(upsert_writer(sink))
              .option("checkpointLocation", checkpoint))
    return _run(writer, available_now)


def read_event_counts(spark: SparkSession, sink: str) -> DataFrame:
    """The per-minute table kept by :func:`stream_event_counts`."""
    return (read_upserts(spark, sink, ["host", "name", "minute"])
            .select("host", "name", F.col("minute").cast("timestamp_ntz").alias("minute"),
                    "events", "value_sum"))


def stream_metric_names(spark: SparkSession, source: str, sink: str, checkpoint: str,
                        max_files_per_trigger: int | None = None,
                        available_now: bool = True) -> StreamingQuery:
    """Map arriving datagrams to metric names and labels into a Parquet folder."""
    stream = read_stream(spark, source, "metric_events", max_files_per_trigger)
    writer = (map_metric_names(stream).writeStream.format("parquet").option("path", sink)
              .option("checkpointLocation", checkpoint).outputMode("append"))
    return _run(writer, available_now)


# Result SQL: the final state of the event-count stream, stated in DuckDB SQL
# over the raw tables (registered as views); the tests compare with it.
STREAM_EVENT_COUNTS_SQL = """
SELECT host, name, date_trunc('minute', ts) AS minute, count(*) AS events,
       sum(value) FILTER (WHERE (isfinite(value) OR isinf(value))) AS value_sum
FROM metric_events GROUP BY host, name, date_trunc('minute', ts)
"""
