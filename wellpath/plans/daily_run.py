"""The whole daily job, step by step.

1. Ingest: load the HR and sport workbooks into empty raw tables, with
   quarantine of rejected rows (a non-empty target is left unchanged).
2. Distances: fill unknown commute distances from routing replies, erase
   addresses no longer needed, and list the routes still to request.
3. Layers: check the raw tables, then write each wave of cleaned and
   reporting tables and check it right away. In report mode failures are
   recorded; in strict mode the first failing check stops the run before the
   next wave is built on it.
4. Notification: build the outbox of yesterday's unsent messages and, when
   a sender is given, deliver it and append the attempts to the sent log.

Every output goes to a fresh folder under ``out_dir``. The result is a run
summary: one row per written or checked table with its row count and failed checks.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wellpath.operators import commute, feed, quality
from wellpath.plans import jobs
from wellpath.session import new_location
from wellpath.sources import routes as route_ops
from wellpath.sources import workbooks
from wellpath.sources.delivery import deliver
from wellpath.sources.workbook_files import read_workbook_files, sheet_rows, unreadable_files
from wellpath.sources.sinks import align_schema, load_if_empty, read_written, write_table


def daily_run(spark: SparkSession, data_dir: str, as_of: dt.date = jobs.AS_OF,
              out_dir: str | None = None, strict: bool = False,
              workbook_dir: str | None = None, sender=None,
              sent_log_path: str | None = None) -> DataFrame:
    """Run ingest, distance refresh, layers with checks and the outbox; summarise.

    ``workbook_dir`` reads the HR and sport workbooks (or CSV exports) from
    files instead of the workbook cell table. With ``sender`` (a function
    posting one JSON payload and returning the HTTP status) the outbox is
    delivered and the attempts appended to ``sent_log_path``.
    """
    out_dir = out_dir or new_location(spark, "daily_run")
    written: dict[str, str] = {}

    # 1. ingest
    if workbook_dir:
        decoded = jobs.written(spark, read_workbook_files(spark, workbook_dir), "decoded_workbooks")
        written["unreadable_workbooks"] = write_table(unreadable_files(decoded),
                                                      f"{out_dir}/unreadable_workbooks")
        rows = sheet_rows(decoded)
    else:
        rows = jobs.raw(spark, data_dir, "workbook_rows")
    hr_ok, hr_bad = workbooks.load_hr_workbooks(rows)
    sport_ok, sport_bad = workbooks.load_sport_workbooks(rows)
    for name, df in (("quarantine_rh_info", hr_bad), ("quarantine_sport_enterprise", sport_bad)):
        written[name] = write_table(df, f"{out_dir}/{name}")
    for name, df in (("workbook_rh_info", hr_ok), ("workbook_sport_enterprise", sport_ok)):
        load_if_empty(spark, df, f"{out_dir}/{name}")
        written[name] = f"{out_dir}/{name}"

    # 2. distances
    hr = jobs.raw(spark, data_dir, "rh_info")
    if hr.isEmpty():
        # A new installation starts from the employees of the workbooks.
        hr = align_schema(read_written(spark, written["workbook_rh_info"]), hr.schema)
    replies = route_ops.parse_route_replies(jobs.raw(spark, data_dir, "route_replies"))
    refreshed = commute.redact_addresses(commute.backfill_distances(hr, replies))
    written["rh_info"] = write_table(refreshed, f"{out_dir}/rh_info")
    written["route_requests"] = write_table(commute.unresolved_routes(hr, replies),
                                            f"{out_dir}/route_requests")
    hr = read_written(spark, written["rh_info"])

    # 3. layers, each checked as soon as it is written
    reports: list[str] = []

    def check(names: list[str], tables: dict[str, DataFrame]) -> None:
        rules = [r for r in quality.RULES if r.table in names]
        report = quality.quality_report(tables, as_of, rules)
        path = write_table(report, f"{out_dir}/quality_report/wave={len(reports)}")
        reports.append(path)
        if strict:
            quality.raise_on_failures(read_written(spark, path))

    raw_tables = {name: jobs.raw(spark, data_dir, name)
                  for name in ("sport_activities_history", "sport_enterprise")}
    written |= {name: f"{data_dir}/{name}.parquet" for name in raw_tables}
    raw_tables["rh_info"] = hr
    check(list(raw_tables), raw_tables)
    tables = jobs.build_layers(spark, data_dir, as_of, f"{out_dir}/layers", hr=hr,
                               after_wave=check)
    written["quality_report"] = f"{out_dir}/quality_report"
    for name in tables:
        if name.startswith(("silver_", "gold_")):
            written[name] = f"{out_dir}/layers/{name}"

    # 4. notification outbox
    silver = tables["silver_sport_activities_history"]
    msgs = feed.render_messages(feed.daily_feed(silver, as_of, with_activity_id=True), as_of)
    sent_log = (read_written(spark, sent_log_path) if sent_log_path
                else jobs.raw(spark, data_dir, "sent_log"))
    written["outbox"] = write_table(feed.outbox(msgs, sent_log), f"{out_dir}/outbox")
    if sender is not None:
        if not sent_log_path:
            raise ValueError("delivering needs the sent log's path")
        deliver(read_written(spark, written["outbox"]), sender, sent_log_path,
                f"{out_dir}/attempts")
        written["attempts"] = f"{out_dir}/attempts"

    checks = read_written(spark, written["quality_report"])
    failed = (checks.where(F.col("status") == "fail").groupBy("table_name")
              .agg(F.count(F.lit(1)).alias("failed_checks")))
    parts = [read_written(spark, path).agg(F.count(F.lit(1)).alias("rows"))
             .select(F.lit(name).alias("table_name"), F.lit(path).alias("path"), "rows")
             for name, path in written.items()]
    summary = parts[0]
    for p in parts[1:]:
        summary = summary.unionByName(p)
    return (summary.join(failed, "table_name", "left")
            .select("table_name", "path", "rows",
                    F.coalesce("failed_checks", F.lit(0)).cast("bigint").alias("failed_checks")))
