"""Runnable jobs: each takes a session and the folder of raw tables.

Every job reads the raw Parquet tables it needs, builds its result with the
operators and returns a DataFrame. Jobs whose work is a sequence of runs or a
stream write their intermediate and final tables to fresh locations under
the session's shared working folder and return the final table read back.
Dates default to the reporting day 2026-02-15.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wellpath.functions.columns import ntz
from wellpath.operators import activities as act
from wellpath.operators import awards, commute, feed, incremental, metrics, names, quality
from wellpath.operators import series, series_export, synth
from wellpath.operators.ranks import nearest_rank
from wellpath.session import new_location
from wellpath.sources import routes as route_ops
from wellpath.sources import workbooks
from wellpath.sources.delivery import deliver
from wellpath.sources.monthly import MonthlyTables
from wellpath.sources.sinks import load_if_empty, read_written, write_table, write_tables
from wellpath.sources.tables import RAW_TABLES, read_table, stream_path
from wellpath.streaming import streams

AS_OF = dt.date(2026, 2, 15)
SAMPLES_ORIGIN = dt.datetime(2026, 2, 13)

# Files per micro-batch of the streams: a first run over a large backlog is cut
# into bounded batches (state commits, retries and sink files stay small).
STREAM_FILES_PER_BATCH = 1000

# What the award tables are computed from.
AWARD_INPUT = ["id_activity", "id_salarie", "name_salarie", "bu_salarie", "type_activity",
               "date_start"]

# Written tables sorted within files so that date filters skip row groups.
SORTED_TABLES = {"silver_sport_activities_history": ["date_start"]}


# ---------------------------------------------------------------- inputs

def raw(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """One raw table of the data folder, read with its declared schema."""
    return read_table(spark, data_dir, name)


def employees(spark: SparkSession, data_dir: str) -> DataFrame:
    """The cleaned employee table built from the raw HR table."""
    return commute.clean_employees(raw(spark, data_dir, "rh_info"))


def silver_activities(spark: SparkSession, data_dir: str,
                      staff: DataFrame | None = None) -> DataFrame:
    """The cleaned activity table: every activity with display name and unit.

    Employees are written first, so that Spark can split one with very many activities.
    """
    staff = staff if staff is not None else materialized_employees(spark, data_dir)
    return act.enrich_activities(raw(spark, data_dir, "sport_activities_history"), staff)


def written(spark: SparkSession, df: DataFrame, name: str) -> DataFrame:
    """Write a job's table to a fresh location and return it read back."""
    return read_written(spark, write_table(df, new_location(spark, name),
                                           sort_by=SORTED_TABLES.get(name)))


def materialized_employees(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cleaned employees written once, for jobs that use them several times."""
    return written(spark, employees(spark, data_dir), "silver_rh_info")


def lower_median_id(df: DataFrame, column: str = "id_activity") -> int:
    """Lower median of the distinct values of an id column, exactly; 0 without rows."""
    ids = df.select(column).distinct()
    row = nearest_rank(ids, [], column, {"median": "0.5"}).first()
    return row["median"] if row else 0


# ---------------------------------------------------------------- employees

def validate_commute(spark, data_dir):
    """Employees with a known distance and their validated commute mode."""
    return commute.validate_commute(raw(spark, data_dir, "rh_info")).select(
        "id_salarie", "moyen_de_deplacement", "distance_to_office_km",
        "moyen_de_deplacement_valide")


def name_candidates(spark, data_dir):
    """The five display-name candidates of each employee, with collision counts."""
    hr = raw(spark, data_dir, "rh_info").where(F.col("distance_to_office_km").isNotNull())
    return names.name_candidates(hr.select("id_salarie", "first_name_salarie",
                                           "last_name_salarie"))


def shortest_unique_name(spark, data_dir):
    """The shortest display name that tells each employee apart."""
    hr = raw(spark, data_dir, "rh_info").where(F.col("distance_to_office_km").isNotNull())
    return names.shortest_unique_name(hr.select("id_salarie", "first_name_salarie",
                                                "last_name_salarie"))


def display_name_collisions(spark, data_dir):
    """Display names still held by several employees (never join on them)."""
    return names.display_name_collisions(shortest_unique_name(spark, data_dir))


def clean_employees(spark, data_dir):
    """The cleaned employee table: validated commute, display name, load time."""
    return materialized_employees(spark, data_dir)


def declared_sports(spark, data_dir):
    """Real sport declarations, without the `NaN` placeholder or NULL."""
    return written(spark, act.declared_sports(raw(spark, data_dir, "sport_enterprise")),
                   "silver_sport_enterprise")


def mobility_bonus(spark, data_dir):
    """Employees earning the 5% sustainable-mobility bonus."""
    return written(spark, commute.mobility_bonus(employees(spark, data_dir)), "mobility_bonus")


def incorrect_commutes(spark, data_dir):
    """Audit list of implausibly long walking or cycling commutes."""
    return written(spark, commute.incorrect_commutes(employees(spark, data_dir)),
                   "incorrect_commutes")


def potential_mobility_bonus(spark, data_dir):
    """Bonus cost if employees under 25 km switched to an active commute."""
    return written(spark, commute.potential_mobility_bonus(employees(spark, data_dir)),
                   "potential_mobility_bonus")


def bonus_cost_by_unit(spark, data_dir):
    """Current and potential bonus cost per business unit."""
    return commute.bonus_cost_by_unit(employees(spark, data_dir))


def commute_mode_share(spark, data_dir):
    """How each business unit commutes, as counts and shares of its employees."""
    return commute.commute_mode_share(employees(spark, data_dir))


def sport_participation(spark, data_dir, year: int = 2025):
    """Per unit: employees, those declaring a sport, those active in the year."""
    return act.sport_participation(
        employees(spark, data_dir),
        act.declared_sports(raw(spark, data_dir, "sport_enterprise")),
        raw(spark, data_dir, "sport_activities_history"),
        dt.datetime(year, 1, 1), dt.datetime(year + 1, 1, 1))


def weekly_activity_trend(spark, data_dir):
    """Weekly activities and active employees per unit, with the weekly change."""
    return act.weekly_activity_trend(silver_activities(spark, data_dir))


def delivery_latency(spark, data_dir):
    """Per day: minutes from an activity's end to its first delivered message."""
    return feed.delivery_latency(raw(spark, data_dir, "sport_activities_history"),
                                 raw(spark, data_dir, "sent_log"),
                                 dt.date(2026, 1, 10), dt.date(2026, 2, 13))


# ---------------------------------------------------------------- routes and distances

def parse_route_replies(spark, data_dir):
    """One known route per (address, mode) from the routing replies."""
    return route_ops.parse_route_replies(raw(spark, data_dir, "route_replies"))


def unresolved_routes(spark, data_dir):
    """Route requests still needed for unknown commute distances."""
    return commute.unresolved_routes(raw(spark, data_dir, "rh_info"),
                                     parse_route_replies(spark, data_dir))


def backfill_distances(spark, data_dir):
    """Unknown commute distances filled from known routes."""
    return commute.backfill_distances(raw(spark, data_dir, "rh_info"),
                                      parse_route_replies(spark, data_dir))


def redact_addresses(spark, data_dir):
    """Home addresses erased where the distance is known and positive."""
    return commute.redact_addresses(raw(spark, data_dir, "rh_info"))


def refresh_commute_distances(spark, data_dir, out_dir: str | None = None):
    """Backfill distances, erase addresses no longer needed, write both outputs.

    The unresolved (address, mode) requests are a side output for the
    routing step; they hold addresses, so they stay in the working folder.
    """
    hr = raw(spark, data_dir, "rh_info")
    replies = parse_route_replies(spark, data_dir)
    refreshed = commute.redact_addresses(commute.backfill_distances(hr, replies))
    target = out_dir or new_location(spark, "rh_info")
    write_table(refreshed, target)
    write_table(commute.unresolved_routes(hr, replies), new_location(spark, "route_requests"))
    return read_written(spark, target)


# ---------------------------------------------------------------- workbooks

def load_hr_workbooks(spark, data_dir, target: str | None = None):
    """Load HR workbooks into an empty raw employee table, quarantining bad rows."""
    accepted, rejected = workbooks.load_hr_workbooks(raw(spark, data_dir, "workbook_rows"))
    write_table(rejected, new_location(spark, "quarantine_rh_info"))
    target = target or new_location(spark, "rh_info")
    load_if_empty(spark, accepted, target)
    return read_written(spark, target)


def load_sport_workbooks(spark, data_dir, target: str | None = None):
    """Load sport workbooks into an empty raw declaration table."""
    accepted, rejected = workbooks.load_sport_workbooks(raw(spark, data_dir, "workbook_rows"))
    write_table(rejected, new_location(spark, "quarantine_sport_enterprise"))
    target = target or new_location(spark, "sport_enterprise")
    load_if_empty(spark, accepted, target)
    return read_written(spark, target)


# ---------------------------------------------------------------- activities and awards

def enrich_activities(spark, data_dir):
    """Every activity with the employee's display name and unit."""
    staff = materialized_employees(spark, data_dir)
    return written(spark, silver_activities(spark, data_dir, staff),
                   "silver_sport_activities_history")


def activity_summary(spark, data_dir):
    """Per employee: activities, distinct sports and latest start."""
    return act.activity_summary(raw(spark, data_dir, "sport_activities_history"),
                                employees(spark, data_dir))


def monthly_activity_by_unit(spark, data_dir):
    """Monthly volume per business unit and sport."""
    return act.monthly_activity_by_unit(silver_activities(spark, data_dir))


def annual_award(spark, data_dir):
    """Wellness days earned for 2025."""
    return written(spark, awards.annual_award(raw(spark, data_dir, "sport_activities_history"),
                                              employees=employees(spark, data_dir)),
                   "annual_award")


def prorated_award(spark, data_dir, as_of: dt.date = AS_OF):
    """Wellness days for the current year so far, threshold prorated."""
    return written(spark, awards.prorated_award(raw(spark, data_dir, "sport_activities_history"),
                                                as_of, employees=employees(spark, data_dir)),
                   "prorated_award")


def award_leaderboard(spark, data_dir):
    """The 2025 award table, written once, then ranked (it is read twice)."""
    return awards.award_leaderboard(annual_award(spark, data_dir))


def award_days_by_unit(spark, data_dir, as_of: dt.date = AS_OF):
    """Wellness days and awarded employees per unit, both years."""
    return awards.award_days_by_unit_from_activities(silver_activities(spark, data_dir), as_of)


def activity_high_water_mark(spark, data_dir):
    """The latest activity start loaded: the incremental mark."""
    return incremental.high_water_mark(raw(spark, data_dir, "sport_activities_history"),
                                       "date_start")


def rows_of_changed_employees(spark, data_dir, mark: dt.datetime = dt.datetime(2026, 2, 7)):
    """Every activity of the employees active after a mark."""
    return incremental.rows_of_changed_employees(silver_activities(spark, data_dir), mark)


def late_arrivals(spark, data_dir):
    """Activities a high-water-mark load loses by arriving late."""
    activities = raw(spark, data_dir, "sport_activities_history")
    cut = lower_median_id(activities)
    mark = incremental.mark_value(activities.where(F.col("id_activity") <= cut), "date_start")
    return incremental.late_rows(activities, cut, mark)


def refresh_silver_activities(spark, data_dir, late: str = "drop"):
    """Two daily loads of the cleaned activity table.

    Run 1 loads the first half of the arrivals into an empty target. Run 2
    reads the target's high-water mark and loads later-starting rows
    (``late="keep"`` instead takes every id not yet loaded), replacing rows
    by activity id. It writes only the months that change, to new folders.
    """
    activities = raw(spark, data_dir, "sport_activities_history")
    staff = materialized_employees(spark, data_dir)
    cut = lower_median_id(activities)
    first = act.enrich_activities(activities.where(F.col("id_activity") <= cut), staff)
    name = "silver_sport_activities_history"
    tables = MonthlyTables(spark, new_location(spark, "activities"))
    tables.put(name, first, "date_start")
    tables.commit("run 1")
    batch = incremental.activity_batch(tables.read(name), activities, staff, late)
    tables.replace(name, written(spark, batch, "activity_batch"), ["id_activity"], "date_start")
    tables.commit("run 2")
    return tables.read(name)


def refresh_annual_award(spark, data_dir):
    """Two runs of the 2025 award table; run 2 recomputes only changed employees."""
    silver = written(spark, silver_activities(spark, data_dir).select(*AWARD_INPUT),
                     "silver_sport_activities_history")
    cut = lower_median_id(silver)
    run1 = read_written(spark, write_table(
        awards.annual_award(silver.where(F.col("id_activity") <= cut)),
        new_location(spark, "annual_award")))
    nxt = awards.refresh_annual_award(run1, silver)
    return read_written(spark, write_table(nxt, new_location(spark, "annual_award")))


def refresh_prorated_award(spark, data_dir, first_as_of: dt.date = dt.date(2026, 1, 20),
                           rescore: bool = False, as_of: dt.date = AS_OF):
    """Two runs of the current-year award; untouched employees keep their old award."""
    silver = written(spark, silver_activities(spark, data_dir).select(*AWARD_INPUT),
                     "silver_sport_activities_history")
    before = silver.where(F.col("date_start") < ntz(first_as_of))
    run1 = read_written(spark, write_table(awards.prorated_award(before, first_as_of),
                                           new_location(spark, "prorated_award")))
    nxt = awards.refresh_prorated_award(run1, silver, as_of, rescore=rescore)
    return read_written(spark, write_table(nxt, new_location(spark, "prorated_award")))


# ---------------------------------------------------------------- feed and messages

def daily_feed(spark, data_dir, as_of: dt.date = AS_OF):
    """The notification feed: activities from yesterday on."""
    return written(spark, feed.daily_feed(silver_activities(spark, data_dir), as_of), "daily_feed")


def refresh_daily_feed(spark, data_dir, as_of: dt.date = AS_OF):
    """The day before's feed into an empty target, then today's batch replacing
    each (employee, day) it holds."""
    recent = silver_activities(spark, data_dir).where(
        F.col("date_start") >= ntz(as_of - dt.timedelta(days=2)))
    silver = written(spark, recent, "silver_sport_activities_history")
    tables = MonthlyTables(spark, new_location(spark, "feed"))
    tables.put("daily_feed", feed.daily_feed(silver, as_of - dt.timedelta(days=1)), "activity_date")
    tables.commit("the day before")
    batch = written(spark, feed.daily_feed(silver, as_of), "feed_batch")
    tables.replace("daily_feed", batch, ["id_salarie", "activity_date"], "activity_date")
    tables.commit("today")
    return tables.read("daily_feed")


def render_messages(spark, data_dir, as_of: dt.date = AS_OF):
    """Yesterday's chat messages, byte for byte."""
    return feed.render_messages(daily_feed(spark, data_dir, as_of), as_of)


def message_outbox(spark, data_dir, as_of: dt.date = dt.date(2026, 2, 14)) -> DataFrame:
    """Unsent messages of the day before ``as_of``, one JSON payload per activity."""
    silver = silver_activities(spark, data_dir)
    msgs = feed.render_messages(feed.daily_feed(silver, as_of, with_activity_id=True), as_of)
    return feed.outbox(msgs, raw(spark, data_dir, "sent_log"))


def send_outbox(spark, data_dir, sender, sent_log_path: str,
                as_of: dt.date = dt.date(2026, 2, 14)) -> DataFrame:
    """Deliver the outbox through ``sender`` and return it.

    Every attempt is appended to the sent log at ``sent_log_path``; a refused
    message then stops the run with an error.
    """
    box = written(spark, message_outbox(spark, data_dir, as_of), "outbox")
    deliver(box, sender, sent_log_path, new_location(spark, "attempts"))
    return box


def delivery_report(spark, data_dir):
    """Per day: activities announced, failed, repeated and never announced."""
    return feed.delivery_report(raw(spark, data_dir, "sport_activities_history"),
                                raw(spark, data_dir, "sent_log"),
                                dt.date(2026, 1, 10), dt.date(2026, 2, 13))


# ---------------------------------------------------------------- synthetic activities

def sample_declarations(spark, data_dir, per_declaration: int = 10, seed: int = 42):
    """Ten draws per real declaration, so the sample grows with the table."""
    declared = act.declared_sports(raw(spark, data_dir, "sport_enterprise"))
    n = declared.count() * per_declaration
    return synth.sample_declarations(spark, declared, n, seed)


def synthesize_activities(spark, data_dir, seed: int = 42):
    """Synthetic activities over 2025-01-01 to 2026-02-14 from the sampled declarations."""
    samples = sample_declarations(spark, data_dir, seed=seed)
    return synth.synthesize_activities(samples, dt.datetime(2025, 1, 1),
                                       dt.datetime(2026, 2, 14), seed)


# ---------------------------------------------------------------- quality

def _raw_tables(spark, data_dir):
    """The three raw tables the declared checks cover."""
    return {name: raw(spark, data_dir, name)
            for name in ("sport_activities_history", "sport_enterprise", "rh_info")}


def null_failures(spark, data_dir):
    """NULL counts of the not-null rules on the raw tables."""
    return quality.null_failures(_raw_tables(spark, data_dir))


def unique_failures(spark, data_dir):
    """Key values occurring more than once in the raw tables."""
    return quality.unique_failures(_raw_tables(spark, data_dir))


def accepted_value_failures(spark, data_dir):
    """Contract types other than CDI or CDD, with their counts."""
    return quality.accepted_value_failures(raw(spark, data_dir, "rh_info"))


def activity_range_failures(spark, data_dir, as_of: dt.date = AS_OF):
    """Cleaned activities starting outside 2025-01-01 to today."""
    return quality.check_range(raw(spark, data_dir, "sport_activities_history"), "date_start",
                               dt.datetime(2025, 1, 1), "today", as_of=as_of) \
        .select("id_activity", "date_start")


def activity_expression_failures(spark, data_dir):
    """Cleaned activities that do not end after they start."""
    return quality.check_expression(raw(spark, data_dir, "sport_activities_history"),
                                    "date_end > date_start") \
        .select("id_activity", "date_start", "date_end")


def enforce_activity_contract(spark, data_dir, raw_target: str | None = None,
                              quarantine: str | None = None):
    """Split raw activities into accepted rows and quarantined rows with reasons."""
    checked = quality.enforce_activity_contract(raw(spark, data_dir, "sport_activities_history"))
    path = write_table(checked, new_location(spark, "activity_contract"))
    result = read_written(spark, path)
    write_table(result.where(F.size("reasons") == 0).drop("reasons"),
                raw_target or new_location(spark, "sport_activities_history"))
    write_table(result.where(F.size("reasons") > 0),
                quarantine or new_location(spark, "quarantine_sport_activities_history"))
    return result


def build_layers(spark, data_dir, as_of: dt.date = AS_OF, out_dir: str | None = None,
                 hr: DataFrame | None = None,
                 after_wave=None) -> dict[str, DataFrame]:
    """Write the cleaned and reporting tables once and return them read back.

    Three waves, each written as concurrent jobs: the cleaned employees; the
    tables that need only them and the raw tables; the activity reports.
    ``after_wave(names, tables)`` runs after each wave, e.g. to check it.
    """
    out_dir = out_dir or new_location(spark, "layers")
    hr = hr if hr is not None else raw(spark, data_dir, "rh_info")
    tables = dict(_raw_tables(spark, data_dir))
    tables["rh_info"] = hr

    def put(wave: dict[str, DataFrame]) -> None:
        for name, path in write_tables(wave, out_dir, sort_by=SORTED_TABLES).items():
            tables[name] = read_written(spark, path)
        if after_wave is not None:
            after_wave(list(wave), tables)

    put({"silver_rh_info": commute.clean_employees(hr)})
    staff = tables["silver_rh_info"]
    put({
        "silver_sport_enterprise": act.declared_sports(tables["sport_enterprise"]),
        "silver_sport_activities_history":
            act.enrich_activities(tables["sport_activities_history"], staff),
        "gold_rh_info": commute.mobility_bonus(staff),
        "gold_incorrect_moyen_deplacement": commute.incorrect_commutes(staff),
        "gold_potential_moyen_deplac_bonus": commute.potential_mobility_bonus(staff),
    })
    silver = tables["silver_sport_activities_history"]
    put({
        "gold_slack_message_activities": feed.daily_feed(silver, as_of),
        "gold_sport_activities_history_current_year": awards.prorated_award(silver, as_of),
        "gold_sport_activities_prime_last_year": awards.annual_award(silver),
    })
    return tables


def quality_report(spark, data_dir, as_of: dt.date = AS_OF):
    """All 89 declared checks over the raw, cleaned and reporting tables."""
    return quality.quality_report(build_layers(spark, data_dir, as_of), as_of)


def table_row_counts(spark, data_dir):
    """Row count of each raw table."""
    parts = [raw(spark, data_dir, name).agg(F.count(F.lit(1)).alias("rows"))
             .select(F.lit(name).alias("table_name"), "rows") for name in RAW_TABLES]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


# ---------------------------------------------------------------- metrics

def map_metric_names(spark, data_dir):
    """Dotted metric datagrams mapped to metric names and labels."""
    return metrics.map_metric_names(raw(spark, data_dir, "metric_events"))


def duration_quantiles(spark, data_dir):
    """Exact median and p90 task durations per job, task and state."""
    return metrics.duration_quantiles(map_metric_names(spark, data_dir))


def export_metrics(spark, data_dir, first: dt.datetime = dt.datetime(2026, 2, 1, 1)):
    """The exported series at every hour from ``first`` to the latest datagram, written.

    Timers carry the median and 90th percentile of their last six hours.
    """
    events = raw(spark, data_dir, "metric_events")
    latest = events.agg(F.max(series_export.hour_of(F.col("ts"), first))).first()[0]
    hourly = written(spark, series_export.hourly_series(metrics.map_metric_names(events), first),
                     "hourly_series")
    return written(spark, series_export.exported_series(hourly, first, max(latest or 0, 0)),
                   "exported_series")


def approx_duration_quantiles(spark, data_dir):
    """Approximate median and p90 task durations, bounded rank error."""
    return metrics.approx_duration_quantiles(map_metric_names(spark, data_dir))


def run_time_bands(spark, data_dir):
    """Per job and day: last successful run time, banded."""
    return metrics.run_time_bands(map_metric_names(spark, data_dir))


def mean_task_duration(spark, data_dir):
    """Mean task duration over time: exported sum / exported count."""
    return series.mean_task_duration(raw(spark, data_dir, "metric_samples"))


def series_summary(spark, data_dir):
    """Mean, last, maximum and sum of every scraped series."""
    return series.series_summary(raw(spark, data_dir, "metric_samples"))


def database_status(spark, data_dir):
    """Up or down state per database and banded connection count."""
    return series.database_status(raw(spark, data_dir, "metric_samples"))


def target_outages(spark, data_dir):
    """Periods in which a database exporter reported its database down."""
    return series.target_outages(raw(spark, data_dir, "metric_samples"))


def select_series(spark, data_dir):
    """Commits of the application database within a six-hour range."""
    return series.select_series(raw(spark, data_dir, "metric_samples"), "postgres_sport",
                                "pg_stat_database_xact_commit", "datname", "wellness_db",
                                dt.datetime(2026, 2, 13), dt.datetime(2026, 2, 13, 6))


def latest_value(spark, data_dir):
    """The latest known value of every series at an instant."""
    return series.latest_value(raw(spark, data_dir, "metric_samples"), dt.datetime(2026, 2, 15))


def resample_series(spark, data_dir):
    """Every series aligned on the 15-second scrape grid."""
    return series.resample_series(raw(spark, data_dir, "metric_samples"), SAMPLES_ORIGIN, 15)


def counter_increase(spark, data_dir):
    """Reset-aware growth of the task counters over 20-minute windows."""
    return series.counter_increase(raw(spark, data_dir, "metric_samples"),
                                   ["airflow_ti_successes", "airflow_ti_failures"],
                                   SAMPLES_ORIGIN + dt.timedelta(minutes=20), 1200, 300)


def counter_rate(spark, data_dir):
    """Per-second commit and rollback rates over 5-minute windows."""
    return series.counter_rate(raw(spark, data_dir, "metric_samples"), "postgres_sport",
                               ["pg_stat_database_xact_commit", "pg_stat_database_xact_rollback"],
                               SAMPLES_ORIGIN + dt.timedelta(minutes=5), 300, 60)


def counter_resets(spark, data_dir):
    """Instants where a counter fell: process restarts."""
    return series.counter_resets(raw(spark, data_dir, "metric_samples"))


def task_outcomes_last_20m(spark, data_dir):
    """Task successes and failures on the grid, zero where no data."""
    return series.task_outcomes(raw(spark, data_dir, "metric_samples"),
                                SAMPLES_ORIGIN + dt.timedelta(minutes=20))


def failed_runs_last_hour(spark, data_dir):
    """Failed scheduled runs per job definition over the last hour."""
    return series.failed_runs(raw(spark, data_dir, "metric_samples"))


def status_distribution(spark, data_dir):
    """Share of successful versus failed task runs per endpoint."""
    return series.status_distribution(raw(spark, data_dir, "metric_samples"),
                                      at=dt.datetime.combine(AS_OF, dt.time()))


def database_activity(spark, data_dir):
    """Connections and transaction rates of every database, per five minutes."""
    return series.database_activity(raw(spark, data_dir, "metric_samples"),
                                    SAMPLES_ORIGIN + dt.timedelta(minutes=5))


# ---------------------------------------------------------------- streams

def stream_activities(spark, data_dir):
    """Stream the activity files through enrichment into a fresh folder sink."""
    staff = materialized_employees(spark, data_dir)
    sink = new_location(spark, "silver_stream")
    streams.stream_activities(spark, stream_path(data_dir, "sport_activities_history"), staff,
                              sink, new_location(spark, "silver_stream_checkpoint"),
                              max_files_per_trigger=STREAM_FILES_PER_BATCH)
    return read_written(spark, sink)


def stream_awards(spark, data_dir, as_of: dt.date = AS_OF):
    """Stream activities into the cleaned folder, then keep award totals from it."""
    staff = materialized_employees(spark, data_dir)
    silver = new_location(spark, "silver_stream")
    streams.stream_activities(spark, stream_path(data_dir, "sport_activities_history"), staff,
                              silver, new_location(spark, "silver_stream_checkpoint"),
                              max_files_per_trigger=STREAM_FILES_PER_BATCH)
    sink = new_location(spark, "award_stream")
    streams.stream_awards(spark, silver, sink, new_location(spark, "award_stream_checkpoint"),
                          as_of, max_files_per_trigger=STREAM_FILES_PER_BATCH)
    return streams.read_awards(spark, sink)


def stream_event_counts(spark, data_dir):
    """Per-minute datagram counts and sums, kept by a stream."""
    sink = new_location(spark, "event_counts")
    streams.stream_event_counts(spark, stream_path(data_dir, "metric_events"), sink,
                                new_location(spark, "event_counts_checkpoint"),
                                max_files_per_trigger=STREAM_FILES_PER_BATCH)
    return streams.read_event_counts(spark, sink)


def stream_metric_names(spark, data_dir):
    """Metric-name mapping kept by a stream into a folder sink."""
    sink = new_location(spark, "metric_names")
    streams.stream_metric_names(spark, stream_path(data_dir, "metric_events"), sink,
                                new_location(spark, "metric_names_checkpoint"),
                                max_files_per_trigger=STREAM_FILES_PER_BATCH)
    return read_written(spark, sink)
