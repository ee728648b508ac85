"""HR reports: histories and audits on made-up rows and against plain Python."""

from __future__ import annotations

import collections
import datetime as dt
from decimal import Decimal

from tests.sqlcheck import assert_same, connect
from wellpath.functions import vocab
from wellpath.operators import audits, hr_history
from wellpath.plans import hr_reports, jobs
from wellpath.sources.tables import HR_LOADS

JULY, AUGUST, OCTOBER = dt.date(2025, 7, 1), dt.date(2025, 8, 1), dt.date(2025, 10, 1)


def _loads(spark):
    """Made-up loads: one employee gets a raise, another misses the second load."""
    def row(day, employee, salary, km=10.0, mode=vocab.WALK):
        return (day, employee, "A", "B", "Unit", salary, "CDI", 25, None, mode, km)

    return spark.createDataFrame(
        [row(JULY, 1, 1000), row(JULY, 1, 1000), row(AUGUST, 1, 1000), row(OCTOBER, 1, 2001),
         row(JULY, 2, 1000), row(OCTOBER, 2, 1000), row(OCTOBER, 3, 1000, float("nan")),
         row(AUGUST, 3, 1000, 15.1)], HR_LOADS)


def test_bonus_changes_between_neighbouring_loads(spark):
    got = {(r[0], r[1]): (r[2], r[3]) for r in hr_history.bonus_history(_loads(spark)).collect()}
    fifty, none = Decimal("50.00"), Decimal("0.00")
    assert got == {(JULY, 1): (fifty, None), (AUGUST, 1): (fifty, none),
                   (OCTOBER, 1): (Decimal("100.05"), Decimal("50.05")), (JULY, 2): (fifty, None),
                   (OCTOBER, 2): (fifty, None), (AUGUST, 3): (none, None), (OCTOBER, 3): (none, none)}


def test_absence_and_change_end_a_period(spark):
    got = {(r.id_salarie, r.valid_from, r.valid_to, r.salaire_brut)
           for r in hr_history.employee_history(_loads(spark)).collect()}
    assert got == {(1, JULY, OCTOBER, 1000), (1, OCTOBER, None, 2001), (2, JULY, AUGUST, 1000),
                   (2, OCTOBER, None, 1000), (3, AUGUST, None, 1000)}


def test_sessions_match_a_sweep_over_all_activities(spark, small_dir):
    rows = jobs.raw(spark, small_dir, "sport_activities_history").where("date_end > date_start")
    spans = collections.defaultdict(list)
    for row in rows.select("id_salarie", "date_start", "date_end").collect():
        spans[row[0]].append((row[1], row[2]))
    want = {}
    for employee, own in spans.items():
        latest, count = dt.datetime.min, 0
        for start, end in sorted(own):
            count += start >= latest
            latest = max(latest, end)
        want[employee] = count
    assert {r[0]: r[1] for r in audits.sessions(rows).collect()} == want


def test_overlap_audit_covers_every_granted_award(spark, data_dir):
    got = hr_reports.award_overlap_audit(spark, data_dir).collect()
    granted = jobs.annual_award(spark, data_dir).where("journee_bien_etre = 5")
    assert sorted(r.id_salarie for r in got) == sorted(r.id_salarie for r in granted.collect())
    assert all(r.sessions <= r.nombre_activites_2025 and r.confirmed == (r.sessions > 14) for r in got)


def test_drift_lists_lost_activities_only(spark, small_dir):
    rows = hr_reports.award_drift(spark, small_dir).collect()
    assert rows and len({(r.year, r.id_salarie) for r in rows}) == len(rows)
    assert all(r.rebuilt_activities >= r.stored_activities for r in rows)
    assert all(r.rebuilt_days >= r.stored_days for r in rows if r.year == 2025)


def test_statement_agrees_with_the_bonus_tables(spark, data_dir):
    rows = hr_reports.benefits_statement(spark, data_dir)
    assert rows.count() == jobs.raw(spark, data_dir, "rh_info").count()
    for status, job in (("granted", jobs.mobility_bonus), ("incorrect", jobs.incorrect_commutes),
                        ("possible", jobs.potential_mobility_bonus)):
        listed = {r.id_salarie for r in job(spark, data_dir).collect()}
        assert {r.id_salarie for r in rows.where(f"mobility_status = '{status}'").collect()} == listed


def test_database_activity_extrapolates_to_the_window(spark):
    start = dt.datetime(2026, 2, 13)
    labels = '{datname="sport"}'
    rows = [(start + dt.timedelta(seconds=60 * k), "postgres_sport", "db", metric, labels, value)
            for k in range(1, 6) for metric, value in (
                ("pg_stat_database_xact_commit", 1000.0 + 60 * k),
                ("pg_stat_database_numbackends", float(k)))]
    got = jobs.series.database_activity(
        spark.createDataFrame(rows, "ts timestamp_ntz, job string, instance string, metric string, "
                                    "labels string, value double"),
        start + dt.timedelta(minutes=5)).collect()
    assert [tuple(r) for r in got] == [
        ("postgres_sport", "db", "sport", start + dt.timedelta(minutes=5), 5.0, 1.0, None)]


def test_activities_take_the_values_of_their_day(spark, data_dir):
    con = connect(data_dir)
    con.execute(f"CREATE VIEW hr_loads AS SELECT * FROM read_parquet('{data_dir}/hr_loads.parquet')")
    assert_same(hr_reports.activities_at_their_time(spark, data_dir), con,
                hr_history.ACTIVITIES_AT_THEIR_TIME_SQL)
