"""Multi-batch behaviour of the incremental refreshes, on made-up activities."""

from __future__ import annotations

import datetime as dt

from wellpath.operators import awards, incremental

SILVER = ("id_activity long, id_salarie long, name_salarie string, bu_salarie string, "
          "date_start timestamp_ntz, type_activity string, distance_m long, "
          "date_end timestamp_ntz, comments string")


def acts(spark, rows):
    """(id, employee, start) rows as cleaned activities."""
    return spark.createDataFrame(
        [(i, e, f"E{e}", "BU", s, "Tennis", None, s + dt.timedelta(hours=1), None)
         for i, e, s in rows], SILVER)


def same(a, b):
    assert a.exceptAll(b).isEmpty() and b.exceptAll(a).isEmpty()


def test_replayed_batch_changes_nothing(spark):
    cols = "id_salarie long, activity_date date, n long"
    prev = spark.createDataFrame([(7, dt.date(2026, 2, 13), 0), (8, dt.date(2026, 2, 14), 1)],
                                 cols)
    batch = spark.createDataFrame([(8, dt.date(2026, 2, 14), 2), (8, dt.date(2026, 2, 14), 3)],
                                  cols)
    once = incremental.replace_by_key(prev, batch, ["id_salarie", "activity_date"])
    twice = incremental.replace_by_key(once, batch, ["id_salarie", "activity_date"])
    same(once, twice)


def test_stale_award_kept_by_default_and_rescored_on_request(spark):
    jan5 = dt.datetime(2026, 1, 5)
    first = acts(spark, [(1, 1, jan5), (2, 2, jan5)])
    run1 = awards.prorated_award(first, dt.date(2026, 1, 10))
    assert {r.id_salarie: r.journee_bien_etre for r in run1.collect()} == {1: 5, 2: 5}
    # Employee 2 is active again later; employee 1 is not.
    everything = acts(spark, [(1, 1, jan5), (2, 2, jan5), (3, 2, dt.datetime(2026, 2, 20))])
    as_of = dt.date(2026, 3, 1)
    stale = awards.refresh_prorated_award(run1, everything, as_of)
    assert {r.id_salarie: r.journee_bien_etre for r in stale.collect()} == {1: 5, 2: 0}
    rescored = awards.refresh_prorated_award(run1, everything, as_of, rescore=True)
    rebuild = awards.prorated_award(everything, as_of)
    same(rescored.drop("dbt_loaded_at"), rebuild.drop("dbt_loaded_at"))


def test_in_order_refreshes_equal_a_rebuild(spark):
    day = dt.datetime(2025, 3, 1)
    batches = [[(i, i % 5, day + dt.timedelta(days=i)) for i in range(0, 40)],
               [(i, i % 7, day + dt.timedelta(days=i)) for i in range(40, 90)],
               [(i, i % 3, day + dt.timedelta(days=i)) for i in range(90, 200)]]
    seen = []
    table = awards.annual_award(spark.createDataFrame([], SILVER))
    for batch in batches:
        seen += batch
        table = awards.refresh_annual_award(table, acts(spark, seen)).cache()
    same(table, awards.annual_award(acts(spark, seen)))
