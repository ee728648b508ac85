"""Boundary cases of the business rules, on small made-up rows."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from wellpath.operators import activities as act
from wellpath.operators import awards, commute, feed, incremental, names, quality

WALK, BIKE = "Marche/running", "Vélo/Trottinette/Autres"
CAR, TRANSIT = "véhicule thermique/électrique", "Transports en commun"
HR_SCHEMA = ("id_salarie long, first_name_salarie string, last_name_salarie string, "
             "bu_salarie string, salaire_brut long, type_contrat string, jours_cp long, "
             "adresse_domicile string, moyen_de_deplacement string, distance_to_office_km double")
SILVER_SCHEMA = ("id_activity long, id_salarie long, name_salarie string, bu_salarie string, "
                 "date_start timestamp_ntz, type_activity string, distance_m long, "
                 "date_end timestamp_ntz, comments string")


def hr_rows(spark, rows):
    """Employees with made-up names: (id, mode, km) or (id, first, last)."""
    return spark.createDataFrame(rows, HR_SCHEMA)


def test_commute_limits_and_bonuses(spark):
    cases = [(1, WALK, 15.0), (2, WALK, 15.5), (3, BIKE, 25.0), (4, BIKE, 25.5), (5, CAR, 4.5),
             (6, CAR, 5.0), (7, TRANSIT, 24.5), (8, TRANSIT, 25.0), (9, WALK, None)]
    hr = hr_rows(spark, [(i, f"P{i}", "N", "BU", 40001, "CDI", 25, None, m, km)
                         for i, m, km in cases])
    staff = commute.clean_employees(hr)
    valid = {r.id_salarie: r.moyen_de_deplacement_valide for r in staff.collect()}
    assert valid == {1: WALK, 2: "incorrect", 3: BIKE, 4: "incorrect", 5: CAR, 6: CAR,
                     7: TRANSIT, 8: TRANSIT}
    bonus = {r.id_salarie: r.prime_mobilite_deplacement
             for r in commute.mobility_bonus(staff).collect()}
    assert bonus == {1: Decimal("2000.05"), 3: Decimal("2000.05")}
    audit = {r.id_salarie for r in commute.incorrect_commutes(staff).collect()}
    assert audit == {2, 4}
    potential = {r.id_salarie: (r.prime_mobilite_deplacement, r.prime_mobilite_deplacement_proche)
                 for r in commute.potential_mobility_bonus(staff).collect()}
    assert potential == {5: (Decimal("2000.05"), Decimal("2000.05")),
                         6: (Decimal("2000.05"), Decimal("0.00")),
                         7: (Decimal("2000.05"), Decimal("0.00"))}


def test_display_names(spark):
    people = [("Ana", "Roux", "Ana"), ("Lou", "Petit", "Lou P"), ("Lou", "Moreau", "Lou Mo"),
              ("Lou", "Masson", "Lou Mas"), ("Lou", "Martin", "Lou Martin"),
              ("Lou", "Marchand", "Lou Marchand"), ("Lou", "Durand", "Lou"),
              ("Lou", "Durand", "Lou"), ("Lou", "Li", "Lou Li"), ("Lou", "Lin", "Lou Lin")]
    df = spark.createDataFrame([(i, f, last) for i, (f, last, _) in enumerate(people)],
                               "id_salarie long, first_name_salarie string, "
                               "last_name_salarie string")
    got = {r.id_salarie: r.name_salarie for r in names.shortest_unique_name(df).collect()}
    assert got == {i: want for i, (_, _, want) in enumerate(people)}
    collisions = {r.name_salarie: r.employees
                  for r in names.display_name_collisions(names.shortest_unique_name(df))
                  .collect()}
    assert collisions == {"Lou": 2}


def _activities(spark, rows):
    """(id_salarie, start) rows as cleaned activities of one made-up sport."""
    return spark.createDataFrame(
        [(i, emp, None if emp == 99 else f"E{emp}", None if emp == 99 else "BU", start, "Tennis",
          None, start + dt.timedelta(hours=1), None) for i, (emp, start) in enumerate(rows)],
        SILVER_SCHEMA)


def test_annual_award_thresholds_and_year_end(spark):
    day = dt.datetime(2025, 3, 1)
    rows = ([(3, day)] * 3 + [(4, day)] * 4 + [(14, day)] * 14 + [(15, day)] * 15
            + [(99, day)] * 4
            + [(50, dt.datetime(2025, 12, 31))] * 4 + [(51, dt.datetime(2025, 12, 31, 0, 0, 1))] * 4)
    got = {r.id_salarie: (r.nombre_activites_2025, r.journee_bien_etre, r.name_salarie)
           for r in awards.annual_award(_activities(spark, rows)).collect()}
    assert got == {4: (4, 0, "E4"), 14: (14, 0, "E14"), 15: (15, 5, "E15"),
                   99: (4, 0, None), 50: (4, 0, "E50")}


def test_prorated_award_thresholds(spark):
    jan = dt.datetime(2026, 1, 5)
    acts = _activities(spark, [(1, jan), (2, jan), (2, jan)])
    got = {r.id_salarie: r.journee_bien_etre
           for r in awards.prorated_award(acts, dt.date(2026, 2, 15)).collect()}
    assert got == {1: 0, 2: 5}
    year = [(14, jan)] * 14 + [(15, jan)] * 15
    got = {r.id_salarie: r.journee_bien_etre
           for r in awards.prorated_award(_activities(spark, year), dt.date(2027, 1, 1),
                                          year=2026).collect()}
    assert got == {14: 0, 15: 5}


def test_high_water_mark_loads_and_late_rows(spark):
    noon = dt.datetime(2026, 2, 10, 12)
    previous = _activities(spark, [(1, noon)])
    mark = incremental.mark_value(previous, "date_start")
    batch = _activities(spark, [(1, noon - dt.timedelta(hours=1)), (1, noon),
                                (1, noon + dt.timedelta(hours=1))])
    loaded = incremental.rows_after_mark(batch, mark).collect()
    assert [r.date_start for r in loaded] == [noon + dt.timedelta(hours=1)]
    empty = spark.createDataFrame([], SILVER_SCHEMA)
    assert incremental.mark_value(empty, "date_start") == dt.datetime(1900, 1, 1)


def test_feed_replacement_keeps_repeats_and_old_days(spark):
    cols = "id_salarie long, activity_date date, n long"
    old = spark.createDataFrame([(7, dt.date(2026, 2, 14), 0), (7, dt.date(2026, 2, 13), 0)],
                                cols)
    batch = spark.createDataFrame([(7, dt.date(2026, 2, 14), 1), (7, dt.date(2026, 2, 14), 2),
                                   (8, dt.date(2026, 2, 14), 3)], cols)
    out = incremental.replace_by_key(old, batch, ["id_salarie", "activity_date"])
    assert sorted(r.n for r in out.collect()) == [0, 1, 2, 3]
    assert out.columns == old.columns


def test_message_text(spark):
    rows = [("Tennis", 60.0, None), ("Équitation", 30.5, None), ("Voile", 31.5, 5000),
            ("Runing", 45.0, 23863)]
    df = spark.createDataFrame(
        [(1, "Ana", dt.date(2026, 2, 14), m, s, d, None) for s, m, d in rows],
        "id_salarie long, name_salarie string, activity_date date, duration_minutes double, "
        "type_activity string, distance_m long, dbt_loaded_at timestamp")
    got = [r.text for r in feed.render_messages(df, dt.date(2026, 2, 15)).collect()]
    assert sorted(got) == sorted([
        "🎾 Ana a fait du tennis pendant 60 minutes. ",
        "🐎 Ana a fait de l' équitation pendant 30 minutes. ",
        "🏅 Ana a fait du voile pendant 32 minutes. Bravo pour avoir parcouru 5.0 kms !",
        "🏃‍♂️ Ana a fait du runing pendant 45 minutes. Bravo pour avoir parcouru 23.863 kms !",
    ])


def test_checks_on_a_small_column(spark):
    df = spark.createDataFrame([(v,) for v in [1, 1, 1, 5, None, None]], "x long")
    as_of = dt.date(2026, 2, 15)
    assert quality.check_not_null(df, "x").count() == 2
    assert quality.check_unique(df, "x").count() == 1
    assert quality.check_accepted_values(df, "x", (0, 5)).count() == 1
    assert quality.check_range(df, "x", 1, 5, True, as_of).count() == 0
    assert quality.check_range(df, "x", 1, 5, False, as_of).count() == 4
    assert quality.check_expression(df, "x > 1").count() == 3
    rules = [quality.Rule("t", "x", "not_null"), quality.Rule("t", "x", "unique"),
             quality.Rule("t", "x", "accepted_values", values=(0, 5)),
             quality.Rule("t", "x", "accepted_range", low=1, high=5, inclusive=False),
             quality.Rule("t", "x", "expression", expression="x > 1")]
    report = quality.quality_report({"t": df}, as_of, rules)
    assert [r.failures for r in report.collect()] == [2, 1, 1, 4, 3]


def test_declared_sports_keep_lowercase_nan(spark):
    df = spark.createDataFrame([(1, 1, "NaN"), (2, 1, None), (3, 1, "nan"), (4, 2, "Judo")],
                               "id_duo long, id_salarie long, type_activity string")
    assert sorted(r.id_duo for r in act.declared_sports(df).collect()) == [3, 4]
