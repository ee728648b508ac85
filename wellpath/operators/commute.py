"""Commute validation, the cleaned employee table and mobility bonuses."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wellpath.functions import vocab
from wellpath.functions.columns import decimal_rate, loaded_at, lookup, money
from wellpath.operators.names import SHORTEST_UNIQUE_NAME_SQL, shortest_unique_name

CLEAN_EMPLOYEE_COLUMNS = [
    "id_salarie", "name_salarie", "bu_salarie", "salaire_brut", "type_contrat", "jours_cp",
    "adresse_domicile", "moyen_de_deplacement", "moyen_de_deplacement_valide",
    "distance_to_office_km", "dbt_loaded_at",
]


def validated_mode(mode: F.Column, km: F.Column, limits: dict | None = None) -> F.Column:
    """`incorrect` for active modes beyond their limit, else the declared mode.

    Limits are strict and labels are matched exactly, so other spellings are
    never marked incorrect.
    """
    limits = limits or vocab.COMMUTE_LIMITS_KM
    expr = None
    for label, limit in limits.items():
        cond = (mode == F.lit(label)) & (km > F.lit(limit))
        expr = F.when(cond, F.lit(vocab.INCORRECT)) if expr is None else expr.when(
            cond, F.lit(vocab.INCORRECT))
    return expr.otherwise(mode)


def validate_commute(hr: DataFrame, limits: dict | None = None) -> DataFrame:
    """Employees with a known distance, with their validated commute mode."""
    return (hr.where(F.col("distance_to_office_km").isNotNull())
            .withColumn("moyen_de_deplacement_valide",
                        validated_mode(F.col("moyen_de_deplacement"),
                                       F.col("distance_to_office_km"), limits)))


def clean_employees(hr: DataFrame, run_ts: dt.datetime | None = None,
                    limits: dict | None = None) -> DataFrame:
    """The cleaned employee table: validated commute and display name.

    Raw first name and surname are dropped; every row carries the run's time.
    """
    valid = validate_commute(hr, limits)
    names = shortest_unique_name(
        valid.select("id_salarie", "first_name_salarie", "last_name_salarie"))
    return (valid.join(names, "id_salarie", "left")
            .withColumn("dbt_loaded_at", loaded_at(run_ts))
            .select(*CLEAN_EMPLOYEE_COLUMNS))


def _bonus(salary: F.Column, rate: str) -> F.Column:
    return money(salary * decimal_rate(rate))


def mobility_bonus(employees: DataFrame, rate: str = vocab.BONUS_RATE) -> DataFrame:
    """Employees with a validated walking or cycling commute and their bonus."""
    return (employees
            .where(F.col("moyen_de_deplacement_valide").isin(*vocab.ACTIVE_MODES))
            .select("id_salarie", "salaire_brut", "distance_to_office_km",
                    "moyen_de_deplacement_valide",
                    _bonus(F.col("salaire_brut"), rate).alias("prime_mobilite_deplacement")))


def incorrect_commutes(employees: DataFrame) -> DataFrame:
    """Audit list of implausible walking or cycling declarations."""
    return (employees.where(F.col("moyen_de_deplacement_valide") == vocab.INCORRECT)
            .select("id_salarie", "salaire_brut", "moyen_de_deplacement",
                    "distance_to_office_km", "moyen_de_deplacement_valide"))


def potential_mobility_bonus(employees: DataFrame, max_km: float = vocab.POTENTIAL_MAX_KM,
                             near_km: float = vocab.POTENTIAL_NEAR_KM,
                             rate: str = vocab.BONUS_RATE) -> DataFrame:
    """Bonus cost if employees under ``max_km`` switched to an active commute."""
    valid = F.col("moyen_de_deplacement_valide")
    km = F.col("distance_to_office_km")
    bonus = _bonus(F.col("salaire_brut"), rate)
    return (employees
            .where(~valid.isin(*vocab.ACTIVE_MODES, vocab.INCORRECT) & (km < F.lit(max_km)))
            .select("id_salarie", "salaire_brut", "moyen_de_deplacement",
                    "distance_to_office_km", "moyen_de_deplacement_valide",
                    bonus.alias("prime_mobilite_deplacement"),
                    F.when(km < F.lit(near_km), bonus).otherwise(money(F.lit(0)))
                    .alias("prime_mobilite_deplacement_proche")))


def bonus_cost_by_unit(employees: DataFrame, rate: str = vocab.BONUS_RATE) -> DataFrame:
    """Per business unit: current bonus cost and the potential extra cost.

    One pass over the employees: each row contributes to the current or the
    potential figures by the same rules as the two bonus tables.
    """
    valid = F.col("moyen_de_deplacement_valide")
    km = F.col("distance_to_office_km")
    bonus = _bonus(F.col("salaire_brut"), rate)
    current = valid.isin(*vocab.ACTIVE_MODES)
    potential = (~valid.isin(*vocab.ACTIVE_MODES, vocab.INCORRECT)) & (km < F.lit(vocab.POTENTIAL_MAX_KM))
    near = potential & (km < F.lit(vocab.POTENTIAL_NEAR_KM))
    zero = F.lit(0).cast("decimal(33,2)")

    def total(cond):
        return F.coalesce(F.sum(F.when(cond, bonus)), zero).cast("decimal(33,2)")

    return employees.groupBy("bu_salarie").agg(
        F.count_if(F.coalesce(current, F.lit(False))).cast("bigint").alias("bonus_employees"),
        total(current).alias("bonus_total"),
        F.count_if(F.coalesce(potential, F.lit(False))).cast("bigint").alias("potential_employees"),
        total(potential).alias("potential_total"),
        total(near).alias("near_total"),
    )


def commute_mode_share(employees: DataFrame) -> DataFrame:
    """Per business unit and validated commute mode: employees and share of the unit.

    The per-unit totals are a second aggregation over the small per-mode
    result, so no window runs over employee rows.
    """
    per_mode = employees.groupBy("bu_salarie", "moyen_de_deplacement_valide") \
        .agg(F.count(F.lit(1)).alias("employees"))
    totals = per_mode.groupBy(F.col("bu_salarie").alias("_bu")) \
        .agg(F.sum("employees").alias("_unit"))
    return (per_mode.join(totals, F.col("bu_salarie").eqNullSafe(F.col("_bu")))
            .select("bu_salarie", "moyen_de_deplacement_valide", "employees",
                    (F.col("employees") / F.col("_unit")).alias("share")))


def routing_mode(mode: F.Column) -> F.Column:
    """Routing-service travel mode for a commute mode; `driving` otherwise."""
    return lookup(mode, vocab.ROUTING_MODES, vocab.DEFAULT_ROUTING_MODE)


def redact_addresses(hr: DataFrame) -> DataFrame:
    """Erase home addresses where the commute distance is known and positive."""
    return hr.withColumn(
        "adresse_domicile",
        F.when(F.col("distance_to_office_km") > 0, F.lit(None).cast("string"))
        .otherwise(F.col("adresse_domicile")))


def backfill_distances(hr: DataFrame, routes: DataFrame) -> DataFrame:
    """Fill unknown distances from known routes; known distances never change.

    ``routes`` is the parsed reply table (address, mode, element_status,
    meters). Only rows still missing a distance are joined, so the join input
    is the small unresolved part of the table; the rest passes through.
    """
    ok = (routes.where(F.col("element_status") == "OK")
          .select(F.col("address").alias("adresse_domicile"),
                  F.col("mode").alias("_mode"), F.col("meters").alias("_meters")))
    missing = (hr.where(F.col("distance_to_office_km").isNull())
               .withColumn("_mode", routing_mode(F.col("moyen_de_deplacement"))))
    filled = (missing.join(ok, ["adresse_domicile", "_mode"], "left")
              .withColumn("distance_to_office_km", F.col("_meters") / F.lit(1000.0))
              .select(*hr.columns))
    known = hr.where(F.col("distance_to_office_km").isNotNull())
    return known.unionByName(filled)


def unresolved_routes(hr: DataFrame, routes: DataFrame) -> DataFrame:
    """Distinct (address, mode) requests still needed for unknown distances."""
    wanted = (hr.where(F.col("distance_to_office_km").isNull()
                       & F.col("adresse_domicile").isNotNull())
              .select(F.col("adresse_domicile").alias("address"),
                      routing_mode(F.col("moyen_de_deplacement")).alias("mode"))
              .distinct())
    ok = routes.where(F.col("element_status") == "OK").select("address", "mode")
    return wanted.join(ok, ["address", "mode"], "left_anti")


# Result SQL: what the queries return, stated in DuckDB SQL over the raw tables
# (registered as views); the tests compare the Spark results with it.
VALIDATE_COMMUTE_SQL = """
SELECT id_salarie, moyen_de_deplacement, distance_to_office_km,
       CASE WHEN moyen_de_deplacement = 'Marche/running' AND distance_to_office_km > 15
                 THEN 'incorrect'
            WHEN moyen_de_deplacement = 'Vélo/Trottinette/Autres' AND distance_to_office_km > 25
                 THEN 'incorrect'
            ELSE moyen_de_deplacement END AS moyen_de_deplacement_valide
FROM rh_info WHERE distance_to_office_km IS NOT NULL
"""

CLEAN_EMPLOYEES_SQL = f"""
WITH valid AS ({VALIDATE_COMMUTE_SQL}),
names AS ({SHORTEST_UNIQUE_NAME_SQL})
SELECT r.id_salarie, n.name_salarie, r.bu_salarie, r.salaire_brut, r.type_contrat, r.jours_cp,
       r.adresse_domicile, r.moyen_de_deplacement, v.moyen_de_deplacement_valide,
       r.distance_to_office_km, now() AS dbt_loaded_at
FROM rh_info r JOIN valid v USING (id_salarie) LEFT JOIN names n USING (id_salarie)
"""

MOBILITY_BONUS_SQL = f"""
WITH e AS ({CLEAN_EMPLOYEES_SQL})
SELECT id_salarie, salaire_brut, distance_to_office_km, moyen_de_deplacement_valide,
       CAST(CAST(salaire_brut AS DECIMAL(20,0)) * 0.05 AS DECIMAL(23,2))
           AS prime_mobilite_deplacement
FROM e WHERE moyen_de_deplacement_valide IN ('Marche/running', 'Vélo/Trottinette/Autres')
"""

INCORRECT_COMMUTES_SQL = f"""
WITH e AS ({CLEAN_EMPLOYEES_SQL})
SELECT id_salarie, salaire_brut, moyen_de_deplacement, distance_to_office_km,
       moyen_de_deplacement_valide
FROM e WHERE moyen_de_deplacement_valide = 'incorrect'
"""

POTENTIAL_MOBILITY_BONUS_SQL = f"""
WITH e AS ({CLEAN_EMPLOYEES_SQL})
SELECT id_salarie, salaire_brut, moyen_de_deplacement, distance_to_office_km,
       moyen_de_deplacement_valide,
       CAST(CAST(salaire_brut AS DECIMAL(20,0)) * 0.05 AS DECIMAL(23,2))
           AS prime_mobilite_deplacement,
       CAST(CASE WHEN distance_to_office_km < 5
                 THEN CAST(salaire_brut AS DECIMAL(20,0)) * 0.05 ELSE 0 END AS DECIMAL(23,2))
           AS prime_mobilite_deplacement_proche
FROM e
WHERE moyen_de_deplacement_valide NOT IN ('Marche/running', 'Vélo/Trottinette/Autres',
                                          'incorrect')
  AND distance_to_office_km < 25
"""

BONUS_COST_BY_UNIT_SQL = f"""
WITH e AS ({CLEAN_EMPLOYEES_SQL}),
b AS ({MOBILITY_BONUS_SQL}),
p AS ({POTENTIAL_MOBILITY_BONUS_SQL}),
units AS (SELECT DISTINCT bu_salarie FROM e),
bs AS (SELECT e.bu_salarie, count(*) AS n, sum(prime_mobilite_deplacement) AS total
       FROM b JOIN e USING (id_salarie) GROUP BY e.bu_salarie),
ps AS (SELECT e.bu_salarie, count(*) AS n, sum(p.prime_mobilite_deplacement) AS total,
              sum(p.prime_mobilite_deplacement_proche) AS near
       FROM p JOIN e USING (id_salarie) GROUP BY e.bu_salarie)
SELECT u.bu_salarie,
       CAST(coalesce(bs.n, 0) AS BIGINT) AS bonus_employees,
       CAST(coalesce(bs.total, 0) AS DECIMAL(33,2)) AS bonus_total,
       CAST(coalesce(ps.n, 0) AS BIGINT) AS potential_employees,
       CAST(coalesce(ps.total, 0) AS DECIMAL(33,2)) AS potential_total,
       CAST(coalesce(ps.near, 0) AS DECIMAL(33,2)) AS near_total
FROM units u
LEFT JOIN bs ON bs.bu_salarie IS NOT DISTINCT FROM u.bu_salarie
LEFT JOIN ps ON ps.bu_salarie IS NOT DISTINCT FROM u.bu_salarie
"""

COMMUTE_MODE_SHARE_SQL = f"""
WITH e AS ({CLEAN_EMPLOYEES_SQL}),
m AS (SELECT bu_salarie, moyen_de_deplacement_valide, count(*) AS employees FROM e
      GROUP BY bu_salarie, moyen_de_deplacement_valide)
SELECT bu_salarie, moyen_de_deplacement_valide, employees,
       employees / sum(employees) OVER (PARTITION BY bu_salarie) AS share
FROM m
"""

REDACT_ADDRESSES_SQL = """
SELECT id_salarie, first_name_salarie, last_name_salarie, bu_salarie, salaire_brut,
       type_contrat, jours_cp,
       CASE WHEN distance_to_office_km > 0 THEN NULL ELSE adresse_domicile END
           AS adresse_domicile,
       moyen_de_deplacement, distance_to_office_km
FROM rh_info
"""
