"""Checks of granted benefits, and one statement of them per employee."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wellpath.functions import vocab
from wellpath.functions.columns import decimal_rate, duration_minutes, money
from wellpath.operators import awards
from wellpath.operators.activities import filter_period

MAX_MINUTES = 1441


def benefits_statement(hr: DataFrame, employees: DataFrame, annual: DataFrame,
                       prorated: DataFrame, rate: str = vocab.BONUS_RATE) -> DataFrame:
    """One row per employee of ``hr`` with mobility bonus, possible bonus and wellness days.

    ``employees`` is the cleaned employee table, ``annual`` and ``prorated`` the award tables.
    """
    clean = employees.select("id_salarie", "name_salarie", "moyen_de_deplacement_valide")
    mode, km = F.col("moyen_de_deplacement_valide"), F.col("distance_to_office_km")
    status = (F.when(km.isNull(), "unknown").when(mode.isin(*vocab.ACTIVE_MODES), "granted")
              .when(mode == vocab.INCORRECT, "incorrect")
              .when(mode.isNotNull() & (km < vocab.POTENTIAL_MAX_KM), "possible").otherwise("none"))
    bonus, zero = money(F.col("salaire_brut") * decimal_rate(rate)), money(F.lit(0))

    def days(table: DataFrame, name: str) -> DataFrame:
        return table.groupBy("id_salarie").agg(F.max("journee_bien_etre").alias(name))

    return (hr.select("id_salarie", "bu_salarie", "salaire_brut", "distance_to_office_km")
            .join(clean, "id_salarie", "left")
            .join(days(annual, "days_2025"), "id_salarie", "left")
            .join(days(prorated, "days_this_year"), "id_salarie", "left")
            .withColumn("mobility_status", status)
            .select("id_salarie", "name_salarie", "bu_salarie", "mobility_status",
                    F.when(F.col("mobility_status") == "granted", bonus).otherwise(zero)
                    .alias("mobility_bonus"),
                    F.when(F.col("mobility_status") == "possible", bonus).otherwise(zero)
                    .alias("possible_bonus"),
                    *[F.coalesce(c, F.lit(0)).cast("int").alias(c)
                      for c in ("days_2025", "days_this_year")]))


def award_drift(stored: DataFrame, rebuilt: DataFrame, year: int, count_name: str) -> DataFrame:
    """Employees whose stored award row differs from a full rebuild, or is on one side only."""
    def side(table: DataFrame, name: str, other: str) -> DataFrame:
        return table.select("id_salarie", F.col(count_name).alias(f"{name}_activities"),
                            F.col("journee_bien_etre").alias(f"{name}_days"),
                            F.lit(0).alias(f"{other}_activities"), F.lit(0).alias(f"{other}_days"))

    both = side(stored, "stored", "rebuilt").unionByName(side(rebuilt, "rebuilt", "stored"))
    total = both.groupBy("id_salarie").agg(*[
        F.sum(f"{name}_{what}").cast(kind).alias(f"{name}_{what}")
        for what, kind in (("activities", "bigint"), ("days", "int")) for name in ("stored", "rebuilt")])
    # Award rows count at least one activity, so a missing side differs too.
    return (total.where("stored_activities != rebuilt_activities or stored_days != rebuilt_days")
            .select(F.lit(year).alias("year"), "id_salarie", "stored_activities",
                    "rebuilt_activities", "stored_days", "rebuilt_days"))


def sessions(activities: DataFrame) -> DataFrame:
    """(id_salarie, sessions): activities that overlap, directly or through others, count once.

    The running latest end is kept per employee and day; each day takes over the
    latest end of the days before it from a small table, so that a very active
    employee is spread over many tasks.
    """
    keys = ["id_salarie", "_day"]
    rows = activities.select("id_salarie", "date_start", "date_end",
                             F.to_date("date_start").alias("_day"))
    earlier = (Window.unboundedPreceding, -1)
    within = F.max("date_end").over(
        Window.partitionBy(*keys).orderBy("date_start", "date_end").rowsBetween(*earlier))
    over_days = Window.partitionBy("id_salarie").orderBy("_day").rowsBetween(*earlier)
    carried = (rows.groupBy(*keys).agg(F.max("date_end").alias("_end"))
               .select(*keys, F.max("_end").over(over_days).alias("_carried")))
    latest = F.greatest("_within", "_carried")
    return (rows.withColumn("_within", within).join(carried, keys)
            .groupBy("id_salarie")
            .agg(F.count_if(latest.isNull() | (F.col("date_start") >= latest)).alias("sessions")))


def award_overlap_audit(annual: DataFrame, activities: DataFrame, year: int = 2025,
                        count_name: str = "nombre_activites_2025") -> DataFrame:
    """Whether granted wellness days hold when overlapping recordings count once.

    ``activities`` are raw ones; those of a day or longer, or without a positive
    duration, don't count, and copies of an activity count once.
    """
    minutes = duration_minutes()
    real = (filter_period(activities, "date_start", *awards.year_bounds(year))
            .where((minutes > 0) & (minutes < MAX_MINUTES))
            .select("id_activity", "id_salarie", "date_start", "date_end")
            .dropDuplicates(["id_activity"]))
    found = F.coalesce("sessions", F.lit(0))
    return (annual.where(F.col("journee_bien_etre") == awards.AWARD_DAYS)
            .select("id_salarie", count_name).join(sessions(real), "id_salarie", "left")
            .select("id_salarie", count_name, found.cast("bigint").alias("sessions"),
                    (found > awards.ANNUAL_AWARD_ABOVE).alias("confirmed")))
