"""Employees over time, from the successive monthly HR loads.

"Consecutive" loads are neighbours among all load dates of the table, however
many months lie between them. An employee has at most one row per load, so the
per-employee windows stay as short as the list of loads.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from wellpath.functions import vocab
from wellpath.functions.columns import decimal_rate, money

TRACKED = ["bu_salarie", "type_contrat", "salaire_brut", "jours_cp", "moyen_de_deplacement"]


def _by_load() -> WindowSpec:
    return Window.partitionBy("id_salarie").orderBy("load_date")


def _numbered(loads: DataFrame) -> DataFrame:
    """Each row once, with its load's number and the date of the table's next load."""
    # One row per load of the whole table: a window over it is tiny.
    order = Window.orderBy("load_date")
    dates = loads.select("load_date").distinct().select(
        "load_date", F.row_number().over(order).alias("_load"),
        F.lead("load_date").over(order).alias("_next"))
    return loads.dropDuplicates(["id_salarie", "load_date"]).join(dates, "load_date")


def bonus_history(loads: DataFrame, rate: str = vocab.BONUS_RATE) -> DataFrame:
    """The mobility bonus per employee and load, and its change since the load before.

    The change is NULL where the employee is absent from the previous load.
    """
    mode, km = F.col("moyen_de_deplacement"), F.col("distance_to_office_km")
    earns = F.lit(False)
    for label, limit in vocab.COMMUTE_LIMITS_KM.items():
        earns = earns | ((mode == label) & (km <= limit))
    bonus = F.when(earns, money(F.col("salaire_brut") * decimal_rate(rate))).otherwise(
        money(F.lit(0)))
    paid = _numbered(loads.select("load_date", "id_salarie",
                                  bonus.alias("prime_mobilite_deplacement")))
    before = F.lag("prime_mobilite_deplacement").over(_by_load())
    return paid.select(
        "load_date", "id_salarie", "prime_mobilite_deplacement",
        F.when(F.lag("_load").over(_by_load()) == F.col("_load") - 1,
               F.col("prime_mobilite_deplacement") - before).cast("decimal(24,2)").alias("change"))


def employee_history(loads: DataFrame) -> DataFrame:
    """Validity periods: unbroken runs of loads in which the tracked columns stay the same.

    A period holds from ``valid_from`` until just before ``valid_to``, which is NULL
    if it reaches the latest load. An absence ends a period.
    """
    rows = _numbered(loads.select("load_date", "id_salarie", F.struct(*TRACKED).alias("_now")))
    goes_on = ((F.lag("_load").over(_by_load()) == F.col("_load") - 1)
               & F.lag("_now").over(_by_load()).eqNullSafe(F.col("_now")))
    rows = rows.withColumn("_starts", F.when(goes_on, 0).otherwise(1))
    return (rows.withColumn("_run", F.sum("_starts").over(_by_load()))
            .groupBy("id_salarie", "_run")
            .agg(F.min("load_date").alias("valid_from"),
                 F.max(F.struct("load_date", "_next"))["_next"].alias("valid_to"),
                 F.min("_now").alias("_now"))
            .select("id_salarie", "valid_from", "valid_to", "_now.*"))


AT_THE_TIME = ["bu_salarie", "type_contrat", "moyen_de_deplacement"]


def activities_at_their_time(activities: DataFrame, loads: DataFrame) -> DataFrame:
    """Every activity with its employee's unit, contract and commute of that day.

    They come from the latest load of the whole table up to the activity's day, and
    are NULL if the employee is absent from it or there was none yet. Give both
    tables as written ones, so that Spark can split an employee with very many
    activities.
    """
    # One date per load of the whole table: a short list, whatever the table's size.
    dates = [r[0] for r in loads.select("load_date").distinct().collect()]
    known = F.array(*[F.lit(day) for day in dates]).cast("array<date>")
    latest = F.array_max(F.filter(known, lambda day: day <= F.to_date("date_start")))
    at_load = loads.dropDuplicates(["id_salarie", "load_date"]).select(
        "id_salarie", "load_date", *AT_THE_TIME)
    return (activities.withColumn("load_date", latest).join(at_load, ["id_salarie", "load_date"], "left")
            .select("id_activity", "id_salarie", "date_start", "type_activity", "load_date", *AT_THE_TIME))


# Result SQL (DuckDB) over the raw tables, registered as views.
ACTIVITIES_AT_THEIR_TIME_SQL = """
WITH a AS (
    SELECT *, (SELECT max(load_date) FROM hr_loads l WHERE l.load_date <= CAST(date_start AS DATE))
              AS load_date
    FROM sport_activities_history)
SELECT id_activity, a.id_salarie, date_start, type_activity, a.load_date, bu_salarie, type_contrat,
       moyen_de_deplacement
FROM a LEFT JOIN (SELECT DISTINCT id_salarie, load_date, bu_salarie, type_contrat, moyen_de_deplacement
                  FROM hr_loads) h ON h.id_salarie = a.id_salarie AND h.load_date = a.load_date
"""
