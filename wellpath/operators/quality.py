"""Declared data checks, constraint enforcement and the quality report.

Checks return what fails; an empty result is a pass. NULL passes every check
except not_null. The report scans each table once for all its declared rules
and turns the counts into one row per rule.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wellpath.functions.columns import as_date, ntz
from wellpath.operators.activities import ENRICH_ACTIVITIES_SQL


@dataclass(frozen=True)
class Rule:
    """One declared check on one column of one table."""
    table: str
    column: str
    check: str                      # not_null, unique, accepted_values, accepted_range, expression
    values: tuple = ()              # accepted values
    low: object = None              # range bounds; "today" / "yesterday" depend on as_of
    high: object = None
    inclusive: bool = True
    expression: str | None = None   # SQL predicate that must hold


def _nn(table, *cols):
    return [Rule(table, c, "not_null") for c in cols]


# The declared rules of the raw, cleaned and reporting tables.
RULES: list[Rule] = [
    # raw tables
    Rule("sport_activities_history", "id_activity", "unique"),
    *_nn("sport_activities_history", "id_activity", "id_salarie", "date_start", "type_activity",
         "date_end"),
    Rule("sport_enterprise", "id_duo", "unique"),
    *_nn("sport_enterprise", "id_duo", "id_salarie", "type_activity"),
    Rule("rh_info", "id_salarie", "unique"),
    *_nn("rh_info", "id_salarie", "first_name_salarie", "last_name_salarie", "bu_salarie",
         "salaire_brut", "type_contrat", "jours_cp", "moyen_de_deplacement",
         "distance_to_office_km"),
    Rule("rh_info", "type_contrat", "accepted_values", values=("CDI", "CDD")),
    # cleaned tables
    Rule("silver_rh_info", "id_salarie", "unique"),
    *_nn("silver_rh_info", "id_salarie", "name_salarie", "moyen_de_deplacement",
         "moyen_de_deplacement_valide", "dbt_loaded_at"),
    Rule("silver_rh_info", "salaire_brut", "accepted_range", low=0),
    Rule("silver_rh_info", "type_contrat", "accepted_values", values=("CDI", "CDD")),
    Rule("silver_rh_info", "jours_cp", "accepted_range", low=20, high=30),
    Rule("silver_rh_info", "distance_to_office_km", "accepted_range", low=0, inclusive=False),
    Rule("silver_sport_activities_history", "id_activity", "unique"),
    *_nn("silver_sport_activities_history", "id_activity", "id_salarie", "name_salarie",
         "bu_salarie", "type_activity", "dbt_loaded_at"),
    Rule("silver_sport_activities_history", "date_start", "accepted_range",
         low=dt.datetime(2025, 1, 1), high="today"),
    Rule("silver_sport_activities_history", "date_end", "expression",
         expression="date_end > date_start"),
    Rule("silver_sport_enterprise", "id_duo", "unique"),
    *_nn("silver_sport_enterprise", "id_duo", "id_salarie", "type_activity", "dbt_loaded_at"),
    # reporting tables
    Rule("gold_rh_info", "id_salarie", "unique"),
    *_nn("gold_rh_info", "id_salarie", "distance_to_office_km", "moyen_de_deplacement_valide"),
    Rule("gold_rh_info", "prime_mobilite_deplacement", "accepted_range", low=0),
    Rule("gold_incorrect_moyen_deplacement", "id_salarie", "unique"),
    *_nn("gold_incorrect_moyen_deplacement", "id_salarie", "salaire_brut",
         "moyen_de_deplacement", "distance_to_office_km"),
    Rule("gold_incorrect_moyen_deplacement", "moyen_de_deplacement_valide", "accepted_values",
         values=("incorrect",)),
    Rule("gold_potential_moyen_deplac_bonus", "id_salarie", "unique"),
    *_nn("gold_potential_moyen_deplac_bonus", "id_salarie", "salaire_brut",
         "moyen_de_deplacement", "distance_to_office_km", "moyen_de_deplacement_valide"),
    Rule("gold_potential_moyen_deplac_bonus", "prime_mobilite_deplacement", "expression",
         expression="prime_mobilite_deplacement = 0.05 * salaire_brut"),
    Rule("gold_potential_moyen_deplac_bonus", "prime_mobilite_deplacement_proche",
         "accepted_range", low=0),
    *_nn("gold_slack_message_activities", "id_salarie", "name_salarie", "type_activity",
         "dbt_loaded_at"),
    Rule("gold_slack_message_activities", "activity_date", "accepted_range",
         low="yesterday", high="yesterday"),
    Rule("gold_slack_message_activities", "duration_minutes", "accepted_range",
         low=0, high=1441, inclusive=False),
    Rule("gold_slack_message_activities", "distance_m", "expression",
         expression="distance_m IS NULL OR distance_m > 0"),
    Rule("gold_sport_activities_history_current_year", "id_salarie", "unique"),
    *_nn("gold_sport_activities_history_current_year", "id_salarie", "name_salarie",
         "bu_salarie", "nombre_activites_this_year", "nombre_types_activites", "dbt_loaded_at"),
    Rule("gold_sport_activities_history_current_year", "derniere_activite", "accepted_range",
         low=dt.datetime(2026, 1, 1), high="today"),
    Rule("gold_sport_activities_history_current_year", "journee_bien_etre", "accepted_values",
         values=(0, 5)),
    Rule("gold_sport_activities_prime_last_year", "id_salarie", "unique"),
    *_nn("gold_sport_activities_prime_last_year", "id_salarie", "name_salarie", "bu_salarie",
         "nombre_activites_2025", "nombre_types_activites"),
    Rule("gold_sport_activities_prime_last_year", "nombre_activites_2025", "accepted_range",
         low=4),
    Rule("gold_sport_activities_prime_last_year", "derniere_activite", "accepted_range",
         low=dt.datetime(2025, 1, 1), high=dt.datetime(2025, 12, 31)),
    Rule("gold_sport_activities_prime_last_year", "journee_bien_etre", "accepted_values",
         values=(0, 5)),
]

RAW_RULE_TABLES = ("sport_activities_history", "sport_enterprise", "rh_info")


class QualityError(RuntimeError):
    """Raised in strict mode when a check fails."""


def _bound(value, as_of: dt.date) -> F.Column:
    if value == "today":
        return ntz(as_of)
    if value == "yesterday":
        return F.lit(as_of - dt.timedelta(days=1))
    if isinstance(value, dt.datetime):
        return ntz(value)
    return F.lit(value)


def range_violation(col: F.Column, low, high, inclusive: bool, as_of: dt.date) -> F.Column:
    """True when a non-NULL value lies outside the bounds."""
    cond = F.lit(False)
    if low is not None:
        lo = _bound(low, as_of)
        cond = cond | ((col < lo) if inclusive else (col <= lo))
    if high is not None:
        hi = _bound(high, as_of)
        cond = cond | ((col > hi) if inclusive else (col >= hi))
    return col.isNotNull() & cond


def check_not_null(df: DataFrame, column: str) -> DataFrame:
    """Rows where the column is NULL."""
    return df.where(F.col(column).isNull())


def check_unique(df: DataFrame, column: str) -> DataFrame:
    """Non-NULL values occurring more than once, with their number of rows."""
    return (df.where(F.col(column).isNotNull()).groupBy(column)
            .agg(F.count(F.lit(1)).alias("occurrences"))
            .where(F.col("occurrences") > 1))


def check_accepted_values(df: DataFrame, column: str, values) -> DataFrame:
    """Distinct non-NULL values outside the list, with their number of rows."""
    return (df.where(F.col(column).isNotNull() & ~F.col(column).isin(*values))
            .groupBy(column).agg(F.count(F.lit(1)).alias("rows")))


def check_range(df: DataFrame, column: str, low=None, high=None, inclusive: bool = True,
                as_of: dt.date | None = None) -> DataFrame:
    """Rows whose non-NULL value lies outside the bounds."""
    as_of = as_date(as_of or dt.date.today())
    return df.where(range_violation(F.col(column), low, high, inclusive, as_of))


def check_expression(df: DataFrame, predicate: str) -> DataFrame:
    """Rows where the predicate is false (NULL passes)."""
    return df.where(~F.coalesce(F.expr(predicate), F.lit(True)))


def _failure(rule: Rule, as_of: dt.date) -> F.Column:
    """What a row adds to a rule's failures: a value to compare, or NULL if it can't fail.

    Uniqueness is decided over all rows, so every key counts; rows that break a
    row-level rule all add the same empty text.
    """
    col = F.col(rule.column)
    if rule.check == "unique":
        return col.cast("string")
    if rule.check == "accepted_values":
        return F.when(~col.isin(*rule.values), col.cast("string"))
    if rule.check == "not_null":
        failed = col.isNull()
    elif rule.check == "accepted_range":
        failed = range_violation(col, rule.low, rule.high, rule.inclusive, as_of)
    elif rule.check == "expression":
        failed = ~F.coalesce(F.expr(rule.expression), F.lit(True))
    else:
        raise ValueError(rule.check)
    return F.when(failed, F.lit(""))


def evaluate_rules(tables: dict[str, DataFrame], rules: list[Rule], as_of: dt.date) -> DataFrame:
    """Failure count per rule: rows for row checks, distinct values for keyed checks.

    Each table is scanned once for all its rules: a row gives one (rule, value) pair
    for every key and every failure. The pairs of all tables are counted together,
    inside each task first, and then per rule.
    """
    as_of = as_date(as_of)
    pairs = None
    for table in dict.fromkeys(r.table for r in rules):
        failures = F.array(*[F.struct(F.lit(k).alias("_order"), _failure(r, as_of).alias("_value"))
                             for k, r in enumerate(rules) if r.table == table])
        # Filtered as rows, which Spark compiles; a filter on the array is interpreted.
        own = tables[table].select(F.inline(failures)).where(F.col("_value").isNotNull())
        pairs = own if pairs is None else pairs.unionByName(own)
    counts = (pairs.groupBy("_order", "_value").agg(F.count(F.lit(1)).alias("_n"))
              .groupBy("_order").agg(F.sum("_n").alias("_rows"), F.count(F.lit(1)).alias("_values"),
                                     F.count_if(F.col("_n") > 1).alias("_repeated")))
    failures = (F.when(F.col("check_name") == "unique", F.col("_repeated"))
                .when(F.col("check_name") == "accepted_values", F.col("_values"))
                .otherwise(F.col("_rows")))
    catalogue = pairs.sparkSession.createDataFrame(
        [(k, r.table, r.column, r.check) for k, r in enumerate(rules)],
        "_order int, table_name string, column_name string, check_name string")
    # One row per rule at most.
    return catalogue.join(F.broadcast(counts), "_order", "left").select(
        "table_name", "column_name", "check_name",
        F.coalesce(failures, F.lit(0)).cast("bigint").alias("failures"), "_order")


def quality_report(tables: dict[str, DataFrame], as_of: dt.date, rules: list[Rule] | None = None,
                   strict: bool = False) -> DataFrame:
    """Every rule with its failures and `pass` or `fail`.

    In strict mode the report is computed once and a failing rule raises
    :class:`QualityError`; in report mode failures are only recorded.
    """
    rules = rules if rules is not None else RULES
    rows = evaluate_rules(tables, rules, as_of)
    report = (rows.select("table_name", "column_name", "check_name", "failures",
                          F.when(F.col("failures") == 0, F.lit("pass")).otherwise(F.lit("fail"))
                          .alias("status"), "_order")
              .orderBy("_order").drop("_order"))
    if strict:
        raise_on_failures(report)
    return report


def raise_on_failures(report: DataFrame) -> None:
    """Raise :class:`QualityError` naming the failed checks of a report, if any."""
    failing = report.where(F.col("status") == "fail").collect()
    if failing:
        names = ", ".join(f"{r.table_name}.{r.column_name}:{r.check_name}" for r in failing)
        raise QualityError(f"{len(failing)} checks failed: {names}")


def null_failures(raw: dict[str, DataFrame]) -> DataFrame:
    """NULL counts for each not-null rule of the raw tables."""
    rules = [r for r in RULES if r.table in RAW_RULE_TABLES and r.check == "not_null"]
    return (evaluate_rules(raw, rules, dt.date.today())
            .select("table_name", "column_name", "failures"))


def unique_failures(raw: dict[str, DataFrame]) -> DataFrame:
    """Key values occurring more than once in the raw tables."""
    parts = []
    for r in RULES:
        if r.table in RAW_RULE_TABLES and r.check == "unique":
            parts.append(check_unique(raw[r.table], r.column).select(
                F.lit(r.table).alias("table_name"), F.lit(r.column).alias("column_name"),
                F.col(r.column).cast("bigint").alias("value"), "occurrences"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def accepted_value_failures(hr: DataFrame) -> DataFrame:
    """Contract types other than exactly CDI or CDD, with their row counts."""
    return (check_accepted_values(hr, "type_contrat", ("CDI", "CDD"))
            .select(F.col("type_contrat").alias("value"), "rows"))


ACTIVITY_NOT_NULL = ["id_activity", "id_salarie", "date_start", "type_activity", "date_end"]


def enforce_activity_contract(activities: DataFrame, max_type_length: int = 50) -> DataFrame:
    """Every raw activity with the reasons it breaks the table's constraints.

    Reasons, in order: `null:<column>` per NULL key column, `length:type_activity`
    past the limit, and `duplicate:id_activity` on every copy of an id but one.
    Copies are identical rows, so they are counted by grouping whole rows
    (map-side combined) and re-expanded, which keeps one copy clean.
    """
    cols = activities.columns
    counted = activities.groupBy(*cols).agg(F.count(F.lit(1)).alias("_n"))
    expanded = counted.select(*cols, F.explode(F.sequence(F.lit(1), F.col("_n"))).alias("_copy"))
    reasons = [F.when(F.col(c).isNull(), F.lit(f"null:{c}")) for c in ACTIVITY_NOT_NULL]
    reasons.append(F.when(F.char_length("type_activity") > max_type_length,
                          F.lit("length:type_activity")))
    reasons.append(F.when(F.col("id_activity").isNotNull() & (F.col("_copy") > 1),
                          F.lit("duplicate:id_activity")))
    return expanded.select(*cols, F.filter(F.array(*reasons), lambda r: r.isNotNull())
                           .alias("reasons"))


# Result SQL: what the queries return, stated in DuckDB SQL over the raw tables
# (registered as views), generated from the same declared rules, one SELECT
# per rule; the tests compare the Spark results with it.
def _sql_literal(value, as_of: dt.date) -> str:
    if value == "today":
        return f"TIMESTAMP '{as_of.isoformat()}'"
    if value == "yesterday":
        return f"DATE '{(as_of - dt.timedelta(days=1)).isoformat()}'"
    if isinstance(value, dt.datetime):
        return f"TIMESTAMP '{value.isoformat(sep=' ')}'"
    if isinstance(value, str):
        return "'" + value.replace("'", "''") + "'"
    return str(value)


def rule_failures_sql(rule: Rule, as_of: dt.date) -> str:
    """A one-row SELECT of the rule's failure count over its table."""
    c, t = rule.column, rule.table
    if rule.check == "not_null":
        return f"SELECT count(*) FILTER (WHERE {c} IS NULL) FROM {t}"
    if rule.check == "unique":
        return (f"SELECT count(*) FROM (SELECT {c} FROM {t} WHERE {c} IS NOT NULL "
                f"GROUP BY {c} HAVING count(*) > 1)")
    if rule.check == "accepted_values":
        values = ", ".join(_sql_literal(v, as_of) for v in rule.values)
        return (f"SELECT count(DISTINCT {c}) FILTER (WHERE {c} IS NOT NULL "
                f"AND {c} NOT IN ({values})) FROM {t}")
    if rule.check == "accepted_range":
        out = []
        if rule.low is not None:
            out.append(f"{c} {'<' if rule.inclusive else '<='} {_sql_literal(rule.low, as_of)}")
        if rule.high is not None:
            out.append(f"{c} {'>' if rule.inclusive else '>='} {_sql_literal(rule.high, as_of)}")
        return f"SELECT count(*) FILTER (WHERE {c} IS NOT NULL AND ({' OR '.join(out)})) FROM {t}"
    if rule.check == "expression":
        return f"SELECT count(*) FILTER (WHERE NOT coalesce(({rule.expression}), true)) FROM {t}"
    raise ValueError(rule.check)


def _union(selects: list[str]) -> str:
    return "\nUNION ALL ".join(selects)


NULL_FAILURES_SQL = _union([
    f"SELECT '{r.table}' AS table_name, '{r.column}' AS column_name, "
    f"({rule_failures_sql(r, dt.date(2026, 2, 15))}) AS failures"
    for r in RULES if r.table in RAW_RULE_TABLES and r.check == "not_null"])

UNIQUE_FAILURES_SQL = _union([
    f"SELECT '{r.table}' AS table_name, '{r.column}' AS column_name, {r.column} AS value, "
    f"count(*) AS occurrences FROM {r.table} WHERE {r.column} IS NOT NULL "
    f"GROUP BY {r.column} HAVING count(*) > 1"
    for r in RULES if r.table in RAW_RULE_TABLES and r.check == "unique"])

ACCEPTED_VALUE_FAILURES_SQL = """
SELECT type_contrat AS value, count(*) AS rows FROM rh_info
WHERE type_contrat NOT IN ('CDI', 'CDD') GROUP BY type_contrat
"""

ACTIVITY_RANGE_FAILURES_SQL = f"""
SELECT id_activity, date_start FROM ({ENRICH_ACTIVITIES_SQL})
WHERE date_start < TIMESTAMP '2025-01-01' OR date_start > TIMESTAMP '2026-02-15'
"""

ACTIVITY_EXPRESSION_FAILURES_SQL = f"""
SELECT id_activity, date_start, date_end FROM ({ENRICH_ACTIVITIES_SQL})
WHERE NOT (date_end > date_start)
"""

ENFORCE_ACTIVITY_CONTRACT_SQL = """
SELECT id_activity, id_salarie, date_start, type_activity, distance_m, date_end, comments,
       list_filter([
           CASE WHEN id_activity IS NULL THEN 'null:id_activity' END,
           CASE WHEN id_salarie IS NULL THEN 'null:id_salarie' END,
           CASE WHEN date_start IS NULL THEN 'null:date_start' END,
           CASE WHEN type_activity IS NULL THEN 'null:type_activity' END,
           CASE WHEN date_end IS NULL THEN 'null:date_end' END,
           CASE WHEN length(type_activity) > 50 THEN 'length:type_activity' END,
           CASE WHEN id_activity IS NOT NULL
                 AND row_number() OVER (PARTITION BY id_activity) > 1
                THEN 'duplicate:id_activity' END], lambda x: x IS NOT NULL) AS reasons
FROM sport_activities_history
"""

TABLE_ROW_COUNTS_SQL = _union([
    f"SELECT '{name}' AS table_name, count(*) AS rows FROM {name}"
    for name in ("rh_info", "sport_enterprise", "sport_activities_history", "workbook_rows",
                 "route_replies", "metric_events", "metric_samples", "sent_log")])


def quality_report_sql(as_of: dt.date = dt.date(2026, 2, 15)) -> str:
    """The report as SQL, building the cleaned and reporting tables as CTEs.

    The table SQL is stated for as_of 2026-02-15, so only that day is offered.
    """
    from wellpath.operators.activities import DECLARED_SPORTS_SQL
    from wellpath.operators.awards import ANNUAL_AWARD_SQL, PRORATED_AWARD_SQL
    from wellpath.operators.commute import (CLEAN_EMPLOYEES_SQL, INCORRECT_COMMUTES_SQL,
                                            MOBILITY_BONUS_SQL, POTENTIAL_MOBILITY_BONUS_SQL)
    from wellpath.operators.feed import DAILY_FEED_SQL
    if as_of != dt.date(2026, 2, 15):
        raise ValueError("the result SQL is stated for 2026-02-15")
    built = {
        "silver_rh_info": CLEAN_EMPLOYEES_SQL,
        "silver_sport_enterprise": DECLARED_SPORTS_SQL,
        "silver_sport_activities_history": ENRICH_ACTIVITIES_SQL,
        "gold_rh_info": MOBILITY_BONUS_SQL,
        "gold_incorrect_moyen_deplacement": INCORRECT_COMMUTES_SQL,
        "gold_potential_moyen_deplac_bonus": POTENTIAL_MOBILITY_BONUS_SQL,
        "gold_slack_message_activities": DAILY_FEED_SQL,
        "gold_sport_activities_history_current_year": PRORATED_AWARD_SQL,
        "gold_sport_activities_prime_last_year": ANNUAL_AWARD_SQL,
    }
    ctes = ",\n".join(f"{name} AS MATERIALIZED ({sql})" for name, sql in built.items())
    rows = _union([
        f"SELECT '{r.table}' AS table_name, '{r.column}' AS column_name, "
        f"'{r.check}' AS check_name, ({rule_failures_sql(r, as_of)}) AS failures"
        for r in RULES])
    return (f"WITH {ctes},\nr AS ({rows})\nSELECT table_name, column_name, check_name, "
            f"CAST(failures AS BIGINT) AS failures, "
            f"CASE WHEN failures = 0 THEN 'pass' ELSE 'fail' END AS status FROM r")


QUALITY_REPORT_SQL = quality_report_sql()
