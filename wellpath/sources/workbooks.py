"""HR and sport workbooks: header-driven loading with quarantine.

Workbook cells arrive as rows ``(file_name, row_index, cells)``; row 0 of
each file is its header. Columns are found by exact header text, in any
position, so files may order or add columns freely. Every data row is either
accepted or quarantined with its reasons; nothing aborts the load.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wellpath.functions import vocab
from wellpath.operators.keys import dense_number

# Workbook header -> raw column, in the output order of each table.
HR_HEADERS = {
    "ID salarié": "id_salarie",
    "Prénom": "first_name_salarie",
    "Nom": "last_name_salarie",
    "BU": "bu_salarie",
    "Salaire brut": "salaire_brut",
    "Type de contrat": "type_contrat",
    "Nombre de jours de CP": "jours_cp",
    "Adresse du domicile": "adresse_domicile",
    "Moyen de déplacement": "moyen_de_deplacement",
}
SPORT_HEADERS = {
    "ID salarié": "id_salarie",
    "Pratique d'un sport": "type_activity",
}

# Integer columns and the text length limits of the raw employee table.
HR_INTEGERS = ["id_salarie", "salaire_brut", "jours_cp"]
HR_MAX_LENGTH = {
    "first_name_salarie": 50, "last_name_salarie": 50, "bu_salarie": 50,
    "moyen_de_deplacement": 50, "type_contrat": 10,
}

INTEGRAL = r"^[+-]?[0-9]+(\.0*)?$"


def _integral(cell: F.Column) -> F.Column:
    """Whole number written as `123` or `123.0`; NULL when blank or not integral."""
    return F.when(cell.rlike(INTEGRAL),
                  F.regexp_extract(cell, r"^([+-]?[0-9]+)", 1).try_cast("bigint"))


def pick_columns(rows: DataFrame, prefix: str, headers: dict[str, str]) -> DataFrame:
    """Data rows of the files starting with ``prefix``, one text column per header.

    Header positions are a per-file lookup table (one row per file and
    header), joined to the data rows by file name.
    """
    files = rows.where(F.col("file_name").startswith(prefix))
    header = (files.where(F.col("row_index") == 0)
              .select("file_name", F.posexplode("cells").alias("pos", "header"))
              .where(F.col("header").isin(*headers))
              .groupBy("file_name").pivot("header", list(headers))
              .agg(F.min("pos")))
    data = files.where(F.col("row_index") > 0)
    joined = data.join(header, "file_name", "left")
    cols = [F.try_element_at(F.col("cells"), (F.col(f"`{h}`") + 1).cast("int")).alias(c)
            for h, c in headers.items()]
    return joined.select("file_name", "row_index", *cols)


def _reasons(checks: list[tuple[str, F.Column]]) -> F.Column:
    return F.filter(F.array(*[F.when(cond, F.lit(reason)) for reason, cond in checks]),
                    lambda r: r.isNotNull())


def hr_rows(rows: DataFrame, prefix: str = "rh_") -> DataFrame:
    """Every HR data row with typed columns and its rejection reasons."""
    picked = pick_columns(rows, prefix, HR_HEADERS)
    checks = []
    for c in HR_INTEGERS:
        checks.append((f"integer:{c}", _integral(F.col(c)).isNull()))
    typed = picked.select(
        "file_name", "row_index",
        *[_integral(F.col(c)).alias(c) if c in HR_INTEGERS
          else F.coalesce(F.col(c), F.lit(vocab.NO_SPORT)).alias(c)
          for c in HR_HEADERS.values()],
        _reasons(checks + [(f"length:{c}", F.char_length(F.coalesce(F.col(c), F.lit(""))) > n)
                           for c, n in HR_MAX_LENGTH.items()]).alias("reasons"))
    return typed


def load_hr_workbooks(rows: DataFrame, prefix: str = "rh_") -> tuple[DataFrame, DataFrame]:
    """(accepted, rejected) HR rows. Accepted: the first row per id in file order.

    Blank text cells become the text `NaN`; text is otherwise kept as is. The
    distance is unknown at load time.
    """
    typed = hr_rows(rows, prefix)
    rejected = typed.where(F.size("reasons") > 0)
    ok = typed.where(F.size("reasons") == 0)
    cols = list(HR_HEADERS.values())
    first = (ok.groupBy("id_salarie")
             .agg(F.min(F.struct("file_name", "row_index", *[c for c in cols if c != "id_salarie"]))
                  .alias("_r")))
    accepted = first.select(
        "id_salarie", *[F.col(f"_r.{c}").alias(c) for c in cols if c != "id_salarie"],
        F.lit(None).cast("double").alias("distance_to_office_km"))
    return accepted, rejected


def sport_rows(rows: DataFrame, prefix: str = "sport_") -> DataFrame:
    """Every sport data row with its typed id and rejection reasons."""
    picked = pick_columns(rows, prefix, SPORT_HEADERS)
    return picked.select(
        "file_name", "row_index", _integral(F.col("id_salarie")).alias("id_salarie"),
        F.coalesce(F.col("type_activity"), F.lit(vocab.NO_SPORT)).alias("type_activity"),
        _reasons([("integer:id_salarie", _integral(F.col("id_salarie")).isNull())])
        .alias("reasons"))


def load_sport_workbooks(rows: DataFrame, prefix: str = "sport_") -> tuple[DataFrame, DataFrame]:
    """(accepted, rejected) declarations; accepted rows get id_duo 1, 2, 3, ...

    Every accepted row is kept, repeats included, numbered in file order.
    """
    typed = sport_rows(rows, prefix)
    rejected = typed.where(F.size("reasons") > 0)
    ok = typed.where(F.size("reasons") == 0)
    numbered = dense_number(ok, ["file_name", "row_index"], "id_duo")
    return numbered.select("id_duo", "id_salarie", "type_activity"), rejected


# Result SQL: what the queries return, stated in DuckDB SQL over the raw tables
# (registered as views); the tests compare the Spark results with it.
def _cell_sql(header: str) -> str:
    return "f.cells[list_position(h.header, '{}')]".format(header.replace("'", "''"))


def _integral_sql(cell: str) -> str:
    return (f"CASE WHEN regexp_full_match({cell}, '[+-]?[0-9]+(\\.0*)?') "
            f"THEN TRY_CAST(regexp_extract({cell}, '^([+-]?[0-9]+)', 1) AS BIGINT) END")


def _picked_sql(prefix: str, headers: dict[str, str]) -> str:
    cells = ", ".join(f"{_cell_sql(h)} AS {c}" for h, c in headers.items())
    return f"""
    SELECT f.file_name, f.row_index, {cells}
    FROM workbook_rows f
    JOIN (SELECT file_name, cells AS header FROM workbook_rows
          WHERE starts_with(file_name, '{prefix}') AND row_index = 0) h USING (file_name)
    WHERE starts_with(f.file_name, '{prefix}') AND f.row_index > 0"""


LOAD_HR_WORKBOOKS_SQL = f"""
WITH p AS ({_picked_sql("rh_", HR_HEADERS)}),
typed AS (
    SELECT file_name, row_index,
           {_integral_sql("id_salarie")} AS id_salarie,
           coalesce(first_name_salarie, 'NaN') AS first_name_salarie,
           coalesce(last_name_salarie, 'NaN') AS last_name_salarie,
           coalesce(bu_salarie, 'NaN') AS bu_salarie,
           {_integral_sql("salaire_brut")} AS salaire_brut,
           coalesce(type_contrat, 'NaN') AS type_contrat,
           {_integral_sql("jours_cp")} AS jours_cp,
           coalesce(adresse_domicile, 'NaN') AS adresse_domicile,
           coalesce(moyen_de_deplacement, 'NaN') AS moyen_de_deplacement,
           length(coalesce(first_name_salarie, '')) <= 50
             AND length(coalesce(last_name_salarie, '')) <= 50
             AND length(coalesce(bu_salarie, '')) <= 50
             AND length(coalesce(moyen_de_deplacement, '')) <= 50
             AND length(coalesce(type_contrat, '')) <= 10 AS short_enough
    FROM p),
ok AS (
    SELECT *, row_number() OVER (PARTITION BY id_salarie ORDER BY file_name, row_index) AS rn
    FROM typed
    WHERE id_salarie IS NOT NULL AND salaire_brut IS NOT NULL AND jours_cp IS NOT NULL
      AND short_enough)
SELECT id_salarie, first_name_salarie, last_name_salarie, bu_salarie, salaire_brut,
       type_contrat, jours_cp, adresse_domicile, moyen_de_deplacement,
       CAST(NULL AS DOUBLE) AS distance_to_office_km
FROM ok WHERE rn = 1
"""

LOAD_SPORT_WORKBOOKS_SQL = f"""
WITH p AS ({_picked_sql("sport_", SPORT_HEADERS)}),
ok AS (
    SELECT file_name, row_index, {_integral_sql("id_salarie")} AS id_salarie,
           coalesce(type_activity, 'NaN') AS type_activity
    FROM p)
SELECT row_number() OVER (ORDER BY file_name, row_index) AS id_duo, id_salarie, type_activity
FROM ok WHERE id_salarie IS NOT NULL
"""
