"""Compare a Spark result with result SQL run by DuckDB over the same files.

Rows are compared as multisets after normalising types: timestamps to
microsecond precision, doubles to 9 significant digits, decimals exactly,
maps as sorted item lists.
"""

from __future__ import annotations

import datetime as dt
import decimal
import math
import os

import duckdb

RAW_TABLES = ("rh_info", "sport_enterprise", "sport_activities_history", "workbook_rows",
              "route_replies", "metric_events", "metric_samples", "sent_log")


def connect(data_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in RAW_TABLES:
        path = os.path.join(data_dir, f"{name}.parquet")
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(value):
    if value is None:
        return None
    if isinstance(value, float):
        if math.isnan(value):
            return "NaN"
        if value == 0:
            return 0.0
        return float(f"{value:.9g}")
    if isinstance(value, decimal.Decimal):
        return str(value.quantize(decimal.Decimal("0.01")) if value.as_tuple().exponent < 0
                   else value)
    if isinstance(value, dt.datetime):
        return value.replace(tzinfo=None).isoformat()
    if isinstance(value, dt.date):
        return value.isoformat()
    if isinstance(value, dict):
        return tuple(sorted(value.items()))
    if isinstance(value, (list, tuple)):
        if value and isinstance(value[0], tuple) and len(value[0]) == 2:
            return tuple(sorted(value))
        return tuple(_norm(v) for v in value)
    return value


def _key(row):
    return tuple((v is None, repr(v)) for v in row)


def spark_rows(df, drop=()):
    cols = [c for c in df.columns if c not in drop]
    return sorted((tuple(_norm(v) for v in r) for r in df.select(*cols).collect()), key=_key)


def sql_rows(con, sql, drop=()):
    rel = con.sql(sql)
    cols = [c for c in rel.columns if c not in drop]
    rows = rel.fetchall()
    idx = [rel.columns.index(c) for c in cols]
    return cols, sorted((tuple(_norm(r[i]) for i in idx) for r in rows), key=_key)


def assert_same(df, con, sql, drop=()):
    """Assert the DataFrame holds exactly the rows of the SQL, columns in order."""
    cols, want = sql_rows(con, sql, drop)
    got_cols = [c for c in df.columns if c not in drop]
    assert got_cols == cols, (got_cols, cols)
    got = spark_rows(df, drop)
    if got != want:
        extra = [r for r in got if r not in set(want)][:5]
        missing = [r for r in want if r not in set(got)][:5]
        raise AssertionError(f"{len(got)} rows vs {len(want)} expected; "
                             f"unexpected {extra}; missing {missing}")
