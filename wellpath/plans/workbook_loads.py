"""Jobs that start from workbook files: decoding them, and first and later loads."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from wellpath.operators import commute
from wellpath.plans import jobs
from wellpath.session import new_location
from wellpath.sources import workbooks
from wellpath.sources.monthly import MonthlyTables
from wellpath.sources.sinks import write_table
from wellpath.sources.tables import WORKBOOK_FILES, table_path
from wellpath.sources.workbook_files import decode_files, sheet_rows, unreadable_files

EMPLOYEES = "rh_info"


def decode_workbooks(spark: SparkSession, data_dir: str, aside: str | None = None) -> DataFrame:
    """Sheet rows of the workbook files; unreadable ones go to ``aside`` with the reason.

    The files are decoded once, into a written table.
    """
    files = spark.read.schema(WORKBOOK_FILES).parquet(table_path(data_dir, "workbook_files"))
    decoded = jobs.written(spark, decode_files(files), "decoded_workbooks")
    write_table(unreadable_files(decoded), aside or new_location(spark, "unreadable_workbooks"))
    return sheet_rows(decoded)


def initial_load(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """From workbook files and routing replies to the employee table of a new installation.

    ``root`` holds the installation's tables. Employees are loaded only if it has none
    yet; a later run fills distances that have become known and keeps the rest. The run
    also stores rejected rows with their reasons (``quarantine_rh_info``) and the route
    requests still open (``route_requests``, with home addresses).
    """
    tables = MonthlyTables(spark, root or new_location(spark, "installation"))
    if EMPLOYEES not in tables or tables.read(EMPLOYEES).isEmpty():
        rows = decode_workbooks(spark, data_dir, new_location(spark, "unreadable_workbooks"))
        accepted, rejected = workbooks.load_hr_workbooks(rows)
        tables.put("quarantine_rh_info", rejected)
        tables.put(EMPLOYEES, accepted)
    replies = jobs.written(spark, jobs.parse_route_replies(spark, data_dir), "known_routes")
    staff = tables.read(EMPLOYEES)
    tables.put("route_requests", commute.unresolved_routes(staff, replies))
    tables.put(EMPLOYEES, commute.redact_addresses(commute.backfill_distances(staff, replies)))
    tables.commit("employees")
    return tables.read(EMPLOYEES)
