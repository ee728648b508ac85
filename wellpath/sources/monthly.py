"""Tables that change from run to run, stored in one folder per month.

A run writes only the months it changes, each to a new folder, and then commits
the list of folders that now make up every table. Readers follow the last commit:
a run that stops halfway has changed nothing, and the next one starts from the
tables the last complete run left. Old folders stay readable; removing them is up
to the tables' owner. One run at a time may write.
"""

from __future__ import annotations

import json
import re
import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from wellpath.operators.incremental import replace_by_key

# One row per folder of each table after a run; an empty table has one without folder.
MANIFEST_SCHEMA = ("version bigint, run string, table_name string, schema string, "
                   "month string, folder string")
NO_MONTH = "1900-01-01"


class MonthlyTables:
    """The current version of each table under ``root``, and a run's changes to them.

    Reads within a run see its own changes; others see them after :meth:`commit`.
    """

    def __init__(self, spark: SparkSession, root: str) -> None:
        self.spark, self.root = spark, root.rstrip("/")
        self.version, self.runs = 0, []
        # Per table its schema as JSON and {month: folder}; tables without months use "".
        self.tables: dict[str, tuple[str, dict[str, str]]] = {}
        manifest = self.spark.read.schema(MANIFEST_SCHEMA)
        try:
            commits = manifest.parquet(f"{self.root}/manifest")
        except AnalysisException as error:
            if error.getCondition() != "PATH_NOT_FOUND":
                raise
            return
        self.runs = [r.run for r in commits.groupBy("run").agg(F.min("version").alias("v"))
                     .orderBy("v").collect()]
        self.version = commits.agg(F.max("version")).first()[0] or 0
        for row in commits.where(F.col("version") == self.version).collect():
            folders = self.tables.setdefault(row.table_name, (row.schema, {}))[1]
            if row.folder is not None:
                folders[row.month] = row.folder

    def __contains__(self, name: str) -> bool:
        return name in self.tables

    def folders(self, name: str) -> dict[str, str]:
        """The folder of each month of a table."""
        return dict(self.tables[name][1])

    def read(self, name: str, months: list[str] | None = None) -> DataFrame:
        """A table as it is now, or only some of its months (``YYYY-MM-01``)."""
        text, folders = self.tables[name]
        schema = T.StructType.fromJson(json.loads(text))
        wanted = [f"{self.root}/{name}/{folder}" for month, folder in folders.items()
                  if months is None or month in months]
        if not wanted:
            return self.spark.createDataFrame([], schema)
        return self.spark.read.schema(schema).parquet(*wanted)

    def put(self, name: str, rows: DataFrame, date: str | None = None) -> None:
        """Replace a whole table; ``date`` names the column that assigns rows to months."""
        self.tables[name] = (rows.schema.json(), self._write(name, rows, date))

    def replace(self, name: str, batch: DataFrame, keys: list[str], date: str) -> None:
        """Delete the rows whose key occurs in the batch, then insert the batch.

        Only months that get or lose rows are written. The batch is read several
        times; give it as a written table.
        """
        text, folders = self.tables[name]
        old = self.read(name)
        touched = batch.select(_month(date)).union(
            old.join(batch.select(*keys), keys, "left_semi").select(_month(date)))
        months = [r[0] for r in touched.distinct().collect()]
        if months:
            changed = replace_by_key(self.read(name, months), batch, keys)
            kept = {month: folder for month, folder in folders.items() if month not in months}
            self.tables[name] = (text, kept | self._write(name, changed, date))

    def commit(self, run: str) -> None:
        """Make this run's changes to all tables the current version at once."""
        self.version += 1
        rows = [(self.version, run, name, text, month, folder)
                for name, (text, folders) in self.tables.items()
                for month, folder in (folders or {None: None}).items()]
        self.spark.createDataFrame(rows, MANIFEST_SCHEMA).coalesce(1).write.mode("append").parquet(
            f"{self.root}/manifest")
        self.runs.append(run)

    def _write(self, name: str, rows: DataFrame, date: str | None) -> dict[str, str]:
        folder = uuid.uuid4().hex[:12]
        path = f"{self.root}/{name}/{folder}"
        if date is None:
            rows.write.parquet(path)
            return {"": folder}
        # Rebalancing gives a month few large files and splits a month with very many rows.
        by_month = rows.withColumn("_month", _month(date)).hint("rebalance", F.col("_month"))
        by_month.sortWithinPartitions("_month", date).write.partitionBy("_month").parquet(path)
        files = self.spark.read.schema(rows.schema).parquet(path).inputFiles()
        months = {re.search(r"/_month=([^/]+)/", file)[1] for file in files}
        return {month: f"{folder}/_month={month}" for month in sorted(months)}


def _month(date: str) -> F.Column:
    """First day of a date's month as text."""
    return F.coalesce(F.trunc(F.to_date(date), "month").cast("string"), F.lit(NO_MONTH))
