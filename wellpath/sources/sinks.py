"""Writing tables: full replacement, load-if-empty, and schema alignment."""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T


def write_table(df: DataFrame, path: str, partition_by: list[str] | None = None,
                sort_by: list[str] | None = None) -> str:
    """Materialise a full result at ``path``, replacing what was there.

    ``sort_by`` sorts rows within each task before writing, so every Parquet
    row group covers a narrow range of those columns and filters on them skip
    most row groups when the table is read back. Never point this at a path
    the DataFrame reads from: write each refreshed version to a new location.
    """
    if sort_by:
        df = df.sortWithinPartitions(*sort_by)
    writer = df.write.mode("overwrite")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    return path


def write_tables(tables: dict[str, DataFrame], out_dir: str,
                 max_parallel: int = 4,
                 sort_by: dict[str, list[str]] | None = None) -> dict[str, str]:
    """Write independent tables as concurrent Spark jobs; returns name -> path.

    Small tables leave most of a cluster idle when written one after the
    other; submitting them together lets the scheduler fill the slots.
    ``sort_by`` gives per-table sort columns, as in :func:`write_table`.
    """
    sort_by = sort_by or {}
    with ThreadPoolExecutor(max_workers=max(1, min(max_parallel, len(tables)))) as pool:
        futures = {name: pool.submit(write_table, df, f"{out_dir}/{name}", None,
                                     sort_by.get(name))
                   for name, df in tables.items()}
        return {name: future.result() for name, future in futures.items()}


def read_written(spark: SparkSession, path: str) -> DataFrame:
    """Read a table written by :func:`write_table`."""
    return spark.read.parquet(path)


def table_is_empty(spark: SparkSession, path: str) -> bool:
    """True when the table at ``path`` is missing or has no rows."""
    try:
        return spark.read.parquet(path).isEmpty()
    except AnalysisException as error:
        # Any other error may hide rows, and the caller would overwrite them.
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return True


def load_if_empty(spark: SparkSession, incoming: DataFrame, target: str) -> bool:
    """Write ``incoming`` to ``target`` only if the target is missing or empty.

    A target holding rows is left unchanged. Returns whether it loaded.
    """
    if not table_is_empty(spark, target):
        return False
    write_table(incoming, target)
    return True


def align_schema(df: DataFrame, schema: T.StructType) -> DataFrame:
    """Select the target's columns: missing ones as NULL, extra ones dropped."""
    present = set(df.columns)
    return df.select(*[
        (F.col(f.name) if f.name in present else F.lit(None)).cast(f.dataType).alias(f.name)
        for f in schema.fields])


def insert_ignore(target: DataFrame, incoming: DataFrame, keys: list[str],
                  order: list[str]) -> DataFrame:
    """Add incoming rows with new keys only: existing rows win, then the first by order."""
    first = (incoming.groupBy(*keys)
             .agg(F.min(F.struct(*order, *[c for c in incoming.columns
                                           if c not in keys and c not in order])).alias("_r")))
    rest = [c for c in incoming.columns if c not in keys]
    fresh = first.select(*keys, *[F.col(f"_r.{c}").alias(c) for c in rest])
    new = fresh.join(target.select(*keys), keys, "left_anti")
    return target.unionByName(new.select(*target.columns))
