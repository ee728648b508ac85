"""Raw table schemas and readers.

Each raw table is stored as Parquet under a data folder, one ``<name>.parquet``
per table. Readers pass the schema explicitly so that batch and streaming
reads agree and no inference pass touches the files.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

RH_INFO = T.StructType([
    T.StructField("id_salarie", T.LongType()),
    T.StructField("first_name_salarie", T.StringType()),
    T.StructField("last_name_salarie", T.StringType()),
    T.StructField("bu_salarie", T.StringType()),
    T.StructField("salaire_brut", T.LongType()),
    T.StructField("type_contrat", T.StringType()),
    T.StructField("jours_cp", T.LongType()),
    T.StructField("adresse_domicile", T.StringType()),
    T.StructField("moyen_de_deplacement", T.StringType()),
    T.StructField("distance_to_office_km", T.DoubleType()),
])

# One copy of the employee table per monthly load.
HR_LOADS = T.StructType([T.StructField("load_date", T.DateType()), *RH_INFO.fields])

SPORT_ENTERPRISE = T.StructType([
    T.StructField("id_duo", T.LongType()),
    T.StructField("id_salarie", T.LongType()),
    T.StructField("type_activity", T.StringType()),
])

SPORT_ACTIVITIES_HISTORY = T.StructType([
    T.StructField("id_activity", T.LongType()),
    T.StructField("id_salarie", T.LongType()),
    T.StructField("date_start", T.TimestampNTZType()),
    T.StructField("type_activity", T.StringType()),
    T.StructField("distance_m", T.LongType()),
    T.StructField("date_end", T.TimestampNTZType()),
    T.StructField("comments", T.StringType()),
])

WORKBOOK_ROWS = T.StructType([
    T.StructField("file_name", T.StringType()),
    T.StructField("row_index", T.LongType()),
    T.StructField("cells", T.ArrayType(T.StringType())),
])

WORKBOOK_FILES = T.StructType([
    T.StructField("file_name", T.StringType()),
    T.StructField("content", T.BinaryType()),
])

ROUTE_REPLIES = T.StructType([
    T.StructField("address", T.StringType()),
    T.StructField("mode", T.StringType()),
    T.StructField("requested_at", T.TimestampNTZType()),
    T.StructField("http_status", T.LongType()),
    T.StructField("body", T.StringType()),
])

METRIC_EVENTS = T.StructType([
    T.StructField("ts", T.TimestampNTZType()),
    T.StructField("host", T.StringType()),
    T.StructField("name", T.StringType()),
    T.StructField("kind", T.StringType()),
    T.StructField("value", T.DoubleType()),
])

METRIC_SAMPLES = T.StructType([
    T.StructField("ts", T.TimestampNTZType()),
    T.StructField("job", T.StringType()),
    T.StructField("instance", T.StringType()),
    T.StructField("metric", T.StringType()),
    T.StructField("labels", T.StringType()),
    T.StructField("value", T.DoubleType()),
])

SENT_LOG = T.StructType([
    T.StructField("id_activity", T.LongType()),
    T.StructField("sent_at", T.TimestampNTZType()),
    T.StructField("http_status", T.LongType()),
])

SCHEMAS = {
    "rh_info": RH_INFO,
    "sport_enterprise": SPORT_ENTERPRISE,
    "sport_activities_history": SPORT_ACTIVITIES_HISTORY,
    "workbook_rows": WORKBOOK_ROWS,
    "route_replies": ROUTE_REPLIES,
    "metric_events": METRIC_EVENTS,
    "metric_samples": METRIC_SAMPLES,
    "sent_log": SENT_LOG,
}

# Raw tables in the order the loader inspects them.
RAW_TABLES = tuple(SCHEMAS)


def table_path(data_dir: str, name: str) -> str:
    """Location of a raw table under a data folder."""
    return os.path.join(data_dir, f"{name}.parquet")


def stream_path(data_dir: str, name: str) -> str:
    """Glob of a raw table's files for a file stream: one file or a folder of parts."""
    return table_path(data_dir, name) + "*"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one raw table with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(data_dir, name))


def read_stream(spark: SparkSession, path: str, name: str,
                max_files_per_trigger: int | None = None) -> DataFrame:
    """Read a folder (or glob) of Parquet files of one raw table as a stream."""
    reader = spark.readStream.schema(SCHEMAS[name])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(path)
