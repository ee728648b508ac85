"""Routing-service replies: from raw HTTP replies to one known route per request."""

from __future__ import annotations

import datetime as dt
import urllib.error
import urllib.parse
import urllib.request
from collections.abc import Callable

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from wellpath.functions.columns import epoch_micros

# Shape of a distance-matrix reply body: rows[0].elements[0] holds the route.
REPLY_SCHEMA = (
    "status string, rows array<struct<elements: array<struct<"
    "status: string, distance: struct<value: bigint>, duration: struct<value: bigint>>>>>"
)


def parse_route_replies(replies: DataFrame) -> DataFrame:
    """One route per (address, mode) from its latest successful reply.

    Replies count when the HTTP status is 200 and the body is JSON with a
    top-level status `OK`; failed requests and their retries are ignored.
    On equal request times the reply with the larger distance wins.
    """
    body = F.from_json(F.col("body"), REPLY_SCHEMA)
    element = F.try_element_at(
        F.try_element_at(F.col("_body")["rows"], F.lit(1))["elements"], F.lit(1))
    ok = element["status"] == F.lit("OK")
    parsed = (replies
              .where(F.col("http_status") == 200)
              .withColumn("_body", body)
              .where(F.col("_body.status") == "OK")
              .select("address", "mode", "requested_at",
                      element["status"].alias("element_status"),
                      F.when(ok, element["distance"]["value"]).alias("meters"),
                      F.when(ok, element["duration"]["value"]).alias("seconds")))
    latest = (parsed.groupBy("address", "mode")
              .agg(F.max(F.struct("requested_at", "meters", "element_status", "seconds"))
                   .alias("r")))
    return latest.select(
        "address", "mode",
        # The wall-clock request time read as UTC, whatever the session zone.
        F.timestamp_micros(epoch_micros(F.col("r.requested_at"))).alias("requested_at"),
        F.col("r.element_status").alias("element_status"),
        F.col("r.meters").cast("bigint").alias("meters"),
        F.col("r.seconds").cast("bigint").alias("seconds"),
    )


Provider = Callable[[str, str], tuple[int, str]]

REPLY_ROW_SCHEMA = T.StructType([
    T.StructField("address", T.StringType()),
    T.StructField("mode", T.StringType()),
    T.StructField("requested_at", T.TimestampNTZType()),
    T.StructField("http_status", T.LongType()),
    T.StructField("body", T.StringType()),
])


def http_provider(endpoint: str, origin: str, params: dict | None = None,
                  timeout: float = 10.0) -> Provider:
    """A provider asking a distance-matrix HTTP endpoint for office -> home.

    Returns (HTTP status, body text); network errors become status 0 with the
    error text as body, so they are recorded like any failed reply.
    """
    def ask(address: str, mode: str) -> tuple[int, str]:
        query = urllib.parse.urlencode({"origins": origin, "destinations": address,
                                        "mode": mode, **(params or {})})
        try:
            with urllib.request.urlopen(f"{endpoint}?{query}", timeout=timeout) as resp:
                return int(resp.status), resp.read().decode("utf-8", "replace")
        except urllib.error.HTTPError as err:
            return int(err.code), err.read().decode("utf-8", "replace")
        except OSError as err:
            return 0, str(err)
    return ask


def _ask_all(provider: Provider):
    def run(batches):
        for pdf in batches:
            rows = []
            for address, mode in zip(pdf["address"], pdf["mode"]):
                status, body = provider(address, mode)
                rows.append((address, mode, dt.datetime.now(), int(status), body))
            yield pd.DataFrame(rows, columns=[f.name for f in REPLY_ROW_SCHEMA.fields])
    return run


def resolve_routes(requests: DataFrame, provider: Provider, replies_path: str,
                   staging_path: str, max_parallel: int = 8) -> DataFrame:
    """Ask the routing service once per (address, mode) request; keep every reply.

    ``requests`` is the output of the unresolved-route listing. Replies,
    failed ones included, are staged at ``staging_path`` (a new location) so
    that each request is asked once per run, then appended to the reply
    table at ``replies_path``; failed requests stay unresolved and are asked
    again on the next run. ``max_parallel`` caps concurrent callers to respect
    the service's rate limits. Returns the staged replies.
    """
    replies = (requests.select("address", "mode").coalesce(max_parallel)
               .mapInPandas(_ask_all(provider), REPLY_ROW_SCHEMA))
    replies.write.mode("errorifexists").parquet(staging_path)
    spark = requests.sparkSession
    staged = spark.read.schema(REPLY_ROW_SCHEMA).parquet(staging_path)
    staged.write.mode("append").parquet(replies_path)
    return staged


# Result SQL: what the queries return, stated in DuckDB SQL over the raw tables
# (registered as views); the tests compare the Spark results with it.
PARSE_ROUTE_REPLIES_SQL = """
WITH ok AS (
    SELECT address, mode, requested_at, body FROM route_replies
    WHERE http_status = 200
      AND (CASE WHEN json_valid(body) THEN json_extract_string(body, '$.status') END) = 'OK'),
parsed AS (
    SELECT address, mode, requested_at,
           json_extract_string(body, '$.rows[0].elements[0].status') AS element_status,
           TRY_CAST(json_extract(body, '$.rows[0].elements[0].distance.value') AS BIGINT) AS m,
           TRY_CAST(json_extract(body, '$.rows[0].elements[0].duration.value') AS BIGINT) AS s
    FROM ok),
ranked AS (
    SELECT *, row_number() OVER (
        PARTITION BY address, mode
        ORDER BY requested_at DESC,
                 CASE WHEN element_status = 'OK' THEN m END DESC NULLS LAST,
                 element_status DESC NULLS LAST,
                 CASE WHEN element_status = 'OK' THEN s END DESC NULLS LAST) AS rn
    FROM parsed)
SELECT address, mode, timezone('UTC', requested_at) AS requested_at, element_status,
       CASE WHEN element_status = 'OK' THEN m END AS meters,
       CASE WHEN element_status = 'OK' THEN s END AS seconds
FROM ranked WHERE rn = 1
"""

# Commute mode -> routing mode, as in the employee operators.
ROUTING_MODE_SQL = """CASE moyen_de_deplacement
        WHEN 'Marche/running' THEN 'walking'
        WHEN 'Vélo/Trottinette/Autres' THEN 'bicycling'
        WHEN 'Transports en commun' THEN 'transit'
        ELSE 'driving' END"""

UNRESOLVED_ROUTES_SQL = f"""
WITH r AS ({PARSE_ROUTE_REPLIES_SQL}),
wanted AS (
    SELECT DISTINCT adresse_domicile AS address, {ROUTING_MODE_SQL} AS mode
    FROM rh_info WHERE distance_to_office_km IS NULL AND adresse_domicile IS NOT NULL)
SELECT address, mode FROM wanted w
WHERE NOT EXISTS (SELECT 1 FROM r WHERE r.address = w.address AND r.mode = w.mode
                                    AND r.element_status = 'OK')
"""

BACKFILL_DISTANCES_SQL = f"""
WITH r AS ({PARSE_ROUTE_REPLIES_SQL}),
h AS (SELECT *, {ROUTING_MODE_SQL} AS routing_mode FROM rh_info)
SELECT h.id_salarie, h.first_name_salarie, h.last_name_salarie, h.bu_salarie, h.salaire_brut,
       h.type_contrat, h.jours_cp, h.adresse_domicile, h.moyen_de_deplacement,
       coalesce(h.distance_to_office_km, CAST(r.meters AS DOUBLE) / 1000) AS distance_to_office_km
FROM h LEFT JOIN r
  ON h.distance_to_office_km IS NULL AND r.element_status = 'OK'
 AND r.address = h.adresse_domicile AND r.mode = h.routing_mode
"""

REFRESH_COMMUTE_DISTANCES_SQL = f"""
WITH b AS ({BACKFILL_DISTANCES_SQL})
SELECT id_salarie, first_name_salarie, last_name_salarie, bu_salarie, salaire_brut,
       type_contrat, jours_cp,
       CASE WHEN distance_to_office_km > 0 THEN NULL ELSE adresse_domicile END
           AS adresse_domicile,
       moyen_de_deplacement, distance_to_office_km
FROM b
"""
