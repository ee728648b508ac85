"""Delivering chat messages through an injected sender, with a sent log.

The outbox holds only messages without a successful attempt in the sent
log, so a rerun never repeats a delivered message. Each task posts its share
of the outbox and returns one attempt row per post; the attempts are then
appended to the sent log, and a failed reply stops the run with an error
after it has been logged. A task retried by Spark may post again, so
delivery is at least once.
"""

from __future__ import annotations

import datetime as dt
import json
import urllib.error
import urllib.request
from collections.abc import Callable

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import types as T

ATTEMPT_SCHEMA = T.StructType([
    T.StructField("id_activity", T.LongType()),
    T.StructField("sent_at", T.TimestampNTZType()),
    T.StructField("http_status", T.LongType()),
])


class DeliveryError(RuntimeError):
    """A message was refused; its attempt is already in the sent log."""


def webhook_sender(url: str, timeout: float = 10.0) -> Callable[[str], int]:
    """A sender posting a JSON payload to a chat webhook; returns the HTTP status."""
    def send(payload: str) -> int:
        req = urllib.request.Request(url, data=payload.encode("utf-8"),
                                     headers={"Content-Type": "application/json"})
        try:
            with urllib.request.urlopen(req, timeout=timeout) as resp:
                return int(resp.status)
        except urllib.error.HTTPError as err:
            return int(err.code)
        except OSError:
            # No reply (a timeout, a broken connection): logged with status 0.
            return 0
    return send


def _attempts(sender: Callable[[str], int]):
    def run(batches):
        stopped = False
        for pdf in batches:
            rows = []
            for id_activity, payload in zip(pdf["id_activity"], pdf["payload"]):
                if stopped:
                    break
                status = int(sender(payload))
                rows.append((int(id_activity), dt.datetime.now(), status))
                if status != 200:
                    stopped = True
            yield pd.DataFrame(rows, columns=["id_activity", "sent_at", "http_status"])
    return run


def deliver(outbox: DataFrame, sender: Callable[[str], int], sent_log_path: str,
            staging_path: str, max_parallel: int = 8) -> DataFrame:
    """Post every outbox payload, append the attempts to the sent log, then check.

    Attempts are first written to ``staging_path`` (a new location), so the
    posting tasks run exactly once per run; the staged rows are appended to
    the sent log and checked from there. ``max_parallel`` caps the tasks
    posting at once, to respect the endpoint's rate limits. Raises
    :class:`DeliveryError` when any reply of this run was not 200.
    """
    attempts = (outbox.coalesce(max_parallel)
                .mapInPandas(_attempts(sender), ATTEMPT_SCHEMA))
    attempts.write.mode("errorifexists").parquet(staging_path)
    spark = outbox.sparkSession
    staged = spark.read.schema(ATTEMPT_SCHEMA).parquet(staging_path)
    staged.write.mode("append").parquet(sent_log_path)
    refused = staged.where("http_status <> 200").limit(1).collect()
    if refused:
        raise DeliveryError(f"chat endpoint refused message of activity {refused[0]['id_activity']}"
                            f" with status {refused[0]['http_status']}")
    return staged


def payload_text(payload: str) -> str:
    """The message text of a payload."""
    return json.loads(payload)["text"]
