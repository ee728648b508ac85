"""Message delivery: outbox, sent log, reruns and refused messages.

The senders here are fakes that write one file per post into a folder made
for the test; nothing is sent over the network.
"""

from __future__ import annotations

import datetime as dt
import json
import os
import tempfile
import uuid

import pytest

from wellpath.operators import feed
from wellpath.plans import jobs
from wellpath.sources.delivery import DeliveryError, deliver, payload_text
from wellpath.sources.tables import read_table


def file_sender(folder: str, refuse: str | None = None):
    """Fake sender: records each payload as a file; refuses one text with 500."""
    def send(payload: str) -> int:
        text = json.loads(payload)["text"]
        with open(os.path.join(folder, uuid.uuid4().hex), "w", encoding="utf-8") as fh:
            fh.write(payload)
        return 500 if refuse is not None and text == refuse else 200
    return send


def _outbox(spark, data_dir, sent_log):
    as_of = dt.date(2026, 2, 14)
    silver = jobs.silver_activities(spark, data_dir)
    msgs = feed.render_messages(feed.daily_feed(silver, as_of, with_activity_id=True), as_of)
    return feed.outbox(msgs, sent_log)


def test_delivery_logs_attempts_and_reruns_send_nothing(spark, small_dir):
    work = tempfile.mkdtemp(prefix="delivery-")
    posts = os.path.join(work, "posts")
    os.makedirs(posts)
    log_path = os.path.join(work, "sent_log")
    read_table(spark, small_dir, "sent_log").write.parquet(log_path)

    box = _outbox(spark, small_dir, spark.read.parquet(log_path)).cache()
    expected = {r["id_activity"] for r in box.collect()}
    staged = deliver(box, file_sender(posts), log_path, os.path.join(work, "staged1"))
    assert {r["id_activity"] for r in staged.collect()} == expected
    assert len(os.listdir(posts)) == len(expected)

    again = _outbox(spark, small_dir, spark.read.parquet(log_path))
    assert again.isEmpty()


def test_refused_message_is_logged_then_raises(spark, small_dir):
    work = tempfile.mkdtemp(prefix="delivery-")
    posts = os.path.join(work, "posts")
    os.makedirs(posts)
    log_path = os.path.join(work, "sent_log")
    # An empty sent log: every message of the day is in the outbox.
    read_table(spark, small_dir, "sent_log").limit(0).write.parquet(log_path)
    box = _outbox(spark, small_dir, spark.read.parquet(log_path)).coalesce(1).cache()
    rows = box.collect()
    if not rows:
        pytest.skip("no messages on that day")
    refused = payload_text(rows[0]["payload"])
    with pytest.raises(DeliveryError):
        deliver(box, file_sender(posts, refuse=refused), log_path,
                os.path.join(work, "staged"), max_parallel=1)
    log = spark.read.parquet(log_path)
    assert log.where("http_status = 500").count() == 1
    # The refused message stays in the outbox; delivered ones do not.
    left = _outbox(spark, small_dir, log).collect()
    assert any(payload_text(r["payload"]) == refused for r in left)


def test_daily_run_delivers_when_given_a_sender(spark, tiny_dir):
    from wellpath.plans import daily_run
    work = tempfile.mkdtemp(prefix="delivery-")
    posts = os.path.join(work, "posts")
    os.makedirs(posts)
    log_path = os.path.join(work, "sent_log")
    read_table(spark, tiny_dir, "sent_log").write.parquet(log_path)
    before = spark.read.parquet(log_path).count()
    summary = {r.table_name: r.rows for r in daily_run.daily_run(
        spark, tiny_dir, sender=file_sender(posts), sent_log_path=log_path).collect()}
    assert summary["attempts"] == summary["outbox"] == len(os.listdir(posts))
    assert spark.read.parquet(log_path).count() == before + summary["outbox"]
