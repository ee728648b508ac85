"""Spark session settings and the shared working folder."""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import SparkSession

# Settings every job relies on: UTC wall clock, adaptive execution with
# skew-join splitting and runtime broadcast of small sides, Arrow for the
# few Python edges, and RocksDB for streaming state that grows with the keys.
DEFAULT_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    # Shuffle partitions are coalesced towards this size after each stage, so
    # a generous static partition count costs little on small days.
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "128m",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.ui.enabled": "false",
}


def build_session(master: str | None = None, app_name: str = "wellpath",
                  shuffle_partitions: int | None = None,
                  extra: dict | None = None) -> SparkSession:
    """Create or reuse a session with the library's settings."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in DEFAULT_CONF.items():
        builder = builder.config(key, value)
    if shuffle_partitions:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    for key, value in (extra or {}).items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def shuffle_partitions_for(shuffle_bytes: int, cores: int,
                           partition_bytes: int = 256 * 1024 ** 2,
                           max_partitions: int = 100_000) -> int:
    """A static shuffle partition count for a job shuffling ``shuffle_bytes``.

    ``shuffle_bytes`` is the data crossing the shuffle after column pruning
    and map-side aggregation, not the raw input: 100 TB of activities pruned
    to the four columns an award needs shuffles roughly a tenth of that, or
    about 40,000 partitions of 256 MB. The count is at least two per core
    and capped so that map x reduce shuffle blocks stay manageable; adaptive
    execution then coalesces small partitions and splits skewed ones.
    """
    wanted = -(-shuffle_bytes // partition_bytes)
    return max(2 * cores, min(max_partitions, wanted))


def work_dir(spark: SparkSession) -> str:
    """The shared folder for intermediate tables, checkpoints and stream state.

    It is the cluster's ``spark.checkpoint.dir``. Only a local-mode session
    without that setting gets a private temporary folder, which is then
    recorded as its checkpoint folder.
    """
    configured = spark.conf.get("spark.checkpoint.dir", None)
    current = spark.sparkContext.getCheckpointDir()
    if configured and not current:
        # The setting names the cluster's folder; checkpoint() needs the
        # context to know it too.
        spark.sparkContext.setCheckpointDir(configured)
        current = spark.sparkContext.getCheckpointDir()
    if current or configured:
        return (current or configured).rstrip("/")
    master = spark.sparkContext.master
    if not master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a folder shared by the cluster")
    local = tempfile.mkdtemp(prefix="wellpath-")
    spark.sparkContext.setCheckpointDir(local)
    return spark.sparkContext.getCheckpointDir().rstrip("/")


def new_location(spark: SparkSession, name: str) -> str:
    """A fresh, never used path under the working folder for one output."""
    return os.path.join(work_dir(spark), f"{name}-{uuid.uuid4().hex[:12]}")
