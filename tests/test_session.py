"""The shared working folder and shuffle sizing, with a stand-in session."""

from __future__ import annotations

import pytest

from wellpath.session import new_location, shuffle_partitions_for, work_dir


class _Context:
    def __init__(self, master, checkpoint=None):
        self.master, self._dir, self.set_calls = master, checkpoint, []

    def getCheckpointDir(self):
        return self._dir

    def setCheckpointDir(self, path):
        self.set_calls.append(path)
        self._dir = path.rstrip("/") + "/run-1"


class _Conf:
    def __init__(self, values):
        self.values = values

    def get(self, key, default=None):
        return self.values.get(key, default)


class _Session:
    """Only what the working-folder helpers read from a session."""

    def __init__(self, master, conf=None, checkpoint=None):
        self.conf = _Conf(conf or {})
        self.sparkContext = _Context(master, checkpoint)


def test_cluster_setting_is_used_and_given_to_the_context():
    spark = _Session("spark://cluster:7077", {"spark.checkpoint.dir": "hdfs://nn/shared/ckpt/"})
    assert work_dir(spark) == "hdfs://nn/shared/ckpt/run-1"
    assert spark.sparkContext.set_calls == ["hdfs://nn/shared/ckpt/"]
    assert new_location(spark, "awards").startswith("hdfs://nn/shared/ckpt/run-1/awards-")


def test_cluster_without_a_shared_folder_is_refused():
    with pytest.raises(RuntimeError):
        work_dir(_Session("yarn"))


def test_existing_context_folder_wins():
    spark = _Session("yarn", {}, checkpoint="s3a://bucket/ckpt/run-0")
    assert work_dir(spark) == "s3a://bucket/ckpt/run-0"
    assert spark.sparkContext.set_calls == []


def test_shuffle_partitions_scale_with_data_and_cores():
    assert shuffle_partitions_for(10 ** 6, 8) == 16
    assert shuffle_partitions_for(10 * 1024 ** 4, 8000) == 40960
    assert shuffle_partitions_for(10 ** 18, 8000) == 100_000


def test_results_do_not_depend_on_the_session_time_zone(spark, small_dir):
    from wellpath.plans import jobs
    names = ("daily_feed", "annual_award", "counter_rate", "parse_route_replies",
             "activity_range_failures")

    def run():
        return {n: sorted(map(tuple, getattr(jobs, n)(spark, small_dir)
                              .drop("dbt_loaded_at").collect())) for n in names}

    before = spark.conf.get("spark.sql.session.timeZone")
    utc = run()
    try:
        spark.conf.set("spark.sql.session.timeZone", "America/New_York")
        other = run()
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
    for n in names:
        assert utc[n] == other[n], n
