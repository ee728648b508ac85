"""Bulk synthetic activities drawn from the real sport declarations.

Draws are seeded hashes of a row number, so the output depends only on the
seed and the declarations, never on partitioning or on a driver-side loop.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wellpath.functions import vocab
from wellpath.functions.columns import ntz
from wellpath.operators.keys import dense_number


def _draw(seed: int, salt: str, *cols) -> F.Column:
    """A non-negative 64-bit hash of the draw, independent per purpose."""
    return F.abs(F.xxhash64(F.lit(seed), F.lit(salt), *cols) % F.lit(1 << 62))


def sample_declarations(spark: SparkSession, declared: DataFrame, n: int,
                        seed: int = 42) -> DataFrame:
    """Exactly ``n`` (employee, sport) pairs drawn uniformly with replacement.

    Declarations are numbered densely 0..m-1 in id order; each draw picks
    the row number hash(draw, seed) mod m and joins on it.
    """
    numbered = dense_number(declared.select("id_duo", "id_salarie", "type_activity"),
                            ["id_duo"], "_idx", start=0)
    m = numbered.count()
    if m == 0:
        raise ValueError("no declarations to sample from")
    draws = spark.range(n).select(F.col("id").alias("draw"),
                                  F.pmod(_draw(seed, "pick", F.col("id")), F.lit(m))
                                  .alias("_idx"))
    return draws.join(numbered, "_idx").select("draw", "id_salarie", "type_activity")


def synthesize_activities(samples: DataFrame, start: dt.datetime, end: dt.datetime,
                          seed: int = 42, first_id: int = 1) -> DataFrame:
    """Activities for sampled declarations in the raw activity schema.

    Start is uniform in [start, end) to the second, duration 30 to 180
    minutes; distance = speed / 60 x minutes, rounded to the metre, for the
    three sports with a speed range and NULL otherwise; comment `Score: n/10`.
    """
    span = int((end - start).total_seconds())
    d = F.col("draw")
    offset = F.pmod(_draw(seed, "start", d), F.lit(span))
    minutes = F.lit(30) + F.pmod(_draw(seed, "minutes", d), F.lit(151))
    speed = None
    for sport, (lo, hi) in vocab.SPORT_SPEED_M_PER_H.items():
        value = F.lit(lo) + F.pmod(_draw(seed, "speed", d), F.lit(hi - lo + 1))
        cond = F.col("type_activity") == F.lit(sport)
        speed = F.when(cond, value) if speed is None else speed.when(cond, value)
    date_start = F.timestamp_add("SECOND", offset, ntz(start))
    return samples.select(
        (F.lit(first_id) + d).cast("bigint").alias("id_activity"),
        F.col("id_salarie").cast("bigint").alias("id_salarie"),
        date_start.alias("date_start"),
        "type_activity",
        F.round(speed.cast("double") / F.lit(60.0) * minutes).cast("bigint").alias("distance_m"),
        F.timestamp_add("MINUTE", minutes, date_start).alias("date_end"),
        F.concat(F.lit("Score: "), F.pmod(_draw(seed, "score", d), F.lit(11)).cast("string"),
                 F.lit("/10")).alias("comments"),
    )
