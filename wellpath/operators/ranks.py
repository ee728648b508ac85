"""Exact order statistics without gathering a whole group in one task.

Equal values are counted together, and the counts are sorted across tasks by
group and value. Sums per task say how many observations come before each task,
so every task finds the wanted ranks in its own stretch.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from wellpath.session import new_location


def nearest_rank_index(n: F.Column, q: str | float) -> F.Column:
    """1-based nearest rank max(ceil(q x n), 1), in exact decimal arithmetic.

    For q = 0 every value has at least 0 observations at or below it, so the
    smallest value, rank 1, is the answer.
    """
    qd = Decimal(str(q))
    scale = max(-qd.as_tuple().exponent, 0)
    rank = F.ceil(n.cast("decimal(20,0)") * F.lit(str(qd)).cast(f"decimal({scale + 2},{scale})"))
    return F.greatest(rank, F.lit(1)).cast("bigint")


def nearest_rank(obs: DataFrame, keys: list[str], value: str,
                 quantiles: dict[str, str]) -> DataFrame:
    """Exact nearest-rank quantiles per group.

    For each group of ``keys`` and each ``name: q`` in ``quantiles`` returns
    the smallest observed value v with at least q x n observations <= v.
    Output: keys, ``n`` and one column per quantile name; no rows without
    observations. NULL values and keys must be filtered out beforehand.
    """
    group = keys or ["_g"]
    if not keys:
        obs = obs.withColumn("_g", F.lit(0))
    counts = (obs.groupBy(*group, value).agg(F.count(F.lit(1)).alias("_c"))
              .repartitionByRange(*group, value).withColumn("_p", F.spark_partition_id()))
    path = new_location(obs.sparkSession, "ranks")
    counts.write.parquet(path)
    counts = obs.sparkSession.read.parquet(path)
    # One row per group and task: these windows stay small.
    whole = Window.partitionBy(*group)
    before = whole.orderBy("_p").rowsBetween(Window.unboundedPreceding, -1)
    parts = (counts.groupBy(*group, "_p").agg(F.sum("_c").alias("_s"))
             .select(*group, "_p", F.coalesce(F.sum("_s").over(before), F.lit(0)).alias("_before"),
                     F.sum("_s").over(whole).alias("n")))
    stretch = Window.partitionBy(*group, "_p").orderBy(value)
    ranked = (counts.join(parts, [*group, "_p"])
              .withColumn("_upto", F.col("_before") + F.sum("_c").over(stretch)))
    found = ranked.groupBy(*group).agg(F.max("n").alias("n"), *[
        F.min(F.when(F.col("_upto") >= nearest_rank_index(F.col("n"), q), F.col(value))).alias(name)
        for name, q in quantiles.items()])
    return found if keys else found.drop("_g")
