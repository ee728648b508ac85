"""Key helpers: surrogate numbering, first row per key, collision counts.

None of these uses a window over all rows or a global ordering in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wellpath.session import work_dir


def dense_number(df: DataFrame, order: list[str], name: str, start: int = 1) -> DataFrame:
    """Number rows 1, 2, 3, ... in ``order`` without a single-partition window.

    Rows are range-partitioned by the order; each partition's offset is the
    row count of the partitions before it (one number per partition, summed
    on the driver), added to the row's position inside its partition.
    """
    spark = df.sparkSession
    work_dir(spark)  # checkpoint() below needs the shared checkpoint folder
    ordered = df.repartitionByRange(*order).sortWithinPartitions(*order)
    ordered = ordered.withColumn("_pid", F.spark_partition_id()) \
        .withColumn("_mid", F.monotonically_increasing_id())
    ordered = ordered.checkpoint()
    sizes = ordered.groupBy("_pid").agg(F.count(F.lit(1)).alias("_n"),
                                        F.min("_mid").alias("_first")).collect()
    offsets, acc = [], start
    for r in sorted(sizes, key=lambda r: r["_pid"]):
        offsets.append((r["_pid"], acc, r["_first"]))
        acc += r["_n"]
    table = spark.createDataFrame(offsets, "_pid int, _off long, _first long")
    return (ordered.join(F.broadcast(table), "_pid")
            .withColumn(name, F.col("_off") + F.col("_mid") - F.col("_first"))
            .drop("_pid", "_mid", "_off", "_first"))


def append_with_identity(target: DataFrame, incoming: DataFrame, id_col: str,
                         order: list[str]) -> DataFrame:
    """Target rows plus incoming rows numbered max(id) + 1, + 2, ... in ``order``.

    The incoming rows must not carry ``id_col``; the maximum is one scalar
    read from the target (0 when it is empty).
    """
    start = target.agg(F.max(id_col).alias("m")).first()["m"] or 0
    numbered = dense_number(incoming, order, id_col, start=start + 1)
    return target.unionByName(numbered.select(*target.columns))


def first_per_key(df: DataFrame, keys: list[str], order: list[str]) -> DataFrame:
    """The first row of each key by ``order`` (ties: smallest remaining columns).

    A grouped minimum of a struct, combined map-side, instead of a window
    whose hot keys would each land in one task.
    """
    rest = [c for c in df.columns if c not in keys and c not in order]
    first = df.groupBy(*keys).agg(F.min(F.struct(*order, *rest)).alias("_first"))
    return first.select(*keys, *[F.col(f"_first.{c}").alias(c) for c in order + rest]) \
        .select(*df.columns)


def collision_counts(df: DataFrame, keys: list[str], name: str = "collisions") -> DataFrame:
    """Every row with the number of rows sharing its key values.

    The counts are a grouped count joined back on the key: a very common key is
    counted inside each task first. The join splits it only if ``df`` comes
    straight from files.
    NULL keys count among themselves, as a grouping does.
    """
    counts = df.groupBy(*keys).agg(F.count(F.lit(1)).alias(name))
    cond = [df[k].eqNullSafe(counts[k]) for k in keys]
    return df.join(counts, cond, "left").select(df["*"], counts[name])
