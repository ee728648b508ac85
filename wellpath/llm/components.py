"""Connected components of a graph too large for one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wellpath.session import new_location


def stored(df: DataFrame, name: str, group_rows: int | None = None) -> DataFrame:
    """Write a table to the cluster's shared folder and read it back.

    Later steps then start from files that survive lost executors. Spark holds up to
    4,096 rows of a Parquet row group in memory at once; for rows of megabytes,
    ``group_rows`` limits the rows of a group.
    """
    path = new_location(df.sparkSession, name)
    writer = df.write
    if group_rows:
        writer = writer.option("parquet.block.row.count.limit", group_rows)
    writer.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def _stars(edges: DataFrame, larger: bool) -> DataFrame:
    """Link each node's larger (or smaller) neighbours to its smallest neighbour.

    ``edges`` holds (a, b) with a > b. For larger neighbours every edge counts
    from both ends.
    """
    links = edges
    if larger:
        links = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
    least = links.groupBy("a").agg(F.min("b").alias("least"))
    low = F.least("a", "least")
    linked = links.join(least, "a")
    if larger:
        linked = linked.where("b > a").select(F.col("b").alias("a"), low.alias("b"))
    else:
        linked = linked.select(F.explode(F.array("a", "b")).alias("a"), F.col("least").alias("b"))
    return linked.where("a > b").distinct()


def connected_components(edges: DataFrame) -> DataFrame:
    """The smallest node reachable from each node: (node, component).

    ``edges`` has two columns of 64-bit node ids; direction, repeats and loops
    don't matter, and a node without an edge to another is not in the result.
    Each round hangs larger neighbours, then smaller ones, on the smallest
    neighbour, until the edges form stars; this takes about log(nodes) rounds.
    Smallest neighbours are pre-aggregated, and edges of a hot node are split
    across tasks by the join.
    """
    a, b = (F.col(c) for c in edges.columns)
    edges = stored(edges.select(F.greatest(a, b).alias("a"), F.least(a, b).alias("b"))
                   .where("a > b").distinct(), "edges")
    while True:
        before = edges
        edges = stored(_stars(_stars(edges, larger=True), larger=False), "edges")
        state = [e.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(20,0)"))).first()
                 for e in (before, edges)]
        if state[0] == state[1]:
            return edges.select(F.col("a").alias("node"), F.col("b").alias("component"))
