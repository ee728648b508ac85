"""Exact search for the vectors with the largest inner products."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from wellpath.llm.components import stored
from wellpath.llm.vectors import is_finite, matrix, scaled

SCALE = 256
# Vectors and queries of one task, and dimensions added at a time.
BLOCK, QUERY_BLOCK, DIMENSIONS = 8192, 1024, 16
MATCHES = pa.schema([(name, pa.int64()) for name in ("query", "query_id", "id", "score")])


def _best(queries: np.ndarray, own: np.ndarray, vectors: np.ndarray, order: np.ndarray,
          count: int) -> tuple[list[np.ndarray], list[np.ndarray]]:
    """For each query the positions and inner products of its best vectors, in any order.

    Vectors lie in columns, the dimensions with most mass first. Products grow by
    a block of dimensions at a time. What the dimensions still to come can add is
    at most the product of the remaining lengths (Cauchy-Schwarz); vectors that can
    no longer reach the best ones known are dropped before the next block.
    ``own`` is a query's own position or -1; ties go to the smaller ``order``.
    """
    by_mass = np.argsort(-np.sum(vectors.astype(float) ** 2, axis=1), kind="stable")
    queries, vectors = queries[:, by_mass], np.ascontiguousarray(vectors[by_mass])
    starts = range(DIMENSIONS, len(vectors), DIMENSIONS)
    # Slightly too long, so that rounding drops nothing.
    lengths = [np.sqrt(np.sum(vectors[k:].astype(float) ** 2, axis=0)) * (1 + 1e-9) for k in starts]
    rests = [np.sqrt(np.sum(queries[:, k:].astype(float) ** 2, axis=1)) * (1 + 1e-9) for k in starts]
    firsts = queries[:, :DIMENSIONS] @ vectors[:DIMENSIONS]
    found, scores = [], []
    for i, query in enumerate(queries):
        alive = np.arange(vectors.shape[1])
        if own[i] >= 0:
            alive = np.delete(alive, own[i])
        score = firsts[i][alive]
        if len(alive) > count:
            lead = alive[np.argpartition(score, -count)[-count:]]
            least = (query @ vectors[:, lead]).min()
            for k, length, rest in zip(starts, lengths, rests):
                stays = score + length[alive] * rest[i] >= least
                alive = alive[stays]
                score = score[stays] + query[k:k + DIMENSIONS] @ vectors[k:k + DIMENSIONS, alive]
        else:
            score = query @ vectors[:, alive]
        best = np.lexsort((order[alive], -score))[:count]
        found.append(alive[best])
        scores.append(score[best])
    return found, scores


def _search(count: int):
    """The best vectors of one block for each query of another."""
    def search(vectors: pa.Table, queries: pa.Table) -> pa.Table:
        if not len(vectors) or not len(queries):
            return MATCHES.empty_table()
        x, q = matrix(vectors["x"]), matrix(queries["query_x"])
        if float(np.abs(x).max(initial=0)) * float(np.abs(q).max(initial=0)) * x.shape[1] >= 2 ** 53:
            x, q = x.astype(object), q.astype(object)
        else:
            x, q = x.astype(float), q.astype(float)
        rows = np.asarray(vectors["row"])
        by_row = np.argsort(rows)
        wanted = np.asarray(queries["query_row"])
        at = by_row[np.minimum(np.searchsorted(rows, wanted, sorter=by_row), len(rows) - 1)]
        own = np.where(rows[at] == wanted, at, -1)
        order = np.asarray(vectors["id"].fill_null(2 ** 63 - 1))
        found, scores = _best(q, own, x.T, order, count)
        each = np.repeat(np.arange(len(q)), [len(f) for f in found])
        limit = 2 ** 63 - 1
        return pa.table([
            queries["query_row"].take(each), queries["query_id"].take(each),
            vectors["id"].take(np.concatenate(found)),
            pa.array([max(-limit, min(limit, int(s))) for s in np.concatenate(scores)], pa.int64())],
            schema=MATCHES)

    return search


def best_matches(rows: DataFrame, is_query: Column, key: str = "vec_id", vector: str = "embedding",
                 count: int = 5) -> DataFrame:
    """The ``count`` rows with the largest inner products for each query row.

    A component x counts as floor(256 * x). Every row but the query's own is
    compared: queries and vectors are dealt into blocks of bounded size, each pair
    of blocks is searched by one task, and the best of all blocks are merged. One
    row per match: ``query_id``, ``rank`` from 1 (ties: smaller key first, then
    NULL), the key and ``score`` (limited to 64 bits).

    Vectors that are NULL or hold NULL, NaN or infinite components take no part.
    Shorter vectors end in zeros. Rows that share a key are rows of their own.
    Keys are whole numbers; other columns are ignored.
    """
    x = scaled(vector, SCALE)
    usable = stored(rows.where(is_finite(vector)).select(
        F.monotonically_increasing_id().alias("row"), F.col(key).cast("bigint").alias("id"),
        F.coalesce(is_query, F.lit(False)).alias("asks"), x.alias("x")), "search-vectors")
    total, asking, dims = usable.agg(F.count("*"), F.count_if("asks"),
                                     F.coalesce(F.max(F.size("x")), F.lit(0))).first()
    blocks, query_blocks = -(-total // BLOCK) or 1, -(-asking // QUERY_BLOCK) or 1
    padded = usable.withColumn("x", F.concat("x", F.array_repeat(
        F.lit(0).cast("bigint"), F.lit(dims) - F.size("x"))))

    def dealt(df: DataFrame, own: str, parts: int, other: str, others: int) -> DataFrame:
        """Deal rows into blocks, and give each pair of blocks its copy."""
        return df.select(
            *df.columns, F.pmod(F.xxhash64(df.columns[0]), F.lit(parts)).cast("int").alias(own),
            F.explode(F.sequence(F.lit(0), F.lit(others - 1))).alias(other)
        ).repartition(4 * blocks * query_blocks, "block", "query_block")

    vectors = dealt(padded.drop("asks"), "block", blocks, "query_block", query_blocks)
    # Columns of its own: Spark drops those that two grouped tables share when a caller skips some.
    queries = padded.where("asks").select(*[F.col(c).alias(f"query_{c}") for c in ("row", "id", "x")])
    queries = dealt(queries, "query_block", query_blocks, "block", blocks)
    pair = ["block", "query_block"]
    found = vectors.groupBy(*pair).cogroup(queries.groupBy(*pair)).applyInArrow(
        _search(count), "query bigint, query_id bigint, id bigint, score bigint")
    by_score = Window.partitionBy("query").orderBy(F.desc("score"), F.asc_nulls_last("id"))
    return (found.withColumn("rank", F.row_number().over(by_score)).where(F.col("rank") <= count)
            .select("query_id", "rank", F.col("id").alias(key), "score"))


def closest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five best matches of every fiftieth embedding among all others."""
    return best_matches(spark.read.parquet(f"{data_dir}/embeddings.parquet"), F.expr("vec_id % 50 = 0"))
