"""Whitening of embeddings: their principal components by a block Jacobi-Davidson method.

The covariance matrix is never formed. Spark multiplies it with a few vectors at a
time: every task centres its rows and adds up its share of the product. The small
search space and the recurrences of the inner solver live on the driver.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wellpath.llm.components import stored
from wellpath.llm.vectors import is_finite, matrix, scaled

SCALE, OFFSET = 64, 1_000_000
COMPONENTS = 16
# Residuals count as zero below this share of the largest eigenvalue: rounding leaves as much.
PRECISION = 2.0 ** -44
INNER_STEPS = 6
# Rows multiplied at once; shorter sums also lose less to rounding.
TILE = 1024


def summed(rows: DataFrame, part: Callable[[np.ndarray], np.ndarray], kind: str = "double"
           ) -> np.ndarray:
    """Add up ``part`` of the matrix of all vectors, tile by tile, across all tasks.

    Its result has a fixed size, so each task sends that many numbers.
    """
    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = None
        for batch in batches:
            x = matrix(batch.column(0))
            for k in range(0, len(x), TILE):
                one = np.ravel(part(x[k:k + TILE]))
                total = one if total is None else total + one
        if total is not None:
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.arange(len(total), dtype=np.int32)), pa.array(total)],
                names=["cell", "value"])

    cells = (rows.mapInArrow(add, f"cell int, value {kind}")
             .groupBy("cell").agg(F.sum("value").alias("value")).collect())
    return np.array([r.value for r in sorted(cells)])


def minres(apply: Callable[[np.ndarray], np.ndarray], right: np.ndarray, steps: int) -> np.ndarray:
    """Solve symmetric systems, one per column, by ``steps`` rounds of minimal residuals.

    ``apply`` multiplies all columns at once, each with its own system's matrix.
    """
    tiny = np.finfo(float).tiny
    beta = np.linalg.norm(right, axis=0)
    v, v_old = right / np.maximum(beta, tiny), np.zeros_like(right)
    w, w_old, x = np.zeros_like(right), np.zeros_like(right), np.zeros_like(right)
    cos, sin, diagonal, above, left = -np.ones_like(beta), 0.0, 0.0, 0.0, beta
    link = np.zeros_like(beta)
    for _ in range(steps):
        y = apply(v) - link * v_old
        alpha = np.sum(v * y, axis=0)
        y -= alpha * v
        link = np.linalg.norm(y, axis=0)
        first, second, corner = above, cos * diagonal + sin * alpha, sin * diagonal - cos * alpha
        above, diagonal = sin * link, -cos * link
        length = np.maximum(np.hypot(corner, link), tiny)
        cos, sin = corner / length, link / length
        w, w_old = (v - first * w_old - second * w) / length, w
        x += cos * left * w
        left = sin * left
        v, v_old = y / np.maximum(link, tiny), v
    return x


def _orthonormal(new: np.ndarray, *bases: np.ndarray) -> np.ndarray:
    """Directions of ``new`` outside the bases; those that add nothing are left out."""
    lengths = np.linalg.norm(new, axis=0)
    new = new[:, lengths > 0] / lengths[lengths > 0]
    for _ in range(2):
        for basis in bases:
            new = new - basis @ (basis.T @ new)
        left, sizes, _ = np.linalg.svd(new, full_matrices=False)
        new = left[:, sizes > 1e-10]
    return new


def leading_eigenpairs(product: Callable[[np.ndarray], np.ndarray], dims: int, count: int
                       ) -> tuple[np.ndarray, np.ndarray]:
    """The ``count`` largest eigenvalues, falling, and unit eigenvectors of a symmetric matrix.

    ``product`` multiplies the matrix with the columns it gets. Each round takes
    the best approximations in the search space (Rayleigh-Ritz), locks those whose
    residual has vanished, and widens the space by the solutions of the others'
    correction equations, projected away from everything already found. It ends
    when every residual has vanished, or when the space is whole.
    """
    width = min(dims, 2 * count)
    locked, values = np.zeros((dims, 0)), np.zeros(0)
    basis = new = _orthonormal(np.random.default_rng(1).normal(size=(dims, width)))
    images = product(basis)
    while True:
        theta, turn = np.linalg.eigh((basis.T @ images + images.T @ basis) / 2)
        theta, turn = theta[::-1], turn[:, ::-1]
        basis, images = basis @ turn, images @ turn
        wanted = min(count - len(values), len(theta))
        residual = images[:, :wanted] - basis[:, :wanted] * theta[:wanted]
        largest = max(np.abs(theta).max(), *values, 0.0)
        found = np.linalg.norm(residual, axis=0) <= PRECISION * largest
        if found.all() or not new.shape[1]:
            values = np.append(values, theta[:wanted])
            locked = np.hstack([locked, basis[:, :wanted]])
            order = np.argsort(-values, kind="stable")
            return values[order], locked[:, order]
        # A pair is locked only when all larger ones are: a later one may still move up.
        done = int(np.argmin(found))
        values = np.append(values, theta[:done])
        locked = np.hstack([locked, basis[:, :done]])
        residual, shifts = residual[:, done:], theta[done:wanted]
        active = basis[:, done:wanted]
        if basis.shape[1] + wanted > max(4 * count, 2 * width) and basis.shape[1] > width:
            basis, images = basis[:, :width], images[:, :width]
        basis, images = basis[:, done:], images[:, done:]

        def outside(t: np.ndarray) -> np.ndarray:
            for q in (locked, active):
                t = t - q @ (q.T @ t)
            return t

        step = minres(lambda t: outside(product(t) - t * shifts), -outside(residual), INNER_STEPS)
        new = _orthonormal(step, locked, basis)
        if new.shape[1]:
            basis, images = np.hstack([basis, new]), np.hstack([images, product(new)])


def whiten(rows: DataFrame, key: str = "vec_id", vector: str = "embedding",
           components: int = COMPONENTS) -> DataFrame:
    """Project vectors on their principal components, scaled to unit variance.

    A component c of a vector counts as x = floor(64 * c) + 1,000,000. Means and
    covariance are those of the distinct x vectors, so copies have no weight; n is
    their number and S their sum. One row per vector and principal component:
    the key, ``component`` (from 1, by falling variance; at most the vectors'
    length), ``n``, ``deviation`` (the exact sum of (n * x - S)^2; NULL beyond 64
    bits), ``whitened``, ``explained`` (the component's share of the variance)
    and ``identity_error`` (how far the whitened covariance is from the identity).

    Vectors that are NULL or hold NULL, NaN or infinite components have no rows.
    Shorter vectors end in zeros; if all are empty, there are no rows. Along a component without variance ``whitened``
    is NULL. Repeated or NULL keys are kept; other columns are ignored.
    """
    usable = rows.where(is_finite(vector)).select(key, vector)
    dims = usable.agg(F.max(F.size(vector))).first()[0] or 0
    x = F.concat(scaled(vector, SCALE, OFFSET),
                 F.array_repeat(F.lit(OFFSET).cast("bigint"), F.lit(dims) - F.size(vector)))
    usable = usable.select(F.col(key).alias("key"), x.alias("x"))
    schema = (f"`{key}` {rows.schema[key].dataType.simpleString()}, component int, n bigint, "
              "deviation bigint, whitened double, explained double, identity_error double")
    if not dims:
        return rows.sparkSession.createDataFrame([], schema)
    fit = stored(usable.select("x").distinct(), "fit-vectors")

    *total, n = (int(v) for v in summed(fit, lambda x: np.append(x.sum(0), len(x)), "bigint"))
    total = np.array(total)
    whole, rest = total // n, total % n / n

    def centred(x: np.ndarray) -> np.ndarray:
        return (x - whole) - rest

    def product(q: np.ndarray) -> np.ndarray:
        return summed(fit, lambda x: centred(x).T @ (centred(x) @ q)).reshape(dims, -1) / n

    variance = summed(fit, lambda x: np.sum(centred(x) ** 2))[0] / n
    values, vectors = leading_eigenpairs(product, dims, min(components, dims))
    real = values > PRECISION * max(values[0], 0)
    scale = np.where(real, 1 / np.sqrt(np.where(real, values, 1)), np.nan)
    shares = values * real / (variance or 1)
    whitening = vectors * scale
    error = 0.0
    if real.any():
        part = whitening[:, real]
        error = float(np.abs(part.T @ product(part) - np.eye(real.sum())).max())
    names = [key, "component", "n", "deviation", "whitened", "explained", "identity_error"]

    def project(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            x, k = matrix(batch.column(1)), len(values)
            far = n * x - total
            exact = pa.array(np.sum(far * far, axis=1),
                             mask=np.sum(far.astype(float) ** 2, axis=1) >= 2.0 ** 63)
            row = pa.array(np.repeat(np.arange(len(x)), k))
            size = len(row)
            yield pa.RecordBatch.from_arrays([
                batch.column(0).take(row), pa.array(np.tile(np.arange(1, k + 1, dtype=np.int32), len(x))),
                pa.array(np.full(size, n)), exact.take(row),
                pa.array(np.ravel(centred(x) @ whitening), from_pandas=True),
                pa.array(np.tile(shares, len(x))), pa.array(np.full(size, error))], names=names)

    return usable.mapInArrow(project, schema)


def whitened_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every embedding on the 16 principal components of the whole table."""
    return whiten(spark.read.parquet(f"{data_dir}/embeddings.parquet"))
