"""A kernel classifier of text quality, trained from partition sums.

Random Fourier features turn a few statistics of each text into a space where a
linear model approximates a Gaussian kernel. Each task adds up its part of the
normal equations, so training needs one pass and a result of fixed size; a ridge
solution scores documents, and isotonic regression turns scores into
probabilities.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wellpath.llm.components import stored
from wellpath.llm.textblocks import text_blocks

WAVES = 192
KERNEL_WIDTH = 3.0
RIDGE = 1e-3
SEED = 7
# Every fifth training document is kept back to calibrate the scores.
CALIBRATION_PART = 5
SCORE_BINS = 2000

# Byte classes whose share of a text is a statistic.
BYTE_CLASSES = {
    "upper": range(65, 91), "lower": range(97, 123), "digit": range(48, 58),
    "symbol": b"#*$%&|<>", "exclaim": b"!?", "stop": b".,;:", "quote": b"\"'()[]{}=_/\\+-@~^`",
    "break": b"\n", "other": range(128, 256),
}
STATISTICS = (*BYTE_CLASSES, "words", "word_length", "distinct", "distinct_pairs")


class Model(NamedTuple):
    """All that scoring needs; a few thousand numbers."""

    centre: np.ndarray
    spread: np.ndarray
    weights: np.ndarray
    knots: np.ndarray
    levels: np.ndarray


def text_statistics(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """(key, statistics): shares of byte classes, word counts and their variety."""
    classes = np.zeros((len(BYTE_CLASSES), 256), bool)
    for k, members in enumerate(BYTE_CLASSES.values()):
        classes[k, list(members)] = True

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, block in text_blocks(batch.column(1)):
                size = np.diff(block.offsets)
                columns = []
                for members in classes:
                    sums = np.append(0, np.cumsum(members[block.data]))
                    columns.append(np.diff(sums[block.offsets]) / np.maximum(size, 1))
                _, _, rows = block.words()
                words = np.bincount(rows, minlength=len(block))
                some = np.maximum(words, 1)
                columns += [np.log1p(words), np.log1p(size / some)]
                columns += [np.array([len(x) for x in block.shingles(width)]) / some
                            for width in (1, 2)]
                values = np.stack(columns, axis=1)
                cuts = np.arange(len(block) + 1, dtype=np.int32) * values.shape[1]
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(row, len(block)),
                     pa.ListArray.from_arrays(pa.array(cuts), pa.array(values.ravel()))],
                    names=[key, "statistics"])

    return docs.select(key, text).mapInArrow(measure, f"`{key}` bigint, statistics array<double>")


def _waves(values: np.ndarray, centre: np.ndarray, spread: np.ndarray) -> np.ndarray:
    """Random Fourier features of standardised statistics, and a constant."""
    random = np.random.default_rng(SEED)
    directions = random.normal(0, 1 / KERNEL_WIDTH, (len(centre), WAVES))
    shifts = random.uniform(0, 2 * np.pi, WAVES)
    scaled = np.clip((values - centre) / spread, -8, 8)
    waves = np.cos(scaled @ directions + shifts) * np.sqrt(2 / WAVES)
    return np.column_stack([waves, np.ones(len(values))])


def _matrix(batch: pa.RecordBatch, name: str) -> np.ndarray:
    return np.stack(batch[name].to_numpy(zero_copy_only=False)).reshape(batch.num_rows, -1)


def normal_equations(rows: DataFrame, centre: np.ndarray, spread: np.ndarray) -> np.ndarray:
    """The sum over all rows of [waves, label]' [waves, label].

    ``rows`` has statistics and a label. Every task sends one sum per matrix
    cell, whatever its number of rows.
    """
    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((WAVES + 2, WAVES + 2))
        for batch in batches:
            if batch.num_rows:
                waves = np.column_stack([_waves(_matrix(batch, "statistics"), centre, spread),
                                         batch["label"].to_numpy(zero_copy_only=False)])
                total += waves.T @ waves
        if total.any():
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.arange(total.size), pa.int32()), pa.array(total.ravel())],
                names=["cell", "value"])

    cells = (rows.select("statistics", F.col("label").cast("double"))
             .mapInArrow(add, "cell int, value double")
             .groupBy("cell").agg(F.sum("value").alias("value")).toPandas())
    total = np.zeros((WAVES + 2) ** 2)
    total[cells["cell"]] = cells["value"]
    return total.reshape(WAVES + 2, WAVES + 2)


def isotonic(values: np.ndarray, labels: np.ndarray,
             weights: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Pool neighbours until mean labels rise with the values: (knots, levels)."""
    blocks: list[list[float]] = []
    for value, label, weight in zip(values, labels, weights):
        blocks.append([value * weight, label, weight])
        while len(blocks) > 1 and blocks[-2][1] * blocks[-1][2] >= blocks[-1][1] * blocks[-2][2]:
            last = blocks.pop()
            blocks[-1] = [a + b for a, b in zip(blocks[-1], last)]
    total = np.array(blocks)
    return total[:, 0] / total[:, 2], total[:, 1] / total[:, 2]


def _raw_scores(batch: pa.RecordBatch, model: Model) -> np.ndarray:
    return _waves(_matrix(batch, "statistics"), model.centre, model.spread) @ model.weights


def fit(training: DataFrame, key: str = "doc_id") -> Model | None:
    """Fit ridge scores and their calibration; None without training rows.

    ``training`` has the key, statistics and a label of 0 or 1. All rows count.
    """
    size = len(STATISTICS)
    moments = training.agg(F.count("*"), *[f(F.col("statistics")[k]) for f in
                                           (F.avg, F.stddev_pop) for k in range(size)]).first()
    if not moments[0]:
        return None
    centre, spread = np.array(moments[1:size + 1]), np.array(moments[size + 1:])
    spread = np.where(spread > 1e-9, spread, 1.0)
    back = F.pmod(F.xxhash64(key), F.lit(CALIBRATION_PART)) == 0
    total = normal_equations(training.where(~back), centre, spread)
    squares = total[:-1, :-1] + RIDGE * max(total[-2, -2], 1) * np.eye(WAVES + 1)
    model = Model(centre, spread, np.linalg.solve(squares, total[:-1, -1]), np.zeros(0),
                  np.zeros(0))

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                yield pa.RecordBatch.from_arrays(
                    [pa.array(_raw_scores(batch, model)), batch["label"]], names=["raw", "label"])

    bins = (training.where(back).select("statistics", F.col("label").cast("double"))
            .mapInArrow(score, "raw double, label double")
            .groupBy(F.floor(F.least(F.greatest("raw", F.lit(-1.0)), F.lit(2.0)) * SCORE_BINS)
                     .alias("bin"))
            .agg(F.avg("raw").alias("raw"), F.sum("label").alias("label"),
                 F.count("*").alias("rows")).orderBy("bin").toPandas())
    if not len(bins):
        return model._replace(knots=np.array([0.0, 1.0]), levels=np.array([0.0, 1.0]))
    knots, levels = isotonic(*(bins[c].to_numpy(float) for c in ("raw", "label", "rows")))
    return model._replace(knots=knots, levels=levels)


def quality_scores(docs: DataFrame, labels: DataFrame, learns: Column, key: str = "doc_id",
                   text: str = "text", label: str = "quality") -> DataFrame:
    """Score every document by how likely its quality label is 1.

    Learns from the labels of documents where ``learns`` (a condition on the key)
    holds. Only statistics of the text enter a score. One row per input row: the
    key, ``score`` from 0 to 1 and ``predicted`` (1 from 0.5 on). A NULL text
    counts as empty and gets a score like any other; rows with NULL labels teach
    nothing; without any labels all scores are 0.5. Other columns are ignored.
    """
    measured = stored(text_statistics(docs, key, text), "statistics")
    known = labels.where(F.col(label).isNotNull()).select(key, F.col(label).alias("label"))
    model = fit(measured.where(learns).join(known, key), key)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not batch.num_rows:
                continue
            found = np.full(batch.num_rows, 0.5)
            if model is not None:
                found = np.clip(np.interp(_raw_scores(batch, model), model.knots, model.levels),
                                0, 1)
            yield pa.RecordBatch.from_arrays(
                [batch[key], pa.array(found), pa.array(found >= 0.5).cast(pa.int32())],
                names=[key, "score", "predicted"])

    return measured.mapInArrow(score, f"`{key}` bigint, score double, predicted int")


def held_out(key: str = "doc_id") -> Column:
    """A fixed third of all keys, never used for training."""
    return F.crc32(F.col(key).cast("string").cast("binary")) % 3 == 1


def document_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality scores of all documents, learnt from two thirds of the labels."""
    scores = quality_scores(spark.read.parquet(f"{data_dir}/documents.parquet"),
                            spark.read.parquet(f"{data_dir}/labels.parquet"), ~held_out())
    return scores.select("doc_id", held_out().alias("held_out"), "score", "predicted")
