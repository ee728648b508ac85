"""Benchmark decontamination by latent semantic retrieval.

Passages of the corpus and benchmark items are compared in a latent space: a
randomised singular value decomposition of the TF-IDF matrix of all passages,
over the words that occur in the benchmark. Passages close to an item are
candidates; a longest common subsequence with the item's words, and its answer
if it has one, decide. Rewording that keeps most words in order is caught too.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wellpath.llm.components import stored
from wellpath.llm.textblocks import TextBlock, text_blocks

# Items searched for together; more items take further passes over the corpus.
ITEMS_AT_ONCE = 5_000
# Words of a passage; a new passage starts every half of that.
PASSAGE = 32
RANK = 96
SPARE = 32
SEED = 11
LEAST_COSINE = 0.6
# Words more frequent than this in the corpus that also occur in over 5% of the
# items say little about a passage's subject.
MOST_FREQUENT = 0.0005
MOST_ITEMS = 0.05
# Share of an item's words that a passage must have in the same order.
LEAST_SHARE = 0.6
COPIES = 100.0


class Items(NamedTuple):
    """Benchmark items as word numbers; 0 is any word that no item has."""

    ids: list[int]
    vocabulary: np.ndarray
    words: list[np.ndarray]
    answers: list[np.ndarray]


def _word_hashes(texts: list[str | None]) -> list[np.ndarray]:
    data = [(text or "").encode() for text in texts]
    block = TextBlock(np.frombuffer(b"".join(data), np.uint8),
                      np.cumsum([0, *map(len, data)]), lower=True)
    starts, ends, rows = block.words()
    return np.split(block.hashes(starts, ends), np.searchsorted(rows, np.arange(1, len(texts))))


def _read_items(items: DataFrame) -> Items:
    rows = items.collect()
    words = _word_hashes([row["text"] for row in rows])
    answers = _word_hashes([row["answer"] for row in rows])
    vocabulary = np.unique(np.concatenate([*words, *answers]))
    number = [[np.searchsorted(vocabulary, x) + 1 for x in group] for group in (words, answers)]
    return Items([row["id"] for row in rows], vocabulary, *number)


def word_numbers(docs: DataFrame, vocabulary: np.ndarray) -> DataFrame:
    """(id, words): every document's words as 32-bit numbers in the vocabulary, else 0."""
    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, block in text_blocks(batch.column(1), lower=True):
                starts, ends, rows = block.words()
                hashed = block.hashes(starts, ends)
                at = np.minimum(np.searchsorted(vocabulary, hashed), len(vocabulary) - 1)
                numbers = np.where(vocabulary[at] == hashed, at + 1, 0).astype("<i4")
                cuts = np.searchsorted(rows, np.arange(len(block) + 1)).astype(np.int32) * 4
                words = pa.Array.from_buffers(pa.binary(), len(block), [
                    None, pa.py_buffer(cuts.tobytes()), pa.py_buffer(numbers.tobytes())])
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(row, len(block)), words], names=["id", "words"])

    return docs.mapInArrow(read, "id bigint, words binary")


def _passages(batch: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """All words of a batch, and the row and first word of every half passage."""
    column = batch["words"]
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, np.int32)[column.offset:column.offset + len(column) + 1] // 4
    words = (np.frombuffer(data, "<i4")[offsets[0]:offsets[-1]] if data is not None
             else np.zeros(0, np.int32))
    offsets = offsets - offsets[0]
    count = -(-np.diff(offsets) // (PASSAGE // 2))
    rows = np.repeat(np.arange(len(column)), count)
    order = np.arange(len(rows)) - np.repeat(np.cumsum(count) - count, count)
    return words, rows, offsets[rows] + order * (PASSAGE // 2)


class Telling(NamedTuple):
    """The words of some half passages that have a row in a table."""

    words: np.ndarray
    passage: np.ndarray

    def sums(self, table: np.ndarray, passages: int) -> np.ndarray:
        """The sum of the words' table rows in every half passage."""
        total = np.zeros((passages, table.shape[1]), np.float32)
        if len(self.words):
            first = np.flatnonzero(np.append(True, self.passage[1:] != self.passage[:-1]))
            total[self.passage[first]] = np.add.reduceat(table[self.words], first, axis=0)
        return total


def _telling(useful: np.ndarray, words: np.ndarray, starts: np.ndarray) -> Telling:
    places = np.flatnonzero(useful[words])
    return Telling(words[places], np.searchsorted(starts, places, side="right") - 1)


def _halves(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
    """Parts of batches with bounded memory: the batch, words, rows and starts."""
    for batch in batches:
        for first in range(0, batch.num_rows, 256):
            part = batch.slice(first, 256)
            words, rows, starts = _passages(part)
            if len(words):
                yield part, words, rows, starts


def _total(blocks: DataFrame, shape: tuple[int, int]) -> np.ndarray:
    """Add up matrices sent as (row, values), each row on its own, and fetch the sum."""
    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total: dict[int, np.ndarray] = {}
        for batch in batches:
            for row, values in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                values = np.frombuffer(values, np.float32)
                total[row] = total[row] + values if row in total else values
        if total:
            yield pa.RecordBatch.from_arrays(
                [pa.array(total, pa.int32()), pa.array([v.tobytes() for v in total.values()])],
                names=["row", "values"])

    result = np.zeros(shape)
    for row in blocks.repartition("row").mapInArrow(add, "row int, values binary").collect():
        result[row["row"]] = np.frombuffer(row["values"], np.float32)
    return result


def _sketch(words: DataFrame, table: np.ndarray) -> np.ndarray:
    """A'A x table / idf over all half passages A, for word weights in ``table``."""
    def multiply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total, useful = np.zeros(table.shape, np.float32), table.any(axis=1)
        for _, numbers, _, starts in _halves(batches):
            some = _telling(useful, numbers, starts)
            near = some.sums(table, len(starts))
            if len(some.words):
                order = np.argsort(some.words, kind="stable")
                kinds, first = np.unique(some.words[order], return_index=True)
                total[kinds] += np.add.reduceat(near[some.passage[order]], first, axis=0)
        rows = np.flatnonzero(total.any(axis=1))
        if len(rows):
            yield pa.RecordBatch.from_arrays(
                [pa.array(rows, pa.int32()), pa.array([total[row].tobytes() for row in rows])],
                names=["row", "values"])

    return _total(words.select("words").mapInArrow(multiply, "row int, values binary"), table.shape)


def _word_weights(words: DataFrame, items: Items) -> np.ndarray:
    """Inverse frequency of each telling word over the whole corpus; 0 for others."""
    size = len(items.vocabulary) + 1

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(size, np.int64)
        for _, numbers, _, _ in _halves(batches):
            total += np.bincount(numbers, minlength=size)
        rows = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(rows, pa.int32()), pa.array(total[rows])],
                                         names=["word", "seen"])

    seen = np.zeros(size)
    for word, total in (words.select("words").mapInArrow(count, "word int, seen bigint")
                        .groupBy("word").agg(F.sum("seen")).collect()):
        seen[word] = total
    weights = np.log((1 + seen.sum()) / (1 + seen))
    used = np.bincount(np.concatenate([np.unique(x) for x in items.words]), minlength=size)
    weights[(seen > MOST_FREQUENT * seen.sum()) & (used > max(2, MOST_ITEMS * len(items.words)))] = 0
    weights[0] = 0
    return weights


def latent_words(words: DataFrame, items: Items) -> np.ndarray:
    """Each vocabulary word's place in the latent space, times its weight.

    One pass multiplies the passages' matrix with random directions; from that
    product the leading singular directions follow. The items themselves count
    as passages too, so that the space has room for each of them.
    """
    size = len(items.vocabulary) + 1
    weights = _word_weights(words, items)
    random = np.random.default_rng(SEED).normal(size=(size, RANK + SPARE)) / np.sqrt(size)
    table = (weights[:, None] * random).astype(np.float32)
    product = weights[:, None] * _sketch(words, table)
    own = np.zeros((len(items.words), size))
    for row, numbers in zip(own, items.words):
        np.add.at(row, numbers, weights[numbers])
    product += COPIES * own.T @ (own @ random)
    # The matrix is symmetric, so its product with known directions tells its
    # leading ones (Nystroem).
    shift = 1e-6 * np.linalg.norm(product)
    core = random.T @ product + shift * random.T @ random
    values, vectors = np.linalg.eigh((core + core.T) / 2)
    keep = values > 1e-9 * max(values.max(), 1e-30)
    basis = (product + shift * random) @ (vectors[:, keep] / np.sqrt(values[keep]))
    left, _, _ = np.linalg.svd(basis, full_matrices=False)
    return (weights[:, None] * left[:, :RANK]).astype(np.float32)


def common_subsequence(one: np.ndarray, other: np.ndarray) -> int:
    """Length of the longest common subsequence, with one bit per word of ``one``."""
    places: dict[int, int] = {}
    for k, word in enumerate(one.tolist()):
        places[word] = places.get(word, 0) | 1 << k
    full = (1 << len(one)) - 1
    rest = full
    for word in other.tolist():
        hit = rest & places.get(word, 0)
        if hit:
            rest = ((rest + hit) | (rest - hit)) & full
    return len(one) - rest.bit_count()


def _unit(rows: np.ndarray) -> np.ndarray:
    return rows / np.maximum(np.linalg.norm(rows, axis=1, keepdims=True), 1e-9)


def _search(words: DataFrame, items: Items, latent: np.ndarray) -> DataFrame:
    """(id, item, share, word): the items found in each document, and where."""
    targets = _unit(np.stack([latent[x].sum(axis=0) for x in items.words]))
    lengths = np.array([len(x) for x in items.words])

    def hopeful(numbers: np.ndarray, starts: np.ndarray, item: int) -> np.ndarray:
        """Whether enough of the item's words lie around each start, in any order."""
        around = starts[:, None] + np.arange(-lengths[item], PASSAGE + lengths[item])
        near = numbers[np.clip(around, 0, len(numbers) - 1)]
        # Number the item's words from 1 and mark those seen around each start.
        own, times = np.unique(items.words[item], return_counts=True)
        number = np.zeros(len(latent), np.int64)
        number[own] = np.arange(1, len(own) + 1)
        seen = np.zeros((len(starts), len(own) + 1), bool)
        seen[np.arange(len(starts))[:, None], number[near]] = True
        return seen[:, 1:] @ times >= LEAST_SHARE * lengths[item]

    def check(numbers: np.ndarray, item: int, start: int, first: int, last: int) -> float:
        """Share of the item's words found in order around a passage."""
        reach = lengths[item]
        near = numbers[max(first, start - reach):min(last, start + PASSAGE + reach)]
        answer = items.answers[item]
        if common_subsequence(answer, near[np.isin(near, answer)]) < len(answer):
            return 0.0
        return common_subsequence(items.words[item], near) / max(reach, 1)

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        useful = latent.any(axis=1)
        for part, numbers, rows, starts in _halves(batches):
            halves = _telling(useful, numbers, starts).sums(latent, len(starts))
            pairs = halves.copy()
            same = np.flatnonzero(rows[1:] == rows[:-1])
            pairs[same] += halves[same + 1]
            some = np.flatnonzero(pairs.any(axis=1))
            item, passage = np.nonzero(targets @ _unit(pairs[some]).T >= LEAST_COSINE)
            passage = some[passage]
            keep = np.zeros(len(item), bool)
            cuts = np.searchsorted(item, np.arange(len(lengths) + 1))
            for one in np.unique(item):
                a, b = cuts[one], cuts[one + 1]
                keep[a:b] = hopeful(numbers, starts[passage[a:b]], one)
            passage, item = passage[keep], item[keep]
            bounds = np.searchsorted(rows, np.arange(part.num_rows + 1))
            edges = np.append(starts, len(numbers))[bounds]
            best: dict[tuple[int, int], tuple[float, int]] = {}
            for k, one in zip(passage.tolist(), item.tolist()):
                row = int(rows[k])
                if best.get((row, one), (0.0,))[0] < 1:
                    share = check(numbers, one, int(starts[k]), int(edges[row]), int(edges[row + 1]))
                    if share >= LEAST_SHARE and share > best.get((row, one), (0.0,))[0]:
                        best[row, one] = share, int(starts[k] - edges[row])
            if best:
                found, (shares, places) = list(best), zip(*best.values())
                yield pa.RecordBatch.from_arrays(
                    [part["id"].take(pa.array([row for row, _ in found])),
                     pa.array([items.ids[one] for _, one in found], pa.int64()),
                     pa.array(shares), pa.array(places, pa.int64())],
                    names=["id", "item", "share", "word"])

    return words.mapInArrow(search, "id bigint, item bigint, share double, word bigint")


def leaked_items(docs: DataFrame, benchmark: DataFrame, key: str = "doc_id",
                 text: str = "text", item_key: str = "item_id",
                 answer: str | None = None) -> DataFrame:
    """Documents that contain benchmark items, verbatim or slightly reworded.

    One row per document and item: the key, the item's key, ``share`` (of the
    item's words found in order, 0.6 or more) and ``word``, the passage's first
    word. If ``answer`` names a column of the benchmark, the answer's words must
    lie in the passage as well. Words are lower-cased (A-Z) and end at ASCII
    white space. NULL or empty texts and items match nothing. Items are searched
    5,000 at a time, each time over all documents. Rows with a repeated or NULL
    key are searched like others; other columns are ignored.
    """
    docs = docs.select(F.col(key).cast("bigint").alias("id"), F.col(text).alias("text"))
    none = F.lit(None).cast("string")
    items = (benchmark.where(F.col("text").rlike(r"[^\x20\x09-\x0D]"))
             .select(F.col(item_key).cast("bigint").alias("id"), "text",
                     (F.col(answer) if answer else none).alias("answer")))
    parts = -(-items.count() // ITEMS_AT_ONCE)
    found = docs.sparkSession.range(0).selectExpr(
        "id", "id AS item", "CAST(id AS double) AS share", "id AS word")
    for part in range(parts):
        some = _read_items(items.where(F.pmod(F.xxhash64("id", "text"), F.lit(parts)) == part))
        words = stored(word_numbers(docs, some.vocabulary), "words")
        found = found.unionByName(_search(words, some, latent_words(words, some)))
    return found.select(F.col("id").alias(key), F.col("item").alias(item_key), "share", "word")


def contaminated_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document that contains an item of the benchmark, with the items."""
    return leaked_items(spark.read.parquet(f"{data_dir}/documents.parquet"),
                        spark.read.parquet(f"{data_dir}/benchmark.parquet"))
