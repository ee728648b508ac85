"""Removal of long byte strings that occur more than once in a corpus.

Windows of a fixed length are compared without a global suffix array:

1. every window is owned by an anchor, the lowest-hashed 200-byte string in it.
   Equal windows have equal anchors, so windows of anchors seen once are unique;
2. the windows that one anchor owns form a segment. Equal segments are counted,
   not compared again;
3. the different segments of an anchor meet in a task, which builds the part of
   their suffix array where neighbours share a whole window, with common-prefix
   lengths. A stack scan over it walks the tree of common-prefix intervals and
   keeps those whose occurrences differ in the byte before them: the maximal
   repeats, each with all of its occurrences.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wellpath.llm.components import stored
from wellpath.llm.textblocks import TextBlock, mix, sorted_groups, text_blocks

LENGTH = 400
# Bytes of one part of an anchor's segments; a task compares two parts.
PART_BYTES = 1_500_000
SEND_ROWS = 10_000


class Repeat(NamedTuple):
    """A maximal repeat: its length and the position of every occurrence."""

    length: int
    positions: np.ndarray


def _sliding_lowest(values: np.ndarray, width: int) -> np.ndarray:
    """Index of the lowest hash (the first of equals) in each window of ``width``."""
    size = len(values) - width + 1
    bits = np.uint64(len(values).bit_length())
    # The low bits give way to the position, which also settles ties.
    ranked = (values >> bits << bits) | np.arange(len(values), dtype=np.uint64)
    pad = np.full(-len(values) % width, np.iinfo(np.uint64).max, np.uint64)
    blocks = np.append(ranked, pad).reshape(-1, width)
    head = np.minimum.accumulate(blocks, axis=1).ravel()
    tail = np.minimum.accumulate(blocks[:, ::-1], axis=1)[:, ::-1].ravel()
    lowest = np.minimum(tail[:size], head[width - 1:width - 1 + size])
    return (lowest & ((np.uint64(1) << bits) - np.uint64(1))).astype(np.int64)


def _segments(docs: DataFrame, length: int) -> DataFrame:
    """(anchor, digest, id, start, windows): runs of windows with the same anchor."""
    width = length // 2

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = batch.column(0).to_numpy(zero_copy_only=False)
            for row, block in text_blocks(batch.column(1)):
                if len(block.data) < length:
                    continue
                at = np.arange(len(block.data) - width + 1)
                hashed = block.hashes(at, at + width)
                anchor = _sliding_lowest(hashed, length - width + 1)
                starts = np.arange(len(anchor))
                rows = np.searchsorted(block.offsets, starts, side="right") - 1
                whole = starts + length <= block.offsets[rows + 1]
                starts, anchor, rows = starts[whole], anchor[whole], rows[whole]
                if not len(starts):
                    continue
                new = np.flatnonzero((np.diff(anchor) != 0) | (np.diff(rows) != 0)) + 1
                new = np.concatenate([[0], new])
                count = np.diff(np.append(new, len(starts)))
                first = starts[new]
                digest = block.hashes(first, first + count + length - 1)
                lead = (anchor[new] - first).astype(np.uint64)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(hashed[anchor[new]].view(np.int64)),
                     pa.array((digest + lead).view(np.int64)),
                     pa.array(ids[row + rows[new]], pa.int64()),
                     pa.array(first - block.offsets[rows[new]], pa.int64()),
                     pa.array(count, pa.int64())],
                    names=["anchor", "digest", "id", "start", "windows"])

    return docs.mapInArrow(
        read, "anchor bigint, digest bigint, id bigint, start bigint, windows bigint")


def common_prefixes(data: np.ndarray, limits: np.ndarray, a: np.ndarray,
                    b: np.ndarray, known: int) -> np.ndarray:
    """Common prefix lengths of suffix pairs that agree on ``known`` bytes.

    A suffix ends at its entry in ``limits``.
    """
    room = np.minimum(limits[a] - a, limits[b] - b)
    found = np.minimum(room, known)
    going = np.flatnonzero(found < room)
    while len(going):
        going = going[data[a[going] + found[going]] == data[b[going] + found[going]]]
        found[going] += 1
        going = going[found[going] < room[going]]
    return found


def maximal_repeats(block: TextBlock, windows: np.ndarray, group: np.ndarray,
                    length: int) -> Iterator[Repeat]:
    """Maximal repeats of at least ``length`` bytes inside each group of segments.

    The block's texts are the segments; the first ``windows`` suffixes of each
    take part. A repeat is maximal if its occurrences are preceded by different
    bytes (or one starts a segment) and no longer string occurs as often.
    """
    segment = np.repeat(np.arange(len(block)), np.diff(block.offsets))
    limits = block.offsets[1:][segment]
    order = np.flatnonzero(np.arange(len(segment)) < (block.offsets[:-1] + windows)[segment])
    # Suffixes that share their first bytes become neighbours; only these can repeat.
    lead = mix(block.hashes(order, order + length) + group[segment[order]].astype(np.uint64))
    rank = np.argsort(lead)
    order, lead = order[rank], lead[rank]
    together = lead[1:] == lead[:-1]
    shared = np.append(together, False) | np.insert(together, 0, False)
    order, lead = order[shared], lead[shared]
    if not len(order):
        return
    # The byte before a suffix; a segment's first suffix counts as unlike any other.
    before = np.where(np.isin(order, block.offsets), 256 + np.arange(len(order)),
                      block.data[order - 1].astype(np.int64))
    cuts = np.concatenate([[0], np.flatnonzero(lead[1:] != lead[:-1]) + 1, [len(order)]])
    differ = np.append(before[1:] != before[:-1], False)
    differ[cuts[1:] - 1] = False
    # Neighbours that all follow the same byte lie inside a longer repeat.
    varied = np.add.reduceat(differ, cuts[:-1], dtype=np.int64) > 0
    first, last = cuts[:-1][varied], cuts[1:][varied]
    text = block.data.tobytes()
    for a, b in zip(first[last - first > 2], last[last - first > 2]):
        rank = sorted(range(a, b), key=lambda k: text[order[k] + length:limits[order[k]]])
        order[a:b], before[a:b] = order[rank], before[rank]
    prefix = _within(block.data, limits, order, cuts, length)
    changes = np.concatenate([[0], np.cumsum(before[1:] != before[:-1])])
    for a, b in zip(first.tolist(), last.tolist()):
        yield from _prefix_intervals(order, prefix, changes, a, b)


def _within(data: np.ndarray, limits: np.ndarray, order: np.ndarray, cuts: np.ndarray,
            length: int) -> np.ndarray:
    """Common prefixes of neighbours; 0 between suffixes that share no first bytes."""
    inside = np.ones(len(order) - 1, dtype=bool)
    inside[cuts[1:-1] - 1] = False
    prefix = np.zeros(len(order) - 1, np.int64)
    prefix[inside] = common_prefixes(data, limits, order[:-1][inside], order[1:][inside], length)
    return prefix


def _prefix_intervals(order: np.ndarray, prefix: np.ndarray, changes: np.ndarray,
                      first: int, last: int) -> Iterator[Repeat]:
    """Stack scan of one stretch: its common-prefix intervals with varied left bytes."""
    stack: list[tuple[int, int]] = []
    for at in range(first, last):
        depth = int(prefix[at]) if at < last - 1 else 0
        left = at
        while stack and stack[-1][0] > depth:
            size, left = stack.pop()
            if changes[at] > changes[left]:
                yield Repeat(size, order[left:at + 1])
        if depth and (not stack or stack[-1][0] < depth):
            stack.append((depth, left))


def _union(begin: np.ndarray, end: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Merge overlapping spans."""
    order = np.argsort(begin, kind="stable")
    begin, end = begin[order], np.maximum.accumulate(end[order])
    new = np.append(True, begin[1:] >= end[:-1])
    return begin[new], end[np.append(new[1:], True)]


def _compare(parts: DataFrame, length: int) -> DataFrame:
    """(id, start, end) of every occurrence of a maximal repeat in a task's segments."""
    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in sorted_groups(batches, ["task"]):
            tasks = table["task"].to_numpy()
            sizes = pc.binary_length(table["bytes"]).to_numpy().astype(np.int64)
            cuts = np.concatenate([[0], np.flatnonzero(np.diff(tasks)) + 1, [len(tasks)]])
            first = 0
            while first < len(cuts) - 1:
                # Several small groups share one suffix array, each with its own number.
                last = first + 1
                while (last < len(cuts) - 1
                       and sizes[cuts[first]:cuts[last + 1]].sum() <= PART_BYTES):
                    last += 1
                some = table.slice(cuts[first], cuts[last] - cuts[first])
                here = sizes[cuts[first]:cuts[last]]
                first = last
                data = np.frombuffer(b"".join(some["bytes"].to_pylist()), np.uint8)
                block = TextBlock(data, np.concatenate([[0], np.cumsum(here)]))
                group = np.cumsum(np.append(0, np.diff(some["task"].to_numpy()) != 0))
                found = [(r.positions, r.positions + r.length)
                         for r in maximal_repeats(block, here - length + 1, group, length)]
                if not found:
                    continue
                begin, end = _union(*(np.concatenate(x) for x in zip(*found)))
                row = np.searchsorted(block.offsets, begin, side="right") - 1
                shift = some["start"].to_numpy()[row] - block.offsets[row]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(some["id"].to_numpy()[row], pa.int64()),
                     pa.array(begin + shift, pa.int64()), pa.array(end + shift, pa.int64())],
                    names=["id", "start", "end"])

    return parts.mapInArrow(compare, "id bigint, start bigint, end bigint")


def _batch(rows: list[tuple], types: list[pa.DataType], names: list[str]) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), types)],
                                      names=names)


def _cut_segments(docs: DataFrame, wanted: DataFrame, length: int) -> DataFrame:
    """Add the bytes of the wanted segments: (anchor, id, start, bytes)."""
    names = ["anchor", "id", "start", "bytes"]
    types = [pa.int64(), pa.int64(), pa.int64(), pa.binary()]

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows: list[tuple] = []
        for batch in batches:
            for text, runs in zip(batch.column(1), batch.column(2)):
                data = text.as_py().encode()
                for anchor, key, start, windows in map(dict.values, runs.as_py()):
                    rows.append((anchor, key, start, data[start:start + windows + length - 1]))
                if len(rows) > SEND_ROWS:
                    yield _batch(rows, types, names)
                    rows = []
        if rows:
            yield _batch(rows, types, names)

    runs = wanted.groupBy("id").agg(
        F.collect_list(F.struct("anchor", "id", "start", "windows")).alias("runs"))
    return docs.join(runs, "id").select("id", "text", "runs").mapInArrow(
        cut, "anchor bigint, id bigint, start bigint, bytes binary")


def repeated_spans(docs: DataFrame, length: int = LENGTH) -> DataFrame:
    """(id, start, end) byte spans that together cover all repeated windows.

    ``docs`` has a unique bigint ``id`` and a ``text``. Spans of a document may
    overlap and touch.
    """
    segments = stored(_segments(docs, length), "segments")
    busy = segments.groupBy("anchor").agg(F.count("*").alias("seen")).where("seen > 1")
    segments = stored(segments.join(busy.select("anchor"), "anchor"), "segments")
    equal = ["anchor", "digest"]
    classes = segments.groupBy(*equal).agg(
        F.count("*").alias("copies"), F.min(F.struct("id", "start", "windows")).alias("one"))
    # Segments that occur twice are repeated as a whole.
    copied = (segments.join(classes.where("copies > 1").select(*equal), equal)
              .select("id", "start", (F.col("start") + F.col("windows") + length - 1).alias("end")))
    several = (classes.groupBy("anchor").agg(
        F.count("*").alias("kinds"), F.sum(F.col("one.windows") + length - 1).alias("bytes"))
        .where("kinds > 1"))
    wanted = classes.join(several.select("anchor"), "anchor").select("anchor", "one.*")
    cut = stored(_cut_segments(docs, wanted, length), "candidates")
    # An anchor with very many different segments is cut into parts; every two meet.
    zero = F.lit(0).cast("bigint")
    parts = (cut.join(several.select("anchor", F.ceil(F.col("bytes") / PART_BYTES).alias("parts")),
                      "anchor")
             .withColumn("part", F.pmod(F.xxhash64("id", "start"), F.col("parts")))
             .withColumn("other", F.explode(F.sequence(zero, F.col("parts") - 1)))
             .where("parts = 1 or part != other")
             .withColumn("task", F.xxhash64("anchor", F.least("part", "other"),
                                            F.greatest("part", "other")))
             .select("task", "id", "start", "bytes")
             .repartition("task").sortWithinPartitions("task"))
    return copied.unionByName(_compare(parts, length))


def remove_repeats(docs: DataFrame, key: str = "doc_id", text: str = "text",
                   length: int = LENGTH) -> DataFrame:
    """Remove every byte covered by a ``length``-byte string that occurs elsewhere.

    Texts count as UTF-8 bytes; occurrences may lie in the same document and may
    overlap, and all are judged on the input. No copy is kept. One row per input
    row: the key, ``n_bytes``, ``n_removed``, ``n_spans`` (maximal removed runs)
    and ``kept``, the remaining bytes joined. A NULL text is empty; texts under
    ``length`` bytes stay whole. Keys must be unique for exact spans: rows that
    repeat a key share the spans found for it, cut to each text, and rows with a
    NULL key stay whole. Other columns are ignored.
    """
    docs = docs.select(F.col(key).cast("bigint").alias("id"),
                       F.coalesce(text, F.lit("")).alias("text"))
    spans = repeated_spans(docs.where("id is not null"), length)
    spans = spans.groupBy("id").agg(F.sort_array(F.collect_set(F.struct("start", "end")))
                                    .alias("spans"))

    def remove(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts, spans = batch.column(1), batch.column(2)
            sizes, removed, runs, kept = [], [], [], []
            for row in range(batch.num_rows):
                data = texts[row].as_py().encode()
                parts, at, count = [], 0, 0
                for span in spans[row].as_py() or ():
                    if span["start"] >= len(data):
                        break
                    if span["start"] > at or not count:
                        parts.append(data[at:span["start"]])
                        count += 1
                    at = max(at, span["end"])
                parts.append(data[at:])
                kept.append(b"".join(parts))
                sizes.append(len(data))
                removed.append(len(data) - len(kept[-1]))
                runs.append(count)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(sizes, pa.int64()), pa.array(removed, pa.int64()),
                 pa.array(runs, pa.int64()), pa.array(kept, pa.binary())],
                names=[key, "n_bytes", "n_removed", "n_spans", "kept"])

    return docs.join(spans, "id", "left").select("id", "text", "spans").mapInArrow(
        remove, f"`{key}` bigint, n_bytes bigint, n_removed bigint, n_spans bigint, kept binary")


def documents_without_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """What is left of every document without its repeated 400-byte strings."""
    kept = remove_repeats(spark.read.parquet(f"{data_dir}/documents.parquet"))
    return kept.select("doc_id", "n_bytes", "n_removed", "n_spans",
                       F.sha2("kept", 256).alias("kept_sha256"))
