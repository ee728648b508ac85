"""Harmonic packing of tokenized documents into fixed-length training sequences."""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wellpath.llm.textblocks import text_blocks
from wellpath.llm.tokens import encoder, tokenizer_folder

CAPACITY = 2048
END_ID = 1
# A remainder of at most this share of a sequence is no longer cut.
WHOLE_SHARE = 32

PIECE_SCHEMA = ("{key} bigint, start bigint, length bigint, ids binary, doc_tokens bigint, "
                "sequence_id bigint, offset bigint")


def piece_lengths(tokens: int, capacity: int = CAPACITY) -> list[int]:
    """Cut a document's length into lengths that fill a sequence k at a time.

    Whole sequences come first. A remainder r is cut to floor(capacity / k) for
    the smallest k that fits, which leaves at most r / k of it; a last rest of
    up to capacity / 32 stays whole.
    """
    lengths = [capacity] * (tokens // capacity)
    rest = tokens % capacity
    while rest > capacity // WHOLE_SHARE:
        lengths.append(capacity // -(-capacity // rest))
        rest -= lengths[-1]
    return lengths + [rest] * (rest > 0)


class _Bins:
    """Open sequences of one task, one per length class, and the closed ones' ids."""

    def __init__(self, first_id: int, capacity: int) -> None:
        self.next_id, self.capacity = first_id, capacity
        self.open: dict[int, list[tuple]] = defaultdict(list)

    def close(self, pieces: list[tuple]) -> Iterator[tuple]:
        offset = 0
        for piece in pieces:
            yield *piece, self.next_id, offset
            offset += len(piece[2]) // 4
        self.next_id += 1

    def add(self, piece: tuple) -> Iterator[tuple]:
        """A class of lengths in (capacity / (k + 1), capacity / k] closes at k pieces."""
        count = self.capacity // (len(piece[2]) // 4)
        self.open[count].append(piece)
        if len(self.open[count]) == count:
            yield from self.close(self.open.pop(count))

    def flush(self) -> Iterator[tuple]:
        """Cut what is left into full sequences, then into power-of-two lengths."""
        left = [piece for count in sorted(self.open) for piece in self.open[count]]
        self.open.clear()
        total = sum(len(piece[2]) // 4 for piece in left)
        while total:
            room = size = self.capacity if total >= self.capacity else 1 << (total.bit_length() - 1)
            taken = []
            while room:
                key, start, ids, tokens = left.pop(0)
                if len(ids) > 4 * room:
                    left.insert(0, (key, start + room, ids[4 * room:], tokens))
                    ids = ids[:4 * room]
                taken.append((key, start, ids, tokens))
                room -= len(ids) // 4
            yield from self.close(taken)
            total -= size


def pack(docs: DataFrame, key: str = "doc_id", text: str = "text", capacity: int = CAPACITY,
         folder: str | None = None) -> DataFrame:
    """Pack tokenized documents into sequences of at most ``capacity`` tokens.

    A document is its token ids followed by an end id. It is cut into pieces
    (:func:`piece_lengths`), and pieces whose length lies in the class
    (capacity / (k + 1), capacity / k] share a sequence k at a time. Every task
    fills its classes on its own, so nothing is shuffled; what a task has left at
    its end is cut into sequences that are full or a power of two long and need
    no padding. Padding is what k pieces of a class leave free: under 2%.

    One row per piece: the key, ``start`` (the document's ids before it),
    ``length``, ``ids`` (32-bit little-endian), ``doc_tokens``, ``sequence_id``
    and ``offset`` in that sequence. A NULL or empty text is one end id. Repeated
    or NULL keys are packed like others; other columns are ignored.
    """
    folder = tokenizer_folder(folder)
    end = np.array([END_ID], "<u4").tobytes()
    names = [key, "start", "length", "ids", "doc_tokens", "sequence_id", "offset"]
    types = [pa.int64(), pa.int64(), pa.int64(), pa.binary(), pa.int64(), pa.int64(), pa.int64()]

    def batch_of(rows: list[tuple]) -> pa.RecordBatch:
        keys, starts, ids, tokens, sequences, offsets = zip(*rows)
        columns = [keys, starts, [len(x) // 4 for x in ids], ids, tokens, sequences, offsets]
        return pa.RecordBatch.from_arrays(
            [pa.array(c, t) for c, t in zip(columns, types)], names=names)

    def fill(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = encoder(folder)
        bins = _Bins(TaskContext.get().partitionId() << 40, capacity)
        for batch in batches:
            keys = batch.column(0).to_pylist()
            for row, block in text_blocks(batch.column(1)):
                done: list[tuple] = []
                for k in range(len(block)):
                    data = block.data[block.offsets[k]:block.offsets[k + 1]]
                    ids = encode.encode(data.tobytes().decode()) + end
                    start, tokens = 0, len(ids) // 4
                    for length in piece_lengths(tokens, capacity):
                        piece = ids[4 * start:4 * (start + length)]
                        done += bins.add((keys[row + k], start, piece, tokens))
                        start += length
                if done:
                    yield batch_of(done)
        if done := list(bins.flush()):
            yield batch_of(done)

    return docs.select(key, text).mapInArrow(fill, PIECE_SCHEMA.format(key=key))


def packed_pieces(packed: DataFrame, key: str = "doc_id") -> DataFrame:
    """The packing plan with a checksum of each piece's ids instead of the ids."""
    return packed.select(key, "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens",
                         "sequence_id", "offset")


def packed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack every document into 2048-token training sequences."""
    return packed_pieces(pack(spark.read.parquet(f"{data_dir}/documents.parquet")))
