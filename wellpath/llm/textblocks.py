"""Vectorised hashes of words, shingles and byte windows over Arrow text columns.

A :class:`TextBlock` holds the UTF-8 bytes of a few consecutive rows. Hashes of
any byte range come from one running sum per block, so finding every word or
window of a text costs a few array operations and no Python object per word.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

BLOCK_BYTES = 500_000

_BASE = 0x9E3779B97F4A7C15
_INVERSE = pow(_BASE, -1, 2 ** 64)
# Words are runs of bytes other than the space and the control characters 9 to 13.
_IN_WORD = np.ones(256, dtype=bool)
_IN_WORD[[0x20, *range(0x09, 0x0E)]] = False
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[ord("A"):ord("Z") + 1] += 32


def mix(values: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values over all positions."""
    values = values ^ (values >> np.uint64(33))
    values = values * np.uint64(0xFF51AFD7ED558CCD)
    values = values ^ (values >> np.uint64(33))
    values = values * np.uint64(0xC4CEB9FE1A85EC53)
    return values ^ (values >> np.uint64(33))


_BYTE_VALUES = mix(np.arange(1, 257, dtype=np.uint64))


class _Powers:
    """Powers of the hash base and of its inverse, grown to the longest block seen."""

    def __init__(self) -> None:
        self.up = self.down = np.ones(1, dtype=np.uint64)

    def reach(self, size: int) -> None:
        if len(self.up) < size:
            size = max(size, BLOCK_BYTES + 1)
            steps = np.full(size, _BASE, dtype=np.uint64)
            steps[0] = 1
            self.up = np.cumprod(steps)
            steps[1:] = _INVERSE
            self.down = np.cumprod(steps)


_POWERS = _Powers()


class TextBlock:
    """The bytes of consecutive texts; ``offsets`` has each text's first byte and the end."""

    def __init__(self, data: np.ndarray, offsets: np.ndarray, lower: bool = False) -> None:
        self.data = _LOWER[data] if lower else data
        self.offsets = offsets
        self._sums: np.ndarray | None = None

    def __len__(self) -> int:
        return len(self.offsets) - 1

    def hashes(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """64-bit hashes of the byte ranges [start, end)."""
        if self._sums is None:
            size = len(self.data)
            _POWERS.reach(size + 1)
            self._sums = np.zeros(size + 1, dtype=np.uint64)
            np.cumsum(_BYTE_VALUES[self.data] * _POWERS.up[:size], out=self._sums[1:])
        return mix((self._sums[ends] - self._sums[starts]) * _POWERS.down[starts])

    def words(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Start, end and row of every word; words never cross rows."""
        inside = _IN_WORD[self.data]
        edge = np.zeros(len(self.data) + 1, dtype=bool)
        edge[self.offsets] = True
        first, last = inside.copy(), inside.copy()
        first[1:] &= ~inside[:-1] | edge[1:-1]
        last[:-1] &= ~inside[1:] | edge[1:-1]
        starts = np.flatnonzero(first)
        rows = np.searchsorted(self.offsets, starts, side="right") - 1
        return starts, np.flatnonzero(last) + 1, rows

    def shingles(self, width: int) -> list[np.ndarray]:
        """Per row the sorted distinct hashes of its ``width``-word shingles.

        A row with fewer words has its whole word sequence as one shingle; a row
        without words has none.
        """
        starts, ends, rows = self.words()
        hashed = self.hashes(starts, ends)
        bounds = np.searchsorted(rows, np.arange(len(self) + 1))
        limit = bounds[1:][rows]
        at = np.arange(len(rows))
        begin = (at + width <= limit) | (at == bounds[:-1][rows])
        at, limit = at[begin], limit[begin]
        total = np.zeros(len(at), dtype=np.uint64)
        for k in range(width):
            here = np.minimum(at + k, len(rows) - 1)
            total += np.where(at + k < limit, hashed[here] * _BYTE_VALUES[k], np.uint64(0))
        total = mix(total)
        cuts = np.searchsorted(rows[begin], np.arange(len(self) + 1))
        return [np.unique(total[a:b]) for a, b in zip(cuts[:-1], cuts[1:])]


def text_blocks(column: pa.Array, lower: bool = False,
                limit: int = BLOCK_BYTES) -> Iterator[tuple[int, TextBlock]]:
    """Cut a text column (NULL: empty) into blocks of about ``limit`` bytes.

    Yields each block's first row and the block. A text over the limit makes a
    block of its own, so every text is whole.
    """
    column = pc.fill_null(column.cast(pa.large_string()), "")
    if not len(column):
        return
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, np.int64)[column.offset:column.offset + len(column) + 1]
    data = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
    row = 0
    while row < len(column):
        end = int(np.searchsorted(offsets, offsets[row] + limit, side="right")) - 1
        end = min(max(end, row + 1), len(column))
        yield row, TextBlock(data[offsets[row]:offsets[end]], offsets[row:end + 1] - offsets[row],
                             lower)
        row = end


def sorted_groups(batches: Iterator[pa.RecordBatch], keys: list[str]) -> Iterator[pa.Table]:
    """Cut a stream of batches sorted by ``keys`` so that no group is divided.

    Yields tables of one or more whole groups; a group that runs over the end of
    a batch waits for the next one. Key columns hold 64-bit integers, never NULL.
    """
    held: list[pa.RecordBatch] = []
    for batch in batches:
        if not batch.num_rows:
            continue
        change = np.zeros(batch.num_rows - 1, dtype=bool)
        for key in keys:
            values = batch.column(key).to_numpy(zero_copy_only=False)
            change |= values[1:] != values[:-1]
        cuts = np.flatnonzero(change)
        if held and any(held[-1].column(key)[-1].as_py() != batch.column(key)[0].as_py()
                        for key in keys):
            yield pa.Table.from_batches(held)
            held = []
        if len(cuts):
            cut = int(cuts[-1]) + 1
            yield pa.Table.from_batches([*held, batch.slice(0, cut)])
            held = [batch.slice(cut)]
        else:
            held.append(batch)
    if held:
        yield pa.Table.from_batches(held)
