"""Texts of an Arrow batch as one byte array, with vectorised words and hashes.

Everything here works on a bounded slice of a partition: `slices` cuts Arrow
batches to a few megabytes of text, so memory does not follow the partition
size (one longer text makes a slice of its own)."""

from functools import lru_cache

import numpy as np
import pyarrow as pa

SLICE_BYTES = 2 << 20

_BASE = 0x9E3779B97F4A7C15
_SPACE = np.zeros(256, bool)
_SPACE[[0x20, 0x09, 0x0A, 0x0B, 0x0C, 0x0D]] = True
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32
_BYTE = np.random.default_rng(7).integers(1, 2**63, 256, dtype=np.uint64) | np.uint64(1)


def mix(x: np.ndarray) -> np.ndarray:
    """Scatter the bits of 64-bit values (a bijection)."""
    x = x ^ (x >> np.uint64(33))
    x = x * np.uint64(0xFF51AFD7ED558CCD)
    x ^= x >> np.uint64(33)
    x *= np.uint64(0xC4CEB9FE1A85EC53)
    x ^= x >> np.uint64(33)
    return x


@lru_cache(maxsize=1)
def _powers(size: int) -> tuple[np.ndarray, np.ndarray]:
    out = []
    for base in (_BASE, pow(_BASE, -1, 2**64)):
        p = np.full(size, base, np.uint64)
        p[0] = 1
        out.append(np.multiply.accumulate(p))
    return out[0], out[1]


class Rolling:
    """Hashes of any stretches of a sequence of 64-bit values, from prefix sums."""

    def __init__(self, values: np.ndarray):
        size = 1 << max(16, int(len(values)).bit_length())
        up, self._down = _powers(size)
        self._sums = np.zeros(len(values) + 1, np.uint64)
        np.cumsum(values * up[:len(values)], out=self._sums[1:])

    def hash(self, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        return mix((self._sums[end] - self._sums[start]) * self._down[start])


class Texts:
    """The UTF-8 bytes of a column of texts side by side (NULL counts as empty)."""

    def __init__(self, column, lower: bool = False):
        if isinstance(column, pa.ChunkedArray):
            column = column.combine_chunks()
        flat = column.fill_null("").cast(pa.large_binary())
        _, offsets, data = flat.buffers()
        offsets = np.frombuffer(offsets, np.int64)[flat.offset:flat.offset + len(flat) + 1] if len(flat) else np.zeros(1, np.int64)
        data = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
        self.data = data[offsets[0]:offsets[-1]]
        if lower:
            self.data = _LOWER[self.data]
        self.offsets = offsets - offsets[0]

    def __len__(self) -> int:
        return len(self.offsets) - 1

    def words(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Byte start and end of each word (a run without ASCII white space),
        and the number of the first word of each text, closed by the total."""
        ink = ~_SPACE[self.data]
        edges = self.offsets[:-1][np.diff(self.offsets) > 0]
        first = ink.copy()
        first[1:] &= ~ink[:-1]
        first[edges] = ink[edges]
        last = ink.copy()
        last[:-1] &= ~ink[1:]
        closing = self.offsets[1:][np.diff(self.offsets) > 0] - 1
        last[closing] = ink[closing]
        starts = np.flatnonzero(first)
        return starts, np.flatnonzero(last) + 1, np.searchsorted(starts, self.offsets)

    def stretch_hashes(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        return Rolling(_BYTE[self.data]).hash(starts, ends)


def window_starts(bounds: np.ndarray, size: int) -> np.ndarray:
    """Numbers of the items that start a window of `size` items inside one text."""
    room = np.repeat(bounds[1:], np.diff(bounds)) - np.arange(bounds[-1])
    return np.flatnonzero(room >= size)


def slices(batches, text: str = "text", limit: int = SLICE_BYTES):
    """Arrow tables of at most `limit` bytes of text each."""
    for batch in batches:
        if not batch.num_rows:
            continue
        sizes = np.diff(Texts(batch.column(batch.schema.get_field_index(text))).offsets)
        table, start, total = pa.Table.from_batches([batch]), 0, 0
        for i, size in enumerate(sizes):
            if total and total + size > limit:
                yield table.slice(start, i - start)
                start, total = i, 0
            total += int(size)
        yield table.slice(start)
