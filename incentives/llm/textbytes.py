"""Numpy views of Arrow text columns, and hashes of many substrings at once.

Work inside a task runs on the bytes of a slice of documents laid end to
end, as Arrow stores them, so no loop runs over single characters.
"""

from __future__ import annotations

import ctypes
import gc
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa

SLICE_BYTES = 1 << 20
"""Documents are handled in slices of about this many bytes; a longer document is a slice of its own."""

_ODD = 0x9E3779B97F4A7C15
_ODD_INVERSE = pow(_ODD, -1, 1 << 64)
BYTE_CODES = np.random.Generator(np.random.PCG64(7)).integers(0, 1 << 63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
"""A fixed random odd number for every byte value."""


SPACE = np.zeros(256, dtype=bool)
"""Whether a byte separates words."""
SPACE[[9, 10, 11, 12, 13, 32]] = True


def slices(column: pa.Array, limit: int = SLICE_BYTES) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Cut a text or binary column into ``(first row, bytes, offsets)`` slices.

    ``offsets`` has one entry more than the slice has rows and starts at 0.
    A null is an empty text.
    """
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    column = column.cast(pa.large_binary()).fill_null(b"")
    if not len(column):
        return
    offsets = np.frombuffer(column.buffers()[1], dtype=np.int64)[column.offset:column.offset + len(column) + 1]
    data = np.frombuffer(column.buffers()[2] or b"", dtype=np.uint8)
    first = 0
    while first < len(column):
        last = int(np.searchsorted(offsets, offsets[first] + limit, side="right")) - 1
        last = min(max(last, first + 1), len(column))
        yield first, data[offsets[first]:offsets[last]], offsets[first:last + 1] - offsets[first]
        first = last


def tidied(scan):
    """The same scan, after which its worker gives memory back: idle workers stay for a while beside the next stage's."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        try:
            yield from scan(batches)
        finally:
            gc.collect()
            pa.default_memory_pool().release_unused()
            # The C library keeps freed arrays for later ones; glibc can be asked to return them.
            if trim := getattr(ctypes.CDLL(None), "malloc_trim", None):
                trim(0)
    return run


def word_bounds(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """First byte of every word, and the byte after its last; no word crosses documents.

    Spaces separate words.  Each character of Chinese and Japanese, which are
    written without them, is a word of its own (U+3000 to U+9FFF).
    """
    space = SPACE[data]
    alone = (data >= 0xE3) & (data <= 0xE9)
    edge = np.zeros(len(data) + 1, dtype=bool)
    edge[offsets] = True
    edge[:-1] |= alone
    edge[3:] |= alone[:-2]
    starts = np.flatnonzero(~space & (edge[:-1] | np.append(True, space[:-1])))
    ends = np.flatnonzero(~space & (edge[1:] | np.append(space[1:], True))) + 1
    return starts, ends


def _powers(base: int, count: int) -> np.ndarray:
    out = np.full(count, base, dtype=np.uint64)
    out[:1] = 1
    return np.multiply.accumulate(out)


@lru_cache(maxsize=1)
def _tables(count: int) -> tuple[np.ndarray, np.ndarray]:
    return _powers(_ODD, count), _powers(_ODD_INVERSE, count)


class SubstringHash:
    """64-bit hashes of any substrings of ``data`` from one running sum.

    Equal substrings have equal hashes wherever they stand, in any slice.
    """

    def __init__(self, data: np.ndarray):
        size = max(SLICE_BYTES + 1, 1 << int(len(data)).bit_length())
        up, self._down = _tables(size)
        self._sums = np.zeros(len(data) + 1, dtype=np.uint64)
        np.cumsum(BYTE_CODES[data] * up[:len(data)], out=self._sums[1:])

    def __call__(self, starts, ends) -> np.ndarray:
        """Hashes of ``data[start:end]``; ``starts`` and ``ends`` are index arrays or slices of equal length."""
        first = starts.start if isinstance(starts, slice) else None
        down = self._down[first:starts.stop] if first is not None else self._down[starts]
        return mix((self._sums[ends] - self._sums[starts]) * down)


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values (a bijection)."""
    x = x ^ (x >> np.uint64(32))
    x = x * np.uint64(0xD6E8FEB86659FD93)
    return x ^ (x >> np.uint64(32))
