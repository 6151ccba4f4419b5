"""Document fingerprints that survive insertions: content-defined chunks.

A gear hash runs over the bytes of a text; where its leading bits are zero, a
chunk ends.  Boundaries depend only on the bytes just before them, so an edit
changes the chunks around it and no others.  Chunks shorter than the normal
size need more zero bits and longer ones fewer, which keeps sizes close
together (Xia et al. 2016).  A fingerprint is the set of chunk digests with
their lengths.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import functions as F
from pyspark.sql import types as T

from incentives.llm.textbytes import BYTE_CODES, SubstringHash, slices

LEAST, NORMAL, MOST = 32, 64, 256
"""Sizes of chunks in bytes; the last chunk of a text may be shorter."""
CHUNK = 15
"""Characters that a chunk takes in a fingerprint."""
_STRICT, _LOOSE = np.uint32(0xFF000000), np.uint32(0xF8000000)
_GEAR = (BYTE_CODES >> np.uint64(32)).astype(np.uint32)


def gear_hash(data: np.ndarray) -> np.ndarray:
    """The gear hash after each byte: its last 32 bytes, each shifted by its distance."""
    total = _GEAR[data]
    for width in (1, 2, 4, 8, 16):
        total[width:] += total[:-width] << np.uint32(width)
    return total


def chunk_ends(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Row and end of every chunk of the texts in a slice."""
    hashes = gear_hash(data)
    loose = np.flatnonzero((hashes & _LOOSE) == 0) + 1
    strict = loose[(hashes[loose - 1] & _STRICT) == 0]
    loose, strict = [*loose.tolist(), len(data) + MOST], [*strict.tolist(), len(data) + MOST]
    rows, ends = [], []
    i = j = 0
    for row, (at, last) in enumerate(zip(offsets[:-1].tolist(), offsets[1:].tolist())):
        while at < last:
            # No boundary reads bytes from before its own chunk, as chunks have 32 bytes at least.
            while strict[i] < at + LEAST:
                i += 1
            end = strict[i]
            if end >= at + NORMAL:
                while loose[j] < at + NORMAL:
                    j += 1
                end = min(loose[j], at + MOST)
            at = min(end, last)
            rows.append(row)
            ends.append(at)
    return np.array(rows, dtype=np.int64), np.array(ends, dtype=np.int64)


@F.arrow_udf(T.StringType())
def fingerprint(text: pa.Array) -> pa.Array:
    """The chunks of a text, sorted, as 15 hexadecimal digits each: 12 of hash and 3 of length.

    Equal texts have equal fingerprints; a null or empty text has an empty one.
    A chunk that comes twice in a text is listed twice.
    """
    out = []
    for _, data, offsets in slices(text):
        rows, ends = chunk_ends(data, offsets)
        starts = np.append(0, ends[:-1]) if len(ends) else ends
        cells = SubstringHash(data)(starts, ends) >> np.uint64(16) << np.uint64(12) | (ends - starts).astype(np.uint64)
        cells = cells[np.lexsort((cells, rows))]
        digits = cells[:, None] >> np.arange(56, -1, -4, dtype=np.uint64) & np.uint64(15)
        letters = np.frombuffer(b"0123456789abcdef", dtype=np.uint8)[digits].tobytes().decode("ascii")
        bounds = (CHUNK * np.searchsorted(rows, np.arange(len(offsets)))).tolist()
        out.extend(letters[a:b] for a, b in zip(bounds, bounds[1:]))
    return pa.array(out, pa.string())


def _chunks(text: str) -> set[str]:
    return {text[i:i + CHUNK] for i in range(0, len(text), CHUNK)}


@F.arrow_udf(T.DoubleType())
def containment(one: pa.Array, other: pa.Array) -> pa.Array:
    """The share of the first fingerprint's distinct chunks, by length, that the other has too.

    Two empty fingerprints are alike (1); an empty one and another are not (0).
    """
    out = []
    for a, b in zip(one.to_pylist(), other.to_pylist()):
        a, b = a or "", b or ""
        if a == b:
            out.append(1.0)
            continue
        mine = _chunks(a)
        total = sum(int(c[12:], 16) for c in mine)
        out.append(sum(int(c[12:], 16) for c in mine & _chunks(b)) / total if total else 0.0)
    return pa.array(out, pa.float64())
