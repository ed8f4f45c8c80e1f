"""Words of whole Arrow batches as NumPy arrays, without a Python loop over words."""

from __future__ import annotations

from functools import lru_cache

import numpy as np
import pyarrow as pa

#: Bytes worked on at a time; the arrays take about 60 times as much memory.
PIECE = 1 << 20
_ODD = 0x9E3779B97F4A7C15

_SPACE = np.zeros(256, dtype=bool)
_SPACE[[9, 10, 11, 12, 13, 32]] = True
LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32


def mix(x: np.ndarray) -> np.ndarray:
    """Scatter 64-bit numbers evenly (each input keeps its own output)."""
    x = x ^ (x >> np.uint64(30))
    x = x * np.uint64(0xBF58476D1CE4E5B9)
    x = x ^ (x >> np.uint64(27))
    x = x * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


_VALUE = mix(np.arange(1, 257, dtype=np.uint64) * np.uint64(_ODD))[LOWER]


def text_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of a string column and where each row begins and ends.

    Null rows are empty.
    """
    if column.null_count:
        column = column.fill_null("")
    wide = pa.types.is_large_string(column.type)
    ends = np.frombuffer(column.buffers()[1], dtype=np.int64 if wide else np.int32)
    ends = ends[column.offset : column.offset + len(column) + 1].astype(np.int64)
    data = column.buffers()[2]
    whole = np.frombuffer(data, dtype=np.uint8) if data else np.zeros(0, np.uint8)
    return whole[ends[0] : ends[-1]], ends - ends[0]


@lru_cache(maxsize=2)
def _powers(size: int) -> tuple[np.ndarray, np.ndarray]:
    factor = 0xD1342543DE82EF95
    inverse = pow(factor, -1, 1 << 64)
    out = []
    for base in (factor, inverse):
        steps = np.full(size, base, dtype=np.uint64)
        steps[0] = 1
        out.append(np.multiply.accumulate(steps))
    return out[0], out[1]


def words(
    data: np.ndarray, rows: np.ndarray, between: np.ndarray = _SPACE
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Begin and end of each word in ``data`` and the first word of each row.

    The borders of rows separate words, and so do the bytes marked in
    ``between``: white space if not given.
    """
    solid = ~between[data]
    begins = solid.copy()
    begins[1:] &= ~solid[:-1]
    inner = rows[1:-1]
    inner = inner[inner < len(data)]
    begins[inner] = solid[inner]
    ends = solid.copy()
    ends[:-1] &= ~solid[1:]
    last = inner[inner > 0] - 1
    ends[last] = solid[last]
    begin, end = np.flatnonzero(begins), np.flatnonzero(ends) + 1
    return begin, end, np.searchsorted(begin, rows)


def word_hashes(data: np.ndarray, begin: np.ndarray, end: np.ndarray) -> np.ndarray:
    """A 64-bit hash of each word, with A to Z in lower case.

    The hash is a polynomial of the bytes, read off running sums over a piece
    of the batch and moved to the word's own begin.
    """
    out = np.empty(len(begin), dtype=np.uint64)
    at = 0
    while at < len(begin):
        low = begin[at]
        stop = max(at + 1, int(np.searchsorted(end, low + PIECE, side="right")))
        high = end[stop - 1]
        up, down = _powers(max(PIECE, 1 << int(high - low - 1).bit_length()))
        sums = np.zeros(high - low + 1, dtype=np.uint64)
        np.cumsum(_VALUE[data[low:high]] * up[: high - low], out=sums[1:])
        b, e = begin[at:stop] - low, end[at:stop] - low
        out[at:stop] = mix((sums[e] - sums[b]) * down[b])
        at = stop
    return out


def shingles(hashes: np.ndarray, length: int) -> np.ndarray:
    """Hashes of all runs of ``length`` words of one text, each once, sorted.

    A shorter text has one run of all its words, an empty one none.
    """
    if not len(hashes):
        return hashes
    n = min(length, len(hashes))
    out = np.zeros(len(hashes) - n + 1, dtype=np.uint64)
    for k in range(n):
        out = (out + hashes[k : k + len(out)]) * np.uint64(_ODD)
    return np.unique(mix(out + np.uint64(n)))
