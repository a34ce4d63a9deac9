"""Hashes of many substrings at once, with numpy on a batch's raw bytes.

With h(i) the sum of T[byte] * B^position over the first i bytes, the bytes
from s to e have the hash (h(e) - h(s)) / B^s modulo 2^64: one subtraction and
one product, however long they are.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

_BASE = np.uint64(0x9E3779B97F4A7C15)
_INVERSE = np.uint64(pow(int(_BASE), -1, 1 << 64))
_TABLE = np.random.default_rng(20240229).integers(1, 1 << 63, 256, np.uint64) * np.uint64(2) + np.uint64(1)
_LOWER = _TABLE[[b + 32 if 65 <= b <= 90 else b for b in range(256)]]
_SPACE = np.isin(np.arange(256), [32, *range(9, 14)])


def mixed(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit hashes evenly."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def _powers(base: np.uint64, n: int) -> np.ndarray:
    out = np.full(n + 1, base, np.uint64)
    out[0] = 1
    return np.multiply.accumulate(out)


class Prefixes:
    """Prefix sums of a byte array, for hashing any of its substrings."""

    def __init__(self, data: np.ndarray, table: np.ndarray = _TABLE):
        self.sums = np.zeros(len(data) + 1, np.uint64)
        np.cumsum(table[data] * _powers(_BASE, len(data))[:-1], out=self.sums[1:])
        self.back = _powers(_INVERSE, len(data))

    def hashes(self, starts, ends) -> np.ndarray:
        return mixed((self.sums[ends] - self.sums[starts]) * self.back[starts])


def word_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Hashes of the words from ``starts`` to ``ends``, A-Z taken as lower case."""
    return Prefixes(data, _LOWER).hashes(starts, ends)


def raw(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of an Arrow array of texts, one after the other, and the
    offsets of the texts; NULL is empty."""
    texts = pc.fill_null(texts, "").cast(pa.large_string())
    texts = pa.concat_arrays([texts])
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset:texts.offset + len(texts) + 1]
    data = texts.buffers()[2]
    data = np.frombuffer(data, np.uint8) if data else np.zeros(0, np.uint8)
    return data[offsets[0]:offsets[-1]], offsets - offsets[0]


def pieces(texts: pa.Array, most: int = 1 << 21) -> list[pa.Array]:
    """The array in slices of about ``most`` bytes; a longer text is alone."""
    ends = np.cumsum(pc.fill_null(pc.binary_length(texts), 0).to_numpy(zero_copy_only=False))
    cuts, at = [0], 0
    while at < len(texts):
        before = ends[at - 1] if at else 0
        at = max(at + 1, int(np.searchsorted(ends, before + most, "right")))
        cuts.append(at)
    return [texts.slice(a, b - a) for a, b in zip(cuts, cuts[1:])]


def word_shingles(texts: pa.Array, width: int) -> list[np.ndarray]:
    """Per text, the sorted distinct hashes of its runs of ``width`` words.

    Words stand between ASCII white space, A-Z in lower case.  A text of fewer
    words counts as one run; one without words has none.
    """
    data, offsets = raw(texts)
    if not len(data):
        return [np.zeros(0, np.uint64)] * len(texts)
    gap = np.ones(len(data) + 2, bool)
    gap[1:-1] = _SPACE[data]
    edge = np.zeros(len(data) + 1, bool)
    edge[offsets] = True
    starts = np.flatnonzero(~gap[1:-1] & (gap[:-2] | edge[:-1]))
    ends = np.flatnonzero(~gap[1:-1] & (gap[2:] | edge[1:])) + 1
    words = word_hashes(data, starts, ends)
    first = np.searchsorted(starts, offsets)
    runs = np.zeros(max(len(words) - width + 1, 0), np.uint64)
    for i in range(width):
        runs = mixed(runs + words[i:i + len(runs)] + np.uint64(i))
    out = []
    for a, b in zip(first, first[1:]):
        if b - a >= width:
            out.append(np.unique(runs[a:b - width + 1]))
        else:
            short = np.full(int(b > a), b - a, np.uint64)
            for w in words[a:b]:
                short = mixed(short * _BASE + w)
            out.append(short)
    return out
