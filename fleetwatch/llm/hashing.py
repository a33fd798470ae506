"""Vectorised hashing of words, shingles and byte strings in Arrow text columns.

All functions work on whole texts.  Temporary arrays cover about 64 KB of text
at a time, which suits the processor's cache, so memory follows the longest
text, not the batch.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

PIECE = 1 << 16
_BASE = np.uint64(0x9E3779B97F4A7C15 | 1)
_ROW = np.random.default_rng(20240117)
#: One random value per byte, A-Z sharing those of a-z.
BYTE_VALUE = _ROW.integers(0, 2**64, 256, dtype=np.uint64)
LOWER_VALUE = BYTE_VALUE.copy()
LOWER_VALUE[65:91] = BYTE_VALUE[97:123]
IS_GAP = np.zeros(256, dtype=bool)
IS_GAP[[0x20, *range(0x09, 0x0E)]] = True
_POWERS: dict[int, tuple[np.ndarray, np.ndarray]] = {}


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over all 64 output bits (the splitmix64 finaliser)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def powers(n: int, base: np.uint64 = _BASE) -> tuple[np.ndarray, np.ndarray]:
    """The first ``n`` or more powers of an odd ``base`` and of its inverse, modulo 2^64."""
    have = _POWERS.get(int(base))
    if have is None or len(have[0]) < n:
        size = 1 << max(12, int(n - 1).bit_length())
        inverse = np.uint64(pow(int(base), -1, 1 << 64))
        grown = []
        for b in (base, inverse):
            steps = np.full(size, b, dtype=np.uint64)
            steps[0] = 1
            grown.append(np.multiply.accumulate(steps))
        have = _POWERS[int(base)] = (grown[0], grown[1])
    return have


def range_hashes(values: np.ndarray, starts: np.ndarray, ends: np.ndarray, base: np.uint64 = _BASE) -> np.ndarray:
    """Hash of ``values[s:e]`` for each range, equal for equal content wherever it lies."""
    up, down = powers(len(values) + 1, base)
    sums = np.zeros(len(values) + 1, dtype=np.uint64)
    np.cumsum(values * up[:len(values)], out=sums[1:])
    return mix((sums[ends] - sums[starts]) * down[starts] + (ends - starts).astype(np.uint64))


def text_rows(column: pa.Array) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """Runs of rows holding about ``PIECE`` bytes of text: first row, end row, their bytes, row offsets.

    A null text is empty.  A longer text comes alone and whole.
    """
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    wide = pa.types.is_large_string(column.type) or pa.types.is_large_binary(column.type)
    _, where, data = column.buffers()
    offsets = np.frombuffer(where, np.int64 if wide else np.int32)[column.offset:column.offset + len(column) + 1]
    raw = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
    lo = 0
    while lo < len(column):
        hi = max(lo + 1, int(np.searchsorted(offsets, offsets[lo] + PIECE, "right")) - 1)
        yield lo, hi, raw[offsets[lo]:offsets[hi]], offsets[lo:hi + 1].astype(np.int64) - int(offsets[lo])
        lo = hi


def runs(solid: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """First and end places of the runs of true values, which never cross the row ``offsets``."""
    cut = np.zeros(len(solid) + 1, dtype=bool)
    cut[offsets] = True
    edge = np.zeros(len(solid) + 1, dtype=bool)
    edge[1:-1] = solid[:-1]
    starts = np.flatnonzero(solid & (~edge[:-1] | cut[:-1]))
    edge[:-2], edge[-2:] = solid[1:], False
    return starts, np.flatnonzero(solid & (~edge[:-1] | cut[1:])) + 1


def words(data: np.ndarray, offsets: np.ndarray, value: np.ndarray = LOWER_VALUE, gap: np.ndarray = IS_GAP
          ) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all words in order, and the word offsets of each row.

    Words are runs of bytes not in ``gap``, by default ASCII white space, and
    never cross rows.
    """
    if not len(data):
        return np.zeros(0, np.uint64), np.zeros(len(offsets), np.int64)
    starts, ends = runs(~gap[data], offsets)
    hashes = np.empty(len(starts), dtype=np.uint64)
    lo = 0
    while lo < len(starts):
        first = starts[lo]
        hi = max(lo + 1, int(np.searchsorted(ends, first + PIECE, "right")))
        hashes[lo:hi] = range_hashes(value[data[first:ends[hi - 1]]], starts[lo:hi] - first, ends[lo:hi] - first)
        lo = hi
    return hashes, np.searchsorted(starts, offsets).astype(np.int64)


def shingle_sets(hashes: np.ndarray, offsets: np.ndarray, size: int = 5) -> Iterator[np.ndarray]:
    """Per row, the sorted distinct hashes of its runs of ``size`` words.

    A row of fewer words gives one hash of its whole sequence; a row without
    words gives none.
    """
    factor = powers(size + 1)[0]
    joined = np.zeros(max(0, len(hashes) - size + 1), dtype=np.uint64)
    for j in range(size):
        joined += hashes[j:j + len(joined)] * factor[j]
    joined = mix(joined)
    for lo, hi in zip(offsets[:-1].tolist(), offsets[1:].tolist(), strict=True):
        if hi - lo >= size:
            yield np.unique(joined[lo:hi - size + 1])
        elif hi > lo:
            short = (hashes[lo:hi] * factor[:hi - lo]).sum(dtype=np.uint64) + np.uint64(hi - lo)
            yield mix(np.array([short], dtype=np.uint64))
        else:
            yield hashes[:0]
