"""Repeated byte strings found by merging the Burrows-Wheeler transforms of text shards.

Each shard's rotations are sorted on their own.  The shards are then merged
without comparing suffixes again: the merged order is an interleaving of shard
numbers, refined round by round.  A round reads, for every place of the
current interleaving, the symbol before that rotation from its shard's
transform, and deals the places out by symbol while keeping their order.
After k rounds the interleaving is sorted by the first k symbols.  Places that
stayed together through all rounds form an interval whose rotations share that
prefix: a repeated string.
"""

from __future__ import annotations

import numpy as np

SHARD = 1 << 16


def _ranked(symbols: np.ndarray) -> np.ndarray | None:
    """Symbols as 16-bit ranks, or None if there are too many different ones."""
    distinct, ranks = np.unique(symbols, return_inverse=True)
    return ranks.astype(np.uint16) if len(distinct) <= 1 << 16 else None


def merge_shards(data: np.ndarray, starts: np.ndarray, span: int) -> tuple[np.ndarray, np.ndarray]:
    """Places in ``data`` sorted by the ``span`` bytes that begin there, and the interval of each.

    ``data`` holds strings of at least ``span`` bytes that begin at
    ``starts``; each is read as a ring.  Two places are in the same interval
    if and only if their next ``span`` bytes are equal.
    """
    ends = np.append(starts[1:], len(data))
    length = np.repeat(ends - starts, ends - starts)
    origin = np.repeat(starts, ends - starts)
    here = np.arange(len(data)) - origin

    def ahead(k: int) -> np.ndarray:
        return data[origin + (here + k) % length]

    for step in (4, 2, 1):  # bytes of a symbol
        if span % step == 0:
            block = np.zeros(len(data), dtype=np.uint32)
            for k in range(step):
                block = (block << np.uint32(8)) | ahead(k)
            if (symbols := _ranked(block)) is not None:
                break
    before = symbols[origin + (here - step) % length]

    # The sorted rotations and the transform of each shard, one after the other.
    joined = np.concatenate([data, np.zeros(span, np.uint8)])
    cuts = [0, *(int(starts[i]) for i in np.flatnonzero(np.diff(starts // SHARD)) + 1), len(data)]
    cuts = cuts[:: max(1, -(-len(cuts) // 250))] + [len(data)]
    cuts = sorted(set(cuts))
    places = np.empty(len(data), dtype=np.int64)
    shard = np.empty(len(data), dtype=np.uint8)
    inner = here + span <= length
    for number, (lo, hi) in enumerate(zip(cuts[:-1], cuts[1:], strict=True)):
        rows = np.lib.stride_tricks.sliding_window_view(joined[lo:hi + span - 1], span).copy()
        ring = np.flatnonzero(~inner[lo:hi])
        turned = (here[lo:hi][ring, None] + np.arange(span)) % length[lo:hi][ring, None]
        rows[ring] = data[origin[lo:hi][ring, None] + turned]
        # A trailing zero byte would be dropped from a fixed-width string, so it is compared as a longer one.
        places[lo:hi] = lo + np.argsort(rows.view(f"S{span}").ravel(), kind="stable")
        shard[lo:hi] = number
    transform = before[places]

    interval = np.zeros(len(data), dtype=np.int32)
    for _ in range(span // step):
        read = np.empty_like(transform)
        read[np.argsort(shard, kind="stable")] = transform
        order = np.argsort(read, kind="stable")
        shard, read, interval = shard[order], read[order], interval[order]
        interval[1:] = np.cumsum((read[1:] != read[:-1]) | (interval[1:] != interval[:-1]))
        interval[0] = 0
    merged = np.empty_like(places)
    merged[np.argsort(shard, kind="stable")] = places
    return merged, interval


def later_repeats(data: np.ndarray, starts: np.ndarray, ids: np.ndarray, offsets: np.ndarray, span: int
                  ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Runs of bytes covered by ``span``-byte strings that also begin earlier.

    String i of ``data`` is the text of document ``ids[i]`` from byte
    ``offsets[i]``.  Earlier means a smaller id, or the same id and a smaller
    offset.  Returns ids, first bytes and end bytes.
    """
    merged, interval = merge_shards(data, starts, span)
    ends = np.append(starts[1:], len(data))
    string = np.repeat(np.arange(len(starts)), ends - starts)
    valid = (merged + span <= ends[string[merged]])
    merged, interval = merged[valid], interval[valid]
    many = np.bincount(interval, minlength=1)[interval] > 1
    merged, interval = merged[many], interval[many]
    owner = string[merged]
    at = offsets[owner] + merged - starts[owner]
    order = np.lexsort((at, ids[owner], interval))
    repeat = np.zeros(len(order), dtype=bool)
    repeat[1:] = interval[order][1:] == interval[order][:-1]
    found = np.sort(merged[order[repeat]])
    if not len(found):
        return ids[:0], offsets[:0], offsets[:0]
    owner = string[found]
    cut = np.flatnonzero((np.diff(found) != 1) | (np.diff(owner) != 0))
    first, last = np.append(0, cut + 1), np.append(cut, len(found) - 1)
    at = offsets[owner] + found - starts[owner]
    return ids[owner[first]], at[first], at[last] + span
