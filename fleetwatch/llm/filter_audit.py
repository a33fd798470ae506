"""Measure how document filters act together: what each removes, at every place in every order.

Texts are measured by a table-driven automaton over their UTF-8 bytes.  It is
between words or inside one, and tables say what a byte does in either state:
begin a character, a word or a gap, or count as a capital or a symbol.  Its
state after a byte depends on that byte alone, so the tables are applied to a
whole block of texts at once.  The words go into a hash table that compares
them byte by byte, which counts the different ones exactly.

A document's failures are then one number, with a bit per filter.  Everything
else follows from the count of each such number in each part of the corpus.
"""

from __future__ import annotations

import json
from collections.abc import Iterator, Mapping
from hashlib import blake2b
from itertools import permutations
from math import factorial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetwatch.llm.hashing import BYTE_VALUE, IS_GAP, PIECE, mix, range_hashes, text_rows
from fleetwatch.llm.tables import ship_code, small_side, stored

SYMBOLS = b"#$%&*|"
#: Name of each filter, and when a document fails it.
FILTERS = {
    "A": "n_words < 100",
    "B": "100 * n_distinct < 80 * n_words",
    "C": "100 * n_capitals > 10 * n_chars",
    "D": "n_symbols > 0",
    "E": "first_id < id",
}
MEASURES = ["n_words", "n_distinct", "n_capitals", "n_chars", "n_symbols"]

_CHAR, _CAPITAL, _SYMBOL, _OPENS, _CLOSES = 1, 2, 4, 8, 16
#: Words longer than this are compared one by one.
_LONG = 64


def _tables() -> tuple[np.ndarray, np.ndarray]:
    """The state after each byte (inside a word or not), and what each byte emits in either state."""
    inside = ~IS_GAP
    emits = np.zeros((2, 256), dtype=np.uint8)
    byte = np.arange(256)
    emits |= np.where((byte & 0xC0) != 0x80, _CHAR, 0).astype(np.uint8)
    emits[:, 65:91] |= _CAPITAL
    emits[:, list(SYMBOLS)] |= _SYMBOL
    emits[0, inside] |= _OPENS
    emits[1, ~inside] |= _CLOSES
    return inside, emits.ravel()


_INSIDE, _EMITS = _tables()


def transduce(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """What every byte of some texts emits, and the first and end places of their words.

    Texts lie end to end in ``data``, divided by ``offsets``.
    """
    state = np.zeros(len(data) + 1, dtype=np.uint16)
    state[1:] = _INSIDE[data]
    full = offsets[1:][np.diff(offsets) > 0]
    closed = np.zeros(len(data) + 1, dtype=bool)
    closed[full] = state[full] > 0
    state[offsets[:-1]] = 0
    emitted = _EMITS[(state[:-1] << np.uint16(8)) | data]
    closed[:-1] |= (emitted & _CLOSES) > 0
    return emitted, np.flatnonzero(emitted & _OPENS), np.flatnonzero(closed)


def _equal(data: np.ndarray, a: np.ndarray, b: np.ndarray, size: np.ndarray) -> np.ndarray:
    """Whether the ``size`` bytes from ``a`` on are those from ``b`` on.  ``data`` must go on for 8 more bytes."""
    eight = np.ndarray(len(data) - 7, dtype="<u8", buffer=data, strides=(1,))
    same = np.ones(len(a), dtype=bool)
    left = np.flatnonzero(size <= _LONG)
    for at in range(0, _LONG, 8):
        rest = size[left] - at
        differ = eight[a[left] + at] ^ eight[b[left] + at]
        differ <<= (8 * np.maximum(8 - rest, 0)).astype(np.uint64)
        same[left] = differ == 0
        left = left[(rest > 8) & (differ == 0)]
        if not len(left):
            break
    for k in np.flatnonzero(size > _LONG):
        same[k] = np.array_equal(data[a[k]:a[k] + size[k]], data[b[k]:b[k] + size[k]])
    return same


def first_uses(data: np.ndarray, starts: np.ndarray, ends: np.ndarray, text: np.ndarray) -> np.ndarray:
    """Whether each word is the one that stands for all equal words of its text in a hash table.

    All words look for their slot at once.  One of those that meet at a free
    slot takes it.  A word equal to the slot's holder is done, and the others
    go on to the next slot.
    """
    if not len(starts):
        return np.zeros(0, dtype=bool)
    size = ends - starts
    hashes = np.empty(len(starts), dtype=np.uint64)
    lo = 0
    while lo < len(starts):
        hi = max(lo + 1, int(np.searchsorted(ends, starts[lo] + PIECE, "right")))
        first = starts[lo]
        hashes[lo:hi] = range_hashes(BYTE_VALUE[data[first:ends[hi - 1]]], starts[lo:hi] - first, ends[lo:hi] - first)
        lo = hi
    last = np.uint64((2 << int(len(starts)).bit_length()) - 1)
    slot = (mix(hashes + text.astype(np.uint64)) & last).astype(np.int64)
    holders, kept = np.full(int(last) + 1, -1, dtype=np.int64), np.zeros(len(starts), dtype=bool)
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    looking = np.arange(len(starts))
    while len(looking):
        at = slot[looking]
        free = holders[at] < 0
        holders[at[free]] = looking[free]
        holder = holders[at]
        kept[looking[holder == looking]] = True
        done = (text[holder] == text[looking]) & (size[holder] == size[looking]) & (hashes[holder] == hashes[looking])
        alike = np.flatnonzero(done & (holder != looking))
        done[alike] = _equal(padded, starts[holder[alike]], starts[looking[alike]], size[looking[alike]])
        looking = looking[~done]
        slot[looking] = (slot[looking] + 1) & int(last)
    return kept


def text_statistics(docs: DataFrame) -> DataFrame:
    """Add counts of words, different words, capitals, characters and symbols, and a digest, in place of ``text``.

    Words are parted by ASCII white space and keep their case.  Capitals are
    ``A`` to ``Z``.  A null text is empty.
    """
    ship_code()
    others = [c for c in docs.columns if c != "text"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            counts, digests = [], []
            for _, _, data, offsets in text_rows(batch.column("text")):
                emitted, starts, ends = transduce(data, offsets)
                rows = len(offsets) - 1
                text = np.searchsorted(offsets, starts, "right") - 1
                distinct = text[first_uses(data, starts, ends, text)]
                sums = [np.append(0, np.cumsum((emitted & flag) > 0))[offsets] for flag in (_CAPITAL, _CHAR, _SYMBOL)]
                counts.append(np.stack([np.bincount(text, minlength=rows), np.bincount(distinct, minlength=rows),
                                        *(np.diff(s) for s in sums)]))
                raw = memoryview(np.ascontiguousarray(data))
                digests += [blake2b(raw[a:b], digest_size=16).digest() for a, b in zip(offsets[:-1], offsets[1:], strict=True)]
            found = np.concatenate([np.zeros((len(MEASURES), 0), np.int64), *counts], axis=1).astype(np.int64)
            yield pa.RecordBatch.from_arrays([*(batch.column(c) for c in others), *map(pa.array, found), pa.array(digests, pa.binary())],
                                             names=[*others, *MEASURES, "digest"])

    schema = docs.select(*others).schema
    for name in MEASURES:
        schema = schema.add(name, "long")
    return docs.select(*others, "text").mapInArrow(run, schema.add("digest", "binary"))


def filter_failures(docs: DataFrame, filters: Mapping[str, str] = FILTERS, id_col: str = "doc_id", text_col: str = "text",
                    part_col: str = "lang") -> DataFrame:
    """``id``, ``part``, the measures, ``first_id`` and ``fails`` of every document.

    ``fails`` has bit k set if the document fails the k-th of ``filters``,
    which are SQL conditions on the measures, on ``id``, and on ``first_id``, the
    smallest id of an identical text in the whole table.  A null part is the
    empty string.  A document without an id comes after all others.  Rows that
    repeat an id and its text are not copies of each other.
    """
    named = docs.select(F.col(id_col).cast("long").alias("id"), F.coalesce(F.col(part_col).cast("string"), F.lit("")).alias("part"),
                        F.col(text_col).alias("text"))
    found = stored(text_statistics(named).withColumn("id", F.coalesce("id", F.lit((1 << 63) - 1))), "filter-audit")
    copies = found.groupBy("digest").agg(F.min("id").alias("first_id"), F.count(F.lit(1)).alias("n")).where("n > 1")
    copies = small_side(stored(copies.select("digest", "first_id"), "filter-audit"))
    known = found.join(copies, "digest", "left").withColumn("first_id", F.coalesce("first_id", "id")).drop("digest")
    bits = [F.when(F.expr(failed), 1 << k).otherwise(0) for k, failed in enumerate(filters.values())]
    return known.withColumn("fails", sum(bits, F.lit(0)))


def audit_filters(docs: DataFrame, labels: DataFrame, filters: Mapping[str, str] = FILTERS, id_col: str = "doc_id",
                  text_col: str = "text", part_col: str = "lang") -> DataFrame:
    """What each filter does at each place of each order, in each part of the corpus.

    ``labels`` has ``id_col``, ``quality`` (1 is good) and ``toxic`` (1 is
    toxic) for some documents; with several labels any good or toxic one
    counts.  Returns one row per ``part``, ``filter_order`` and ``step``, with
    documents ``kept`` after the step, ``removed`` by it, ``redundant``
    (failing, but removed earlier), ``unique_fails`` (failing only this
    filter), ``good_lost`` and ``toxic_lost`` among the removed, and
    ``shapley``, what the filter removes summed over all orders.  The number
    of orders is the factorial of the number of filters.  An empty table gives
    no rows.
    """
    rated = labels.groupBy(F.col(id_col).cast("long").alias("id")).agg(
        F.max(F.coalesce(F.col("quality") == 1, F.lit(False))).alias("good"),
        F.max(F.coalesce(F.col("toxic") == 1, F.lit(False))).alias("toxic"))
    counts = (filter_failures(docs, filters, id_col, text_col, part_col).select("id", "part", "fails").join(rated, "id", "left")
              .groupBy("part", "fails").agg(F.count(F.lit(1)).alias("n"), F.count_if("good").alias("good"), F.count_if("toxic").alias("toxic")))

    bit = {name: 1 << k for k, name in enumerate(filters)}
    steps = [{"filter_order": "".join(order), "step": k + 1, "bit": bit[order[k]], "before": sum(bit[name] for name in order[:k])}
             for order in permutations(filters) for k in range(len(order))]
    every = counts.withColumn("steps", F.from_json(
        F.lit(json.dumps(steps)), "array<struct<filter_order string, step int, bit int, before int>>"))
    each = every.select("part", "fails", "n", "good", "toxic", F.inline("steps"))
    fails, earlier = F.col("fails").bitwiseAND(F.col("bit")) > 0, F.col("fails").bitwiseAND(F.col("before")) > 0

    def total(where: Column, what: Column | str = "n") -> Column:
        return F.sum(F.when(where, F.col(what) if isinstance(what, str) else what).otherwise(0))

    return each.groupBy("part", "filter_order", "step").agg(
        total(~fails & ~earlier).alias("kept"), total(fails & ~earlier).alias("removed"), total(fails & earlier).alias("redundant"),
        total(F.col("fails") == F.col("bit")).alias("unique_fails"), total(fails & ~earlier, "good").alias("good_lost"),
        total(fails & ~earlier, "toxic").alias("toxic_lost"),
        total(fails, (F.col("n") * factorial(len(filters)) / F.bit_count("fails")).cast("long")).alias("shapley"))
