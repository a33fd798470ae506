"""Removal of byte strings that repeat anywhere in a corpus, by merging suffix orders of text shards.

A byte goes if it is covered by a string of ``SPAN`` bytes that also begins
earlier in the corpus.  The work is split so that equal strings always meet:

1. Every string has an anchor, the run of ``GRAM`` bytes in it with the
   lowest hash.  Neighbouring strings with the same anchor form a context.
   A context whose anchor occurs nowhere else cannot repeat and ends here; a
   context equal to an earlier one is a repeat as a whole.
   Text that repeats itself at once, as a ruled line does, is settled where it
   is read, so that it does not send one context per byte to the same task.
2. What remains has an anchor in common with different contexts.  It is cut
   into pieces of a few strings each that share a core of bytes, and pieces
   with the same core go to the same task.  Where very many contexts share an
   anchor, as at the ends of a passage that many documents quote, each piece
   is a single string known by its hashes: equal ones lie side by side after
   sorting, and no task has to hold them.
3. There the pieces' Burrows-Wheeler transforms are merged
   (``suffix_merge``), and the repeated intervals give the later copies.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StructType

from fleetwatch.llm.hashing import BYTE_VALUE, mix, powers, range_hashes, text_rows
from fleetwatch.llm.suffix_merge import later_repeats
from fleetwatch.llm.tables import keyed, ship_code, stored, text_column

SPAN = 100
GRAM = 40
PIECE = 20  # strings in a piece
CROWD = 1000  # different contexts of an anchor that are merged together at most
PACK = 1 << 18  # bytes merged at a time
SEGMENT = 1 << 22
SPANS = ArrayType(StructType().add("start", "long").add("end", "long"))
_SETTLED = 1023  # stands for the distance to the anchor in a run that needs no search
_PLACE = np.uint64(0xFFFFFF)
_OTHER = np.uint64(0xD6E8FEB86659FD93)


def anchors(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, ...]:
    """Anchor hash, context hash, first string, number of strings and anchor place of each context in ``data``.

    Contexts never cross the row ``offsets``.
    """
    up, down = powers(len(data) + 1)
    values = BYTE_VALUE[data]
    sums = np.zeros(len(data) + 1, dtype=np.uint64)
    np.cumsum(values * up[:len(data)], out=sums[1:])
    grams = mix((sums[GRAM:] - sums[:-GRAM]) * down[:len(data) - GRAM + 1])
    lowest = (grams & ~_PLACE) | np.arange(len(grams), dtype=np.uint64)
    width, covered = SPAN - GRAM + 1, 1
    while covered < width:  # minimum over ever longer runs
        step = min(covered, width - covered)
        lowest = np.minimum(lowest[:-step], lowest[step:])
        covered += step
    edge = np.zeros(len(lowest) + 1, dtype=bool)
    edge[1:-1] = lowest[1:] != lowest[:-1]
    edge[0] = True
    edge[offsets[offsets < len(lowest)]] = True
    first = np.flatnonzero(edge[:-1])
    row_end = offsets[np.searchsorted(offsets, first, "right")]
    count = np.minimum(np.append(first[1:], len(lowest)), row_end - SPAN + 1) - first
    first, count = first[count > 0], count[count > 0]
    place = (lowest[first] & _PLACE).astype(np.int64)
    return grams[place], range_hashes(values, first, first + count + SPAN - 1, _OTHER), first, count, place


def settled_runs(context: np.ndarray, row: np.ndarray, first: np.ndarray, count: np.ndarray
                 ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Which contexts equal an earlier one of their row, and the first context and number of strings of each run of them.

    A run has fewer than 1,000 strings; longer ones are several runs.
    """
    order = np.lexsort((context, row))
    again = np.zeros(len(order), dtype=bool)
    again[order[1:]] = (np.diff(context[order]) == 0) & (np.diff(row[order]) == 0)
    at = np.flatnonzero(again)
    if not len(at):
        return again, at, at
    new = np.flatnonzero((np.diff(at) != 1) | (np.diff(row[at]) != 0) | (np.diff(first[at] // 900) != 0)) + 1
    begin = np.append(0, new)
    return again, at[begin], np.add.reduceat(count[at], begin)


def context_table(docs: DataFrame) -> DataFrame:
    """The contexts of every ``id``, ``text``: ``anchor``, ``context``, ``id`` and the packed ``place``.

    ``place`` holds the first string's offset, then the distance to the
    anchor and the number of strings in ten bits each.  Runs that repeat
    earlier text of the same document have the distance ``_SETTLED`` and a
    random anchor.
    """
    ship_code()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = batch.column("id").to_numpy(zero_copy_only=False)
            for lo, hi, data, offsets in text_rows(batch.column("text")):
                for start in range(0, len(data), SEGMENT):  # only a text that comes alone is longer
                    part = data[start:start + SEGMENT + SPAN - 1]
                    if len(part) < SPAN:
                        continue
                    cuts = offsets if len(data) <= SEGMENT else np.array([0, len(part)])
                    anchor, context, first, count, place = anchors(part, cuts)
                    row = np.searchsorted(offsets, first + start, "right") - 1
                    packed = ((first + start - offsets[row]) << 20) | ((place - first) << 10) | count
                    again, run_at, strings = settled_runs(context, row, first, count)
                    packed[run_at] = (packed[run_at] >> 20 << 20) | (_SETTLED << 10) | strings
                    anchor[run_at] = mix(mix(ids[lo:hi][row[run_at]].astype(np.uint64)) + packed[run_at].astype(np.uint64))
                    again[run_at] = False
                    kept = ~again
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(anchor[kept].view(np.int64)), pa.array(context[kept].view(np.int64)),
                         pa.array(ids[lo:hi][row[kept]]), pa.array(packed[kept])], names=["anchor", "context", "id", "place"])

    return docs.mapInArrow(run, "anchor long, context long, id long, place long")


def _unpack(packed: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    return packed >> 20, (packed >> 10) & 1023, packed & 1023


def pieces(data: np.ndarray, places: np.ndarray, strings: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Core hash, whole hash, first byte and end byte of the pieces of up to ``strings`` strings of the contexts at ``places``.

    Pieces are aligned to the anchor, so equal strings fall into pieces with the same core.
    """
    first, lead, count = _unpack(places)
    anchor, end = first + lead, first + count
    nearest, farthest = (anchor - end + 1) // strings, lead // strings
    each = np.repeat(np.arange(len(first)), farthest - nearest + 1)
    turn = np.arange(len(each)) - np.searchsorted(each, each) + nearest[each]
    core = anchor[each] - turn * strings
    begin = np.maximum(core - strings + 1, first[each])
    stop = np.minimum(core + 1, end[each]) + SPAN - 1
    values = BYTE_VALUE[data]
    return range_hashes(values, core, core + SPAN - strings + 1), range_hashes(values, begin, stop, _OTHER), begin, stop


def piece_table(open_texts: DataFrame) -> DataFrame:
    """The pieces of the contexts in ``places`` and ``crowded`` of each ``id``, ``text``.

    Returns ``core``, ``whole`` (hashes), ``id``, ``start``, ``bytes``.  The
    pieces of ``crowded`` contexts are single strings, without their bytes.
    """
    ship_code()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for k in range(batch.num_rows):
                data = np.frombuffer(batch.column("text")[k].as_buffer(), np.uint8)
                for name, strings in (("places", PIECE), ("crowded", 1)):
                    places = batch.column(name)[k].values.to_numpy()
                    if not len(places):
                        continue
                    core, whole, begin, stop = pieces(data, places, strings)
                    texts = [data[b:e].tobytes() for b, e in zip(begin.tolist(), stop.tolist(), strict=True)] if strings > 1 else (
                        [b""] * len(begin))
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(core.view(np.int64)), pa.array(whole.view(np.int64)),
                         pa.array(np.full(len(core), batch.column("id")[k].as_py(), np.int64)), pa.array(begin),
                         pa.array(texts, pa.binary())], names=["core", "whole", "id", "start", "bytes"])

    return open_texts.mapInArrow(run, "core long, whole long, id long, start long, bytes binary")


def merged_repeats(pieces: DataFrame) -> DataFrame:
    """``id``, ``start`` and ``end`` of every run in ``pieces`` covered by strings that begin earlier."""
    ship_code()

    def merge(held: list[tuple]) -> pa.RecordBatch:
        _, _, ids, starts, texts = zip(*held, strict=True)
        sizes = np.array([len(t) for t in texts])
        found = later_repeats(np.frombuffer(b"".join(texts), np.uint8), np.cumsum(sizes) - sizes, np.array(ids),
                              np.array(starts), SPAN)
        return pa.RecordBatch.from_arrays([pa.array(x.astype(np.int64)) for x in found], names=["id", "start", "end"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, group, size, last = [], [], 0, None
        for batch in batches:
            copies = []
            for row in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                if last and row[:4] == last[:4]:  # the same piece from a repeated row
                    continue
                if last and row[:2] == last[:2]:  # equal to the piece before it, which begins earlier
                    copies.append((row[2], row[3], row[3] + (len(row[4]) or SPAN)))
                    last = row
                    continue
                if last and row[0] != last[0]:
                    if len(group) > 1:  # a piece alone has nothing to merge with
                        held += group
                        size += sum(len(x[4]) for x in group)
                    group = []
                    if size >= PACK:
                        yield merge(held)
                        held, size = [], 0
                if row[4]:  # single strings have no other repeats
                    group.append(row)
                last = row
            if copies:
                yield pa.RecordBatch.from_arrays([pa.array(x, pa.int64()) for x in zip(*copies, strict=True)],
                                                 names=["id", "start", "end"])
        held += group if len(group) > 1 else []
        if held:
            yield merge(held)

    dealt = pieces.repartition("core").sortWithinPartitions("core", "whole", "id", "start")
    return dealt.mapInArrow(run, "id long, start long, end long")


def cut_runs(texts: DataFrame, as_text: bool) -> DataFrame:
    """``row``, number of bytes, merged removed ``spans`` and what is ``kept`` of each ``row``, ``text``, ``runs``."""
    ship_code()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in (b.slice(lo, hi - lo) for b in batches for lo, hi, _, _ in text_rows(b.column("text"))):
            sizes, spans, kept = [], [], []
            for text, runs in zip(batch.column("text"), batch.column("runs"), strict=True):
                data = text.as_buffer().to_pybytes()
                merged, rest, at = [], [], 0
                if runs.is_valid:
                    start, end = (runs.values.field(k).to_numpy() for k in (0, 1))
                    order = np.argsort(start, kind="stable")
                    start, reach = start[order], np.maximum.accumulate(end[order])
                    new = np.flatnonzero(start[1:] > reach[:-1]) + 1
                    merged = list(zip(start[np.append(0, new)].tolist(), reach[np.append(new - 1, len(start) - 1)].tolist(),
                                      strict=True))
                for lo, hi in merged:
                    rest.append(data[at:lo])
                    at = hi
                rest.append(data[at:])
                sizes.append(len(data))
                spans.append([{"start": lo, "end": hi} for lo, hi in merged])
                kept.append("".join(r.decode(errors="ignore") for r in rest) if as_text else b"".join(rest))
            kind = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))
            yield pa.RecordBatch.from_arrays(
                [batch.column("row"), pa.array(sizes, pa.int64()), pa.array(spans, kind),
                 pa.array(kept, pa.string() if as_text else pa.binary())], names=["row", "n_bytes", "spans", "kept"])

    kind = texts.select("row").schema.add("n_bytes", "long").add("spans", SPANS)
    return texts.mapInArrow(run, kind.add("kept", "string" if as_text else "binary"))


def remove_repeats(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", as_text: bool = False) -> DataFrame:
    """Cut every byte covered by a ``SPAN``-byte string that begins earlier in the corpus.

    Earlier means in a document with a smaller id, or before it in the same
    one; strings overlap, never cross documents, and are judged on the texts
    as they came.  Returns the rows of ``docs`` without their text, with
    ``n_bytes``, the removed ``spans`` in bytes and the ``kept`` bytes, in
    place of columns of these names.  With ``as_text``, ``kept`` is text, and
    characters that a cut went through are left out.  A null text is empty.
    Rows with equal id and text are one document: they do not count as repeats
    of each other, and each is cut alike.  Different texts of one id are
    documents of their own, as are texts without an id; both count as later
    than usual ids (see ``keyed``).
    """
    others = [c for c in docs.columns if c not in (text_col, "n_bytes", "spans", "kept")]
    named = keyed(docs.select(F.col(id_col).alias("id"), text_column(text_col).alias("text"), F.struct(*others).alias("row")), "id")
    named = named.select(F.col("key").alias("id"), "text", "row")
    texts = named.select("id", "text")
    same = Window.partitionBy("anchor")
    order = same.orderBy("context", "id", "place")
    settled = F.shiftright("place", 10).bitwiseAND(1023) == _SETTLED
    before = lambda c: F.coalesce(F.lag(c).over(order) == F.col(c), F.lit(False))
    contexts = (context_table(texts).withColumn("new", ~settled & ~before("context"))
                .withColumn("seen", before("context") & before("id") & before("place")).where("not seen")
                .withColumn("different", F.sum(F.col("new").cast("int")).over(same))
                .where("not new or different > 1").select("id", "place", "new", (F.col("different") > CROWD).alias("crowd")))
    contexts = stored(contexts, "repeated-text")
    start = F.shiftright("place", 20)
    copied = contexts.where("not new").select("id", start.alias("start"),
                                              (start + F.col("place").bitwiseAND(1023) + (SPAN - 1)).alias("end"))
    open_places = contexts.where("new").groupBy("id").agg(
        F.collect_list(F.when(~F.col("crowd"), F.col("place"))).alias("places"),
        F.collect_list(F.when(F.col("crowd"), F.col("place"))).alias("crowded"))
    merged = merged_repeats(piece_table(texts.join(open_places, "id")))
    runs = copied.unionByName(merged).groupBy("id").agg(F.collect_list(F.struct("start", "end")).alias("runs"))
    rows = named.join(runs, "id", "left").select("row", "text", "runs")
    return cut_runs(rows, as_text).select("row.*", "n_bytes", "spans", "kept")
