"""Quality rules whose thresholds follow each language and source.

Every document is measured once.  Mergeable quantile sketches of the measures
give the usual range of each language and source, and documents far outside it
are rejected.  A sketch counts values in buckets that each span ``WIDTH`` of
their size, so equal data always give equal thresholds.  The sketch of the
whole language counts as ``PRIOR`` more documents of each of its sources, so
the thresholds of a source become its own as it grows.
"""

from __future__ import annotations

from collections.abc import Iterator
from math import log1p

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fleetwatch.llm.hashing import BYTE_VALUE, IS_GAP, mix, powers, text_rows, words
from fleetwatch.llm.tables import ship_code, small_side, stored

SYMBOLS = b"#*$%&|<>"
MIN_WORDS = 50
MAX_REPEAT_PERCENT = 50
#: Measure: the least spread between its quartiles that is assumed, so that uniform sources don't reject ordinary texts.
SPREADS = {"symbols_per_word": 0.05, "chars_per_word": 0.5, "dup_line_share": 0.15}
#: How many spreads beyond a quartile a document may lie.
REACH = 3.0
PRIOR = 200
WIDTH = 0.01
_COUNTS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_lines"]


def repeated_words(hashes: np.ndarray) -> int:
    """Words covered by runs of three words that occur more than once."""
    if len(hashes) < 4:
        return 0
    factor = powers(4)[0]
    runs = mix(hashes[:-2] + hashes[1:-1] * factor[1] + hashes[2:] * factor[2])
    _, which, times = np.unique(runs, return_inverse=True, return_counts=True)
    again = times[which] > 1
    covered = np.zeros(len(hashes), dtype=bool)
    for k in range(3):
        covered[k:len(hashes) - 2 + k] |= again
    return int(covered.sum())


def text_measures(docs: DataFrame) -> DataFrame:
    """Add word, symbol, line and repetition counts of the column ``text`` to the other columns of ``docs``.

    Words are separated by ASCII white space, lines by line feeds.  A null
    text has no words.
    """
    ship_code()
    others = [c for c in docs.columns if c != "text"]
    is_symbol = np.zeros(256, dtype=np.int64)
    is_symbol[list(SYMBOLS)] = 1
    is_char = np.array([not IS_GAP[b] and (b & 0xC0) != 0x80 for b in range(256)], dtype=np.int64)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            counts = []
            for _, _, data, offsets in text_rows(batch.column("text")):
                hashes, at = words(data, offsets, BYTE_VALUE)
                chars = np.append(0, np.cumsum(is_char[data]))[offsets]
                symbols = np.append(0, np.cumsum(is_symbol[data]))[offsets]
                raw = data.tobytes()
                for k in range(len(offsets) - 1):
                    lines = [x for x in raw[offsets[k]:offsets[k + 1]].split(b"\n") if x.strip(b" \t\n\v\f\r")]
                    counts.append((at[k + 1] - at[k], chars[k + 1] - chars[k], symbols[k + 1] - symbols[k],
                                   len(lines) - len(set(lines)), repeated_words(hashes[at[k]:at[k + 1]]), len(lines)))
            found = np.array(counts, dtype=np.int64).reshape(-1, len(_COUNTS))
            yield pa.RecordBatch.from_arrays([*(batch.column(c) for c in others), *(pa.array(x) for x in found.T.copy())],
                                             names=[*others, *_COUNTS])

    schema = docs.select(*others).schema
    for name in _COUNTS:
        schema = schema.add(name, "long")
    return docs.mapInArrow(run, schema)


def usual_ranges(measured: DataFrame) -> DataFrame:
    """``<measure>_min`` and ``<measure>_max`` of ``SPREADS`` for each ``g_lang`` and ``g_source``."""
    step = log1p(WIDTH)
    bucket = lambda m: F.when(F.col(m) > 0, F.round(F.ln(m) / step)).otherwise(-1e9).cast("int")
    values = F.inline(F.array(*[F.struct(F.lit(m).alias("measure"), bucket(m).alias("bucket")) for m in SPREADS]))
    own = stored(measured.select("lang", "source", values).groupBy("lang", "source", "measure", "bucket").agg(
        F.count(F.lit(1)).alias("n")), "quality-rules")
    whole = own.groupBy("lang", "measure", "bucket").agg(F.sum("n").alias("n")).withColumn(
        "weight", F.col("n") * F.lit(float(PRIOR)) / F.sum("n").over(Window.partitionBy("lang", "measure")))
    whole = whole.select(F.col("lang").alias("of"), "measure", "bucket", "weight")
    lent = own.select("lang", "source").distinct().join(whole, F.col("lang").eqNullSafe(F.col("of"))).drop("of")
    group = ["lang", "source", "measure"]
    blend = lent.unionByName(own.withColumn("weight", F.col("n").cast("double")).drop("n")).groupBy(*group, "bucket").agg(F.sum("weight").alias("weight"))
    blend = (blend.withColumn("below", F.sum("weight").over(Window.partitionBy(*group).orderBy("bucket")))
             .withColumn("all", F.sum("weight").over(Window.partitionBy(*group))))

    def quantile(q: float) -> Column:
        lowest = F.min(F.when(F.col("below") >= q * F.col("all") - 1e-6, F.col("bucket")))
        return F.when(lowest > -1e9, F.exp(lowest * step)).otherwise(0.0)

    found = blend.groupBy(*group).agg(quantile(0.25).alias("low"), quantile(0.75).alias("high"))
    limits = []
    for m, spread in SPREADS.items():
        room = REACH * F.greatest(F.col("high") - F.col("low"), F.lit(spread))
        limits += [F.max(F.when(F.col("measure") == m, F.col("low") - room)).alias(f"{m}_min"),
                   F.max(F.when(F.col("measure") == m, F.col("high") + room)).alias(f"{m}_max")]
    return found.groupBy(F.col("lang").alias("g_lang"), F.col("source").alias("g_source")).agg(*limits)


def judge_quality(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", lang_col: str = "lang",
                  source_col: str = "source") -> DataFrame:
    """Measure every document and decide whether it is ``kept``.

    ``base_failed`` marks texts of fewer than ``MIN_WORDS`` words, or with
    over ``MAX_REPEAT_PERCENT`` percent of their words in repeated runs of
    three.  Of the rest, a document is kept if each measure lies within the
    adaptive range of its language and source; null languages and sources
    are groups of their own.  One row per input row, and repeated rows count
    each.
    """
    named = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"), F.col(lang_col).alias("lang"),
                        F.col(source_col).alias("source"))
    failed = (F.col("n_words") < MIN_WORDS) | (100 * F.col("n_repeat_words") > MAX_REPEAT_PERCENT * F.col("n_words"))
    per_word = F.greatest("n_words", F.lit(1))
    measured = stored(
        text_measures(named).withColumn("base_failed", failed)
        .withColumn("symbols_per_word", F.col("n_symbols") / per_word)
        .withColumn("chars_per_word", F.col("word_chars") / per_word)
        .withColumn("dup_line_share", F.col("n_dup_lines") / F.greatest("n_lines", F.lit(1))), "quality-rules")

    limits = stored(usual_ranges(measured.where("not base_failed")), "quality-rules")

    inside = ~F.col("base_failed")
    for m in SPREADS:
        inside &= F.col(m).between(F.col(f"{m}_min"), F.col(f"{m}_max"))
    same = F.col("lang").eqNullSafe(F.col("g_lang")) & F.col("source").eqNullSafe(F.col("g_source"))
    return (measured.join(small_side(limits, 100_000), same, "left")
            .select(F.col("id").alias(id_col), *_COUNTS[:5], "base_failed", F.coalesce(inside, F.lit(False)).alias("kept"),
                    *SPREADS))
