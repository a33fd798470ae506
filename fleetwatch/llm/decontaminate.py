"""Find benchmark items inside documents by size-partitioned MinHash containment search.

Plain MinHash compares two whole sets, so a short item drowns in a long
document.  Here only items have sketches: their shingles with the lowest
hashes.  A document that contains an item contains its sketch as well, in the
same proportion, however long the document is.  Items are partitioned by size:
each class has its own sketch length and the number of sketch shingles that
make a document a candidate.  Candidates are then confirmed on full sets.

All steps are DataFrame functions.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetwatch.llm.tables import small_side, stored

SHINGLE = 5
CONTAINED = 0.75
#: Greatest number of shingles in an item of the class, sketch length, shingles needed for a candidate.  At a
#: containment of 0.75 a document misses the last condition less than once in a million items.
SIZE_CLASSES = [(16, 16, 1), (64, 24, 6), (None, 32, 10)]
_GAPS = " \t\n\x0b\f\r"


def with_words(texts: DataFrame) -> DataFrame:
    """Replace ``text`` by ``words``, in lower case and separated by ASCII white space; a null or blank text has none."""
    others = [c for c in texts.columns if c != "text"]
    trimmed = F.btrim(F.lower("text"), F.lit(_GAPS))
    none = F.array().cast("array<string>")
    words = F.when(trimmed == "", none).otherwise(F.split(trimmed, r"[\x20\x09-\x0D]+"))
    # Exploding a list of one keeps the optimizer from splitting the text anew for every shingle.
    return texts.select(*others, F.explode(F.array(F.coalesce(words, none))).alias("words"))


def runs_of(size: int) -> Column:
    """Hashes of all runs of ``size`` of the ``words``, in order and with repeats; none if there are fewer."""
    each = F.transform(F.sequence(F.lit(0), F.size("words") - size), lambda i: F.xxhash64(*[F.get("words", i + k) for k in range(size)]))
    return F.when(F.size("words") >= size, each).otherwise(F.array().cast("array<long>"))


def with_shingles(texts: DataFrame, sizes: Sequence[int] = (SHINGLE,)) -> DataFrame:
    """Replace ``text`` by ``shingles``, the hashes of its runs of as many words as ``sizes`` say."""
    others = [c for c in texts.columns if c != "text"]
    return with_words(texts).select(*others, F.concat(*[runs_of(size) for size in sizes]).alias("shingles"))


def _by_class(size: Column, column: int) -> Column:
    value = F.lit(SIZE_CLASSES[-1][column])
    for row in reversed(SIZE_CLASSES[:-1]):
        value = F.when(size <= row[0], row[column]).otherwise(value)
    return value


def contaminated(docs: DataFrame, items: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                 item_col: str = "item_id", item_text_col: str = "text", contained: float = CONTAINED) -> DataFrame:
    """Documents that contain at least ``contained`` of the distinct shingles of a benchmark item.

    One row per document and item: ``id_col``, ``item_col`` and the
    ``containment``.  A shingle is a run of five words; an item of fewer words
    is one shingle of its own length, which is looked for everywhere in a
    document.  Items without words match nothing; rows that repeat an item are
    one item per different text.  Rows that repeat a document count as one,
    and documents without an id are left out.
    """
    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    wanted = with_words(items.select(F.col(item_col).alias("item"), F.col(item_text_col).alias("text")))
    own = F.least(F.size("words"), F.lit(SHINGLE))
    shingles = runs_of(SHINGLE)
    for short in range(1, SHINGLE):
        shingles = F.when(own == short, runs_of(short)).otherwise(shingles)
    wanted = wanted.select("item", own.alias("length"), shingles.alias("shingles")).select("item", "length", F.array_sort(F.array_distinct("shingles")).alias("of_item")).where(F.size("of_item") > 0)
    wanted = stored(wanted.distinct().withColumn("number", F.xxhash64("item", "of_item")), "decontaminate")

    sizes = sorted(r["length"] for r in wanted.select("length").distinct().collect()) or [SHINGLE]
    size = F.size("of_item")
    sketches = stored(wanted.select("number", _by_class(size, 2).alias("needed"), F.explode(
        F.slice("of_item", F.lit(1), _by_class(size, 1))).alias("shingle")), "decontaminate")
    hits = (with_shingles(texts, sizes).select("id", F.explode("shingles").alias("shingle")).join(small_side(sketches), "shingle")
            .distinct().groupBy("id", "number").agg(F.count(F.lit(1)).alias("hits"), F.first("needed").alias("needed")))
    candidates = stored(hits.where("hits >= needed").select("id", "number"), "decontaminate")

    suspects = with_shingles(texts.join(small_side(stored(candidates.select("id").distinct(), "decontaminate")), "id", "left_semi"), sizes)
    found = F.size(F.array_intersect("of_item", "shingles"))
    return (candidates.join(suspects, "id").join(wanted, "number")
            .select("id", "item", (found / F.size("of_item")).alias("containment"))
            .where(F.col("containment") >= contained).groupBy("id", "item").agg(F.max("containment").alias("containment"))
            .withColumnsRenamed({"id": id_col, "item": item_col}))
