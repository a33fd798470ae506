"""Near-duplicate groups of documents by SuperMinHash, banding, exact checks and union-find.

SuperMinHash gives each shingle a random permutation of the signature's places
and a fractional rank in each.  The ranks of one shingle are correlated, which
lowers the variance of the signature, and the work on a document stops as soon
as no later rank can lower any place.

Documents that share a band of their signature form a bucket.  No bucket is
expanded into its pairs: its members are compared with its best-connected
member only.  Where that leaves a bucket in several components, the members
are matched on their rarest shingles, which finds every remaining link exactly.
Documents with equal shingle sets count as one document throughout.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fleetwatch.llm.components import components
from fleetwatch.llm.hashing import mix, powers, shingle_sets, text_rows, words
from fleetwatch.llm.tables import ship_code, small_side, stored

SHINGLE = 5
SIMILARITY = 0.75
BANDS = 32
BAND_ROWS = 4
_STEP = np.uint64(0x9E3779B97F4A7C15)
_STEPS = np.arange(1, 1025, dtype=np.uint64) * _STEP
_RANK_BITS = np.uint64(40)


def superminhash(elements: np.ndarray, places: int) -> np.ndarray:
    """Signature of a non-empty set of distinct 64-bit hashes.

    A place holds the lowest rank that any element has there: the step at
    which the element's permutation reaches the place, plus a random fraction,
    as a fixed-point number of 40 fractional bits.
    """
    lowest = np.full(places, np.iinfo(np.uint64).max, dtype=np.uint64)
    rows = np.arange(len(elements))
    order = None
    for step in range(places):
        floor = np.uint64(step) << _RANK_BITS
        if lowest.max() < floor:
            break
        drawn = mix(elements + _STEPS[step])
        pick = step + ((drawn & np.uint64(0xFFFFFF)) % np.uint64(places - step)).astype(np.int64)
        if step == 0:
            place = pick
        else:
            if order is None:
                order = np.tile(np.arange(places, dtype=np.int32), (len(elements), 1))
                order[rows, first], order[:, 0] = 0, first
            place = order[rows, pick]
            order[rows, pick] = order[:, step]
            order[:, step] = place
        if step == 0:
            first = pick
        np.minimum.at(lowest, place, floor | (drawn >> np.uint64(24)))
    return lowest


def band_keys(signature: np.ndarray, bands: int) -> np.ndarray:
    """One hash per band; bands at different positions never share one."""
    rows = signature.reshape(bands, -1)
    joined = (mix(rows) * powers(rows.shape[1] + 1)[0][:rows.shape[1]]).sum(axis=1, dtype=np.uint64)
    return mix(joined + np.arange(bands, dtype=np.uint64))


def _sets(batch: pa.RecordBatch) -> Iterator[np.ndarray]:
    for _, _, data, offsets in text_rows(batch.column("text")):
        yield from shingle_sets(*words(data, offsets), SHINGLE)


def _lists(arrays: list[np.ndarray]) -> pa.Array:
    ends = np.cumsum([0, *map(len, arrays)]).astype(np.int32)
    flat = np.concatenate([np.zeros(0, np.uint64), *arrays]).view(np.int64)
    return pa.ListArray.from_arrays(pa.array(ends), pa.array(flat))


def signatures(docs: DataFrame, bands: int = BANDS, band_rows: int = BAND_ROWS) -> DataFrame:
    """``id``, number of shingles, a 128-bit digest of the shingle set and the band keys of each ``id``, ``text``."""
    ship_code()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes, one, two, keys = [], [], [], []
            for found in _sets(batch):
                sizes.append(len(found))
                one.append(int(mix(found).sum(dtype=np.uint64).astype(np.int64)))
                two.append(int(mix(found ^ _STEP).sum(dtype=np.uint64).astype(np.int64)))
                keys.append(band_keys(superminhash(found, bands * band_rows), bands) if len(found) else found)
            yield pa.RecordBatch.from_arrays(
                [batch.column("id"), pa.array(sizes, pa.int64()), pa.array(one, pa.int64()), pa.array(two, pa.int64()),
                 _lists(keys)], names=["id", "n_shingles", "set_a", "set_b", "keys"])

    return docs.mapInArrow(run, "id long, n_shingles long, set_a long, set_b long, keys array<long>")


def shingle_table(docs: DataFrame) -> DataFrame:
    """``id`` and ``shingles``, the distinct shingle hashes of each ``id``, ``text``."""
    ship_code()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.RecordBatch.from_arrays([batch.column("id"), _lists(list(_sets(batch)))], names=["id", "shingles"])

    return docs.mapInArrow(run, "id long, shingles array<long>")


def confirmed(pairs: DataFrame, sets: DataFrame, similarity: float) -> DataFrame:
    """The pairs ``a``, ``b`` whose full shingle sets are at least ``similarity`` alike."""
    left = sets.select(F.col("id").alias("a"), F.col("shingles").alias("of_a"))
    right = sets.select(F.col("id").alias("b"), F.col("shingles").alias("of_b"))
    shared = F.size(F.array_intersect("of_a", "of_b"))
    percent = round(similarity * 100)
    return (pairs.join(left, "a").join(right, "b")
            .where(100 * shared >= percent * (F.size("of_a") + F.size("of_b") - shared)).select("a", "b"))


def _rare_shingle_pairs(members: DataFrame, sets: DataFrame, similarity: float) -> DataFrame:
    """Every pair of different components that can still be alike, found through rare shingles.

    Two sets that are alike share one of their rarest shingles, at places
    that leave room for the overlap they need.  ``members`` has ``id`` and
    ``root``.  For each shingle only members outside its largest component
    look for partners.
    """
    each = members.join(sets, "id").select("id", "root", F.size("shingles").alias("n"), F.explode("shingles").alias("s"))
    spread = each.groupBy("s", "root").agg(F.count(F.lit(1)).alias("c")).groupBy("s").agg(
        F.sum("c").alias("df"), F.max_by("root", F.struct("c", "root")).alias("major"),
        (F.min("root") != F.max("root")).alias("mixed"))
    rank = F.row_number().over(Window.partitionBy("id").orderBy("df", "s"))
    rare = stored(each.join(spread, "s").withColumn("place", rank)
                  .where((F.col("place") <= F.col("n") - F.ceil(F.col("n") * similarity) + 1) & F.col("mixed"))
                  .select("s", "id", "root", "n", "place", (F.col("root") != F.col("major")).alias("minor")), "near-duplicates")
    x = rare.where("minor").select("s", *[F.col(c).alias(f"x_{c}") for c in ("id", "root", "n", "place")])
    y = rare.select("s", *[F.col(c).alias(f"y_{c}") for c in ("id", "root", "n", "place")])
    room = 1 + F.least(F.col("x_n") - F.col("x_place"), F.col("y_n") - F.col("y_place"))
    return (x.join(y, "s").where((F.col("x_root") != F.col("y_root"))
                                 & (room * (1 + similarity) >= (F.col("x_n") + F.col("y_n")) * similarity - 1e-6))
            .select(F.least("x_id", "y_id").alias("a"), F.greatest("x_id", "y_id").alias("b")).distinct())


def near_duplicate_groups(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                          similarity: float = SIMILARITY) -> DataFrame:
    """Group documents whose sets of five-word shingles are at least ``similarity`` alike.

    Returns ``id_col``, ``n_shingles`` and ``component_id``, the smallest id
    reachable over links.  A text of fewer than five words is one shingle; a
    null or blank text has none and stays alone.  Rows that repeat an id are
    the same document.  Other columns of ``docs`` are ignored.
    """
    texts = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
    marks = stored(signatures(texts), "near-duplicates")
    same = marks.where("n_shingles > 0").groupBy("set_a", "set_b").agg(F.min("id").alias("first"),
                                                                     F.max("id").alias("last"))
    same = stored(same, "near-duplicates")
    firsts = marks.join(same.select(F.col("first").alias("id")), "id").dropDuplicates(["id"])

    placed = firsts.select("id", F.col("n_shingles").alias("n"), F.explode("keys").alias("key"))
    crowded = placed.groupBy("key").agg(F.count(F.lit(1)).alias("members")).where("members > 1")
    shared = stored(placed.join(crowded, "key"), "near-duplicates")
    degree = shared.groupBy("id").agg(F.sum("members").alias("degree"))
    centre = shared.join(degree, "id").groupBy("key").agg(
        F.max_by(F.struct("id", "n"), F.struct("degree", -F.col("id"))).alias("centre"))
    sizes_fit = (F.least("n", "centre.n") >= similarity * F.greatest("n", "centre.n") - 1e-6)
    pairs = stored(shared.join(stored(centre, "near-duplicates"), "key").where((F.col("id") != F.col("centre.id")) & sizes_fit)
                   .select(F.least("id", "centre.id").alias("a"), F.greatest("id", "centre.id").alias("b")).distinct(),
                   "near-duplicates")
    involved = stored(shared.select("id").distinct(), "near-duplicates")
    sets = stored(shingle_table(texts.join(small_side(involved), "id", "left_semi")).dropDuplicates(["id"]), "near-duplicates")
    links = stored(confirmed(pairs, sets, similarity), "near-duplicates")
    roots = components(links)

    rooted = involved.join(roots, "id", "left").select("id", F.coalesce("root", "id").alias("root"))
    split = shared.join(rooted, "id").groupBy("key").agg(F.min("root").alias("lo"), F.max("root").alias("hi")).where("lo <> hi")
    open_ids = shared.join(split.select("key"), "key", "left_semi").select("id").distinct()
    more = stored(confirmed(_rare_shingle_pairs(rooted.join(open_ids, "id"), sets, similarity), sets, similarity),
                  "near-duplicates")
    if not more.isEmpty():
        roots = components(roots.select(F.col("id").alias("a"), F.col("root").alias("b")).unionByName(more))

    copies = same.where("first <> last").select("set_a", "set_b", "first")
    first = F.when(F.col("n_shingles") > 0, F.coalesce("first", "id")).otherwise(F.col("id"))
    return (marks.select("id", "n_shingles", "set_a", "set_b").join(copies, ["set_a", "set_b"], "left")
            .select("id", "n_shingles", first.alias("first"))
            .join(roots.select(F.col("id").alias("first"), "root"), "first", "left")
            .select(F.col("id").alias(id_col), "n_shingles", F.coalesce("root", "first").alias("component_id")))
