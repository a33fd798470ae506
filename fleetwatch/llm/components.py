"""Connected components of a link table, by distributed union-find."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetwatch.llm.tables import stored


def components(links: DataFrame) -> DataFrame:
    """Smallest reachable id of every linked id.

    ``links`` has two integer columns ``a`` and ``b``; the result has ``id``
    and ``root`` for every id that is linked to a smaller one.  Each round
    hangs all neighbours of an id under the smallest of them, first the larger
    neighbours and then the smaller ones, until nothing moves.  The table
    never holds more rows than there are links, and the number of rounds grows
    with the logarithm of the longest chain.
    """
    tree = stored(links.where("a <> b").select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v")).distinct(),
                  "components")
    state = _fingerprint(tree)
    while True:
        both = tree.unionByName(tree.select(F.col("v").alias("u"), F.col("u").alias("v")))
        lowest = both.groupBy("u").agg(F.least(F.min("v"), F.col("u")).alias("m"))
        hung = both.where("v > u").join(lowest, "u").select(F.col("v").alias("u"), F.col("m").alias("v")).distinct()
        parent = hung.groupBy("u").agg(F.min("v").alias("m"))
        rest = hung.join(parent, "u").where("v <> m").select(F.col("v").alias("u"), F.col("m").alias("v"))
        tree = stored(rest.unionByName(parent.select("u", F.col("m").alias("v"))).distinct(), "components")
        before, state = state, _fingerprint(tree)
        if state == before:
            return tree.select(F.col("u").alias("id"), F.col("v").alias("root"))


def _fingerprint(tree: DataFrame) -> tuple:
    return tuple(tree.agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64("u", "v")), F.bit_xor(F.xxhash64("v", "u"))).first())
