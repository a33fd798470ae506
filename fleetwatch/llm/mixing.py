"""Mix sources to target weights by a budget that flows down a tree of domains, languages and sources.

A node shares its token budget among its children by weight.  A child that
cannot use its share leaves the rest to its siblings, and since no node is
given more than its documents can supply, a shortage reaches the siblings of
an ancestor only when its own siblings are exhausted.  Every leaf then repeats
its documents for as many whole epochs as its budget holds, and adds the first
documents of one more epoch in a seeded order.

All steps are DataFrame functions.  The seeded order is cut into buckets of
about ``BUCKET_ROWS`` documents: running totals are taken over buckets, and
over single documents only in the bucket where a budget ends.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fleetwatch.llm.tables import WORD, small_side, stored, text_column

BUCKET_ROWS = 10_000
MAX_EPOCHS = 4


def share_budget(nodes: DataFrame, parent: Sequence[str]) -> DataFrame:
    """Give each node its share of ``parent_budget`` as ``budget``.

    ``nodes`` has the ``parent`` columns, ``weight`` and ``supply``.  Nodes
    whose supply is smallest for their weight are filled first; the others
    split what remains by weight.  A weight of zero gives nothing.
    """
    family = Window.partitionBy(*parent) if parent else Window.partitionBy(F.lit(0))
    filled = family.orderBy(F.col("supply") / F.col("weight"), *[c for c in nodes.columns if c not in parent])
    earlier = filled.rowsBetween(Window.unboundedPreceding, -1)
    taken = F.coalesce(F.sum("supply").over(earlier), F.lit(0.0))
    rate = (F.col("parent_budget") - taken) / F.sum("weight").over(filled.rowsBetween(0, Window.unboundedFollowing))
    return (nodes.where("weight > 0").withColumn("rate", rate)
            .withColumn("full", F.col("supply") <= F.col("weight") * F.col("rate") * (1 + 1e-12))
            .withColumn("open_rate", F.max(F.when(~F.col("full"), F.col("rate"))).over(family))
            .withColumn("budget", F.when(F.col("full"), F.col("supply")).otherwise(F.col("weight") * F.col("open_rate")))
            .drop("rate", "full", "open_rate"))


def leaf_budgets(leaves: DataFrame, levels: Sequence[str], weights: Mapping[tuple, float], tokens: float) -> DataFrame:
    """Add each leaf's ``budget`` in tokens.

    ``leaves`` has the ``levels``, which are not null, and ``supply``.
    ``weights`` maps paths from the root, such as ``("web", "en")``, to their
    weight among their siblings; a path that is not named weighs 1.
    """
    spark = leaves.sparkSession
    budgets = None
    for depth in range(1, len(levels) + 1):
        path, parent = list(levels[:depth]), list(levels[:depth - 1])
        nodes = leaves.groupBy(*path).agg(F.sum("supply").cast("double").alias("supply"))
        named = [(*k, float(w)) for k, w in weights.items() if len(k) == depth]
        if named:
            kind = ", ".join(f"`{c}` string" for c in path) + ", weight double"
            nodes = nodes.join(F.broadcast(spark.createDataFrame(named, kind)), path, "left")
        nodes = nodes.withColumn("weight", F.coalesce("weight", F.lit(1.0)) if named else F.lit(1.0))
        if budgets is None:
            nodes = nodes.withColumn("parent_budget", F.least(F.lit(float(tokens)), F.sum("supply").over(Window.partitionBy(F.lit(0)))))
        else:
            nodes = nodes.join(budgets.withColumnRenamed("budget", "parent_budget"), parent)
        budgets = share_budget(nodes, parent).select(*path, "budget")
    return leaves.join(budgets, list(levels))


def mix_sources(docs: DataFrame, levels: Sequence[str], weights: Mapping[tuple, float], tokens: float | None = None,
                seed: int = 0, max_epochs: int = MAX_EPOCHS, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Select documents so that the tokens of each group follow the target ``weights``.

    ``levels`` are columns of ``docs`` from the root of the tree to its
    leaves; null is a group named ``unknown``.  ``tokens`` is the size of the
    mix, by default that of ``docs``.  A token is a word between ASCII white
    space.  A document is used at most ``max_epochs`` times.

    Returns ``id_col``, the levels, ``n_tokens`` and ``epoch``, one row per
    use.  A leaf's last document is the one that reaches its budget.
    Documents without words are never selected.  Repeated ids are expected to
    be the same document and are selected together.
    """
    names = [f"level_{k}" for k in range(len(levels))]
    counted = stored(docs.select(
        F.col(id_col).alias("id"), *[F.coalesce(F.col(c).cast("string"), F.lit("unknown")).alias(n) for c, n in zip(levels, names, strict=True)],
        F.regexp_count(text_column(text_col), F.lit(WORD)).cast("long").alias("n_tokens")).where("n_tokens > 0"), "mixing")
    leaves = stored(counted.groupBy(*names).agg(F.sum("n_tokens").alias("tokens"), F.count(F.lit(1)).alias("rows"))
                    .withColumn("supply", F.col("tokens") * F.lit(max_epochs)), "mixing")
    size = tokens if tokens is not None else leaves.agg(F.coalesce(F.sum("tokens"), F.lit(0))).first()[0]
    whole = F.floor(F.col("budget") / F.col("tokens") + 1e-9)
    leaves = leaf_budgets(leaves, names, weights, size).select(
        *names, whole.alias("whole_epochs"), F.greatest(F.col("budget") - whole * F.col("tokens"), F.lit(0.0)).alias("rest"),
        F.ceil(F.col("rows") / BUCKET_ROWS).alias("buckets"))
    leaves = stored(leaves, "mixing")

    drawn = F.xxhash64("id", F.lit(seed), "whole_epochs")
    placed = counted.join(small_side(leaves, 100_000), names).withColumn("drawn", drawn).withColumn(
        "bucket", F.pmod(F.shiftrightunsigned("drawn", 20), F.col("buckets")))
    buckets = placed.groupBy(*names, "bucket").agg(F.sum("n_tokens").alias("sum"))
    until = Window.partitionBy(*names).orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1)
    buckets = stored(buckets.withColumn("before", F.coalesce(F.sum("sum").over(until), F.lit(0))), "mixing")

    placed = placed.join(small_side(buckets, 100_000), [*names, "bucket"])
    inside = placed.where(F.col("before") + F.col("sum") <= F.col("rest"))
    order = Window.partitionBy(*names, "bucket").orderBy("drawn", "id").rowsBetween(Window.unboundedPreceding, -1)
    edge = (placed.where((F.col("before") < F.col("rest")) & (F.col("before") + F.col("sum") > F.col("rest")))
            .withColumn("before", F.col("before") + F.coalesce(F.sum("n_tokens").over(order), F.lit(0)))
            .where("before < rest"))
    last = inside.unionByName(edge).select("id", *names, "n_tokens", (F.col("whole_epochs") + 1).cast("int").alias("epoch"))
    earlier = placed.where("whole_epochs > 0").select(
        "id", *names, "n_tokens", F.explode(F.sequence(F.lit(1), F.col("whole_epochs").cast("int"))).alias("epoch"))
    return last.unionByName(earlier).withColumnsRenamed({"id": id_col, **dict(zip(names, levels, strict=True))})
