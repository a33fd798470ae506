"""Exact ranks and nearest-rank percentiles without one task per group.

Spark's exact ``percentile`` gathers every value of a group in one task, so a
hot group (one server holding a third of the samples) would land on a single
executor.  Here rows are range-partitioned on (group, value) instead, which
splits a hot group over many tasks.  Each task counts its slice of every
group; prefix sums over those (small) per-slice counts give each slice's
starting rank, and a row's rank is that start plus its rank inside the slice.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def _partitions(df: DataFrame) -> int:
    spark = df.sparkSession
    return int(spark.conf.get("spark.sql.shuffle.partitions", "200"))


def range_slices(df: DataFrame, cols: Sequence, partitions: int | None = None) -> DataFrame:
    """Range-partition on ``cols`` and tag rows with their slice id, materialised once.

    Range bounds come from sampling, so two evaluations of the same plan
    may cut different slices; the slices are therefore checkpointed to the
    shared folder, and every later branch (per-slice summaries, local scans)
    reads the same slice ids.  The checkpoint also survives executor loss.
    """
    from fleetwatch.session import shared_dir

    shared_dir(df.sparkSession)
    n = partitions or _partitions(df)
    cut = df.repartitionByRange(n, *[F.col(c) if isinstance(c, str) else c for c in cols])
    return cut.withColumn("_slice", F.spark_partition_id()).checkpoint(eager=True)


def ranked_within(df: DataFrame, groups: Sequence[str], value: str, rank_col: str = "rank",
                  partitions: int | None = None) -> DataFrame:
    """Add the 1-based ascending rank of ``value`` within ``groups``.

    Equal values get distinct consecutive ranks in an unspecified order.
    NaN sorts above every number, nulls first.
    """
    groups = list(groups)
    sliced = range_slices(df, [*groups, value], partitions)
    counts = sliced.groupBy("_slice", *groups).agg(F.count(F.lit(1)).alias("_n"))
    before = Window.partitionBy(*groups).orderBy("_slice").rowsBetween(Window.unboundedPreceding, -1)
    starts = counts.withColumn("_start", F.coalesce(F.sum("_n").over(before), F.lit(0))).drop("_n")
    local = Window.partitionBy("_slice", *groups).orderBy(F.col(value))
    ranked = sliced.withColumn("_local", F.row_number().over(local))
    return (
        ranked.join(starts, ["_slice", *groups])
        .withColumn(rank_col, F.col("_start") + F.col("_local"))
        .drop("_slice", "_start", "_local")
    )


def nearest_rank_percentiles(df: DataFrame, groups: Sequence[str], value: str,
                             targets: dict[str, tuple[int, int]]) -> DataFrame:
    """Nearest-rank percentiles per group.

    ``targets`` maps an output column to a fraction ``(num, den)``; the
    result is the smallest value v with at least ``num/den * n`` of the
    group's values <= v, i.e. the value of rank ``ceil(num * n / den)``
    (computed in exact integer arithmetic).  Rows with a null value are
    ignored.  One row per group with at least one value.
    """
    from fleetwatch.operators.sequence import running_totals
    from fleetwatch.session import shared_dir

    groups = list(groups)
    vals = df.select(*groups, value).where(F.col(value).isNotNull())
    # Equal values are counted first, so a value that fills a group is one row.
    shared_dir(df.sparkSession)
    counted = vals.groupBy(*groups, value).agg(F.count(F.lit(1)).alias("_n")).checkpoint(eager=True)
    sizes = counted.groupBy(*groups).agg(F.sum("_n").alias("_size"))
    wanted = sizes.select(
        *groups,
        F.explode(
            F.array(
                *[
                    F.struct(
                        F.lit(name).alias("_name"),
                        F.greatest(F.lit(1), F.expr(f"div(_size * {num} + {den - 1}, {den})")).alias("_rank"),
                    )
                    for name, (num, den) in targets.items()
                ]
            )
        ).alias("_t"),
    ).select(*groups, "_t._name", "_t._rank")
    totals = running_totals(counted, groups, value, ["_n"])
    hits = totals.join(wanted, groups).where((F.col("_rank") <= F.col("_cum__n")) & (F.col("_rank") > F.col("_cum__n") - F.col("_n")))
    pivoted = hits.groupBy(*groups).pivot("_name", list(targets)).agg(F.first(value))
    return pivoted
