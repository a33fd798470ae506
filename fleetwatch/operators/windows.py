"""Paired samples over anchored sliding windows.

Two metric tables are paired on exact (server_id, event time); a key with m
rows on one side and n on the other stands for m * n pairs.  The pairs are
never materialised: each side is first reduced to one row per key (row count,
count, sum and max of its metric), the reduced sides are joined, and every
pair-weighted statistic is rebuilt from them (the sum of the left metric over
the pairs of a key is its sum times the right side's row count).  A hot key
therefore costs one row, not the square of its copies.

The window grid is anchored to the earliest paired sample: windows start at
times whose whole epoch second is congruent to that sample's second modulo
the slide.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fleetwatch.config import DEFAULT_BASE_DATE
from fleetwatch.functions.timeparse import event_time

US = 1_000_000


def keyed_metric(
    df: DataFrame,
    metric: str,
    base_date: str = DEFAULT_BASE_DATE,
    narrow_to_float: bool = False,
    prefix: str = "l",
    by: Sequence[str] = (),
) -> DataFrame:
    """Reduce a (ts, server_id, metric) table to one row per sample key.

    Rows with a null server id or unreadable time never pair and are dropped.
    A table that already has an ``event_time`` is not parsed again, and keeps
    the layout it is stored in.
    Columns: ``server_id, event_time, {prefix}_rows, {prefix}_n, {prefix}_sum,
    {prefix}_max`` where ``_n`` counts non-null values.  Further columns ``by``
    belong to the key.
    """
    value = F.col(metric).cast("float").cast("double") if narrow_to_float else F.col(metric).cast("double")
    keyed = df.select(
        *by,
        F.col("server_id"),
        F.col("event_time") if "event_time" in df.columns else event_time("ts", base_date).alias("event_time"),
        value.alias("v"),
    ).where(F.col("server_id").isNotNull() & F.col("event_time").isNotNull())
    return keyed.groupBy(*by, "server_id", "event_time").agg(
        F.count(F.lit(1)).alias(f"{prefix}_rows"),
        F.count("v").alias(f"{prefix}_n"),
        F.sum("v").alias(f"{prefix}_sum"),
        F.max("v").alias(f"{prefix}_max"),
    )


def paired_keys(left: DataFrame, right: DataFrame) -> DataFrame:
    """Inner join of two keyed sides; one row per key present on both."""
    return left.join(right, ["server_id", "event_time"], "inner")


def window_starts(t_us: Column, offset_us: Column, size_s: int, slide_s: int) -> Column:
    """Array of start times (microseconds) of the grid windows holding ``t_us``."""
    slide = F.lit(slide_s * US)
    rel = t_us - offset_us
    base = rel - F.pmod(rel, slide) + offset_us
    n = -(-size_s // slide_s)
    starts = [base - F.lit(k * slide_s * US) for k in range(n)]
    if size_s % slide_s == 0:
        return F.array(*starts)
    return F.filter(F.array(*starts), lambda s: s + F.lit(size_s * US) > t_us)


def rank_trim(df: DataFrame, skip: int, keep: int | None, part: str = "server_id", order: str = "start_us") -> DataFrame:
    """Keep each server's windows ranked ``skip + 1`` to ``skip + keep`` by start.

    With a literal upper bound Spark plans a per-group limit below the
    window, so at most ``skip + keep`` rows per server reach the sort.
    """
    if skip <= 0 and keep is None:
        return df
    ranked = df.withColumn("_rank", F.row_number().over(Window.partitionBy(part).orderBy(order)))
    cond = F.col("_rank") > F.lit(skip)
    if keep is not None:
        cond = cond & (F.col("_rank") <= F.lit(skip + keep))
    return ranked.where(cond).drop("_rank")


def self_paired_keys(df: DataFrame, left_metric: str, right_metric: str, base_date: str = DEFAULT_BASE_DATE,
                     narrow_to_float: bool = False) -> DataFrame:
    """Keyed pairs of a table with itself, in the shape of :func:`paired_keys`.

    When both metrics come from the same rows, every row of a key pairs with
    every row of that key; one aggregation gives both sides' statistics (the
    row count is shared) and no join is needed.
    """
    def value(m: str) -> Column:
        return F.col(m).cast("float").cast("double") if narrow_to_float else F.col(m).cast("double")

    keyed = df.select(
        F.col("server_id"), event_time("ts", base_date).alias("event_time"),
        value(left_metric).alias("lv"), value(right_metric).alias("rv"),
    ).where(F.col("server_id").isNotNull() & F.col("event_time").isNotNull())
    agg = keyed.groupBy("server_id", "event_time").agg(
        F.count(F.lit(1)).alias("l_rows"),
        F.count("lv").alias("l_n"), F.sum("lv").alias("l_sum"), F.max("lv").alias("l_max"),
        F.count("rv").alias("r_n"), F.sum("rv").alias("r_sum"), F.max("rv").alias("r_max"),
    )
    return agg.withColumn("r_rows", F.col("l_rows"))
