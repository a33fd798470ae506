"""Alert reports: paired metrics over anchored sliding windows, labelled.

``alert_report`` is the one report builder; the CPU/memory and network/disk
reports are presets of it (see :mod:`fleetwatch.config`).  The plan is:

1. reduce each side to one row per (server_id, event time)  [partial agg]
2. join the reduced sides on that key                      [shuffle on key]
3. reduce pairs to one row per (server, second), checkpoint [shuffle, shared folder]
   it, and read the grid anchor (earliest second) from it
4. give every second its windows and aggregate per window  [partial + final agg]
5. label from the unrounded aggregates, rank, trim, round, format.

Only step 5's ranking shuffles by server alone, after aggregation, when each
server holds at most one row per window of its time span.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetwatch.config import DEFAULT_BASE_DATE, AlertRule, ReportSpec
from fleetwatch.functions.numbers import round_half_up_binary, round_half_up_decimal
from fleetwatch.operators.windows import US, keyed_metric, paired_keys, rank_trim, window_starts
from fleetwatch.session import shared_dir

REPORT_TIME_FORMAT = "HH:mm:ss"


def classify(rule: AlertRule, first: Column, second: Column) -> Column:
    """Label of a window from its two unrounded aggregates ('' when normal)."""
    a_hi = first > F.lit(rule.first_limit)
    b_hi = second > F.lit(rule.second_limit)
    a_lo = first <= F.lit(rule.first_limit)
    b_lo = second <= F.lit(rule.second_limit)
    return (
        F.when(a_hi & b_hi, F.lit(rule.both_label))
        .when(a_hi & b_lo, F.lit(rule.first_label))
        .when(b_hi & a_lo, F.lit(rule.second_label))
        .otherwise(F.lit(""))
    )


def _round(spec: ReportSpec, c: Column) -> Column:
    if spec.rounding == "binary":
        return round_half_up_binary(c, spec.digits)
    return round_half_up_decimal(c, spec.digits)


def windowed_pairs(left: DataFrame | None, right: DataFrame | None, spec: ReportSpec,
                   base_date: str = DEFAULT_BASE_DATE, offset_us: Column | None = None,
                   pairs: DataFrame | None = None) -> DataFrame:
    """Per server and grid window: the two pair aggregates, unrounded.

    ``left`` and ``right`` carry ``ts, server_id`` and the spec's metric.
    Columns: ``server_id, start_us, first, second`` (named by the rule).
    ``pairs`` may be given instead (keyed pairs, e.g. a table paired with
    itself, see :func:`fleetwatch.operators.windows.self_paired_keys`).

    The joined pairs are first reduced to one row per server and whole
    second.  When the grid is anchored to the data (no ``offset_us``), that
    reduction is checkpointed to the shared folder and the anchor is read from
    it, so the inputs are scanned, parsed and joined once.
    """
    if pairs is None:
        l = keyed_metric(left, spec.left_metric, base_date, spec.narrow_to_float, "l")
        r = keyed_metric(right, spec.right_metric, base_date, spec.narrow_to_float, "r")
        pairs = paired_keys(l, r)
    second_us = F.unix_micros("event_time") - F.pmod(F.unix_micros("event_time"), F.lit(US))
    if spec.aggregate == "mean":
        per_second = pairs.groupBy("server_id", second_us.alias("sec_us")).agg(
            F.sum(F.col("l_sum") * F.col("r_rows")).alias("l_wsum"),
            F.sum(F.col("l_n") * F.col("r_rows")).alias("l_wn"),
            F.sum(F.col("r_sum") * F.col("l_rows")).alias("r_wsum"),
            F.sum(F.col("r_n") * F.col("l_rows")).alias("r_wn"),
        )
    else:
        per_second = pairs.groupBy("server_id", second_us.alias("sec_us")).agg(
            F.max("l_max").alias("l_max"), F.max("r_max").alias("r_max")
        )
    if offset_us is None:
        shared_dir(per_second.sparkSession)
        per_second = per_second.checkpoint(eager=True)
        first = per_second.agg(F.min("sec_us")).collect()[0][0]
        if first is None:
            return per_second.select("server_id", F.col("sec_us").alias("start_us"),
                                     F.lit(None).cast("double").alias(spec.rule.first),
                                     F.lit(None).cast("double").alias(spec.rule.second)).limit(0)
        offset_us = F.lit(first % (spec.slide_s * US))
    stats = ["l_wsum", "l_wn", "r_wsum", "r_wn"] if spec.aggregate == "mean" else ["l_max", "r_max"]
    exploded = per_second.select(
        "server_id",
        F.explode(window_starts(F.col("sec_us"), offset_us, spec.size_s, spec.slide_s)).alias("start_us"),
        *stats,
    )
    rule = spec.rule
    if spec.aggregate == "mean":
        return exploded.groupBy("server_id", "start_us").agg(
            F.try_divide(F.sum("l_wsum"), F.sum("l_wn")).alias(rule.first),
            F.try_divide(F.sum("r_wsum"), F.sum("r_wn")).alias(rule.second),
        )
    return exploded.groupBy("server_id", "start_us").agg(
        F.max("l_max").alias(rule.first),
        F.max("r_max").alias(rule.second),
    )


def alert_report(left: DataFrame | None, right: DataFrame | None, spec: ReportSpec,
                 base_date: str = DEFAULT_BASE_DATE, with_times: bool = False, offset_us: Column | None = None,
                 pairs: DataFrame | None = None) -> DataFrame:
    """The alert report of two metric tables.

    Columns: ``server_id, window_start, window_end`` (``HH:mm:ss`` text), the
    two rounded aggregates and ``alert``.  With ``with_times`` the window
    bounds are also returned as timestamps ``start_time, end_time`` for
    joins against other timed data.
    """
    return report_of_windows(windowed_pairs(left, right, spec, base_date, offset_us, pairs), spec, with_times)


def report_of_windows(windows: DataFrame, spec: ReportSpec, with_times: bool = False) -> DataFrame:
    """Label, rank, trim and format the windows of :func:`windowed_pairs`."""
    rule = spec.rule
    labelled = windows.withColumn("alert", classify(rule, F.col(rule.first), F.col(rule.second)))
    trimmed = rank_trim(labelled, spec.skip, spec.keep)
    start = F.timestamp_micros(F.col("start_us"))
    end = F.timestamp_micros(F.col("start_us") + F.lit(spec.size_s * US))
    cols = [
        F.col("server_id"),
        F.date_format(start, REPORT_TIME_FORMAT).alias("window_start"),
        F.date_format(end, REPORT_TIME_FORMAT).alias("window_end"),
        _round(spec, F.col(rule.first)).alias(rule.first),
        _round(spec, F.col(rule.second)).alias(rule.second),
        F.col("alert"),
    ]
    if with_times:
        cols += [start.alias("start_time"), end.alias("end_time")]
    return trimmed.select(*cols)
