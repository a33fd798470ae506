"""Audits and summaries over the two alert reports.

Every job here builds both reports from the landed tables (see
:mod:`fleetwatch.plans.reports`) and summarises them: per-server row counts,
label counts, alert episodes, label transitions, fleet-wide counts per
window, the most alerting servers and windows where both reports alert.

Per-server window functions run after aggregation, where a server holds at
most one row per window of its span (the reports keep at most 720).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fleetwatch.config import DEFAULT_BASE_DATE
from fleetwatch.plans.reports import both_reports, landed_report

FULL_REPORT_ROWS = 720


def alert_report_completeness(spark: SparkSession, data_dir: str, base_date: str = DEFAULT_BASE_DATE) -> DataFrame:
    """Rows per report and server, and whether the server got all 720 windows."""
    reps = both_reports(spark, data_dir, base_date)
    return reps.groupBy("report", "server_id").agg(F.count(F.lit(1)).alias("rows")).withColumn(
        "full", F.col("rows") == F.lit(FULL_REPORT_ROWS)
    )


def alert_label_counts(spark: SparkSession, data_dir: str, base_date: str = DEFAULT_BASE_DATE) -> DataFrame:
    """Windows per report, server and alert label, normal ('') included."""
    reps = both_reports(spark, data_dir, base_date)
    return reps.groupBy("report", "server_id", "alert").agg(F.count(F.lit(1)).alias("windows"))


def alert_episodes(spark: SparkSession, data_dir: str, base_date: str = DEFAULT_BASE_DATE) -> DataFrame:
    """Runs of consecutive windows (10 s apart) with the same non-empty alert.

    Gaps and islands: a row starts a new run unless the previous row of the
    same report and server has the same alert and started one slide earlier;
    a running sum of the start flags numbers the runs.
    """
    reps = both_reports(spark, data_dir, base_date, with_times=True)
    w = Window.partitionBy("report", "server_id").orderBy("start_time")
    prev_alert = F.lag("alert").over(w)
    prev_start = F.lag("start_time").over(w)
    starts_run = (
        prev_alert.isNull()
        | (prev_alert != F.col("alert"))
        | ((F.unix_micros("start_time") - F.unix_micros(prev_start)) != F.lit(10_000_000))
    )
    flagged = reps.withColumn("_new", starts_run.cast("int")).withColumn(
        "_run", F.sum("_new").over(w.rowsBetween(Window.unboundedPreceding, 0))
    )
    return (
        flagged.where(F.col("alert") != "")
        .groupBy("report", "server_id", "_run", "alert")
        .agg(
            F.min_by("window_start", "start_time").alias("episode_start"),
            F.max_by("window_end", "start_time").alias("episode_end"),
            F.count(F.lit(1)).cast("int").alias("windows"),
        )
        .select("report", "server_id", "episode_start", "alert", "episode_end", "windows")
    )


def alert_transitions(spark: SparkSession, data_dir: str, base_date: str = DEFAULT_BASE_DATE) -> DataFrame:
    """Label changes between consecutive windows, per report and server."""
    reps = both_reports(spark, data_dir, base_date, with_times=True)
    w = Window.partitionBy("report", "server_id").orderBy("start_time")
    changed = F.coalesce((F.lag("alert").over(w) != F.col("alert")).cast("long"), F.lit(0))
    return reps.withColumn("_chg", changed).groupBy("report", "server_id").agg(F.sum("_chg").alias("transitions"))


def fleet_alerts_per_window(spark: SparkSession, data_dir: str, base_date: str = DEFAULT_BASE_DATE) -> DataFrame:
    """Per report and window start: servers reporting, servers alerting, top alert."""
    reps = both_reports(spark, data_dir, base_date)
    per_label = reps.groupBy("report", "window_start", "alert").agg(F.count(F.lit(1)).alias("n"))
    alerting = F.col("alert") != ""
    return per_label.groupBy("report", "window_start").agg(
        F.sum("n").alias("servers"),
        F.coalesce(F.sum(F.when(alerting, F.col("n"))), F.lit(0)).cast("long").alias("alerting"),
        F.min_by(F.col("alert"), F.when(alerting, F.struct(-F.col("n"), F.col("alert")))).alias("top_alert"),
    )


def top_alerting_servers(spark: SparkSession, data_dir: str, base_date: str = DEFAULT_BASE_DATE,
                         top: int = 10) -> DataFrame:
    """Per report, the ``top`` servers with the most alerting windows."""
    reps = both_reports(spark, data_dir, base_date)
    counts = reps.where(F.col("alert") != "").groupBy("report", "server_id").agg(
        F.count(F.lit(1)).alias("alert_windows")
    )
    w = Window.partitionBy("report").orderBy(F.col("alert_windows").desc(), F.col("server_id").asc())
    return (
        counts.withColumn("rank", F.row_number().over(w))
        .where(F.col("rank") <= top)
        .select("report", "rank", "server_id", "alert_windows")
    )


def correlated_alert_windows(spark: SparkSession, data_dir: str, base_date: str = DEFAULT_BASE_DATE) -> DataFrame:
    """Windows where a server alerts in both reports at once."""
    cm = landed_report(spark, data_dir, "cpu_mem", base_date).where(F.col("alert") != "")
    nd = landed_report(spark, data_dir, "net_disk", base_date).where(F.col("alert") != "")
    return cm.alias("c").join(nd.alias("n"), ["server_id", "window_start"]).select(
        "server_id",
        "window_start",
        F.col("c.window_end").alias("window_end"),
        F.col("c.alert").alias("cpu_mem_alert"),
        F.col("n.alert").alias("net_disk_alert"),
    )
