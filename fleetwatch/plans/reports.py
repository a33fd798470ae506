"""The two alert reports over landed family tables.

* CPU/memory: mean CPU and memory per server over 30-second windows sliding
  by 10 seconds, labelled for stress, each server's windows 3 to 722.
* Network/disk: peak inbound network and disk I/O over the same windows,
  labelled for floods and thrash.

Both pair the two families on exact (server_id, event time); see
:mod:`fleetwatch.operators.alerts` for the plan.
"""

from __future__ import annotations

import os
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetwatch.config import CPU_MEM_REPORT, DEFAULT_BASE_DATE, NET_DISK_REPORT, REPORTS
from fleetwatch.operators.alerts import alert_report
from fleetwatch.session import use_utc, work_dir
from fleetwatch.sources.sinks import write_landed_csv, write_report_csv
from fleetwatch.sources.tables import LANDED_TABLES, read_landed_csv, read_report_csv, read_table

REPORT_TABLES = {"cpu_mem": ("cpu_landed", "mem_landed"), "net_disk": ("net_landed", "disk_landed")}


def landed_report(spark: SparkSession, data_dir: str, report: str, base_date: str = DEFAULT_BASE_DATE,
                  with_times: bool = False, every_window: bool = False, from_csv: bool = False) -> DataFrame:
    """Report ``'cpu_mem'`` or ``'net_disk'`` built from the landed tables.

    With ``every_window`` no server's first or late windows are left out.
    With ``from_csv`` the tables are CSV files in ``<name>.csv``.
    """
    use_utc(spark)
    left, right = [read_landed_csv(spark, os.path.join(data_dir, f"{name}.csv"), name) if from_csv
                   else read_table(spark, data_dir, name) for name in REPORT_TABLES[report]]
    spec = replace(REPORTS[report], skip=0, keep=None) if every_window else REPORTS[report]
    return alert_report(left, right, spec, base_date, with_times=with_times)


def cpu_mem_alert_report(spark: SparkSession, data_dir: str, base_date: str = DEFAULT_BASE_DATE) -> DataFrame:
    """CPU/memory stress report from ``cpu_landed`` and ``mem_landed``."""
    use_utc(spark)
    cpu = read_table(spark, data_dir, "cpu_landed")
    mem = read_table(spark, data_dir, "mem_landed")
    return alert_report(cpu, mem, CPU_MEM_REPORT, base_date)


def net_disk_alert_report(spark: SparkSession, data_dir: str, base_date: str = DEFAULT_BASE_DATE) -> DataFrame:
    """Network/disk report from ``net_landed`` and ``disk_landed``."""
    use_utc(spark)
    net = read_table(spark, data_dir, "net_landed")
    disk = read_table(spark, data_dir, "disk_landed")
    return alert_report(net, disk, NET_DISK_REPORT, base_date)


def both_reports(spark: SparkSession, data_dir: str, base_date: str = DEFAULT_BASE_DATE,
                 with_times: bool = False) -> DataFrame:
    """Both reports stacked, with a ``report`` column and shared column names.

    The aggregates are renamed ``first`` and ``second``; jobs that only look
    at alerts and windows use this to treat the reports alike.
    """
    parts = []
    for name in ("cpu_mem", "net_disk"):
        rep = landed_report(spark, data_dir, name, base_date, with_times)
        rule = REPORTS[name].rule
        parts.append(
            rep.select(
                F.lit(name).alias("report"),
                *[c for c in rep.columns if c not in (rule.first, rule.second)],
                F.col(rule.first).alias("first"),
                F.col(rule.second).alias("second"),
            )
        )
    return parts[0].unionByName(parts[1])


def run_report_to_csv(spark: SparkSession, data_dir: str, report: str, out_path: str,
                      base_date: str = DEFAULT_BASE_DATE, single_file: bool = False, from_csv: bool = False) -> int:
    """Build a report, write it as CSV (header, overwrite) and return its row count."""
    rep = landed_report(spark, data_dir, report, base_date, from_csv=from_csv)
    return write_report_csv(rep, out_path, single_file=single_file)


def report_csv_roundtrip(spark: SparkSession, data_dir: str, base_date: str = DEFAULT_BASE_DATE) -> DataFrame:
    """Both reports built from CSV copies of the landed tables, written as CSV and read back."""
    use_utc(spark)
    root = work_dir(spark, "report_csv_roundtrip")
    for name in LANDED_TABLES:
        write_landed_csv(read_table(spark, data_dir, name), os.path.join(root, f"{name}.csv"))
    parts = []
    for name, spec in REPORTS.items():
        out = os.path.join(root, name)
        run_report_to_csv(spark, root, name, out, base_date, from_csv=True)
        parts.append(read_report_csv(spark, out, spec.rule).withColumn("report", F.lit(name)))
    return parts[0].unionByName(parts[1], allowMissingColumns=True).select(
        "report", "server_id", "window_start", "window_end", "avg_cpu", "avg_mem", "max_net_in", "max_disk_io", "alert")


def report_grid_offsets(spark: SparkSession, data_dir: str, base_date: str = DEFAULT_BASE_DATE) -> DataFrame:
    """Per report: the earliest paired sample time and the grid offset (its whole second mod 10).

    Shows where each report's window grid is anchored; a shift here moves
    every window of the report.
    """
    from fleetwatch.operators.windows import keyed_metric, paired_keys

    use_utc(spark)
    parts = []
    for name, (lt, rt) in REPORT_TABLES.items():
        spec = REPORTS[name]
        pairs = paired_keys(
            keyed_metric(read_table(spark, data_dir, lt), spec.left_metric, base_date, spec.narrow_to_float, "l"),
            keyed_metric(read_table(spark, data_dir, rt), spec.right_metric, base_date, spec.narrow_to_float, "r"),
        )
        parts.append(pairs.agg(F.min("event_time").alias("first_pair_time")).select(
            F.lit(name).alias("report"), "first_pair_time",
            F.pmod(F.floor(F.unix_micros("first_pair_time") / F.lit(1_000_000)), F.lit(spec.slide_s)).cast("int").alias("offset_s"),
        ))
    return parts[0].unionByName(parts[1])
