"""Readers and sinks: CSV inputs bound by position or name, and the report CSV round trip."""

from __future__ import annotations

import os
import random
import tempfile

import pytest
from pyspark.sql import Row
from pyspark.sql import functions as F

from fleetwatch import cli
from fleetwatch.config import CPU_MEM_REPORT
from fleetwatch.functions.timeparse import event_time
from fleetwatch.operators.alerts import alert_report
from fleetwatch.plans import reports, wide
from fleetwatch.sources.sinks import write_landed_csv, write_report_csv
from fleetwatch.sources.tables import CSV_READ, LANDED_SCHEMAS, read_landed_csv, read_table, read_wide_csv
from tests.compare import assert_same, rows_of_spark


def test_report_from_csv_equals_report_from_tables(spark, sf001):
    work = tempfile.mkdtemp(prefix="csv-")
    for t in ("cpu_landed", "mem_landed"):
        (read_table(spark, sf001, t).write.option("header", True).option("ignoreLeadingWhiteSpace", False)
         .option("ignoreTrailingWhiteSpace", False).csv(os.path.join(work, t)))
    cpu = read_landed_csv(spark, os.path.join(work, "cpu_landed"), "cpu_landed")
    mem = read_landed_csv(spark, os.path.join(work, "mem_landed"), "mem_landed")
    assert_same(rows_of_spark(alert_report(cpu, mem, CPU_MEM_REPORT)),
                rows_of_spark(reports.cpu_mem_alert_report(spark, sf001)))


def test_wide_csv_binds_by_header_name(spark, sf001):
    work = tempfile.mkdtemp(prefix="wide-")
    src = read_table(spark, sf001, "wide_samples")
    shuffled = src.select("disk_io", "server_id", "ts", "net_out", "cpu_pct", "net_in", "mem_pct")
    (shuffled.write.option("header", True).option("ignoreLeadingWhiteSpace", False)
     .option("ignoreTrailingWhiteSpace", False).csv(os.path.join(work, "wide")))
    back = read_wide_csv(spark, os.path.join(work, "wide"))
    assert back.columns == src.columns
    assert back.where(F.col("server_id").isNotNull()).count() == src.where(F.col("server_id").isNotNull()).count()
    assert wide.parse_wide_samples(spark, sf001).count() > 0


def test_report_csv_round_trip_and_row_count(spark, sf001):
    rep = reports.cpu_mem_alert_report(spark, sf001)
    out = os.path.join(tempfile.mkdtemp(prefix="report-"), "cpu_mem")
    written = write_report_csv(rep, out)
    assert written == rep.count()
    lines = [ln for f in sorted(os.listdir(out)) if f.endswith(".csv") for ln in open(os.path.join(out, f))]
    assert any(ln.rstrip("\n").endswith(",") for ln in lines)
    back = spark.read.csv(out, header=True, schema="server_id string, window_start string, window_end string, "
                                                  "avg_cpu double, avg_mem double, alert string")
    back = back.withColumn("alert", F.coalesce("alert", F.lit("")))
    assert_same(rows_of_spark(back), rows_of_spark(rep))


def test_command_line_jobs(spark, sf001):

    work = tempfile.mkdtemp(prefix="cli-")
    ck = os.path.join(work, "ck")
    rep = cli.main(["report", "cpu_mem", "--data", sf001, "--out", os.path.join(work, "r"), "--checkpoints", ck])
    assert rep["rows"] == reports.cpu_mem_alert_report(spark, sf001).count()
    wr = cli.main(["wide-report", "net_disk", "--data", sf001, "--out", os.path.join(work, "w"),
                   "--quarantine", os.path.join(work, "q"), "--checkpoints", ck])
    assert wr["quarantined"] == wide.quarantined_wide(spark, sf001).count() and wr["rows"] > 0
    pub = cli.main(["publish", "--data", sf001, "--out", os.path.join(work, "p"), "--quarantine",
                    os.path.join(work, "q2"), "--checkpoints", ck])
    assert pub["published"] == 4 * wide.parse_wide_samples(spark, sf001).count()
    land = cli.main(["land", "--data", sf001, "--out", os.path.join(work, "l"), "--checkpoints", ck, "--defaulted"])
    assert land["streams"] == 2
    ref = cli.main(["refresh", "--data", sf001, "--out", os.path.join(work, "f"), "--checkpoints", ck])
    assert ref["rows_read"] > 0 and ref["windows_written"] >= rep["rows"]
    assert cli.main(["refresh", "--data", sf001, "--out", os.path.join(work, "f")])["rows_read"] == 0


@pytest.mark.parametrize("split_bytes", [97, 1000, 1 << 20])
def test_many_tasks_read_one_csv_file_with_line_breaks(spark, split_bytes):
    """The rows equal those that Spark reads with one task per file, wherever the file is split."""
    rng = random.Random(11)
    # Text made up to hold everything that CSV quotes.
    texts = [None, "", " padded ", "plain", 'a "b" c', '"', "\n", "x\n\ny", 'q",\n"r', "line\n" * 60, "é,\t'", "\n\n"]
    rows = [(rng.choice(texts), f"server_{k}" if k % 7 else rng.choice(texts), k / 4 if k % 5 else None) for k in range(800)]
    path = os.path.join(tempfile.mkdtemp(prefix="lines-"), "cpu")
    write_landed_csv(spark.createDataFrame(rows, LANDED_SCHEMAS["cpu_landed"]).coalesce(1), path)
    (file,) = [os.path.join(path, f) for f in os.listdir(path) if f.endswith(".csv")]
    usual = {k: spark.conf.get(k) for k in ("spark.sql.files.maxPartitionBytes", "spark.sql.files.openCostInBytes")}
    try:
        for k in usual:
            spark.conf.set(k, str(split_bytes))
        tasks = spark.read.text(file).rdd.getNumPartitions()
        found = read_landed_csv(spark, file, "cpu_landed")
    finally:
        for k, v in usual.items():
            spark.conf.set(k, v)
    assert tasks > 8 or split_bytes == 1 << 20
    whole = spark.read.options(**CSV_READ, multiLine=True, lineSep="\n").csv(file, header=True, schema=LANDED_SCHEMAS["cpu_landed"])
    assert sorted(map(str, found.collect())) == sorted(map(str, whole.collect())) == sorted(map(str, map(tuple_row, rows)))


def test_lines_of_csv_files_are_parsed_once_and_not_shuffled(spark):
    """However the rows are filtered later, and with no small table taken for one."""
    path = os.path.join(tempfile.mkdtemp(prefix="lines-"), "cpu")
    write_landed_csv(spark.createDataFrame([("13:40:00", "server_1", 1.5), ("soon", "server_1", 2.5)], LANDED_SCHEMAS["cpu_landed"]), path)
    name = "spark.sql.autoBroadcastJoinThreshold"
    usual = spark.conf.get(name)
    spark.conf.set(name, "-1")
    try:
        timed = read_landed_csv(spark, path, "cpu_landed").where(event_time("ts").isNotNull() & F.col("server_id").isNotNull())
        plans = timed._jdf.queryExecution()
        assert plans.optimizedPlan().toString().count("from_csv(") == 1
        assert "SortMergeJoin" not in plans.executedPlan().toString()
        assert timed.collect() == [("13:40:00", "server_1", 1.5)]
    finally:
        spark.conf.set(name, usual)


def tuple_row(row):
    return Row(ts=row[0], server_id=row[1], cpu_pct=row[2])


def test_wide_csv_reads_doubled_quotes(spark):
    path = os.path.join(tempfile.mkdtemp(prefix="quotes-"), "wide.csv")
    with open(path, "w") as out:
        out.write('server_id,ts,cpu_pct,mem_pct,net_in,net_out,disk_io\n"a""b",13:40:00,1,2,3,4,5\n')
    assert read_wide_csv(spark, path).first().server_id == 'a"b'


@pytest.mark.parametrize("csv", [False, True])
def test_only_new_export_files_are_published(spark, csv):
    root = tempfile.mkdtemp(prefix="publish-")
    export, out, bad = (os.path.join(root, name) for name in ("export", "out", "bad"))
    # Samples made up for this test; the second one of each file has a metric that is no number.
    schema = "ts string, server_id string, cpu_pct string, mem_pct string, net_in string, net_out string, disk_io string"

    def add(server: str) -> None:
        rows = [("14:00:00", server, "1.5", " 2", "3e0", "4", "5"), ("14:00:05", server, "n/a", "2", "3", "4", "5")]
        write = spark.createDataFrame(rows, schema).coalesce(1).write.mode("append")
        write.csv(export, header=True, escape='"', ignoreLeadingWhiteSpace=False) if csv else write.parquet(export)

    def published() -> tuple[list, list]:
        args = ["publish", "--new-files", "--data", export, "--out", out, "--quarantine", bad]
        assert cli.main(args + ["--csv"] * csv)["streams"] == 2
        keys = sorted(r.key for r in spark.read.parquet(out).collect())
        return keys, sorted((r.server_id, r.reason) for r in spark.read.parquet(bad).select("server_id", "reason").collect())

    add('a "1"\nb')
    keys, reasons = published()
    assert keys == ['a "1"\nb'] * 4 and len(reasons) == 1
    assert published() == (keys, reasons)
    add("server_2")
    assert published() == (keys + ["server_2"] * 4, reasons + [("server_2", reasons[0][1])])
