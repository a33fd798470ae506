"""Command-line runner for the jobs that write results.

    python -m fleetwatch.cli report cpu_mem --data DIR --out PATH
    python -m fleetwatch.cli wide-report net_disk --data DIR --out PATH --quarantine PATH
    python -m fleetwatch.cli publish --data DIR --quarantine PATH (--out PATH | --kafka HOST:PORT)
    python -m fleetwatch.cli publish --new-files --data DIR --quarantine PATH (--out PATH | --kafka HOST:PORT) [--csv] [--continuous]
    python -m fleetwatch.cli land --data DIR --out DIR [--csv] [--defaulted] [--kafka HOST:PORT] [--continuous] [--starting latest] [--max-messages N]
    python -m fleetwatch.cli notify --data DIR --out DIR [--kafka HOST:PORT] [--continuous]
    python -m fleetwatch.cli dedup-landed --data DIR --out DIR
    python -m fleetwatch.cli refresh [net_disk] --data DIR --out DIR
    python -m fleetwatch.cli archive --data DIR --out DIR
    python -m fleetwatch.cli backfill --data DIR
    python -m fleetwatch.cli repair-landed --data DIR --out DIR
    python -m fleetwatch.cli merge-incidents --data DIR --out DIR

``--data`` is the folder holding the tables (``<name>.parquet``, or
``<name>.csv`` for ``report --csv``); ``wide-report`` and ``publish`` also take
the path of a CSV export that ends in ``.csv``.  With ``--new-files``,
``--data`` is a folder that export files are added to, and only those not
published before are.  Progress
and state go under ``--checkpoints`` (default: the session's
``spark.checkpoint.dir``).  Each command prints a JSON summary with the rows
it wrote.
"""

from __future__ import annotations

import argparse
import json
import os

from pyspark.sql import SparkSession

from fleetwatch.config import DEFAULT_BASE_DATE, FAMILY_NAMES, TOPICS
from fleetwatch.session import shared_dir, use_utc
from fleetwatch.streaming.landing import MESSAGES_PER_BATCH


def _session(name: str) -> SparkSession:
    spark = (
        SparkSession.builder.appName(f"fleetwatch-{name}")
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.ui.enabled", "false")
        .getOrCreate()
    )
    return use_utc(spark)


def main(argv: list[str] | None = None) -> dict:
    p = argparse.ArgumentParser(prog="fleetwatch")
    p.add_argument("command", choices=["report", "wide-report", "stream-report", "publish", "land", "notify", "dedup-landed", "refresh", "archive",
                                       "backfill", "repair-landed", "merge-incidents"])
    p.add_argument("report", nargs="?", choices=["cpu_mem", "net_disk"])
    p.add_argument("--data", required=True)
    p.add_argument("--out")
    p.add_argument("--quarantine")
    p.add_argument("--kafka")
    p.add_argument("--checkpoints")
    p.add_argument("--defaulted", action="store_true")
    p.add_argument("--continuous", action="store_true")
    p.add_argument("--starting", choices=["earliest", "latest"], default="earliest")
    p.add_argument("--max-messages", type=int, default=MESSAGES_PER_BATCH)
    p.add_argument("--single-file", action="store_true")
    p.add_argument("--csv", action="store_true")
    p.add_argument("--new-files", action="store_true")
    p.add_argument("--base-date", default=DEFAULT_BASE_DATE)
    a = p.parse_args(argv)
    spark = _session(a.command)
    # Landing and notifying keep their progress beside what they write, so that every output is filled and a rerun adds nothing.
    own = os.path.join(a.out, "_progress") if a.command in ("land", "notify") else os.path.join(shared_dir(spark), "fleetwatch-cli", a.command)
    ck = a.checkpoints or own
    kafka = {"kafka.bootstrap.servers": a.kafka} if a.kafka else None
    result: dict = {"command": a.command}
    if a.command == "report":
        from fleetwatch.plans.reports import run_report_to_csv

        result["rows"] = run_report_to_csv(spark, a.data, a.report, a.out, a.base_date, a.single_file, a.csv)
    elif a.command == "wide-report":
        from fleetwatch.plans import wide
        from fleetwatch.sources.sinks import write_report_csv, write_table

        job = wide.wide_cpu_mem_alert_report if a.report == "cpu_mem" else wide.wide_net_disk_alert_report
        result["quarantined"] = write_table(wide.quarantined_wide(spark, a.data), a.quarantine)
        result["rows"] = write_report_csv(job(spark, a.data, a.base_date), a.out, a.single_file)
    elif a.command == "stream-report":
        from fleetwatch.config import REPORTS
        from fleetwatch.operators.alerts import alert_report
        from fleetwatch.sources.sinks import write_report_csv
        from fleetwatch.sources.tables import table_path
        from fleetwatch.streaming.landing import land_defaulted, land_required, read_landed

        spec = REPORTS[a.report]
        topics = ("topic-cpu", "topic-mem") if a.report == "cpu_mem" else ("topic-net", "topic-disk")
        tables = os.path.join(ck, "tables")
        src = None if kafka else table_path(a.data, "metric_messages")
        if a.report == "cpu_mem":
            land_required(spark, src, tables, os.path.join(ck, "progress"), topics, a.base_date, kafka)
        else:
            land_defaulted(spark, src, tables, os.path.join(ck, "progress"), topics, a.base_date, kafka)
        left = read_landed(spark, tables, (topics[0],)).select("ts", "server_id", spec.left_metric)
        right = read_landed(spark, tables, (topics[1],)).select("ts", "server_id", spec.right_metric)
        result["rows"] = write_report_csv(alert_report(left, right, spec, a.base_date), a.out, a.single_file)
    elif a.command == "publish" and a.new_files:
        from fleetwatch.plans.wide import publish_new_files
        from fleetwatch.streaming.common import run_to_end

        queries = publish_new_files(spark, a.data, a.quarantine, a.checkpoints or os.path.join(a.quarantine, "_progress"),
                                    {"path": a.out} if a.out else dict(kafka or {}), a.csv, available_now=not a.continuous)
        for q in queries:
            run_to_end(q)
        result["streams"] = len(queries)
    elif a.command == "publish":
        from fleetwatch.plans.wide import run_publish

        sink = {"path": a.out} if a.out else dict(kafka or {})
        result.update(run_publish(spark, a.data, a.quarantine, sink))
    elif a.command == "land":
        from fleetwatch.sources.streams import message_stream
        from fleetwatch.sources.tables import table_path
        from fleetwatch.streaming.common import run_to_end
        from fleetwatch.streaming.landing import (
            WAITING_MESSAGES, WAITING_TIME, land_families, land_family_csv, read_ledger, unbalanced_batches,
        )

        src = None if kafka else table_path(a.data, "metric_messages")
        topics = ("topic-net", "topic-disk") if a.defaulted else TOPICS
        groups = [(t,) for t in topics] if a.defaulted else [topics]
        # The landing with defaults writes each message as soon as it can; the other one waits for a few hundred.
        waiting = {} if a.defaulted or not a.continuous else {"min_messages": WAITING_MESSAGES, "max_delay": WAITING_TIME}
        if a.csv:
            queries = [land_family_csv(message_stream(spark, src, kafka, (t,), a.max_messages, starting=a.starting), t,
                                       os.path.join(a.out, FAMILY_NAMES[t]), os.path.join(ck, f"csv_{t}"), a.defaulted, a.base_date,
                                       available_now=not a.continuous) for t in topics]
        else:
            queries = [
                land_families(message_stream(spark, src, kafka, g, a.max_messages, starting=a.starting, **waiting), a.out,
                              os.path.join(ck, "_".join(g)), g, a.defaulted, a.base_date, available_now=not a.continuous)
                for g in groups
            ]
        for q in queries:
            run_to_end(q)
        result["streams"] = len(queries)
        if not a.csv:
            result["unbalanced_batches"] = unbalanced_batches(read_ledger(spark, a.out, groups)).count()
    elif a.command == "notify":
        from fleetwatch.plans.streams import run_notifications
        from fleetwatch.sources.tables import table_path
        from fleetwatch.streaming.notify import read_notifications

        run_notifications(spark, None if kafka else table_path(a.data, "metric_messages"), a.out, ck, kafka, a.continuous,
                          base_date=a.base_date)
        result["notifications"] = read_notifications(spark, a.out).count()
    elif a.command == "dedup-landed":
        from fleetwatch.plans.landed_quality import write_deduplicated_tables

        result["rows"] = write_deduplicated_tables(spark, a.data, a.out)
    elif a.command == "refresh":
        from fleetwatch.config import CPU_MEM_REPORT, REPORTS
        from fleetwatch.sources.tables import table_path
        from fleetwatch.streaming.refresh import refresh_report

        spec = REPORTS.get(a.report, CPU_MEM_REPORT)
        left, right = ("net", "disk") if a.report == "net_disk" else ("cpu", "mem")
        result.update(refresh_report(spark, table_path(a.data, f"{left}_landed"), table_path(a.data, f"{right}_landed"), a.out,
                                     spec, a.base_date))
    elif a.command == "archive":
        from fleetwatch.plans.landed_upkeep import archive_landed

        archive_landed(spark, a.data, a.out, a.base_date)
    elif a.command == "backfill":
        from fleetwatch.plans.landed_upkeep import append_missed_samples

        result["appended"] = append_missed_samples(spark, a.data, a.base_date)
    elif a.command == "repair-landed":
        from fleetwatch.plans.landed_upkeep import write_repaired_tables

        result["corrected"] = write_repaired_tables(spark, a.data, a.out, a.base_date)
    elif a.command == "merge-incidents":
        from fleetwatch.plans.incidents import update_incident_history, update_incidents
        from fleetwatch.sources.tables import read_table

        export = read_table(spark, a.data, "incidents")
        update_incidents(export, os.path.join(a.out, "current"))
        update_incident_history(export, os.path.join(a.out, "history"))
    print(json.dumps(result))
    return result


if __name__ == "__main__":
    main()
