"""Stored tables that are merged, archived or filled in place, and reports that go through CSV."""

from __future__ import annotations

import glob
import json
import os
import tempfile
import uuid
from collections import Counter, defaultdict
from datetime import datetime, timedelta

import numpy as np
import pyarrow.parquet as pq
from pyspark.sql import Window
from pyspark.sql import functions as F

from fleetwatch import cli
from fleetwatch.config import CPU_MEM_REPORT
from fleetwatch.operators.alerts import alert_report
from fleetwatch.operators.keyed_table import read_keyed
from fleetwatch.operators.windows import keyed_metric, paired_keys
from fleetwatch.plans import incidents, inventory, landed_upkeep, reports, series, streams
from fleetwatch.plans.landed_quality import duplicate_sample_keys
from fleetwatch.plans.landed_upkeep import store_by_sample
from fleetwatch.sources.sinks import write_landed_csv
from fleetwatch.sources.tables import LANDED_SCHEMAS, LANDED_TABLES, read_landed_csv, read_table
from tests import brute
from tests.compare import assert_same, rows_of_spark


def _files(folder: str) -> set[str]:
    return set(glob.glob(os.path.join(folder, "**", "*.parquet"), recursive=True))


def test_incident_exports_merge_in_any_order(spark):
    at = lambda hour: datetime(2026, 3, 9, hour)
    schema = ("incident_id long, server_id string, opened_at timestamp, closed_at timestamp, updated_at timestamp, "
              "kind string, severity int, note string")
    # Made-up tickets: the second export brings an older state late, and a copy.
    state = lambda number, hour, note: (number, "server_1", at(1), None, at(hour), "cpu", 1, note)
    first = spark.createDataFrame([state(1, 2, "a"), state(1, 6, "c"), state(2, 3, "x")], schema)
    late = spark.createDataFrame([state(1, 4, " b\n"), state(1, 4, " b\n"), state(1, 6, "c")], schema)
    work = tempfile.mkdtemp(prefix="incidents-")
    history, current = os.path.join(work, "history"), os.path.join(work, "current")
    for export in (first, late, late):
        incidents.update_incident_history(export, history)
        incidents.update_incidents(export, current)
    got = sorted((r.incident_id, r.valid_from.hour, r.valid_to and r.valid_to.hour, r.is_current, r.note)
                 for r in read_keyed(spark, history, incidents.HISTORY_SCHEMA).collect())
    assert got == [(1, 2, 4, False, "a"), (1, 4, 6, False, " b\n"), (1, 6, None, True, "c"), (2, 3, None, True, "x")]
    assert sorted((r.incident_id, r.note) for r in read_keyed(spark, current, schema).collect()) == [(1, "c"), (2, "x")]


def test_archive_rewrites_only_grown_hours(spark, sf0001):
    work = tempfile.mkdtemp(prefix="archive-")
    for name in LANDED_TABLES:
        read_table(spark, sf0001, name).write.parquet(os.path.join(work, f"{name}.parquet"))
    archive = os.path.join(work, "archive")
    landed_upkeep.archive_landed(spark, work, archive)
    first = _files(archive)
    landed_upkeep.archive_landed(spark, work, archive)
    assert _files(archive) == first
    new = spark.createDataFrame([("14:30:00", "server_1", 1.0)] * 2, "ts string, server_id string, cpu_pct float")
    new.write.mode("append").parquet(os.path.join(work, "cpu_landed.parquet"))
    landed_upkeep.archive_landed(spark, work, archive)
    changed = {os.path.relpath(os.path.dirname(f), archive) for f in first ^ _files(archive)}
    assert changed == {os.path.join("cpu_landed", "hour=2026-03-09-14")}
    for name in LANDED_TABLES:
        source = read_table(spark, work, name)
        assert_same(rows_of_spark(spark.read.parquet(os.path.join(archive, name)).select(*source.columns)), rows_of_spark(source))


def test_backfill_appends_each_missed_sample_once(spark, sf0001):
    work = tempfile.mkdtemp(prefix="backfill-")
    for name in (*LANDED_TABLES, "metric_messages"):
        read_table(spark, sf0001, name).write.parquet(os.path.join(work, f"{name}.parquet"))
    landed = {(topic, r["server_id"], brute.parse_time(r["ts"])) for topic, name in landed_upkeep.TOPIC_TABLES.items()
              for r in read_table(spark, sf0001, name).collect()}
    sent = {(r["topic"], r["server_id"], r["event_time"]) for r in brute.decoded(sf0001)
            if r["status"] == "ok" and r["server_id"] is not None and r["event_time"] is not None}
    added = landed_upkeep.append_missed_samples(spark, work)
    assert sum(added.values()) == len(sent - landed) > 0
    assert set(landed_upkeep.append_missed_samples(spark, work).values()) == {0}


def test_inventory_periods_with_late_messages(spark):
    # Made-up messages: a late one splits a period, and one time is reported twice.
    message = lambda offset, minute, **facts: ("topic-cpu", 0, offset, datetime(2026, 3, 9, 15, 0, offset), None, json.dumps(
        {"ts": f"14:{minute:02}:00", "server_id": "s", **facts}))
    schema = "topic string, partition int, offset long, msg_time timestamp, key string, value string"
    first = [message(1, 1, agent="a", labels={"rack": "r1", "zone": 3}), message(2, 2, agent="a", labels={"rack": "r1"}),
             message(3, 5, agent="a", labels={"rack": "r1"}), message(4, 6, agent=7, labels=[1]), message(5, 7, agent="b")]
    late = [message(6, 4, agent="a", labels={"rack": "r2"}), message(7, 7, agent="c")]
    table = os.path.join(tempfile.mkdtemp(prefix="inventory-"), "seen")
    for batch in (first, late, late):
        inventory.update_inventory(spark.createDataFrame(batch, schema), table)
    got = inventory.inventory_periods(read_keyed(spark, table, inventory.SEEN_SCHEMA)).collect()
    assert sorted((r.valid_from.minute, r.valid_to and r.valid_to.minute, r.agent, r.rack, r.zone) for r in got) == [
        (1, 4, "a", "r1", None), (4, 5, "a", "r2", None), (5, 7, "a", "r1", None), (7, None, "c", None, None)]


def test_dead_letters_and_landed_rows_add_up(spark, sf001):
    dead = {(r.topic, r.reason): r.messages for r in streams.landing_dead_letters_defaulted(spark, sf001).collect()}
    landed = {r["topic"]: r["count"] for r in streams.land_net_disk_defaulted(spark, sf001).groupBy("topic").count().collect()}
    sent = {r["topic"]: r["count"] for r in read_table(spark, sf001, "metric_messages").groupBy("topic").count().collect()}
    for topic in streams.NET_DISK_TOPICS:
        assert landed[topic] + sum(n for (t, _), n in dead.items() if t == topic) == sent[topic]


def test_notifications_equal_changes_of_all_windows(spark, sf001):
    got = rows_of_spark(streams.streaming_alert_notifications(spark, sf001))
    order = Window.partitionBy("server_id").orderBy("window_start")
    want = []
    for report, job in (("cpu_mem", streams.streaming_cpu_mem_alerts), ("net_disk", streams.streaming_net_disk_alerts)):
        changes = job(spark, sf001).withColumn("before", F.lag("alert", 1, "").over(order)).where("alert <> before")
        want += rows_of_spark(changes.select(F.lit(report), "server_id", "window_start", "before", "alert"))
    assert got and got == sorted(want, key=lambda r: tuple(map(str, r)))

    out = tempfile.mkdtemp(prefix="notify-")
    held_back = cli.main(["notify", "--data", sf001, "--out", out])["notifications"]
    assert 0 < held_back <= len(got)
    assert cli.main(["notify", "--data", sf001, "--out", out])["notifications"] == held_back


def test_reports_survive_csv(spark, sf001):
    got = reports.report_csv_roundtrip(spark, sf001)
    for name, job in (("cpu_mem", reports.cpu_mem_alert_report), ("net_disk", reports.net_disk_alert_report)):
        want = job(spark, sf001)
        assert_same(rows_of_spark(got.where(F.col("report") == name).select(*want.columns)), rows_of_spark(want))


def test_any_text_survives_csv(spark):
    # Made-up server ids with everything that CSV treats specially.
    ids = ["", None, " a ", "\ta", "a,b", 'say "a"', '"', "a\\", '\\"', "a\nb", "a\r\nb", "a\rb", "\n", "#a", "server_id", "null", "ß"]
    rows = spark.createDataFrame([("ts", i, v) for i in ids for v in (1.5, float("nan"), None)], "ts string, server_id string, cpu_pct float")
    path = os.path.join(tempfile.mkdtemp(prefix="csv-"), "cpu_landed.csv")
    write_landed_csv(rows, path, rows_per_file=5)
    assert_same(rows_of_spark(read_landed_csv(spark, path, "cpu_landed")), rows_of_spark(rows))
    work = tempfile.mkdtemp(prefix="csv-")
    for name, metric in (("cpu_landed", "cpu_pct"), ("mem_landed", "mem_pct")):
        samples = [(f"14:00:{s:02}", i, 90.0) for i in ids for s in (0, 15, 30)]
        spark.createDataFrame(samples, f"ts string, server_id string, {metric} float").write.parquet(os.path.join(work, f"{name}.parquet"))
    for name, metrics in (("net_landed", "net_in double, net_out double"), ("disk_landed", "disk_io double")):
        spark.createDataFrame([], f"ts string, server_id string, {metrics}").write.parquet(os.path.join(work, f"{name}.parquet"))
    want = reports.cpu_mem_alert_report(spark, work)
    assert {r.server_id for r in want.collect()} == set(ids) - {None}
    assert_same(rows_of_spark(reports.report_csv_roundtrip(spark, work).select(*want.columns)), rows_of_spark(want))


def test_command_line_reads_csv_and_merges_incidents(spark, sf0001):
    work = tempfile.mkdtemp(prefix="cli-")
    for name in ("cpu_landed", "mem_landed"):
        write_landed_csv(read_table(spark, sf0001, name), os.path.join(work, f"{name}.csv"))
    done = cli.main(["report", "cpu_mem", "--csv", "--data", work, "--out", os.path.join(work, "report")])
    assert done["rows"] == reports.cpu_mem_alert_report(spark, sf0001).count()
    cli.main(["merge-incidents", "--data", sf0001, "--out", os.path.join(work, "incidents")])
    history = read_keyed(spark, os.path.join(work, "incidents", "history"), incidents.HISTORY_SCHEMA)
    assert_same(rows_of_spark(history), rows_of_spark(incidents.incident_state_history(spark, sf0001)))


def test_samples_stored_by_bucket_pair_without_a_shuffle(spark, sf001):
    names = {t: f"{t}_by_sample_{uuid.uuid4().hex}" for t in ("cpu_landed", "mem_landed")}
    landed = {t: read_table(spark, sf001, t) for t in names}
    usual = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        for t, name in names.items():
            for half in (0, 1):
                store_by_sample(landed[t].where(F.pmod(F.xxhash64("ts"), F.lit(2)) == half), name, buckets=8)
        cpu, mem = (spark.table(name) for name in names.values())
        pairs = paired_keys(keyed_metric(cpu, "cpu_pct", prefix="l"), keyed_metric(mem, "mem_pct", prefix="r"))
        plan = pairs._jdf.queryExecution().executedPlan().toString()
        assert "SortMergeJoin" in plan and "Exchange" not in plan
        assert_same(rows_of_spark(alert_report(cpu, mem, CPU_MEM_REPORT)), rows_of_spark(alert_report(*landed.values(), CPU_MEM_REPORT)))
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", usual)
        for name in names.values():
            spark.sql(f"DROP TABLE IF EXISTS {name}")


def test_drafts_and_shares_equal_plain_python(spark, sf001):
    """Both are derived again, row by row, from the collected report, tickets and inventory."""
    report = [r.asDict() for r in reports.both_reports(spark, sf001, with_times=True).collect()]
    tickets, periods = (job(spark, sf001).collect() for job in (incidents.incident_latest_state, inventory.server_inventory_history))
    runs: dict = {}
    for r in sorted((r for r in report if r["alert"]), key=lambda r: (r["report"], r["server_id"], r["start_time"])):
        mine = runs.setdefault((r["report"], r["server_id"]), [])
        if not mine or r["start_time"] - mine[-1][-1]["start_time"] != timedelta(seconds=10):
            mine.append([])
        mine[-1].append(r)
    want = set()
    for (name, server), mine in runs.items():
        for rows in (x for x in mine if len(x) >= 4):
            start, end, text = rows[0]["start_time"], rows[-1]["end_time"], " ".join(r["alert"] for r in rows)
            covered = any(t.server_id == server and (t.kind in ("cpu", "memory", "cpu+memory")) == (name == "cpu_mem")
                          and t.opened_at - timedelta(seconds=240) < end and (t.closed_at is None or t.closed_at > start) for t in tickets)
            words = {"cpu": "CPU" in text, "memory": "Memory" in text} if name == "cpu_mem" else {
                "network": "Network" in text or "DDoS" in text, "disk": "Disk" in text}
            if not covered:
                want.add((name, server, start, end, "+".join(k for k, there in words.items() if there), len(rows)))
    drafts = incidents.draft_missing_tickets(spark, sf001)
    assert {tuple(r) for r in drafts.collect()} == want and want
    table = os.path.join(tempfile.mkdtemp(prefix="drafts-"), "table")
    for _ in range(2):
        incidents.store_drafts(drafts, table)
    assert spark.read.parquet(table).count() == len(want)

    held = defaultdict(list)
    for r in report:
        own = [p for p in periods if p.server_id == r["server_id"] and p.valid_from <= r["start_time"]
               and (p.valid_to is None or r["start_time"] < p.valid_to)]
        for fact in ("agent", "rack", "zone"):
            held[r["report"], fact, own[0][fact] if own else None].append((r["server_id"], r["alert"] != ""))
    got = {tuple(r[:3]): tuple(r[3:]) for r in inventory.alert_share_by_attribute(spark, sf001).collect()}
    assert set(got) == set(held)
    for (name, fact, value), rows in held.items():
        rest = [a for (n, f, v), more in held.items() if (n, f) == (name, fact) and v != value for _, a in more]
        alerting = sum(a for _, a in rows)
        assert got[name, fact, value] == (len({s for s, _ in rows}), len(rows), alerting, alerting / len(rows), sum(rest) / len(rest) if rest else None)


def test_correlation_of_an_almost_constant_server(spark):
    folder = tempfile.mkdtemp(prefix="flat-")
    for table, metric in (("cpu_landed", "cpu_pct"), ("mem_landed", "mem_pct")):
        rows = [(f"13:40:{k:02}", "server_1", 99.5 + (k == 7) * 1e-5) for k in range(60)]
        spark.createDataFrame(rows, f"ts string, server_id string, {metric} float").write.parquet(os.path.join(folder, f"{table}.parquet"))
    (found,) = series.cpu_mem_correlation(spark, folder).collect()
    assert found.n == 60 and abs(found.r - 1) < 1e-9


def test_wrong_landed_metrics_are_found_and_repaired(spark, sf001):
    tables = {"cpu_pct": "cpu", "mem_pct": "mem", "net_in": "net", "net_out": "net", "disk_io": "disk"}
    true: dict = {}
    for r in sorted(brute.decoded(sf001), key=lambda r: (r["msg_time"], r["partition"], r["offset"])):
        for m in brute.FAMILY[r["topic"]]:
            if r.get("server_id") and r["event_time"] and r[m] is not None and r[m] == r[m]:
                true[r["server_id"], r["event_time"], m] = r[m]
    want = Counter()
    for m, name in tables.items():
        for r in pq.read_table(os.path.join(sf001, f"{name}_landed.parquet")).to_pylist():
            key = (r["server_id"], brute.parse_time(r["ts"]), m)
            value = true.get(key)
            if value is not None and r[m] != (float(np.float32(value)) if name in ("cpu", "mem") else value):
                want[(*key, value)] += 1
    got = {(r[0], r[1].replace(tzinfo=None), r[2], r[3]): r[4] for r in landed_upkeep.repair_landed_metrics(spark, sf001).collect()}
    assert got == want and want
    clean = os.path.join(tempfile.mkdtemp(prefix="repair-"), "clean")
    corrected = cli.main(["repair-landed", "--data", sf001, "--out", clean])["corrected"]
    assert corrected == {m: sum(n for k, n in want.items() if k[2] == m) for m in tables}
    read_table(spark, sf001, "metric_messages").write.parquet(os.path.join(clean, "metric_messages.parquet"))
    assert landed_upkeep.repair_landed_metrics(spark, clean).count() == 0
    for table in LANDED_TABLES:
        assert read_table(spark, clean, table).groupBy("ts", "server_id").count().exceptAll(
            read_table(spark, sf001, table).groupBy("ts", "server_id").count()).count() == 0


def test_repair_decodes_the_topics_once_and_broadcasts_no_samples(spark, sf0001):
    plan = landed_upkeep.repair_landed_metrics(spark, sf0001)._jdf.queryExecution().executedPlan().toString()
    assert "Broadcast" not in plan and plan.count("metric_messages.parquet") == 1


def test_landing_as_csv_from_the_command_line(spark, sf0001):
    out = tempfile.mkdtemp(prefix="land-csv-")
    assert cli.main(["land", "--csv", "--data", sf0001, "--out", out]) == {"command": "land", "streams": 4}
    want = streams.land_all_families(spark, sf0001).where("topic = 'topic-disk'").count()
    assert read_landed_csv(spark, os.path.join(out, "disk"), "disk_landed").count() == want > 0


def test_duplicate_sample_keys_of_all_tables_are_counted_together(spark, tmp_path):
    """One aggregation above the union of the tables: none of its tasks holds the keys of several partitions."""
    for table, schema in LANDED_SCHEMAS.items():
        metrics = schema.count(",") - 1
        rows = [("10:00:00", "a", *[1.0] * metrics), ("10:00:00", "a", *[1.0] * metrics), ("2026-03-09 10:00:00", "a", *[2.0] * metrics),
                ("10:00:05", "a", *[1.0] * metrics), ("10:00:00", None, *[1.0] * metrics), ("10:00:00", None, *[1.0] * metrics)]
        spark.createDataFrame(rows, schema).write.parquet(str(tmp_path / f"{table}.parquet"))
    found = duplicate_sample_keys(spark, str(tmp_path))
    assert sorted((r.table_name, r.server_id, r.rows, r.distinct_rows) for r in found.collect()) == [(t, "a", 3, 2) for t in sorted(LANDED_SCHEMAS)]
    plan = found._jdf.queryExecution().optimizedPlan().toString()
    assert 0 <= plan.index("Aggregate") < plan.index("Union")
