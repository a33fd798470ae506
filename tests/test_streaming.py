"""Streaming jobs: exactly-once landing across restarts, and continuous alert windows."""

from __future__ import annotations

import os
import tempfile
import time
from collections import Counter, defaultdict

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

from fleetwatch.config import CPU_MEM_REPORT, NET_DISK_REPORT
from fleetwatch.operators.alerts import alert_report
from fleetwatch.plans import streams
from fleetwatch.sources.streams import broker_options, message_stream, replay_files
from fleetwatch.sources.tables import read_landed_csv
from fleetwatch.streaming.common import run_to_end
from fleetwatch.streaming.landing import land_families, land_family_csv, read_landed, read_ledger, unbalanced_batches
from fleetwatch.streaming.refresh import read_stored_report, refresh_report
from tests import brute
from tests.compare import assert_same, rows_of_spark


def test_landing_survives_restart_without_duplicates(spark, sf0001):
    work = tempfile.mkdtemp(prefix="landing-")
    src = os.path.join(work, "messages")
    os.makedirs(src)
    table = pq.read_table(os.path.join(sf0001, "metric_messages.parquet"))
    half = table.num_rows // 2
    pq.write_table(table.slice(0, half), os.path.join(src, "part-0.parquet"))
    out, ck = os.path.join(work, "tables"), os.path.join(work, "ck")
    run_to_end(land_families(message_stream(spark, src), out, ck))
    first = read_landed(spark, out).count()
    pq.write_table(table.slice(half), os.path.join(src, "part-1.parquet"))
    run_to_end(land_families(message_stream(spark, src), out, ck))
    run_to_end(land_families(message_stream(spark, src), out, ck))
    landed = read_landed(spark, out)
    ok = sum(1 for r in brute.decoded(sf0001) if r["status"] == "ok")
    assert 0 < first < ok
    assert landed.count() == ok
    assert landed.groupBy("topic", "partition", "offset").count().where(F.col("count") > 1).count() == 0


def test_streaming_cpu_mem_alerts_final_result(spark, sf001):
    dec = brute.decoded(sf001)
    kept = [r for r in brute.timely(dec, {"topic-cpu", "topic-mem"}) if r["server_id"] is not None]
    cpu, mem = defaultdict(list), defaultdict(list)
    for r in kept:
        (cpu if r["topic"] == "topic-cpu" else mem)[(r["server_id"], r["event_time"])].append(r)
    win = defaultdict(lambda: [[], []])
    for key, cs in cpu.items():
        ms = mem.get(key, [])
        if not ms:
            continue
        sec = int(key[1].timestamp())
        base = sec - sec % 10
        for k in range(3):
            w = win[(key[0], base - 10 * k)]
            for c in cs:
                for m in ms:
                    w[0].append(c["cpu_pct"])
                    w[1].append(m["mem_pct"])
    got = {(r["server_id"], int(r["window_start"].timestamp())): r
           for r in streams.streaming_cpu_mem_alerts(spark, sf001).collect()}
    assert set(got) == set(win)
    for key, (cs, ms) in win.items():
        cs = [c for c in cs if c is not None]
        ms = [m for m in ms if m is not None]
        a = sum(cs) / len(cs) if cs else None
        b = sum(ms) / len(ms) if ms else None
        r = got[key]
        for x, y in ((r["avg_cpu"], a), (r["avg_mem"], b)):
            assert (x is None and y is None) or (x != x and y != y) or abs(x - y) < 1e-9


def test_stream_report_equals_report_over_landed_rows(spark, sf001):
    landed = streams.land_all_families(spark, sf001)
    cpu = landed.where(F.col("topic") == "topic-cpu").select("ts", "server_id", "cpu_pct")
    mem = landed.where(F.col("topic") == "topic-mem").select("ts", "server_id", "mem_pct")
    assert_same(rows_of_spark(streams.stream_cpu_mem_alert_report(spark, sf001)),
                rows_of_spark(alert_report(cpu, mem, CPU_MEM_REPORT)))


@pytest.mark.parametrize("spec, tables", [(CPU_MEM_REPORT, ("cpu_landed", "mem_landed")), (NET_DISK_REPORT, ("net_landed", "disk_landed"))])
def test_refresh_reads_new_rows_and_writes_changed_windows(spark, sf0001, spec, tables):
    """Growth, late rows, a moved grid and a rerun each leave the report that a full rebuild gives."""
    work = tempfile.mkdtemp(prefix="refresh-")
    paths, root = [os.path.join(work, t) for t in tables], os.path.join(work, "report")
    landed = [spark.read.parquet(os.path.join(sf0001, f"{t}.parquet")).withColumn("time", F.regexp_extract("ts", "[0-9:.]+$", 0)) for t in tables]
    late = (F.col("time") > "14:10") & (F.col("time") < "14:11")
    steps = [(F.col("time") > "14:00") & (F.col("time") < "15:00") & ~late, F.col("time") >= "15:00", late, F.col("time") <= "14:00"]
    written = []
    for step in steps:
        for table, path in zip(landed, paths):
            table.where(step).drop("time").write.mode("append").parquet(path)
        done = refresh_report(spark, *paths, root, spec)
        assert done["rows_read"] == sum(t.where(step).count() for t in landed)
        written.append(done["windows_written"])
        sides = [spark.read.parquet(p) for p in paths]
        assert_same(rows_of_spark(read_stored_report(spark, root, spec)), rows_of_spark(alert_report(*sides, spec)))
    servers = landed[0].select("server_id").distinct().count()
    assert 0 < written[2] <= 9 * servers < written[0]
    assert refresh_report(spark, *paths, root, spec) == {"rows_read": 0, "windows_written": 0}


def test_streaming_net_disk_alerts_final_result(spark, sf001):
    import math

    dec = brute.decoded(sf001)
    kept = [r for r in brute.timely(dec, {"topic-net", "topic-disk"}) if r["server_id"] is not None]
    net, disk = defaultdict(list), defaultdict(list)
    for r in kept:
        (net if r["topic"] == "topic-net" else disk)[(r["server_id"], r["event_time"])].append(r)

    def peak(vals):
        vals = [v for v in vals if v is not None]
        if not vals:
            return None
        return math.nan if any(v != v for v in vals) else max(vals)

    win = defaultdict(lambda: [[], []])
    for key, ns in net.items():
        ds = disk.get(key, [])
        if not ds:
            continue
        sec = int(key[1].timestamp())
        for k in range(3):
            w = win[(key[0], sec - sec % 10 - 10 * k)]
            w[0] += [n["net_in"] for n in ns]
            w[1] += [d["disk_io"] for d in ds]
    got = {(r["server_id"], int(r["window_start"].timestamp())): r
           for r in streams.streaming_net_disk_alerts(spark, sf001).collect()}
    assert set(got) == set(win)
    for key, (ns, ds) in win.items():
        for x, y in ((got[key]["max_net_in"], peak(ns)), (got[key]["max_disk_io"], peak(ds))):
            assert (x is None and y is None) or (x != x and y != y) or x == y


def test_continuous_landing_takes_small_batches_without_waiting(spark, sf0001):
    """Twelve waiting batches land one after another, well before any timer, and the ledger lists each."""
    work = tempfile.mkdtemp(prefix="continuous-")
    src, out = os.path.join(work, "messages"), os.path.join(work, "tables")
    messages = spark.read.parquet(os.path.join(sf0001, "metric_messages.parquet")).limit(2400)
    replay_files(messages.coalesce(1), src, 200)
    query = land_families(message_stream(spark, src, max_files=1), out, os.path.join(work, "ck"), available_now=False)
    try:
        deadline = time.time() + 120
        while time.time() < deadline and read_ledger(spark, out).agg(F.sum("messages")).first()[0] != 2400:
            assert query.isActive
            time.sleep(0.5)
    finally:
        query.stop()
    ledger = read_ledger(spark, out)
    per_batch = [r[0] for r in ledger.groupBy("batch_id").agg(F.sum("messages")).select("sum(messages)").collect()]
    assert sum(per_batch) == 2400 and max(per_batch) <= 200
    assert unbalanced_batches(ledger).isEmpty()
    assert unbalanced_batches(ledger.withColumn("landed", F.col("landed") - 1)).count() == ledger.count()


def test_broker_batches_start_by_size_or_delay():
    assert broker_options(("a", "b"), "latest", 1000, 500, "5s") == {
        "subscribe": "a,b", "startingOffsets": "latest", "maxOffsetsPerTrigger": "1000", "minOffsetsPerTrigger": "500",
        "maxTriggerDelay": "5s"}
    assert broker_options(("a",)) == {"subscribe": "a", "startingOffsets": "earliest"}


def test_csv_landing_repeats_a_failed_batch_exactly_once(spark, sf0001):
    work = tempfile.mkdtemp(prefix="csv-landing-")
    src, out, ck = (os.path.join(work, x) for x in ("messages", "cpu", "ck"))
    messages = spark.read.parquet(os.path.join(sf0001, "metric_messages.parquet"))
    replay_files(messages.coalesce(1), src, 1000)
    stream = message_stream(spark, src, max_files=1)
    last = messages.where("topic = 'topic-cpu'").agg(F.max("msg_time")).first()[0]
    fails = stream.withColumn("value", F.when(F.col("msg_time") == last, F.raise_error(F.lit("made to fail"))).otherwise(F.col("value")))
    with pytest.raises(StreamingQueryException):
        run_to_end(land_family_csv(fails, "topic-cpu", out, ck))
    landed_before = read_landed_csv(spark, out, "cpu_landed").count()
    run_to_end(land_family_csv(stream, "topic-cpu", out, ck))
    run_to_end(land_family_csv(stream, "topic-cpu", out, ck))
    want = Counter((r["ts"], r["server_id"]) for r in brute.decoded(sf0001) if r["topic"] == "topic-cpu" and r["status"] == "ok")
    found = Counter((r.ts, r.server_id) for r in read_landed_csv(spark, out, "cpu_landed").collect())
    assert found == want and 0 < landed_before < sum(want.values())


@pytest.mark.parametrize("job", [
    "stream_cpu_mem_alert_report",
    "streaming_cpu_mem_alerts",
    "land_all_families",
    "landing_dead_letters",
    "landing_ledger",
    "streaming_topic_minute_counts",
    "streaming_alert_notifications",
    "streaming_net_disk_alerts",
    "land_net_disk_defaulted",
    "landing_dead_letters_defaulted",
    "stream_net_disk_alert_report",
    "streaming_message_dedup",
])
def test_batches_are_not_held_in_memory(spark, sf0001, monkeypatch, job):
    """Cached partitions grow with a batch, and a task reads a whole one; files are read in splits."""
    cached = []
    monkeypatch.setattr(type(spark.range(1)), "persist", lambda df, *_: cached.append(df.columns) or df)
    assert getattr(streams, job)(spark, sf0001).count() > 0
    assert not cached
