"""Small hand-built inputs: the worked example and edge cases of the report rules."""

from __future__ import annotations

import dataclasses
import math

import pytest

from fleetwatch.config import CPU_MEM_REPORT, NET_DISK_REPORT
from fleetwatch.functions.ids import canonical_server_id
from fleetwatch.functions.numbers import is_metric_text, parse_metric_text, round_half_up_binary, round_half_up_decimal
from fleetwatch.functions.timeparse import event_time
from fleetwatch.operators.alerts import alert_report
from fleetwatch.operators.fanout import fan_out, parsed_wide

WIDE = "ts string, server_id string, cpu_pct string, mem_pct string, net_in string, net_out string, disk_io string"

WORKED = [
    ("10:00:07", "server_1", "95", "95", "1000", "10", "100"),
    ("10:00:12", "server_1", "95", "95", "1000", "10", "100"),
    ("10:00:17", "server_1", "95", "60", "4500", "10", "100"),
    ("10:00:22", "server_1", "95", "60", "1000", "10", "100"),
    ("10:00:27", "server_1", "90", "90", "1000", "10", "100"),
    ("10:00:32", "server_1", "90", "90", "1000", "10", "1925.47"),
    ("10:00:37", "server_1", "50", "70", "4149.79", "10", "2000"),
]


def _sides(spark, rows, a, b):
    df = parsed_wide(spark.createDataFrame(rows, WIDE))
    return df.select("ts", "server_id", a), df.select("ts", "server_id", b)


def test_worked_example(spark):
    cpu, mem = _sides(spark, WORKED, "cpu_pct", "mem_pct")
    cm = {r["window_start"]: r for r in alert_report(cpu, mem, CPU_MEM_REPORT).collect()}
    net, disk = _sides(spark, WORKED, "net_in", "disk_io")
    nd = {r["window_start"]: r for r in alert_report(net, disk, NET_DISK_REPORT).collect()}
    assert sorted(cm) == ["10:00:07", "10:00:17", "10:00:27", "10:00:37"]
    expect = {
        "10:00:07": ("10:00:37", 93.33, 81.67, "High CPU + Memory stress", 4500.0, 1925.47, "Possible DDoS"),
        "10:00:17": ("10:00:47", 84.0, 74.0, "CPU spike suspected", 4500.0, 2000.0, "Network flood + Disk thrash suspected"),
        "10:00:27": ("10:00:57", 76.67, 83.33, "Memory saturation suspected", 4149.79, 2000.0, "Disk thrash suspected"),
        "10:00:37": ("10:01:07", 50.0, 70.0, "", 4149.79, 2000.0, "Disk thrash suspected"),
    }
    for start, (end, c, m, a1, n, d, a2) in expect.items():
        r, s = cm[start], nd[start]
        assert (r["window_end"], r["avg_cpu"], r["avg_mem"], r["alert"]) == (end, c, m, a1)
        assert (s["max_net_in"], s["max_disk_io"], s["alert"]) == (n, d, a2)


def test_rounding_rules(spark):
    vals = [2.675, 1.005, 0.125, None, float("nan")]
    df = spark.createDataFrame([(v,) for v in vals], "x double")
    got = df.select(round_half_up_binary("x").alias("b"), round_half_up_decimal("x").alias("d")).collect()
    assert [r["b"] for r in got[:4]] == [2.67, 1.0, 0.13, None]
    assert [r["d"] for r in got[:4]] == [2.68, 1.01, 0.13, None]
    assert math.isnan(got[4]["b"])


def test_event_time_forms(spark):
    texts = ["13:40:05", "13:40:05.5", "2026-03-09 13:40:05.123456", "2026-03-10 00:00:01", "25:61:07", "junk", "ts",
             "13:40:05.1234567", " 13:40:05", None]
    df = spark.createDataFrame([(t,) for t in texts], "ts string")
    got = [r["t"] for r in df.select(event_time("ts").alias("t")).collect()]
    assert [g is not None for g in got] == [True, True, True, True, False, False, False, False, False, False]
    assert got[1].microsecond == 500000 and got[0].day == 9 and got[3].day == 10


def test_metric_text_rule(spark):
    texts = ["1", " 2.5\t", "-3e2", ".5", "5.", "NaN", "-inf", "+Infinity", "34,74", "", None, "n/a", "1e", "ERR"]
    df = spark.createDataFrame([(t,) for t in texts], "v string")
    got = df.select(is_metric_text("v").alias("ok"), parse_metric_text("v").alias("x")).collect()
    assert [r["ok"] for r in got] == [True] * 8 + [False] * 6
    assert [r["x"] for r in got[:5]] == [1.0, 2.5, -300.0, 0.5, 5.0]
    assert math.isnan(got[5]["x"]) and got[6]["x"] == float("-inf") and got[7]["x"] == float("inf")


def test_canonical_server_id(spark):
    df = spark.createDataFrame([(" Server-1 ",), ("server_2",)], "s string")
    assert [r[0] for r in df.select(canonical_server_id("s")).collect()] == ["server_1", "server_2"]


def test_pairs_multiply_and_nulls_never_match(spark):
    cpu = spark.createDataFrame([("10:00:00", "a", 10.0), ("10:00:00", "a", 20.0), (None, "a", 99.0),
                                 ("10:00:00", None, 99.0)], "ts string, server_id string, cpu_pct float")
    mem = spark.createDataFrame([("10:00:00", "a", 1.0)] * 3 + [("10:00:00", "b", 5.0)], "ts string, server_id string, mem_pct float")
    spec = dataclasses.replace(CPU_MEM_REPORT, skip=0, keep=None)
    rows = alert_report(cpu, mem, spec).collect()
    assert len(rows) == 3 and all(r["avg_cpu"] == 15.0 and r["avg_mem"] == 1.0 for r in rows)


def test_float_narrowing_blocks_threshold(spark):
    cpu = spark.createDataFrame([("10:00:00", "a", 83.45)], "ts string, server_id string, cpu_pct double")
    mem = spark.createDataFrame([("10:00:00", "a", 50.0)], "ts string, server_id string, mem_pct double")
    spec = dataclasses.replace(CPU_MEM_REPORT, skip=0, keep=None)
    rows = alert_report(cpu, mem, spec).collect()
    assert {r["alert"] for r in rows} == {""}


@pytest.mark.parametrize("cpu,mem,label", [(99.0, None, ""), (float("nan"), 50.0, "CPU spike suspected"),
                                           (83.452, 50.0, "CPU spike suspected")])
def test_alert_null_and_nan(spark, cpu, mem, label):
    c = spark.createDataFrame([("10:00:00", "a", cpu)], "ts string, server_id string, cpu_pct double")
    m = spark.createDataFrame([("10:00:00", "a", mem)], "ts string, server_id string, mem_pct double")
    spec = dataclasses.replace(CPU_MEM_REPORT, skip=0, keep=None, narrow_to_float=False)
    assert {r["alert"] for r in alert_report(c, m, spec).collect()} == {label}


def test_gap_keeps_ranks_consecutive_and_single_sample(spark):
    rows = [("10:00:00", "a", 1.0), ("10:01:30", "a", 1.0), ("10:00:05", "b", 1.0)]
    c = spark.createDataFrame(rows, "ts string, server_id string, cpu_pct float")
    m = spark.createDataFrame(rows, "ts string, server_id string, mem_pct float")
    got = alert_report(c, m, CPU_MEM_REPORT).collect()
    per = {}
    for r in got:
        per.setdefault(r["server_id"], []).append(r["window_start"])
    assert sorted(per["a"]) == ["10:00:00", "10:01:10", "10:01:20", "10:01:30"]
    # The grid is anchored fleet-wide to the earliest pair (10:00:00), so b keeps its third window.
    assert per["b"] == ["10:00:00"]


def test_empty_input_gives_empty_report(spark):
    c = spark.createDataFrame([("10:00:00", "a", 1.0)], "ts string, server_id string, cpu_pct float")
    m = spark.createDataFrame([("10:00:01", "a", 1.0)], "ts string, server_id string, mem_pct float")
    rep = alert_report(c, m, CPU_MEM_REPORT)
    assert rep.count() == 0
    assert rep.columns == ["server_id", "window_start", "window_end", "avg_cpu", "avg_mem", "alert"]


def test_midnight_ranks_by_time_not_text(spark):
    rows = [(f"2026-03-09 23:59:{s:02d}", "a", 1.0) for s in (40, 50)] + [("2026-03-10 00:00:05", "a", 1.0),
                                                                         ("2026-03-10 00:00:20", "a", 1.0)]
    c = spark.createDataFrame(rows, "ts string, server_id string, cpu_pct float")
    m = spark.createDataFrame(rows, "ts string, server_id string, mem_pct float")
    starts = [r["window_start"] for r in alert_report(c, m, CPU_MEM_REPORT).collect()]
    assert "23:59:20" not in starts and "23:59:30" not in starts and "23:59:40" in starts


def test_fan_out_four_messages(spark):
    df = parsed_wide(spark.createDataFrame([WORKED[0], ("10:00:07", "x", "nan", "1", "2", "3", "inf")], WIDE))
    msgs = fan_out(df).collect()
    assert len(msgs) == 8
    assert {m["topic"] for m in msgs} == {"topic-cpu", "topic-mem", "topic-net", "topic-disk"}
    assert any("NaN" in m["value"] for m in msgs) and any("Infinity" in m["value"] for m in msgs)


def test_report_plan_has_no_python(spark, sf0001):
    from fleetwatch.plans import reports

    for job in (reports.cpu_mem_alert_report, reports.net_disk_alert_report):
        plan = job(spark, sf0001)._jdf.queryExecution().executedPlan().toString()
        assert "Python" not in plan and "ArrowEval" not in plan


def test_merge_incident_exports_keeps_latest_state(spark):
    from datetime import datetime

    from fleetwatch.plans.incidents import merge_incident_exports

    schema = ("incident_id bigint, server_id string, opened_at timestamp, closed_at timestamp, updated_at timestamp, "
              "kind string, severity int, note string")
    t = datetime(2026, 3, 9, 14, 0)
    # Made-up tickets for the test.
    current = spark.createDataFrame([(1, "s1", t, None, t, "cpu", 2, "open"), (2, "s2", t, None, t, "disk", 1, None)], schema)
    new = spark.createDataFrame([(1, "s1", t, t.replace(hour=15), t.replace(hour=16), "cpu", 3, "closed"),
                                 (1, "s1", t, None, t, "cpu", 2, "open"), (3, "s3", t, None, t, "network", 4, "x")], schema)
    merged = {r["incident_id"]: r for r in merge_incident_exports(current, new).collect()}
    assert sorted(merged) == [1, 2, 3]
    assert merged[1]["note"] == "closed" and merged[1]["severity"] == 3 and merged[2]["kind"] == "disk"
    again = {r["incident_id"]: r for r in merge_incident_exports(merge_incident_exports(current, new), new).collect()}
    assert again == merged


def test_approx_percentiles_within_rank_error(spark, sf001):
    import duckdb

    from fleetwatch.plans.series import approx_cpu_percentiles

    rows = duckdb.sql(f"SELECT server_id, cpu_pct::DOUBLE FROM read_parquet('{sf001}/cpu_landed.parquet') "
                      "WHERE server_id IS NOT NULL AND cpu_pct IS NOT NULL AND NOT isnan(cpu_pct)").fetchall()
    per = {}
    for s, v in rows:
        per.setdefault(s, []).append(v)
    got = {r["server_id"]: r for r in approx_cpu_percentiles(spark, sf001).collect()}
    assert set(got) == set(per)
    for s, vals in per.items():
        vals.sort()
        n = len(vals)
        assert got[s]["n"] == n
        for name, p in (("p50", 0.5), ("p95", 0.95), ("p99", 0.99)):
            target = -(-int(p * 100) * n // 100)
            ranks = [i + 1 for i, v in enumerate(vals) if v == got[s][name]]
            assert ranks and min(abs(r - target) for r in ranks) <= 0.01 * n
