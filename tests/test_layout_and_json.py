"""Results that must not depend on how messages are split into files, and strict JSON both ways."""

from __future__ import annotations

import json
import os
import tempfile

import pytest
from pyspark.sql import functions as F

from fleetwatch.functions.messages import decode_status, parse_payload
from fleetwatch.operators.fanout import family_message
from fleetwatch.operators.ranking import nearest_rank_percentiles
from fleetwatch.plans import series, streams


@pytest.mark.parametrize("job", [streams.streaming_topic_minute_counts, streams.streaming_cpu_mem_alerts,
                                 streams.streaming_cpu_mem_join, streams.streaming_message_dedup])
def test_streams_ignore_file_layout(spark, sf0001, job):
    folder = tempfile.mkdtemp(prefix="layout-")
    messages = spark.read.parquet(os.path.join(sf0001, "metric_messages.parquet"))
    (messages.withColumn("part", F.pmod(F.xxhash64("topic", "partition", "offset"), F.lit(3))).repartition(3, "part").drop("part")
     .write.parquet(os.path.join(folder, "metric_messages.parquet")))
    rows = lambda path: sorted(map(str, job(spark, path).collect()))
    assert rows(folder) == rows(sf0001)


def test_only_one_json_object_decodes(spark):
    good = '{"ts": "13:40:00", "server_id": "server_1", "cpu_pct": 1.5}'
    values = [good, good + " tail", good + good, good + "," + good, good.replace('"', "'"), f"[{good}]", good[:-4], "", None,
              good + "] anything", good + ',{"a":1}] {', good + ',{"_end_of_message":"1"}]', good + "]", good + ",{}", good + ",",
              good.replace("1.5", "NaN"), good.replace("1.5", "null"), "7"]
    rows = spark.createDataFrame(list(enumerate(values)), "i int, value string").withColumn("topic", F.lit("topic-cpu"))
    got = rows.withColumn("p", parse_payload("value")).select("i", decode_status("topic", "value", F.col("p")).alias("s")).collect()
    assert [r.s for r in sorted(got)] == ["ok"] + ["not_json"] * 7 + ["tombstone"] + ["not_json"] * 6 + ["ok", "ok", "not_json"]


def test_any_server_id_encodes_as_json(spark):
    ids = ["a b", "a\u0085b", "a\nb", 'a"]b', "[]"]
    rows = spark.createDataFrame([("13:40:00", i, 1.0) for i in ids], "ts string, server_id string, cpu_pct double")
    values = [r[0] for r in rows.select(family_message("topic-cpu")["value"]).collect()]
    assert [json.loads(v)["server_id"] for v in values] == ids


def test_percentiles_of_one_repeated_value(spark):
    rows = spark.createDataFrame([("hot", 100.0)] * 500 + [("cool", float(v)) for v in range(1, 101)], "s string, v double")
    got = {r.s: (r.p50, r.p99) for r in nearest_rank_percentiles(rows, ["s"], "v", {"p50": (1, 2), "p99": (99, 100)}).collect()}
    assert got == {"hot": (100.0, 100.0), "cool": (50.0, 99.0)}


def test_flat_servers_have_no_anomalies(spark):
    folder = tempfile.mkdtemp(prefix="flat-")
    rows = [(f"13:{m:02}:{s:02}", f"server_{k}", level) for k, level in enumerate([0.54, 99.57, 33.33]) for m in range(3)
            for s in range(0, 60, 5)]
    rows.append(("13:03:00", "server_0", 0.55))
    spark.createDataFrame(rows, "ts string, server_id string, cpu_pct float").write.parquet(os.path.join(folder, "cpu_landed.parquet"))
    got = series.rolling_baseline_anomalies(spark, folder).collect()
    assert [(r.server_id, round(r.cpu_pct, 2), r.baseline_std) for r in got] == [("server_0", 0.55, 0.0)]


def test_huge_values_in_a_baseline(spark):
    """A corrupt value made up for this test is flagged itself, and hides others only while it is in their baseline."""
    folder = tempfile.mkdtemp(prefix="huge-")
    rows = [(f"13:{m:02}:{s:02}", "server_1", 10.0 + s % 2) for m in range(12) for s in range(0, 60, 5)]
    rows += [("13:02:01", "server_1", 3e38), ("13:04:01", "server_1", 90.0), ("13:09:01", "server_1", 80.0)]
    spark.createDataFrame(rows, "ts string, server_id string, cpu_pct float").write.parquet(os.path.join(folder, "cpu_landed.parquet"))
    got = {r.event_time.strftime("%H:%M:%S"): r for r in series.rolling_baseline_anomalies(spark, folder).collect()}
    assert sorted(got) == ["13:02:01", "13:09:01"]
    assert got["13:09:01"].baseline_n == 61 and abs(got["13:09:01"].baseline_mean - (sum([10 + s % 2 for s in range(0, 60, 5)]) * 5 + 90) / 61) < 1e-9
