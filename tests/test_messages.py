"""Message jobs against brute-force Python decoding of every message."""

from __future__ import annotations

import math
from collections import Counter, defaultdict
from datetime import timedelta

import pytest
from pyspark.sql import functions as F

from fleetwatch.functions.timeparse import dated_time
from fleetwatch.plans import streams, wide
from tests import brute


def _norm(v):
    if isinstance(v, float):
        return "NaN" if math.isnan(v) else round(v, 9)
    if hasattr(v, "tzinfo") and v is not None and getattr(v, "tzinfo", None) is not None:
        return v.replace(tzinfo=None)
    return v


def _rows(df, cols):
    return sorted((tuple(_norm(r[c]) for c in cols) for r in df.collect()), key=repr)


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def msg_dir(request):
    import os

    from tests.conftest import data_root

    return os.path.join(data_root(), request.param)


@pytest.fixture(scope="module")
def dec(msg_dir):
    return brute.decoded(msg_dir)


def test_land_all_families(spark, msg_dir, dec):
    cols = ["topic", "partition", "offset", "ts", "server_id", *brute.METRICS]
    want = sorted((tuple(_norm(r.get(c)) for c in cols) for r in dec if r["status"] == "ok"), key=repr)
    assert _rows(streams.land_all_families(spark, msg_dir), cols) == want


def test_land_net_disk_defaulted(spark, msg_dir):
    rows = brute.decoded(msg_dir, default_absent=0.0)
    cols = ["topic", "partition", "offset", "ts", "server_id", "net_in", "net_out", "disk_io"]
    want = sorted(
        (tuple(_norm(r.get(c)) for c in cols) for r in rows
         if r["topic"] in ("topic-net", "topic-disk") and r["status"] not in ("tombstone", "not_json")
         and r.get("has_keys")),
        key=repr,
    )
    assert _rows(streams.land_net_disk_defaulted(spark, msg_dir), cols) == want


def test_publish_round_trip(spark, msg_dir):
    """Decoding the published messages gives back the parsed wide samples, family by family."""
    pub = wide.publish_telemetry(spark, msg_dir).collect()
    parsed = wide.parse_wide_samples(spark, msg_dir).collect()
    assert len(pub) == 4 * len(parsed)
    got = Counter()
    for m in pub:
        status, rec = brute.decode(m["topic"], m["value"])
        assert status == "ok"
        assert m["key"] == rec["server_id"]
        got[(m["topic"], rec["ts"], rec["server_id"], *[brute.nan_key(rec[k]) for k in brute.FAMILY[m["topic"]]])] += 1
    want = Counter()
    for r in parsed:
        for t, keys in brute.FAMILY.items():
            want[(t, r["ts"], r["server_id"], *[brute.nan_key(r[k]) for k in keys])] += 1
    assert got == want


def test_streaming_topic_minute_counts(spark, msg_dir, dec):
    kept = brute.timely(dec, set(brute.FAMILY))
    want = Counter((r["topic"], r["event_time"].replace(second=0, microsecond=0)) for r in kept)
    got = _rows(streams.streaming_topic_minute_counts(spark, msg_dir), ["topic", "minute", "messages"])
    assert got == sorted(((t, m, n) for (t, m), n in want.items()), key=repr)


def test_streaming_message_dedup(spark, msg_dir):
    msgs = [m for m in brute.messages(msg_dir) if m["value"] is not None]
    msgs.sort(key=lambda m: (m["msg_time"], m["partition"], m["offset"]))
    last, keep = {}, []
    from datetime import timedelta

    for m in msgs:
        g = (m["topic"], m["key"], m["value"])
        if g not in last or m["msg_time"] > last[g] + timedelta(hours=1):
            last[g] = m["msg_time"]
            keep.append((m["topic"], m["partition"], m["offset"]))
    got = _rows(streams.streaming_message_dedup(spark, msg_dir), ["topic", "partition", "offset"])
    assert got == sorted(keep, key=repr)


def test_streaming_server_last_seen(spark, msg_dir, dec):
    per = {}
    for r in dec:
        if r["status"] == "ok" and r["server_id"] is not None:
            e, m, n = per.get(r["server_id"], (None, None, 0))
            et = r["event_time"]
            e = et if e is None or (et is not None and et > e) else e
            m = r["msg_time"] if m is None or r["msg_time"] > m else m
            per[r["server_id"]] = (e, m, n + 1)
    got = _rows(streams.streaming_server_last_seen(spark, msg_dir),
                ["server_id", "last_event_time", "last_msg_time", "messages"])
    assert got == sorted(((s, *v) for s, v in per.items()), key=repr)


def test_streaming_cpu_mem_join(spark, msg_dir, dec):
    from datetime import timedelta

    ok = [r for r in dec if r["status"] == "ok" and r["event_time"] is not None and r["server_id"] is not None]
    cpu = defaultdict(list)
    for r in ok:
        if r["topic"] == "topic-cpu":
            cpu[(r["server_id"], r["event_time"])].append(r)
    want = []
    for r in ok:
        if r["topic"] != "topic-mem":
            continue
        for c in cpu.get((r["server_id"], r["event_time"]), []):
            if abs(c["msg_time"] - r["msg_time"]) <= timedelta(minutes=15):
                want.append((c["partition"], c["offset"], r["partition"], r["offset"]))
    got = _rows(streams.streaming_cpu_mem_join(spark, msg_dir), ["cpu_partition", "cpu_offset", "mem_partition", "mem_offset"])
    assert got == sorted(want, key=repr)


def test_landing_dead_letters(spark, msg_dir, dec):
    want = sorted(((r["topic"], r["partition"], r["offset"], r["status"]) for r in dec if r["status"] != "ok"), key=repr)
    got = _rows(streams.landing_dead_letters(spark, msg_dir), ["topic", "partition", "offset", "reason"])
    assert got == want


def test_incident_note_terms_brute_force(spark, msg_dir):
    import re
    import unicodedata

    import duckdb

    from fleetwatch.plans import incidents

    rows = duckdb.sql(f"SELECT incident_id, updated_at, kind, note FROM read_parquet('{msg_dir}/incidents.parquet')").fetchall()
    latest = {}
    for iid, upd, kind, note in rows:
        if iid not in latest or upd > latest[iid][0]:
            latest[iid] = (upd, kind, note)
    per = defaultdict(set)
    for iid, (_, kind, note) in latest.items():
        if note is None:
            continue
        for term in set(re.findall(r"[^\W_]+", unicodedata.normalize("NFKC", note).lower())):
            per[(kind, term)].add(iid)
    want = sorted(((k, t, len(ids)) for (k, t), ids in per.items() if len(ids) >= 2), key=repr)
    got = _rows(incidents.incident_note_terms(spark, msg_dir), ["kind", "term", "incidents"])
    assert got == want


def test_landing_ledger_accounts_for_every_message(spark, msg_dir, dec):
    want = defaultdict(lambda: [0, 0, 0, -1, None])
    for r in dec:
        row = want[(r["topic"], r["partition"])]
        row[0] += 1
        row[1 if r["status"] == "ok" else 2] += 1
        row[3] = max(row[3], r["offset"])
        row[4] = max(row[4] or r["msg_time"], r["msg_time"])
    got = {(r[0], r[1]): [_norm(v) for v in r[2:]] for r in streams.landing_ledger(spark, msg_dir).collect()}
    assert got == want


def test_dates_across_midnight(spark):
    rows = [("23:59:58", "2026-03-10 00:00:03", "2026-03-09 23:59:58"), ("00:00:01", "2026-03-09 23:59:59", "2026-03-10 00:00:01"),
            ("06:00:00.5", "2026-03-09 18:00:00.5", "2026-03-09 06:00:00.5"), ("06:00:00.6", "2026-03-09 18:00:00.5", "2026-03-09 06:00:00.6"),
            ("06:00:00.4", "2026-03-09 18:00:00.5", "2026-03-10 06:00:00.4"), ("12:00:00", "1969-12-30 11:00:00", "1969-12-30 12:00:00"),
            ("2020-01-01 10:00:00", "2026-03-09 18:00:00", "2020-01-01 10:00:00"), ("25:00:00", "2026-03-09 18:00:00", None)]
    df = spark.createDataFrame(rows, "ts string, near string, want string")
    wrong = df.where(~dated_time("ts", F.col("near").cast("timestamp")).eqNullSafe(F.col("want").cast("timestamp")))
    assert wrong.collect() == []
