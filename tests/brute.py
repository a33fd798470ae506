"""Brute-force Python versions of the message rules, for tests.

Every message is decoded one by one with the standard ``json`` module
(which, like the jobs, accepts bare NaN and Infinity tokens).  Slow and
obviously correct on the small tables the tests use.
"""

from __future__ import annotations

import json
import math
import re
from datetime import datetime, timedelta, timezone

import duckdb

FAMILY = {"topic-cpu": ["cpu_pct"], "topic-mem": ["mem_pct"], "topic-net": ["net_in", "net_out"], "topic-disk": ["disk_io"]}
METRICS = ["cpu_pct", "mem_pct", "net_in", "net_out", "disk_io"]
DECIMAL = re.compile(r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$")
BARE = re.compile(r"^[0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,6})?$")
FULL = re.compile(r"^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,6})?$")


def parse_time(ts):
    if not isinstance(ts, str):
        return None
    if BARE.match(ts):
        ts = "2026-03-09 " + ts
    elif not FULL.match(ts):
        return None
    fmt = "%Y-%m-%d %H:%M:%S.%f" if "." in ts else "%Y-%m-%d %H:%M:%S"
    try:
        return datetime.strptime(ts, fmt)
    except ValueError:
        return None


def metric(v):
    if isinstance(v, bool) or v is None:
        return None
    if isinstance(v, (int, float)):
        return float(v)
    if isinstance(v, str) and DECIMAL.match(v):
        return float(v)
    return None


def decode(topic, value, default_absent=None):
    """(status, record) for one message; record has ts, server_id, event_time and metrics."""
    if topic not in FAMILY:
        return "unknown_topic", None
    if value is None:
        return "tombstone", None
    try:
        obj = json.loads(value)
    except ValueError:
        return "not_json", None
    if not isinstance(obj, dict):
        return "not_json", None
    for k in ["ts", "server_id"] + FAMILY[topic]:
        if k not in obj:
            status = f"missing:{k}"
            break
    else:
        status = "ok"
    rec = {
        "ts": obj.get("ts") if isinstance(obj.get("ts"), str) else None,
        "server_id": obj.get("server_id") if isinstance(obj.get("server_id"), str) else None,
        "has_keys": "ts" in obj and "server_id" in obj,
    }
    rec["event_time"] = parse_time(rec["ts"])
    for m in METRICS:
        if m in FAMILY[topic]:
            if m not in obj and default_absent is not None:
                rec[m] = default_absent
            else:
                rec[m] = metric(obj.get(m))
        else:
            rec[m] = None
    return status, rec


def messages(data_dir):
    """Rows of metric_messages as dicts (msg_time as naive UTC datetime)."""
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    rows = con.execute(
        f"SELECT topic, partition, \"offset\", msg_time, key, value FROM read_parquet('{data_dir}/metric_messages.parquet')"
    ).fetchall()
    out = []
    for t, p, o, mt, k, v in rows:
        if mt is not None and mt.tzinfo is not None:
            mt = mt.astimezone(timezone.utc).replace(tzinfo=None)
        out.append({"topic": t, "partition": p, "offset": o, "msg_time": mt, "key": k, "value": v})
    return out


def decoded(data_dir, default_absent=None):
    out = []
    for m in messages(data_dir):
        status, rec = decode(m["topic"], m["value"], default_absent)
        row = dict(m, status=status)
        if rec:
            row.update(rec)
        out.append(row)
    return out


def timely(rows, topics, delay=timedelta(minutes=10)):
    """Rows (ok, with time) not more than ``delay`` behind the greatest earlier event time."""
    ok = [r for r in rows if r["topic"] in topics and r["status"] == "ok"]
    ok.sort(key=lambda r: r["msg_time"])
    out, best, i = [], None, 0
    # group equal msg_time so "earlier" is strict
    while i < len(ok):
        j = i
        while j < len(ok) and ok[j]["msg_time"] == ok[i]["msg_time"]:
            j += 1
        for r in ok[i:j]:
            if r["event_time"] is not None and (best is None or r["event_time"] >= best - delay):
                out.append(r)
        for r in ok[i:j]:
            if r["event_time"] is not None and (best is None or r["event_time"] > best):
                best = r["event_time"]
        i = j
    return out


def nan_key(x):
    return "NaN" if isinstance(x, float) and math.isnan(x) else x
