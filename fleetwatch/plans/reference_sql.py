"""Reference SQL (DuckDB dialect) stating what many jobs return.

Each constant answers the same question as the job of the same name with
plain SQL over the tables registered as views under their own names; tests
compare every job that has one with it.  They are written for clarity, not
speed: pairs are materialised, windows enumerated, ranks computed with
window functions over whole groups.
"""

from __future__ import annotations

import os

SQL_DIR = os.path.join(os.path.dirname(__file__), "sql")


def event_time_sql(col: str) -> str:
    """DuckDB expression: the event time of a ``ts`` text (null when unreadable)."""
    return (
        f"(CASE WHEN regexp_full_match({col}, '[0-9]{{2}}:[0-9]{{2}}:[0-9]{{2}}(\\.[0-9]{{1,6}})?') "
        f"THEN TRY_CAST('2026-03-09 ' || {col} AS TIMESTAMP) "
        f"WHEN regexp_full_match({col}, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}} [0-9]{{2}}:[0-9]{{2}}:[0-9]{{2}}(\\.[0-9]{{1,6}})?') "
        f"THEN TRY_CAST({col} AS TIMESTAMP) END)"
    )


def _round_binary(x: str) -> str:
    return (f"(CASE WHEN isnan({x}) OR isinf({x}) THEN {x} WHEN {x} * 8 = floor({x} * 8) "
            f"THEN round({x}::VARCHAR::DECIMAL(38, 20), 2)::DOUBLE ELSE printf('%.2f', {x})::DOUBLE END)")


def _round_decimal(x: str) -> str:
    return f"(CASE WHEN isnan({x}) OR isinf({x}) THEN {x} ELSE round({x}::VARCHAR::DECIMAL(38, 20), 2)::DOUBLE END)"


REPORTS = {
    "cpu_mem": dict(lt="cpu_landed", lm="cpu_pct", rt="mem_landed", rm="mem_pct", agg="avg", a="avg_cpu",
                    b="avg_mem", A=83.45, B=78.92, both="High CPU + Memory stress", first="CPU spike suspected",
                    second="Memory saturation suspected", narrow=True, rnd=_round_binary),
    "net_disk": dict(lt="net_landed", lm="net_in", rt="disk_landed", rm="disk_io", agg="max", a="max_net_in",
                     b="max_disk_io", A=4149.79, B=1925.47, both="Network flood + Disk thrash suspected",
                     first="Possible DDoS", second="Disk thrash suspected", narrow=False, rnd=_round_decimal),
}


def report_sql(name: str, left: str | None = None, right: str | None = None) -> str:
    """A report with extra columns ``ws`` (window start, epoch seconds) and ``rn``.

    ``left`` and ``right`` replace the landed tables with other sources of
    ``ts, server_id`` and the metric.
    """
    r = dict(REPORTS[name])
    if left is not None:
        r["lt"] = f"({left}) lsrc"
    if right is not None:
        r["rt"] = f"({right}) rsrc"
    cast = "CAST({} AS FLOAT)::DOUBLE" if r["narrow"] else "CAST({} AS DOUBLE)"
    return f"""
SELECT server_id,
       strftime(make_timestamp(ws * 1000000), '%H:%M:%S') AS window_start,
       strftime(make_timestamp((ws + 30) * 1000000), '%H:%M:%S') AS window_end,
       {r['rnd']('a_raw')} AS {r['a']}, {r['rnd']('b_raw')} AS {r['b']}, alert, ws, rn
FROM (
  SELECT *, row_number() OVER (PARTITION BY server_id ORDER BY ws) AS rn,
         CASE WHEN a_raw > {r['A']} AND b_raw > {r['B']} THEN '{r['both']}'
              WHEN a_raw > {r['A']} AND b_raw <= {r['B']} THEN '{r['first']}'
              WHEN b_raw > {r['B']} AND a_raw <= {r['A']} THEN '{r['second']}'
              ELSE '' END AS alert
  FROM (
    SELECT w.server_id, w.ws, {r['agg']}(w.x) AS a_raw, {r['agg']}(w.y) AS b_raw
    FROM (
      SELECT p.server_id, ((p.sec - o.off) // 10 - k.k) * 10 + o.off AS ws, p.x, p.y
      FROM (
        SELECT l.server_id, CAST(floor(epoch_us(l.t) / 1000000) AS BIGINT) AS sec, l.v AS x, r.v AS y
        FROM (SELECT server_id, {cast.format(r['lm'])} AS v, {event_time_sql('ts')} AS t FROM {r['lt']}) l
        JOIN (SELECT server_id, {cast.format(r['rm'])} AS v, {event_time_sql('ts')} AS t FROM {r['rt']}) r
          ON l.server_id = r.server_id AND l.t = r.t
      ) p,
      (SELECT ((min(CAST(floor(epoch_us(l.t) / 1000000) AS BIGINT)) % 10) + 10) % 10 AS off
         FROM (SELECT server_id, {event_time_sql('ts')} AS t FROM {r['lt']}) l
         JOIN (SELECT server_id, {event_time_sql('ts')} AS t FROM {r['rt']}) r
           ON l.server_id = r.server_id AND l.t = r.t) o,
      (VALUES (0), (1), (2)) k(k)
    ) w
    GROUP BY w.server_id, w.ws
  ) a
) z
WHERE rn BETWEEN 3 AND 722
"""


def both_reports_sql() -> str:
    """Both reports stacked with ``report``, aggregates as ``first``/``second``."""
    parts = []
    for name, r in REPORTS.items():
        parts.append(f"SELECT '{name}' AS report, server_id, window_start, window_end, {r['a']} AS first, "
                     f"{r['b']} AS second, alert, ws FROM ({report_sql(name)}) q_{name}")
    return "\nUNION ALL\n".join(parts)


def _current_incidents() -> str:
    return ("(SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY incident_id ORDER BY updated_at DESC) AS _r "
            "FROM incidents) WHERE _r = 1)")


def _report_of_kind(col: str = "kind") -> str:
    return (f"(CASE WHEN {col} IN ('cpu', 'memory', 'cpu+memory') THEN 'cpu_mem' "
            f"WHEN {col} IN ('network', 'disk', 'network+disk') THEN 'net_disk' END)")


def _ws_ts(col: str = "ws") -> str:
    return f"make_timestamp({col} * 1000000)"


OVERLAP = ("{s} < coalesce(i.closed_at::TIMESTAMP, TIMESTAMP '9999-12-31') AND {e} > i.opened_at::TIMESTAMP")

QUERIES: dict[str, str] = {}

QUERIES["alert_report_completeness"] = f"""
SELECT report, server_id, count(*) AS rows, count(*) = 720 AS full FROM ({both_reports_sql()}) b GROUP BY report, server_id
"""

QUERIES["alert_label_counts"] = f"""
SELECT report, server_id, alert, count(*) AS windows FROM ({both_reports_sql()}) b GROUP BY report, server_id, alert
"""

QUERIES["alert_transitions"] = f"""
SELECT report, server_id, sum(CASE WHEN prev IS NOT NULL AND prev <> alert THEN 1 ELSE 0 END) AS transitions
FROM (SELECT *, lag(alert) OVER (PARTITION BY report, server_id ORDER BY ws) AS prev FROM ({both_reports_sql()}) b) x
GROUP BY report, server_id
"""

QUERIES["alert_episodes"] = f"""
WITH b AS ({both_reports_sql()}),
f AS (
  SELECT *, CASE WHEN lag(alert) OVER w = alert AND lag(ws) OVER w = ws - 10 THEN 0 ELSE 1 END AS nw
  FROM b WINDOW w AS (PARTITION BY report, server_id ORDER BY ws)
), g AS (
  SELECT *, sum(nw) OVER (PARTITION BY report, server_id ORDER BY ws ROWS UNBOUNDED PRECEDING) AS run FROM f
)
SELECT report, server_id, arg_min(window_start, ws) AS episode_start, alert, arg_max(window_end, ws) AS episode_end,
       count(*)::INTEGER AS windows
FROM g WHERE alert <> '' GROUP BY report, server_id, run, alert
"""

QUERIES["fleet_alerts_per_window"] = f"""
WITH b AS ({both_reports_sql()}),
c AS (SELECT report, window_start, alert, count(*) AS n FROM b GROUP BY ALL)
SELECT report, window_start, sum(n)::BIGINT AS servers, coalesce(sum(n) FILTER (WHERE alert <> ''), 0)::BIGINT AS alerting,
       (SELECT c2.alert FROM c c2 WHERE c2.report = c.report AND c2.window_start = c.window_start AND c2.alert <> ''
        ORDER BY c2.n DESC, c2.alert LIMIT 1) AS top_alert
FROM c GROUP BY report, window_start
"""

QUERIES["top_alerting_servers"] = f"""
SELECT report, rank::INTEGER AS rank, server_id, alert_windows FROM (
  SELECT report, server_id, count(*) AS alert_windows,
         row_number() OVER (PARTITION BY report ORDER BY count(*) DESC, server_id) AS rank
  FROM ({both_reports_sql()}) b WHERE alert <> '' GROUP BY report, server_id
) WHERE rank <= 10
"""

QUERIES["correlated_alert_windows"] = f"""
SELECT c.server_id, c.window_start, c.window_end, c.alert AS cpu_mem_alert, n.alert AS net_disk_alert
FROM ({report_sql('cpu_mem')}) c JOIN ({report_sql('net_disk')}) n
  ON c.server_id = n.server_id AND c.window_start = n.window_start
WHERE c.alert <> '' AND n.alert <> ''
"""

QUERIES["incident_latest_state"] = f"""
SELECT incident_id, server_id, opened_at, closed_at, updated_at, kind, severity, note FROM {_current_incidents()}
"""

QUERIES["alert_incident_overlap"] = f"""
WITH b AS ({both_reports_sql()}), i AS (SELECT *, {_report_of_kind()} AS report FROM {_current_incidents()})
SELECT report, alert, count(*) AS windows, count(*) FILTER (WHERE cov) AS covered FROM (
  SELECT b.report, b.alert, EXISTS (SELECT 1 FROM i WHERE i.report = b.report AND i.server_id = b.server_id
      AND {OVERLAP.format(s=_ws_ts('b.ws'), e=_ws_ts('(b.ws + 30)'))}) AS cov
  FROM b
) GROUP BY report, alert
"""

QUERIES["incident_lead_time"] = f"""
WITH b AS ({both_reports_sql()}), i AS (SELECT *, {_report_of_kind()} AS report FROM {_current_incidents()})
SELECT i.incident_id, i.server_id, i.kind, min({_ws_ts('b.ws')}) AS first_alert_start,
       epoch_us(i.opened_at::TIMESTAMP - min({_ws_ts('b.ws')})) / 1e6 AS lead_seconds
FROM i LEFT JOIN b ON b.report = i.report AND b.server_id = i.server_id AND b.alert <> ''
  AND {_ws_ts('b.ws')} >= i.opened_at::TIMESTAMP - INTERVAL 600 SECOND
  AND {_ws_ts('b.ws')} < coalesce(i.closed_at::TIMESTAMP, TIMESTAMP '9999-12-31')
GROUP BY i.incident_id, i.server_id, i.kind, i.opened_at
"""

QUERIES["severity_by_alert_coverage"] = f"""
WITH b AS ({both_reports_sql()}), i AS (SELECT *, {_report_of_kind()} AS report FROM {_current_incidents()}),
per AS (
  SELECT i.incident_id, i.severity, count(b.ws) AS n
  FROM i LEFT JOIN b ON b.report = i.report AND b.server_id = i.server_id AND b.alert <> ''
    AND {OVERLAP.format(s=_ws_ts('b.ws'), e=_ws_ts('(b.ws + 30)'))}
  GROUP BY i.incident_id, i.severity
)
SELECT severity, count(*) AS incidents, count(*) FILTER (WHERE n > 0) AS with_alert, avg(n) AS avg_alert_windows
FROM per GROUP BY severity
"""


def _labelled(metric: str, report: str, kinds: str) -> str:
    col = REPORTS[report]["a"] if metric == REPORTS[report]["a"] else REPORTS[report]["b"]
    return f"""
SELECT '{metric}' AS metric, r.{col} AS value,
       EXISTS (SELECT 1 FROM {_current_incidents()} i WHERE i.server_id = r.server_id AND i.kind IN ({kinds})
               AND {OVERLAP.format(s=_ws_ts('r.ws'), e=_ws_ts('(r.ws + 30)'))}) AS positive
FROM ({report_sql(report)}) r WHERE r.{col} IS NOT NULL
"""


QUERIES["learned_alert_thresholds"] = f"""
WITH lab AS (
  {_labelled('avg_cpu', 'cpu_mem', "'cpu', 'cpu+memory'")}
  UNION ALL {_labelled('avg_mem', 'cpu_mem', "'memory', 'cpu+memory'")}
  UNION ALL {_labelled('max_net_in', 'net_disk', "'network', 'network+disk'")}
  UNION ALL {_labelled('max_disk_io', 'net_disk', "'disk', 'network+disk'")}
), cand AS (SELECT DISTINCT metric, value AS t FROM lab),
sc AS (
  SELECT c.metric, c.t,
         count(*) FILTER (WHERE l.value > c.t AND l.positive) AS tp,
         count(*) FILTER (WHERE l.value > c.t AND NOT l.positive) AS fp,
         count(*) FILTER (WHERE l.positive) AS p
  FROM cand c JOIN lab l ON l.metric = c.metric GROUP BY c.metric, c.t
), f AS (
  SELECT metric, t, CASE WHEN tp > 0 THEN 2.0 * tp / (2.0 * tp + fp + (p - tp)) ELSE 0.0 END AS f1,
         CASE WHEN tp + fp > 0 THEN tp / (tp + fp) ELSE 0.0 END AS precision,
         CASE WHEN p > 0 THEN tp / p ELSE 0.0 END AS recall FROM sc
)
SELECT metric, t AS threshold, f1, precision, recall FROM (
  SELECT *, row_number() OVER (PARTITION BY metric ORDER BY f1 DESC, t) AS rk FROM f) WHERE rk = 1
"""

_LANDED = {"cpu_landed": ["cpu_pct"], "mem_landed": ["mem_pct"], "net_landed": ["net_in", "net_out"],
           "disk_landed": ["disk_io"]}
_ALL = [("cpu_pct", "FLOAT"), ("mem_pct", "FLOAT"), ("net_in", "DOUBLE"), ("net_out", "DOUBLE"), ("disk_io", "DOUBLE")]


def _widened(table: str, distinct: bool) -> str:
    cols = ", ".join((f"{c}" if c in _LANDED[table] else f"NULL::{t}") + f" AS {c}" for c, t in _ALL)
    d = "DISTINCT " if distinct else ""
    return f"SELECT {d}'{table}' AS table_name, ts, server_id, {cols} FROM {table}"


QUERIES["dedup_landed_samples"] = "\nUNION ALL\n".join(_widened(t, True) for t in _LANDED)

QUERIES["landed_duplicate_rows"] = "\nUNION ALL\n".join(
    f"SELECT '{t}' AS table_name, (SELECT count(*) FROM {t}) AS rows, (SELECT count(*) FROM (SELECT DISTINCT * FROM {t})) AS distinct_rows, "
    f"(SELECT count(*) FROM {t}) - (SELECT count(*) FROM (SELECT DISTINCT * FROM {t})) AS duplicate_rows"
    for t in _LANDED
)

QUERIES["duplicate_sample_keys"] = "\nUNION ALL\n".join(
    f"""SELECT '{t}' AS table_name, server_id, et AS event_time, sum(n) AS rows, count(*) AS distinct_rows FROM (
  SELECT *, {event_time_sql('ts')} AS et, count(*) AS n FROM {t} GROUP BY ALL)
WHERE et IS NOT NULL AND server_id IS NOT NULL GROUP BY server_id, et HAVING sum(n) > 1"""
    for t in _LANDED
)

QUERIES["unparseable_event_times"] = "\nUNION ALL\n".join(
    f"SELECT '{t}' AS table_name, ts, count(*) AS rows FROM {t} WHERE {event_time_sql('ts')} IS NULL GROUP BY ts"
    for t in _LANDED
)

QUERIES["server_id_variants"] = """
WITH ids AS (SELECT server_id FROM cpu_landed UNION ALL SELECT server_id FROM mem_landed
             UNION ALL SELECT server_id FROM net_landed UNION ALL SELECT server_id FROM disk_landed),
c AS (SELECT server_id, count(*) AS rows FROM ids WHERE server_id IS NOT NULL GROUP BY server_id)
SELECT server_id, replace(lower(trim(server_id, ' ' || chr(9) || chr(10) || chr(13))), '-', '_') AS canonical, rows,
       replace(lower(trim(server_id, ' ' || chr(9) || chr(10) || chr(13))), '-', '_') IN (SELECT server_id FROM c) AS canonical_seen
FROM c WHERE replace(lower(trim(server_id, ' ' || chr(9) || chr(10) || chr(13))), '-', '_') <> server_id
"""


def _unmatched(a: tuple[str, str, str], b: tuple[str, str, str]) -> str:
    parts = []
    for (side, t, m), (_, ot, _om) in ((a, b), (b, a)):
        parts.append(f"""SELECT '{side}' AS side, ts, server_id, {event_time_sql('ts')} AS event_time, {m}::DOUBLE AS value
FROM {t} x WHERE NOT EXISTS (SELECT 1 FROM {ot} y WHERE y.server_id = x.server_id
  AND {event_time_sql('y.ts')} = {event_time_sql('x.ts')})""")
    return "\nUNION ALL\n".join(parts)


QUERIES["unmatched_cpu_mem_samples"] = _unmatched(("cpu", "cpu_landed", "cpu_pct"), ("mem", "mem_landed", "mem_pct"))
QUERIES["unmatched_net_disk_samples"] = _unmatched(("net", "net_landed", "net_in"), ("disk", "disk_landed", "disk_io"))


def _keyed_distinct(t: str) -> str:
    cols = ", ".join(f"{c}::DOUBLE AS {c}" for c in _LANDED[t])
    return (f"(SELECT server_id, {event_time_sql('ts')} AS event_time, {cols} FROM (SELECT DISTINCT * FROM {t}) "
            f"WHERE server_id IS NOT NULL AND {event_time_sql('ts')} IS NOT NULL)")


QUERIES["rebuild_wide_from_landed"] = f"""
SELECT coalesce(c.server_id, m.server_id, n.server_id, d.server_id) AS server_id,
       coalesce(c.event_time, m.event_time, n.event_time, d.event_time) AS event_time,
       c.cpu_pct, m.mem_pct, n.net_in, n.net_out, d.disk_io
FROM {_keyed_distinct('cpu_landed')} c
FULL JOIN {_keyed_distinct('mem_landed')} m ON c.server_id = m.server_id AND c.event_time = m.event_time
FULL JOIN {_keyed_distinct('net_landed')} n ON coalesce(c.server_id, m.server_id) = n.server_id
     AND coalesce(c.event_time, m.event_time) = n.event_time
FULL JOIN {_keyed_distinct('disk_landed')} d ON coalesce(c.server_id, m.server_id, n.server_id) = d.server_id
     AND coalesce(c.event_time, m.event_time, n.event_time) = d.event_time
"""


def _timed(t: str, m: str) -> str:
    return (f"(SELECT server_id, {event_time_sql('ts')} AS et, {m}::DOUBLE AS v FROM {t}) ")


QUERIES["per_minute_rollup"] = f"""
WITH r AS (
  SELECT server_id, date_trunc('minute', et) AS minute, 'cpu' AS m, v FROM {_timed('cpu_landed', 'cpu_pct')} WHERE et IS NOT NULL AND server_id IS NOT NULL
  UNION ALL SELECT server_id, date_trunc('minute', et), 'mem', v FROM {_timed('mem_landed', 'mem_pct')} WHERE et IS NOT NULL AND server_id IS NOT NULL
  UNION ALL SELECT server_id, date_trunc('minute', et), 'net_in', v FROM {_timed('net_landed', 'net_in')} WHERE et IS NOT NULL AND server_id IS NOT NULL
  UNION ALL SELECT server_id, date_trunc('minute', et), 'disk_io', v FROM {_timed('disk_landed', 'disk_io')} WHERE et IS NOT NULL AND server_id IS NOT NULL
)
SELECT server_id, minute,
  avg(v) FILTER (WHERE m = 'cpu') AS cpu_avg, max(v) FILTER (WHERE m = 'cpu') AS cpu_max,
  avg(v) FILTER (WHERE m = 'mem') AS mem_avg, max(v) FILTER (WHERE m = 'mem') AS mem_max,
  avg(v) FILTER (WHERE m = 'net_in') AS net_in_avg, max(v) FILTER (WHERE m = 'net_in') AS net_in_max,
  avg(v) FILTER (WHERE m = 'disk_io') AS disk_io_avg, max(v) FILTER (WHERE m = 'disk_io') AS disk_io_max,
  count(*) FILTER (WHERE m = 'cpu') AS samples
FROM r GROUP BY server_id, minute
"""

QUERIES["per_server_metric_summary"] = "\nUNION ALL\n".join(
    f"SELECT server_id, '{m}' AS metric, count({m}) AS n, avg({m}::DOUBLE) AS mean, stddev_samp({m}::DOUBLE) AS stddev, "
    f"min({m}::DOUBLE) AS min, max({m}::DOUBLE) AS max FROM {t} WHERE server_id IS NOT NULL AND {m} IS NOT NULL GROUP BY server_id"
    for t, ms in _LANDED.items() for m in ms
)

QUERIES["exact_cpu_percentiles"] = """
WITH v AS (SELECT server_id, cpu_pct::DOUBLE AS x, row_number() OVER (PARTITION BY server_id ORDER BY cpu_pct::DOUBLE) AS rk,
                  count(*) OVER (PARTITION BY server_id) AS n
           FROM cpu_landed WHERE server_id IS NOT NULL AND cpu_pct IS NOT NULL)
SELECT server_id, n,
       max(x) FILTER (WHERE rk = greatest(1, (50 * n + 99) // 100)) AS p50,
       max(x) FILTER (WHERE rk = greatest(1, (95 * n + 99) // 100)) AS p95,
       max(x) FILTER (WHERE rk = greatest(1, (99 * n + 99) // 100)) AS p99
FROM v GROUP BY server_id, n
"""

QUERIES["fleet_utilization_per_minute"] = f"""
WITH c AS (SELECT date_trunc('minute', et) AS minute, server_id, v FROM {_timed('cpu_landed', 'cpu_pct')} WHERE et IS NOT NULL AND server_id IS NOT NULL),
m AS (SELECT date_trunc('minute', et) AS minute, server_id, v FROM {_timed('mem_landed', 'mem_pct')} WHERE et IS NOT NULL AND server_id IS NOT NULL),
mins AS (SELECT minute FROM c UNION SELECT minute FROM m)
SELECT mins.minute, (SELECT count(DISTINCT server_id) FROM c WHERE c.minute = mins.minute) AS servers,
       (SELECT avg(v) FROM c WHERE c.minute = mins.minute) AS avg_cpu,
       (SELECT avg(v) FROM m WHERE m.minute = mins.minute) AS avg_mem
FROM mins
"""

QUERIES["sample_gaps"] = f"""
SELECT server_id, prev AS gap_start, et AS gap_end, epoch_us(et - prev) / 1e6 AS gap_seconds FROM (
  SELECT server_id, et, lag(et) OVER (PARTITION BY server_id ORDER BY et) AS prev
  FROM (SELECT DISTINCT server_id, et FROM {_timed('cpu_landed', 'cpu_pct')} WHERE et IS NOT NULL AND server_id IS NOT NULL))
WHERE epoch_us(et - prev) > 15000000
"""

QUERIES["server_activity_span"] = f"""
SELECT server_id, min(et) AS first_time, max(et) AS last_time, count(DISTINCT et) AS samples,
       (epoch_us(max(et) - min(et)) // 5000000 + 1)::BIGINT AS expected,
       count(DISTINCT et) / (epoch_us(max(et) - min(et)) // 5000000 + 1) AS completeness
FROM {_timed('cpu_landed', 'cpu_pct')} WHERE et IS NOT NULL AND server_id IS NOT NULL GROUP BY server_id
"""

_CPU_CLEAN = (f"(SELECT server_id, et AS event_time, v AS cpu_pct FROM {_timed('cpu_landed', 'cpu_pct')} "
              f"WHERE et IS NOT NULL AND server_id IS NOT NULL AND v IS NOT NULL AND NOT isnan(v))")

QUERIES["zscore_cpu_outliers"] = f"""
SELECT server_id, event_time, cpu_pct, (cpu_pct - mu) / sd AS zscore FROM (
  SELECT *, avg(cpu_pct) OVER (PARTITION BY server_id) AS mu, stddev_pop(cpu_pct) OVER (PARTITION BY server_id) AS sd
  FROM {_CPU_CLEAN}) WHERE sd > 0 AND abs(cpu_pct - mu) > 3 * sd
"""

QUERIES["rolling_baseline_anomalies"] = f"""
SELECT server_id, event_time, cpu_pct, baseline_mean, baseline_std, baseline_n FROM (
  SELECT *, count(cpu_pct) OVER w AS baseline_n, avg(cpu_pct) OVER w AS baseline_mean, stddev_pop(cpu_pct) OVER w AS baseline_std
  FROM {_CPU_CLEAN}
  WINDOW w AS (PARTITION BY server_id ORDER BY event_time RANGE BETWEEN INTERVAL 300 SECOND PRECEDING AND INTERVAL 1 MICROSECOND PRECEDING)
) WHERE baseline_n >= 10 AND cpu_pct > baseline_mean + 3 * baseline_std
"""

QUERIES["cpu_mem_correlation"] = f"""
SELECT c.server_id, count(*) AS n, CASE WHEN count(*) >= 2 AND var_pop(c.v) > 0 AND var_pop(m.v) > 0 THEN corr(c.v, m.v) END AS r
FROM {_timed('cpu_landed', 'cpu_pct')} c JOIN {_timed('mem_landed', 'mem_pct')} m ON c.server_id = m.server_id AND c.et = m.et
WHERE c.v IS NOT NULL AND m.v IS NOT NULL AND NOT isnan(c.v) AND NOT isnan(m.v) GROUP BY c.server_id
"""

QUERIES["high_cpu_sessions"] = f"""
WITH h AS (SELECT server_id, et, v FROM {_timed('cpu_landed', 'cpu_pct')} WHERE et IS NOT NULL AND server_id IS NOT NULL AND v IS NOT NULL AND v > 83.45),
f AS (SELECT *, CASE WHEN lag(et) OVER (PARTITION BY server_id ORDER BY et) IS NULL
                       OR epoch_us(et - lag(et) OVER (PARTITION BY server_id ORDER BY et)) > 15000000 THEN 1 ELSE 0 END AS nw FROM h),
g AS (SELECT *, sum(nw) OVER (PARTITION BY server_id ORDER BY et, nw DESC ROWS UNBOUNDED PRECEDING) AS s FROM f)
SELECT server_id, min(et) AS session_start, max(et) AS session_end, count(*) AS samples, max(v) AS peak_cpu
FROM g GROUP BY server_id, s
"""

QUERIES["asof_join_cpu_disk"] = f"""
WITH c AS (SELECT server_id, et AS event_time, v AS cpu_pct FROM {_timed('cpu_landed', 'cpu_pct')} WHERE et IS NOT NULL AND server_id IS NOT NULL),
d AS (SELECT server_id, et, max(v) AS disk_io FROM {_timed('disk_landed', 'disk_io')} WHERE et IS NOT NULL AND server_id IS NOT NULL GROUP BY server_id, et)
SELECT c.server_id, c.event_time, c.cpu_pct,
       (SELECT max(d.et) FROM d WHERE d.server_id = c.server_id AND d.et <= c.event_time AND d.et >= c.event_time - INTERVAL 5 SECOND) AS disk_time,
       (SELECT max(d.disk_io) FROM d WHERE d.server_id = c.server_id AND d.et = (SELECT max(d2.et) FROM d d2 WHERE d2.server_id = c.server_id
            AND d2.et <= c.event_time AND d2.et >= c.event_time - INTERVAL 5 SECOND)) AS disk_io
FROM c
"""

QUERIES["cpu_forecast_next_minute"] = f"""
WITH m AS (SELECT server_id, date_trunc('minute', event_time) AS minute, avg(cpu_pct) AS y FROM {_CPU_CLEAN} GROUP BY ALL),
r AS (SELECT *, row_number() OVER (PARTITION BY server_id ORDER BY minute DESC) AS rk, max(minute) OVER (PARTITION BY server_id) AS last_minute FROM m),
p AS (SELECT server_id, last_minute, epoch_us(minute - last_minute) / 60e6 AS x, y FROM r WHERE rk <= 10)
SELECT server_id, last_minute, last_minute + INTERVAL 1 MINUTE AS forecast_minute,
       regr_intercept(y, x) + regr_slope(y, x) * 1.0 AS forecast
FROM p GROUP BY server_id, last_minute HAVING count(*) >= 3
"""

_NUM = "regexp_full_match(trim({c}, ' ' || chr(9) || chr(10) || chr(13) || chr(11) || chr(12)), '[+-]?(([0-9]+\\.?[0-9]*|\\.[0-9]+)([eE][+-]?[0-9]+)?|(?i)(nan|inf|infinity))')"


def _num(c: str) -> str:
    return "coalesce(" + _NUM.format(c=c) + ", false)"


def _val(c: str) -> str:
    t = f"trim({c}, ' ' || chr(9) || chr(10) || chr(13) || chr(11) || chr(12))"
    w = f"lower(ltrim({t}, '+'))"
    return (f"(CASE WHEN {w} IN ('nan', '-nan') THEN 'NaN'::DOUBLE WHEN {w} IN ('inf', 'infinity') THEN 'Infinity'::DOUBLE "
            f"WHEN {w} IN ('-inf', '-infinity') THEN '-Infinity'::DOUBLE ELSE TRY_CAST({t} AS DOUBLE) END)")


_METRICS = ["cpu_pct", "mem_pct", "net_in", "net_out", "disk_io"]
_ALL_NUM = " AND ".join(_num(m) for m in _METRICS)

QUERIES["parse_wide_samples"] = f"""
SELECT ts, {event_time_sql('ts')} AS event_time, server_id, {', '.join(_val(m) + ' AS ' + m for m in _METRICS)}
FROM wide_samples WHERE {_ALL_NUM}
"""

QUERIES["wide_sample_validation"] = f"""
SELECT * FROM (
  SELECT ts, server_id, cpu_pct, mem_pct, net_in, net_out, disk_io,
    CASE WHEN coalesce(ts = 'ts' AND server_id = 'server_id' AND cpu_pct = 'cpu_pct' AND mem_pct = 'mem_pct' AND net_in = 'net_in'
                       AND net_out = 'net_out' AND disk_io = 'disk_io', false) THEN 'header'
         {' '.join(f"WHEN NOT {_num(m)} THEN 'bad_number:{m}'" for m in _METRICS)}
         WHEN server_id IS NULL THEN 'null_server_id'
         WHEN {event_time_sql('ts')} IS NULL THEN 'bad_time' END AS reason
  FROM wide_samples) WHERE reason IS NOT NULL
"""

_WIDE_OK = f"SELECT ts, server_id, {', '.join(_val(m) + ' AS ' + m for m in _METRICS)} FROM wide_samples WHERE {_ALL_NUM}"
QUERIES["wide_cpu_mem_alert_report"] = (
    "SELECT server_id, window_start, window_end, avg_cpu, avg_mem, alert FROM ("
    + report_sql("cpu_mem", _WIDE_OK, _WIDE_OK) + ") w"
)
QUERIES["wide_net_disk_alert_report"] = (
    "SELECT server_id, window_start, window_end, max_net_in, max_disk_io, alert FROM ("
    + report_sql("net_disk", _WIDE_OK, _WIDE_OK) + ") w"
)

QUERIES["report_grid_offsets"] = "\nUNION ALL\n".join(
    f"""SELECT '{n}' AS report, min(l.t) AS first_pair_time, (((floor(epoch_us(min(l.t)) / 1000000))::BIGINT % 10 + 10) % 10)::INTEGER AS offset_s
FROM (SELECT server_id, {event_time_sql('ts')} AS t FROM {r['lt']}) l
JOIN (SELECT server_id, {event_time_sql('ts')} AS t FROM {r['rt']}) r ON l.server_id = r.server_id AND l.t = r.t"""
    for n, r in REPORTS.items()
)


QUERIES["incident_state_history"] = """
SELECT incident_id, updated_at AS valid_from, lead(updated_at) OVER w AS valid_to, lead(updated_at) OVER w IS NULL AS is_current,
       server_id, opened_at, closed_at, kind, severity, note
FROM (SELECT DISTINCT * FROM incidents) WINDOW w AS (PARTITION BY incident_id ORDER BY updated_at)
"""

_EVERY_SAMPLE = " UNION ALL ".join(
    f"SELECT server_id, {event_time_sql('ts')} AS t, '{m}' AS metric, {m}::DOUBLE AS v FROM {t}" for t, ms in _LANDED.items() for m in ms)
QUERIES["incident_postmortem"] = f"""
WITH s AS ({_EVERY_SAMPLE}), i AS (
  SELECT incident_id, server_id, kind, opened_at, closed_at, opened_at::TIMESTAMP AS o,
         coalesce(closed_at::TIMESTAMP, TIMESTAMP '9999-12-31') AS c FROM {_current_incidents()}),
m AS (SELECT unnest({_METRICS}) AS metric)
SELECT i.incident_id, m.metric, any_value(i.server_id), any_value(i.kind), any_value(i.opened_at), any_value(i.closed_at),
       count(v) FILTER (t < o), avg(v) FILTER (t < o), max(v) FILTER (t < o),
       count(v) FILTER (t >= o AND t < c), avg(v) FILTER (t >= o AND t < c), max(v) FILTER (t >= o AND t < c)
FROM i CROSS JOIN m LEFT JOIN s ON s.server_id = i.server_id AND s.metric = m.metric AND t >= o - INTERVAL 600 SECOND
GROUP BY i.incident_id, m.metric
"""

QUERIES["even_metric_series"] = f"""
WITH s AS (SELECT DISTINCT server_id, metric, t, v FROM ({_EVERY_SAMPLE}) WHERE server_id IS NOT NULL AND t IS NOT NULL AND isfinite(v)),
p AS (SELECT server_id, metric, time_bucket(INTERVAL 10 SECOND, t) AS slot, avg(v) AS v FROM s GROUP BY 1, 2, 3),
n AS (SELECT *, lead(slot) OVER w AS slot2, lead(v) OVER w AS v2 FROM p WINDOW w AS (PARTITION BY server_id, metric ORDER BY slot))
SELECT server_id, metric, slot AS slot_start, v AS value, false AS filled FROM n
UNION ALL
SELECT server_id, metric, slot + k * INTERVAL 10 SECOND, v + (v2 - v) * (k * 10) / epoch(slot2 - slot), true
FROM n, range(1, 6) AS steps(k) WHERE slot2 - slot <= INTERVAL 60 SECOND AND slot + k * INTERVAL 10 SECOND < slot2
"""

QUERIES["archive_landed_by_hour"] = " UNION ALL ".join(
    f"SELECT '{t}' AS table_name, date_trunc('hour', t) AS hour, count(*) AS rows, count(DISTINCT server_id) AS servers, "
    f"min(t) AS first_time, max(t) AS last_time FROM (SELECT server_id, {event_time_sql('ts')} AS t FROM {t}) GROUP BY 2" for t in _LANDED)


def load_sql(name: str) -> str:
    """Text of ``sql/<name>.sql``."""
    with open(os.path.join(SQL_DIR, f"{name}.sql"), encoding="utf-8") as fh:
        return fh.read()


def all_sql() -> dict[str, str]:
    """Every reference query, keyed by job name."""
    out = {}
    for fn in sorted(os.listdir(SQL_DIR)):
        if fn.endswith(".sql"):
            out[fn[:-4]] = load_sql(fn[:-4])
    out.update(QUERIES)
    return out
