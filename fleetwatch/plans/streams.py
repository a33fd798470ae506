"""Streaming jobs run to completion over a message table.

Each function lands or processes the ``metric_messages`` table of a data
folder as a stream (from the earliest message, available-now trigger) into a
new run folder under the cluster's shared checkpoint folder, then returns the
job's result table as a DataFrame.  The same library functions run
continuously against the broker when given Kafka options.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetwatch.config import CPU_MEM_REPORT, DEFAULT_BASE_DATE, NET_DISK_REPORT, REPORTS, TOPICS
from fleetwatch.operators.alerts import alert_report
from fleetwatch.operators.keyed_table import read_keyed
from fleetwatch.session import use_utc, work_dir
from fleetwatch.sources.streams import message_stream
from fleetwatch.sources.tables import table_path
from fleetwatch.streaming import continuous as C
from fleetwatch.streaming.common import read_batches, run_to_end
from fleetwatch.streaming.landing import (
    LANDED_COLUMNS, land_defaulted, land_required, read_dead_letters, read_landed, read_ledger,
)
from fleetwatch.streaming.notify import notify_changes, read_notifications
from fleetwatch.streaming.refresh import read_stored_report, refresh_report

CPU_MEM_TOPICS = ("topic-cpu", "topic-mem")
NET_DISK_TOPICS = ("topic-net", "topic-disk")
REPORT_TOPICS = {"cpu_mem": CPU_MEM_TOPICS, "net_disk": NET_DISK_TOPICS}


def _prepare(spark: SparkSession, job: str) -> str:
    use_utc(spark)
    return work_dir(spark, job)


def land_all_families(spark: SparkSession, data_dir: str, base_date: str = DEFAULT_BASE_DATE) -> DataFrame:
    """Land all four topics with every field required; returns every landed row."""
    root = _prepare(spark, "land_all_families")
    land_required(spark, table_path(data_dir, "metric_messages"), os.path.join(root, "tables"),
                  os.path.join(root, "checkpoints"), TOPICS, base_date)
    return read_landed(spark, os.path.join(root, "tables"), TOPICS).select(*LANDED_COLUMNS)


def land_net_disk_defaulted(spark: SparkSession, data_dir: str, base_date: str = DEFAULT_BASE_DATE) -> DataFrame:
    """Land network and disk topics as two streams, absent metrics as 0; returns the landed rows."""
    root = _prepare(spark, "land_net_disk_defaulted")
    land_defaulted(spark, table_path(data_dir, "metric_messages"), os.path.join(root, "tables"),
                   os.path.join(root, "checkpoints"), NET_DISK_TOPICS, base_date)
    landed = read_landed(spark, os.path.join(root, "tables"), NET_DISK_TOPICS)
    return landed.select("topic", "partition", "offset", "ts", "server_id", "net_in", "net_out", "disk_io")


def stream_cpu_mem_alert_report(spark: SparkSession, data_dir: str, base_date: str = DEFAULT_BASE_DATE) -> DataFrame:
    """Land CPU and memory topics, then build the CPU/memory report over everything landed."""
    root = _prepare(spark, "stream_cpu_mem_alert_report")
    tables = os.path.join(root, "tables")
    land_required(spark, table_path(data_dir, "metric_messages"), tables, os.path.join(root, "checkpoints"),
                  CPU_MEM_TOPICS, base_date)
    cpu = read_landed(spark, tables, ("topic-cpu",)).select("ts", "server_id", "cpu_pct")
    mem = read_landed(spark, tables, ("topic-mem",)).select("ts", "server_id", "mem_pct")
    return alert_report(cpu, mem, CPU_MEM_REPORT, base_date)


def stream_net_disk_alert_report(spark: SparkSession, data_dir: str, base_date: str = DEFAULT_BASE_DATE) -> DataFrame:
    """Land network and disk topics with default zeros, then build the network/disk report."""
    root = _prepare(spark, "stream_net_disk_alert_report")
    tables = os.path.join(root, "tables")
    land_defaulted(spark, table_path(data_dir, "metric_messages"), tables, os.path.join(root, "checkpoints"),
                   NET_DISK_TOPICS, base_date)
    net = read_landed(spark, tables, ("topic-net",)).select("ts", "server_id", "net_in")
    disk = read_landed(spark, tables, ("topic-disk",)).select("ts", "server_id", "disk_io")
    return alert_report(net, disk, NET_DISK_REPORT, base_date)


def _alerts(spark: SparkSession, data_dir: str, job: str, spec, topics, base_date: str) -> DataFrame:
    root = _prepare(spark, job)
    out = os.path.join(root, "out")
    stream = message_stream(spark, table_path(data_dir, "metric_messages"), topics=topics)
    run_to_end(C.windowed_alerts(stream, spec, topics, out, os.path.join(root, "checkpoint"), base_date=base_date))
    return C.read_alert_windows(spark, out, spec, topics, flush=True, base_date=base_date)


def streaming_cpu_mem_alerts(spark: SparkSession, data_dir: str, base_date: str = DEFAULT_BASE_DATE) -> DataFrame:
    """Continuous CPU/memory alert windows (fixed 10 s grid, no rounding or trim), run over all messages."""
    return _alerts(spark, data_dir, "streaming_cpu_mem_alerts", CPU_MEM_REPORT, CPU_MEM_TOPICS, base_date)


def streaming_net_disk_alerts(spark: SparkSession, data_dir: str, base_date: str = DEFAULT_BASE_DATE) -> DataFrame:
    """Continuous network/disk alert windows, run over all messages."""
    return _alerts(spark, data_dir, "streaming_net_disk_alerts", NET_DISK_REPORT, NET_DISK_TOPICS, base_date)


def streaming_alert_notifications(spark: SparkSession, data_dir: str, base_date: str = DEFAULT_BASE_DATE) -> DataFrame:
    """One row each time a server's alert begins, changes or ends in the continuous alert windows of either report."""
    root = _prepare(spark, "alert_notifications")
    out = os.path.join(root, "notifications")
    run_notifications(spark, table_path(data_dir, "metric_messages"), out, root, ended=True, base_date=base_date)
    return read_notifications(spark, out)


def run_notifications(spark: SparkSession, path: str | None, out_dir: str, progress_dir: str, kafka: dict | None = None,
                      continuous: bool = False, ended: bool = False, base_date: str = DEFAULT_BASE_DATE) -> None:
    """Write a notification to ``out_dir`` for every change of a server's alert, from message files at ``path`` or the broker.

    Windows, progress and each server's last alert stay under
    ``progress_dir``, so a later run goes on where this one stopped.  With
    ``continuous`` the run lasts until it is stopped.  Windows that later
    messages could change are held back, unless the messages have ``ended``.
    """
    windows = {report: os.path.join(progress_dir, report) for report in REPORT_TOPICS}
    running = [C.windowed_alerts(message_stream(spark, path, kafka, topics), REPORTS[report], topics, windows[report],
                                 os.path.join(progress_dir, f"{report}_progress"), base_date=base_date, available_now=not continuous)
               for report, topics in REPORT_TOPICS.items()]
    notified = os.path.join(progress_dir, "notified")
    if continuous:
        running.append(notify_changes(spark, windows, out_dir, notified, available_now=False))
        spark.streams.awaitAnyTermination()  # raises what ended it
        return
    for query in running:
        run_to_end(query)
    if ended:
        for report, topics in REPORT_TOPICS.items():
            C.close_windows(spark, windows[report], REPORTS[report], topics, base_date=base_date)
    run_to_end(notify_changes(spark, windows, out_dir, notified))


def streaming_topic_minute_counts(spark: SparkSession, data_dir: str, base_date: str = DEFAULT_BASE_DATE) -> DataFrame:
    """Decodable, timely messages per topic and event-time minute, counted as a stream."""
    root = _prepare(spark, "streaming_topic_minute_counts")
    out = os.path.join(root, "out")
    stream = message_stream(spark, table_path(data_dir, "metric_messages"))
    run_to_end(C.topic_minute_counts(stream, out, os.path.join(root, "checkpoint"), base_date=base_date))
    return C.read_topic_minute_counts(spark, out)


def streaming_message_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """The message stream with redelivered copies dropped."""
    root = _prepare(spark, "streaming_message_dedup")
    out = os.path.join(root, "out")
    stream = message_stream(spark, table_path(data_dir, "metric_messages"))
    run_to_end(C.message_dedup(stream, out, os.path.join(root, "checkpoint")))
    return C.read_deduplicated(spark, out)


def streaming_cpu_mem_join(spark: SparkSession, data_dir: str, base_date: str = DEFAULT_BASE_DATE) -> DataFrame:
    """CPU and memory messages joined on server and event time as they arrive."""
    root = _prepare(spark, "streaming_cpu_mem_join")
    out = os.path.join(root, "out")
    stream = message_stream(spark, table_path(data_dir, "metric_messages"), topics=CPU_MEM_TOPICS)
    run_to_end(C.cpu_mem_join(stream, out, os.path.join(root, "checkpoint"), base_date=base_date))
    return read_batches(spark, out, C.JOIN_SCHEMA)


def streaming_server_last_seen(spark: SparkSession, data_dir: str, base_date: str = DEFAULT_BASE_DATE) -> DataFrame:
    """Per-server last event time, last broker time and message count, kept by a stream."""
    root = _prepare(spark, "streaming_server_last_seen")
    out = os.path.join(root, "out")
    stream = message_stream(spark, table_path(data_dir, "metric_messages"))
    run_to_end(C.server_last_seen(stream, out, os.path.join(root, "checkpoint"), base_date=base_date))
    return C.read_server_last_seen(spark, out)


def incremental_report_refresh(spark: SparkSession, data_dir: str, base_date: str = DEFAULT_BASE_DATE) -> DataFrame:
    """Refresh a stored CPU/memory report from the landed tables; returns the stored report."""
    root = _prepare(spark, "incremental_report_refresh")
    refresh_report(spark, table_path(data_dir, "cpu_landed"), table_path(data_dir, "mem_landed"), root, CPU_MEM_REPORT, base_date)
    return read_stored_report(spark, root)


LATEST_KEYS = ["topic", "server_id"]
LATEST_ORDER = ["event_time", "msg_time", "partition", "offset"]
UPSERT_KEYS = ["topic", "server_id", "event_time"]
UPSERT_ORDER = ["msg_time", "partition", "offset"]


def streaming_latest_sample_per_server(spark: SparkSession, data_dir: str,
                                       base_date: str = DEFAULT_BASE_DATE) -> DataFrame:
    """Current-state table (latest sample per topic and server) kept up to date by a stream."""
    root = _prepare(spark, "latest_sample_per_server")
    out = os.path.join(root, "table")
    stream = message_stream(spark, table_path(data_dir, "metric_messages"))
    run_to_end(C.keyed_upsert(stream, out, os.path.join(root, "checkpoint"), LATEST_KEYS, LATEST_ORDER, base_date))
    return read_keyed(spark, out, C.SAMPLE_SCHEMA).select(
        "topic", "server_id", "event_time", "msg_time", "cpu_pct", "mem_pct", "net_in", "net_out", "disk_io",
        "partition", "offset")


def streaming_sample_upsert(spark: SparkSession, data_dir: str, base_date: str = DEFAULT_BASE_DATE) -> DataFrame:
    """Keyed sample table (last delivery wins per topic, server and event time) kept by a stream."""
    root = _prepare(spark, "sample_upsert")
    out = os.path.join(root, "table")
    stream = message_stream(spark, table_path(data_dir, "metric_messages"))
    run_to_end(C.keyed_upsert(stream, out, os.path.join(root, "checkpoint"), UPSERT_KEYS, UPSERT_ORDER, base_date))
    return read_keyed(spark, out, C.SAMPLE_SCHEMA).select(
        "topic", "server_id", "event_time", "cpu_pct", "mem_pct", "net_in", "net_out", "disk_io", "msg_time")


def landing_dead_letters(spark: SparkSession, data_dir: str, base_date: str = DEFAULT_BASE_DATE) -> DataFrame:
    """Messages the required-field landing sets aside, with the reason (its dead-letter table)."""
    root = _prepare(spark, "landing_dead_letters")
    land_required(spark, table_path(data_dir, "metric_messages"), os.path.join(root, "tables"),
                  os.path.join(root, "checkpoints"), TOPICS, base_date)
    return read_dead_letters(spark, os.path.join(root, "tables"), [TOPICS])


def landing_dead_letters_defaulted(spark: SparkSession, data_dir: str, base_date: str = DEFAULT_BASE_DATE) -> DataFrame:
    """Network and disk messages that even the landing with default zeros sets aside, counted per topic and reason."""
    root = _prepare(spark, "landing_dead_letters_defaulted")
    land_defaulted(spark, table_path(data_dir, "metric_messages"), os.path.join(root, "tables"),
                   os.path.join(root, "checkpoints"), NET_DISK_TOPICS, base_date)
    dead = read_dead_letters(spark, os.path.join(root, "tables"), [(t,) for t in NET_DISK_TOPICS])
    return dead.groupBy("topic", "reason").agg(F.count(F.lit(1)).alias("messages"))


def landing_ledger(spark: SparkSession, data_dir: str, base_date: str = DEFAULT_BASE_DATE) -> DataFrame:
    """How many messages of each topic partition the landing read, landed and set aside, and how far it got."""
    root = _prepare(spark, "landing_ledger")
    land_required(spark, table_path(data_dir, "metric_messages"), os.path.join(root, "tables"),
                  os.path.join(root, "checkpoints"), TOPICS, base_date)
    return read_ledger(spark, os.path.join(root, "tables")).groupBy("topic", "partition").agg(
        *[F.sum(c).alias(c) for c in ("messages", "landed", "dead_letters")],
        *[F.max(c).alias(c) for c in ("last_offset", "last_msg_time")])
