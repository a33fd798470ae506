"""Jobs over the wide sample export.

Validation with a first failing reason (for quarantine), typed parsing,
publishing to the four metric topics, and both alert reports built straight
from the export.  A wide line is usable when all five metric texts are
numbers; see :mod:`fleetwatch.functions.numbers` for the rule.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from fleetwatch.config import CPU_MEM_REPORT, DEFAULT_BASE_DATE, METRICS, NET_DISK_REPORT
from fleetwatch.functions.timeparse import event_time
from fleetwatch.operators.alerts import alert_report
from fleetwatch.operators.fanout import fan_out, parsed_wide, publish_reason, wide_reject_reason
from fleetwatch.session import use_utc
from fleetwatch.sources.sinks import write_table
from fleetwatch.sources.streams import wide_stream
from fleetwatch.sources.tables import read_table, read_wide_csv

WIDE_COLUMNS = ["ts", "server_id", *METRICS]
#: How messages are sent to the broker.
PRODUCER = {"kafka.compression.type": "gzip", "kafka.acks": "1", "kafka.batch.size": "262144", "kafka.linger.ms": "50"}


def _wide(spark: SparkSession, data_dir: str) -> DataFrame:
    """The export in a folder of tables, or in the CSV file or folder that ``data_dir`` names by its ending."""
    use_utc(spark)
    return read_wide_csv(spark, data_dir) if data_dir.endswith(".csv") else read_table(spark, data_dir, "wide_samples")


def wide_sample_validation(spark: SparkSession, data_dir: str, base_date: str = DEFAULT_BASE_DATE) -> DataFrame:
    """Every wide line that fails validation, unchanged, with its first reason."""
    wide = _wide(spark, data_dir)
    return wide.select(*WIDE_COLUMNS, wide_reject_reason(base_date).alias("reason")).where(F.col("reason").isNotNull())


def parse_wide_samples(spark: SparkSession, data_dir: str, base_date: str = DEFAULT_BASE_DATE) -> DataFrame:
    """Wide lines whose metrics are all numbers, typed: event time and five doubles."""
    parsed = parsed_wide(_wide(spark, data_dir))
    return parsed.select("ts", event_time("ts", base_date).alias("event_time"), "server_id", *METRICS)


def publish_telemetry(spark: SparkSession, data_dir: str) -> DataFrame:
    """The four metric messages of every publishable wide line (repeats published again)."""
    return fan_out(parsed_wide(_wide(spark, data_dir)))


def quarantined_wide(spark: SparkSession, data_dir: str) -> DataFrame:
    """Wide lines that are not published, with the reason."""
    return _rejected(_wide(spark, data_dir))


def _rejected(wide: DataFrame) -> DataFrame:
    return wide.select(*WIDE_COLUMNS, publish_reason().alias("reason")).where(F.col("reason").isNotNull())


def run_publish(spark: SparkSession, data_dir: str, quarantine_path: str, sink: dict | None = None) -> dict[str, int]:
    """Publish the wide export and set bad lines aside.

    Rejected lines (with their reason) are written to ``quarantine_path``.
    Messages go to the broker when ``sink`` holds Kafka options
    (``{"kafka.bootstrap.servers": ...}``; the ``topic`` column routes each
    message and ``key`` keys it by server), or to a Parquet folder given as
    ``{"path": ...}``.  Bad lines never stop the run.
    """
    bad = write_table(quarantined_wide(spark, data_dir), quarantine_path)
    msgs = publish_telemetry(spark, data_dir)
    sink = sink or {}
    if "path" in sink:
        sent = write_table(msgs, sink["path"])
    else:
        from pyspark.sql import Observation

        obs = Observation("published")
        msgs.observe(obs, F.count(F.lit(1)).alias("rows")).write.format("kafka").options(**PRODUCER, **sink).save()
        sent = int(obs.get["rows"])
    return {"quarantined": bad, "published": sent}


def publish_new_files(spark: SparkSession, export_dir: str, quarantine_dir: str, progress_dir: str, sink: dict, csv: bool = False,
                      available_now: bool = True) -> list[StreamingQuery]:
    """Start publishing the export files in ``export_dir`` that were not published before; returns the running queries.

    One stream sends the messages to ``sink``, as in :func:`run_publish`, and
    another one sets bad lines aside.  Both remember under ``progress_dir``
    which files they have read, so a rerun takes new files only.  The Parquet
    folder and the quarantine get every line once; the broker may get the
    messages of a batch again if sending it was interrupted.  With
    ``available_now`` the queries stop after the files there are.
    """
    use_utc(spark)

    def start(rows: DataFrame, progress: str, target: dict) -> StreamingQuery:
        options = target if "path" in target else PRODUCER | target
        writer = (rows.writeStream.format("parquet" if "path" in target else "kafka").options(**options)
                  .option("checkpointLocation", os.path.join(progress_dir, progress)))
        return (writer.trigger(availableNow=True) if available_now else writer).start()

    return [start(fan_out(parsed_wide(wide_stream(spark, export_dir, csv))), "messages", sink),
            start(_rejected(wide_stream(spark, export_dir, csv)), "quarantine", {"path": quarantine_dir})]


def _wide_report(spark: SparkSession, data_dir: str, spec, base_date: str) -> DataFrame:
    """A report of the wide export paired with itself (each line with every line of its key)."""
    from fleetwatch.operators.windows import self_paired_keys

    parsed = parsed_wide(_wide(spark, data_dir))
    pairs = self_paired_keys(parsed, spec.left_metric, spec.right_metric, base_date, spec.narrow_to_float)
    return alert_report(None, None, spec, base_date, pairs=pairs)


def wide_cpu_mem_alert_report(spark: SparkSession, data_dir: str, base_date: str = DEFAULT_BASE_DATE) -> DataFrame:
    """CPU/memory report straight from the wide export (each line pairs with its own time and server)."""
    return _wide_report(spark, data_dir, CPU_MEM_REPORT, base_date)


def wide_net_disk_alert_report(spark: SparkSession, data_dir: str, base_date: str = DEFAULT_BASE_DATE) -> DataFrame:
    """Network/disk report straight from the wide export."""
    return _wide_report(spark, data_dir, NET_DISK_REPORT, base_date)
