"""Decode broker messages into typed metric records.

``decode_messages`` keeps every message and adds its decode status, the
payload's ``ts`` and ``server_id`` (when JSON strings), the parsed event time
and the family's metrics.  It is one narrow projection (a single JSON parse
per message), so it runs where the messages are read, before any shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetwatch.config import DEFAULT_BASE_DATE, METRICS
from fleetwatch.functions.messages import decode_status, family_metric, has_key, is_object, json_string, parse_payload
from fleetwatch.functions.timeparse import event_time



def spread(df: DataFrame) -> DataFrame:
    """Spread rows over every core before CPU-heavy work when the scan gave fewer tasks.

    Large inputs already arrive in many more partitions than there are
    cores and pass through unchanged; a small table stored as one row group
    is dealt round-robin so parsing is not left to a single task.
    """
    if df.isStreaming:
        return df
    cores = df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() < cores:
        return df.repartition(cores)
    return df


def decode_messages(msgs: DataFrame, base_date: str = DEFAULT_BASE_DATE, default_absent: float | None = None) -> DataFrame:
    """Messages plus ``status, ts, server_id, event_time`` and the five metrics.

    ``status`` is ``'ok'`` or the first thing wrong (see
    :func:`fleetwatch.functions.messages.decode_status`).  Metrics of other
    families are null.  With ``default_absent`` an absent metric key of the
    message's family gives that value (an explicit JSON null stays null).
    """
    msgs = spread(msgs)
    # The parse result is produced by a generator, which the optimizer never
    # inlines into later projections or pushed-down filters: one parse per message.
    parsed = msgs.select("*", F.inline(F.array(F.struct(parse_payload(F.col("value")).alias("_p")))))
    topic = F.col("topic")
    payload = F.col("_p")
    cols = [F.col(c) for c in msgs.columns]
    cols += [
        decode_status(topic, F.col("value"), payload).alias("status"),
        json_string(payload, "ts").alias("ts"),
        json_string(payload, "server_id").alias("server_id"),
        (is_object(payload) & has_key(payload, "ts") & has_key(payload, "server_id")).alias("has_keys"),
    ]
    cols += [family_metric(topic, payload, m, default_absent).alias(m) for m in METRICS]
    out = parsed.select(*cols)
    return out.withColumn("event_time", event_time("ts", base_date))


def ok_messages(msgs: DataFrame, base_date: str = DEFAULT_BASE_DATE) -> DataFrame:
    """Decoded messages whose status is ``'ok'``."""
    return decode_messages(msgs, base_date).where(F.col("status") == "ok")
