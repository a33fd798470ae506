"""Landing the metric topics into per-family tables.

``land_families`` lands a message stream into one append-only table per
family plus a dead-letter table, in one streaming query whose micro-batches
are decoded once, kept in the shared folder meanwhile, and written to every
table (``foreachBatch``).  Each write
replaces the folder of its batch id, so replays after a restart are
idempotent and progress lives in the checkpoint.  A ledger accounts for every
message read, batch by batch.

Two landing rules exist:

* required: every key (``ts``, ``server_id`` and the family's metrics) must
  be present, JSON null allowed; anything else is dead-lettered.
* defaulted: only ``ts`` and ``server_id`` are required; an absent metric key
  lands as 0.0 while an explicit JSON null stays null.  Each topic runs as its
  own stream with its own progress.
"""

from __future__ import annotations

import os
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetwatch.config import DEFAULT_BASE_DATE, FAMILY_METRICS, FAMILY_NAMES, METRICS, TOPICS
from fleetwatch.operators.decode import decode_messages
from fleetwatch.session import held
from fleetwatch.sources.tables import CSV_TEXT
from fleetwatch.streaming.common import read_batches, run_to_end, write_batch

POSITION_COLUMNS = ["topic", "partition", "offset"]
LANDED_COLUMNS = [*POSITION_COLUMNS, "ts", "server_id", *METRICS]
#: Landing takes broker messages in batches of at most so many.
MESSAGES_PER_BATCH = 1000
#: Batched landing writes once so many messages wait, or so long after the last write.
WAITING_MESSAGES, WAITING_TIME = 500, "5s"
LEDGER_SCHEMA = ("topic string, partition int, messages bigint, landed bigint, dead_letters bigint, last_offset bigint, "
                 "last_msg_time timestamp")
DEAD_LETTER_SCHEMA = "topic string, partition int, offset bigint, value string, reason string"


def _reason(defaulted: bool) -> F.Column:
    if not defaulted:
        return F.when(F.col("status") != "ok", F.col("status"))
    return (
        F.when(F.col("value").isNull(), F.lit("tombstone"))
        .when(F.col("status") == "not_json", F.lit("not_json"))
        .when(F.col("status").isin("missing:ts", "missing:server_id"), F.col("status"))
    )


def land_batch(batch: DataFrame, out_dir: str, batch_id: int, topics: tuple[str, ...], defaulted: bool,
               base_date: str = DEFAULT_BASE_DATE) -> None:
    """Decode one micro-batch and write its family rows and dead letters."""
    decoded = decode_messages(batch, base_date, 0.0 if defaulted else None).withColumn("reason", _reason(defaulted))
    # A stream of all topics also answers for messages whose topic is unknown.
    mine = F.coalesce(F.col("topic").isin(*topics), F.lit(False)) | (
        (F.col("status") == "unknown_topic") if set(topics) == set(TOPICS) else F.lit(False))
    lands, dead = F.col("topic").isin(*topics) & F.col("reason").isNull(), mine & F.col("reason").isNotNull()
    decoded = decoded.withColumn("value", F.when(F.col("reason").isNotNull(), F.col("value"))).drop("key", "has_keys")
    with held(decoded, "landing") as decoded:
        for topic in topics:
            rows = decoded.where(lands & (F.col("topic") == topic))
            write_batch(rows.select(*POSITION_COLUMNS, "ts", "server_id", *FAMILY_METRICS[topic]),
                        os.path.join(out_dir, FAMILY_NAMES[topic]), batch_id)
        write_batch(decoded.where(dead).select("topic", "partition", "offset", "value", "reason"),
                    os.path.join(out_dir, dead_letter_folder(topics)), batch_id)
        write_batch(decoded.groupBy("topic", "partition").agg(
            F.count(F.lit(1)).alias("messages"), F.count_if(lands).alias("landed"), F.count_if(dead).alias("dead_letters"),
            F.max("offset").alias("last_offset"), F.max("msg_time").alias("last_msg_time")), os.path.join(out_dir, ledger_folder(topics)), batch_id)


def land_families(stream: DataFrame, out_dir: str, checkpoint_dir: str, topics: tuple[str, ...] = TOPICS,
                  defaulted: bool = False, base_date: str = DEFAULT_BASE_DATE, available_now: bool = True):
    """Start landing ``topics`` of ``stream``; returns the streaming query.

    With ``available_now`` the query lands everything available and stops.
    Otherwise it runs until stopped and starts a micro-batch as soon as the
    last one is written and the source has messages for it.  Landing in larger
    batches is up to the source: see
    :func:`fleetwatch.sources.streams.broker_options`.
    """
    writer = stream.writeStream.foreachBatch(
        lambda df, bid: land_batch(df, out_dir, bid, topics, defaulted, base_date)
    ).option("checkpointLocation", checkpoint_dir)
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()


def land_family_csv(stream: DataFrame, topic: str, out_dir: str, checkpoint_dir: str, defaulted: bool = False,
                    base_date: str = DEFAULT_BASE_DATE, available_now: bool = True):
    """Start landing one topic as CSV files with a header, in Spark's own file sink; returns the streaming query.

    ``out_dir`` gets ``ts``, ``server_id`` and the family's metrics.  The
    sink's log names the files that count, so a batch that failed and is
    repeated leaves nothing twice: read the folder as a whole, not by file.
    Messages that do not fit are left to the landing with dead letters.
    """
    rows = decode_messages(stream.where(F.col("topic") == topic), base_date, 0.0 if defaulted else None).where(_reason(defaulted).isNull())
    writer = (rows.select("ts", "server_id", *FAMILY_METRICS[topic]).writeStream.format("csv").options(**CSV_TEXT, header=True)
              .option("path", out_dir).option("checkpointLocation", checkpoint_dir))
    return (writer.trigger(availableNow=True) if available_now else writer).start()


def read_landed(spark: SparkSession, out_dir: str, topics: tuple[str, ...] = TOPICS) -> DataFrame:
    """Rows landed so far for ``topics``, with null for the metrics of other families."""
    parts = []
    for topic in topics:
        own = FAMILY_METRICS[topic]
        schema = "topic string, partition int, offset bigint, ts string, server_id string, " + ", ".join(f"{m} double" for m in own)
        rows = read_batches(spark, os.path.join(out_dir, FAMILY_NAMES[topic]), schema)
        parts.append(rows.select(*POSITION_COLUMNS, "ts", "server_id", *[
            (F.col(m) if m in own else F.lit(None).cast("double")).alias(m) for m in METRICS]))
    return reduce(DataFrame.unionByName, parts)


def dead_letter_folder(topics: tuple[str, ...]) -> str:
    """Dead-letter table of the stream landing ``topics`` (one per stream, so streams never share files)."""
    return "dead_letter_" + "_".join(FAMILY_NAMES[t] for t in topics)


def ledger_folder(topics: tuple[str, ...]) -> str:
    """Ledger of the stream landing ``topics``."""
    return "ledger_" + "_".join(FAMILY_NAMES[t] for t in topics)


def read_ledger(spark: SparkSession, out_dir: str, streams: Sequence[tuple[str, ...]] = (TOPICS,)) -> DataFrame:
    """What the landing streams read and did with it, per batch, topic and partition."""
    return reduce(DataFrame.unionByName, [read_batches(spark, os.path.join(out_dir, ledger_folder(t)), LEDGER_SCHEMA, keep_id=True)
                                          for t in streams])


def unbalanced_batches(ledger: DataFrame) -> DataFrame:
    """Ledger entries whose landed rows and dead letters do not add up to the messages read."""
    return ledger.where("landed + dead_letters <> messages")


def read_dead_letters(spark: SparkSession, out_dir: str, streams: list[tuple[str, ...]]) -> DataFrame:
    """Messages the landing streams set aside, with the reason."""
    parts = [read_batches(spark, os.path.join(out_dir, dead_letter_folder(t)), DEAD_LETTER_SCHEMA) for t in streams]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def land_required(spark: SparkSession, messages_path: str, out_dir: str, checkpoint_root: str,
                  topics: tuple[str, ...] = TOPICS, base_date: str = DEFAULT_BASE_DATE,
                  kafka: dict | None = None) -> None:
    """Land ``topics`` with every field required, in one stream, until caught up."""
    from fleetwatch.sources.streams import message_stream

    stream = message_stream(spark, messages_path, kafka, topics, MESSAGES_PER_BATCH)
    run_to_end(land_families(stream, out_dir, os.path.join(checkpoint_root, "all"), topics, False, base_date))


def land_defaulted(spark: SparkSession, messages_path: str, out_dir: str, checkpoint_root: str,
                   topics: tuple[str, ...] = ("topic-net", "topic-disk"), base_date: str = DEFAULT_BASE_DATE,
                   kafka: dict | None = None) -> None:
    """Land each of ``topics`` as its own stream with absent metrics defaulted to 0."""
    from fleetwatch.sources.streams import message_stream

    queries = []
    for topic in topics:
        stream = message_stream(spark, messages_path, kafka, (topic,), MESSAGES_PER_BATCH)
        queries.append(land_families(stream, out_dir, os.path.join(checkpoint_root, FAMILY_NAMES[topic]),
                                     (topic,), True, base_date))
    for q in queries:
        run_to_end(q)
