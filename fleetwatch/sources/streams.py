"""Message stream sources.

The metric topics are read either from the broker (Kafka source) or from
Parquet files holding the same ``(topic, partition, offset, msg_time, key,
value)`` columns, which is how topics are replayed and tested.  Both start
from the earliest retained message when no progress is stored.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetwatch.config import TOPICS
from fleetwatch.sources.tables import CSV_READ, MESSAGE_SCHEMA, WIDE_SCHEMA


def file_glob(path: str) -> str:
    """A path the file stream source accepts for a single file (a one-file glob)."""
    if os.path.isfile(path):
        return path[:-1] + "[" + path[-1] + "]"
    return path


def broker_options(topics: tuple[str, ...], starting: str = "earliest", max_messages: int | None = None,
                   min_messages: int | None = None, max_delay: str | None = None) -> dict[str, str]:
    """Options of the broker source for one subscription to ``topics``.

    A micro-batch takes ``max_messages`` at most.  With ``min_messages`` it
    starts once so many wait, or ``max_delay`` after the last one.
    """
    bounds = {"maxOffsetsPerTrigger": max_messages, "minOffsetsPerTrigger": min_messages, "maxTriggerDelay": max_delay}
    return {"subscribe": ",".join(topics), "startingOffsets": starting} | {k: str(v) for k, v in bounds.items() if v is not None}


def message_stream(spark: SparkSession, path: str | None = None, kafka: dict | None = None,
                   topics: tuple[str, ...] = TOPICS, max_messages: int | None = None, max_files: int | None = None,
                   starting: str = "earliest", min_messages: int | None = None, max_delay: str | None = None) -> DataFrame:
    """Streaming DataFrame of messages with the message-table columns.

    ``kafka`` holds connector options (at least ``kafka.bootstrap.servers``);
    without stored progress the topics are read from ``starting``
    (``"earliest"`` to replay everything retained, ``"latest"`` for new
    messages only), in batches as :func:`broker_options` describes.
    Otherwise ``path`` names Parquet message files, and a micro-batch holds
    all new files, or ``max_files`` at most.
    """
    if kafka is not None:
        raw = (
            spark.readStream.format("kafka")
            .options(**broker_options(topics, starting, max_messages, min_messages, max_delay), **kafka)
            .load()
        )
        return raw.select(
            "topic", "partition", "offset", F.col("timestamp").alias("msg_time"),
            F.col("key").cast("string").alias("key"), F.col("value").cast("string").alias("value"),
        )
    bound = {} if max_files is None else {"maxFilesPerTrigger": str(max_files)}
    stream = spark.readStream.schema(MESSAGE_SCHEMA).options(**bound).parquet(file_glob(path))
    return stream.where(F.col("topic").isin(*topics)) if topics != TOPICS else stream


def wide_stream(spark: SparkSession, path: str, csv: bool = False) -> DataFrame:
    """Streaming DataFrame of the sample export files in the folder ``path``, every column as raw text.

    CSV files need a header with the columns in the order of ``WIDE_SCHEMA``;
    another one stops the stream.
    """
    files = spark.readStream.schema(WIDE_SCHEMA)
    return files.options(**CSV_READ, header=True, enforceSchema=False, multiLine=True).csv(path) if csv else files.parquet(path)


def replay_files(messages: DataFrame, path: str, messages_per_file: int = 1000) -> None:
    """Write stored messages to ``path`` in broker order, in files of ``messages_per_file`` at most.

    A stream over them with ``max_files=1`` gets them in batches of that size.
    """
    ordered = messages.repartitionByRange("msg_time", "topic", "partition", "offset").sortWithinPartitions("msg_time")
    ordered.write.option("maxRecordsPerFile", messages_per_file).parquet(path)
