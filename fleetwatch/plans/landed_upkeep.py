"""Upkeep of the landed tables: archive them by hour, and land samples that the consumer missed."""

from __future__ import annotations

import os
from functools import reduce

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from fleetwatch.config import DEFAULT_BASE_DATE, METRICS
from fleetwatch.functions.timeparse import event_time
from fleetwatch.operators.decode import decode_messages, ok_messages
from fleetwatch.operators.keyed_table import read_if_there, replace_partitions
from fleetwatch.operators.latest import latest_by
from fleetwatch.session import held, use_utc, work_dir
from fleetwatch.sources.tables import LANDED_METRICS, LANDED_SCHEMAS, LANDED_TABLES, TOPIC_TABLES, read_table, table_path

#: Partition of rows whose time cannot be read.
NO_HOUR = "unknown"


def archive_landed(spark: SparkSession, data_dir: str, archive_dir: str, base_date: str = DEFAULT_BASE_DATE) -> None:
    """Copy the landed tables to ``<archive_dir>/<table>``, split by event hour into few large files.

    Landed tables only ever grow, so an hour with as many rows as before is
    left as it is and any other is written anew.  Repeated rows stay repeated.
    """
    use_utc(spark)
    for table in LANDED_TABLES:
        hour = F.date_format(event_time("ts", base_date), "yyyy-MM-dd-HH")
        rows = read_table(spark, data_dir, table).withColumn("hour", F.coalesce(hour, F.lit(NO_HOUR)))
        path = os.path.join(archive_dir, table)
        archived = read_if_there(spark, path, rows.schema)
        if archived is None:
            replace_partitions(rows, path, "hour")
            continue
        grown = rows.groupBy("hour").count().join(archived.groupBy("hour").count(), ["hour", "count"], "left_anti")
        with held(grown.select("hour"), "archive") as grown:
            replace_partitions(rows.join(grown, "hour", "left_semi"), path, "hour")


def archive_landed_by_hour(spark: SparkSession, data_dir: str, base_date: str = DEFAULT_BASE_DATE) -> DataFrame:
    """Archive the landed tables by event hour and list what each part of the archive holds."""
    archive = work_dir(spark, "archive_landed_by_hour")
    archive_landed(spark, data_dir, archive, base_date)
    parts = []
    for table in LANDED_TABLES:
        rows = spark.read.schema(f"{LANDED_SCHEMAS[table]}, hour string").parquet(os.path.join(archive, table))
        held_rows = rows.withColumn("time", event_time("ts", base_date)).groupBy("hour").agg(
            F.count(F.lit(1)).alias("rows"), F.count_distinct("server_id").alias("servers"),
            F.min("time").alias("first_time"), F.max("time").alias("last_time"))
        parts.append(held_rows.select(F.lit(table).alias("table_name"), F.date_trunc("hour", "first_time").alias("hour"),
                                      "rows", "servers", "first_time", "last_time"))
    return reduce(DataFrame.unionByName, parts)


def store_by_sample(rows: DataFrame, table: str, buckets: int = 200, base_date: str = DEFAULT_BASE_DATE) -> None:
    """Append landed rows to the catalog table ``table``, bucketed and sorted by server and event time.

    Reports over two such tables with as many ``buckets`` pair their samples
    without a shuffle, and one busy server is spread over all buckets.  Rows
    that never pair, without a server or a readable time, are left out.
    """
    use_utc(rows.sparkSession)
    key = ["server_id", "event_time"]
    timed = rows.withColumn("event_time", event_time("ts", base_date)).where("server_id is not null and event_time is not null")
    timed.repartition(buckets, *key).write.mode("append").bucketBy(buckets, *key).sortBy(*key).saveAsTable(table)


def backfill_missed_samples(spark: SparkSession, data_dir: str, base_date: str = DEFAULT_BASE_DATE) -> DataFrame:
    """Samples in the message topics that their family's landed table lacks, as last delivered.

    A sample is a server and event time; landed metrics do not matter.
    """
    use_utc(spark)
    sample = ["topic", "server_id", "event_time"]
    sent = ok_messages(read_table(spark, data_dir, "metric_messages"), base_date).where(
        "server_id is not null and event_time is not null")
    newest = latest_by(sent, sample, ["msg_time", "partition", "offset"], ["ts", *METRICS])
    landed = reduce(DataFrame.unionByName, [
        read_table(spark, data_dir, table).select(F.lit(topic).alias("topic"), "server_id", event_time("ts", base_date).alias("event_time"))
        for topic, table in TOPIC_TABLES.items()])
    return newest.join(landed, sample, "left_anti").select(*sample, "ts", *METRICS)


def append_missed_samples(spark: SparkSession, data_dir: str, base_date: str = DEFAULT_BASE_DATE) -> dict[str, int]:
    """Append the missed samples to the landed tables, which must be folders; returns how many per topic.

    A second run finds nothing to append.
    """
    with held(backfill_missed_samples(spark, data_dir, base_date), "backfill") as missed:
        counts = {r["topic"]: r["count"] for r in missed.groupBy("topic").count().collect()}
        for topic, table in TOPIC_TABLES.items():
            if topic in counts:
                own = missed.where(F.col("topic") == topic).select("ts", "server_id", *LANDED_METRICS[table])
                own.to(spark.createDataFrame([], LANDED_SCHEMAS[table]).schema).write.mode("append").parquet(table_path(data_dir, table))
    return {topic: counts.get(topic, 0) for topic in TOPIC_TABLES}


SAMPLE_METRIC = ["server_id", "event_time", "metric"]


def true_metrics(spark: SparkSession, data_dir: str, base_date: str = DEFAULT_BASE_DATE) -> DataFrame:
    """The value of each metric of each sample as the topics last delivered it; values that are no number do not count."""
    use_utc(spark)
    sent = decode_messages(read_table(spark, data_dir, "metric_messages"), base_date).where("server_id is not null and event_time is not null")
    values = F.inline(F.array(*[F.struct(F.lit(m).alias("metric"), F.col(m).alias("true_value")) for m in METRICS]))
    each = sent.select("server_id", "event_time", "msg_time", "partition", "offset", values).where(
        F.col("true_value").isNotNull() & ~F.isnan("true_value"))
    return latest_by(each, SAMPLE_METRIC, ["msg_time", "partition", "offset"], ["true_value"])


def _is_wrong(landed: Column, true: Column, table: str, metric: str) -> Column:
    """Whether a landed value is missing or another number; values stored as floats are compared as such."""
    true = true.cast("float") if f"{metric} float" in LANDED_SCHEMAS[table] else true
    return true.isNotNull() & (landed.isNull() | F.isnan(landed) | (landed != true))


def repair_landed_metrics(spark: SparkSession, data_dir: str, base_date: str = DEFAULT_BASE_DATE) -> DataFrame:
    """Metrics of samples that the landed tables hold wrongly, with the value from the topics and the number of wrong rows.

    The topics are decoded and joined once for all metrics.  Both sides grow
    with the input, so the join must not broadcast one of them.
    """
    true, parts = true_metrics(spark, data_dir, base_date), []
    wrong = F.lit(False)
    for table, metrics in LANDED_METRICS.items():
        values = F.inline(F.array(*[F.struct(F.lit(m).alias("metric"), F.col(m).cast("double").alias("landed")) for m in metrics]))
        parts.append(read_table(spark, data_dir, table).select("server_id", event_time("ts", base_date).alias("event_time"), values))
        for metric in metrics:
            wrong = F.when(F.col("metric") == metric, _is_wrong(F.col("landed"), F.col("true_value"), table, metric)).otherwise(wrong)
    both = reduce(DataFrame.unionByName, parts).join(true.hint("merge"), SAMPLE_METRIC)
    return both.where(wrong).groupBy(*SAMPLE_METRIC, "true_value").agg(F.count(F.lit(1)).alias("wrong_rows"))


def write_repaired_tables(spark: SparkSession, data_dir: str, out_dir: str, base_date: str = DEFAULT_BASE_DATE) -> dict[str, int]:
    """Write copies of the landed tables with the true metrics to the new folder ``out_dir``; returns corrected rows per metric.

    All else stays as it is, repeated rows included.
    """
    counts = {}
    with held(true_metrics(spark, data_dir, base_date), "repair") as true:
        for table, metrics in LANDED_METRICS.items():
            landed = read_table(spark, data_dir, table)
            columns, rows = landed.columns, landed.withColumn("event_time", event_time("ts", base_date))
            for metric in metrics:
                own = true.where(F.col("metric") == metric).select("server_id", "event_time", F.col("true_value").alias(f"true_{metric}"))
                rows = rows.join(own, ["server_id", "event_time"], "left").withColumn(
                    f"wrong_{metric}", _is_wrong(F.col(metric), F.col(f"true_{metric}"), table, metric))
            seen = Observation(f"repair_{table}")
            rows = rows.observe(seen, *[F.count_if(f"wrong_{metric}").alias(metric) for metric in metrics])
            fixed = {m: F.when(F.col(f"wrong_{m}"), F.col(f"true_{m}").cast(landed.schema[m].dataType)).otherwise(F.col(m)) for m in metrics}
            rows.withColumns(fixed).select(*columns).write.parquet(table_path(out_dir, table))
            counts |= seen.get
    return counts
