"""Data-quality jobs over the four landed family tables.

Exact repeats, repeated sample keys, unreadable times, non-canonical server
ids, samples without a partner in the paired report, and the reassembled wide
samples.  Distinct rows are computed by grouping on every column (nulls equal,
NaN equal to NaN), which Spark aggregates partially before shuffling.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetwatch.config import DEFAULT_BASE_DATE
from fleetwatch.functions.ids import canonical_server_id
from fleetwatch.functions.timeparse import event_time
from fleetwatch.session import use_utc
from fleetwatch.sources.sinks import write_table
from fleetwatch.sources.tables import LANDED_METRICS, LANDED_TABLES, read_table

ALL_LANDED_COLUMNS = [("cpu_pct", "float"), ("mem_pct", "float"), ("net_in", "double"), ("net_out", "double"),
                      ("disk_io", "double")]


def _landed(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    use_utc(spark)
    return read_table(spark, data_dir, table)


def _union(parts: list[DataFrame]) -> DataFrame:
    return reduce(lambda a, b: a.unionByName(b), parts)


def _widen(df: DataFrame, table: str) -> DataFrame:
    """A landed table in the shared shape: table_name, ts, server_id and all metrics."""
    own = LANDED_METRICS[table]
    cols = [F.lit(table).alias("table_name"), F.col("ts"), F.col("server_id")]
    cols += [(F.col(c) if c in own else F.lit(None)).cast(t).alias(c) for c, t in ALL_LANDED_COLUMNS]
    return df.select(*cols)


def distinct_landed(df: DataFrame) -> DataFrame:
    """Distinct full rows of a landed table."""
    return df.groupBy(*df.columns).agg(F.count(F.lit(1)).alias("_copies")).drop("_copies")


def dedup_landed_samples(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per distinct row of each landed table, tagged with its table."""
    parts = [_widen(distinct_landed(_landed(spark, data_dir, t)), t) for t in LANDED_TABLES]
    return _union(parts)


def write_deduplicated_tables(spark: SparkSession, data_dir: str, out_dir: str) -> dict[str, int]:
    """Write a clean copy of each landed table to ``out_dir/<table>``; returns rows written."""
    import os

    written = {}
    for t in LANDED_TABLES:
        written[t] = write_table(distinct_landed(_landed(spark, data_dir, t)), os.path.join(out_dir, t))
    return written


def landed_duplicate_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per landed table: rows, distinct rows and exact repeats."""
    parts = []
    for t in LANDED_TABLES:
        df = _landed(spark, data_dir, t)
        per_row = df.groupBy(*df.columns).agg(F.count(F.lit(1)).alias("n"))
        parts.append(
            per_row.agg(F.sum("n").alias("rows"), F.count(F.lit(1)).alias("distinct_rows")).select(
                F.lit(t).alias("table_name"),
                F.coalesce("rows", F.lit(0)).cast("long").alias("rows"),
                F.col("distinct_rows"),
                (F.coalesce("rows", F.lit(0)) - F.col("distinct_rows")).cast("long").alias("duplicate_rows"),
            )
        )
    return _union(parts)


def duplicate_sample_keys(spark: SparkSession, data_dir: str, base_date: str = DEFAULT_BASE_DATE) -> DataFrame:
    """Sample keys (server, event time) carried by more than one row, and whether the copies differ.

    The keys of all tables are counted in one aggregation: one for each table
    would let a single task hold the keys of four tables at a time.
    """
    distinct = []
    for t in LANDED_TABLES:
        df = _landed(spark, data_dir, t)
        keyed = df.withColumn("event_time", event_time("ts", base_date)).where(
            F.col("event_time").isNotNull() & F.col("server_id").isNotNull()
        )
        per_row = keyed.groupBy("server_id", "event_time", *[c for c in df.columns if c != "server_id"]).agg(
            F.count(F.lit(1)).alias("n")
        )
        distinct.append(per_row.select(F.lit(t).alias("table_name"), "server_id", "event_time", "n"))
    per_key = _union(distinct).groupBy("table_name", "server_id", "event_time").agg(
        F.sum("n").alias("rows"), F.count(F.lit(1)).alias("distinct_rows")
    )
    return per_key.where(F.col("rows") > 1)


def unparseable_event_times(spark: SparkSession, data_dir: str, base_date: str = DEFAULT_BASE_DATE) -> DataFrame:
    """Time texts in the landed tables that cannot be read as event times, with their row counts."""
    parts = []
    for t in LANDED_TABLES:
        df = _landed(spark, data_dir, t)
        parts.append(
            df.where(event_time("ts", base_date).isNull())
            .groupBy("ts")
            .agg(F.count(F.lit(1)).alias("rows"))
            .select(F.lit(t).alias("table_name"), "ts", "rows")
        )
    return _union(parts)


def server_id_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Server ids written non-canonically, their row counts, and whether the canonical id also occurs."""
    ids = _union([_landed(spark, data_dir, t).select("server_id") for t in LANDED_TABLES]).where(
        F.col("server_id").isNotNull()
    )
    counts = ids.groupBy("server_id").agg(F.count(F.lit(1)).alias("rows"))
    variants = counts.withColumn("canonical", canonical_server_id("server_id")).where(
        F.col("canonical") != F.col("server_id")
    )
    seen = counts.select(F.col("server_id").alias("canonical"), F.lit(True).alias("canonical_seen"))
    return variants.join(seen, ["canonical"], "left").select(
        "server_id", "canonical", "rows", F.coalesce("canonical_seen", F.lit(False)).alias("canonical_seen")
    )


def _unmatched(spark: SparkSession, data_dir: str, left: tuple[str, str, str], right: tuple[str, str, str],
               base_date: str) -> DataFrame:
    sides = {}
    for side, table, metric in (left, right):
        df = _landed(spark, data_dir, table)
        sides[side] = df.select(
            F.lit(side).alias("side"),
            "ts",
            "server_id",
            event_time("ts", base_date).alias("event_time"),
            F.col(metric).cast("double").alias("value"),
        )
    out = []
    for me, other in ((left[0], right[0]), (right[0], left[0])):
        keys = sides[other].where(F.col("server_id").isNotNull() & F.col("event_time").isNotNull()).select(
            "server_id", "event_time"
        ).distinct()
        out.append(sides[me].join(keys, ["server_id", "event_time"], "left_anti"))
    return _union(out).select("side", "ts", "server_id", "event_time", "value")


def unmatched_cpu_mem_samples(spark: SparkSession, data_dir: str, base_date: str = DEFAULT_BASE_DATE) -> DataFrame:
    """CPU rows without a memory partner and memory rows without a CPU partner."""
    return _unmatched(spark, data_dir, ("cpu", "cpu_landed", "cpu_pct"), ("mem", "mem_landed", "mem_pct"), base_date)


def unmatched_net_disk_samples(spark: SparkSession, data_dir: str, base_date: str = DEFAULT_BASE_DATE) -> DataFrame:
    """Network rows without a disk partner and disk rows without a network partner."""
    return _unmatched(spark, data_dir, ("net", "net_landed", "net_in"), ("disk", "disk_landed", "disk_io"), base_date)


def rebuild_wide_from_landed(spark: SparkSession, data_dir: str, base_date: str = DEFAULT_BASE_DATE) -> DataFrame:
    """Wide samples reassembled from the four landed tables by (server, event time).

    A full outer join: a key missing from some tables has nulls there, and a
    table with k distinct rows for a key multiplies the key's rows by k.
    """
    sides = []
    for t in LANDED_TABLES:
        df = distinct_landed(_landed(spark, data_dir, t))
        keyed = df.withColumn("event_time", event_time("ts", base_date)).where(
            F.col("event_time").isNotNull() & F.col("server_id").isNotNull()
        )
        sides.append(keyed.select("server_id", "event_time", *[F.col(m).cast("double") for m in LANDED_METRICS[t]]))
    wide = reduce(lambda a, b: a.join(b, ["server_id", "event_time"], "full_outer"), sides)
    return wide.select("server_id", "event_time", "cpu_pct", "mem_pct", "net_in", "net_out", "disk_io")
