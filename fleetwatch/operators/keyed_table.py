"""Stored tables that are updated in place, a bucket of keys at a time.

A keyed table is a Parquet folder partitioned by a hash bucket of its key.
Merging new rows reads and replaces only the buckets that hold their keys, so
a read always finds one version of every row.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from fleetwatch.session import file_system, held

BUCKETS = 64


def read_if_there(spark: SparkSession, path: str, schema: StructType | str) -> DataFrame | None:
    """The Parquet table at ``path``, or None if nothing was written there yet."""
    files, target = file_system(spark, path)
    return spark.read.schema(schema).parquet(path) if files.exists(target) else None


def replace_partitions(rows: DataFrame, path: str, column: str) -> None:
    """Write ``rows`` in place of the partitions of ``column`` that they belong to; other partitions stay."""
    (rows.hint("rebalance", F.col(column)).write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy(column).parquet(path))


def merge_rows(new: DataFrame, path: str, keys: Sequence[str], merge: Callable[[DataFrame], DataFrame],
               buckets: int = BUCKETS) -> None:
    """Merge ``new`` rows into the keyed table at ``path``, which is made if it is missing.

    ``merge`` turns the stored and new rows of some keys into the rows to
    store.  It must accept its own results, so that merging the same rows
    again changes nothing.  ``buckets`` must stay the same for a table.  The
    merged rows are kept in the shared folder until they have replaced the old.
    """
    def placed(rows: DataFrame) -> DataFrame:
        return merge(rows).withColumn("bucket", F.pmod(F.xxhash64(*keys), F.lit(buckets)).cast("int"))

    fresh = placed(new)
    current = read_if_there(new.sparkSession, path, fresh.schema)
    if current is None:
        replace_partitions(fresh, path, "bucket")
        return
    with held(fresh, "merge") as fresh:
        touched = [r["bucket"] for r in fresh.select("bucket").distinct().collect()]
        both = current.where(F.col("bucket").isin(touched)).unionByName(fresh).drop("bucket")
        with held(placed(both), "merge") as merged:
            replace_partitions(merged, path, "bucket")


def read_keyed(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """The rows of a keyed table; none if nothing was merged yet."""
    rows = read_if_there(spark, path, schema)
    return rows.drop("bucket") if rows is not None else spark.createDataFrame([], schema)
