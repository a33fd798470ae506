"""Session settings the jobs rely on, and where jobs keep their own files."""

from __future__ import annotations

import os
import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

CHECKPOINT_CONF = "spark.checkpoint.dir"


def use_utc(spark: SparkSession) -> SparkSession:
    """Make the session read and print times in UTC.

    Telemetry times are UTC; parsing bare times and formatting window bounds
    as ``HH:mm:ss`` both follow the session zone, so every job pins it.
    """
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    return spark


def shared_dir(spark: SparkSession) -> str:
    """The shared folder the cluster names in ``spark.checkpoint.dir``.

    Streaming progress, job state and lineage-cutting tables live there so
    they survive the loss of any executor.  Only when the setting is unset
    (a local session, as in tests) is a fresh local folder made and recorded
    in the session.
    """
    sc = spark.sparkContext
    path = spark.conf.get(CHECKPOINT_CONF, None) or sc.getCheckpointDir()
    if not path and sc.master.split("[")[0] != "local":
        raise ValueError(f"set {CHECKPOINT_CONF} to a folder that all executors share")
    if not path:
        path = tempfile.mkdtemp(prefix="fleetwatch-")
        spark.conf.set(CHECKPOINT_CONF, path)
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(path)
    return path


def run_dir(spark: SparkSession, job: str) -> str:
    """A new folder for one run of ``job`` inside the shared folder."""
    return os.path.join(shared_dir(spark), "fleetwatch", job, uuid.uuid4().hex)


def file_system(spark: SparkSession, path: str) -> tuple:
    """The Hadoop file system that holds ``path``, and the path as it takes it."""
    target = spark._jvm.org.apache.hadoop.fs.Path(path)
    return target.getFileSystem(spark._jsc.hadoopConfiguration()), target


def work_dir(spark: SparkSession, job: str) -> str:
    """A new folder in the shared folder for the tables of one run, deleted when the Spark application ends."""
    path = run_dir(spark, job)
    files, target = file_system(spark, path)
    files.mkdirs(target)
    files.deleteOnExit(target)
    return path


def stored(df: DataFrame, job: str) -> DataFrame:
    """``df`` written once to the shared folder and read back.

    Cuts lineage so that a lost executor never repeats the work above, and
    lets several branches read the same rows.  The files go when the Spark
    application ends.
    """
    spark = df.sparkSession
    path = run_dir(spark, job)
    df.write.parquet(path)
    files, target = file_system(spark, path)
    files.deleteOnExit(target)
    return spark.read.schema(df.schema).parquet(path)


@contextmanager
def held(df: DataFrame, job: str) -> Iterator[DataFrame]:
    """Like :func:`stored`, but the files go when the context ends; after an error they stay."""
    spark = df.sparkSession
    path = run_dir(spark, job)
    df.write.parquet(path)
    yield spark.read.schema(df.schema).parquet(path)
    files, target = file_system(spark, path)
    files.delete(target, True)


def ship_code() -> None:
    """Send this package's Python code to executors with each task.

    Python UDFs defined here are pickled by value rather than by module
    name, so executors need not have the package installed.
    """
    import pyspark.cloudpickle as cloudpickle

    import fleetwatch

    cloudpickle.register_pickle_by_value(fleetwatch)


STATE_STORE_CONF = "spark.sql.streaming.stateStore.providerClass"
ROCKSDB_STATE_STORE = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def use_rocksdb_state(spark: SparkSession) -> None:
    """Keep streaming state in RocksDB (off-heap, spills to disk) unless the session chose a store.

    Applies to queries started afterwards; a query keeps the store recorded
    in its checkpoint.
    """
    current = spark.conf.get(STATE_STORE_CONF, None)
    if not current or current.endswith("HDFSBackedStateStoreProvider"):
        spark.conf.set(STATE_STORE_CONF, ROCKSDB_STATE_STORE)


@contextmanager
def only_batches_with_data(spark: SparkSession) -> Iterator[None]:
    """Streaming queries started in this context run no micro-batch without new rows.

    For queries that give no rows in such a batch: the state it would clear is
    cleared by the next batch with rows, also in a later run.
    """
    name = "spark.sql.streaming.noDataMicroBatches.enabled"
    usual = spark.conf.get(name)
    spark.conf.set(name, "false")
    try:
        yield
    finally:
        spark.conf.set(name, usual)
