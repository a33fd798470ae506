"""Helpers shared by the streaming jobs: batch-idempotent writes and reads."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.utils import AnalysisException

BATCH_COLUMN = "batch_id"


def write_batch(df: DataFrame, table_dir: str, batch_id: int) -> None:
    """Replace the rows micro-batch ``batch_id`` wrote to ``table_dir``."""
    df.write.mode("overwrite").parquet(os.path.join(table_dir, f"{BATCH_COLUMN}={batch_id}"))


def read_batches(spark: SparkSession, table_dir: str, schema: str, keep_id: bool = False) -> DataFrame:
    """All rows written by micro-batches to ``table_dir`` (empty when none), with their ``batch_id`` if ``keep_id``."""
    if keep_id:
        schema = f"{schema}, {BATCH_COLUMN} bigint"
    try:
        df = spark.read.schema(schema).option("basePath", table_dir).parquet(os.path.join(table_dir, f"{BATCH_COLUMN}=*"))
    except AnalysisException:
        return spark.createDataFrame([], schema)
    return df.select(*[c for c in df.columns if keep_id or c != BATCH_COLUMN])


def run_to_end(query) -> None:
    """Wait for an available-now query to finish, re-raising its failure."""
    query.awaitTermination()
    err = query.exception()
    if err is not None:
        raise err
