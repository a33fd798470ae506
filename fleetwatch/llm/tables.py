"""Small table helpers shared by the training-data operators."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetwatch import session
from fleetwatch.session import run_dir, stored

#: ASCII white space separates words; any other character belongs to one.
WORD = r"[^\x20\x09-\x0D]+"

BATCH_CONF = "spark.sql.execution.arrow.maxBytesPerBatch"
BATCH_BYTES = 4 << 20


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """The table stored as ``<folder>/<name>.parquet``."""
    return spark.read.parquet(f"{folder}/{name}.parquet")


def ship_code() -> None:
    """Prepare the session for Python functions over texts.

    Executors get this package's code with each task, and texts reach Python
    at most about ``BATCH_BYTES`` at a time: an executor holds each batch
    several times over.  A size that the session has set is kept.
    """
    session.ship_code()
    conf = SparkSession.active().conf
    if conf.get(BATCH_CONF, None) is None:
        conf.set(BATCH_CONF, f"{BATCH_BYTES}b")


def small_side(df: DataFrame, max_rows: int = 500_000) -> DataFrame:
    """``df`` marked for broadcast if it is counted to hold at most ``max_rows`` narrow rows.

    Beyond that it is returned as it is, and Spark joins it by a shuffle.
    Meant for a stored table of a few fixed-width columns, which is cheap to count.
    """
    return F.broadcast(df) if df.count() <= max_rows else df


def keyed(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", key: str = "key") -> DataFrame:
    """``docs`` with a long ``key`` that rows share only if they are the same document, with equal id and text.

    The key is the id.  Where rows with different texts repeat an id, one text
    keeps it.  The others, and texts without an id, get keys from 2^62 on,
    after all usual ids.
    """
    number, text = F.col(id_col).cast("long"), text_column(text_col)
    digest = F.xxhash64(text)
    several = docs.where(number.isNotNull()).groupBy(number.alias("_id")).agg(F.min(digest).alias("_first"), F.max(digest).alias("_last")).where("_first <> _last")
    several = small_side(stored(several.select("_id", "_first"), "document-keys"))
    own = F.shiftrightunsigned(F.xxhash64(number, text), 2).bitwiseOR(F.lit(1 << 62))
    other = number.isNull() | F.col("_first").isNotNull() & (digest != F.col("_first"))
    return docs.join(several, number == F.col("_id"), "left").select(*docs.columns, F.when(other, own).otherwise(number).alias(key))


def text_column(name: str = "text") -> Column:
    """The text, with null read as empty."""
    return F.coalesce(F.col(name), F.lit(""))


__all__ = ["WORD", "keyed", "read_table", "run_dir", "ship_code", "small_side", "stored", "text_column"]
