"""Read CSV whose text may hold line breaks with many tasks per file.

Spark reads such files whole, one task each, since a line may begin inside a
quoted text.  Whether it does follows from the number of quotes before it in
the file.  So the lines are read in splits, and every task counts the quotes
of its own.  The counts of the splits before tell whether a split begins
inside a text, and with that, each line is a record or a piece of one.

Quotes inside text must be doubled and such text quoted, as CSV writers do.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fleetwatch.session import ship_code, stored

_COUNTED = ["line", "opened", "opens", "start_0", "start_1"]


def _counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Number the lines of each split, and tell for each whether an odd number of quotes lies before and after it.

    ``start_0`` and ``start_1`` are the latest line up to this one with an
    even and an odd number before it, -1 if there is none.
    """
    split, line, odd, starts = None, 0, 0, [-1, -1]
    for batch in batches:
        ids, quotes = (batch.column(c).to_numpy(zero_copy_only=False) for c in ("split", "quotes"))
        parts = []
        cuts = [0, *(np.flatnonzero(np.diff(ids)) + 1), len(ids)] if len(ids) else [0]
        for a, b in zip(cuts[:-1], cuts[1:], strict=True):
            if ids[a] != split:
                split, line, odd, starts = ids[a], 0, 0, [-1, -1]
            lines = np.arange(line, line + b - a)
            after = (odd + np.cumsum(quotes[a:b])) & 1
            before = np.append(odd, after[:-1])
            latest = [np.maximum(np.maximum.accumulate(np.where(before == k, lines, -1)), starts[k]) for k in (0, 1)]
            parts.append((lines, before, after, *latest))
            line, odd, starts = line + b - a, int(after[-1]), [int(x[-1]) for x in latest]
        columns = [np.concatenate(x).astype(np.int64) for x in zip(*parts, strict=True)] or [np.zeros(0, np.int64)] * len(_COUNTED)
        kept = [c for c in batch.schema.names if c != "quotes"]
        yield pa.RecordBatch.from_arrays([*(batch.column(c) for c in kept), *map(pa.array, columns)], names=[*kept, *_COUNTED])


def csv_records(spark: SparkSession, path: str, header: bool = True) -> DataFrame:
    """The records of the CSV files at ``path`` as text ``record``, in no fixed order.

    With ``header`` the first record of every file is left out.  Blank lines
    between records are, too.  The lines are stored once in the shared folder,
    so that all steps agree on the splits.
    """
    ship_code()
    file, block = F.col("_metadata.file_path"), F.col("_metadata.file_block_start")
    quotes = F.length("value") - F.length(F.replace("value", F.lit('"'), F.lit("")))
    raw = spark.read.text(path, lineSep="\n").select(
        file.alias("file"), block.alias("block"), F.xxhash64(file, block).alias("split"), "value", quotes.alias("quotes"))
    lines = stored(raw.mapInArrow(_counted, "file string, block long, split long, value string, "
                                            + ", ".join(f"{c} long" for c in _COUNTED)), "csv-records")

    earlier = Window.partitionBy("file").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    splits = lines.groupBy("file", "block").agg(F.max_by("opens", "line").alias("odd"), F.max("start_0").alias("last_0"), F.max("start_1").alias("last_1"))
    splits = splits.withColumn("inside", F.coalesce(F.sum("odd").over(earlier), F.lit(0)) % 2)
    last = F.when(F.col("inside") == 0, F.col("last_0")).otherwise(F.col("last_1"))
    splits = splits.withColumn("last", F.when(last >= 0, F.struct("block", last.alias("line")))).select(
        "file", "block", "inside", F.last("last", ignorenulls=True).over(earlier).alias("running"))

    start = F.when(F.col("inside") == 0, F.col("start_0")).otherwise(F.col("start_1"))
    # One small row per split goes to the lines, so that these are neither shuffled nor gathered by split.
    placed = lines.join(F.broadcast(splits), ["file", "block"]).withColumn(
        "start", F.when(start >= 0, F.struct("block", start.alias("line"))).otherwise(F.col("running")))
    if header:
        placed = placed.where("not (start.block = 0 and start.line = 0)")
    whole = (F.col("opened") == F.col("inside")) & (F.col("opens") == F.col("inside"))
    pieces = F.array_sort(F.collect_list(F.struct("block", "line", "value")))
    several = placed.where(~whole).groupBy("file", "start").agg(F.array_join(pieces["value"], "\n").alias("record"))
    return placed.where(whole & (F.col("value") != "")).select(F.col("value").alias("record")).unionByName(several.select("record"))
