"""Incremental refresh of an alert report as its landed tables grow.

A refresh reads only files that were landed since the last one.  It reduces
them to partial aggregates per server and event time, which are stored and
can be merged with those of any other refresh.  The new rows also tell which
windows changed.  Only those are computed anew, from the partial aggregates
they cover, and stored as the newest version of the window.

Windows lie on a grid anchored to the earliest pair of samples.  If an
earlier pair arrives and moves the grid, all windows are computed anew, still
from the partial aggregates and not from the landed rows.

Every table is a folder with one part per refresh, which a refresh that is
repeated after a failure replaces.  Progress is Spark's own: the refresh is a
stream that stops when it has caught up.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetwatch.config import CPU_MEM_REPORT, DEFAULT_BASE_DATE, ReportSpec
from fleetwatch.operators.alerts import report_of_windows, windowed_pairs
from fleetwatch.operators.windows import US, keyed_metric, paired_keys, window_starts
from fleetwatch.session import held
from fleetwatch.sources.tables import LANDED_SCHEMAS
from fleetwatch.streaming.common import BATCH_COLUMN, read_batches, run_to_end, write_batch

HOUR_US = 3600 * US
KEY = ["server_id", "event_time"]
STATS = ["rows", "n", "sum", "max"]
PARTIAL_SCHEMA = "side string, server_id string, event_time timestamp, rows bigint, n bigint, sum double, max double, hour bigint"
ANCHOR_SCHEMA = "first_us bigint"


def _window_schema(spec: ReportSpec) -> str:
    return f"server_id string, start_us bigint, {spec.rule.first} double, {spec.rule.second} double, offset_us bigint"


def _partials(rows: DataFrame, spec: ReportSpec, base_date: str) -> DataFrame:
    """Partial aggregates of landed rows ``side, ts, server_id, value``."""
    keyed = keyed_metric(rows, "value", base_date, spec.narrow_to_float, "p", by=["side"])
    return keyed.select("side", *KEY, *[F.col(f"p_{c}").alias(c) for c in STATS],
                        F.expr(f"unix_micros(event_time) div {HOUR_US}").alias("hour"))


def _pairs(partials: DataFrame) -> DataFrame:
    """Merge the partial aggregates of each key, and pair the two sides."""
    merged = partials.groupBy("side", *KEY).agg(*[F.sum(c).alias(c) for c in STATS[:3]], F.max("max").alias("max"))
    return paired_keys(*[merged.where(F.col("side") == side).select(*KEY, *[F.col(c).alias(f"{side}_{c}") for c in STATS]) for side in "lr"])


def _grid(us: F.Column, offset: int, slide: int) -> F.Column:
    return us - F.pmod(us - F.lit(offset), F.lit(slide))


def _refresh(batch: DataFrame, batch_id: int, root: str, spec: ReportSpec, base_date: str) -> None:
    spark = batch.sparkSession
    write_batch(_partials(batch, spec, base_date), os.path.join(root, "partials"), batch_id)
    partials = read_batches(spark, os.path.join(root, "partials"), PARTIAL_SCHEMA, keep_id=True).where(F.col(BATCH_COLUMN) <= batch_id)
    keys = partials.where(F.col(BATCH_COLUMN) == batch_id).select(*KEY, "hour").distinct()
    with held(keys, "refresh") as keys:
        hours = [r["hour"] for r in keys.select("hour").distinct().collect()]
        fresh = _pairs(partials.where(F.col("hour").isin(hours)).join(keys, KEY, "left_semi")).select(
            "server_id", (F.unix_micros("event_time") - F.pmod(F.unix_micros("event_time"), F.lit(US))).alias("sec_us")).distinct()
        with held(fresh, "refresh") as fresh:
            anchors = read_batches(spark, os.path.join(root, "anchor"), ANCHOR_SCHEMA, keep_id=True).where(F.col(BATCH_COLUMN) < batch_id)
            before, found = anchors.agg(F.min("first_us")).first()[0], fresh.agg(F.min("sec_us")).first()[0]
            first = min((x for x in (before, found) if x is not None), default=None)
            write_batch(spark.createDataFrame([(first,)], ANCHOR_SCHEMA), os.path.join(root, "anchor"), batch_id)
            if found is None:
                windows = spark.createDataFrame([], _window_schema(spec))
            else:
                slide = spec.slide_s * US
                offset = first % slide
                if before is not None and before % slide == offset:
                    starts = F.explode(window_starts(F.col("sec_us"), F.lit(offset), spec.size_s, spec.slide_s))
                    changed = fresh.select("server_id", starts.alias("start_us")).distinct()
                    near = {hour + k for hour in hours for k in (-1, 0, 1)}
                    slot = F.explode(F.sequence("start_us", F.col("start_us") + F.lit(spec.size_s * US - 1), F.lit(slide)))
                    covered = changed.select("server_id", slot.alias("slot")).distinct()
                    needed = (partials.where(F.col("hour").isin(sorted(near)))
                              .withColumn("slot", _grid(F.unix_micros("event_time"), offset, slide)).join(covered, ["server_id", "slot"], "left_semi"))
                    windows = windowed_pairs(None, None, spec, offset_us=F.lit(offset), pairs=_pairs(needed)).join(
                        changed, ["server_id", "start_us"], "left_semi")
                else:
                    windows = windowed_pairs(None, None, spec, offset_us=F.lit(offset), pairs=_pairs(partials))
                windows = windows.withColumn("offset_us", F.lit(offset).cast("long"))
            write_batch(windows, os.path.join(root, "windows"), batch_id)


def refresh_report(spark: SparkSession, left_path: str, right_path: str, root: str, spec: ReportSpec = CPU_MEM_REPORT,
                   base_date: str = DEFAULT_BASE_DATE) -> dict[str, int]:
    """Bring the report stored under ``root`` up to date with the landed tables; returns rows read and windows written.

    The landed tables are Parquet files or growing folders of them.  Files
    must not change once they are there.
    """
    from fleetwatch.sources.streams import file_glob

    def side(name: str, path: str, metric: str) -> DataFrame:
        schema = next(s for s in LANDED_SCHEMAS.values() if f" {metric} " in f"{s} ".replace(",", " "))
        return spark.readStream.schema(schema).parquet(file_glob(path)).select(
            F.lit(name).alias("side"), "ts", "server_id", F.col(metric).cast("double").alias("value"))

    rows = side("l", left_path, spec.left_metric).unionByName(side("r", right_path, spec.right_metric))
    query = (rows.writeStream.foreachBatch(lambda df, batch_id: _refresh(df, batch_id, root, spec, base_date))
             .option("checkpointLocation", os.path.join(root, "progress")).trigger(availableNow=True).start())
    run_to_end(query)
    done = [p["batchId"] for p in query.recentProgress if p["numInputRows"]]
    written = read_batches(spark, os.path.join(root, "windows"), _window_schema(spec), keep_id=True).where(F.col(BATCH_COLUMN).isin(done))
    return {"rows_read": sum(p["numInputRows"] for p in query.recentProgress), "windows_written": written.count() if done else 0}


def read_stored_report(spark: SparkSession, root: str, spec: ReportSpec = CPU_MEM_REPORT) -> DataFrame:
    """The report as of the last refresh; no rows before the first."""
    windows = read_batches(spark, os.path.join(root, "windows"), _window_schema(spec), keep_id=True)
    first = read_batches(spark, os.path.join(root, "anchor"), ANCHOR_SCHEMA).agg(F.min("first_us")).first()[0]
    newest = windows.where(F.col("offset_us") == F.lit((first or 0) % (spec.slide_s * US))).groupBy("server_id", "start_us").agg(
        F.max_by(F.struct(spec.rule.first, spec.rule.second), BATCH_COLUMN).alias("w"))
    return report_of_windows(newest.select("server_id", "start_us", "w.*"), spec)
