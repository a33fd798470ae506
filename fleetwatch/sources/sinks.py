"""Sinks: report CSV files and tables written for later jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from fleetwatch.sources.tables import CSV_TEXT


def write_report_csv(report: DataFrame, path: str, single_file: bool = False) -> int:
    """Write a report as CSV with a header, replacing what ``path`` held.

    A normal window's empty alert is written as a bare empty field, and text
    such as padded server ids is written exactly (no trimming).  The
    write is distributed (one file per partition); ``single_file`` coalesces
    to one file for small reports that people open by hand.  Returns the
    number of rows written, counted during the write itself.
    """
    obs = Observation("report_rows")
    out = report.observe(obs, F.count(F.lit(1)).alias("rows"))
    if single_file:
        out = out.coalesce(1)
    (
        out.write.mode("overwrite")
        .option("header", True)
        .option("emptyValue", "")
        .options(**CSV_TEXT)
        .csv(path)
    )
    return int(obs.get["rows"])


def write_landed_csv(rows: DataFrame, path: str, rows_per_file: int = 1_000_000) -> None:
    """Write a landed table as CSV files of at most ``rows_per_file`` rows; empty text is quoted, null is a bare field."""
    rows.write.options(**CSV_TEXT, header=True, maxRecordsPerFile=rows_per_file).csv(path)


def write_table(df: DataFrame, path: str, mode: str = "overwrite") -> int:
    """Write a DataFrame as Parquet and return the number of rows written."""
    obs = Observation("table_rows")
    df.observe(obs, F.count(F.lit(1)).alias("rows")).write.mode(mode).parquet(path)
    return int(obs.get["rows"])
