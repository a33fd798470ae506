"""Readers for the telemetry tables.

Tables are Parquet folders or files named after the table inside one data
folder.  Landed family tables can also be read from CSV files with a header,
always with an explicit schema (never inferred), binding columns by position.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetwatch.config import FAMILY_METRICS, FAMILY_NAMES, AlertRule
from fleetwatch.sources.csv_records import csv_records

WIDE_SCHEMA = "ts string, server_id string, cpu_pct string, mem_pct string, net_in string, net_out string, disk_io string"

LANDED_SCHEMAS: dict[str, str] = {
    "cpu_landed": "ts string, server_id string, cpu_pct float",
    "mem_landed": "ts string, server_id string, mem_pct float",
    "net_landed": "ts string, server_id string, net_in double, net_out double",
    "disk_landed": "ts string, server_id string, disk_io double",
}

MESSAGE_SCHEMA = "topic string, partition int, offset bigint, msg_time timestamp, key string, value string"

LANDED_TABLES: tuple[str, ...] = tuple(LANDED_SCHEMAS)
#: Landed table of each topic, and the metrics each table holds.
TOPIC_TABLES: dict[str, str] = {topic: f"{name}_landed" for topic, name in FAMILY_NAMES.items()}
LANDED_METRICS: dict[str, tuple[str, ...]] = {TOPIC_TABLES[topic]: metrics for topic, metrics in FAMILY_METRICS.items()}
#: CSV text is quoted where needed and quotes inside it are doubled; white space at its ends belongs to it.
CSV_TEXT = {"escape": '"', "ignoreLeadingWhiteSpace": False, "ignoreTrailingWhiteSpace": False}
#: Text may hold line breaks.  A bare field stands for this null mark, which no text equals; a quoted empty one is empty.
CSV_READ = {**CSV_TEXT, "nullValue": "\0"}


def table_path(data_dir: str, name: str) -> str:
    """Location of table ``name`` in ``data_dir`` (``name.parquet``)."""
    return os.path.join(data_dir, f"{name}.parquet")


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one Parquet table of the data folder."""
    return spark.read.parquet(table_path(data_dir, name))


def read_csv(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """Rows of the CSV files at ``path``, typed by position; the first record of each file is a header.

    Text may hold line breaks, and still many tasks share a file.  Bad or
    missing numbers become null.
    """
    # A generator's result is never inlined into later filters, so every record is parsed once.
    return csv_records(spark, path).select(F.inline(F.array(F.from_csv("record", schema, CSV_READ))))


def read_landed_csv(spark: SparkSession, path: str, table: str) -> DataFrame:
    """Read a landed family CSV with a header, typed by position, as the landing consumers wrote it."""
    return read_csv(spark, path, LANDED_SCHEMAS[table])


def read_report_csv(spark: SparkSession, path: str, rule: AlertRule) -> DataFrame:
    """Read back an alert report written as CSV; a normal window's alert is an empty text again."""
    schema = (f"server_id string, window_start string, window_end string, {rule.first} double, {rule.second} double, "
              "alert string")
    return read_csv(spark, path, schema).fillna("", ["server_id", "alert"])


def read_wide_csv(spark: SparkSession, path: str) -> DataFrame:
    """Read a wide sample export CSV, every column as raw text, by header name."""
    names = spark.read.options(**CSV_READ).csv(path, header=True).columns
    rows = read_csv(spark, path, ", ".join(f"`{name}` string" for name in names))
    return rows.select(*[c.split()[0] for c in WIDE_SCHEMA.split(",")])
