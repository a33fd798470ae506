"""What servers run and where they stand, as their own messages report it."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fleetwatch.config import DEFAULT_BASE_DATE, TOPICS
from fleetwatch.functions.messages import json_string, parse_payload
from fleetwatch.functions.timeparse import event_time
from fleetwatch.operators.keyed_table import merge_rows, read_keyed
from fleetwatch.operators.latest import latest_by
from fleetwatch.operators.sequence import with_previous
from fleetwatch.plans.reports import both_reports
from fleetwatch.session import use_utc, work_dir
from fleetwatch.sources.tables import read_table

FACTS = ["agent", "rack", "zone"]
SEEN_SCHEMA = ("server_id string, event_time timestamp, agent string, rack string, zone string, msg_time timestamp, "
               "topic string, partition int, offset long")


def reported_facts(messages: DataFrame, base_date: str = DEFAULT_BASE_DATE) -> DataFrame:
    """Agent version, rack and zone in each message that names a server, a time and at least one of them."""
    payload = F.inline(F.array(F.struct(parse_payload("value", ("ts", "server_id", "agent", "labels")).alias("p"))))
    parsed = messages.where(F.col("topic").isin(*TOPICS)).select("topic", "partition", "offset", "msg_time", payload)
    p = F.col("p")
    return parsed.select(
        json_string(p, "server_id").alias("server_id"), event_time(json_string(p, "ts"), base_date).alias("event_time"),
        json_string(p, "agent").alias("agent"), json_string(p, "labels", "$.rack").alias("rack"),
        json_string(p, "labels", "$.zone").alias("zone"), "msg_time", "topic", "partition", "offset",
    ).where(F.col("server_id").isNotNull() & F.col("event_time").isNotNull() & F.coalesce(*FACTS).isNotNull())


def update_inventory(messages: DataFrame, table_dir: str, base_date: str = DEFAULT_BASE_DATE) -> None:
    """Merge what ``messages`` report into the stored table of one row per server and event time.

    Of several messages for one time the last delivered counts, so late and
    repeated messages can be merged at any time.
    """
    def newest(rows: DataFrame) -> DataFrame:
        return latest_by(rows, ["server_id", "event_time"], ["msg_time", "topic", "partition", "offset"])

    merge_rows(reported_facts(messages, base_date), table_dir, ["server_id", "event_time"], newest)


def inventory_periods(seen: DataFrame) -> DataFrame:
    """Periods in which a server's agent, rack and zone stay the same, from one row per server and event time."""
    state = F.struct("event_time", *FACTS)
    rows = with_previous(seen.select("server_id", state.alias("now")), ["server_id"], "now", "before")
    same = F.col("before").isNotNull()
    for fact in FACTS:
        same = same & F.col(f"now.{fact}").eqNullSafe(F.col(f"before.{fact}"))
    starts = rows.where(~same).select("server_id", F.col("now.event_time").alias("valid_from"), *[f"now.{fact}" for fact in FACTS])
    following = F.lead("valid_from").over(Window.partitionBy("server_id").orderBy("valid_from"))
    return starts.select("server_id", "valid_from", following.alias("valid_to"), *FACTS)


def server_inventory_history(spark: SparkSession, data_dir: str, base_date: str = DEFAULT_BASE_DATE) -> DataFrame:
    """The history of every server's agent version, rack and zone."""
    use_utc(spark)
    table = os.path.join(work_dir(spark, "server_inventory_history"), "table")
    update_inventory(read_table(spark, data_dir, "metric_messages"), table, base_date)
    return inventory_periods(read_keyed(spark, table, SEEN_SCHEMA))


def alert_share_by_attribute(spark: SparkSession, data_dir: str, base_date: str = DEFAULT_BASE_DATE) -> DataFrame:
    """How often servers of each agent version, rack and zone alert, against all others in the same report."""
    report = both_reports(spark, data_dir, base_date, with_times=True).select("report", "server_id", "start_time", (F.col("alert") != "").alias("alerts"))
    periods = server_inventory_history(spark, data_dir, base_date).withColumnRenamed("server_id", "of")
    during = (F.col("of") == F.col("server_id")) & (F.col("valid_from") <= F.col("start_time")) & (
        F.col("valid_to").isNull() | (F.col("start_time") < F.col("valid_to")))
    facts = F.inline(F.array(*[F.struct(F.lit(fact).alias("attribute"), F.col(fact).alias("value")) for fact in FACTS]))
    shares = report.join(periods, during, "left").select("report", "server_id", "alerts", facts).groupBy("report", "attribute", "value").agg(
        F.count_distinct("server_id").alias("servers"), F.count(F.lit(1)).alias("windows"), F.count_if("alerts").alias("alerting"))
    whole = Window.partitionBy("report", "attribute")
    others = [F.sum(c).over(whole) - F.col(c) for c in ("alerting", "windows")]
    return shares.withColumns({"alert_share": F.col("alerting") / F.col("windows"), "other_share": F.try_divide(*others)})
