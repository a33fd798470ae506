"""Incident tickets, and how the alert reports line up with them.

Tickets are exported repeatedly, so one incident can appear several times;
its current state is the row with the latest ``updated_at``.  An incident
covers ``[opened_at, closed_at)``, open-ended while ``closed_at`` is null.
Kinds ``cpu``, ``memory`` and ``cpu+memory`` belong to the CPU/memory report,
``network``, ``disk`` and ``network+disk`` to the network/disk report.

Report rows meet incidents in an equi-join on server id plus a time-range
condition.  No side is forced to broadcast: with adaptive execution Spark
broadcasts the ticket side only when its measured size is small.
"""

from __future__ import annotations

import os
import unicodedata
from functools import reduce

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fleetwatch.config import DEFAULT_BASE_DATE, METRIC_KINDS, METRICS, REPORT_KINDS
from fleetwatch.functions.timeparse import event_time
from fleetwatch.operators.keyed_table import merge_rows, read_keyed
from fleetwatch.operators.latest import latest_by
from fleetwatch.plans.reports import both_reports, landed_report
from fleetwatch.session import ship_code, use_utc, work_dir
from fleetwatch.sources.tables import LANDED_METRICS, read_table

INCIDENT_COLUMNS = ["incident_id", "server_id", "opened_at", "closed_at", "updated_at", "kind", "severity", "note"]


def current_incidents(incidents: DataFrame) -> DataFrame:
    """Latest state of every incident (greatest ``updated_at``)."""
    return latest_by(incidents, ["incident_id"], ["updated_at"], INCIDENT_COLUMNS)


def incident_latest_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Collapse overlapping ticket exports into each incident's current state."""
    use_utc(spark)
    return current_incidents(read_table(spark, data_dir, "incidents")).select(*INCIDENT_COLUMNS)


def merge_incident_exports(current: DataFrame, new_export: DataFrame) -> DataFrame:
    """Merge a new ticket export into the incident table, keeping the latest state."""
    return current_incidents(current.select(*INCIDENT_COLUMNS).unionByName(new_export.select(*INCIDENT_COLUMNS)))


def update_incidents(export: DataFrame, table_dir: str) -> None:
    """Merge a new ticket export into the stored table of current incidents."""
    merge_rows(export.select(*INCIDENT_COLUMNS), table_dir, ["incident_id"], current_incidents)


HISTORY_SCHEMA = ("incident_id long, valid_from timestamp, valid_to timestamp, is_current boolean, server_id string, "
                  "opened_at timestamp, closed_at timestamp, kind string, severity int, note string")


def _dated_states(states: DataFrame) -> DataFrame:
    """One row per state of an incident, valid until the next one begins."""
    following = F.lead("valid_from").over(Window.partitionBy("incident_id").orderBy("valid_from"))
    return states.dropDuplicates(["incident_id", "valid_from"]).select(
        "incident_id", "valid_from", following.alias("valid_to"), following.isNull().alias("is_current"),
        "server_id", "opened_at", "closed_at", "kind", "severity", "note")


def update_incident_history(export: DataFrame, history_dir: str) -> None:
    """Merge a new ticket export into the stored history; late states take their place in time."""
    merge_rows(export.withColumnRenamed("updated_at", "valid_from"), history_dir, ["incident_id"], _dated_states)


def incident_state_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every state each incident went through, with the time it was valid and the current one marked."""
    use_utc(spark)
    history = os.path.join(work_dir(spark, "incident_state_history"), "table")
    update_incident_history(read_table(spark, data_dir, "incidents"), history)
    return read_keyed(spark, history, HISTORY_SCHEMA)


def incident_postmortem(spark: SparkSession, data_dir: str, base_date: str = DEFAULT_BASE_DATE,
                        lead_s: int = 600) -> DataFrame:
    """Samples, mean and peak of every metric of an incident's server in the ``lead_s`` seconds before it, and during it.

    One row per incident and metric, also without samples.  Samples meet the
    incidents of their server in an equi-join with a time range.
    """
    use_utc(spark)
    tickets = current_incidents(read_table(spark, data_dir, "incidents"))
    opened, closed, time = F.col("opened_at"), F.col("closed_at"), F.col("time")
    before = (time >= opened - F.make_dt_interval(secs=F.lit(lead_s))) & (time < opened)
    during = (time >= opened) & (closed.isNull() | (time < closed))
    parts = []
    for table, metrics in LANDED_METRICS.items():
        values = F.array(*[F.struct(F.lit(m).alias("metric"), F.col(m).cast("double").alias("value")) for m in metrics])
        parts.append(read_table(spark, data_dir, table).select("server_id", event_time("ts", base_date).alias("time"), F.inline(values)))
    samples = reduce(DataFrame.unionByName, parts).where("value is not null")
    phases = [f(F.when(phase, F.col("value"))).alias(f"{name}_{label}") for label, phase in (("before", before), ("during", during))
              for name, f in (("samples", F.count), ("mean", F.avg), ("max", F.max))]
    measured = (samples.join(tickets.select("incident_id", "server_id", "opened_at", "closed_at"), "server_id")
                .where(before | during).groupBy("incident_id", "metric").agg(*phases))
    every = tickets.select("*", F.explode(F.array(*[F.lit(m) for m in METRICS])).alias("metric"))
    return every.join(measured, ["incident_id", "metric"], "left").select(
        "incident_id", "metric", "server_id", "kind", "opened_at", "closed_at",
        F.coalesce("samples_before", F.lit(0)).alias("samples_before"), "mean_before", "max_before",
        F.coalesce("samples_during", F.lit(0)).alias("samples_during"), "mean_during", "max_during")


def _report_of_kind() -> Column:
    expr = None
    for report, kinds in REPORT_KINDS.items():
        cond = F.col("kind").isin(*kinds)
        expr = F.when(cond, F.lit(report)) if expr is None else expr.when(cond, F.lit(report))
    return expr


def _incidents_for_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    inc = current_incidents(read_table(spark, data_dir, "incidents"))
    return inc.withColumn("report", _report_of_kind()).where(F.col("report").isNotNull())


def _overlaps(start: Column, end: Column, opened: Column, closed: Column) -> Column:
    """[start, end) overlaps [opened, closed), closed null meaning open-ended."""
    return (start < F.coalesce(closed, F.lit("9999-12-31 00:00:00").cast("timestamp"))) & (end > opened)


def alert_incident_overlap(spark: SparkSession, data_dir: str, base_date: str = DEFAULT_BASE_DATE) -> DataFrame:
    """Per report and alert label: windows, and windows overlapping a matching incident."""
    reps = both_reports(spark, data_dir, base_date, with_times=True)
    inc = _incidents_for_reports(spark, data_dir).select(
        "report", F.col("server_id").alias("i_server"), "opened_at", "closed_at"
    )
    cond = (
        (F.col("r.report") == F.col("i.report"))
        & (F.col("r.server_id") == F.col("i.i_server"))
        & _overlaps(F.col("r.start_time"), F.col("r.end_time"), F.col("i.opened_at"), F.col("i.closed_at"))
    )
    per_row = (
        reps.alias("r")
        .join(inc.alias("i"), cond, "left")
        .groupBy("r.report", "r.server_id", "r.start_time", "r.alert")
        .agg((F.count("i.opened_at") > 0).alias("covered"))
    )
    return per_row.groupBy("report", "alert").agg(
        F.count(F.lit(1)).alias("windows"), F.count(F.when(F.col("covered"), F.lit(1))).alias("covered")
    )


def incident_lead_time(spark: SparkSession, data_dir: str, base_date: str = DEFAULT_BASE_DATE) -> DataFrame:
    """Per incident: the first alerting window of its report starting from 10 minutes before it opened."""
    reps = both_reports(spark, data_dir, base_date, with_times=True).where(F.col("alert") != "")
    inc = _incidents_for_reports(spark, data_dir)
    cond = (
        (F.col("r.report") == F.col("i.report"))
        & (F.col("r.server_id") == F.col("i.server_id"))
        & (F.col("r.start_time") >= F.col("i.opened_at") - F.expr("INTERVAL 600 SECONDS"))
        & (F.col("r.start_time") < F.coalesce(F.col("i.closed_at"), F.lit("9999-12-31 00:00:00").cast("timestamp")))
    )
    joined = inc.alias("i").join(reps.alias("r"), cond, "left")
    first = joined.groupBy(
        F.col("i.incident_id").alias("incident_id"),
        F.col("i.server_id").alias("server_id"),
        F.col("i.kind").alias("kind"),
        F.col("i.opened_at").alias("opened_at"),
    ).agg(F.min("r.start_time").alias("first_alert_start"))
    lead = (F.unix_micros("opened_at") - F.unix_micros("first_alert_start")) / F.lit(1e6)
    return first.select("incident_id", "server_id", "kind", "first_alert_start", lead.alias("lead_seconds"))


def severity_by_alert_coverage(spark: SparkSession, data_dir: str, base_date: str = DEFAULT_BASE_DATE) -> DataFrame:
    """Per severity: incidents, incidents with an alerting window, mean alerting windows."""
    reps = both_reports(spark, data_dir, base_date, with_times=True).where(F.col("alert") != "")
    inc = _incidents_for_reports(spark, data_dir)
    cond = (
        (F.col("r.report") == F.col("i.report"))
        & (F.col("r.server_id") == F.col("i.server_id"))
        & _overlaps(F.col("r.start_time"), F.col("r.end_time"), F.col("i.opened_at"), F.col("i.closed_at"))
    )
    per_incident = (
        inc.alias("i")
        .join(reps.alias("r"), cond, "left")
        .groupBy(F.col("i.incident_id").alias("incident_id"), F.col("i.severity").alias("severity"))
        .agg(F.count("r.start_time").alias("alert_windows"))
    )
    return per_incident.groupBy("severity").agg(
        F.count(F.lit(1)).alias("incidents"),
        F.count(F.when(F.col("alert_windows") > 0, F.lit(1))).alias("with_alert"),
        F.avg("alert_windows").alias("avg_alert_windows"),
    )


def labelled_report_metrics(spark: SparkSession, data_dir: str, base_date: str = DEFAULT_BASE_DATE) -> DataFrame:
    """Long table ``metric, value, positive`` over both reports.

    A row is positive for a metric when an incident of that metric's kinds on
    the same server overlaps its window.  Rows with a null value are left out.
    """
    parts = []
    inc = current_incidents(read_table(spark, data_dir, "incidents"))
    built = {}
    for metric, (report, column, kinds) in METRIC_KINDS.items():
        if report not in built:
            built[report] = landed_report(spark, data_dir, report, base_date, with_times=True)
        rep = built[report]
        rows = rep.select("server_id", "start_time", "end_time", F.col(column).alias("value")).where(
            F.col("value").isNotNull()
        )
        mine = inc.where(F.col("kind").isin(*kinds)).select(
            F.col("server_id").alias("i_server"), "opened_at", "closed_at"
        )
        cond = (F.col("r.server_id") == F.col("i.i_server")) & _overlaps(
            F.col("r.start_time"), F.col("r.end_time"), F.col("i.opened_at"), F.col("i.closed_at")
        )
        labelled = (
            rows.alias("r")
            .join(mine.alias("i"), cond, "left")
            .groupBy("r.server_id", "r.start_time", "r.value")
            .agg((F.count("i.opened_at") > 0).alias("positive"))
        )
        parts.append(labelled.select(F.lit(metric).alias("metric"), "value", "positive"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def learned_alert_thresholds(spark: SparkSession, data_dir: str, base_date: str = DEFAULT_BASE_DATE) -> DataFrame:
    """Per report metric, the threshold with the best F1 at telling incident windows apart.

    Candidates are the metric's distinct reported values and a window is
    predicted positive when its value is greater than the threshold.  The
    rows are first reduced to positive and negative counts per distinct
    value; running totals over the values then give, for every candidate,
    how many positives and negatives lie above it.
    """
    from fleetwatch.operators.sequence import running_totals

    lab = labelled_report_metrics(spark, data_dir, base_date)
    per_value = lab.groupBy("metric", "value").agg(
        F.count(F.when(F.col("positive"), F.lit(1))).alias("pos"),
        F.count(F.when(~F.col("positive"), F.lit(1))).alias("neg"),
    )
    totals = per_value.groupBy("metric").agg(F.sum("pos").alias("p"), F.sum("neg").alias("n"))
    # Ascending running totals over the metric's distinct values (range slices, so a
    # metric's values are never sorted in one task); what lies above a value is the
    # total minus the running total up to and including it.
    cum = running_totals(per_value, ["metric"], "value", ["pos", "neg"])
    scored = cum.join(totals, ["metric"]).select(
        "metric", "value", "p",
        (F.col("p") - F.col("_cum_pos")).alias("tp"),
        (F.col("n") - F.col("_cum_neg")).alias("fp"),
    )
    f1 = F.when(F.col("tp") > 0, 2.0 * F.col("tp") / (2.0 * F.col("tp") + F.col("fp") + (F.col("p") - F.col("tp")))).otherwise(0.0)
    precision = F.when(F.col("tp") + F.col("fp") > 0, F.col("tp") / (F.col("tp") + F.col("fp"))).otherwise(0.0)
    recall = F.when(F.col("p") > 0, F.col("tp") / F.col("p")).otherwise(0.0)
    scored = scored.select("metric", "value", f1.alias("f1"), precision.alias("precision"), recall.alias("recall"))
    best = scored.groupBy("metric").agg(
        F.max_by(F.struct("value", "f1", "precision", "recall"), F.struct(F.col("f1"), -F.col("value"))).alias("b")
    )
    return best.select(
        "metric",
        F.col("b.value").alias("threshold"),
        F.col("b.f1").alias("f1"),
        F.col("b.precision").alias("precision"),
        F.col("b.recall").alias("recall"),
    )


TERM_PATTERN = r"[\p{L}\p{N}]+"


def nfkc_lower_series(text: pd.Series) -> pd.Series:
    """Unicode NFKC normal form, lower-cased (null stays null)."""
    return text.map(lambda s: None if s is None else unicodedata.normalize("NFKC", s).lower())


def nfkc_lower(c: Column) -> Column:
    """Arrow-batched column expression for :func:`nfkc_lower_series`."""
    return F.pandas_udf(nfkc_lower_series, "string")(c)


def incident_note_terms(spark: SparkSession, data_dir: str, min_incidents: int = 2) -> DataFrame:
    """Words used in incident notes of each kind, by how many incidents use them.

    Terms are maximal runs of Unicode letters or digits of the NFKC-normalised,
    lower-cased note; each counts once per note.  Only normalisation runs in
    Python (Arrow-batched); splitting and counting are native.
    """
    ship_code()
    use_utc(spark)
    inc = current_incidents(read_table(spark, data_dir, "incidents")).where(F.col("note").isNotNull())
    terms = inc.select(
        "incident_id",
        "kind",
        F.explode(F.array_distinct(F.regexp_extract_all(nfkc_lower(F.col("note")), F.lit(TERM_PATTERN), 0))).alias(
            "term"
        ),
    )
    return (
        terms.groupBy("kind", "term")
        .agg(F.count_distinct("incident_id").alias("incidents"))
        .where(F.col("incidents") >= min_incidents)
    )


DRAFT_KEY = ["report", "server_id", "opened_at"]
#: What each report's alerts name: two kinds of trouble, and the words for them.
NAMED_TROUBLE = {"cpu_mem": {"cpu": "CPU", "memory": "Memory"}, "net_disk": {"network": "Network|DDoS", "disk": "Disk"}}


def draft_missing_tickets(spark: SparkSession, data_dir: str, base_date: str = DEFAULT_BASE_DATE, late_s: int = 240,
                          least_windows: int = 4) -> DataFrame:
    """A draft ticket for every unbroken stretch of alerts that no ticket of its server and kind covers.

    One sample reaches three windows, so a stretch needs ``least_windows``.
    A ticket may be opened ``late_s`` seconds after the stretch it reports.
    """
    alerts = both_reports(spark, data_dir, base_date, with_times=True).where("alert <> ''")
    order = Window.partitionBy("report", "server_id").orderBy("start_time")
    begins = F.coalesce(F.unix_micros("start_time") - F.unix_micros(F.lag("start_time").over(order)) != 10_000_000, F.lit(True))
    kind = None
    for report, (one, other) in {r: tuple(words.items()) for r, words in NAMED_TROUBLE.items()}.items():
        first, second = (F.max(F.col("alert").rlike(word)) for _, word in (one, other))
        named = F.when(first & second, f"{one[0]}+{other[0]}").when(first, one[0]).otherwise(other[0])
        kind = F.when(F.first("report") == report, named) if kind is None else kind.otherwise(named)
    stretches = alerts.withColumn("begins", begins.cast("int")).withColumn("stretch", F.sum("begins").over(order)).groupBy(
        "report", "server_id", "stretch").agg(F.min("start_time").alias("opened_at"), F.max("end_time").alias("closed_at"), kind.alias("kind"),
                                              F.count(F.lit(1)).alias("windows")).where(F.col("windows") >= least_windows).drop("stretch")
    tickets = incident_latest_state(spark, data_dir).select(
        F.col("server_id").alias("of"), F.when(F.col("kind").isin("cpu", "memory", "cpu+memory"), "cpu_mem").otherwise("net_disk").alias("about"),
        (F.col("opened_at") - F.make_dt_interval(secs=F.lit(late_s))).alias("from"), F.col("closed_at").alias("until"))
    covers = ((F.col("of") == F.col("server_id")) & (F.col("about") == F.col("report")) & (F.col("from") < F.col("closed_at"))
              & (F.col("until").isNull() | (F.col("until") > F.col("opened_at"))))
    return stretches.join(tickets, covers, "left_anti").select("report", "server_id", "opened_at", "closed_at", "kind", "windows")


def store_drafts(drafts: DataFrame, table_dir: str) -> None:
    """Merge drafts into a stored table; one that is drafted again replaces its earlier version."""
    def longest(rows: DataFrame) -> DataFrame:
        return rows.groupBy(*DRAFT_KEY).agg(F.max(F.struct("windows", "closed_at", "kind")).alias("d")).select(
            *DRAFT_KEY, "d.closed_at", "d.kind", "d.windows")

    merge_rows(drafts, table_dir, DRAFT_KEY, longest)
