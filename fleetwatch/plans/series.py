"""Per-server time-series jobs over the landed tables.

Rollups, distribution summaries, percentiles, gaps, sampling completeness,
outliers, trailing baselines, correlation, high-CPU sessions, an as-of join,
an EWMA and a per-server linear forecast.

Aggregations use Spark's partial aggregation.  Jobs that walk a server's
samples in time order use :mod:`fleetwatch.operators.sequence` or time
buckets, so a hot server is split over many tasks.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fleetwatch.config import CPU_MEM_RULE, DEFAULT_BASE_DATE
from fleetwatch.functions.timeparse import event_time
from fleetwatch.operators.ranking import nearest_rank_percentiles
from fleetwatch.operators.sequence import carry_forward_max, ewma, running_totals, with_previous
from fleetwatch.session import use_utc
from fleetwatch.sources.tables import LANDED_METRICS, read_table

US = 1_000_000


def _timed(spark: SparkSession, data_dir: str, table: str, base_date: str) -> DataFrame:
    """A landed table with ``event_time``; rows without time or server dropped."""
    use_utc(spark)
    df = read_table(spark, data_dir, table)
    return df.withColumn("event_time", event_time("ts", base_date)).where(
        F.col("event_time").isNotNull() & F.col("server_id").isNotNull()
    )


def _cpu_values(spark: SparkSession, data_dir: str, base_date: str, drop_nan: bool = True) -> DataFrame:
    cpu = _timed(spark, data_dir, "cpu_landed", base_date).select(
        "server_id", "event_time", F.col("cpu_pct").cast("double").alias("cpu_pct")
    )
    cpu = cpu.where(F.col("cpu_pct").isNotNull())
    return cpu.where(~F.isnan("cpu_pct")) if drop_nan else cpu


def per_minute_rollup(spark: SparkSession, data_dir: str, base_date: str = DEFAULT_BASE_DATE) -> DataFrame:
    """One row per server and minute: mean and peak of each metric, and CPU sample count."""
    parts = []
    for table, metric, tag in (("cpu_landed", "cpu_pct", "cpu"), ("mem_landed", "mem_pct", "mem"),
                               ("net_landed", "net_in", "net_in"), ("disk_landed", "disk_io", "disk_io")):
        t = _timed(spark, data_dir, table, base_date)
        parts.append(t.select("server_id", F.date_trunc("minute", "event_time").alias("minute"),
                              F.lit(tag).alias("m"), F.col(metric).cast("double").alias("v")))
    rows = reduce(lambda a, b: a.unionByName(b), parts)
    aggs = []
    for tag in ("cpu", "mem", "net_in", "disk_io"):
        v = F.when(F.col("m") == tag, F.col("v"))
        aggs += [F.avg(v).alias(f"{tag}_avg"), F.max(v).alias(f"{tag}_max")]
    aggs.append(F.count(F.when(F.col("m") == "cpu", F.lit(1))).alias("samples"))
    return rows.groupBy("server_id", "minute").agg(*aggs)


def even_metric_series(spark: SparkSession, data_dir: str, base_date: str = DEFAULT_BASE_DATE, slot_s: int = 10,
                       longest_gap_s: int = 60) -> DataFrame:
    """Each server's metrics as evenly spaced series: the mean of every slot, with short gaps filled.

    Samples that were landed again count once.  Between two slots with values
    that start ``longest_gap_s`` apart at most, the empty ones lie on the
    straight line between both.  Samples are reduced to slots first, so even a
    busy server has one row per slot when its slots are put in order.
    """
    parts = []
    for table, metrics in LANDED_METRICS.items():
        landed = _timed(spark, data_dir, table, base_date)
        for m in metrics:
            parts.append(landed.select("server_id", F.lit(m).alias("metric"), F.unix_micros("event_time").alias("t"),
                                       F.col(m).cast("double").alias("v")))
    finite = ~F.isnan("v") & (F.abs("v") < float("inf"))
    samples = reduce(DataFrame.unionByName, parts).where(finite).distinct()
    second = F.floor(F.col("t") / F.lit(US * slot_s)) * slot_s
    slots = samples.groupBy("server_id", "metric", second.alias("slot")).agg(F.avg("v").alias("v"))
    order = Window.partitionBy("server_id", "metric").orderBy("slot")
    gap = F.col("slot") - F.lag("slot").over(order)
    steps = F.when(gap <= longest_gap_s, gap / slot_s).otherwise(1).cast("int")
    rows = slots.select("*", F.lag("v").over(order).alias("before"), F.coalesce(steps, F.lit(1)).alias("steps")).select(
        "*", F.explode(F.sequence(F.lit(0), F.col("steps") - 1)).alias("back"))
    on_line = F.col("v") + (F.col("before") - F.col("v")) * (F.col("back") / F.col("steps"))
    return rows.select("server_id", "metric", F.timestamp_seconds(F.col("slot") - F.col("back") * slot_s).alias("slot_start"),
                       F.when(F.col("back") == 0, F.col("v")).otherwise(on_line).alias("value"), (F.col("back") > 0).alias("filled"))


def per_server_metric_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per server and metric: count, mean, sample standard deviation, min and max."""
    use_utc(spark)
    parts = []
    for table, metrics in LANDED_METRICS.items():
        df = read_table(spark, data_dir, table).where(F.col("server_id").isNotNull())
        for m in metrics:
            parts.append(df.select("server_id", F.lit(m).alias("metric"), F.col(m).cast("double").alias("v")))
    rows = reduce(lambda a, b: a.unionByName(b), parts).where(F.col("v").isNotNull())
    return rows.groupBy("server_id", "metric").agg(
        F.count("v").alias("n"),
        F.avg("v").alias("mean"),
        F.stddev_samp("v").alias("stddev"),
        F.min("v").alias("min"),
        F.max("v").alias("max"),
    )


def exact_cpu_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact nearest-rank median, 95th and 99th percentile of CPU per server."""
    use_utc(spark)
    cpu = read_table(spark, data_dir, "cpu_landed").where(
        F.col("server_id").isNotNull() & F.col("cpu_pct").isNotNull()
    ).select("server_id", F.col("cpu_pct").cast("double").alias("cpu_pct"))
    n = cpu.groupBy("server_id").agg(F.count(F.lit(1)).alias("n"))
    pct = nearest_rank_percentiles(cpu, ["server_id"], "cpu_pct", {"p50": (50, 100), "p95": (95, 100), "p99": (99, 100)})
    return n.join(pct, ["server_id"]).select("server_id", "n", "p50", "p95", "p99")


def approx_cpu_percentiles(spark: SparkSession, data_dir: str, accuracy: int = 10000) -> DataFrame:
    """Approximate median, 95th and 99th percentile of CPU per server (rank error 1/accuracy)."""
    use_utc(spark)
    cpu = read_table(spark, data_dir, "cpu_landed").select(
        "server_id", F.col("cpu_pct").cast("double").alias("cpu_pct")
    ).where(F.col("server_id").isNotNull() & F.col("cpu_pct").isNotNull() & ~F.isnan("cpu_pct"))
    q = F.percentile_approx("cpu_pct", [0.5, 0.95, 0.99], accuracy)
    return cpu.groupBy("server_id").agg(F.count(F.lit(1)).alias("n"), q.alias("q")).select(
        "server_id", "n", F.col("q")[0].alias("p50"), F.col("q")[1].alias("p95"), F.col("q")[2].alias("p99")
    )


def fleet_utilization_per_minute(spark: SparkSession, data_dir: str, base_date: str = DEFAULT_BASE_DATE) -> DataFrame:
    """Per minute: servers with a CPU sample, mean CPU and mean memory across the fleet."""
    cpu = _timed(spark, data_dir, "cpu_landed", base_date).select(
        F.date_trunc("minute", "event_time").alias("minute"), "server_id",
        F.col("cpu_pct").cast("double").alias("cpu"), F.lit(None).cast("double").alias("mem"), F.lit(True).alias("is_cpu"))
    mem = _timed(spark, data_dir, "mem_landed", base_date).select(
        F.date_trunc("minute", "event_time").alias("minute"), "server_id",
        F.lit(None).cast("double").alias("cpu"), F.col("mem_pct").cast("double").alias("mem"), F.lit(False).alias("is_cpu"))
    rows = cpu.unionByName(mem)
    return rows.groupBy("minute").agg(
        F.count_distinct(F.when(F.col("is_cpu"), F.col("server_id"))).alias("servers"),
        F.avg("cpu").alias("avg_cpu"),
        F.avg("mem").alias("avg_mem"),
    )


def sample_gaps(spark: SparkSession, data_dir: str, base_date: str = DEFAULT_BASE_DATE,
                max_gap_s: float = 15.0) -> DataFrame:
    """Holes longer than ``max_gap_s`` between consecutive CPU sample times of a server."""
    times = _timed(spark, data_dir, "cpu_landed", base_date).select("server_id", "event_time").distinct()
    prev = with_previous(times, ["server_id"], "event_time", "gap_start")
    gap = (F.unix_micros("event_time") - F.unix_micros("gap_start")) / F.lit(1e6)
    return prev.where(gap > max_gap_s).select(
        "server_id", "gap_start", F.col("event_time").alias("gap_end"), gap.alias("gap_seconds")
    )


def server_activity_span(spark: SparkSession, data_dir: str, base_date: str = DEFAULT_BASE_DATE,
                         interval_s: int = 5) -> DataFrame:
    """Per server: first and last CPU sample, distinct sample times, expected count, completeness."""
    cpu = _timed(spark, data_dir, "cpu_landed", base_date)
    span = cpu.groupBy("server_id").agg(
        F.min("event_time").alias("first_time"),
        F.max("event_time").alias("last_time"),
        F.count_distinct("event_time").alias("samples"),
    )
    expected = F.expr(f"div(unix_micros(last_time) - unix_micros(first_time), {interval_s * US})") + 1
    return span.withColumn("expected", expected.cast("long")).withColumn(
        "completeness", F.col("samples") / F.col("expected")
    )


def zscore_cpu_outliers(spark: SparkSession, data_dir: str, base_date: str = DEFAULT_BASE_DATE,
                        limit: float = 3.0) -> DataFrame:
    """CPU samples more than ``limit`` population standard deviations from their server's mean."""
    cpu = _cpu_values(spark, data_dir, base_date)
    stats = cpu.groupBy("server_id").agg(F.avg("cpu_pct").alias("mu"), F.stddev_pop("cpu_pct").alias("sd"))
    z = (F.col("cpu_pct") - F.col("mu")) / F.col("sd")
    return (
        cpu.join(stats, ["server_id"])
        .where((F.col("sd") > 0) & (F.abs(F.col("cpu_pct") - F.col("mu")) > F.lit(limit) * F.col("sd")))
        .select("server_id", "event_time", "cpu_pct", z.alias("zscore"))
    )


def rolling_baseline_anomalies(spark: SparkSession, data_dir: str, base_date: str = DEFAULT_BASE_DATE,
                               span_s: int = 300, min_rows: int = 10, limit: float = 3.0) -> DataFrame:
    """CPU samples far above their server's trailing ``span_s`` baseline (strictly earlier rows).

    The baseline of a sample at t covers [t - span, t).  Its count, sum and
    sum of squares are differences of running totals taken just before t and
    just before t - span.  Running totals come from range slices, so a hot
    server is split over many tasks, and are kept as decimals so the
    differences are exact.  Values from 10^9 on, which no percentage reaches,
    have totals of their own in floating point.
    """
    cpu = _cpu_values(spark, data_dir, base_date).withColumn("t_us", F.unix_micros("event_time"))
    dec = "decimal(18,9)"
    usual = F.col("cpu_pct").try_cast(dec)
    value, huge = F.coalesce(usual, F.lit(0).cast(dec)), F.when(usual.isNull(), F.col("cpu_pct")).otherwise(0.0)
    data = cpu.select(
        "server_id", (F.col("t_us") * 2 + 1).alias("_o"), F.lit(1).cast(dec).alias("n"), value.alias("s"), (value * value).alias("q"),
        usual.isNull().cast("long").alias("hn"), huge.alias("hs"), (huge * huge).alias("hq"),
    )
    probes = cpu.select("server_id", "t_us").distinct()
    points = probes.select("server_id", (F.col("t_us") * 2).alias("_o")).unionByName(
        probes.select("server_id", ((F.col("t_us") - F.lit(span_s * US)) * 2).alias("_o"))
    ).distinct()
    zero = F.lit(0).cast(dec)
    events = data.unionByName(points.select("server_id", "_o", zero.alias("n"), zero.alias("s"), (zero * zero).alias("q"),
                                            F.lit(0).cast("long").alias("hn"), F.lit(0.0).alias("hs"), F.lit(0.0).alias("hq")))
    sums = ["n", "s", "q", "hn", "hs", "hq"]
    totals = running_totals(events, ["server_id"], "_o", sums).where(F.col("_o") % 2 == 0).select(
        "server_id", "_o", *[f"_cum_{c}" for c in sums]).dropDuplicates(["server_id", "_o"])
    now = totals.select("server_id", F.col("_o").alias("_now"), *[F.col(f"_cum_{c}").alias(f"{c}1") for c in sums])
    then = totals.select("server_id", F.col("_o").alias("_then"), *[F.col(f"_cum_{c}").alias(f"{c}0") for c in sums])
    rows = (
        cpu.withColumn("_now", F.col("t_us") * 2)
        .withColumn("_then", (F.col("t_us") - F.lit(span_s * US)) * 2)
        .join(now, ["server_id", "_now"])
        .join(then, ["server_id", "_then"])
    )
    n = (F.col("n1") - F.col("n0")).cast("long")
    total = (F.col("s1") - F.col("s0")).cast(dec)
    # Subtracted as decimals: an unchanging baseline has a spread of exactly 0, and equal samples lie exactly on it.
    spread = n.cast("decimal(9,0)") * (F.col("q1") - F.col("q0")).cast("decimal(28,18)") - total * total
    above = (n.cast("decimal(9,0)") * usual - total).cast("double")
    # With huge values in the baseline or in the sample itself, floating point is all there is.
    has_huge = F.col("hn1") > F.col("hn0")
    mean = (total.cast("double") + F.when(has_huge, F.col("hs1") - F.col("hs0")).otherwise(0.0)) / n
    squares = (F.col("q1") - F.col("q0")).cast("double") + F.col("hq1") - F.col("hq0")
    std = F.when(has_huge, F.sqrt(F.greatest(squares / n - mean * mean, F.lit(0.0)))).otherwise(
        F.sqrt(F.greatest(spread.cast("double"), F.lit(0.0))) / n)
    above = F.when(has_huge | usual.isNull(), F.col("cpu_pct") - mean).otherwise(above / n)
    return (
        rows.select("server_id", "event_time", "cpu_pct", n.alias("baseline_n"), mean.alias("baseline_mean"), std.alias("baseline_std"),
                    above.alias("above"))
        .where((F.col("baseline_n") >= min_rows) & (F.col("above") > F.lit(limit) * F.col("baseline_std")))
        .select("server_id", "event_time", "cpu_pct", "baseline_mean", "baseline_std", "baseline_n")
    )


def cpu_mem_correlation(spark: SparkSession, data_dir: str, base_date: str = DEFAULT_BASE_DATE) -> DataFrame:
    """Pearson correlation of CPU and memory per server over matched samples.

    Each side is reduced per (server, time) to count, sum, sum of squares,
    min and max before the join; the m * n pairs of a key enter the sums as
    products, so repeated keys never multiply rows.
    """
    def side(table: str, metric: str, p: str) -> DataFrame:
        t = _timed(spark, data_dir, table, base_date).select(
            "server_id", "event_time", F.col(metric).cast("double").alias("v")
        ).where(F.col("v").isNotNull() & ~F.isnan("v"))
        # Centred at each server's mean, so that squares of large, almost equal values keep their differences.
        t = t.join(t.groupBy("server_id").agg(F.avg("v").alias("mean")), "server_id").withColumn("v", F.col("v") - F.col("mean"))
        return t.groupBy("server_id", "event_time").agg(
            F.count(F.lit(1)).alias(f"{p}n"), F.sum("v").alias(f"{p}s"), F.sum(F.col("v") * F.col("v")).alias(f"{p}q"),
            F.min("v").alias(f"{p}lo"), F.max("v").alias(f"{p}hi"),
        )

    pairs = side("cpu_landed", "cpu_pct", "x").join(side("mem_landed", "mem_pct", "y"), ["server_id", "event_time"])
    agg = pairs.groupBy("server_id").agg(
        F.sum(F.col("xn") * F.col("yn")).alias("n"),
        F.sum(F.col("xs") * F.col("yn")).alias("sx"),
        F.sum(F.col("ys") * F.col("xn")).alias("sy"),
        F.sum(F.col("xq") * F.col("yn")).alias("sxx"),
        F.sum(F.col("yq") * F.col("xn")).alias("syy"),
        F.sum(F.col("xs") * F.col("ys")).alias("sxy"),
        F.min("xlo").alias("xlo"), F.max("xhi").alias("xhi"), F.min("ylo").alias("ylo"), F.max("yhi").alias("yhi"),
    )
    n = F.col("n").cast("double")
    cov = n * F.col("sxy") - F.col("sx") * F.col("sy")
    vx = n * F.col("sxx") - F.col("sx") * F.col("sx")
    vy = n * F.col("syy") - F.col("sy") * F.col("sy")
    constant = (F.col("xlo") == F.col("xhi")) | (F.col("ylo") == F.col("yhi"))
    r = F.when((F.col("n") >= 2) & ~constant & (vx > 0) & (vy > 0),
               F.least(F.lit(1.0), F.greatest(F.lit(-1.0), cov / F.sqrt(vx * vy))))
    return agg.select("server_id", F.col("n").cast("long").alias("n"), r.alias("r"))


def high_cpu_sessions(spark: SparkSession, data_dir: str, base_date: str = DEFAULT_BASE_DATE,
                      gap_s: float = 15.0) -> DataFrame:
    """Sessions of high-CPU samples per server, split by quiet gaps over ``gap_s``.

    High means above the CPU alert threshold (NaN counts as high).  Samples
    are first reduced to distinct (server, time) with their count and peak;
    session starts come from the previous distinct high time, and each time
    takes the latest start at or before it.
    """
    cpu = _timed(spark, data_dir, "cpu_landed", base_date).select(
        "server_id", "event_time", F.col("cpu_pct").cast("double").alias("cpu_pct")
    ).where(F.col("cpu_pct").isNotNull() & (F.col("cpu_pct") > F.lit(CPU_MEM_RULE.first_limit)))
    times = cpu.groupBy("server_id", "event_time").agg(F.count(F.lit(1)).alias("n"), F.max("cpu_pct").alias("peak"))
    prev = with_previous(times, ["server_id"], "event_time", "prev")
    gap = (F.unix_micros("event_time") - F.unix_micros("prev")) / F.lit(1e6)
    flagged = prev.withColumn("start", F.when(F.col("prev").isNull() | (gap > gap_s), F.col("event_time")))
    sessions = carry_forward_max(flagged, ["server_id"], "event_time", "start", "session_start")
    return sessions.groupBy("server_id", "session_start").agg(
        F.max("event_time").alias("session_end"), F.sum("n").alias("samples"), F.max("peak").alias("peak_cpu")
    )


def asof_join_cpu_disk(spark: SparkSession, data_dir: str, base_date: str = DEFAULT_BASE_DATE,
                       tolerance_s: int = 5) -> DataFrame:
    """Each CPU sample with the latest disk sample of its server at most ``tolerance_s`` earlier.

    A sorted merge, not a pairing: distinct CPU and disk sample times of a
    server are put in one time order (disk before CPU at equal times) and
    each CPU time carries forward the latest disk time seen so far, using
    range slices so a hot server is split over many tasks.  The answer only
    depends on (server, time), so it is joined back to every CPU row.
    """
    cpu = _timed(spark, data_dir, "cpu_landed", base_date).select(
        "server_id", "event_time", F.col("cpu_pct").cast("double").alias("cpu_pct")
    )
    disk = _timed(spark, data_dir, "disk_landed", base_date).groupBy("server_id", "event_time").agg(
        F.max("disk_io").alias("disk_io")
    )
    order = F.unix_micros("event_time") * 2
    events = disk.select("server_id", "event_time", order.alias("_o"), F.col("event_time").alias("_disk")).unionByName(
        cpu.select("server_id", "event_time").distinct().select(
            "server_id", "event_time", (order + 1).alias("_o"), F.lit(None).cast("timestamp").alias("_disk")
        )
    )
    carried = carry_forward_max(events, ["server_id"], "_o", "_disk", "disk_time")
    found = carried.where(F.col("_o") % 2 == 1).select(
        "server_id", "event_time",
        F.when(F.col("disk_time") >= F.col("event_time") - F.expr(f"INTERVAL {tolerance_s} SECONDS"),
               F.col("disk_time")).alias("disk_time"),
    )
    best = found.join(disk.select("server_id", F.col("event_time").alias("disk_time"), "disk_io"),
                      ["server_id", "disk_time"], "left")
    return cpu.join(best, ["server_id", "event_time"], "left").select(
        "server_id", "event_time", "cpu_pct", "disk_time", "disk_io"
    )


def ewma_cpu_per_server(spark: SparkSession, data_dir: str, base_date: str = DEFAULT_BASE_DATE,
                        alpha: float = 0.2) -> DataFrame:
    """EWMA of CPU per server, sample by sample (time order, ties by value, NaN last)."""
    cpu = _cpu_values(spark, data_dir, base_date, drop_nan=False)
    return ewma(cpu, ["server_id"], ["event_time", "cpu_pct"], "cpu_pct", alpha, "ewma").select(
        "server_id", "event_time", "cpu_pct", "ewma"
    )


def cpu_forecast_next_minute(spark: SparkSession, data_dir: str, base_date: str = DEFAULT_BASE_DATE,
                             history: int = 10, min_minutes: int = 3) -> DataFrame:
    """Least-squares forecast of each server's mean CPU for the minute after its last one.

    The line runs through the server's last ``history`` per-minute means;
    servers with fewer than ``min_minutes`` minutes are left out.
    """
    cpu = _cpu_values(spark, data_dir, base_date)
    minutes = cpu.groupBy("server_id", F.date_trunc("minute", "event_time").alias("minute")).agg(
        F.avg("cpu_pct").alias("y")
    )
    recent = minutes.withColumn(
        "_r", F.row_number().over(Window.partitionBy("server_id").orderBy(F.col("minute").desc()))
    ).where(F.col("_r") <= history)
    last = recent.groupBy("server_id").agg(F.max("minute").alias("last_minute"), F.count(F.lit(1)).alias("k"))
    pts = recent.join(last, ["server_id"]).withColumn(
        "x", (F.unix_micros("minute") - F.unix_micros("last_minute")) / F.lit(60.0 * US)
    )
    fit = pts.groupBy("server_id", "last_minute", "k").agg(
        F.sum("x").alias("sx"), F.sum("y").alias("sy"), F.sum(F.col("x") * F.col("x")).alias("sxx"),
        F.sum(F.col("x") * F.col("y")).alias("sxy"),
    ).where(F.col("k") >= min_minutes)
    k = F.col("k").cast("double")
    slope = (k * F.col("sxy") - F.col("sx") * F.col("sy")) / (k * F.col("sxx") - F.col("sx") * F.col("sx"))
    intercept = (F.col("sy") - slope * F.col("sx")) / k
    return fit.select(
        "server_id",
        "last_minute",
        (F.col("last_minute") + F.expr("INTERVAL 1 MINUTE")).alias("forecast_minute"),
        (intercept + slope * F.lit(1.0)).alias("forecast"),
    )
