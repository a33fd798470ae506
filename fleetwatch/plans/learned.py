"""Learned jobs: server behaviour profiles, anomaly scores and an incident risk model.

* k-means profiles of servers from their mean CPU, memory, inbound network
  and disk I/O, refined to an exact Lloyd fixed point.
* Isolation-forest anomaly scores of server minutes over the four metrics.
* A logistic-regression model of which report windows overlap an incident.

Features are built with Spark aggregations; only model parameters (k
centroids, a forest of small trees) ever reach the driver.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetwatch.config import DEFAULT_BASE_DATE
from fleetwatch.plans.series import per_minute_rollup
from fleetwatch.session import ship_code, use_utc
from fleetwatch.sources.tables import read_table

PROFILE_FEATURES = ("cpu_pct", "mem_pct", "net_in", "disk_io")
PROFILE_TABLES = {"cpu_pct": "cpu_landed", "mem_pct": "mem_landed", "net_in": "net_landed", "disk_io": "disk_landed"}


def server_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per server: means of non-null, non-NaN cpu_pct, mem_pct, net_in and disk_io."""
    use_utc(spark)
    feats = None
    for m, table in PROFILE_TABLES.items():
        df = read_table(spark, data_dir, table).where(F.col("server_id").isNotNull())
        v = F.col(m).cast("double")
        mean = df.where(v.isNotNull() & ~F.isnan(v)).groupBy("server_id").agg(F.avg(v).alias(m))
        feats = mean if feats is None else feats.join(mean, ["server_id"])
    return feats


def _standardized(feats: DataFrame) -> DataFrame:
    stats = feats.agg(*[F.avg(m).alias(f"{m}_mu") for m in PROFILE_FEATURES],
                      *[F.stddev_pop(m).alias(f"{m}_sd") for m in PROFILE_FEATURES])
    cols = []
    for m in PROFILE_FEATURES:
        mu = stats.select(f"{m}_mu").scalar()
        sd = stats.select(f"{m}_sd").scalar()
        cols.append(F.when(sd > 0, (F.col(m) - mu) / sd).otherwise(F.lit(0.0)).alias(m))
    return feats.select("server_id", *cols)


def _nearest(centroids: list[list[float]]) -> tuple[Column, Column]:
    """Columns: index of the nearest centroid (ties to the lower index) and the distance."""
    dists = [
        F.sqrt(sum((F.col(m) - F.lit(float(c[i]))) ** 2 for i, m in enumerate(PROFILE_FEATURES)))
        for c in centroids
    ]
    best_i = F.lit(0)
    best_d = dists[0]
    for j in range(1, len(dists)):
        better = dists[j] < best_d
        best_i = F.when(better, F.lit(j)).otherwise(best_i)
        best_d = F.when(better, dists[j]).otherwise(best_d)
    return best_i, best_d


def kmeans_server_profiles(spark: SparkSession, data_dir: str, k: int = 5, seed: int = 7,
                           max_rounds: int = 100) -> DataFrame:
    """Cluster servers into ``k`` behaviour profiles (standardised features).

    Spark ML's k-means (k-means|| start) gives the first centroids; Lloyd
    rounds then run to a fixed point where every server sits with its
    nearest centroid and every centroid is its members' mean.  An emptied
    cluster is re-seeded with the server farthest from its centroid.
    """
    from pyspark.ml.clustering import KMeans
    from pyspark.ml.feature import VectorAssembler

    from fleetwatch.session import shared_dir

    shared_dir(spark)
    feats = server_features(spark, data_dir).checkpoint(eager=True)
    points = _standardized(feats).checkpoint(eager=True)
    n = points.count()
    if n == 0:
        return spark.createDataFrame([], "server_id string, cluster int, distance double")
    k = min(k, n)
    vec = VectorAssembler(inputCols=list(PROFILE_FEATURES), outputCol="features").transform(points)
    model = KMeans(k=k, seed=seed, featuresCol="features").fit(vec)
    centroids = [list(map(float, c)) for c in model.clusterCenters()]
    while len(centroids) < k:
        centroids.append(list(centroids[-1]))
    assigned = None
    for _ in range(max_rounds):
        idx, dist = _nearest(centroids)
        assigned = points.select("server_id", *PROFILE_FEATURES, idx.alias("cluster"), dist.alias("distance"))
        means = assigned.groupBy("cluster").agg(*[F.avg(m).alias(m) for m in PROFILE_FEATURES]).collect()
        new = [list(c) for c in centroids]
        present = set()
        for row in means:
            present.add(row["cluster"])
            new[row["cluster"]] = [float(row[m]) for m in PROFILE_FEATURES]
        missing = [j for j in range(k) if j not in present]
        if missing:
            far = assigned.orderBy(F.col("distance").desc(), F.col("server_id")).limit(len(missing)).collect()
            for j, row in zip(missing, far):
                new[j] = [float(row[m]) for m in PROFILE_FEATURES]
        if new == centroids:
            break
        centroids = new
    else:
        raise RuntimeError(f"the profiles did not settle in {max_rounds} rounds")
    idx, dist = _nearest(centroids)
    return points.select("server_id", idx.cast("int").alias("cluster"), dist.alias("distance"))


# --- isolation forest -------------------------------------------------------

def _c(n: float) -> float:
    """Average path length of an unsuccessful search in a binary search tree of n points."""
    if n <= 1:
        return 0.0
    if n == 2:
        return 1.0
    return 2.0 * (math.log(n - 1) + 0.5772156649015329) - 2.0 * (n - 1) / n


def _grow(x: np.ndarray, depth: int, limit: int, rng: np.random.Generator) -> list:
    """One isolation tree as nested lists: [feature, split, left, right] or [size]."""
    if depth >= limit or len(x) <= 1:
        return [len(x)]
    lo, hi = x.min(axis=0), x.max(axis=0)
    usable = np.where(hi > lo)[0]
    if len(usable) == 0:
        return [len(x)]
    f = int(rng.choice(usable))
    s = float(rng.uniform(lo[f], hi[f]))
    left = x[:, f] < s
    return [f, s, _grow(x[left], depth + 1, limit, rng), _grow(x[~left], depth + 1, limit, rng)]


def _path(tree: list, x: np.ndarray) -> np.ndarray:
    out = np.zeros(len(x))
    stack = [(tree, np.arange(len(x)), 0)]
    while stack:
        node, rows, depth = stack.pop()
        if len(rows) == 0:
            continue
        if len(node) == 1:
            out[rows] = depth + _c(node[0])
            continue
        f, s, left, right = node
        go_left = x[rows, f] < s
        stack.append((left, rows[go_left], depth + 1))
        stack.append((right, rows[~go_left], depth + 1))
    return out


def isolation_anomaly_scores(spark: SparkSession, data_dir: str, base_date: str = DEFAULT_BASE_DATE,
                             trees: int = 100, sample_size: int = 256, seed: int = 11) -> DataFrame:
    """Anomaly score in (0, 1] of every server minute over mean CPU, memory, inbound network and disk I/O.

    An isolation forest: each tree is grown on a random sample of
    ``sample_size`` minutes (the method's own subsampling; about
    ``1.5 * trees * sample_size`` rows, chosen by a hash of server and minute,
    reach the driver), then every minute is scored in Arrow batches against the broadcast forest.  Minutes missing a
    metric are scored on the median of the others' values for it.
    """
    ship_code()
    minutes = per_minute_rollup(spark, data_dir, base_date).select(
        "server_id", "minute", "cpu_avg", "mem_avg", "net_in_avg", "disk_io_avg"
    )
    feats = ["cpu_avg", "mem_avg", "net_in_avg", "disk_io_avg"]
    clean = minutes.select("server_id", "minute", *[
        F.when(F.col(c).isNull() | F.isnan(c), F.lit(None)).otherwise(F.col(c)).alias(c) for c in feats
    ])
    medians = clean.agg(*[F.percentile_approx(c, 0.5).alias(c) for c in feats]).collect()[0]
    filled = clean.fillna({c: float(medians[c] or 0.0) for c in feats})
    n = filled.count()
    if n == 0:
        return spark.createDataFrame([], "server_id string, minute timestamp, score double")
    psi = min(sample_size, n)
    fraction = min(1.0, (trees * psi * 1.5) / n)
    drawn = F.pmod(F.xxhash64("server_id", "minute", F.lit(seed)), F.lit(1 << 40)) < int(fraction * (1 << 40))
    pool = filled.where(drawn).select(*feats).orderBy(*feats).toPandas().to_numpy(dtype=float)
    rng = np.random.default_rng(seed)
    limit = int(math.ceil(math.log2(max(psi, 2))))
    forest = []
    for _ in range(trees):
        idx = rng.choice(len(pool), size=min(psi, len(pool)), replace=False)
        forest.append(_grow(pool[idx], 0, limit, rng))
    norm = _c(psi)
    model = spark.sparkContext.broadcast(forest)

    @F.pandas_udf("double")
    def score(cpu: pd.Series, mem: pd.Series, net: pd.Series, disk: pd.Series) -> pd.Series:
        x = np.column_stack([cpu.to_numpy(float), mem.to_numpy(float), net.to_numpy(float), disk.to_numpy(float)])
        depth = np.mean([_path(t, x) for t in model.value], axis=0)
        return pd.Series(np.power(2.0, -depth / norm) if norm > 0 else np.ones(len(x)))

    return filled.select("server_id", "minute", *feats, score(*[F.col(c) for c in feats]).alias("score"))


# --- incident risk model ----------------------------------------------------

def window_features(spark: SparkSession, data_dir: str, base_date: str = DEFAULT_BASE_DATE) -> DataFrame:
    """Per server window: both reports' aggregates and whether an incident overlaps it."""
    from fleetwatch.plans.incidents import _overlaps, current_incidents
    from fleetwatch.plans.reports import landed_report

    cm = landed_report(spark, data_dir, "cpu_mem", base_date, with_times=True, every_window=True)
    nd = landed_report(spark, data_dir, "net_disk", base_date, with_times=True, every_window=True)
    rows = cm.select("server_id", "window_start", "start_time", "end_time", "avg_cpu", "avg_mem").join(
        nd.select("server_id", "start_time", "max_net_in", "max_disk_io"), ["server_id", "start_time"], "full_outer"
    )
    inc = current_incidents(read_table(spark, data_dir, "incidents")).select(
        F.col("server_id").alias("i_server"), "opened_at", "closed_at"
    )
    end = F.coalesce(F.col("r.end_time"), F.col("r.start_time") + F.expr("INTERVAL 30 SECONDS"))
    cond = (F.col("r.server_id") == F.col("i.i_server")) & _overlaps(
        F.col("r.start_time"), end, F.col("i.opened_at"), F.col("i.closed_at")
    )
    feats = ["avg_cpu", "avg_mem", "max_net_in", "max_disk_io"]
    labelled = (
        rows.alias("r").join(inc.alias("i"), cond, "left")
        .groupBy("r.server_id", "r.start_time", *[f"r.{c}" for c in feats])
        .agg((F.count("i.opened_at") > 0).cast("double").alias("label"))
    )
    return labelled.select(
        "server_id", "start_time",
        *[F.when(F.col(c).isNull() | F.isnan(c), F.lit(0.0)).otherwise(F.col(c)).alias(c) for c in feats],
        "label",
    )


def incident_risk_model(spark: SparkSession, data_dir: str, base_date: str = DEFAULT_BASE_DATE,
                        seed: int = 3):
    """Train a classifier of incident windows on every window and score them all.

    Returns ``server_id, start_time, label, risk, predicted``.  The model is a
    standardised logistic regression (Spark ML, distributed training).
    """
    df = window_features(spark, data_dir, base_date)
    return train_and_score(df, seed=seed)[1]


def train_and_score(df: DataFrame, train: DataFrame | None = None, seed: int = 3):
    """Fit the risk pipeline on ``train`` (default: all of ``df``) and score ``df``.

    Training is Spark ML (standard scaling, then logistic regression).
    Scoring is a native column expression built from the fitted means,
    deviations and coefficients, so it runs inside whole-stage code
    generation and ships no model object to executors.
    """
    from pyspark.ml import Pipeline
    from pyspark.ml.classification import LogisticRegression
    from pyspark.ml.feature import StandardScaler, VectorAssembler

    feats = ["avg_cpu", "avg_mem", "max_net_in", "max_disk_io"]
    pipe = Pipeline(stages=[
        VectorAssembler(inputCols=feats, outputCol="raw"),
        StandardScaler(inputCol="raw", outputCol="features", withMean=True, withStd=True),
        LogisticRegression(featuresCol="features", labelCol="label", maxIter=50, regParam=0.01),
    ])
    model = pipe.fit(train if train is not None else df)
    scaler, lr = model.stages[1], model.stages[2]
    margin = F.lit(float(lr.intercept))
    for i, c in enumerate(feats):
        sd = float(scaler.std[i])
        if sd > 0:
            margin = margin + F.lit(float(lr.coefficients[i])) * (F.col(c) - F.lit(float(scaler.mean[i]))) / F.lit(sd)
    risk = F.lit(1.0) / (F.lit(1.0) + F.exp(-margin))
    scored = df.select(
        "server_id", "start_time", "label", risk.alias("risk"),
        (risk > F.lit(float(lr.getThreshold()))).cast("double").alias("predicted"),
    )
    return model, scored
