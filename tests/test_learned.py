"""Learned jobs: k-means fixed point, isolation scores, and held-out accuracy of the risk model."""

from __future__ import annotations

import math

from pyspark.sql import functions as F

from fleetwatch.plans import learned


def test_kmeans_is_a_lloyd_fixed_point(spark, sf001):
    res = {r["server_id"]: r for r in learned.kmeans_server_profiles(spark, sf001).collect()}
    pts = {r["server_id"]: [r[m] for m in learned.PROFILE_FEATURES]
           for r in learned._standardized(learned.server_features(spark, sf001)).collect()}
    assert set(res) == set(pts)
    k = min(5, len(pts))
    members = {c: [s for s in pts if res[s]["cluster"] == c] for c in range(k)}
    assert all(members[c] for c in range(k))
    cent = {c: [sum(pts[s][i] for s in ms) / len(ms) for i in range(4)] for c, ms in members.items()}
    for s, p in pts.items():
        d = [math.dist(p, cent[c]) for c in range(k)]
        assert res[s]["cluster"] == min(range(k), key=lambda c: (round(d[c], 9), c))
        assert abs(res[s]["distance"] - d[res[s]["cluster"]]) < 1e-9


def test_isolation_scores_cover_every_minute(spark, sf001):
    from fleetwatch.plans.series import per_minute_rollup

    scores = learned.isolation_anomaly_scores(spark, sf001)
    assert scores.count() == per_minute_rollup(spark, sf001).count()
    lo, hi = scores.agg(F.min("score"), F.max("score")).collect()[0]
    assert 0 < lo <= hi <= 1


def test_risk_model_beats_base_rate_on_held_out_windows(spark, sf001):
    feats = learned.window_features(spark, sf001).persist()
    train, test = feats.randomSplit([0.7, 0.3], seed=1)
    _, scored = learned.train_and_score(test, train=train)
    rows = scored.collect()
    acc = sum(r["predicted"] == r["label"] for r in rows) / len(rows)
    base = max(sum(r["label"] for r in rows), len(rows) - sum(r["label"] for r in rows)) / len(rows)
    assert acc >= base
    feats.unpersist()
