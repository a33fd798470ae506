"""Operators against brute-force versions on small built rows (with hot keys and ties)."""

from __future__ import annotations

import random
from datetime import datetime, timedelta
from fleetwatch.operators.ranking import nearest_rank_percentiles, ranked_within


def _values(n=3000, seed=5):
    rng = random.Random(seed)
    rows = []
    for i in range(n):
        g = "hot" if rng.random() < 0.6 else f"g{rng.randrange(7)}"
        rows.append((g, float(rng.randrange(50)) if rng.random() > 0.02 else float("nan")))
    return rows


def test_ranked_within_and_percentiles(spark):
    rows = _values()
    df = spark.createDataFrame(rows, "g string, v double")
    ranks = ranked_within(df, ["g"], "v", partitions=16).collect()
    per = {}
    for r in ranks:
        per.setdefault(r["g"], []).append((r["rank"], r["v"]))
    for g, lst in per.items():
        lst.sort()
        assert [k for k, _ in lst] == list(range(1, len(lst) + 1))
        vals = [v for _, v in lst]
        finite = [v for v in vals if v == v]
        assert finite == sorted(finite) and all(v != v for v in vals[len(finite):])
    pct = {r["g"]: r for r in nearest_rank_percentiles(df, ["g"], "v", {"p50": (50, 100), "p95": (95, 100)}).collect()}
    for g, lst in per.items():
        vals = sorted((v for _, v in lst), key=lambda x: (x != x, x))
        n = len(vals)
        for name, num in (("p50", 50), ("p95", 95)):
            want = vals[max(1, -(-num * n // 100)) - 1]
            got = pct[g][name]
            assert (got != got and want != want) or got == want


def _times(n=2000, seed=9):
    rng = random.Random(seed)
    base = datetime(2026, 3, 9, 10, 0, 0)
    return [("hot" if rng.random() < 0.7 else "cold", base + timedelta(seconds=rng.randrange(3000)),
             float(rng.randrange(100))) for _ in range(n)]
