"""Near-duplicate groups against a brute-force comparison of all pairs."""

from __future__ import annotations

import random
import re

import numpy as np

from fleetwatch.llm.near_duplicates import near_duplicate_groups, superminhash

SCHEMA = "doc_id long, text string, first string, root long"


def brute_force(rows):
    sets = {}
    for i, text, *_ in rows:
        found = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        sets[i] = {tuple(found[k:k + 5]) for k in range(max(1, len(found) - 4))} if found else set()
    root = {i: i for i in sets}

    def top(i):
        while root[i] != i:
            i = root[i]
        return i

    ids = sorted(sets)
    for a in ids:
        for b in ids:
            if a < b and sets[a] and sets[b] and 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b]):
                x, y = sorted((top(a), top(b)))
                root[y] = x
    return {i: (len(sets[i]), top(i)) for i in ids}


def test_groups_equal_brute_force(spark):
    rng = random.Random(5)
    word = lambda: "".join(rng.choice("abcdefgh") for _ in range(4))
    rows = [(1, None), (2, ""), (3, " \n "), (4, "one two"), (5, "One  two"), (6, "two one"), (7, "a b c d e"),
            (8, "é ß x y z w"), (9, "É ß x y z w")]
    base = [word() for _ in range(90)]
    for i in range(60):  # copies with zero to nine changed words: some are alike only through others
        text = list(base)
        for _ in range(i % 10):
            text[rng.randrange(90)] = word()
        rows.append((100 - i if i % 2 else 200 + i, " ".join(text)))
    rows += [(300 + i, " ".join(base[:40]) + " " + " ".join(word() for _ in range(30 + i))) for i in range(10)]
    rows += [(400, " ".join(word() for _ in range(30_000))), (401, " ".join(base).upper())]
    rows = [(i, t, "clash", 7) for i, t in rows]
    got = near_duplicate_groups(spark.createDataFrame(rows, SCHEMA)).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in got} == brute_force(rows)
    assert len(got) == len(rows)


def test_empty_table(spark):
    assert near_duplicate_groups(spark.createDataFrame([], SCHEMA)).count() == 0


def test_signature_estimates_similarity():
    rng = np.random.default_rng(3)
    estimates = []
    for _ in range(60):
        pool = rng.integers(0, 2**63, 120, dtype=np.uint64)
        a, b = superminhash(pool[:100], 128), superminhash(pool[20:], 128)
        estimates.append((a == b).mean())
    assert abs(np.mean(estimates) - 80 / 120) < 0.02
    assert np.array_equal(superminhash(pool, 128), np.minimum(superminhash(pool[:50], 128), superminhash(pool[50:], 128)))
