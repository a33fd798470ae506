"""Licence signatures, against a plain search for phrases and on notices with known licences."""

from __future__ import annotations

import random
import re

from fleetwatch.llm.licenses import PHRASES, compiled, find_licenses, license_summary, scan, suppressed
from fleetwatch.llm.queries import document_licenses
from fleetwatch.llm.tables import read_table


def expected(text: str | None) -> tuple:
    """Words, phrase places, first and last place, and phrase labels of a text."""
    lower = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower)
    places = [(k, label) for phrase, label in PHRASES.items() for k in range(len(words))
              if words[k:k + len(phrase.split())] == phrase.split()]
    starts = [k for k, _ in places]
    return (len(words), len(places), min(starts, default=None), max(starts, default=None), ",".join(sorted({x for _, x in places})))


def check(found, texts: dict) -> None:
    rows = {r.doc_id: r for r in found.collect()}
    assert {k: tuple(r[:6])[1:] for k, r in rows.items()} == {k: expected(t) for k, t in texts.items()}
    for r in rows.values():
        assert set(filter(None, r.base_labels.split(","))) <= set(r.labels.split(","))
        assert r.labels == ",".join(sorted(set(r.labels.split(",")))) and (0 < r.score <= 1 if r.labels else r.score == 0)


def test_stored_documents(spark, sf001):
    texts = {r.doc_id: r.text for r in read_table(spark, sf001, "documents").collect()}
    check(document_licenses(spark, sf001), texts)


def test_odd_texts(spark):
    rng = random.Random(2)
    parts = ["gnu", "General", "PUBLIC", "license", "apache", "cc", "by", "-", "\n", "mit", "é", "cc by", "licence", "3", "\x7f", "_"]
    texts = {k: "".join(rng.choice(parts) + rng.choice([" ", "", ", "]) for _ in range(rng.randint(0, 60))) for k in range(400)}
    texts |= {-1: None, -2: "", -3: "mit license " * 60_000, -4: "x" * 1_000_000 + " cc by", -5: "CC-BY", -6: "MIT License"}
    docs = spark.createDataFrame([(k, t, "own", 1) for k, t in texts.items()], "doc_id long, text string, licenses string, license_words int")
    check(license_summary(find_licenses(docs)), texts)
    assert find_licenses(docs.limit(0)).collect() == []


def test_notices_name_their_licence():
    rules = compiled()
    for notice, labels in {
        "SPDX-License-Identifier: GPL-3.0-or-later": {"gpl-3.0-or-later"},
        "Licensed under the Apache License, Version 2.0.": {"apache-2.0"},
        "This work is licensed under the GNU General Public License, version 3.": {"gpl-3.0"},
        "Licensed under CC BY-NC 4.0.": {"cc-by-nc-4.0"},
        "Released under the MIT License.": {"mit"},
        "GNU Lesser General Public License v2.1": {"lgpl-2.1"},
        "Redistribution and use in source and binary forms, with or without modification, are permitted": {"bsd"},
        "https://creativecommons.org/licenses/by-sa/4.0/": {"cc-by-sa"},
        "The committee admitted an apache helicopter by common consent.": set(),
    }.items():
        assert {d["label"] for d in scan(notice.lower().encode(), rules) if not d["suppressed"]} == labels, notice


def test_every_rule_can_match_and_needs_its_keyword():
    rules = compiled()
    assert len(rules) > 250
    for rule in rules:
        assert rule.keyword in rule.pattern.pattern, rule


def test_suppression_equals_comparing_all_pairs():
    rng = random.Random(4)
    for _ in range(300):
        found = [(a := rng.randint(0, 8), a + rng.randint(0, 5), rng.randint(1, 3), k) for k in range(rng.randint(0, 12))]
        strength = [(w, b - a, -k) for a, b, w, k in found]
        assert suppressed(found) == {k for k, (a, b, _, _) in enumerate(found) for j, (c, d, _, _) in enumerate(found)
                                     if c <= a and b <= d and strength[j] > strength[k]}
