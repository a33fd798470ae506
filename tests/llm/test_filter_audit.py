"""The filter audit, against SQL over the same tables and against plain Python."""

from __future__ import annotations

import random
import re

import duckdb
import pytest

from fleetwatch.llm.filter_audit import MEASURES, audit_filters, filter_failures, text_statistics
from fleetwatch.llm.queries import filter_interactions
from fleetwatch.llm.reference_sql import FILTER_AUDIT
from fleetwatch.llm.tables import read_table

DOCS = "doc_id long, text string, lang string, part string, id string"


def counts(text: str | None) -> tuple[int, ...]:
    text = text or ""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    return (len(words), len(set(words)), len(re.findall("[A-Z]", text)), len(text), len(re.findall(r"[#$%&*|]", text)))


def test_measures_of_odd_texts(spark):
    rng = random.Random(5)
    texts = [None, "", " \t\n\v\f\r", "A", "a A a", "é É  x \x1cy\x85", "word" * 50_000, "#" * 70 + " " + "#" * 70 + " " + "#" * 69 + "$",
             " ".join(rng.choice(["abcdefgh", "abcdefghi", "abcdefgh1", "\U0001F600", "x"]) for _ in range(40_000)),
             *("".join(rng.choices("aAbé \n\t#|\U0001F600 ", k=rng.randint(0, 60))) for _ in range(500))]
    docs = spark.createDataFrame(list(enumerate(texts)), "k long, text string")
    found = {r.k: tuple(r[m] for m in MEASURES) for r in text_statistics(docs).collect()}
    assert found == {k: counts(t) for k, t in enumerate(texts)}


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_report_equals_sql(spark, sf001, folder):
    path = sf001.replace("sf0.01", folder)
    duck = duckdb.connect()
    for name in ("documents", "labels"):
        duck.execute(f"CREATE VIEW {name} AS FROM '{path}/{name}.parquet'")
    found = filter_interactions(spark, path)
    assert sorted(map(tuple, found.collect())) == sorted(duck.execute(FILTER_AUDIT).fetchall())


def test_copies_missing_values_and_clashing_columns(spark):
    # Texts made up for this test.
    docs = spark.createDataFrame([
        (5, "Same text", "en", "p", "i"), (3, "Same text", None, "p", "i"), (3, "Same text", None, "p", "i"),
        (None, "Same text", "en", "p", "i"), (None, "Alone", "en", "p", "i"), (9, None, "", "p", "i"), (10, "", "", "p", "i")], DOCS)
    failed = sorted((r.id, r.first_id, r.part) for r in filter_failures(docs).collect())
    top = (1 << 63) - 1
    assert failed == [(3, 3, ""), (3, 3, ""), (5, 3, "en"), (9, 9, ""), (10, 9, ""), (top, 3, "en"), (top, top, "en")]
    labels = spark.createDataFrame([(5, 1, None), (5, 0, 1)], "doc_id long, quality int, toxic int")
    report = audit_filters(docs, labels).where("filter_order = 'EABCD'").orderBy("part", "step").collect()
    assert [(r.part, r.kept, r.removed, r.good_lost, r.toxic_lost) for r in report[5:7]] == [("en", 1, 2, 1, 1), ("en", 0, 1, 0, 0)]


def test_empty_tables(spark, sf001):
    docs, labels = (read_table(spark, sf001, t).limit(0) for t in ("documents", "labels"))
    assert audit_filters(docs, labels).collect() == []
