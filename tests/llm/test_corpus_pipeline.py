"""Stages of the corpus pipeline on rows that are delivered more than once or have no id."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F

import corpus_pipeline

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


def prose(rng, words):
    return " ".join("".join(rng.choices("abcdefghij", k=rng.randrange(2, 9))) for _ in range(words))


def table(spark, texts):
    return spark.createDataFrame([(i, t, "en", "src1", len(t)) for i, t in texts], SCHEMA)


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    path = str(tmp_path_factory.mktemp("corpus"))
    leak = prose(random.Random(1), 30)
    spark.createDataFrame([(1, leak)], "item_id long, text string").write.parquet(f"{path}/benchmark.parquet")
    return path, leak


def test_repeated_rows_stay_once(spark, folder):
    rng = random.Random(7)
    first, second, third = (prose(rng, 80) for _ in range(3))
    docs = table(spark, [(1, first), (1, first), (2, second), (3, first), (4, third), (4, second + " more")])
    left = corpus_pipeline.drop_near_duplicates(spark, docs, folder[0])
    assert sorted((r.doc_id, r.text) for r in left.collect()) == [(1, first), (2, second), (4, third)]


def test_repeated_rows_are_cut_and_mixed_whole(spark, folder):
    rng = random.Random(8)
    rows = [(1, prose(rng, 80))] * 2 + [(2, prose(rng, 80))]
    for stage in (corpus_pipeline.cut_repeated_text, corpus_pipeline.mix_to_weights):
        assert sorted((r.doc_id, r.text) for r in stage(spark, table(spark, rows), folder[0]).collect()) == sorted(rows)


def test_every_stage_leaves_other_columns_alone(spark, folder):
    rng = random.Random(10)
    names = ["key", "epoch", "kept", "spans", "n_bytes", "component_id", "score", "domain", "id"]
    docs = table(spark, [(k, prose(rng, 80)) for k in range(3)])
    for k, name in enumerate(names):
        docs = docs.withColumn(name, F.lit(f"own {k}"))
    for name, stage in corpus_pipeline.STAGES:
        left = stage(spark, docs, folder[0])
        own = [c for c in docs.columns if not (c == "epoch" and name == "source mix")]
        assert sorted(map(tuple, left.select(*own).collect())) == sorted(map(tuple, docs.select(*own).collect())), name
        assert stage(spark, docs.limit(0), folder[0]).count() == 0


def test_every_stage_keeps_documents_without_id(spark, folder):
    path, leak = folder
    rng = random.Random(9)
    rows = [(None, prose(rng, 80)), (None, prose(rng, 90)), (5, prose(rng, 80))]
    for name, stage in corpus_pipeline.STAGES:
        got = stage(spark, table(spark, rows).coalesce(1), path).collect()
        assert sorted(r.text for r in got) == sorted(t for _, t in rows), name
        assert sum(r.doc_id is None for r in got) == 2, name
    extra = table(spark, [*rows, (None, rows[2][1]), (None, rows[0][1] + " more")])
    assert corpus_pipeline.drop_near_duplicates(spark, extra, path).count() == 3
    leaky = table(spark, [*rows, (None, "so " + leak)])
    assert sorted(r.text for r in corpus_pipeline.drop_benchmark_leaks(spark, leaky, path).collect()) == sorted(t for _, t in rows)
