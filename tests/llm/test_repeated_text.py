"""Removal of repeated strings against a brute-force table of all strings."""

from __future__ import annotations

import random

import numpy as np
import pytest

from fleetwatch.llm import repeated_text, suffix_merge
from fleetwatch.llm.repeated_text import SPAN, remove_repeats


def brute_force(texts):
    first, cut = {}, {}
    for i, text in sorted(texts.items()):
        data = (text or "").encode()
        gone = np.zeros(len(data), dtype=bool)
        for p in range(len(data) - SPAN + 1):
            if first.setdefault(data[p:p + SPAN], (i, p)) != (i, p):
                gone[p:p + SPAN] = True
        cut[i] = (len(data), int(gone.sum()), bytes(np.frombuffer(data, np.uint8)[~gone]))
    return cut


def test_cut_equals_brute_force(spark):
    rng = random.Random(11)
    word = lambda: "".join(rng.choice("abcdeéß") for _ in range(rng.randrange(1, 8)))
    prose = lambda n: " ".join(word() for _ in range(n))
    passage, base = prose(60), prose(200).split(" ")
    texts = {1: None, 2: "", 3: "short", 4: "x" * 350, 5: "ab" * 300, 6: prose(9000), 7: passage, 8: passage}
    for i in range(10, 40):
        edited = [word() if rng.random() < 0.02 else w for w in base]
        texts[i] = " ".join(edited)
    for i in range(40, 60):
        texts[i] = prose(rng.randrange(40)) + passage[: rng.randrange(90, len(passage))] + prose(rng.randrange(40))
    texts[70] = texts[6][5000:5099] + "!" + texts[6][7000:7100] + texts[5]
    rows = [(i, t, "clash", 0) for i, t in texts.items()]
    rng.shuffle(rows)
    got = remove_repeats(spark.createDataFrame(rows, "doc_id long, text string, id string, place int")).collect()
    want = brute_force(texts)
    assert len(got) == len(want)
    for r in got:
        removed = sum(s.end - s.start for s in r.spans)
        assert (r.n_bytes, removed, bytes(r.kept)) == want[r.doc_id], r.doc_id


@pytest.mark.parametrize("crowd", [0, 3])
def test_crowded_anchors_equal_brute_force(spark, monkeypatch, crowd):
    monkeypatch.setattr(repeated_text, "CROWD", crowd)
    rng = random.Random(crowd)
    prose = lambda n: "".join(rng.choice("abcdef é") for _ in range(n))
    passage = prose(260)
    texts = {i: prose(rng.randrange(120)) + passage[rng.randrange(40):rng.randrange(150, 260)] + prose(rng.randrange(120))
             for i in range(60)}
    texts |= {60: "=" * 3000 + passage, 61: "=" * 700, 62: "-+" * 900 + "=" * 150, 63: passage + "\n" + passage}
    got = remove_repeats(spark.createDataFrame(list(texts.items()), "doc_id long, text string")).collect()
    want = brute_force(texts)
    assert {r.doc_id: (r.n_bytes, sum(s.end - s.start for s in r.spans), bytes(r.kept)) for r in got} == want


@pytest.mark.parametrize("crowd", [0, 1000])
def test_repeated_rows_are_one_document(spark, monkeypatch, crowd):
    monkeypatch.setattr(repeated_text, "CROWD", crowd)
    rng = random.Random(3)
    prose = lambda n: "".join(rng.choice("abcdef é") for _ in range(n))
    passage, other = prose(300), prose(250)
    texts = {1: prose(400) + passage, 2: passage[20:280] + prose(90), 3: "=" * 2000 + prose(200), 4: prose(150)}
    rows = [*texts.items(), *texts.items(), (4, other), (4, other)]  # one id with two texts
    got = remove_repeats(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    want = brute_force(texts | {5: other})
    kept = [(min(r.doc_id, 4), r.n_bytes, bytes(r.kept)) for r in got]
    assert sorted(kept) == sorted(2 * [(min(i, 4), size, left) for i, (size, _, left) in want.items()])


def test_texts_without_id_come_last(spark):
    rng = random.Random(4)
    prose = lambda n: "".join(rng.choice("abcdef é") for _ in range(n))
    passage, alone = prose(200), prose(300)
    rows = [(None, passage + "!"), (None, alone), (None, None), (7, passage)]
    got = remove_repeats(spark.createDataFrame(rows, "doc_id long, text string").coalesce(1)).collect()
    assert {(r.doc_id, bytes(r.kept).decode()) for r in got} == {(None, "!"), (None, alone), (None, ""), (7, passage)}
    assert len(got) == 4


def test_periodic_text_sends_few_contexts(spark):
    table = repeated_text.context_table(spark.createDataFrame([(1, "=" * 50_000), (2, "ab" * 25_000)], "id long, text string"))
    assert table.count() < 200


def test_empty_table(spark):
    assert remove_repeats(spark.createDataFrame([], "doc_id long, text string")).count() == 0


def test_long_text_is_cut_into_segments(monkeypatch):
    monkeypatch.setattr(repeated_text, "SEGMENT", 512)
    data = np.frombuffer(("abcdefgh" * 30 + "q" * 200).encode(), np.uint8)
    _, _, first, count, _ = repeated_text.anchors(data, np.array([0, 200, len(data)]))
    covered = np.concatenate([np.arange(f, f + c) for f, c in zip(first, count, strict=True)])
    assert sorted(covered) == [*range(101), *range(200, len(data) - SPAN + 1)]


@pytest.mark.parametrize("span", [4, 6, 9])
def test_merge_finds_every_repeated_interval(monkeypatch, span):
    monkeypatch.setattr(suffix_merge, "SHARD", 32)
    rng = np.random.default_rng(span)
    sizes = rng.integers(span, 50, 25)
    data, starts = rng.integers(0, 3, sizes.sum()).astype(np.uint8), np.cumsum(sizes) - sizes
    merged, interval = suffix_merge.merge_shards(data, starts, span)
    assert sorted(merged) == list(range(len(data)))
    ring = lambda p: (lambda s, n: bytes(data[s + (p - s + np.arange(span)) % n]))(
        *(lambda k: (starts[k], sizes[k]))(np.searchsorted(starts, p, "right") - 1))
    read = [ring(p) for p in merged]
    assert read == sorted(read)
    assert [a == b for a, b in zip(read, read[1:])] == list(np.diff(interval) == 0)
