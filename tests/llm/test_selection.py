"""Quality rules, benchmark leaks, source mixing and components against plain Python."""

from __future__ import annotations

import random
import re
from collections import Counter, defaultdict

from fleetwatch.llm.components import components
from fleetwatch.llm.decontaminate import contaminated
from fleetwatch.llm.mixing import mix_sources, share_budget
from fleetwatch.llm.quality_rules import judge_quality, usual_ranges

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def prose(rng, words):
    return " ".join("".join(rng.choices("abcdefgh", k=rng.randrange(2, 8))) for _ in range(words))


def counts(text):
    words = WORD.findall(text or "")
    lines = [x for x in (text or "").split("\n") if WORD.search(x)]
    runs = Counter(zip(words, words[1:], words[2:]))
    again = {k + j for k in range(len(words) - 2) if runs[tuple(words[k:k + 3])] > 1 for j in range(3)}
    return (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text or "")), len(lines) - len(set(lines)), len(again))


def test_quality_counts_and_adaptive_ranges(spark):
    rng = random.Random(1)
    rows = [(i, prose(rng, rng.randrange(60, 200)), "en", f"s{i % 2}") for i in range(300)]
    rows += [(400 + i, prose(rng, 100).replace(" ", "### "), "en", "s0") for i in range(20)]
    rows += [(500, None, "en", "s0"), (501, "", None, None), (502, "a b c a b c a b", "en", "s1"), (503, "é\u00a0ß x\n\n x\n x", "en", "s1"),
             (504, "one two three\n" * 40, "en", None), (505, prose(rng, 90), None, None), (506, prose(rng, 50_000), "en", "s1")]
    docs = spark.createDataFrame([(*r, 1) for r in rows], "doc_id long, text string, lang string, source string, n_words int")
    got = {r.doc_id: r for r in judge_quality(docs).collect()}
    assert len(got) == len(rows)
    for i, text, *_ in rows:
        want = counts(text)
        assert tuple(got[i][1:6]) == want
        assert got[i].base_failed == (want[0] < 50 or 100 * want[4] > 50 * want[0])
        assert not (got[i].base_failed and got[i].kept)
    assert all(got[i].kept for i in range(300)) and got[505].kept and got[506].kept
    assert not any(got[400 + i].kept for i in range(20))
    assert judge_quality(docs.limit(0)).count() == 0


def test_leaks_equal_brute_force(spark):
    rng = random.Random(8)
    items = [(i, prose(rng, n)) for i, n in enumerate([5, 9, 20, 40, 70, 120, 3])] + [(90, None), (91, " "), (2, prose(rng, 30))]
    docs = [(i, prose(rng, rng.randrange(4, 300))) for i in range(40)] + [(100, None), (101, ""), (102, items[6][1].upper())]
    for i in range(60):
        words = items[i % 7][1].split()
        for _ in range(i % 4):
            words[rng.randrange(len(words))] = "changed"
        docs.append((200 + i, prose(rng, rng.randrange(400)) + " \n" + " ".join(words) + "\t" + prose(rng, 20)))
    docs.append((300, prose(rng, 40_000) + " " + items[3][1]))

    def shingles(words, size):
        return {tuple(words[k:k + size]) for k in range(len(words) - size + 1)}

    split = {text: WORD.findall((text or "").lower()) for _, text in items + docs}
    want = set()
    for i, item in items:
        size = min(5, len(split[item]))
        own = shingles(split[item], size) if size else set()
        want |= {(d, i) for d, text in docs if own and len(own & shingles(split[text], size)) >= 0.75 * len(own)}
    got = contaminated(spark.createDataFrame([(*d, 5) for d in docs], "doc_id long, text string, shingle int"),
                       spark.createDataFrame(items, "item_id long, text string")).collect()
    assert {(r.doc_id, r.item_id) for r in got} == want and len(got) == len(want)
    assert {(300, 3), (102, 6), (220, 6)} <= want  # item 6 has three words
    none = spark.createDataFrame([], "doc_id long, text string")
    assert contaminated(none, spark.createDataFrame(items, "item_id long, text string")).count() == 0
    assert contaminated(spark.createDataFrame(docs * 2, "doc_id long, text string"), none.withColumnRenamed("doc_id", "item_id")).count() == 0


def test_mix_follows_weights_and_passes_shortages_on(spark):
    rng = random.Random(3)
    rows = []
    for domain, lang, n in [("web", "en", 3000), ("web", "de", 600), ("books", "en", 40), ("books", "de", 800), (None, None, 10)]:
        rows += [(len(rows) + k, "w " * rng.randrange(1, 20), domain, lang) for k in range(n)]
    docs = spark.createDataFrame([*rows, (-1, None, "web", "en"), (-2, "", "web", "en")], "doc_id long, text string, domain string, lang string")
    weights = {("web",): 1.0, ("books",): 1.0, ("unknown",): 0.0}
    chosen = mix_sources(docs, ["domain", "lang"], weights, tokens=20_000, max_epochs=2).collect()
    tokens, supply = defaultdict(int), defaultdict(int)
    for r in chosen:
        tokens[r.domain, r.lang] += r.n_tokens
    for _, text, domain, lang in rows:
        supply[domain, lang] += text.count("w")
    assert tokens["books", "en"] == 2 * supply["books", "en"]  # exhausted: its sibling takes the rest
    near = lambda got, want: abs(got - want) <= 20
    assert near(tokens["books", "de"], 10_000 - tokens["books", "en"])
    assert near(tokens["web", "en"], 5_000) and near(tokens["web", "de"], 5_000)
    assert set(tokens) == {("web", "en"), ("web", "de"), ("books", "en"), ("books", "de")}
    uses = Counter((r.doc_id, r.epoch) for r in chosen)
    assert max(uses.values()) == 1 and {e for _, e in uses} == {1, 2}
    again = mix_sources(docs.repartition(7), ["domain", "lang"], weights, tokens=20_000, max_epochs=2).collect()
    assert {(r.doc_id, r.epoch) for r in again} == set(uses)
    assert mix_sources(docs.limit(0), ["domain", "lang"], weights).count() == 0


def test_budget_is_shared_under_any_weights(spark):
    nodes = spark.createDataFrame([("a", 1.0, 5.0, 100.0), ("b", 1e-20, 50.0, 100.0), ("c", 1e-20, 500.0, 100.0), ("d", 0.0, 9.0, 100.0)],
                                  "name string, weight double, supply double, parent_budget double")
    got = {r.name: r.budget for r in share_budget(nodes, []).collect()}
    assert got == {"a": 5.0, "b": 47.5, "c": 47.5}


def test_quality_thresholds_are_the_same_in_every_run(spark):
    rng = random.Random(5)
    rows = [(rng.choice(["en", None]), f"s{k % 3}", rng.random() / 9, 4 + rng.random(), 0.0) for k in range(3000)]
    measured = spark.createDataFrame(rows, "lang string, source string, symbols_per_word double, chars_per_word double, dup_line_share double")
    first, again = (sorted(usual_ranges(m).collect(), key=str) for m in (measured, measured.repartition(13)))
    assert first == again and len(first) == 6
    for r in first:
        values = sorted(x[3] for x in rows if x[:2] == (r.g_lang, r.g_source))
        low, high = values[len(values) // 4], values[3 * len(values) // 4]
        assert abs(r.chars_per_word_max - (high + 3 * (high - low))) < 0.5 and abs(r.dup_line_share_min + 0.45) < 1e-9


def test_components_of_chains_and_stars(spark):
    chain = [(i, i + 1) for i in range(40)]
    star = [(100, i) for i in range(101, 160)]
    got = components(spark.createDataFrame(chain + star + [(7, 7), (300, 299)], "a long, b long")).collect()
    assert {r.id: r.root for r in got} == {i: 0 for i in range(1, 41)} | {i: 100 for i in range(101, 160)} | {300: 299}
