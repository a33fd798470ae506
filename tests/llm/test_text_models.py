"""Language identification and quality grades on small invented corpora."""

from __future__ import annotations

import random

from pyspark.sql import functions as F

from fleetwatch.llm.grading import grade_documents, learn_grades
from fleetwatch.llm.language import UNKNOWN, identify_language, learn_languages

SYLLABLES = {"xa": "ka lo mi ne tu ra", "yb": "sch ung ver ein heit ü", "zc": "eau oi é ment tre ç"}


def prose(rng, lang, words):
    return " ".join("".join(rng.choices(SYLLABLES[lang].split(), k=rng.randrange(1, 4))) for _ in range(words))


def test_held_out_languages(spark):
    rng = random.Random(2)
    rows = [(i, prose(rng, lang, rng.randrange(3, 60)), lang) for i, lang in enumerate(["xa", "yb", "zc"] * 60)]
    docs = spark.createDataFrame(rows + [(900, None, "xa"), (901, "kalo", None)], "id long, text string, lang string")
    model = learn_languages(docs.where("id % 4 <> 2"))
    odd = [(1000, None), (1001, ""), (1002, "12 34 !?"), (1003, prose(rng, "yb", 400_000)), (1004, "漢字")]
    asked = docs.where("id % 4 = 2").select("id", "text").unionByName(spark.createDataFrame(odd, "id long, text string"))
    got = {r.id: r for r in identify_language(asked.withColumn("score", F.lit("clash")), model).drop("text").collect()}
    held_out = [(i, lang) for i, _, lang in rows if i % 4 == 2]
    assert sum(got[i].lang_pred == lang for i, lang in held_out) >= 0.98 * len(held_out)
    assert all(got[i].lang_pred == UNKNOWN and got[i].score == 0 for i in (1000, 1001, 1002))
    assert got[1003].lang_pred == "yb" and got[1004].lang_pred in SYLLABLES
    assert all(0 <= r.score <= 1 for r in got.values())


def test_rare_language_is_learned_beside_a_large_one(spark):
    rng = random.Random(3)
    rare = lambda: " ".join("".join(rng.choices("абвгдежз", k=rng.randrange(2, 7))) for _ in range(20))
    rows = [(i, prose(rng, "xa", 20), "xa") for i in range(4000)] + [(9000 + i, rare(), "ru") for i in range(6)]
    model = learn_languages(spark.createDataFrame(rows, "id long, text string, lang string"), documents=100)
    assert model.languages == ["ru", "xa"]
    asked = [(i, rare() if i % 2 else prose(rng, "xa", 20)) for i in range(100)]
    got = identify_language(spark.createDataFrame(asked, "id long, text string"), model).collect()
    assert all(r.lang_pred == ("ru" if r.id % 2 else "xa") and r.score > 0.52 for r in got)


def test_nothing_to_learn_languages_from(spark):
    none = spark.createDataFrame([(1, "a", None)], "id long, text string, lang string")
    model = learn_languages(none)
    assert model is None
    assert [r.lang_pred for r in identify_language(none, model).collect()] == [UNKNOWN]


def test_held_out_grades(spark):
    rng = random.Random(4)
    rows = []
    for i in range(1200):
        words, grade = prose(rng, "xa", rng.randrange(40, 200)).split(), i % 3
        if grade == 0:  # made-up insults
            words[rng.randrange(len(words))] = rng.choice(["grobian", "lump"])
        if grade == 1:
            words = [w + "###" for w in words]
        rows.append((i, " ".join(words), grade))
    docs = spark.createDataFrame(rows, "id long, text string, grade int")
    model = learn_grades(docs.drop("grade"), docs.where("id < 900").select("id", "grade"))
    asked = docs.where("id >= 900").select("id", "text", "grade").unionByName(
        spark.createDataFrame([(5000, None, None), (5001, "", None)], "id long, text string, grade int"))
    got = {r.id: r for r in grade_documents(asked, model, "id").collect()}
    right = [abs(got[i].expected_grade - grade) < 0.5 for i, _, grade in rows[900:]]
    assert sum(right) >= 0.95 * len(right)
    assert all(0 <= r.top_probability <= 1 and 0 <= r.expected_grade <= 2 for r in got.values())
    assert got[5000][1:] == got[5001][1:]


def test_rare_top_grade_is_learned_beside_many_others(spark):
    rng = random.Random(6)
    rows = [(i, prose(rng, "xa", 12), i % 2) for i in range(6000)] + [(9000 + i, prose(rng, "yb", 12), 2) for i in range(20)]
    docs = spark.createDataFrame(rows, "id long, text string, grade int")
    _, thresholds = learn_grades(docs.drop("grade"), docs.select("id", "grade"), documents=60)
    assert len(thresholds) == 2


def test_nothing_to_learn_grades_from(spark):
    docs = spark.createDataFrame([(1, "a")], "id long, text string")
    model = learn_grades(docs, spark.createDataFrame([(2, 1)], "id long, grade int"))
    assert model is None
    assert grade_documents(docs, model, "id").first().expected_grade is None
