"""Ordinal quality grades of documents by cumulative-link regression on hashed text.

One weight per hashed feature is shared by all grades, and ordered thresholds
divide the score into grades.  This gives the expected grade of a text and the
probability that it reaches a given grade.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetwatch.llm.hashing import IS_GAP, mix, text_rows, words
from fleetwatch.llm.quality_rules import repeated_words
from fleetwatch.llm.tables import ship_code, small_side, stored, text_column

FEATURES = 1 << 18
#: About so many rated documents are learned from, in one task.
TRAINING_DOCUMENTS = 20_000
#: A grade is learned from at least about so many of its documents, if it has them.
LEAST_DOCUMENTS = 100
STEPS, BATCH, RATE, DECAY, RARE = 900, 256, 0.15, 2e-5, 5

_LETTER = np.array([chr(b).isalpha() or b >= 0x80 for b in range(256)])
_NOT_LETTER, _NOT_MARK = ~_LETTER, _LETTER | IS_GAP


def text_features(column: pa.Array) -> Iterator[np.ndarray]:
    """Distinct feature numbers of each text: its words, its runs of punctuation, and how repetitive it is."""
    for _, _, data, offsets in text_rows(column):
        terms, term_at = words(data, offsets, gap=_NOT_LETTER)
        marks, mark_at = words(data, offsets, gap=_NOT_MARK)
        for k in range(len(offsets) - 1):
            own = terms[term_at[k]:term_at[k + 1]]
            share = 10 * repeated_words(own) // max(1, len(own))
            level = mix(np.arange(share + 1, dtype=np.uint64))
            yield np.unique(np.concatenate([own, marks[mark_at[k]:mark_at[k + 1]], level]) % np.uint64(FEATURES)).astype(np.int32)


def grade_probabilities(score: np.ndarray, thresholds: np.ndarray) -> np.ndarray:
    """Probability of reaching at least each grade from 0 on, one row per score."""
    reach = 1 / (1 + np.exp(np.clip(thresholds[None, :] - score[:, None], -50, 50)))
    return np.concatenate([np.ones((len(score), 1)), reach], axis=1)


def fit_grades(features: list[np.ndarray], grades: np.ndarray, seed: int = 0) -> tuple[np.ndarray, np.ndarray]:
    """Weights and ordered thresholds that maximise the likelihood of ``grades`` (0, 1, ...)."""
    top = max(1, int(grades.max()))
    known = np.bincount(np.concatenate(features), minlength=FEATURES) >= min(RARE, len(features) // 4)
    features = [f[known[f]] for f in features]
    weights, squares = np.zeros(FEATURES), np.full(FEATURES, 1e-6)
    below = np.array([np.mean(grades < k) for k in range(1, top + 1)]).clip(0.01, 0.99)
    thresholds = np.maximum.accumulate(np.log(below / (1 - below)) + np.arange(top) * 1e-3)
    rng = np.random.default_rng(seed)
    for epoch in range(-(-STEPS * BATCH // max(len(features), BATCH))):
        order = rng.permutation(len(features))
        for lo in range(0, len(order), BATCH):
            rows = order[lo:lo + BATCH]
            column = np.concatenate([features[r] for r in rows])
            row = np.repeat(np.arange(len(rows)), [len(features[r]) for r in rows])
            reach = grade_probabilities(np.bincount(row, weights[column], len(rows)), thresholds)
            reach = np.concatenate([reach, np.zeros((len(rows), 1))], axis=1)
            each, g = np.arange(len(rows)), grades[rows]
            slope = reach * (1 - reach)
            chance = np.maximum(reach[each, g] - reach[each, g + 1], 1e-9)
            pull = (slope[each, g] - slope[each, g + 1]) / chance
            step = np.bincount(column, pull[row], FEATURES) - DECAY * len(rows) * weights
            squares += step * step
            weights += RATE * step / np.sqrt(squares)
            for k in range(top):
                push = np.where(g == k, slope[:, k + 1], np.where(g == k + 1, -slope[:, k + 1], 0.0)) / chance
                thresholds[k] += RATE / (1 + epoch) * push.mean()
            thresholds = np.maximum.accumulate(thresholds + np.arange(top) * 1e-9)
    return weights, thresholds


def learn_grades(docs: DataFrame, ratings: DataFrame, documents: int = TRAINING_DOCUMENTS
                 ) -> tuple[np.ndarray, np.ndarray] | None:
    """Fit on about ``documents`` of the rated ``docs``, chosen by a hash of the id.

    ``docs`` has ``id`` and ``text``; ``ratings`` has ``id`` and ``grade``,
    an integer from 0 on.  Ratings that are null are left out.  A rare grade
    keeps about ``LEAST_DOCUMENTS``, however large the others are.  None if no
    rated document is found.
    """
    ship_code()
    ratings = ratings.where("id is not null and grade >= 0")
    sizes = stored(ratings.groupBy("grade").agg(F.count(F.lit(1)).alias("rows")), "grading")
    rows = sizes.agg(F.coalesce(F.sum("rows"), F.lit(0))).first()[0]
    share = F.greatest(F.lit(documents / max(1, rows)), F.lit(LEAST_DOCUMENTS) / F.col("rows"))
    drawn = F.pmod(F.xxhash64("id"), F.lit(1_000_000))
    chosen = stored(ratings.join(small_side(sizes), "grade").where(drawn < F.floor(share * 1_000_000) + 1)
                    .groupBy("id").agg(F.min("grade").cast("int").alias("grade")), "grading")

    def featurize(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.RecordBatch.from_arrays(
                [batch.column("id"), batch.column("grade"), pa.array([f.tobytes() for f in text_features(batch.column("text"))], pa.binary())],
                names=["id", "grade", "features"])

    def fit(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        if held := list(frames):
            rows = pd.concat(held).sort_values("id")
            found = fit_grades([np.frombuffer(f, np.int32) for f in rows["features"]], rows["grade"].to_numpy())
            yield pd.DataFrame([[x.tobytes() for x in found]], columns=["weights", "thresholds"])

    rated = docs.join(small_side(chosen), "id").select("id", "grade", text_column().alias("text"))
    features = stored(rated.mapInArrow(featurize, "id long, grade int, features binary"), "grading")
    fitted = features.coalesce(1).mapInPandas(fit, "weights binary, thresholds binary").collect()
    return tuple(np.frombuffer(x, np.float64) for x in fitted[0]) if fitted else None


def grade_documents(docs: DataFrame, model: tuple[np.ndarray, np.ndarray] | None, id_col: str = "doc_id",
                    text_col: str = "text") -> DataFrame:
    """``id_col``, the ``expected_grade`` and ``top_probability``, that of the best grade, of every text.

    A null text is graded as an empty one.  Without a model both are null.
    """
    ship_code()
    texts = docs.select(F.col(id_col).cast("long").alias("id"), text_column(text_col).alias("text"))
    if model is None:
        unknown = F.lit(None).cast("double")
        return texts.select(F.col("id").alias(id_col), unknown.alias("expected_grade"), unknown.alias("top_probability"))
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        weights, thresholds = shared.value
        for batch in batches:
            score = np.array([weights[f].sum() for f in text_features(batch.column("text"))], dtype=float)
            reach = grade_probabilities(score, thresholds)
            yield pa.RecordBatch.from_arrays([batch.column("id"), pa.array(reach[:, 1:].sum(axis=1)), pa.array(reach[:, -1])],
                                             names=["id", "expected_grade", "top_probability"])

    return texts.mapInArrow(run, "id long, expected_grade double, top_probability double").withColumnRenamed("id", id_col)
