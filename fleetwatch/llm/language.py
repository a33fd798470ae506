"""Language identification: known words first, then ever shorter character n-grams.

A word seen in training votes with its log frequency in each language.  Any
other word is looked up by its n-grams of ``LONGEST`` characters, borders
included, then by shorter ones, until some of them are known.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fleetwatch.llm.hashing import mix, range_hashes, runs
from fleetwatch.llm.tables import ship_code, small_side, stored, text_column

UNKNOWN = "und"
#: About so many labelled documents are learned from, and at most twice as many where languages differ in size.
TRAINING_DOCUMENTS = 20_000
#: A language is learned from at least so many of its documents, if it has them.
LEAST_DOCUMENTS = 100
#: The most frequent words, and n-grams of each length, kept for each language.
WORDS, GRAMS, LONGEST = 40_000, 30_000, 5
CHUNK = 1 << 18
_OTHER_CHARACTER = re.compile(r"[\W\d_]")


@dataclass
class LanguageModel:
    """Log frequencies by hash: ``tables[0]`` for words, ``tables[n]`` for n-grams of n characters."""

    languages: list[str]
    tables: dict[int, tuple[np.ndarray, np.ndarray]]

    def look_up(self, size: int, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Whether each hash is known, and its log frequency in each language (0 where unknown)."""
        keys, scores = self.tables[size]
        at = np.minimum(np.searchsorted(keys, hashes), len(keys) - 1)
        known = keys[at] == hashes
        return known, np.where(known[:, None], scores[at], np.float32(0))


def _codes(text: str) -> np.ndarray:
    return np.frombuffer(text.encode("utf-32-le", "surrogatepass"), np.uint32)


def _hash_texts(texts: list[str]) -> np.ndarray:
    sizes = np.array([len(t) for t in texts])
    ends = np.cumsum(sizes)
    return range_hashes(mix(_codes("".join(texts)).astype(np.uint64)), ends - sizes, ends)


def learn_languages(labelled: DataFrame, documents: int = TRAINING_DOCUMENTS, most_words: int | None = WORDS,
                    most_grams: int | None = GRAMS) -> LanguageModel | None:
    """Learn from about ``documents`` rows of ``id``, ``text`` and ``lang``; rows without a language are left out.

    The rows are chosen by a hash of the id, or of the text without one.  A
    language with less than an equal part of ``documents`` is learned from all
    its rows, however large the others are.  Rows that repeat an id are all
    chosen or none.  Of each language the ``most_words`` most frequent words
    and ``most_grams`` n-grams of each length are kept, which bounds the model
    on the driver; None keeps all that the chosen rows have.  None if there is
    nothing to learn from.
    """
    ship_code()
    labelled = labelled.where("lang is not null and text is not null")
    sizes = stored(labelled.groupBy("lang").agg(F.count(F.lit(1)).alias("rows")), "language")
    languages, rows = sizes.agg(F.count(F.lit(1)), F.coalesce(F.sum("rows"), F.lit(0))).first()
    least = max(documents / max(1, languages), LEAST_DOCUMENTS)
    share = F.greatest(F.lit(documents / max(1, rows)), F.lit(least) / F.col("rows"))
    drawn = F.pmod(F.xxhash64("id", F.when(F.col("id").isNull(), F.col("text"))), F.lit(1_000_000))
    sample = labelled.join(small_side(sizes), "lang").where(drawn < F.floor(share * 1_000_000) + 1)
    words = sample.select("lang", F.explode(F.split(F.lower("text"), r"\P{L}+")).alias("term")).where("term <> ''")
    counted = stored(words.groupBy("lang", "term").agg(F.count(F.lit(1)).alias("n")), "language")
    bordered = F.concat(F.lit(" "), F.col("term"), F.lit(" "))
    tables = [counted.select(F.lit(0).alias("size"), "lang", "term", "n")]
    for size in range(1, LONGEST + 1):
        last = F.length(bordered) - (size - 1)
        grams = F.transform(F.sequence(F.lit(1), last), lambda i, n=size: F.substring(bordered, i, F.lit(n)))
        tables.append(counted.where(last >= 1).select(F.lit(size).alias("size"), "lang", F.explode(grams).alias("term"), "n")
                      .groupBy("size", "lang", "term").agg(F.sum("n").alias("n")))
    found = []
    rank = F.row_number().over(Window.partitionBy("size", "lang").orderBy(F.desc("n"), "term"))
    whole = F.sum("n").over(Window.partitionBy("size", "lang"))
    for table, most in zip(tables, [most_words] + [most_grams] * LONGEST, strict=True):
        counts = table.withColumn("total", whole)
        found.append(counts if most is None else counts.withColumn("rank", rank).where(F.col("rank") <= most).drop("rank"))
    rows = found[0]
    for more in found[1:]:
        rows = rows.unionByName(more)
    return _model(rows.select("size", "lang", "term", "n", "total").mapInArrow(_hashed, "size int, lang string, hash long, n long, total long"))


def _hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Replace each ``term`` by its hash."""
    for batch in batches:
        hashes = pa.array(_hash_texts(batch.column("term").to_pylist()).view(np.int64))
        yield pa.RecordBatch.from_arrays([batch.column("size"), batch.column("lang"), hashes, batch.column("n"), batch.column("total")],
                                         names=["size", "lang", "hash", "n", "total"])


def _model(terms: DataFrame) -> LanguageModel | None:
    """Smoothed log frequencies of ``terms``, which hold hashes instead of texts to be small on the driver.

    A term that a language lacks has the same frequency in all languages, so
    that one learned from little text does not attract rare words of others.
    """
    table = terms.toArrow()
    if not len(table):
        return None
    names = table["lang"].combine_chunks().dictionary_encode()
    languages = sorted(names.dictionary.to_pylist())
    lang = np.array([languages.index(x) for x in names.dictionary.to_pylist()])[names.indices.to_numpy()]
    size, hashes, n, total = (table[c].to_numpy() for c in ("size", "hash", "n", "total"))
    model = LanguageModel(languages, {})
    for length in np.unique(size):
        own = size == length
        keys, at = np.unique(hashes[own].view(np.uint64), return_inverse=True)
        counts, totals = np.zeros((len(keys), len(languages)), np.float32), np.zeros(len(languages))
        counts[at, lang[own]] = n[own]
        totals[lang[own]] = total[own]
        model.tables[int(length)] = keys, np.log(counts / np.maximum(totals, 1) + 0.5 / totals.max()).astype(np.float32)
    return model


def _chunks(texts: list[str | None]) -> Iterator[tuple[list[int], list[str]]]:
    """Rows and their lower-case texts, about ``CHUNK`` characters at a time; long texts are cut between words."""
    rows, parts, size = [], [], 0
    for row, text in enumerate(texts):
        at = 0
        while text and at < len(text):
            cut = _OTHER_CHARACTER.search(text, at + CHUNK) if len(text) - at > CHUNK else None
            end = cut.start() if cut else len(text)
            part = text[at:end].lower()
            rows.append(row)
            parts.append(part)
            size, at = size + len(part), end
            if size >= CHUNK:
                yield rows, parts
                rows, parts, size = [], [], 0
    if rows:
        yield rows, parts


def score_texts(texts: list[str | None], model: LanguageModel, letters: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Summed log frequencies in each language, and the number of words, of each text."""
    total, count = np.zeros((len(texts), len(model.languages))), np.zeros(len(texts))
    for rows, parts in _chunks(texts):
        codes = _codes(" " + " ".join(parts) + " ")
        solid = letters[codes]
        starts, ends = runs(solid, np.array([0, len(codes)]))
        values = mix(np.where(solid, codes, np.uint32(32)).astype(np.uint64))
        known, scores = model.look_up(0, range_hashes(values, starts, ends))
        unseen = np.flatnonzero(~known)
        for size in range(LONGEST, 0, -1):  # back off
            first, grams = starts[unseen] - 1, ends[unseen] - starts[unseen] + 3 - size
            fits = grams > 0
            first, grams = first[fits], grams[fits]
            if not len(first) or size not in model.tables:
                continue
            owner = np.repeat(np.arange(len(first)), grams)
            at = first[owner] + np.arange(len(owner)) - (np.cumsum(grams) - grams)[owner]
            hit, found = model.look_up(size, range_hashes(values, at, at + size))
            hits = np.bincount(owner, hit, len(first))
            for k in range(len(model.languages)):
                scores[unseen[fits], k] = np.bincount(owner, found[:, k], len(first)) / np.maximum(hits, 1)
            still = np.ones(len(unseen), dtype=bool)
            still[np.flatnonzero(fits)[hits > 0]] = False
            unseen = unseen[still]
        part_ends = np.cumsum([len(p) + 1 for p in parts]) + 1
        row = np.array(rows)[np.searchsorted(part_ends, starts, "right")]
        count += np.bincount(row, minlength=len(texts))
        for k in range(len(model.languages)):
            total[:, k] += np.bincount(row, scores[:, k], len(texts))
    return total, count


def identify_language(docs: DataFrame, model: LanguageModel | None, text_col: str = "text") -> DataFrame:
    """Add ``lang_pred`` and ``score`` to every row of ``docs``, in place of columns of these names.

    ``score`` is the probability of the predicted language for a word of
    average evidence in the text.  A text that is null or has no letter gets
    ``UNKNOWN`` and 0, as does any text without a model.  Equally likely
    languages are decided by their names' order.
    """
    ship_code()
    kept = [c for c in docs.columns if c not in ("lang_pred", "score")]
    if model is None:
        return docs.select(*kept, F.lit(UNKNOWN).alias("lang_pred"), F.lit(0.0).alias("score"))
    # Plain values, which workers can read without this package.
    shared = docs.sparkSession.sparkContext.broadcast((model.languages, model.tables))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = LanguageModel(*shared.value)
        letters = np.fromiter((chr(c).isalpha() for c in range(0x110000)), bool, 0x110000)
        for batch in batches:
            total, count = score_texts(batch.column("text").to_pylist(), known, letters)
            mean = total / np.maximum(count, 1)[:, None]
            likely = np.exp(mean - mean.max(axis=1, keepdims=True))
            best, sure = mean.argmax(axis=1), 1 / likely.sum(axis=1)
            has_letter = batch.column("has_letter").to_pylist()
            names = [known.languages[b] if ok else UNKNOWN for b, ok in zip(best, has_letter, strict=True)]
            yield pa.RecordBatch.from_arrays(
                [batch.column("row"), pa.array(names, pa.string()), pa.array(np.where(has_letter, sure, 0.0), pa.float64())],
                names=["row", "lang_pred", "score"])

    texts = docs.select(F.struct(*kept).alias("row"), text_column(text_col).alias("text"))
    kind = texts.select("row").schema.add("lang_pred", "string").add("score", "double")
    return (texts.withColumn("has_letter", F.col("text").rlike(r"\p{L}")).mapInArrow(run, kind)
            .select("row.*", "lang_pred", "score"))
