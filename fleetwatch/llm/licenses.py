"""Find licence notices in texts by ordered signature rules.

Most texts name no licence, so a rule is only tried on texts that hold its key
word.  Rules overlap: ``gpl 3`` also lies within the title of the whole
licence.  A detection is therefore suppressed if its words lie within those of
another with a higher weight, with the same weight and more words, or of an
earlier rule on the same words.
"""

from __future__ import annotations

import re
from collections.abc import Iterator, Mapping
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from fleetwatch.llm.hashing import runs, text_rows
from fleetwatch.llm.license_rules import SIGNATURES
from fleetwatch.llm.tables import ship_code

#: Phrases whose every place counts, whatever other rules say, and their labels.
PHRASES = {"gnu general public license": "gpl", "apache license": "apache", "cc by": "cc-by", "mit license": "mit"}
#: How sure a detection of each weight is.
CERTAINTY = {1: 0.5, 2: 0.8, 3: 0.95}
FOUND = ("license_words long, licenses array<struct<label string, weight int, first_word long, last_word long, "
         "phrase boolean, suppressed boolean>>")

_IS_WORD = np.array([chr(b).isalnum() and b < 0x80 or b >= 0x80 for b in range(256)])
#: Lower-cases A-Z and turns all that is no letter, digit or non-ASCII byte into a space.
_PLAIN = bytes(ord(chr(b).lower()) if b < 0x80 and _IS_WORD[b] else b if b >= 0x80 else 0x20 for b in range(256))


class Rule(NamedTuple):
    """One signature: where it stands in the order, what it finds, and how."""

    place: int
    keyword: bytes
    weight: int
    label: str
    pattern: re.Pattern[bytes]
    phrase: bool


def compiled(signatures: str = SIGNATURES, phrases: Mapping[str, str] = PHRASES) -> list[Rule]:
    """The rules of ``signatures``, and after them one for each phrase."""
    rules, keyword = [], ""
    for line in signatures.splitlines():
        if line.endswith(":"):
            keyword = line[:-1]
        elif line:
            weight, label, pattern = line.split(maxsplit=2)
            rules.append((keyword, int(weight), label, pattern, False))
    rules += [(max(phrase.split(), key=len), 1, label, re.escape(phrase).replace(r"\ ", " "), True) for phrase, label in phrases.items()]
    return [Rule(k, keyword.encode(), weight, label, re.compile(f" {pattern}(?= )".encode()), phrase)
            for k, (keyword, weight, label, pattern, phrase) in enumerate(rules)]


def suppressed(found: list[tuple[int, int, int, int]]) -> set[int]:
    """Indexes of the detections (first word, last word, weight, rule) that lie within a stronger one."""
    order = sorted(range(len(found)), key=lambda k: (found[k][0], -found[k][1], -found[k][2], found[k][3]))
    gone = set()
    for weight in {f[2] for f in found}:
        reach = -1
        for k in order:
            if found[k][2] >= weight:
                if found[k][2] == weight and found[k][1] <= reach:
                    gone.add(k)
                reach = max(reach, found[k][1])
    return gone


def scan(text: bytes, rules: list[Rule]) -> list[dict]:
    """All detections of ``rules`` in one text, by place."""
    plain = re.sub(b"  +", b" ", b" " + text.translate(_PLAIN) + b" ")
    hits = [(m.start(), m.end(), rule) for rule in rules for m in rule.pattern.finditer(plain)]
    if not hits:
        return []
    gaps = np.flatnonzero(np.frombuffer(plain, np.uint8) == 0x20)
    first = np.searchsorted(gaps, [start for start, _, _ in hits]).tolist()
    last = (np.searchsorted(gaps, [end for _, end, _ in hits]) - 1).tolist()
    found = [(a, b, rule.weight, rule.place) for a, b, (_, _, rule) in zip(first, last, hits, strict=True)]
    gone = suppressed(found)
    return sorted(({"label": rule.label, "weight": rule.weight, "first_word": a, "last_word": b, "phrase": rule.phrase,
                    "suppressed": k in gone} for k, ((a, b, _, _), (_, _, rule)) in enumerate(zip(found, hits, strict=True))),
                  key=lambda d: (d["first_word"], d["last_word"], -d["weight"], d["label"]))


def find_licenses(docs: DataFrame, text_col: str = "text", signatures: str = SIGNATURES, phrases: Mapping[str, str] = PHRASES) -> DataFrame:
    """Add ``license_words``, the number of words, and ``licenses``, all detections, to each row, without its text.

    Words are runs of ASCII letters and digits and of all characters beyond
    ASCII.  A detection has its ``label``, ``weight``, the numbers of its first
    and last word, from 0, and whether it is ``suppressed`` by a stronger one
    around it.  It is a ``phrase`` if found by ``phrases``; each place of those
    is listed.  A null text is empty.  Every row is scanned by itself, so
    repeated rows get equal results and an empty table none.
    """
    ship_code()
    others = [c for c in docs.columns if c not in (text_col, "license_words", "licenses")]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rules = compiled(signatures, phrases)
        keywords = sorted({r.keyword for r in rules})
        for batch in batches:
            words, found = [], []
            for _, _, data, offsets in text_rows(batch.column(text_col)):
                starts, _ = runs(_IS_WORD[data], offsets)
                words += np.diff(np.searchsorted(starts, offsets)).tolist()
                raw = data.tobytes().lower()
                near = [k for k in keywords if k in raw]
                for a, b in zip(offsets[:-1].tolist(), offsets[1:].tolist(), strict=True):
                    held = {k for k in near if raw.find(k, a, b) >= 0}
                    found.append(scan(raw[a:b], [r for r in rules if r.keyword in held]) if held else [])
            yield pa.RecordBatch.from_arrays([*(batch.column(c) for c in others), pa.array(words, pa.int64()), pa.array(found, detections)],
                                             names=[*others, "license_words", "licenses"])

    detections = pa.list_(pa.struct([("label", pa.string()), ("weight", pa.int32()), ("first_word", pa.int64()),
                                     ("last_word", pa.int64()), ("phrase", pa.bool_()), ("suppressed", pa.bool_())]))
    return docs.select(*others, text_col).mapInArrow(run, StructType([*docs.select(*others).schema, *StructType.fromDDL(FOUND)]))


def license_summary(found: DataFrame, id_col: str = "doc_id") -> DataFrame:
    """Counts and labels per row of :func:`find_licenses`.

    ``n_base``, ``first_word`` and ``last_word`` are about the places of
    phrases, and ``base_labels`` names them.  ``labels`` adds those of the
    detections that no other suppresses.  ``score`` is the chance that a
    licence is named at all, 0 if none is found.
    """
    base = F.filter("licenses", lambda d: d.phrase)
    kept = F.filter("licenses", lambda d: d.phrase | ~d.suppressed)
    doubt = F.lit(1.0)
    for weight, certainty in CERTAINTY.items():
        doubt = doubt * F.when(F.array_contains("kept.weight", weight), 1 - certainty).otherwise(1.0)

    def names(column: str) -> Column:
        return F.array_join(F.array_sort(F.array_distinct(F.col(f"{column}.label"))), ",")

    return (found.withColumns({"base": base, "kept": kept}).select(
        id_col, F.col("license_words").alias("n_words"), F.size("base").cast("long").alias("n_base"),
        F.array_min("base.first_word").alias("first_word"), F.array_max("base.first_word").alias("last_word"),
        names("base").alias("base_labels"), names("kept").alias("labels"), F.round(1 - doubt, 4).alias("score")))
