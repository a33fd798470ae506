"""Allow and block rules for URLs, matched by one sorted sweep over reversed host names.

With its labels reversed (``com.example.www.``), a host sorts directly after
its parent domains, so a rule's host covers an interval of the sorted hosts
and the intervals are nested.  URLs and rules are range-partitioned and sorted
together.  Each task sweeps its slice once and keeps the rules that cover the
current place on a stack.  Rules that began in an earlier slice are looked up
by the parent domains of the slice's first host.  A host with very many URLs
is spread over several slices.
"""

from __future__ import annotations

from collections.abc import Iterator
from string import ascii_lowercase, ascii_uppercase

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetwatch.llm.tables import ship_code
from fleetwatch.operators.ranking import range_slices


def ascii_lower(text: Column) -> Column:
    """``text`` with A-Z in lower case and all else as it is."""
    return F.translate(text, ascii_uppercase, ascii_lowercase)


def url_host(url: Column) -> Column:
    """From after the first ``://`` to the next ``/``, ``?`` or ``#``, with A-Z in lower case; else empty."""
    return ascii_lower(F.regexp_extract(F.coalesce(url, F.lit("")), r"^(?s:.*?)://([^/?#]*)", 1))


def url_path(url: Column) -> Column:
    """What follows the host, up to ``?`` or ``#``."""
    return F.regexp_extract(F.coalesce(url, F.lit("")), r"^(?s:.*?)://[^/?#]*([^?#]*)", 1)


def host_key(host: Column) -> Column:
    """The host's labels in reverse order, each followed by a dot; an empty host stays empty."""
    labels = F.concat(F.array_join(F.reverse(F.split(host, r"\.")), "."), F.lit("."))
    return F.when(host == "", "").otherwise(labels)


class Sweep:
    """The rules that cover the current host, innermost last."""

    def __init__(self) -> None:
        self.stack: list[tuple[str, dict[str, tuple[str, str]]]] = []

    def reach(self, key: str) -> None:
        while self.stack and not key.startswith(self.stack[-1][0]):
            self.stack.pop()

    def open(self, key: str, host: str, path: str, verdict: str) -> None:
        if not self.stack or self.stack[-1][0] != key:
            self.stack.append((key, {}))
        rules = self.stack[-1][1]
        if rules.get(path, ("", ""))[1] != "block":
            rules[path] = (host + path, verdict)

    def judge(self, path: str) -> tuple[str | None, str | None]:
        for _, rules in reversed(self.stack):
            for length in sorted({len(p) for p in rules if len(p) <= len(path)}, reverse=True):
                if path[:length] in rules:
                    return rules[path[:length]]
        return None, None


def judge_urls(pages: DataFrame, rules: DataFrame, id_col: str = "page_id", url_col: str = "url",
               default: str = "allow") -> DataFrame:
    """The rule and verdict for every URL.

    ``rules`` has ``host``, ``path`` and ``verdict`` (``allow`` or ``block``).
    A rule fits its host and all subdomains if the URL's path starts with the
    rule's.  The rule with the longest host wins, then the longest path; of
    equal rules, ``block``.  URLs that no rule fits, null ones included, get
    ``default``.  Rules without a host are ignored, and a null path is empty.
    """
    ship_code()
    text = lambda c: F.coalesce(F.col(c), F.lit(""))
    urls = pages.select(F.col(id_col).cast("long").alias("id"), url_host(F.col(url_col)).alias("host"),
                        url_path(F.col(url_col)).alias("path"), F.lit(None).cast("string").alias("verdict"))
    given = rules.where("host <> ''").select(F.lit(None).cast("long").alias("id"), ascii_lower(F.col("host")).alias("host"),
                                             text("path").alias("path"), "verdict").withColumn("key", host_key(F.col("host")))
    both = given.withColumn("is_url", F.lit(False)).unionByName(
        urls.withColumn("key", host_key(F.col("host"))).withColumn("is_url", F.lit(True)))
    cut = range_slices(both, ["key", "is_url", "path", "id"])

    first = cut.groupBy("_slice").agg(F.min("key").alias("low"))
    labels = F.split("low", r"\.")
    parents = F.transform(F.sequence(F.lit(1), F.greatest(F.size(labels) - 1, F.lit(1))),
                          lambda n: F.concat(F.array_join(F.slice(labels, F.lit(1), n), "."), F.lit(".")))
    earlier = (first.select("_slice", F.explode(parents).alias("key")).join(given, "key")
               .withColumn("is_url", F.lit(False)))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sweep, current = Sweep(), None
        for batch in batches:
            found = []
            for part, key, is_url, host, path, id_, verdict in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                if part != current:
                    sweep, current = Sweep(), part
                sweep.reach(key)
                if is_url:
                    rule, decided = sweep.judge(path)
                    found.append((id_, host, path, rule, decided or default))
                else:
                    sweep.open(key, host, path, verdict)
            names = ["id", "host", "path", "rule", "verdict"]
            kinds = [pa.int64(), *[pa.string()] * 4]
            columns = list(zip(*found, strict=True)) or [[]] * 5
            yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds, strict=True)], names=names)

    order = ["_slice", "key", "is_url", "host", "path", "id", "verdict"]
    swept = (cut.unionByName(earlier).select(*order).repartition("_slice").sortWithinPartitions("_slice", "key", "is_url"))
    return swept.mapInArrow(run, "id long, host string, path string, rule string, verdict string").withColumnRenamed("id", id_col)
