"""Prepare a training corpus: from raw documents to a clean mix of sources, one stored stage after another."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetwatch.llm.decontaminate import contaminated
from fleetwatch.llm.language import UNKNOWN, identify_language, learn_languages
from fleetwatch.llm.mixing import mix_sources
from fleetwatch.llm.near_duplicates import near_duplicate_groups
from fleetwatch.llm.queries import MIX, with_domain
from fleetwatch.llm.repeated_text import remove_repeats
from fleetwatch.llm.tables import keyed, read_table, small_side, stored

#: How far a language's probability must be above that of a guess.
EVIDENCE = 0.02
#: Column that tells documents apart within a stage.
KEY = "_document"


def without(docs: DataFrame, rejected: DataFrame) -> DataFrame:
    """``docs`` but for the documents whose ``KEY`` is in ``rejected``."""
    return docs.join(small_side(stored(rejected.select(KEY).distinct(), "corpus-pipeline")), KEY, "left_anti").select(
        *docs.columns)


def set_aside(docs: DataFrame, *names: str) -> tuple[DataFrame, list[Column]]:
    """``docs`` with its columns ``names`` renamed, for an operator that adds such columns, and what gives ``docs`` its own back."""
    own = {c: f"_own_{c}" for c in names if c in docs.columns}
    return docs.withColumnsRenamed(own), [F.col(own.get(c, c)).alias(c) for c in docs.columns]


def identify_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Reject texts without letters or evidence for any known language, and name the language where it is missing."""
    model = learn_languages(docs.select(F.col("doc_id").alias("id"), "text", "lang"))
    guess = 1 / len(model.languages) if model else 1.0
    renamed, own = set_aside(docs, "lang_pred", "score")
    found = identify_language(renamed, model).where(
        (F.col("lang_pred") != UNKNOWN) & (F.lit(guess == 1.0) | (F.col("score") > guess + EVIDENCE)))
    return found.withColumn("lang", F.coalesce("lang", "lang_pred")).select(*own)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the smallest id of each near-duplicate group, and one row of a document that has several."""
    named = keyed(docs, key=KEY)
    groups = stored(near_duplicate_groups(named, KEY), "corpus-pipeline")
    left = without(named, groups.where(F.col(KEY) != F.col("component_id")))
    repeated = groups.where(F.col(KEY) == F.col("component_id")).groupBy(KEY).agg(F.count(F.lit(1)).alias("rows")).where("rows > 1")
    repeated = small_side(stored(repeated.select(KEY), "corpus-pipeline"))
    one = left.join(repeated, KEY, "left_semi").groupBy(KEY).agg(F.min(F.struct(*docs.columns)).alias("row"))
    return left.join(repeated, KEY, "left_anti").select(*docs.columns).unionByName(one.select("row.*"))


def cut_repeated_text(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cut passages that an earlier document has; documents that had nothing else go."""
    renamed, own = set_aside(docs, "n_bytes", "spans", "kept")
    cut = remove_repeats(renamed, as_text=True)
    left = cut.where((F.size("spans") == 0) | F.col("kept").rlike(r"[^\x20\x09-\x0D]"))
    return left.withColumn("text", F.col("kept")).withColumn("n_chars", F.length("text").cast("long")).select(*own)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain a benchmark item."""
    named = keyed(docs, key=KEY)
    return without(named, contaminated(named, read_table(spark, sf_dir, "benchmark"), KEY)).select(*docs.columns)


def mix_to_weights(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Select documents to the target weights; ``epoch`` numbers the uses of a document, in place of a column of that name."""
    docs = docs.drop("epoch")
    named = keyed(docs, key=KEY)
    chosen = mix_sources(with_domain(named), ["domain", "lang", "source"], MIX, id_col=KEY).select(KEY, "epoch").distinct()
    return named.join(small_side(stored(chosen, "corpus-pipeline")), KEY).select(*docs.columns, "epoch")


STAGES = [
    ("language", identify_languages),
    ("near duplicates", drop_near_duplicates),
    ("repeated text", cut_repeated_text),
    ("benchmark leaks", drop_benchmark_leaks),
    ("source mix", mix_to_weights),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents, each stored before the next begins."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), "corpus-pipeline")
    return docs
