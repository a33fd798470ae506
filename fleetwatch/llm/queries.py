"""The training-data jobs over the stored tables: each applies one operator to its whole table."""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import sha256

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetwatch.llm.chat_format import format_conversations, read_back, text_part
from fleetwatch.llm.decontaminate import contaminated
from fleetwatch.llm.filter_audit import audit_filters
from fleetwatch.llm.grading import grade_documents, learn_grades
from fleetwatch.llm.language import identify_language, learn_languages
from fleetwatch.llm.licenses import find_licenses, license_summary
from fleetwatch.llm.main_text import extract_main_text, learn_blocks
from fleetwatch.llm.mixing import mix_sources
from fleetwatch.llm.near_duplicates import near_duplicate_groups
from fleetwatch.llm.quality_rules import judge_quality
from fleetwatch.llm.repeated_text import remove_repeats
from fleetwatch.llm.tables import read_table, ship_code

#: The source that holds the general web crawl; all others are curated collections.
CRAWL = "src0"
#: Target weights of the mix: more curated text than crawl, and English at twice the weight of another language.
MIX = {("curated",): 0.7, ("crawl",): 0.3, ("curated", "en"): 2.0, ("crawl", "en"): 2.0}


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The near-duplicate group of every document, and whether the document is the one kept of its group."""
    groups = near_duplicate_groups(read_table(spark, folder, "documents"))
    return groups.withColumn("kept", F.col("doc_id") == F.col("component_id"))


def documents_without_repeats(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of every document once 100-byte strings seen earlier in the corpus are cut, as sizes and a digest."""
    cut = remove_repeats(read_table(spark, folder, "documents").select("doc_id", "text"))
    removed = F.aggregate("spans", F.lit(0).cast("long"), lambda total, s: total + s.end - s.start)
    return cut.select("doc_id", "n_bytes", removed.alias("n_removed"), F.size("spans").cast("long").alias("n_spans"),
                      F.sha2("kept", 256).alias("kept_sha256"))


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Word, symbol and repetition counts of every document, and whether it passes the quality rules."""
    return judge_quality(read_table(spark, folder, "documents"))


def conversation_digests(turns: DataFrame) -> DataFrame:
    """Format conversations of plain text, read them back, and digest what was read.

    ``turns`` has ``conv_id``, ``turn``, ``role`` and ``text``.  Both digests
    are SHA-256: of each turn's role and text with a line feed after either,
    and of all text under the loss mask.
    """
    ship_code()
    formatted = format_conversations(turns.select("conv_id", "turn", "role", text_part(F.col("text")).alias("parts")))

    def run(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            rows = []
            for conv_id, text, loss in zip(frame["conv_id"], frame["formatted"], frame["loss"], strict=True):
                found, under_loss = read_back(text, loss)
                whole, learned = "".join(f"{role}\n{body}\n" for role, body in found), "".join(under_loss)
                rows.append((conv_id, len(found), sha256(whole.encode()).hexdigest(), len(learned),
                             sha256(learned.encode()).hexdigest(), len(text)))
            yield pd.DataFrame(rows, columns=["conv_id", "n_turns", "turns_sha256", "loss_chars", "loss_sha256",
                                              "formatted_chars"])

    return formatted.select("conv_id", "formatted", "loss").mapInPandas(
        run, "conv_id long, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long")


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The language of every document, learned from three quarters of the labelled ones and held out from the rest."""
    docs = read_table(spark, folder, "documents")
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4 == 2
    model = learn_languages(docs.where(~held_out).select(F.col("doc_id").alias("id"), "text", "lang"))
    return identify_language(docs.select("doc_id", held_out.alias("held_out"), "text"), model).drop("text")


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Every document that contains a benchmark item, with the item and how much of it was found."""
    return contaminated(read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark"))


def with_domain(docs: DataFrame) -> DataFrame:
    """Add the ``domain`` of each document's source."""
    return docs.withColumn("domain", F.when(F.col("source") == CRAWL, "crawl").otherwise("curated"))


def mixed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The documents, and in which epochs, that make a mix of the corpus's size with the target weights."""
    return mix_sources(with_domain(read_table(spark, folder, "documents")), ["domain", "lang", "source"], MIX)


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """The main text of every page, told from boilerplate by what the pages that mark their article have in common."""
    pages = read_table(spark, folder, "pages").select("page_id", "url", "html")
    return extract_main_text(pages, weights=learn_blocks(pages)).withColumn("n_chars", F.length("text").cast("long"))


def graded_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The expected grade of every document, and whether it is more likely than not of the best grade.

    Rated documents are graded 0 if toxic, 1 if otherwise poor, and 2 if good.
    """
    docs = read_table(spark, folder, "documents")
    grade = F.when(F.col("toxic") == 1, 0).when(F.col("quality") == 0, 1).when(F.col("quality") == 1, 2)
    ratings = read_table(spark, folder, "labels").select(F.col("doc_id").alias("id"), grade.alias("grade"))
    model = learn_grades(docs.select(F.col("doc_id").alias("id"), "text"), ratings)
    return grade_documents(docs, model).withColumn("kept", F.coalesce(F.col("top_probability") >= 0.5, F.lit(True)))


def filter_interactions(spark: SparkSession, folder: str) -> DataFrame:
    """What five text filters remove at every place of every order, per language, and which rated documents they cost."""
    return audit_filters(read_table(spark, folder, "documents"), read_table(spark, folder, "labels"))


def document_licenses(spark: SparkSession, folder: str) -> DataFrame:
    """The licences that every document names, and where its licence phrases stand."""
    return license_summary(find_licenses(read_table(spark, folder, "documents").select("doc_id", "text")))
