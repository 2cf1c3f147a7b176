"""Jobs over a folder of tables: each function takes (spark, tables_dir) and returns its full result."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from degreegrid.llm.decontaminate import benchmark_matches
from degreegrid.llm.fingerprints import compare_edits
from degreegrid.llm.labelled import DECISION_AT, fold
from degreegrid.llm.line_dedup import remove_repeated_lines
from degreegrid.llm.mixture import mix_sources
from degreegrid.llm.near_duplicates import near_duplicates
from degreegrid.llm.quality import score_quality, train_quality
from degreegrid.llm.repeated_passages import remove_repeated_passages
from degreegrid.llm.secrets import scan_secrets, secret_digest
from degreegrid.llm.toxicity import score_toxicity, train_toxicity
from degreegrid.llm.web_pages import extract_text
from degreegrid.runtime import read_table


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality score of every document, by a model that never saw the labels of fold 0 of 5."""
    docs, labels = read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "labels")
    model = train_quality(docs, labels.where(fold("doc_id", 5) != 0))
    scored = score_quality(docs.select("doc_id", "text"), model)
    return scored.select(
        "doc_id", (fold("doc_id", 5) == 0).alias("held_out"), "score",
        (F.col("score") >= DECISION_AT).cast("int").alias("predicted"),
    )


def document_toxicity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Toxicity score of every document, by a model that never saw the labels of fold 2 of 4."""
    docs, labels = read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "labels")
    model = train_toxicity(docs, labels.where(fold("doc_id", 4) != 2))
    scored = score_toxicity(docs.select("doc_id", "text"), model)
    return scored.select(
        "doc_id", (fold("doc_id", 4) == 2).alias("held_out"), "score",
        (F.col("score") >= DECISION_AT).cast("int").alias("predicted"), "worst_window",
    )


def document_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Near-duplicate group of every document, and whether it is the one its group keeps."""
    return near_duplicates(read_table(spark, tables_dir, "documents"))


def document_secrets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Secrets found in every document."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    return secret_digest(scan_secrets(docs))


def document_fingerprints(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fingerprint of every document, compared with an edited text and with the next document."""
    return compare_edits(read_table(spark, tables_dir, "documents"))


def page_text(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Main text of every web page."""
    text = extract_text(read_table(spark, tables_dir, "pages").select("page_id", "url", "html"))
    return text.select("page_id", "url", "text", F.char_length("text").cast("long").alias("n_chars"))


def benchmark_leaks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every benchmark item found in a document, with its place and how much of it was found."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    found = benchmark_matches(docs, read_table(spark, tables_dir, "benchmark"))
    return found.select("doc_id", F.inline("benchmark_items"))


def line_deduplication(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document without the passages that an earlier document holds."""
    return remove_repeated_lines(read_table(spark, tables_dir, "documents").select("doc_id", "text"))


def source_mixture(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The documents sampled to flattened shares of source, language and topic."""
    docs = read_table(spark, tables_dir, "documents")
    return mix_sources(docs).select("doc_id", "source", "lang", "topic", "tokens", "weight", "copies")


def repeated_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Size of every document, how many of its words lie in repeated passages, and a digest of the rest."""
    cut = remove_repeated_passages(read_table(spark, tables_dir, "documents").select("doc_id", "text"))
    return cut.select("doc_id", "n_words", "n_removed", F.sha2("text", 256).alias("kept_sha256"))
