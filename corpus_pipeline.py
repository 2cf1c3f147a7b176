"""Corpus preparation: from raw documents to a de-duplicated, decontaminated, mixed training set.

Every stage is a function of (spark, docs, tables_dir); its result is written as
Parquet and read again as the next stage's documents, so that a lost executor
costs one stage at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from degreegrid.llm.decontaminate import benchmark_matches
from degreegrid.llm.labelled import DECISION_AT
from degreegrid.llm.line_dedup import remove_repeated_lines
from degreegrid.llm.mixture import mix_sources
from degreegrid.llm.near_duplicates import near_duplicates
from degreegrid.llm.toxicity import score_toxicity, train_toxicity
from degreegrid.runtime import read_table, scratch_path

COLUMNS = ("doc_id", "text", "lang", "source", "n_chars")


def drop_toxic(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents that the toxicity model, trained on all labels, does not reject."""
    model = train_toxicity(read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "labels"))
    return score_toxicity(docs.select(*COLUMNS), model).where(F.col("score") < DECISION_AT).select(*COLUMNS)


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents without repeated passages; those that held nothing else are dropped."""
    cut = remove_repeated_lines(docs.select(*COLUMNS))
    cut = cut.where((F.col("removed_chars") == 0) | (F.trim("text") != ""))
    length = F.when(F.col("removed_chars") > 0, F.char_length("text").cast("long")).otherwise(F.col("n_chars"))
    return cut.withColumn("n_chars", length).select(*COLUMNS)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """One document of each group of near duplicates.

    Documents are told apart by id and text, so that different texts under one id, or
    under none, all count; of fully repeated rows one stays.
    """
    named = docs.select(*COLUMNS).withColumn("row", F.xxhash64("doc_id", "text"))
    kept = near_duplicates(named, key="row").where("kept").select(F.col("doc_id").alias("row"))
    return named.join(kept, "row", "left_semi").dropDuplicates(["row"]).select(*COLUMNS)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents that hold no passage of the benchmark."""
    found = benchmark_matches(docs.select(*COLUMNS), read_table(spark, tables_dir, "benchmark"))
    return found.where(F.size("benchmark_items") == 0).select(*COLUMNS)


def mix(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents sampled to the target shares, with how often each is to be seen."""
    return mix_sources(docs.select(*COLUMNS)).select(*COLUMNS, "topic", "tokens", "weight", "copies")


STAGES = [
    ("toxicity", drop_toxic),
    ("line dedup", drop_repeated_lines),
    ("near duplicates", drop_near_duplicates),
    ("decontamination", drop_benchmark_leaks),
    ("mixing", mix),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to the documents table and return the last one's result."""
    docs = read_table(spark, tables_dir, "documents")
    for name, stage in STAGES:
        path = scratch_path(spark, name.replace(" ", "-"))
        stage(spark, docs, tables_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
