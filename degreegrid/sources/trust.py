"""Signed trust ratings exported as headerless CSV text.

Every field arrives as text. A rating row is valid when, after trimming white
space, ``src`` and ``dst`` are decimal digit strings within BIGINT range and
``rating`` is an integer from -10 to 10 other than 0 (a leading ``+`` and a
zero-only fraction such as ``3.0`` are accepted). Invalid rows go to a
quarantine with their raw fields and the first reason they failed. The time
field never invalidates a row; it becomes null when missing or unparsable.
Trust edges are the valid rows with a positive rating.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from degreegrid.functions.text import parse_epoch_or_iso, parse_rating, parse_vertex_id

RAW_RATING_SCHEMA = "src string, dst string, rating string, time string"
RATING_SCHEMA = "src bigint, dst bigint, rating int, rated_at timestamp"


def _parsed(raw: DataFrame) -> DataFrame:
    src = parse_vertex_id(F.col("src"))
    dst = parse_vertex_id(F.col("dst"))
    rating = parse_rating(F.col("rating"))
    return raw.select(
        F.col("src").alias("raw_src"),
        F.col("dst").alias("raw_dst"),
        F.col("rating").alias("raw_rating"),
        F.col("time").alias("raw_time"),
        src.alias("src"),
        dst.alias("dst"),
        rating.alias("rating"),
    ).withColumn(
        "reason",
        F.when(F.col("src").isNull(), F.lit("invalid src"))
        .when(F.col("dst").isNull(), F.lit("invalid dst"))
        .when(F.col("rating").isNull(), F.lit("invalid rating")),
    )


def valid_ratings(raw: DataFrame) -> DataFrame:
    """Typed rows ``(src, dst, rating, rated_at)`` for every valid raw row, repeats kept."""
    p = _parsed(raw)
    return p.where(F.col("reason").isNull()).select(
        "src", "dst", "rating", parse_epoch_or_iso(F.col("raw_time")).alias("rated_at")
    )


def quarantined_ratings(raw: DataFrame) -> DataFrame:
    """Invalid raw rows with their original text fields and the reason they failed."""
    p = _parsed(raw)
    return p.where(F.col("reason").isNotNull()).select(
        F.col("raw_src").alias("src"),
        F.col("raw_dst").alias("dst"),
        F.col("raw_rating").alias("rating"),
        F.col("raw_time").alias("time"),
        "reason",
    )


def trust_edges(raw: DataFrame) -> DataFrame:
    """Directed trust edges ``(src, dst)``: valid ratings greater than 0, repeats and self-ratings kept."""
    parsed = raw.select(
        parse_vertex_id(F.col("src")).alias("src"),
        parse_vertex_id(F.col("dst")).alias("dst"),
        parse_rating(F.col("rating")).alias("rating"),
    )
    return parsed.where(F.col("src").isNotNull() & F.col("dst").isNotNull() & (F.col("rating") > 0)).select("src", "dst")


def ingest_ratings(raw: DataFrame, out_dir: str) -> tuple[str, str]:
    """Write valid typed rows and the quarantine as two Parquet tables below ``out_dir``.

    Returns the paths ``(valid, quarantine)``. Each table is written by its own
    distributed job; nothing passes through the Spark driver.
    """
    valid_path = f"{out_dir}/valid"
    quarantine_path = f"{out_dir}/quarantine"
    valid_ratings(raw).write.mode("errorifexists").parquet(valid_path)
    quarantined_ratings(raw).write.mode("errorifexists").parquet(quarantine_path)
    return valid_path, quarantine_path


def write_ratings_csv(raw: DataFrame, path: str) -> None:
    """Write the four raw text fields as comma-separated text without a header.

    A null field is written as an empty unquoted field and an empty string as a
    quoted empty string, so both read back as they were; surrounding white
    space is written as is.
    """
    (
        raw.select("src", "dst", "rating", "time")
        .write.mode("errorifexists")
        .option("header", False)
        .option("emptyValue", '""')
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .csv(path)
    )


def read_ratings_csv(spark: SparkSession, path: str) -> DataFrame:
    """Read headerless rating CSV positionally as four text columns, with no schema inference.

    An unquoted empty field is a missing value (null); a quoted empty field
    is empty text. The null marker is set to a character that text never
    holds so that empty text is not mistaken for a missing value.
    """
    return (
        spark.read.schema(RAW_RATING_SCHEMA)
        .option("header", False)
        .option("mode", "PERMISSIVE")
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .option("nullValue", "\u0000")
        .option("emptyValue", "")
        .csv(path)
    )
