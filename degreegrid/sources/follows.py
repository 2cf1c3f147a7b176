"""The follow graph: a bag of directed edges between 64-bit account ids."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

FOLLOWS_SCHEMA = "src bigint, dst bigint, created_at timestamp, origin string"


def read_follows(spark: SparkSession, path: str) -> DataFrame:
    """Read the raw follow table (src, dst, created_at, origin) from Parquet."""
    return spark.read.parquet(path)


def follow_edges(follows: DataFrame) -> DataFrame:
    """Edges ``(src, dst)`` as BIGINT, one per follow row.

    Repeated rows, self-loops and rows whose target is null are all kept: the
    graph is a bag and a null target still counts as an out-edge of ``src``.
    Only the two id columns are selected, so the Parquet scan reads nothing else.
    """
    return follows.select(F.col("src").cast("bigint").alias("src"), F.col("dst").cast("bigint").alias("dst"))
