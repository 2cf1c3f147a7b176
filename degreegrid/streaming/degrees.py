"""Incremental degree profile of a streaming follow graph, with path count and hub alerts.

A streaming aggregation keeps ``(in_deg, out_deg)`` per vertex in the
checkpointed state store (use the RocksDB state store provider for large
vertex counts). Each micro-batch emits only the vertices it changed; the
batch function

* upserts them into a batch-versioned degree table,
* adds ``sum(new work) - sum(old work)`` of those vertices to a path-count log,
  so the running count equals ``sum(in_deg * out_deg)`` at every batch, and
* writes an alert for each vertex whose work first rises above ``theta``;
  work never decreases, so a flagged vertex stays flagged.

Late rows need no watermark: counts do not depend on arrival order, and
nothing is dropped.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from degreegrid.operators.hubs import DEFAULT_THETA
from degreegrid.streaming.versioned import history, latest, rows_since_snapshot, write_batch, write_snapshot

DEGREE_SCHEMA = "id bigint, in_deg bigint, out_deg bigint, work bigint"
DEGREE_VALUES = ["in_deg", "out_deg", "work"]

# Micro-batches between two compactions of the degree table.
DEFAULT_COMPACT_EVERY = 50


@dataclass(frozen=True)
class DegreeStreamPaths:
    """Folders of one degree-stream job below ``root``."""

    root: str

    @property
    def checkpoint(self) -> str:
        return f"{self.root}/checkpoint"

    @property
    def degrees(self) -> str:
        return f"{self.root}/degrees"

    @property
    def count_log(self) -> str:
        return f"{self.root}/path_count_delta"

    @property
    def alerts(self) -> str:
        return f"{self.root}/hub_alerts"


def streaming_degrees(follows: DataFrame) -> DataFrame:
    """Running ``(id, in_deg, out_deg, work)`` of a follow stream (an update-mode aggregation)."""
    ins = follows.where(F.col("dst").isNotNull()).select(F.col("dst").alias("id"), F.lit(1).alias("i"), F.lit(0).alias("o"))
    outs = follows.where(F.col("src").isNotNull()).select(F.col("src").alias("id"), F.lit(0).alias("i"), F.lit(1).alias("o"))
    return (
        ins.unionByName(outs)
        .groupBy("id")
        .agg(F.sum("i").cast("bigint").alias("in_deg"), F.sum("o").cast("bigint").alias("out_deg"))
        .withColumn("work", F.col("in_deg") * F.col("out_deg"))
    )


def _batch_writer(paths: DegreeStreamPaths, theta: int, compact_every: int):
    def handle(changed: DataFrame, batch_id: int) -> None:
        spark = changed.sparkSession
        changed = changed.persist()
        try:
            before = rows_since_snapshot(spark, paths.degrees, DEGREE_SCHEMA, batch_id)
            old = latest(before.join(changed.select("id"), "id", "left_semi"), ["id"], ["work"]).select(
                "id", F.col("work").alias("old_work")
            )
            both = changed.join(old, "id", "left").persist()
            delta = both.agg(
                (F.coalesce(F.sum("work"), F.lit(0)) - F.coalesce(F.sum("old_work"), F.lit(0))).cast("bigint").alias(
                    "delta"
                )
            )
            crossed = both.where(
                (F.col("work") > F.lit(theta)) & (F.col("old_work").isNull() | (F.col("old_work") <= F.lit(theta)))
            ).select("id", "in_deg", "out_deg", "work")
            write_batch(delta, paths.count_log, batch_id)
            write_batch(crossed, paths.alerts, batch_id)
            write_batch(changed.select("id", "in_deg", "out_deg", "work"), paths.degrees, batch_id)
            both.unpersist()
            if compact_every > 0 and (batch_id + 1) % compact_every == 0:
                write_snapshot(spark, paths.degrees, DEGREE_SCHEMA, ["id"], DEGREE_VALUES, batch_id)
        finally:
            changed.unpersist()

    return handle


def start_degree_stream(
    follows: DataFrame,
    root: str,
    theta: int = DEFAULT_THETA,
    available_now: bool = True,
    compact_every: int = DEFAULT_COMPACT_EVERY,
) -> StreamingQuery:
    """Start the degree stream over ``follows`` with all state and outputs below ``root``.

    Every ``compact_every`` batches the degree table is compacted, so looking
    up the previous work of changed vertices reads one snapshot and at most
    ``compact_every`` batches, not the whole history (0 turns this off).
    """
    paths = DegreeStreamPaths(root)
    writer = (
        streaming_degrees(follows)
        .writeStream.outputMode("update")
        .foreachBatch(_batch_writer(paths, theta, compact_every))
        .option("checkpointLocation", paths.checkpoint)
    )
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()


def current_degrees(spark: SparkSession, root: str) -> DataFrame:
    """The degree table as of the last committed batch."""
    rows = rows_since_snapshot(spark, DegreeStreamPaths(root).degrees, DEGREE_SCHEMA)
    return latest(rows, ["id"], DEGREE_VALUES)


def running_path_count(spark: SparkSession, root: str) -> DataFrame:
    """One row ``path_count``: the sum of all per-batch work deltas."""
    rows = history(spark, DegreeStreamPaths(root).count_log, "delta bigint")
    return rows.agg(F.coalesce(F.sum("delta"), F.lit(0)).cast("bigint").alias("path_count"))


def hub_alerts(spark: SparkSession, root: str) -> DataFrame:
    """Every alert raised: ``(id, in_deg, out_deg, work, batch_id)`` at the batch the vertex crossed."""
    return history(spark, DegreeStreamPaths(root).alerts, DEGREE_SCHEMA)


def current_hubs(spark: SparkSession, root: str, theta: int = DEFAULT_THETA) -> DataFrame:
    """Flagged vertices with their current degrees (work above ``theta``)."""
    flagged = hub_alerts(spark, root).select("id").distinct()
    return current_degrees(spark, root).join(flagged, "id", "left_semi").where(F.col("work") > F.lit(theta))
