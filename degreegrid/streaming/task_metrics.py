"""Per-application task metrics maintained while event-log lines stream in.

Lines delivered twice (same app, file and line number) are dropped by a
streaming deduplication whose keys live in the checkpointed state; the
per-application totals are an update-mode aggregation upserted per batch.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from degreegrid.sources import eventlog as L
from degreegrid.streaming.versioned import latest, rows_since_snapshot, write_batch, write_snapshot

TOTALS = ["tasks", "failed_tasks", "shuffle_read_bytes", "shuffle_write_bytes", "memory_spill_bytes", "disk_spill_bytes"]
TOTALS_SCHEMA = "app_id string, " + ", ".join(f"{c} bigint" for c in TOTALS)


def streaming_task_totals(lines: DataFrame) -> DataFrame:
    """Running task totals per application from a stream of event-log lines."""
    # Only keys of task-end lines stay in the stream's state.
    t = L.task_fields(L.parse_events(lines)).dropDuplicates(L.LINE_KEY)
    return t.groupBy("app_id").agg(
        F.count(F.lit(1)).cast("bigint").alias("tasks"),
        F.count(F.when(~F.col("succeeded"), 1)).cast("bigint").alias("failed_tasks"),
        F.sum("shuffle_read_bytes").cast("bigint").alias("shuffle_read_bytes"),
        F.sum("shuffle_write_bytes").cast("bigint").alias("shuffle_write_bytes"),
        F.sum("memory_spill_bytes").cast("bigint").alias("memory_spill_bytes"),
        F.sum("disk_spill_bytes").cast("bigint").alias("disk_spill_bytes"),
    )


def start_task_metrics(lines: DataFrame, root: str, available_now: bool = True, compact_every: int = 50) -> StreamingQuery:
    """Start the task-metrics stream; totals are upserted into ``<root>/totals``.

    Every ``compact_every`` batches the totals are compacted into a snapshot
    (0 turns this off).
    """

    def handle(changed: DataFrame, batch_id: int) -> None:
        write_batch(changed, f"{root}/totals", batch_id)
        if compact_every > 0 and (batch_id + 1) % compact_every == 0:
            write_snapshot(changed.sparkSession, f"{root}/totals", TOTALS_SCHEMA, ["app_id"], TOTALS, batch_id)

    writer = (
        streaming_task_totals(lines)
        .writeStream.outputMode("update")
        .foreachBatch(handle)
        .option("checkpointLocation", f"{root}/checkpoint")
    )
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()


def current_task_totals(spark: SparkSession, root: str) -> DataFrame:
    """Task totals per application as of the last committed batch."""
    return latest(rows_since_snapshot(spark, f"{root}/totals", TOTALS_SCHEMA), ["app_id"], TOTALS)
