"""New followers per UTC day for each hub, maintained from a follow stream.

Hubs are chosen from the whole edge table (a batch profile) and joined to the
stream as a size-checked static lookup. Counts per ``(hub, day)`` live in the
checkpointed state; a late row adds to its own day whenever it arrives, so no
watermark drops anything (the state holds one entry per hub and day).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from degreegrid.operators.lookup import SizedLookup
from degreegrid.streaming.versioned import latest, rows_since_snapshot, write_batch, write_snapshot

INTAKE_SCHEMA = "hub bigint, day date, follows bigint"


def start_hub_intake(
    follows: DataFrame, hubs: SizedLookup, root: str, available_now: bool = True, compact_every: int = 50
) -> StreamingQuery:
    """Start the intake stream for the hubs in ``hubs``; counts go to ``<root>/intake``.

    Every ``compact_every`` batches the intake table is compacted into a
    snapshot, so reading it never scans the whole batch history (0 turns this off).
    """
    tz = follows.sparkSession.conf.get("spark.sql.session.timeZone")
    rows = hubs.inner(follows.where(F.col("created_at").isNotNull()).select("dst", "created_at"), "dst")
    counts = rows.groupBy(
        F.col("dst").alias("hub"), F.to_date(F.to_utc_timestamp(F.col("created_at"), tz)).alias("day")
    ).agg(F.count(F.lit(1)).cast("bigint").alias("follows"))

    def handle(changed: DataFrame, batch_id: int) -> None:
        write_batch(changed, f"{root}/intake", batch_id)
        if compact_every > 0 and (batch_id + 1) % compact_every == 0:
            write_snapshot(changed.sparkSession, f"{root}/intake", INTAKE_SCHEMA, ["hub", "day"], ["follows"], batch_id)

    writer = counts.writeStream.outputMode("update").foreachBatch(handle).option("checkpointLocation", f"{root}/checkpoint")
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()


def current_intake(spark: SparkSession, root: str) -> DataFrame:
    """``(hub, day, follows)`` as of the last committed batch."""
    return latest(rows_since_snapshot(spark, f"{root}/intake", INTAKE_SCHEMA), ["hub", "day"], ["follows"])
