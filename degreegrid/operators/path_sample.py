"""Two-hop paths drawn at random, each equally likely, from graphs with too many to list."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from degreegrid.operators.profile import degree_profile
from degreegrid.runtime import reliable_checkpoint

# The items of one group are summed in so many parts.
PARTS = 256


def _chance(purpose: str, seed: int) -> Column:
    """A number from 0 to 1 that depends on the draw, the purpose and the seed alone."""
    return F.shiftrightunsigned(F.xxhash64("draw", F.lit(purpose), F.lit(seed)), 11) / F.lit(float(2**53))


def pick(items: DataFrame, draws: DataFrame) -> DataFrame:
    """``draws`` with the ``item`` of their ``group`` that their ``chance`` points to, in proportion to ``weight``.

    ``items`` has ``group``, ``item`` and a whole positive ``weight``; each draw has a
    ``group`` that occurs there. Weights are summed in parts, so that the items of a large
    group are put in order by many tasks: a draw finds its part by the sums of the parts,
    and its item by the running sum inside.
    """
    part = F.pmod(F.xxhash64("item"), F.lit(PARTS)).alias("part")
    parted = items.select("group", part, F.struct("item").alias("item"), "weight")
    sums = parted.groupBy("group", "part").agg(F.sum("weight").alias("total"))
    before = Window.partitionBy("group").orderBy("part")
    sums = sums.withColumn("end", F.sum("total").over(before))
    sums = sums.withColumn("all", F.sum("total").over(Window.partitionBy("group")))
    at = F.floor(F.col("chance") * F.col("all"))
    aimed = draws.join(sums, "group").where((at < F.col("end")) & (at >= F.col("end") - F.col("total")))
    aimed = aimed.select(
        "group", "part", F.lit(None).cast(parted.schema["item"].dataType).alias("item"),
        (at - F.col("end") + F.col("total")).alias("at"), F.struct(*draws.columns).alias("draw"),
    )
    inside = Window.partitionBy("group", "part").orderBy("item")
    placed = parted.join(aimed.select("group", "part").distinct(), ["group", "part"], "left_semi").select(
        "group", "part", "item", (F.sum("weight").over(inside) - F.col("weight")).alias("at"),
        F.lit(None).cast(aimed.schema["draw"].dataType).alias("draw"),
    )
    # At equal places the item comes before the draws that fall on it.
    upto = Window.partitionBy("group", "part").orderBy("at", F.col("draw").isNotNull()).rowsBetween(Window.unboundedPreceding, 0)
    met = placed.unionAll(aimed).withColumn("item", F.last("item", ignorenulls=True).over(upto))
    return met.where("draw is not null").select("draw.*", "item.item")


def sample_paths(edges: DataFrame, n: int = 10_000, seed: int = 0) -> DataFrame:
    """``(draw, a, b, c)``: ``n`` independent draws, with replacement, from all two-hop paths of an edge bag.

    A middle is drawn in proportion to its paths, then one of its in-edges and one of its
    out-edges. Repeated edges make separate paths, and a null end ``c`` counts. A graph
    without paths gives no rows. The same seed draws the same paths.
    """
    spark = edges.sparkSession
    middles = degree_profile(edges).where("work > 0").select(F.lit(0).alias("group"), F.col("id").alias("item"), F.col("work").alias("weight"))
    draws = spark.range(1, n + 1).select(F.col("id").cast("int").alias("draw"), F.lit(0).alias("group"))
    drawn = pick(middles, draws.withColumn("chance", _chance("middle", seed)))
    drawn = reliable_checkpoint(drawn.select("draw", F.col("item").alias("group")))
    # At most n middles, however large the graph is.
    wanted = F.broadcast(drawn.select("group").distinct())

    def ends(group: str, item: str) -> DataFrame:
        rows = edges.select(F.col(group).alias("group"), F.col(item).alias("item")).join(wanted, "group", "left_semi")
        return rows.groupBy("group", "item").agg(F.count("*").alias("weight"))

    first = pick(ends("dst", "src"), drawn.withColumn("chance", _chance("in", seed))).select("draw", F.col("item").alias("a"))
    last = pick(ends("src", "dst"), drawn.withColumn("chance", _chance("out", seed)))
    return first.join(last, "draw").select("draw", "a", F.col("group").alias("b"), F.col("item").alias("c"))
