"""Mixing sources to target weights by iterative proportional fitting.

Documents are counted in cells of source, language and topic. The cells' token
weights are raked to one margin after the other until all margins meet their
targets; the ratio of fitted to present tokens is how often a document of the
cell should be seen. Documents are then sampled by that rate. All steps are
DataFrame expressions over the cells, whose number does not grow with the corpus.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from degreegrid.operators.lookup import SizedLookup
from degreegrid.runtime import reliable_checkpoint

MARGINS = ("source", "lang", "topic")
FLATTEN = 0.7
TOLERANCE = 1e-3
MAX_ROUNDS = 60
ROUNDS_PER_CHECKPOINT = 3


def text_form(text: Column) -> Column:
    """The form of a text, for corpora that carry no topic of their own."""
    size = F.coalesce(F.char_length(text), F.lit(0))
    return (
        F.when(F.contains(text, F.lit(" | ")), "table")
        .when(F.contains(text, F.lit("@")), "contact")
        .when(size < 600, "note")
        .when(size < 6000, "article")
        .otherwise("long read")
    )


def _total(margin: str) -> Column:
    return F.sum("fitted").over(Window.partitionBy(margin))


def _largest_miss(cells: DataFrame) -> float:
    misses = [F.abs(_total(m) / F.col(f"goal_{m}") - 1) for m in MARGINS]
    return cells.select(F.greatest(*misses).alias("miss")).agg(F.max("miss")).first()[0] or 0.0


def fit_weights(cells: DataFrame, flatten: float = FLATTEN, targets: DataFrame | None = None) -> DataFrame:
    """Add ``weight``, fitted over present tokens, to cells ``(source, lang, topic, tokens)``.

    A value's target share is its present share to the power ``flatten``, scaled to
    one; ``targets`` ``(margin, value, share)`` replaces it for the values it names.
    The total stays that of the corpus. Where the margins contradict each other, the
    weights of the last round are returned.
    """
    cells = cells.where("tokens > 0").withColumn("fitted", F.col("tokens").cast("double"))
    total = cells.agg(F.sum("fitted")).first()[0] or 0.0
    for margin in MARGINS:
        share = cells.groupBy(margin).agg(F.pow(F.sum("fitted"), F.lit(flatten)).alias("share"))
        share = share.withColumn("named", F.lit(None).cast("double"))
        if targets is not None:
            named = targets.where(F.col("margin") == margin).select(F.col("value").alias(margin), F.col("share").alias("named"))
            share = share.drop("named").join(named, margin, "left")
        free, taken = share.agg(F.sum(F.when(F.col("named").isNull(), F.col("share"))), F.sum("named")).first()
        left = max(1 - (taken or 0.0), 0.0) if free else 1.0
        part = F.coalesce("named", F.col("share") * left / (free or 1.0)) / (left * bool(free) + (taken or 0.0) or 1.0)
        goal = share.select(F.col(margin).alias("__value"), (part * total).alias(f"goal_{margin}"))
        cells = cells.join(goal, F.col(margin).eqNullSafe(F.col("__value"))).drop("__value")
    cells = reliable_checkpoint(cells)
    for _ in range(0, MAX_ROUNDS, ROUNDS_PER_CHECKPOINT):
        if _largest_miss(cells) <= TOLERANCE:
            break
        for margin in MARGINS * ROUNDS_PER_CHECKPOINT:
            cells = cells.withColumn("fitted", F.col("fitted") * F.col(f"goal_{margin}") / _total(margin))
        cells = reliable_checkpoint(cells)
    return cells.select(*MARGINS, "tokens", (F.col("fitted") / F.col("tokens")).alias("weight"))


def mix_sources(docs: DataFrame, flatten: float = FLATTEN, targets: DataFrame | None = None, seed: int = 1) -> DataFrame:
    """The sampled documents, with ``topic``, ``tokens``, ``weight`` and ``copies``.

    ``copies`` is how often the document is to be seen: the whole part of its weight,
    and one more with the probability of the rest; documents with none are left out.
    The draw is a hash of the row, so that it repeats. Tokens are estimated as a
    quarter of the characters, one at least; null margins form values of their own.
    A ``topic`` column is used if there is one, and the form of the text otherwise.
    """
    if "topic" not in docs.columns:
        docs = docs.withColumn("topic", text_form(F.col("text")))
    tokens = F.greatest(F.ceil(F.coalesce(F.char_length("text"), F.lit(0)) / 4), F.lit(1)).cast("long")
    docs = docs.withColumn("tokens", tokens)
    cells = docs.groupBy(*MARGINS).agg(F.sum("tokens").alias("tokens"))
    cell = F.xxhash64(*[x for m in MARGINS for x in (F.col(m).isNull(), F.col(m))])
    weights = fit_weights(reliable_checkpoint(cells), flatten, targets).select(cell.alias("cell"), "weight")
    weighted = SizedLookup.build(weights, key="cell").left(docs.drop("weight").withColumn("__cell", cell), "__cell")
    draw = F.pmod(F.xxhash64(F.lit(seed), "doc_id", "text"), F.lit(1 << 30)) / float(1 << 30)
    copies = (F.floor("weight") + (draw < F.col("weight") - F.floor("weight")).cast("long")).cast("long")
    return weighted.drop("__cell").withColumn("copies", copies).where("copies > 0")
