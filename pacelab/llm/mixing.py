"""Mixing sources to target weights, in DataFrame expressions only.

Every document draws an exponential key, scaled by its quality weight; the
smallest keys come first (Efraimidis and Spirakis). A source gives complete
epochs while its target exceeds its size, and for the rest the documents with
the smallest keys up to the budget. Keys are cut into slots whose sizes are
summed first, so only the one slot in which a budget ends is ever sorted.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pacelab.session import materialize

WEIGHTS = (5, 2, 1)
MOST_EPOCHS = 3
#: Slots for each doubling of the key; whatever the weights, none then holds over 0.3 percent of a large source.
SLOTS = 128


def text_weight() -> Column:
    """A quality weight from 0.1 to 1: the share of the text that is not symbols, digits or capitals."""
    odd = F.length(F.regexp_replace("text", r"[^#*$%&|<>!0-9\p{Lu}]+", ""))
    return F.coalesce(F.greatest(F.lit(0.1), 1 - 4 * odd / F.greatest(F.length("text"), F.lit(1))), F.lit(0.1))


def source_targets(sizes: DataFrame) -> DataFrame:
    """Share the total size over the sources by weight, none above three times its own size.

    Sources in code point order, null last, weigh 5, 2, 1 and so on. Each gets
    weight times one common level; the level that spends the whole total is found
    by passing the sources in the order in which they reach their limit.
    """
    by_name = Window.orderBy(F.col("source").asc_nulls_last())
    by_limit = Window.orderBy("full_at", F.col("source").asc_nulls_last())
    before = by_limit.rowsBetween(Window.unboundedPreceding, -1)
    weight = F.element_at(F.array(*map(F.lit, WEIGHTS)), (F.row_number().over(by_name) - 1) % len(WEIGHTS) + 1)
    most = MOST_EPOCHS * F.col("source_size")
    ranked = (
        sizes.withColumn("weight", weight)
        .withColumn("full_at", most / F.col("weight"))
        .withColumn("spent", F.coalesce(F.sum(most).over(before), F.lit(0)))
        .withColumn("open", F.sum("weight").over(Window.partitionBy()) - F.coalesce(F.sum("weight").over(before), F.lit(0)))
        .withColumn("level", (F.sum("source_size").over(Window.partitionBy()) - F.col("spent")) / F.col("open"))
    )
    level = F.max(F.when(F.col("level") <= F.col("full_at"), F.col("level"))).over(Window.partitionBy())
    return ranked.withColumn("level", level).select(
        "source", "source_size", F.least(most.cast("double"), F.col("weight") * F.col("level")).alias("target")
    )


def mixture(documents: DataFrame, size: Column, weight: Column, seed: int = 0) -> DataFrame:
    """Decide how often the mix takes each document.

    Takes ``doc_id`` (unique), ``source`` and what ``size`` and ``weight`` read; a
    null source is a source of its own. Returns ``doc_id``, ``size``, ``source``,
    ``source_size``, ``target``, ``times`` and ``taken`` (times the size). Where a
    budget ends within a document, the document is taken if its larger part fits.
    Documents of size 0 are taken with the epochs alone, so a source of nothing
    else isn't taken at all. Repeated rows are taken alike; an empty table gives
    an empty result. The same seed gives the
    same mix, whatever the partitioning.
    """
    draw = (F.shiftrightunsigned(F.xxhash64("doc_id", F.lit(seed)), 12) + 0.5) / F.lit(2.0**52)
    rows = documents.select(F.col("doc_id").cast("long"), "source", size.cast("long").alias("size"), weight.alias("weight"))
    rows = rows.withColumn("key", -F.log(draw) / F.col("weight")).drop("weight")
    rows = materialize(rows.withColumn("slot", F.floor(F.log2("key") * SLOTS)), "mixture-keys")

    slots = materialize(rows.groupBy("source", "slot").agg(F.sum("size").alias("slot_size")), "mixture-slots")
    targets = source_targets(slots.groupBy("source").agg(F.sum("slot_size").alias("source_size")))
    targets = targets.withColumn(
        "epochs", F.coalesce(F.floor(F.try_divide("target", "source_size")), F.lit(0))
    ).withColumn("budget", F.col("target") - F.col("epochs") * F.col("source_size"))
    in_order = Window.partitionBy("source").orderBy("slot")
    ends = slots.withColumn("until", F.sum("slot_size").over(in_order)).withColumn("before", F.col("until") - F.col("slot_size"))
    ends = ends.alias("s").join(targets.alias("t"), F.expr("s.source <=> t.source AND before <= budget AND budget < until"))
    cuts = ends.select("t.*", F.col("slot").alias("cut"), "before")
    whole = targets.alias("t").join(cuts.select("source").alias("c"), F.expr("t.source <=> c.source"), "left_anti")
    cuts = materialize(cuts.unionByName(whole.select("*", F.lit(0).alias("cut"), F.lit(0).alias("before"))), "mixture-cuts")

    joined = rows.alias("r").join(cuts.alias("c"), F.expr("r.source <=> c.source")).drop(F.col("c.source"))
    in_slot = Window.partitionBy("source").orderBy("key", "doc_id").rowsBetween(Window.unboundedPreceding, 0)
    so_far = F.col("before") + F.sum("size").over(in_slot)
    at_cut = joined.where("slot = cut").withColumn("more", so_far - F.col("size") / 2 <= F.col("budget"))
    others = joined.where("slot != cut").withColumn("more", F.col("slot") < F.col("cut"))
    times = F.col("epochs") + (F.col("more") & (F.col("budget") > 0) & (F.col("size") > 0)).cast("long")
    return others.unionByName(at_cut).select(
        "doc_id", "size", "source", "source_size", "target", times.alias("times"), (times * F.col("size")).alias("taken")
    )


def mixed_documents(documents: DataFrame, decided: DataFrame) -> DataFrame:
    """The documents as often as the mix takes them, all columns unchanged."""
    name = max([*documents.columns, "times"], key=len) + "_"  # longer than any other name, so a new one
    times = decided.where("times > 0").groupBy("doc_id").agg(F.max("times").alias(name))
    repeated = documents.join(times, "doc_id").withColumn(name, F.explode(F.sequence(F.lit(1).cast("long"), F.col(name))))
    return repeated.select(*documents.columns)
