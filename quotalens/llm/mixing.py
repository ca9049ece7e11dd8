"""Mix sources to target weights by weighted fair queueing."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, functions as F

from quotalens.llm.storage import hinted, store
from quotalens.llm.text import WORD

#: Parts into which each source's shuffled documents, and the queue, are cut for running sums.
PARTS = 4096


def word_count(text: Column) -> Column:
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def source_targets(sizes: DataFrame, weights: Sequence[float], max_repeats: int) -> DataFrame:
    """Each source's share of all words: (source, source_size, target).

    Sources in code-point order, null last, take the weights in turn. A target stops at
    `max_repeats` times its source's size; what is cut off is shared again by weight. With
    the sources sorted by the level at which they reach their cap, the common level is that of
    the first source which, with all before it capped, stays below its own cap.
    """
    rank = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last()))
    weight = F.element_at(F.array(*[F.lit(float(w)) for w in weights]), (rank - 1) % len(weights) + 1)
    by_cap = Window.orderBy("cap_level", F.col("source").asc_nulls_last())
    before, after = by_cap.rowsBetween(Window.unboundedPreceding, -1), by_cap.rowsBetween(Window.currentRow, Window.unboundedFollowing)
    everything = Window.partitionBy(F.lit(1))
    sources = (sizes.groupBy("source").agg(F.sum("size").alias("source_size")).withColumn("weight", weight)
               .withColumn("cap", F.col("source_size") * float(max_repeats)).withColumn("cap_level", F.col("cap") / F.col("weight"))
               .withColumn("total", F.sum("source_size").over(everything))
               .withColumn("level", (F.col("total") - F.coalesce(F.sum("cap").over(before), F.lit(0.0))) / F.sum("weight").over(after)))
    whole = by_cap.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    common = F.first(F.when(F.col("level") < F.col("cap_level"), F.col("level")), ignorenulls=True).over(whole)
    return (sources.withColumn("common", common)
            .select("source", "source_size", F.coalesce(F.least("cap", F.col("common") * F.col("weight")), "cap").alias("target")))


def mix_sources(docs: DataFrame, weights: Sequence[float] = (1.0, 2.0, 3.0), max_repeats: int = 3, seed: int = 17) -> DataFrame:
    """How often the mix takes each document: (doc_id, source, size, source_size, target, repeats).

    docs: doc_id, source and text; other columns are ignored. Every source serves its documents
    in a fixed shuffled order, over again up to `max_repeats` times. A copy's virtual time is
    the source's words served when half of the copy is, divided by the source's target; the
    queue of all copies, in order of virtual time, is cut where the total budget (the words of
    the whole table) is used up. A source so ends within about half a document of its target.
    Null texts and texts without words have size 0 and are never repeated: they are taken once
    if their place in the queue comes before the cut. Repeated rows each count. The result is the
    same on every run.
    """
    order = F.xxhash64(F.lit(seed), "doc_id")
    sizes = store(docs.select("doc_id", F.col("source").cast("string").alias("source"), word_count(F.col("text")).alias("size"),
                              order.alias("place")), "mix-sizes")
    # The high bits of the place cut a source into parts of about equal size, in order.
    part = F.shiftright("place", 52) + PARTS // 2
    parts = sizes.withColumn("part", part)
    in_source = Window.partitionBy("source").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    starts = (parts.groupBy("source", "part").agg(F.sum("size").alias("n"))
              .select("source", "part", F.coalesce(F.sum("n").over(in_source), F.lit(0)).alias("part_start")))
    targets = source_targets(sizes, weights, max_repeats)
    plan = starts.join(targets, starts.source.eqNullSafe(targets.source)).select(
        starts.source.alias("of"), F.col("part").alias("of_part"), "part_start", "source_size", "target")
    in_part = Window.partitionBy("source", "part").orderBy("place", "doc_id", "size").rowsBetween(Window.unboundedPreceding, 0)
    served = parts.withColumn("in_part", F.sum("size").over(in_part))
    queue = store(
        served.join(plan, served.source.eqNullSafe(plan["of"]) & (F.col("part") == F.col("of_part")))
        .select("doc_id", "source", "size", "source_size", "target",
                (F.col("part_start") + F.col("in_part") - F.col("size") / 2).alias("half_served")), "mix-queue")

    time = lambda k: F.when(F.col("target") > 0, (F.col("half_served") + k * F.col("source_size")) / F.col("target"))
    copies = queue.where(F.col("size") > 0).select("size", F.explode(F.array(*[time(k) for k in range(max_repeats)])).alias("time"))
    copies = copies.where(F.col("time") < 2)  # at time 1 every source has had its target, to within a document
    slot = F.floor(F.col("time") * PARTS)
    budget = queue.agg(F.sum("size")).first()[0] or 0
    up_to = Window.orderBy("slot").rowsBetween(Window.unboundedPreceding, 0)
    crossing = (copies.groupBy(slot.alias("slot")).agg(F.sum("size").alias("n")).select("slot", "n", F.sum("n").over(up_to).alias("sum"))
                .where(F.col("sum") >= budget).orderBy("slot").first())
    if crossing is None:
        cut = 2.0
    else:
        within = Window.orderBy("time").rowsBetween(Window.unboundedPreceding, 0)
        cut = (copies.where(slot == crossing["slot"]).select("time", F.sum("size").over(within).alias("sum"))
               .where(F.col("sum") >= budget - (crossing["sum"] - crossing["n"])).agg(F.min("time")).first()[0])
    repeats = sum((F.coalesce(time(k) <= cut, F.lit(False)).cast("int") for k in range(max_repeats)), F.lit(0))
    once = F.coalesce(time(0) <= cut, F.lit(False)).cast("int")
    return queue.withColumn("repeats", F.when(F.col("size") > 0, repeats).otherwise(once)).drop("half_served")


def apply_mix(docs: DataFrame, mix: DataFrame) -> DataFrame:
    """The documents of the mix, each as often as it is taken, with their own columns."""
    taken = store(mix.where(F.col("repeats") > 0).groupBy("doc_id").agg(F.max("repeats").alias("_repeats")), "taken")
    return (docs.join(hinted(taken), "doc_id").withColumn("_copy", F.explode(F.sequence(F.lit(1), F.col("_repeats"))))
            .select(*docs.columns))
