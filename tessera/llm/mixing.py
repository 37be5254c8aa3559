"""Mixing of sources to target weights by weighted fair queueing.

Every source sends its documents in a shuffled order, again from the start when
it has sent them all.  A document's virtual finish time is what its source has
sent up to its end, divided by the source's target.  All documents are sorted by
that time and taken until the budget is spent, so at every point of the mix each
source has had its share.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tessera.llm.tables import WORD, stored

#: Weights of the sources in their sort order, repeating.
WEIGHTS = (3, 1, 2)
#: Words of the mix for each word of the input, and the most often that a document is taken.
BUDGET = 1.5
EPOCHS = 2
#: Parts into which a source's order, and the span of finish times, are cut for running sums.
PARTS = 4_096


def targets(sizes: DataFrame, weights: tuple[int, ...] = WEIGHTS, budget: float = BUDGET, epochs: int = EPOCHS) -> DataFrame:
    """Add `target` to `sizes` (source, source_size), one row per source.

    Sources take the weights in turn, sorted by code point with null last, and
    share `budget` times the sum of all sizes.  No target exceeds `epochs`
    times its source; what is cut off is shared again among the others by
    weight.
    """
    by_name = Window.orderBy(F.col("source").asc_nulls_last())
    weight = F.element_at(F.array(*map(F.lit, weights)), (F.row_number().over(by_name) - 1) % len(weights) + 1)
    ranked = sizes.withColumn("weight", weight.cast("double")).withColumn("most", F.col("source_size") * float(epochs))
    # Sources reach their limit in the order of limit per weight.  Once those before a source are
    # full, the others share the rest at one rate; the first source that this rate leaves below its limit sets it.
    filling = Window.orderBy(F.col("most") / F.col("weight"), F.col("source").asc_nulls_last())
    before, after = filling.rowsBetween(Window.unboundedPreceding, -1), filling.rowsBetween(0, Window.unboundedFollowing)
    total = F.sum("source_size").over(Window.partitionBy()) * budget
    rate = (total - F.coalesce(F.sum("most").over(before), F.lit(0.0))) / F.sum("weight").over(after)
    rated = ranked.withColumn("rate", rate)
    shared = F.min(F.when(F.col("rate") * F.col("weight") <= F.col("most"), F.struct(F.col("most") / F.col("weight"), "rate"))).over(Window.partitionBy())
    target = F.coalesce(F.least(F.col("most"), shared["rate"] * F.col("weight")), F.col("most"))
    return rated.select("source", "source_size", target.alias("target"))


def mix(
    docs: DataFrame,
    key: str = "doc_id",
    source: str = "source",
    text: str = "text",
    seed: int = 0,
    weights: tuple[int, ...] = WEIGHTS,
    budget: float = BUDGET,
    epochs: int = EPOCHS,
) -> DataFrame:
    """One row per row of `docs`: key, size, source_size, target, copies (how often the mix takes it).

    Size is the number of runs of anything but ASCII white space; null counts
    as empty, and documents without words are never taken.  The order within a
    source hangs on `seed`, the key and the size alone, so the mix is the same
    however the rows are stored; rows alike in these can stand for each other.
    Null is a source of its own.  An empty table gives an empty mix.
    """
    size = F.coalesce(F.regexp_count(F.col(text), F.lit(WORD)), F.lit(0)).cast("long")
    place = F.xxhash64(F.lit(seed), F.col(key))
    rows = docs.select(F.col(key).alias("key"), F.col(source).alias("source"), size.alias("size"), place.alias("place"))
    rows = stored(rows.withColumn("part", F.pmod(F.shiftrightunsigned("place", 16), F.lit(PARTS)).cast("int")), "sizes")

    # Running sums: whole parts from a small table, then each part on its own, so that no source is one task's work.
    parts = stored(rows.groupBy("source", "part").agg(F.sum("size").alias("part_size")), "parts")
    goals = targets(parts.groupBy("source").agg(F.sum("part_size").alias("source_size")), weights, budget, epochs)
    in_source = Window.partitionBy("source").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    starts = parts.select("source", "part", F.coalesce(F.sum("part_size").over(in_source), F.lit(0)).alias("start"))
    goals = goals.withColumnRenamed("source", "name")
    starts = starts.join(goals, F.col("source").eqNullSafe(F.col("name"))).drop("name").withColumnsRenamed({"source": "name", "part": "of_part"})
    in_part = Window.partitionBy("source", "part").orderBy("place", "key", "size").rowsBetween(Window.unboundedPreceding, 0)
    summed = rows.withColumn("sent", F.sum("size").over(in_part))
    sent = summed.join(starts, F.col("source").eqNullSafe(F.col("name")) & (F.col("part") == F.col("of_part")))
    sent = stored(sent.select("key", "size", "source_size", "target", (F.col("start") + F.col("sent")).alias("sent")), "sent")

    finish = [(F.col("sent") + turn * F.col("source_size")) / F.col("target") for turn in range(epochs)]
    queue = sent.where("size > 0 and target > 0").select("size", F.explode(F.array(*finish)).alias("finish"))
    last = _last_finish(queue, sent.agg(F.sum("size")).first()[0] or 0, budget)
    copies = sum((F.when(f <= last, 1).otherwise(0) for f in finish), F.lit(0))
    taken = F.when((F.col("size") > 0) & (F.col("target") > 0), copies).otherwise(0)
    return sent.select("key", "size", "source_size", "target", taken.alias("copies"))


def _last_finish(queue: DataFrame, total: int, budget: float) -> float:
    """The finish time of the last document that fits when `queue` is taken in its order."""
    # Targets add up to the budget, so all sources meet theirs at about time 1; what ends after 2 shares one range.
    ranged = queue.withColumn("span", F.least(F.floor(F.col("finish") * (PARTS // 2)), F.lit(PARTS)).cast("int"))
    in_order = Window.orderBy("span").rowsBetween(Window.unboundedPreceding, 0)
    spans = ranged.groupBy("span").agg(F.sum("size").alias("words")).withColumn("upto", F.sum("words").over(in_order))
    limit = total * budget
    crossed = spans.where(F.col("upto") > limit).orderBy("span").first()
    if crossed is None:
        return float("inf")
    inside = ranged.where(F.col("span") == crossed["span"])
    running = F.sum("size").over(Window.orderBy("finish").rangeBetween(Window.unboundedPreceding, 0))
    fits = inside.withColumn("upto", running + (crossed["upto"] - crossed["words"])).where(F.col("upto") <= limit)
    found = fits.agg(F.max("finish")).first()[0]
    # Should not even the first of the range fit, the mix ends where the range starts.
    return found if found is not None else crossed["span"] / (PARTS // 2) - 2.0**-40
