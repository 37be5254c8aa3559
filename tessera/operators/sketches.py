"""Bounded-memory summaries of word streams.

* `frequent_words` finds every word above a frequency threshold with a
  Misra-Gries summary per task (at most `capacity` counters, Misra & Gries,
  "Finding repeated elements", 1982), merges the summaries (Agarwal et al.,
  "Mergeable summaries", 2012), and recounts the surviving candidates exactly
  with a broadcast semi-join whose size is bounded by `capacity`.
* `distinct_words` estimates distinct words per group with HyperLogLog++
  (Spark's `approx_count_distinct`), merging register sketches map-side.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T


def _misra_gries_partition(batches, capacity: int):
    """mapInArrow body: one Misra-Gries summary of the partition's words, plus its token count."""
    import pyarrow as pa
    import pyarrow.compute as pc

    counters: dict[str, int] = {}
    tokens = 0
    for batch in batches:
        words = batch.column(0)
        tokens += len(words) - words.null_count
        vc = pc.value_counts(words.drop_null())
        for w, c in zip(vc.field("values").to_pylist(), vc.field("counts").to_pylist()):
            counters[w] = counters.get(w, 0) + c
        if len(counters) > capacity:
            cut = sorted(counters.values(), reverse=True)[capacity]
            counters = {w: c - cut for w, c in counters.items() if c > cut}
    words_out = list(counters.keys()) + [None]
    counts_out = list(counters.values()) + [tokens]
    yield pa.RecordBatch.from_arrays(
        [pa.array(words_out, type=pa.string()), pa.array(counts_out, type=pa.int64())], names=["word", "c"]
    )


def frequent_words(tokens: DataFrame, report_fraction: float, capacity: int = 4000) -> DataFrame:
    """Words whose count is at least `report_fraction` of all tokens, with their counts.

    Any word with more than N / (capacity + 1) occurrences survives the merged
    summary, so with ``capacity + 1 > 1 / report_fraction`` no reported word is
    missed; the candidates' counts are then taken exactly.  Returns (word, cnt, total).
    """
    words = tokens.select(F.col("word").cast("string"))
    schema = T.StructType([T.StructField("word", T.StringType()), T.StructField("c", T.LongType())])
    cap = int(capacity)

    def summarise(batches):
        return _misra_gries_partition(batches, cap)

    summaries = words.mapInArrow(summarise, schema)
    merged = summaries.where(F.col("word").isNotNull()).groupBy("word").agg(F.sum("c").alias("c"))
    total = summaries.where(F.col("word").isNull()).agg(F.sum("c")).first()[0] or 0
    # Merging summaries: subtract the (capacity+1)-th largest merged counter.
    # Only the top capacity+1 counters reach the driver (a bounded top-k).
    top = merged.orderBy(F.desc("c"), "word").limit(cap + 1).collect()
    cut = int(top[cap]["c"]) if len(top) > cap else 0
    kept = [(r["word"],) for r in top if int(r["c"]) > cut]
    spark = tokens.sparkSession
    candidates = spark.createDataFrame(kept, "word string")
    exact = words.join(F.broadcast(candidates), "word", "left_semi").groupBy("word").agg(
        F.count(F.lit(1)).alias("cnt")
    )
    return exact.where(F.col("cnt") >= F.lit(report_fraction * total)).withColumn(
        "total", F.lit(int(total)).cast("bigint")
    )


def distinct_words(tokens: DataFrame, groups: DataFrame, key: str, rsd: float = 0.01) -> DataFrame:
    """Estimated distinct words per `key`; groups of `groups` without tokens get 0."""
    est = tokens.groupBy(key).agg(F.approx_count_distinct("word", rsd).alias("distinct_words"))
    return groups.select(key).distinct().join(est, key, "left").select(
        key, F.coalesce(F.col("distinct_words"), F.lit(0)).cast("bigint").alias("distinct_words")
    )
