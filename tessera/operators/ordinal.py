"""Distributed ranks within a key, safe against hot keys.

A running count or a count window needs each row's 0-based rank within its key
in a given order.  ``row_number()`` over ``Window.partitionBy(key)`` puts a
whole key into one task, which fails when one key (a frequent word, a large
stream) holds a large share of all rows.

Instead, rows are first cut into *levels*: columns that never decrease along
the order (for example a quantile bucket of the order column, then a file or
a block of lines).  Counts per (key, level values) are aggregated map-side,
prefix sums over those small count tables give each group's starting offset,
and the final rank is that offset plus the row's rank inside its finest group.
Every window then sorts either a small count table or one bounded group.
"""

from __future__ import annotations

import math

from pyspark.ml.feature import Bucketizer
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tessera.session import ensure_checkpoint_dir

DEFAULT_ROWS_PER_BUCKET = 250_000
MAX_BUCKETS = 10_000


def quantile_boundaries(
    df: DataFrame,
    col: str,
    rows_per_bucket: int = DEFAULT_ROWS_PER_BUCKET,
    max_buckets: int = MAX_BUCKETS,
) -> list[float]:
    """Approximate quantile cut points of numeric column `col`, about `rows_per_bucket` rows apart.

    Runs a count and a distributed quantile sketch; only the cut points (at
    most `max_buckets`) reach the driver.
    """
    n = df.count()
    buckets = min(max_buckets, max(1, math.ceil(n / max(1, rows_per_bucket))))
    if buckets <= 1:
        return []
    probs = [i / buckets for i in range(1, buckets)]
    cuts = df.select(F.col(col).cast("double").alias("_q")).approxQuantile("_q", probs, 1.0 / (4 * buckets))
    return sorted({float(c) for c in cuts if c is not None and not math.isnan(c)})


def with_bucket(df: DataFrame, col: str, out: str, boundaries: list[float]) -> DataFrame:
    """Add `out`: the index of the quantile range holding `col` (monotone in `col`)."""
    if not boundaries:
        return df.withColumn(out, F.lit(0))
    tmp = f"{out}_in"
    splits = [-math.inf] + boundaries + [math.inf]
    b = Bucketizer(splits=splits, inputCol=tmp, outputCol=out, handleInvalid="keep")
    return b.transform(df.withColumn(tmp, F.col(col).cast("double"))).drop(tmp).withColumn(
        out, F.col(out).cast("int")
    )


def add_quantile_bucket(
    df: DataFrame, col: str, out: str = "_bucket", rows_per_bucket: int = DEFAULT_ROWS_PER_BUCKET
) -> DataFrame:
    """`with_bucket` with boundaries computed from `df` itself."""
    return with_bucket(df, col, out, quantile_boundaries(df.select(col), col, rows_per_bucket))


def with_ordinal(
    df: DataFrame,
    keys: list[str],
    order: list[str | Column],
    levels: list[str],
    ordinal: str = "_ord",
    total: str | None = None,
) -> DataFrame:
    """Add `ordinal`, the 0-based rank of each row within `keys` by `order`.

    `levels` name columns of `df`, coarse to fine, each non-decreasing along
    `order` within a key; the rank is computed as described in the module
    docstring.  `order` must be a total order within (keys, levels).  When
    `total` is given, the key's row count is added under that name.

    The per-group counts are aggregated map-side and materialized once with a
    reliable checkpoint (they are far smaller than the rows), so every prefix
    table reads them without recomputing the input.  The rows themselves are
    shuffled once, by (keys, levels), for the local rank, and the offset table,
    which carries the totals too, joins them on that same partitioning.
    """
    ensure_checkpoint_dir(df.sparkSession)
    group = keys + levels
    counts = df.groupBy(*group).agg(F.count(F.lit(1)).alias("_n")).checkpoint()
    offsets = counts
    starts = []
    for i, level in enumerate(levels):
        parent = keys + levels[:i]
        if i == len(levels) - 1:
            lc = counts.select(*parent, level, F.col("_n").alias("_ni"))
        else:
            lc = counts.groupBy(*parent, level).agg(F.sum("_n").alias("_ni"))
        w = Window.partitionBy(*parent).orderBy(level).rowsBetween(Window.unboundedPreceding, -1)
        lc = lc.select(*parent, level, F.coalesce(F.sum("_ni").over(w), F.lit(0)).alias(f"_s{i}"))
        offsets = offsets.join(lc, parent + [level])
        starts.append(F.col(f"_s{i}"))
    start = starts[0]
    for s in starts[1:]:
        start = start + s
    told = []
    if total is not None and keys:
        offsets = offsets.join(counts.groupBy(*keys).agg(F.sum("_n").cast("bigint").alias(total)), keys)
        told = [total]
    offsets = offsets.select(*group, start.cast("bigint").alias("_start"), *told)
    ranked = df.withColumn("_local", F.row_number().over(Window.partitionBy(*group).orderBy(*order)) - 1)
    # Build the hash table on the offsets: the ranked rows are already
    # partitioned by the group and must never be broadcast, whatever the
    # optimizer estimates from compressed input sizes.
    out = ranked.join(offsets.hint("shuffle_hash"), group)
    out = out.withColumn(ordinal, F.col("_start") + F.col("_local")).drop("_start", "_local")
    if total is not None and not keys:
        n = counts.agg(F.sum("_n")).first()[0] or 0
        out = out.withColumn(total, F.lit(int(n)).cast("bigint"))
    return out
