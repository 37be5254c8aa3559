"""Count windows: cut ordered rows into consecutive groups of n and assemble matrices.

A tumbling count window fires on every n-th row of its key and never emits an
incomplete tail.  The batch form ranks rows within their key with the
hot-key-safe ordinal, so a stream holding a large share of all rows is still
spread over many tasks; only the n rows of one window are ever gathered.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tessera.functions.text import dense_block
from tessera.operators.ordinal import add_quantile_bucket, with_bucket, with_ordinal


def window_positions(
    rows: DataFrame,
    n: Column,
    keys: list[str],
    order: str,
    boundaries: list[float] | None = None,
    earlier: DataFrame | None = None,
) -> DataFrame:
    """Rows with ``_ord`` (rank within key by `order`), ``window_id`` and ``complete``.

    `n` is the window size, constant within a key.  A row is in a complete
    window when its rank is below n times the number of whole windows.
    `boundaries` are quantile cut points of `order`; pass cut points taken from
    the raw order column to avoid extra passes over `rows`.  Rows of `earlier`,
    with the same columns, come before all of `rows`.
    """
    r = rows.withColumn("_n_win", n.cast("bigint"))
    if boundaries is None:
        r = add_quantile_bucket(r, order, "_bucket")
    else:
        r = with_bucket(r, order, "_bucket", boundaries)
    if earlier is not None:
        r = r.unionByName(earlier.withColumn("_n_win", n.cast("bigint")).withColumn("_bucket", F.lit(-1)))
    r = with_ordinal(r, keys, [order], ["_bucket"], ordinal="_ord", total="_total")
    whole = F.floor(F.col("_total") / F.col("_n_win")) * F.col("_n_win")
    return (
        r.withColumn("window_id", F.floor(F.col("_ord") / F.col("_n_win")).cast("bigint"))
        .withColumn("complete", F.col("_ord") < whole)
        .drop("_bucket")
    )


def count_windows(
    rows: DataFrame, n: Column, keys: list[str], order: str, boundaries: list[float] | None = None
) -> DataFrame:
    """Rows of complete windows with their ``window_id`` (0, 1, … per key)."""
    pos = window_positions(rows, n, keys, order, boundaries)
    return pos.where("complete").drop("complete", "_ord", "_total", "_n_win")


def open_window_rows(
    rows: DataFrame, n: Column, keys: list[str], order: str, boundaries: list[float] | None = None
) -> DataFrame:
    """Rows after a key's last complete window: fewer than n per key."""
    pos = window_positions(rows, n, keys, order, boundaries)
    return pos.where(~F.col("complete")).drop("complete", "_ord", "_total", "_n_win", "window_id")


def assemble_windows(windowed: DataFrame, n: Column, k: Column, keys: list[str], order: str) -> DataFrame:
    """One matrix per (keys, window_id): row i is the latest row (by `order`) with index i.

    An index with no row holds k nulls.  Input rows carry ``row_idx`` in [0, n)
    and ``vals``.  Returns (keys..., window_id, matrix).
    """
    w = windowed.withColumn("_n_win", n.cast("bigint")).withColumn("_k", k.cast("int"))
    row = F.struct(F.col("row_idx").cast("bigint").alias("i"), F.col(order).alias("at"), "vals")
    per_window = w.groupBy(*keys, "window_id").agg(
        F.sort_array(F.collect_list(row)).alias("_rows"), F.first("_n_win").alias("_n_win"), F.first("_k").alias("_k")
    )
    # Sorted by index and arrival, the latest row of an index is the one before the next index.
    rows = F.col("_rows")
    latest = F.filter(rows, lambda r, at: ~F.get(rows, at + 1)["i"].eqNullSafe(r["i"]))
    empty = F.array_repeat(F.lit(None).cast("int"), F.col("_k"))
    missing = _missing(F.col("_n_win"), F.transform(rows, lambda r: r["i"]))
    placed = F.concat(
        F.transform(latest, lambda r: F.struct(r["i"].alias("i"), r["vals"].alias("vals"))),
        F.transform(missing, lambda i: F.struct(i.alias("i"), empty.alias("vals"))),
    )
    return per_window.select(*keys, "window_id", F.transform(F.sort_array(placed), lambda r: r["vals"]).alias("matrix"))


def _missing(n: Column, present: Column) -> Column:
    """The indexes from 0 to n - 1 that `present` lacks, ascending."""
    return F.array_except(F.sequence(F.lit(0).cast("bigint"), n - 1), present)


def render_windows(assembled: DataFrame, keys: list[str]) -> DataFrame:
    """Each assembled matrix as one dense text block (rows end in a newline)."""
    return assembled.select(*keys, "window_id", dense_block(F.col("matrix")).alias("block"))


def window_gaps(windowed: DataFrame, n: Column, keys: list[str]) -> DataFrame:
    """Per complete window: ascending indexes with no row, and rows overwritten by a later one."""
    w = windowed.withColumn("_n_win", n.cast("bigint"))
    per = w.groupBy(*keys, "window_id").agg(
        F.collect_set(F.col("row_idx").cast("bigint")).alias("_present"),
        F.count(F.lit(1)).alias("_rows"),
        F.first("_n_win").alias("_n_win"),
    )
    return per.select(
        *keys,
        "window_id",
        _missing(F.col("_n_win"), F.col("_present")).alias("missing"),
        (F.col("_rows") - F.size("_present")).cast("int").alias("replaced"),
    )
