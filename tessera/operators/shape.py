"""Shape checks for matrices stored as indexed rows.

A matrix can be used as a multiplication operand only when, counting identical
repeated rows once, its indexes are exactly 0..k-1 once each, every row has the
same non-zero length and no value is null.  An inner join on the index would
silently treat a missing row as zeros, so every product checks this first.
All checks are per-matrix aggregates, so a matrix with many rows is reduced by
partial aggregation rather than gathered into one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.session import ensure_checkpoint_dir

DUPLICATE_INDEX = "duplicate_index"
MISSING_INDEX = "missing_index"
RAGGED = "ragged"
NULL_VALUE = "null_value"
OK = "ok"


def matrix_shape(rows: DataFrame, key: str = "matrix_id") -> DataFrame:
    """One row per matrix: row_count, width, k, reason and valid.

    `rows` has columns (key, row_idx, vals).  ``row_count`` counts stored rows;
    ``k`` is the number of distinct rows; ``width`` the common length of vals or
    null when lengths differ or a row is null.
    """
    stored = rows.groupBy(key).agg(F.count(F.lit(1)).alias("row_count"))
    distinct_rows = rows.select(key, "row_idx", "vals").dropDuplicates([key, "row_idx", "vals"])
    per_index = distinct_rows.groupBy(key, "row_idx").agg(F.count(F.lit(1)).alias("_copies"))
    index_stats = per_index.groupBy(key).agg(
        F.max(F.when(F.col("row_idx").isNotNull(), F.col("_copies"))).alias("_max_copies"),
        F.sum(F.when(F.col("row_idx").isNull(), F.col("_copies")).otherwise(0)).alias("_null_index_rows"),
        F.min("row_idx").alias("_min_idx"),
        F.max("row_idx").alias("_max_idx"),
        F.sum("_copies").alias("k"),
    )
    size = F.size("vals")
    value_stats = distinct_rows.groupBy(key).agg(
        F.sum(F.col("vals").isNull().cast("int")).alias("_null_rows"),
        F.min(F.when(F.col("vals").isNotNull(), size)).alias("_min_w"),
        F.max(F.when(F.col("vals").isNotNull(), size)).alias("_max_w"),
        F.max(F.exists("vals", lambda x: x.isNull()).cast("int")).alias("_null_values"),
    )
    s = stored.join(index_stats, key).join(value_stats, key)
    uniform = (F.col("_null_rows") == 0) & (F.col("_min_w") == F.col("_max_w"))
    reason = (
        F.when(F.coalesce(F.col("_max_copies"), F.lit(1)) > 1, F.lit(DUPLICATE_INDEX))
        .when(
            (F.col("_null_index_rows") > 0)
            | (F.col("_min_idx") != 0)
            | (F.col("_max_idx") != F.col("k") - 1),
            F.lit(MISSING_INDEX),
        )
        .when(~uniform | (F.col("_min_w") == 0), F.lit(RAGGED))
        .when(F.col("_null_values") > 0, F.lit(NULL_VALUE))
        .otherwise(F.lit(OK))
    )
    return s.select(
        key,
        "row_count",
        F.when(uniform, F.col("_min_w")).cast("int").alias("width"),
        F.col("k").cast("bigint").alias("k"),
        reason.alias("reason"),
        (reason == OK).alias("valid"),
    )


def valid_operands(rows: DataFrame, key: str = "matrix_id", square: bool = False) -> DataFrame:
    """Distinct rows of the matrices that pass `matrix_shape` (and are k x k when `square`).

    Returns (key, row_idx, vals, k, c).
    """
    shape = matrix_shape(rows, key).where("valid")
    if square:
        shape = shape.where(F.col("width") == F.col("k"))
    shape = shape.select(key, "k", F.col("width").alias("c"))
    distinct_rows = rows.select(key, "row_idx", "vals").dropDuplicates([key, "row_idx", "vals"])
    # One row per matrix.  Operands are read several times: materialize once.
    ensure_checkpoint_dir(rows.sparkSession)
    return distinct_rows.join(F.broadcast(shape), key).checkpoint()
