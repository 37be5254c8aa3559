"""Matrix sources: stored indexed vectors, embeddings and product requests."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tessera.operators.shape import matrix_shape
from tessera.session import ensure_checkpoint_dir

INT32_MIN = -(2**31)
INT32_MAX = 2**31 - 1
QUANT_SCALE = 2**30


def _no_null_value(vals: Column) -> Column:
    return ~F.exists(vals, lambda x: x.isNull())


def matrix_from_table(df: DataFrame, key: str = "matrix_id", index: str = "row_idx", values: str = "vals") -> tuple[DataFrame, DataFrame]:
    """Split stored indexed vectors into usable rows and a quarantine.

    Usable rows have a non-null index and non-null values with no null element;
    they are returned as (key, row_idx BIGINT, vals ARRAY<INT>) unchanged in length
    and order.  Everything else goes to the quarantine with the same columns.
    """
    rows = df.select(
        F.col(key).alias(key),
        F.col(index).cast("bigint").alias("row_idx"),
        F.col(values).cast("array<int>").alias("vals"),
    )
    good = F.col("row_idx").isNotNull() & F.col("vals").isNotNull() & _no_null_value(F.col("vals"))
    return rows.where(good), rows.where(~good)


def matrix_cells(rows: DataFrame, keys: list[str] | None = None) -> DataFrame:
    """One row per value: (keys..., row_idx, col_idx, val), col_idx 0-based; null values kept."""
    keys = keys or []
    return rows.select(*keys, "row_idx", F.posexplode("vals").alias("col_idx", "val")).select(
        *keys, "row_idx", F.col("col_idx").cast("int"), F.col("val").cast("int")
    )


def quantised_embeddings(emb: DataFrame, width: int = 64) -> DataFrame:
    """Embeddings as int32 rows: (row_idx = vec_id, vals = floor(x * 2^30)).

    A vector is used only when it holds exactly `width` finite, non-null values
    whose quantised form fits in signed 32 bits; others are skipped.
    """
    e = F.col("embedding")

    def finite(x: Column) -> Column:
        return x.isNotNull() & ~F.isnan(x) & (F.abs(x) != F.lit(float("inf")))

    q = F.transform(e, lambda x: F.when(finite(x), F.floor(x.cast("double") * F.lit(float(QUANT_SCALE)))))
    usable = (
        e.isNotNull()
        & (F.size(e) == width)
        & F.forall(e, finite)
        & F.forall(q, lambda v: (v >= F.lit(INT32_MIN)) & (v <= F.lit(INT32_MAX)))
    )
    return emb.where(usable).select(
        F.col("vec_id").cast("bigint").alias("row_idx"),
        F.transform(q, lambda v: v.cast("int")).alias("vals"),
    )


def product_requests(jobs: DataFrame, kind: str | None = None) -> DataFrame:
    """Distinct product requests; resubmissions repeat a whole row under the same job_id."""
    df = jobs
    if kind is not None:
        df = df.where(F.col("kind") == kind)
    return df.dropDuplicates(["job_id"])


def valid_right_matrices(right: DataFrame) -> DataFrame:
    """Right operands that pass the shape check, as distinct rows (matrix_id, row_idx, vals, k, c).

    The result is read several times (size check, gathering, shapes), so it is
    materialized once with a reliable checkpoint.
    """
    ensure_checkpoint_dir(right.sparkSession)
    shape = matrix_shape(right, "matrix_id").where("valid").select(
        "matrix_id", "k", F.col("width").alias("c")
    )
    rows = right.select("matrix_id", "row_idx", F.col("vals").cast("array<int>")).dropDuplicates(
        ["matrix_id", "row_idx", "vals"]
    )
    return rows.join(F.broadcast(shape), "matrix_id").checkpoint()
