"""Checking a matrix product without multiplying again.

For random vectors r, every right row w of a product satisfies w . r = a . (B r), where
a is the row of A that it comes from.  A wrong row passes one such check with a chance
of one half at most, as all is taken modulo 2^32, and 32 checks with a chance of 2^-32.
The work grows with the cells of A, B and the product, not with their multiplications.
"""

from __future__ import annotations

import secrets

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.functions.intmath import wrap32
from tessera.operators.multiply import multiply
from tessera.session import new_work_dir

CHECKS = 32


def _random_vectors(widths: DataFrame, checks: int, seed: int) -> DataFrame:
    """For each `width` a matrix with that many rows whose columns are random: (width, row_idx, vals, k, c)."""
    rows = widths.select("width", F.explode(F.sequence(F.lit(0).cast("bigint"), F.col("width") - 1)).alias("row_idx"))
    values = F.transform(F.sequence(F.lit(1), F.lit(checks)), lambda turn: wrap32(F.shiftright(F.xxhash64(F.lit(seed), "row_idx", turn), 16)))
    return rows.select("width", "row_idx", values.alias("vals"), F.col("width").alias("k"), F.lit(checks).cast("bigint").alias("c"))


def faulty_rows(a: DataFrame, b: DataFrame, written: DataFrame, key: str, checks: int = CHECKS, seed: int | None = None) -> DataFrame:
    """Rows of A's product with B that `written` lacks or has wrong: (key, row_idx, fault), fault 'missing' or 'wrong'.

    All three are (key, row_idx, vals); B has rows 0 to k-1 once each.  Rows of
    another width than B's, and rows with a null, are wrong.  A right row is never
    listed.  The vectors come from `seed`, by default a new one for each call, so
    that no fault can be made to fit them.
    """
    spark = a.sparkSession
    seed = secrets.randbits(63) if seed is None else seed
    # Products gather or cut their right operands, so these are kept as small tables.
    path = new_work_dir(spark, "product-check")
    shapes = b.groupBy(key).agg(F.count(F.lit(1)).alias("k"), F.max(F.size("vals")).cast("bigint").alias("width"))
    shapes.write.parquet(f"{path}/shapes")
    shapes = spark.read.parquet(f"{path}/shapes")
    vectors = _random_vectors(shapes.select("width").distinct(), checks, seed)
    multiply(b.join(shapes, key), vectors, "width", carry=[key]).select(key, "row_idx", "vals").write.parquet(f"{path}/right")
    right = spark.read.parquet(f"{path}/right").join(shapes.select(key, "k"), key).withColumn("c", F.lit(checks).cast("bigint"))

    expected = multiply(a, right, key).select(key, "row_idx", F.col("vals").alias("_expected"))
    sums = multiply(written.join(shapes, key), vectors, "width", carry=[key]).select(key, "row_idx", F.col("vals").alias("_found"))
    present = written.select(key, "row_idx").distinct().withColumn("_present", F.lit(True))
    # A row that was written twice must be right both times.
    compared = expected.join(present, [key, "row_idx"], "left").join(sums, [key, "row_idx"], "left")
    fault = F.when(F.col("_present").isNull(), "missing").when(F.col("_found").isNull() | (F.col("_found") != F.col("_expected")), "wrong")
    return compared.select(key, "row_idx", fault.alias("fault")).where("fault is not null").distinct()
