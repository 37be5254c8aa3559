"""Jobs over whole stored matrices: Gram matrices and the quarantine of unusable rows."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.operators.gram import gram_matrices
from tessera.plans.products import table_jobs
from tessera.session import new_work_dir, read_table
from tessera.sources.matrices import matrix_from_table


def gram_matrix_job(spark: SparkSession, data_dir: str, out: str | None = None) -> DataFrame:
    """The transpose of every stored left matrix times the matrix: (matrix_id, row_idx, vals).

    The products are written to `<out>/products`.  Rows without an index or with a missing
    value, and rows of another length than most of their matrix, go to `<out>/quarantine`.
    """
    target = out or new_work_dir(spark, "gram")
    usable, bad = matrix_from_table(read_table(spark, data_dir, "left_rows"))
    gram_matrices(usable).write.parquet(f"{target}/products")
    products = spark.read.parquet(f"{target}/products")
    widths = products.where("row_idx = 0").select("matrix_id", F.size("vals").alias("width"))
    other = usable.join(widths, "matrix_id", "left").where("width is null or size(vals) <> width").drop("width")
    bad.unionByName(other).write.parquet(f"{target}/quarantine")
    return products


def stored_row_errors(spark: SparkSession, data_dir: str, out: str | None = None) -> DataFrame:
    """Rows of left matrices that their table request can't use, with the first reason, written to `out`.

    Returns (job_id, matrix_id, row_idx, vals, reason).
    """
    target = out or f"{new_work_dir(spark, 'row-errors')}/rows"
    jobs, operands = table_jobs(spark, data_dir)
    widths = operands.select("right_id", "k").distinct()
    wanted = jobs.select("job_id", F.col("left_id").alias("matrix_id"), "right_id").join(widths, "right_id")
    reason = (
        F.when(F.col("row_idx").isNull(), "null_index")
        .when(F.col("vals").isNull(), "null_row")
        .when(F.size("vals") != F.col("k"), "wrong_width")
        .when(F.exists("vals", lambda x: x.isNull()), "null_value")
    )
    rows = read_table(spark, data_dir, "left_rows").join(wanted, "matrix_id").withColumn("reason", reason)
    rows.where("reason is not null").select("job_id", "matrix_id", "row_idx", "vals", "reason").write.parquet(target)
    return spark.read.parquet(target)
