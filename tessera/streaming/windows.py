"""Tumbling count windows over streams, which assemble matrices.

Between micro-batches only the rows of unfinished windows are kept, fewer than
n for each key, and the number of windows each key has had.  A micro-batch's
rows are ranked behind the kept ones by the batch operator, so those of a
single stream are spread over many tasks, and every complete window is emitted
once, as a matrix whose row i is the latest row with index i (nulls where no row
had the index).  With micro-batches arriving in order the result equals the
batch form.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.operators.windows import assemble_windows, window_positions
from tessera.session import if_small
from tessera.streaming.upsert import VersionedTable


def on_windows(
    spark: SparkSession, path: str, handle: Callable[[DataFrame, int], None], key: str = "job_id", order: str = "seq"
) -> Callable[[DataFrame, int], None]:
    """A micro-batch handler that gives `handle` the matrices of complete windows: (key, window_id, matrix).

    Its batches have (key, order, row_idx, vals, n, width): only rows that count
    (index in [0, n), exactly `width` non-null values) should be passed.  What is
    kept lies under `path`, named by the batch id, so a batch that runs again
    after a restart starts from the same rows and emits the same windows.
    """
    open_rows, finished = VersionedTable(spark, f"{path}/rows"), VersionedTable(spark, f"{path}/finished")
    columns = [key, order, "row_idx", "vals", "n", "width"]

    def advance(batch: DataFrame, batch_id: int) -> None:
        rows = batch.select(*columns).persist()
        placed = window_positions(rows, F.col("n"), [key], order, earlier=open_rows.latest_before(batch_id)).persist()
        try:
            matrices = assemble_windows(placed.where("complete"), F.col("n"), F.col("width"), [key], order)
            counts = placed.groupBy(key).agg(F.floor(F.max("_total") / F.max("n")).alias("windows"))
            before = finished.latest_before(batch_id)
            if before is not None:
                matrices = matrices.join(if_small(before), key, "left").select(
                    key, (F.col("window_id") + F.coalesce("windows", F.lit(0))).alias("window_id"), "matrix"
                )
                counts = before.unionByName(counts).groupBy(key).agg(F.sum("windows").alias("windows"))
            handle(matrices, batch_id)
            finished.write(counts, batch_id)
            open_rows.write(placed.where(~F.col("complete")).select(*columns), batch_id)
        finally:
            placed.unpersist()
            rows.unpersist()

    return advance
