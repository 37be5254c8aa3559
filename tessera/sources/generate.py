"""Reproducible seeded matrices from Java's 48-bit linear congruential generator.

Draws alternate between A and B in row-major order: A[i][j] is draw 2(i*n+j)
and B[i][j] is draw 2(i*n+j)+1 of one sequence, so a small matrix is not a
corner of a larger one.  Each row jumps straight to its first state in
O(log) steps and each value is a precomputed affine map of the row state, so
generation is independent of partitioning and needs no sequential scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tessera.functions.intmath import (
    LCG_INCREMENT,
    LCG_MULTIPLIER,
    MASK24,
    MASK48,
    bits_needed,
    lcg_draw,
    lcg_initial_state,
    lcg_jump,
)
from tessera.functions.kernels import sliced


def seeded_requests(jobs: DataFrame) -> DataFrame:
    """Distinct seeded requests that can run: n >= 1 and a seed."""
    return (
        jobs.where((F.col("kind") == "seeded") & (F.col("n") >= 1) & F.col("seed").isNotNull())
        .dropDuplicates(["job_id"])
        .select("job_id", F.col("n").cast("bigint").alias("n"), F.col("seed").cast("bigint").alias("seed"))
    )


def _jump(state: int, steps: int) -> int:
    """Generator state after `steps` steps, by folding the 2^b-step maps over the bits of `steps`."""
    a, c = LCG_MULTIPLIER, LCG_INCREMENT
    while steps:
        if steps & 1:
            state = (a * state + c) & MASK48
        a, c = (a * a) & MASK48, (a * c + c) & MASK48
        steps >>= 1
    return state


def _column_maps(n: int):
    """(a_m, c_m) for m = 1..2n as uint64 arrays: m steps map s to a_m*s + c_m (mod 2^48)."""
    import numpy as np

    a_m = np.empty(2 * n, dtype=np.uint64)
    c_m = np.empty(2 * n, dtype=np.uint64)
    a, c = LCG_MULTIPLIER, LCG_INCREMENT
    for m in range(2 * n):
        a_m[m], c_m[m] = a, c
        a, c = (LCG_MULTIPLIER * a) & MASK48, (LCG_MULTIPLIER * c + LCG_INCREMENT) & MASK48
    return a_m, c_m


def _generate_batches(batches):
    """mapInArrow body: (job_id, n, seed, row_idx) -> rows of A and B.

    Each row jumps to its first state once; the 2n states of the row are then
    a_m * s + c_m (mod 2^48) for precomputed per-column maps, evaluated as
    vector operations on 24-bit halves so that uint64 never overflows.
    """
    import numpy as np
    import pyarrow as pa

    maps: dict[int, tuple] = {}
    m24 = np.uint64(MASK24)
    m48 = np.uint64(MASK48)
    for batch in (part for whole in batches for part in sliced([whole], 2 * max(whole.column(1).to_pylist(), default=1))):
        jobs = batch.column(0).to_pylist()
        ns = batch.column(1).to_pylist()
        seeds = batch.column(2).to_pylist()
        rows = batch.column(3).to_pylist()
        out_job, out_side, out_row, out_vals = [], [], [], []
        for job, n, seed, i in zip(jobs, ns, seeds, rows):
            if n not in maps:
                maps[n] = _column_maps(n)
            a_m, c_m = maps[n]
            s = _jump((seed ^ LCG_MULTIPLIER) & MASK48, 2 * i * n)
            s_lo, s_hi = np.uint64(s & MASK24), np.uint64(s >> 24)
            a_lo, a_hi = a_m & m24, a_m >> np.uint64(24)
            cross = (a_hi * s_lo + a_lo * s_hi) & m24
            states = ((a_lo * s_lo + (cross << np.uint64(24))) + c_m) & m48
            draws = (states >> np.uint64(16)).astype(np.uint32).view(np.int32)
            for side, part in (("A", draws[0::2]), ("B", draws[1::2])):
                out_job.append(job)
                out_side.append(side)
                out_row.append(i)
                out_vals.append(part)
        offsets = np.zeros(len(out_vals) + 1, dtype=np.int32)
        if out_vals:
            offsets[1:] = np.cumsum([len(v) for v in out_vals])
            flat = np.concatenate(out_vals)
        else:
            flat = np.empty(0, dtype=np.int32)
        yield pa.RecordBatch.from_arrays(
            [
                pa.array(out_job, type=pa.int64()),
                pa.array(out_side, type=pa.string()),
                pa.array(out_row, type=pa.int64()),
                pa.ListArray.from_arrays(pa.array(offsets), pa.array(flat, type=pa.int32())),
            ],
            names=["job_id", "side", "row_idx", "vals"],
        )


GENERATED_SCHEMA = T.StructType(
    [
        T.StructField("job_id", T.LongType()),
        T.StructField("side", T.StringType()),
        T.StructField("row_idx", T.LongType()),
        T.StructField("vals", T.ArrayType(T.IntegerType())),
    ]
)


def random_matrix_rows(requests: DataFrame, partitions: int | None = None) -> DataFrame:
    """Rows of A and B for each request (job_id, n, seed): (job_id, side, row_idx, vals).

    The request list is tiny; its rows are spread over `partitions` tasks and
    each task generates its rows independently, so the result does not depend
    on partitioning and one large request does not run in one task.
    """
    n_parts = partitions or requests.sparkSession.sparkContext.defaultParallelism
    rows = requests.select(
        "job_id", "n", "seed", F.explode(F.sequence(F.lit(0).cast("bigint"), F.col("n") - 1)).alias("row_idx")
    ).repartition(n_parts, "job_id", "row_idx")
    return rows.mapInArrow(_generate_batches, GENERATED_SCHEMA)


def random_matrix_rows_sql(requests: DataFrame, partitions: int | None = None) -> DataFrame:
    """The same rows computed with Spark SQL expressions only (one jump-ahead per value).

    Slower than `random_matrix_rows`; kept as an independent implementation
    that tests compare against.
    """
    max_n = requests.agg(F.max("n")).first()[0]
    if max_n is None:
        return requests.sparkSession.createDataFrame([], GENERATED_SCHEMA)
    max_n = int(max_n)
    row_bits = bits_needed(2 * max_n * max_n)
    col_bits = bits_needed(2 * max_n + 2)
    n_parts = partitions or requests.sparkSession.sparkContext.defaultParallelism
    rows = requests.select(
        "job_id", "n", "seed", F.explode(F.sequence(F.lit(0).cast("bigint"), F.col("n") - 1)).alias("row_idx")
    ).repartition(n_parts, "job_id", "row_idx")
    s0 = lcg_initial_state(F.col("seed"))
    rows = rows.withColumn("_s", lcg_jump(s0, F.lit(2) * F.col("row_idx") * F.col("n"), row_bits))
    cols = F.sequence(F.lit(0).cast("bigint"), F.col("n") - 1)

    def side_values(offset: int):
        return F.transform(cols, lambda j: lcg_draw(lcg_jump(F.col("_s"), j * 2 + offset, col_bits)))

    both = rows.select(
        "job_id",
        "row_idx",
        F.array(
            F.struct(F.lit("A").alias("side"), side_values(1).alias("vals")),
            F.struct(F.lit("B").alias("side"), side_values(2).alias("vals")),
        ).alias("_sides"),
    )
    return both.select("job_id", "row_idx", F.explode("_sides").alias("_x")).select(
        "job_id", F.col("_x.side").alias("side"), "row_idx", F.col("_x.vals").alias("vals")
    )
