"""Product requests: validation, seeded generation, stored-matrix products and exports.

Every request names its operands by id in ``product_jobs``.  Requests are
deduplicated by job_id (resubmissions repeat the whole row) and checked before
any product runs: a right operand must have indexes exactly 0..k-1 once each,
rows of one width and no nulls.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tessera.functions.text import dense_line, indexed_line
from tessera.operators.multiply import matrix_power as power_of
from tessera.operators.multiply import DEFAULT_TILE, multiply, multiply_tiled
from tessera.operators.ordinal import add_quantile_bucket, with_ordinal
from tessera.operators.shape import matrix_shape, valid_operands
from tessera.session import new_work_dir, read_table
from tessera.sinks.text import write_dense
from tessera.sinks.text import write_indexed as write_indexed_text
from tessera.sources.generate import random_matrix_rows, seeded_requests
from tessera.sources.matrices import matrix_cells as cells_of
from tessera.sources.matrices import matrix_from_table as split_usable
from tessera.sources.matrices import product_requests, valid_right_matrices
from tessera.sources.indexed import indexed_line_errors, parse_indexed, read_indexed_table
from tessera.sources.text import read_lines


def requests(spark: SparkSession, data_dir: str, kind: str | None = None) -> DataFrame:
    return product_requests(read_table(spark, data_dir, "product_jobs"), kind)


# --- checks -----------------------------------------------------------------


def right_matrix_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Shape of every right-hand matrix: (matrix_id, row_count, width, reason, valid)."""
    shape = matrix_shape(read_table(spark, data_dir, "right_matrices"), "matrix_id")
    return shape.select("matrix_id", "row_count", "width", "reason", "valid")


def product_job_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether each distinct request can run, and if not the first reason why: (job_id, kind, status)."""
    jobs = requests(spark, data_dir)
    left_rows = read_table(spark, data_dir, "left_rows")
    left_ids = left_rows.select(F.col("matrix_id").alias("_id")).distinct().withColumn("_hit", F.lit(True))
    file_ids = read_table(spark, data_dir, "matrix_lines").select(F.col("file_id").alias("_id")).distinct()
    stream_ids = read_table(spark, data_dir, "row_arrivals").select(F.col("stream_id").alias("_id")).distinct()
    right_shape = matrix_shape(read_table(spark, data_dir, "right_matrices"), "matrix_id").select(
        F.col("matrix_id").alias("_id"), F.col("valid").alias("_valid")
    )
    left_shape = matrix_shape(left_rows, "matrix_id").select(
        F.col("matrix_id").alias("_id"),
        F.col("valid").alias("_valid"),
        (F.col("valid") & (F.col("width") == F.col("k"))).alias("_square"),
    )

    def flag(df: DataFrame, on: str, names: dict[str, str]) -> DataFrame:
        cols = [F.col(src).alias(dst) for src, dst in names.items()]
        return df.select(F.col("_id").alias(on + "_"), *cols)

    j = jobs.select("job_id", "kind", "left_id", "right_id", "n", "seed")
    j = j.join(flag(left_ids, "l_lr", {"_hit": "in_lr_left"}), F.col("left_id") == F.col("l_lr_"), "left")
    j = j.join(flag(left_ids, "r_lr", {"_hit": "in_lr_right"}), F.col("right_id") == F.col("r_lr_"), "left")
    j = j.join(flag(file_ids.withColumn("_hit", F.lit(True)), "l_ml", {"_hit": "in_ml"}), F.col("left_id") == F.col("l_ml_"), "left")
    j = j.join(flag(stream_ids.withColumn("_hit", F.lit(True)), "l_ra", {"_hit": "in_ra"}), F.col("left_id") == F.col("l_ra_"), "left")
    j = j.join(flag(right_shape, "r_rm", {"_valid": "rm_valid"}), F.col("right_id") == F.col("r_rm_"), "left")
    j = j.join(flag(left_shape, "l_ls", {"_square": "ls_left_square"}), F.col("left_id") == F.col("l_ls_"), "left")
    j = j.join(flag(left_shape, "r_ls", {"_valid": "ls_right_valid"}), F.col("right_id") == F.col("r_ls_"), "left")

    kind = F.col("kind")
    bad_size = F.col("n").isNull() | (F.col("n") < 1)

    def has(c: str):
        return F.coalesce(F.col(c), F.lit(False))

    rm_known = F.col("r_rm_").isNotNull()
    status = (
        F.when((kind == "seeded") & bad_size, "bad_size")
        .when((kind == "seeded") & F.col("seed").isNull(), "no_seed")
        .when((kind == "power") & bad_size, "bad_size")
        .when((kind == "power") & ~has("in_lr_left"), "unknown_left")
        .when((kind == "power") & ~has("ls_left_square"), "invalid_left")
        .when((kind == "stream") & bad_size, "bad_size")
        .when((kind == "table") & ~has("in_lr_left"), "unknown_left")
        .when((kind == "square") & ~has("in_lr_left"), "unknown_left")
        .when((kind == "file") & ~has("in_ml"), "unknown_left")
        .when((kind == "stream") & ~has("in_ra"), "unknown_left")
        .when(kind.isin("table", "file", "stream") & ~rm_known, "unknown_right")
        .when((kind == "square") & ~has("in_lr_right"), "unknown_right")
        .when(kind.isin("table", "file", "stream") & ~has("rm_valid"), "invalid_right")
        .when((kind == "square") & ~has("ls_right_valid"), "invalid_right")
        .otherwise("ok")
    )
    return j.select("job_id", "kind", status.alias("status"))


# --- stored matrices --------------------------------------------------------


def usable_left_rows(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    """left_rows split into usable rows and a quarantine (null index, null row or null value)."""
    return split_usable(read_table(spark, data_dir, "left_rows"))


def _kept_and_quarantined(spark: SparkSession, data_dir: str, target: str) -> DataFrame:
    """The usable left rows; all others are written to the table `<target>/quarantine`."""
    usable, bad = usable_left_rows(spark, data_dir)
    bad.write.mode("overwrite").parquet(f"{target}/quarantine")
    return usable


def matrix_from_table(spark: SparkSession, data_dir: str, out: str | None = None) -> DataFrame:
    """Usable left_rows rows in canonical form (matrix_id, row_idx, vals); others go to `<out>/quarantine`."""
    return _kept_and_quarantined(spark, data_dir, out or new_work_dir(spark, "matrices"))


def matrix_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cells of every left_rows row with an index and values: (matrix_id, row_idx, col_idx, val)."""
    rows = read_table(spark, data_dir, "left_rows").where(
        F.col("row_idx").isNotNull() & F.col("vals").isNotNull()
    )
    return cells_of(rows.select("matrix_id", "row_idx", "vals"), ["matrix_id"])


def write_indexed_query(spark: SparkSession, data_dir: str, out: str | None = None) -> DataFrame:
    """Write usable left rows as indexed text, one folder per matrix; return the lines read back."""
    root = out or new_work_dir(spark, "indexed")
    target = f"{root}/matrices"
    write_indexed_text(_kept_and_quarantined(spark, data_dir, root), target, "matrix_id")
    back = spark.read.text(target, lineSep="\n")
    if "matrix_id" not in back.columns:
        # Without a usable row there is no folder to take the column from.
        back = back.withColumn("matrix_id", F.lit(None))
    return back.select(F.col("matrix_id").cast("bigint"), F.col("value").alias("line"))


def write_dense_query(spark: SparkSession, data_dir: str, out: str | None = None, single_file: bool = False) -> DataFrame:
    """Write usable left rows as dense text in row order; read back with positions.

    Returns (matrix_id, pos, row_idx, line): pos is the line's position among
    its matrix's lines (part files in name order), and row_idx the index of
    the row written there.
    """
    root = out or new_work_dir(spark, "dense")
    target = f"{root}/matrices"
    rows = _kept_and_quarantined(spark, data_dir, root).withColumn("_line", dense_line(F.col("vals")))
    write_dense(rows, target, "matrix_id", single_file=single_file, tiebreak="_line")
    back = read_lines(spark, target).withColumn(
        "matrix_id", F.regexp_extract("file", r"matrix_id=(-?[0-9]+)", 1).cast("bigint")
    )
    back = with_ordinal(back, ["matrix_id"], ["pos"], ["file"], ordinal="_p").select(
        "matrix_id", F.col("_p").alias("pos"), F.col("value").alias("line")
    )
    ranked = add_quantile_bucket(rows.select("matrix_id", "row_idx", "_line"), "row_idx", "_b")
    ranked = with_ordinal(ranked, ["matrix_id"], ["row_idx", "_line"], ["_b"], ordinal="pos")
    return back.hint("merge").join(ranked.select("matrix_id", "pos", "row_idx"), ["matrix_id", "pos"]).select(
        "matrix_id", "pos", "row_idx", "line"
    )


# --- products of stored matrices --------------------------------------------


def _left_for_jobs(spark: SparkSession, data_dir: str, jobs: DataFrame) -> DataFrame:
    """All rows of the left matrices that `jobs` name, usable or not."""
    left = read_table(spark, data_dir, "left_rows").select("matrix_id", "row_idx", "vals")
    return left.join(jobs.select("job_id", F.col("left_id").alias("matrix_id"), "right_id"), "matrix_id")


def product_for_jobs(a: DataFrame, operands: DataFrame, jobs: DataFrame) -> DataFrame:
    """Multiply left rows (job_id, right_id, row_idx, vals) by their job's right operand.

    `operands` are valid right matrices as (right_id, row_idx, vals, k, c).
    Broadcast when all operands fit the limit, else tiled.
    Returns (job_id, row_idx, vals).
    """
    out = multiply(a, operands, "right_id", carry=["job_id"])
    return out.select("job_id", "row_idx", "vals")


def table_jobs(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    """Table requests whose right matrix is valid, and the valid operands keyed by right_id."""
    operands = valid_right_matrices(read_table(spark, data_dir, "right_matrices")).withColumnRenamed(
        "matrix_id", "right_id"
    )
    jobs = requests(spark, data_dir, "table").join(operands.select("right_id").distinct(), "right_id", "left_semi")
    return jobs, operands


def multiply_broadcast_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every usable left row of each table request times its right matrix: (job_id, row_idx, vals)."""
    jobs, operands = table_jobs(spark, data_dir)
    return product_for_jobs(_left_for_jobs(spark, data_dir, jobs).where("row_idx is not null"), operands, jobs)


def table_product_job(spark: SparkSession, data_dir: str, out: str | None = None) -> DataFrame:
    """Multiply stored left matrices by their requests' right matrices; write dense text per job.

    Unusable left rows are written to a quarantine table beside the output.
    Returns (job_id, row_idx, line).
    """
    target = out or new_work_dir(spark, "table-products")
    jobs, operands = table_jobs(spark, data_dir)
    a = _left_for_jobs(spark, data_dir, jobs)
    k = operands.select("right_id", "k").distinct()
    bad = a.join(k, "right_id").where(
        F.col("row_idx").isNull() | F.col("vals").isNull() | (F.size("vals") != F.col("k")) | F.exists("vals", lambda x: x.isNull())
    )
    bad.select("job_id", "matrix_id", "row_idx", "vals").write.mode("overwrite").parquet(f"{target}/quarantine")
    prod = product_for_jobs(a.where("row_idx is not null"), operands, jobs).withColumn("line", dense_line(F.col("vals")))
    write_dense(prod, f"{target}/products", "job_id", tiebreak="line")
    return prod.select("job_id", "row_idx", "line")


def square_jobs(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    """Square requests and their valid right operands (from left_rows) keyed by job_id."""
    jobs = requests(spark, data_dir, "square").select("job_id", "left_id", "right_id")
    left = read_table(spark, data_dir, "left_rows").select("matrix_id", "row_idx", "vals")
    b = valid_operands(left, "matrix_id")
    b_job = jobs.select("job_id", F.col("right_id").alias("matrix_id")).join(b, "matrix_id").drop("matrix_id")
    return jobs, b_job


def stored_product_requests(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    """Table and square requests that can run, (job_id, left_id, right_id, k), and their right matrices.

    Right matrices come from two tables, so `right_id` here tells these apart too.
    """
    every, found = requests(spark, data_dir), []
    for kind, table in (("table", "right_matrices"), ("square", "left_rows")):
        own = every.where(F.col("kind") == kind).select("job_id", "left_id", F.concat(F.lit(f"{table} "), "right_id").alias("right_id"))
        rows = read_table(spark, data_dir, table).select(F.concat(F.lit(f"{table} "), "matrix_id").alias("right_id"), "row_idx", "vals")
        found.append((own, valid_operands(rows.join(own.select("right_id").distinct(), "right_id", "left_semi"), "right_id")))
    jobs, operands = (first.unionByName(second) for first, second in zip(*found))
    return jobs.join(operands.select("right_id", "k").distinct(), "right_id"), operands


def multiply_tiled_query(spark: SparkSession, data_dir: str, tile: int = DEFAULT_TILE) -> DataFrame:
    """A = left matrix, B = right matrix (both from left_rows) per square request, tiled."""
    jobs, b_job = square_jobs(spark, data_dir)
    left = read_table(spark, data_dir, "left_rows").select("matrix_id", "row_idx", "vals")
    a = left.join(jobs.select("job_id", F.col("left_id").alias("matrix_id")), "matrix_id").where(
        F.col("row_idx").isNotNull()
    )
    return multiply_tiled(a.select("job_id", "row_idx", "vals"), b_job, "job_id", tile)


def matrix_power_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """M^n for each power request with a valid square M, as cells (job_id, row_idx, col_idx, val)."""
    jobs = requests(spark, data_dir, "power").where(F.col("n") >= 1).select("job_id", "left_id", "n")
    left = read_table(spark, data_dir, "left_rows").select("matrix_id", "row_idx", "vals")
    m = valid_operands(left, "matrix_id", square=True)
    m_job = jobs.select("job_id", F.col("left_id").alias("matrix_id")).join(m, "matrix_id").drop("matrix_id")
    p = power_of(m_job, jobs.select("job_id", "n").join(m_job.select("job_id").distinct(), "job_id"), "job_id")
    return cells_of(p, ["job_id"])


# --- seeded products ----------------------------------------------------------


def seeded_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return random_matrix_rows(seeded_requests(read_table(spark, data_dir, "product_jobs")))


def random_matrices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cells of A and B for every valid seeded request: (job_id, side, row_idx, col_idx, val)."""
    return cells_of(seeded_rows(spark, data_dir), ["job_id", "side"])


def seeded_product(rows: DataFrame) -> DataFrame:
    """C = A·B per job from generated rows: (job_id, row_idx, vals)."""
    a = rows.where(F.col("side") == "A").select("job_id", "row_idx", "vals")
    b = rows.where(F.col("side") == "B").select("job_id", "row_idx", "vals")
    b = b.withColumn("k", F.size("vals")).withColumn("c", F.size("vals"))
    return multiply(a, b, "job_id")


def generate_inputs_job(spark: SparkSession, data_dir: str, out: str | None = None) -> DataFrame:
    """Write A and B of each seeded request as indexed text under out/A and out/B.

    Returns (job_id, side, row_idx, line).
    """
    target = out or new_work_dir(spark, "seeded-inputs")
    rows = seeded_rows(spark, data_dir)
    for side in ("A", "B"):
        write_indexed_text(rows.where(F.col("side") == side).select("job_id", "row_idx", "vals"), f"{target}/{side}", "job_id")
    return rows.select("job_id", "side", "row_idx", indexed_line(F.col("row_idx"), F.col("vals")).alias("line"))


def batch_product_job(spark: SparkSession, data_dir: str, out: str | None = None, single_file: bool = False) -> DataFrame:
    """Write each seeded product as dense text in row order; returns (job_id, row_idx, line)."""
    target = out or new_work_dir(spark, "seeded-products")
    prod = seeded_product(seeded_rows(spark, data_dir)).withColumn("line", dense_line(F.col("vals")))
    write_dense(prod, target, "job_id", single_file=single_file)
    return prod.select("job_id", "row_idx", "line")


def _one_request(spark: SparkSession, n: int, seed: int) -> DataFrame:
    return spark.createDataFrame([(0, n, seed)], "job_id bigint, n bigint, seed bigint")


def write_seeded_product(spark: SparkSession, n: int, seed: int, out: str, single_file: bool = False) -> None:
    """Write the product of the seeded n x n pair A and B to folder `out` as dense text in row order, replacing it."""
    rows = seeded_product(random_matrix_rows(_one_request(spark, n, seed)))
    write_dense(rows.select("row_idx", "vals"), out, single_file=single_file)


def write_seeded_inputs(spark: SparkSession, n: int, seed: int, out: str) -> None:
    """Write the seeded n x n pair as indexed text to the folders `out`/A and `out`/B, replacing them."""
    rows = random_matrix_rows(_one_request(spark, n, seed))
    for side in ("A", "B"):
        write_indexed_text(rows.where(F.col("side") == side).select("row_idx", "vals"), f"{out}/{side}")


def stream_seeded_product(spark: SparkSession, n: int, seed: int, out: str, max_records_per_file: int | None = None) -> DataFrame:
    """Stream the seeded n x n matrix A through B and write the product as a text block to `out`/out/blocks: (row_idx, line).

    Called again with the same folder, it goes on from its checkpoint there and repeats nothing.
    """
    from tessera.streaming.jobs import streaming_product_job as run_job

    return run_job(spark, *_seeded_operands(_one_request(spark, n, seed)), out, max_records_per_file=max_records_per_file).select("row_idx", "line")


def _seeded_operands(reqs: DataFrame) -> tuple[DataFrame, DataFrame, DataFrame]:
    """The left rows, the right rows with their shape, and the requests (job_id, n) of seeded products."""
    rows = random_matrix_rows(reqs)
    a = rows.where(F.col("side") == "A").select("job_id", "row_idx", "vals")
    b = rows.where(F.col("side") == "B").select("job_id", "row_idx", "vals")
    return a, b.withColumn("k", F.size("vals")).withColumn("c", F.size("vals")), reqs.select("job_id", "n")


def _sha256_batches(batches):
    """mapInArrow body over (job_id, line) sorted by job then row: SHA-256 of each job's dense text."""
    import pyarrow as pa

    current, h = None, None
    jobs, digests = [], []
    for batch in batches:
        ids = batch.column(0).to_pylist()
        lines = batch.column(1).to_pylist()
        for j, line in zip(ids, lines):
            if j != current:
                if current is not None:
                    jobs.append(current)
                    digests.append(h.hexdigest())
                current, h = j, hashlib.sha256()
            h.update(line.encode("utf-8"))
            h.update(b"\n")
    if current is not None:
        jobs.append(current)
        digests.append(h.hexdigest())
    yield pa.RecordBatch.from_arrays(
        [pa.array(jobs, type=pa.int64()), pa.array(digests, type=pa.string())], names=["job_id", "sha256"]
    )


def product_digest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprint of each seeded product: n, cell sum, corner cells, dense-text bytes and SHA-256.

    Sums and byte counts are distributed aggregates.  SHA-256 is sequential by
    definition, so each job's lines are range partitioned by job, sorted by row
    and hashed as one stream inside a single task per job.
    """
    reqs = seeded_requests(read_table(spark, data_dir, "product_jobs"))
    prod = seeded_product(random_matrix_rows(reqs)).withColumn("line", dense_line(F.col("vals")))
    prod = prod.join(reqs.select("job_id", "n"), "job_id")
    row_sum = F.aggregate("vals", F.lit(0).cast("bigint"), lambda acc, v: acc + v.cast("bigint"))
    stats = prod.groupBy("job_id").agg(
        F.first("n").cast("int").alias("n"),
        F.sum(row_sum).cast("bigint").alias("cell_sum"),
        F.max(F.when(F.col("row_idx") == 0, F.element_at("vals", 1))).alias("first_cell"),
        F.max(F.when(F.col("row_idx") == F.col("n") - 1, F.element_at("vals", -1))).alias("last_cell"),
        F.sum(F.octet_length("line") + 1).cast("bigint").alias("text_bytes"),
    )
    schema = T.StructType([T.StructField("job_id", T.LongType()), T.StructField("sha256", T.StringType())])
    ordered = prod.select("job_id", "row_idx", "line").repartitionByRange("job_id").sortWithinPartitions(
        "job_id", "row_idx"
    )
    digests = ordered.select("job_id", "line").mapInArrow(_sha256_batches, schema)
    return stats.join(digests, "job_id").select(
        "job_id", "n", "cell_sum", "first_cell", "last_cell", "text_bytes", "sha256"
    )


# --- indexed text files -----------------------------------------------------------


def file_jobs_with_width(spark: SparkSession, data_dir: str) -> DataFrame:
    """File requests with k, the number of distinct row indexes of their right matrix."""
    right = read_table(spark, data_dir, "right_matrices")
    k = right.groupBy("matrix_id").agg(F.countDistinct("row_idx").alias("k"))
    jobs = requests(spark, data_dir, "file").select("job_id", "left_id", "right_id")
    return jobs.join(k.withColumnRenamed("matrix_id", "right_id"), "right_id")


def matrix_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "matrix_lines").select("file_id", "line_no", "line")


def read_indexed_matrix(spark: SparkSession, data_dir: str, strict: bool = False) -> DataFrame:
    """Parse each file request's lines with its right matrix's row count as width.

    Returns (job_id, file_id, line_no, row_idx, vals) for every good line.
    """
    return read_indexed_table(matrix_lines(spark, data_dir), file_jobs_with_width(spark, data_dir), strict)


def indexed_line_errors_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine of lines that cannot be parsed: (job_id, file_id, line_no, reason, line)."""
    return indexed_line_errors(matrix_lines(spark, data_dir), file_jobs_with_width(spark, data_dir))


def file_requests(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    """File requests with a valid right matrix (job_id, left_id, right_id, k, c), and the operands."""
    operands = valid_right_matrices(read_table(spark, data_dir, "right_matrices")).withColumnRenamed(
        "matrix_id", "right_id"
    )
    shape = operands.select("right_id", "k", "c").dropDuplicates(["right_id"])
    jobs = requests(spark, data_dir, "file").select("job_id", "left_id", "right_id").join(shape, "right_id")
    return jobs, operands


def file_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Batch form of the file product job: (job_id, file_id, line_no, row_idx, line)."""
    jobs, operands = file_requests(spark, data_dir)
    good = parse_indexed(matrix_lines(spark, data_dir), jobs).where(F.col("reason").isNull())
    prods = multiply(good, operands, "right_id", carry=["job_id", "file_id", "line_no"])
    return prods.select(
        "job_id", "file_id", "line_no", "row_idx", indexed_line(F.col("row_idx"), F.col("vals")).alias("line")
    )


def streaming_product_job(spark: SparkSession, data_dir: str, work_dir: str | None = None) -> DataFrame:
    """Seeded products through the streaming pipeline: (job_id, row_idx, line).

    A is staged as indexed text, read back as a file stream, multiplied by B
    and each request's n rows gathered by a count window into one text block.
    """
    from tessera.streaming.jobs import streaming_product_job as run_job

    reqs = seeded_requests(read_table(spark, data_dir, "product_jobs"))
    return run_job(spark, *_seeded_operands(reqs), work_dir or new_work_dir(spark, "seeded-stream"))


def table_product_fingerprint(spark: SparkSession, data_dir: str) -> DataFrame:
    """An order-independent fingerprint of each table request's product.

    Per request: rows, cell_sum (exact sum of all product cells) and two sums of
    the 32-bit halves of xxhash64(row_idx, line) over the rows.  Every part is
    a distributed sum, so outputs written by parallel writers in any order can
    be compared without sorting them or hashing them in one task.
    Returns (job_id, rows, cell_sum, hash_lo, hash_hi).
    """
    jobs, operands = table_jobs(spark, data_dir)
    prod = product_for_jobs(_left_for_jobs(spark, data_dir, jobs).where("row_idx is not null"), operands, jobs)
    h = F.xxhash64(F.col("row_idx"), dense_line(F.col("vals")))
    row_sum = F.aggregate("vals", F.lit(0).cast("bigint"), lambda acc, v: acc + v.cast("bigint"))
    return prod.groupBy("job_id").agg(
        F.count(F.lit(1)).alias("rows"),
        F.sum(row_sum).cast("bigint").alias("cell_sum"),
        F.sum(h.bitwiseAND(F.lit(0xFFFFFFFF))).cast("bigint").alias("hash_lo"),
        F.sum(F.shiftrightunsigned(h, 32)).cast("bigint").alias("hash_hi"),
    )
