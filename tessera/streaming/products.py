"""Streaming product jobs.

* `multiply_stream_job`: every arriving row times its request's right matrix,
  without state.
* `stream_product_job`: rows that count are gathered per request by a tumbling
  count window of n rows (state carried across micro-batches), multiplied, and
  written as text blocks of n lines plus a blank line; rows that do not count
  go to a quarantine sink.
* `file_product_job`: indexed text lines of left matrices are parsed with the
  width of their request's right matrix, good lines multiplied and written as
  indexed product lines by parallel writers; bad lines are quarantined with
  their reason, or fail the query in strict mode.
* `streaming_product_job`: seeded A is staged as indexed text, read back as a
  file stream, gathered per request, multiplied by B and written as one block.

Right matrices of any size will do: small ones are shipped to every task, and
larger ones are multiplied in tiles within each micro-batch.

Outputs are written per micro-batch under a folder named by the batch id
(replaced on replay) or through Spark's transactional file sink, and every
query keeps a checkpoint, so a restart neither loses nor repeats output.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tessera.functions.parse import parsed_columns
from tessera.sources.indexed import parse_indexed
from tessera.functions.text import dense_line, indexed_line
from tessera.operators.multiply import multiplier, usable_row
from tessera.streaming.runner import foreach_batch, with_trigger, write_batch_parquet, write_batch_text
from tessera.streaming.windows import on_windows


def _requested(operands: DataFrame, jobs: DataFrame) -> DataFrame:
    """The right operands that some request names."""
    return operands.join(jobs.select("right_id").distinct(), "right_id", "left_semi")


def multiply_stream_job(
    rows: DataFrame, jobs: DataFrame, operands: DataFrame, out: str, checkpoint: str, trigger: str | None = None
) -> StreamingQuery:
    """Write (job_id, seq, row_idx, vals) to `out`: each usable arrival times its request's right matrix.

    `rows` is a stream of (stream_id, seq, row_idx, vals); `jobs` is (job_id,
    left_id, right_id, k); `operands` are valid right matrices (right_id,
    row_idx, vals, k, c).  The row index is carried, not checked.
    """
    times = multiplier(_requested(operands, jobs), "right_id")
    joined = rows.select(F.col("stream_id").alias("left_id"), "seq", "row_idx", "vals").join(
        jobs.select("job_id", "left_id", "right_id", "k"), "left_id"
    )
    usable = joined.where(F.col("row_idx").isNotNull() & usable_row(F.col("vals"), F.col("k")))

    def handle(batch: DataFrame, batch_id: int) -> None:
        write_batch_parquet(times(batch, ["job_id", "seq"]).select("job_id", "seq", "row_idx", "vals"), out, batch_id)

    return foreach_batch(usable, handle, checkpoint, trigger)


def window_products(windows: DataFrame, jobs: DataFrame, times: Callable[[DataFrame, list[str]], DataFrame]) -> DataFrame:
    """(job_id, window_id, row_idx, vals): the rows of assembled left matrices times their right matrix.

    `windows` is (job_id, window_id, matrix), `jobs` has job_id, right_id and c.
    An index that no row of a window had gives a row of c nulls.
    """
    rows = windows.select("job_id", "window_id", F.posexplode("matrix").alias("at", "vals"))
    rows = rows.select("job_id", "window_id", F.col("at").cast("bigint").alias("row_idx"), "vals")
    rows = rows.join(jobs.select("job_id", "right_id", "c"), "job_id")
    absent = F.exists("vals", lambda v: v.isNull())
    columns = ["job_id", "window_id", "row_idx", "vals"]
    nulls = F.array_repeat(F.lit(None).cast("int"), F.col("c").cast("int"))
    return times(rows.where(~absent), ["job_id", "window_id"]).select(columns).union(rows.where(absent).withColumn("vals", nulls).select(columns))


def _write_windows(
    jobs: DataFrame, operands: DataFrame, out: str, one_writer: bool, max_records_per_file: int | None
) -> Callable[[DataFrame, int], None]:
    """A micro-batch handler that multiplies assembled windows and writes out/blocks and out/lines."""
    times = multiplier(_requested(operands, jobs), "right_id")

    def handle(batch: DataFrame, batch_id: int) -> None:
        # The state function must run once only, and so must the product.
        batch = batch.persist()
        lines = window_products(batch, jobs, times).select("job_id", "window_id", "row_idx", dense_line(F.col("vals")).alias("line")).persist()
        try:
            write_batch_parquet(lines, f"{out}/lines", batch_id)
            in_order = F.sort_array(F.collect_list(F.struct("row_idx", "line")))
            blocks = lines.groupBy("job_id", "window_id").agg(in_order.alias("rows"))
            text = blocks.select(F.array_join(F.transform("rows", lambda r: F.concat(r["line"], F.lit("\n"))), "").alias("value"))
            write_batch_text(text.repartition(1) if one_writer else text, f"{out}/blocks", batch_id, max_records_per_file)
        finally:
            lines.unpersist()
            batch.unpersist()

    return handle


def _split_counting(rows: DataFrame, jobs: DataFrame) -> tuple[DataFrame, DataFrame]:
    joined = rows.select(F.col("stream_id").alias("left_id"), "seq", "row_idx", "vals").join(
        F.broadcast(jobs), "left_id"
    )
    keep = (
        F.col("row_idx").isNotNull()
        & (F.col("row_idx") >= 0)
        & (F.col("row_idx") < F.col("n"))
        & usable_row(F.col("vals"), F.col("k"))
    )
    counted = joined.where(keep)
    rejected = joined.where(~F.coalesce(keep, F.lit(False)))
    return counted, rejected


def stream_product_job(
    rows: DataFrame,
    jobs: DataFrame,
    operands: DataFrame,
    out: str,
    checkpoint: str,
    trigger: str | None = None,
    max_records_per_file: int | None = None,
) -> list[StreamingQuery]:
    """Multiply streamed rows, gather count windows per request and write text blocks.

    `jobs` is (job_id, left_id, right_id, n, k, c) for requests with n >= 1 and
    a valid right matrix.  Writes out/blocks (n lines and a blank line per
    window), out/lines (job_id, window_id, row_idx, line) and out/quarantine
    (arrivals of a request that do not count).  Returns the two queries.
    """
    counted, rejected = _split_counting(rows, jobs)
    write = _write_windows(jobs, operands, out, False, max_records_per_file)
    handle = on_windows(rows.sparkSession, f"{checkpoint}/open", write)
    main = foreach_batch(counted.withColumn("width", F.col("k")), handle, f"{checkpoint}/windows", trigger)
    quarantine = (
        rejected.select("job_id", "left_id", "seq", "row_idx", "vals").writeStream.format("parquet")
        .option("path", f"{out}/quarantine")
        .option("checkpointLocation", f"{checkpoint}/quarantine")
        .outputMode("append")
    )
    return [main, with_trigger(quarantine, trigger).start()]


def file_product_job(
    lines: DataFrame,
    jobs: DataFrame,
    operands: DataFrame,
    out: str,
    checkpoint: str,
    trigger: str | None = None,
    strict: bool = False,
    writers: int | None = None,
    max_records_per_file: int | None = None,
) -> StreamingQuery:
    """Parse streamed indexed lines, multiply good ones and write indexed product lines.

    `lines` is a stream of (file_id, line_no, line); `jobs` is (job_id, left_id,
    right_id, k, c) for file requests with a valid right matrix.  Writes
    out/text (indexed product lines, unordered, `writers` parallel writers),
    out/rows (job_id, file_id, line_no, row_idx, line) and out/quarantine.
    """
    times = multiplier(_requested(operands, jobs), "right_id")

    def handle(batch: DataFrame, batch_id: int) -> None:
        parsed = parse_indexed(batch, jobs, strict).persist()
        try:
            bad = parsed.where(F.col("reason").isNotNull()).select("job_id", "file_id", "line_no", "reason", "line")
            write_batch_parquet(bad, f"{out}/quarantine", batch_id)
            prods = times(parsed.where(F.col("reason").isNull()), ["job_id", "file_id", "line_no"])
            rows = prods.select(
                "job_id", "file_id", "line_no", "row_idx", indexed_line(F.col("row_idx"), F.col("vals")).alias("line")
            ).persist()
            write_batch_parquet(rows, f"{out}/rows", batch_id)
            text = rows.select(F.col("line").alias("value"))
            if writers:
                text = text.repartition(int(writers))
            write_batch_text(text, f"{out}/text", batch_id, max_records_per_file)
            rows.unpersist()
        finally:
            parsed.unpersist()

    return foreach_batch(lines, handle, checkpoint, trigger)


def seeded_rows(staged: DataFrame, jobs: DataFrame) -> DataFrame:
    """Rows of seeded left matrices from their staged indexed lines, ready for one count window of n rows each.

    `staged` is a stream of (job_id, line); `jobs` is (job_id, n).
    """
    p = parsed_columns(F.col("line"), F.col("n"))
    parsed = staged.join(jobs.select("job_id", "n"), "job_id").select(
        "job_id", "n", p["row_idx"].alias("row_idx"), p["vals"].alias("vals"), p["reason"].alias("reason")
    )
    broken = F.raise_error(F.lit("staged matrix line could not be parsed"))
    checked = parsed.withColumn("row_idx", F.when(F.col("reason").isNull(), F.col("row_idx")).otherwise(broken))
    return checked.withColumn("width", F.col("n")).withColumn("seq", F.col("row_idx"))


def streaming_product_job_stream(
    spark: SparkSession,
    staged_dir: str,
    jobs: DataFrame,
    b_rows: DataFrame,
    out: str,
    checkpoint: str,
    trigger: str | None = None,
    max_records_per_file: int | None = None,
) -> StreamingQuery:
    """Read staged A (one folder per job_id) as a file stream, gather, multiply by B and write blocks.

    Blocks go to out/blocks through one writer; out/lines keeps (job_id,
    window_id, row_idx, line).
    """
    stream = spark.readStream.format("text").load(staged_dir).select(
        F.regexp_extract(F.col("_metadata.file_path"), r"job_id=(-?[0-9]+)", 1).cast("bigint").alias("job_id"),
        F.col("value").alias("line"),
    )
    # Each request has a right matrix of its own, named as the request is.
    own = jobs.select("job_id", F.col("job_id").alias("right_id"), F.col("n").alias("c"))
    write = _write_windows(own, b_rows.withColumnRenamed("job_id", "right_id"), out, True, max_records_per_file)
    handle = on_windows(spark, f"{checkpoint}-open", write)
    return foreach_batch(seeded_rows(stream, jobs), handle, checkpoint, trigger)
