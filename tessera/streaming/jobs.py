"""Streaming jobs over folders of files, run until the available input is processed.

Each function starts a checkpointed query over a source folder, waits for it
(available-now trigger by default, or a processing-time trigger), and returns
the job's output read back as a DataFrame.  Calling a function again with the
same `work_dir` resumes from the checkpoint: files already processed are not
read again and their output is not repeated.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tessera.streaming import counts, products
from tessera.functions.text import indexed_line
from tessera.operators.multiply import usable_row
from tessera.streaming.runner import batch_path, foreach_batch, is_written, run, with_trigger, write_batch_parquet, write_batch_text
from tessera.streaming.upsert import MergeOnReadTable, complete_versions
from tessera.streaming.windows import on_windows
from tessera.sources.indexed import parse_indexed
from tessera.sources.text import positions_in_batch, read_lines, stream_lines

#: Text files roll after this many records within a micro-batch.
RECORDS_PER_FILE = 1_000_000

ARRIVAL_SCHEMA = T.StructType(
    [
        T.StructField("seq", T.LongType()),
        T.StructField("stream_id", T.LongType()),
        T.StructField("row_idx", T.LongType()),
        T.StructField("vals", T.ArrayType(T.IntegerType())),
        T.StructField("sent_at", T.TimestampType()),
        T.StructField("arrived_at", T.TimestampType()),
    ]
)

MATRIX_LINE_SCHEMA = T.StructType(
    [
        T.StructField("file_id", T.LongType()),
        T.StructField("line_no", T.LongType()),
        T.StructField("line", T.StringType()),
    ]
)


def _read_batches(spark: SparkSession, root: str, schema: str) -> DataFrame:
    """All per-batch Parquet outputs under `root`; an empty DataFrame of DDL `schema` when there are none."""
    if not complete_versions(spark, root):
        return spark.createDataFrame([], schema)
    return spark.read.option("basePath", root).parquet(f"{root}/batch=*").drop("batch")


def arrival_stream(spark: SparkSession, source_dir: str, max_files_per_trigger: int | None = 1) -> DataFrame:
    """Row arrivals as a stream of Parquet files with a fixed schema, oldest files first."""
    r = spark.readStream.schema(ARRIVAL_SCHEMA)
    if max_files_per_trigger:
        r = r.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return r.parquet(source_dir)


def matrix_line_stream(spark: SparkSession, source_dir: str, max_files_per_trigger: int | None = 1) -> DataFrame:
    """Indexed matrix lines (file_id, line_no, line) as a stream of Parquet files with a fixed schema."""
    r = spark.readStream.schema(MATRIX_LINE_SCHEMA)
    if max_files_per_trigger:
        r = r.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return r.parquet(source_dir)


# --- text -------------------------------------------------------------------


def read_text_lines_stream(
    spark: SparkSession, source_dir: str, work_dir: str, max_files_per_trigger: int | None = 1, trigger: str | None = None
) -> DataFrame:
    """Read text files as a file stream into (file, pos, value), positions computed per micro-batch."""
    out = f"{work_dir}/lines"
    lines = stream_lines(spark, source_dir, max_files_per_trigger)

    def handle(batch: DataFrame, batch_id: int) -> None:
        write_batch_parquet(positions_in_batch(batch).select("file", "pos", "value"), out, batch_id)

    run(foreach_batch(lines, handle, f"{work_dir}/checkpoint", trigger))
    return _read_batches(spark, out, "file string, pos bigint, value string")


def write_text_stream(
    spark: SparkSession,
    source_dir: str,
    work_dir: str,
    writers: int | None = None,
    max_records_per_file: int = 1_000_000,
    trigger: str | None = None,
    max_files_per_trigger: int | None = 1,
) -> DataFrame:
    """Append the lines of a text file stream to rolling UTF-8 files; return the output read back.

    Files roll at every micro-batch (use a trigger of at most 15 minutes) and
    after `max_records_per_file` records; `writers` sets the number of parallel
    writers.  Spark's file sink records committed files in its log, so a
    restart neither loses nor repeats a record.
    """
    out = f"{work_dir}/text"
    lines = stream_lines(spark, source_dir, max_files_per_trigger).select("value")
    if writers:
        lines = lines.repartition(int(writers))
    writer = (
        lines.writeStream.format("text")
        .option("path", out)
        .option("checkpointLocation", f"{work_dir}/checkpoint")
        .option("maxRecordsPerFile", str(int(max_records_per_file)))
        .outputMode("append")
    )
    run(with_trigger(writer, trigger).start())
    return spark.read.text(out, lineSep="\n")


def running_count_stream(
    spark: SparkSession, source_dir: str, work_dir: str, max_files_per_trigger: int | None = 1, trigger: str | None = None
) -> DataFrame:
    """Per-occurrence running counts (word, cnt) of a text file stream."""
    lines = stream_lines(spark, source_dir, max_files_per_trigger)
    out = f"{work_dir}/counts"
    run(counts.running_count_stream(lines, out, f"{work_dir}/checkpoint", f"{work_dir}/totals", trigger))
    return _read_batches(spark, out, "word string, cnt bigint")


def word_count_job(
    spark: SparkSession,
    source_dir: str,
    work_dir: str,
    max_files_per_trigger: int | None = 1,
    trigger: str | None = None,
    console: bool = True,
) -> DataFrame:
    """'(word,count)' records for every occurrence, printed and kept: (word, cnt, record)."""
    lines = stream_lines(spark, source_dir, max_files_per_trigger)
    out = f"{work_dir}/records"
    run(
        counts.running_count_stream(
            lines, out, f"{work_dir}/checkpoint", f"{work_dir}/totals", trigger, records=True, console=console
        )
    )
    return _read_batches(spark, out, "word string, cnt bigint, record string")


def word_totals_upsert_stream(
    spark: SparkSession, source_dir: str, work_dir: str, max_files_per_trigger: int | None = 1, trigger: str | None = None
) -> DataFrame:
    """Word totals kept current by merging each micro-batch; returns the table: (word, cnt)."""
    lines = stream_lines(spark, source_dir, max_files_per_trigger)
    table = MergeOnReadTable(spark, f"{work_dir}/totals", ["word"], "sum", ["cnt"])
    run(counts.word_totals_upsert(lines, table, f"{work_dir}/checkpoint", trigger))
    try:
        return table.read()
    except FileNotFoundError:
        return spark.createDataFrame([], "word string, cnt bigint")


def daily_top_words(
    spark: SparkSession, source_dir: str, work_dir: str, top: int = 10, max_files_per_trigger: int | None = 1, trigger: str | None = None
) -> DataFrame:
    """The most frequent words of each day on which text arrived: (day, rank, word, cnt).

    Files lie in folders named `day=YYYY-MM-DD`.  Equal counts rank by word.  Counts
    and the report of each day are kept in `work_dir` and brought up to date with
    every micro-batch, so the report can be read at any time.
    """
    lines = stream_lines(spark, source_dir, max_files_per_trigger)
    day = F.regexp_extract("file", r"/day=([0-9]{4}-[0-9]{2}-[0-9]{2})/", 1).cast("date")
    report = counts.DailyReport(spark, work_dir, top)
    run(foreach_batch(lines.select(day.alias("day"), "value"), report.update, f"{work_dir}/checkpoint", trigger))
    return report.read()


# --- matrix files -----------------------------------------------------------


def import_matrices(spark: SparkSession, source_dir: str, jobs: DataFrame, work_dir: str) -> DataFrame:
    """Import folders of indexed text, `file_id=<id>`, as matrix rows with one row for each index: (job_id, row_idx, vals).

    `jobs` is (job_id, left_id, k): the file to read and how many values of a line
    count.  Of several good lines with one index the last stays, by file name and
    then place in the file.  Lines that can't be read never replace a row and go to
    `work_dir`/quarantine.  The rows are written to `work_dir`/rows.
    """
    parsed = _parsed_files(read_lines(spark, source_dir), jobs)
    _unreadable(parsed).write.parquet(f"{work_dir}/quarantine")
    rows = MergeOnReadTable(spark, f"{work_dir}/rows", *MATRIX_ROWS)
    rows.merge(parsed.where("reason is null"), 0)
    return rows.read().select("job_id", "row_idx", "vals")


def import_matrix_stream(
    spark: SparkSession, source_dir: str, jobs: DataFrame, work_dir: str, max_files_per_trigger: int | None = 1, trigger: str | None = None
) -> DataFrame:
    """`import_matrices` for files that keep arriving: each micro-batch merges its rows into the table.

    The result doesn't depend on how files are dealt over micro-batches, and calling
    it again with the same `work_dir` reads new files only.
    """
    rows = MergeOnReadTable(spark, f"{work_dir}/rows", *MATRIX_ROWS)

    def handle(batch: DataFrame, batch_id: int) -> None:
        parsed = _parsed_files(positions_in_batch(batch), jobs).persist()
        try:
            write_batch_parquet(_unreadable(parsed), f"{work_dir}/quarantine", batch_id)
            rows.merge(parsed.where("reason is null"), batch_id)
        finally:
            parsed.unpersist()

    run(foreach_batch(stream_lines(spark, source_dir, max_files_per_trigger), handle, f"{work_dir}/checkpoint", trigger))
    if not complete_versions(spark, rows.changes_path):
        return spark.createDataFrame([], "job_id bigint, row_idx bigint, vals array<int>")
    return rows.read().select("job_id", "row_idx", "vals")


#: The table of imported rows: its keys, the merge rule, what is kept, and what tells the last line.
MATRIX_ROWS = (["job_id", "row_idx"], "latest", ["vals"], "place")


def _parsed_files(lines: DataFrame, jobs: DataFrame) -> DataFrame:
    file_id = F.regexp_extract("file", r"/file_id=(-?[0-9]+)/", 1).cast("bigint")
    named = lines.select(file_id.alias("file_id"), F.struct("file", "pos").alias("place"), F.col("pos").alias("line_no"), F.col("value").alias("line"))
    return parse_indexed(named, jobs.select("job_id", "left_id", "k"))


def _unreadable(parsed: DataFrame) -> DataFrame:
    return parsed.where("reason is not null").select("job_id", "file_id", F.col("place.file").alias("file"), "line_no", "reason", "line")


# --- matrix streams ---------------------------------------------------------


def current_rows_upsert(
    spark: SparkSession, source_dir: str, work_dir: str, max_files_per_trigger: int | None = 1, trigger: str | None = None
) -> DataFrame:
    """Latest row per (stream_id, row_idx) by seq, merged per micro-batch into a table."""
    rows = arrival_stream(spark, source_dir, max_files_per_trigger).where(
        F.col("row_idx").isNotNull() & F.col("vals").isNotNull()
    )
    table = MergeOnReadTable(
        spark, f"{work_dir}/current", ["stream_id", "row_idx"], "latest", ["seq", "vals", "arrived_at"], "seq"
    )

    def handle(batch: DataFrame, batch_id: int) -> None:
        table.merge(batch.select("stream_id", "row_idx", "seq", "vals", "arrived_at"), batch_id)

    run(foreach_batch(rows, handle, f"{work_dir}/checkpoint", trigger))
    try:
        return table.read().select("stream_id", "row_idx", "seq", "vals", "arrived_at")
    except FileNotFoundError:
        return spark.createDataFrame(
            [], "stream_id bigint, row_idx bigint, seq bigint, vals array<int>, arrived_at timestamp"
        )


def live_products(
    spark: SparkSession,
    source_dir: str,
    jobs: DataFrame,
    operands: DataFrame,
    work_dir: str,
    max_files_per_trigger: int | None = 1,
    trigger: str | None = None,
) -> DataFrame:
    """The product of each stream's current rows, readable at any time: (job_id, row_idx, seq, vals).

    `jobs` is (job_id, left_id, right_id, n, k, c).  The latest usable row at an index in
    [0, n) counts, in whatever order rows are read; of each micro-batch only the latest rows
    are multiplied.  Rows that don't count go to `work_dir`/quarantine.
    """
    times = products.multiplier(products._requested(operands, jobs), "right_id")
    current = MergeOnReadTable(spark, f"{work_dir}/current", ["job_id", "row_idx"], "latest", ["vals"], "seq")
    newest = MergeOnReadTable(spark, "", ["job_id", "row_idx"], "latest", ["vals", "right_id"], "seq")

    def handle(batch: DataFrame, batch_id: int) -> None:
        counted, rejected = products._split_counting(batch, jobs)
        write_batch_parquet(rejected.select("job_id", "left_id", "seq", "row_idx", "vals"), f"{work_dir}/quarantine", batch_id)
        current.merge(times(newest.reduce(counted), ["job_id", "seq"]), batch_id)

    run(foreach_batch(arrival_stream(spark, source_dir, max_files_per_trigger), handle, f"{work_dir}/checkpoint", trigger))
    if not complete_versions(spark, current.changes_path):
        return spark.createDataFrame([], "job_id bigint, row_idx bigint, seq bigint, vals array<int>")
    return current.read().select("job_id", "row_idx", "seq", "vals")


def large_products(
    spark: SparkSession,
    source_dir: str,
    jobs: DataFrame,
    operands: DataFrame,
    work_dir: str,
    max_files_per_trigger: int | None = 1,
    trigger: str | None = None,
    max_records_per_file: int | None = RECORDS_PER_FILE,
) -> DataFrame:
    """Stream stored matrix rows through right matrices of any size and write indexed lines: (job_id, row_idx, line).

    `jobs` is (job_id, left_id, right_id, k), `operands` the valid right matrices.  Where these are too
    large to send to every task, each micro-batch is multiplied tile by tile.  The lines go to text
    files under `work_dir`/text, which roll with each micro-batch and after `max_records_per_file`
    records; a trigger of at most 15 minutes bounds their age.  Unusable rows go to `work_dir`/quarantine.
    """
    times = products.multiplier(products._requested(operands, jobs), "right_id")
    reader = spark.readStream.schema("matrix_id bigint, row_idx bigint, vals array<int>")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))

    def handle(batch: DataFrame, batch_id: int) -> None:
        rows = batch.withColumnRenamed("matrix_id", "left_id").join(jobs.select("job_id", "left_id", "right_id", "k"), "left_id")
        usable = F.col("row_idx").isNotNull() & usable_row(F.col("vals"), F.col("k"))
        write_batch_parquet(rows.where(~F.coalesce(usable, F.lit(False))), f"{work_dir}/quarantine", batch_id)
        lines = times(rows.where(usable), ["job_id"]).select("job_id", "row_idx", indexed_line(F.col("row_idx"), F.col("vals")).alias("line"))
        write_batch_parquet(lines, f"{work_dir}/lines", batch_id)
        # The product is read back, not worked out again.
        written = spark.read.parquet(batch_path(f"{work_dir}/lines", batch_id))
        write_batch_text(written.select("line"), f"{work_dir}/text", batch_id, max_records_per_file)

    run(foreach_batch(reader.parquet(source_dir), handle, f"{work_dir}/checkpoint", trigger))
    return _read_batches(spark, f"{work_dir}/lines", "job_id bigint, row_idx bigint, line string")


def multiply_stream(
    spark: SparkSession,
    source_dir: str,
    jobs: DataFrame,
    operands: DataFrame,
    work_dir: str,
    max_files_per_trigger: int | None = 1,
    trigger: str | None = None,
) -> DataFrame:
    """Products of arriving rows, appended as they arrive: (job_id, seq, row_idx, vals)."""
    rows = arrival_stream(spark, source_dir, max_files_per_trigger)
    out = f"{work_dir}/products"
    run(products.multiply_stream_job(rows, jobs, operands, out, f"{work_dir}/checkpoint", trigger))
    return _read_batches(spark, out, "job_id bigint, seq bigint, row_idx bigint, vals array<int>")


def assemble_stream(
    spark: SparkSession,
    source_dir: str,
    jobs: DataFrame,
    work_dir: str,
    max_files_per_trigger: int | None = 1,
    trigger: str | None = None,
) -> DataFrame:
    """Matrices of complete count windows per request, each emitted once: (job_id, window_id, matrix)."""
    rows = arrival_stream(spark, source_dir, max_files_per_trigger)
    counted, _ = products._split_counting(rows, jobs)
    out = f"{work_dir}/windows"
    handle = on_windows(spark, f"{work_dir}/open", lambda matrices, batch_id: write_batch_parquet(matrices, out, batch_id))
    run(foreach_batch(counted.withColumn("width", F.col("k")), handle, f"{work_dir}/checkpoint", trigger))
    return _read_batches(spark, out, "job_id bigint, window_id bigint, matrix array<array<int>>")


def stream_product_job(
    spark: SparkSession,
    source_dir: str,
    jobs: DataFrame,
    operands: DataFrame,
    work_dir: str,
    max_files_per_trigger: int | None = 1,
    trigger: str | None = None,
    max_records_per_file: int | None = RECORDS_PER_FILE,
) -> DataFrame:
    """Windowed products written as text blocks; returns (job_id, window_id, row_idx, line)."""
    rows = arrival_stream(spark, source_dir, max_files_per_trigger)
    out = f"{work_dir}/out"
    queries = products.stream_product_job(rows, jobs, operands, out, f"{work_dir}/checkpoint", trigger, max_records_per_file)
    for q in queries:
        run(q)
    return _read_batches(spark, f"{out}/lines", "job_id bigint, window_id bigint, row_idx bigint, line string")


def file_product_job(
    spark: SparkSession,
    source_dir: str,
    jobs: DataFrame,
    operands: DataFrame,
    work_dir: str,
    strict: bool = False,
    writers: int | None = None,
    max_files_per_trigger: int | None = 1,
    trigger: str | None = None,
    max_records_per_file: int | None = RECORDS_PER_FILE,
) -> DataFrame:
    """Indexed product lines of streamed matrix files; returns (job_id, file_id, line_no, row_idx, line)."""
    lines = matrix_line_stream(spark, source_dir, max_files_per_trigger)
    out = f"{work_dir}/out"
    run(products.file_product_job(lines, jobs, operands, out, f"{work_dir}/checkpoint", trigger, strict, writers, max_records_per_file))
    return _read_batches(
        spark, f"{out}/rows", "job_id bigint, file_id bigint, line_no bigint, row_idx bigint, line string"
    )


def streaming_product_job(
    spark: SparkSession,
    a_rows: DataFrame,
    b_rows: DataFrame,
    jobs: DataFrame,
    work_dir: str,
    trigger: str | None = None,
    max_records_per_file: int | None = RECORDS_PER_FILE,
) -> DataFrame:
    """Stage A as indexed text, stream it back through B and gather each product by a count window.

    `a_rows` is (job_id, row_idx, vals); `b_rows` is (job_id, row_idx, vals, k, c);
    `jobs` is (job_id, n).  Blocks of n lines and a blank line are written by one
    writer under work_dir/out/blocks; returns (job_id, row_idx, line).
    """
    from tessera.sinks.text import write_indexed

    staged = f"{work_dir}/staged"
    if not is_written(spark, staged):
        # Staged anew, A would look like new input to a job that starts again.
        write_indexed(a_rows, staged, "job_id")
    out = f"{work_dir}/out"
    run(products.streaming_product_job_stream(spark, staged, jobs, b_rows, out, f"{work_dir}/checkpoint", trigger, max_records_per_file))
    lines = _read_batches(spark, f"{out}/lines", "job_id bigint, window_id bigint, row_idx bigint, line string")
    return lines.select("job_id", "row_idx", "line")
