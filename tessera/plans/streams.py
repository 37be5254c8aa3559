"""Stream requests over stored arrivals: count windows, assembly, gaps and products.

A stream request multiplies the rows arriving on stream `left_id` by right
matrix `right_id` (k x c) and gathers them with a tumbling count window of n
rows.  A row counts only if its index is in [0, n) and it holds exactly k
non-null values; rows in seq (arrival) order form consecutive windows of n and
a final incomplete window is not emitted.  These are the batch forms; the
streaming jobs in `tessera.streaming.products` give the same results when the
arrivals are read as a stream in order.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tessera.functions.text import dense_line
from tessera.operators.multiply import multiply, usable_row
from tessera.operators.windows import (
    assemble_windows,
    count_windows,
    open_window_rows,
    render_windows,
    window_gaps,
)
from tessera.operators.ordinal import add_quantile_bucket, quantile_boundaries, with_bucket, with_ordinal
from tessera.session import read_table
from tessera.sources.matrices import product_requests, valid_right_matrices

EVENT_WINDOW = 64


def stream_requests(spark: SparkSession, data_dir: str, need_size: bool = True) -> tuple[DataFrame, DataFrame]:
    """Stream requests with a valid right matrix: (job_id, left_id, right_id, n, k, c), and the operands."""
    operands = valid_right_matrices(read_table(spark, data_dir, "right_matrices")).withColumnRenamed(
        "matrix_id", "right_id"
    )
    jobs = product_requests(read_table(spark, data_dir, "product_jobs"), "stream")
    if need_size:
        jobs = jobs.where(F.col("n") >= 1)
    shape = operands.select("right_id", "k", "c").dropDuplicates(["right_id"])
    jobs = jobs.join(shape, "right_id").select("job_id", "left_id", "right_id", "n", "k", "c")
    return jobs, operands


def counting_rows(arrivals: DataFrame, jobs: DataFrame, extra: list[str] | None = None) -> DataFrame:
    """Arrivals that count towards their request's windows.

    Returns (job_id, seq, row_idx, vals, n, k, c, right_id, extra...).
    """
    extra = list(extra or [])
    rows = arrivals.select(F.col("stream_id").alias("left_id"), "seq", "row_idx", "vals", *extra)
    joined = rows.join(F.broadcast(jobs), "left_id")
    keep = (
        F.col("row_idx").isNotNull()
        & (F.col("row_idx") >= 0)
        & (F.col("row_idx") < F.col("n"))
        & usable_row(F.col("vals"), F.col("k"))
    )
    return joined.where(keep).select("job_id", "seq", "row_idx", "vals", "n", "k", "c", "right_id", *extra)


def kept_rows(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    jobs, operands = stream_requests(spark, data_dir)
    return counting_rows(read_table(spark, data_dir, "row_arrivals"), jobs), operands


def arrival_boundaries(spark: SparkSession, data_dir: str) -> list[float]:
    """Quantile cut points of seq over all arrivals, read from the seq column alone."""
    return quantile_boundaries(read_table(spark, data_dir, "row_arrivals").select("seq"), "seq")


def _windows(spark: SparkSession, data_dir: str) -> DataFrame:
    rows, _ = kept_rows(spark, data_dir)
    return count_windows(rows, F.col("n"), ["job_id"], "seq", arrival_boundaries(spark, data_dir))


def count_windows_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Kept rows of complete windows: (job_id, seq, row_idx, window_id)."""
    return _windows(spark, data_dir).select("job_id", "seq", "row_idx", "window_id")


def assemble_matrices(spark: SparkSession, data_dir: str) -> DataFrame:
    """One matrix per request and complete window: (job_id, window_id, matrix)."""
    return assemble_windows(_windows(spark, data_dir), F.col("n"), F.col("k"), ["job_id"], "seq")


def render_matrices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each assembled window as a dense text block: (job_id, window_id, block)."""
    return render_windows(assemble_matrices(spark, data_dir), ["job_id"])


def open_window_rows_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Kept rows after each request's last complete window: (job_id, seq, row_idx)."""
    rows, _ = kept_rows(spark, data_dir)
    bounds = arrival_boundaries(spark, data_dir)
    return open_window_rows(rows, F.col("n"), ["job_id"], "seq", bounds).select("job_id", "seq", "row_idx")


def window_gaps_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per complete window: missing indexes and overwritten rows: (job_id, window_id, missing, replaced)."""
    return window_gaps(_windows(spark, data_dir), F.col("n"), ["job_id"])


def windowed_products(windowed: DataFrame, operands: DataFrame) -> DataFrame:
    """Product lines of each complete window: (job_id, window_id, row_idx, line).

    Each kept row is multiplied by its request's right matrix before assembly;
    an index with no row prints c 'null's.
    """
    prods = multiply(windowed, operands, "right_id", carry=["job_id", "window_id", "seq", "n", "c"])
    mats = assemble_windows(prods, F.col("n"), F.col("c"), ["job_id"], "seq")
    return mats.select("job_id", "window_id", F.posexplode("matrix").alias("row_idx", "row")).select(
        "job_id", "window_id", F.col("row_idx").cast("bigint"), dense_line(F.col("row")).alias("line")
    )


def stream_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Batch form of the stream product job: (job_id, window_id, row_idx, line)."""
    rows, operands = kept_rows(spark, data_dir)
    windowed = count_windows(rows, F.col("n"), ["job_id"], "seq", arrival_boundaries(spark, data_dir))
    return windowed_products(windowed, operands)


def event_count_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Events in event_id order cut into windows of 64, incomplete tail dropped: (event_id, window_id)."""
    events = read_table(spark, data_dir, "events").select("event_id")
    events = add_quantile_bucket(events, "event_id", "_bucket")
    ranked = with_ordinal(events, [], ["event_id"], ["_bucket"], ordinal="_ord", total="_total")
    whole = F.floor(F.col("_total") / EVENT_WINDOW) * EVENT_WINDOW
    return ranked.where(F.col("_ord") < whole).select(
        "event_id", F.floor(F.col("_ord") / EVENT_WINDOW).cast("bigint").alias("window_id")
    )


def stream_window_latency(spark: SparkSession, data_dir: str) -> DataFrame:
    """How long each complete count window took to gather.

    Per request and complete window: rows (n), first_sent_at (earliest
    producer time among its rows; null when no row has one), completed_at
    (arrival of its last row) and latency_ms between the two.  Returns
    (job_id, window_id, rows, first_sent_at, completed_at, latency_ms).
    """
    jobs, _ = stream_requests(spark, data_dir)
    arrivals = read_table(spark, data_dir, "row_arrivals")
    rows = counting_rows(arrivals, jobs, extra=["sent_at", "arrived_at"])
    win = count_windows(rows, F.col("n"), ["job_id"], "seq", arrival_boundaries(spark, data_dir))
    per = win.groupBy("job_id", "window_id").agg(
        F.count(F.lit(1)).alias("rows"),
        F.min("sent_at").alias("first_sent_at"),
        F.max("arrived_at").alias("completed_at"),
    )
    latency = (F.unix_micros("completed_at") - F.unix_micros("first_sent_at")) / 1000
    return per.select(
        "job_id", "window_id", "rows", "first_sent_at", "completed_at", F.floor(latency).cast("bigint").alias("latency_ms")
    )


def late_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows of stream requests sent before a row that arrived ahead of them.

    A counting row with a producer time is late when an earlier arrival (smaller
    seq) of the same request was sent after it: it belongs to an older matrix
    but arrived after newer ones had started.  The newest earlier producer time
    is a running maximum by seq, computed per quantile range of seq and carried
    across ranges by a prefix over one row per range, so no request is gathered
    into one task.  Returns (job_id, seq, row_idx, sent_at, arrived_at,
    newer_sent_at, lateness_ms).
    """
    jobs, _ = stream_requests(spark, data_dir)
    arrivals = read_table(spark, data_dir, "row_arrivals")
    rows = counting_rows(arrivals, jobs, extra=["sent_at", "arrived_at"]).where(F.col("sent_at").isNotNull())
    r = with_bucket(rows, "seq", "_bucket", arrival_boundaries(spark, data_dir))
    per = r.groupBy("job_id", "_bucket").agg(F.max("sent_at").alias("_bmax"))
    before = Window.partitionBy("job_id").orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    prefix = per.select("job_id", "_bucket", F.max("_bmax").over(before).alias("_before"))
    within = Window.partitionBy("job_id", "_bucket").orderBy("seq").rowsBetween(Window.unboundedPreceding, -1)
    r = r.withColumn("_in", F.max("sent_at").over(within)).join(prefix.hint("shuffle_hash"), ["job_id", "_bucket"])
    newest = F.greatest(F.col("_before"), F.col("_in"))
    late = r.withColumn("newer_sent_at", newest).where(F.col("sent_at") < F.col("newer_sent_at"))
    lateness = F.floor((F.unix_micros("newer_sent_at") - F.unix_micros("sent_at")) / 1000).cast("bigint")
    return late.select("job_id", "seq", "row_idx", "sent_at", "arrived_at", "newer_sent_at", lateness.alias("lateness_ms"))
