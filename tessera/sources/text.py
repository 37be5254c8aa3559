"""Text file sources: one record per line, with the line's position in its file.

Spark's text reader keeps no line numbers.  A line belongs to the file split
(block) in which it starts, and inside one task a split's lines arrive in order,
so a line's position is the number of lines in earlier blocks of its file plus
its offset inside the block.  Block line counts are a small aggregate (one row
per split), so positions are computed without gathering a file into one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F


def with_line_positions(lines: DataFrame) -> DataFrame:
    """Add ``pos`` to (file, block_start, _row) lines; `_row` increases by one within a block."""
    blocks = lines.groupBy("file", "block_start").agg(
        F.count(F.lit(1)).alias("_n"), F.min("_row").alias("_first")
    )
    w = Window.partitionBy("file").orderBy("block_start").rowsBetween(Window.unboundedPreceding, -1)
    blocks = blocks.select(
        "file", "block_start", "_first", F.coalesce(F.sum("_n").over(w), F.lit(0)).alias("_before")
    )
    # One row per file split: bounded by the number of splits, safe to broadcast.
    out = lines.join(F.broadcast(blocks), ["file", "block_start"])
    return out.withColumn("pos", (F.col("_before") + F.col("_row") - F.col("_first")).cast("bigint")).drop(
        "_before", "_first", "_row", "block_start"
    )


def scan_lines(spark: SparkSession, path: str) -> DataFrame:
    """Raw batch scan: (file, block_start, _row, value)."""
    df = spark.read.text(path, lineSep="\n")
    return df.select(
        F.col("_metadata.file_path").alias("file"),
        F.col("_metadata.file_block_start").alias("block_start"),
        F.monotonically_increasing_id().alias("_row"),
        "value",
    )


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """Lines of the text files under `path`: (file, pos, value), value exactly as stored."""
    return with_line_positions(scan_lines(spark, path))


def files_per_batch(spark: SparkSession, path: str, least: int = 16, batches: int = 16) -> int:
    """How many files a micro-batch should read so that those under `path` take about `batches` of them.

    Each micro-batch costs the same few jobs however little it reads, so a fixed
    number of files makes a large backlog of small files slow.
    """
    folder = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    files = folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).getContentSummary(folder).getFileCount()
    return max(least, -(-files // batches))


def stream_lines(spark: SparkSession, path: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """A file stream of lines: (file, block_start, value); positions are added per micro-batch."""
    reader = spark.readStream.format("text").option("lineSep", "\n")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    df = reader.load(path)
    return df.select(
        F.col("_metadata.file_path").alias("file"),
        F.col("_metadata.file_block_start").alias("block_start"),
        "value",
    )


def positions_in_batch(batch: DataFrame) -> DataFrame:
    """Inside `foreachBatch`: add ``pos`` to a micro-batch from `stream_lines`."""
    return with_line_positions(batch.withColumn("_row", F.monotonically_increasing_id()))
