"""Starting and finishing streaming queries, and idempotent per-batch writes.

Every query writes its progress to a checkpoint folder.  Sinks either are
Spark's transactional file sinks, or write inside ``foreachBatch`` to a folder
named by the batch id with overwrite, so a batch replayed after a restart
replaces its own earlier output instead of duplicating it.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery


def with_trigger(writer: DataStreamWriter, trigger: str | None) -> DataStreamWriter:
    """`trigger` is None or 'available_now' (process what exists, then stop) or a processing interval."""
    if trigger is None or trigger == "available_now":
        return writer.trigger(availableNow=True)
    return writer.trigger(processingTime=trigger)


def run(query: StreamingQuery, timeout_s: float | None = None) -> StreamingQuery:
    """Wait for an available-now query to finish; re-raise its failure."""
    query.awaitTermination(timeout_s)
    if query.isActive:
        query.stop()
    exc = query.exception()
    if exc is not None:
        raise RuntimeError(f"streaming query failed: {exc}")
    return query


def is_written(spark: SparkSession, path: str) -> bool:
    """Whether a Spark job has written the folder `path` to its end."""
    marker = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(f"{path}/_SUCCESS")
    return marker.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(marker)


def batch_path(root: str, batch_id: int) -> str:
    return f"{root.rstrip('/')}/batch={int(batch_id)}"


def write_batch_parquet(df: DataFrame, root: str, batch_id: int) -> None:
    """Write one micro-batch's rows under root/batch=<id>, replacing a replayed batch."""
    df.write.mode("overwrite").parquet(batch_path(root, batch_id))


def write_batch_text(df: DataFrame, root: str, batch_id: int, max_records_per_file: int | None = None) -> None:
    """Write one micro-batch's single string column as text under root/batch=<id>."""
    w = df.write.mode("overwrite")
    if max_records_per_file:
        w = w.option("maxRecordsPerFile", str(int(max_records_per_file)))
    w.text(batch_path(root, batch_id))


def foreach_batch(
    stream: DataFrame,
    handler: Callable[[DataFrame, int], None],
    checkpoint: str,
    trigger: str | None = None,
    output_mode: str = "append",
) -> StreamingQuery:
    writer = stream.writeStream.outputMode(output_mode).option("checkpointLocation", checkpoint)
    writer = with_trigger(writer.foreachBatch(handler), trigger)
    return writer.start()
