"""Writers for the two matrix text formats, tables and console records.

* Indexed text: ``i,v0 v1 …`` — the index travels with the row, so files may be
  written by parallel writers in any order.
* Dense text: ``v0 v1 …`` — line position is the row index, so rows are range
  partitioned on (key, row_idx) and sorted within partitions; part-file names
  then sort in row order and no single task holds a whole matrix unless one
  file per matrix is requested.

Batch writers overwrite their target, and Spark ends every line in a newline.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.functions.text import dense_line, indexed_line


def write_table(df: DataFrame, path: str) -> None:
    """Write `df` as a Parquet table at `path`, replacing any previous one."""
    df.write.mode("overwrite").parquet(path)


def write_indexed(rows: DataFrame, path: str, key: str | None = None) -> None:
    """Write (key, row_idx, vals) rows as indexed text, one folder per key value, overwriting."""
    lines = rows.select(*([key] if key else []), indexed_line(F.col("row_idx"), F.col("vals")).alias("value"))
    writer = lines.write.mode("overwrite")
    if key:
        writer = writer.partitionBy(key)
    writer.text(path)


def write_dense(
    rows: DataFrame,
    path: str,
    key: str | None = None,
    single_file: bool = False,
    partitions: int | None = None,
    tiebreak: str | None = None,
) -> None:
    """Write (key, row_idx, vals) rows as dense text in row order, overwriting.

    Rows are range partitioned on (key, row_idx[, tiebreak]) and sorted within
    partitions, so reading each key's part files in name order gives its rows in
    ascending row_idx.  With `single_file`, each key's rows go to one task and
    one file.
    """
    keys = [key] if key else []
    order = keys + ["row_idx"] + ([tiebreak] if tiebreak else [])
    df = rows.select(*keys, "row_idx", *([tiebreak] if tiebreak and tiebreak not in ("row_idx",) else []), "vals")
    if single_file:
        df = df.repartition(*keys) if keys else df.repartition(1)
    else:
        n = partitions or df.sparkSession.sparkContext.defaultParallelism
        df = df.repartitionByRange(n, *order)
    df = df.sortWithinPartitions(*order)
    lines = df.select(*keys, dense_line(F.col("vals")).alias("value"))
    writer = lines.write.mode("overwrite")
    if key:
        writer = writer.partitionBy(key)
    writer.text(path)


def _printed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        sys.stdout.write("".join(f"{value}\n" for value in batch.column(0).to_pylist()))
        sys.stdout.flush()
        yield batch.slice(0, 0)


def print_records(df: DataFrame, column: str) -> None:
    """Print every value of `column` to the standard output of the executor holding it."""
    values = df.select(column)
    values.mapInArrow(_printed, values.schema).write.format("noop").mode("overwrite").save()
