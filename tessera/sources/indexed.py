"""Indexed matrix text 'i,v0 v1 …' read strictly, with the width of each file's request.

Lines are parsed with JVM-side string functions (`tessera.functions.parse`).
Good lines become (row_idx, vals); bad lines keep their text and the first rule
they break, for a quarantine, or fail the job in strict mode.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.functions.parse import parsed_columns


def parse_indexed(lines: DataFrame, jobs: DataFrame, strict: bool = False) -> DataFrame:
    """Parse (file_id, line_no, line) against requests (job_id, left_id, k, ...).

    Each line of file `left_id` is parsed with its request's width k; adds
    ``row_idx``, ``vals`` and ``reason`` (null for a good line).  In strict mode
    the first bad line met fails the job with its position and reason.
    """
    joined = lines.join(F.broadcast(jobs.withColumnRenamed("left_id", "file_id")), "file_id")
    p = parsed_columns(F.col("line"), F.col("k"))
    out = joined.withColumn("reason", p["reason"]).withColumn("row_idx", p["row_idx"]).withColumn("vals", p["vals"])
    if strict:
        failure = F.raise_error(
            F.concat(
                F.lit("bad indexed line "), F.col("file_id").cast("string"), F.lit(":"),
                F.col("line_no").cast("string"), F.lit(" ("), F.col("reason"), F.lit(")"),
            )
        )
        out = out.withColumn("reason", F.when(F.col("reason").isNotNull(), failure).otherwise(F.col("reason")))
    return out


def read_indexed_table(lines: DataFrame, jobs: DataFrame, strict: bool = False) -> DataFrame:
    """Good lines as rows: (job_id, file_id, line_no, row_idx, vals)."""
    parsed = parse_indexed(lines, jobs, strict)
    return parsed.where(F.col("reason").isNull()).select("job_id", "file_id", "line_no", "row_idx", "vals")


def indexed_line_errors(lines: DataFrame, jobs: DataFrame) -> DataFrame:
    """Bad lines with the first rule broken: (job_id, file_id, line_no, reason, line)."""
    parsed = parse_indexed(lines, jobs)
    return parsed.where(F.col("reason").isNotNull()).select("job_id", "file_id", "line_no", "reason", "line")
