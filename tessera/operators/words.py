"""Word tokens, totals and running counts.

Tokens are the maximal runs of ASCII ``[a-z0-9_]`` after full Unicode
lower-casing; every other character separates tokens.  Totals use Spark's
partial (map-side) hash aggregation, so a frequent word is pre-counted in every
task before the shuffle.  Running counts give each occurrence its count so far
and are computed with the hot-key-safe ordinal (see `tessera.operators.ordinal`).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tessera.functions.text import count_record, word_tokens
from tessera.operators.ordinal import add_quantile_bucket, quantile_boundaries, with_bucket, with_ordinal

LINE_BLOCK = 1 << 13


def tokenize(df: DataFrame, text: str, keep: list[str]) -> DataFrame:
    """One row per token: `keep` columns, ``pos`` (0-based ordinal in the text) and ``word``."""
    return df.select(*keep, F.posexplode(word_tokens(F.col(text))).alias("pos", "word")).select(
        *keep, F.col("pos").cast("int"), "word"
    )


def word_totals(tokens: DataFrame, by: list[str] | None = None) -> DataFrame:
    """(by..., word, cnt): occurrences of each word, optionally per group."""
    by = by or []
    return tokens.groupBy(*by, "word").agg(F.count(F.lit(1)).alias("cnt"))


def with_records(counts: DataFrame) -> DataFrame:
    """Add ``record``, the '(word,count)' text."""
    return counts.withColumn("record", count_record(F.col("word"), F.col("cnt")))


LINES_PER_TIME_RANGE = 250_000


def line_running_count(lines: DataFrame) -> DataFrame:
    """Running count of every token of text lines ordered by (landed_at, file_id, line_no, pos).

    `lines` has (file_id, line_no, line, landed_at).  Levels for the ordinal are
    quantile ranges of landed_at, the file (landed_at, file_id) inside a range,
    and blocks of 8,192 line numbers inside a file, so every prefix window
    holds a bounded number of groups and no rank window holds more than one
    block's occurrences of a word.  Returns (file_id, line_no, pos, word, cnt).
    """
    micros = lines.select(F.unix_micros("landed_at").alias("_t"))
    bounds = quantile_boundaries(micros, "_t", LINES_PER_TIME_RANGE)
    timed = with_bucket(lines.withColumn("_t", F.unix_micros("landed_at")), "_t", "_range", bounds).drop("_t")
    tokens = tokenize(timed, "line", ["file_id", "line_no", "landed_at", "_range"])
    tokens = tokens.withColumn("_file", F.struct("landed_at", "file_id")).withColumn(
        "_block", F.floor(F.col("line_no") / F.lit(LINE_BLOCK))
    )
    ranked = with_ordinal(tokens, ["word"], ["line_no", "pos"], ["_range", "_file", "_block"])
    return ranked.select("file_id", "line_no", "pos", "word", (F.col("_ord") + 1).alias("cnt"))


DOCS_PER_RANGE = 2_000


def document_running_count(docs: DataFrame, boundaries: list[float] | None = None) -> DataFrame:
    """Running count of every token of documents ordered by (doc_id, pos).

    The level is a quantile range of about 2,000 documents, so a window sorts
    at most one range's occurrences of a word.  `boundaries` are the ranges'
    cut points on doc_id (computed from `docs` when not given).
    Returns (doc_id, pos, word, cnt).
    """
    d = docs.where(F.col("text").isNotNull()).select("doc_id", "text")
    if boundaries is None:
        d = add_quantile_bucket(d, "doc_id", "_range", rows_per_bucket=DOCS_PER_RANGE)
    else:
        d = with_bucket(d, "doc_id", "_range", boundaries)
    tokens = tokenize(d, "text", ["doc_id", "_range"])
    ranked = with_ordinal(tokens, ["word"], ["doc_id", "pos"], ["_range"])
    return ranked.select("doc_id", "pos", "word", (F.col("_ord") + 1).alias("cnt"))


def running_count(tokens: DataFrame, key: str, order: list[str | Column], levels: list[str]) -> DataFrame:
    """Generic running count: add ``cnt`` = 1-based rank of each row within `key` by `order`."""
    ranked = with_ordinal(tokens, [key], order, levels)
    return ranked.withColumn("cnt", F.col("_ord") + 1).drop("_ord")
