"""Word-count jobs over stored text lines and documents."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tessera.operators import sketches, words
from tessera.operators.inverted_index import postings, read_index, write_index
from tessera.operators.ordinal import quantile_boundaries
from tessera.session import new_work_dir, read_table, spread
from tessera.sinks.text import print_records, write_table

# Frequent-word report: every word with at least 0.1% of all tokens is
# reported, none below 0.08%; reporting at 0.09% with exact candidate counts
# sits inside both bounds.
FREQUENT_REPORT_FRACTION = 0.0009
KEYWORDS = 10


def text_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "text_lines").select("file_id", "line_no", "line", "landed_at")


def line_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every token of every stored text line: (file_id, line_no, pos, word)."""
    return words.tokenize(text_lines(spark, data_dir), "line", ["file_id", "line_no"])


def document_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    docs = spread(read_table(spark, data_dir, "documents").where(F.col("text").isNotNull()), "doc_id")
    return words.tokenize(docs, "text", ["doc_id"])


def word_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Total occurrences of each word over all text lines: (word, cnt)."""
    return words.word_totals(line_tokens(spark, data_dir).select("word"))


def document_word_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Total occurrences of each word over the documents' text: (word, cnt)."""
    return words.word_totals(document_tokens(spark, data_dir).select("word"))


def word_count_by_file(spark: SparkSession, data_dir: str) -> DataFrame:
    """Occurrences of each word within each file: (file_id, word, cnt)."""
    return words.word_totals(line_tokens(spark, data_dir).select("file_id", "word"), by=["file_id"])


def count_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Word totals with their '(word,count)' records: (word, cnt, record)."""
    return words.with_records(word_totals(spark, data_dir))


def print_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Word totals formatted as '(word,count)' and printed by the executors; returns the records."""
    # Totals are one row per word; keep them so printing and the returned
    # records do not count the text twice.
    records = count_records(spark, data_dir).persist()
    print_records(records, "record")
    return records


def word_totals_job(spark: SparkSession, data_dir: str, out: str | None = None) -> DataFrame:
    """Count every word over all text lines and write the totals table, replacing it.

    Returns the table as written.
    """
    target = out or f"{new_work_dir(spark, 'word-totals')}/totals"
    write_table(word_totals(spark, data_dir), target)
    return spark.read.parquet(target)


def running_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Running count of every occurrence in (landed_at, file_id, line_no, pos) order."""
    return words.line_running_count(text_lines(spark, data_dir))


def document_running_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Running count of every occurrence in the documents, in (doc_id, pos) order."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    # Cut points come from the doc_id column alone, before the text is spread.
    ids = docs.where(F.col("text").isNotNull()).select("doc_id")
    bounds = quantile_boundaries(ids, "doc_id", words.DOCS_PER_RANGE)
    return words.document_running_count(spread(docs, "doc_id"), bounds)


def approx_word_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Frequent words (at least ~0.1% of tokens) with their counts: (word, est_cnt)."""
    tokens = line_tokens(spark, data_dir).select("word")
    found = sketches.frequent_words(tokens, FREQUENT_REPORT_FRACTION)
    return found.select("word", F.col("cnt").alias("est_cnt"))


def approx_distinct_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated distinct words per file (about 1% standard error): (file_id, distinct_words)."""
    lines = text_lines(spark, data_dir)
    tokens = words.tokenize(lines, "line", ["file_id"])
    return sketches.distinct_words(tokens, lines, "file_id")


def inverted_index_job(spark: SparkSession, data_dir: str, out: str | None = None) -> DataFrame:
    """Index every word of all text lines; `out` then holds a new version of the index beside the earlier ones.

    Returns (word, file_id, line_no, positions).
    """
    target = out or new_work_dir(spark, "word-index")
    write_index(postings(text_lines(spark, data_dir), ["file_id", "line_no"]), target)
    return read_index(spark, target).drop("folder")


def file_keywords_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten words that tell each file best from all others: (file_id, rank, word, cnt, score).

    A word scores its occurrences in the file times the logarithm of how rare files with it are.
    """
    path = f"{new_work_dir(spark, 'file-words')}/counts"
    write_table(word_count_by_file(spark, data_dir), path)
    counts = spark.read.parquet(path)
    files = counts.select("file_id").distinct().count()
    spread_over = counts.groupBy("word").agg(F.count(F.lit(1)).alias("files"))
    score = F.round(F.col("cnt") * F.log(F.lit(files) / F.col("files")), 6)
    scored = counts.join(spread_over, "word").withColumn("score", score).where("score > 0")
    rank = F.row_number().over(Window.partitionBy("file_id").orderBy(F.desc("score"), "word"))
    return scored.withColumn("rank", rank).where(F.col("rank") <= KEYWORDS).select("file_id", "rank", "word", "cnt", "score")
