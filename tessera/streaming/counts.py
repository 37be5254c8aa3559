"""Streaming word counts: per-occurrence running counts and an upserted totals table.

Each micro-batch counts its words with partial (map-side) aggregation, so a
frequent word crosses the network once per task rather than once per
occurrence.  Running counts then look up these words' totals in a table of
change sets and emit, for a word seen m times in the batch, the counts
prior+1 .. prior+m: every count 1..T of a word with T occurrences is emitted
once, whatever the micro-batch boundaries.  Everything runs in the JVM.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tessera.functions.text import count_record, word_tokens
from tessera.sinks.text import print_records
from tessera.streaming.runner import batch_path, foreach_batch, write_batch_parquet
from tessera.streaming.upsert import MergeOnReadTable, complete_versions

RUN_LENGTH = 100_000


def occurrence_counts(prior: DataFrame | None, batch_counts: DataFrame, run_length: int = RUN_LENGTH) -> DataFrame:
    """Rows (word, cnt) for counts prior+1 .. prior+m of every word in `batch_counts` (word, m).

    Long runs are cut into chunks of at most `run_length` and spread over
    tasks before they are expanded, so a frequent word does not expand in one task.
    """
    if prior is None:
        j = batch_counts.withColumn("p", F.lit(0).cast("bigint"))
    else:
        j = batch_counts.join(prior.select("word", F.col("cnt").alias("p")), "word", "left").withColumn(
            "p", F.coalesce(F.col("p"), F.lit(0).cast("bigint"))
        )
    r = int(run_length)
    chunks = j.select(
        "word", "p", "m", F.explode(F.sequence(F.lit(0).cast("bigint"), F.floor((F.col("m") - 1) / r))).alias("chunk")
    )
    chunks = chunks.repartition("word", "chunk").select(
        "word",
        (F.col("p") + 1 + F.col("chunk") * r).alias("first"),
        F.least(F.lit(r).cast("bigint"), F.col("m") - F.col("chunk") * r).alias("len"),
    )
    return chunks.select("word", F.explode(F.sequence(F.col("first"), F.col("first") + F.col("len") - 1)).alias("cnt"))


def batch_word_counts(batch: DataFrame, text: str = "value") -> DataFrame:
    """(word, m) for one micro-batch of lines, partially aggregated before the shuffle."""
    return batch.select(F.explode(word_tokens(F.col(text))).alias("word")).groupBy("word").agg(
        F.count(F.lit(1)).alias("m")
    )


def running_count_stream(
    lines: DataFrame,
    out: str,
    checkpoint: str,
    state: str,
    trigger: str | None = None,
    records: bool = False,
    console: bool = False,
) -> StreamingQuery:
    """Per-occurrence running counts of a stream of lines, written per micro-batch under `out`.

    Word totals are kept under `state` as a table of change sets: each micro-batch
    looks up what its words had before it, emits counts prior+1 .. prior+m, and
    writes only the counts it adds.  Outputs and change sets are keyed by the
    batch id, so a replayed batch rewrites exactly what it wrote before.  With
    `records`, a '(word,count)' column is added; with `console`, executors print
    the records.
    """
    totals = MergeOnReadTable(lines.sparkSession, state, ["word"], "sum", ["cnt"])

    def handle(batch: DataFrame, batch_id: int) -> None:
        counts = batch_word_counts(batch).persist()
        try:
            rows = occurrence_counts(totals.rows_before(batch_id, counts), counts)
            if records:
                rows = rows.withColumn("record", count_record(F.col("word"), F.col("cnt")))
            write_batch_parquet(rows, out, batch_id)
            if console and records:
                print_records(batch.sparkSession.read.parquet(batch_path(out, batch_id)), "record")
            totals.merge(counts.select("word", F.col("m").alias("cnt")), batch_id)
        finally:
            counts.unpersist()

    return foreach_batch(lines, handle, checkpoint, trigger)


def word_totals_upsert(lines: DataFrame, table: MergeOnReadTable, checkpoint: str, trigger: str | None = None) -> StreamingQuery:
    """Merge each micro-batch's word counts into a totals table keyed by word."""

    def handle(batch: DataFrame, batch_id: int) -> None:
        table.merge(batch_word_counts(batch).select("word", F.col("m").alias("cnt")), batch_id)

    return foreach_batch(lines, handle, checkpoint, trigger)


class DailyReport:
    """The most frequent words of each day, over word counts that grow with each micro-batch.

    Both the counts and the report are tables of change sets named by the batch
    id, so a batch that runs again after a restart changes nothing.
    """

    def __init__(self, spark: SparkSession, path: str, top: int) -> None:
        self.spark, self.top = spark, top
        self.totals = MergeOnReadTable(spark, f"{path}/totals", ["day", "word"], "sum", ["cnt"])
        self.days = MergeOnReadTable(spark, f"{path}/report", ["day"], "latest", ["words"], "batch_id")

    def update(self, batch: DataFrame, batch_id: int) -> None:
        """Count the words of a micro-batch (day, value) and rank those of its days anew."""
        words = batch.select("day", F.explode(word_tokens(F.col("value"))).alias("word"))
        self.totals.merge(words.groupBy("day", "word").agg(F.count(F.lit(1)).alias("cnt")), batch_id)
        days = [r["day"] for r in batch.select("day").distinct().collect()]
        # Spark keeps the first rows of each task before it shuffles them, so no task ranks all words of a day.
        rank = F.row_number().over(Window.partitionBy("day").orderBy(F.desc("cnt"), "word"))
        ranked = self.totals.read().where(F.col("day").isin(days)).withColumn("rank", rank).where(F.col("rank") <= self.top)
        report = ranked.groupBy("day").agg(F.sort_array(F.collect_list(F.struct("rank", "word", "cnt"))).alias("words"))
        self.days.merge(report.withColumn("batch_id", F.lit(batch_id).cast("bigint")), batch_id)

    def read(self) -> DataFrame:
        """The report as it stands: (day, rank, word, cnt)."""
        if not complete_versions(self.spark, self.days.changes_path):
            return self.spark.createDataFrame([], "day date, rank int, word string, cnt bigint")
        return self.days.read().select("day", F.explode("words").alias("own")).select("day", "own.*")
