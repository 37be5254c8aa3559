"""A word index over lines of text: where each word stands.

The index is a table laid out by word.  Words are dealt over folders by a hash, and
lie sorted inside each, so that a lookup opens the files of one folder and reads
from them only the row groups around its word.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.functions.text import word_tokens
from tessera.streaming.runner import batch_path
from tessera.streaming.upsert import complete_versions

FOLDERS = 64


def postings(lines: DataFrame, keys: list[str], text: str = "line") -> DataFrame:
    """One row for each word of a line: (word, keys..., positions), positions from 0 and ascending.

    Lines without a word, null ones included, give nothing.  Nothing is shuffled: the
    words of a line are sorted within its row.
    """
    placed = F.array_sort(F.transform(word_tokens(F.col(text)), lambda word, at: F.struct(word.alias("word"), at.alias("at"))))
    firsts = F.filter(F.transform("placed", lambda own, n: F.when((n == 0) | (F.get("placed", n - 1)["word"] != own["word"]), n)), lambda n: n.isNotNull())
    # The words of a run are alike; it ends where the next one starts.
    run = F.transform("firsts", lambda first, n: F.slice("placed", first + 1, F.coalesce(F.get("firsts", n + 1), F.size("placed")) - first))
    cut = lines.select(*keys, placed.alias("placed")).withColumn("firsts", firsts)
    each = cut.select(*keys, F.explode(run).alias("run"))
    return each.select(F.col("run")[0]["word"].alias("word"), *keys, F.transform("run", lambda own: own["at"]).alias("positions"))


def _folder(word: Column, folders: int) -> Column:
    return F.pmod(F.xxhash64(word), F.lit(folders)).cast("int")


def write_index(found: DataFrame, path: str, folders: int = FOLDERS) -> int:
    """Write postings as the next version of the index at `path`; readers see it once it is complete.  Returns the version."""
    versions = complete_versions(found.sparkSession, path)
    version = versions[-1] + 1 if versions else 0
    # Ranges reach into a word, so a word on every line is still spread over several files.
    order = ["folder", *(c for c in found.columns if c != "positions")]
    rows = found.withColumn("folder", _folder(F.col("word"), folders))
    rows.repartitionByRange(*order).sortWithinPartitions(*order).write.partitionBy("folder").parquet(batch_path(path, version))
    return version


def read_index(spark: SparkSession, path: str) -> DataFrame:
    """The newest complete version of the index at `path`."""
    versions = complete_versions(spark, path)
    if not versions:
        raise FileNotFoundError(path)
    return spark.read.parquet(batch_path(path, versions[-1]))


def look_up(index: DataFrame, word: str, folders: int = FOLDERS) -> DataFrame:
    """The postings of one word, given in any case; reads only the folder that the word belongs to."""
    lower = word.lower()
    return index.where((F.col("folder") == _folder(F.lit(lower), folders)) & (F.col("word") == lower)).drop("folder")
