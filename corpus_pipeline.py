"""A corpus from raw documents to token ids, in stages that each write a table.

Each stage is a function of (spark, docs, sf_dir), where `docs` is what the stage
before has kept and `sf_dir` the folder of the stored tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.llm import bpe, jobs, quality
from tessera.llm.exact_copies import exact_copies
from tessera.llm.mixing import mix
from tessera.llm.simhash import near_duplicates
from tessera.llm.tables import numbered, repeated, stored
from tessera.session import read_table


def good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the quality classifier does not reject."""
    labels = read_table(spark, sf_dir, "labels").where(F.crc32(F.col("doc_id").cast("string")) % 3 != 1)
    model = quality.learn(docs, labels)
    return docs.where(quality.scores(F.col("text"), model) >= 0.5)


def _only(docs: DataFrame, decided: DataFrame, kept: str) -> DataFrame:
    """The rows of numbered `docs` whose key is kept."""
    return repeated(docs, "_key.row", decided.where(kept).select("key.row", F.lit(1).alias("copies"))).drop("_key")


def without_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Of documents with equal texts, the one with the smallest id."""
    rows = numbered(docs, "doc_id", "_key")
    return _only(rows, exact_copies(rows, "_key"), "key = keep")


def without_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Of each group of near-duplicates, the document with the smallest id."""
    rows = numbered(docs, "doc_id", "_key")
    return _only(rows, near_duplicates(rows, "_key", shingle=3, max_bits=2), "key = component")


def mixed(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents as often as the mix of sources takes them: not at all, once or twice."""
    rows = numbered(docs, "doc_id", "_key")
    return repeated(rows, "_key.row", mix(rows, "_key").select("key.row", "copies")).drop("_key")


def encoded(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The token ids of every document."""
    ranks = bpe.read_ranks(spark, jobs.default_ranks())
    return bpe.encode(docs, ranks, keep=["doc_id", "source"]).select("doc_id", "source", F.size("ids").cast("long").alias("n_tokens"), "ids")


STAGES = [
    ("quality", good_documents),
    ("exact copies", without_copies),
    ("near-duplicates", without_near_duplicates),
    ("mix", mixed),
    ("token ids", encoded),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to table `documents`."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES[:-1]:
        docs = stored(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return STAGES[-1][1](spark, docs, sf_dir)
