"""Corpus jobs over a folder of stored tables: one function of (spark, data_dir) for each."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.llm import alignment, bpe, html_text, order_minhash, quality, warc
from tessera.llm.decontamination import leaks
from tessera.llm.exact_copies import exact_copies
from tessera.llm.mixing import mix
from tessera.llm.repeats import without_repeats
from tessera.llm.sharding import place
from tessera.llm.simhash import near_duplicates
from tessera.llm.tables import stored
from tessera.session import new_work_dir, read_table

SHARDS = [f"shard-{n:03}" for n in range(256)]


def default_ranks() -> str:
    """The rank file for many languages in the folder that TOKENIZER_DIR names."""
    return f"file://{os.path.abspath(os.environ['TOKENIZER_DIR'])}/byte_bpe_multi_50k.tiktoken"


def keyed(docs: DataFrame) -> DataFrame:
    """`docs` with a struct column `key` that tells rows apart which repeat an id."""
    return docs.withColumn("key", F.struct(F.col("doc_id").alias("id"), F.monotonically_increasing_id().alias("row")))


def shard_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The shard of every document, for writing a corpus in even parts that stay put when shards change."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "lang", "source", "n_chars")
    return place(docs, SHARDS, "doc_id", ["lang", "source", "n_chars"]).select("doc_id", "slot", "shard")


def exact_document_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every document, the copy of its text that stays."""
    docs = read_table(spark, data_dir, "documents")
    # A row number tells rows apart that repeat an id.
    order = F.struct(F.col("doc_id").isNull(), F.col("doc_id").alias("id"), F.monotonically_increasing_id())
    copies = exact_copies(docs.select(order.alias("key"), "text"), "key")
    return copies.select(
        F.col("key.id").alias("doc_id"),
        F.col("keep.id").alias("keep_id"),
        "group_size",
        (F.col("key") == F.col("keep")).alias("kept"),
        F.lower(F.hex("digest")).alias("text_sha256"),
    )


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The SimHash of every document and the group of near-duplicates it belongs to."""
    found = near_duplicates(read_table(spark, data_dir, "documents"), shingle=3, max_bits=2)
    return found.select(
        F.col("key").alias("doc_id"),
        F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"),
        F.col("component").alias("component_id"),
    )


def archive_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive all web pages as WARC records and list what the archive gives back."""
    path = new_work_dir(spark, "archive")
    warc.write_archive(read_table(spark, data_dir, "pages"), path)
    return warc.parsed(warc.read_archive(spark, path))


def mix_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words of each document a mix to the target weights takes."""
    mixed = mix(read_table(spark, data_dir, "documents"))
    return mixed.select(
        F.col("key").alias("doc_id"), "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken")
    )


def encode_documents(spark: SparkSession, data_dir: str, ranks_path: str | None = None) -> DataFrame:
    """Digests of every document's token ids and of the text that they decode to."""
    ranks = bpe.read_ranks(spark, ranks_path or default_ranks())
    docs = bpe.encode(read_table(spark, data_dir, "documents"), ranks, keep=["doc_id"])
    return docs.select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.concat_ws(",", F.col("ids").cast("array<string>")), 256).alias("ids_sha256"),
        F.sha2(bpe.decoded(F.col("ids"), ranks), 256).alias("decoded_sha256"),
    )


def score_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The quality score of every document, with those marked on which the model can be judged."""
    docs, labels = read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "labels")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 3 == 1
    # Without an id a document can't be labelled, so the model hasn't seen it.
    model = quality.learn(docs, labels.where(~held_out))
    scored = docs.select("doc_id", F.coalesce(held_out, F.lit(True)).alias("held_out"), quality.scores(F.col("text"), model).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))


def extract_page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The main text of every web page."""
    texts = html_text.extract(read_table(spark, data_dir, "pages"))
    return texts.withColumn("n_chars", F.length("text").cast("long"))


def _half_replaced(text: Column, following: Column) -> Column:
    """`text` with its last half replaced by as many of the first characters of `following`."""
    half = F.floor(F.length(text) / 2).cast("int")
    return F.concat(F.substr(text, F.lit(1), F.length(text) - half), F.substr(following, F.lit(1), half))


def fingerprint_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprints of every document and of an edit of it, to see how far likeness follows edits."""
    def about(text: Column, edited: Column) -> list[Column]:
        return [F.length(text).cast("long").alias("n_chars"), F.sha2(edited, 256).alias("edited_sha256")]

    compared = order_minhash.compare_with_next(read_table(spark, data_dir, "documents"), _half_replaced, about)
    return compared.select(
        "doc_id",
        "n_chars",
        "edited_sha256",
        order_minhash.as_text(F.col("print")).alias("fingerprint"),
        order_minhash.as_text(F.col("edited_print")).alias("edited_fingerprint"),
        "near_edited",
        "near_next",
    )


def remove_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """What is left of every document without the long passages that earlier text already has."""
    left = without_repeats(read_table(spark, data_dir, "documents"))
    removed = F.aggregate("spans", F.lit(0).cast("long"), lambda total, span: total + span["end"] - span["start"])
    return left.select(
        F.col("key").alias("doc_id"),
        "n_bytes",
        removed.alias("n_removed"),
        F.size("spans").cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )


def contaminated_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much of every document stands in the benchmark, and in which of its items."""
    docs = keyed(read_table(spark, data_dir, "documents").select("doc_id", "text"))
    found = leaks(docs, read_table(spark, data_dir, "benchmark"), key="key")
    ids = F.array_sort(F.col("items").cast("array<string>"))
    return found.select(
        F.col("key.id").alias("doc_id"),
        F.col("n_words").cast("long").alias("n_words"),
        F.size("hit").cast("long").alias("n_hit"),
        F.size("items").cast("long").alias("n_items"),
        F.sha2(F.concat_ws(",", ids), 256).alias("items_sha256"),
        (F.size("hit") > 0).alias("contaminated"),
    )


def align_tokenizers(spark: SparkSession, data_dir: str, first: str | None = None, second: str | None = None) -> DataFrame:
    """How the tokens of two tokenizers meet in every document, and how usual these meetings are in the corpus."""
    folder = os.environ["TOKENIZER_DIR"] if first is None or second is None else ""
    known = alignment.read_vocabularies(first or f"{folder}/byte_bpe_50k.json", second or f"{folder}/piece_bpe_32k.model")
    docs = keyed(read_table(spark, data_dir, "documents").select("doc_id", "text"))
    digest = F.when(F.col("groups") == "", "").otherwise(F.sha2("groups", 256)).alias("groups_sha256")
    aligned = stored(alignment.align(docs, known, key="key").select("key", "n_a", "n_b", "n_groups", digest, "same", "pairs"), "aligned")
    sums = alignment.agreement(aligned, alignment.link_counts(aligned, known), known)
    # Every group ends in one link.
    return aligned.join(sums, "key").select(
        F.col("key.id").alias("doc_id"), "n_a", "n_b", "n_groups", F.col("n_groups").alias("n_links"), "n_best", "count_sum", "groups_sha256"
    )
