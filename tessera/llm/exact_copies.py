"""Exact copies by deterministic block naming.

Texts are cut into blocks of fixed size.  The distinct blocks are sorted and
numbered, and the number is the block's name.  Adjacent names then form pairs,
distinct pairs are sorted and numbered in turn, and so on until every document
has one name left.  Names are numbers given to distinct contents, not hashes,
so two documents share their last name only if their texts are equal.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.llm.tables import SPACE, stored, text_or_empty

BLOCK_CHARS = 8_192


def integer_names(contents: DataFrame) -> DataFrame:
    """The distinct rows of `contents`, each with an integer `name` in their sort order.

    The names are stored before use: numbering again after a lost executor
    could not change them.
    """
    distinct = contents.distinct()
    return stored(distinct.orderBy(*contents.columns).withColumn("name", F.monotonically_increasing_id()), "names")


def identities(texts: DataFrame, block_chars: int) -> DataFrame:
    """One row (key, digest, name) per row of `texts` (key, digest, text); names are equal where texts are."""
    blocks = F.when(F.col("text") == "", F.array(F.lit(""))).otherwise(
        F.regexp_extract_all("text", F.lit(f"(?s).{{1,{block_chars}}}"), F.lit(0))
    )
    rows = texts.select(F.monotonically_increasing_id().alias("row"), "key", "digest", blocks.alias("blocks"))
    cut = rows.select("row", "key", "digest", F.posexplode("blocks").alias("pos", "block"))
    names = integer_names(cut.select("block"))
    level = stored(cut.join(names, "block").select("row", "key", "digest", "pos", "name"), "blocks")
    heads = level.where("pos = 0").select("row", "key", "digest")
    last = level.agg(F.max("pos")).first()[0] or 0
    level = level.select("row", "pos", "name")
    while last > 0:
        halves = [F.max(F.when(F.col("pos") % 2 == side, F.col("name"))) for side in (0, 1)]
        # Names are never negative, so -1 marks the missing half of an odd last pair.
        pairs = level.groupBy("row", F.expr("cast(pos div 2 as int)").alias("pos")).agg(
            halves[0].alias("left"), F.coalesce(halves[1], F.lit(-1)).alias("right")
        )
        pairs = stored(pairs, "pairs")
        level = pairs.join(integer_names(pairs.select("left", "right")), ["left", "right"]).select("row", "pos", "name")
        last //= 2
    return heads.join(level.select("row", "name"), "row").select("key", "digest", "name")


def exact_copies(docs: DataFrame, key: str = "doc_id", text: str = "text", block_chars: int = BLOCK_CHARS) -> DataFrame:
    """One row per row of `docs`: key, keep (the smallest key of its group), group_size, digest.

    Texts are equal when they are identical after every run of ASCII white
    space is replaced by one space; null counts as empty.  `digest` is the
    SHA-256 of that text.  `key` may be of any type that sorts; null keys are
    passed over for `keep` unless the whole group has none.  Only the columns
    named are read.  An empty table gives an empty result.

    Most texts have no copy.  A first pass finds lengths and hashes that occur
    once; such a text differs from every other and keeps itself.  All others are
    named block by block.
    """
    plain = F.regexp_replace(text_or_empty(text), f"{SPACE}+", " ")
    texts = docs.select(F.col(key).alias("key"), plain.alias("text"))
    texts = texts.withColumns({"hash": F.xxhash64("text"), "chars": F.length("text")})
    digest = F.unhex(F.sha2("text", 256)).alias("digest")
    narrow = stored(texts.select("key", "hash", "chars", digest), "texts")
    repeated = stored(narrow.groupBy("hash", "chars").count().where("count > 1").drop("count"), "repeated")
    alone = narrow.join(repeated, ["hash", "chars"], "left_anti")
    again = texts.join(repeated, ["hash", "chars"], "left_semi").select("key", digest, "text")
    named = stored(identities(again, block_chars), "identities")
    groups = stored(named.groupBy("name").agg(F.min("key").alias("keep"), F.count(F.lit(1)).alias("group_size")), "groups")
    return named.join(groups, "name").select("key", "keep", "group_size", "digest").unionByName(
        alone.select("key", F.col("key").alias("keep"), F.lit(1).cast("long").alias("group_size"), "digest")
    )
