"""Document fingerprints by Order MinHash, which reflect how far texts are apart in edits.

A k-mer here is a run of k words together with the number of times it came
before in the text.  Under each of several orders the least k-mer of a text is
picked; each pick is paired with the next two, and a pair is arranged as its k-mers stand in the text and
hashed.  Two texts agree on a hash if they share these k-mers in
the same order, so moved passages count as differences, as do changed ones.
"""

from __future__ import annotations

import random

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tessera.llm.tables import text_or_empty
from tessera.operators.ordinal import quantile_boundaries, with_bucket

#: Orders under which k-mers are picked, and how far apart in this list picks are that form a pair.
ORDERS, APART = 64, (1, 2)
#: Pairs in a fingerprint.  Fewer than one in a thousand texts that keep half of their k-mers agree on none.
TUPLES = ORDERS * len(APART)
#: Characters of a word at most; what is longer, as in scripts without spaces, counts as several.
TOKEN = r"[^\x20\x09-\x0D]{1,16}"
#: Documents that are ordered together, and the most such ranges; their first documents are broadcast.
RANGE_ROWS, MOST_RANGES = 1_000, 10_000
#: The low bits of a k-mer's number hold its place: no string that Spark can hold has more words.
_PLACE = (1 << 30) - 1


def _orders() -> list[int]:
    """Numbers that put k-mers in a new order each when their bits are flipped by them."""
    rng = random.Random(0)
    return [rng.getrandbits(34) - (1 << 33) << 30 for _ in range(ORDERS)]


def fingerprints(texts: DataFrame, keys: list[str], text: str = "text") -> DataFrame:
    """(keys, print) for every row of `texts`, where `print` is an array of `TUPLES` integers.

    `keys` must tell rows apart.  If `texts` is partitioned by some of them,
    nothing is shuffled.  Null counts as empty, and a text of fewer than three
    words is one k-mer.
    """
    words = F.regexp_extract_all(text_or_empty(text), F.lit(TOKEN), F.lit(0))
    placed = "transform(sequence(0, greatest(size(words) - 3, 0)), i -> (xxhash64(get(words, i), get(words, i + 1), get(words, i + 2)) & {}L) | i)"
    listed = texts.select(*keys, words.alias("words")).select(*keys, F.explode(F.sort_array(F.expr(placed.format(~_PLACE)))).alias("item"))
    kmer, place = F.shiftright("item", 30), F.col("item").bitwiseAND(F.lit(_PLACE))
    times = F.row_number().over(Window.partitionBy(*keys, "kmer").orderBy("place"))
    counted = listed.select(*keys, kmer.alias("kmer"), place.alias("place")).select(*keys, "place", F.xxhash64("kmer", times).alias("hash"))
    item = F.col("hash").bitwiseAND(F.lit(~_PLACE)).bitwiseOR(F.col("place"))
    orders = _orders()
    least = counted.select(*keys, item.alias("item")).groupBy(*keys).agg(
        *(F.min(F.col("item").bitwiseXOR(F.lit(order))).alias(f"m{n}") for n, order in enumerate(orders))
    )

    # A pick has its place in the low bits and its k-mer above them.
    picks = least.select(*keys, *(F.col(f"m{n}").bitwiseXOR(F.lit(order)).alias(f"p{n}") for n, order in enumerate(orders)))

    def hashed(one: str, other: str) -> Column:
        first = F.col(one).bitwiseAND(F.lit(_PLACE)) <= F.col(other).bitwiseAND(F.lit(_PLACE))
        kmers = F.shiftright(one, 30), F.shiftright(other, 30)
        return F.when(first, F.hash(*kmers)).otherwise(F.hash(*kmers[::-1]))

    pairs = [hashed(f"p{n}", f"p{(n + apart) % ORDERS}") for apart in APART for n in range(ORDERS)]
    return picks.select(*keys, F.array(*pairs).alias("print"))


def likeness(left: str, right: str) -> Column:
    """The share of tuples on which two fingerprints agree."""
    return F.expr(f"size(filter(zip_with({left}, {right}, (a, b) -> a = b), same -> same)) / {TUPLES}D")


def as_text(print_: Column) -> Column:
    return F.array_join(F.transform(print_, lambda n: F.lpad(F.hex(n.bitwiseAND(F.lit(0xFFFFFFFF))), 8, "0")), "")


def compare_with_next(docs: DataFrame, edit, about) -> DataFrame:
    """Fingerprints of each document, of an edited text, and their likeness: see below.

    `docs` has doc_id and text.  `edit(text, next)` gives the edited text from
    a document's text and that of the next one by ascending doc_id; the last
    document is followed by the first.  Nulls come last, and rows that share an
    id are ordered by a hash of their text.  Returns doc_id, the columns that
    `about(text, edited)` lists, print, edited_print, near_edited and near_next,
    the likeness to the edited and to the next text.

    Documents are dealt over ranges of ids, which are worked on separately; the
    first of each range is also a guest at the end of the one before.
    """
    rows = docs.select("doc_id", text_or_empty("text").alias("text"))
    cuts = quantile_boundaries(docs.select("doc_id").where("doc_id is not null"), "doc_id", RANGE_ROWS, MOST_RANGES)
    last = F.coalesce("range", F.lit(len(cuts) + 1))
    rows = with_bucket(rows, "doc_id", "range", cuts).withColumn("range", last).withColumn("place", F.struct(F.col("doc_id").isNull(), "doc_id", F.xxhash64("text")))
    firsts = rows.groupBy("range").agg(F.min("place").alias("first"))
    all_ranges = Window.orderBy("range")
    before = F.coalesce(F.lag("range").over(all_ranges), F.max("range").over(Window.partitionBy()))
    firsts = firsts.select("range", "first", before.alias("before"))
    own = F.struct("range", F.lit(False).alias("guest"))
    stays = F.when(F.col("place") == F.col("first"), F.array(own, F.struct(F.col("before").alias("range"), F.lit(True).alias("guest")))).otherwise(F.array(own))
    dealt = rows.join(F.broadcast(firsts), "range").select("text", "place", F.explode(stays).alias("at")).select("at.*", "text", "place")
    # Both uses below need just these columns, so Spark shuffles the texts once.
    dealt = dealt.repartition(len(cuts) + 2, "range")

    in_order = Window.partitionBy("range").orderBy("guest", "place")
    paired = dealt.select("range", "guest", F.col("place.doc_id").alias("doc_id"), "text", F.row_number().over(in_order).alias("row"), F.lead("text").over(in_order).alias("next"))
    texts = F.array(F.struct(F.lit(0).alias("version"), F.col("text")), F.struct(F.lit(1).alias("version"), edit(F.col("text"), F.col("next")).alias("text")))
    prints = fingerprints(paired.select("range", "row", F.explode(texts).alias("t")).select("range", "row", "t.*"), ["range", "row", "version"])
    versions = [F.max(F.when(F.col("version") == v, F.struct("print"))).alias(f"v{v}") for v in (0, 1)]
    prints = prints.groupBy("range", "row").agg(*versions).select("range", "row", F.col("v0.print").alias("print"), F.col("v1.print").alias("edited_print"))
    told = about(F.col("text"), edit(F.col("text"), F.col("next")))
    names = paired.select(*told).columns
    joined = paired.select("range", "row", "guest", "doc_id", *told).join(prints.hint("shuffle_hash"), ["range", "row"])
    compared = joined.withColumn("next_print", F.lead("print").over(Window.partitionBy("range").orderBy("row"))).where(~F.col("guest"))
    return compared.select(
        "doc_id", *names, "print", "edited_print",
        likeness("print", "edited_print").alias("near_edited"), likeness("print", "next_print").alias("near_next"),
    )
