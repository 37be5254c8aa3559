"""Benchmark decontamination by a broadcast set of n-grams.

The windows of all benchmark items form a set.  A bit filter over their hashes
goes to every task as a literal, and each document's windows are tried against
it.  The few that pass are looked up in the set by their words, so a collision
of hashes never counts as a hit.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tessera.llm.tables import numbered, stored, text_or_empty

#: Words of a window.  A shorter item is one window by itself.
WIDTH = 10
#: Windows of the benchmark that one filter covers.  Documents are read once for each filter.
COVERED = 1_000_000
#: Bits of the filter for each window, a power of two.
BITS = 16
_CANDIDATES = "array<struct<n_words: int, at: int, width: int, gram: string>>"
#: What stands between words: all of ASCII but digits and letters.
_BETWEEN = r"\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F"


def _bound(value: Column, body: Callable[[Column], Column]) -> Column:
    """`body` of a value that is worked out once."""
    return F.transform(F.array(value), body)[0]


def words(text: Column) -> Column:
    """The words of a text with A to Z in lower case."""
    upper = "".join(map(chr, range(65, 91)))
    return F.array_remove(F.split(F.translate(text, upper, upper.lower()), f"[{_BETWEEN}]+"), "")


def _hashes(text: Column) -> Column:
    return F.transform(text, lambda word: F.xxhash64(word))


def _starts(size: Column, width: int) -> Column:
    return F.when(size >= width, F.sequence(F.lit(1), size - (width - 1))).otherwise(F.array().cast("array<int>"))


def grams(items: DataFrame, key: str, text: str, width: int = WIDTH) -> DataFrame:
    """The distinct windows of all items: hash, width, gram (its words) and items, the keys of those that have it."""

    def cut(own: Column) -> Column:
        size = F.least(F.size(own), F.lit(width))
        starts = F.when(size > 0, F.sequence(F.lit(1), F.size(own) - size + 1)).otherwise(F.array().cast("array<int>"))
        return F.transform(starts, lambda at: F.struct(size.alias("width"), F.slice(own, at, size).alias("words")))

    found = items.select(F.col(key).alias("item"), F.explode(_bound(words(text_or_empty(text)), cut)).alias("window"))
    hashed = F.xxhash64(_hashes(F.col("window.words"))).alias("hash")
    rows = found.select("item", hashed, "window.width", F.array_join("window.words", " ").alias("gram"))
    return rows.groupBy("hash", "width", "gram").agg(F.collect_set("item").alias("items"))


def _filter(own: DataFrame, bits: int) -> Column:
    """A literal of `bits` bits, of which those are set that the hashes of `own` lead to."""
    word = F.expr(f"cast(shiftrightunsigned(hash, 6) & {bits // 64 - 1} as int)").alias("word")
    rows = own.groupBy(word).agg(F.bit_or(F.expr("shiftleft(1L, cast(hash & 63 as int))")).alias("bits")).collect()
    values = dict(map(tuple, rows))
    return F.expr(f"cast(split('{','.join(str(values.get(n, 0)) for n in range(bits // 64))}', ',') as array<bigint>)")


def leaks(docs: DataFrame, items: DataFrame, key: str = "doc_id", text: str = "text", item_key: str = "item_id", item_text: str = "text", width: int = WIDTH, covered: int = COVERED) -> DataFrame:
    """One row for each `key` of `docs`: key, n_words, hit (places of words inside a benchmark window, from 1) and items.

    Keys must be unique.  Words are runs of digits, letters and all that is not
    ASCII; A to Z count as lower case.  A window is `width` words in a row of an
    item, or all of a shorter one; null texts have no words.  Every window of
    every document is looked at.  `items` holds the sorted keys of the items with a
    window in the document; an item without a key marks words but isn't listed.
    Without items, or without documents, nothing is hit.
    """
    known = stored(grams(items, item_key, item_text, width), "grams")
    widths = {row["width"]: row["count"] for row in known.groupBy("width").count().collect()}
    parts = max(1, -(-sum(widths.values()) // covered))
    found = None
    for part in range(parts):
        own = known.where(F.pmod("hash", F.lit(parts)) == part)
        bits = 1 << max(6, (BITS * sum(widths.values()) // parts).bit_length())
        passed = _candidates(docs, key, text, sorted(widths), _filter(own, bits), bits // 64)
        # Candidates that are no window keep their row, so that every document has one.
        looked_up = passed.join(own.drop("hash").withColumnRenamed("width", "_width"), "gram", "left")
        hits = looked_up.select("key", "n_words", F.when(F.col("items").isNotNull(), F.struct("at", "width")).alias("window"), "items")
        found = hits if found is None else found.unionByName(hits)
    by_document = found.groupBy("key").agg(F.max("n_words").alias("n_words"), F.collect_set("window").alias("windows"), F.collect_set("items").alias("items"))
    places = F.flatten(F.transform("windows", lambda w: F.sequence(w["at"], w["at"] + w["width"] - 1)))
    return by_document.select("key", "n_words", F.array_sort(F.array_distinct(places)).alias("hit"), F.array_sort(F.array_distinct(F.flatten("items"))).alias("items"))


def _candidates(docs: DataFrame, key: str, text: str, widths: list[int], bits: Column, size: int) -> DataFrame:
    """Windows of documents that pass the filter, (key, n_words, at, width, gram), and for each document a row without a window."""

    def passes(value: Column) -> Column:
        word = F.get(bits, F.shiftrightunsigned(value, 6).bitwiseAND(F.lit(size - 1)).cast("int"))
        return word.bitwiseAND(F.call_function("shiftleft", F.lit(1).cast("long"), value.bitwiseAND(F.lit(63)).cast("int"))) != 0

    def tried(own: Column, hashes: Column, width: int) -> Column:
        passed = F.filter(_starts(F.size(own), width), lambda at: _bound(F.xxhash64(F.slice(hashes, at, width)), passes))
        return F.transform(passed, lambda at: row(None, at, width, F.array_join(F.slice(own, at, width), " ")))

    def row(n: Column | None, at: Column | None, width: int | None, gram: Column | None) -> Column:
        values = {"n_words": (n, "int"), "at": (at, "int"), "width": (None if width is None else F.lit(width), "int"), "gram": (gram, "string")}
        return F.struct(*((F.lit(None) if value is None else value).cast(kind).alias(name) for name, (value, kind) in values.items()))

    def of(own: Column) -> Column:
        return F.concat(F.array(row(F.size(own), None, None, None)), _bound(_hashes(own), lambda hashes: F.concat(F.array().cast(_CANDIDATES), *(tried(own, hashes, width) for width in widths))))

    rows = docs.select(F.col(key).alias("key"), F.explode(_bound(words(text_or_empty(text)), of)).alias("window"))
    # No gram starts with a space.  Other values than null spread these rows, should the join shuffle them.
    unmatched = F.concat(F.lit(" "), F.xxhash64("key").cast("string"))
    return rows.select("key", "window.n_words", "window.at", "window.width", F.coalesce("window.gram", unmatched).alias("gram"))


def without_leaks(docs: DataFrame, items: DataFrame, most: float = 0.2, key: str = "doc_id", text: str = "text", **names: str | int) -> DataFrame:
    """`docs` without benchmark text: passages are cut out, and documents go if more than the share `most` of their words is hit.

    Each word that is hit goes with what stands before it.  Texts without a hit
    stay as they are, null ones too.
    """
    rows = numbered(docs, key, "_key")
    found = leaks(rows, items, key="_key", text=text, **names).where(F.size("hit") > 0)
    found = stored(found.select(F.col("key.row").alias("_row"), (F.size("hit") > most * F.col("n_words")).alias("_goes"), F.col("hit").alias("_hit")), "leaks")
    # Each piece is a word with what stands before it; what follows the last word is a piece of its own.
    pieces = F.split(F.col(text), f"(?<=[^{_BETWEEN}])(?=[{_BETWEEN}])")
    left = _bound(pieces, lambda own: F.array_join(F.transform(F.array_except(F.sequence(F.lit(1), F.size(own)), F.col("_hit")), lambda at: own[at - 1]), ""))
    joined = rows.join(found, F.col("_key.row") == F.col("_row"), "left").where(~F.coalesce("_goes", F.lit(False)))
    return joined.withColumn(text, F.when(F.col("_hit").isNull(), F.col(text)).otherwise(left)).select(docs.columns)
