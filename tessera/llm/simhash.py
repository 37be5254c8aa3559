"""Near-duplicates by SimHash, found through an inverted index on byte positions.

A fingerprint has 64 bits.  Two that differ in at most d bits differ in at most
d of their 8 bytes, so they share at least 8 - d bytes at the same positions.
The index lists fingerprints under the bytes of several positions at once,
chosen so that every such pair meets; pairs that meet are tallied, those with
too few shared bytes are passed over, and the bits decide on the rest.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tessera.llm.graph import components
from tessera.llm.tables import stored

HASH_SEED = 42
#: Fingerprints under one entry of the index that are compared pair by pair; longer lists are linked through shared neighbours.
LONGEST_LIST = 16
_CHUNK = 1 << 16


def fingerprint(text: str | None, shingle: int) -> int:
    """The SimHash of `text`: bit i is 1 if it is set in over half of the shingles' hashes."""
    words = (text or "").encode("utf-8", "surrogatepass").lower().split()
    if not words:
        return 0
    line = b" ".join(words)
    sizes = np.fromiter(map(len, words), np.int64, len(words)) + 1
    ends = np.cumsum(sizes) - 1
    starts = ends - sizes + 1
    width = min(shingle, len(words))
    starts, ends = starts[: len(words) - width + 1], ends[width - 1 :]
    counts = np.zeros(64, np.int64)
    digest = xxhash.xxh64_intdigest
    for at in range(0, len(starts), _CHUNK):
        spans = zip(starts[at : at + _CHUNK].tolist(), ends[at : at + _CHUNK].tolist())
        hashes = np.array([digest(line[a:b], HASH_SEED) for a, b in spans], ">u8")
        bits = np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1)
        counts += bits.sum(axis=0, dtype=np.uint32)
    return int(np.packbits(counts * 2 > len(starts)).view(">i8")[0])


def fingerprints(text: Column, shingle: int) -> Column:
    """`fingerprint` of every text, as a signed 64-bit integer."""

    @F.pandas_udf("long")
    def of(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in batches:
            yield pd.Series([fingerprint(t, shingle) for t in texts], dtype="int64")

    return of(text)


def _bytes_at(value: Column, positions: tuple[int, ...]) -> Column:
    mask = sum(0xFF << (8 * p) for p in positions)
    return value.bitwiseAND(F.lit(mask - (1 << 64) if mask >> 63 else mask))


def near_links(prints: DataFrame, max_bits: int) -> DataFrame:
    """Links (a, b) that join all distinct values of `prints.fingerprint` at most `max_bits` apart.

    Values that are linked, directly or through others, are exactly those that
    links of `max_bits` or fewer bits would join.
    """
    if not 0 <= max_bits <= 3:
        raise ValueError("max_bits must be from 0 to 3")
    # Of max_bits + 2 groups of positions, two at least hold no differing bit.
    groups = np.array_split(np.arange(8), max_bits + 2)
    keys = [tuple(int(p) for g in pair for p in g) for pair in combinations(groups, 2)]
    entries = F.array(*(F.struct(F.lit(n).alias("list"), _bytes_at(F.col("fingerprint"), k).alias("bytes")) for n, k in enumerate(keys)))
    index = prints.select("fingerprint", F.explode(entries).alias("entry")).select("fingerprint", "entry.*")
    sizes = stored(index.groupBy("list", "bytes").count().where("count > 1"), "lists")
    met = index.join(sizes, ["list", "bytes"])

    short = met.where(F.col("count") <= LONGEST_LIST).groupBy("list", "bytes").agg(F.sort_array(F.collect_list("fingerprint")).alias("members"))
    shared = " + ".join(f"if(((a ^ b) & {0xFF << (8 * p) if p < 7 else -(1 << 56)}L) = 0, 1, 0)" for p in range(8))
    pairs = short.select(F.explode(F.expr(
        "flatten(transform(members, (a, i) -> transform(slice(members, i + 2, size(members)), b -> struct(a, b))))"
    )).alias("pair")).select("pair.a", "pair.b")
    close = pairs.where(F.expr(f"{shared} >= {8 - max_bits}")).where(F.expr(f"bit_count(a ^ b) <= {max_bits}"))

    # Values at most 2r bits apart have a common neighbour at most r bits from each, and one at most r and
    # r + 1 bits away for an odd distance.  Long lists are linked through such neighbours, at a cost per value.
    long = met.where(F.col("count") > LONGEST_LIST).select("fingerprint", "list", "bytes")
    return close.distinct().union(_through_neighbours(long, keys, max_bits))


def _through_neighbours(met: DataFrame, keys: list[tuple[int, ...]], max_bits: int) -> DataFrame:
    near, far = max_bits // 2, max_bits - max_bits // 2

    def flips(bits: int) -> Column:
        by_list = []
        for key in keys:
            free = [b for b in range(64) if b // 8 not in key]
            masks = [sum(1 << b for b in c) for n in range(bits + 1) for c in combinations(free, n)]
            by_list.append(F.array(*(F.lit(m - (1 << 64) if m >> 63 else m) for m in masks)))
        return F.array(*by_list)[F.col("list")]

    def around(bits: int) -> DataFrame:
        return met.select("list", "fingerprint", F.explode(flips(bits)).alias("flip")).select(
            "list", F.expr("fingerprint ^ flip").alias("hub"), "fingerprint"
        )

    # All values around a hub are within max_bits of the least value in its inner circle.
    inner = around(near).groupBy("list", "hub").agg(F.min("fingerprint").alias("least"))
    outer = around(far) if far != near else around(near)
    return outer.join(inner, ["list", "hub"]).where("fingerprint != least").select(
        F.col("fingerprint").alias("a"), F.col("least").alias("b")
    ).distinct()


def near_duplicates(docs: DataFrame, key: str = "doc_id", text: str = "text", shingle: int = 3, max_bits: int = 2) -> DataFrame:
    """One row per row of `docs`: key, fingerprint, component (the smallest key it is linked to, its own included).

    A-Z is lower-cased, words are runs of anything but ASCII white space, and
    shingles of `shingle` words are hashed with XXH64.  Shorter texts are one
    shingle; null and empty texts have fingerprint zero and are linked like
    any other.  Texts are linked when their fingerprints differ in `max_bits`
    bits or fewer.  `key` may be of any type that sorts; null keys count only
    where a component has no other.
    """
    prints = stored(docs.select(F.col(key).alias("key"), fingerprints(F.col(text), shingle).alias("fingerprint")), "fingerprints")
    distinct = stored(prints.groupBy("fingerprint").agg(F.min("key").alias("key")), "distinct")
    roots = components(near_links(distinct, max_bits)).withColumnRenamed("node", "fingerprint")
    rooted = distinct.join(roots, "fingerprint", "left").withColumn("root", F.coalesce("root", "fingerprint"))
    least = rooted.groupBy("root").agg(F.min("key").alias("component"))
    labels = stored(rooted.join(least, "root").select("fingerprint", "component"), "labels")
    return prints.join(labels, "fingerprint").select("key", "fingerprint", "component")
