"""Removal of long repeated passages by bucket-pointer refinement of suffixes.

A string of `LENGTH` bytes that occurs twice is found by sorting suffixes.  They
start in buckets by a q-gram; a bucket is refined by the buckets that its members
reach some bytes further on, and as every refinement doubles the length on which
members agree, few rounds lead to `LENGTH`.

Only suffixes that can have a partner enter.  Every window of `LENGTH` bytes is
listed under the q-gram of least hash in it, which equal windows share wherever
they stand.  Windows whose q-gram occurs once are unique and are passed over.
Where a q-gram has so many different surroundings that they would not fit in one
task, its windows are grouped whole, each by itself, over all tasks.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.llm.tables import stored, text_or_empty

LENGTH, GRAM = 100, 32
#: The least and the most bits of the filter that tells q-grams which occur once.  It grows with the q-grams
#: that repeat; when it fills up, more windows are looked at, none fewer.
FILTER_BITS, MOST_FILTER_BITS = 1 << 26, 1 << 30
#: Bits of the filter for each q-gram that repeats, which lets about one in as many others pass.
_BITS_EACH = 16
#: Bits of a bitmap that Spark makes.
_PART = 1 << 15
#: Texts whose pieces are compared before they are shuffled, which bounds memory.
_ROWS = 1_000
#: Windows of one text that are hashed together, and bytes that are sorted together.
_BLOCK, _SORTED = 1 << 20, 1 << 22
#: The most different surroundings of a q-gram that are sorted together in one task.
COMMON = 10_000
_rng = np.random.default_rng(5)
_VALUES = _rng.integers(1 << 63, size=256, dtype=np.uint64)
_FACTORS = _rng.integers(1 << 63, size=5, dtype=np.uint64) | np.uint64(1)
_LOW = np.uint64((1 << 31) - 1)


def windows(data: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]]:
    """Runs of windows that share a q-gram: (its hash, first window, last window, a hash of it and both ends of the run)."""
    for at in range(0, len(data) - LENGTH + 1, _BLOCK):
        part = data[at : at + _BLOCK + LENGTH - 1]
        grams = _VALUES[part]
        for step, factor in enumerate(_FACTORS):
            grams = grams[: -(1 << step)] * factor + grams[1 << step :]
        grams ^= grams >> np.uint64(29)
        grams *= _FACTORS[0]
        # The low bits hold the place, so that of equal q-grams the first counts.
        least = grams & ~_LOW | np.arange(len(grams), dtype=np.uint64)
        width, span = 1, LENGTH - GRAM + 1
        while width < span:
            step = min(width, span - width)
            least = np.minimum(least[:-step], least[step:])
            width += step
        place = (least & _LOW).astype(np.int64)
        first = np.flatnonzero(np.diff(place, prepend=-1))
        last = np.append(first[1:], len(place)) - 1
        own = grams[place[first]]
        look = (own * _FACTORS[1] + grams[first]) * _FACTORS[2] + grams[last + LENGTH - GRAM]
        yield own.view(np.int64), at + first, at + last, look


def repeated_windows(data: np.ndarray, starts: np.ndarray, order: np.ndarray) -> np.ndarray:
    """Which of the windows at `starts` in `data` equal one of lower `order`, by bucket-pointer refinement.

    Only suffixes that a window leads to, and that share their bucket, are sorted again.
    """
    steps, known = [], 8
    while known < LENGTH:
        steps.append(min(known, LENGTH - known))
        known += steps[-1]
    wanted = np.zeros(len(data), bool)
    wanted[starts] = True
    rounds = [wanted]
    for step in reversed(steps[1:]):
        wanted = wanted.copy()
        wanted[step:] |= rounds[0][:-step]
        rounds.insert(0, wanted)

    # Eight bytes fit in a number, which is the first bucket.
    bucket = data.astype(np.uint64)
    for step in (1, 2, 4):
        bucket = bucket[:-step] << np.uint64(8 * step) | bucket[step:]
    _, bucket, members = np.unique(bucket, return_inverse=True, return_counts=True)
    shared = members[bucket] > 1
    # New buckets get numbers above all earlier ones, which suffixes alone in their bucket keep.
    top = len(members)
    for step, wanted in zip(steps, rounds):
        own = np.flatnonzero(shared & wanted[: len(shared)])
        _, found, members = np.unique(bucket[own] * top + bucket[own + step], return_inverse=True, return_counts=True)
        bucket[own], shared[own] = top + found, members[found] > 1
        before, top = top, top + len(members)
    again = np.flatnonzero(shared[starts] & (bucket[starts] >= before))
    own = bucket[starts[again]] - before
    least = np.full(len(members), np.iinfo(np.int64).max)
    np.minimum.at(least, own, order[again])
    repeated = np.zeros(len(starts), bool)
    repeated[again] = order[again] > least[own]
    return repeated


def _bytes(text: pa.Scalar) -> np.ndarray:
    return np.frombuffer(text.as_buffer() or b"", np.uint8)


_SPAN = pa.schema([("id", pa.int64()), ("hash", pa.int64()), ("start", pa.int64()), ("end", pa.int64())])


def _grams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """How often each q-gram occurs in a batch, and with how many different surroundings."""
    for batch in batches:
        found = [(gram, look) for text in batch.column("text") for gram, _, _, look in windows(_bytes(text))]
        grams, looks = map(np.concatenate, zip(*found)) if found else (np.zeros(0, np.int64), np.zeros(0, np.uint64))
        _, at, n = np.unique(looks, return_index=True, return_counts=True)
        gram, own, looks = np.unique(grams[at], return_inverse=True, return_counts=True)
        n = np.bincount(own, n, len(gram)).astype(np.int64)
        yield pa.RecordBatch.from_arrays([pa.array(gram), pa.array(n), pa.array(looks.astype(np.int64))], ["gram", "n", "looks"])


def _joined(spans: list[tuple[int, int]]) -> list[tuple[int, int]]:
    """The same bytes in as few spans (start, end) as possible, in order."""
    out: list[tuple[int, int]] = []
    for start, end in sorted(spans):
        if out and start <= out[-1][1]:
            out[-1] = out[-1][0], max(out[-1][1], end)
        else:
            out.append((start, end))
    return out


def _resolved(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Spans of repeated bytes, from pieces sorted by (gram, piece, id, hash, start)."""
    gram, piece, first = None, None, None
    group: list[tuple] = []
    waiting: list[tuple] = []
    size = 0

    def sort() -> list[tuple]:
        data = np.frombuffer(b"".join(p for *_, p in waiting), np.uint8)
        lengths = np.array([len(p) for *_, p in waiting])
        counts = lengths - LENGTH + 1
        turn = np.arange(counts.sum()) - np.repeat(np.cumsum(counts) - counts, counts)
        starts = np.repeat(np.cumsum(lengths) - lengths, counts) + turn
        documents = {d: n for n, d in enumerate(sorted({(i, h) for i, h, _, _ in waiting}))}
        order = np.repeat([documents[i, h] << 31 | s for i, h, s, _ in waiting], counts) + turn
        again = np.flatnonzero(repeated_windows(data, starts, order))
        owner = np.repeat(np.arange(len(waiting)), counts)[again]
        cut = np.flatnonzero((np.diff(again, prepend=-2) > 1) | (np.diff(owner, prepend=-1) != 0))
        last = np.append(cut[1:], len(again)) - 1
        return [(*waiting[owner[a]][:2], waiting[owner[a]][2] + int(turn[again[a]]), waiting[owner[a]][2] + int(turn[again[b]]) + LENGTH) for a, b in zip(cut, last)]

    def batch_of(spans: list[tuple]) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in (zip(*spans) if spans else [()] * 4)], schema=_SPAN)

    for batch in batches:
        spans = []
        for own, i, h, start, end, text in zip(*(c.to_pylist() for c in batch.columns)):
            if text is None:
                spans.append((i, h, start, end))
            elif own == gram and text == piece:
                if (i, h, start) != first:
                    spans.append((i, h, start, end))
            else:
                if own != gram:
                    if len(group) > 1:
                        waiting += group
                        size += sum(len(p) for *_, p in group)
                    group = []
                    if size > _SORTED:
                        spans += sort()
                        waiting.clear()
                        size = 0
                gram, piece, first = own, text, (i, h, start)
                group.append((i, h, start, text))
        yield batch_of(spans)
    if len(group) > 1:
        waiting += group
    if waiting:
        yield batch_of(sort())


def _repeated_singly(pieces: DataFrame) -> DataFrame:
    """Spans of repeated bytes, as of `_resolved`, from pieces in any order: every window is grouped by its bytes."""
    known = pieces.where("piece is null").select("id", "hash", "start", "end")
    at = F.explode(F.sequence(F.lit(0), F.length("piece") - LENGTH)).alias("at")
    single = pieces.where("piece is not null").select("id", "hash", "start", "piece", at)
    place = F.struct("id", "hash", (F.col("start") + F.col("at")).alias("start")).alias("place")
    single = single.select(place, F.substring("piece", F.col("at") + 1, F.lit(LENGTH)).alias("bytes"))
    # Few windows repeat, and those that do may be very common: a small table of them is sent to all executors.
    first = single.groupBy("bytes").agg(F.min("place").alias("first"), F.max("place").alias("last")).where("first < last")
    again = single.join(stored(first.select("bytes", "first"), "first"), "bytes").where("place > first")
    return known.union(again.select("place.*", (F.col("place.start") + LENGTH).alias("end")))


def without_repeats(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """One row per row of `docs`: key, n_bytes, spans (start, end) of bytes taken out, and kept, the bytes left.

    A byte of the UTF-8 text goes if a string of `LENGTH` bytes over it also
    starts earlier: in a document of smaller key, or before in its own.  All
    strings are judged on the texts as they came.  Null counts as empty, and
    null keys come last.  Different texts that share a key are ordered by a
    hash; rows alike in both are one document and stay or go as one.
    """
    rows = docs.select(F.col(key).alias("key"), text_or_empty(text).alias("text"))
    rows = rows.select("key", F.coalesce(F.col("key"), F.lit((1 << 63) - 1)).cast("long").alias("id"), F.xxhash64("text").alias("hash"), "text")
    counts = rows.select("text").mapInArrow(_grams, "gram long, n long, looks long").groupBy("gram").agg(F.sum("n").alias("n"), F.sum("looks").alias("looks"))
    counts = stored(counts.where("n > 1").select("gram", F.when(F.col("looks") > COMMON, F.col("gram")).alias("common")), "grams")
    size = FILTER_BITS
    wanted = min(_BITS_EACH * counts.count(), MOST_FILTER_BITS)
    while size < wanted:
        size *= 2
    slot = F.pmod("gram", F.lit(size))
    marked = counts.select((slot / _PART).cast("int").alias("part"), F.pmod(slot, F.lit(_PART)).alias("bit"), "common")
    marked = marked.groupBy("part").agg(F.bitmap_construct_agg("bit").alias("bits"), F.collect_list("common").alias("common")).collect()
    bits = np.zeros((size // _PART, _PART // 64), np.int64)
    for row in marked:
        bits[row["part"]] = np.frombuffer(row["bits"], np.int64)
    bits = bits.ravel()
    common = np.array(sorted(g for row in marked for g in row["common"]), np.int64)
    shared = docs.sparkSession.sparkContext.broadcast((bits, common))

    def pieces(batches: Iterator[pa.RecordBatch], of_common: bool = False) -> Iterator[pa.RecordBatch]:
        bits, common = shared.value
        for batch in (whole.slice(at, _ROWS) for whole in batches for at in range(0, whole.num_rows, _ROWS)):
            known: dict[tuple[int, int], list[tuple[int, int]]] = defaultdict(list)
            first: dict[tuple[int, bytes], tuple] = {}
            for i, h, value in zip(batch.column("id").to_pylist(), batch.column("hash").to_pylist(), batch.column("text")):
                data = _bytes(value)
                for gram, start, last, _ in windows(data):
                    slots = gram % size
                    kept = np.flatnonzero(bits[slots >> 6] >> (slots & 63) & 1)
                    if len(common):
                        kept = kept[np.isin(gram[kept], common) == of_common]
                    for g, s, e in zip(gram[kept].tolist(), start[kept].tolist(), (last[kept] + LENGTH).tolist()):
                        row, piece = (i, h, s, e), data[s:e].tobytes()
                        other = first.setdefault((g, piece), row)
                        # Of equal pieces only the first needs a look at other documents; the rest are known to repeat it.
                        if row < other:
                            first[g, piece] = row
                            row = other
                        if row != first[g, piece]:
                            known[row[:2]].append(row[2:])
            out = [(hash((own, span)), *own, *span, None) for own, spans in known.items() for span in _joined(spans)]
            out += [(g, *row, piece) for (g, piece), row in first.items()]
            kinds = [pa.int64()] * 5 + [pa.binary()]
            yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*out) if out else [()] * 6, kinds)], ["gram", "id", "hash", "start", "end", "piece"])

    texts, schema = rows.select("id", "hash", "text"), "gram long, id long, hash long, start long, end long, piece binary"
    found = texts.mapInArrow(pieces, schema)
    found = found.repartition("gram").sortWithinPartitions("gram", "piece", "id", "hash", "start")
    spans = found.mapInArrow(_resolved, "id long, hash long, start long, end long")
    if len(common):
        spans = spans.union(_repeated_singly(stored(texts.mapInArrow(lambda batches: pieces(batches, True), schema), "common")))
    spans = spans.groupBy("id", "hash").agg(F.collect_set(F.struct("start", "end")).alias("spans"))
    spans = stored(spans, "spans")

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes, runs, kept = [], [], []
            for value, found in zip(batch.column("text"), batch.column("spans").to_pylist()):
                data, own = _bytes(value), _joined([(s["start"], s["end"]) for s in found or ()])
                ends = [0, *chain.from_iterable(own), len(data)]
                kept.append(b"".join(data[a:b].tobytes() for a, b in zip(ends[::2], ends[1::2])))
                sizes.append(len(data))
                runs.append([{"start": start, "end": end} for start, end in own])
            kind = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))
            yield pa.RecordBatch.from_arrays([batch.column("key"), pa.array(sizes, pa.int64()), pa.array(runs, kind), pa.array(kept, pa.binary())], ["key", "n_bytes", "spans", "kept"])

    kind = rows.schema["key"].dataType.simpleString()
    joined = rows.join(spans, ["id", "hash"], "left").select("key", "text", "spans")
    return joined.mapInArrow(cut, f"key {kind}, n_bytes long, spans array<struct<start: long, end: long>>, kept binary")
