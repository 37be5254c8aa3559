"""Byte-level BPE encoding and decoding.

A text is split into words by a pattern, and each word on its own is merged
from single bytes: of all adjacent pieces whose join is in the vocabulary, the
join of lowest rank comes first, until none is left.  The merges are a fold in
Spark SQL over a literal map of ranks, applied once to each distinct word of a
task's documents.  Words that are in the vocabulary themselves need no merges.
The cost of a fold grows with the square of a word's length, so words of more
than `LONG` bytes, such as encoded images, are merged with a heap instead.
"""

from __future__ import annotations

import base64
import heapq
import re
from array import array
from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
import regex
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DataType, IntegerType, LongType, StructField, StructType

#: How texts are split into words before any merge.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: Distinct words that a task remembers before it starts to forget, which bounds its memory.
REMEMBERED = 120_000
#: The most bytes of a word that is merged by the fold.
LONG = 256
#: Places that are tried together for a row of the rank map.
_TRIED = 16_384
#: More than any rank.  Added to the ids of pieces, it tells them from ranks; as a rank, it says that two pieces have no join.
_BITS = 20
_MORE = 1 << _BITS
#: A space between two other characters always starts a new word, so texts can be cut there first.
_CUT = re.compile(r" (?<=\S )(?=\S)")
#: Texts whose new words are spelled out together, which bounds memory.
_ROWS = 500
#: The longest piece between such cuts whose words are remembered.
_SHORT = 64


def read_ranks(spark: SparkSession, path: str) -> dict[bytes, int]:
    """The vocabulary in a rank file, which has a base64 piece and its rank on each line."""
    rows = spark.read.text(path).where("value != ''").collect()
    return {base64.b64decode(piece): int(rank) for piece, rank in (r.value.split() for r in rows)}


def rank_map(ranks: dict[bytes, int]) -> str:
    """An SQL literal that leads from two adjacent token ids to the id of their join.

    Each left id has a row of the ids that can follow it.  The rows lie shifted
    over one another in one table, so that no two entries share a place:
    `starts[left] + right` leads to a cell with the join in its low bits and the
    left id that it belongs to above them.
    The id above all others stands for the end of a word, which joins nothing.
    """
    rows: dict[int, dict[int, int]] = {}
    for piece, rank in ranks.items():
        for cut in range(1, len(piece)):
            left, right = ranks.get(piece[:cut]), ranks.get(piece[cut:])
            if left is not None and right is not None:
                rows.setdefault(left, {})[right] = rank

    width = max(ranks.values()) + 2
    owners, ids = np.full(4 * width, -1, np.int32), np.zeros(4 * width, np.int32)
    starts = np.zeros(width, np.int32)
    start, size = 0, 0
    # Long rows first, while there is room.  Shorter ones find gaps among them, from half way on.
    for left, row in sorted(rows.items(), key=lambda item: (-len(item[1]), item[0])):
        rights = np.array(list(row), np.int64)
        start, size = (start if len(row) == size else start // 2), len(row)
        while True:
            if start + _TRIED + width > len(owners):
                owners, ids = np.append(owners, np.full(len(owners), -1, np.int32)), np.append(ids, np.zeros(len(ids), np.int32))
            free = np.ones(_TRIED, bool)
            for right in rights:
                free &= owners[start + right : start + right + _TRIED] < 0
            if free.any():
                break
            start += _TRIED
        start += int(free.argmax())
        starts[left], owners[start + rights], ids[start + rights] = start, left, list(row.values())
    used = int(starts.max()) + width

    def literal(values: list[int]) -> str:
        return f"cast(split('{','.join(map(str, values))}', ',') as array<bigint>)"

    cells = np.where(owners < 0, width, owners).astype(np.int64)[:used] << _BITS | ids[:used]
    tables = {"starts": starts.tolist(), "cells": cells.tolist()}
    return f"struct({', '.join(f'{literal(values)} as {name}' for name, values in tables.items())})"


def encoded_words(words: str, ranks: dict[bytes, int]) -> Column:
    """The token ids of each word in the array column `words`, as an array of arrays.

    A word comes as `spelled` gives it: its pieces, marked by `_MORE`, and
    between any two the rank of their join, so that the least item is the join to make.
    """

    def joined(left: str, right: str) -> str:
        # Only the left id that owns the cell cancels out and leaves a rank.
        return f"(ranks.cells[ranks.starts[{left}] + {right}] ^ shiftleft({left}, {_BITS}))"

    # at: the place of the least join, from 1, so s[at - 1] is its rank, which is also the id of the joined piece.
    before, after = joined(f"(s[at - 4] - {_MORE})", "s[at - 1]"), joined("s[at - 1]", f"s[at + 2] - {_MORE}")
    merged = f"concat(slice(s, 1, at - 3), array({before}, s[at - 1] + {_MORE}, {after}), slice(s, at + 3, size(s)))"
    step = f"if(array_min(s) >= {_MORE}, s, transform(array(cast(array_position(s, array_min(s)) as int)), at -> {merged})[0])"
    pieces = f"transform(filter(slice(s, 3, size(s) - 4), (item, i) -> i % 2 = 0), id -> id - {_MORE})"
    turns = f"slice(word, 1, if(array_min(word) >= {_MORE}, 0, size(word) div 2 - 2))"
    fold = f"aggregate({turns}, word, (s, turn) -> {step}, s -> {pieces})"
    return F.expr(f"transform(array({rank_map(ranks)}), ranks -> transform({words}, word -> {fold}))[0]")


def merged(word: bytes, ranks: dict[bytes, int]) -> list[int]:
    """The token ids of a word of any length, in time that hardly grows faster than it."""
    ends, starts = list(range(1, len(word) + 1)), list(range(-1, len(word)))

    def join(start: int) -> tuple[int, int, int] | None:
        """The join of the piece at `start` with the next: (rank, start, end)."""
        end = ends[ends[start]] if ends[start] < len(word) else 0
        rank = ranks.get(word[start:end]) if end else None
        return None if rank is None else (rank, start, end)

    heap = [found for start in range(len(word)) if (found := join(start))]
    heapq.heapify(heap)
    while heap:
        found = heapq.heappop(heap)
        _, start, end = found
        # Pieces that were joined with others meanwhile have no end, or lead elsewhere.
        if not ends[start] or join(start) != found:
            continue
        ends[ends[start]], ends[start], starts[end] = 0, end, start
        for near in (starts[start], start):
            if near >= 0 and (found := join(near)):
                heapq.heappush(heap, found)
    ids, start = [], 0
    while start < len(word):
        ids.append(ranks[word[start : ends[start]]])
        start = ends[start]
    return ids


def spelled(words: list[str], single: np.ndarray, pairs: np.ndarray, ranks: Broadcast[dict[bytes, int]]) -> pa.ListArray:
    """Words as the fold starts with them: single bytes, an end mark on either side, and the ranks of joins between.

    `single` has the ids of all bytes and of the end mark, `pairs` the ranks of their joins.
    Long words come in their final pieces, between which there are no joins.  Only they need `ranks`, so that other tasks don't load it.
    """
    parts = [word.encode() for word in words]
    done = {n: merged(part, ranks.value) for n, part in enumerate(parts) if len(part) > LONG}
    for n, own in done.items():
        parts[n] = bytes(len(own))
    sizes = np.fromiter(map(len, parts), np.int64, len(parts)) + 2
    ends = np.cumsum(sizes)
    symbols = np.full(int(sizes.sum()), 256, np.int64)
    inside = np.ones(len(symbols), bool)
    inside[ends - 1] = inside[ends - sizes] = False
    symbols[inside] = np.frombuffer(b"".join(parts), np.uint8)
    # What stands behind the last symbol of a word leads to the next one and is left out.
    pieces, joins = single[symbols], pairs[symbols, np.append(symbols[1:], 256)]
    for n, own in done.items():
        inner = slice(ends[n] - 1 - len(own), ends[n] - 1)
        pieces[inner], joins[inner] = own, _MORE
    items = np.stack([pieces + _MORE, joins], axis=1).ravel()
    items = np.delete(items, 2 * ends - 1)
    return pa.ListArray.from_arrays(pa.array(np.append(0, 2 * ends - np.arange(1, len(ends) + 1)), pa.int32()), pa.array(items, pa.int64()))


def _lists(parts: list[np.ndarray]) -> pa.ListArray:
    ends = np.cumsum([0, *map(len, parts)])
    return pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(np.concatenate(parts) if parts else np.zeros(0, np.int32), pa.int32()))


class _Numbers(dict[str, int]):
    """Token ids of words in the vocabulary, and for any other word -1 - n if it came as the task's n-th."""

    def __init__(self, known: dict[str, int], count: int) -> None:
        super().__init__(known)
        self.count, self.new = count, []

    def __missing__(self, word: str) -> int:
        self.new.append(word)
        self.count += 1
        self[word] = -self.count
        return -self.count


class _Pieces(dict[str, bytes]):
    """The numbers of the words in each piece of text that follows a space, as 32-bit integers."""

    def __init__(self, pattern: regex.Pattern, numbers: _Numbers) -> None:
        super().__init__()
        self.pattern, self.numbers = pattern, numbers

    def __missing__(self, piece: str) -> bytes:
        found = array("i", map(self.numbers.__getitem__, self.pattern.findall(f" {piece}"))).tobytes()
        if len(piece) <= _SHORT:
            self[piece] = found
        return found


def _filled(marked: np.ndarray, ends: np.ndarray, flat: np.ndarray) -> np.ndarray:
    """`marked` with the ids of other words in place; those of the n-th lie in `flat` from ends[n] to ends[n + 1]."""
    other = marked < 0
    if not other.any():
        return marked
    word = np.where(other, -1 - marked, 0)
    width = np.where(other, ends[word + 1] - ends[word], 1)
    turn = np.arange(width.sum()) - np.repeat(np.cumsum(width) - width, width)
    inside = np.repeat(other, width)
    return np.where(inside, flat[np.where(inside, np.repeat(ends[word], width) + turn, 0)], np.repeat(marked, width))


def _with(schema: StructType, name: str, kind: DataType) -> StructType:
    return StructType([*schema.fields, StructField(name, kind)])


def encode(docs: DataFrame, ranks: dict[bytes, int], text: str = "text", ids: str = "ids", remembered: int = REMEMBERED, keep: list[str] | None = None) -> DataFrame:
    """`docs`, or its columns `keep`, with column `ids`, the token ids of each whole text.

    Special tokens in a text are ordinary text.  Null and empty texts have an
    empty array, and a column named `ids` is replaced.  A task that has met
    `remembered` distinct words starts anew and may encode some again, which
    has no bearing on the result.
    """
    if text == ids:
        raise ValueError("texts and ids need different columns")
    keep = [c for c in (docs.columns if keep is None else keep) if c != ids]
    docs = docs.select(*dict.fromkeys([*keep, text]))
    kept = docs.select(*keep).schema
    known = {word: rank for piece, rank in ranks.items() if "\ufffd" not in (word := piece.decode("utf-8", "replace"))}
    shared, by_bytes = map(docs.sparkSession.sparkContext.broadcast, (known, ranks))
    pattern = regex.compile(PATTERN)
    single = np.array([*(ranks[bytes([b])] for b in range(256)), max(ranks.values()) + 1])
    pairs = np.full((257, 257), _MORE)
    pairs[:256, :256] = [[ranks.get(bytes([a, b]), _MORE) for b in range(256)] for a in range(256)]

    def look_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        numbers = _Numbers(shared.value, 0)
        pieces = _Pieces(pattern, numbers)
        for batch in (whole.slice(at, _ROWS) for whole in batches for at in range(0, whole.num_rows, _ROWS)):
            marked, others = [], []
            for value in batch.column(text):
                if max(len(numbers) - len(shared.value), len(pieces)) > remembered:
                    numbers = _Numbers(shared.value, numbers.count)
                    pieces = _Pieces(pattern, numbers)
                first, *rest = _CUT.split(value.as_py() or "")
                start = array("i", map(numbers.__getitem__, pattern.findall(first))).tobytes()
                marked.append(np.frombuffer(start + b"".join(map(pieces.__getitem__, rest)), np.int32))
                others.append(numbers.new)
                numbers.new = []
            ends = pa.array(np.cumsum([0, *map(len, others)]), pa.int32())
            new = pa.ListArray.from_arrays(ends, spelled(list(chain.from_iterable(others)), single, pairs, by_bytes))
            found = pa.StructArray.from_arrays([_lists(marked), new], ["marked", "others"])
            yield batch.select(keep).append_column(ids, found)

    def fill(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # A task's rows come in the order in which `look_up` numbered their words.
        ends, flat = np.zeros(1, np.int64), np.zeros(0, np.int32)
        for batch in batches:
            new = batch.column(batch.num_columns - 1).flatten()
            ends = np.append(ends, ends[-1] + np.cumsum(new.value_lengths().to_numpy(), dtype=np.int64))
            flat = np.append(flat, new.flatten().to_numpy().astype(np.int32))
            for part in (batch.slice(at, _ROWS) for at in range(0, batch.num_rows, _ROWS)):
                done = [_filled(row.values.to_numpy(), ends, flat) for row in part.column(batch.num_columns - 2)]
                yield part.select(range(batch.num_columns - 2)).append_column(ids, _lists(done))

    looked_up = StructType([StructField("marked", ArrayType(IntegerType())), StructField("others", ArrayType(ArrayType(LongType())))])
    looked = docs.mapInArrow(look_up, _with(kept, ids, looked_up))
    filled = looked.select(*keep, F.col(f"`{ids}`.marked"), encoded_words(f"`{ids}`.others", ranks).alias("own"))
    return filled.mapInArrow(fill, _with(kept, ids, ArrayType(IntegerType())))


def decoded(ids: Column, ranks: dict[bytes, int]) -> Column:
    """The bytes that the token ids in the array column `ids` stand for, one piece after the other."""
    by_rank = {rank: piece for piece, rank in ranks.items()}
    written = ",".join(by_rank.get(rank, b"").hex() for rank in range(max(by_rank) + 1))
    # Joined as text, the pieces of a row are copied once.
    pieces = F.split(F.lit(written), ",")
    return F.unhex(F.array_join(F.transform(ids, lambda n: F.get(pieces, n)), ""))
