"""Alignment of the tokens of two tokenizers over a corpus.

Both token sequences of a text cover the same bytes.  Where tokens of both end
together, a group of tokens ends, and its last tokens are linked.  In most groups
one token stands beside another of the same bytes: a map from each id of the first
tokenizer to that id of the second tells these groups, and they are counted in
vectors as long as the vocabulary.  All other links are counted as pairs of ids.
"""

from __future__ import annotations

import json
import os
import re
from collections.abc import Iterator
from itertools import chain
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.llm.tables import stored

#: Characters that are encoded together.  A longer text is encoded alone.
_CHARS = 1 << 19
#: A space between two other characters always starts a new word of a byte-level tokenizer.
_CUT = re.compile(r" (?<=\S )(?=\S)")
#: Pieces between such spaces whose tokens a task remembers, and how many new ones are encoded as one text.
_REMEMBERED, _TOGETHER = 250_000, 128
#: Pairs of ids whose counts are sent to all tasks.  Each of the others holds less than this part of all links.
SENT = 1_000_000


class Vocabularies(NamedTuple):
    """Two tokenizers, as their files hold them, and the bytes of their tokens by id."""

    first_file: str
    second_file: bytes
    first: list[bytes]
    second: list[bytes]

    @property
    def same(self) -> np.ndarray:
        """For each id of the first tokenizer the least id of the second with the same bytes, or -1."""
        ids: dict[bytes, int] = {}
        for n, piece in enumerate(self.second):
            ids.setdefault(piece, n)
        return np.array([ids.get(piece, -1) for piece in self.first])


def read_vocabularies(first: str, second: str) -> Vocabularies:
    """A byte-level BPE tokenizer in a JSON file and a SentencePiece model, both read where the job starts."""
    import sentencepiece

    with open(first, encoding="utf-8") as file:
        described = file.read()
    with open(second, "rb") as file:
        model = file.read()
    # Byte-level vocabularies write a byte as its Latin-1 character if that is visible, else as the next free one from U+0100.
    visible = {*range(33, 127), *range(161, 173), *range(174, 256)}
    hidden = [b for b in range(256) if b not in visible]
    byte = {chr(b): b for b in visible} | {chr(256 + n): b for n, b in enumerate(hidden)}
    content = json.loads(described)
    entries = content["model"]["vocab"] | {token["content"]: token["id"] for token in content["added_tokens"]}
    pieces = [b""] * (max(entries.values()) + 1)
    for entry, n in entries.items():
        pieces[n] = bytes(map(byte.__getitem__, entry)) if byte.keys() >= set(entry) else entry.encode()
    processor = sentencepiece.SentencePieceProcessor(model_proto=model)
    others = []
    for n in range(processor.get_piece_size()):
        piece = processor.id_to_piece(n)
        others.append(bytes([int(piece[3:5], 16)]) if processor.is_byte(n) else piece.replace("▁", " ").encode())
    return Vocabularies(described, model, pieces, others)


def _starts(sizes: np.ndarray) -> np.ndarray:
    return np.append(0, np.cumsum(sizes, dtype=np.int64))


class _Aligner:
    """Both tokenizers and what is known of their tokens, once for each task."""

    def __init__(self, known: Vocabularies) -> None:
        # Spark runs the tasks side by side already.
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        import sentencepiece
        import tokenizers

        self.first = tokenizers.Tokenizer.from_str(known.first_file)
        self.first.encode_special_tokens = True
        self.second = sentencepiece.SentencePieceProcessor(model_proto=known.second_file)
        self.pieces = [pa.array(p, pa.large_binary()) for p in (known.first, known.second)]
        self.sizes = [np.array(list(map(len, p)), np.int64) for p in (known.first, known.second)]
        self.same, self.width = known.same, len(known.second)
        # Pieces of the second tokenizer are as independent unless one of its tokens has a space behind something else.
        self.apart = not any(re.search(rb"[^ ] ", piece) for piece in known.second)
        self._forget()
        # How an id is written inside a group's side and at its end.
        written = [f"{n}{mark}" for size, end in ((len(known.first), "|"), (len(known.second), ";")) for mark in (",", end) for n in range(size)]
        self.written = pa.array(written, pa.large_string())

    def _forget(self) -> None:
        self.numbers: dict[str, int] = {}
        # The tokens of all pieces by their number, for each tokenizer: where they end, and their ids.
        self.ends = [np.zeros(1, np.int64) for _ in range(2)]
        self.ids = [np.zeros(0, np.int64) for _ in range(2)]

    def _encoded(self, which: int, texts: list[str]) -> list[list[int]]:
        """The ids of one tokenizer for each text after a space."""
        if which:
            return self.second.encode(texts, num_threads=1)
        return [e.ids for e in self.first.encode_batch_fast([f" {text}" for text in texts], add_special_tokens=False)]

    def _spelled(self, which: int, tokens: np.ndarray) -> tuple[np.ndarray, memoryview]:
        """Where the bytes of each token start, with the end of the last, and these bytes."""
        joined = self.pieces[which].take(pa.array(tokens))
        ends = np.frombuffer(joined.buffers()[1], np.int64)[: len(tokens) + 1] if len(tokens) else np.zeros(1, np.int64)
        return ends, memoryview(joined.buffers()[2] or b"").cast("B")

    def _learn(self, which: int, together: list[list[str]]) -> None:
        """Encode new pieces, those of a list as one text, and add their tokens to those of the others.

        Where the tokens of such a text don't spell it, its pieces are encoded one by one.
        """
        texts = [" ".join(members) for members in together]
        found = [np.array(own, np.int64) for own in self._encoded(which, texts)]
        starts = _starts(np.fromiter(map(len, found), np.int64, len(found)))
        ends, data = self._spelled(which, np.concatenate([np.zeros(0, np.int64), *found]))
        flat, counts = [self.ids[which]], []
        for n, (members, text, own) in enumerate(zip(together, texts, found)):
            own_ends = ends[starts[n] : starts[n + 1] + 1]
            if data[own_ends[0] : own_ends[-1]] == f" {text}".encode():
                stops = own_ends[0] + np.cumsum(np.fromiter(map(len, map(str.encode, members)), np.int64, len(members)) + 1)
                last = np.searchsorted(own_ends, stops)
                if (own_ends[last] == stops).all():
                    flat.append(own)
                    counts.append(np.diff(last, prepend=0))
                    continue
            single = self._encoded(which, members)
            flat += [np.array(ids, np.int64) for ids in single]
            counts.append(np.fromiter(map(len, single), np.int64, len(single)))
        self.ids[which] = np.concatenate(flat)
        self.ends[which] = np.append(self.ends[which], self.ends[which][-1] + np.cumsum(np.concatenate(counts)))

    def _tokens(self, texts: list[str]) -> list[tuple[np.ndarray, np.ndarray]]:
        """For each tokenizer the ids of all texts, each after a space, and how many each text has; empty texts have none."""
        if max(len(self.numbers), len(self.ids[0]) // 4) > _REMEMBERED:
            self._forget()
        cut = [_CUT.split(text) if text else [] for text in texts]
        new = set(chain.from_iterable(cut)) - self.numbers.keys()
        # White space at an end would run into the space between two pieces.
        inner = [piece for piece in new if piece.strip() == piece]
        together = [inner[at : at + _TOGETHER] for at in range(0, len(inner), _TOGETHER)]
        together += [[piece] for piece in new.difference(inner)]
        for piece in chain.from_iterable(together):
            self.numbers[piece] = len(self.numbers)
        pieces = np.fromiter(map(self.numbers.__getitem__, chain.from_iterable(cut)), np.int64)
        rows = _starts(np.fromiter(map(len, cut), np.int64, len(cut)))
        found = []
        for which in range(2):
            if which and not self.apart:
                own = self._encoded(which, texts)
                found.append((np.array(list(chain.from_iterable(own)), np.int64), np.fromiter(map(len, own), np.int64, len(own))))
                continue
            if together:
                self._learn(which, together)
            first, size = self.ends[which][pieces], self.ends[which][pieces + 1] - self.ends[which][pieces]
            stops = _starts(size)
            turn = np.arange(stops[-1]) + np.repeat(first - stops[:-1], size)
            found.append((self.ids[which][turn], np.diff(stops[rows])))
        return found

    def align(self, texts: list[str]) -> dict[str, pa.Array]:
        whole = [f" {text}".encode() if text else b"" for text in texts]
        flat = self._tokens(texts)
        fits = np.ones(len(texts), bool)
        for which, (tokens, counts) in enumerate(flat):
            ends, data = self._spelled(which, tokens)
            starts = _starts(counts)
            fits &= [data[a:b] == text for a, b, text in zip(ends[starts[:-1]], ends[starts[1:]], whole)]
        # From here on, all texts that fit are one long text.
        first, second = (tokens[np.repeat(fits, counts)] for tokens, counts in flat)
        n_first, n_second = (np.where(fits, counts, 0) for _, counts in flat)
        ends = [np.cumsum(size[tokens]) for size, tokens in zip(self.sizes, (first, second))]
        marks = np.zeros((2, int(ends[0][-1]) + 1 if len(first) else 1), bool)
        for mark, at in zip(marks, ends):
            mark[at] = True
        last = [np.flatnonzero(marks[1][ends[0]]), np.flatnonzero(marks[0][ends[1]])]
        row = np.searchsorted(np.cumsum(n_first), last[0], side="right")
        groups = np.bincount(row, minlength=len(texts))

        a, b = first[last[0]], second[last[1]]
        single = (np.diff(last[0], prepend=-1) == 1) & (np.diff(last[1], prepend=-1) == 1) & (self.same[a] == b)
        return {
            "n_a": pa.array(n_first),
            "n_b": pa.array(n_second),
            "n_groups": pa.array(groups),
            "groups": self._text(first, second, last, _starts(n_first + n_second)),
            "same": _counted(row[single], a[single], len(texts)),
            "pairs": _counted(row[~single], a[~single] * self.width + b[~single], len(texts)),
        }

    def _text(self, first: np.ndarray, second: np.ndarray, last: list[np.ndarray], rows: np.ndarray) -> pa.Array:
        """The groups of each row, written as `a1,a2|b1;a3|b2`."""
        codes = np.zeros(len(first) + len(second), np.int64)
        sizes = [np.diff(at, prepend=-1) for at in last]
        # The tokens of a group's first side follow all earlier groups, those of its second side come next.
        codes[np.arange(len(first)) + np.repeat(last[1] + 1 - sizes[1], sizes[0])] = first
        first_end, second_end = last[0] + last[1] + 1 - sizes[1], last[0] + last[1] + 1
        codes[first_end] += len(self.pieces[0])
        codes[np.arange(len(second)) + np.repeat(last[0] + 1, sizes[1])] = second + 2 * len(self.pieces[0])
        codes[second_end] += len(self.pieces[1])
        joined = self.written.take(pa.array(codes))
        ends = np.frombuffer(joined.buffers()[1], np.int64)[rows] if len(codes) else np.zeros(len(rows), np.int64)
        data = memoryview(joined.buffers()[2] or b"")
        return pa.array([str(data[a : max(a, b - 1)], "ascii") for a, b in zip(ends[:-1], ends[1:])], pa.string())


def _counted(row: np.ndarray, value: np.ndarray, rows: int) -> pa.Array:
    """For each of the rows the distinct values and how often each occurs."""
    order = np.lexsort((value, row))
    row, value = row[order], value[order]
    new = np.flatnonzero((np.diff(row, prepend=-1) != 0) | (np.diff(value, prepend=-1) != 0))
    times = np.diff(np.append(new, len(row)))
    found = pa.StructArray.from_arrays([pa.array(value[new], pa.int64()), pa.array(times, pa.int64())], ["id", "n"])
    return pa.ListArray.from_arrays(pa.array(_starts(np.bincount(row[new], minlength=rows)), pa.int32()), found)


_COUNTS = "array<struct<id: long, n: long>>"


def align(docs: DataFrame, known: Vocabularies, key: str = "doc_id", text: str = "text") -> DataFrame:
    """One row per row of `docs`: key, n_a, n_b, n_groups, groups, same and pairs.

    The first tokenizer gets the text after a space, the second adds one itself.
    `groups` has the ids of each group, `a1,a2|b1;a3|b2`; `same` counts the links of
    single tokens with the same bytes by the first id, `pairs` all others by
    `a * size of the second vocabulary + b`.  Null and empty texts have no tokens,
    nor have those that a tokenizer changes, so that its tokens don't spell the text.
    """
    shared = docs.sparkSession.sparkContext.broadcast(known)
    rows = docs.select(F.col(key).alias("key"), F.coalesce(F.col(text), F.lit("")).alias("text"))

    def aligned(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        aligner = _Aligner(shared.value)
        for batch in batches:
            texts = batch.column("text").to_pylist()
            turn = _starts(np.fromiter(map(len, texts), np.int64, len(texts)))[:-1] // _CHARS
            cuts = [*np.flatnonzero(np.diff(turn, prepend=-1)), len(texts)]
            for start, end in zip(cuts[:-1], cuts[1:]):
                found = aligner.align(texts[start:end])
                yield pa.RecordBatch.from_arrays([batch.column("key").slice(start, end - start), *found.values()], ["key", *found])

    kind = rows.schema["key"].dataType.simpleString()
    return rows.mapInArrow(aligned, f"key {kind}, n_a long, n_b long, n_groups long, groups string, same {_COUNTS}, pairs {_COUNTS}")


def _added(size: int):
    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(size, np.int64)
        for batch in batches:
            found = batch.column(0).flatten()
            np.add.at(total, found.field("id").to_numpy(), found.field("n").to_numpy())
        used = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(total[used])], ["id", "n"])

    return add


def link_counts(aligned: DataFrame, known: Vocabularies) -> DataFrame:
    """All links of the corpus by their ids: (a, b, same, n, best); `best` marks the commonest of each b, ties included."""
    same, size = known.same, len(known.second)
    single = aligned.select("same").mapInArrow(_added(len(same)), "id long, n long").groupBy("id").agg(F.sum("n").alias("n"))
    # One row for each id of the vocabulary at most.
    to_second = aligned.sparkSession.createDataFrame([(n, int(b)) for n, b in enumerate(same) if b >= 0], "id long, b long")
    single = single.join(to_second, "id").select(F.col("id").alias("a"), "b", F.lit(True).alias("same"), "n")
    pairs = aligned.select(F.explode("pairs").alias("pair")).groupBy("pair.id").agg(F.sum("pair.n").alias("n"))
    pairs = pairs.select(F.expr(f"id div {size}").alias("a"), (F.col("id") % size).alias("b"), F.lit(False).alias("same"), "n")
    counts = stored(single.union(pairs), "links")
    best = counts.groupBy("b").agg(F.max("n").alias("most"))
    return counts.join(best, "b").select("a", "b", "same", "n", (F.col("n") == F.col("most")).alias("best"))


def agreement(aligned: DataFrame, counts: DataFrame, known: Vocabularies, sent: int = SENT) -> DataFrame:
    """For each row of `aligned` with links, by its unique `key`: count_sum, the corpus-wide counts of its links added up, and n_best, its links that are `best`.

    Counts of the commonest pairs go to every task; there are `sent` of them at
    most.  Only the others are joined, and none of these is common.
    """
    size = len(known.second)
    counts = stored(counts.select("a", (F.col("a") * size + F.col("b")).alias("id"), "same", "n", "best"), "counts")
    total = counts.where("not same").agg(F.sum("n")).first()[0] or 0
    common = F.col("n") * sent >= total
    vector = counts.where("same").select("a", "n", "best").toPandas()
    most = counts.where(~F.col("same") & common).select("id", "n", "best").toPandas().sort_values("id")
    by_id = np.zeros((2, len(known.first)), np.int64)
    by_id[:, vector["a"]] = vector["n"], vector["best"]
    shared = aligned.sparkSession.sparkContext.broadcast((by_id, most["id"].to_numpy(np.int64), most[["n", "best"]].to_numpy(np.int64).T))

    def look_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        by_id, ids, of_pair = shared.value
        for batch in batches:
            sums = np.zeros((2, batch.num_rows), np.int64)

            def add(column: pa.Array, values: np.ndarray) -> None:
                row = np.repeat(np.arange(batch.num_rows), column.value_lengths())
                for total, value in zip(sums, values):
                    np.add.at(total, row, value * column.flatten().field("n").to_numpy())

            same, pairs = batch.column("same"), batch.column("pairs")
            add(same, by_id[:, same.flatten().field("id").to_numpy()])
            own = pairs.flatten().field("id").to_numpy()
            place = np.minimum(np.searchsorted(ids, own), max(len(ids) - 1, 0))
            found = ids[place] == own if len(ids) else np.zeros(len(own), bool)
            add(pairs, np.where(found, of_pair[:, place], 0) if len(ids) else np.zeros((2, len(own)), np.int64))
            rows = np.repeat(np.arange(batch.num_rows), pairs.value_lengths())[~found]
            rare = pa.ListArray.from_arrays(pa.array(_starts(np.bincount(rows, minlength=batch.num_rows)), pa.int32()), pairs.flatten().filter(pa.array(~found)))
            yield pa.RecordBatch.from_arrays([batch.column("key"), pa.array(sums[0]), pa.array(sums[1]), rare], ["key", "count_sum", "n_best", "rare"])

    kind = aligned.schema["key"].dataType.simpleString()
    summed = aligned.select("key", "same", "pairs").mapInArrow(look_up, f"key {kind}, count_sum long, n_best long, rare {_COUNTS}")
    summed = stored(summed, "sums")
    rare = summed.select("key", F.explode("rare").alias("pair")).select("key", F.col("pair.id").alias("id"), F.col("pair.n").alias("times"))
    rare = rare.join(counts.where(~F.col("same") & ~common).select("id", "n", "best"), "id")
    rare = rare.select("key", (F.col("times") * F.col("n")).alias("count_sum"), (F.col("times") * F.col("best").cast("long")).alias("n_best"))
    return summed.select("key", "count_sum", "n_best").union(rare).groupBy("key").agg(F.sum("count_sum").alias("count_sum"), F.sum("n_best").alias("n_best"))
