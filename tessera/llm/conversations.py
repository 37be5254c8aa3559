"""Repair of conversations by generalised LR parsing over the grammar of roles.

A conversation is nothing, or an optional system turn and then pairs of a user
turn and an assistant turn.  Every turn can be kept, given another role or
deleted, and turns can be inserted anywhere, each at a cost.  All ways to do so
are followed at once in a graph-structured stack: ways that lead to the same
state share its top, which keeps only the one of least cost and, among equals,
of least audit.  As the grammar nests nothing, a top needs no stack below it but
its audit and a digest of the repaired text so far.  A conversation of any
length is therefore read once, in order, and never held as a whole.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

RENAMED, DELETED, INSERTED, TRUNCATED = 1, 2, 5, 5
#: States are named by what was read last; the start and a finished pair can end a conversation.
START, SYSTEM, USER, ASSISTANT = range(4)
#: Where each state leads by the role's initial.
_SHIFTS = ({"s": SYSTEM, "u": USER}, {"u": USER}, {"a": ASSISTANT}, {"u": USER})
_ROLES = {"u": "user", "a": "assistant"}
#: Letters of an audit that are moved out of its growing end at a time.
_PAGE = 4_096


class Step(NamedTuple):
    """How a top comes from an earlier one: the audit's letters, roles inserted before the turn, and its new role."""

    source: int
    letters: str
    inserted: tuple[str, ...]
    #: None: the turn is deleted; "": it keeps its role.
    role: str | None


def _insertions(state: int) -> list[tuple[int, tuple[str, ...]]]:
    """States that a state reaches by inserted turns alone.  A third one would only lead back."""
    found = [(state, ())]
    for _ in range(2):
        last, roles = found[-1]
        role = "a" if last == USER else "u"
        found.append((_SHIFTS[last][role], (*roles, role)))
    return found


INSERTIONS = [_insertions(state) for state in range(4)]

#: The live tops of the stack: state, cost above the cheapest, and place of its audit among those of all tops.
Tops = tuple[tuple[int, int, int], ...]


def advance(tops: Tops, initial: str, must_go: bool, truncated: bool) -> tuple[int, Tops, list[Step]]:
    """Read a turn: by how much the least cost rises, the new tops and the step that leads to each.

    Audits of two tops end with the same turn, so neither is the beginning of
    the other, and their order stays when letters follow.
    """
    best: dict[int, tuple[int, int, str, Step]] = {}
    for source, (state, cost, rank) in enumerate(tops):
        for reached, inserted in INSERTIONS[state]:
            ways = [(reached, DELETED, "D", None)]
            if not must_go:
                for role, target in _SHIFTS[reached].items():
                    fault = TRUNCATED if truncated else 0
                    if role == initial:
                        ways.append((target, fault, "K", ""))
                    if role in _ROLES:
                        ways.append((target, fault + RENAMED, "R", _ROLES[role]))
            for target, price, letter, role in ways:
                letters = "I" * len(inserted) + letter
                way = (cost + INSERTED * len(inserted) + price, rank, letters, Step(source, letters, inserted, role))
                if target not in best or way[:3] < best[target][:3]:
                    best[target] = way
    least = min(cost for cost, *_ in best.values())
    places = {place: n for n, place in enumerate(sorted({(rank, letters) for _, rank, letters, _ in best.values()}))}
    new = tuple((state, cost - least, places[rank, letters]) for state, (cost, rank, letters, _) in best.items())
    return least, new, [step for *_, step in best.values()]


class _Text:
    """What a top has written: its audit, whose older pages are shared, and the digest of the repaired turns."""

    __slots__ = ("pages", "page", "digest", "empty")

    def __init__(self, other: _Text | None = None) -> None:
        self.pages, self.page, self.digest, self.empty = (None, "", hashlib.sha256(), True) if other is None else (other.pages, other.page, other.digest.copy(), other.empty)

    def turn(self, line: str) -> None:
        self.digest.update(line.encode() if self.empty else f"\n{line}".encode())
        self.empty = False

    def then(self, letters: str, inserted: tuple[str, ...], line: str | None = None) -> _Text:
        new = _Text(self)
        new.page += letters
        if len(new.page) >= _PAGE:
            new.pages, new.page = (new.pages, new.page), ""
        for role in inserted:
            new.turn(f"{_ROLES[role]}:")
        if line is not None:
            new.turn(line)
        return new

    def audit(self) -> str:
        parts, pages = [self.page], self.pages
        while pages:
            pages, page = pages
            parts.append(page)
        return "".join(reversed(parts))


class Repair:
    """The repair of one conversation, turn by turn."""

    #: Few stacks differ in more than their texts, so each step is worked out once and then looked up.
    steps: dict[tuple, tuple[int, Tops, list[Step]]] = {}

    def __init__(self) -> None:
        self.cost, self.tops, self.texts = 0, ((START, 0, 0),), [_Text()]

    def read(self, role: str, text: str, must_go: bool, truncated: bool) -> None:
        known = role[:1] if role[:1] in ("s", "u", "a") else ""
        situation = (self.tops, known, must_go, truncated)
        if situation not in self.steps:
            self.steps[situation] = advance(*situation)
        risen, self.tops, steps = self.steps[situation]
        self.cost += risen
        old = self.texts
        self.texts = [old[s.source].then(s.letters, s.inserted, None if s.role is None else f"{s.role or role}:{text}") for s in steps]

    def result(self) -> tuple[int, str, str]:
        """Cost, audit and the SHA-256 of the repaired conversation."""
        ends = [
            (cost + INSERTED * len(inserted), rank, "I" * len(inserted), inserted, text)
            for (state, cost, rank), text in zip(self.tops, self.texts)
            for reached, inserted in INSERTIONS[state]
            if reached in (START, ASSISTANT)
        ]
        cost, _, letters, inserted, text = min(ends, key=lambda end: end[:3])
        text = text.then(letters, inserted)
        return self.cost + cost, text.audit(), text.digest.hexdigest()


def with_faults(turns: DataFrame, conversation: str = "conv_id", turn: str = "turn", role: str = "role", text: str = "text") -> DataFrame:
    """`turns` with column `fault`: the first of blank, duplicate and truncated that applies, else null.

    A turn is blank without anything but ASCII white space, a duplicate if an
    earlier one has its role and text, and truncated if it doesn't end with a full
    stop, an exclamation mark or a question mark.
    """
    again = Window.partitionBy(conversation, role, text).orderBy(F.col(turn).asc_nulls_first())
    last = F.regexp_extract(text, r"([^\x20\x09-\x0D])[\x20\x09-\x0D]*\z", 1)
    fault = F.when(last == "", "blank").when(F.row_number().over(again) > 1, "duplicate").when(~last.isin(".", "!", "?"), "truncated")
    return turns.withColumn("fault", fault)


def repaired(turns: DataFrame, conversation: str = "conv_id", turn: str = "turn", role: str = "role", text: str = "text") -> DataFrame:
    """One row for each conversation: its id, turns, gaps, blank, duplicate, truncated, illegal, cost, audit, repaired_sha256.

    Turns are read by `turn`, nulls first, then by role and text.  A missing role
    or text counts as one space.  The cheapest repair is taken, and of equally
    cheap ones that of least audit, which has a letter for each edit: K (keep),
    R (new role), D (delete), I (insert an empty turn).  Blank turns and
    duplicates must go.  `gaps` counts turn numbers missing between the first and
    the last, and `illegal` neighbours whose roles can't follow each other.  Rows
    without a conversation id form one conversation.  An empty table gives no rows.  Turns of one conversation are read as a stream by one task, as their
    digest asks for; none is held in memory.
    """
    order = [F.col(c).asc_nulls_first() for c in (conversation, turn, role, text)]
    rows = turns.select(conversation, turn, *(F.coalesce(F.col(c), F.lit(" ")).alias(c) for c in (role, text)))
    # Both sorts below find the rows of a conversation in one partition already.
    faulty = with_faults(rows.repartition(conversation), conversation, turn, role, text)
    # Of equal rows the first must stay the first.
    in_order = faulty.sortWithinPartitions(*order, F.coalesce(F.col("fault") == "duplicate", F.lit(False)))
    names = ["turns", "gaps", "blank", "duplicate", "truncated", "illegal", "cost"]
    kind = turns.schema[conversation].dataType.simpleString()
    schema = f"`{conversation}` {kind}, {', '.join(f'{n} long' for n in names)}, audit string, repaired_sha256 string"

    def repair(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, own, counts, before, number = None, None, {}, None, None

        def ended() -> tuple:
            cost, audit, digest = own.result()
            return (current, *(counts[n] for n in names[:-1]), cost, audit, digest)

        for batch in batches:
            done = []
            for key, at, name, words, fault in zip(*(column.to_pylist() for column in batch.columns)):
                if own is None or key != current:
                    if own is not None:
                        done.append(ended())
                    current, own, counts, before, number = key, Repair(), dict.fromkeys(names, 0), None, None
                counts["turns"] += 1
                if fault:
                    counts[fault] += 1
                if before is not None and before + name[:1] not in ("su", "ua", "au"):
                    counts["illegal"] += 1
                if number is not None:
                    counts["gaps"] += max(at - number - 1, 0)
                before, number = name[:1], at
                own.read(name, words, fault in ("blank", "duplicate"), fault == "truncated")
            yield result(done, batch.schema.field(0).type)
        if own is not None:
            yield result([ended()], batch.schema.field(0).type)

    def result(rows: list[tuple], key: pa.DataType) -> pa.RecordBatch:
        kinds = [key, *[pa.int64()] * len(names), pa.string(), pa.string()]
        columns = zip(*rows) if rows else [()] * len(kinds)
        return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds)], [conversation, *names, "audit", "repaired_sha256"])

    return in_order.select(conversation, turn, role, text, "fault").mapInArrow(repair, schema)
