"""Strict parsing of indexed matrix text lines 'i,v0 v1 …' as column expressions.

A line is split at its first comma.  The index is an optional sign then ASCII
digits fitting 64 bits.  The text after the comma, up to any further comma, is
split on single spaces and must hold at least k tokens; the first k must each be
an optional sign then ASCII digits within signed 32 bits.  Later tokens and
later comma fields are ignored.  Spark's own cast would accept padding and
reject nothing beyond overflow, so the digit rule is checked with a pattern
first and the cast only decides the range.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

INTEGER_TEXT = r"^[+-]?[0-9]+\z"

NO_COMMA = "no_comma"
BAD_INDEX = "bad_index"
TOO_FEW_VALUES = "too_few_values"
EMPTY_TOKEN = "empty_token"
BAD_VALUE = "bad_value"


def _is_integer_text(s: Column) -> Column:
    return s.rlike(INTEGER_TEXT)


def parsed_columns(line: Column, k: Column) -> dict[str, Column]:
    """Columns describing the parse of `line` with width `k`.

    Returns expressions for ``row_idx`` (BIGINT), ``vals`` (ARRAY<INT>) and
    ``reason`` (the first rule broken, or null for a good line).
    """
    comma_at = F.instr(line, ",")
    index_text = F.substring_index(line, ",", 1)
    after = F.substring(line, comma_at + 1, F.length(line))
    field = F.substring_index(after, ",", 1)
    tokens = F.split(field, " ", -1)
    first = F.slice(tokens, F.lit(1), k.cast("int"))
    index_value = index_text.try_cast("bigint")

    bad_index = ~_is_integer_text(index_text) | index_value.isNull()
    too_few = F.size(tokens) < k
    empty = F.exists(first, lambda t: t == "")
    bad_value = F.exists(
        first,
        lambda t: ~_is_integer_text(t) | t.try_cast("int").isNull(),
    )
    reason = (
        F.when(comma_at == 0, F.lit(NO_COMMA))
        .when(bad_index, F.lit(BAD_INDEX))
        .when(too_few, F.lit(TOO_FEW_VALUES))
        .when(empty, F.lit(EMPTY_TOKEN))
        .when(bad_value, F.lit(BAD_VALUE))
    )
    good = reason.isNull()
    return {
        "row_idx": F.when(good, index_value),
        "vals": F.when(good, F.transform(first, lambda t: t.cast("int"))),
        "reason": reason,
    }
