"""Column expressions for word tokens and matrix text formats."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A token is a maximal run of ASCII lower-case letters, digits and underscore,
# taken after full Unicode lower-casing (Java's String.toLowerCase, which Spark's
# `lower` uses): 'İ' becomes 'i' plus a combining dot, the Kelvin sign becomes 'k'.
WORD_PATTERN = r"[a-z0-9_]+"


def word_tokens(text: Column) -> Column:
    """ARRAY<STRING> of the lower-cased ASCII word tokens of `text`, in order."""
    return F.regexp_extract_all(F.lower(text), F.lit(WORD_PATTERN), 0)


def count_record(word: Column, cnt: Column) -> Column:
    """The '(word,count)' console record."""
    return F.format_string("(%s,%d)", word, cnt)


def dense_line(vals: Column) -> Column:
    """'v0 v1 …' with 'null' for a null element and no trailing space."""
    return F.array_join(vals.cast("array<string>"), " ", "null")


def indexed_line(row_idx: Column, vals: Column) -> Column:
    """'i,v0 v1 …', the indexed text row format."""
    return F.concat(row_idx.cast("string"), F.lit(","), dense_line(vals))


def dense_block(matrix: Column) -> Column:
    """A whole matrix as dense text, each row followed by a newline."""
    rows = F.transform(matrix, lambda r: F.concat(dense_line(r), F.lit("\n")))
    return F.array_join(rows, "")
