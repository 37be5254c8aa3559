"""Exact 32-bit wraparound arithmetic and the 48-bit LCG as Spark column expressions.

Matrix values are Java-style ``int``: every product and sum wraps modulo 2^32.
Spark runs with ANSI mode on, where ``int * int`` raises on overflow, so all
arithmetic is done in BIGINT with explicit masks and folded back to a signed
32-bit value at the end.  Modular addition is associative, so partial sums may
be taken in any grouping (tiles, partial aggregates) and still agree.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MASK32 = 0xFFFFFFFF
SIGN32 = 0x80000000

# Java's java.util.Random linear congruential generator: 48-bit state,
# multiplier 0x5DEECE66D, increment 11.
LCG_MULTIPLIER = 0x5DEECE66D
LCG_INCREMENT = 11
MASK48 = (1 << 48) - 1
MASK24 = (1 << 24) - 1


def wrap32(x: Column) -> Column:
    """Read the low 32 bits of a BIGINT as a signed INT."""
    return (
        x.bitwiseAND(F.lit(MASK32)).bitwiseXOR(F.lit(SIGN32)) - F.lit(SIGN32)
    ).cast("int")


def masked_product(a: Column, b: Column) -> Column:
    """Low 32 bits of a*b as a non-negative BIGINT; a sum of 2^31 of them fits in BIGINT."""
    return (a.cast("bigint") * b.cast("bigint")).bitwiseAND(F.lit(MASK32))


def dot_masked(a: Column, b: Column) -> Column:
    """Unwrapped dot product of two equal-length INT arrays (sum of masked terms, BIGINT)."""
    terms = F.zip_with(a, b, masked_product)
    return F.aggregate(terms, F.lit(0).cast("bigint"), lambda acc, t: acc + t)


def dot32(a: Column, b: Column) -> Column:
    """Dot product of two INT arrays modulo 2^32, read as signed INT."""
    return wrap32(dot_masked(a, b))


def row_times_columns(vals: Column, bcols: Column) -> Column:
    """One row times a matrix given as an array of its columns: ARRAY<INT> of length c."""
    return F.transform(bcols, lambda col: dot32(vals, col))


def add_masked_arrays(acc: Column, x: Column) -> Column:
    """Element-wise sum of two BIGINT arrays, kept in [0, 2^32)."""
    return F.zip_with(acc, x, lambda p, q: (p + q).bitwiseAND(F.lit(MASK32)))


# --- 48-bit LCG -------------------------------------------------------------


def _mulmod48(a: Column, s: Column) -> Column:
    """(a * s) mod 2^48 for 48-bit a and s, using 24-bit halves so BIGINT never overflows."""
    a_lo = a.bitwiseAND(F.lit(MASK24))
    a_hi = F.shiftright(a, 24)
    s_lo = s.bitwiseAND(F.lit(MASK24))
    s_hi = F.shiftright(s, 24)
    cross = (a_hi * s_lo + a_lo * s_hi).bitwiseAND(F.lit(MASK24))
    return (a_lo * s_lo + F.shiftleft(cross, 24)).bitwiseAND(F.lit(MASK48))


def _jump_table(bits: int = 48) -> list[tuple[int, int]]:
    """(a_b, c_b) such that 2^b steps of the generator map s to a_b*s + c_b (mod 2^48).

    Built by doubling: applying (a, c) twice gives (a*a, a*c + c).
    """
    table = []
    a, c = LCG_MULTIPLIER, LCG_INCREMENT
    for _ in range(bits):
        table.append((a, c))
        a, c = (a * a) & MASK48, (a * c + c) & MASK48
    return table


_JUMPS = _jump_table()


def lcg_initial_state(seed: Column) -> Column:
    """s(0) = (seed XOR 0x5DEECE66D) mod 2^48; any sign of seed."""
    return seed.cast("bigint").bitwiseXOR(F.lit(LCG_MULTIPLIER)).bitwiseAND(F.lit(MASK48))


def lcg_jump(state: Column, steps: Column, max_bits: int = 48) -> Column:
    """State after `steps` generator steps from `state`, in O(log steps) work.

    Folds over the set bits of `steps`, applying the precomputed 2^b-step map
    for each (F. Brown, "Random Number Generation with Arbitrary Strides").
    `max_bits` bounds the number of bits examined; steps must be < 2^max_bits.
    """
    table = F.array(
        *[
            F.struct(F.lit(1 << b).cast("bigint").alias("m"), F.lit(a).cast("bigint").alias("a"), F.lit(c).cast("bigint").alias("c"))
            for b, (a, c) in enumerate(_JUMPS[:max_bits])
        ]
    )
    steps = steps.cast("bigint")

    def step(acc: Column, e: Column) -> Column:
        applied = (_mulmod48(e["a"], acc) + e["c"]).bitwiseAND(F.lit(MASK48))
        return F.when(steps.bitwiseAND(e["m"]) != 0, applied).otherwise(acc)

    return F.aggregate(table, state.cast("bigint"), step)


def lcg_draw(state_after: Column) -> Column:
    """The 32-bit draw produced by the step that reached `state_after`: (s >> 16) as signed INT."""
    return wrap32(F.shiftright(state_after, 16))


def bits_needed(max_value: int) -> int:
    """Number of bits of the largest jump length, for `lcg_jump(max_bits=...)`."""
    return max(1, min(48, int(max_value).bit_length()))
