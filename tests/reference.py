"""Brute-force reference implementations used to check the Spark operators."""

from __future__ import annotations

MASK48 = (1 << 48) - 1


def wrap(x: int) -> int:
    x &= 0xFFFFFFFF
    return x - (1 << 32) if x >= (1 << 31) else x


def java_random_ints(seed: int, count: int) -> list[int]:
    """Successive nextInt() values of a generator seeded with `seed` (the public JDK algorithm)."""
    s = (seed ^ 0x5DEECE66D) & MASK48
    out = []
    for _ in range(count):
        s = (s * 0x5DEECE66D + 0xB) & MASK48
        out.append(wrap(s >> 16))
    return out


def seeded_pair(n: int, seed: int) -> tuple[list[list[int]], list[list[int]]]:
    draws = java_random_ints(seed, 2 * n * n)
    a = [[draws[2 * (i * n + j)] for j in range(n)] for i in range(n)]
    b = [[draws[2 * (i * n + j) + 1] for j in range(n)] for i in range(n)]
    return a, b


def matmul(a: list[list[int]], b: list[list[int]]) -> list[list[int]]:
    k = len(b)
    c = len(b[0]) if b else 0
    return [[wrap(sum(row[t] * b[t][j] for t in range(k))) for j in range(c)] for row in a]


def tokens(text: str) -> list[str]:
    import re

    return re.findall(r"[a-z0-9_]+", text.lower())
