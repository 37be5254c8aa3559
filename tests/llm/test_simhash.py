import random

import pytest
import xxhash

from tessera.llm import simhash
from tessera.llm.graph import components


def plain_fingerprint(text, shingle=3):
    words = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "").encode().split()
    if not words:
        return 0
    pieces = [b" ".join(words[i : i + shingle]) for i in range(max(1, len(words) - shingle + 1))]
    hashes = [xxhash.xxh64_intdigest(p, seed=42) for p in pieces]
    value = sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))
    return value - (1 << 64) if value >> 63 else value


def roots(values, max_bits):
    parent = {v: v for v in values}

    def top(v):
        while parent[v] != v:
            v = parent[v]
        return v

    for a in values:
        for b in values:
            if (a ^ b).bit_count() <= max_bits if (a >= 0) == (b >= 0) else ((a ^ b) & (1 << 64) - 1).bit_count() <= max_bits:
                x, y = sorted((top(a), top(b)))
                parent[y] = x
    return {v: top(v) for v in values}


@pytest.mark.parametrize("text", [None, "", " \n", "One", "one TWO", "É é x a\tB c d", "the cat sat " * 50_000])
def test_fingerprint(text):
    assert simhash.fingerprint(text, 3) == plain_fingerprint(text)


@pytest.mark.parametrize("max_bits, longest", [(0, 16), (1, 16), (2, 16), (2, 1), (3, 1), (3, 16)])
def test_links_join_the_same_values_as_brute_force(spark, monkeypatch, max_bits, longest):
    monkeypatch.setattr(simhash, "LONGEST_LIST", longest)
    rng = random.Random(max_bits)
    values = set()
    for _ in range(12):
        center = rng.getrandbits(64)
        for _ in range(25):
            value = center
            for bit in rng.sample(range(64), rng.randrange(6)):
                value ^= 1 << bit
            values.add(value - (1 << 64) if value >> 63 else value)
    values |= {0, 1, 3, -1, -2, -(1 << 63)}
    prints = spark.createDataFrame([(v,) for v in values], "fingerprint long")
    found = {r.node: r.root for r in components(simhash.near_links(prints, max_bits)).collect()}
    assert {v: found.get(v, v) for v in values} == roots(sorted(values), max_bits)


def test_documents(spark):
    base = " ".join(f"w{n}" for n in range(400))
    rows = [(5, base), (3, base + " end"), (9, base.upper()), (4, None), (8, ""), (1, "other words here"), (None, base), (5, base)]
    docs = spark.createDataFrame([(k, t, 1) for k, t in rows], "doc_id long, text string, fingerprint int")
    got = simhash.near_duplicates(docs).collect()
    assert len(got) == len(rows)
    by_key = {r.key: r for r in got}
    assert by_key[4].component == by_key[8].component == 4
    assert by_key[1].component == 1 and by_key[5].component == by_key[9].component
    assert all(r.fingerprint == plain_fingerprint(dict(rows).get(r.key)) for r in got)
    assert simhash.near_duplicates(docs.limit(0)).count() == 0


def test_components_of_a_long_chain(spark):
    links = spark.createDataFrame([(n, n + 1) for n in range(300)] + [(7, 7), (1000, 2000)], "a long, b long")
    assert {r.node: r.root for r in components(links).collect()} == {n: 0 for n in range(1, 301)} | {2000: 1000}
