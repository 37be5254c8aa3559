import re

import pytest
from pyspark.sql import functions as F

from tessera.llm.mixing import mix, targets


def water_fill(sizes, weights=(3, 1, 2), budget=1.5, epochs=2):
    names = sorted(sizes, key=lambda s: (s is None, (s or "").encode()))
    weight = {s: weights[i % len(weights)] for i, s in enumerate(names)}
    out, rest = {}, budget * sum(sizes.values())
    free = set(names)
    while free:
        rate = rest / sum(weight[s] for s in free)
        full = {s for s in free if rate * weight[s] > epochs * sizes[s]}
        if not full:
            return out | {s: rate * weight[s] for s in free}
        out |= {s: epochs * sizes[s] for s in full}
        rest -= sum(epochs * sizes[s] for s in full)
        free -= full
    return out


@pytest.mark.parametrize("sizes", [{"a": 100}, {"a": 10, "b": 1000, "é": 500, None: 70, "Z": 3}, {f"s{n}": (n * 37) % 101 for n in range(30)}])
def test_targets(spark, sizes):
    table = spark.createDataFrame(list(sizes.items()), "source string, source_size long")
    assert {r.source: r.target for r in targets(table).collect()} == pytest.approx(water_fill(sizes))


def test_mix(spark):
    sources = ["hot"] * 6 + ["a", "b", None, "empty"]
    rows = [(n, sources[n % 10], None if n % 97 == 0 else "" if sources[n % 10] == "empty" else "word " * (n % 40) + " x", 5) for n in range(4000)]
    docs = spark.createDataFrame(rows, "doc_id long, source string, text string, target int")
    got = mix(docs).collect()
    assert len(got) == len(rows)
    size = {k: len(re.findall(r"[^\x20\x09-\x0D]+", t or "")) for k, _, t, _ in rows}
    assert all(r["size"] == size[r.key] and 0 <= r.copies <= 2 and (r["size"] or not r.copies) for r in got)
    source = {k: s for k, s, _, _ in rows}
    goals = water_fill({s: sum(v for k, v in size.items() if source[k] == s) for s in set(sources)})
    for s in set(sources):
        taken = sum(r["size"] * r.copies for r in got if source[r.key] == s)
        assert abs(taken - goals[s]) <= 2 * 41
    assert sum(r["size"] * r.copies for r in got) <= 1.5 * sum(size.values()) + 1e-6
    again = mix(docs.repartition(13, F.rand(1))).collect()
    assert sorted((r.key, r.copies) for r in again) == sorted((r.key, r.copies) for r in got)


@pytest.mark.parametrize("rows", [[], [(1, None, None)], [(1, "a", "one")], [(None, "a", "one two")] * 6])
def test_odd_tables(spark, rows):
    assert mix(spark.createDataFrame(rows, "doc_id long, source string, text string")).count() == len(rows)
