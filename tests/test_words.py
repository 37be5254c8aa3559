import random
from collections import Counter

import pytest

from pyspark.sql import functions as F

from reference import tokens
from tessera.operators import sketches, words


def toks(spark, text):
    df = spark.createDataFrame([(1, text)], "id bigint, t string")
    return [r["word"] for r in words.tokenize(df, "t", ["id"]).orderBy("pos").collect()]


def test_token_rules(spark):
    assert toks(spark, "Café a_b 3.5 wish'd 中文") == ["caf", "a_b", "3", "5", "wish", "d"]
    assert toks(spark, "") == []
    assert toks(spark, "--!") == []
    assert toks(spark, " ".join(str(i) for i in range(1, 51))) == [str(i) for i in range(1, 51)]
    # Full Unicode lower-casing: dotted capital I gives 'i' and a combining dot; Kelvin sign gives 'k'.
    assert toks(spark, "İx Kelvin ẞ") == ["i", "x", "kelvin"]


def corpus(seed=1, lines=400):
    rng = random.Random(seed)
    vocab = [f"w{i}" for i in range(2000)]
    weights = [1.0 / (i + 1) for i in range(2000)]
    out = []
    for i in range(lines):
        n = rng.randint(0, 30)
        out.append(" ".join(rng.choices(vocab, weights, k=n)) + rng.choice(["", " !", ",  X"]))
    return out


@pytest.mark.parametrize("lines_per_range", [250_000, 40])
def test_totals_and_running_counts(spark, monkeypatch, lines_per_range):
    monkeypatch.setattr(words, "LINES_PER_TIME_RANGE", lines_per_range)
    monkeypatch.setattr(words, "LINE_BLOCK", 16)
    text = corpus()
    df = spark.createDataFrame(
        [(i % 7, i, line, (i % 7) * 10 + i % 3) for i, line in enumerate(text)],
        "file_id bigint, line_no bigint, line string, landed_at bigint",
    ).withColumn("landed_at", F.timestamp_seconds("landed_at"))
    want = Counter(t for line in text for t in tokens(line))
    got = {r["word"]: r["cnt"] for r in words.word_totals(words.tokenize(df, "line", ["file_id"])).collect()}
    assert got == dict(want)
    rc = words.line_running_count(df).collect()
    by_word = {}
    for r in rc:
        by_word.setdefault(r["word"], []).append(r["cnt"])
    assert all(sorted(v) == list(range(1, len(v) + 1)) for v in by_word.values())
    order = sorted(
        (((i % 7) * 10 + i % 3, i % 7, i, p, t) for i, line in enumerate(text) for p, t in enumerate(tokens(line)))
    )
    seen = Counter()
    expect = {}
    for landed, fid, ln, pos, t in order:
        seen[t] += 1
        expect[(fid, ln, pos)] = seen[t]
    assert {(r["file_id"], r["line_no"], r["pos"]): r["cnt"] for r in rc} == expect


def test_frequent_words_within_bounds(spark):
    text = corpus(seed=2, lines=3000)
    df = spark.createDataFrame([(t,) for t in text], "line string").repartition(6)
    tk = words.tokenize(df, "line", [])
    true = Counter(t for line in text for t in tokens(line))
    n = sum(true.values())
    got = {r["word"]: r["cnt"] for r in sketches.frequent_words(tk, 0.0009, capacity=300).collect()}
    for w, c in true.items():
        if c >= 0.001 * n:
            assert w in got
        if c < 0.0008 * n:
            assert w not in got
    assert all(abs(got[w] - true[w]) <= 0.0002 * n for w in got)


def test_distinct_words_estimate(spark):
    text = corpus(seed=3, lines=2000)
    df = spark.createDataFrame([(i % 4, t) for i, t in enumerate(text)] + [(9, "!!")], "file_id bigint, line string")
    tk = words.tokenize(df, "line", ["file_id"])
    got = {r["file_id"]: r["distinct_words"] for r in sketches.distinct_words(tk, df, "file_id").collect()}
    for f in range(4):
        true = len({t for i, line in enumerate(text) if i % 4 == f for t in tokens(line)})
        assert abs(got[f] - true) <= 0.05 * true
    assert got[9] == 0
