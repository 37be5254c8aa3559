import random

import pytest

from tessera.llm import quality


def made_up(rng, good):
    words = ["".join(rng.choices("abcdeinorst", k=rng.randrange(2, 9))) for _ in range(rng.randrange(20, 300))]
    return " ".join(words) if good else " ".join(w + "$$$" if rng.random() < 0.7 else w for w in words)


def test_held_out_accuracy(spark):
    rng = random.Random(0)
    rows = [(n, made_up(rng, n % 4 > 0), int(n % 4 > 0)) for n in range(600)]
    docs = spark.createDataFrame([r[:2] for r in rows], "doc_id long, text string")
    labels = spark.createDataFrame([(k, q) for k, _, q in rows[:400]] + [(3, 1), (9_999, 0), (5, None)], "doc_id long, quality int")
    model = quality.learn(docs, labels, sample=100)
    right = [(quality.score(model, t) >= 0.5) == q for _, t, q in rows[400:]]
    assert sum(right) / len(right) > 0.95
    scored = docs.select("doc_id", quality.scores(docs.text, model).alias("score")).collect()
    assert {r.doc_id: r.score for r in scored}[7] == pytest.approx(quality.score(model, rows[7][1]))


def test_junk_counts_wherever_it_is():
    rng = random.Random(1)
    good = [int(n % 2) for n in range(200)]
    model = quality.fit([made_up(rng, q) for q in good], good)
    long = " ".join(made_up(rng, True) for _ in range(200))
    assert quality.score(model, long) > quality.score(model, long + made_up(rng, False))


@pytest.mark.parametrize("text", [None, "", "a", "é" * 100_000])
def test_without_both_classes_every_text_scores_half(text):
    assert quality.score(quality.fit(["a", "b"], [1, 1]), text) == 0.5


def test_one_short_text_for_each_label(spark, monkeypatch):
    monkeypatch.setattr(quality, "fit", lambda texts, good: sorted(zip(texts, good)))
    rows = [(1, "a" * n) for n in range(5, 300)] + [(2, "b"), (2, "c" * 900), (3, "d" * 900)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    labels = spark.createDataFrame([(1, 1), (2, 0), (3, 0)], "doc_id long, quality int")
    assert quality.learn(docs, labels, longest=500) == [("aaaaa", 1), ("b", 0)]
