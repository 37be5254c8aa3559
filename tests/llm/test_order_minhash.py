import random

from pyspark.sql import functions as F

from tessera.llm import order_minhash as omh
from tessera.llm.jobs import _half_replaced


def test_likeness_follows_order_and_edits(spark):
    rng = random.Random(0)
    words = ["".join(rng.choices("abcdefgh", k=6)) for _ in range(600)]
    texts = {0: words, 1: words, 2: words[:590] + ["new"] * 10, 3: words[300:] + words[:300], 4: rng.sample(words, 600)}
    rows = spark.createDataFrame([(k, " ".join(v)) for k, v in texts.items()], "n int, text string")
    prints = omh.fingerprints(rows, ["n"])
    pairs = prints.alias("a").join(prints.alias("b"), F.col("a.n") == 0).select("b.n", omh.likeness("a.print", "b.print").alias("same"))
    same = {r.n: r.same for r in pairs.collect()}
    assert same[0] == same[1] == 1 and same[2] > 0.7 > same[3] > same[4]


def test_texts_that_share_a_half_are_seldom_strangers(spark):
    rng = random.Random(1)
    word = lambda: "".join(rng.choices("abcdefgh", k=6))
    rows = []
    for n in range(400):
        own = [word() for _ in range(80)]
        rows += [(n, 0, " ".join(own)), (n, 1, " ".join(own[:40] + [word() for _ in range(40)]))]
    prints = omh.fingerprints(spark.createDataFrame(rows, "n int, version int, text string"), ["n", "version"]).groupBy("n").pivot("version", [0, 1]).agg(F.first("print"))
    same = [r.same for r in prints.select(omh.likeness("`0`", "`1`").alias("same")).collect()]
    assert sum(s == 0 for s in same) <= 1 and 0.07 < sum(same) / len(same) < 0.15


def test_next_documents_over_several_ranges(spark, monkeypatch):
    monkeypatch.setattr(omh, "RANGE_ROWS", 7)
    rng = random.Random(3)
    texts = [" ".join(rng.choices(["a", "b", "é", "longer", "\n"], k=rng.randrange(12))) for _ in range(60)] + ["", "x", "no" * 5_000]
    rows = [(n * n - 50, t) for n, t in enumerate(texts)] + [(None, None)]
    docs = spark.createDataFrame([(*r, 1) for r in rows], "doc_id long, text string, range int").repartition(4)
    got = omh.compare_with_next(docs, _half_replaced, lambda text, edited: [edited.alias("edited")]).collect()
    assert len(got) == len(rows)
    by_id = {r.doc_id: r for r in got}
    for (key, text), (_, following) in zip(rows, rows[1:] + rows[:1]):
        text, half = text or "", len(text or "") // 2
        assert by_id[key].edited == text[: len(text) - half] + (following or "")[:half]
        agree = sum(a == b for a, b in zip(by_id[key].print, by_id[rows[(rows.index((key, text or None if key is None else text)) + 1) % len(rows)][0]].print))
        assert by_id[key].near_next == agree / omh.TUPLES
    assert omh.compare_with_next(docs.limit(0), _half_replaced, lambda text, edited: [edited.alias("edited")]).count() == 0
