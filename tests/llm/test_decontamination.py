import random
import re

import pytest

from tessera.llm.decontamination import leaks, without_leaks

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
UPPER = {n: n + 32 for n in range(65, 91)}


def expected(docs, items, width):
    windows = {}
    for item, text in items:
        own = WORD.findall((text or "").translate(UPPER))
        size = min(width, len(own))
        for at in range(len(own) - size + 1 if own else 0):
            windows.setdefault(tuple(own[at : at + size]), set()).add(item)
    rows = {}
    for doc, text in docs:
        own = WORD.findall((text or "").translate(UPPER))
        hit, found = set(), set()
        for window, owners in windows.items():
            for at in range(len(own) - len(window) + 1):
                if tuple(own[at : at + len(window)]) == window:
                    hit |= set(range(at + 1, at + len(window) + 1))
                    found |= owners - {None}
        rows[doc] = (len(own), sorted(hit), sorted(found))
    return rows


@pytest.mark.parametrize("covered", [3, 1_000_000])
def test_matches_brute_force(spark, covered):
    rng = random.Random(covered)
    vocabulary = ["a", "B", "b", "é", "É", "x1", "日本", "don't"]

    def text(n):
        return "".join(rng.choice(vocabulary) + rng.choice([" ", ", ", "\n", "_"]) for _ in range(n))

    docs = [(n, text(rng.randrange(60))) for n in range(60)] + [(100, None), (101, ""), (102, "..."), (103, "a b " * 3000)]
    items = [(n, text(rng.randrange(4, 9))) for n in range(25)] + [(30, "x1 x1"), (31, None), (32, " "), (None, "B b é É a"), (1, "日本 x1 a a a a"), (1, "日本 x1 a a a a")]
    rows = spark.createDataFrame([(*d, 0, "g") for d in docs], "doc_id long, text string, items int, gram string")
    tests = spark.createDataFrame(items, "item_id long, text string")
    got = leaks(rows, tests, width=5, covered=covered).collect()
    assert {r.key: (r.n_words, r.hit, r.items) for r in got} == expected(docs, items, 5)
    assert len(got) == len(docs)


def test_empty_tables(spark):
    docs = spark.createDataFrame([(1, "a b")], "doc_id long, text string")
    items = spark.createDataFrame([(1, "a b")], "item_id long, text string")
    assert [tuple(r) for r in leaks(docs, items.limit(0)).collect()] == [(1, 2, [], [])]
    assert leaks(docs.limit(0), items).count() == 0


def test_passages_and_documents_go(spark):
    passage = "one two three four five six seven eight nine ten"
    texts = [(1, f"Before it, {passage.upper()}. And much more text stands here after the passage, so the document stays " + "on " * 40), (2, passage), (3, "Clean, as ever. "), (3, None), (None, passage + "!")]
    docs = spark.createDataFrame([(i, t, "x") for i, t in texts], "doc_id long, text string, hit string")
    items = spark.createDataFrame([(7, passage)], "item_id long, text string")
    left = without_leaks(docs, items).collect()
    assert left[0].asDict().keys() == {"doc_id", "text", "hit"}
    assert sorted((r.doc_id, r.text or "") for r in left) == [(1, "Before it. And much more text stands here after the passage, so the document stays " + "on " * 40), (3, ""), (3, "Clean, as ever. ")]
