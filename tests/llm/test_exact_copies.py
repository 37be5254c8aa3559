import hashlib
import random
import re

import pytest

from tessera.llm.exact_copies import exact_copies


def expected(rows):
    plain = [re.sub(r"[\x20\x09-\x0D]+", " ", text or "") for _, text in rows]
    groups = {}
    for (key, _), text in zip(rows, plain):
        groups.setdefault(text, []).append(key)
    return sorted(
        (key, min((k for k in groups[t] if k is not None), default=None), len(groups[t]), hashlib.sha256(t.encode()).hexdigest())
        for (key, _), t in zip(rows, plain)
        if key is not None
    )


@pytest.mark.parametrize("block_chars", [1, 3, 8_192])
def test_matches_brute_force(spark, block_chars):
    rng = random.Random(block_chars)
    texts = ["", " ", "a", "a ", "a\t\nb", "a b", "é b", "é b", "aaa", "aaaa", "aaaaa", "日本語" * 5, "x" * 100, "x" * 99 + "y", None]
    rows = [(n, rng.choice(texts)) for n in range(80)] + [(7, "a"), (7, "a"), (900, "only one"), (None, "aaa")]
    docs = spark.createDataFrame([(k, t, 0, "x") for k, t in rows], "doc_id long, text string, name int, block string")
    got = exact_copies(docs, block_chars=block_chars).collect()
    assert len(got) == len(rows)
    assert sorted((r.key, r.keep, r.group_size, bytes(r.digest).hex()) for r in got if r.key is not None) == expected(rows)


def test_empty_table(spark):
    assert exact_copies(spark.createDataFrame([], "doc_id long, text string")).count() == 0
