import os
import random

import numpy as np
import pytest
import tiktoken
from pyspark.sql import functions as F

from tessera.llm import bpe
from tessera.llm.jobs import default_ranks

ODD = [None, "", " ", "\n\n  x", "it's we'll I'M", "a" * 700, "qzjx" * 30_000, "日本語のテスト 12345 ١٢٣", "<|endoftext|>", "\x1c\x1d x  y", "é́ ß İ 🎉🎉👩‍👩‍👧", "tab\t\tend  ",
       "the cat's hat " * 3000, "Thntblere of then, edtioner in inea", "zqxj" * 9, "0" * 40, "\U0010ffff\x00"]


@pytest.fixture(scope="module")
def ranks(spark):
    return bpe.read_ranks(spark, default_ranks())


@pytest.mark.parametrize("remembered", [0, 5, 1000])
def test_ids_equal_those_of_the_library(spark, ranks, remembered):
    library = tiktoken.Encoding("own", pat_str=bpe.PATTERN, mergeable_ranks=ranks, special_tokens={})
    docs = spark.createDataFrame([(n, t, "x") for n, t in enumerate(ODD + ODD[:4])], "doc_id long, text string, ids string")
    got = bpe.encode(docs, ranks, remembered=remembered)
    rows = got.select("doc_id", "text", "ids", bpe.decoded(F.col("ids"), ranks).alias("back")).collect()
    assert len(rows) == len(ODD) + 4
    for r in rows:
        assert r.ids == library.encode_ordinary(r.text or ""), r.text
        assert bytes(r.back) == (r.text or "").encode()
    assert bpe.encode(docs.limit(0), ranks).count() == 0


def test_long_words_are_merged_as_short_ones_are(ranks):
    library = tiktoken.Encoding("own", pat_str=bpe.PATTERN, mergeable_ranks=ranks, special_tokens={})
    rng = random.Random(2)
    for letters, size in (("a", 5_000), ("ab", 3_000), ("etaoinshr", 100_000), ("é日x", 2_000)):
        word = "".join(rng.choices(letters, k=size))
        assert bpe.merged(word.encode(), ranks) == library.encode_ordinary(word)


def test_only_long_words_load_the_ranks_of_bytes(ranks):
    class Loaded:
        times = 0

        @property
        def value(self):
            self.times += 1
            return ranks

    shared, single, pairs = Loaded(), np.arange(257), np.zeros((257, 257), np.int64)
    bpe.spelled(["qzjx", "é"], single, pairs, shared)
    assert shared.times == 0
    bpe.spelled(["a" * (bpe.LONG + 1)], single, pairs, shared)
    assert shared.times == 1


def test_only_the_columns_asked_for_are_kept(spark, ranks):
    docs = spark.createDataFrame([(1, "a b", "x"), (2, None, "y")], "doc_id long, text string, source string")
    got = bpe.encode(docs, ranks, keep=["source"])
    assert got.columns == ["source", "ids"] and {r.source: len(r.ids) for r in got.collect()} == {"x": 2, "y": 0}


def test_missing_ids_decode_to_null(spark, ranks):
    rows = spark.createDataFrame([(0, None), (1, []), (2, [ranks[b"a"], ranks[b"b"]])], "n int, ids array<int>")
    assert [r.back for r in rows.orderBy("n").select(bpe.decoded(F.col("ids"), ranks).alias("back")).collect()] == [None, b"", b"ab"]
