import os
import random
from collections import Counter
from types import SimpleNamespace

import pytest
import sentencepiece
import tokenizers

from tessera.llm.alignment import _Aligner, agreement, align, link_counts, read_vocabularies

FOLDER = os.environ["TOKENIZER_DIR"]
FILES = [os.path.join(FOLDER, name) for name in ("byte_bpe_50k.json", "piece_bpe_32k.model")]
TEXTS = [None, "", " ", "two  spaces", " leading", "trailing ", "the cat sat on the mat", "Étion dans, çouelle", "日本語のテスト 123", "<|endoftext|> <s>", "a\tb\nc", "🎉🎉 é́ ﬁ",
         "x" * 3000, "uncharacteristically " * 200, "the cat", "the cat"]


@pytest.fixture(scope="module")
def known():
    return read_vocabularies(*FILES)


def groups_of(text, known, first, second):
    """Groups of ids, cut token by token."""
    a, b = first.encode(f" {text}", add_special_tokens=False).ids, second.encode(text)
    whole = f" {text}".encode()
    if not text or b"".join(known.first[n] for n in a) != whole or b"".join(known.second[n] for n in b) != whole:
        return []
    groups, own, ends = [], ([], []), [0, 0]
    while a or b:
        side = 0 if ends[0] <= ends[1] and a else 1
        token = (a, b)[side].pop(0)
        own[side].append(token)
        ends[side] += len((known.first, known.second)[side][token])
        if ends[0] == ends[1]:
            groups.append(own)
            own = ([], [])
    return groups


@pytest.mark.parametrize("sent", [0, 5, 1_000_000])
def test_matches_brute_force(spark, known, sent):
    rng = random.Random(1)
    words = ["than", "ofblethti", " the", "wh,", "Schlüssel", "naïve", "人", "--", "2024"]
    texts = TEXTS + [" ".join(rng.choices(words, k=rng.randrange(1, 30))) for _ in range(40)]
    first, second = tokenizers.Tokenizer.from_file(FILES[0]), sentencepiece.SentencePieceProcessor(model_file=FILES[1])
    first.encode_special_tokens = True
    want = [groups_of(text or "", known, first, second) for text in texts]
    counts = Counter((g[0][-1], g[1][-1]) for groups in want for g in groups)
    most = {}
    for (_, b), n in counts.items():
        most[b] = max(n, most.get(b, 0))

    docs = spark.createDataFrame([(n, text, 1, "x") for n, text in enumerate(texts)], "doc_id long, text string, same int, key string")
    aligned = align(docs, known)
    links = link_counts(aligned, known)
    assert {(r.a, r.b): (r.n, r.best) for r in links.collect()} == {(a, b): (n, n == most[b]) for (a, b), n in counts.items()}
    sums = {r.key: r for r in agreement(aligned, links, known, sent).collect()}
    for r in aligned.collect():
        groups = want[r.key]
        assert r.groups == ";".join(f"{','.join(map(str, a))}|{','.join(map(str, b))}" for a, b in groups), texts[r.key]
        assert (r.n_a, r.n_b, r.n_groups) == (sum(len(a) for a, _ in groups), sum(len(b) for _, b in groups), len(groups))
        ends = [(a[-1], b[-1]) for a, b in groups]
        assert sums[r.key].count_sum == sum(counts[e] for e in ends)
        assert sums[r.key].n_best == sum(counts[e] == most[e[1]] for e in ends)


def test_empty_table(spark, known):
    docs = spark.createDataFrame([], "doc_id long, text string")
    aligned = align(docs, known)
    assert aligned.count() == 0
    assert agreement(aligned, link_counts(aligned, known), known).count() == 0


def test_words_are_encoded_once(known):
    aligner = _Aligner(known)
    encode, seen = aligner.second.encode, []
    aligner.second = SimpleNamespace(encode=lambda texts, **options: seen.extend(texts) or encode(texts, **options))
    text = "the cat sat on the mat and naïve Schlüssel 2024 -- don't"
    for times in (1, 50):
        repeated = " ".join([text] * times)
        assert aligner.align([repeated])["n_b"].to_pylist() == [len(encode(repeated))]
    assert sum(map(len, seen)) <= len(text)
