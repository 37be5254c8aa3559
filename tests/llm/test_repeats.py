import random
from collections import Counter

import numpy as np
import pytest

from tessera.llm import repeats
from tessera.llm.repeats import LENGTH, without_repeats


def brute_force(rows):
    seen, out = set(), {}
    for key, text in sorted(rows, key=lambda r: r[0]):
        data = (text or "").encode()
        gone = bytearray(len(data))
        for at in range(len(data) - LENGTH + 1):
            piece = data[at : at + LENGTH]
            if piece in seen:
                gone[at : at + LENGTH] = b"\1" * LENGTH
            seen.add(piece)
        out[key] = bytes(b for b, g in zip(data, gone) if not g)
    return out


@pytest.mark.parametrize("seed", range(3))
def test_matches_brute_force(spark, seed):
    rng = random.Random(seed)
    word = lambda: "".join(rng.choice("abcdé ") for _ in range(rng.choice((3, 40, 99, 100, 101, 180))))
    parts = [word() for _ in range(12)] + ["x" * 250, "ab" * 90]
    rows = [(n, "".join(rng.choice([rng.choice(parts), word()]) for _ in range(rng.randrange(9)))) for n in range(120)]
    rows += [(200 + n, rows[n][1]) for n in range(20)] + [(300, None), (301, ""), (302, "long " * 5000), (-4, rows[3][1])]
    docs = spark.createDataFrame([(k, t, 1) for k, t in rows], "doc_id long, text string, start int").repartition(5)
    got = without_repeats(docs).collect()
    assert len(got) == len(rows)
    want = brute_force(rows)
    for r in got:
        assert bytes(r.kept) == want[r.key]
        assert r.n_bytes - sum(s.end - s.start for s in r.spans) == len(r.kept)
        assert all(a.end < b.start for a, b in zip(r.spans, r.spans[1:]))


def test_odd_tables(spark):
    text = "".join(random.Random(1).choices("abcdefgh", k=300))
    docs = spark.createDataFrame([(None, text), (5, text), (5, text)], "doc_id long, text string")
    assert sorted((r.key is None, len(r.kept)) for r in without_repeats(docs).collect()) == [(False, 300), (False, 300), (True, 0)]
    assert without_repeats(docs.limit(0)).count() == 0


def test_common_phrase_with_different_surroundings(spark, monkeypatch):
    rng = random.Random(4)
    word = lambda n: "".join(rng.choices("abcdefgh ", k=n))
    phrases = [word(40), word(70), word(99), word(130)]
    sides = [word(60) for _ in range(5)]
    side = lambda: rng.choice(sides) if rng.random() < 0.3 else word(60)
    rows = [(n, side() + phrases[n % 4] + side()) for n in range(200)]
    docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(4)
    want = brute_force(rows)
    resolved = repeats._resolved

    def bounded(batches):
        def looked_at():
            together = Counter()
            for batch in batches:
                together.update(g for g, p in zip(batch.column("gram").to_pylist(), batch.column("piece").to_pylist()) if p)
                assert max(together.values(), default=0) <= 20
                yield batch

        return resolved(looked_at())

    monkeypatch.setattr(repeats, "COMMON", 20, raising=False)
    monkeypatch.setattr(repeats, "_resolved", bounded)
    assert {r.key: bytes(r.kept) for r in without_repeats(docs).collect()} == want


def test_frequent_passage_with_few_surroundings_is_compared_once(spark, monkeypatch):
    """However often a passage occurs, only its different surroundings are sorted, and no window is grouped by itself."""
    rows = [(n, ("the " * 60 + "end ") * 3) for n in range(50)]
    docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(2)
    want = brute_force(rows)
    monkeypatch.setattr(repeats, "COMMON", 40)
    monkeypatch.setattr(repeats, "_repeated_singly", None)
    assert {r.key: bytes(r.kept) for r in without_repeats(docs).collect()} == want


def test_few_suffixes_are_sorted_again(monkeypatch):
    rng, sizes, unique = np.random.default_rng(3), [], np.unique
    monkeypatch.setattr(np, "unique", lambda values, **options: sizes.append(len(values)) or unique(values, **options))
    # Made-up text over few letters, so that many suffixes agree on eight bytes, with a passage that comes again.
    data = rng.integers(97, 101, 40_000).astype(np.uint8)
    data[30_000:30_150] = data[5_000:5_150]
    data[39_850:] = data[:150]
    starts = np.flatnonzero(np.arange(len(data) - repeats.LENGTH + 1) % 160 < 61)
    order = rng.permutation(len(starts))
    least = {}
    for start, own in zip(starts, order):
        window = data[start : start + repeats.LENGTH].tobytes()
        least[window] = min(own, least.get(window, own))
    want = [own > least[data[start : start + repeats.LENGTH].tobytes()] for start, own in zip(starts, order)]
    assert repeats.repeated_windows(data, starts, order).tolist() == want
    assert sum(sizes) < 3 * len(data)
