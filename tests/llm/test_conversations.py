import hashlib
import itertools
import random
import re

from tessera.llm.conversations import repaired

GRAMMAR = re.compile(r"(s?(ua)+)?")


def faults(rows):
    seen, found = set(), []
    for role, text in rows:
        words = text.strip(" \t\n\v\f\r")
        fault = "blank" if not words else "duplicate" if (role, text) in seen else "truncated" if words[-1] not in ".!?" else None
        seen.add((role, text))
        found.append(fault)
    return found


def cheapest(rows):
    """All edits of a short conversation, tried one by one."""
    best = None
    found = faults(rows)
    turns = [
        [(2, "D", None)] + ([] if fault in ("blank", "duplicate") else [(5 * bool(fault), "K", role), (5 * bool(fault) + 1, "R", "user"), (5 * bool(fault) + 1, "R", "assistant")])
        for (role, _), fault in zip(rows, found)
    ]
    inserted = [()] + [tuple(p) for n in (1, 2) for p in itertools.product(("user", "assistant"), repeat=n)]
    for edits in itertools.product(*turns):
        for gaps in itertools.product(inserted, repeat=len(rows) + 1):
            out, audit, cost = [(r, "") for r in gaps[0]], "I" * len(gaps[0]), 5 * sum(map(len, gaps))
            for (price, letter, role), (_, text), gap in zip(edits, rows, gaps[1:]):
                out += [(role, text)] * (role is not None) + [(r, "") for r in gap]
                audit, cost = audit + letter + "I" * len(gap), cost + price
            if (best is None or (cost, audit) < best[:2]) and GRAMMAR.fullmatch("".join(role[:1] or "-" for role, _ in out)):
                best = cost, audit, hashlib.sha256("\n".join(f"{r}:{t}" for r, t in out).encode()).hexdigest()
    return best


def test_matches_brute_force(spark):
    # Made-up turns, damaged on purpose.
    rng = random.Random(3)
    roles, texts = ["user", "assistant", "system", "tool", "unknown", ""], ["Yes.", "No!", "And", " \n", "", "Why? \t", "é 日本."]
    talks = {n: [(rng.choice(roles[: rng.choice([2, 3, 6])]), rng.choice(texts)) for _ in range(rng.randrange(1, 4))] for n in range(150)}
    rows = [(n, 2 * turn, role, text, "x") for n, talk in talks.items() for turn, (role, text) in enumerate(talk)]
    rng.shuffle(rows)
    got = {r.conv_id: r for r in repaired(spark.createDataFrame(rows, "conv_id long, turn long, role string, text string, fault string")).collect()}
    assert got.keys() == talks.keys()
    for n, talk in talks.items():
        r, found = got[n], faults(talk)
        assert (r.cost, r.audit, r.repaired_sha256) == cheapest(talk), talk
        assert [r.blank, r.duplicate, r.truncated] == [found.count(f) for f in ("blank", "duplicate", "truncated")]
        assert r.illegal == sum(a[0][:1] + b[0][:1] not in ("su", "ua", "au") for a, b in zip(talk, talk[1:]))
        assert (r.turns, r.gaps) == (len(talk), len(talk) - 1)


def test_nulls_repeated_rows_and_long_conversations(spark):
    # Made-up turns.
    long = [(5, n, ("user", "assistant")[n % 2], f"Turn {n}.") for n in range(30_000)]
    rows = [(1, None, "user", "Hi."), (1, None, "user", "Hi."), (1, 4, "assistant", "Hello."), (2, 1, None, None), (None, 1, "user", "A."), (None, 2, "assistant", "B."), *long]
    turns = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")
    got = {r.conv_id: r for r in repaired(turns).collect()}
    assert (got[1].audit, got[1].duplicate, got[1].gaps) == ("KDK", 1, 0)
    assert (got[2].audit, got[2].blank, got[2].repaired_sha256) == ("D", 1, hashlib.sha256(b"").hexdigest())
    assert (got[None].audit, got[None].cost) == ("KK", 0)
    assert got[5].audit == "K" * 30_000 and got[5].gaps == 0
    assert got[5].repaired_sha256 == hashlib.sha256("\n".join(f"{role}:{text}" for _, _, role, text in long).encode()).hexdigest()
    assert repaired(turns.limit(0)).count() == 0
