import collections

import pytest

from tessera.llm.sharding import lookup_table, place

SPARE = ["source"]


def test_table_is_full_and_even():
    owners = collections.Counter(lookup_table(["a", "b", "c"], 101))
    assert sorted(owners.values()) == [33, 34, 34]


def test_few_slots_move_when_a_shard_leaves():
    names = [f"s{n}" for n in range(10)]
    before, after = lookup_table(names, 10_007), lookup_table(names[:-1], 10_007)
    moved = sum(b != a for b, a in zip(before, after) if b != 9)
    assert moved < 0.1 * 10_007


@pytest.mark.parametrize("shards, size", [([], 101), (["a", "a"], 101), (["a"], 100), (["a", "b", "c"], 2)])
def test_bad_tables_are_refused(shards, size):
    with pytest.raises(ValueError):
        lookup_table(shards, size)


def test_place_keeps_rows_and_groups_keys(spark):
    rows = [(n % 50, f"s{n % 3}", "old") for n in range(200)] + [(None, f"s{n}", "old") for n in range(40)]
    docs = spark.createDataFrame(rows, "doc_id long, source string, shard string")
    placed = place(docs, ["x", "y", "z"], "doc_id", SPARE, 101).collect()
    assert len(placed) == 240
    owners = lookup_table(["x", "y", "z"], 101)
    assert all(r.shard == ["x", "y", "z"][owners[r.slot]] for r in placed)
    by_key = collections.defaultdict(set)
    for r in placed:
        if r.doc_id is not None:
            by_key[r.doc_id].add(r.shard)
    assert all(len(v) == 1 for v in by_key.values())
    assert len({r.slot for r in placed if r.doc_id is None}) > 10
    assert place(docs.limit(0), ["x"], "doc_id", SPARE, 101).count() == 0
