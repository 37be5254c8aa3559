import random

from tessera.operators.nearest import nearest


def test_neighbours_equal_brute_force_for_any_blocks(spark):
    rng = random.Random(4)
    # Few different values, so that many similarities tie, and some largest ones.
    rows = [(n * 7 - 90, [rng.choice([-1, 0, 1, 2**21]) for _ in range(3)]) for n in range(60)]
    want = []
    for own, vals in rows:
        others = [(-sum(a * b for a, b in zip(vals, v)), i) for i, v in rows if i != own]
        want += [(own, rank, i, -s) for rank, (s, i) in enumerate(sorted(others)[:4], 1)]
    df = spark.createDataFrame(rows, "vec_id long, vals array<int>")
    for block in (100, 7):
        got = nearest(df.repartition(3), 4, block).collect()
        assert sorted(map(tuple, got)) == sorted(want)


def test_few_vectors_have_few_neighbours(spark):
    df = spark.createDataFrame([(1, [1]), (2, [-3])], "vec_id long, vals array<int>")
    assert sorted(map(tuple, nearest(df, 10).collect())) == [(1, 1, 2, -3), (2, 1, 1, -3)]
    assert nearest(df.limit(1), 10).count() == nearest(df.limit(0), 10).count() == 0
