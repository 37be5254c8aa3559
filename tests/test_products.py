import random

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from reference import matmul
from tessera.functions.text import dense_line
from tessera.operators.multiply import matrix_power, multiply, multiply_broadcast, multiply_tiled
from tessera.operators.shape import matrix_shape, valid_operands

ROWS = "key bigint, row_idx bigint, vals array<int>"


def operand(spark, mats: dict[int, list[list[int]]]):
    """Valid right operands as (key, row_idx, vals, k, c)."""
    rows = [(key, i, row, len(m), len(m[0])) for key, m in mats.items() for i, row in enumerate(m)]
    return spark.createDataFrame(rows, ROWS + ", k bigint, c int")


def left(spark, rows):
    return spark.createDataFrame(rows, ROWS)


def as_matrix(rows, key):
    got = sorted((r["row_idx"], list(r["vals"])) for r in rows if r["key"] == key)
    return [v for _, v in got]


A6 = [[6 * i + j + 1 for j in range(6)] for i in range(6)]
B6 = [[6 * i + j + 11 for j in range(6)] for i in range(6)]
F1_TEXT = [
    "1,651 672 693 714 735 756",
    "2,1587 1644 1701 1758 1815 1872",
    "3,2523 2616 2709 2802 2895 2988",
    "4,3459 3588 3717 3846 3975 4104",
    "5,4395 4560 4725 4890 5055 5220",
    "6,5331 5532 5733 5934 6135 6336",
]


@pytest.mark.parametrize("how", ["broadcast", "tiled"])
def test_small_product_keeps_indexes(spark, how):
    a = left(spark, [(1, i + 1, row) for i, row in enumerate(A6)])
    b = operand(spark, {1: B6})
    out = multiply_broadcast(a, b, "key") if how == "broadcast" else multiply_tiled(a, b, "key", tile=4)
    lines = sorted(
        r["line"] for r in out.select(F.concat(F.col("row_idx").cast("string"), F.lit(","), dense_line(F.col("vals"))).alias("line")).collect()
    )
    assert lines == F1_TEXT


def test_identity_gives_rows_back(spark):
    rng = random.Random(7)
    rows = [[rng.randint(-(2**31), 2**31 - 1) for _ in range(5)] for _ in range(9)]
    ident = [[1 if i == j else 0 for j in range(5)] for i in range(5)]
    a = left(spark, [(3, i * 10, r) for i, r in enumerate(rows)])
    out = multiply(a, operand(spark, {3: ident}), "key").collect()
    assert sorted((r["row_idx"], list(r["vals"])) for r in out) == [(i * 10, r) for i, r in enumerate(rows)]


int32 = st.integers(min_value=-(2**31), max_value=2**31 - 1)


@settings(max_examples=6, deadline=None)
@given(
    st.integers(1, 6).flatmap(
        lambda k: st.tuples(
            st.lists(st.lists(int32, min_size=k, max_size=k), min_size=1, max_size=7),
            st.integers(1, 6).flatmap(lambda c: st.lists(st.lists(int32, min_size=c, max_size=c), min_size=k, max_size=k)),
            st.integers(1, 4),
        )
    )
)
def test_broadcast_and_tiled_equal_brute_force(spark, case):
    a_rows, b, tile = case
    want = matmul(a_rows, b)
    a = left(spark, [(1, i, r) for i, r in enumerate(a_rows)])
    bo = operand(spark, {1: b})
    got_b = as_matrix(multiply_broadcast(a, bo, "key").collect(), 1)
    got_t = as_matrix(multiply_tiled(a, bo, "key", tile=tile).collect(), 1)
    assert got_b == want
    assert got_t == want


def test_associativity_and_partitioning(spark):
    rng = random.Random(11)

    def m(r, c):
        return [[rng.randint(-(2**31), 2**31 - 1) for _ in range(c)] for _ in range(r)]

    a, b, c = m(7, 4), m(4, 5), m(5, 3)
    ab = matmul(a, b)
    left_first = matmul(ab, c)
    assert left_first == matmul(a, matmul(b, c))
    adf = left(spark, [(1, i, r) for i, r in enumerate(a)])
    for parts in (1, 3, 8):
        got = as_matrix(multiply_tiled(adf.repartition(parts), operand(spark, {1: b}), "key", tile=2).collect(), 1)
        assert got == ab


def test_repeated_and_unusable_rows(spark):
    b = [[1, 2], [3, 4]]
    rows = [(1, 0, [1, 1]), (1, 0, [1, 1]), (1, 1, [2, 0]), (1, 2, [1, None]), (1, 3, [1, 2, 3]), (1, None, [5, 5])]
    a = left(spark, rows)
    for out in (multiply_broadcast(a, operand(spark, {1: b}), "key"), multiply_tiled(a, operand(spark, {1: b}), "key", tile=1)):
        got = sorted(((r["row_idx"], list(r["vals"])) for r in out.collect()), key=lambda t: (t[0] is not None, t))
        assert got == [(None, [20, 30]), (0, [4, 6]), (0, [4, 6]), (1, [2, 4])]


def test_matrix_power_per_key(spark):
    rng = random.Random(3)
    mats = {1: [[rng.randint(-9, 9) for _ in range(3)] for _ in range(3)], 2: [[rng.randint(-(2**31), 2**31 - 1) for _ in range(2)] for _ in range(2)]}
    exps = {1: 5, 2: 6}
    m = operand(spark, mats)
    e = spark.createDataFrame(list(exps.items()), "key bigint, n bigint")
    for limit in (None, 0):
        out = matrix_power(m, e, "key", tile=2, limit_bytes=limit).collect()
        for key, mat in mats.items():
            want = mat
            for _ in range(exps[key] - 1):
                want = matmul(want, mat)
            assert as_matrix(out, key) == want


def test_shape_reasons(spark):
    rows = [
        (1, 0, [1, 2]), (1, 1, [3, 4]),
        (2, 0, [1, 2]), (2, 0, [9, 9]), (2, 1, [3, 4]),
        (3, 0, [1, 2]), (3, 2, [3, 4]),
        (4, 0, [1, 2]), (4, 1, [3]),
        (5, 0, [1, None]), (5, 1, [3, 4]),
        (6, 0, [1, 2]), (6, 0, [1, 2]), (6, 1, [3, 4]),
    ]
    df = spark.createDataFrame(rows, "matrix_id bigint, row_idx bigint, vals array<int>")
    got = {r["matrix_id"]: (r["reason"], r["width"], r["valid"]) for r in matrix_shape(df).collect()}
    assert got == {
        1: ("ok", 2, True), 2: ("duplicate_index", 2, False), 3: ("missing_index", 2, False),
        4: ("ragged", None, False), 5: ("null_value", 2, False), 6: ("ok", 2, True),
    }
    assert valid_operands(df).select("matrix_id").distinct().count() == 2


def test_dispatch_falls_back_to_tiles_and_carries_columns(spark):
    rng = random.Random(19)
    b = [[rng.randint(-(2**31), 2**31 - 1) for _ in range(3)] for _ in range(4)]
    rows = [(1, j, i, [rng.randint(-(2**31), 2**31 - 1) for _ in range(4)]) for j in (10, 11) for i in range(5)]
    a = spark.createDataFrame(rows, "key bigint, job bigint, row_idx bigint, vals array<int>")
    small = multiply(a, operand(spark, {1: b}), "key", carry=["job"])
    tiled = multiply(a, operand(spark, {1: b}), "key", carry=["job"], limit_bytes=0, tile=2)
    want = sorted((j, i, matmul([v], b)[0]) for _, j, i, v in rows)
    for out in (small, tiled):
        assert out.columns == ["key", "job", "row_idx", "vals"]
        assert sorted((r["job"], r["row_idx"], list(r["vals"])) for r in out.collect()) == want


def test_many_copies_expand_in_chunks(spark, monkeypatch):
    from tessera.operators import multiply as mod

    monkeypatch.setattr(mod, "COPY_CHUNK", 3)
    b = [[1, 0], [0, 2]]
    a = left(spark, [(1, 4, [5, 6])] * 8 + [(1, 5, [1, 1])])
    out = sorted((r["row_idx"], list(r["vals"])) for r in mod.multiply_tiled(a, operand(spark, {1: b}), "key", tile=1).collect())
    assert out == [(4, [5, 12])] * 8 + [(5, [1, 2])]


def test_fingerprint_ignores_order_and_partitioning(spark, data_root):
    import os

    from tessera.functions.text import dense_line
    from tessera.plans.products import table_product_fingerprint

    path = os.path.join(data_root, "sf0.001")
    fp = {r["job_id"]: tuple(r)[1:] for r in table_product_fingerprint(spark, path).collect()}
    from tessera.plans.products import multiply_broadcast_query

    prod = multiply_broadcast_query(spark, path).withColumn("line", dense_line(F.col("vals")))
    h = F.xxhash64(F.col("row_idx"), F.col("line"))
    for parts in (1, 7):
        shuffled = prod.repartition(parts).orderBy(F.rand(seed=parts))
        again = shuffled.groupBy("job_id").agg(
            F.count(F.lit(1)), F.sum(F.aggregate("vals", F.lit(0).cast("bigint"), lambda a, v: a + v.cast("bigint"))),
            F.sum(h.bitwiseAND(F.lit(0xFFFFFFFF))), F.sum(F.shiftrightunsigned(h, 32)),
        )
        assert {r[0]: tuple(r)[1:] for r in again.collect()} == fp
    rows = prod.collect()
    for job, (n, cell_sum, _, _) in fp.items():
        mine = [r for r in rows if r["job_id"] == job]
        assert n == len(mine) and cell_sum == sum(sum(r["vals"]) for r in mine)


def test_expression_product_equals_brute_force(spark):
    from tessera.operators.multiply import columns_of, multiply_by_columns

    rng = random.Random(23)
    b = [[rng.randint(-(2**31), 2**31 - 1) for _ in range(3)] for _ in range(5)]
    rows = [(1, i, [rng.randint(-(2**31), 2**31 - 1) for _ in range(5)]) for i in range(6)] + [(1, 9, [1, 2])]
    out = multiply_by_columns(left(spark, rows), columns_of(operand(spark, {1: b}), "key"), "key").collect()
    assert sorted((r["row_idx"], list(r["vals"])) for r in out) == [(i, matmul([v], b)[0]) for _, i, v in rows[:6]]
