import hashlib
from types import SimpleNamespace

import numpy as np
import pyarrow as pa
from pyspark.sql import functions as F

from reference import java_random_ints, matmul, seeded_pair, wrap
from tessera.functions.intmath import lcg_draw, lcg_initial_state, lcg_jump, wrap32
from tessera.functions.kernels import HELD_VALUES
from tessera.operators.multiply import _product_batches
from tessera.sources.generate import _generate_batches, random_matrix_rows


def test_wrap32_matches_twos_complement(spark):
    values = [0, 1, -1, 2**31 - 1, 2**31, 2**32 - 1, 2**32, 2**62 + 12345, -(2**40) - 7]
    df = spark.createDataFrame([(v,) for v in values], "x bigint")
    got = [r[0] for r in df.select(wrap32(F.col("x"))).collect()]
    assert got == [wrap(v) for v in values]


def test_jump_ahead_equals_stepping(spark):
    seeds = [42, -5754962427439945352, 0, 3937938816461911271]
    steps = [1, 2, 3, 17, 1000, 4097]
    rows = [(s, t) for s in seeds for t in steps]
    df = spark.createDataFrame(rows, "seed bigint, t bigint")
    got = df.select(lcg_draw(lcg_jump(lcg_initial_state(F.col("seed")), F.col("t"))).alias("v")).collect()
    want = [java_random_ints(s, t)[-1] for s, t in rows]
    assert [r["v"] for r in got] == want


def _seeded(spark, n, seed, job_id=1):
    req = spark.createDataFrame([(job_id, n, seed)], "job_id bigint, n bigint, seed bigint")
    rows = random_matrix_rows(req, partitions=3).collect()
    a = {r["row_idx"]: r["vals"] for r in rows if r["side"] == "A"}
    b = {r["row_idx"]: r["vals"] for r in rows if r["side"] == "B"}
    return [a[i] for i in range(n)], [b[i] for i in range(n)]


def test_seeded_pair_small(spark):
    a, b = _seeded(spark, 2, 42)
    assert a == [[-1170105035, -1360544799], [1325939940, 1190043011]]
    assert b == [[234785527, 205897768], [-248792245, -1255373459]]


def test_seeded_pair_80_rows(spark):
    a, b = _seeded(spark, 80, 42)
    assert a[0][:2] == [-1170105035, -1360544799] and a[0][-1] == -985842612
    assert a[79][:2] == [824146149, 1586953304] and a[79][-1] == 790031714
    assert b[0][:2] == [234785527, 205897768] and b[0][-1] == -1279708413
    assert b[79][:2] == [-599294556, -1335884428] and b[79][-1] == 605601949
    ra, rb = seeded_pair(80, 42)
    assert a == ra and b == rb


def test_seeded_product_digest_n20():
    a, b = seeded_pair(20, 42)
    c = matmul(a, b)
    text = "".join(" ".join(str(v) for v in row) + "\n" for row in c)
    assert c[0][0] == 1308817789 and c[19][19] == -1654751905
    assert sum(map(sum, c)) == 4712647378
    assert len(text.encode()) == 4393
    assert hashlib.sha256(text.encode()).hexdigest() == "78420101cd647d6e580c50eab6e7f09975fe230ffedb6da1dd08b9bba6c64711"


def test_generators_agree(spark):
    from tessera.sources.generate import random_matrix_rows_sql

    req = spark.createDataFrame([(1, 7, -3), (2, 3, 42), (3, 1, 2**62)], "job_id bigint, n bigint, seed bigint")
    fast = sorted((r["job_id"], r["side"], r["row_idx"], list(r["vals"])) for r in random_matrix_rows(req, 4).collect())
    slow = sorted((r["job_id"], r["side"], r["row_idx"], list(r["vals"])) for r in random_matrix_rows_sql(req, 2).collect())
    assert fast == slow
    for job, n, seed in [(1, 7, -3), (2, 3, 42)]:
        a, b = seeded_pair(n, seed)
        assert [v for j, s, i, v in fast if j == job and s == "A"] == a
        assert [v for j, s, i, v in fast if j == job and s == "B"] == b


def test_wide_rows_are_made_and_multiplied_in_small_parts():
    n = 2000
    requests = pa.RecordBatch.from_pydict({"job_id": [1] * n, "n": [n] * n, "seed": [42] * n, "row_idx": range(n)})
    made = list(_generate_batches(iter([requests])))
    assert sum(part.num_rows for part in made) == 2 * n
    assert max(len(part.column(3).flatten()) for part in made) <= HELD_VALUES
    rows = pa.Table.from_batches(made).combine_chunks().to_batches()[0]
    operands = SimpleNamespace(value={1: np.ones((n, 1), np.int64)})
    sums = list(_product_batches(iter([rows]), operands, "job_id"))
    assert max(part.num_rows for part in sums) * n <= HELD_VALUES
    want = [wrap(int(row.values.to_numpy().astype(np.int64).sum())) for row in rows.column(3)]
    assert [row[0].as_py() for part in sums for row in part.column(3)] == want
