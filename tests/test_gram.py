"""Gram matrices, shared groups and the exact kernel against plain versions."""

import itertools
import random
from collections import Counter

import numpy as np
import pytest

from tessera.functions.kernels import product32
from tessera.operators.gram import gram_matrices

EXTREMES = [-(2**31), 2**31 - 1, -1, 0, 1, 65535, 65536, -65536]


def test_kernel_is_exact_on_extreme_values():
    rng = np.random.default_rng(1)
    for shape in [(3, 5, 4), (1, 1, 1), (2, 3000, 2), (4, 0, 3)]:
        a, b = rng.choice(EXTREMES, shape[:2]), rng.choice(EXTREMES, shape[1:])
        assert (product32(a, b) == (a @ b) % 2**32).all()
    most = np.full((1, 1 << 21), -1)
    assert product32(most, most.T)[0, 0] == 1 << 21


@pytest.mark.parametrize("partitions,held", [(1, 4), (7, 4), (7, 1 << 22)])
def test_gram_does_not_depend_on_partitioning(spark, partitions, held):
    rng = random.Random(2)
    rows = [(m, [rng.choice(EXTREMES + [rng.randrange(-99, 99)]) for _ in range(width)]) for m, width in [(1, 3)] * 20 + [(2, 5)] * 4 + [(2, 6)] * 4 + [(3, 1), (1, 9)]]
    rows += rows[:3] + [(4, [])]
    want = {}
    for m, width in ((1, 3), (2, 6), (3, 1)):
        own = np.array([v for n, v in rows if n == m and len(v) == width], np.int64)
        for i, line in enumerate((own.T @ own) % 2**32):
            want[m, i] = [int(x) - 2**32 if x >= 2**31 else int(x) for x in line]
    matrix = spark.createDataFrame(rows, "matrix_id long, vals array<int>").repartition(partitions)
    assert {(r.matrix_id, r.row_idx): r.vals for r in gram_matrices(matrix, held).collect()} == want
