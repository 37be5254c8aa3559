"""Streaming products give the same rows whatever may be broadcast, and a restart repeats nothing."""

import os

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from reference import matmul, seeded_pair
from tessera.sources.generate import random_matrix_rows
from tessera.streaming import jobs

LIMIT = "spark.sql.autoBroadcastJoinThreshold"
B = [[1, 2, 3], [3, -4, 2**31 - 1]]


@pytest.fixture(params=[None, "-1", "1MB"])
def limited(spark, request):
    before = spark.conf.get(LIMIT)
    if request.param:
        spark.conf.set(LIMIT, request.param)
    yield spark
    spark.conf.set(LIMIT, before)


def _inputs(spark):
    operands = spark.createDataFrame([(5, i, row, 2, 3) for i, row in enumerate(B)], "right_id bigint, row_idx bigint, vals array<int>, k bigint, c int")
    request = spark.createDataFrame([(1, 77, 5, 2, 2, 3)], "job_id bigint, left_id bigint, right_id bigint, n bigint, k bigint, c int")
    return request, operands


def _arrivals(folder, rows):
    os.makedirs(folder)
    seq, idx, vals = zip(*rows)
    table = {"seq": pa.array(seq, pa.int64()), "stream_id": pa.array([77] * len(rows), pa.int64()), "row_idx": pa.array(idx, pa.int64()), "vals": pa.array(vals, pa.list_(pa.int32()))}
    stamps = {name: pa.array([None] * len(rows), pa.timestamp("us", tz="UTC")) for name in ("sent_at", "arrived_at")}
    pq.write_table(pa.table(table | stamps), f"{folder}/a.parquet")


def test_arrivals(limited, work):
    rows = [(0, 1, [2**31 - 1, 5]), (1, 1, [1, 2]), (2, 0, [7, 8]), (3, 1, [0, 1]), (4, 0, [None, 1])]
    _arrivals(f"{work}/in", rows)
    request, operands = _inputs(limited)
    products = jobs.multiply_stream(limited, f"{work}/in", request, operands, f"{work}/rows").collect()
    assert sorted((r.seq, r.row_idx, r.vals) for r in products) == [(s, i, matmul([v], B)[0]) for s, i, v in rows[:4]]

    lines = jobs.stream_product_job(limited, f"{work}/in", request, operands, f"{work}/windows").collect()
    # The first window has index 1 twice and index 0 never.
    want = [(0, 0, [None] * 3), (0, 1, matmul([[1, 2]], B)[0]), (1, 0, matmul([[7, 8]], B)[0]), (1, 1, matmul([[0, 1]], B)[0])]
    texts = [(w, i, " ".join("null" if v is None else str(v) for v in row)) for w, i, row in want]
    assert sorted((r.window_id, r.row_idx, r.line) for r in lines) == texts


def test_indexed_lines(limited, work):
    os.makedirs(f"{work}/in")
    lines = {"file_id": pa.array([77, 77], pa.int64()), "line_no": pa.array([0, 1], pa.int64()), "line": ["4,1 2", "9,-3 4"]}
    pq.write_table(pa.table(lines), f"{work}/in/a.parquet")
    request, operands = _inputs(limited)
    found = jobs.file_product_job(limited, f"{work}/in", request, operands, f"{work}/job").collect()
    want = [(i, f"{i}," + " ".join(map(str, matmul([v], B)[0]))) for i, v in ((4, [1, 2]), (9, [-3, 4]))]
    assert sorted((r.row_idx, r.line) for r in found) == want


def test_seeded_job_twice(limited, work):
    request = limited.createDataFrame([(1, 3, 42)], "job_id bigint, n bigint, seed bigint")
    rows = random_matrix_rows(request, 2)
    a, b = (rows.where(F.col("side") == side).select("job_id", "row_idx", "vals") for side in "AB")
    b = b.withColumn("k", F.size("vals")).withColumn("c", F.size("vals"))
    want = [(i, " ".join(map(str, row))) for i, row in enumerate(matmul(*seeded_pair(3, 42)))]
    for _ in range(2):
        lines = jobs.streaming_product_job(limited, a, b, request, f"{work}/job").collect()
        assert sorted((r.row_idx, r.line) for r in lines) == want
