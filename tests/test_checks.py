"""Request validation on small tables built by the test (ids are made up)."""

import datetime as dt
import os

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from tessera.plans.products import product_job_check, right_matrix_check


def write(folder, name, table):
    pq.write_table(table, os.path.join(folder, f"{name}.parquet"))


@pytest.fixture()
def tables(work):
    folder = os.path.join(work, "tables")
    os.makedirs(folder)
    t0 = dt.datetime(2026, 3, 2)
    ints = pa.list_(pa.int32())
    jobs = [
        (1, "seeded", None, None, 0, 42), (2, "seeded", None, None, 3, None), (3, "seeded", None, None, 3, 7),
        (4, "power", 10, None, 0, None), (5, "power", 99, None, 2, None), (6, "power", 11, None, 2, None),
        (7, "power", 10, None, 2, None), (8, "stream", 20, 30, 0, None), (9, "stream", 98, 30, 2, None),
        (10, "stream", 20, 97, 2, None), (11, "stream", 20, 31, 2, None), (12, "stream", 20, 30, 2, None),
        (13, "table", 10, 30, None, None), (14, "table", 99, 30, None, None), (15, "square", 10, 11, None, None),
        (16, "square", 10, 10, None, None), (17, "file", 40, 30, None, None), (18, "file", 96, 30, None, None),
        (19, "file", 40, 31, None, None), (19, "file", 40, 31, None, None),
    ]
    write(folder, "product_jobs", pa.table({
        "job_id": pa.array([j[0] for j in jobs], pa.int64()), "kind": [j[1] for j in jobs],
        "left_id": pa.array([j[2] for j in jobs], pa.int64()), "right_id": pa.array([j[3] for j in jobs], pa.int64()),
        "n": pa.array([j[4] for j in jobs], pa.int32()), "seed": pa.array([j[5] for j in jobs], pa.int64()),
        "submitted_at": pa.array([t0] * len(jobs), pa.timestamp("us")),
    }))
    # Matrix 10 is a valid 2x2 square, 11 a ragged one; right matrix 30 is valid, 31 has an index twice.
    write(folder, "left_rows", pa.table({
        "matrix_id": pa.array([10, 10, 10, 11, 11], pa.int64()), "row_idx": pa.array([0, 1, 1, 0, 1], pa.int64()),
        "vals": pa.array([[1, 2], [3, 4], [3, 4], [1, 2], [3]], ints),
    }))
    write(folder, "right_matrices", pa.table({
        "matrix_id": pa.array([30, 30, 31, 31], pa.int64()), "row_idx": pa.array([0, 1, 0, 0], pa.int64()),
        "vals": pa.array([[1, 0], [0, 1], [1, 1], [2, 2]], ints),
    }))
    write(folder, "matrix_lines", pa.table({
        "file_id": pa.array([40], pa.int64()), "line_no": pa.array([0], pa.int64()), "line": ["0,1 2"],
    }))
    write(folder, "row_arrivals", pa.table({
        "seq": pa.array([0], pa.int64()), "stream_id": pa.array([20], pa.int64()), "row_idx": pa.array([0], pa.int64()),
        "vals": pa.array([[1, 2]], ints), "sent_at": pa.array([t0], pa.timestamp("us")),
        "arrived_at": pa.array([t0], pa.timestamp("us")),
    }))
    return folder


def test_every_status(spark, tables):
    got = {r["job_id"]: r["status"] for r in product_job_check(spark, tables).collect()}
    assert got == {
        1: "bad_size", 2: "no_seed", 3: "ok", 4: "bad_size", 5: "unknown_left", 6: "invalid_left", 7: "ok",
        8: "bad_size", 9: "unknown_left", 10: "unknown_right", 11: "invalid_right", 12: "ok", 13: "ok",
        14: "unknown_left", 15: "invalid_right", 16: "ok", 17: "ok", 18: "unknown_left", 19: "invalid_right",
    }


def test_right_matrix_reasons(spark, tables):
    got = {r["matrix_id"]: (r["row_count"], r["width"], r["reason"], r["valid"]) for r in right_matrix_check(spark, tables).collect()}
    assert got == {30: (2, 2, "ok", True), 31: (2, 2, "duplicate_index", False)}
