"""Importing folders of indexed text, the report of daily words, and the check of written products."""

import os
from collections import Counter

import pytest
from pyspark.sql import functions as F

from tessera.operators.verify import faulty_rows
from tessera.plans import products
from tessera.streaming import jobs


def put(folder, name, lines):
    os.makedirs(folder, exist_ok=True)
    with open(f"{folder}/{name}", "w", encoding="utf-8", newline="") as file:
        file.write("".join(f"{line}\n" for line in lines))


def test_import_as_a_batch_and_as_a_stream(spark, work):
    # Made-up lines, some of them broken.
    put(f"{work}/in/file_id=7", "part-0", ["+1,1 2 3", "0,5 6", "1,9", "x,1 2", "", "007,3 4,5"])
    put(f"{work}/in/file_id=7", "part-1", ["1,-7 8", "7,1  2", "-3,2147483647 0"])
    put(f"{work}/in/file_id=8", "part-0", ["1,4 4"])
    requests = spark.createDataFrame([(70, 7, 2), (71, 7, 1), (90, 9, 2)], "job_id long, left_id long, k long")
    want = {(70, 0): [5, 6], (70, 1): [-7, 8], (70, 7): [3, 4], (70, -3): [2147483647, 0], (71, 0): [5], (71, 1): [-7], (71, 7): [1], (71, -3): [2147483647]}
    batch = jobs.import_matrices(spark, f"{work}/in", requests, f"{work}/batch")
    stream = jobs.import_matrix_stream(spark, f"{work}/in", requests, f"{work}/stream")
    for found in (batch, stream):
        rows = found.collect()
        assert {(r.job_id, r.row_idx): r.vals for r in rows} == want and len(rows) == len(want)
    for path in (f"{work}/batch/quarantine", f"{work}/stream/quarantine/batch=*"):
        bad = Counter((r.job_id, r.line) for r in spark.read.parquet(path).collect())
        assert bad == Counter([(70, "1,9"), (70, "x,1 2"), (70, ""), (70, "7,1  2"), (71, "x,1 2"), (71, "")])
    # A later file corrects a row; earlier files are not read again.
    put(f"{work}/in/file_id=7", "part-2", ["0,0 0"])
    again = jobs.import_matrix_stream(spark, f"{work}/in", requests, f"{work}/stream").collect()
    assert {(r.job_id, r.row_idx): r.vals for r in again} == want | {(70, 0): [0, 0], (71, 0): [0]}


def test_daily_words_over_batches_and_restarts(spark, work):
    put(f"{work}/in/day=2026-03-02", "a", ["b a", "a B c", "..."])
    put(f"{work}/in/day=2026-03-03", "a", ["", "..."])
    first = jobs.daily_top_words(spark, f"{work}/in", f"{work}/out", top=2)
    assert [(str(r.day), r["rank"], r.word, r.cnt) for r in first.orderBy("day", "rank").collect()] == [("2026-03-02", 1, "a", 2), ("2026-03-02", 2, "b", 2)]
    put(f"{work}/in/day=2026-03-02", "b", ["c c c"])
    put(f"{work}/in/day=2026-03-04", "a", ["z"])
    for _ in range(2):
        later = jobs.daily_top_words(spark, f"{work}/in", f"{work}/out", top=2)
        assert [(str(r.day), r["rank"], r.word, r.cnt) for r in later.orderBy("day", "rank").collect()] == [
            ("2026-03-02", 1, "c", 4), ("2026-03-02", 2, "a", 2), ("2026-03-04", 1, "z", 1)
        ]


@pytest.mark.parametrize("column,change", [(0, 1), (3, 2**31), (5, -(2**20))])
def test_one_changed_cell_is_found(spark, column, change):
    request = spark.createDataFrame([(1, 6, 42), (2, 4, -1)], "job_id long, n long, seed long")
    a, b, _ = products._seeded_operands(request)
    b = b.select("job_id", "row_idx", "vals")
    right = products.seeded_product(products.random_matrix_rows(request)).collect()
    rows = [(r.job_id, r.row_idx, list(r.vals)) for r in right]
    changed = next(r for r in rows if r[:2] == (1, 2))
    changed[2][column] = (changed[2][column] + change + 2**31) % 2**32 - 2**31
    written = [r for r in rows if r[:2] != (2, 3)] + [(2, 9, [0] * 4)]
    found = faulty_rows(a, b, spark.createDataFrame(written, "job_id long, row_idx long, vals array<int>"), "job_id").collect()
    assert sorted(map(tuple, found)) == [(1, 2, "wrong"), (2, 3, "missing")]


def lines_of(spark, path):
    names = sorted(n for n in os.listdir(path) if n.startswith("part-"))
    return [line for name in names for line in open(f"{path}/{name}").read().splitlines()]


def test_seeded_jobs_by_size_and_seed(spark, work):
    products.write_seeded_product(spark, 2, 42, f"{work}/two")
    assert lines_of(spark, f"{work}/two") == ["-1550866930 1751397397", "-1930068387 2103092071"]
    products.write_seeded_product(spark, 80, 42, f"{work}/eighty", single_file=True)
    rows = [list(map(int, line.split(" "))) for line in lines_of(spark, f"{work}/eighty")]
    assert (len(rows), rows[0][0], rows[79][79]) == (80, -468184749, 424892805)
    products.write_seeded_inputs(spark, 2, 42, f"{work}/inputs")
    assert sorted(lines_of(spark, f"{work}/inputs/A")) == ["0,-1170105035 -1360544799", "1,1325939940 1190043011"]
    streamed = products.stream_seeded_product(spark, 20, 42, f"{work}/stream").orderBy("row_idx").collect()
    assert (streamed[0].line.split(" ")[0], streamed[19].line.split(" ")[19]) == ("1308817789", "-1654751905")
    blocks = spark.read.text(f"{work}/stream/out/blocks/batch=*").where(F.col("value") != "").count()
    assert blocks == 20
