import datetime as dt
import os
import time

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import functions as F

from reference import matmul
from tessera.functions.text import dense_block
from tessera.streaming import jobs

_clock = [time.time() - 100_000]


def _touch(path):
    _clock[0] += 10
    os.utime(path, (_clock[0], _clock[0]))


def add_text(folder, name, lines):
    os.makedirs(folder, exist_ok=True)
    path = os.path.join(folder, name)
    with open(path, "w", encoding="utf-8") as f:
        f.write("".join(line + "\n" for line in lines))
    _touch(path)


def add_arrivals(folder, name, rows):
    """rows: (seq, stream_id, row_idx, vals)."""
    os.makedirs(folder, exist_ok=True)
    t0 = dt.datetime(2026, 3, 2)
    table = pa.table(
        {
            "seq": pa.array([r[0] for r in rows], pa.int64()),
            "stream_id": pa.array([r[1] for r in rows], pa.int64()),
            "row_idx": pa.array([r[2] for r in rows], pa.int64()),
            "vals": pa.array([r[3] for r in rows], pa.list_(pa.int32())),
            "sent_at": pa.array([t0] * len(rows), pa.timestamp("us")),
            "arrived_at": pa.array([t0 + dt.timedelta(seconds=r[0]) for r in rows], pa.timestamp("us")),
        }
    )
    path = os.path.join(folder, name)
    pq.write_table(table, path)
    _touch(path)


def test_running_counts_per_occurrence_across_batches_and_restart(spark, work):
    src = os.path.join(work, "in")
    add_text(src, "f1.txt", ["a a b"])
    add_text(src, "f2.txt", ["a"])
    state = os.path.join(work, "job")
    got = sorted(tuple(r) for r in jobs.running_count_stream(spark, src, state).collect())
    assert got == [("a", 1), ("a", 2), ("a", 3), ("b", 1)]
    add_text(src, "f3.txt", ["B, a!"])
    got = sorted(tuple(r) for r in jobs.running_count_stream(spark, src, state).collect())
    assert got == [("a", 1), ("a", 2), ("a", 3), ("a", 4), ("b", 1), ("b", 2)]


def test_word_count_job_records(spark, work):
    src = os.path.join(work, "in")
    add_text(src, "f1.txt", ["x y x", "", "--!"])
    got = sorted(r["record"] for r in jobs.word_count_job(spark, src, os.path.join(work, "job"), console=False).collect())
    assert got == ["(x,1)", "(x,2)", "(y,1)"]


def test_word_totals_upsert_never_double_counts(spark, work):
    src = os.path.join(work, "in")
    add_text(src, "f1.txt", ["a a b"])
    add_text(src, "f2.txt", ["a"])
    state = os.path.join(work, "job")
    assert dict(tuple(r) for r in jobs.word_totals_upsert_stream(spark, src, state).collect()) == {"a": 3, "b": 1}
    add_text(src, "f3.txt", ["b a"])
    assert dict(tuple(r) for r in jobs.word_totals_upsert_stream(spark, src, state).collect()) == {"a": 4, "b": 2}


def test_text_sink_loses_and_repeats_nothing(spark, work):
    src = os.path.join(work, "in")
    add_text(src, "f1.txt", ["one", "", "  two\t", "one"])
    state = os.path.join(work, "job")
    got = sorted(r["value"] for r in jobs.write_text_stream(spark, src, state, writers=2, max_records_per_file=1).collect())
    assert got == sorted(["one", "", "  two\t", "one"])
    add_text(src, "f2.txt", ["three"])
    got = sorted(r["value"] for r in jobs.write_text_stream(spark, src, state, writers=2, max_records_per_file=1).collect())
    assert got == sorted(["one", "", "  two\t", "one", "three"])


def test_read_text_lines_positions(spark, work):
    src = os.path.join(work, "in")
    add_text(src, "f1.txt", ["a", "", " b "])
    add_text(src, "f2.txt", ["c"])
    got = sorted((os.path.basename(r["file"]), r["pos"], r["value"]) for r in jobs.read_text_lines_stream(spark, src, os.path.join(work, "job")).collect())
    assert got == [("f1.txt", 0, "a"), ("f1.txt", 1, ""), ("f1.txt", 2, " b "), ("f2.txt", 0, "c")]


def _stream_job(spark, n=2, k=2, c=2):
    req = spark.createDataFrame([(1, 77, 5, n, k, c)], "job_id bigint, left_id bigint, right_id bigint, n bigint, k bigint, c int")
    return req


def test_assemble_stream_carries_windows_across_batches_and_restart(spark, work):
    src = os.path.join(work, "in")
    add_arrivals(src, "b1.parquet", [(0, 77, 1, [3, 4]), (1, 77, 0, [1, 2]), (2, 77, 0, [5, 6])])
    add_arrivals(src, "b2.parquet", [(3, 77, 1, [7, 8]), (4, 77, 0, [9, 9]), (5, 77, 5, [1, 1]), (6, 77, 1, [1])])
    state = os.path.join(work, "job")

    def blocks():
        out = jobs.assemble_stream(spark, src, _stream_job(spark), state)
        return [r["b"] for r in out.orderBy("window_id").select(dense_block(F.col("matrix")).alias("b")).collect()]

    assert blocks() == ["1 2\n3 4\n", "5 6\n7 8\n"]
    add_arrivals(src, "b3.parquet", [(7, 77, 1, [8, 8])])
    assert blocks() == ["1 2\n3 4\n", "5 6\n7 8\n", "9 9\n8 8\n"]


def test_stream_products_and_multiply_stream(spark, work):
    b = [[1, 2], [3, -4]]
    operands = spark.createDataFrame([(5, i, row, 2, 2) for i, row in enumerate(b)], "right_id bigint, row_idx bigint, vals array<int>, k bigint, c int")
    src = os.path.join(work, "in")
    rows = [(0, 77, 1, [2**31 - 1, 5]), (1, 77, 0, [1, 2]), (2, 77, 3, [1, 1]), (3, 77, 0, [None, 1])]
    add_arrivals(src, "b1.parquet", rows)
    prods = jobs.multiply_stream(spark, src, _stream_job(spark), operands, os.path.join(work, "m"))
    got = sorted((r["seq"], r["row_idx"], list(r["vals"])) for r in prods.collect())
    want = sorted((s, i, matmul([v], b)[0]) for s, _, i, v in rows if None not in v)
    assert got == want
    lines = jobs.stream_product_job(spark, src, _stream_job(spark), operands, os.path.join(work, "p"))
    got = sorted((r["window_id"], r["row_idx"], r["line"]) for r in lines.collect())
    c0 = matmul([[1, 2]], b)[0]
    c1 = matmul([[2**31 - 1, 5]], b)[0]
    assert got == [(0, 0, " ".join(map(str, c0))), (0, 1, " ".join(map(str, c1)))]


def test_current_rows_upsert_keeps_latest(spark, work):
    src = os.path.join(work, "in")
    add_arrivals(src, "b1.parquet", [(0, 1, 0, [1]), (1, 1, 1, [2]), (2, 2, 0, [3])])
    add_arrivals(src, "b2.parquet", [(3, 1, 0, [4, None]), (4, 1, None, [9]), (5, 2, 1, None)])
    got = sorted((r["stream_id"], r["row_idx"], r["seq"], list(r["vals"])) for r in jobs.current_rows_upsert(spark, src, os.path.join(work, "job")).collect())
    assert got == [(1, 0, 3, [4, None]), (1, 1, 1, [2]), (2, 0, 2, [3])]


def test_file_product_job_quarantine(spark, work):
    src = os.path.join(work, "in")
    os.makedirs(src)
    lines = pa.table({
        "file_id": pa.array([9, 9, 9], pa.int64()),
        "line_no": pa.array([0, 1, 2], pa.int64()),
        "line": pa.array(["0,1 2", "1,x 2", "+2,3 4 5"], pa.string()),
    })
    pq.write_table(lines, os.path.join(src, "l.parquet"))
    operands = spark.createDataFrame([(5, 0, [1, 0], 2, 2), (5, 1, [0, 1], 2, 2)], "right_id bigint, row_idx bigint, vals array<int>, k bigint, c int")
    req = spark.createDataFrame([(3, 9, 5, 2, 2)], "job_id bigint, left_id bigint, right_id bigint, k bigint, c int")
    out = jobs.file_product_job(spark, src, req, operands, os.path.join(work, "job"), writers=2)
    assert sorted((r["line_no"], r["line"]) for r in out.collect()) == [(0, "0,1 2"), (2, "2,3 4")]
    bad = spark.read.parquet(os.path.join(work, "job", "out", "quarantine")).collect()
    assert [(r["line_no"], r["reason"]) for r in bad] == [(1, "bad_value")]


def test_occurrence_runs_are_chunked(spark):
    from tessera.streaming.counts import occurrence_counts

    counts = spark.createDataFrame([("a", 10), ("b", 1)], "word string, m bigint")
    prior = spark.createDataFrame([("a", 5)], "word string, cnt bigint")
    got = sorted(tuple(r) for r in occurrence_counts(prior, counts, run_length=3).collect())
    assert got == [("a", c) for c in range(6, 16)] + [("b", 1)]


def test_merge_on_read_compaction(spark, work):
    from tessera.streaming.upsert import MergeOnReadTable

    table = MergeOnReadTable(spark, os.path.join(work, "t"), ["word"], "sum", ["cnt"], compact_every=2)
    batches = [[("a", 1), ("b", 2)], [("a", 3)], [("c", 1), ("a", 1)], [("b", 5)], [("d", 1)]]
    for i, rows in enumerate(batches):
        table.merge(spark.createDataFrame(rows, "word string, cnt bigint"), i)
    table.merge(spark.createDataFrame(batches[3], "word string, cnt bigint"), 3)
    assert dict(tuple(r) for r in table.read().collect()) == {"a": 5, "b": 7, "c": 1, "d": 1}
    assert sorted(os.listdir(os.path.join(work, "t", "snapshots"))) == ["batch=1", "batch=3"]


def test_file_product_job_strict_mode_fails(spark, work):
    src = os.path.join(work, "in")
    os.makedirs(src)
    lines = pa.table({
        "file_id": pa.array([9, 9], pa.int64()),
        "line_no": pa.array([0, 1], pa.int64()),
        "line": pa.array(["0,1 2", "1,1"], pa.string()),
    })
    pq.write_table(lines, os.path.join(src, "l.parquet"))
    operands = spark.createDataFrame([(5, 0, [1, 0], 2, 2), (5, 1, [0, 1], 2, 2)], "right_id bigint, row_idx bigint, vals array<int>, k bigint, c int")
    req = spark.createDataFrame([(3, 9, 5, 2, 2)], "job_id bigint, left_id bigint, right_id bigint, k bigint, c int")
    import pytest

    with pytest.raises(Exception, match="too_few_values"):
        jobs.file_product_job(spark, src, req, operands, os.path.join(work, "job"), strict=True)


def test_seeded_streaming_job_equals_brute_force(spark, work):
    a_n, seed = 5, 42
    from reference import seeded_pair
    from tessera.sources.generate import random_matrix_rows

    req = spark.createDataFrame([(1, a_n, seed)], "job_id bigint, n bigint, seed bigint")
    rows = random_matrix_rows(req, 2)
    a = rows.where(F.col("side") == "A").select("job_id", "row_idx", "vals")
    b = rows.where(F.col("side") == "B").select("job_id", "row_idx", "vals").withColumn("k", F.size("vals")).withColumn("c", F.size("vals"))
    out = jobs.streaming_product_job(spark, a, b, req.select("job_id", "n"), os.path.join(work, "job"))
    ma, mb = seeded_pair(a_n, seed)
    want = [(i, " ".join(map(str, row))) for i, row in enumerate(matmul(ma, mb))]
    assert sorted((r["row_idx"], r["line"]) for r in out.collect()) == want
    blocks = spark.read.text(os.path.join(work, "job", "out", "blocks")).collect()
    assert [r["value"] for r in blocks] == [line for _, line in want] + [""]
