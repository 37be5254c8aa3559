import os
from pathlib import Path

import pyarrow as pa
from pyspark.sql import functions as F

from tessera.sinks.text import _printed, write_dense, write_indexed
from tessera.sources.indexed import parse_indexed
from tessera.sources.text import files_per_batch, read_lines
from tessera.streaming.jobs import running_count_stream
from tessera.streaming.upsert import complete_versions


def test_indexed_round_trip(spark, work):
    rows = [(1, 5, [1, -2, 3]), (1, 5, [1, -2, 3]), (1, 2**33, [-(2**31), 2**31 - 1, 0]), (2, 0, [7])]
    df = spark.createDataFrame(rows, "matrix_id bigint, row_idx bigint, vals array<int>")
    path = os.path.join(work, "idx")
    write_indexed(df, path, "matrix_id")
    back = spark.read.text(path).select(F.col("matrix_id").cast("bigint"), F.col("value").alias("line"))
    lines = back.withColumn("file_id", F.col("matrix_id")).withColumn("line_no", F.monotonically_increasing_id())
    jobs = spark.createDataFrame([(1, 1, 3), (2, 2, 1)], "job_id bigint, left_id bigint, k bigint")
    parsed = parse_indexed(lines, jobs).collect()
    assert all(r["reason"] is None for r in parsed)
    assert sorted((r["file_id"], r["row_idx"], list(r["vals"])) for r in parsed) == sorted(rows)


def test_dense_text_keeps_row_order_across_part_files(spark, work):
    rows = [(1, i, [i, -i]) for i in range(200, 0, -1)] + [(2, 3, [9, 9])]
    df = spark.createDataFrame(rows, "matrix_id bigint, row_idx bigint, vals array<int>")
    path = os.path.join(work, "dense")
    write_dense(df.repartition(5), path, "matrix_id", partitions=6)
    files = sorted(os.listdir(os.path.join(path, "matrix_id=1")))
    parts = [f for f in files if f.startswith("part-")]
    assert len(parts) > 1
    text = "".join(open(os.path.join(path, "matrix_id=1", f)).read() for f in parts)
    assert text == "".join(f"{i} {-i}\n" for i in range(1, 201))
    write_dense(df, path, "matrix_id", single_file=True)
    assert len([f for f in os.listdir(os.path.join(path, "matrix_id=1")) if f.startswith("part-")]) == 1


def test_line_positions_span_file_splits(spark, work):
    path = os.path.join(work, "big")
    os.makedirs(path)
    lines = [f"line {i} " + "x" * (i % 17) for i in range(20000)]
    with open(os.path.join(path, "a.txt"), "w") as f:
        f.write("".join(line + "\n" for line in lines))
    old = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "65536")
    try:
        got = read_lines(spark, path).collect()
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", old)
    assert sorted((r["pos"], r["value"]) for r in got) == list(enumerate(lines))


def test_backlog_of_many_files_takes_few_batches(spark, work):
    for n in range(40):
        folder = Path(work, f"in/file_id={n}")
        folder.mkdir(parents=True)
        (folder / "part-0.txt").write_text("a b a\n")
    source = f"{work}/in"
    assert files_per_batch(spark, source) == 16
    files = files_per_batch(spark, source, least=2, batches=4)
    assert files == 10
    counts = running_count_stream(spark, source, f"{work}/job", files).groupBy("word").agg(F.count("*"), F.max("cnt"))
    assert sorted(map(tuple, counts.collect())) == [("a", 80, 80), ("b", 40, 40)]
    assert len(complete_versions(spark, f"{work}/job/counts")) == 4


def test_records_are_printed_in_blocks(capsys):
    batches = [pa.RecordBatch.from_pydict({"record": ["(a,1)", "(b,1)"]}), pa.RecordBatch.from_pydict({"record": ["(a,2)"]})]
    assert [batch.num_rows for batch in _printed(iter(batches))] == [0, 0]
    assert capsys.readouterr().out == "(a,1)\n(b,1)\n(a,2)\n"
