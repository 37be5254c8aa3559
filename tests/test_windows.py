import random

from pyspark.sql import Window
from pyspark.sql import functions as F

from tessera.functions.text import dense_block
from tessera.operators.ordinal import add_quantile_bucket, with_ordinal
from tessera.operators.windows import assemble_windows, count_windows, open_window_rows, window_gaps

SCHEMA = "job_id bigint, seq bigint, row_idx bigint, vals array<int>"


def arrivals(spark, items, job=1):
    return spark.createDataFrame([(job, s, i, v) for s, (i, v) in enumerate(items)], SCHEMA)


def blocks(spark, items, n=2, k=2):
    rows = arrivals(spark, items)
    win = count_windows(rows, F.lit(n), ["job_id"], "seq")
    mats = assemble_windows(win, F.lit(n), F.lit(k), ["job_id"], "seq")
    return [r["b"] for r in mats.orderBy("window_id").select(dense_block(F.col("matrix")).alias("b")).collect()]


def test_out_of_order(spark):
    assert blocks(spark, [(1, [3, 4]), (0, [1, 2])]) == ["1 2\n3 4\n"]


def test_duplicate_and_gap(spark):
    assert blocks(spark, [(0, [1, 2]), (0, [3, 4])]) == ["3 4\nnull null\n"]


def test_incomplete_gives_nothing(spark):
    assert blocks(spark, [(0, [1, 2])]) == []


def test_two_windows_and_tail(spark):
    items = [(1, [3, 4]), (0, [1, 2]), (0, [5, 6]), (1, [7, 8]), (0, [9, 9])]
    assert blocks(spark, items) == ["1 2\n3 4\n", "5 6\n7 8\n"]
    rest = open_window_rows(arrivals(spark, items), F.lit(2), ["job_id"], "seq").collect()
    assert [(r["seq"], r["row_idx"]) for r in rest] == [(4, 0)]


def test_gaps_and_replaced(spark):
    rows = arrivals(spark, [(0, [1, 2]), (0, [3, 4]), (1, [5, 6]), (0, [7, 8])], job=1)
    win = count_windows(rows, F.lit(2), ["job_id"], "seq")
    got = sorted((r["window_id"], list(r["missing"]), r["replaced"]) for r in window_gaps(win, F.lit(2), ["job_id"]).collect())
    assert got == [(0, [1], 1), (1, [], 0)]


def test_ordinal_matches_row_number_with_a_hot_key(spark):
    rng = random.Random(5)
    rows = [(0 if rng.random() < 0.4 else rng.randint(1, 30), rng.randint(0, 10**12)) for _ in range(4000)]
    df = spark.createDataFrame(rows, "key bigint, o bigint").dropDuplicates(["o"])
    b = add_quantile_bucket(df, "o", "_b", rows_per_bucket=300)
    got = with_ordinal(b, ["key"], ["o"], ["_b"], ordinal="r", total="t")
    want = df.withColumn("r", F.row_number().over(Window.partitionBy("key").orderBy("o")) - 1)
    g = {(r["key"], r["o"]): r["r"] for r in got.collect()}
    w = {(r["key"], r["o"]): r["r"] for r in want.collect()}
    assert g == w


def test_rows_are_shuffled_once_to_rank_them_and_once_to_gather_them(spark, work):
    arrivals(spark, [(n % 3, [n, n]) for n in range(50)]).write.parquet(f"{work}/rows")
    win = count_windows(spark.read.parquet(f"{work}/rows"), F.lit(3), ["job_id"], "seq")
    plan = assemble_windows(win, F.lit(3), F.lit(2), ["job_id"], "seq")._jdf.queryExecution().executedPlan().toString()
    # All other exchanges carry counts, which have no values.
    lines = plan.splitlines()
    assert "NestedLoop" not in plan and "CartesianProduct" not in plan
    below = lines[next(n for n, line in enumerate(lines) if "Join" in line) :]
    ranked = below[: next(n for n, line in enumerate(below) if "FileScan" in line)]
    assert sum("Exchange hashpartitioning" in line for line in ranked) == 1
