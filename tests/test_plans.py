"""Physical plan properties that matter at scale."""

import os

import numpy as np

from tessera.plans import products, words


def plan_of(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_word_totals_stay_in_the_jvm_with_partial_aggregation(spark, data_root):
    plan = plan_of(words.word_totals(spark, os.path.join(data_root, "sf0.001")))
    assert "Python" not in plan and "ArrowEval" not in plan
    assert plan.count("HashAggregate") >= 2


def test_broadcast_product_does_not_shuffle_the_left_rows(spark, data_root):
    df = products.multiply_broadcast_query(spark, os.path.join(data_root, "sf0.001"))
    plan = plan_of(df)
    assert "MapInArrow" in plan or "PythonMapInArrow" in plan
    left = plan.split("MapInArrow", 1)[1]
    scan_side = [line for line in left.splitlines() if "left_rows" in line]
    assert scan_side
    assert "SortMergeJoin" not in plan


def test_parquet_scans_are_pruned(spark, data_root):
    df = words.word_totals(spark, os.path.join(data_root, "sf0.001"))
    plan = plan_of(df)
    assert "ReadSchema: struct<line:string>" in plan


def test_ranked_rows_are_never_broadcast(spark, data_root):
    df = words.running_count(spark, os.path.join(data_root, "sf0.001"))
    lines = plan_of(df).splitlines()
    assert any("ShuffledHashJoin" in line for line in lines)
    assert any("row_number" in line for line in lines)

    def indent(line):
        return len(line) - len(line.lstrip(" :|+-"))

    for i, line in enumerate(lines):
        if "BroadcastExchange" in line:
            depth = indent(line)
            for below in lines[i + 1 :]:
                if indent(below) <= depth:
                    break
                assert "row_number" not in below
