from pyspark.sql import functions as F

from tessera.llm.tables import repeated


def test_rows_are_repeated_where_they_lie(spark):
    # Numbers as Spark gives them: a high part for each partition, and some on the edges of a bitmap.
    numbers = [0, 1, 7, 8, 9, 32767, 32768, 32769, 65536, *(2**33 * part + n for part in (1, 2, 700) for n in range(20))]
    copies = {n: turn % 4 for turn, n in enumerate(numbers) if turn % 5}
    docs = spark.createDataFrame([(n, f"text {n}") for n in numbers], "n long, text string")
    wanted = spark.createDataFrame(list(copies.items()), "row long, copies int")
    # Without room for any table in memory by Spark's own estimate, texts would be shuffled.
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        found = repeated(docs.select(F.struct(F.col("n").alias("row")).alias("key"), "text"), "key.row", wanted)
        plan = found._jdf.queryExecution().executedPlan().toString()
        rows = sorted(tuple(r) for r in found.select("key.row", "text").collect())
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    assert rows == sorted((n, f"text {n}") for n, turns in copies.items() for _ in range(turns))
    assert "SortMergeJoin" not in plan and "BroadcastHashJoin" in plan
