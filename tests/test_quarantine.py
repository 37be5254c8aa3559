import pytest

from tessera.plans import products
from tessera.session import broadcast_limit_bytes
from tessera.sources.text import read_lines

SCHEMA = "matrix_id long, row_idx long, vals array<int>"
BAD = [(1, None, [1, 2]), (1, 2, None), (2, 0, [None, 1])]


@pytest.mark.parametrize("good", [[], [(1, 0, [1, 2]), (1, 1, [3, 4])]])
@pytest.mark.parametrize("job", [products.matrix_from_table, products.write_indexed_query, products.write_dense_query])
def test_used_and_quarantined_rows_are_the_input(spark, work, good, job):
    spark.createDataFrame(good + BAD, SCHEMA).write.parquet(f"{work}/left_rows.parquet")
    assert job(spark, work, out=f"{work}/out").count() == len(good)
    assert spark.read.parquet(f"{work}/out/quarantine").count() == len(BAD)


def test_carriage_returns_stay_in_lines(spark, tmp_path):
    (tmp_path / "a.txt").write_bytes(b"x\r\ny\rz\n\r\n")
    assert sorted(r.value for r in read_lines(spark, str(tmp_path)).collect()) == ["\r", "x\r", "y\rz"]


@pytest.mark.parametrize("threshold, limit", [("1MB", 4 << 20), ("10m", 40 << 20), ("1048576", 4 << 20), ("-1", 0)])
def test_broadcast_threshold_is_read_as_spark_reads_it(spark, threshold, limit):
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    try:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", threshold)
        assert broadcast_limit_bytes(spark) == limit
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
