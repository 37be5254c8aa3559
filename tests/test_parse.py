import pytest
from pyspark.sql import functions as F

from tessera.sources.indexed import parse_indexed

CASES = [
    ("0,1 -2", (0, [1, -2], None)),
    ("0,+1 02", (0, [1, 2], None)),
    ("0,1 2 junk", (0, [1, 2], None)),
    ("0,1 2,junk", (0, [1, 2], None)),
    ("0,1 2 ", (0, [1, 2], None)),
    ("0,1", (None, None, "too_few_values")),
    ("1 2", (None, None, "no_comma")),
    ("", (None, None, "no_comma")),
    ("0, 1 2", (None, None, "empty_token")),
    ("0,1  2", (None, None, "empty_token")),
    ("0,1.0 2", (None, None, "bad_value")),
    ("0,2147483648 2", (None, None, "bad_value")),
    ("0,-2147483648 2147483647", (0, [-2147483648, 2147483647], None)),
    ("x,1 2", (None, None, "bad_index")),
    ("99999999999999999999,1 2", (None, None, "bad_index")),
    ("+007,1 2", (7, [1, 2], None)),
    ("0,1\t2", (None, None, "too_few_values")),
    ("0,١ 2", (None, None, "bad_value")),
]


@pytest.mark.parametrize("strict", [False])
def test_indexed_line_rules(spark, strict):
    lines = spark.createDataFrame(
        [(7, i, line) for i, (line, _) in enumerate(CASES)], "file_id bigint, line_no bigint, line string"
    )
    jobs = spark.createDataFrame([(1, 7, 2)], "job_id bigint, left_id bigint, k bigint")
    got = {r["line_no"]: (r["row_idx"], r["vals"], r["reason"]) for r in parse_indexed(lines, jobs, strict).collect()}
    for i, (line, want) in enumerate(CASES):
        row_idx, vals, reason = got[i]
        assert (row_idx, list(vals) if vals is not None else None, reason) == want, line


def test_strict_mode_fails_on_bad_line(spark):
    lines = spark.createDataFrame([(7, 0, "0,1 2"), (7, 1, "0,1")], "file_id bigint, line_no bigint, line string")
    jobs = spark.createDataFrame([(1, 7, 2)], "job_id bigint, left_id bigint, k bigint")
    with pytest.raises(Exception, match="too_few_values"):
        parse_indexed(lines, jobs, strict=True).collect()
    ok = parse_indexed(lines.where(F.col("line_no") == 0), jobs, strict=True).collect()
    assert [list(r["vals"]) for r in ok] == [[1, 2]]
