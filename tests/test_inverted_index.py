"""The word index: lines can be rebuilt from it, and a lookup opens few files."""

import re

from pyspark.sql import functions as F

from tessera.functions.text import word_tokens
from tessera.operators.inverted_index import look_up, postings, read_index, write_index

LINES = ["The cat, the CAT and the dog", "", None, "don't café 3.5", "  ...  ", "a " * 5000, "İstanbul K"]


def test_lines_are_rebuilt_from_the_index(spark, work):
    lines = spark.createDataFrame([(1, n, line) for n, line in enumerate(LINES)], "file_id long, line_no long, line string")
    found = postings(lines, ["file_id", "line_no"])
    rebuilt = {}
    for r in found.collect():
        assert r.positions == sorted(r.positions)
        for at in r.positions:
            assert rebuilt.setdefault(r.line_no, {}).setdefault(at, r.word) == r.word
    tokens = {r.line_no: r.tokens for r in lines.select("line_no", word_tokens(F.col("line")).alias("tokens")).collect()}
    assert {n: [own[at] for at in range(len(own))] for n, own in rebuilt.items()} == {n: own for n, own in tokens.items() if own}
    assert found.groupBy("line_no", "word").count().where("count > 1").count() == 0


def files_read(found, index):
    """Files of the only folder that the scan of a lookup is left with."""
    plan = found._jdf.queryExecution().executedPlan().toString()
    folder = re.search(r"PartitionFilters: \[isnotnull\(folder#\d+\), \(folder#\d+ = (\d+)\)\]", plan).group(1)
    return sum(f"/folder={folder}/" in path for path in index.inputFiles())


def test_a_lookup_opens_few_files_and_the_newest_version(spark, work):
    lines = spark.range(3000).selectExpr("1L as file_id", "id as line_no", "concat('common word', id % 500) as line")
    assert write_index(postings(lines.limit(5), ["file_id", "line_no"]), f"{work}/index") == 0
    assert write_index(postings(lines, ["file_id", "line_no"]), f"{work}/index") == 1
    index = read_index(spark, f"{work}/index")
    found = look_up(index, "Word7")
    assert sorted(r.line_no for r in found.collect()) == [7 + 500 * n for n in range(6)]
    assert files_read(found, index) <= 3 < 60 < len(index.inputFiles())
    assert look_up(index, "common").count() == 3000 and look_up(index, "none").count() == 0
