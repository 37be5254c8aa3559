import hashlib

import pytest
from pyspark.sql import functions as F

from tessera.llm.warc import parsed, read_archive, write_archive

PAGE = "<p>é</p>" * 20


def test_round_trip(spark, work):
    rows = [(3, "http://a/", PAGE), (1, "http://b/\r\nWARC-Type: x", PAGE), (2, None, PAGE), (4, "u", None), (5, "u", ""), (6, "u", "short"),
            (7, "u", "short"), (8, "u", "a\r\n\r\n" * 30), (None, "u", PAGE), (1, "again", PAGE), (-9, "v", "y" * 100), (-8, "v", "y" * 100)]
    pages = spark.createDataFrame([(*r, 1) for r in rows], "page_id long, url string, html string, digest int")
    write_archive(pages, f"{work}/archive")
    records = read_archive(spark, f"{work}/archive")
    first = {PAGE: 1, "y" * 100: -9}
    want = []
    for page, _, html in rows:
        data = (html or "").encode()
        refers = first.get(html) if page != first.get(html) else None
        want.append((page, len(data), hashlib.sha256(data).hexdigest(), "revisit" if refers else "response", refers))
    assert sorted(map(str, want)) == sorted(str(tuple(r)) for r in parsed(records).collect())
    for r in records.collect():
        header, _, rest = bytes(r.record).partition(b"\r\n\r\n")
        length = int(header.rpartition(b"Content-Length: ")[2])
        assert rest[length:] == b"\r\n\r\n" and rest[:length] in (b"", bytes(r.payload))
    assert spark.read.parquet(f"{work}/archive/payloads").count() == 5


def test_no_pages(spark, work):
    write_archive(spark.createDataFrame([], "page_id long, url string, html string"), f"{work}/none")
    assert parsed(read_archive(spark, f"{work}/none")).count() == 0


def test_results_come_from_the_records(spark, work):
    write_archive(spark.createDataFrame([(1, "http://é/", PAGE)], "page_id long, url string, html string"), f"{work}/archive")
    records = read_archive(spark, f"{work}/archive")
    assert parsed(records).first().payload_bytes == len(PAGE.encode())
    # Damaged for the test: one byte of the record is missing.
    cut = records.withColumn("record", F.expr("substring(record, 1, length(record) - 1)"))
    with pytest.raises(Exception, match="differs from what its header tells"):
        parsed(cut).collect()
