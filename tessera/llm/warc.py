"""A content-addressed archive of web pages in WARC records.

A record is a header and a payload.  Headers are kept one by one as they were
written, payloads only once for each SHA-256 digest.  Reading joins the two and
gives back the original records.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.llm.tables import stored, text_or_empty

#: Shorter payloads are written as responses of their own even where they repeat.
LEAST_REVISITED = 100
_END = "\r\n"


def _record_id(page: Column, digest: Column) -> Column:
    return F.concat(F.lit("<urn:page:"), F.coalesce(page.cast("string"), F.lit("none")), F.lit(":"), digest, F.lit(">"))


def _header(date: str) -> Column:
    """The WARC header of a page, ending in the blank line before the payload."""
    url = F.regexp_replace(F.regexp_replace("url", "\r", "%0D"), "\n", "%0A")
    revisit = F.col("record_type") == "revisit"
    lines = [
        F.lit("WARC/1.1"),
        F.concat(F.lit("WARC-Type: "), F.col("record_type")),
        F.concat(F.lit("WARC-Record-ID: "), _record_id(F.col("page_id"), F.col("digest"))),
        F.lit(f"WARC-Date: {date}"),
        F.concat(F.lit("WARC-Target-URI: "), url),
        F.concat(F.lit("WARC-Payload-Digest: sha256:"), F.col("digest")),
        F.when(revisit, F.lit("WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest")),
        F.when(revisit, F.concat(F.lit("WARC-Refers-To: "), _record_id(F.col("first"), F.col("digest")))),
        F.lit("Content-Type: text/html; charset=utf-8"),
        F.concat(F.lit("Content-Length: "), F.when(revisit, 0).otherwise(F.col("bytes")).cast("string")),
    ]
    # concat_ws passes over the lines that are null.
    return F.concat(F.concat_ws(_END, *lines), F.lit(_END * 2))


def write_archive(pages: DataFrame, path: str, date: str = "1970-01-01T00:00:00Z") -> None:
    """Write `pages` (page_id, url, html) to the tables `headers` and `payloads` in `path`.

    Among equal payloads of at least 100 bytes, the smallest page_id is a
    response and all others revisit it.  A null html is an empty payload, a
    null url leaves out its header line, and a null page_id is the smallest
    only where all are null.  Rows that repeat a page_id stay separate
    records; those with the response's id and payload are responses too.
    """
    page = pages.select("page_id", "url", text_or_empty("html").cast("binary").alias("payload"))
    page = page.withColumn("digest", F.sha2("payload", 256))
    narrow = stored(page.select("page_id", "url", "digest", F.octet_length("payload").alias("bytes")), "pages")
    repeated = stored(
        narrow.groupBy("digest").agg(F.count(F.lit(1)).alias("n"), F.min("page_id").alias("first")).where("n > 1").drop("n"), "repeated"
    )
    revisits = (F.col("bytes") >= LEAST_REVISITED) & F.col("first").isNotNull() & ~F.col("page_id").eqNullSafe(F.col("first"))
    typed = narrow.join(repeated, "digest", "left").withColumn("record_type", F.when(revisits, "revisit").otherwise("response"))
    typed.select("digest", _header(date).alias("header")).write.parquet(f"{path}/headers")

    # A digest that occurs once needs no further look.  Where it repeats, the payloads themselves are compared.
    alone = page.join(repeated, "digest", "left_anti").select("digest", "payload")
    groups = page.join(repeated, "digest", "left_semi").groupBy("digest").agg(F.min("payload").alias("payload"), F.max("payload").alias("last"))
    same = F.when(F.col("payload") == F.col("last"), F.col("payload")).otherwise(F.raise_error(F.lit("different payloads share a digest")))
    alone.union(groups.select("digest", same.cast("binary").alias("payload"))).write.parquet(f"{path}/payloads")


def read_archive(spark: SparkSession, path: str) -> DataFrame:
    """The records of an archive: header, payload (of revisits too), and `record`, the bytes of the WARC record."""
    headers, payloads = spark.read.parquet(f"{path}/headers"), spark.read.parquet(f"{path}/payloads")
    block = F.when(F.col("header").contains(f"{_END}WARC-Type: revisit{_END}"), F.lit("").cast("binary")).otherwise(F.col("payload"))
    record = F.concat(F.col("header").cast("binary"), block, F.lit(_END * 2).cast("binary"))
    return headers.join(payloads, "digest").select("header", "payload", record.alias("record"))


def parsed(records: DataFrame) -> DataFrame:
    """page_id, payload_bytes, payload_digest, record_type and refers_to of `records`, read from the WARC records.

    A revisit has no payload of its own; it takes the one that the archive gives
    back with it.  A record whose block doesn't have the length and the payload
    the digest that its header tells is an error.
    """
    # The blank line ends the header; places are counted in bytes.
    head = F.octet_length(F.substring_index(F.col("record").cast("string"), _END * 2, 1)) + 1
    header = F.decode(F.substring("record", F.lit(1), head + 1), "UTF-8")
    block = F.substring("record", head + 4, F.octet_length("record") - head - 7)
    read = records.select(header.alias("header"), block.alias("block"), "payload")

    def field(name: str, value: str) -> Column:
        found = F.regexp_extract("header", f"(?m)^{name}: {value}$", 1)
        return F.when(found != "", found)

    told = field("WARC-Type", "([a-z]+)")
    read = read.select("header", "block", F.when(told == "revisit", F.col("payload")).otherwise(F.col("block")).alias("payload"), told.alias("record_type"))
    whole = (field("Content-Length", "([0-9]+)").cast("long") == F.octet_length("block")) & (field("WARC-Payload-Digest", "sha256:([0-9a-f]+)") == F.col("digest"))
    read = read.withColumn("digest", F.sha2("payload", 256))
    return read.select(
        field("WARC-Record-ID", "<urn:page:(-?[0-9]+):[0-9a-f]+>").cast("long").alias("page_id"),
        F.octet_length("payload").cast("long").alias("payload_bytes"),
        F.when(whole, F.col("digest")).otherwise(F.raise_error(F.lit("a record differs from what its header tells"))).alias("payload_digest"),
        "record_type",
        field("WARC-Refers-To", "<urn:page:(-?[0-9]+):[0-9a-f]+>").cast("long").alias("refers_to"),
    )
