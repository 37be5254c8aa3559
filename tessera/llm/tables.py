"""Intermediate tables in the folder that all executors share."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tessera.session import new_work_dir

#: The six ASCII white-space characters, as a character class of Java regular expressions.
SPACE = r"[\x20\x09-\x0D]"
WORD = r"[^\x20\x09-\x0D]+"


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write `df` to a new shared folder and read it back.

    Later stages then neither recompute it nor depend on the executors that
    made it, and the planner knows its size, so that it broadcasts a small
    table and shuffles a large one.
    """
    path = new_work_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def numbered(docs: DataFrame, id_col: str, key: str) -> DataFrame:
    """`docs` stored with a unique struct column `key` that sorts by `id_col`, nulls last.

    Rows that share an id, or have none, still differ in their key.
    """
    order = F.struct(
        F.col(id_col).isNull().alias("missing"), F.col(id_col).alias("id"), F.monotonically_increasing_id().alias("row")
    )
    return stored(docs.withColumn(key, order), "numbered")


def repeated(docs: DataFrame, row: str, copies: DataFrame) -> DataFrame:
    """Each row of `docs` as often as `copies` (row, copies) says for its number `row`; rows that it lacks are left out.

    The numbers are sent to every task as bitmaps, about a bit for each row, so
    the rows of `docs` stay where they are, however many there are.
    """
    turns = copies.where("copies > 0").select("row", F.explode(F.expr("sequence(1, copies)")).alias("turn"))
    # One task makes all bitmaps of a bucket, so the shuffle carries numbers only.
    turns = turns.withColumn("_bucket", F.bitmap_bucket_number("row")).repartition("_bucket")
    maps = turns.groupBy("_bucket", "turn").agg(F.bitmap_construct_agg(F.bitmap_bit_position("row")).alias("_bits"))
    maps = stored(maps, "bitmaps")
    place = F.bitmap_bit_position(row)
    byte = F.conv(F.hex(F.substring("_bits", (F.floor(place / 8) + 1).cast("int"), F.lit(1))), 16, 10).cast("int")
    is_set = F.getbit(byte, (place % 8).cast("int")) == 1
    return docs.join(F.broadcast(maps), (F.bitmap_bucket_number(row) == F.col("_bucket")) & is_set).select(docs.columns)


def text_or_empty(column: str) -> Column:
    return F.coalesce(F.col(column), F.lit(""))
