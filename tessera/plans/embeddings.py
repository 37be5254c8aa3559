"""Jobs over the embedding table: quantised products, count-window assembly and nearest vectors."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.functions.text import dense_line
from tessera.operators.multiply import multiply_broadcast
from tessera.operators.nearest import nearest
from tessera.operators.windows import assemble_windows, count_windows
from tessera.session import read_table
from tessera.sources.matrices import matrix_cells, quantised_embeddings

WIDTH = 64
#: Values from -LARGEST to below LARGEST are compared as whole multiples of 1 / SCALE.
LARGEST, SCALE = 2, 1 << 20
NEIGHBOURS = 10


def embedding_product(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quantised embeddings A times B = A's rows 0..63, as rows (row_idx, vals).

    B is bounded by construction (at most 64 x 64 values): it is gathered,
    checked to hold all 64 rows, and shipped to every task as a literal, so A
    is multiplied in place without any shuffle.  If a row of B is missing the
    product is empty.
    """
    a = quantised_embeddings(read_table(spark, data_dir, "embeddings"), WIDTH)
    b = a.where(F.col("row_idx").between(0, WIDTH - 1)).select(
        "row_idx", "vals", F.lit(WIDTH).alias("k"), F.lit(WIDTH).alias("c")
    )
    if b.count() != WIDTH:
        return a.limit(0)
    return multiply_broadcast(a, b, None)


def embedding_product_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """The embedding product as cells (row_idx, col_idx, val)."""
    return matrix_cells(embedding_product(spark, data_dir))


def embedding_assembly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quantised embeddings gathered into 64-row matrices by count windows, as text lines.

    Rows in vec_id order form consecutive windows of 64; a row goes to index
    vec_id mod 64 of its window, the larger vec_id winning a shared index; an
    empty index prints 64 'null's.  Returns (window_id, row_idx, line).
    """
    a = quantised_embeddings(read_table(spark, data_dir, "embeddings"), WIDTH)
    rows = a.select(
        F.col("row_idx").alias("seq"),
        F.pmod(F.col("row_idx"), F.lit(WIDTH)).alias("row_idx"),
        "vals",
    )
    windowed = count_windows(rows, F.lit(WIDTH), keys=[], order="seq")
    assembled = assemble_windows(windowed, F.lit(WIDTH), F.lit(WIDTH), keys=[], order="seq")
    return assembled.select(
        "window_id",
        F.posexplode("matrix").alias("row_idx", "row"),
    ).select("window_id", F.col("row_idx").cast("bigint"), dense_line(F.col("row")).alias("line"))


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten most similar other vectors of each embedding: (vec_id, rank, neighbour_id, similarity).

    Embeddings without exactly `WIDTH` values in range are skipped, as queries
    and as neighbours.  Similarity is the exact product of the scaled values.
    """
    values = F.transform("embedding", lambda x: x.cast("double"))
    in_range = F.forall(values, lambda x: F.coalesce((x >= -LARGEST) & (x < LARGEST), F.lit(False)))
    rows = read_table(spark, data_dir, "embeddings").where((F.size("embedding") == WIDTH) & in_range)
    scaled = F.transform(values, lambda x: F.floor(x * SCALE).cast("int"))
    return nearest(rows.select("vec_id", scaled.alias("vals")), NEIGHBOURS)
