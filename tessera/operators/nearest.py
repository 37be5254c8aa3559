"""Most similar vectors by exact dot products of all pairs.

Vectors are dealt over blocks of bounded size, and each pair of blocks is
multiplied in one place.  Of a pair only the best neighbours of each vector
leave the task, so what is shuffled afterwards grows with the number of blocks
and not with that of all pairs.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from itertools import groupby

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tessera.functions.kernels import runs, stacked

#: Vectors in a block, and how many of them are compared with a block at once.
BLOCK, AT_ONCE = 8_192, 256


def best(ids: np.ndarray, rows: np.ndarray, other_ids: np.ndarray, others: np.ndarray, top: int) -> Iterator[tuple[np.ndarray, ...]]:
    """(ids, neighbours, similarities) of the `top` most similar `others` of each row, in no order.

    `other_ids` ascend, and the smaller comes first where similarities are equal.
    A row that is among the others is not its own neighbour.
    """
    count, places = len(other_ids), np.arange(len(other_ids))[::-1]
    for start in range(0, len(ids), AT_ONCE):
        own = ids[start : start + AT_ONCE]
        similar = (rows[start : start + AT_ONCE] @ others.T).astype(np.int64)
        # No two keys of a row are equal, as each holds the other vector's place.
        keys = similar * count + places
        keys[own[:, None] == other_ids] = np.iinfo(np.int64).min
        found = np.argpartition(keys, max(count - top, 0), axis=1)[:, -top:]
        real = np.take_along_axis(keys, found, axis=1) > np.iinfo(np.int64).min
        yield np.repeat(own, real.sum(axis=1)), other_ids[found][real], np.take_along_axis(similar, found, axis=1)[real]


def nearest(vectors: DataFrame, top: int, block: int = BLOCK) -> DataFrame:
    """The `top` most similar other vectors of each vector: (vec_id, rank, neighbour_id, similarity).

    `vectors` has vec_id, unique and not null, and vals, integers of one length.
    Their dot products must stay below 2^49, so that doubles hold them exactly.
    Rank 1 is the most similar, and equal ones rank by smaller id.
    """
    blocks = max(1, math.ceil(vectors.count() / block))
    own = F.pmod(F.xxhash64("vec_id"), F.lit(blocks)).cast("int")
    dealt = vectors.select(F.explode(F.sequence(F.lit(0), F.lit(blocks - 1))).alias("other"), own.alias("block"), "vec_id", "vals")
    pairs = dealt.select(F.least("block", "other").alias("low"), F.greatest("block", "other").alias("high"), "block", "vec_id", "vals")

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, pair in groupby(runs(batches, 3), lambda run: (run.column(0)[0], run.column(1)[0])):
            sides = []
            for _, parts in groupby(pair, lambda run: run.column(2)[0]):
                parts = list(parts)
                ids = np.concatenate([part.column(3).to_numpy() for part in parts])
                sides.append((ids, stacked([part.column(4) for part in parts]).astype(np.float64), parts[0].column(0)[0] == parts[0].column(1)[0]))
            if len(sides) == 1 and not sides[0][2]:
                continue
            for (ids, rows, _), (other_ids, others, _) in zip(sides, sides[::-1]):
                for found in best(ids, rows, other_ids, others, top):
                    yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in found], ["vec_id", "neighbour_id", "similarity"])

    placed = pairs.repartition("low", "high").sortWithinPartitions("low", "high", "block", "vec_id")
    found = placed.mapInArrow(compare, "vec_id long, neighbour_id long, similarity long")
    # Spark keeps only the first rows of each vector in a task before it shuffles them.
    rank = F.row_number().over(Window.partitionBy("vec_id").orderBy(F.desc("similarity"), "neighbour_id"))
    return found.withColumn("rank", rank).where(F.col("rank") <= top).select("vec_id", "rank", "neighbour_id", "similarity")
