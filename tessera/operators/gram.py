"""Gram matrices: the transpose of a tall matrix times the matrix itself.

The product is the sum of every row's outer product with itself.  Each task adds
up those of its own rows, so only sums as large as the result are shuffled,
however many rows a matrix has, and no task holds a matrix.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tessera.functions.intmath import add_masked_arrays, wrap32
from tessera.functions.kernels import MASK32, product32

#: Cells of sums that a task holds before it passes them on.
HELD_CELLS = 1 << 22
#: Tasks whose sums are added up together first.
_GROUPS = 64


def _partial_sums(held_cells: int):
    def sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: dict[tuple[int, int, int], np.ndarray] = {}
        counts: dict[tuple[int, int, int], int] = {}

        def passed_on(name: pa.DataType) -> Iterator[pa.RecordBatch]:
            for (matrix, width, first), block in held.items():
                rows = len(block)
                parts = pa.ListArray.from_arrays(pa.array(np.arange(rows + 1, dtype=np.int32) * width), pa.array(block.ravel()))
                columns = [pa.array([matrix] * rows, name), pa.array([width] * rows, pa.int32()), pa.array(np.arange(first, first + rows))]
                columns += [pa.array([counts[matrix, width, first]] * rows, pa.int64()), parts]
                yield pa.RecordBatch.from_arrays(columns, ["matrix_id", "width", "row_idx", "n", "part"])
            held.clear()
            counts.clear()

        kind = pa.int64()
        for batch in batches:
            matrices, vals = batch.column(0), batch.column(1)
            kind = matrices.type
            widths = vals.value_lengths().to_numpy(zero_copy_only=False)
            ends = np.cumsum(widths)
            flat = vals.flatten().to_numpy(zero_copy_only=False).astype(np.int64)
            keys = matrices.to_pylist()
            members: dict[tuple[int, int], list[int]] = {}
            for n, key in enumerate(zip(keys, widths.tolist())):
                members.setdefault(key, []).append(n)
            for (matrix, width), own in members.items():
                rows = flat[(ends[own] - width)[:, None] + np.arange(width)]
                step = max(1, held_cells // max(width, 1))
                for first in range(0, width, step):
                    key = (matrix, width, first)
                    block = product32(rows[:, first : first + step].T, rows)
                    held[key] = (held[key] + block) & MASK32 if key in held else block
                    counts[key] = counts.get(key, 0) + len(own)
                    if sum(b.size for b in held.values()) > held_cells:
                        yield from passed_on(kind)
        yield from passed_on(kind)

    return sums


def _added(parts: DataFrame, *keys: str) -> DataFrame:
    zeros = F.transform(F.element_at("parts", 1), lambda x: x * 0)
    found = parts.groupBy("matrix_id", "width", "row_idx", *keys).agg(F.sum("n").alias("n"), F.collect_list("part").alias("parts"))
    return found.select("matrix_id", "width", "row_idx", "n", F.aggregate("parts", zeros, add_masked_arrays).alias("part"))


def gram_matrices(rows: DataFrame, held_cells: int = HELD_CELLS) -> DataFrame:
    """The Gram matrix of each matrix in `rows` (matrix_id, vals), modulo 2^32: (matrix_id, row_idx, vals).

    Rows must have values and none of them null.  Those of another length than
    most of a matrix's rows are left out; of lengths equally common the greatest
    counts.  Row order and repeated rows need no care: every row is added once.
    """
    kind = rows.schema["matrix_id"].dataType.simpleString()
    schema = f"matrix_id {kind}, width int, row_idx long, n long, part array<long>"
    parts = rows.where(F.size("vals") > 0).select("matrix_id", "vals").mapInArrow(_partial_sums(held_cells), schema)
    # In two steps, so that no group grows with the number of tasks.
    sums = _added(_added(parts.withColumn("group", F.spark_partition_id() % _GROUPS), "group"))
    usual = F.max(F.struct("n", "width")).over(Window.partitionBy("matrix_id"))
    best = sums.withColumn("usual", usual).where("width = usual.width")
    return best.select("matrix_id", F.col("row_idx").cast("bigint"), F.transform("part", wrap32).alias("vals"))
