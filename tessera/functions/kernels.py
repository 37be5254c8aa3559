"""NumPy kernels that run inside tasks."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

MASK32 = 0xFFFFFFFF
#: Terms of a sum of products of 16-bit halves that a double still holds exactly.
EXACT_TERMS = 1 << 20
#: Values of a matrix that a task works on at once.
HELD_VALUES = 1 << 20


def product32(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """`a @ b` modulo 2^32 as int64 in [0, 2^32), for integers of any sign.

    Values are cut into 16-bit halves, whose products floating-point BLAS adds up
    exactly; it is several times as fast as NumPy's product of integers.
    """
    total = np.zeros((a.shape[0], b.shape[1]), np.int64)
    for start in range(0, a.shape[1], EXACT_TERMS):
        left, right = a[:, start : start + EXACT_TERMS], b[start : start + EXACT_TERMS]
        a_low, b_low = (left & 0xFFFF).astype(np.float64), (right & 0xFFFF).astype(np.float64)
        a_high, b_high = (left >> 16 & 0xFFFF).astype(np.float64), (right >> 16 & 0xFFFF).astype(np.float64)
        # The product of the high halves is a multiple of 2^32.
        cross = (a_high @ b_low + a_low @ b_high).astype(np.int64) & 0xFFFF
        total += (a_low @ b_low).astype(np.int64) + (cross << 16)
        total &= MASK32
    return total


def signed32(values: np.ndarray) -> np.ndarray:
    """Values modulo 2^32 read as signed 32-bit integers."""
    return (values & MASK32).astype(np.uint32).view(np.int32)


def sliced(batches: Iterator[pa.RecordBatch], width: int) -> Iterator[pa.RecordBatch]:
    """The rows of `batches` in slices that bound memory, where each row takes or gives up to `width` values."""
    step = max(1, HELD_VALUES // max(1, width))
    for batch in batches:
        for start in range(0, batch.num_rows, step):
            yield batch.slice(start, step)


def runs(batches: Iterator[pa.RecordBatch], columns: int) -> Iterator[pa.RecordBatch]:
    """Slices of sorted batches whose rows agree on the first `columns` columns.

    A run that goes on in the next batch comes as several slices.
    """
    for batch in batches:
        edge = np.ones(batch.num_rows + 1, bool)
        edge[1:-1] = False
        for column in batch.columns[:columns]:
            edge[1:-1] |= pc.not_equal(column[1:], column[:-1]).to_numpy(zero_copy_only=False)
        ends = np.flatnonzero(edge)
        for start, end in zip(ends[:-1].tolist(), ends[1:].tolist()):
            yield batch.slice(start, end - start)


def stacked(lists: list[pa.ListArray]) -> np.ndarray:
    """Lists of equal length as the rows of one array."""
    return np.concatenate([part.flatten().to_numpy().reshape(len(part), -1) for part in lists])
