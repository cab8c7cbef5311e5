"""Arrow batches between Spark and Python, cut into slices so that long texts don't fill a worker's memory."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

SLICE_ROWS = 256


def slices(batches: Iterable[pa.RecordBatch], rows: int = SLICE_ROWS) -> Iterator[pa.RecordBatch]:
    """The same rows in batches of at most ``rows``."""
    for batch in batches:
        for start in range(0, batch.num_rows, rows):
            yield batch.slice(start, rows)


def map_slices(df: DataFrame, schema: str, fn: Callable[[pa.RecordBatch], pa.RecordBatch],
               rows: int = SLICE_ROWS) -> DataFrame:
    """Apply ``fn`` to every slice of ``df`` where it lies; no shuffle."""
    return df.mapInArrow(lambda batches: map(fn, slices(batches, rows)), schema)


def matrix(column: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """A column of equally long number lists as a matrix of doubles, one row each."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    if len(column) == 0:
        return np.zeros((0, 0))
    return column.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(len(column), -1)
