"""Sums of arrays over a whole table, added up in a tree of tasks."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def tree_sum(table: DataFrame, measure: Callable[[Iterator[pa.RecordBatch]], np.ndarray], branches: Sequence[int]) -> np.ndarray | None:
    """Sum of what ``measure`` makes of each task's rows, arrays of one length and type; None
    if the table has no rows.

    The tasks' arrays are added up by ``branches[0]`` tasks, theirs by ``branches[1]`` and so
    on; the last ones' reach the driver.
    """

    def packed(total: np.ndarray) -> pa.RecordBatch:
        return pa.record_batch({"type": pa.array([total.dtype.str]), "total": pa.array([total.tobytes()], pa.binary())})

    def of_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        filled = (batch for batch in batches if batch.num_rows)
        for first in filled:
            yield packed(measure(chain([first], filled)))

    def of_totals(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        arrays = (np.frombuffer(total.as_buffer(), kind.as_py()) for batch in batches for kind, total in zip(*batch.columns))
        for first in arrays:
            yield packed(sum(arrays, first))

    sums = table.mapInArrow(of_rows, "type string, total binary")
    for width in branches:
        dealt = sums.repartition(width, F.rand(1)) if width > 1 else sums.repartition(1)
        sums = dealt.mapInArrow(of_totals, "type string, total binary")
    parts = [np.frombuffer(row.total, row.type) for row in sums.collect()]
    return np.sum(parts, axis=0) if parts else None
