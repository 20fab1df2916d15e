"""Gapless numbers within groups of any size, without a group in one task."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

ROWS_A_SLICE = 100_000


def number_rows(df: DataFrame, name: str, groups: Sequence[str], order: Sequence[str]) -> DataFrame:
    """``df`` with a column ``name``: 0, 1, 2, ... within each combination of ``groups``.

    Every group is cut into slices by a hash of ``order``.  Rows are numbered inside their
    slice, which starts after all rows of the group's earlier slices.  ``df`` is read three
    times, so pass a stored table.
    """
    slices = max(1, math.ceil(df.count() / ROWS_A_SLICE))
    keys = [*groups, "_slice"]
    sliced = df.withColumn("_slice", F.pmod(F.xxhash64(*order), F.lit(slices)))
    earlier = Window.partitionBy(*groups).orderBy("_slice").rowsBetween(Window.unboundedPreceding, -1)
    starts = (
        sliced.groupBy(*keys).agg(F.count("*").alias("_rows"))
        .select(*keys, F.coalesce(F.sum("_rows").over(earlier), F.lit(0)).alias("_start"))
    )
    inside = F.row_number().over(Window.partitionBy(*keys).orderBy(*order)) - 1
    return sliced.withColumn("_inside", inside).join(starts, keys).withColumn(name, F.col("_start") + F.col("_inside")).select(*df.columns, name)
