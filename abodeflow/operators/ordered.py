"""Order-dependent computations that stay parallel when one group is huge.

A window partitioned by a group sends every row of that group to one task.  Here rows
are range-partitioned on ``(group..., order...)`` instead -- Spark samples the keys, so
a hot group is split over many tasks -- and each task works on its own slice; small
per-slice summaries are then combined in order.  Both helpers are exact.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from abodeflow.sources.workspace import work_root

_SLICE = "_slice"


def _range_sliced(df: DataFrame, group: Sequence[str], order: Sequence[str]) -> DataFrame:
    keys = [*group, *order]
    return (
        df.repartitionByRange(*keys)
        .withColumn(_SLICE, F.spark_partition_id())
        .sortWithinPartitions(*keys)
    )


def sequence_number(
    df: DataFrame, group: Sequence[str], order: Sequence[str], out: str = "seq"
) -> DataFrame:
    """Add ``out``: the 1-based position of each row within its group by ``order``.
    The order keys must be unique within a group."""
    sliced = _range_sliced(df, group, order)
    local = Window.partitionBy(_SLICE, *group).orderBy(*order)
    # Materialised once: slice ids come from sampled range bounds, and two evaluations
    # could sample differently.  Sizes and the join back both read this one copy.
    work_root(df.sparkSession)
    numbered = sliced.withColumn("_local", F.row_number().over(local)).checkpoint(eager=True)
    sizes = numbered.groupBy(*group, _SLICE).agg(F.count(F.lit(1)).alias("_n"))
    before = Window.partitionBy(*group).orderBy(_SLICE).rowsBetween(
        Window.unboundedPreceding, -1
    )
    offsets = sizes.withColumn("_offset", F.coalesce(F.sum("_n").over(before), F.lit(0)))
    return (
        numbered.join(offsets.select(*group, _SLICE, "_offset"), [*group, _SLICE])
        .withColumn(out, (F.col("_offset") + F.col("_local")).cast("long"))
        .drop(_SLICE, "_local", "_offset")
    )


def previous_value(df: DataFrame, group: Sequence[str], order: Sequence[str], value: str, out: str) -> DataFrame:
    """Add ``out``: ``value`` of the row before within its group by ``order``; NULL for the
    first.  The order keys must be unique within a group, and values not NULL."""
    work_root(df.sparkSession)
    # Materialised once, as in ``sequence_number``.
    sliced = _range_sliced(df, group, order).checkpoint(eager=True)
    local = Window.partitionBy(_SLICE, *group).orderBy(*order)
    last = sliced.groupBy(*group, _SLICE).agg(F.max_by(value, F.struct(*order)).alias("_last"))
    carried = last.withColumn("_carried", F.lag("_last").over(Window.partitionBy(*group).orderBy(_SLICE)))
    return (
        sliced.withColumn("_before", F.lag(value).over(local))
        .join(carried.select(*group, _SLICE, "_carried"), [*group, _SLICE])
        .withColumn(out, F.coalesce("_before", "_carried"))
        .select(*df.columns, out)
    )


def group_medians(df: DataFrame, group: str, value: str, tie: str, out: str) -> DataFrame:
    """(``group``, ``out``): the exact median of the values that are not NULL, the mean of the
    middle two of an even number.  ``tie`` tells equal values of a group apart.

    Values are ranked over range slices, so no task holds all values of a group."""
    known = df.where(F.col(value).isNotNull()).select(group, value, tie)
    ranked = sequence_number(known, [group], [value, tie], out="_rank")
    middle = ranked.groupBy(group).agg(((F.max("_rank") + 1) / 2).alias("_middle"))
    return (
        ranked.join(middle, group)
        .where(F.col("_rank").between(F.floor("_middle"), F.ceil("_middle")))
        .groupBy(group)
        .agg(F.avg(value).alias(out))
    )


_SEGMENT_SCHEMA = T.StructType(
    [
        T.StructField("g0", T.StringType()),
        T.StructField("g1", T.StringType()),
        T.StructField(_SLICE, T.IntegerType()),
        T.StructField("_batch", T.LongType()),
        T.StructField("n", T.LongType()),
        T.StructField("lead_fail", T.LongType()),
        T.StructField("all_fail", T.BooleanType()),
        T.StructField("trail_fail", T.LongType()),
        T.StructField("inner_max", T.LongType()),
        T.StructField("lead_times", T.ArrayType(T.TimestampNTZType())),
        T.StructField("inner_dead_at", T.TimestampNTZType()),
    ]
)


def _segment_summaries(limit: int):
    """Summarise each (group, slice, batch) run of sorted rows: leading and trailing
    failures, the longest failure run after a success, the times of the first ``limit``
    leading failures and the time a failure run after a success first reaches
    ``limit``.  Each Arrow batch is summarised on its own, so a task holds one batch at
    a time however large its slice is; summaries are combined in order afterwards."""

    def moments(times) -> list:
        return [None if pd.isna(x) else pd.Timestamp(x).to_pydatetime() for x in times]

    def summarise(batches):
        for batch_no, pdf in enumerate(batches):
            out = []
            for (g0, g1, sl), part in pdf.groupby(["g0", "g1", _SLICE], sort=False, dropna=False):
                fail = ~part["ok"].fillna(False).to_numpy(dtype=bool)
                times = part["t"].array
                n = len(fail)
                succ = np.flatnonzero(~fail)
                if len(succ) == 0:
                    out.append((g0, g1, sl, batch_no, n, n, True, n, 0, moments(times[:limit]), None))
                    continue
                lead = int(succ[0])
                trail = int(n - 1 - succ[-1])
                nxt = np.append(succ[1:], n)
                gaps = nxt - succ - 1
                inner_max = int(gaps.max()) if len(gaps) else 0
                dead_rows = succ + limit
                ok = dead_rows < nxt
                inner_dead = moments(times[dead_rows[ok][:1]])[0] if ok.any() else None
                out.append((g0, g1, sl, batch_no, n, lead, False, trail, inner_max, moments(times[:min(lead, limit)]), inner_dead))
            yield pd.DataFrame(out, columns=[f.name for f in _SEGMENT_SCHEMA.fields])

    return summarise


def _as_first_segment(results: DataFrame, group: tuple[str, str]) -> DataFrame:
    """Earlier results as the summary of a slice before all others.  Of the rows behind them
    only the failures at the end can still matter."""
    values = {
        "g0": F.col(group[0]), "g1": F.col(group[1]), _SLICE: F.lit(-1), "_batch": F.lit(0), "n": F.col("items"),
        "lead_fail": F.lit(0), "all_fail": F.lit(False), "trail_fail": F.col("open_streak"),
        "inner_max": F.col("max_streak"), "lead_times": F.array(), "inner_dead_at": F.col("dead_at"),
    }
    return results.select(*[values[f.name].cast(f.dataType).alias(f.name) for f in _SEGMENT_SCHEMA.fields])


def failure_streaks(
    outcomes: DataFrame,
    group: tuple[str, str],
    time_col: str,
    tie_col: str,
    ok_col: str,
    limit: int,
    earlier: DataFrame | None = None,
) -> DataFrame:
    """Per group: ``items``, ``max_streak`` (longest run of consecutive failures in
    ``(time, tie)`` order; a NULL ok counts as failed), ``dead_at`` (time of the row at
    which a run first reaches ``limit``) and ``open_streak`` (failures since the last success).

    ``earlier``: results of this function for rows before all of ``outcomes`` in their
    group; they are continued, so those rows are not needed again.  Only groups of
    ``outcomes`` are returned."""
    g0, g1 = group
    rows = outcomes.select(
        F.col(g0).alias("g0"),
        F.col(g1).alias("g1"),
        F.col(time_col).alias("t"),
        F.col(tie_col).alias("tie"),
        F.col(ok_col).alias("ok"),
    )
    sliced = _range_sliced(rows, ["g0", "g1"], ["t", "tie"]).select("g0", "g1", _SLICE, "t", "ok")
    seg = sliced.mapInPandas(_segment_summaries(limit), _SEGMENT_SCHEMA)
    if earlier is not None:
        before = earlier.join(outcomes.select(*group).distinct(), list(group), "left_semi")
        seg = seg.unionByName(_as_first_segment(before, group))

    w = Window.partitionBy("g0", "g1").orderBy(_SLICE, "_batch")
    before = w.rowsBetween(Window.unboundedPreceding, -1)
    seg = seg.withColumn("cum_n", F.sum("n").over(w.rowsBetween(Window.unboundedPreceding, 0)))
    # The last earlier slice that holds a success ends the carried failure run.
    seg = seg.withColumn(
        "brk",
        F.last(
            F.when(~F.col("all_fail"), F.struct(F.col("trail_fail"), F.col("cum_n"))),
            ignorenulls=True,
        ).over(before),
    )
    prev_cum = F.coalesce(F.sum("n").over(before), F.lit(0))
    carry = F.when(
        F.col("brk").isNull(), prev_cum
    ).otherwise(F.col("brk.trail_fail") + prev_cum - F.col("brk.cum_n"))
    seg = seg.withColumn("carry", carry)
    seg_max = F.when(F.col("all_fail"), F.col("carry") + F.col("n")).otherwise(
        F.greatest(F.col("carry") + F.col("lead_fail"), F.col("inner_max"))
    )
    need = F.lit(limit) - F.col("carry")
    seg_dead = F.when(
        (F.col("carry") < limit) & (F.col("carry") + F.col("lead_fail") >= limit),
        F.get(F.col("lead_times"), need - 1),
    ).when(~F.col("all_fail"), F.col("inner_dead_at"))
    seg = seg.withColumn("seg_max", seg_max).withColumn(
        "seg_dead", F.when(F.col("carry") < limit, seg_dead)
    )
    return seg.groupBy(F.col("g0").alias(g0), F.col("g1").alias(g1)).agg(
        F.sum("n").cast("long").alias("items"),
        F.max("seg_max").cast("long").alias("max_streak"),
        # Slices and batches follow the time order, so the first death is the earliest time.
        F.min("seg_dead").alias("dead_at"),
        F.max_by(
            F.when(F.col("all_fail"), F.col("carry") + F.col("n")).otherwise(F.col("trail_fail")),
            F.struct(_SLICE, "_batch"),
        ).cast("long").alias("open_streak"),
    )
