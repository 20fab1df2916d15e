"""Changes of published listings from run to run."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from abodeflow.schemas import CLEAN_COLUMNS

KEY, *VALUES = CLEAN_COLUMNS


def loaded_listings(feed: DataFrame) -> DataFrame:
    """``run_id`` and the clean columns of each listing after all changes of ``feed``."""
    return feed.groupBy(KEY).agg(F.max_by(F.struct("run_id", *VALUES), "run_id").alias("c")).select(KEY, "c.*")


def listing_changes(loaded: DataFrame, rows: DataFrame) -> DataFrame:
    """(run_id, change, changed_columns, clean columns): rows of later runs that are new or
    differ from the listing's row before, which is in ``loaded`` or in an earlier run.

    A listing has one row a run, so the window over a listing is no longer than the number of
    runs, whatever the number of captures."""
    columns = ("run_id", *CLEAN_COLUMNS)
    both = loaded.select(*columns, F.lit(True).alias("known")).unionByName(rows.select(*columns, F.lit(False).alias("known")))
    before = F.lag(F.struct(*VALUES)).over(Window.partitionBy(KEY).orderBy("run_id"))
    differing = F.array_compact(F.array(*[F.when(~F.col(c).eqNullSafe(F.col("before")[c]), F.lit(c)) for c in VALUES]))
    is_new = F.col("before").isNull()
    return (
        both.withColumn("before", before)
        .where(~F.col("known"))
        .withColumn("change", F.when(is_new, F.lit("insert")).otherwise(F.lit("update")))
        .withColumn("changed_columns", F.when(is_new, F.array().cast("array<string>")).otherwise(differing))
        .where(is_new | (F.size("changed_columns") > 0))
        .select("run_id", "change", "changed_columns", *CLEAN_COLUMNS)
    )
