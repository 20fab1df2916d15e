"""Current-listings table: one row per listing across runs, kept up to date by merging runs into it.

Each row keeps the clean columns of the listing's latest run, its first and last run
and the sorted set of runs it appeared in.  A merge is a grouped union of the table and
one run's rows, so merging runs in any order, or a run twice, gives the same table.
Parquet has no in-place MERGE, so every merge writes a new version folder.
"""

from __future__ import annotations

import time

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

VALUE_COLUMNS = (
    "listing_name",
    "property_address",
    "postal_code",
    "price",
    "tenure_type",
    "council_tax_band",
    "num_beds",
    "num_baths",
    "image_url",
    "date_added",
)
CURRENT_COLUMNS = ("original_property_id", "first_run", "last_run", "runs_seen", *VALUE_COLUMNS)
_STATE = ("original_property_id", "runs", "latest")


def _as_state(run_rows: DataFrame) -> DataFrame:
    """A run's clean rows in table form."""
    return run_rows.select(
        "original_property_id",
        F.array("run_id").alias("runs"),
        F.struct(F.col("run_id").alias("run_id"), *VALUE_COLUMNS).alias("latest"),
    )


def merge(table: DataFrame, run_rows: DataFrame) -> DataFrame:
    both = table.select(*_STATE).unionByName(_as_state(run_rows))
    return both.groupBy("original_property_id").agg(
        F.array_sort(F.array_distinct(F.flatten(F.collect_list("runs")))).alias("runs"),
        F.max("latest").alias("latest"),
    )


def read_current(spark: SparkSession, path: str) -> DataFrame:
    state = spark.read.parquet(path)
    return state.select(
        "original_property_id",
        F.element_at("runs", 1).alias("first_run"),
        F.element_at("runs", -1).alias("last_run"),
        F.size("runs").cast("long").alias("runs_seen"),
        *[F.col(f"latest.{c}").alias(c) for c in VALUE_COLUMNS],
    )


def latest_version(spark: SparkSession, table_path: str) -> DataFrame | None:
    """State rows of the table's newest version; None for a table without rows."""
    try:
        versions = spark.read.parquet(table_path)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return None
    newest = versions.agg(F.max("version")).first()[0]
    return None if newest is None else versions.where(F.col("version") == newest).drop("version")


def merge_runs(spark: SparkSession, clean_rows: DataFrame, table_path: str) -> DataFrame:
    """Merge all runs of ``clean_rows`` (run_id + clean columns) into the table at
    ``table_path`` in one pass and return its current view.  The table is made if it is
    not there; merging a run again changes nothing."""
    before = latest_version(spark, table_path)
    after = merge(_as_state(clean_rows).limit(0) if before is None else before, clean_rows)
    version = f"{table_path}/version=v{time.time_ns():020d}"
    after.write.mode("errorifexists").parquet(version)
    return read_current(spark, version)
