"""Input tables: one Parquet file or folder per table under a data directory."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

TABLES = (
    "listing_captures",
    "search_result_pages",
    "searches",
    "asking_prices",
    "run_outcomes",
    "phase_times",
    "geocode_responses",
    "geocode_cache",
    "saved_raw_listings",
    "id_file_lines",
    "large_searches",
    "large_search_prices",
    "large_search_pages",
)


def table_path(data_dir: str, name: str) -> str:
    return os.path.join(data_dir, f"{name}.parquet")


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one input table.  Column pruning and filters reach the Parquet scan."""
    return spark.read.parquet(table_path(data_dir, name))
