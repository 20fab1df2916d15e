"""Streaming jobs run over what the input tables hold now (``availableNow``)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from abodeflow.sources.tables import read_table, table_path
from abodeflow.sources.workspace import new_run_dir
from abodeflow.streaming.discovery import run_stream_collect_listing_ids
from abodeflow.streaming.listings import run_stream_captures_to_listings
from abodeflow.streaming.outcomes import run_stream_failure_streaks, run_stream_run_counters


def stream_run_counters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Live saved and failed counters per run from the outcome stream."""
    out = new_run_dir(spark, "stream_run_counters")
    return run_stream_run_counters(spark, table_path(data_dir, "run_outcomes"), out)


def stream_failure_streaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dead sources declared as outcomes arrive; final streaks per run and source."""
    out = new_run_dir(spark, "stream_failure_streaks")
    return run_stream_failure_streaks(spark, table_path(data_dir, "run_outcomes"), out)


def stream_collect_listing_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Listing IDs discovered as search pages arrive, once per run."""
    out = new_run_dir(spark, "stream_collect_listing_ids")
    return run_stream_collect_listing_ids(spark, table_path(data_dir, "search_result_pages"), out)


def stream_captures_to_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean listings appended as captured pages arrive, each listing once."""
    out = new_run_dir(spark, "stream_captures_to_listings")
    cache = read_table(spark, data_dir, "geocode_cache")
    return run_stream_captures_to_listings(spark, table_path(data_dir, "listing_captures"), cache, out)
