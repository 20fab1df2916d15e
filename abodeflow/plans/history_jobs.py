"""Jobs over the history of listings and over what crawls of large searches covered."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from abodeflow.operators import bands, coverage, history
from abodeflow.settings import CrawlSettings
from abodeflow.sources.tables import read_table
from abodeflow.sources.workspace import work_root, written


def listing_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Event history of every listing across runs: when it was first seen, what each fetch
    gave, and each change of price."""
    events = history.capture_events(read_table(spark, data_dir, "listing_captures"))
    return history.listing_events(written(events, "capture_events"))


def undiscovered_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Listings of a large search's inventory that no result page of a run linked to."""
    return coverage.undiscovered_listings(
        read_table(spark, data_dir, "large_search_prices"), read_table(spark, data_dir, "large_search_pages"))


def listing_turnover(spark: SparkSession, data_dir: str) -> DataFrame:
    """Listings that joined or left a large search between two crawls."""
    return coverage.listing_turnover(read_table(spark, data_dir, "large_search_pages"))


def band_plan_accuracy(spark: SparkSession, data_dir: str, settings: CrawlSettings = CrawlSettings()) -> DataFrame:
    """Planned price bands of the large searches beside the result counts that the bands'
    pages printed in each run."""
    work_root(spark)  # makes sure checkpoints have a shared folder
    searches = read_table(spark, data_dir, "large_searches").select("search_id", "url")
    leaves = bands.adaptive_price_bands(read_table(spark, data_dir, "large_search_prices"), settings)
    planned = bands.with_default_bands(leaves.select("search_id", "price_min", "price_max", "n"), searches, settings)
    return coverage.band_plan_accuracy(
        planned, searches, read_table(spark, data_dir, "large_search_pages"), settings.result_cap).select(
        "run_id", "search_id", "price_min", "price_max", "planned", "printed",
        (F.col("printed") - F.col("planned")).alias("difference"), "over_cap")
