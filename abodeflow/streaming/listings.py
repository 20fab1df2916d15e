"""Stream of captured detail pages to clean listings, each listing once."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from abodeflow.operators import captures, clean, extract, postcodes
from abodeflow.schemas import CLEAN_COLUMNS
from abodeflow.settings import CleanSettings, CrawlSettings
from abodeflow.streaming.common import read_stream, run_available


def stream_listings(
    captures_stream: DataFrame,
    cache: DataFrame,
    crawl: CrawlSettings = CrawlSettings(),
    cleaning: CleanSettings = CleanSettings(),
) -> DataFrame:
    """Ok captures within the attempt limit, extracted, filled from the cache (a
    stream-static join), cleaned, then one row per listing.  Deduplicating after
    cleaning means a rejected or filtered capture never hides a later good one; the
    state keeps one key per listing for the life of the checkpoint."""
    pages = captures_stream.where(F.col("attempt") <= crawl.max_attempts).where(F.col("status") == 200)
    pages = pages.where(captures.capture_outcome(F.col("status"), F.col("html")) == captures.OK)
    raw = extract.extract_pages(pages, crawl.site, keep=("capture_id", "run_id")).where(
        F.col("reject_reason").isNull()
    )
    filled = postcodes.fill_postcodes(raw, cache, crawl.site.location_name)
    cleaned = clean.clean_listings(clean.blank_raw_to_null(filled), cleaning, keep=("run_id",))
    return cleaned.dropDuplicates(["original_property_id"]).select("run_id", *CLEAN_COLUMNS)


def run_stream_captures_to_listings(
    spark: SparkSession, source_path: str, cache: DataFrame, out: str, files_per_batch: int | None = None
) -> DataFrame:
    """Append-only Parquet sink with a checkpoint: a restart resumes where it stopped
    and never writes a listing twice."""
    listings = stream_listings(read_stream(spark, source_path, files_per_batch), cache)
    writer = listings.writeStream.format("parquet").option("path", f"{out}/listings").outputMode("append")
    run_available(writer, f"{out}/checkpoint")
    return spark.read.parquet(f"{out}/listings").select("run_id", *CLEAN_COLUMNS)
