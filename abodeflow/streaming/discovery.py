"""Stream of search result pages to per-run ID lists."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from abodeflow.operators.discovery import extract_listing_ids
from abodeflow.streaming.common import read_stream, run_available


def new_listing_ids(pages: DataFrame) -> DataFrame:
    """(run_id, property_id, first_page_id) the first time an ID is seen in a run.
    The dedup state holds one key per (run, ID) for the life of the checkpoint."""
    ids = extract_listing_ids(pages, keep=("page_id", "run_id"))
    return ids.dropDuplicates(["run_id", "property_id"]).select(
        "run_id", "property_id", F.col("page_id").alias("first_page_id")
    )


def run_stream_collect_listing_ids(spark: SparkSession, source_path: str, out: str, files_per_batch: int | None = None) -> DataFrame:
    """Append each new ID to its run's list (Parquet, by run); exactly once across
    restarts thanks to the checkpoint and the file sink's log."""
    ids = new_listing_ids(read_stream(spark, source_path, files_per_batch))
    writer = ids.writeStream.format("parquet").option("path", f"{out}/ids").partitionBy("run_id").outputMode("append")
    run_available(writer, f"{out}/checkpoint")
    return spark.read.parquet(f"{out}/ids").select("run_id", "property_id", "first_page_id")
