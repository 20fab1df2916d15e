"""Shared pieces of the streaming jobs."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def read_stream(spark: SparkSession, path: str, files_per_batch: int | None = None) -> DataFrame:
    """A Parquet table read as a stream, schema taken from the files.  A table stored
    as a single local file is watched through its folder with a file-name filter (a
    file stream source watches folders)."""
    schema = spark.read.parquet(path).schema
    reader = spark.readStream.schema(schema)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    local = path[len("file:"):] if path.startswith("file:") else path
    if "://" not in local and os.path.isfile(local):
        folder, name = os.path.split(local)
        return reader.option("pathGlobFilter", name).parquet(folder)
    return reader.parquet(path)


def run_available(query_builder, checkpoint: str):
    """Start ``query_builder`` (a DataStreamWriter) on what is available now, and wait."""
    query = query_builder.option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    query.awaitTermination()
    return query


def latest_per_key(updates: DataFrame, key: list[str], version_col: str = "batch_id") -> DataFrame:
    """For each key, the row written by the latest batch."""
    values = [c for c in updates.columns if c not in key and c != version_col]
    latest = F.max_by(F.struct(*values), F.col(version_col))
    return updates.groupBy(*key).agg(latest.alias("v")).select(*key, "v.*")
