"""Every job by name, for the command line."""

from __future__ import annotations

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from abodeflow.plans import (
    capture_jobs,
    cleaning_jobs,
    discovery_jobs,
    extraction_jobs,
    history_jobs,
    listing_jobs,
    postcode_jobs,
    stream_jobs,
)

_MODULES = (capture_jobs, cleaning_jobs, discovery_jobs, extraction_jobs, history_jobs, listing_jobs, postcode_jobs, stream_jobs)
_HELPERS = {"saved_raw", "run_clean", "listing_ids_with_order", "extracted_ok_pages",
            "last_value", "published_listings", "latest_listings", "store_pages", "raw_listing_rows", "listings_from_captures"}


def jobs() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Public jobs of the plan modules that take ``(spark, data_dir)`` or ``(spark, path)``."""
    found = {}
    for module in _MODULES:
        for name, fn in inspect.getmembers(module, inspect.isfunction):
            if fn.__module__ != module.__name__ or name.startswith("_") or name in _HELPERS:
                continue
            params = list(inspect.signature(fn).parameters)
            if params[:2] in (["spark", "data_dir"], ["spark", "path"]):
                found[name] = fn
    return dict(sorted(found.items()))
