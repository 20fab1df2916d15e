"""Pictures of published listings."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from abodeflow.operators.clean import upgrade_image_url


def image_download_list(listings: DataFrame) -> DataFrame:
    """(url, property_ids, is_main): each picture once, at its largest rendition.

    ``listings`` has one clean row a listing.  ``is_main`` tells whether any of the listings
    has it as its main image.  An ``image_url`` that holds a JSON list stands for the list's
    elements, the first of which is the main image."""
    main = F.coalesce(
        F.when(F.col("image_url").rlike(r"^\s*\["), F.from_json("image_url", "array<string>")), F.array("image_url"))
    gallery = F.coalesce(F.from_json("all_image_urls_json", "array<string>"), F.array().cast("array<string>"))
    shown = F.concat(
        F.transform(main, lambda url, place: F.struct(url.alias("url"), (place == 0).alias("is_main"))),
        F.transform(gallery, lambda url: F.struct(url.alias("url"), F.lit(False).alias("is_main"))))
    return (
        listings.select("original_property_id", F.inline(shown))
        .where(F.col("url") != "")
        .groupBy(upgrade_image_url(F.col("url")).alias("url"))
        .agg(F.sort_array(F.collect_set("original_property_id")).alias("property_ids"), F.max("is_main").alias("is_main"))
    )
