"""Postcode enrichment: lookup keys, cache misses, stored geocoder answers, fill.

Geocoder answers arrive as a table; the cache is a dimension table keyed by address
key, where '' is a cached negative answer.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from abodeflow.functions.postcodes import address_key, format_postcode

SOURCE_PAGE = "page"
SOURCE_CACHE = "cache"
SOURCE_NONE = "none"


def needs_lookup():
    return (F.col("postal_code_raw") == "") & (F.col("property_address") != "")


def with_address_key(raw: DataFrame, location_name: str | Column = "") -> DataFrame:
    """Add ``address_key`` for rows that need a lookup; NULL for the others and for
    empty keys (an empty key is never looked up)."""
    key = address_key(F.col("property_address"), location_name)
    return raw.withColumn("address_key", F.when(needs_lookup() & (key != ""), key))


def geocode_misses(raw: DataFrame, cache: DataFrame, location_name: str = "") -> DataFrame:
    """Distinct keys that need an answer and are not cached (a cached '' is a hit)."""
    keys = with_address_key(raw, location_name).where(F.col("address_key").isNotNull())
    return keys.select("address_key").distinct().join(
        cache.select("address_key"), "address_key", "left_anti"
    )


def response_postcode(body):
    """Postcode of the first place in a stored answer, formatted; '' otherwise.

    The answer must be one whole JSON array.  Keys may repeat; the last one counts.  Text after
    the array is found by counting it inside another array and inside an object."""
    alone = (F.json_array_length(F.concat(F.lit("["), body, F.lit("]"))) == 1) & F.json_object_keys(
        F.concat(F.lit('{"v":'), body, F.lit("}"))).isNotNull()
    options = {"allowSingleQuotes": "false"}
    first = F.get(F.from_json(body, "array<string>", options), 0)
    value = F.from_json(first, "struct<address:struct<postcode:variant>>", options)["address"]["postcode"]
    is_text = alone & body.rlike(r"^\s*\[\s*\{") & (F.schema_of_variant(value) == "STRING")
    return F.when(is_text, format_postcode(F.try_variant_get(value, "$", "string"))).otherwise(F.lit(""))


def load_geocode_responses(responses: DataFrame) -> DataFrame:
    return responses.select("address_key", "received_at", response_postcode(F.col("body")).alias("postcode"))


def new_cache_entries(cache: DataFrame, responses: DataFrame) -> DataFrame:
    """One entry per answered key not yet cached: the earliest answer's postcode."""
    answers = load_geocode_responses(responses).where(
        F.col("address_key").isNotNull() & (F.col("address_key") != "")
    )
    earliest = answers.groupBy("address_key").agg(
        F.min_by("postcode", "received_at").alias("postcode")
    )
    return earliest.join(cache.select("address_key"), "address_key", "left_anti")


def refresh_geocode_cache(cache: DataFrame, responses: DataFrame) -> DataFrame:
    """Cached rows unchanged, plus new keys; existing keys are never rewritten."""
    return cache.select("address_key", "postcode").unionByName(new_cache_entries(cache, responses))


def fill_postcodes(raw: DataFrame, cache: DataFrame, location_name: str | Column = "") -> DataFrame:
    """Fill an empty page postcode from the cache by address key; add
    ``postcode_source`` ('page', 'cache' or 'none').  Never adds or removes rows.

    One left join.  Rows that need no lookup carry a unique placeholder key (so they
    spread evenly instead of piling up on a NULL key) and the join condition also
    requires the lookup flag, so a placeholder can never match.  The cache side is
    unique per key."""
    keyed = with_address_key(raw, location_name).withColumn(
        "_lookup", F.col("address_key").isNotNull()
    )
    placeholder = F.concat(F.lit("\u0000"), F.rand(1).cast("string"))
    keyed = keyed.withColumn("_key", F.coalesce(F.col("address_key"), placeholder))
    cached = cache.select(F.col("address_key").alias("_ckey"), F.col("postcode").alias("_cached"))
    joined = keyed.join(cached, (F.col("_key") == F.col("_ckey")) & F.col("_lookup"), "left")
    source = (
        F.when(F.col("_cached").isNotNull(), F.lit(SOURCE_CACHE))
        .when(F.col("_lookup"), F.lit(SOURCE_NONE))
        .when(F.col("postal_code_raw") != "", F.lit(SOURCE_PAGE))
        .otherwise(F.lit(SOURCE_NONE))
    )
    postal = F.when(F.col("_lookup"), F.coalesce(F.col("_cached"), F.lit(""))).otherwise(F.col("postal_code_raw"))
    return joined.withColumn("postcode_source", source).withColumn("postal_code_raw", postal).select(
        *raw.columns, "postcode_source"
    )
