"""Postcode enrichment jobs and ID obfuscation."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from abodeflow.operators import clean, postcodes
from abodeflow.plans.extraction_jobs import raw_listing_rows
from abodeflow.settings import SiteSettings
from abodeflow.sources.geocode_cache import refreshed_cache
from abodeflow.sources.tables import read_table

# Example key of the obfuscation job.
EXAMPLE_XOR_KEY = 7997

# What a postcode lookup needs of a listing.
LOOKUP_COLUMNS = ("property_address", "postal_code_raw")


def geocode_misses(spark: SparkSession, data_dir: str, site: SiteSettings = SiteSettings()) -> DataFrame:
    """Address keys of extracted listings that need a geocoder answer."""
    raw = raw_listing_rows(spark, data_dir, site, LOOKUP_COLUMNS)
    return postcodes.geocode_misses(raw, read_table(spark, data_dir, "geocode_cache"), site.location_name)


def load_geocode_responses(spark: SparkSession, data_dir: str) -> DataFrame:
    """The postcode of each stored geocoder answer ('' when it has none)."""
    return postcodes.load_geocode_responses(read_table(spark, data_dir, "geocode_responses"))


def fill_postcodes(spark: SparkSession, data_dir: str, site: SiteSettings = SiteSettings()) -> DataFrame:
    """Each extracted listing's postcode after the cache fill, with its source."""
    raw = raw_listing_rows(spark, data_dir, site, LOOKUP_COLUMNS)
    filled = postcodes.fill_postcodes(raw, read_table(spark, data_dir, "geocode_cache"), site.location_name)
    return filled.select("capture_id", "postal_code_raw", F.col("postcode_source").alias("source"))


def refresh_geocode_cache(spark: SparkSession, data_dir: str, table: str | None = None) -> DataFrame:
    """Insert-only merge of geocoder answers into the lasting cache table."""
    return refreshed_cache(spark, data_dir, table).select("address_key", "postcode")


def obfuscate_ids(spark: SparkSession, data_dir: str, key: int = EXAMPLE_XOR_KEY) -> DataFrame:
    """Each captured listing ID with its XOR-obfuscated form."""
    ids = read_table(spark, data_dir, "listing_captures").select("property_id").distinct()
    return ids.select(
        F.col("property_id").alias("original_property_id"),
        clean.obfuscated_id(F.col("property_id"), key).alias("property_id"),
    )


# DuckDB statement of the same result, used by the tests.
LOAD_GEOCODE_RESPONSES_SQL = """
WITH r AS (SELECT address_key, received_at,
  CASE WHEN json_valid(body) AND json_type(body::JSON) = 'ARRAY'
        AND json_type(body::JSON, '$[0]') = 'OBJECT' AND json_type(body::JSON, '$[0].address') = 'OBJECT'
        AND json_type(body::JSON, '$[0].address.postcode') = 'VARCHAR'
       THEN upper(trim(json_extract_string(body::JSON, '$[0].address.postcode'))) END AS s
  FROM geocode_responses)
SELECT address_key, received_at,
  CASE WHEN s IS NULL THEN ''
       WHEN length(replace(s, ' ', '')) >= 5
       THEN left(replace(s, ' ', ''), length(replace(s, ' ', '')) - 3) || ' ' || right(replace(s, ' ', ''), 3)
       ELSE s END AS postcode
FROM r
"""
