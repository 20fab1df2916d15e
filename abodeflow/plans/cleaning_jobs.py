"""Clean-only jobs over a saved raw listing table, and reports on it."""

from __future__ import annotations

import logging

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from abodeflow.functions.postcodes import address_key, format_postcode
from abodeflow.functions.prices import parse_price_int
from abodeflow.operators import clean, reports
from abodeflow.schemas import RAW_COLUMNS
from abodeflow.settings import CleanSettings, SiteSettings
from abodeflow.sources.delimited import read_raw_csv, write_clean_csv
from abodeflow.sources.tables import read_table
from abodeflow.sources.workspace import new_run_dir

log = logging.getLogger(__name__)

# Settings of the re-clean example: a higher floor, garages excluded, two postcode areas out.
RECLEAN_SETTINGS = CleanSettings(
    min_price=250000,
    excluded_listing_types=("land for sale", "plot for sale", "land to rent", "garage"),
    excluded_postcode_prefixes=("E", "W"),
    xor_key=0,
)


def saved_raw(spark: SparkSession, data_dir: str) -> DataFrame:
    """The saved raw table with '' read as NULL, as its text file would give it."""
    return clean.blank_raw_to_null(read_table(spark, data_dir, "saved_raw_listings"))


def run_clean(spark: SparkSession, raw: DataFrame, settings: CleanSettings, job: str) -> tuple[DataFrame, str, int]:
    """Clean and write the 21-column text table in one pass over the raw table: the
    funnel counts are observed on the raw rows while the write runs, then logged.
    Returns the clean table, its folder and the written row count."""
    funnel = Observation("cleaning_funnel")
    flags = clean.filter_flags(raw, settings)
    observed = raw.observe(
        funnel, F.count(F.lit(1)).alias("raw"), *[F.count_if(flag).alias(step) for step, flag in flags.items()]
    )
    out = new_run_dir(spark, job)
    rows = write_clean_csv(clean.clean_listings(observed, settings), f"{out}/clean")
    counts = funnel.get
    previous = counts["raw"]
    for step in clean.FUNNEL_STEPS:
        log.info("%s: %d rows (dropped %d)", step, counts[step], previous - counts[step])
        previous = counts[step]
    log.info("clean rows written: %d", rows)
    return clean.clean_listings(raw, settings), out, rows


def clean_saved_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean-only run with default settings; writes the clean table."""
    cleaned, _, _ = run_clean(spark, saved_raw(spark, data_dir), CleanSettings(), "clean_saved_listings")
    return cleaned


def clean_raw_file(spark: SparkSession, path: str, settings: CleanSettings = CleanSettings()) -> DataFrame:
    """Clean a raw listing text file, or a folder of them, and write the clean table.

    The file is UTF-8 with a header, commas and doubled quotes.  Columns are found by name, in
    any order; others than the raw ones are ignored."""
    try:
        raw = read_raw_csv(spark, path)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        raise FileNotFoundError(f"There is no raw listing file at {path}") from None
    cleaned, _, _ = run_clean(spark, raw, settings, "clean_raw_file")
    return cleaned


def reclean_with_settings(spark: SparkSession, data_dir: str, settings: CleanSettings = RECLEAN_SETTINGS) -> DataFrame:
    """Re-run cleaning on saved raw listings with other settings, in its own folder."""
    cleaned, _, _ = run_clean(spark, saved_raw(spark, data_dir), settings, "reclean_with_settings")
    return cleaned


def cleaning_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows left and dropped after each cleaning filter."""
    return clean.cleaning_funnel(saved_raw(spark, data_dir), CleanSettings())


def raw_field_fill_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """How often each raw column is filled."""
    return reports.raw_field_fill_rates(read_table(spark, data_dir, "saved_raw_listings"))


# ------------------------------------------------------------ single rules, shown alone


def exclude_listing_types(spark: SparkSession, data_dir: str, settings: CleanSettings = CleanSettings()) -> DataFrame:
    """Saved listings kept by the listing-type exclusion (land and plots dropped)."""
    raw = saved_raw(spark, data_dir)
    return raw.where(clean.keeps_listing_type(F.col("listing_name"), settings.excluded_listing_types)).select(
        "property_id", "listing_name"
    )


def parse_prices(spark: SparkSession, data_dir: str, settings: CleanSettings = CleanSettings()) -> DataFrame:
    """Saved listings with their parsed integer price, at or above the minimum price."""
    raw = saved_raw(spark, data_dir)
    return raw.select("property_id", "price", parse_price_int(F.col("price")).alias("price_int")).where(
        clean.keeps_price(F.col("price_int"), settings.min_price)
    )


def require_postcode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Saved listings that carry a postcode (whitespace-only values count as one)."""
    raw = read_table(spark, data_dir, "saved_raw_listings")
    return raw.where(clean.has_postcode(F.col("postal_code_raw"))).select(
        "property_id", F.col("postal_code_raw").alias("postal_code")
    )


# Prefixes of the prefix-exclusion example.
EXAMPLE_EXCLUDED_PREFIXES = ("E", "NQ1")


def exclude_postcode_prefixes(spark: SparkSession, data_dir: str, prefixes: tuple[str, ...] = EXAMPLE_EXCLUDED_PREFIXES) -> DataFrame:
    """Saved listings with a postcode, minus those starting with an excluded prefix."""
    raw = read_table(spark, data_dir, "saved_raw_listings")
    return raw.where(
        clean.has_postcode(F.col("postal_code_raw")) & clean.keeps_postcode_prefix(F.col("postal_code_raw"), prefixes)
    ).select("property_id", F.col("postal_code_raw").alias("postal_code"))


def default_room_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bedroom and bathroom counts with missing or zero values defaulted to one."""
    raw = read_table(spark, data_dir, "saved_raw_listings")
    return raw.select(
        "property_id",
        clean.default_room_count(F.col("num_beds_raw")).alias("num_beds"),
        clean.default_room_count(F.col("num_baths_raw")).alias("num_baths"),
    )


def fill_square_footage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Floor area: the raw value, else the first square-feet figure in the description."""
    raw = saved_raw(spark, data_dir)
    return raw.select(
        "property_id", clean.square_footage(F.col("square_footage_raw"), F.col("property_description")).alias("square_footage")
    )


def upgrade_image_url(spark: SparkSession, data_dir: str) -> DataFrame:
    """Main image pointed at its 1600x1200 rendition; listings without one dropped."""
    raw = read_table(spark, data_dir, "saved_raw_listings")
    return raw.select("property_id", clean.upgrade_image_url(F.col("image_url_raw")).alias("image_url")).where(
        clean.has_image(F.col("image_url"))
    )


def normalise_tenure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tenure type and remaining lease years from the raw tenure text."""
    raw = read_table(spark, data_dir, "saved_raw_listings")
    return raw.select(
        "property_id",
        clean.tenure_type(F.col("tenure")).alias("tenure_type"),
        clean.lease_years_remaining(F.col("tenure")).alias("lease_years_remaining"),
    )


def normalise_council_tax_band(spark: SparkSession, data_dir: str) -> DataFrame:
    """Council tax band as one letter A to H, else 'Ask agent'."""
    raw = read_table(spark, data_dir, "saved_raw_listings")
    return raw.select("property_id", clean.council_tax_band(F.col("council_tax_band")).alias("council_tax_band"))


def truncate_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Free-text fields cut to their published lengths (in characters)."""
    raw = read_table(spark, data_dir, "saved_raw_listings")
    limits = dict(clean.FIELD_LIMITS)
    limits["square_footage_raw"] = limits.pop("square_footage")
    return raw.select("property_id", *[clean.truncated(F.col(c), n).alias(c) for c, n in limits.items()])


def format_date_added(spark: SparkSession, data_dir: str) -> DataFrame:
    """Posting date rendered as DD/MM/YYYY from the raw timestamp text."""
    raw = read_table(spark, data_dir, "saved_raw_listings")
    return raw.select("property_id", "date_posted", clean.date_added(F.col("date_posted")).alias("date_added"))


def format_postcodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each distinct raw postcode in normalised form."""
    raw = read_table(spark, data_dir, "saved_raw_listings")
    codes = raw.where(F.col("postal_code_raw").isNotNull()).select("postal_code_raw").distinct()
    return codes.select("postal_code_raw", format_postcode(F.col("postal_code_raw")).alias("postcode"))


def address_keys(spark: SparkSession, data_dir: str, site: SiteSettings = SiteSettings()) -> DataFrame:
    """Each distinct address with the key used to look its postcode up."""
    raw = read_table(spark, data_dir, "saved_raw_listings")
    addrs = raw.where(F.col("property_address").isNotNull()).select("property_address").distinct()
    return addrs.select("property_address", address_key(F.col("property_address"), site.location_name).alias("address_key"))


# DuckDB statements of the same results, used by the tests.
_RAW_NULLED_SQL = "SELECT " + ", ".join(
    f"nullif({c}, '') AS {c}" for c in RAW_COLUMNS
) + " FROM saved_raw_listings"

_PRICE_INT_SQL = """coalesce(CASE WHEN regexp_matches(replace(price, ',', ''), '^[+-]?(\\d+\\.?\\d*|\\.\\d+)([eE][+-]?\\d+)?$')
  THEN TRY_CAST(trunc(TRY_CAST(replace(price, ',', '') AS DOUBLE)) AS BIGINT) END, 0)"""

PARSE_PRICES_SQL = f"""
SELECT property_id, price, {_PRICE_INT_SQL} AS price_int FROM ({_RAW_NULLED_SQL}) WHERE {_PRICE_INT_SQL} >= 100000
"""

REQUIRE_POSTCODE_SQL = """
SELECT property_id, postal_code_raw AS postal_code FROM saved_raw_listings WHERE postal_code_raw IS NOT NULL AND postal_code_raw <> ''
"""

DEFAULT_ROOM_COUNTS_SQL = """
SELECT property_id,
  CASE WHEN num_beds_raw IS NULL OR num_beds_raw IN ('', '0') THEN '1' ELSE num_beds_raw END AS num_beds,
  CASE WHEN num_baths_raw IS NULL OR num_baths_raw IN ('', '0') THEN '1' ELSE num_baths_raw END AS num_baths
FROM saved_raw_listings
"""

NORMALISE_COUNCIL_TAX_BAND_SQL = """
SELECT property_id, CASE WHEN trim(coalesce(council_tax_band, '')) IN ('A','B','C','D','E','F','G','H')
  THEN trim(coalesce(council_tax_band, '')) ELSE 'Ask agent' END AS council_tax_band
FROM saved_raw_listings
"""

EXCLUDE_LISTING_TYPES_SQL = f"""
SELECT property_id, listing_name FROM ({_RAW_NULLED_SQL})
WHERE NOT contains(lower(listing_name), 'land for sale') AND NOT contains(lower(listing_name), 'plot for sale')
  AND NOT contains(lower(listing_name), 'land to rent')
"""

RAW_FIELD_FILL_RATES_SQL = " UNION ALL ".join(
    f"SELECT '{c}' AS field, count(*) AS rows, count(*) FILTER (WHERE {c} IS NULL OR {c} = '') AS empty, "
    f"CASE WHEN count(*) > 0 THEN (count(*) - count(*) FILTER (WHERE {c} IS NULL OR {c} = ''))::DOUBLE / count(*) END AS fill_rate "
    f"FROM saved_raw_listings"
    for c in RAW_COLUMNS
)

_STRIP_SQL = "regexp_replace(regexp_replace(coalesce({c}, ''), '^[\\s\\x{{A0}}]+', ''), '[\\s\\x{{A0}}]+$', '')"


def _strip_sql(column: str) -> str:
    return _STRIP_SQL.format(c=column)


CLEAN_SAVED_LISTINGS_SQL = f"""
WITH r AS ({_RAW_NULLED_SQL}),
p AS (SELECT *, {_PRICE_INT_SQL} AS price_int,
        regexp_replace(image_url_raw, '/u/[0-9]+/[0-9]+/', '/u/1600/1200/') AS image_url FROM r),
f AS (SELECT * FROM p
      WHERE NOT contains(lower(listing_name), 'land for sale') AND NOT contains(lower(listing_name), 'plot for sale')
        AND NOT contains(lower(listing_name), 'land to rent')
        AND price_int >= 100000 AND postal_code_raw IS NOT NULL AND postal_code_raw <> ''
        AND image_url IS NOT NULL AND image_url <> '')
SELECT property_id AS original_property_id, property_id,
  substr(coalesce(listing_name, ''), 1, 50) AS listing_name,
  substr(coalesce(property_address, ''), 1, 150) AS property_address,
  postal_code_raw AS postal_code, source_url,
  coalesce(CASE WHEN regexp_matches(substr(coalesce(date_posted, ''), 1, 10), '^[0-9]{{4}}-[0-9]{{1,2}}-[0-9]{{1,2}}$')
                THEN strftime(TRY_CAST(substr(date_posted, 1, 10) AS DATE), '%d/%m/%Y') END, '') AS date_added,
  substr(coalesce(property_description, ''), 1, 20000) AS property_description,
  image_url,
  CASE WHEN num_beds_raw IS NULL OR num_beds_raw IN ('', '0') THEN '1' ELSE num_beds_raw END AS num_beds,
  CASE WHEN num_baths_raw IS NULL OR num_baths_raw IN ('', '0') THEN '1' ELSE num_baths_raw END AS num_baths,
  substr(coalesce(broker_name, ''), 1, 75) AS broker_name,
  substr(coalesce(broker_phone, ''), 1, 30) AS broker_phone,
  price_int::VARCHAR AS price,
  substr(CASE WHEN coalesce(square_footage_raw, '') <> '' THEN square_footage_raw
         ELSE replace(regexp_extract(coalesce(property_description, ''), '([0-9,]+)\\s*sq\\.?\\s*ft', 1), ',', '') END, 1, 20)
    AS square_footage,
  CASE WHEN {_strip_sql('council_tax_band')} IN ('A','B','C','D','E','F','G','H') THEN {_strip_sql('council_tax_band')}
       ELSE 'Ask agent' END AS council_tax_band,
  coalesce(features_json, '') AS features_json,
  coalesce(num_images, '0') AS num_images,
  coalesce(all_image_urls_json, '') AS all_image_urls_json,
  CASE WHEN {_strip_sql('tenure')} = 'Freehold' THEN 'Freehold'
       WHEN starts_with({_strip_sql('tenure')}, 'Leasehold') THEN 'Leasehold'
       WHEN {_strip_sql('tenure')} = 'Share of freehold' THEN 'Share of freehold'
       ELSE 'Ask agent' END AS tenure_type,
  nullif(regexp_extract({_strip_sql('tenure')}, '\\(([0-9]+)\\s+years?\\)', 1), '') AS lease_years_remaining
FROM f
"""

CLEANING_FUNNEL_SQL = f"""
WITH r AS ({_RAW_NULLED_SQL}),
k AS (SELECT
  coalesce(NOT contains(lower(listing_name), 'land for sale') AND NOT contains(lower(listing_name), 'plot for sale')
           AND NOT contains(lower(listing_name), 'land to rent'), false) AS k1,
  {_PRICE_INT_SQL} >= 100000 AS p,
  postal_code_raw IS NOT NULL AND postal_code_raw <> '' AS c,
  coalesce(regexp_replace(image_url_raw, '/u/[0-9]+/[0-9]+/', '/u/1600/1200/') <> '', false) AS i
  FROM r),
s AS (SELECT count(*) AS s0, count(*) FILTER (WHERE k1) AS s1, count(*) FILTER (WHERE k1 AND p) AS s2,
        count(*) FILTER (WHERE k1 AND p AND c) AS s3, count(*) FILTER (WHERE k1 AND p AND c) AS s4,
        count(*) FILTER (WHERE k1 AND p AND c AND i) AS s5 FROM k)
SELECT 0::INTEGER AS step_no, 'raw' AS step, s0 AS remaining, 0::BIGINT AS dropped FROM s
UNION ALL SELECT 1, 'exclude_listing_types', s1, s0 - s1 FROM s
UNION ALL SELECT 2, 'min_price', s2, s1 - s2 FROM s
UNION ALL SELECT 3, 'require_postcode', s3, s2 - s3 FROM s
UNION ALL SELECT 4, 'exclude_postcode_prefixes', s4, s3 - s4 FROM s
UNION ALL SELECT 5, 'require_image', s5, s4 - s5 FROM s
"""
