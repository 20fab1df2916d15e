"""Column lists of the raw and clean listing tables and the input tables."""

from __future__ import annotations

# The 28 raw listing columns, in file order.
RAW_COLUMNS: tuple[str, ...] = (
    "property_id",
    "source_url",
    "listing_name",
    "property_address",
    "postal_code_raw",
    "price",
    "price_currency",
    "availability",
    "date_posted",
    "num_beds_raw",
    "num_baths_raw",
    "square_footage_raw",
    "tenure",
    "council_tax_band",
    "features_json",
    "property_description",
    "image_url_raw",
    "num_images",
    "all_image_urls_json",
    "broker_name",
    "broker_phone",
    "og_title",
    "meta_description",
    "jsonld_name",
    "jsonld_description",
    "jsonld_url",
    "additional_properties_json",
    "scrape_timestamp",
)

# The 21 clean listing columns, in file order.
CLEAN_COLUMNS: tuple[str, ...] = (
    "original_property_id",
    "property_id",
    "listing_name",
    "property_address",
    "postal_code",
    "source_url",
    "date_added",
    "property_description",
    "image_url",
    "num_beds",
    "num_baths",
    "broker_name",
    "broker_phone",
    "price",
    "square_footage",
    "council_tax_band",
    "features_json",
    "num_images",
    "all_image_urls_json",
    "tenure_type",
    "lease_years_remaining",
)

RAW_DDL = ", ".join(f"{c} string" for c in RAW_COLUMNS)
CLEAN_DDL = ", ".join(f"{c} string" for c in CLEAN_COLUMNS)
