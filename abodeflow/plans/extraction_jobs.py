"""Extraction jobs over captured detail pages.

Pages are parsed where they are read (no shuffle of html).  Delivery copies of a
capture are identical, so they are dropped after extraction, on the small extracted
rows, keyed by capture_id.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from abodeflow.operators import captures, extract, reports
from abodeflow.schemas import RAW_COLUMNS
from abodeflow.settings import SiteSettings
from abodeflow.sources.archive import read_archive, write_archive
from abodeflow.sources.delimited import read_raw_csv, write_raw_csv
from abodeflow.sources.tables import read_table
from abodeflow.sources.workspace import new_run_dir


def _captures(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "listing_captures")


def _parsed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every capture with html, parsed."""
    pages = _captures(spark, data_dir).where(F.col("html").isNotNull())
    return extract.parse_pages(pages)


def _one_per_capture(df: DataFrame) -> DataFrame:
    """Drop delivery copies.  Copies of a capture are identical and extraction is
    deterministic, so their extracted rows are identical too: a hash ``distinct`` (with
    map-side merging) gives one row per capture_id without sorting wide rows."""
    return df.distinct()


def extracted_ok_pages(spark: SparkSession, data_dir: str, site: SiteSettings = SiteSettings()) -> DataFrame:
    """Every ok capture extracted, with its reject reason; one row per capture_id."""
    pages = captures.ok_pages(_captures(spark, data_dir))
    out = extract.extract_pages(pages, site, keep=("capture_id", "run_id", "attempt", "fetched_at"))
    return _one_per_capture(out)


def select_jsonld(spark: SparkSession, data_dir: str) -> DataFrame:
    """The listing JSON-LD block of each page, or NULL."""
    return _one_per_capture(_parsed(spark, data_dir).select("capture_id", "jsonld"))


def _with_listing_block(spark: SparkSession, data_dir: str) -> DataFrame:
    return _parsed(spark, data_dir).where(F.col("jsonld").isNotNull())


def extract_offer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Price, currency and availability of the offer (pages with a bad offer excluded)."""
    df = _with_listing_block(spark, data_dir)
    kind = extract.offers_kind()
    df = df.where(kind.isNull() | kind.startswith("OBJECT"))
    cols = extract.offer_columns()
    return _one_per_capture(df.select("capture_id", *[c.alias(n) for n, c in cols.items()]))


def extract_jsonld_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Posting date, main image, name, description and URL of the listing block."""
    cols = extract.jsonld_field_columns()
    return _one_per_capture(
        _with_listing_block(spark, data_dir).select("capture_id", *[c.alias(n) for n, c in cols.items()])
    )


def extract_rooms_and_area(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bedrooms, bathrooms and floor area from the listing block, last truthy value winning."""
    cols = extract.room_and_area_columns()
    return _one_per_capture(
        _with_listing_block(spark, data_dir).select("capture_id", *[c.alias(n) for n, c in cols.items()])
    )


def extract_additional_properties(spark: SparkSession, data_dir: str) -> DataFrame:
    """The listing block's additional properties as compact JSON text."""
    return _one_per_capture(
        _with_listing_block(spark, data_dir).select(
            "capture_id", extract.additional_properties_json().alias("additional_properties_json")
        )
    )


def extract_title(spark: SparkSession, data_dir: str) -> DataFrame:
    """Listing name from the page heading, its embedded address removed."""
    return _one_per_capture(_parsed(spark, data_dir).select("capture_id", extract.listing_name().alias("listing_name")))


def extract_address(spark: SparkSession, data_dir: str) -> DataFrame:
    """The property address from the page's first address element."""
    return _one_per_capture(
        _parsed(spark, data_dir).select("capture_id", extract.property_address().alias("property_address"))
    )


def extract_description(spark: SparkSession, data_dir: str) -> DataFrame:
    """The full description with whitespace collapsed."""
    return _one_per_capture(
        _parsed(spark, data_dir).select("capture_id", extract.property_description().alias("property_description"))
    )


def extract_meta_tags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Social title and meta description of each page."""
    cols = extract.meta_columns()
    return _one_per_capture(_parsed(spark, data_dir).select("capture_id", *[c.alias(n) for n, c in cols.items()]))


def extract_labelled_facts(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per (page, lower-cased label), the last repeat winning."""
    facts = extract.last_fact_per_label(extract.labelled_facts())
    per_page = _one_per_capture(_parsed(spark, data_dir).select("capture_id", facts.alias("facts")))
    return per_page.select("capture_id", F.explode("facts").alias("f")).select(
        "capture_id", F.col("f.label").alias("label"), F.col("f.value").alias("value")
    )


def extract_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """The bullet-point feature list as JSON text, with its length."""
    texts = extract.feature_texts()
    return _one_per_capture(
        _parsed(spark, data_dir).select(
            "capture_id",
            extract.json_list_or_blank(texts).alias("features_json"),
            F.size(texts).cast("int").alias("num_features"),
        )
    )


def extract_gallery(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ordered distinct gallery image URLs, preferring the 1024x768 rendition."""
    return _one_per_capture(_parsed(spark, data_dir).select("capture_id", extract.gallery_urls().alias("gallery_urls")))


def extract_cdn_images(spark: SparkSession, data_dir: str, site: SiteSettings = SiteSettings()) -> DataFrame:
    """Final image list: the gallery, else CDN image links found anywhere in the page."""
    images = extract.image_list(F.col("html"), site.image_cdn_domain)
    return _one_per_capture(
        _parsed(spark, data_dir).select(
            "capture_id",
            F.when(F.size(images) > 0, F.size(images).cast("string")).otherwise(F.lit("")).alias("num_images"),
            extract.json_list_or_blank(images).alias("all_image_urls_json"),
        )
    )


def extract_broker_name(spark: SparkSession, data_dir: str) -> DataFrame:
    """The agent's name, falling back to the logo's alternative text."""
    return _one_per_capture(_parsed(spark, data_dir).select("capture_id", extract.broker_name().alias("broker_name")))


def extract_broker_phone(spark: SparkSession, data_dir: str) -> DataFrame:
    """The agent's UK phone number from the contact block."""
    return _one_per_capture(_parsed(spark, data_dir).select("capture_id", extract.broker_phone().alias("broker_phone")))


def extract_postcode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Postcode found in the address, social title or meta description, formatted."""
    return _one_per_capture(
        _parsed(spark, data_dir).select(
            "capture_id", extract.postal_code_raw(extract.property_address()).alias("postal_code_raw")
        )
    )


def raw_listing_rows(spark: SparkSession, data_dir: str, site: SiteSettings = SiteSettings(),
                     columns: Sequence[str] = RAW_COLUMNS) -> DataFrame:
    """The raw record of every usable ok page, or some columns of it (no files written).
    Only those columns are shuffled to drop delivery copies."""
    out = extract.extract_pages(captures.ok_pages(_captures(spark, data_dir)), site, keep=("capture_id",))
    return _one_per_capture(out.where(F.col("reject_reason").isNull()).select("capture_id", *columns))


def extract_raw_listings(spark: SparkSession, data_dir: str, site: SiteSettings = SiteSettings()) -> DataFrame:
    """The 28-column raw record of every usable ok page.  Pages are parsed once and
    written with their reject reason; rejected pages are set aside in a quarantine
    folder (capture, listing, run and reason) and the usable rows are returned."""
    out = new_run_dir(spark, "extract_raw_listings")
    extracted_ok_pages(spark, data_dir, site).write.mode("errorifexists").parquet(f"{out}/extracted")
    extracted = spark.read.parquet(f"{out}/extracted")
    extracted.where(F.col("reject_reason").isNotNull()).select(
        "capture_id", "property_id", "run_id", F.col("reject_reason").alias("reason")
    ).write.mode("errorifexists").parquet(f"{out}/rejects")
    return extracted.where(F.col("reject_reason").isNull()).select("capture_id", *RAW_COLUMNS)


def extraction_rejects(spark: SparkSession, data_dir: str, site: SiteSettings = SiteSettings()) -> DataFrame:
    """Ok pages that cannot give a listing, with the reason."""
    pages = captures.ok_pages(_captures(spark, data_dir))
    parsed = extract.parse_pages(pages).select(
        "capture_id", "property_id", "run_id", extract.reject_reason().alias("reason")
    )
    return _one_per_capture(parsed.where(F.col("reason").isNotNull()))


def debug_detail_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each rejected page: which structures exist."""
    pages = captures.ok_pages(_captures(spark, data_dir)).where(F.col("html").isNotNull())
    parsed = extract.parse_pages(pages)
    cols = reports.debug_detail_columns()
    out = parsed.select(
        "capture_id", extract.reject_reason().alias("reason"), *[c.alias(n) for n, c in cols.items()]
    ).where(F.col("reason").isNotNull())
    return _one_per_capture(out)


def preview_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Readable preview: one row per extracted field."""
    return reports.preview_fields(raw_listing_rows(spark, data_dir))


def write_raw_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write extracted raw listings as the 28-column text table and read it back."""
    raw = raw_listing_rows(spark, data_dir)
    path = f"{new_run_dir(spark, 'write_raw_listings')}/raw"
    write_raw_csv(raw, path)
    return read_raw_csv(spark, path)


def store_pages(spark: SparkSession, data_dir: str) -> str:
    """Store every captured page by kind and run; returns the archive's path."""
    detail = captures.drop_delivery_copies(_captures(spark, data_dir)).select(
        F.lit("detail").alias("kind"),
        F.col("capture_id").alias("page_id"),
        "run_id",
        "property_id",
        "status",
        "html",
        "fetched_at",
    )
    search = read_table(spark, data_dir, "search_result_pages").select(
        F.lit("search").alias("kind"),
        "page_id",
        "run_id",
        F.lit(None).cast("string").alias("property_id"),
        F.lit(None).cast("int").alias("status"),
        "html",
        "fetched_at",
    )
    path = f"{new_run_dir(spark, 'archive_pages')}/pages"
    write_archive(detail.unionByName(search), path)
    return path


def archive_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store every captured page by kind and run, and return the archive as reloaded."""
    return read_archive(spark, store_pages(spark, data_dir))
