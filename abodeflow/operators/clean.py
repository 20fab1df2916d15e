"""Cleaning: raw listing rows to the 21-column publishable listing table.

Every step is a column expression or a filter, so the whole job is one narrow stage:
no shuffle and no Python.  Filters run first, in a fixed order, and the counts of rows
they keep are what the cleaning funnel reports.  Input values '' must already be NULL
(``blank_raw_to_null``), as a saved text table gives them back.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from abodeflow.functions.prices import parse_price_int
from abodeflow.functions.text import blank_to_null, strip_ws
from abodeflow.schemas import CLEAN_COLUMNS, RAW_COLUMNS
from abodeflow.settings import CleanSettings

# First square-feet figure in a description (case-sensitive).
SQFT_PATTERN = r"(?U)([\d,]+)\s*sq\.?\s*ft"
# Resolution segment of an image URL; only the first one is rewritten.
IMAGE_SIZE_FIRST = r"(?sU)^(.*?)/u/\d+/\d+/"
IMAGE_SIZE_LARGEST = "$1/u/1600/1200/"
# Remaining lease stated in the tenure text.
LEASE_YEARS = r"(?U)\((\d+)\s+years?\)"
# Valid council tax bands.
TAX_BANDS = ("A", "B", "C", "D", "E", "F", "G", "H")
# Free-text limits in characters.
FIELD_LIMITS = {
    "listing_name": 50,
    "property_address": 150,
    "property_description": 20000,
    "broker_name": 75,
    "broker_phone": 30,
    "square_footage": 20,
}

FUNNEL_STEPS = (
    "raw",
    "exclude_listing_types",
    "min_price",
    "require_postcode",
    "exclude_postcode_prefixes",
    "require_image",
)


def blank_raw_to_null(raw: DataFrame, columns: Sequence[str] = RAW_COLUMNS) -> DataFrame:
    """'' to NULL in the raw columns, keeping any other columns as they are."""
    cols = set(columns)
    return raw.select(
        *[blank_to_null(F.col(c)).alias(c) if c in cols else F.col(c) for c in raw.columns]
    )


# ---------------------------------------------------------------- predicates


def keeps_listing_type(name: Column, terms: Sequence[str]) -> Column:
    """No term occurs literally in the lower-cased name.  A NULL name fails unless there
    are no terms.  Terms are used as given (not lower-cased)."""
    keep = F.lit(True)
    lowered = F.lower(name)
    for term in terms:
        keep = keep & ~lowered.contains(F.lit(term))
    return keep


def keeps_price(price_int: Column, min_price: int) -> Column:
    return price_int >= min_price


def has_postcode(postal_code_raw: Column) -> Column:
    return postal_code_raw.isNotNull() & (postal_code_raw != "")


def keeps_postcode_prefix(postal_code: Column, prefixes: Sequence[str]) -> Column:
    """No prefix starts the upper-cased, space-free postcode (prefixes as given)."""
    if not prefixes:
        return F.lit(True)
    squashed = F.replace(F.upper(postal_code), F.lit(" "), F.lit(""))
    hit = F.lit(False)
    for prefix in prefixes:
        hit = hit | squashed.startswith(F.lit(prefix))
    return ~hit


def upgrade_image_url(image_url_raw: Column) -> Column:
    return F.regexp_replace(image_url_raw, IMAGE_SIZE_FIRST, IMAGE_SIZE_LARGEST)


def has_image(image_url: Column) -> Column:
    return image_url.isNotNull() & (image_url != "")


# ---------------------------------------------------------------- value rules


def default_room_count(raw: Column) -> Column:
    return F.when(raw.isNull() | raw.isin("", "0"), F.lit("1")).otherwise(raw)


def square_footage(raw: Column, description: Column) -> Column:
    from_desc = F.replace(
        F.regexp_extract(F.coalesce(description, F.lit("")), SQFT_PATTERN, 1), F.lit(","), F.lit("")
    )
    return F.when(F.coalesce(raw, F.lit("")) != "", raw).otherwise(from_desc)


def tenure_type(tenure: Column) -> Column:
    t = strip_ws(F.coalesce(tenure, F.lit("")))
    return (
        F.when(t == "Freehold", F.lit("Freehold"))
        .when(t.startswith("Leasehold"), F.lit("Leasehold"))
        .when(t == "Share of freehold", F.lit("Share of freehold"))
        .otherwise(F.lit("Ask agent"))
    )


def lease_years_remaining(tenure: Column) -> Column:
    t = strip_ws(F.coalesce(tenure, F.lit("")))
    return F.nullif(F.regexp_extract(t, LEASE_YEARS, 1), F.lit(""))


def council_tax_band(band: Column) -> Column:
    b = strip_ws(F.coalesce(band, F.lit("")))
    return F.when(b.isin(*TAX_BANDS), b).otherwise(F.lit("Ask agent"))


def obfuscated_id(property_id: Column, key: int) -> Column:
    """The ID read as a signed 64-bit integer XOR ``key``, as text.  Key 0 leaves the
    text unchanged.  A non-integer ID fails the job."""
    if not key:
        return property_id
    as_long = property_id.try_cast("bigint")
    checked = F.when(
        property_id.isNotNull() & as_long.isNull(),
        F.raise_error(F.concat(F.lit("listing ID is not an integer: "), property_id)),
    ).otherwise(as_long)
    return checked.cast("bigint").bitwiseXOR(F.lit(key).cast("bigint")).cast("string")


def truncated(col: Column, n: int) -> Column:
    return F.substring(F.coalesce(col, F.lit("")), 1, n)


def date_added(date_posted: Column) -> Column:
    """First 10 characters read as year-month-day, rendered DD/MM/YYYY; else ''."""
    head = F.substring(F.coalesce(date_posted, F.lit("")), 1, 10)
    strict = head.rlike(r"^\d{4}-\d{1,2}-\d{1,2}$")
    parsed = F.try_to_date(head, "yyyy-M-d")
    return F.coalesce(F.when(strict, F.date_format(parsed, "dd/MM/yyyy")), F.lit(""))


# ---------------------------------------------------------------- the job


def filter_flags(df: DataFrame, settings: CleanSettings) -> dict[str, Column]:
    """Cumulative keep flags of the five filters, in order."""
    price_int = parse_price_int(F.col("price"))
    image = upgrade_image_url(F.col("image_url_raw"))
    k1 = F.coalesce(keeps_listing_type(F.col("listing_name"), settings.excluded_listing_types), F.lit(False))
    k2 = k1 & keeps_price(price_int, settings.min_price)
    k3 = k2 & has_postcode(F.col("postal_code_raw"))
    k4 = k3 & F.coalesce(
        keeps_postcode_prefix(F.col("postal_code_raw"), settings.excluded_postcode_prefixes), F.lit(False)
    )
    k5 = k4 & has_image(image)
    return dict(zip(FUNNEL_STEPS[1:], (k1, k2, k3, k4, k5)))


# ---------------------------------------------------------------- steps as transforms
# Each step is a DataFrame -> DataFrame transform; ``clean_listings`` chains them in
# order with ``DataFrame.transform``.  Filters come first, as the funnel counts them.


def exclude_listing_types(df: DataFrame, settings: CleanSettings) -> DataFrame:
    """Drop rows whose lower-cased title contains an excluded term."""
    return df.where(keeps_listing_type(F.col("listing_name"), settings.excluded_listing_types))


def parse_price(df: DataFrame) -> DataFrame:
    """Add ``price_int`` parsed from the price text."""
    return df.withColumn("price_int", parse_price_int(F.col("price")))


def filter_min_price(df: DataFrame, settings: CleanSettings) -> DataFrame:
    return df.where(keeps_price(F.col("price_int"), settings.min_price))


def require_postcode(df: DataFrame) -> DataFrame:
    """Copy the raw postcode unchanged and drop rows without one."""
    return df.withColumn("postal_code", F.coalesce(F.col("postal_code_raw"), F.lit(""))).where(
        has_postcode(F.col("postal_code"))
    )


def exclude_postcode_prefixes(df: DataFrame, settings: CleanSettings) -> DataFrame:
    return df.where(keeps_postcode_prefix(F.col("postal_code"), settings.excluded_postcode_prefixes))


def with_upgraded_image(df: DataFrame) -> DataFrame:
    return df.withColumn("image_url", upgrade_image_url(F.col("image_url_raw")))


def require_image(df: DataFrame) -> DataFrame:
    return df.where(has_image(F.col("image_url")))


def default_room_counts(df: DataFrame) -> DataFrame:
    return df.withColumn("num_beds", default_room_count(F.col("num_beds_raw"))).withColumn(
        "num_baths", default_room_count(F.col("num_baths_raw"))
    )


def fill_square_footage(df: DataFrame) -> DataFrame:
    return df.withColumn(
        "square_footage", square_footage(F.col("square_footage_raw"), F.col("property_description"))
    )


def normalise_tenure(df: DataFrame) -> DataFrame:
    return df.withColumn("tenure_type", tenure_type(F.col("tenure"))).withColumn(
        "lease_years_remaining", lease_years_remaining(F.col("tenure"))
    )


def normalise_council_tax_band(df: DataFrame) -> DataFrame:
    return df.withColumn("council_tax_band", council_tax_band(F.col("council_tax_band")))


def obfuscate_ids(df: DataFrame, settings: CleanSettings) -> DataFrame:
    """Keep the original ID; XOR the published one with the key (0: unchanged)."""
    return df.withColumn("original_property_id", F.col("property_id")).withColumn(
        "property_id", obfuscated_id(F.col("property_id"), settings.xor_key)
    )


def truncate_fields(df: DataFrame) -> DataFrame:
    for column, limit in FIELD_LIMITS.items():
        df = df.withColumn(column, truncated(F.col(column), limit))
    return df


def format_date_added(df: DataFrame) -> DataFrame:
    return df.withColumn("date_added", date_added(F.col("date_posted")))


def fill_list_defaults(df: DataFrame) -> DataFrame:
    return (
        df.withColumn("features_json", F.coalesce(F.col("features_json"), F.lit("")))
        .withColumn("all_image_urls_json", F.coalesce(F.col("all_image_urls_json"), F.lit("")))
        .withColumn("num_images", F.coalesce(F.col("num_images"), F.lit("0")))
    )


def project_clean_schema(df: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """The 21 clean columns in order, price as integer text; ``keep`` columns in front."""
    cols = {c: F.col(c) for c in CLEAN_COLUMNS}
    cols["price"] = F.col("price_int").cast("string")
    return df.select(*keep, *[cols[c].alias(c) for c in CLEAN_COLUMNS])


def clean_listings(raw: DataFrame, settings: CleanSettings = CleanSettings(), keep: Sequence[str] = ()) -> DataFrame:
    """Filters in order (listing type, minimum price, postcode present, postcode prefix,
    image present), then the value rules, then the 21 columns in order.  ``keep``
    columns (such as run_id) are carried in front."""
    return (
        raw.transform(exclude_listing_types, settings)
        .transform(parse_price)
        .transform(filter_min_price, settings)
        .transform(require_postcode)
        .transform(exclude_postcode_prefixes, settings)
        .transform(with_upgraded_image)
        .transform(require_image)
        .transform(default_room_counts)
        .transform(fill_square_footage)
        .transform(normalise_tenure)
        .transform(normalise_council_tax_band)
        .transform(obfuscate_ids, settings)
        .transform(truncate_fields)
        .transform(format_date_added)
        .transform(fill_list_defaults)
        .transform(project_clean_schema, keep)
    )


def cleaning_funnel(raw: DataFrame, settings: CleanSettings = CleanSettings()) -> DataFrame:
    """Rows left and dropped after each filter, in order, from one aggregation."""
    flags = filter_flags(raw, settings)
    agg = raw.agg(
        F.count(F.lit(1)).alias("raw"),
        *[F.count_if(flag).alias(step) for step, flag in flags.items()],
    )
    rows = []
    for i, step in enumerate(FUNNEL_STEPS):
        dropped = F.lit(0) if i == 0 else F.col(FUNNEL_STEPS[i - 1]) - F.col(step)
        rows.append(
            F.struct(
                F.lit(i).cast("int").alias("step_no"),
                F.lit(step).alias("step"),
                F.col(step).cast("long").alias("remaining"),
                dropped.cast("long").alias("dropped"),
            )
        )
    return agg.select(F.explode(F.array(*rows)).alias("s")).select("s.*")
