"""Reports on published listings: homes advertised more than once, prices by district."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from abodeflow.functions.postcodes import format_postcode
from abodeflow.functions.text import collapse_ws, strip_ws
from abodeflow.operators.ordered import group_medians

# A postcode, whole or outward part only, behind an address in lower case.
TRAILING_POSTCODE = r"(?U)[\s,]+[a-z]{1,2}\d[a-z\d]?(\s*\d[a-z]{2})?\z"
# A floor area in square feet, with or without the unit.
SQUARE_FEET = r"(?iU)\A([\d,]+)(\s*sq ft)?\z"


def home_address(address: Column) -> Column:
    """An address as listings of one home share it: lower case, single spaces, no postcode."""
    return F.regexp_replace(collapse_ws(F.lower(address)), TRAILING_POSTCODE, "")


def duplicate_homes(listings: DataFrame) -> DataFrame:
    """Homes with several listing IDs, by postcode and address.  ``listings`` has one clean
    row a listing; those without an address are left out."""
    homes = listings.select(
        format_postcode(F.col("postal_code")).alias("postcode"), home_address(F.col("property_address")).alias("address"),
        "original_property_id", F.nullif("broker_name", F.lit("")).alias("agent"), F.col("price").cast("bigint").alias("price"))
    return (
        homes.where(F.col("address") != "")
        .groupBy("postcode", "address")
        .agg(F.sort_array(F.collect_set("original_property_id")).alias("property_ids"),
             F.size(F.collect_set("agent")).cast("bigint").alias("agents"),
             F.min("price").alias("min_price"), F.max("price").alias("max_price"))
        .withColumn("listings", F.size("property_ids").cast("bigint"))
        .where(F.col("listings") > 1)
        .select("postcode", "address", "property_ids", "listings", "agents", "min_price", "max_price")
    )


def floor_area(square_footage: Column) -> Column:
    """Square feet as a number; NULL when the text is anything else or 0."""
    digits = F.replace(F.regexp_extract(strip_ws(square_footage), SQUARE_FEET, 1), F.lit(","), F.lit(""))
    area = F.nullif(digits, F.lit("")).try_cast("double")
    return F.when(area > 0, area)


def district_price_report(listings: DataFrame) -> DataFrame:
    """Prices by postcode district.  ``listings`` has one clean row a listing; it is read
    several times, so pass a stored table."""
    priced = listings.select(
        F.substring_index(format_postcode(F.col("postal_code")), " ", 1).alias("district"), "original_property_id",
        F.col("price").cast("bigint").alias("price"), floor_area(F.col("square_footage")).alias("area"),
    ).withColumn("per_sqft", F.col("price") / F.col("area"))
    totals = priced.groupBy("district").agg(
        F.count("*").alias("listings"), F.min("price").alias("min_price"), F.max("price").alias("max_price"), F.count("area").alias("with_area"))
    price = group_medians(priced, "district", "price", "original_property_id", "median_price")
    per_sqft = group_medians(priced, "district", "per_sqft", "original_property_id", "median_price_per_sqft")
    return totals.join(price, "district", "left").join(per_sqft, "district", "left").select(
        "district", "listings", "min_price", "median_price", "max_price", "with_area", "median_price_per_sqft")
