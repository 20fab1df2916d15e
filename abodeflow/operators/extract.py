"""Extraction: detail pages to raw listing columns.

``parse_pages`` runs the HTML fragment parser once per page (the only Python stage);
everything else is a column expression over its output and the JSON-LD text.  Missing
values are '' (never NULL) in the raw listing, as in the saved raw table.
"""

from __future__ import annotations

from functools import lru_cache

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from abodeflow.functions.html_fragments import page_fragments
from abodeflow.functions.jsonld import (
    is_array_kind,
    is_object_kind,
    json_kind,
    json_text,
    listing_jsonld,
    quote_numbers,
    truthy_text,
)
from abodeflow.functions.postcodes import find_postcode, format_postcode
from abodeflow.functions.text import WS, collapse_ws, java_quote, join_text_nodes, strip_ws
from abodeflow.schemas import RAW_COLUMNS
from abodeflow.settings import SiteSettings

# UK phone numbers: 0 + 4 digits + 6-7 digits, or a bracketed area code.
PHONE_PATTERN = r"(?U)0\d{4}\s?\d{6,7}|\(\d{4,5}\)\s?\d{6,7}"
# Alternative text of an agent logo.
LOGO_ALT_PATTERN = r"(?d)^Logo of (.+)"
# Gallery renditions preferred over others.
PREFERRED_RENDITION = "/1024/768/"

REJECT_NO_JSONLD = "no_listing_jsonld"
REJECT_BAD_OFFERS = "bad_offers"
REJECT_BAD_ADDITIONAL_PROPERTY = "bad_additional_property"

def parse_pages(df: DataFrame, html_col: str = "html") -> DataFrame:
    """Add ``frag`` (page fragments), ``jsonld`` (the listing block text) and ``jv``
    (that block as VARIANT).  Rows with NULL html get NULL fragments."""
    return (
        df.withColumn("frag", page_fragments(F.col(html_col)))
        .withColumn("jsonld", listing_jsonld(F.col("frag.ld_scripts")))
        .withColumn("jv", F.try_parse_json(F.col("jsonld")))
    )


# ---------------------------------------------------------------- JSON-LD rules


def offers_kind() -> Column:
    return json_kind(F.col("jv"), "$.offers")


def additional_property_kind() -> Column:
    return json_kind(F.col("jv"), "$.additionalProperty")


@lru_cache(maxsize=1)
def reject_reason() -> Column:
    """Why a parsed page cannot give a listing, or NULL when it can.  (Built once:
    expressions are unresolved and can be reused by any DataFrame.)"""
    offers = offers_kind()
    props = additional_property_kind()
    items = F.try_variant_get(F.col("jv"), "$.additionalProperty", "array<variant>")
    props_ok = is_array_kind(props) & F.forall(
        items, lambda e: F.schema_of_variant(e).startswith("OBJECT")
    )
    return (
        F.when(F.col("jsonld").isNull(), F.lit(REJECT_NO_JSONLD))
        .when(offers.isNotNull() & ~is_object_kind(offers), F.lit(REJECT_BAD_OFFERS))
        .when(props.isNotNull() & ~props_ok, F.lit(REJECT_BAD_ADDITIONAL_PROPERTY))
    )


def offer_columns() -> dict[str, Column]:
    """price, price_currency and availability of the offer ('' when absent)."""
    j = F.col("jsonld")
    return {
        "price": F.coalesce(json_text(j, "$.offers.price"), F.lit("")),
        "price_currency": F.coalesce(json_text(j, "$.offers.priceCurrency"), F.lit("")),
        "availability": F.coalesce(json_text(j, "$.offers.availability"), F.lit("")),
    }


def jsonld_field_columns() -> dict[str, Column]:
    """Top-level posting date, main image, name, description and URL."""
    j = F.col("jsonld")
    return {
        "date_posted": F.coalesce(json_text(j, "$.datePosted"), F.lit("")),
        "image_url_raw": F.coalesce(json_text(j, "$.image"), F.lit("")),
        "jsonld_name": F.coalesce(json_text(j, "$.name"), F.lit("")),
        "jsonld_description": F.coalesce(json_text(j, "$.description"), F.lit("")),
        "jsonld_url": F.coalesce(json_text(j, "$.url"), F.lit("")),
    }


def room_and_area_columns() -> dict[str, Column]:
    """Bedrooms, bathrooms and floor area from ``additionalProperty``: the last entry of
    each name with a truthy value wins."""
    items, written = (
        F.from_json(F.get_json_object(json, "$.additionalProperty"), "array<string>")
        for json in (F.col("jsonld"), quote_numbers(F.col("jsonld")))
    )

    def entry(item: Column, as_written: Column) -> Column:
        kind = json_kind(F.try_parse_json(item), "$.value")
        source = F.when(is_array_kind(kind) | is_object_kind(kind), item).otherwise(as_written)
        return F.struct(
            F.get_json_object(item, "$.name").alias("name"),
            truthy_text(kind, F.get_json_object(source, "$.value")).alias("value"),
        )

    entries = F.zip_with(items, written, entry)

    def last_value(names: tuple[str, ...]) -> Column:
        hits = F.filter(entries, lambda x: x["name"].isin(*names) & x["value"].isNotNull())
        return F.coalesce(F.try_element_at(hits, F.lit(-1))["value"], F.lit(""))

    return {
        "num_beds_raw": last_value(("Bedrooms",)),
        "num_baths_raw": last_value(("Bathrooms",)),
        "square_footage_raw": last_value(("Floor size", "Floor area")),
    }


def additional_properties_json() -> Column:
    """The whole ``additionalProperty`` value as compact JSON (key order kept); '' when
    missing, null, empty or otherwise falsy."""
    text = json_text(F.col("jsonld"), "$.additionalProperty")
    kind = additional_property_kind()
    value = F.try_variant_get(F.col("jv"), "$.additionalProperty", "variant")
    truthy = truthy_text(kind, text)
    rendered = F.when(kind == "STRING", F.to_json(value)).otherwise(text)
    return F.when(truthy.isNotNull(), rendered).otherwise(F.lit(""))


# ---------------------------------------------------------------- DOM rules


def listing_name() -> Column:
    """Spaced text of the first h1 with every occurrence of its address text removed."""
    f = F.col("frag")
    name = join_text_nodes(f["h1_nodes"], " ")
    addr = join_text_nodes(f["h1_address_nodes"], "")
    without = F.when(addr.isNotNull(), strip_ws(F.replace(name, addr, F.lit("")))).otherwise(name)
    return F.coalesce(without, F.lit(""))


def property_address() -> Column:
    return F.coalesce(join_text_nodes(F.col("frag.address_nodes"), ""), F.lit(""))


def property_description() -> Column:
    nodes = F.col("frag.desc_nodes")
    return F.coalesce(collapse_ws(join_text_nodes(nodes, " ")), F.lit(""))


def meta_columns() -> dict[str, Column]:
    return {
        "og_title": F.coalesce(F.col("frag.og_title"), F.lit("")),
        "meta_description": F.coalesce(F.col("frag.meta_description"), F.lit("")),
    }


def labelled_facts() -> Column:
    """``array<struct<label, value>>``: lower-cased non-empty labels in page order."""
    facts = F.transform(
        F.col("frag.facts"),
        lambda x: F.struct(
            F.lower(join_text_nodes(x["label"], "")).alias("label"),
            F.coalesce(join_text_nodes(x["value"], ""), F.lit("")).alias("value"),
        ),
    )
    return F.filter(facts, lambda x: x["label"] != "")


def fact_value(facts: Column, label: str) -> Column:
    """Value of the last fact with ``label``; '' when absent."""
    hits = F.filter(facts, lambda x: x["label"] == label)
    return F.coalesce(F.try_element_at(hits, F.lit(-1))["value"], F.lit(""))


def last_fact_per_label(facts: Column) -> Column:
    """Keep only the last fact of each repeated label."""
    labels = F.transform(facts, lambda x: x["label"])
    return F.filter(
        facts,
        lambda x, i: ~F.exists(
            F.slice(labels, i + 2, F.greatest(F.size(labels), F.lit(1))),
            lambda lab: lab == x["label"],
        ),
    )


def feature_texts() -> Column:
    texts = F.transform(F.col("frag.feature_items"), lambda n: join_text_nodes(n, ""))
    return F.filter(texts, lambda t: t != "")


def json_list_or_blank(arr: Column) -> Column:
    return F.when(F.size(arr) > 0, F.to_json(arr)).otherwise(F.lit(""))


def _first_token(srcset: Column) -> Column:
    """First whitespace-separated token of a srcset, NULL when there is none."""
    return F.nullif(
        F.regexp_extract(srcset, rf"(?U)^{WS}*([^\s\x{{1C}}-\x{{1F}}]+)", 1), F.lit("")
    )


def gallery_urls() -> Column:
    """Per slide: the 1024x768 source if any (added unless already listed), else the
    first source whose leading URL is not yet listed.  Order of first addition."""

    def step(acc: Column, srcsets: Column) -> Column:
        preferred = F.filter(srcsets, lambda s: s.contains(PREFERRED_RENDITION))
        preferred_url = _first_token(F.get(preferred, 0))
        fallback = F.filter(
            F.transform(srcsets, _first_token),
            lambda t: t.isNotNull() & ~F.array_contains(acc, t),
        )
        return F.when(
            F.size(preferred) > 0,
            F.when(F.array_contains(acc, preferred_url), acc).otherwise(
                F.concat(acc, F.array(preferred_url))
            ),
        ).otherwise(F.concat(acc, F.slice(fallback, 1, 1)))

    start = F.array().cast("array<string>")
    return F.coalesce(F.aggregate(F.col("frag.gallery_slides"), start, step), start)


def cdn_matches(html: Column, cdn_domain: str) -> Column:
    """Every image link on the CDN in the stored page, in text order."""
    if not cdn_domain:
        return F.array().cast("array<string>")
    pattern = r"(?U)https://" + java_quote(cdn_domain) + r"/u/\d+/\d+/[a-f0-9]+\.jpg"
    return F.regexp_extract_all(F.coalesce(html, F.lit("")), F.lit(pattern), F.lit(0))


def first_per_file_name(urls: Column) -> Column:
    """Keep the first URL of each file name (last path segment), whatever its resolution."""
    names = F.transform(urls, lambda u: F.element_at(F.split(u, "/"), -1))
    return F.filter(
        urls,
        lambda u, i: F.array_position(names, F.element_at(F.split(u, "/"), -1)) == i + 1,
    )


def cdn_image_urls(html: Column, cdn_domain: str) -> Column:
    """CDN image links anywhere in the page, first per file name."""
    return first_per_file_name(cdn_matches(html, cdn_domain))


def image_list(html: Column, cdn_domain: str) -> Column:
    gallery = gallery_urls()
    return F.when(F.size(gallery) > 0, gallery).otherwise(cdn_image_urls(html, cdn_domain))


def broker_name() -> Column:
    f = F.col("frag")
    return (
        F.when(f["contact_title_nodes"].isNotNull(), join_text_nodes(f["contact_title_nodes"], ""))
        .when(
            f["contact_logo_alt"].isNotNull(),
            F.regexp_extract(f["contact_logo_alt"], LOGO_ALT_PATTERN, 1),
        )
        .otherwise(F.lit(""))
    )


def broker_phone() -> Column:
    nodes = F.col("frag.contact_nodes")
    text = F.array_join(nodes, "")
    return F.coalesce(F.regexp_extract(text, PHONE_PATTERN, 0), F.lit(""))


def postal_code_raw(address: Column) -> Column:
    """First postcode in the address, else the social title, else the meta description,
    formatted; '' when none."""
    found = F.coalesce(
        find_postcode(address),
        find_postcode(F.col("frag.og_title")),
        find_postcode(F.col("frag.meta_description")),
    )
    return F.coalesce(format_postcode(found), F.lit(""))


def scrape_timestamp(ts: Column) -> Column:
    text = ts.cast("string")  # as written, whatever the session's time zone
    return F.concat(F.substring(text, 1, 10), F.lit("T"), F.substring(text, 12, 8), F.lit("."), F.rpad(F.substring(text, 21, 6), 6, "0"))


@lru_cache(maxsize=8)
def shared_columns(site: SiteSettings) -> list[dict[str, Column]]:
    """Values several raw columns read, computed once per page in their own projections
    (the gallery fold, the CDN scan of the whole page, the labelled facts, the address),
    in dependency order."""
    return [
        {
            "_address": property_address(),
            "_facts": labelled_facts(),
            "_gallery": gallery_urls(),
            "_cdn": cdn_matches(F.col("html"), site.image_cdn_domain),
        },
        {
            "_images": F.when(F.size("_gallery") > 0, F.col("_gallery")).otherwise(
                first_per_file_name(F.col("_cdn"))
            ),
        },
    ]


@lru_cache(maxsize=8)
def raw_listing_columns(site: SiteSettings) -> dict[str, Column]:
    """The 28 raw columns over a parsed page (``parse_pages`` output with property_id,
    html and fetched_at, plus ``shared_columns``)."""
    address = F.col("_address")
    images = F.col("_images")
    facts = F.col("_facts")
    cols: dict[str, Column] = {
        "property_id": F.col("property_id"),
        "source_url": F.concat(
            F.lit(site.detail_page_url_prefix), F.col("property_id"), F.lit("/")
        ),
        "listing_name": listing_name(),
        "property_address": address,
        "postal_code_raw": postal_code_raw(address),
        **offer_columns(),
        **room_and_area_columns(),
        "tenure": fact_value(facts, "tenure"),
        "council_tax_band": fact_value(facts, "council tax band"),
        "features_json": json_list_or_blank(feature_texts()),
        "property_description": property_description(),
        "num_images": F.when(F.size(images) > 0, F.size(images).cast("string")).otherwise(
            F.lit("")
        ),
        "all_image_urls_json": json_list_or_blank(images),
        "broker_name": broker_name(),
        "broker_phone": broker_phone(),
        **meta_columns(),
        **jsonld_field_columns(),
        "additional_properties_json": additional_properties_json(),
        "scrape_timestamp": scrape_timestamp(F.col("fetched_at")),
    }
    return {name: cols[name].alias(name) for name in RAW_COLUMNS}


def extract_pages(pages: DataFrame, site: SiteSettings, keep: tuple[str, ...] = ()) -> DataFrame:
    """Parse pages and assemble the raw record with its ``reject_reason`` (NULL for a
    usable page).  ``keep`` columns are carried through; html is dropped."""
    parsed = parse_pages(pages)
    for step in shared_columns(site):
        parsed = parsed.withColumns(step)
    raw = raw_listing_columns(site)
    return parsed.select(*keep, reject_reason().alias("reject_reason"), *raw.values())
