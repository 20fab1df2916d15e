"""Discovery: listing IDs from search result pages, pagination and price bands."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from abodeflow.operators.ordered import sequence_number
from abodeflow.settings import CrawlSettings

# Listing links on a search page; the ID is kept as text (leading zeros included).
LISTING_LINK = r"/details/([0-9]+)/"
# The result count printed on a search page.
RESULT_COUNT = r">([0-9]+) results</p>"
# Looser count used only for diagnosis.
LOOSE_RESULT_COUNT = r"(?U)(\d[\d,]+)\s*results"
# href attributes (double-quoted, single-quoted or bare), used only for diagnosis.
HREF_ATTRIBUTE = r"(?i)\shref\s*=\s*(\"[^\"]*\"|'[^']*'|[^\s\"'>]+)"


def listing_ids(html: Column) -> Column:
    """Distinct IDs linked from a page, in order of first appearance (NULL html: none)."""
    found = F.regexp_extract_all(F.coalesce(html, F.lit("")), F.lit(LISTING_LINK), F.lit(1))
    return F.array_distinct(found)


def result_count(html: Column) -> Column:
    """The count printed as ``>N results</p>``; 0 when absent."""
    digits = F.regexp_extract(F.coalesce(html, F.lit("")), RESULT_COUNT, 1)
    return F.coalesce(F.nullif(digits, F.lit("")).try_cast("bigint"), F.lit(0).cast("bigint"))


def printed_count_or_null(html: Column) -> Column:
    """The count printed as ``>N results</p>`` or ``>1 result</p>``, with or without
    thousands commas; NULL when absent."""
    digits = F.replace(F.regexp_extract(F.coalesce(html, F.lit("")), ">([0-9][0-9,]*) results?</p>", 1), F.lit(","), F.lit(""))
    return F.nullif(digits, F.lit("")).try_cast("bigint")


def printed_count(html: Column) -> Column:
    """``printed_count_or_null`` with 0 when absent."""
    return F.coalesce(printed_count_or_null(html), F.lit(0).cast("bigint"))


def extract_listing_ids(pages: DataFrame, keep: tuple[str, ...] = ("page_id",)) -> DataFrame:
    """One row per (page, ID) with ``pos`` numbering the kept IDs from 1."""
    return pages.select(*keep, F.posexplode(listing_ids(F.col("html"))).alias("pos0", "property_id")).select(
        *keep, (F.col("pos0") + 1).cast("int").alias("pos"), "property_id"
    )


def expand_pagination(first_pages: DataFrame, page_size: int = 25) -> DataFrame:
    """URLs of result pages 2..ceil(n/page_size) for each first page with count n."""
    n = F.col("result_count")
    last_page = F.floor((n + (page_size - 1)) / page_size)
    sep = F.when(F.col("url").contains("?"), F.lit("&")).otherwise(F.lit("?"))
    return (
        first_pages.where(n > page_size)
        .select("page_id", "url", F.explode(F.sequence(F.lit(2).cast("long"), last_page.cast("long"))).alias("page_no"))
        .select(
            "page_id",
            F.col("page_no").cast("int").alias("page_no"),
            F.concat(F.col("url"), sep, F.lit("pn="), F.col("page_no").cast("string")).alias("url"),
        )
    )


def url_check(url: Column) -> Column:
    """Why a search URL cannot be used, or 'ok'."""
    after = F.get(F.split(url, "//", 2), 1)
    return (
        F.when(url.isNull(), F.lit("missing"))
        .when(~url.startswith("https://"), F.lit("not_https"))
        .when(~F.coalesce(after, F.lit("")).contains("."), F.lit("no_dot"))
        .otherwise(F.lit("ok"))
    )


def validate_search_urls(searches: DataFrame) -> DataFrame:
    reason = url_check(F.col("url"))
    return searches.select("search_id", (reason == "ok").alias("is_valid"), reason.alias("reason"))


def bands_column(settings: CrawlSettings) -> Column:
    """The configured bands as an array of structs -- a generator, not a join."""
    return F.array(
        *[
            F.struct(
                F.lit(no).cast("int").alias("band_no"),
                F.lit(lo).cast("long").alias("price_min"),
                F.lit(hi).cast("long").alias("price_max"),
            )
            for no, lo, hi in settings.bands()
        ]
    )


def band_urls(valid_searches: DataFrame, settings: CrawlSettings) -> DataFrame:
    """Each valid search URL restricted to every default price band."""
    sep = F.when(F.col("url").contains("?"), F.lit("&")).otherwise(F.lit("?"))
    exploded = valid_searches.select("search_id", "url", F.explode(bands_column(settings)).alias("b"))
    return exploded.select(
        "search_id",
        "b.band_no",
        "b.price_min",
        "b.price_max",
        F.concat(
            F.col("url"),
            sep,
            F.lit("price_min="),
            F.col("b.price_min").cast("string"),
            F.lit("&price_max="),
            F.coalesce(F.col("b.price_max").cast("string"), F.lit("")),
            F.lit("&view_type=list"),
        ).alias("url"),
    )


def merge_listing_ids(page_ids: DataFrame) -> DataFrame:
    """First occurrence of every ID over ``(page_seq, page_id, pos)``.  Grouped min of
    a struct: partial aggregation keeps a listing linked from every page cheap."""
    first = F.min(F.struct("page_seq", "page_id", "pos"))
    return page_ids.groupBy("property_id").agg(first.alias("f")).select(
        "property_id", "f.page_id", "f.page_seq", "f.pos"
    )


def collect_listing_ids(page_ids: DataFrame) -> DataFrame:
    """Per run: each ID once at its first ``(page_seq, pos)`` with ``seq`` its 1-based
    rank in the run.  Ranks are computed over range slices (no single-task run)."""
    first = F.min(F.struct("page_seq", "pos"))
    firsts = page_ids.groupBy("run_id", "property_id").agg(first.alias("f")).select(
        "run_id", "property_id", "f.page_seq", "f.pos"
    )
    return sequence_number(firsts, ["run_id"], ["page_seq", "pos"], out="seq").select(
        "run_id", "property_id", "page_seq", "pos", "seq"
    )


def band_url(url: Column, price_min: Column, price_max: Column) -> Column:
    sep = F.when(url.contains("?"), F.lit("&")).otherwise(F.lit("?"))
    return F.concat(
        url, sep, F.lit("price_min="), price_min.cast("string"), F.lit("&price_max="),
        F.coalesce(price_max.cast("string"), F.lit("")), F.lit("&view_type=list"),
    )


def page_urls(url: Column, count: Column, page_size: int) -> Column:
    """``array<struct<page_no, url>>`` of result pages 2..ceil(count/page_size)."""
    last = F.floor((count + (page_size - 1)) / page_size).cast("long")
    sep = F.when(url.contains("?"), F.lit("&")).otherwise(F.lit("?"))
    pages = F.when(count > page_size, F.sequence(F.lit(2).cast("long"), last)).otherwise(
        F.array().cast("array<bigint>")
    )
    return F.transform(
        pages,
        lambda k: F.struct(k.cast("int").alias("page_no"), F.concat(url, sep, F.lit("pn="), k.cast("string")).alias("url")),
    )


def plan_frontier(searches: DataFrame, leaves: DataFrame, settings: CrawlSettings, sample: bool = False) -> DataFrame:
    """Work items per search: a search over the result cap is covered by its leaf price
    bands (one 'band' item per leaf plus 'page' items for the leaf's further pages);
    any other search, and every search in sample mode, by 'page' items for its further
    result pages.  ``searches``: (run_id, search_id, url, result_count); ``leaves``:
    (search_id, price_min, price_max, n)."""
    size = settings.page_size
    cap = settings.result_cap
    banded = searches.where(F.col("result_count") > cap) if not sample else searches.limit(0)
    paged = searches if sample else searches.where(F.col("result_count") <= cap)

    plain = paged.select(
        "run_id", "search_id", F.explode(page_urls(F.col("url"), F.col("result_count"), size)).alias("p")
    ).select(
        "run_id", "search_id", F.lit("page").alias("kind"), F.col("p.url").alias("url"),
        F.lit(None).cast("long").alias("price_min"), F.lit(None).cast("long").alias("price_max"),
        F.col("p.page_no").alias("page_no"),
    )
    with_bands = banded.select("run_id", "search_id", F.col("url").alias("search_url")).join(leaves, "search_id")
    with_bands = with_bands.withColumn("band_url", band_url(F.col("search_url"), F.col("price_min"), F.col("price_max")))
    band_items = with_bands.select(
        "run_id", "search_id", F.lit("band").alias("kind"), F.col("band_url").alias("url"),
        "price_min", "price_max", F.lit(1).alias("page_no"),
    )
    band_pages = with_bands.select(
        "run_id", "search_id", "price_min", "price_max",
        F.explode(page_urls(F.col("band_url"), F.col("n"), size)).alias("p"),
    ).select(
        "run_id", "search_id", F.lit("page").alias("kind"), F.col("p.url").alias("url"),
        "price_min", "price_max", F.col("p.page_no").alias("page_no"),
    )
    return plain.unionByName(band_items).unionByName(band_pages)
