"""Jobs over search result pages, saved searches and the asking-price inventory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from abodeflow.operators import bands, discovery, reports
from abodeflow.settings import CrawlSettings
from abodeflow.sources.id_lists import write_id_list
from abodeflow.sources.tables import read_table
from abodeflow.sources.workspace import new_run_dir, work_root


def _pages(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "search_result_pages")


def extract_listing_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """IDs linked from each search page, distinct per page, in first-seen order."""
    return discovery.extract_listing_ids(_pages(spark, data_dir)).distinct()


def extract_result_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """The result count printed on each search page."""
    return _pages(spark, data_dir).select(
        "page_id", discovery.result_count(F.col("html")).alias("result_count")
    ).distinct()


def expand_pagination(spark: SparkSession, data_dir: str, settings: CrawlSettings = CrawlSettings()) -> DataFrame:
    """URLs of the further result pages each first page's count implies."""
    first = _pages(spark, data_dir).where(~F.col("url").contains("pn=")).select(
        "page_id", "url", discovery.result_count(F.col("html")).alias("result_count")
    )
    return discovery.expand_pagination(first, settings.page_size).distinct()


def validate_search_urls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether each saved search URL can be used, with the reason."""
    return discovery.validate_search_urls(read_table(spark, data_dir, "searches"))


def band_urls(spark: SparkSession, data_dir: str, settings: CrawlSettings = CrawlSettings()) -> DataFrame:
    """Every valid search URL restricted to every default price band."""
    searches = read_table(spark, data_dir, "searches")
    valid = searches.where(discovery.url_check(F.col("url")) == "ok").select("search_id", "url")
    return discovery.band_urls(valid, settings)


def split_bands(spark: SparkSession, data_dir: str, settings: CrawlSettings = CrawlSettings()) -> DataFrame:
    """One bisection step of the default bands over the result cap."""
    return bands.split_bands(read_table(spark, data_dir, "asking_prices"), settings)


def adaptive_price_bands(spark: SparkSession, data_dir: str, settings: CrawlSettings = CrawlSettings()) -> DataFrame:
    """Leaf price bands per search after repeated bisection."""
    work_root(spark)  # makes sure checkpoints have a shared folder
    return bands.adaptive_price_bands(read_table(spark, data_dir, "asking_prices"), settings)


def listing_ids_with_order(spark: SparkSession, data_dir: str) -> DataFrame:
    """(page_id, run_id, page_seq, pos, property_id) for every page."""
    return discovery.extract_listing_ids(_pages(spark, data_dir), keep=("page_id", "run_id", "page_seq"))


def merge_listing_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every ID once, at its first occurrence over all pages."""
    return discovery.merge_listing_ids(listing_ids_with_order(spark, data_dir))


def sample_listing_ids(spark: SparkSession, data_dir: str, settings: CrawlSettings = CrawlSettings()) -> DataFrame:
    """The first 50 distinct IDs in discovery order (a top-k, the feature itself)."""
    merged = merge_listing_ids(spark, data_dir)
    first = merged.orderBy("page_seq", "page_id", "pos").limit(settings.sample_size)
    # At most ``sample_size`` rows reach this window.
    order = Window.orderBy("page_seq", "page_id", "pos")
    return first.select(F.row_number().over(order).cast("int").alias("rank"), "property_id")


def detail_urls(spark: SparkSession, data_dir: str, settings: CrawlSettings = CrawlSettings()) -> DataFrame:
    """The detail page URL of every discovered ID."""
    merged = merge_listing_ids(spark, data_dir)
    return merged.select(
        "property_id",
        F.concat(F.lit(settings.site.detail_page_url_prefix), F.col("property_id"), F.lit("/")).alias("source_url"),
    )


def collect_listing_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per run, the ordered distinct ID list; also written as one ID file per run."""
    ids = discovery.collect_listing_ids(listing_ids_with_order(spark, data_dir))
    out = new_run_dir(spark, "collect_listing_ids")
    write_id_list(ids, f"{out}/id_lists")
    result = ids.select("run_id", "property_id", "page_seq", "pos", "seq")
    return result


def discovery_completeness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per run and search: reported count versus distinct IDs found."""
    return reports.discovery_completeness(_pages(spark, data_dir))


def debug_search_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Diagnosis of every stored search result page."""
    return reports.debug_search_pages(_pages(spark, data_dir)).distinct()


def approx_price_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate price deciles per search."""
    return reports.approx_price_quantiles(read_table(spark, data_dir, "asking_prices"))


# DuckDB statements of the same results, used by the tests.
_IDS_SQL = """
WITH m AS (SELECT page_id, run_id, page_seq, unnest(regexp_extract_all(coalesce(html, ''), '/details/([0-9]+)/', 1)) AS property_id,
                  generate_subscripts(regexp_extract_all(coalesce(html, ''), '/details/([0-9]+)/', 1), 1) AS k
           FROM search_result_pages),
f AS (SELECT page_id, run_id, page_seq, property_id, min(k) AS k FROM m GROUP BY ALL)
SELECT page_id, run_id, page_seq, property_id,
       CAST(row_number() OVER (PARTITION BY page_id ORDER BY k) AS INTEGER) AS pos FROM f
"""

EXTRACT_LISTING_IDS_SQL = f"SELECT page_id, pos, property_id FROM ({_IDS_SQL})"

EXTRACT_RESULT_COUNT_SQL = """
SELECT page_id, coalesce(TRY_CAST(nullif(regexp_extract(coalesce(html, ''), '>([0-9]+) results</p>', 1), '') AS BIGINT), 0) AS result_count
FROM search_result_pages
"""

EXPAND_PAGINATION_SQL = f"""
WITH f AS (SELECT p.page_id, p.url, r.result_count AS n FROM search_result_pages p
           JOIN ({EXTRACT_RESULT_COUNT_SQL}) r USING (page_id) WHERE p.url NOT LIKE '%pn=%' AND r.result_count > 25)
SELECT page_id, CAST(k AS INTEGER) AS page_no,
       url || CASE WHEN contains(url, '?') THEN '&' ELSE '?' END || 'pn=' || k::VARCHAR AS url
FROM f, range(2, (n + 24) // 25 + 1) t(k)
"""

VALIDATE_SEARCH_URLS_SQL = """
WITH r AS (SELECT search_id,
  CASE WHEN url IS NULL THEN 'missing'
       WHEN NOT starts_with(url, 'https://') THEN 'not_https'
       WHEN NOT contains(substr(url, strpos(url, '//') + 2), '.') THEN 'no_dot'
       ELSE 'ok' END AS reason FROM searches)
SELECT search_id, reason = 'ok' AS is_valid, reason FROM r
"""

MERGE_LISTING_IDS_SQL = f"""
SELECT property_id, arg_min(page_id, (page_seq, page_id, pos)) AS page_id,
       arg_min(page_seq, (page_seq, page_id, pos)) AS page_seq, arg_min(pos, (page_seq, page_id, pos)) AS pos
FROM ({_IDS_SQL}) GROUP BY property_id
"""

SAMPLE_LISTING_IDS_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY page_seq, page_id, pos) AS INTEGER) AS rank, property_id
FROM ({MERGE_LISTING_IDS_SQL}) ORDER BY page_seq, page_id, pos LIMIT 50
"""

DETAIL_URLS_SQL = f"""
SELECT property_id, 'https://www.homefinder.test/for-sale/details/' || property_id || '/' AS source_url
FROM ({MERGE_LISTING_IDS_SQL})
"""

COLLECT_LISTING_IDS_SQL = f"""
WITH f AS (SELECT run_id, property_id, arg_min(page_seq, (page_seq, pos)) AS page_seq, arg_min(pos, (page_seq, pos)) AS pos
           FROM ({_IDS_SQL}) GROUP BY run_id, property_id)
SELECT run_id, property_id, page_seq, pos, row_number() OVER (PARTITION BY run_id ORDER BY page_seq, pos) AS seq FROM f
"""

_BANDS_VALUES = """
(VALUES (1, 100000, 200000), (2, 200000, 300000), (3, 300000, 400000), (4, 400000, 500000),
        (5, 500000, 600000), (6, 600000, 700000), (7, 700000, 800000), (8, 800000, 900000),
        (9, 900000, 1000000), (10, 1000000, 1250000), (11, 1250000, 1500000), (12, 1500000, 1750000),
        (13, 1750000, 2000000), (14, 2000000, 2500000), (15, 2500000, 3000000), (16, 3000000, 3500000),
        (17, 3500000, 4000000), (18, 4000000, 5000000), (19, 5000000, 6000000), (20, 6000000, 7000000),
        (21, 7000000, 8000000), (22, 8000000, 10000000), (23, 10000000, 15000000), (24, 15000000, NULL))
  b(band_no, price_min, price_max)
"""

BAND_URLS_SQL = f"""
WITH v AS (SELECT search_id, url FROM searches WHERE url IS NOT NULL AND starts_with(url, 'https://')
           AND contains(substr(url, strpos(url, '//') + 2), '.'))
SELECT search_id, CAST(band_no AS INTEGER) AS band_no, CAST(price_min AS BIGINT) AS price_min,
       CAST(price_max AS BIGINT) AS price_max,
       url || CASE WHEN contains(url, '?') THEN '&' ELSE '?' END || 'price_min=' || price_min::VARCHAR
           || '&price_max=' || coalesce(price_max::VARCHAR, '') || '&view_type=list' AS url
FROM v, {_BANDS_VALUES}
"""

SPLIT_BANDS_SQL = f"""
WITH s AS (SELECT DISTINCT search_id FROM asking_prices),
p AS (SELECT DISTINCT search_id, property_id, price FROM asking_prices WHERE price IS NOT NULL),
c AS (SELECT s.search_id, b.band_no, b.price_min, b.price_max,
        (SELECT count(DISTINCT property_id) FROM p WHERE p.search_id = s.search_id AND p.price >= b.price_min
           AND (b.price_max IS NULL OR p.price < b.price_max)) AS n
      FROM s, {_BANDS_VALUES}),
d AS (SELECT *, (price_min + price_max) // 2 AS mid,
        n > 1000 AND price_max IS NOT NULL AND (price_min + price_max) // 2 <> price_min AS splits FROM c)
SELECT search_id, price_min::BIGINT AS price_min, mid::BIGINT AS price_max, false AS is_leaf FROM d WHERE splits
UNION ALL SELECT search_id, mid::BIGINT, price_max::BIGINT, false FROM d WHERE splits
UNION ALL SELECT search_id, price_min::BIGINT, price_max::BIGINT, true FROM d WHERE NOT splits
"""

DISCOVERY_COMPLETENESS_SQL = f"""
WITH pg AS (SELECT run_id, search_id, page_id, page_seq, url,
              len(list_distinct(regexp_extract_all(coalesce(html, ''), '/details/([0-9]+)/', 1))) AS k,
              coalesce(TRY_CAST(nullif(regexp_extract(coalesce(html, ''), '>([0-9]+) results</p>', 1), '') AS BIGINT), 0) AS rc
            FROM search_result_pages),
st AS (SELECT run_id, search_id, count(DISTINCT page_id) AS pages, count(*) FILTER (WHERE k = 0) AS empty_pages,
         arg_min(rc, page_seq) FILTER (WHERE url NOT LIKE '%price_min=%' AND url NOT LIKE '%pn=%') AS reported
       FROM pg GROUP BY run_id, search_id),
ids AS (SELECT p.run_id, p.search_id, count(DISTINCT i.property_id) AS ids_found
        FROM search_result_pages p JOIN ({_IDS_SQL}) i USING (page_id) GROUP BY p.run_id, p.search_id)
SELECT st.run_id, st.search_id, pages, empty_pages, reported, coalesce(ids_found, 0) AS ids_found,
       reported - coalesce(ids_found, 0) AS shortfall
FROM st LEFT JOIN ids USING (run_id, search_id)
"""


def plan_frontier(spark: SparkSession, data_dir: str, settings: CrawlSettings = CrawlSettings(),
                  sample: bool = False) -> DataFrame:
    """Work items per run and search: leaf price bands and their pages for searches over
    the result cap, result pages otherwise.  The count of a search is the one printed
    on its first plain result page in the run; band counts come from the inventory."""
    work_root(spark)
    pages = _pages(spark, data_dir)
    plain = ~F.col("url").contains("price_min=") & ~F.col("url").contains("pn=")
    first = pages.where(plain).groupBy("run_id", "search_id").agg(
        F.min(F.struct("page_seq", discovery.printed_count(F.col("html")).alias("n")))["n"].alias("result_count")
    )
    searches = read_table(spark, data_dir, "searches")
    valid = searches.where(discovery.url_check(F.col("url")) == "ok").select("search_id", "url")
    counted = first.join(valid, "search_id")
    leaves = bands.adaptive_price_bands(read_table(spark, data_dir, "asking_prices"), settings)
    known = bands.with_default_bands(leaves.select("search_id", "price_min", "price_max", "n"), valid, settings)
    return discovery.plan_frontier(counted, known, settings, sample)
