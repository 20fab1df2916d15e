"""Jobs compared with their DuckDB statements over the test tables, including the odd
tables (nulls, repeated rows and repeated keys)."""

from __future__ import annotations


import pytest

from abodeflow.plans import capture_jobs, cleaning_jobs, discovery_jobs, postcode_jobs
from tests.conftest import rows_of_duckdb, rows_of_spark, table_folder

CASES = [
    (capture_jobs.classify_captures, capture_jobs.CLASSIFY_CAPTURES_SQL),
    (capture_jobs.flag_interstitials, capture_jobs.FLAG_INTERSTITIALS_SQL),
    (capture_jobs.resolve_attempts, capture_jobs.RESOLVE_ATTEMPTS_SQL),
    (capture_jobs.pending_ids, capture_jobs.PENDING_IDS_SQL),
    (capture_jobs.source_health, capture_jobs.SOURCE_HEALTH_SQL),
    (capture_jobs.failure_streaks, capture_jobs.FAILURE_STREAKS_SQL),
    (capture_jobs.run_summary, capture_jobs.RUN_SUMMARY_SQL),
    (discovery_jobs.extract_listing_ids, discovery_jobs.EXTRACT_LISTING_IDS_SQL),
    (discovery_jobs.extract_result_count, discovery_jobs.EXTRACT_RESULT_COUNT_SQL),
    (discovery_jobs.expand_pagination, discovery_jobs.EXPAND_PAGINATION_SQL),
    (discovery_jobs.validate_search_urls, discovery_jobs.VALIDATE_SEARCH_URLS_SQL),
    (discovery_jobs.merge_listing_ids, discovery_jobs.MERGE_LISTING_IDS_SQL),
    (discovery_jobs.sample_listing_ids, discovery_jobs.SAMPLE_LISTING_IDS_SQL),
    (discovery_jobs.detail_urls, discovery_jobs.DETAIL_URLS_SQL),
    (discovery_jobs.collect_listing_ids, discovery_jobs.COLLECT_LISTING_IDS_SQL),
    (discovery_jobs.band_urls, discovery_jobs.BAND_URLS_SQL),
    (discovery_jobs.split_bands, discovery_jobs.SPLIT_BANDS_SQL),
    (discovery_jobs.discovery_completeness, discovery_jobs.DISCOVERY_COMPLETENESS_SQL),
    (cleaning_jobs.parse_prices, cleaning_jobs.PARSE_PRICES_SQL),
    (cleaning_jobs.require_postcode, cleaning_jobs.REQUIRE_POSTCODE_SQL),
    (cleaning_jobs.default_room_counts, cleaning_jobs.DEFAULT_ROOM_COUNTS_SQL),
    (cleaning_jobs.normalise_council_tax_band, cleaning_jobs.NORMALISE_COUNCIL_TAX_BAND_SQL),
    (cleaning_jobs.exclude_listing_types, cleaning_jobs.EXCLUDE_LISTING_TYPES_SQL),
    (cleaning_jobs.raw_field_fill_rates, cleaning_jobs.RAW_FIELD_FILL_RATES_SQL),
    (cleaning_jobs.clean_saved_listings, cleaning_jobs.CLEAN_SAVED_LISTINGS_SQL),
    (cleaning_jobs.cleaning_funnel, cleaning_jobs.CLEANING_FUNNEL_SQL),
    (postcode_jobs.load_geocode_responses, postcode_jobs.LOAD_GEOCODE_RESPONSES_SQL),
]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_job_matches_sql(spark, job, sql, folder):
    data_dir = table_folder(folder)
    got = rows_of_spark(job(spark, data_dir))
    want = rows_of_duckdb(sql, data_dir)
    assert len(got) == len(want)
    assert got == want
