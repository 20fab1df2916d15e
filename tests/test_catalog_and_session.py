"""The job catalog and the recommended session settings."""

from __future__ import annotations

import inspect

import pytest

from abodeflow.plans.catalog import jobs
from abodeflow.session import RECOMMENDED_CONF, apply_recommended
from abodeflow.settings import CleanSettings, CrawlSettings, SiteSettings, job_arguments


def test_catalog_lists_jobs_taking_spark_and_a_place():
    catalog = jobs()
    assert len(catalog) >= 79
    for name, fn in catalog.items():
        assert list(inspect.signature(fn).parameters)[:2] in (["spark", "data_dir"], ["spark", "path"]), name
    for name in ("captures_to_listings", "clean_saved_listings", "stream_captures_to_listings", "plan_frontier"):
        assert name in catalog


def test_recommended_settings_yield_to_launch_settings(spark):
    launched = spark.sparkContext.getConf()
    before = {key: spark.conf.get(key, None) for key in RECOMMENDED_CONF}
    try:
        apply_recommended(spark)
        for key, value in RECOMMENDED_CONF.items():
            want = launched.get(key) if launched.contains(key) else value
            assert spark.conf.get(key) == want
        assert spark.conf.get("spark.sql.shuffle.partitions") == "4"
    finally:
        for key, value in before.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def test_default_bands():
    bands = CrawlSettings().bands()
    assert len(bands) == 24 and bands[0] == (1, 100000, 200000) and bands[-1] == (24, 15000000, None)


def test_job_settings_by_name():
    catalog = jobs()
    assert job_arguments(catalog["clean_raw_file"], {"min_price": 5, "excluded_postcode_prefixes": ["E"]}) == {
        "settings": CleanSettings(min_price=5, excluded_postcode_prefixes=("E",))}
    assert job_arguments(catalog["sample_listings"], {"run_id": "r1", "sample_size": 3, "site": {"location_name": "Testham"}}) == {
        "run_id": "r1", "crawl": CrawlSettings(sample_size=3, site=SiteSettings(location_name="Testham"))}
    with pytest.raises(ValueError, match="no setting min_prise; it has: .*min_price"):
        job_arguments(catalog["clean_raw_file"], {"min_prise": 5})
