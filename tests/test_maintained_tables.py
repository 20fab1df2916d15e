"""Tables that take one merge after another, and rules with exact edge cases.  All rows
are made up."""

from __future__ import annotations

import datetime

import pytest
from pyspark.sql import functions as F

from abodeflow.functions.jsonld import parse_whole_json
from abodeflow.functions.prices import parse_price_int
from abodeflow.operators.current import VALUE_COLUMNS, merge_runs
from abodeflow.operators.discovery import printed_count
from abodeflow.operators.extract import scrape_timestamp
from abodeflow.sources.geocode_cache import FROM_CACHE, add_answers, add_entries, read_cache
from abodeflow.sources.workspace import work_root


def clean_rows(spark, rows):
    listed = spark.createDataFrame(rows, "run_id string, original_property_id string, price string")
    return listed.select("*", *[F.lit("x").alias(c) for c in VALUE_COLUMNS if c != "price"])


def test_current_listings_take_runs_one_after_another(spark, tmp_path):
    first, second = [("r1", "1", "100"), ("r1", "2", "200")], [("r2", "2", "250"), ("r2", "3", "300")]
    at_once = merge_runs(spark, clean_rows(spark, first + second), f"{tmp_path}/at_once")
    for run in (first, second, second):
        kept = merge_runs(spark, clean_rows(spark, run), f"{tmp_path}/current")
    assert sorted(kept.collect()) == sorted(at_once.collect())
    assert {(r.original_property_id, r.first_run, r.last_run, r.price) for r in kept.collect()} == {
        ("1", "r1", "r1", "100"), ("2", "r1", "r2", "250"), ("3", "r2", "r2", "300")}


def test_geocode_cache_takes_answers_again(spark, tmp_path):
    table = f"{tmp_path}/cache"
    supplied = spark.createDataFrame([("a", "AB1 2CD"), ("none", "")], "address_key string, postcode string")
    assert [add_entries(spark, table, supplied, FROM_CACHE) for _ in range(2)] == [2, 0]
    now = datetime.datetime(2026, 1, 5)
    for key, added in (("b", 1), ("c", 1), ("c", 0), ("none", 0)):
        answer = spark.createDataFrame([(key, '[{"address":{"postcode":"ab12ce"}}]', now)], "address_key string, body string, received_at timestamp_ntz")
        assert add_answers(spark, table, answer) == added
    assert {tuple(r) for r in read_cache(spark, table).collect()} == {
        ("a", "AB1 2CD", "cache"), ("none", "", "cache"), ("b", "AB1 2CE", "answer"), ("c", "AB1 2CE", "answer")}


@pytest.mark.parametrize(("text", "whole"), [
    ('{"a":1}', True), (' {"a":[1]}\n', True), ('{"a":1}}', False), ('{"a":1};', False), ('{"a":1} more', False),
    ('{"a":1},"b":2', False), ("[1],[2]", False)])
def test_json_must_be_whole(spark, text, whole):
    assert spark.range(1).select(parse_whole_json(F.lit(text)).isNotNull()).first()[0] == whole


@pytest.mark.parametrize(("text", "price"), [
    ("250000\n", 0), ("99999.99999999999999", 99999), ("1,250.9", 1250), ("1e5", 100000), (".5", 0), ("£5", 0)])
def test_price_text(spark, text, price):
    assert spark.range(1).select(parse_price_int(F.lit(text))).first()[0] == price


def test_counts_with_commas_are_read(spark):
    pages = spark.createDataFrame([("<p>1,234 results</p>",), ("<p>1 result</p>",), (None,)], "html string")
    assert [r[0] for r in pages.select(printed_count(F.col("html"))).collect()] == [1234, 1, 0]


def test_scrape_time_ignores_the_session_zone(spark):
    zone = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "Europe/London")
    try:
        times = spark.createDataFrame([(datetime.datetime(2026, 3, 29, 1, 30),)], "t timestamp_ntz")
        assert times.select(scrape_timestamp(F.col("t"))).first()[0] == "2026-03-29T01:30:00.000000"
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)


def test_work_folder_stays_the_same(spark):
    setting = spark.sparkContext.getCheckpointDir()
    assert work_root(spark) == work_root(spark)
    assert setting in (None, spark.sparkContext.getCheckpointDir())
