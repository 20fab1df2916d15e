"""Cleaning rules, one edge case table per rule.  All values are made up for the tests."""

from __future__ import annotations

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from abodeflow.functions.postcodes import address_key, format_postcode
from abodeflow.functions.prices import parse_price_int
from abodeflow.operators import clean
from abodeflow.settings import CleanSettings


def one_col(spark, values, fn, ddl="v string"):
    df = spark.createDataFrame([(v,) for v in values], ddl)
    return [r[0] for r in df.select(fn(F.col("v"))).collect()]


def test_parse_price(spark):
    got = one_col(spark, ["250,000", "1e6", "100000", "99999.99", "POA", "£250000", None, " 250000 ", "-5"], parse_price_int)
    assert got == [250000, 1000000, 100000, 99999, 0, 0, 0, 0, -5]


def test_listing_types(spark):
    terms = CleanSettings().excluded_listing_types
    got = one_col(spark, ["Land For Sale", None, "Flat"], lambda c: clean.keeps_listing_type(c, terms))
    assert got == [False, None, True]
    assert one_col(spark, [None], lambda c: clean.keeps_listing_type(c, ())) == [True]
    assert one_col(spark, ["land for sale"], lambda c: clean.keeps_listing_type(c, ("Land",))) == [True]


def test_postcode_prefixes(spark):
    got = one_col(spark, ["zz1 2ab", "ZZ10 2AB", "AB1 2CD", " "], lambda c: clean.keeps_postcode_prefix(c, ("ZZ1",)))
    assert got == [False, False, True, True]


def test_room_counts(spark):
    assert one_col(spark, [None, "", "0", "0.0", "3", " 0"], clean.default_room_count) == ["1", "1", "1", "0.0", "3", " 0"]


def test_square_footage(spark):
    df = spark.createDataFrame(
        [(None, "about 1,250 sq. ft"), (None, "900sqft"), (None, "1,234.5 sq ft"), (None, "900 SQ FT"), ("85 m2", "x"), (None, None)],
        "raw string, d string",
    )
    got = [r[0] for r in df.select(clean.square_footage(F.col("raw"), F.col("d"))).collect()]
    assert got == ["1250", "900", "5", "", "85 m2", ""]


def test_image_url(spark):
    assert one_col(spark, ["a/u/1/2/b/u/3/4/c", None], clean.upgrade_image_url) == ["a/u/1600/1200/b/u/3/4/c", None]


def test_tenure(spark):
    values = ["Leasehold (1 year)", "Leasehold (99 years left)", "Share of freehold (999 years)", "freehold", " Freehold ", None]
    assert one_col(spark, values, clean.tenure_type) == ["Leasehold", "Leasehold", "Ask agent", "Ask agent", "Freehold", "Ask agent"]
    assert one_col(spark, values, clean.lease_years_remaining) == ["1", None, "999", None, None, None]


def test_council_tax(spark):
    assert one_col(spark, [" D ", "d", "I", "Band D", None], clean.council_tax_band) == ["D"] + ["Ask agent"] * 4


def test_xor(spark):
    assert one_col(spark, ["12345678", None], lambda c: clean.obfuscated_id(c, 7997)) == ["12353139", None]
    assert one_col(spark, ["007"], lambda c: clean.obfuscated_id(c, 0)) == ["007"]
    with pytest.raises(Exception):
        one_col(spark, ["abc"], lambda c: clean.obfuscated_id(c, 1))


@settings(max_examples=25, deadline=None)
@given(st.integers(min_value=0, max_value=2**62), st.integers(min_value=1, max_value=2**31))
def test_xor_twice_is_identity(spark, n, key):
    once = one_col(spark, [str(n)], lambda c: clean.obfuscated_id(c, key))[0]
    assert one_col(spark, [once], lambda c: clean.obfuscated_id(c, key)) == [str(n)]


def test_truncate_keeps_emoji_whole(spark):
    text = "x" * 49 + "\U0001F600\U0001F600"
    (got,) = one_col(spark, [text], lambda c: clean.truncated(c, 50))
    assert got == "x" * 49 + "\U0001F600"


def test_date_added(spark):
    values = ["2026-03-30T23:30:00-05:00", "2026-02-30", "30/03/2026", None, "2026-3-5"]
    assert one_col(spark, values, clean.date_added) == ["30/03/2026", "", "", "", "05/03/2026"]


def test_format_postcode(spark):
    assert one_col(spark, ["zz12ab", " z1 2 ", "", "ec1a 1bb"], format_postcode) == ["ZZ1 2AB", "Z1 2", "", "EC1A 1BB"]


@settings(max_examples=30, deadline=None)
@given(st.text(alphabet="ab12 Zz9", max_size=10))
def test_format_postcode_idempotent(spark, s):
    once = one_col(spark, [s], format_postcode)[0]
    assert one_col(spark, [once], format_postcode) == [once]


def test_address_key(spark):
    values = ["Mill Lane, Testham ZZ1", "Mill Lane, Testham, ZZ1", "Plot12", "ZZ1"]
    assert one_col(spark, values, lambda c: address_key(c, "Testham")) == ["Mill Lane", "Mill Lane, Testham,", "Pl", ""]
    assert one_col(spark, ["1 A St, St. Ives (x)"], lambda c: address_key(c, "St. Ives (x)")) == ["1 A St"]


def test_funnel_ends_at_clean_row_count(spark, sf001):
    from abodeflow.plans.cleaning_jobs import saved_raw

    raw = saved_raw(spark, sf001)
    funnel = clean.cleaning_funnel(raw).orderBy("step_no").collect()
    remaining = [r.remaining for r in funnel]
    assert remaining == sorted(remaining, reverse=True)
    assert remaining[-1] == clean.clean_listings(raw).count()
    assert all(r.dropped > 0 for r in funnel[1:4])


def test_clean_nulls_and_partitioning(spark, odd_dir):
    from abodeflow.plans.cleaning_jobs import saved_raw

    raw = saved_raw(spark, odd_dir)
    a = clean.clean_listings(raw).collect()
    b = clean.clean_listings(raw.repartition(7)).collect()
    assert sorted(map(repr, a)) == sorted(map(repr, b))
    nullable = {"original_property_id", "property_id", "source_url", "lease_years_remaining"}
    for row in a:
        for k, v in row.asDict().items():
            assert v is not None or k in nullable


def test_reclean_is_subset(spark, sf001):
    from abodeflow.plans import cleaning_jobs

    default = {repr(r) for r in cleaning_jobs.clean_saved_listings(spark, sf001).collect()}
    other = [repr(r) for r in cleaning_jobs.reclean_with_settings(spark, sf001).collect()]
    assert other and all(r in default for r in other)


def test_clean_plan_has_no_exchange_or_python(spark, sf001):
    from abodeflow.plans.cleaning_jobs import saved_raw

    plan = clean.clean_listings(saved_raw(spark, sf001))._jdf.queryExecution().executedPlan().toString()
    assert "Exchange" not in plan and "Python" not in plan


def test_require_postcode_keeps_whitespace(spark):
    assert one_col(spark, [None, "", " ", "ZZ1 2AB"], clean.has_postcode) == [False, False, True, True]
