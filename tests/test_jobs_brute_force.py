"""Jobs without a SQL statement, each checked against a plain-Python computation over
the same tables (or over the output of a job that is checked elsewhere)."""

from __future__ import annotations

import bisect
import json
import math
import os

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from abodeflow.functions.postcodes import address_key
from abodeflow.plans import (
    capture_jobs,
    discovery_jobs,
    extraction_jobs,
    listing_jobs,
    postcode_jobs,
)
from abodeflow.schemas import RAW_COLUMNS
from abodeflow.settings import DEFAULT_PRICE_BREAKPOINTS
from tests.conftest import data_root


def table(data_dir, name):
    return pq.read_table(os.path.join(data_dir, f"{name}.parquet")).to_pylist()


@pytest.fixture(scope="module")
def d():
    return os.path.join(data_root(), "sf0.01")


@pytest.fixture(scope="module")
def clean_rows(spark, d):
    return [r.asDict() for r in listing_jobs.captures_to_listings(spark, d).collect()]


def test_approx_distinct_listings(spark, d):
    exact = {}
    for r in table(d, "listing_captures"):
        exact.setdefault((r["run_id"], r["source"]), set()).add(r["property_id"])
    got = {(r.run_id, r.source): r.approx_listings for r in capture_jobs.approx_distinct_listings(spark, d).collect()}
    assert set(got) == set(exact)
    for k, ids in exact.items():
        n = len({i for i in ids if i is not None})
        assert abs(got[k] - n) <= 0.05 * n


def test_approx_price_quantiles(spark, d):
    groups = {}
    for r in table(d, "asking_prices"):
        if r["price"] is not None:
            groups.setdefault(r["search_id"], set()).add((r["property_id"], r["price"]))
    got = {}
    for r in discovery_jobs.approx_price_quantiles(spark, d).collect():
        got.setdefault(r.search_id, {})[round(r.q, 1)] = r.price
    assert set(got) == set(groups)
    for sid, pairs in groups.items():
        prices = sorted(p for _, p in pairs)
        n = len(prices)
        for q, value in got[sid].items():
            target = math.ceil(q * n)
            ranks = [i + 1 for i, p in enumerate(prices) if p == value]
            assert ranks and min(abs(r - target) for r in ranks) <= 0.01 * n


def test_geocode_misses_and_fill(spark, d):
    raw = [r.asDict() for r in extraction_jobs.extract_raw_listings(spark, d).collect()]
    cache = {r["address_key"]: r["postcode"] for r in table(d, "geocode_cache")}
    addresses = spark.createDataFrame([(r["property_address"],) for r in raw], "a string").distinct()
    key_of = {r.a: r.k for r in addresses.select("a", address_key(F.col("a")).alias("k")).collect()}
    keys = {key_of[r["property_address"]] for r in raw if r["postal_code_raw"] == ""}
    want = {k for k in keys if k and k not in cache}
    assert {r.address_key for r in postcode_jobs.geocode_misses(spark, d).collect()} == want

    filled = {r.capture_id: (r.postal_code_raw, r.source) for r in postcode_jobs.fill_postcodes(spark, d).collect()}
    assert len(filled) == len(raw)
    for r in raw:
        if r["postal_code_raw"] != "":
            expect = (r["postal_code_raw"], "page")
        else:
            key = key_of[r["property_address"]]
            expect = (cache[key], "cache") if key and key in cache else ("", "none")
        assert filled[r["capture_id"]] == expect


def test_refresh_geocode_cache(spark, d):
    cache = {r["address_key"]: r["postcode"] for r in table(d, "geocode_cache")}
    earliest = {}
    for r in table(d, "geocode_responses"):
        k = r["address_key"]
        if k and k not in cache and (k not in earliest or r["received_at"] < earliest[k][0]):
            earliest[k] = (r["received_at"], r["body"])
    got = {r.address_key: r.postcode for r in postcode_jobs.refresh_geocode_cache(spark, d).collect()}
    assert {k: v for k, v in got.items() if k in cache} == cache
    assert set(got) - set(cache) == set(earliest)
    loaded = {(r.address_key, r.received_at): r.postcode for r in postcode_jobs.load_geocode_responses(spark, d).collect()}
    for k, (ts, _) in earliest.items():
        assert got[k] == loaded[(k, ts)]


def test_read_id_list(spark, d):
    want = sorted(
        (r["file_name"], r["line_no"], r["line"].strip())
        for r in table(d, "id_file_lines")
        if r["line"] is not None and r["line"].strip()
    )
    got = sorted(tuple(r) for r in listing_jobs.read_id_list(spark, d).collect())
    assert got == want


def test_price_changes_and_bands(spark, d, clean_rows):
    by_id = {}
    for r in clean_rows:
        by_id.setdefault(r["original_property_id"], []).append((r["run_id"], int(r["price"])))
    want = set()
    for pid, runs in by_id.items():
        runs.sort()
        for (r0, p0), (r1, p1) in zip(runs, runs[1:]):
            if p0 != p1:
                want.add((pid, r0, r1, p0, p1, p1 - p0))
    assert {tuple(r) for r in listing_jobs.listing_price_changes(spark, d).collect()} == want

    edges = [b for b in DEFAULT_PRICE_BREAKPOINTS if b is not None]
    bands = {}
    for r in clean_rows:
        p = int(r["price"])
        no = bisect.bisect_right(edges, p)
        bands.setdefault((r["run_id"], no), []).append(p)
    want_b = {(k[0], k[1], len(v), min(v), max(v)) for k, v in bands.items()}
    assert {tuple(r) for r in listing_jobs.listings_per_price_band(spark, d).collect()} == want_b


def test_postcode_sources(spark, d):
    got = {(r.run_id, r.source): (r.listings, r.empty_postcodes) for r in listing_jobs.postcode_source_breakdown(spark, d).collect()}
    assert all(n > 0 for n, _ in got.values())
    clean_total = sum(n for n, _ in got.values())
    chosen = capture_jobs.resolve_attempts(spark, d).where("resolved = 'ok'").select("capture_id")
    accepted = extraction_jobs.extract_raw_listings(spark, d).join(chosen, "capture_id").count()
    assert clean_total == accepted
    for (run, source), (n, empty) in got.items():
        assert source == "cache" or empty == 0  # only a cached answer can be an empty postcode
    assert sum(empty for _, empty in got.values()) == sum(
        r.source == "cache" and r.postal_code_raw == "" for r in postcode_jobs.fill_postcodes(spark, d).join(chosen, "capture_id").collect())


def test_write_raw_listings_round_trip(spark, d):
    written = sorted((tuple(r) for r in extraction_jobs.write_raw_listings(spark, d).collect()), key=repr)
    raw = extraction_jobs.extract_raw_listings(spark, d).select(*RAW_COLUMNS).collect()
    want = sorted((tuple(None if v == "" else v for v in r) for r in raw), key=repr)
    assert written == want


def test_preview_fields(spark, d):
    raw = [r.asDict() for r in extraction_jobs.extract_raw_listings(spark, d).collect()]
    want = set()
    for r in raw:
        for c in RAW_COLUMNS:
            v = r[c]
            want.add((r["capture_id"], c, v[:120] + "..." if len(v) > 120 else v))
    assert {tuple(x) for x in extraction_jobs.preview_fields(spark, d).collect()} == want


def test_sample_and_id_file_runs(spark, d, clean_rows):
    ids = discovery_jobs.collect_listing_ids(spark, d).where("seq <= 50").select("run_id", "property_id").collect()
    sample = {(r.run_id, r.property_id) for r in ids}
    want = sorted(json.dumps(r, sort_keys=True) for r in clean_rows if (r["run_id"], r["original_property_id"]) in sample)
    got = sorted(json.dumps(r.asDict(), sort_keys=True) for r in listing_jobs.sample_listings(spark, d).collect())
    assert got == want

    latest = max(r["run_id"] for r in table(d, "listing_captures"))
    per_id = {r["original_property_id"]: r for r in clean_rows if r["run_id"] == latest}
    lines = [(r["line_no"], r["line"].strip()) for r in table(d, "id_file_lines") if r["line"] and r["line"].strip()]
    want_lines = sorted(
        json.dumps({"line_no": n, **per_id[pid]}, sort_keys=True) for n, pid in lines if pid in per_id
    )
    got_lines = sorted(json.dumps(r.asDict(), sort_keys=True) for r in listing_jobs.listings_from_id_file(spark, d).collect())
    assert got_lines == want_lines
