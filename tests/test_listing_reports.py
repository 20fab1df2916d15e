"""Jobs over small tables with every expected value written out.  All listings, prices,
addresses and agents are made up."""

from __future__ import annotations

import datetime

import pytest
from pyspark.sql import functions as F

from abodeflow.functions.postcodes import address_key
from abodeflow.operators.market import duplicate_homes, floor_area, home_address
from abodeflow.operators.ordered import group_medians, previous_value
from abodeflow.operators.pictures import image_download_list
from abodeflow.plans import cleaning_jobs, discovery_jobs, history_jobs, listing_jobs, postcode_jobs
from abodeflow.settings import CleanSettings
from tests.pages import CAPTURE_DDL

DAY = datetime.datetime(2026, 2, 1, 9)
CACHE_DDL = "address_key string, postcode string"
ANSWER_DDL = "address_key string, body string, received_at timestamp_ntz"


def listing_page(price="200000", address="1 Mill Lane, Testham AB1 2CD", name="2 bed flat for sale", agent="Example Homes"):
    return (
        f'<html><script type="application/ld+json">{{"@type":"RealEstateListing","offers":{{"price":"{price}"}},'
        f'"image":"https://cdn.example.com/u/480/360/ab12.jpg"}}</script>'
        f'<h1>{name}</h1><address>{address}</address><div class="x_contact"><p class="x_contactTitle">{agent}</p></div></html>')


def capture(number, listing, html, run="r1", status=200, attempt=1, at=None):
    return (number, run, listing, "tab-01", attempt, status, html, DAY + datetime.timedelta(hours=number if at is None else at))


def folder(spark, tmp_path, **tables):
    for name, (rows, ddl) in tables.items():
        spark.createDataFrame(rows, ddl).repartition(3).write.parquet(f"{tmp_path}/{name}.parquet")
    return str(tmp_path)


def test_listing_events(spark, tmp_path):
    again = capture(4, "a", listing_page("250000"), at=4)
    data = folder(spark, tmp_path, listing_captures=([
        capture(1, "a", listing_page("200000"), at=2),
        capture(2, "a", None, status=None, at=1),
        capture(3, "a", listing_page("POA"), at=3),  # saved without a price: no change, nothing forgotten
        again, again,
        capture(5, "a", listing_page("200000"), run="r2", at=0),  # arrives late, yet comes first
        capture(6, "a", listing_page("250000"), run="r2", at=9),
        capture(7, "b", "<html>cf-challenge</html>"),
        capture(8, "b", "<html>nothing here</html>"),
        capture(9, "b", "gone", status=404),
    ], CAPTURE_DDL))
    got = {(r.property_id, r.capture_id, r.event, r.run_id, r.price, r.prev_price) for r in history_jobs.listing_events(spark, data).collect()}
    assert got == {
        ("a", 5, "first_seen", "r2", None, None), ("a", 5, "saved", "r2", 200000, None), ("a", 2, "transport_error", "r1", None, None),
        ("a", 1, "saved", "r1", 200000, None), ("a", 3, "saved", "r1", None, None), ("a", 4, "saved", "r1", 250000, None),
        ("a", 4, "price_changed", "r1", 250000, 200000), ("a", 6, "saved", "r2", 250000, None),
        ("b", 7, "first_seen", "r1", None, None), ("b", 7, "blocked", "r1", None, None), ("b", 8, "rejected", "r1", None, None),
        ("b", 9, "http_error", "r1", None, None)}


@pytest.mark.parametrize("parts", ["1", "7"])
def test_values_carried_through_a_large_group(spark, parts):
    before = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", parts)
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        rows = [("big", k, k * k) for k in range(500)] + [("one", 3, 4), (None, 1, 5), (None, 2, 6)]
        df = spark.createDataFrame(rows, "g string, k long, v long").repartition(5)
        got = {(r.g, r.k): r.before for r in previous_value(df, ["g"], ["k"], "v", "before").where("g is not null").collect()}
        assert got == {("big", k): (k - 1) ** 2 if k else None for k in range(500)} | {("one", 3): None}
        assert {tuple(r) for r in group_medians(df.where("g is not null"), "g", "v", "k", "m").collect()} == {("big", (249**2 + 250**2) / 2), ("one", 4.0)}
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")


def test_backfill_postcodes(spark, tmp_path):
    pages = [("1", "1 Mill Lane, Testham"), ("2", "2 Mill Lane, Testham AB1"), ("3", "3 Mill Lane"), ("4", "4 Mill Lane"), ("5", "AB1"), ("6", "6 Mill Lane AB1 2CD"), ("7", "")]
    data = folder(
        spark, tmp_path,
        listing_captures=([capture(k, i, listing_page(address=a, price="90000" if i == "2" else "200000")) for k, (i, a) in enumerate(pages)], CAPTURE_DDL),
        geocode_cache=([("1 Mill Lane, Testham", "AB1 1AA"), ("3 Mill Lane", "")], CACHE_DDL),
        geocode_responses=([("2 Mill Lane, Testham", '[{"address":{"postcode":"ab12bb"}}]', DAY), ("3 Mill Lane", '[{"address":{"postcode":"zz11zz"}}]', DAY)], ANSWER_DDL))
    want = {
        ("1", "1 Mill Lane, Testham", "AB1 1AA", "cache", True),
        ("2", "2 Mill Lane, Testham", "AB1 2BB", "answer", False),  # too cheap to publish
        ("3", "3 Mill Lane", "", "cache", False),  # a stored negative answer is never replaced
        ("4", "4 Mill Lane", "", "none", False),
        ("5", "", "", "none", False)}
    for _ in range(2):  # the second run finds its own cache
        assert {tuple(r)[1:] for r in listing_jobs.backfill_postcodes(spark, data).collect()} == want
    assert {tuple(r) for r in postcode_jobs.refresh_geocode_cache(spark, data).collect()} == {
        ("1 Mill Lane, Testham", "AB1 1AA"), ("3 Mill Lane", ""), ("2 Mill Lane, Testham", "AB1 2BB")}


def test_republish_archive(spark, tmp_path):
    search = ([], "page_id long, run_id string, html string, fetched_at timestamp_ntz")
    data = folder(spark, tmp_path, listing_captures=([
        capture(1, "10", listing_page("300000"), at=1), capture(2, "10", listing_page("310000"), run="r2", attempt=4, at=5),
        capture(3, "10", "<html>no listing</html>", run="r3", at=9),  # newer, but not usable
        capture(4, "11", listing_page("400000"), at=1), capture(5, "11", listing_page("140000"), run="r2", at=2),  # the newest is too cheap
        capture(6, "12", listing_page("500000", address="5 Mill Lane, Testham"), at=1), capture(7, "12", listing_page("510000", address="5 Mill Lane, Testham"), at=1),
    ], CAPTURE_DDL), search_result_pages=search, geocode_cache=([("5 Mill Lane, Testham", "AB1 5EE")], CACHE_DDL))
    got = listing_jobs.republish_archive(spark, data).collect()
    assert {(r.page_id, r.run_id, r.original_property_id, r.property_id, r.price, r.postal_code) for r in got} == {
        (2, "r2", "10", str(10 ^ 7997), "310000", "AB1 2CD"), (7, "r1", "12", str(12 ^ 7997), "510000", "AB1 5EE")}


def test_duplicate_homes(spark):
    rows = [("1", "ab1 2cd", "2 Mill Lane, Elmstead AB1 2CD", "A", "100"), ("2", "AB1 2CD", "2 mill  lane, Elmstead AB1", "B", "90"),
            ("3", "AB12CD", " 2 Mill Lane,\tElmstead", "", "120"), ("4", "AB1 2CD", "3 Mill Lane", "A", "1"), ("5", "AB1 2CE", "2 Mill Lane, Elmstead", "A", "1"),
            ("6", "AB1 2CD", "", "A", "1"), ("7", "AB1 2CD", " ", "A", "1")]
    listings = spark.createDataFrame(rows, "original_property_id string, postal_code string, property_address string, broker_name string, price string")
    assert [tuple(r) for r in duplicate_homes(listings).collect()] == [("AB1 2CD", "2 mill lane, elmstead", ["1", "2", "3"], 3, 2, 90, 120)]
    assert spark.range(1).select(home_address(F.lit("Flat 1 B2"))).first()[0] == "flat 1"


def test_district_price_report(spark, tmp_path):
    def page(price, area, address):
        return listing_page(price, address).replace("</html>", f'<div id="detailed-desc">{area}</div></html>')

    data = folder(spark, tmp_path, geocode_cache=([], CACHE_DDL), listing_captures=([
        capture(1, "1", page("200000", "about 1,000 sq ft", "1 Mill Lane AB1 2CD")), capture(2, "2", page("300000", "500 sq ft", "2 Mill Lane AB1 3CD")),
        capture(3, "3", page("900000", "large", "3 Mill Lane AB1 2CD"), run="r1"), capture(4, "3", page("400000", "large", "3 Mill Lane AB1 2CD"), run="r2"),
        capture(5, "4", page("700000", "roomy", "4 Mill Lane AB12 2CD")), capture(6, "5", page("500000", "vast", "5 Mill Lane AB1 2CD"))], CAPTURE_DDL))
    got = {tuple(r) for r in listing_jobs.district_price_report(spark, data).collect()}
    assert got == {("AB1", 4, 200000, 350000.0, 500000, 2, 400.0), ("AB12", 1, 700000, 700000.0, 700000, 0, None)}


@pytest.mark.parametrize(("text", "area"), [
    ("1,250 sq ft", 1250), (" 1250 ", 1250), ("1250SQ FT", 1250), ("85 m2", None), ("0", None), (",", None), ("", None), ("1250 sq ft approx", None), (None, None)])
def test_floor_area(spark, text, area):
    assert spark.range(1).select(floor_area(F.lit(text).cast("string"))).first()[0] == area


PRICES_DDL = "search_id long, property_id string, price long, seen_at timestamp_ntz"
PAGES_DDL = "page_id long, search_id long, run_id string, page_seq long, url string, html string, fetched_at timestamp_ntz"


def result_page(number, search, run, url, html):
    return (number, search, run, number, url, html, DAY)


def test_undiscovered_listings(spark, tmp_path):
    data = folder(spark, tmp_path, large_search_prices=(
        [(1, "07", 300, DAY), (1, "07", 200, DAY), (1, "7", None, DAY), (1, "8", 5, DAY), (1, "8", 5, DAY), (2, "8", 6, DAY), (3, "9", 1, DAY)], PRICES_DDL),
        large_search_pages=([
            result_page(1, 1, "r1", "u", '<a href="/for-sale/details/8/">'), result_page(2, 1, "r2", "u", '<a href="/for-sale/details/7/">'),
            result_page(3, 1, "r2", "u&pn=2", '<a href="/for-sale/details/8/"><a href="/for-sale/details/07/">'), result_page(4, 2, "r1", "v", None)], PAGES_DDL))
    assert {tuple(r) for r in history_jobs.undiscovered_listings(spark, data).collect()} == {
        ("r1", 1, "07", 200), ("r1", 1, "7", None), ("r1", 2, "8", 6)}


def test_band_plan_accuracy(spark, tmp_path):
    band = "https://x.test/a?price_min=100000&price_max=200000&view_type=list"
    last = "https://x.test/b?r=1&price_min=15000000&price_max=&view_type=list"
    data = folder(
        spark, tmp_path, large_searches=([(1, "https://x.test/a"), (2, "https://x.test/b?r=1"), (3, None)], "search_id long, url string"),
        large_search_prices=([(1, "7", 150000, DAY), (1, "8", 199999, DAY), (1, "8", 199999, DAY)], PRICES_DDL),
        large_search_pages=([
            result_page(1, 1, "r1", band, "<p>3 results</p>"), result_page(2, 1, "r1", band, "<p>1,200 results</p>"), result_page(3, 1, "r1", band, "challenge"),
            result_page(4, 1, "r2", band + "&pn=2", "<p>9 results</p>"), result_page(5, 2, "r1", last, "<p>1 result</p>"), result_page(6, 3, "r1", "x", None)], PAGES_DDL))
    got = [tuple(r) for r in history_jobs.band_plan_accuracy(spark, data).collect()]
    assert len(got) == 4 * 24  # search 1 in two runs, 2 and 3 in one, in all default bands
    assert {r for r in got if r[4] or r[5] is not None} == {
        ("r1", 1, 100000, 200000, 2, 1200, 1198, True), ("r2", 1, 100000, 200000, 2, None, None, None), ("r1", 2, 15000000, None, 0, 1, 1, False)}


def test_large_search_without_inventory_gets_default_bands(spark, tmp_path):
    data = folder(
        spark, tmp_path, searches=([(1, "https://x.test/a")], "search_id long, url string"), asking_prices=([(2, "7", 150000, DAY)], PRICES_DDL),
        search_result_pages=([result_page(1, 1, "r1", "https://x.test/a", "<p>5,000 results</p>")], PAGES_DDL))
    items = discovery_jobs.plan_frontier(spark, data).collect()
    assert len(items) == 24 and {r.kind for r in items} == {"band"}
    assert "https://x.test/a?price_min=100000&price_max=200000&view_type=list" in {r.url for r in items}


@pytest.mark.parametrize(("body", "postcode"), [
    ('[{"a":1,"a":2,"address":{"postcode":"zz11zz","postcode":"ab12cd"}}]', "AB1 2CD"), (' [{"address":{"postcode":"x1"}},5]\n', "X1"),
    ('[{"address":{"postcode":5}}]', ""), ('[{"address":{"postcode":"x1"}}] more', ""), ('[{"address":{"postcode":"x1"}}]]', ""),
    ('{"address":{"postcode":"x1"}}', ""), ("[]", ""), ("busy", ""), ("", ""), (None, "")])
def test_stored_answers(spark, tmp_path, body, postcode):
    data = folder(spark, tmp_path, geocode_responses=([("k", body, DAY)], ANSWER_DDL))
    assert postcode_jobs.load_geocode_responses(spark, data).first().postcode == postcode


@pytest.mark.parametrize(("address", "location", "key"), [
    (" 1 Mill Lane, Testham AB1 ", "", "1 Mill Lane, Testham"), ("1 Mill Lane, Testham ab12", "", "1 Mill Lane, Testham"),
    ("1 Mill Lane, Testham AB1 2CD", "", "1 Mill Lane, Testham AB1 2CD"), ("AB1", "", ""), ("Flat 2", "", "Flat 2"),
    ("1 Mill Lane, TESTHAM AB1", "Testham", "1 Mill Lane"), ("1 Mill Lane, Test.am", "Test.am", "1 Mill Lane")])
def test_address_keys_by_hand(spark, address, location, key):
    assert spark.range(1).select(address_key(F.lit(address), location)).first()[0] == key


def test_clean_raw_file(spark, tmp_path):
    values = {"property_id": "5", "listing_name": 'A "fine", flat\nfor sale', "price": "160,000", "postal_code_raw": " ab1 2cd", "image_url_raw": "https://c.test/u/1/2/a.jpg"}
    cheap = values | {"property_id": "6", "price": "140000"}
    columns = ["note", *reversed(cleaning_jobs.RAW_COLUMNS)]

    def line(row):
        return ",".join('"' + row.get(c, "").replace('"', '""') + '"' for c in columns)

    path = tmp_path / "mine.csv"
    path.write_text("\n".join([",".join(columns), line(values | {"note": "£"}), line(cheap), line(values)]) + "\n", encoding="utf-8")
    got = cleaning_jobs.clean_raw_file(spark, str(path), CleanSettings(min_price=150000, xor_key=1)).collect()
    assert [(r.original_property_id, r.property_id, r.listing_name, r.price, r.postal_code) for r in got] == [("5", "4", 'A "fine", flat\nfor sale', "160000", " ab1 2cd")] * 2
    with pytest.raises(FileNotFoundError, match="nowhere.csv"):
        cleaning_jobs.clean_raw_file(spark, f"{tmp_path}/nowhere.csv")


def links(*listings):
    return "".join(f'<a href="/for-sale/details/{listing}/">' for listing in listings)


def test_listing_turnover(spark, tmp_path):
    band = "u?price_min=1&price_max=2&view_type=list"
    data = folder(spark, tmp_path, large_search_pages=([
        result_page(1, 1, "r1", "u", "<p>1,005 results</p>" + links(7, 8, 8)), result_page(2, 1, "r1", band, "<p>9 results</p>" + links(9)),
        result_page(3, 1, "r2", "u", "<p>1 result</p>" + links(7)), result_page(4, 1, "r2", "u&pn=2", "<p>99 results</p>" + links(7, 10)),
        result_page(5, 1, "r3", "u", "challenge"), result_page(6, 2, "r1", "v", links(5)), result_page(7, 2, "r3", "v", links(5, 6))], PAGES_DDL))
    assert {tuple(r) for r in history_jobs.listing_turnover(spark, data).collect()} == {
        (1, "r2", "r1", "8", "gone", 0), (1, "r2", "r1", "9", "gone", 0), (1, "r2", "r1", "10", "added", 1002),
        (1, "r3", "r2", "7", "gone", None), (1, "r3", "r2", "10", "gone", None), (2, "r3", "r1", "6", "added", None)}


def test_image_download_list(spark):
    host = "https://cdn.example.com"
    rows = [("a", f"{host}/u/480/360/1.jpg", f'["{host}/u/1024/768/1.jpg","{host}/plain.jpg",""]'), ("b", f'["{host}/u/1/1/2.jpg","{host}/plain.jpg"]', ""),
            ("c", f"{host}/u/1600/1200/3.jpg", f'["{host}/u/5/5/1.jpg"]'), ("d", None, None)]
    got = image_download_list(spark.createDataFrame(rows, "original_property_id string, image_url string, all_image_urls_json string"))
    assert {(r.url.removeprefix(host), tuple(r.property_ids), r.is_main) for r in got.collect()} == {
        ("/u/1600/1200/1.jpg", ("a", "c"), True), ("/plain.jpg", ("a", "b"), False), ("/u/1600/1200/2.jpg", ("b",), True), ("/u/1600/1200/3.jpg", ("c",), True)}


def test_change_feed_continues_where_it_ended(spark, tmp_path):
    first = [capture(1, "1", listing_page("200000")), capture(2, "2", listing_page("300000")), capture(3, "1", listing_page("200000"), run="r2"),
             capture(4, "2", listing_page("310000", agent="Other Homes"), run="r2")]
    later = [capture(5, "2", None, run="r3", status=None), capture(6, "1", listing_page("190000"), run="r3"), capture(7, "2", listing_page("310000", agent="Other Homes"), run="r4"),
             capture(8, "3", listing_page("150000"), run="r4")]
    cache = ([("k", "AB1 2CD")], CACHE_DDL)
    (tmp_path / "a").mkdir()
    (tmp_path / "b").mkdir()
    before = folder(spark, tmp_path / "a", listing_captures=(first, CAPTURE_DDL), geocode_cache=cache)
    after = folder(spark, tmp_path / "b", listing_captures=(first + later, CAPTURE_DDL), geocode_cache=cache)
    known = {("r1", "1", "insert", (), "200000"), ("r1", "2", "insert", (), "300000"), ("r2", "2", "update", ("broker_name", "price"), "310000")}
    new = {("r3", "1", "update", ("price",), "190000"), ("r4", "3", "insert", (), "150000")}

    def feed(data, path=None):
        rows = listing_jobs.listing_change_feed(spark, data, path).collect()
        assert len(rows) == len({(r.run_id, r.original_property_id) for r in rows})
        return {(r.run_id, r.original_property_id, r.change, tuple(r.changed_columns), r.price) for r in rows}

    path = f"{tmp_path}/feed"
    assert feed(before, path) == known
    assert feed(after, path) == known | new == feed(after, path) == feed(after)


def test_search_to_listings(spark, tmp_path):
    page = listing_page(address="1 Mill Lane, Testham")
    data = folder(
        spark, tmp_path, geocode_cache=([("1 Mill Lane", "AB1 2CD"), ("1 Mill Lane, Testham", "AB9 9ZZ")], CACHE_DDL),
        searches=([(1, "https://x.test/a", "testham"), (2, "https://x.test/b", None), (3, "http://x.test/c", "Testham"), (4, "https://x.test/d", "Test.am")],
                  "search_id long, url string, location_name string"),
        search_result_pages=([result_page(1, 1, "r1", "a", links(7, 8)), result_page(2, 2, "r1", "b", links(7)), result_page(3, 3, "r1", "c", links(7)),
                              result_page(4, 4, "r2", "d", links(7, 9))], PAGES_DDL),
        listing_captures=([capture(1, "7", page), capture(2, "7", page, run="r2"), capture(3, "5", page), capture(4, "8", "<html>nothing here</html>")], CAPTURE_DDL))
    got = listing_jobs.search_to_listings(spark, data).collect()
    assert sorted((r.run_id, r.search_id, r.original_property_id, r.postal_code) for r in got) == [
        ("r1", 1, "7", "AB1 2CD"), ("r1", 2, "7", "AB9 9ZZ"), ("r2", 4, "7", "AB9 9ZZ")]
