"""Extraction rules on pages built for the test.  All pages, names, addresses and phone
numbers here are made up for the tests."""

from __future__ import annotations

import gc
import json
import tracemalloc

from pyspark.sql import functions as F

from abodeflow.functions import html_fragments
from abodeflow.functions.html_fragments import page_fragments_of
from abodeflow.operators import clean, extract
from abodeflow.settings import CleanSettings, SiteSettings
from tests.pages import LISTING_LD, LISTING_PAGE, captures, page

SITE = SiteSettings(detail_page_url_prefix="https://www.example.com/for-sale/details/", image_cdn_domain="cdn.example.com")


def extracted(spark, pages, **kw):
    df = extract.extract_pages(captures(spark, pages, **kw), SITE, keep=("capture_id",))
    return [r.asDict() for r in df.orderBy("capture_id").collect()]


def test_full_listing_page_extracts_and_cleans(spark):
    (row,) = extracted(spark, [LISTING_PAGE])
    assert row["reject_reason"] is None
    assert row["listing_name"] == "2 bed flat for sale"
    assert row["property_address"] == "1 Mill Lane, Testham zz12ab"
    assert row["postal_code_raw"] == "ZZ1 2AB"
    assert row["price"] == "250000"
    assert row["num_beds_raw"] == "2"
    assert row["num_baths_raw"] == ""
    assert row["tenure"] == "Leasehold (125 years)"
    assert row["council_tax_band"] == "D"
    assert row["features_json"] == '["Garden","Parking"]'
    assert row["property_description"] == "Light & airy, about 1,250 sq. ft"
    assert row["all_image_urls_json"] == '["https://cdn.example.com/u/1024/768/ab12.jpg"]'
    assert row["num_images"] == "1"
    assert row["broker_name"] == "Example Homes"
    assert row["broker_phone"] == "01632 960123"
    assert row["og_title"] == "2 bed flat, Mill Lane"
    assert row["scrape_timestamp"] == "2026-02-01T09:00:00.123456"
    assert json.loads(row["additional_properties_json"]) == [
        {"name": "Bedrooms", "value": 2},
        {"name": "Bathrooms", "value": 0},
    ]

    raw = extract.extract_pages(captures(spark, [LISTING_PAGE]), SITE).drop("reject_reason")
    cleaned = clean.clean_listings(clean.blank_raw_to_null(raw), CleanSettings(xor_key=7997)).collect()
    (c,) = cleaned
    assert c.property_id == "12353139"
    assert c.original_property_id == "12345678"
    assert c.postal_code == "ZZ1 2AB"
    assert c.date_added == "30/03/2026"
    assert c.image_url == "https://cdn.example.com/u/1600/1200/ab12.jpg"
    assert (c.num_beds, c.num_baths) == ("2", "1")
    assert c.square_footage == "1250"
    assert (c.tenure_type, c.lease_years_remaining) == ("Leasehold", "125")
    assert c.price == "250000"


def test_jsonld_selection_and_rejects(spark):
    broken_then_listing = page("<h1>x</h1>", ld="{broken") .replace(
        "</head>", f'<script type="application/ld+json">{LISTING_LD}</script></head>'
    )
    pages = [
        broken_then_listing,
        page("", ld='[{"@type":"RealEstateListing"}]'),
        page("", ld='{"@type":"RealEstateListing","offers":[]}'),
        page("", ld='{"@type":"RealEstateListing"}'),
        page("", ld='{"@type":["RealEstateListing"]}'),
        page("", ld='{"@graph":[{"@type":"RealEstateListing"}]}'),
        page("", ld='{"@type":"RealEstateListing","additionalProperty":[1]}'),
        page("", ld='{"@type":"RealEstateListing","a":1,"a":2}'),
        page("", ld=""),
    ]
    rows = extracted(spark, pages)
    reasons = [r["reject_reason"] for r in rows]
    assert reasons == [
        None,
        "no_listing_jsonld",
        "bad_offers",
        None,
        "no_listing_jsonld",
        "no_listing_jsonld",
        "bad_additional_property",
        "no_listing_jsonld",
        "no_listing_jsonld",
    ]
    assert rows[0]["price"] == "300000"
    assert rows[3]["price"] == ""


def test_rooms_last_truthy_wins(spark):
    def ld(props):
        return json.dumps({"@type": "RealEstateListing", "additionalProperty": props})

    pages = [
        page("", ld=ld([{"name": "Bedrooms", "value": 2}, {"name": "Bedrooms", "value": 0}])),
        page("", ld=ld([{"name": "Bedrooms", "value": 2}, {"name": "Bedrooms", "value": "0"}])),
        page("", ld=ld([{"name": "Floor area", "value": 850.5}, {"name": "bedrooms", "value": 4}])),
        page("", ld=ld([{"name": "Bathrooms", "value": None}, {"name": "Bathrooms", "value": ""}])),
    ]
    rows = extracted(spark, pages)
    assert [r["num_beds_raw"] for r in rows] == ["2", "0", "", ""]
    assert rows[2]["square_footage_raw"] == "850.5"
    assert rows[3]["num_baths_raw"] == ""


def test_text_rules(spark):
    pages = [
        page('<ul class="featuresList"><li><b>Large</b> garden</li></ul>', ld=LISTING_LD),
        page("<h1>Flat <b>for</b> sale<address>1 A St</address> 1 A St</h1>", ld=LISTING_LD),
        page('<div id="detailed-desc">a  b<br>\n c</div>', ld=LISTING_LD),
    ]
    rows = extracted(spark, pages)
    assert rows[0]["features_json"] == '["Largegarden"]'
    assert rows[1]["listing_name"] == "Flat for sale"
    assert rows[2]["property_description"] == "a b c"


def test_gallery_and_cdn_images(spark):
    def slide(*srcsets):
        sources = "".join(f'<source type="image/jpeg" srcset="{s}">' for s in srcsets)
        return f'<div data-key="gallery-slide-x">{sources}</div>'

    gallery = page(slide("a 1w", "b 2w") + slide("a 1w", "c 2w") + slide("a 1w"), ld=LISTING_LD)
    cdn = page(
        '<img src="https://cdn.example.com/u/80/60/ab.jpg"><img src="https://cdn.example.com/u/1024/768/ab.jpg">'
        '<img src="https://cdn.example.com/u/80/60/cd.jpg">',
        ld=LISTING_LD,
    )
    rows = extracted(spark, [gallery, cdn])
    assert rows[0]["all_image_urls_json"] == '["a","c"]'
    assert json.loads(rows[1]["all_image_urls_json"]) == [
        "https://cdn.example.com/u/80/60/ab.jpg",
        "https://cdn.example.com/u/80/60/cd.jpg",
    ]
    assert rows[1]["num_images"] == "2"


def test_broker_and_phone(spark):
    pages = [
        page('<div class="contact"><p class="contactTitle"></p><img class="contactLogo" alt="Logo of Acme"></div>', ld=LISTING_LD),
        page('<div class="xContact"><img class="contactLogo" alt="Logo of Acme"> (01632) 960123</div>', ld=LISTING_LD),
        page('<div class="contact">020 7946 0000 or +44 1632 960123</div>', ld=LISTING_LD),
    ]
    rows = extracted(spark, pages)
    assert [r["broker_name"] for r in rows] == ["", "Acme", ""]
    assert [r["broker_phone"] for r in rows] == ["", "(01632) 960123", ""]


def test_postcode_search_order(spark):
    pages = [
        page("<address>Flat B2 1st floor</address>", ld=LISTING_LD),
        page("<address>Mill Lane ZZ1</address>", head='<meta property="og:title" content="x zz9 9zz">', ld=LISTING_LD),
        page("<address>Mill Lane ZZ1</address>", ld=LISTING_LD),
    ]
    rows = extracted(spark, pages)
    assert [r["postal_code_raw"] for r in rows] == ["B2 1ST", "ZZ9 9ZZ", ""]


def test_fragments_tolerate_broken_markup():
    html = "<div><p>one<p>two</div><br></br><h1>T<!-- c --><script>var a='</p>';</script>x</h1>"
    frag = page_fragments_of(html)
    assert frag["h1_nodes"] == ["T", "x"]
    assert page_fragments_of(None) is None


def test_labelled_facts_last_label_wins(spark):
    html = page(
        '<div><p class="ntsInfoItemTitle">Tenure</p><span class="ntsInfoItemTextWrapper">Freehold</span></div>'
        '<div><p class="ntsInfoItemTitle">TENURE</p><span class="ntsInfoItemTextWrapper">Leasehold</span></div>'
        '<div><p class="ntsInfoItemTitle"> </p><span class="ntsInfoItemTextWrapper">x</span></div>',
        ld=LISTING_LD,
    )
    parsed = extract.parse_pages(captures(spark, [html]))
    facts = parsed.select(extract.last_fact_per_label(extract.labelled_facts()).alias("f")).first().f
    assert [(f.label, f.value) for f in facts] == [("tenure", "Leasehold")]


def python_nodes(df) -> int:
    plan = df._jdf.queryExecution().executedPlan().toString()
    return plan.count("EvalPython")


def test_each_page_is_parsed_once(spark, sf001):
    from abodeflow.plans import extraction_jobs, postcode_jobs

    assert python_nodes(extraction_jobs.raw_listing_rows(spark, sf001)) == 1
    assert python_nodes(postcode_jobs.fill_postcodes(spark, sf001)) == 1


def test_unreadable_page_gives_no_fragments(monkeypatch):
    from abodeflow.functions import html_fragments

    def broken(_html):
        raise ValueError("made-up parser failure for the test")

    monkeypatch.setattr(html_fragments, "_fragments", broken)
    assert html_fragments.page_fragments_of("<html>") == html_fragments.EMPTY_FRAGMENTS


def test_parsed_pages_wait_packed_for_the_rest_of_their_batch(spark, capsys):
    html = page("", ld='{"@type":"RealEstateListing","name":"%s"}' % ("x" * 10_000))
    parsed = spark.range(0, 1000, 1, 1).select(html_fragments.page_fragments(F.lit(html)).alias("frag"))
    sizes = [r[0] for r in parsed.select(F.length(F.col("frag.ld_scripts")[0])).collect()]
    assert len(sizes) == 1000 and min(sizes) > 10_000
    parsed.explain()
    plan = capsys.readouterr().out
    assert "BatchEvalPython" in plan and "Arrow" not in plan  # rows go in groups of a hundred
    tracemalloc.start()
    try:
        group = [html_fragments.parse_page(html) for _ in range(100)]
        peak = tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()
    assert len(group[99]["ld_scripts"][0]) > 10_000
    assert peak < 3_000_000  # the scripts of all 1000 pages have 10 MB


def memory_after_parsing(html: str) -> int:
    """Bytes still held after 50 parses without the garbage collector."""
    gc.collect()
    gc.disable()
    tracemalloc.start()
    try:
        for _ in range(50):
            page_fragments_of(html)
        return tracemalloc.get_traced_memory()[0]
    finally:
        tracemalloc.stop()
        gc.enable()


def test_a_parsed_page_is_freed_at_once():
    assert memory_after_parsing(page("<p>" + "x" * 100_000 + "</p>", ld=LISTING_LD)) < 1_000_000


def test_a_page_without_a_listing_is_freed_at_once():
    # Made up for the test: a page cut off inside nested elements.
    assert memory_after_parsing("<div><h1>Gone<p>" + "x" * 100_000 + "<ul><li>") < 1_000_000
