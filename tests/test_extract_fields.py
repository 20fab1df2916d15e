"""Each single-field extraction job on two made-up pages, with the values written out."""

from __future__ import annotations

import pytest

from abodeflow.plans import extraction_jobs
from tests.pages import LISTING_PAGE, captures, page

IMAGES = "https://img.propcdn.test/u/"

# Made up: a page with other forms of the same facts.
OTHER_PAGE = f"""<html><head>
<meta property="og:title" content="House, AB1 2CD">
<script type="application/ld+json">{{"@type":"RealEstateListing"}};</script>
<script type="application/ld+json">{{"@type":"RealEstateListing","name":"House",
 "offers":{{"price":"1,250,000","priceCurrency":null}},
 "additionalProperty":[{{"name":"Bedrooms","value":"4"}},{{"name":"Bedrooms","value":5}},{{"name":"Floor area","value":"900 sq ft"}}]}}</script>
</head><body><h1> House </h1><address>The Green,<b> Upper Testham </b></address>
<div><p class="a_ntsInfoItemTitle">TENURE</p><div class="a_ntsInfoItemTextWrapper">Freehold</div></div>
<p><img src="{IMAGES}480/360/aa01.jpg"><img src="{IMAGES}1024/768/aa01.jpg"><img src="{IMAGES}480/360/bb02.jpg"></p>
</body></html>"""

EXPECTED = {
    "extract_offer": [("250000", "GBP", "InStock"), ("1,250,000", "", "")],
    "extract_jsonld_fields": [
        ("2026-03-30T09:00:00", "https://cdn.example.com/u/480/360/ab12.jpg", "2 bed flat", "Bright flat",
         "https://www.example.com/for-sale/details/12345678/"),
        ("", "", "House", "", "")],
    "extract_rooms_and_area": [("2", "", ""), ("5", "", "900 sq ft")],
    "extract_title": [("2 bed flat for sale",), ("House",)],
    "extract_address": [("1 Mill Lane, Testham zz12ab",), ("The Green,Upper Testham",)],
    "extract_description": [("Light & airy, about 1,250 sq. ft",), ("",)],
    "extract_meta_tags": [("2 bed flat, Mill Lane", "Bright flat in Testham"), ("House, AB1 2CD", "")],
    "extract_labelled_facts": [("tenure", "Leasehold (125 years)"), ("council tax band", "D"), ("tenure", "Freehold")],
    "extract_features": [('["Garden","Parking"]', 2), ("", 0)],
    "extract_gallery": [(["https://cdn.example.com/u/1024/768/ab12.jpg"],), ([],)],
    "extract_cdn_images": [
        ("1", '["https://cdn.example.com/u/1024/768/ab12.jpg"]'),
        ("2", f'["{IMAGES}480/360/aa01.jpg","{IMAGES}480/360/bb02.jpg"]')],
    "extract_broker_name": [("Example Homes",), ("",)],
    "extract_broker_phone": [("01632 960123",), ("",)],
    "extract_postcode": [("ZZ1 2AB",), ("AB1 2CD",)],
}


@pytest.fixture(scope="module")
def pages_dir(spark, tmp_path_factory):
    folder = tmp_path_factory.mktemp("pages")
    captures(spark, [LISTING_PAGE, OTHER_PAGE]).write.parquet(f"{folder}/listing_captures.parquet")
    return str(folder)


@pytest.mark.parametrize("job", sorted(EXPECTED))
def test_field(spark, pages_dir, job):
    rows = getattr(extraction_jobs, job)(spark, pages_dir).collect()
    assert sorted(map(repr, (tuple(r)[1:] for r in rows))) == sorted(map(repr, EXPECTED[job]))


def test_block_followed_by_other_text_is_skipped(spark, pages_dir):
    blocks = {r.capture_id: r.jsonld for r in extraction_jobs.select_jsonld(spark, pages_dir).collect()}
    assert blocks[7001].startswith('{"@type":"RealEstateListing","name":"House"')


def test_numbers_stay_as_written_and_odd_sections_are_skipped(spark, tmp_path):
    # Made up: a quoted price in a name, numbers in several forms, and an unknown marked section.
    ld = ('{"@type":"RealEstateListing","name":"say \\"1.50\\": 2.50","offers":{"price":%s},'
          '"additionalProperty":[{"name":"Floor area","value":%s},{"name":"Bedrooms","value":0.0}]}')
    numbers = [("250000.50", "1e3"), ("12500000.00", "70.10"), ("1e6", "-5"), ("7", '"8.0"')]
    pages = [page("<![foo[ bar ]><h1>Barn</h1>", ld=ld % pair) for pair in numbers]
    captures(spark, pages).write.parquet(f"{tmp_path}/listing_captures.parquet")
    offers = extraction_jobs.extract_offer(spark, str(tmp_path)).orderBy("capture_id").collect()
    rooms = extraction_jobs.extract_rooms_and_area(spark, str(tmp_path)).orderBy("capture_id").collect()
    assert [r[1] for r in offers] == ["250000.50", "12500000.00", "1e6", "7"]
    assert [tuple(r)[1:] for r in rooms] == [("", "", area) for area in ("1e3", "70.10", "-5", "8.0")]
    assert [r[1] for r in extraction_jobs.extract_title(spark, str(tmp_path)).collect()] == ["Barn"] * 4
    assert {r.jsonld_name for r in extraction_jobs.extract_jsonld_fields(spark, str(tmp_path)).collect()} == {'say "1.50": 2.50'}
