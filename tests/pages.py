"""Small pages built for the tests.  All names, addresses and numbers are made up."""

from __future__ import annotations

import datetime

from pyspark.sql import SparkSession

CAPTURE_DDL = (
    "capture_id bigint, run_id string, property_id string, source string, attempt int, "
    "status int, html string, fetched_at timestamp_ntz"
)

LISTING_PAGE = """<html><head>
<meta property="og:title" content="2 bed flat, Mill Lane">
<meta name="description" content="Bright flat in Testham">
<script type="application/ld+json">{"@type":"RealEstateListing","name":"2 bed flat",
 "description":"Bright flat","url":"https://www.example.com/for-sale/details/12345678/",
 "datePosted":"2026-03-30T09:00:00","image":"https://cdn.example.com/u/480/360/ab12.jpg",
 "offers":{"price":250000,"priceCurrency":"GBP","availability":"InStock"},
 "additionalProperty":[{"name":"Bedrooms","value":2},{"name":"Bathrooms","value":0}]}</script>
</head><body>
<h1>2 bed flat for sale<address>1 Mill Lane, Testham zz12ab</address></h1>
<div><p class="x_ntsInfoItemTitle">Tenure</p>
     <div class="x_ntsInfoItemTextWrapper">Leasehold (125 years)</div></div>
<div><p class="x_ntsInfoItemTitle">Council tax band</p>
     <div class="x_ntsInfoItemTextWrapper">D</div></div>
<ul class="x_featuresList"><li>Garden</li><li> </li><li>Parking</li></ul>
<div id="detailed-desc">Light &amp; airy,<br>about 1,250 sq. ft</div>
<div data-key="gallery-slide-0"><picture>
  <source type="image/jpeg" srcset="https://cdn.example.com/u/1024/768/ab12.jpg 1024w">
</picture></div>
<div class="x_contact"><p class="x_contactTitle">Example Homes</p> Call 01632 960123</div>
</body></html>"""


def page(body: str, head: str = "", ld: str | None = None) -> str:
    script = f'<script type="application/ld+json">{ld}</script>' if ld is not None else ""
    return f"<html><head>{head}{script}</head><body>{body}</body></html>"


LISTING_LD = '{"@type":"RealEstateListing","offers":{"price":300000}}'


def captures(spark: SparkSession, pages: list[str], property_ids: list[str] | None = None, status: int = 200):
    ts = datetime.datetime(2026, 2, 1, 9, 0, 0, 123456)
    rows = [
        (7000 + i, "2026-02-01_09-00-00", (property_ids or [str(12345678 + i) for i in range(len(pages))])[i],
         "tab-01", 1, status, html, ts)
        for i, html in enumerate(pages)
    ]
    return spark.createDataFrame(rows, CAPTURE_DDL)
