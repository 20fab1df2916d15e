"""Capture quality, ordered computations and discovery, checked against brute force.
Small pages and rows built here are made up for the tests."""

from __future__ import annotations

import datetime
import random

from pyspark.sql import functions as F

from abodeflow.operators import bands, captures, discovery
from abodeflow.operators.ordered import failure_streaks, sequence_number
from abodeflow.settings import CrawlSettings


def test_capture_outcomes(spark):
    rows = [
        (403, "fine"),
        (500, "fine"),
        (200, "x" * 100000 + "cf-challenge"),
        (200, "Checking your browser"),
        (200, "Just a Moment"),
        (None, None),
        (200, "x" * 100000 + "cloudflare"),
    ]
    df = spark.createDataFrame(rows, "status int, html string")
    got = df.select(
        captures.capture_outcome(F.col("status"), F.col("html")).alias("o"),
        captures.is_interstitial(F.col("html")).alias("i"),
    ).collect()
    assert [r.o for r in got] == ["blocked", "http_error", "blocked", "ok", "blocked", "transport_error", "ok"]
    assert [r.i for r in got] == [False, False, False, True, True, None, False]


def brute_streaks(rows, limit=3):
    out = {}
    for key in {(r[0], r[1]) for r in rows}:
        seq = sorted((r for r in rows if (r[0], r[1]) == key), key=lambda r: (r[2], r[3]))
        streak = best = 0
        dead = None
        for r in seq:
            streak = 0 if r[4] else streak + 1
            best = max(best, streak)
            if streak == limit and dead is None:
                dead = r[2]
        out[key] = (len(seq), best, dead)
    return out


def test_failure_streaks_match_brute_force_across_slicing(spark):
    rng = random.Random(7)
    base = datetime.datetime(2026, 1, 5, 6)
    rows = []
    for i in range(600):
        src = "hot" if rng.random() < 0.6 else f"s{rng.randint(0, 5)}"
        ok = rng.random() < 0.55 if src == "hot" else rng.random() < 0.8
        rows.append(("r1", src, base + datetime.timedelta(seconds=rng.randint(0, 4000)), f"{i:05d}", ok if rng.random() > 0.05 else None))
    rows += [("r2", "a", base + datetime.timedelta(seconds=k), f"p{k}", k == 3) for k in range(4)]
    rows += [("r2", "b", base + datetime.timedelta(seconds=k), f"p{k}", k == 2) for k in range(4)]
    df = spark.createDataFrame(rows, "run_id string, source string, finished_at timestamp_ntz, property_id string, ok boolean")
    want = brute_streaks(rows)
    for parts, batch in ((1, 10000), (3, 10000), (16, 10000), (2, 7)):
        spark.conf.set("spark.sql.shuffle.partitions", str(parts))
        spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", str(batch))
        got = failure_streaks(df, ("run_id", "source"), "finished_at", "property_id", "ok", 3).collect()
        assert {(r.run_id, r.source): (r.items, r.max_streak, r.dead_at) for r in got} == want
    spark.conf.set("spark.sql.shuffle.partitions", "4")
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "10000")
    assert want[("r2", "a")][2] == base + datetime.timedelta(seconds=2)
    assert want[("r2", "b")][2] is None


def test_sequence_number_matches_brute_force(spark):
    rng = random.Random(3)
    rows = [("big" if rng.random() < 0.7 else "small", rng.randint(0, 50), i) for i in range(500)]
    df = spark.createDataFrame(rows, "g string, a int, b int")
    spark.conf.set("spark.sql.shuffle.partitions", "9")
    got = {(r.g, r.a, r.b): r.seq for r in sequence_number(df, ["g"], ["a", "b"]).collect()}
    spark.conf.set("spark.sql.shuffle.partitions", "4")
    for g in ("big", "small"):
        ordered = sorted((r for r in rows if r[0] == g), key=lambda r: (r[1], r[2]))
        assert [got[r] for r in ordered] == list(range(1, len(ordered) + 1))


def test_listing_ids_and_counts(spark):
    html = ('<p>1234 results</p><a href="/details/3/">a</a><a href="/details/1/"></a>'
            '<a href="/details/3/"></a><a href="/details/007/"></a><a href="/details/5">x</a>')
    df = spark.createDataFrame([(1, html), (2, "<p>1,234 results</p>"), (3, "<p>1 result</p>"), (4, None)], "page_id long, html string")
    ids = discovery.extract_listing_ids(df).orderBy("page_id", "pos").collect()
    assert [(r.page_id, r.pos, r.property_id) for r in ids] == [(1, 1, "3"), (1, 2, "1"), (1, 3, "007")]
    counts = df.select(discovery.result_count(F.col("html"))).collect()
    assert [r[0] for r in counts] == [1234, 0, 0, 0]


def test_pagination(spark):
    df = spark.createDataFrame([(1, "u", 0), (2, "u?a=1", 25), (3, "u", 26), (4, "u?a=1", 51)], "page_id long, url string, result_count long")
    got = [(r.page_id, r.page_no, r.url) for r in discovery.expand_pagination(df).orderBy("page_id", "page_no").collect()]
    assert got == [(3, 2, "u?pn=2"), (4, 2, "u?a=1&pn=2"), (4, 3, "u?a=1&pn=3")]


def test_url_check(spark):
    urls = ["http://a.com", "https://localhost/x", "https://localhost/x.html", None, " https://a.com"]
    df = spark.createDataFrame([(u,) for u in urls], "url string")
    assert [r[0] for r in df.select(discovery.url_check(F.col("url"))).collect()] == [
        "not_https", "no_dot", "ok", "missing", "not_https"]


def test_split_step(spark):
    b = spark.createDataFrame(
        [(1, 100000, 200000, 1001), (1, 100000, 200000, 1000), (1, 5, 6, 5000), (1, 15000000, None, 5000)],
        "search_id long, price_min long, price_max long, n long",
    )
    got = [(r.mid, r.splits) for r in bands.splits(b, 1000).collect()]
    assert got == [(150000, True), (150000, False), (5, False), (None, False)]


def test_adaptive_bands_tile_and_respect_cap(spark):
    rng = random.Random(11)
    rows = [(1, f"p{i}", 255000 if i % 3 == 0 else rng.randint(90000, 900000)) for i in range(3000)]
    rows += [(2, "q1", None)]
    prices = spark.createDataFrame(rows, "search_id long, property_id string, price long")
    crawl = CrawlSettings(result_cap=100)
    leaves = bands.adaptive_price_bands(prices, crawl).orderBy("search_id", "price_min").collect()
    for sid in (1, 2):
        mine = [r for r in leaves if r.search_id == sid]
        assert mine[0].price_min == 100000 and mine[-1].price_max is None
        for a, b in zip(mine, mine[1:]):
            assert a.price_max == b.price_min
        for r in mine:
            hi = r.price_max if r.price_max is not None else 10**18
            n = len({p for s, p, v in rows if s == sid and v is not None and r.price_min <= v < hi})
            assert r.n == n
            assert r.over_cap == (n > 100)
            if r.over_cap:
                assert r.price_max is None or r.price_max - r.price_min == 1


def test_debug_search_pages(spark):
    from abodeflow.operators.reports import debug_search_pages

    pages = spark.createDataFrame(
        [
            (1, "<p>1,234 results</p>" + "".join(f'<a href="/details/{i}/">' for i in range(7))),
            (2, "<p>2,500 results</p> <a href=\"/x/details/5\">a</a> <a class='c' href='/details'>b</a> <a href=/home>"),
            (3, None),
        ],
        "page_id long, html string",
    )
    got = {r.page_id: r for r in debug_search_pages(pages).collect()}
    assert got[1].result_count == 1234 and got[1].id_count == 7
    assert got[1].first_ids == ["0", "1", "2", "3", "4"] and got[1].detail_hrefs == []
    assert got[2].result_count == 2500 and got[2].detail_hrefs == ["/x/details/5", "/details"]
    assert (got[3].page_length, got[3].result_count, got[3].id_count) == (0, 0, 0)


def test_archive_round_trip(spark, sf001):
    from abodeflow.plans.extraction_jobs import archive_pages

    back = archive_pages(spark, sf001)
    src = spark.read.parquet(f"{sf001}/listing_captures.parquet").select(
        "capture_id", F.col("html").alias("original")).distinct()
    joined = back.where("kind = 'detail'").join(src, back.page_id == src.capture_id)
    assert joined.where(~F.col("html").eqNullSafe(F.col("original"))).count() == 0
    assert back.where("kind = 'detail'").count() == src.count()
    assert dict(back.groupBy("kind").count().collect())["search"] == spark.read.parquet(
        f"{sf001}/search_result_pages.parquet").count()


def test_plan_frontier(spark):
    searches = spark.createDataFrame(
        [("r", 1, "https://s.test/a", 60), ("r", 2, "https://s.test/b?x=1", 2500)],
        "run_id string, search_id long, url string, result_count long",
    )
    leaves = spark.createDataFrame(
        [(2, 100000, 200000, 30), (2, 200000, None, 10), (1, 100000, None, 60)],
        "search_id long, price_min long, price_max long, n long",
    )
    items = discovery.plan_frontier(searches, leaves, CrawlSettings()).collect()
    got = sorted((r.search_id, r.kind, r.url, r.page_no) for r in items)
    assert got == [
        (1, "page", "https://s.test/a?pn=2", 2),
        (1, "page", "https://s.test/a?pn=3", 3),
        (2, "band", "https://s.test/b?x=1&price_min=100000&price_max=200000&view_type=list", 1),
        (2, "band", "https://s.test/b?x=1&price_min=200000&price_max=&view_type=list", 1),
        (2, "page", "https://s.test/b?x=1&price_min=100000&price_max=200000&view_type=list&pn=2", 2),
    ]
    sample = discovery.plan_frontier(searches, leaves, CrawlSettings(), sample=True).collect()
    assert {r.kind for r in sample} == {"page"} and len(sample) == 2 + 99


def test_price_bands_pair_breakpoints(spark):
    rows = bands.price_bands(spark).orderBy("band_no").collect()
    assert len(rows) == 24
    assert (rows[0].band_no, rows[0].price_min, rows[0].price_max) == (1, 100000, 200000)
    assert all(a.price_max == b.price_min for a, b in zip(rows, rows[1:]))
    assert rows[-1].price_min == 15000000 and rows[-1].price_max is None


def test_drop_delivery_copies(spark, sf001):
    caps = spark.read.parquet(f"{sf001}/listing_captures.parquet")
    once = captures.drop_delivery_copies(caps)
    assert once.count() == caps.select("capture_id").distinct().count()
    assert sorted(map(repr, once.collect())) == sorted(map(repr, caps.distinct().collect()))
