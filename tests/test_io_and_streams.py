"""Text round trips, page archive, and streams that stop and restart.  Rows and files
built here are made up for the tests."""

from __future__ import annotations

import os
import tempfile

import pyarrow.parquet as pq
from pyspark.sql import functions as F

from abodeflow.schemas import RAW_COLUMNS
from abodeflow.sources.delimited import read_raw_csv, write_clean_csv, write_raw_csv
from abodeflow.operators import clean
from abodeflow.streaming.discovery import run_stream_collect_listing_ids
from abodeflow.streaming.listings import run_stream_captures_to_listings
from abodeflow.streaming.outcomes import run_stream_failure_streaks, run_stream_run_counters


def scratch() -> str:
    return tempfile.mkdtemp(prefix="abodeflow-io-")


def test_raw_text_round_trip(spark):
    awkward = ['a,b', 'say "hi"', "two\nlines", "  padded  ", "£250,000", "", None]
    rows = [tuple([f"{i}"] + [awkward[(i + k) % len(awkward)] for k in range(len(RAW_COLUMNS) - 1)]) for i in range(len(awkward))]
    df = spark.createDataFrame(rows, ", ".join(f"{c} string" for c in RAW_COLUMNS))
    path = os.path.join(scratch(), "raw")
    write_raw_csv(df, path)
    back = read_raw_csv(spark, path)
    want = sorted(tuple(None if v == "" else v for v in r) for r in rows)
    assert sorted(tuple(r) for r in back.collect()) == want


def test_empty_clean_table_writes_header(spark):
    empty = clean.clean_listings(spark.createDataFrame([], ", ".join(f"{c} string" for c in RAW_COLUMNS)))
    path = os.path.join(scratch(), "clean")
    assert write_clean_csv(empty, path) == 0
    text = "".join(open(os.path.join(path, f)).read() for f in os.listdir(path) if f.endswith(".csv"))
    assert text.startswith("original_property_id,property_id,listing_name")


def split_table(src: str, parts: int) -> tuple[str, list[str]]:
    """Copy a Parquet table into ``parts`` row-group files, returned in order."""
    table = pq.read_table(src)
    folder = scratch()
    staged = os.path.join(folder, "staged")
    os.makedirs(staged)
    step = max(1, -(-table.num_rows // parts))
    files = []
    for i in range(parts):
        piece = table.slice(i * step, step)
        path = os.path.join(staged, f"part-{i:03d}.parquet")
        pq.write_table(piece, path)
        files.append(path)
    return folder, files


def feed(files, live: str, upto: int):
    os.makedirs(live, exist_ok=True)
    for path in files[:upto]:
        target = os.path.join(live, os.path.basename(path))
        if not os.path.exists(target):
            os.link(path, target)


def test_outcome_streams_survive_restart(spark, sf001):
    from abodeflow.plans.capture_jobs import failure_streaks as batch_streaks
    from abodeflow.streaming.outcomes import run_counters

    folder, files = split_table(os.path.join(sf001, "run_outcomes.parquet"), 4)
    live = os.path.join(folder, "live")
    out_c, out_s = os.path.join(folder, "counters"), os.path.join(folder, "streaks")
    feed(files, live, 2)
    run_stream_run_counters(spark, live, out_c, files_per_batch=1)
    run_stream_failure_streaks(spark, live, out_s, files_per_batch=1)
    feed(files, live, 4)
    counters = run_stream_run_counters(spark, live, out_c, files_per_batch=1)
    streaks = run_stream_failure_streaks(spark, live, out_s, files_per_batch=1)

    outcomes = spark.read.parquet(os.path.join(sf001, "run_outcomes.parquet"))
    want_c = run_counters(outcomes).select("run_id", "finished", "saved", "failed", "last_finished_at")
    assert sorted(counters.collect()) == sorted(want_c.collect())
    want_s = batch_streaks(spark, sf001)
    assert sorted(streaks.collect()) == sorted(want_s.collect())
    events = spark.read.parquet(os.path.join(out_s, "dead_sources"))
    dead = {(r.run_id, r.source) for r in want_s.where(F.col("dead_at").isNotNull()).collect()}
    assert {(r.run_id, r.source) for r in events.collect()} == dead


def test_listing_id_stream_survives_restart(spark, sf001):
    from abodeflow.plans.discovery_jobs import collect_listing_ids

    folder, files = split_table(os.path.join(sf001, "search_result_pages.parquet"), 3)
    live, out = os.path.join(folder, "live"), os.path.join(folder, "out")
    feed(files, live, 1)
    run_stream_collect_listing_ids(spark, live, out, files_per_batch=1)
    feed(files, live, 3)
    got = run_stream_collect_listing_ids(spark, live, out, files_per_batch=1)
    want = collect_listing_ids(spark, sf001).select("run_id", "property_id")
    assert sorted(got.select("run_id", "property_id").collect()) == sorted(want.collect())
    assert got.count() == got.select("run_id", "property_id").distinct().count()


def test_listing_stream_matches_batch_after_restart(spark, sf001):
    from abodeflow.plans.extraction_jobs import _captures
    from abodeflow.plans.listing_jobs import listings_from_captures
    from abodeflow.sources.tables import read_table

    folder, files = split_table(os.path.join(sf001, "listing_captures.parquet"), 3)
    live, out = os.path.join(folder, "live"), os.path.join(folder, "out")
    cache = read_table(spark, sf001, "geocode_cache")
    feed(files, live, 1)
    run_stream_captures_to_listings(spark, live, cache, out, files_per_batch=1)
    feed(files, live, 3)
    got = run_stream_captures_to_listings(spark, live, cache, out, files_per_batch=1).collect()

    ids = [r.original_property_id for r in got]
    assert len(ids) == len(set(ids))
    # Every streamed row equals the batch row of the same capture's run for IDs with one ok capture.
    batch = listings_from_captures(spark, _captures(spark, sf001), cache).clean
    batch_rows = {(r.run_id, r.original_property_id): r for r in batch.collect()}
    for row in got:
        assert batch_rows.get((row.run_id, row.original_property_id)) in (row, None)
    assert {pid for _, pid in batch_rows} <= set(ids)


def test_streaks_in_time_order_never_read_the_log(spark, sf001, monkeypatch):
    from abodeflow.plans.capture_jobs import failure_streaks as batch_streaks

    ordered = os.path.join(scratch(), "ordered.parquet")
    pq.write_table(pq.read_table(os.path.join(sf001, "run_outcomes.parquet")).sort_by([("finished_at", "ascending"), ("property_id", "ascending")]), ordered)
    folder, files = split_table(ordered, 5)
    for second, path in enumerate(files):
        os.utime(path, (1_700_000_000 + second,) * 2)  # a stream takes older files first
    live, out = os.path.join(folder, "live"), os.path.join(folder, "streaks")
    monkeypatch.setattr("abodeflow.streaming.outcomes.LOG_SCHEMA", "no schema, so that reading fails")
    monkeypatch.setattr("abodeflow.streaming.outcomes.SNAPSHOT_EVERY", 2)
    for upto in (2, 5):
        feed(files, live, upto)
        streaks = run_stream_failure_streaks(spark, live, out, files_per_batch=1)
    assert sorted(streaks.collect()) == sorted(batch_streaks(spark, sf001).collect())


def test_streaks_exact_when_rows_arrive_out_of_order(spark, sf001, monkeypatch):
    from abodeflow.plans.capture_jobs import failure_streaks as batch_streaks

    monkeypatch.setattr("abodeflow.streaming.outcomes.SNAPSHOT_EVERY", 2)
    folder, files = split_table(os.path.join(sf001, "run_outcomes.parquet"), 5)
    live, out = os.path.join(folder, "live"), os.path.join(folder, "streaks")
    backwards = list(reversed(files))
    for upto in (2, 4, 5):
        feed(backwards, live, upto)
        streaks = run_stream_failure_streaks(spark, live, out, files_per_batch=1)
    assert sorted(streaks.collect()) == sorted(batch_streaks(spark, sf001).collect())


def test_loose_saved_pages_load_into_archive_shape(spark):
    from abodeflow.sources.archive import ARCHIVE_COLUMNS, read_loose_pages

    folder = scratch()
    # Made-up pages for the test.
    pages = {
        "debug_search_2026-01-05_06-00-00.html": "<p>12 results</p>\n<a href='/details/1/'>x</a>",
        "debug_detail_20000001_2026-01-05_06-00-00.html": "<h1>Flat £250,000</h1>\r\nline two",
        "notes.txt": "not a page",
    }
    for name, text in pages.items():
        with open(os.path.join(folder, name), "w", encoding="utf-8", newline="") as f:
            f.write(text)
    got = {r.kind: r for r in read_loose_pages(spark, folder).collect()}
    assert set(got) == {"search", "detail"}
    assert got["detail"].property_id == "20000001" and got["search"].property_id is None
    assert got["detail"].run_id == "2026-01-05_06-00-00"
    assert got["detail"].html == pages["debug_detail_20000001_2026-01-05_06-00-00.html"]
    assert list(read_loose_pages(spark, folder).columns) == list(ARCHIVE_COLUMNS)


def test_id_files_from_disk(spark):
    from abodeflow.sources.id_lists import read_id_files, read_id_list

    folder = scratch()
    with open(os.path.join(folder, "ids.txt"), "w", encoding="utf-8", newline="") as f:
        f.write("20000001\r\n  20000002 \n\n\t20000001\r# a comment\n")
    got = [(r.line_no, r.property_id) for r in read_id_list(read_id_files(spark, folder)).orderBy("line_no").collect()]
    assert got == [(1, "20000001"), (2, "20000002"), (4, "20000001"), (5, "# a comment")]
