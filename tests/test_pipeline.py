"""Full runs checked against a composition of separately verified parts, and the
current-listings merge checked for order independence and idempotency (its rows are made
up for the test)."""

from __future__ import annotations

import os
import tempfile

import duckdb
from pyspark.sql import functions as F

from abodeflow.operators.current import merge, read_current
from abodeflow.plans import capture_jobs, cleaning_jobs, extraction_jobs, listing_jobs, postcode_jobs
from abodeflow.schemas import CLEAN_COLUMNS, RAW_COLUMNS
from tests.conftest import data_root, norm


def test_full_run_equals_composition_of_parts(spark):
    data_dir = os.path.join(data_root(), "sf0.01")
    chosen = capture_jobs.resolve_attempts(spark, data_dir).where("resolved = 'ok'").select("run_id", "capture_id")
    raw = extraction_jobs.extract_raw_listings(spark, data_dir).join(chosen, "capture_id").toPandas()
    filled = {r.capture_id: r.postal_code_raw for r in postcode_jobs.fill_postcodes(spark, data_dir).collect()}
    raw["postal_code_raw"] = raw["capture_id"].map(filled)
    want = []
    for run_id, part in raw.groupby("run_id"):
        con = duckdb.connect()
        saved_raw_listings = part[list(RAW_COLUMNS)].copy()
        con.register("saved_raw_listings", saved_raw_listings)
        for r in con.execute(cleaning_jobs.CLEAN_SAVED_LISTINGS_SQL).fetchall():
            want.append((run_id, *r))
        con.close()
    got = listing_jobs.captures_to_listings(spark, data_dir).select("run_id", *CLEAN_COLUMNS).collect()
    assert len(got) == len(want)
    assert sorted_rows(got) == sorted_rows(want)


def sorted_rows(rows):
    return sorted((tuple(norm(v) for v in r) for r in rows), key=repr)


def test_current_listings_merge_is_order_free_and_idempotent(spark):
    cols = ["run_id", "original_property_id", *[c for c in CLEAN_COLUMNS if c != "original_property_id"]]
    rows = []
    for run, price in (("2026-01-05_06-00-00", "100000"), ("2026-02-01_06-00-00", "120000"), ("2026-03-01_06-00-00", "110000")):
        for pid in ("1", "2"):
            if pid == "2" and run.startswith("2026-02"):
                continue
            values = {c: f"{c}-{pid}" for c in CLEAN_COLUMNS}
            values.update(original_property_id=pid, price=price)
            rows.append(tuple([run] + [values[c] for c in cols[1:]]))
    clean_rows = spark.createDataFrame(rows, ", ".join(f"{c} string" for c in cols))
    runs = [r.run_id for r in clean_rows.select("run_id").distinct().collect()]
    empty = merge(clean_rows.limit(0).select(
        "original_property_id", F.array("run_id").alias("runs"),
        F.struct("run_id", *[c for c in ("listing_name", "property_address", "postal_code", "price", "tenure_type",
                                         "council_tax_band", "num_beds", "num_baths", "image_url", "date_added")]).alias("latest")),
        clean_rows.limit(0))

    def merged(order):
        table = empty
        for run in order:
            table = merge(table, clean_rows.where(F.col("run_id") == run))
        folder = tempfile.mkdtemp(prefix="abodeflow-current-")
        table.write.mode("overwrite").parquet(folder)
        return sorted(read_current(spark, folder).collect())

    forward = merged(sorted(runs))
    assert forward == merged(sorted(runs, reverse=True))
    assert forward == merged(sorted(runs) + sorted(runs)[:1])
    one = {r.original_property_id: r for r in forward}
    assert (one["1"].first_run, one["1"].last_run, one["1"].runs_seen, one["1"].price) == (
        "2026-01-05_06-00-00", "2026-03-01_06-00-00", 3, "110000")
    assert one["2"].runs_seen == 2
