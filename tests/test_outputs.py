"""Files the jobs leave behind: ID lists, clean tables, per-run folders and counters."""

from __future__ import annotations

import glob
import os

from pyspark.sql import functions as F

from abodeflow.plans import discovery_jobs, listing_jobs
from abodeflow.schemas import CLEAN_COLUMNS
from abodeflow.sources.delimited import read_delimited
from abodeflow.sources.run_output import write_run_output
from abodeflow.sources.tables import read_table
from abodeflow.sources.workspace import work_root
from tests.pages import LISTING_PAGE, captures


def latest(folder_glob: str) -> str:
    return max(glob.glob(folder_glob), key=os.path.getmtime)


def test_id_lists_follow_seq_order(spark, sf001):
    ids = {(r.run_id, r.seq): r.property_id for r in discovery_jobs.collect_listing_ids(spark, sf001).collect()}
    run_dir = latest(f"{work_root(spark)}/collect_listing_ids/run-*")
    for run_folder in glob.glob(f"{run_dir}/id_lists/run_id=*"):
        run_id = run_folder.split("run_id=")[1]
        lines = []
        for part in sorted(glob.glob(f"{run_folder}/part-*")):
            lines += open(part, encoding="utf-8").read().splitlines()
        expected = [ids[(run_id, k)] for k in range(1, len(lines) + 1)]
        assert lines == expected
        assert len(lines) == sum(1 for (r, _) in ids if r == run_id)


def test_full_run_outputs(spark, sf001):
    result = listing_jobs.listings_from_captures(
        spark, read_table(spark, sf001, "listing_captures"), read_table(spark, sf001, "geocode_cache")
    )
    out = result.folder
    for sub in ("extracted", "rejects", "raw", "clean", "counters"):
        assert os.path.isdir(os.path.join(out, sub)), sub
    clean_dirs = glob.glob(f"{out}/clean/mode=full/run_ts=*")
    assert clean_dirs
    back = read_delimited(spark, f"{out}/clean", CLEAN_COLUMNS)
    assert back.count() == result.clean.count()
    counters = spark.read.parquet(f"{out}/counters").collect()
    processed = read_table(spark, sf001, "listing_captures").select("run_id", "property_id").distinct()
    want = dict(processed.groupBy("run_id").count().collect())
    for row in counters:
        assert row.saved + row.failed == row.processed == want[row.run_id]
    raw_ids = result.raw.select("run_id", "property_id")
    assert raw_ids.count() == raw_ids.distinct().count()
    assert result.raw.where(F.col("postal_code_raw").isNull()).count() == 0


def test_extraction_sets_rejects_aside(spark, sf001):
    from abodeflow.plans import extraction_jobs

    usable = extraction_jobs.extract_raw_listings(spark, sf001).count()
    run_dir = latest(f"{work_root(spark)}/extract_raw_listings/run-*")
    rejects = spark.read.parquet(f"{run_dir}/rejects")
    assert rejects.count() == extraction_jobs.extraction_rejects(spark, sf001).count()
    assert usable + rejects.count() == extraction_jobs.extracted_ok_pages(spark, sf001).count()


def test_files_per_run_do_not_grow_with_tasks(spark, tmp_path):
    rows = spark.range(400).select(F.concat(F.lit("run"), F.col("id") % 5).alias("run_id"), F.col("id").cast("string").alias("title"))
    write_run_output(rows.repartition(16), f"{tmp_path}/out", "full", F.col("run_id"), ["title"])
    folders = [folder for folder in (tmp_path / "out" / "mode=full").iterdir() if folder.is_dir()]
    assert len(folders) == 5 and all(len(list(folder.glob("part-*"))) == 1 for folder in folders)
    assert spark.read.csv(f"{tmp_path}/out", header=True).count() == 400


def test_id_file_run_takes_one_file(spark, tmp_path):
    # Made up: two uploaded files that list the same ID.
    captures(spark, [LISTING_PAGE]).write.parquet(f"{tmp_path}/listing_captures.parquet")
    spark.createDataFrame([("a.txt", 1, "12345678"), ("b.txt", 1, "12345678"), ("b.txt", 2, "x")],
                          "file_name string, line_no long, line string").write.parquet(f"{tmp_path}/id_file_lines.parquet")
    spark.createDataFrame([], "address_key string, postcode string").write.parquet(f"{tmp_path}/geocode_cache.parquet")
    assert [r.line_no for r in listing_jobs.listings_from_id_file(spark, str(tmp_path)).collect()] == [1]
    assert listing_jobs.listings_from_id_file(spark, str(tmp_path), file_name="c.txt").count() == 0
