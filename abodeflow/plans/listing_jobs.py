"""Full runs: captured detail pages to raw and clean listing tables.

The run reads the capture log once for html: ok pages within the attempt limit are
parsed where they are read and written without it.  Which page each (run, listing) uses is
chosen on a few narrow columns of that table (dropping retries and delivery copies).  The
quarantine, the postcode fill and cleaning work from the chosen rows, so html never crosses
a shuffle.  Outputs land under the session's shared work folder:

    extracted/        every candidate page, parsed (raw columns + reject_reason)
    rejects/          quarantined pages with their reason, by run
    raw/run_id=.../   the 28-column raw table per run (Parquet)
    clean/mode=.../run_ts=.../  the 21-column clean table per run (text with header)
    counters/         saved and failed listings per run
"""

from __future__ import annotations

import logging
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from abodeflow.functions.prices import band_number
from abodeflow.operators import captures, changes, clean, discovery, extract, market, pictures, postcodes
from abodeflow.operators.current import CURRENT_COLUMNS, merge_runs
from abodeflow.operators.ordered import sequence_number
from abodeflow.plans.extraction_jobs import store_pages
from abodeflow.schemas import CLEAN_COLUMNS, CLEAN_DDL, RAW_COLUMNS
from abodeflow.settings import CleanSettings, CrawlSettings
from abodeflow.sources.archive import read_archive
from abodeflow.sources.delimited import write_clean_csv
from abodeflow.sources.geocode_cache import refreshed_cache
from abodeflow.sources.id_lists import read_id_list as id_list_from_lines
from abodeflow.sources.id_lists import write_id_list
from abodeflow.sources.run_output import TEXT_OPTIONS, write_run_output
from abodeflow.sources.tables import read_table
from abodeflow.sources.workspace import new_run_dir, written

log = logging.getLogger(__name__)

# Settings of the republishing example: a higher floor and obfuscated IDs.
REPUBLISH_SETTINGS = CleanSettings(min_price=150000, xor_key=7997)


@dataclass(frozen=True)
class RunOutputs:
    folder: str
    raw: DataFrame  # run_id, capture_id, postcode_source + 28 raw columns (as extracted, '' for missing)
    clean: DataFrame  # run_id + 21 clean columns


def extract_once(pages: DataFrame, crawl: CrawlSettings, keep: tuple[str, ...], path: str) -> DataFrame:
    """Parse pages where they are read, write the raw records to ``path`` and read them back,
    each with its place there (``_file``, ``_row``)."""
    extract.extract_pages(pages, crawl.site, keep=keep).write.mode("errorifexists").parquet(path)
    stored = pages.sparkSession.read.parquet(path)
    return stored.select("*", F.col("_metadata.file_name").alias("_file"), F.col("_metadata.row_index").alias("_row"))


def choose_rows(stored: DataFrame, groups: tuple[str, ...], best: Column, pick: Callable[[Column], Column] = F.min) -> DataFrame:
    """The stored record of each group whose ``best`` is smallest (or what ``pick`` takes),
    once if it is repeated.

    Only the groups, ``best`` and the place of a record take part in the choice; the columns
    of a record are read for the chosen ones."""
    place = pick(F.struct(best.alias("best"), "_file", "_row"))
    chosen = stored.groupBy(*groups).agg(place.alias("c")).select("c._file", "c._row")
    return stored.join(chosen, ["_file", "_row"], "left_semi").drop("_file", "_row")


def used_listings(captures_df: DataFrame, crawl: CrawlSettings, path: str) -> DataFrame:
    """Per (run, listing), the raw record of the capture the run uses: smallest attempt, then
    smallest capture_id, within the attempt limit.  All candidates are kept at ``path``."""
    pages = captures.ok_pages(captures_df.where(F.col("attempt") <= crawl.max_attempts))
    stored = extract_once(pages, crawl, ("capture_id", "run_id", "attempt", "fetched_at"), path)
    return choose_rows(stored, ("run_id", "property_id"), F.struct("attempt", "capture_id"))


def listings_from_captures(
    spark: SparkSession,
    captures_df: DataFrame,
    cache: DataFrame,
    crawl: CrawlSettings = CrawlSettings(),
    cleaning: CleanSettings = CleanSettings(),
    mode: str = "full",
    job: str = "captures_to_listings",
) -> RunOutputs:
    """Run extraction, quarantine, postcode fill and cleaning; write every output."""
    out = new_run_dir(spark, job)
    picked = used_listings(captures_df, crawl, f"{out}/extracted")

    picked.where(F.col("reject_reason").isNotNull()).select(
        "capture_id", "property_id", "run_id", F.col("reject_reason").alias("reason")
    ).hint("rebalance", F.col("run_id")).write.mode("errorifexists").partitionBy("run_id").parquet(f"{out}/rejects")

    usable = picked.where(F.col("reject_reason").isNull())
    filled = postcodes.fill_postcodes(usable, cache, crawl.site.location_name)
    filled = filled.select("run_id", "capture_id", "postcode_source", *RAW_COLUMNS)
    filled.hint("rebalance", F.col("run_id")).write.mode("errorifexists").partitionBy("run_id").parquet(f"{out}/raw")
    raw = spark.read.schema(filled.schema).parquet(f"{out}/raw")  # a run without listings leaves no file to infer it from

    cleaned = clean.clean_listings(clean.blank_raw_to_null(raw), cleaning, keep=("run_id",))
    write_run_output(cleaned, f"{out}/clean", mode, F.col("run_id"), CLEAN_COLUMNS)

    work = captures_df.select("run_id", "property_id").distinct()
    saved = raw.select("run_id", "property_id").distinct().withColumn("saved", F.lit(1))
    counters = (
        work.join(saved, ["run_id", "property_id"], "left")
        .groupBy("run_id")
        .agg(F.count(F.lit(1)).alias("processed"), F.count("saved").alias("saved"))
        .withColumn("failed", F.col("processed") - F.col("saved"))
    )
    counters.write.mode("errorifexists").parquet(f"{out}/counters")
    for row in spark.read.parquet(f"{out}/counters").collect():
        log.info("run %s: saved %d, failed %d", row.run_id, row.saved, row.failed)
    return RunOutputs(out, raw, cleaned.select("run_id", *CLEAN_COLUMNS))


def published_listings(spark: SparkSession, data_dir: str, crawl: CrawlSettings = CrawlSettings(),
                       cleaning: CleanSettings = CleanSettings(), after: str = "") -> DataFrame:
    """The clean rows of every run later than ``after`` as ``captures_to_listings`` returns
    them, for reports: no table of a run is written."""
    picked = used_listings(read_table(spark, data_dir, "listing_captures").where(F.col("run_id") > after), crawl, f"{new_run_dir(spark, 'published_listings')}/extracted")
    filled = postcodes.fill_postcodes(
        picked.where(F.col("reject_reason").isNull()), read_table(spark, data_dir, "geocode_cache"), crawl.site.location_name)
    return clean.clean_listings(clean.blank_raw_to_null(filled), cleaning, keep=("run_id",))


def latest_listings(spark: SparkSession, data_dir: str, columns: tuple[str, ...]) -> DataFrame:
    """Some clean columns of each listing in the latest run that published it."""
    rows = published_listings(spark, data_dir).groupBy("original_property_id").agg(F.max_by(F.struct(*columns), "run_id").alias("c"))
    return written(rows.select("original_property_id", "c.*"), "latest_listings")


def captures_to_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Full run per crawl run: raw and clean listings with postcodes filled from the
    geocode cache."""
    result = listings_from_captures(
        spark, read_table(spark, data_dir, "listing_captures"), read_table(spark, data_dir, "geocode_cache")
    )
    return result.clean


def sample_listings(spark: SparkSession, data_dir: str, run_id: str | None = None,
                    crawl: CrawlSettings = CrawlSettings()) -> DataFrame:
    """Test mode: clean listings of the first ``sample_size`` IDs each run discovered
    (one run when ``run_id`` is given).  The sampled ID lists are saved too."""
    pages = read_table(spark, data_dir, "search_result_pages")
    if run_id is not None:
        pages = pages.where(F.col("run_id") == run_id)
    ids = discovery.collect_listing_ids(
        discovery.extract_listing_ids(pages, keep=("page_id", "run_id", "page_seq"))
    ).where(F.col("seq") <= crawl.sample_size)
    out = new_run_dir(spark, "sample_listings")
    ids.write.mode("errorifexists").parquet(f"{out}/sample_ids")
    sample = spark.read.parquet(f"{out}/sample_ids")
    write_id_list(sample, f"{out}/id_lists")
    caps = read_table(spark, data_dir, "listing_captures").join(
        sample.select("run_id", "property_id"), ["run_id", "property_id"], "left_semi"
    )
    result = listings_from_captures(
        spark, caps, read_table(spark, data_dir, "geocode_cache"), crawl, mode="sample", job="sample_listings"
    )
    return result.clean


def last_value(df: DataFrame, column: str) -> str | None:
    """The last value of a column in text order, which is time order for run stamps."""
    return df.agg(F.max(column)).first()[0]


def listings_from_id_file(spark: SparkSession, data_dir: str, file_name: str | None = None,
                          run_id: str | None = None, crawl: CrawlSettings = CrawlSettings()) -> DataFrame:
    """Clean listings for the IDs of one uploaded ID file, from one run's captures: the last
    file by name and the latest run unless given.  An ID listed k times gives k rows."""
    lines = read_table(spark, data_dir, "id_file_lines")
    listed = id_list_from_lines(lines.where(F.col("file_name") == (file_name or last_value(lines, "file_name"))))
    caps = read_table(spark, data_dir, "listing_captures")
    caps = caps.where(F.col("run_id") == (run_id or last_value(caps, "run_id"))).join(
        listed.select("property_id").distinct(), "property_id", "left_semi"
    )
    result = listings_from_captures(
        spark, caps, read_table(spark, data_dir, "geocode_cache"), crawl, mode="ids", job="listings_from_id_file"
    )
    cleaned = result.clean.withColumnRenamed("property_id", "obfuscated_id")
    matched = listed.join(cleaned, listed["property_id"] == cleaned["original_property_id"])
    out = matched.select(
        "line_no",
        "run_id",
        "original_property_id",
        F.col("obfuscated_id").alias("property_id"),
        *[c for c in CLEAN_COLUMNS if c not in ("original_property_id", "property_id")],
    )
    saved = out.count()
    failed = listed.count() - saved
    log.info("ID file run: saved %d, failed %d", saved, failed)
    return out


def upsert_current_listings(spark: SparkSession, data_dir: str, table: str | None = None) -> DataFrame:
    """One current row per listing: the latest run's clean row with first and last run
    and the number of runs; merged into the lasting table at ``table``, by default a new one."""
    result = listings_from_captures(
        spark, read_table(spark, data_dir, "listing_captures"), read_table(spark, data_dir, "geocode_cache"),
        job="upsert_current_listings",
    )
    return merge_runs(spark, result.clean, table or f"{result.folder}/current").select(*CURRENT_COLUMNS)


def listing_price_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Price changes of each listing between consecutive runs in which it was cleaned."""
    clean_rows = published_listings(spark, data_dir)
    per_run = clean_rows.select(
        "original_property_id", "run_id", F.col("price").cast("bigint").alias("price")
    ).dropDuplicates(["original_property_id", "run_id"])
    w = Window.partitionBy("original_property_id").orderBy("run_id")
    return (
        per_run.withColumn("prev_run", F.lag("run_id").over(w))
        .withColumn("prev_price", F.lag("price").over(w))
        .where(F.col("prev_run").isNotNull() & (F.col("price") != F.col("prev_price")))
        .select(
            "original_property_id", "prev_run", "run_id", "prev_price", "price",
            (F.col("price") - F.col("prev_price")).alias("change"),
        )
    )


def listings_per_price_band(spark: SparkSession, data_dir: str, crawl: CrawlSettings = CrawlSettings()) -> DataFrame:
    """Published listings per run and default price band."""
    clean_rows = published_listings(spark, data_dir)
    priced = clean_rows.select("run_id", F.col("price").cast("bigint").alias("p"))
    banded = priced.withColumn("band_no", band_number(F.col("p"), crawl.price_breakpoints)).where(
        F.col("band_no").isNotNull()
    )
    return banded.groupBy("run_id", "band_no").agg(
        F.count(F.lit(1)).alias("listings"), F.min("p").alias("min_price"), F.max("p").alias("max_price")
    ).select("run_id", F.col("band_no").cast("int").alias("band_no"), "listings", "min_price", "max_price")


def postcode_source_breakdown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per run: extracted listings by where their postcode came from."""
    result = listings_from_captures(
        spark, read_table(spark, data_dir, "listing_captures"), read_table(spark, data_dir, "geocode_cache"),
        job="postcode_source_breakdown",
    )
    return result.raw.groupBy("run_id", F.col("postcode_source").alias("source")).agg(
        F.count(F.lit(1)).alias("listings"),
        F.count_if((F.col("postal_code_raw") == "") & (F.col("postcode_source") == "cache")).alias("empty_postcodes"),
    )


def duplicate_homes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Homes advertised under several listing IDs, with their agents and price range."""
    return market.duplicate_homes(latest_listings(spark, data_dir, ("postal_code", "property_address", "broker_name", "price")))


def district_price_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number of listings, price range and medians by postcode district."""
    return market.district_price_report(latest_listings(spark, data_dir, ("postal_code", "price", "square_footage")))


def image_download_list(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every picture of the published listings once, at its largest rendition."""
    return pictures.image_download_list(latest_listings(spark, data_dir, ("image_url", "all_image_urls_json")))


def listing_change_feed(spark: SparkSession, data_dir: str, feed: str | None = None) -> DataFrame:
    """Changes of the published listings, run by run, for a database that holds them.

    ``feed`` is the path of a lasting feed, by default a new one.  It has a folder a run and
    is also the record of what was last loaded: only captures of later runs than its last one
    are read, and their changes are added to it.  So a repeated call adds nothing."""
    path = feed or f"{new_run_dir(spark, 'listing_change_feed')}/feed"
    ddl = f"change string, changed_columns array<string>, {CLEAN_DDL}, run_id string"
    try:
        stored = spark.read.schema(ddl).parquet(path)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        stored = spark.createDataFrame([], ddl)
    last = last_value(stored, "run_id") or ""
    found = changes.listing_changes(changes.loaded_listings(stored), published_listings(spark, data_dir, after=last))
    found.hint("rebalance", F.col("run_id")).write.mode("append").partitionBy("run_id").parquet(path)
    return spark.read.schema(ddl).parquet(path).select("run_id", "change", "changed_columns", *CLEAN_COLUMNS)


def search_to_listings(spark: SparkSession, data_dir: str, crawl: CrawlSettings = CrawlSettings(),
                       cleaning: CleanSettings = CleanSettings()) -> DataFrame:
    """Clean listings of each run and saved search: those that the search's result pages link
    to, with missing postcodes looked up under the search's own town.

    Written beside them, by run and search: the ID lists in discovery order, the raw and the
    clean tables, and counts of saved and failed listings; also the searches that can't be
    used and the pages without a listing, each with its reason."""
    out = new_run_dir(spark, "search_to_listings")
    searches = read_table(spark, data_dir, "searches").withColumn("reason", discovery.url_check(F.col("url")))
    searches.where("reason != 'ok'").select("search_id", "url", "reason").write.parquet(f"{out}/rejected_searches")

    places, group = ["run_id", "search_id"], ("run_id", "search_id", "property_id")
    pages = read_table(spark, data_dir, "search_result_pages").join(searches.where("reason = 'ok'").select("search_id"), "search_id", "left_semi")
    linked = discovery.extract_listing_ids(pages, keep=(*places, "page_seq")).groupBy(*group).agg(F.min(F.struct("page_seq", "pos")).alias("f"))
    listed = written(sequence_number(linked.select(*group, "f.*"), places, ["page_seq", "pos"]).select(*group, "seq"), "search_to_listings")
    write_id_list(listed, f"{out}/id_lists", *places)

    picked = used_listings(read_table(spark, data_dir, "listing_captures"), crawl, f"{out}/extracted")
    work = listed.join(searches.select("search_id", "location_name"), "search_id").select(*group, "location_name")
    wanted = picked.join(work, ["run_id", "property_id"])
    wanted.where(F.col("reject_reason").isNotNull()).select(*group, "capture_id", F.col("reject_reason").alias("reason")).write.parquet(f"{out}/rejects")

    filled = postcodes.fill_postcodes(wanted.where(F.col("reject_reason").isNull()), read_table(spark, data_dir, "geocode_cache"), F.col("location_name"))
    filled = filled.select(*places, *RAW_COLUMNS)
    filled.hint("rebalance", *map(F.col, places)).write.partitionBy(*places).parquet(f"{out}/raw")
    raw = spark.read.schema(filled.schema).parquet(f"{out}/raw")
    counts = listed.select(*group).join(raw.select(*group, F.lit(1).alias("saved")), list(group), "left").groupBy(*places).agg(
        F.count("saved").alias("saved"), (F.count("*") - F.count("saved")).alias("failed"))
    counts.write.parquet(f"{out}/counters")

    cleaned = clean.clean_listings(clean.blank_raw_to_null(raw), cleaning, keep=tuple(places)).select(*places, *CLEAN_COLUMNS)
    cleaned.hint("rebalance", *map(F.col, places)).write.partitionBy(*places).options(**TEXT_OPTIONS).csv(f"{out}/clean")
    return cleaned


def republish_archive(spark: SparkSession, data_dir: str, archive: str | None = None, settings: CleanSettings = REPUBLISH_SETTINGS,
                      crawl: CrawlSettings = CrawlSettings()) -> DataFrame:
    """Clean listings from archived pages alone: the newest usable page of each listing, over
    all runs.  ``archive`` is the path of a page archive; without one, the captured pages are
    archived first.  The raw table, the rejected pages and the clean table are written."""
    pages = captures.ok_pages(read_archive(spark, archive or store_pages(spark, data_dir), kind="detail"))
    out = new_run_dir(spark, "republish_archive")
    stored = extract_once(pages, crawl, ("page_id", "run_id", "fetched_at"), f"{out}/extracted")
    usable = F.col("reject_reason").isNull()
    stored.where(~usable).select("page_id", "property_id", "run_id", F.col("reject_reason").alias("reason")).write.parquet(f"{out}/rejects")

    newest = choose_rows(stored.where(usable), ("property_id",), F.struct("fetched_at", "page_id"), F.max)
    filled = postcodes.fill_postcodes(newest, read_table(spark, data_dir, "geocode_cache"), crawl.site.location_name)
    filled.select("page_id", "run_id", *RAW_COLUMNS).write.parquet(f"{out}/raw")
    raw = spark.read.parquet(f"{out}/raw")
    cleaned = clean.clean_listings(clean.blank_raw_to_null(raw), settings, keep=("page_id", "run_id"))
    log.info("clean rows written: %d", write_clean_csv(cleaned, f"{out}/clean"))
    return cleaned


def backfill_postcodes(spark: SparkSession, data_dir: str, cache_table: str | None = None, crawl: CrawlSettings = CrawlSettings(),
                       cleaning: CleanSettings = CleanSettings()) -> DataFrame:
    """Bring the lasting geocode cache up to date, then look up the listings of each run that
    have an address but no postcode.

    One row a listing and run: its lookup key, its postcode ('' when there is none), whether
    the key was in the supplied cache, only among the answers or in neither, and whether the
    listing can now be published.  The clean rows of those are written, and so are the keys
    that still need an answer."""
    known = refreshed_cache(spark, data_dir, cache_table)
    out = new_run_dir(spark, "backfill_postcodes")
    picked = used_listings(read_table(spark, data_dir, "listing_captures"), crawl, f"{out}/extracted")
    lacking = picked.where(F.col("reject_reason").isNull() & postcodes.needs_lookup())
    keyed = postcodes.with_address_key(lacking, crawl.site.location_name)
    filled = keyed.join(known, "address_key", "left").withColumn("postal_code_raw", F.coalesce("postcode", F.lit("")))
    ready = clean.blank_raw_to_null(filled)
    passes = clean.filter_flags(ready, cleaning)[clean.FUNNEL_STEPS[-1]]
    looked_up = written(ready.withColumn("publishable", F.coalesce(passes, F.lit(False))), "looked_up_listings")

    write_run_output(clean.clean_listings(looked_up.where("publishable"), cleaning, keep=("run_id",)), f"{out}/clean", "backfill", F.col("run_id"), CLEAN_COLUMNS)
    unanswered = looked_up.where(F.col("origin").isNull() & F.col("address_key").isNotNull())
    unanswered.select("address_key").distinct().write.parquet(f"{out}/unanswered_keys")
    return looked_up.select(
        "run_id", "property_id", F.coalesce("address_key", F.lit("")).alias("address_key"), F.coalesce("postcode", F.lit("")).alias("postcode"),
        F.coalesce("origin", F.lit("none")).alias("answered_by"), "publishable")


def read_id_list(spark: SparkSession, data_dir: str) -> DataFrame:
    """Uploaded ID files as an ordered ID list."""
    return id_list_from_lines(read_table(spark, data_dir, "id_file_lines"))
