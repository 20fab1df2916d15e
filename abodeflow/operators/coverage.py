"""What a crawl covered of a search's inventory, and how well its price bands were planned."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from abodeflow.operators.discovery import band_url, extract_listing_ids, printed_count_or_null


def undiscovered_listings(inventory: DataFrame, pages: DataFrame) -> DataFrame:
    """(run_id, search_id, property_id, price): listings of each crawled search's inventory
    that none of the run's pages of that search links to.

    Every run of a search is paired with the search's listings by an equi-join, after the
    inventory is down to one row a listing, with its lowest price."""
    listings = inventory.groupBy("search_id", "property_id").agg(F.min("price").alias("price"))
    crawled = pages.select("run_id", "search_id").distinct()
    linked = extract_listing_ids(pages, keep=("run_id", "search_id")).select("run_id", "search_id", "property_id").distinct()
    return (
        listings.join(crawled, "search_id")
        .join(linked, ["run_id", "search_id", "property_id"], "left_anti")
        .select("run_id", "search_id", "property_id", "price")
    )


def band_plan_accuracy(planned: DataFrame, searches: DataFrame, pages: DataFrame, result_cap: int) -> DataFrame:
    """(run_id, search_id, price_min, price_max, planned, printed, over_cap): each planned band
    in each run that crawled its search.

    ``planned``: (search_id, price_min, price_max, n).  ``printed`` is the count on the band's
    first result page, found by its URL; of several such pages with a count, the last one's.
    It is NULL when there is none."""
    runs = pages.select("run_id", "search_id").distinct()
    counts = (
        pages.select("run_id", "search_id", "url", "page_seq", "page_id", printed_count_or_null(F.col("html")).alias("printed"))
        .where(F.col("printed").isNotNull())
        .groupBy("run_id", "search_id", "url")
        .agg(F.max_by("printed", F.struct("page_seq", "page_id")).alias("printed"))
    )
    bands = planned.join(searches.select("search_id", F.col("url").alias("search_url")), "search_id").withColumn(
        "url", band_url(F.col("search_url"), F.col("price_min"), F.col("price_max")))
    return bands.join(runs, "search_id").join(counts, ["run_id", "search_id", "url"], "left").select(
        "run_id", "search_id", "price_min", "price_max", F.col("n").alias("planned"), "printed",
        (F.col("printed") > result_cap).alias("over_cap"))


def listing_turnover(pages: DataFrame) -> DataFrame:
    """(search_id, run_id, prev_run, property_id, change, unseen): listings that only one of
    two consecutive runs of a search links to.

    ``unseen`` is how many listings the run without this one may have missed: the count on
    the search's plain result page less the listings that the run found; NULL without a count."""
    shown = extract_listing_ids(pages, keep=("search_id", "run_id")).select("search_id", "run_id", "property_id").distinct()
    is_plain = ~F.col("url").contains("price_min=") & ~F.col("url").contains("pn=")
    printed = F.when(is_plain, printed_count_or_null(F.col("html")))
    counts = (
        pages.select("search_id", "run_id", printed.alias("printed"), "page_seq", "page_id")
        .groupBy("search_id", "run_id")
        .agg(F.max_by("printed", F.when(F.col("printed").isNotNull(), F.struct("page_seq", "page_id"))).alias("printed"))
    )
    found = shown.groupBy("search_id", "run_id").agg(F.count("*").alias("found"))
    in_order = Window.partitionBy("search_id").orderBy("run_id")
    missed = F.greatest(F.col("printed") - F.coalesce("found", F.lit(0)), F.lit(0))
    runs = (
        counts.join(found, ["search_id", "run_id"], "left")
        .select("search_id", "run_id", F.when(F.col("printed").isNotNull(), missed).alias("missed"))
        .select("*", *[step("run_id").over(in_order).alias(f"{name}_run") for name, step in (("prev", F.lag), ("next", F.lead))],
                F.lag("missed").over(in_order).alias("prev_missed"), F.lead("missed").over(in_order).alias("next_missed"))
    )
    # Each link counts in the comparison with the run before and in that with the run after.
    added = F.struct(F.col("run_id").alias("run"), F.col("prev_run").alias("prev"), F.lit("added").alias("change"), F.col("prev_missed").alias("unseen"))
    gone = F.struct(F.col("next_run").alias("run"), F.col("run_id").alias("prev"), F.lit("gone").alias("change"), F.col("next_missed").alias("unseen"))
    return (
        shown.join(runs, ["search_id", "run_id"])
        .select("search_id", "property_id", F.inline(F.array(added, gone)))
        .where(F.col("run").isNotNull() & F.col("prev").isNotNull())
        .groupBy("search_id", F.col("run").alias("run_id"), F.col("prev").alias("prev_run"), "property_id")
        .agg(F.count("*").alias("runs"), F.first("change").alias("change"), F.first("unseen").alias("unseen"))
        .where(F.col("runs") == 1)
        .select("search_id", "run_id", "prev_run", "property_id", "change", "unseen")
    )
