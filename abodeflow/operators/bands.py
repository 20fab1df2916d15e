"""Price bands: count listings per band, bisect bands over the result cap.

The site returns at most ``result_cap`` results per search, so a search is split into
price bands, and a band over the cap is bisected until each leaf fits.  Counts come from
the asking-price inventory, over half-open ranges ``[price_min, price_max)`` so that a
band's count is the sum of its halves' counts.  An open band (``price_max`` NULL) and a
band whose midpoint equals its lower end never split.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from abodeflow.functions.prices import band_number
from abodeflow.operators.discovery import bands_column
from abodeflow.settings import CrawlSettings


def price_bands(spark: SparkSession, settings: CrawlSettings = CrawlSettings()) -> DataFrame:
    """The configured bands ``(band_no, price_min, price_max)``: adjacent breakpoints
    paired, neighbours sharing an endpoint, the last band open (NULL price_max)."""
    return spark.range(1).select(F.explode(bands_column(settings)).alias("b")).select("b.*")


def priced_listings(asking_prices: DataFrame) -> DataFrame:
    """Distinct (search_id, property_id, price) with a price.  Exact repeats go here."""
    return (
        asking_prices.where(F.col("price").isNotNull())
        .select("search_id", "property_id", "price")
        .distinct()
    )


def default_bands(asking_prices: DataFrame, settings: CrawlSettings) -> DataFrame:
    """Every configured band for every search_id present in the inventory."""
    searches = asking_prices.select("search_id").distinct()
    return searches.select("search_id", F.explode(bands_column(settings)).alias("b")).select(
        "search_id", "b.band_no", "b.price_min", "b.price_max"
    )


def with_default_bands(leaves: DataFrame, searches: DataFrame, settings: CrawlSettings) -> DataFrame:
    """``leaves`` (search_id, price_min, price_max, n), with every configured band, counted as
    empty, for those ``searches`` that the inventory doesn't hold."""
    unknown = default_bands(searches.join(leaves.select("search_id").distinct(), "search_id", "left_anti"), settings)
    return leaves.unionByName(unknown.select("search_id", "price_min", "price_max", F.lit(0).cast("bigint").alias("n")))


def count_default_bands(asking_prices: DataFrame, settings: CrawlSettings) -> DataFrame:
    """(search_id, band_no, price_min, price_max, n) with zero counts included.

    Each listing row finds its band by arithmetic on the breakpoints (no join); counts
    are distinct listings per band, grouped with partial aggregation."""
    listed = priced_listings(asking_prices).withColumn(
        "band_no", band_number(F.col("price"), settings.price_breakpoints)
    ).where(F.col("band_no").isNotNull())
    counts = (
        listed.select("search_id", "band_no", "property_id")
        .distinct()
        .groupBy("search_id", "band_no")
        .agg(F.count(F.lit(1)).alias("n"))
    )
    return (
        default_bands(asking_prices, settings)
        .join(counts, ["search_id", "band_no"], "left")
        .withColumn("n", F.coalesce(F.col("n"), F.lit(0)).cast("long"))
    )


def splits(bands: DataFrame, cap: int) -> DataFrame:
    """Add ``mid`` and ``splits`` (n over cap, closed, and mid differs from price_min)."""
    mid = F.floor((F.col("price_min") + F.col("price_max")) / 2).cast("long")
    return bands.withColumn("mid", mid).withColumn(
        "splits",
        (F.col("n") > cap) & F.col("price_max").isNotNull() & F.coalesce(mid != F.col("price_min"), F.lit(False)),
    )


def split_bands(asking_prices: DataFrame, settings: CrawlSettings) -> DataFrame:
    """One bisection step over the default bands."""
    b = splits(count_default_bands(asking_prices, settings), settings.result_cap)
    halves = F.when(
        F.col("splits"),
        F.array(
            F.struct(F.col("price_min").alias("lo"), F.col("mid").alias("hi")),
            F.struct(F.col("mid").alias("lo"), F.col("price_max").alias("hi")),
        ),
    ).otherwise(F.array(F.struct(F.col("price_min").alias("lo"), F.col("price_max").alias("hi"))))
    return b.select("search_id", "splits", F.explode(halves).alias("h")).select(
        "search_id",
        F.col("h.lo").alias("price_min"),
        F.col("h.hi").alias("price_max"),
        (~F.col("splits")).alias("is_leaf"),
    )


def adaptive_price_bands(asking_prices: DataFrame, settings: CrawlSettings) -> DataFrame:
    """Bisect bands over the cap until no band splits; returns the leaves with
    ``(search_id, price_min, price_max, n, depth, over_cap)``.

    Each level carries only the listings of bands that split.  A listing's child band
    follows from its price and the parent's midpoint, so the only join per level is an
    equi-join of listings with the set of splitting bands.  Every level
    is checkpointed to the shared checkpoint folder, which keeps plans short and lets a
    lost executor recompute one level, not the whole loop."""
    cap = settings.result_cap
    listed = priced_listings(asking_prices)
    level = splits(count_default_bands(asking_prices, settings), cap).checkpoint()
    leaves = [
        level.where(~F.col("splits")).select(
            "search_id", "price_min", "price_max", "n", F.lit(0).alias("depth")
        )
    ]
    frontier = level.where(F.col("splits")).select("search_id", "price_min", "price_max", "mid")
    bounds = F.array(*[F.lit(b).cast("long") for b in settings.price_breakpoints])
    no = band_number(F.col("price"), settings.price_breakpoints)
    work = listed.withColumn("no", no).where(F.col("no").isNotNull()).select(
        "search_id",
        "property_id",
        "price",
        F.element_at(bounds, F.col("no")).alias("price_min"),
    )
    depth = 0
    while True:
        if frontier.isEmpty():
            break
        depth += 1
        moved = work.join(frontier, ["search_id", "price_min"]).select(
            "search_id",
            "property_id",
            "price",
            F.when(F.col("price") < F.col("mid"), F.col("price_min"))
            .otherwise(F.col("mid"))
            .alias("price_min"),
        )
        work = moved.checkpoint(eager=True)
        counts = (
            work.select("search_id", "price_min", "property_id")
            .distinct()
            .groupBy("search_id", "price_min")
            .agg(F.count(F.lit(1)).alias("n"))
        )
        children = frontier.select(
            "search_id",
            F.explode(
                F.array(
                    F.struct(F.col("price_min").alias("lo"), F.col("mid").alias("hi")),
                    F.struct(F.col("mid").alias("lo"), F.col("price_max").alias("hi")),
                )
            ).alias("c"),
        ).select("search_id", F.col("c.lo").alias("price_min"), F.col("c.hi").alias("price_max"))
        level = splits(
            children.join(counts, ["search_id", "price_min"], "left").withColumn(
                "n", F.coalesce(F.col("n"), F.lit(0)).cast("long")
            ),
            cap,
        ).checkpoint()
        leaves.append(
            level.where(~F.col("splits")).select(
                "search_id", "price_min", "price_max", "n", F.lit(depth).alias("depth")
            )
        )
        frontier = level.where(F.col("splits")).select("search_id", "price_min", "price_max", "mid")

    out = leaves[0]
    for more in leaves[1:]:
        out = out.unionByName(more)
    return out.select(
        "search_id",
        "price_min",
        "price_max",
        F.col("n").cast("long").alias("n"),
        F.col("depth").cast("int").alias("depth"),
        (F.col("n") > cap).alias("over_cap"),
    )
