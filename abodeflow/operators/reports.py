"""Reports: run summaries, data quality and diagnostics."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from abodeflow.functions.jsonld import listing_jsonld
from abodeflow.functions.text import join_text_nodes
from abodeflow.operators.discovery import HREF_ATTRIBUTE, LOOSE_RESULT_COUNT, listing_ids, result_count
from abodeflow.schemas import RAW_COLUMNS

PREVIEW_CHARS = 120
DEBUG_TEXT_CHARS = 80
NOT_FOUND = "NOT FOUND"
PHASES = (1, 2, 3)


def minutes_seconds(micros: Column) -> Column:
    """Whole minutes and remaining whole seconds, as ``Xm Ys``."""
    secs = F.floor(micros / F.lit(1_000_000)).cast("long")
    text = F.format_string("%dm %ds", F.floor(secs / 60).cast("long"), F.pmod(secs, F.lit(60)))
    return F.when(micros.isNotNull(), text)


def run_summary(captures: DataFrame, outcomes: DataFrame, phase_times: DataFrame) -> DataFrame:
    """Per captured run: processed, saved and failed IDs and the phase durations."""
    processed = (
        captures.select("run_id", "property_id").distinct().groupBy("run_id").agg(F.count(F.lit(1)).alias("processed"))
    )
    saved = (
        outcomes.where(F.col("saved"))
        .select("run_id", "property_id")
        .distinct()
        .groupBy("run_id")
        .agg(F.count(F.lit(1)).alias("saved"))
    )
    spans = phase_times.groupBy("run_id", "phase").agg(
        F.min("started_at").alias("s"), F.max("ended_at").alias("e")
    ).select(
        "run_id", "phase", F.expr("timestampdiff(MICROSECOND, s, e)").alias("us")
    )
    per_run = spans.groupBy("run_id").agg(
        *[F.max(F.when(F.col("phase") == p, F.col("us"))).alias(f"us{p}") for p in PHASES]
    )
    total = sum((F.col(f"us{p}") for p in PHASES[1:]), F.col(f"us{PHASES[0]}"))
    return (
        processed.join(saved, "run_id", "left")
        .join(per_run, "run_id", "left")
        .select(
            "run_id",
            F.col("processed").cast("long").alias("processed"),
            F.coalesce(F.col("saved"), F.lit(0)).cast("long").alias("saved"),
            (F.col("processed") - F.coalesce(F.col("saved"), F.lit(0))).cast("long").alias("failed"),
            *[minutes_seconds(F.col(f"us{p}")).alias(f"phase{p}") for p in PHASES],
            minutes_seconds(total).alias("total"),
        )
    )


def debug_search_pages(pages: DataFrame) -> DataFrame:
    """Length, result count (with a looser fallback), IDs found and, where none were
    found, the first detail-looking hrefs."""
    html = F.coalesce(F.col("html"), F.lit(""))
    ids = listing_ids(F.col("html"))
    strict = result_count(F.col("html"))
    loose = F.coalesce(
        F.nullif(F.replace(F.regexp_extract(html, LOOSE_RESULT_COUNT, 1), F.lit(","), F.lit("")), F.lit(""))
        .try_cast("bigint"),
        F.lit(0).cast("bigint"),
    )
    values = F.transform(
        F.regexp_extract_all(html, F.lit(HREF_ATTRIBUTE), F.lit(1)),
        lambda v: F.regexp_replace(v, r"^[\"']|[\"']$", ""),
    )
    hrefs = F.filter(values, lambda v: v.contains("details"))
    return pages.select(
        "page_id",
        F.char_length(html).cast("long").alias("page_length"),
        F.when(strict != 0, strict).otherwise(loose).alias("result_count"),
        F.size(ids).cast("int").alias("id_count"),
        F.slice(ids, 1, 5).alias("first_ids"),
        F.when(F.size(ids) > 0, F.array().cast("array<string>"))
        .otherwise(F.slice(hrefs, 1, 10))
        .alias("detail_hrefs"),
    )


def debug_detail_columns() -> dict[str, Column]:
    """Structure checks over parsed pages (``parse_pages`` output)."""

    def head_or_missing(nodes: Column) -> Column:
        return F.when(nodes.isNull(), F.lit(NOT_FOUND)).otherwise(
            F.substring(join_text_nodes(nodes, " "), 1, DEBUG_TEXT_CHARS)
        )

    return {
        "has_listing_jsonld": listing_jsonld(F.col("frag.ld_scripts")).isNotNull(),
        "has_description": F.col("frag.desc_nodes").isNotNull(),
        "h1_text": head_or_missing(F.col("frag.h1_nodes")),
        "address_text": head_or_missing(F.col("frag.address_nodes")),
    }


def preview_fields(raw: DataFrame, key: str = "capture_id") -> DataFrame:
    """One row per (listing, raw column); long values cut to 120 characters + '...'."""
    pairs = F.array(*[F.struct(F.lit(c).alias("field"), F.col(c).alias("value")) for c in RAW_COLUMNS])
    v = F.col("p.value")
    shown = F.when(F.char_length(v) > PREVIEW_CHARS, F.concat(F.substring(v, 1, PREVIEW_CHARS), F.lit("..."))).otherwise(v)
    return raw.select(key, F.explode(pairs).alias("p")).select(key, F.col("p.field").alias("field"), shown.alias("value"))


def raw_field_fill_rates(raw: DataFrame) -> DataFrame:
    """Per raw column: rows, empty (NULL or '') and the fill rate, from one aggregation."""
    agg = raw.agg(
        F.count(F.lit(1)).alias("_rows"),
        *[F.count_if(F.col(c).isNull() | (F.col(c) == "")).alias(c) for c in RAW_COLUMNS],
    )
    rows = [
        F.struct(F.lit(c).alias("field"), F.col("_rows").cast("long").alias("rows"), F.col(c).cast("long").alias("empty"))
        for c in RAW_COLUMNS
    ]
    out = agg.select(F.explode(F.array(*rows)).alias("r")).select("r.*")
    return out.withColumn(
        "fill_rate",
        F.when(F.col("rows") > 0, (F.col("rows") - F.col("empty")) / F.col("rows")).cast("double"),
    )


def discovery_completeness(pages: DataFrame) -> DataFrame:
    """Per (run, search): pages, empty pages, the count the first plain page reported,
    distinct IDs found and the shortfall."""
    per_page = pages.select(
        "run_id",
        "search_id",
        "page_id",
        "page_seq",
        "url",
        listing_ids(F.col("html")).alias("ids"),
        result_count(F.col("html")).alias("rc"),
    )
    plain = ~F.col("url").contains("price_min=") & ~F.col("url").contains("pn=")
    page_stats = per_page.groupBy("run_id", "search_id").agg(
        F.count_distinct("page_id").alias("pages"),
        F.count_distinct(F.when(F.size("ids") == 0, F.col("page_id"))).alias("empty_pages"),
        F.min(F.when(plain, F.struct("page_seq", "rc")))["rc"].alias("reported"),
    )
    found = (
        per_page.select("run_id", "search_id", F.explode("ids").alias("property_id"))
        .distinct()
        .groupBy("run_id", "search_id")
        .agg(F.count(F.lit(1)).alias("ids_found"))
    )
    return page_stats.join(found, ["run_id", "search_id"], "left").select(
        "run_id",
        "search_id",
        F.col("pages").cast("long").alias("pages"),
        F.col("empty_pages").cast("long").alias("empty_pages"),
        F.col("reported").cast("long").alias("reported"),
        F.coalesce(F.col("ids_found"), F.lit(0)).cast("long").alias("ids_found"),
        (F.col("reported") - F.coalesce(F.col("ids_found"), F.lit(0))).cast("long").alias("shortfall"),
    )


def approx_distinct_listings(captures: DataFrame, relative_error: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of distinct listings per (run, source): one small sketch
    per task, merged after the shuffle."""
    return captures.groupBy("run_id", "source").agg(
        F.approx_count_distinct("property_id", rsd=relative_error).cast("long").alias("approx_listings")
    )


DECILES = tuple(round(0.1 * i, 1) for i in range(1, 10))


def approx_price_quantiles(asking_prices: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Price deciles per search over distinct (listing, price) pairs, from a mergeable
    quantile sketch (rank error about n / accuracy)."""
    pairs = asking_prices.where(F.col("price").isNotNull()).select("search_id", "property_id", "price").distinct()
    q = pairs.groupBy("search_id").agg(
        F.percentile_approx("price", list(DECILES), accuracy).alias("qs")
    )
    levels = F.array(*[F.lit(x) for x in DECILES])
    pairs_q = F.transform(levels, lambda x, i: F.struct(x.alias("q"), F.get(F.col("qs"), i).alias("price")))
    return q.select("search_id", F.explode(pairs_q).alias("z")).select(
        "search_id", F.col("z.q").cast("double").alias("q"), F.col("z.price").cast("long").alias("price")
    )
