"""Capture quality: which fetch attempts are usable, per-source health, resume sets."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from abodeflow.operators.ordered import failure_streaks as _ordered_streaks

OK = "ok"
BLOCKED = "blocked"
HTTP_ERROR = "http_error"
TRANSPORT_ERROR = "transport_error"
OUTCOMES = (OK, BLOCKED, HTTP_ERROR, TRANSPORT_ERROR)

# Pages shorter than this that mention a challenge marker are challenge screens.
SHORT_PAGE_CHARS = 100000
# Markers of a challenge or waiting screen, matched case-insensitively.
BLOCK_MARKERS_ANY_LENGTH = ("cf-challenge",)
BLOCK_MARKERS_SHORT_PAGE = ("just a moment", "cloudflare")
INTERSTITIAL_MARKERS = ("just a moment", "cf-challenge", "checking your browser")


def capture_outcome(status: Column, html: Column) -> Column:
    """ok, blocked, http_error or transport_error of one fetch attempt."""
    body = F.lower(F.coalesce(html, F.lit("")))
    short = F.char_length(F.coalesce(html, F.lit(""))) < SHORT_PAGE_CHARS
    blocked = status == 403
    for marker in BLOCK_MARKERS_ANY_LENGTH:
        blocked = blocked | body.contains(marker)
    short_hit = F.lit(False)
    for marker in BLOCK_MARKERS_SHORT_PAGE:
        short_hit = short_hit | body.contains(marker)
    blocked = blocked | (short & short_hit)
    return (
        F.when(status.isNull(), F.lit(TRANSPORT_ERROR))
        .when(blocked, F.lit(BLOCKED))
        .when(status != 200, F.lit(HTTP_ERROR))
        .otherwise(F.lit(OK))
    )


def is_interstitial(html: Column) -> Column:
    """Challenge or waiting screen judged on the body alone (status ignored)."""
    body = F.lower(html)
    hit = F.lit(False)
    for marker in INTERSTITIAL_MARKERS:
        hit = hit | body.contains(marker)
    return (F.char_length(html) < SHORT_PAGE_CHARS) & hit


def ok_pages(captures: DataFrame) -> DataFrame:
    """Captures classified ok.  ``status = 200`` is stated on its own so the Parquet
    scan can skip other rows before the body checks run."""
    return captures.where(F.col("status") == 200).where(
        capture_outcome(F.col("status"), F.col("html")) == OK
    )


def classify_captures(captures: DataFrame) -> DataFrame:
    """One row per capture_id with its outcome.  The outcome is computed where the page
    is read; only ``(capture_id, outcome)`` is shuffled to drop delivery copies."""
    return captures.select(
        "capture_id", capture_outcome(F.col("status"), F.col("html")).alias("outcome")
    ).distinct()


def flag_interstitials(captures: DataFrame) -> DataFrame:
    return (
        captures.where(F.col("html").isNotNull())
        .select("capture_id", is_interstitial(F.col("html")).alias("is_interstitial"))
        .distinct()
    )


def resolve_attempts(captures: DataFrame, max_attempts: int = 3) -> DataFrame:
    """Per (run_id, property_id): the ok capture with the smallest attempt (then the
    smallest capture_id) within ``max_attempts``, else failed.

    A grouped ``min`` over a struct, not a window: partial aggregation runs before the
    shuffle, so a listing fetched very often costs one row per task, not a hot task.
    Delivery copies do not change a minimum, so they need no separate pass."""
    usable = (F.col("attempt") <= max_attempts) & (
        capture_outcome(F.col("status"), F.col("html")) == OK
    )
    # The candidate is computed in a projection, so only small columns reach the
    # aggregation (and its sort); the page body is read once and left behind.
    candidates = captures.select(
        "run_id", "property_id", F.when(usable, F.struct("attempt", "capture_id")).alias("cand")
    )
    return (
        candidates.groupBy("run_id", "property_id")
        .agg(F.min("cand").alias("best"))
        .select(
            "run_id",
            "property_id",
            F.when(F.col("best").isNotNull(), F.lit(OK)).otherwise(F.lit("failed")).alias("resolved"),
            F.col("best.capture_id").alias("capture_id"),
            F.col("best.attempt").alias("attempt"),
        )
    )


def pending_ids(captures: DataFrame, outcomes: DataFrame) -> DataFrame:
    """(run_id, property_id) captured in a run with no outcome row: the resume set."""
    captured = captures.select("run_id", "property_id").distinct()
    finished = outcomes.select("run_id", "property_id").distinct()
    return captured.join(finished, ["run_id", "property_id"], "left_anti")


def source_health(captures: DataFrame) -> DataFrame:
    """Per (run_id, source): attempts by outcome and the block rate."""
    per_capture = captures.select(
        "capture_id", "run_id", "source", capture_outcome(F.col("status"), F.col("html")).alias("outcome")
    ).distinct()
    counts = [F.count_if(F.col("outcome") == o).alias(o) for o in OUTCOMES]
    return (
        per_capture.groupBy("run_id", "source")
        .agg(F.count(F.lit(1)).alias("attempts"), *counts)
        .withColumn("block_rate", F.col(BLOCKED) / F.col("attempts"))
        .select("run_id", "source", "attempts", *OUTCOMES, "block_rate")
    )


def failure_streaks(outcomes: DataFrame, dead_after: int = 3, earlier: DataFrame | None = None) -> DataFrame:
    """Per (run_id, source): items, longest run of consecutive failures (ordered by
    finished_at, then property_id), when a run first reached ``dead_after``, and the failures
    since the last success.  ``earlier`` results, of rows before these, are continued."""
    return _ordered_streaks(
        outcomes,
        ("run_id", "source"),
        time_col="finished_at",
        tie_col="property_id",
        ok_col="ok",
        limit=dead_after,
        earlier=earlier,
    )


def drop_delivery_copies(captures: DataFrame) -> DataFrame:
    """One row per capture_id, with each run's pages together.  Copies of a capture are
    equal, so one exchange over ranges of run and capture brings them to the same task."""
    keys = ["run_id", "capture_id"]
    return captures.repartitionByRange(*keys).dropDuplicates(keys)
