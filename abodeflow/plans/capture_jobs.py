"""Jobs over the capture log and the workers' outcome log."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from abodeflow.operators import captures as ops
from abodeflow.operators import reports
from abodeflow.settings import CrawlSettings
from abodeflow.sources.tables import read_table


def classify_captures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label each fetch attempt ok, blocked, http_error or transport_error."""
    return ops.classify_captures(read_table(spark, data_dir, "listing_captures"))


def flag_interstitials(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag stored pages that are challenge or waiting screens."""
    return ops.flag_interstitials(read_table(spark, data_dir, "listing_captures"))


def resolve_attempts(spark: SparkSession, data_dir: str, settings: CrawlSettings = CrawlSettings()) -> DataFrame:
    """Per run and listing, the ok attempt the run uses, or failed."""
    return ops.resolve_attempts(read_table(spark, data_dir, "listing_captures"), settings.max_attempts)


def failure_streaks(spark: SparkSession, data_dir: str, settings: CrawlSettings = CrawlSettings()) -> DataFrame:
    """Per run and source: longest failure streak and when the source died."""
    return ops.failure_streaks(read_table(spark, data_dir, "run_outcomes"), settings.dead_source_streak).drop("open_streak")


def pending_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Listings captured in a run with no recorded outcome (the resume set)."""
    return ops.pending_ids(
        read_table(spark, data_dir, "listing_captures"), read_table(spark, data_dir, "run_outcomes")
    )


def source_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per run and fetch source: attempts by outcome and block rate."""
    return ops.source_health(read_table(spark, data_dir, "listing_captures"))


def run_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per run: processed, saved, failed and phase durations."""
    return reports.run_summary(
        read_table(spark, data_dir, "listing_captures"),
        read_table(spark, data_dir, "run_outcomes"),
        read_table(spark, data_dir, "phase_times"),
    )


def approx_distinct_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate distinct listings per run and source."""
    return reports.approx_distinct_listings(read_table(spark, data_dir, "listing_captures"))


# DuckDB statement of the same results, used by the tests.
CLASSIFY_CAPTURES_SQL = """
SELECT DISTINCT capture_id,
  CASE WHEN status IS NULL THEN 'transport_error'
       WHEN status = 403 OR lower(coalesce(html, '')) LIKE '%cf-challenge%'
            OR (length(coalesce(html, '')) < 100000 AND (lower(coalesce(html, '')) LIKE '%just a moment%'
                OR lower(coalesce(html, '')) LIKE '%cloudflare%')) THEN 'blocked'
       WHEN status <> 200 THEN 'http_error'
       ELSE 'ok' END AS outcome
FROM listing_captures
"""

FLAG_INTERSTITIALS_SQL = """
SELECT DISTINCT capture_id,
  length(html) < 100000 AND (lower(html) LIKE '%just a moment%' OR lower(html) LIKE '%cf-challenge%'
      OR lower(html) LIKE '%checking your browser%') AS is_interstitial
FROM listing_captures WHERE html IS NOT NULL
"""

_OUTCOME_SQL = CLASSIFY_CAPTURES_SQL

RESOLVE_ATTEMPTS_SQL = f"""
WITH c AS (SELECT DISTINCT l.capture_id, run_id, property_id, attempt, o.outcome
           FROM listing_captures l JOIN ({_OUTCOME_SQL}) o USING (capture_id)),
best AS (SELECT run_id, property_id,
           min(CASE WHEN outcome = 'ok' AND attempt <= 3 THEN attempt END) AS a
         FROM c GROUP BY run_id, property_id)
SELECT b.run_id, b.property_id,
  CASE WHEN b.a IS NULL THEN 'failed' ELSE 'ok' END AS resolved,
  (SELECT min(capture_id) FROM c WHERE c.run_id = b.run_id AND c.property_id = b.property_id
     AND c.attempt = b.a AND c.outcome = 'ok') AS capture_id,
  b.a AS attempt
FROM best b
"""

PENDING_IDS_SQL = """
SELECT DISTINCT run_id, property_id FROM listing_captures c
WHERE NOT EXISTS (SELECT 1 FROM run_outcomes o WHERE o.run_id = c.run_id AND o.property_id = c.property_id)
"""

SOURCE_HEALTH_SQL = f"""
WITH c AS (SELECT DISTINCT l.capture_id, run_id, source, o.outcome
           FROM listing_captures l JOIN ({_OUTCOME_SQL}) o USING (capture_id))
SELECT run_id, source, count(*) AS attempts,
  count(*) FILTER (WHERE outcome = 'ok') AS ok,
  count(*) FILTER (WHERE outcome = 'blocked') AS blocked,
  count(*) FILTER (WHERE outcome = 'http_error') AS http_error,
  count(*) FILTER (WHERE outcome = 'transport_error') AS transport_error,
  (count(*) FILTER (WHERE outcome = 'blocked'))::DOUBLE / count(*) AS block_rate
FROM c GROUP BY run_id, source
"""

FAILURE_STREAKS_SQL = """
WITH r AS (SELECT run_id, source, finished_at, property_id, coalesce(ok, false) AS ok,
             row_number() OVER (PARTITION BY run_id, source ORDER BY finished_at, property_id) AS rn
           FROM run_outcomes),
s AS (SELECT *, sum(CASE WHEN ok THEN 1 ELSE 0 END) OVER (PARTITION BY run_id, source ORDER BY rn) AS isl FROM r),
f AS (SELECT *, CASE WHEN ok THEN 0 ELSE row_number() OVER (PARTITION BY run_id, source, isl, ok ORDER BY rn) END AS streak FROM s)
SELECT run_id, source, count(*) AS items, max(streak) AS max_streak,
  min(CASE WHEN streak = 3 THEN finished_at END) AS dead_at
FROM f GROUP BY run_id, source
"""

RUN_SUMMARY_SQL = """
WITH p AS (SELECT run_id, count(DISTINCT property_id) AS processed FROM listing_captures GROUP BY run_id),
s AS (SELECT run_id, count(DISTINCT property_id) AS saved FROM run_outcomes WHERE saved GROUP BY run_id),
ph AS (SELECT run_id, phase, date_diff('microsecond', min(started_at), max(ended_at)) AS us
       FROM phase_times GROUP BY run_id, phase),
w AS (SELECT run_id,
        max(CASE WHEN phase = 1 THEN us END) AS u1, max(CASE WHEN phase = 2 THEN us END) AS u2,
        max(CASE WHEN phase = 3 THEN us END) AS u3 FROM ph GROUP BY run_id)
SELECT p.run_id, p.processed, coalesce(s.saved, 0) AS saved, p.processed - coalesce(s.saved, 0) AS failed,
  CASE WHEN u1 IS NOT NULL THEN (u1 // 1000000 // 60)::VARCHAR || 'm ' || (u1 // 1000000 % 60)::VARCHAR || 's' END AS phase1,
  CASE WHEN u2 IS NOT NULL THEN (u2 // 1000000 // 60)::VARCHAR || 'm ' || (u2 // 1000000 % 60)::VARCHAR || 's' END AS phase2,
  CASE WHEN u3 IS NOT NULL THEN (u3 // 1000000 // 60)::VARCHAR || 'm ' || (u3 // 1000000 % 60)::VARCHAR || 's' END AS phase3,
  CASE WHEN u1 + u2 + u3 IS NOT NULL THEN ((u1 + u2 + u3) // 1000000 // 60)::VARCHAR || 'm '
       || ((u1 + u2 + u3) // 1000000 % 60)::VARCHAR || 's' END AS total
FROM p LEFT JOIN s USING (run_id) LEFT JOIN w USING (run_id)
"""
