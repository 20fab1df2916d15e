"""Streams over the workers' outcome log: live run counters and dead sources."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from abodeflow.operators.captures import failure_streaks
from abodeflow.streaming.common import latest_per_key, read_stream, run_available

KEY = ["run_id", "source"]
# The outcome log as stored: partition folders give run_id and batch_id (read as given).
LOG_SCHEMA = "property_id string, source string, finished_at timestamp_ntz, ok boolean, run_id string, batch_id bigint"

# A source's state after a batch, and whether the batch declared it dead.
STREAK_COLUMNS = [*KEY, "items", "max_streak", "dead_at", "open_streak", "last"]
STREAK_SCHEMA = (
    "run_id string, source string, items bigint, max_streak bigint, dead_at timestamp_ntz, open_streak bigint, "
    "last struct<finished_at: timestamp_ntz, property_id: string>, declared boolean"
)
SNAPSHOT_EVERY = 32  # batches between full copies of the state; the others write what changed


def run_counters(outcomes: DataFrame) -> DataFrame:
    """Per run: finished, saved, failed and the latest finish time (stateful)."""
    return outcomes.groupBy("run_id").agg(
        F.count(F.lit(1)).alias("finished"),
        F.count_if(F.col("saved")).alias("saved"),
        F.max("finished_at").alias("last_finished_at"),
    ).withColumn("failed", F.col("finished") - F.col("saved"))


def run_stream_run_counters(spark: SparkSession, source_path: str, out: str, files_per_batch: int | None = None) -> DataFrame:
    """Counters per run kept in the stream's state store; each micro-batch writes the
    runs it changed (rewriting its own batch folder, so a replayed batch is harmless).
    Returns the latest counters per run."""
    counters = run_counters(read_stream(spark, source_path, files_per_batch))

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        batch.withColumn("batch_id", F.lit(batch_id)).write.mode("overwrite").parquet(
            f"{out}/updates/batch_id={batch_id}"
        )

    run_available(counters.writeStream.outputMode("update").foreachBatch(write_batch), f"{out}/checkpoint")
    return current_run_counters(spark, out)


def current_run_counters(spark: SparkSession, out: str) -> DataFrame:
    updates = spark.read.parquet(f"{out}/updates")
    return latest_per_key(updates, ["run_id"]).select(
        "run_id",
        F.col("finished").cast("long"),
        F.col("saved").cast("long"),
        F.col("failed").cast("long"),
        "last_finished_at",
    )


def run_stream_failure_streaks(
    spark: SparkSession, source_path: str, out: str, dead_after: int = 3, files_per_batch: int | None = None
) -> DataFrame:
    """Streaks per (run, source), continued with the outcomes of each micro-batch.

    A source's state is one row: its counts, its failures since the last success and its last
    outcome.  Rows after that outcome only need the state.  When some arrive late, the sources
    they belong to are computed anew from the outcome log, so every row is placed where it
    belongs and nothing is dropped.  A dead-source record is written when ``dead_at`` appears
    or moves.  Everything a batch writes is in folders of its own, which a replay rewrites."""
    outcomes = read_stream(spark, source_path, files_per_batch)

    def process(batch: DataFrame, batch_id: int) -> None:
        rows = batch.select("run_id", "property_id", "source", "finished_at", "ok")
        rows.withColumn("batch_id", F.lit(batch_id)).write.mode("overwrite").option(
            "partitionOverwriteMode", "dynamic"
        ).partitionBy("run_id", "batch_id").parquet(f"{out}/log")

        known = streaks_before(spark, out, batch_id)
        place = F.struct("finished_at", "property_id")
        spans = rows.groupBy(*KEY).agg(F.min(place).alias("first"), F.max(place).alias("newest"))
        late = spans.join(known.select(*KEY, "last"), KEY).where("first <= last").select(*KEY)
        todo, continued = rows, known
        if not late.isEmpty():
            log = spark.read.schema(LOG_SCHEMA).parquet(f"{out}/log").join(late, KEY, "left_semi")
            todo = rows.join(late, KEY, "left_anti").unionByName(log.select(*rows.columns))
            continued = known.join(late, KEY, "left_anti")
        was = known.select(*KEY, "last", F.col("dead_at").alias("was"))
        changed = (
            failure_streaks(todo, dead_after, continued)
            .join(spans, KEY)
            .join(was, KEY, "left")
            .withColumn("last", F.greatest("last", "newest"))
            .withColumn("declared", F.col("dead_at").isNotNull() & ~F.col("dead_at").eqNullSafe(F.col("was")))
            .select(*STREAK_COLUMNS, "declared")
        )
        if batch_id % SNAPSHOT_EVERY == 0:
            others = known.join(spans, KEY, "left_anti").withColumn("declared", F.lit(False))
            changed = changed.unionByName(others.select(*STREAK_COLUMNS, "declared"))
        folder = f"{out}/streaks/batch_id={batch_id}"
        changed.write.mode("overwrite").parquet(folder)
        declared = spark.read.schema(STREAK_SCHEMA).parquet(folder).where("declared")
        declared.select(*KEY, "dead_at").write.mode("overwrite").parquet(f"{out}/dead_sources/batch_id={batch_id}")

    run_available(outcomes.writeStream.foreachBatch(process), f"{out}/checkpoint")
    return current_failure_streaks(spark, out)


def streaks_before(spark: SparkSession, out: str, batch_id: int) -> DataFrame:
    """State of every source before a batch: the last full snapshot and the changes since."""
    if batch_id == 0:
        return spark.createDataFrame([], STREAK_SCHEMA).select(*STREAK_COLUMNS)
    snapshot = (batch_id - 1) // SNAPSHOT_EVERY * SNAPSHOT_EVERY
    folders = [f"{out}/streaks/batch_id={k}" for k in range(snapshot, batch_id)]
    states = spark.read.schema(f"{STREAK_SCHEMA}, batch_id bigint").option("basePath", f"{out}/streaks").parquet(*folders)
    return latest_per_key(states, KEY).select(*STREAK_COLUMNS)


def current_failure_streaks(spark: SparkSession, out: str) -> DataFrame:
    states = spark.read.schema(f"{STREAK_SCHEMA}, batch_id bigint").parquet(f"{out}/streaks")
    return latest_per_key(states, KEY).select(*KEY, "items", "max_streak", "dead_at")
