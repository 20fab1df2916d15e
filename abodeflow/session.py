"""Session settings the jobs are tuned for.  Applied by the command-line runner only
where the session has no value of its own."""

from __future__ import annotations

from pyspark.sql import SparkSession

RECOMMENDED_CONF = {
    # Adaptive execution: coalesce small shuffles, split skewed join partitions and
    # turn joins into broadcasts when a side proves small at run time.
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # Coalesce shuffle output toward a size, not toward the core count: with a high
    # spark.sql.shuffle.partitions (set it to about input size / 128 MB or more), reducer
    # partitions land near 128 MB and fit executor memory.
    "spark.sql.adaptive.coalescePartitions.parallelismFirst": "false",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": str(128 * 1024 * 1024),
    # Texts can be large: bound each Arrow batch by bytes as well as by rows, so a Python
    # worker never holds more than about 64 MB of them.
    "spark.sql.execution.arrow.maxRecordsPerBatch": "2000",
    "spark.sql.execution.arrow.maxBytesPerBatch": str(64 * 1024 * 1024),
    # Compressed Parquet of html expands several times in memory and is parsed in
    # Python: smaller input splits keep parse tasks short and evenly sized.
    "spark.sql.files.maxPartitionBytes": str(64 * 1024 * 1024),
    # Time stamps are naive local times; keep rendering independent of the host zone.
    "spark.sql.session.timeZone": "UTC",
}


def apply_recommended(spark: SparkSession) -> SparkSession:
    """Set each recommended value the session was not launched with (``--conf`` or
    builder settings win)."""
    launched = spark.sparkContext.getConf()
    for key, value in RECOMMENDED_CONF.items():
        if not launched.contains(key):
            spark.conf.set(key, value)
    return spark
