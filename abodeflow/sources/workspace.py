"""Where jobs write their outputs and checkpoints.

Jobs write under the shared folder named by ``spark.checkpoint.dir`` (or set with
``SparkContext.setCheckpointDir``).  A local session that has none (a notebook, a test)
gets a folder beside its warehouse; on a cluster, where executors do not share local
folders, a missing setting is an error.  Every job run takes a new sub-folder, so runs
never overwrite each other.
"""

from __future__ import annotations

import re
import uuid

from pyspark.sql import DataFrame, SparkSession

BATCH_LIMIT = "spark.sql.execution.arrow.maxBytesPerBatch"
SMALL_BATCH_BYTES = 4 << 20


def work_root(spark: SparkSession) -> str:
    """The shared folder for outputs and checkpoints of this session.

    Repeated calls give the same folder, and a checkpoint folder that the session already
    has is left alone.
    """
    context = spark.sparkContext
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if not context.getCheckpointDir():
        if not configured and not re.match(r"local(\[|$)", context.master):
            raise ValueError(
                "Set spark.checkpoint.dir to a folder that the driver and all executors share; "
                "jobs write their outputs and checkpoints there."
            )
        context.setCheckpointDir(configured or spark.conf.get("spark.sql.warehouse.dir").rstrip("/") + "/abodeflow-work")
    return (configured or context.getCheckpointDir()).rstrip("/")


def new_run_dir(spark: SparkSession, job: str) -> str:
    """A fresh folder for one run of ``job``."""
    return f"{work_root(spark)}/{job}/run-{uuid.uuid4().hex[:12]}"


def written(df: DataFrame, job: str) -> DataFrame:
    """``df`` as a Parquet table in the shared folder: computed once, read back by every
    later step, and still there when executors are lost."""
    path = new_run_dir(df.sparkSession, job)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def written_in_small_batches(df: DataFrame, job: str) -> DataFrame:
    """``written`` for steps that pass whole texts to Python.

    They get about 4 MB of rows at a time.  By default Spark sends up to 64 MB, which the
    executor and its Python workers hold several times over.  The session's own limit is
    back in place afterwards.
    """
    conf = df.sparkSession.conf
    own = conf.get(BATCH_LIMIT, None)
    conf.set(BATCH_LIMIT, SMALL_BATCH_BYTES)
    try:
        return written(df, job)
    finally:
        if own is None:
            conf.unset(BATCH_LIMIT)
        else:
            conf.set(BATCH_LIMIT, own)
