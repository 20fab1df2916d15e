"""Per-run outputs kept apart by mode and run stamp (``mode=.../run_ts=...`` folders),
so reruns and modes never overwrite each other and readers can prune by either."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

TEXT_OPTIONS = {
    "header": "true",
    "escape": '"',
    "quote": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "nullValue": "",
    "emptyValue": "",
}


def write_run_output(df: DataFrame, path: str, mode: str, run_ts: Column, columns: Sequence[str],
                     fmt: str = "csv") -> None:
    """Write ``columns`` under ``path/mode=<mode>/run_ts=<stamp>/``, a run's rows in as
    few files as their size asks for."""
    out = df.select(F.lit(mode).alias("mode"), run_ts.alias("run_ts"), *columns)
    writer = out.hint("rebalance", F.col("run_ts")).write.mode("errorifexists").partitionBy("mode", "run_ts")
    if fmt == "csv":
        writer.options(**TEXT_OPTIONS).csv(path)
    else:
        writer.format(fmt).save(path)
