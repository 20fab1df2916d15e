"""Delimited text files of raw and clean listings.

Written as UTF-8 with a header, quotes doubled, no trimming, so embedded commas, quotes,
line breaks, leading spaces and '£' survive.  Read back by header name, all columns as
text; an empty field reads as NULL.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from abodeflow.schemas import CLEAN_COLUMNS, RAW_COLUMNS

_WRITE_OPTIONS = {
    "header": "true",
    "encoding": "UTF-8",
    "quote": '"',
    "escape": '"',
    "quoteAll": "false",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "emptyValue": "",
    "nullValue": "",
    "lineSep": "\n",
}

_READ_OPTIONS = {
    "header": "true",
    "encoding": "UTF-8",
    "quote": '"',
    "escape": '"',
    "multiLine": "true",
    "inferSchema": "false",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "mode": "FAILFAST",
}


def write_delimited(df: DataFrame, path: str, columns: Sequence[str]) -> None:
    """Write ``columns`` in order.  A frame with no rows still writes a header."""
    df.select(*columns).write.mode("errorifexists").options(**_WRITE_OPTIONS).csv(path)


def read_delimited(spark: SparkSession, path: str, columns: Sequence[str]) -> DataFrame:
    """Read a headered file as text, binding columns by name (order and extra columns
    in the file do not matter).  Empty fields come back as NULL."""
    df = spark.read.options(**_READ_OPTIONS).csv(path)
    return df.select(*[F.when(F.col(c) != "", F.col(c)).alias(c) for c in columns])


def write_raw_csv(raw: DataFrame, path: str) -> None:
    write_delimited(raw, path, RAW_COLUMNS)


def read_raw_csv(spark: SparkSession, path: str) -> DataFrame:
    return read_delimited(spark, path, RAW_COLUMNS)


def write_clean_csv(clean: DataFrame, path: str) -> int:
    """Write the clean table and return the number of rows written (counted while
    writing, with an observation, so the data is not read twice)."""
    from pyspark.sql import Observation

    obs = Observation("clean_rows")
    observed = clean.select(*CLEAN_COLUMNS).observe(obs, F.count(F.lit(1)).alias("rows"))
    write_delimited(observed, path, CLEAN_COLUMNS)
    return int(obs.get["rows"])
