"""The lasting address-to-postcode cache: one table that jobs on the same data share.

Each key is stored once, with where its postcode came from: ``cache`` for entries of the
supplied cache table, ``answer`` for stored answers.  Entries are only ever added, so '' stays
as the answer for an address without a postcode.  One job at a time may add to a table.
"""

from __future__ import annotations

import hashlib

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from abodeflow.operators.postcodes import new_cache_entries
from abodeflow.sources.tables import read_table
from abodeflow.sources.workspace import work_root, written

FROM_CACHE, FROM_ANSWER = "cache", "answer"
CACHE_DDL = "address_key string, postcode string, origin string"


def cache_path(spark: SparkSession, data_dir: str) -> str:
    """Where the cache of a data folder lies: the same place for every job and session that
    has the same shared work folder."""
    return f"{work_root(spark)}/geocode_cache/{hashlib.sha256(data_dir.rstrip('/').encode()).hexdigest()[:16]}"


def read_cache(spark: SparkSession, table: str) -> DataFrame:
    """The cache at ``table``, empty if there is none yet."""
    try:
        return spark.read.schema(CACHE_DDL).parquet(table)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], CACHE_DDL)


def add_entries(spark: SparkSession, table: str, entries: DataFrame, origin: str) -> int:
    """Add those ``entries`` (address_key, postcode; one a key) whose key the cache does not
    hold.  Adding them again changes nothing.  Returns the number of keys added."""
    new = entries.select("address_key", "postcode", F.lit(origin).alias("origin")).join(
        read_cache(spark, table).select("address_key"), "address_key", "left_anti")
    staged = written(new, "geocode_cache_incoming")  # the table can't be read while it is written
    staged.write.mode("append").parquet(table)
    return staged.count()


def add_answers(spark: SparkSession, table: str, responses: DataFrame) -> int:
    """Add the earliest stored answer of each key that the cache does not hold."""
    return add_entries(spark, table, new_cache_entries(read_cache(spark, table), responses), FROM_ANSWER)


def refreshed_cache(spark: SparkSession, data_dir: str, table: str | None = None) -> DataFrame:
    """Bring the cache at ``table`` (by default that of the data folder) up to date with the
    folder's cache table and stored answers, and return it."""
    table = table or cache_path(spark, data_dir)
    add_entries(spark, table, read_table(spark, data_dir, "geocode_cache"), FROM_CACHE)
    add_answers(spark, table, read_table(spark, data_dir, "geocode_responses"))
    return read_cache(spark, table)
