"""ID list files: one listing ID per line."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from abodeflow.functions.text import strip_ws


def read_id_list(lines: DataFrame) -> DataFrame:
    """``(file_name, line_no, line)`` to ``(file_name, line_no, property_id)``: stripped
    lines, blanks and NULL lines dropped; duplicates and non-digit lines kept."""
    stripped = strip_ws(F.col("line"))
    return lines.select(
        "file_name", "line_no", stripped.alias("property_id")
    ).where(F.col("property_id") != "")


def write_id_list(ids: DataFrame, path: str, *groups: str) -> None:
    """One text file set per value of ``groups`` (by default ``run_id``), one ID per line in ``seq`` order.
    Groups with no IDs write nothing.  Rows are range-partitioned on
    ``(*groups, seq)`` and sorted within partitions, so no task holds a whole list."""
    groups = groups or ("run_id",)
    (
        ids.select(*groups, "seq", "property_id")
        .repartitionByRange(*groups, "seq")
        .sortWithinPartitions(*groups, "seq")
        .select(*groups, "property_id")
        .write.mode("errorifexists")
        .partitionBy(*groups)
        .text(path)
    )


def read_id_files(spark: SparkSession, folder: str, pattern: str = "*.txt") -> DataFrame:
    """Uploaded ID files on disk as ``(file_name, line_no, line)``.  Each file is read
    whole and split into lines, so line numbers follow the file order (``\\n``, ``\\r\\n``
    and ``\\r`` all end a line)."""
    files = spark.read.option("pathGlobFilter", pattern).text(folder, wholetext=True)
    lines = files.select(
        F.col("_metadata.file_name").alias("file_name"),
        F.posexplode(F.split(F.col("value"), r"\r\n|\r|\n")).alias("pos", "line"),
    )
    return lines.select("file_name", (F.col("pos") + 1).cast("long").alias("line_no"), "line")
