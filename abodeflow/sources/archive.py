"""Page archive: whole HTML pages stored by kind and run, reloadable for re-extraction.

Parquet keeps every page byte for byte (Unicode and line breaks included) and lets a
re-extraction read one kind or one run without touching the others (partition pruning).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

ARCHIVE_SCHEMA = (
    "page_id bigint, property_id string, status int, html string, fetched_at timestamp_ntz, "
    "kind string, run_id string"
)
ARCHIVE_COLUMNS = ("kind", "page_id", "run_id", "property_id", "status", "html", "fetched_at")


def write_archive(pages: DataFrame, path: str) -> None:
    pages.select(*ARCHIVE_COLUMNS).write.mode("errorifexists").partitionBy("kind", "run_id").parquet(path)


def read_archive(spark: SparkSession, path: str, kind: str | None = None) -> DataFrame:
    """Reload the archive; the folder names give kind and run as text (never retyped).
    Passing ``kind`` reads only that part of the archive."""
    pages = spark.read.schema(ARCHIVE_SCHEMA).parquet(path)
    if kind is not None:
        pages = pages.where(F.col("kind") == kind)
    return pages.select(*ARCHIVE_COLUMNS)


# Names of pages saved one file each by a diagnostic session:
# debug_search_<stamp>.html, debug_search_segmented_<stamp>.html,
# debug_search_segmented_p2_<stamp>.html and debug_detail_<id>_<stamp>.html.
LOOSE_DETAIL_ID = r"^debug_detail_([0-9]+)_"
LOOSE_STAMP = r"([0-9]{4}-[0-9]{2}-[0-9]{2}_[0-9]{2}-[0-9]{2}-[0-9]{2})\.html$"


def read_loose_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Load loose saved ``.html`` files into the archive's shape: each file is one row
    (whole text), kind and listing ID come from the file name, the run from its stamp,
    and page_id is a hash of the file path."""
    files = spark.read.option("pathGlobFilter", "*.html").text(folder, wholetext=True)
    name = F.col("_metadata.file_name")
    detail_id = F.nullif(F.regexp_extract(name, LOOSE_DETAIL_ID, 1), F.lit(""))
    return files.select(
        F.when(name.startswith("debug_detail_"), F.lit("detail")).otherwise(F.lit("search")).alias("kind"),
        F.xxhash64(F.col("_metadata.file_path")).alias("page_id"),
        F.nullif(F.regexp_extract(name, LOOSE_STAMP, 1), F.lit("")).alias("run_id"),
        detail_id.alias("property_id"),
        F.lit(None).cast("int").alias("status"),
        F.col("value").alias("html"),
        F.lit(None).cast("timestamp_ntz").alias("fetched_at"),
    )
