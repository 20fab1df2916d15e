"""abodeflow: turn stored property-listing web pages into clean listing tables with Spark.

The package is organised by what each piece of code is:

* ``functions``  -- column expressions (text, postcodes, prices, JSON-LD, HTML fragments).
* ``operators``  -- ``DataFrame -> DataFrame`` transforms for discovery, capture quality,
  extraction, postcode enrichment, cleaning and reports.
* ``sources``    -- readers and writers (input tables, delimited text, ID lists, page archive).
* ``plans``      -- end-to-end jobs taking ``(spark, data_dir)``; each returns a DataFrame.
* ``streaming``  -- Structured Streaming versions of the incremental jobs.
"""

from abodeflow.settings import CleanSettings, CrawlSettings, SiteSettings

__all__ = ["CleanSettings", "CrawlSettings", "SiteSettings"]
