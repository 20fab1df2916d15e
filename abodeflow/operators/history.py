"""Event history of listings: what each fetch gave, when a listing was first seen and when its
price changed.

The history has one narrow row a capture, without the page.  Prices are carried along it in
slices, so a listing that is fetched very often isn't read by one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from abodeflow.functions.prices import parse_price_int
from abodeflow.operators import extract
from abodeflow.operators.captures import OK, capture_outcome
from abodeflow.operators.ordered import previous_value

SAVED, REJECTED = "saved", "rejected"
FIRST_SEEN, PRICE_CHANGED = "first_seen", "price_changed"
EVENT_COLUMNS = ("property_id", "run_id", "capture_id", "event", "event_at", "price", "prev_price")


def capture_events(captures: DataFrame) -> DataFrame:
    """One event a capture: its outcome, where an ok page is 'saved' or 'rejected' by whether
    it gives a listing.  ``price`` is that of a saved listing, NULL when it has none."""
    ok = F.col("outcome") == OK
    judged = captures.withColumn("outcome", capture_outcome(F.col("status"), F.col("html")))
    parsed = extract.parse_pages(judged.withColumn("html", F.when(ok, F.col("html"))))
    event = F.when(~ok, F.col("outcome")).when(extract.reject_reason().isNull(), F.lit(SAVED)).otherwise(F.lit(REJECTED))
    price = F.nullif(parse_price_int(extract.offer_columns()["price"]), F.lit(0).cast("bigint"))
    return parsed.select(
        "property_id", "run_id", "capture_id", event.alias("event"), F.col("fetched_at").alias("event_at"), price.alias("_price")
    ).select("property_id", "run_id", "capture_id", "event", "event_at", F.when(F.col("event") == SAVED, F.col("_price")).alias("price")).distinct()


def listing_events(events: DataFrame) -> DataFrame:
    """``capture_events`` with further rows for the first capture of each listing and for each
    saved price that differs from the one known before it.  ``events`` is read several times,
    so pass a stored table."""
    unknown = F.lit(None).cast("bigint")
    first = F.min_by(F.struct("run_id", "capture_id", "event_at"), F.struct("event_at", "capture_id"))
    first_seen = events.groupBy("property_id").agg(first.alias("f")).select(
        "property_id", "f.*", F.lit(FIRST_SEEN).alias("event"), unknown.alias("price"), unknown.alias("prev_price"))
    priced = events.where(F.col("price").isNotNull())
    changed = previous_value(priced, ["property_id"], ["event_at", "capture_id"], "price", out="prev_price").where(
        F.col("price") != F.col("prev_price")).withColumn("event", F.lit(PRICE_CHANGED))
    every = [events.withColumn("prev_price", unknown), first_seen, changed]
    return every[0].unionByName(every[1]).unionByName(every[2]).select(*EVENT_COLUMNS)
