"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from abodeflow.sources.workspace import work_root


def connected_components(links: DataFrame) -> DataFrame:
    """``node`` and ``component`` (its smallest reachable node) for every node of a link.

    ``links`` has two columns of nodes.  Alternating star steps: larger neighbours, then
    smaller ones, are tied to the smallest node known nearby, until only stars are left.
    The number of steps grows with the logarithm of a component's length, and each step is
    checkpointed to the shared folder.
    """
    work_root(links.sparkSession)
    a, b = links.columns
    stars = (
        links.select(F.greatest(a, b).alias("node"), F.least(a, b).alias("near"))
        .where("node > near").distinct().checkpoint()
    )
    seen = None
    while (now := _fingerprint(stars)) != seen:
        seen = now
        both = stars.unionByName(stars.select(F.col("near").alias("node"), F.col("node").alias("near")))
        least = both.groupBy("node").agg(F.least(F.min("near"), F.first("node")).alias("least"))
        large = (
            both.where("near > node").join(least, "node")
            .select(F.col("near").alias("node"), F.col("least").alias("near")).distinct()
        )
        least = large.groupBy("node").agg(F.min("near").alias("least"))
        small = large.join(least, "node").where("near > least").select(F.col("near").alias("node"), F.col("least").alias("near"))
        stars = small.union(least).distinct().checkpoint()
    roots = stars.groupBy("near").count().select(F.col("near").alias("node"), F.col("near").alias("component"))
    return stars.withColumnRenamed("near", "component").unionByName(roots)


def _fingerprint(stars: DataFrame) -> tuple:
    row = stars.agg(F.count("*"), F.bit_xor(F.xxhash64("node", "near"))).first()
    return tuple(row)
