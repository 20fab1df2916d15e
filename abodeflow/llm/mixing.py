"""Mixing of sources to target weights with Pareto order sampling.

A source that should give 2.4 times its words gives two whole copies of every document, and
a third one of some.  Which ones is settled by order sampling: each document has a random
number u and a chance p, and those with the smallest odds of u divided by the odds of p are
taken.  Their number is fixed beforehand, so the words taken hardly vary.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from abodeflow.sources.workspace import written

WORD = r"[^\x20\x09-\x0D]++"
# Documents are drawn among others of nearly their size: this many size classes for each
# doubling, cut into strata of about this many documents.
CLASSES_A_DOUBLING = 8
STRATUM_ROWS = 50_000


def source_targets(sizes: DataFrame, weights: Sequence[float], most_copies: float) -> DataFrame:
    """Adds ``target`` to a table of one row (``source``, ``source_size``) a source: its share
    by weight of all sizes together.

    Sources in text order, null last, take the weights in turn.  No target is over
    ``most_copies`` times the source's size; what that cuts off goes to the others by weight.
    All sources below their cap then get the same amount for each unit of weight.  With
    sources sorted by the amount that fills them, it follows from running sums.
    """
    everything = Window.partitionBy()
    turn = F.pmod(F.row_number().over(everything.orderBy(F.col("source").asc_nulls_last())) - 1, F.lit(len(weights)))
    weighted = sizes.withColumn("weight", F.get(F.array(*[F.lit(float(w)) for w in weights]), turn)).withColumn(
        "cap", F.col("source_size") * F.lit(float(most_copies)))
    filling = everything.orderBy(F.col("cap") / F.col("weight"), F.col("source").asc_nulls_last())
    filled = F.coalesce(F.sum("cap").over(filling.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0))
    still = F.sum("weight").over(filling.rowsBetween(Window.currentRow, Window.unboundedFollowing))
    levelled = weighted.withColumn("level", (F.sum("source_size").over(everything) - filled) / still)
    # The first source that the amount left for it and all later ones does not fill.
    level = F.max(F.when(F.col("cap") >= F.col("level") * F.col("weight"), F.col("level"))).over(everything)
    return levelled.withColumn("target", F.least(F.col("cap"), F.coalesce(level * F.col("weight"), F.col("cap")))).select(
        *sizes.columns, "target")


def class_quotas(classes: DataFrame) -> DataFrame:
    """How many documents each size class of a group gives: ``quota``.

    ``classes`` has ``group``, ``size_class``, ``class_rows``, ``total`` (of sizes) and ``due``
    (the part of the total to be drawn).  From the largest documents to the smallest, a class
    makes up for what whole documents left over or short before it.  A class's part is rounded
    up or down to whole documents so that smaller ones can make up for it; then to the nearest.
    """
    smaller = Window.partitionBy("group").orderBy("size_class").rowsBetween(Window.unboundedPreceding, -1)
    filled = classes.withColumn("due", F.col("due").cast("double"))
    below = {name: F.coalesce(F.sum(name).over(smaller), F.lit(0)).cast("double").alias(f"{name}_below") for name in ("total", "due")}
    falling = F.sort_array(F.collect_list(F.struct("size_class", "class_rows", "total", "due", "total_below", "due_below")), asc=False)

    def step(state: Column, c: Column) -> Column:
        mean, due = c["total"] / c["class_rows"], state["due"] + c["due"]

        def choice(quota: Column) -> Column:
            quota = F.least(c["class_rows"], F.greatest(F.lit(0), quota)).cast("long")
            left = due - quota * mean
            missed = F.greatest(F.lit(0.0), left - (c["total_below"] - c["due_below"]), -left - c["due_below"])
            return F.struct(missed.alias("missed"), F.abs(left).alias("off"), left.alias("due"), quota.alias("quota"))

        best = F.least(choice(F.floor(due / mean)), choice(F.ceil(due / mean)))
        made = F.struct(c["size_class"].alias("size_class"), c["class_rows"].alias("class_rows"), best["quota"].alias("quota"))
        return F.struct(best["due"].alias("due"), F.concat(state["made"], F.array(made)).alias("made"))

    start = F.struct(F.lit(0.0).alias("due"), F.array().cast("array<struct<size_class:int,class_rows:bigint,quota:bigint>>").alias("made"))
    return filled.select("*", *below.values()).groupBy("group").agg(F.aggregate(falling, start, step)["made"].alias("made")).select("group", F.inline("made"))


def draw_documents(docs: DataFrame) -> DataFrame:
    """``docs`` with ``drawn``: whether a document is in the sample.

    Columns: ``group`` (text), ``size`` (long, over 0), ``chance`` (at most 1) and ``draw``, a
    random long that a document keeps.  From each group, documents are drawn whose sizes
    together come near the sum of size times chance.  Size classes are cut into strata at
    random, so no task sorts a whole group; each stratum gives a fixed number of documents.
    ``docs`` is read several times, so pass a stored table.
    """
    # Decimals add up to the same sum in any order, so a run can be repeated.
    due, chances = F.sum((F.col("size") * F.col("chance")).cast("decimal(38,9)")), F.sum(F.col("chance").cast("decimal(38,15)"))
    classed = docs.withColumn("size_class", F.floor(F.log2("size") * CLASSES_A_DOUBLING).cast("int"))
    quotas = written(class_quotas(classed.groupBy("group", "size_class").agg(
        F.count("*").alias("class_rows"), F.sum("size").alias("total"), due.alias("due"))), "class_quotas")
    stratum = F.pmod(F.xxhash64("draw"), F.ceil(F.col("class_rows") / STRATUM_ROWS))
    cut = classed.join(quotas, ["group", "size_class"]).withColumn("stratum", stratum)

    # A class's quota is dealt to its strata by their rows.
    keys = ["group", "size_class", "stratum"]
    strata = cut.groupBy(*keys, "class_rows", "quota").agg(F.count("*").alias("rows"), chances.cast("double").alias("chances"))
    upto = F.sum("rows").over(Window.partitionBy("group", "size_class").orderBy("stratum"))
    until, since = (F.floor(rows * F.col("quota") / F.col("class_rows") + 0.5) for rows in (upto, upto - F.col("rows")))
    shares = strata.select(*keys, "chances", (until - since).alias("take"))

    chance = F.least(F.lit(1.0), F.try_divide(F.col("chance") * F.col("take"), F.col("chances")))
    uniform = (F.shiftrightunsigned("draw", 11) + 0.5) / float(1 << 53)
    rank = F.try_divide(uniform / (1 - uniform), F.try_divide(chance, 1 - chance))
    order = [(chance < 1).asc_nulls_last(), rank.asc_nulls_last(), "draw", "size"]
    place = F.row_number().over(Window.partitionBy(*keys).orderBy(*order))
    return cut.join(shares, keys).select(*docs.columns, (place <= F.col("take")).alias("drawn"))


def mix_sources(documents: DataFrame, weights: Sequence[float] = (5, 2, 1), most_copies: int = 3, seed: int = 1) -> DataFrame:
    """How many words of each document a mix of all sources takes, repeats counted.

    One row a document: ``doc_id``, ``size`` (words of the text), ``source_size`` (of all its
    source's texts), ``target`` (what the source should give, see ``source_targets``) and
    ``taken``, a whole multiple of ``size``.  Null texts and texts without words have size 0
    and give nothing; a null source is a source of its own.  The draw follows from ``doc_id``,
    text and ``seed`` alone, so reruns agree and repeated rows share it.  Other columns of
    ``documents`` are not read.
    """
    docs = written(documents.select(
        "doc_id", F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast("long").alias("size"),
        F.coalesce(F.concat(F.lit("="), "source"), F.lit("")).alias("group"),
        F.xxhash64(F.lit(seed), "doc_id", "text").alias("draw")), "document_sizes")
    sources = docs.groupBy("group").agg(F.sum("size").alias("source_size")).withColumn(
        "source", F.when(F.col("group") != "", F.substring("group", 2, 1 << 30)))
    copies = F.coalesce(F.try_divide("target", "source_size"), F.lit(0.0))
    targets = written(source_targets(sources, weights, most_copies).select(
        "group", "source_size", "target", F.floor(copies).alias("whole"), (copies - F.floor(copies)).alias("chance")), "source_targets")
    placed = docs.join(targets, "group")
    sized = draw_documents(placed.where("size > 0")).unionByName(placed.where("size = 0").withColumn("drawn", F.lit(False)))
    return sized.select("doc_id", "size", "source_size", "target", (F.col("size") * (F.col("whole") + F.col("drawn").cast("long"))).alias("taken"))
