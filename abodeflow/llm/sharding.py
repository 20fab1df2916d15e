"""Even shards that keep linked documents together, by balanced label propagation.

Documents with equal texts are linked.  They start spread over the shards, and each group
takes the label of the shard that holds most of it.  How many groups of each size may do so
is settled for all shards at once, so that full shards trade groups and none exceeds its
quota.  As all documents of a group are linked to each other, nothing moves after that.
Documents without links then fill every shard up to its exact size.
"""

from __future__ import annotations

from collections import Counter
from itertools import groupby

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from abodeflow.llm.numbering import number_rows
from abodeflow.sources.workspace import written


def balance_labels(wishes: list[tuple[int, int, int]], room: dict[int, int]) -> list[tuple[int, int, int, list[tuple[int, int]]]]:
    """Shards for groups, larger ones first, given how many of a size wish for each shard.

    ``wishes``: ``size``, ``wish`` and the number of groups.  ``room``: how many documents
    each shard can take; it is lowered by those placed.  Returns ``size``, ``wish``, ``last``
    and ``parts``: the groups of that size and wish numbered below ``last``, and not below
    that of an earlier entry, put so many documents into each shard.  A group that fits into
    no shard fills the roomiest ones.
    """
    plan, placed = [], Counter()

    def place(size: int, wish: int, groups: int, parts: list[tuple[int, int]]) -> None:
        placed[size, wish] += groups
        for n, shard in parts:
            room[shard] -= n * groups
        plan.append((size, wish, placed[size, wish], parts))

    for size, same in groupby(sorted(wishes, reverse=True), key=lambda w: w[0]):
        others = []
        for _, wish, groups in same:
            if stay := min(groups, room[wish] // size):
                place(size, wish, stay, [(size, wish)])
            others.append((wish, groups - stay))
        for wish, groups in others:
            while groups:
                shard = max(room, key=room.get)
                if fit := min(groups, room[shard] // size):
                    place(size, wish, fit, [(size, shard)])
                    groups -= fit
                    continue
                parts, rest = [], size
                for shard in sorted(room, key=room.get, reverse=True):
                    if n := min(rest, room[shard]):
                        parts.append((n, shard))
                        rest -= n
                place(size, wish, 1, parts)
                groups -= 1
    return plan


def propagate_labels(held: DataFrame, room: dict[int, int]) -> DataFrame:
    """``held``, documents ``n`` of each ``group`` in each ``shard``, with groups moved together.

    ``room``: the most documents that each shard may hold; lowered to what stays free.
    """
    most = F.max_by("shard", F.struct("n", -F.col("shard")))
    groups = written(held.groupBy("group").agg(F.sum("n").alias("size"), most.alias("wish")), "shards")
    wishes = [tuple(r) for r in groups.groupBy("size", "wish").agg(F.count("*")).collect()]
    plan = held.sparkSession.createDataFrame(balance_labels(wishes, room), "size long, wish int, last long, parts array<struct<n: long, shard: int>>")
    plan = plan.groupBy("size", "wish").agg(F.sort_array(F.collect_list(F.struct("last", "parts"))).alias("plan"))
    numbered = number_rows(groups, "number", ["size", "wish"], ["group"]).join(F.broadcast(plan), ["size", "wish"])
    own = F.filter("plan", lambda p: p["last"] > F.col("number"))[0]["parts"]
    return written(numbered.select("group", F.inline(own)).select("group", "shard", "n"), "shards")


def assign_shards(docs: DataFrame, shards: int = 24) -> DataFrame:
    """``doc_id``, ``size``, ``text_crc32``, ``shard`` and ``slot`` for every row of ``docs``.

    The numbers of rows in any two shards differ by at most one.  ``size`` is the text's
    UTF-8 bytes plus eight, ``text_crc32`` its unsigned CRC-32; a null text counts as empty.
    ``slot`` numbers a shard's rows from 0 without gaps.  Equal texts share a shard unless
    none has room for all of them once larger groups are placed.  Repeated rows and ids are placed one by one; other
    columns are left out.
    """
    text = F.coalesce(F.col("text"), F.lit(""))
    rows = written(docs.select(
        "doc_id", (F.octet_length(text) + 8).cast("long").alias("size"), F.crc32(text.cast("binary")).alias("text_crc32"),
        F.xxhash64(text).alias("group"), F.xxhash64("doc_id", text).alias("spread")), "shards")
    key = ["group", "size", "text_crc32"]
    copies = rows.groupBy(*key).agg(F.count("*").alias("copies")).where("copies > 1").select(*key, F.xxhash64(*key).alias("link"))
    total = rows.count()
    room = {shard: total // shards + (shard < total % shards) for shard in range(shards)}

    linked = written(rows.join(copies, key).select("doc_id", "size", "text_crc32", "link", "spread"), "shards")
    dealt = number_rows(linked, "turn", [], ["spread", "doc_id"])
    start = (F.col("turn") % shards).cast("int")
    held = dealt.groupBy(F.col("link").alias("group"), start.alias("shard")).agg(F.count("*").alias("n"))
    held = propagate_labels(held, room)

    # Documents of a group take its places in order.
    upto = Window.partitionBy("group").orderBy("shard")
    places = (
        held.withColumn("upto", F.sum("n").over(upto)).groupBy(F.col("group").alias("link"))
        .agg(F.sort_array(F.collect_list(F.struct("upto", "shard"))).alias("places"))
    )
    numbered = number_rows(linked, "number", ["link"], ["spread", "doc_id"])
    placed = numbered.join(places, "link").select(
        "doc_id", "size", "text_crc32", "spread",
        F.filter("places", lambda p: p["upto"] > F.col("number"))[0]["shard"].alias("shard"))

    # The others fill the shards to their quotas.
    ends, end = [], 0
    for shard, free in room.items():
        end += free
        ends.append(F.struct(F.lit(end).cast("long").alias("upto"), F.lit(shard).alias("shard")))
    alone = written(rows.join(copies, key, "left_anti").select("doc_id", "size", "text_crc32", "spread"), "shards")
    filling = number_rows(alone, "number", [], ["spread", "doc_id"]).select(
        "doc_id", "size", "text_crc32", "spread",
        F.filter(F.array(*ends), lambda p: p["upto"] > F.col("number"))[0]["shard"].alias("shard"))
    everything = written(placed.unionByName(filling), "shards")
    return number_rows(everything, "slot", ["shard"], ["spread", "doc_id"]).select("doc_id", "size", "text_crc32", "shard", "slot")
