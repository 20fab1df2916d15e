"""Near-duplicate documents by 64-bit SimHash fingerprints.

A fingerprint is embedded as the number of set bits in each of its 32 two-bit segments.
The Manhattan distance between two such vectors never exceeds the number of differing
bits, so close fingerprints are close in the grid.  The grid's dimensions are grouped into
axes: two vectors within ``max_bits`` agree fully on all but ``max_bits`` of the axes, so
each pair meets in a cell of at least one projection of the grid.  Inside a cell the
Manhattan distance is tested first and the exact bit distance second.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from abodeflow.llm.components import connected_components
from abodeflow.sources.workspace import written, written_in_small_batches

LOW_BITS = 0x5555555555555555
SEGMENTS = 32
HASH_SEED = 42
CELL_ROWS = 4096
SMALL_CELL = 64


def fingerprint_of(text: str | None, shingle_words: int) -> int:
    """Bit k is set if more than half of the shingles' hashes have it; no words give 0."""
    words = (text or "").encode("utf-8", "surrogatepass").lower().split()
    if not words:
        return 0
    runs = [words[k:] for k in range(shingle_words)]
    shingles = map(b" ".join, zip(*runs, strict=False)) if len(words) >= shingle_words else [b" ".join(words)]
    hashes = np.fromiter((xxhash.xxh64_intdigest(s, HASH_SEED) for s in shingles), dtype="<u8")
    bits = np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
    most = 2 * bits.sum(axis=0, dtype=np.int64) > len(hashes)
    return int(np.packbits(most, bitorder="little").view("<i8")[0])


def simhash(text: Column, shingle_words: int = 3) -> Column:
    """Signed 64-bit fingerprint of a text: A-Z lower-cased, words split at ASCII white
    space, XXH64 of every run of ``shingle_words`` words, repeats included."""

    @F.arrow_udf("long")
    def fingerprints(texts: pa.Array) -> pa.Array:
        return pa.array([fingerprint_of(t.as_py(), shingle_words) for t in texts], type=pa.int64())

    return fingerprints.asNondeterministic()(text)


def manhattan(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Manhattan distance between the segment counts of fingerprints."""
    apart = _counts(a) ^ _counts(b)  # per segment 01 or 11: one apart, 10: two apart
    low = np.uint64(LOW_BITS)
    high = (apart >> np.uint64(1)) & low
    return np.bitwise_count(apart & low) + 2 * np.bitwise_count(high & ~apart)


def _counts(x: np.ndarray) -> np.ndarray:
    low, one = np.uint64(LOW_BITS), np.uint64(1)
    return ((x ^ (x >> one)) & low) | ((x & (x >> one) & low) << one)


def _segment_counts(fingerprint: Column) -> Column:
    """The embedding: in each two-bit segment, the number of its set bits."""
    moved, low = F.shiftrightunsigned(fingerprint, 1), F.lit(LOW_BITS)
    one = fingerprint.bitwiseXOR(moved).bitwiseAND(low)
    two = F.shiftleft(fingerprint.bitwiseAND(moved).bitwiseAND(low), 1)
    return one.bitwiseOR(two)


def _projections(max_bits: int) -> list[int]:
    """Masks over the segments, one for each choice of axes that a close pair may agree on."""
    axes = [sum(3 << (2 * k) for k in range(a, SEGMENTS, 2 * max_bits)) for a in range(2 * max_bits)]
    masks = [sum(kept) for kept in combinations(axes, max_bits)] if max_bits else [(1 << 64) - 1]
    return [m - (1 << 64) if m >> 63 else m for m in masks]


def fingerprint_links(fingerprints: DataFrame, max_bits: int = 3) -> DataFrame:
    """Links ``a``, ``b`` that connect all distinct fingerprints within ``max_bits``.

    ``fingerprints`` has one column, without repeats.  A cell gives a spanning forest of
    its close pairs, never all of them.  Cells of more than ``CELL_ROWS`` are cut into
    parts, and every two parts meet in a task of their own.
    """
    grids = [
        F.struct(F.lit(k).alias("grid"), F.col("counts").bitwiseAND(F.lit(mask)).alias("cell"))
        for k, mask in enumerate(_projections(max_bits))
    ]
    cells = (
        fingerprints.toDF("fingerprint").withColumn("counts", _segment_counts(F.col("fingerprint")))
        .select("fingerprint", F.inline(F.array(*grids)))
    )
    shared = cells.groupBy("grid", "cell").agg(F.count("*").alias("rows")).where("rows > 1")
    parts = F.ceil(F.col("rows") / CELL_ROWS)
    meeting = (
        cells.join(shared, ["grid", "cell"])
        .withColumn("own", F.pmod(F.xxhash64("fingerprint"), parts))
        .withColumn("other", F.explode(F.sequence(F.lit(0).cast("long"), parts - 1)))
        .select("grid", "cell", F.least("own", "other").alias("low"), F.greatest("own", "other").alias("high"), "fingerprint")
    )
    place = ["grid", "cell", "low", "high"]

    def link(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for group, values in _whole_cells(batches):
            a, b = _forest(group, values, max_bits)
            yield pa.RecordBatch.from_arrays([pa.array(a.view(np.int64)), pa.array(b.view(np.int64))], names=["a", "b"])

    return meeting.repartition(*place).sortWithinPartitions(*place).mapInArrow(link, "a long, b long").distinct()


def _whole_cells(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Cell numbers and fingerprints of sorted rows, never ending inside a cell."""
    rest = np.empty((5, 0), dtype=np.int64)
    for batch in batches:
        rows = np.hstack([rest, np.stack([c.to_numpy().astype(np.int64) for c in batch.columns])])
        new = (rows[:4, 1:] != rows[:4, :-1]).any(axis=0)
        last = int(np.flatnonzero(new)[-1]) + 1 if new.any() else 0
        if last:
            yield np.concatenate([[0], np.cumsum(new[: last - 1])]), rows[4, :last].view(np.uint64)
        rest = rows[:, last:]
    if rest.shape[1]:
        yield np.zeros(rest.shape[1], dtype=np.int64), np.ascontiguousarray(rest[4]).view(np.uint64)


def _forest(group: np.ndarray, values: np.ndarray, max_bits: int) -> tuple[np.ndarray, np.ndarray]:
    """Links that connect the close values of each group as all their pairs would."""
    values = np.ascontiguousarray(values)
    def close(x: np.ndarray, y: np.ndarray) -> np.ndarray:
        return (manhattan(x, y) <= max_bits) & (np.bitwise_count(x ^ y) <= max_bits)

    sizes = np.bincount(group)
    found_a, found_b = [values[:0]], [values[:0]]
    small = sizes[group] <= SMALL_CELL
    few, own = values[small], group[small]
    for apart in range(1, SMALL_CELL):
        same = np.flatnonzero(own[apart:] == own[:-apart])
        if not len(same):
            break
        x, y = few[same], few[same + apart]
        near = close(x, y)
        found_a.append(x[near])
        found_b.append(y[near])
    for large in np.flatnonzero(sizes > SMALL_CELL):
        waiting = np.unique(values[group == large])
        while len(waiting):
            reached, waiting = [waiting[0]], waiting[1:]
            while reached and len(waiting):
                here = reached.pop()
                near = close(waiting, here)
                found_a.append(np.full(near.sum(), here))
                found_b.append(waiting[near])
                reached.extend(waiting[near])
                waiting = waiting[~near]
    return np.concatenate(found_a), np.concatenate(found_b)


def near_duplicates(docs: DataFrame, shingle_words: int = 3, max_bits: int = 3) -> DataFrame:
    """``doc_id``, ``fingerprint`` and ``component_id`` for every row of ``docs``.

    Documents are linked when their fingerprints differ in at most ``max_bits`` bits;
    ``component_id`` is the smallest ``doc_id`` that links reach.  Texts without words have
    fingerprint zero and link like any other.  Repeated rows each give a row; a null id
    never names a component unless no other id is there.  Other columns are left out.
    """
    prints = written_in_small_batches(docs.select("doc_id", simhash(F.col("text"), shingle_words).alias("fingerprint")), "fingerprints")
    first = written(prints.groupBy("fingerprint").agg(F.min("doc_id").alias("first_id")), "fingerprints")
    groups = connected_components(fingerprint_links(first.select("fingerprint"), max_bits)).withColumnRenamed("node", "fingerprint")
    linked = first.join(groups, "fingerprint")
    smallest = linked.groupBy("component").agg(F.min("first_id").alias("reached"))
    named = (
        first.join(groups.join(smallest, "component"), "fingerprint", "left")
        .select("fingerprint", F.coalesce("reached", "first_id").alias("component_id"))
    )
    return prints.join(named, "fingerprint").select("doc_id", "fingerprint", "component_id")
