"""Removal of long strings that a collection holds more than once, by suffix arrays.

A string of ``min_bytes`` that occurs twice has the same *anchor* in both places: the gram
with the smallest hash in it.  Only strings whose anchor occurs more than once can repeat,
and all occurrences of a string meet in the shard of their anchor.

1. ``anchors``: the anchors of every text, with the strings that have them.
2. ``segments``: for each place of a repeated anchor, the text of the strings that have it.
   Equal segments are sent once per task.
3. ``shard_repeats``: a suffix array over each shard's different segments; where its common
   prefixes reach ``min_bytes``, the string repeats.
4. ``merge_shards``: an anchor with very many segments is spread over several shards; the
   strings that were single in their shard are looked up among those of the others by
   binary search.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from abodeflow.llm.suffix_arrays import common_prefixes, longest_repeats, pack_bytes, suffix_array
from abodeflow.sources.workspace import written, written_in_small_batches

GRAM_BYTES = 32
PIECE_BYTES = 100_000
SHARD_BYTES = 600_000
SHARD_SEGMENTS = 1000
SENT_SEGMENTS = 200_000
MULTIPLIER = 0x9E3779B97F4A7C15
# A string that shards compare: its hash, its segment and start in it, and whether its shard has it once.
STRING = np.dtype([("key", "<u8"), ("segment", "V16"), ("at", "<i4"), ("single", "?")])
REPEATS = "segment binary, first long, last long, anchor long, range long, strings binary"


def string_hashes(data: np.ndarray, length: int) -> np.ndarray:
    """A 64-bit hash of the ``length`` bytes from each position on (those past the end of
    ``data`` count as zero)."""
    power = np.array([pow(MULTIPLIER, 1 << k, 1 << 64) for k in range(length.bit_length())], dtype=np.uint64)
    total, done = np.zeros(len(data), dtype=np.uint64), 0
    block = data.astype(np.uint64) + np.uint64(1)
    for k in range(length.bit_length()):
        size = 1 << k
        if length & size:
            total = total * power[k] + _ahead(block, done)
            done += size
        block = block * power[k] + _ahead(block, size)
    total ^= total >> np.uint64(31)
    total *= np.uint64(0xBF58476D1CE4E5B9)
    return total ^ (total >> np.uint64(29))


def _ahead(values: np.ndarray, by: int) -> np.ndarray:
    """``values`` moved ``by`` places towards the start, zeros at the end."""
    moved = np.zeros_like(values)
    if by < len(values):
        moved[: len(values) - by] = values[by:]
    return moved


def _sliding(pick: np.ufunc, values: np.ndarray, width: int) -> np.ndarray:
    """``pick`` over the ``width`` values from each position on, by doubling."""
    span = 1
    while span * 2 <= width:
        values = pick(values[:-span], values[span:])
        span *= 2
    return pick(values[: len(values) - (width - span)], values[width - span :]) if width > span else values


def anchor_runs(data: np.ndarray, left: np.ndarray, min_bytes: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Runs of neighbouring strings of ``min_bytes`` with one anchor: the anchor's hash, the
    start of the first string and the start of the last.

    The anchor of a string is its gram with the smallest hash, the first of equal ones.
    """
    width = min_bytes - GRAM_BYTES + 1
    hashes = string_hashes(data, GRAM_BYTES)
    order = (hashes & np.uint64(0xFFFFFFFF00000000)) | np.arange(len(data), dtype=np.uint64)
    anchor = (_sliding(np.minimum, order, width) & np.uint64(0xFFFFFFFF)).astype(np.int64)
    whole = np.flatnonzero(left[: len(anchor)] >= min_bytes)
    own = anchor[whole]
    new = np.diff(own, prepend=-1) != 0
    first = np.flatnonzero(new)
    last = np.append(first[1:], len(own)) - 1
    return hashes[own[first]].view(np.int64), whole[first], whole[last]


def _pieces(texts: list[bytes], overlap: int) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]]:
    """Short texts together and long ones in overlapping pieces: bytes, how many are left in
    the piece at each, the number of the text and the position in it."""
    group: list[tuple[int, int, bytes]] = []
    size = 0
    for k, text in enumerate(texts):
        for start in range(0, len(text) - overlap, PIECE_BYTES):
            group.append((k, start, text[start : start + PIECE_BYTES + overlap]))
            size += len(group[-1][2])
            if size > PIECE_BYTES:
                yield _laid_out(group)
                group, size = [], 0
    if group:
        yield _laid_out(group)


def _laid_out(group: list[tuple[int, int, bytes]]) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    numbers, starts, parts = zip(*group, strict=True)
    sizes = np.array([len(part) for part in parts])
    ends = np.cumsum(sizes)
    at = np.arange(ends[-1])
    data = np.frombuffer(b"".join(parts), dtype=np.uint8)
    return data, np.repeat(ends, sizes) - at, np.repeat(numbers, sizes), at - np.repeat(ends - sizes - np.array(starts), sizes)


def anchors(texts: DataFrame, min_bytes: int) -> DataFrame:
    """Stored ``anchor`` of each run of strings in each text, with the ``start`` of the first
    string and the ``size`` of the whole run in bytes."""

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for data, left, number, start in _pieces([t.as_py() for t in batch.column("data")], min_bytes - 1):
                hashes, first, last = anchor_runs(data, left, min_bytes)
                own = pa.array(number[first])
                yield pa.RecordBatch.from_arrays(
                    [pa.array(hashes), batch.column("text_id").take(own), pa.array(start[first]),
                     pa.array((last - first + min_bytes).astype(np.int32))],
                    names=["anchor", "text_id", "start", "size"])

    return written_in_small_batches(texts.select("text_id", "data").mapInArrow(find, "anchor long, text_id long, start long, size int"), "anchors")


def segments(texts: DataFrame, places: DataFrame) -> DataFrame:
    """Stored segments, the text of runs with a repeated anchor, one row for each place.

    ``segment`` identifies equal segments and ``size`` is their length; ``data`` is null
    where the task has sent an equal one before.
    """
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sent: set[bytes] = set()
        for batch in batches:
            rows = []
            for text_id, data, found in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                for place in found:
                    start = place["start"]
                    piece = data[start : start + place["size"]]
                    name = xxhash.xxh3_128_digest(piece, place["anchor"] & 0xFFFFFFFFFFFFFFFF)
                    rows.append((place["anchor"], name, text_id, start, len(piece), None if name in sent else piece))
                    sent.add(name)
                if len(sent) > SENT_SEGMENTS:
                    sent.clear()
            yield pa.RecordBatch.from_arrays(
                [pa.array(column, type=kind) for column, kind in zip(zip(*rows, strict=True), SEGMENT_TYPES, strict=True)] if rows
                else [pa.array([], type=kind) for kind in SEGMENT_TYPES], names=["anchor", "segment", "text_id", "start", "size", "data"])

    return written_in_small_batches(
        texts.join(places, ["text_id", "row"]).select("text_id", "data", "places")
        .mapInArrow(cut, "anchor long, segment binary, text_id long, start long, size long, data binary"), "segments")


SEGMENT_TYPES = [pa.int64(), pa.binary(), pa.int64(), pa.int64(), pa.int64(), pa.binary()]


def shard_repeats(shards: DataFrame, min_bytes: int) -> DataFrame:
    """Strings that repeat within a shard, from ``anchor``, ``part``, ``parts``, ``segment``
    and ``data``.

    Rows ``segment``, ``first``, ``last``: every string of ``min_bytes`` that starts from
    ``first`` to ``last`` in the segment repeats.  Further rows are for anchors of several
    parts: the different ``strings`` of the shard, cut into as many ranges of their hashes
    as there are parts.
    """

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for places, names, texts in _shards(batches):
            sizes = np.array([len(t) for t in texts])
            ends = np.cumsum(sizes)
            data = np.frombuffer(b"".join(texts), dtype=np.uint8)
            left = np.repeat(ends, sizes) - np.arange(len(data))
            keys = pack_bytes(data, left)
            order = suffix_array(keys, left, 7)
            shared = common_prefixes(order, keys, left, 7)
            repeated = longest_repeats(order, shared) >= min_bytes
            own = np.repeat(np.arange(len(sizes)), sizes)
            begins = np.flatnonzero(repeated & ~(np.roll(repeated, 1) & (np.roll(own, 1) == own)))
            stops = np.flatnonzero(repeated & ~(np.roll(repeated, -1) & (np.roll(own, -1) == own)))
            starts = ends - sizes
            segment = pa.array(names, type=pa.binary()).take(pa.array(own[begins]))
            yield _rows(segment=segment, first=begins - starts[own[begins]], last=stops - starts[own[begins]])

            anchor, parts = np.array(places, dtype=np.int64).T
            if (parts > 1).any():
                # The first of each run of equal strings stands for all of them.
                heads = order[(shared[order] < min_bytes) & (left[order] >= min_bytes)]
                heads = heads[parts[own[heads]] > 1]
                strings = np.empty(len(heads), dtype=STRING)
                strings["key"] = string_hashes(data, min_bytes)[heads]
                strings["segment"] = np.frombuffer(b"".join(names), dtype="V16")[own[heads]]
                strings["at"] = heads - starts[own[heads]]
                strings["single"] = ~repeated[heads]
                range_ = (strings["key"] % parts[own[heads]].astype(np.uint64)).astype(np.int64)
                by = np.lexsort((range_, anchor[own[heads]]))
                strings, range_, anchors_ = strings[by], range_[by], anchor[own[heads]][by]
                cuts = np.flatnonzero((np.diff(range_, prepend=-1) != 0) | (np.diff(anchors_, prepend=anchors_[:1]) != 0))
                yield _rows(anchor=anchors_[cuts], range=range_[cuts], strings=[part.tobytes() for part in np.split(strings, cuts[1:])])

    return shards.mapInArrow(search, REPEATS)


def _rows(**columns: object) -> pa.RecordBatch:
    """Rows of ``REPEATS`` with the given columns; the others are null."""
    size = len(next(iter(columns.values())))
    kinds = {"segment": pa.binary(), "first": pa.int64(), "last": pa.int64(), "anchor": pa.int64(), "range": pa.int64(), "strings": pa.binary()}
    return pa.RecordBatch.from_arrays(
        [pa.array(columns[name], type=kind) if name in columns else pa.nulls(size, kind) for name, kind in kinds.items()], names=list(kinds))


def _shards(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[list[tuple[int, int]], list[bytes], list[bytes]]]:
    """Different segments of sorted rows in shards of about ``SHARD_BYTES``, never ending
    between segments of the same anchor and part: anchors with their number of parts, names
    and texts."""
    places: list[tuple[int, int]] = []
    known: dict[bytes, bytes] = {}
    size, place = 0, None
    for batch in batches:
        for anchor, part, parts, name, data in zip(*(c.to_pylist() for c in batch.columns), strict=True):
            if (anchor, part) != place and size > SHARD_BYTES:
                yield places, [*known], [*known.values()]
                places, known, size = [], {}, 0
            place = anchor, part
            if name not in known:
                known[name] = data
                places.append((anchor, parts))
                size += len(data)
    if known:
        yield places, [*known], [*known.values()]


def merge_shards(strings: DataFrame) -> DataFrame:
    """Of the strings that are single in their shard, those that another shard has.

    Each range of hashes brings together the sorted strings of all shards of an anchor; a
    binary search for each hash then gives the number of shards that have it.
    """

    def merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        place, held = None, []
        for batch in batches:
            for anchor, range_, part in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                if (anchor, range_) != place and held:
                    yield _found_elsewhere(held)
                    held = []
                place = anchor, range_
                held.append(np.frombuffer(part, dtype=STRING))
        if held:
            yield _found_elsewhere(held)

    return (
        strings.select("anchor", "range", "strings").repartition("anchor", "range").sortWithinPartitions("anchor", "range")
        .mapInArrow(merge, REPEATS)
    )


def _found_elsewhere(parts: list[np.ndarray]) -> pa.RecordBatch:
    strings = np.concatenate(parts)
    keys = np.sort(strings["key"])
    shards = np.searchsorted(keys, strings["key"], side="right") - np.searchsorted(keys, strings["key"], side="left")
    found = strings[(shards > 1) & strings["single"]]
    return _rows(segment=[name.tobytes() for name in found["segment"]], first=found["at"].astype(np.int64), last=found["at"].astype(np.int64))


def repeated_spans(texts: DataFrame, min_bytes: int) -> DataFrame:
    """``text_id`` and ``spans`` (``start``, ``end``, not joined) of every text with a string
    of ``min_bytes`` that also starts elsewhere in the collection.

    ``texts``: ``text_id`` and ``check`` are two hashes of the text and ``row`` one of id and
    text; ``data`` is its bytes and ``size`` their number.
    """
    # Equal texts are searched once; each repeats as a whole.  If one ``text_id`` stands for
    # different texts, they can't be told apart later and are left whole.
    same = F.struct("check", "size")
    once = written(
        texts.groupBy("text_id").agg(
            F.min("row").alias("row"), F.count("*").alias("copies"), F.min("size").alias("size"), (F.min(same) == F.max(same)).alias("equal"))
        .where((F.col("size") >= min_bytes) & F.col("equal")), "texts")
    found = anchors(texts, min_bytes)
    repeated = found.groupBy("anchor").agg(F.count("*").alias("places")).where("places > 1")
    places = (
        found.join(repeated, "anchor", "left_semi").groupBy("text_id").agg(F.collect_set(F.struct("start", "size", "anchor")).alias("places"))
        .join(once.select("text_id", "row"), "text_id")
    )
    cut = segments(texts, places)

    # An anchor whose segments are all equal leaves nothing to compare: no string stands
    # twice in one segment.
    different = cut.where("data is not null")
    kinds = (
        different.groupBy("anchor").agg(F.count("*").alias("kinds"), F.min("segment").alias("low"), F.max("segment").alias("high"))
        .where("low <> high").select("anchor", F.ceil(F.col("kinds") / SHARD_SEGMENTS).alias("parts"))
    )
    shards = (
        different.join(kinds, "anchor")
        .select("anchor", F.pmod(F.xxhash64("segment"), "parts").alias("part"), "parts", "segment", "data")
        .repartition("anchor", "part").sortWithinPartitions("anchor", "part")
    )
    inside = written_in_small_batches(shard_repeats(shards, min_bytes), "repeats")
    between = merge_shards(inside.where("strings is not null"))
    ranges = inside.where("segment is not null").unionByName(between).select("segment", "first", F.col("last") + min_bytes)

    # A segment found in two places repeats as a whole.
    place = F.xxhash64("text_id", "start")
    twice = (
        cut.groupBy("segment", "size").agg(F.min(place).alias("low"), F.max(place).alias("high")).where("low <> high")
        .select("segment", F.lit(0), "size")
    )
    spans = cut.select("segment", "text_id", F.col("start").alias("at")).join(ranges.union(twice).toDF("segment", "first", "last"), "segment")
    copies = once.where("copies > 1").select("text_id", F.lit(0).cast("long"), "size")
    return (
        spans.select("text_id", F.col("at") + F.col("first"), F.col("at") + F.col("last")).union(copies).toDF("text_id", "start", "end")
        .groupBy("text_id").agg(F.collect_set(F.struct("start", "end")).alias("spans"))
    )


def without_spans(data: Column, spans: Column) -> Column:
    """Struct ``kept``, ``n_removed`` and ``n_spans``: bytes outside all spans, the number of
    bytes inside, and the number of runs these form.  Null spans remove nothing.

    Rows go to Python a hundred at a time, so that few texts are in memory at once."""

    @F.udf(returnType="kept binary, n_removed long, n_spans long", useArrow=False)
    def cut(text: bytes, removed: list[tuple[int, int]] | None) -> tuple[bytes, int, int]:
        kept, at, runs = [], 0, 0
        for start, end in sorted(removed or ()):
            if start > at or not runs:
                kept.append(text[at:start])
                runs += 1
            at = max(at, end)
        kept.append(text[at:])
        joined = b"".join(kept)
        return joined, len(text) - len(joined), runs

    return cut.asNondeterministic()(data, spans)


def text_hash(text: Column) -> Column:
    return F.xxhash64(text)


def remove_repeats(docs: DataFrame, min_bytes: int = 200) -> DataFrame:
    """``docs`` with ``kept``, ``n_bytes``, ``n_removed`` and ``n_spans`` for the UTF-8 bytes
    of ``text``.

    Every byte covered by a string of ``min_bytes`` bytes that also starts anywhere else in
    the collection is removed, in all its places.  Strings are judged on the input and never
    cross documents.  Should two different texts have the same 64-bit hash, which about one
    pair in 10^19 has, both stay whole.  ``kept`` is binary, as a cut may split a character.  Null texts count
    as empty; a repeated row is a document of its own, so its text repeats.  Other columns
    stay as they are; those named like the new ones are replaced.
    """
    text = F.coalesce(F.col("text"), F.lit(""))
    text_id = text_hash(text).alias("text_id")
    texts = docs.select(
        text_id, F.xxhash64(F.lit(1), text).alias("check"), F.xxhash64("doc_id", text).alias("row"), text.cast("binary").alias("data"), F.octet_length(text).cast("long").alias("size"))
    spans = repeated_spans(texts, min_bytes)
    own = F.struct(*docs.columns).alias("_row")
    joined = docs.select(own, text_id).join(spans, "text_id", "left")
    cut = joined.select("_row", without_spans(F.coalesce("_row.text", F.lit("")).cast("binary"), F.col("spans")).alias("_cut"))
    new = ["kept", "n_bytes", "n_removed", "n_spans"]
    return cut.select(
        *[F.col("_row")[c].alias(c) for c in docs.columns if c not in new],
        "_cut.kept", F.octet_length(F.coalesce("_row.text", F.lit(""))).cast("long").alias("n_bytes"), "_cut.n_removed", "_cut.n_spans")
