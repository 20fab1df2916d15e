"""Benchmark text inside training documents, found with a positional inverted index.

The index is a table of segments, each over some whole documents.  For every word, a segment
stores the places where it stands.  A benchmark window is looked up segment by segment: the
places of its rarest word, moved by the word's offset, are the possible starts, and the
other words' places in the same document confirm them, the next rarest first.  With a slack
of some words the same lookup finds windows whose words stand close to their places.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BinaryType, LongType, StructField, StructType

from abodeflow.sources.workspace import written, written_in_small_batches

# ASCII letters in lower case, digits and all bytes of other characters; the rest is a space.
WORD_BYTES = bytes(c + 32 if 65 <= c <= 90 else c if 48 <= c <= 57 or 97 <= c <= 122 or c >= 128 else 32 for c in range(256))

SEGMENT_WORDS = 400_000
WINDOWS_AT_ONCE = 200_000


def words_of(text: str | None) -> list[bytes]:
    return (text or "").encode("utf-8", "surrogatepass").translate(WORD_BYTES).split()


def build_index(docs: DataFrame) -> DataFrame:
    """Stored index segments over ``doc_id`` and ``text``.

    ``rows`` (a hash of id and text), ``doc_ids`` and ``sizes`` (in words) describe a
    segment's documents, laid end to end.  ``terms`` holds the sorted hashes of its words,
    ``ends`` where each word's places end in ``places``.
    """
    numbers = ArrayType(LongType())
    schema = StructType([
        StructField("rows", numbers), StructField("doc_ids", ArrayType(docs.schema["doc_id"].dataType)), StructField("sizes", numbers),
        StructField("terms", BinaryType()), StructField("ends", BinaryType()), StructField("places", BinaryType())])

    def index(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            first, words, sizes = 0, [], []
            for k, text in enumerate(batch.column("text")):
                own = words_of(text.as_py())
                words += own
                sizes.append(len(own))
                if len(words) > SEGMENT_WORDS or k == batch.num_rows - 1:
                    owners = batch.slice(first, len(sizes))
                    columns = [owners.column("row"), owners.column("doc_id"), pa.array(sizes, type=pa.int64())]
                    yield pa.RecordBatch.from_arrays(
                        [pa.ListArray.from_arrays(pa.array([0, len(sizes)], type=pa.int32()), c) for c in columns]
                        + [pa.array([part.tobytes()]) for part in _postings(words)], names=schema.names)
                    first, words, sizes = k + 1, [], []

    return written_in_small_batches(docs.select(F.xxhash64("doc_id", "text").alias("row"), "doc_id", "text").mapInArrow(index, schema), "word_index")


def _postings(words: list[bytes]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    known = {word: k for k, word in enumerate(dict.fromkeys(words))}
    hashes = np.fromiter(map(xxhash.xxh3_64_intdigest, known), dtype=np.uint64, count=len(known))
    order = np.argsort(hashes)
    rank = np.empty_like(order)
    rank[order] = np.arange(len(order))
    own = rank[np.fromiter(map(known.__getitem__, words), dtype=np.int64, count=len(words))]
    placed = (own << 32) | np.arange(len(own))
    placed.sort()
    return hashes[order], np.cumsum(np.bincount(own, minlength=len(known))).astype(np.int32), placed.astype(np.int32)


def benchmark_windows(items: DataFrame, window_words: int) -> DataFrame:
    """``item_id``, ``terms`` (word hashes) and ``window`` (their hash) of each item's windows.

    An item shorter than a window, but not empty, is one window.
    """

    @F.arrow_udf("array<long>")
    def hashes(texts: pa.Array) -> pa.Array:
        signed = [np.array([xxhash.xxh3_64_intdigest(w) for w in words_of(t.as_py())], dtype=np.uint64).view(np.int64) for t in texts]
        return pa.array(signed, type=pa.list_(pa.int64()))

    last = F.greatest(F.lit(0), F.size("all") - window_words)
    return (
        items.select("item_id", hashes("text").alias("all")).where(F.size("all") > 0)
        .select("item_id", "all", F.explode(F.sequence(F.lit(0), last)).alias("at"))
        .select("item_id", F.slice("all", F.col("at") + 1, F.lit(window_words)).alias("terms"))
        .withColumn("window", F.xxhash64("terms"))
    )


def find_matches(places: list[np.ndarray], borders: np.ndarray, slack: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Document, begin and end of all matches, given the sorted places of each window word.

    A window matches at a start if each of its words stands in one document at most ``slack``
    places from where it would follow that start.  The match reaches from the first to the
    last place found.  Document ``d`` has the places from ``borders[d]`` up to ``borders[d + 1]``.
    """
    by_size = sorted(range(len(places)), key=lambda k: len(places[k]))
    rarest = places[by_size[0]]
    doc, starts = np.searchsorted(borders, rarest, side="right") - 1, rarest - by_size[0]
    if slack:
        moved = (starts[:, None] + np.arange(-slack, slack + 1)).ravel()
        doc, starts = np.unique(np.stack([np.repeat(doc, 2 * slack + 1), moved]), axis=1)
    begin, end = np.full(len(starts), borders[-1]), np.zeros(len(starts), dtype=np.int64)
    for k in by_size:
        if not len(starts):
            break
        at = np.searchsorted(places[k], np.maximum(starts + (k - slack), borders[doc]))
        found = np.append(places[k], borders[-1])[at]
        there = (found <= starts + (k + slack)) & (found < borders[doc + 1])
        doc, starts, found = doc[there], starts[there], found[there]
        begin, end = np.minimum(begin[there], found), np.maximum(end[there], found + 1)
    return doc, begin, end


def search_index(index: DataFrame, windows: list[tuple[int, list[int]]], slack: int = 0) -> DataFrame:
    """``row``, ``window``, ``start`` and ``end`` (in words) of all occurrences of windows.

    ``windows`` are pairs of a name and term hashes; they are sent to every task.
    """
    spark = index.sparkSession
    longest = max((len(terms) for _, terms in windows), default=0)
    table = np.zeros((len(windows), longest), dtype=np.int64)
    sizes = np.array([len(terms) for _, terms in windows], dtype=np.int64)
    for k, (_, terms) in enumerate(windows):
        table[k, : len(terms)] = terms
        table[k, len(terms) :] = terms[0]
    sent = spark.sparkContext.broadcast((np.array([name for name, _ in windows], dtype=np.int64), table.view(np.uint64), sizes))

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names, wanted, lengths = sent.value
        for batch in batches:
            for segment in (batch.slice(at, 1).to_pylist()[0] for at in range(batch.num_rows)):
                terms = np.frombuffer(segment["terms"], dtype=np.uint64)
                if not len(terms) or not len(wanted):
                    continue
                ends, places = np.frombuffer(segment["ends"], dtype=np.int32), np.frombuffer(segment["places"], dtype=np.int32)
                found = np.minimum(np.searchsorted(terms, wanted), len(terms) - 1)
                possible = np.flatnonzero((terms[found] == wanted).all(axis=1))
                borders = np.cumsum([0, *segment["sizes"]])
                rows = np.array(segment["rows"], dtype=np.int64)
                for k in possible:
                    lists = [places[ends[t - 1] if t else 0 : ends[t]].astype(np.int64) for t in found[k, : lengths[k]]]
                    doc, begin, end = find_matches(lists, borders, slack)
                    if len(doc):
                        yield pa.RecordBatch.from_arrays(
                            [pa.array(rows[doc]), pa.array(np.full(len(doc), names[k])), pa.array(begin - borders[doc]), pa.array(end - borders[doc])],
                            names=["row", "window", "start", "end"])

    return index.mapInArrow(search, "row long, window long, start long, end long")


def find_contamination(docs: DataFrame, items: DataFrame, window_words: int = 10, slack: int = 0) -> DataFrame:
    """Benchmark text in each row of ``docs`` (``doc_id``, ``text``).

    ``n_words``; ``n_hit``, the words inside any occurrence of a window of ``items``
    (``item_id``, ``text``); ``item_ids``, the ids, as sorted strings, of the items whose
    windows occur.  Null and empty texts have no words and no hits, and empty items match
    nothing.  A repeated row gets the same result as the first; items without an id hit
    words but are not listed.  Other columns are left out.

    Windows go to the tasks in blocks of ``WINDOWS_AT_ONCE``, so a benchmark of any size is
    searched with bounded memory.
    """
    windows = written(benchmark_windows(items, window_words), "windows")
    once = windows.groupBy("window").agg(F.first("terms").alias("terms"))
    index = build_index(docs)
    blocks = max(1, math.ceil(windows.count() / WINDOWS_AT_ONCE))
    found = None
    for block in range(blocks):
        own = [(r["window"], r["terms"]) for r in once.where(F.pmod("window", F.lit(blocks)) == block).collect()]
        part = search_index(index, own, slack)
        found = part if found is None else found.unionByName(part)
    found = written_in_small_batches(found, "places")

    # A document's hit words: each span counts from where the earlier ones have reached.
    ranges = found.select("row", "start", "end").distinct()
    before = F.max("end").over(Window.partitionBy("row").orderBy("start", "end").rowsBetween(Window.unboundedPreceding, -1))
    hits = (
        ranges.withColumn("reached", F.coalesce(before, F.lit(0)))
        .groupBy("row").agg(F.sum(F.greatest(F.lit(0), F.col("end") - F.greatest("start", "reached"))).alias("n_hit"))
    )
    listed = (
        found.select("row", "window").distinct().join(windows.select("window", "item_id").distinct(), "window")
        .groupBy("row").agg(F.sort_array(F.collect_set(F.col("item_id").cast("string"))).alias("item_ids"))
    )
    counts = index.select(F.inline(F.arrays_zip("rows", "doc_ids", "sizes"))).toDF("row", "doc_id", "n_words")
    return counts.join(hits.join(listed, "row"), "row", "left").select(
        "doc_id", "n_words", F.coalesce("n_hit", F.lit(0)).alias("n_hit"), F.coalesce("item_ids", F.array().cast("array<string>")).alias("item_ids"))
