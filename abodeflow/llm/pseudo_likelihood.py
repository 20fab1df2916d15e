"""Document scores from a small masked language model trained on the same collection.

The network sees the words on both sides of a place, never the word itself, and gives every
word class a probability there; a word's count gives its probability within its class.  The
sum of the log-probabilities of a document's own words is its pseudo-likelihood.  Training is
data-parallel: each task improves the current parameters on its own documents, and the
results are averaged.  Texts are read twice: to count words, and to write down the class of
every word, two bytes each.  Training and scoring read the classes.
"""

from __future__ import annotations

import math
import zlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BinaryType, DoubleType, StructField, StructType

from abodeflow.llm.sums import tree_sum
from abodeflow.sources.workspace import written

SIDE = 32
CLASSES = SIDE * SIDE  # the class c is member c % SIDE of group c // SIDE
ENDINGS = 64
COMMON_WORDS = CLASSES - ENDINGS
OUTSIDE = CLASSES  # stands for places before the first and after the last word
OFFSETS = (-3, -2, -1, 1, 2, 3)
WIDTH = 24
BATCH = 512  # places of a training step
SCORED = 4096  # places scored at once
KNOWN_WORDS = 300_000
READ = 8 << 20  # bytes of texts read at once


class Vocabulary:
    """Numbers of words.  ``classes`` has each number's class, ``shares`` its log-probability there.

    A common word is alone in its class.  The others share a class with the words of their
    ending, in proportion to their counts.  Only ``frequent`` ones are listed here; the rest
    are numbered by their ending, from ``len(listed)`` on, and count as seen once until the
    logarithm of their count is added.  So does a word never seen, for which every ending
    keeps one count free.
    """

    def __init__(self, common: list[bytes], frequent: dict[bytes, int], totals: np.ndarray):
        """``totals``: all words of each ending."""
        self.listed = pa.array([*common, *frequent], pa.binary())
        last = np.append(endings(self.listed[len(common) :]), np.arange(ENDINGS))
        counts = np.array([*frequent.values(), *[1] * ENDINGS], dtype=np.float64)
        self.classes = np.concatenate([np.arange(len(common)), COMMON_WORDS + last]).astype(np.uint16)
        self.shares = np.concatenate([np.zeros(len(common)), np.log(counts / (totals[last] + 1))])

    def read(self, text: str | None) -> tuple[bytes, float, list[bytes]]:
        """What ``read_all`` finds in one text."""
        classes, shares, others = self.read_all(pa.array([text], pa.string()))
        return classes[0].as_py(), shares[0].as_py(), others[0].as_py()

    def read_all(self, texts: pa.Array) -> list[pa.Array]:
        """For each text the classes of its words, the sum of their shares, and the words not listed."""
        words, owners = split_words(texts)
        numbers = pc.index_in(words, self.listed)
        new = numbers.is_null()
        others, new = words.filter(new), new.to_numpy(zero_copy_only=False)
        numbers = numbers.fill_null(0).to_numpy(zero_copy_only=False).copy()
        numbers[new] = len(self.listed) + endings(others)
        classes = [None, pa.py_buffer(2 * starts(owners, len(texts))), pa.py_buffer(self.classes[numbers])]
        return [
            pa.Array.from_buffers(pa.binary(), len(texts), classes), pa.array(np.bincount(owners, self.shares[numbers], len(texts)), pa.float64()),
            pa.ListArray.from_arrays(pa.array(starts(owners[new], len(texts))), others)]


def parts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The rows of ``batches``, about ``READ`` bytes at a time: words need several times the room of their texts."""
    for batch in batches:
        rows = max(1, batch.num_rows * READ // max(1, batch.nbytes))
        for start in range(0, batch.num_rows, rows):
            yield batch.slice(start, rows)


def split_words(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """All words of ``texts``, and for each the number of its text."""
    lists = pc.ascii_split_whitespace(pc.ascii_lower(texts))
    words, owners = lists.flatten().cast(pa.binary()), pc.list_parent_indices(lists)
    filled = pc.greater(pc.binary_length(words), 0)
    return words.filter(filled), owners.filter(filled).to_numpy(zero_copy_only=False)


def starts(owners: np.ndarray, texts: int) -> np.ndarray:
    """Where the words of each text start, and the end of the last."""
    return np.append(0, np.cumsum(np.bincount(owners, minlength=texts))).astype(np.int32)


def endings(words: pa.Array) -> np.ndarray:
    last = pc.binary_slice(words, -3).dictionary_encode()
    return np.array([zlib.crc32(end) % ENDINGS for end in last.dictionary.to_pylist()], dtype=np.int64)[last.indices.to_numpy()]


@dataclass
class Network:
    """``inputs[k]`` embeds the class at ``OFFSETS[k]``; tanh of their sum, and a constant one,
    are read out in two steps: ``outputs[0]`` chooses a group of classes, ``outputs[1 + g]`` a
    member of group ``g``.  So a place needs the scores of two short lists, not of all classes."""

    inputs: np.ndarray
    outputs: np.ndarray

    @staticmethod
    def start(seed: int = 1) -> Network:
        draw = np.random.default_rng(seed).normal
        outputs = draw(0, 0.1, (1 + SIDE, WIDTH + 1, SIDE)).astype(np.float32)
        outputs[:, -1] = 0
        return Network(draw(0, 0.1, (len(OFFSETS), CLASSES + 1, WIDTH)).astype(np.float32), outputs)

    def flat(self) -> np.ndarray:
        return np.concatenate([self.inputs.ravel(), self.outputs.ravel()])

    @staticmethod
    def of(flat: np.ndarray) -> Network:
        end = len(OFFSETS) * (CLASSES + 1) * WIDTH
        return Network(flat[:end].reshape(len(OFFSETS), CLASSES + 1, WIDTH).copy(), flat[end:].reshape(1 + SIDE, WIDTH + 1, SIDE).copy())

    def _hidden(self, rows: np.ndarray) -> np.ndarray:
        """``rows`` of the joined input tables, see ``input_rows``."""
        inputs, hidden = self.inputs.reshape(-1, WIDTH), np.ones((rows.shape[1], WIDTH + 1), dtype=np.float32)
        total = inputs.take(rows[0], axis=0)
        for own in rows[1:]:
            total += inputs.take(own, axis=0)
        hidden[:, :-1] = np.tanh(total, out=total)
        return hidden

    def _choices(self, hidden: np.ndarray, words: np.ndarray) -> tuple[np.ndarray, list[tuple[int, slice]]]:
        """Probabilities of all groups and of all members of each word's group, one column a
        place, and the places of each group.  ``words`` must be sorted."""
        ends = np.searchsorted(words, np.arange(SIDE + 1) * SIDE).tolist()
        spans = [(1 + g, slice(ends[g], ends[g + 1])) for g in range(SIDE) if ends[g] < ends[g + 1]]
        members, chances = np.empty((len(words), SIDE), dtype=np.float32), np.empty((2, SIDE, len(words)), dtype=np.float32)
        for table, span in spans:
            np.dot(hidden[span], self.outputs[table], out=members[span])
        chances[0], chances[1] = (hidden @ self.outputs[0]).T, members.T
        return softmax(chances), spans

    def log_probabilities(self, around: np.ndarray, words: np.ndarray) -> np.ndarray:
        """Of each word, given the words around it."""
        order = sorting(words)
        words = words[order]
        chances, _ = self._choices(self._hidden(input_rows(around[:, order])), words)
        places, found = np.arange(len(words)), np.empty(len(words), dtype=np.float32)
        found[order] = np.log(chances[0, words // SIDE, places]) + np.log(chances[1, words % SIDE, places])
        return found

    def learn(self, around: np.ndarray, words: np.ndarray, squares: Network, rate: float) -> None:
        """One step of gradient descent with per-parameter rates (``squares`` sums them)."""
        order, places = sorting(words), np.arange(len(words))
        rows, words = input_rows(around[:, order]), words[order]
        hidden = self._hidden(rows)
        chances, spans = self._choices(hidden, words)
        chances[0, words // SIDE, places] -= 1
        chances[1, words % SIDE, places] -= 1
        chances /= len(words)
        groups, members = chances[0].T, np.ascontiguousarray(chances[1].T)
        back, slope = np.empty_like(hidden), np.zeros_like(self.outputs)
        np.dot(hidden.T, groups, out=slope[0])
        for table, span in spans:
            np.dot(members[span], self.outputs[table].T, out=back[span])
            np.dot(hidden[span].T, members[span], out=slope[table])
        back += groups @ self.outputs[0].T
        descend(self.outputs, squares.outputs, slope, rate)
        back *= 1 - hidden * hidden
        used, slope = sum_rows(rows, back[:, :-1])
        values, total = (table.reshape(-1, WIDTH) for table in (self.inputs, squares.inputs))
        own, sums = values.take(used, axis=0), total.take(used, axis=0)
        descend(own, sums, slope, rate)
        values[used], total[used] = own, sums


def sorting(words: np.ndarray) -> np.ndarray:
    return np.argsort(words.astype(np.uint16), kind="stable")  # two bytes are sorted in linear time


def input_rows(around: np.ndarray) -> np.ndarray:
    """Where the words at each offset stand when the input tables are joined end to end."""
    return around + np.arange(len(OFFSETS))[:, None] * (CLASSES + 1)


def sum_rows(rows: np.ndarray, slopes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The different ``rows``, and for each the sum of the ``slopes`` of the places that use it.

    One use of each row is copied, only the others are added: two columns at a time, as one
    complex number.
    """
    places, uses = rows.shape[1], np.arange(rows.size)
    rows, pairs = rows.ravel(), np.ascontiguousarray(slopes).view(np.complex64)
    copied = np.full(len(OFFSETS) * (CLASSES + 1), -1)
    copied[rows] = uses
    used = np.flatnonzero(copied >= 0)
    sums = pairs.take(copied[used] % places, axis=0)
    others = np.flatnonzero(copied[rows] != uses)
    copied[used] = np.arange(len(used)) * pairs.shape[1]
    cells = copied[rows[others]][:, None] + np.arange(pairs.shape[1])
    np.add.at(sums.reshape(-1), cells.ravel(), pairs.take(others % places, axis=0).ravel())
    return used, sums.view(np.float32)


def softmax(scores: np.ndarray) -> np.ndarray:
    """Probabilities in each column, in place.  None is zero, so that all have a logarithm."""
    scores -= scores.max(axis=-2, keepdims=True)
    np.exp(np.maximum(scores, -30, out=scores), out=scores)
    scores /= scores.sum(axis=-2, keepdims=True)
    return scores


def descend(values: np.ndarray, squares: np.ndarray, slope: np.ndarray, rate: float) -> None:
    """Moves ``values`` against their ``slope``, in place."""
    squares += slope * slope
    size = squares + 1e-8
    slope *= rate
    slope /= np.sqrt(size, out=size)
    values -= slope


def lay_out(texts: list[bytes]) -> np.ndarray:
    """The classes of texts end to end, with places outside before, between and after them."""
    gap = np.full(max(OFFSETS), OUTSIDE, dtype=np.uint16).tobytes()
    return np.frombuffer(gap + gap.join(texts) + gap, dtype=np.uint16)


def windows(laid: np.ndarray, places: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray]:
    """Words around each word of ``laid`` (one row an offset) and the words themselves, at
    ``places`` or everywhere."""
    places = np.arange(len(laid)) if places is None else places
    places = places[laid[places] != OUTSIDE]
    return np.stack([laid[places + k] for k in OFFSETS]).astype(np.int64), laid[places].astype(np.int64)


def count_words(docs: DataFrame) -> DataFrame:
    """``word`` and ``n``, how often it stands in all documents, as a stored table."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in parts(batches):
            words, _ = split_words(batch.column(0))
            yield pa.RecordBatch.from_arrays(words.value_counts().flatten(), names=["word", "n"])

    counts = docs.select("text").mapInArrow(count, "word binary, n long").groupBy("word").agg(F.sum("n").alias("n"))
    return written(counts, "word_counts")


def list_words(words: DataFrame) -> Vocabulary:
    """The most frequent words of ``words``, ties in byte order, have classes of their own.  Of
    the others, as many as fit into ``KNOWN_WORDS`` are listed, words of one count together."""
    common = [bytes(r["word"]) for r in words.orderBy(F.desc("n"), "word").limit(COMMON_WORDS).collect()]
    listed, least = 0, None
    for n, size in sorted(((r["n"], r["size"]) for r in words.groupBy("n").agg(F.count("*").alias("size")).collect()), reverse=True):
        listed += size
        if listed > KNOWN_WORDS:
            break
        least = n
    known = {bytes(r["word"]): r["n"] for r in words.where(F.col("n") >= least).collect()} if least else {}
    totals = np.zeros(ENDINGS)
    last = F.crc32(F.substring("word", -3, 3)) % ENDINGS
    for r in words.where(~F.col("word").isin(common)).groupBy(last.alias("ending")).agg(F.sum("n").alias("n")).collect():
        totals[r["ending"]] = r["n"]
    own = set(common)
    return Vocabulary(common, {word: n for word, n in known.items() if word not in own}, totals)


def read_words(docs: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """A stored table of ``doc_id`` with what ``Vocabulary.read_all`` finds in each text: ``classes``,
    ``share`` and ``others``.  ``row`` tells repeated rows apart."""
    sent = docs.sparkSession.sparkContext.broadcast(vocabulary)
    kind = docs.select("doc_id").schema

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in parts(batches):
            yield pa.RecordBatch.from_arrays([batch.column(0), *sent.value.read_all(batch.column(1))], names=["doc_id", "classes", "share", "others"])

    schema = StructType([*kind, StructField("classes", BinaryType()), StructField("share", DoubleType()), StructField("others", ArrayType(BinaryType()))])
    return written(docs.select("doc_id", "text").mapInArrow(read, schema).withColumn("row", F.monotonically_increasing_id()), "word_classes")


def class_shares(read: DataFrame, words: DataFrame) -> DataFrame:
    """``row`` and ``share``: the log-probability of each text's words within their classes."""
    counted = (
        read.select("row", F.explode("others").alias("word")).join(words.where("n > 1"), "word")
        .groupBy("row").agg(F.sum(F.log("n")).alias("counted"))
    )
    return read.select("row", "share").join(counted, "row", "left").select("row", (F.col("share") + F.coalesce("counted", F.lit(0.0))).alias("share"))


def step_places(places: int, turn: int, rounds: int) -> Iterator[np.ndarray]:
    """The places of each training step of round ``turn``, spread over all texts.  Every place
    is in one step of one round."""
    steps = math.ceil(places / BATCH)
    for step in range(turn, steps, rounds):
        yield np.arange(step, places, steps)


def train(docs: DataFrame, rounds: int = 2, rate: float = 0.1) -> Network:
    """A network trained once on every place of the documents; ``docs`` has their ``classes``.

    In each round all tasks start from the same parameters.  Their results are weighted by
    the number of places and summed on the executors.
    """
    spark, docs = docs.sparkSession, docs.select("classes")
    flat = Network.start().flat()
    tasks = docs.select(F.spark_partition_id().alias("task")).distinct().count()
    for turn in range(rounds):
        current = spark.sparkContext.broadcast(flat)

        def improve(batches: Iterator[pa.RecordBatch], turn: int = turn, current=current) -> np.ndarray:
            """The task's parameters times its places, and the number of these."""
            network, squares, places = Network.of(current.value), Network.of(np.zeros_like(current.value)), 0
            for batch in batches:
                laid = lay_out(batch.column(0).to_pylist())
                for step in step_places(len(laid), turn, rounds):
                    around, words = windows(laid, step)
                    if len(words):
                        network.learn(around, words, squares, rate)
                        places += len(words)
            return np.append(network.flat().astype(np.float64) * places, places)

        total = tree_sum(docs, improve, [math.ceil(math.sqrt(tasks)), 1])
        if total is not None and total[-1]:
            flat = (total[:-1] / total[-1]).astype(np.float32)
    return Network.of(flat)


def pseudo_likelihood(classes: Column, network: Network) -> Column:
    """Struct ``n_words`` and ``log_likelihood`` for the classes of texts."""

    @F.arrow_udf("n_words long, log_likelihood double")
    def score(texts: pa.Array) -> pa.Array:
        texts = texts.to_pylist()
        laid, sizes = lay_out(texts), np.array([len(text) // 2 for text in texts], dtype=np.int64)
        found = [network.log_probabilities(*windows(laid, np.arange(k, min(k + SCORED, len(laid))))) for k in range(0, len(laid), SCORED)]
        ends = np.cumsum(sizes)
        values = np.concatenate(found)
        sums = [float(values[end - size : end].sum(dtype=np.float64)) for end, size in zip(ends, sizes, strict=True)]
        return pa.StructArray.from_arrays([pa.array(sizes), pa.array(sums, type=pa.float64())], names=["n_words", "log_likelihood"])

    return score.asNondeterministic()(classes)


def score_documents(docs: DataFrame, rounds: int = 2) -> DataFrame:
    """``doc_id``, ``n_words``, ``log_likelihood`` and ``per_word`` for every row of ``docs``.

    Words are split at ASCII white space and compared without the case of A-Z.  The model
    is trained on ``docs`` itself, by every task on its own rows, so scores differ slightly when
    the table is cut into other partitions.  Texts without words have a sum of 0 and a null
    mean.  Repeated rows score alike; other columns are left out.  A text of any length is
    trained on and scored in steps of a fixed number of places.
    """
    words = count_words(docs)
    read = read_words(docs, list_words(words))
    scored = read.select("row", "doc_id", pseudo_likelihood(F.col("classes"), train(read, rounds)).alias("s")).join(class_shares(read, words), "row")
    total = F.col("s.log_likelihood") + F.col("share")
    return scored.select("doc_id", "s.n_words", total.alias("log_likelihood"), F.when(F.col("s.n_words") > 0, total / F.col("s.n_words")).alias("per_word"))
