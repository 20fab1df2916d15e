"""Token counts under a unigram tokenizer, without writing out the tokens.

Pre-tokens are put into a trie.  The best segmentation of a prefix does not depend on what
follows, so its forward score is worked out once for all pre-tokens that share it, and the
count at a pre-token's last node is its number of tokens.  All nodes of one depth are worked
out together.  Texts are cut at spaces first, and
each distinct piece is split into pre-tokens once.  Token probabilities are learned
from the same texts by expectation maximisation: distinct pre-tokens are counted once, then
segmented in the trie with the current probabilities, which gives the next ones.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from functools import cache

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from abodeflow.llm.byte_bpe import SPLIT_PATTERN
from abodeflow.llm.sums import tree_sum
from abodeflow.sources.workspace import written

TRIE_NODES = 2_000_000  # at most, for the pre-tokens that are segmented at once
LONG = 100  # bytes; a trie of longer pre-tokens would have many levels of few nodes
KNOWN_PRE_TOKENS = 300_000  # counted at once in a task
KNOWN_PIECES = 600_000  # distinct ones of the texts that are counted at once
ROOT = 0

# A space before white space or the end belongs to the white space around it.
find_loose_space = regex.compile(r" (?!\S)").search
cut_before_signs = regex.compile(r" (?=\S)").split


def cut_at_spaces(text: str) -> list[str]:
    """Pieces between the spaces that something other than white space follows.

    ``SPLIT_PATTERN`` starts a new pre-token at each of these spaces, whatever stands around
    it.  So the first piece, and each other one with its space before it, split alone as they
    do in the text."""
    return cut_before_signs(text) if find_loose_space(text) else text.split(" ")


def one_word(before: str, piece: str) -> list[str] | None:
    """The only pre-token of a space and plain letters, which need no pattern; else None."""
    return [before + piece] if before and piece.isascii() and piece.isalpha() else None


def cutter(pattern: str) -> Callable[[str], list[str]]:
    """Cuts texts where ``pattern`` is known to start anew; for an unknown pattern, nowhere."""
    return cut_at_spaces if pattern == SPLIT_PATTERN else lambda text: [text]


class Numbers(dict):
    """Numbers its keys from 0 as they are first asked for."""

    def __missing__(self, key: str) -> int:
        number = self[key] = len(self)
        return number


@dataclass
class Segments:
    """Best segmentations of prefixes.  Node 0 is the empty prefix; each other node has its
    number of tokens, its last token and the node where that starts."""

    ends: np.ndarray  # each pre-token's last node
    count: np.ndarray
    number: np.ndarray
    start: np.ndarray
    levels: list[int]  # the first node of each group that can start only in groups before it

    def totals(self, times: np.ndarray, n_tokens: int) -> np.ndarray:
        """How often each token is used if the pre-tokens occur so many times.  Walks back from
        all ends at once: pre-tokens that meet in a node go on together."""
        passed = np.zeros(len(self.count), dtype=np.int64)
        np.add.at(passed, self.ends, times)
        for low, high in zip(self.levels[-2::-1], self.levels[:0:-1], strict=True):
            np.add.at(passed, self.start[low:high], passed[low:high].copy())
        totals = np.zeros(n_tokens, dtype=np.int64)
        np.add.at(totals, self.number[1:], passed[1:])
        return totals


class UnigramCounter:
    """Counts tokens in one process.  ``scores`` has the log-probability of each of ``tokens``."""

    def __init__(self, tokens: list[bytes], scores: list[float], pattern: str = SPLIT_PATTERN):
        self.split = regex.compile(pattern).findall
        self.cut = cutter(pattern)
        # Tokens are matched from their last byte back.
        self.back: dict[int, int] = {}
        ends: dict[int, int] = {}
        for number, token in enumerate(tokens):
            state = ROOT
            for byte in reversed(token):
                state = self.back.setdefault(state << 8 | byte, len(self.back) + 1)
            ends[state] = number
        # By state: the token that is complete there and its score; -1 and no chance without one.
        self.token = np.array([ends.get(state, -1) for state in range(len(self.back) + 1)], dtype=np.int32)
        self.token_score = np.where(self.token >= 0, np.array(scores, dtype=np.float64)[self.token], -np.inf)
        self.n_tokens = len(tokens)
        edges = np.fromiter(self.back, np.int64, len(self.back))
        order = np.argsort(edges)
        self.edges, self.next = edges[order], order + 1

    def _follow(self, states: np.ndarray, letters: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Which states go on with their letter, and where to."""
        edges = states << 8 | letters
        at = np.minimum(np.searchsorted(self.edges, edges), len(self.edges) - 1)
        known = np.flatnonzero(self.edges[at] == edges)
        return known, self.next[at[known]]

    def segments(self, pre_tokens: list[bytes]) -> Segments:
        """Prefixes that neighbours share are worked out once, so ``pre_tokens`` should be sorted.
        A node gets the best forward score over the tokens that can end there; equal scores go
        to fewer tokens."""
        sizes = np.fromiter(map(len, pre_tokens), np.int64, len(pre_tokens))
        text, first = np.frombuffer(b"".join(pre_tokens), np.uint8), np.cumsum(sizes) - sizes
        most = len(text) + 1
        parent, letter, score = np.zeros(most, np.int64), np.zeros(most, np.int64), np.zeros(most)
        count, number, start = np.zeros(most, np.int64), np.full(most, -1, np.int32), np.zeros(most, np.int64)
        ends, levels = np.zeros(len(sizes), np.int64), [1]
        left = np.flatnonzero((sizes > 0) & (sizes <= LONG))
        above, depth = np.zeros(len(left), np.int64), 0
        while len(left):
            letters = text[first[left] + depth].astype(np.int64)
            new = np.diff(above << 8 | letters, prepend=-1) != 0
            low = levels[-1]
            above, nodes = np.cumsum(new) + (low - 1), above[new]
            high = low + len(nodes)
            parent[low:high], letter[low:high], score[low:high] = nodes, letters[new], -np.inf
            known, state = self._follow(np.zeros(len(nodes), np.int64), letter[low:high])
            node, at = low + known, nodes[known]
            while True:
                found, tokens = score[at] + self.token_score[state], count[at] + 1
                best = score[node]
                better = np.flatnonzero((found > best) | ((found == best) & (tokens < count[node])))
                won = node[better]
                score[won], count[won], start[won], number[won] = found[better], tokens[better], at[better], self.token[state[better]]
                inside = np.flatnonzero(at)
                if not len(inside):
                    break
                node, at = node[inside], at[inside]
                known, state = self._follow(state[inside], letter[at])
                node, at = node[known], parent[at[known]]
            levels.append(high)
            depth += 1
            ends[left] = above
            going = np.flatnonzero(sizes[left] > depth)
            left, above = left[going], above[going]
        for k in np.flatnonzero(sizes > LONG).tolist():
            low = levels[-1]
            high = low + len(pre_tokens[k])
            letter[low:high] = text[first[k] : first[k] + sizes[k]]
            count[low:high], number[low:high], start[low:high] = self._one_by_one(pre_tokens[k], low)
            levels.extend(range(low + 1, high + 1))
            ends[k] = high - 1
        used = levels[-1]
        if len(without := np.flatnonzero(number[1:used] < 0)):
            raise ValueError(f"No token ends with byte {letter[1 + without[0]]}; the vocabulary must hold every single byte")
        return Segments(ends, count[:used], number[:used], start[:used], levels)

    def _one_by_one(self, pre_token: bytes, low: int) -> tuple[list[int], list[int], list[int]]:
        """What ``segments`` finds for each byte of one pre-token, whose nodes start at ``low``."""
        back, token, token_score = self.back.get, self.token.item, self.token_score.item
        scores, counts, numbers, starts = [0.0], [0], [], []
        for end in range(1, len(pre_token) + 1):
            best, count, start, last = -math.inf, 0, 0, -1
            at, state = end - 1, back(pre_token[end - 1])
            while state is not None:
                score = scores[at] + token_score(state)
                if score > best or (score == best and counts[at] + 1 < count):
                    best, count, start, last = score, counts[at] + 1, at, token(state)
                if at == 0:
                    break
                at -= 1
                state = back(state << 8 | pre_token[at])
            scores.append(best)
            counts.append(count)
            numbers.append(last)
            starts.append(low + start - 1 if start else ROOT)
        return counts[1:], numbers, starts

    def tokens_in(self, texts: Iterable[str]) -> Iterator[tuple[int, int]]:
        """Numbers of pre-tokens and of tokens of each text."""
        firsts, others, waiting = Numbers(), Numbers(), []
        for text in texts:
            first, *rest = self.cut(text)
            waiting.append((firsts[first], np.fromiter(map(others.__getitem__, rest), np.int32, len(rest))))
            if len(firsts) + len(others) > KNOWN_PIECES:
                yield from self._add_pieces(firsts, others, waiting)
                firsts, others, waiting = Numbers(), Numbers(), []
        yield from self._add_pieces(firsts, others, waiting)

    def _add_pieces(self, firsts: Numbers, others: Numbers, texts: list[tuple[int, np.ndarray]]) -> Iterator[tuple[int, int]]:
        """``texts`` has the numbers of each text's pieces."""
        first_sizes, sizes = self._sizes(firsts, ""), self._sizes(others, " ")
        for first, rest in texts:
            total = int(first_sizes[first] + sizes[rest].sum())
            yield total >> 32, total & 0xFFFFFFFF

    def _sizes(self, pieces: Numbers, before: str) -> np.ndarray:
        """Of each piece, with ``before`` in front, the number of pre-tokens times 2**32 plus that
        of tokens, so that one sum adds up both."""
        pre_tokens, found, ends = Numbers(), [], [0]
        for piece in pieces:
            found.extend(map(pre_tokens.__getitem__, one_word(before, piece) or self.split(before + piece)))
            ends.append(len(found))
        counts = np.zeros(len(pre_tokens), dtype=np.int64)
        for part in parts(((p.encode("utf-8", "surrogatepass"), pre_tokens[p]) for p in sorted(pre_tokens))):
            encoded, numbers = zip(*part, strict=True)
            segments = self.segments(encoded)
            counts[list(numbers)] = segments.count[segments.ends]
        return np.diff(np.append(0, np.cumsum(counts[found] + (1 << 32)))[ends])

    def token_totals(self, pre_tokens: Iterator[tuple[bytes, int]]) -> np.ndarray:
        """How often each token is used in pre-tokens that occur so many times."""
        totals = np.zeros(self.n_tokens, dtype=np.int64)
        for part in parts(pre_tokens):
            encoded, times = zip(*part, strict=True)
            totals += self.segments(encoded).totals(np.array(times), self.n_tokens)
        return totals


def parts(pre_tokens: Iterable[tuple[bytes, int]]) -> Iterator[list[tuple[bytes, int]]]:
    """Cuts pre-tokens into lists whose tries have about ``TRIE_NODES`` nodes at most."""
    part, nodes = [], 0
    for pair in pre_tokens:
        part.append(pair)
        nodes += len(pair[0])
        if nodes > TRIE_NODES:
            yield part
            part, nodes = [], 0
    if part:
        yield part


def count_pre_tokens(docs: DataFrame, pattern: str = SPLIT_PATTERN) -> DataFrame:
    """``pre_token`` and ``n``, how often it stands in all texts, as a stored table in byte order."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        split, cut = regex.compile(pattern).findall, cutter(pattern)
        seen, pieces = Counter(), Counter()

        def split_pieces() -> None:
            for piece, times in pieces.items():
                for pre_token in one_word(" ", piece) or split(" " + piece):
                    seen[pre_token] += times
            pieces.clear()

        for batch in batches:
            for text in batch.column(0):
                first, *others = cut(text.as_py() or "")
                seen.update(split(first))
                pieces.update(others)
                if len(pieces) > KNOWN_PIECES:
                    split_pieces()
                if len(seen) > KNOWN_PRE_TOKENS:
                    yield packed(seen)
                    seen.clear()
        split_pieces()
        yield packed(seen)

    def packed(seen: Counter[str]) -> pa.RecordBatch:
        found = [piece.encode("utf-8", "surrogatepass") for piece in seen]
        return pa.record_batch({"pre_token": pa.array(found, pa.binary()), "n": pa.array(list(seen.values()), pa.int64())})

    counts = docs.select("text").mapInArrow(count, "pre_token binary, n long").groupBy("pre_token").agg(F.sum("n").alias("n"))
    return written(counts.sort("pre_token"), "pre_token_counts")


def learn_scores(docs: DataFrame, tokens: list[bytes], rounds: int = 3, pattern: str = SPLIT_PATTERN) -> list[float]:
    """The log-probability of each token in the texts of ``docs``.

    All tokens start alike, so the first round takes the fewest tokens.  Each round counts the
    tokens of the most probable segmentations; one is added to every count, so that unused
    tokens stay possible.  Without any text all tokens stay alike.
    """
    counted = count_pre_tokens(docs, pattern)
    scores = np.full(len(tokens), -math.log(len(tokens)))
    for _ in range(rounds):
        current = docs.sparkSession.sparkContext.broadcast((tokens, scores.tolist()))

        def used(batches: Iterator[pa.RecordBatch], current=current) -> np.ndarray:
            pairs = (pair for batch in batches for pair in zip(*map(pa.Array.to_pylist, batch.columns), strict=True))
            return UnigramCounter(*current.value, pattern).token_totals(pairs)

        totals = tree_sum(counted, used, [8, 1])
        if totals is not None:
            scores = np.log((totals + 1) / (totals.sum() + len(tokens)))
    return scores.tolist()


@cache
def _counter(tokens: tuple[bytes, ...], scores: tuple[float, ...], pattern: str) -> UnigramCounter:
    return UnigramCounter(tokens, scores, pattern)


def count_tokens(spark: SparkSession, text: Column, tokens: list[bytes], scores: list[float], pattern: str = SPLIT_PATTERN) -> Column:
    """Struct ``n_pre_tokens`` and ``n_tokens`` for a text column.

    ``tokens`` is a byte vocabulary and ``scores`` has their log-probabilities; a text's tokens
    are those of the most probable segmentation of each match of ``pattern``.  Null and empty
    texts have none.
    """
    vocabulary = spark.sparkContext.broadcast((tuple(tokens), tuple(scores)))

    @F.arrow_udf("n_pre_tokens long, n_tokens long")
    def count(texts: pa.Array) -> pa.Array:
        counter = _counter(*vocabulary.value, pattern)
        rows = list(counter.tokens_in(text.as_py() or "" for text in texts))
        return pa.StructArray.from_arrays(
            [pa.array([r[k] for r in rows], type=pa.int64()) for k in range(2)], names=["n_pre_tokens", "n_tokens"])

    return count.asNondeterministic()(text)
