"""Quality rules for text that repeats itself, from a suffix array over its words.

Neighbouring suffixes of a text share their longest common prefix, so the intervals of
the suffix array in which that prefix is long are the repeated passages.  The spans of
those passages are joined into one cover; a text is dropped when the cover or the longest
passage is too large a part of it.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from abodeflow.llm.suffix_arrays import common_prefixes, longest_repeats, suffix_array

SPACES = b" \t\n\v\f\r"
SYMBOLS = b"#*$%&|<>"
WINDOW_WORDS = 5
WORDS_AT_ONCE = 100_000

MEASURES = (
    "n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, "
    "n_covered_words long, longest_repeat long"
)


def measure_texts(texts: list[str | None], passage_words: int) -> np.ndarray:
    """One row of ``MEASURES`` for each text.

    Words are runs of anything but ASCII white space; a null or empty text has none.
    ``n_repeat_words`` counts words in five-word windows found at least twice in the text,
    ``n_covered_words`` those in repeated passages of ``passage_words`` or more.
    """
    out = np.zeros((len(texts), 7), dtype=np.int64)
    for first, words, lengths in _groups_of_words(texts, out):
        index = {word: k for k, word in enumerate(dict.fromkeys(words))}
        ids = np.fromiter(map(index.__getitem__, words), dtype=np.int64, count=len(words))
        ends = np.cumsum(lengths)
        left = np.repeat(ends, lengths) - np.arange(len(ids))
        # A suffix only ever meets suffixes of its own text.
        keys = np.repeat(np.arange(len(lengths)), lengths) * len(index) + ids
        order = suffix_array(keys, left, 1)
        repeats = longest_repeats(order, common_prefixes(order, keys, left, 1))
        starts = ends - lengths
        rows = slice(first, first + len(lengths))
        out[rows, 4] = _covered(repeats >= WINDOW_WORDS, WINDOW_WORDS, starts, lengths)
        out[rows, 5] = _covered(repeats >= passage_words, repeats, starts, lengths)
        some = lengths > 0
        out[first + np.flatnonzero(some), 6] = np.maximum.reduceat(repeats, starts[some])
    return out


def _groups_of_words(texts: list[str | None], out: np.ndarray) -> Iterator[tuple[int, list[bytes], np.ndarray]]:
    """Fill the plain counts of each text and hand on its words, many texts at a time."""
    first, words, lengths = 0, [], []
    for k, text in enumerate(texts):
        data = (text or "").encode("utf-8", "surrogatepass")
        own = data.split()
        lines = [line for line in data.split(b"\n") if line.strip(SPACES)]
        spaces = len(data) - len(data.translate(None, SPACES))
        symbols = len(data) - len(data.translate(None, SYMBOLS))
        out[k, :4] = len(own), len(text or "") - spaces, symbols, len(lines) - len(set(lines))
        words += own
        lengths.append(len(own))
        if len(words) >= WORDS_AT_ONCE:
            yield first, words, np.array(lengths)
            first, words, lengths = k + 1, [], []
    if words:
        yield first, words, np.array(lengths)


def _covered(begins: np.ndarray, length: np.ndarray | int, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Words of each text inside the union of the spans of ``length`` that begin where
    ``begins`` is true."""
    at = np.flatnonzero(begins)
    edges = np.zeros(len(begins) + 1, dtype=np.int64)
    edges[:-1] += begins
    np.subtract.at(edges, at + (length[at] if isinstance(length, np.ndarray) else length), 1)
    total = np.concatenate([[0], np.cumsum(np.cumsum(edges[:-1]) > 0)])
    return total[starts + lengths] - total[starts]


def repetition_measures(text: Column, passage_words: int = 10) -> Column:
    """Struct of ``MEASURES`` for a text column."""

    @F.arrow_udf(MEASURES)
    def measure(texts: pa.Array) -> pa.Array:
        rows = measure_texts(texts.to_pylist(), passage_words)
        names = [field.split()[0] for field in MEASURES.split(", ")]
        return pa.StructArray.from_arrays([pa.array(rows[:, k]) for k in range(len(names))], names=names)

    return measure.asNondeterministic()(text)


def judge_repetition(docs: DataFrame, passage_words: int = 10, max_covered: float = 0.2,
                     max_repeat_words: int = 100, min_words: int = 10, max_repeat_percent: int = 20) -> DataFrame:
    """Measures and verdict for every row of ``docs`` (columns ``doc_id`` and ``text``).

    ``base_failed``: fewer than ``min_words`` words, or more than ``max_repeat_percent`` of
    them in repeated five-word windows.  ``kept`` is false for those, and for texts whose
    repeated passages cover more than ``max_covered`` of their words or hold one longer
    than ``max_repeat_words``.  Null and empty texts have no words and fail.  Repeated rows
    and equal or null ids are judged row by row; other columns are left out.
    """
    measured = docs.select("doc_id", repetition_measures(F.col("text"), passage_words).alias("m")).select("doc_id", "m.*")
    few = F.col("n_words") < min_words
    base = few | (100 * F.col("n_repeat_words") > max_repeat_percent * F.col("n_words"))
    calm = (F.col("n_covered_words") <= max_covered * F.col("n_words")) & (F.col("longest_repeat") <= max_repeat_words)
    return measured.withColumn("base_failed", base).withColumn("kept", ~base & calm)
