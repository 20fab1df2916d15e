"""Language identification that allows for more than one language in a document.

Each language has a table of letter n-gram likelihoods.  A document is cut into short
segments; expectation-maximisation finds the share of each language that makes its
segments most likely, for the best single language, the best two, and so on.  The set with
the highest likelihood after a penalty for each language is taken.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

UNDETERMINED = "und"
BUCKETS = 1 << 16
SEGMENT_GRAMS = 64
EM_STEPS = 8
BYTES_AT_ONCE = 400_000

# ASCII letters in lower case and all bytes of other characters; the rest is a space.
LETTERS = bytes(c + 32 if 65 <= c <= 90 else c if 97 <= c <= 122 or c >= 128 else 32 for c in range(256))


@dataclass(frozen=True)
class LanguageModel:
    """``scores[k, b]``: log-likelihood of n-gram bucket ``b`` in ``languages[k]``."""

    languages: tuple[str, ...]
    scores: np.ndarray


def letters_of(text: str | None) -> bytes:
    """A text's words of letters, one space apart and around; empty if it has no letter."""
    lowered = (text or "").lower()
    data = b" ".join(lowered.encode("utf-8", "surrogatepass").translate(LETTERS).split())
    if not data or data.isascii() or any(map(str.isalpha, lowered)):
        return b" " + data + b" " if data else b""
    return b""


def gram_buckets(data: bytes) -> np.ndarray:
    """Bucket of the three bytes at each position."""
    b = np.frombuffer(data, dtype=np.uint8).astype(np.uint32)
    grams = (b[:-2] << np.uint32(16)) | (b[1:-1] << np.uint32(8)) | b[2:]
    return (grams * np.uint32(2654435761)) >> np.uint32(16)


def learn_languages(labelled: DataFrame) -> LanguageModel:
    """N-gram tables from all rows of ``text`` and ``lang`` (null languages are skipped).

    The counts are summed on the executors; what reaches the driver is one table of
    ``BUCKETS`` numbers for each language, whatever the number of documents.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals: dict[str, np.ndarray] = defaultdict(lambda: np.zeros(BUCKETS, dtype=np.int64))
        for batch in batches:
            for text, language in zip(batch.column(0), batch.column(1), strict=True):
                if data := letters_of(text.as_py()):
                    np.add.at(totals[language.as_py()], gram_buckets(data), 1)
        for language, total in totals.items():
            at = np.flatnonzero(total)
            yield pa.RecordBatch.from_arrays([pa.array([language] * len(at)), pa.array(at), pa.array(total[at])], names=["lang", "bucket", "n"])

    counted = (
        labelled.where("lang is not null").select("text", "lang").mapInArrow(count, "lang string, bucket long, n long")
        .groupBy("lang", "bucket").agg(F.sum("n").alias("n")).toPandas()
    )
    languages = tuple(sorted(counted["lang"].unique()))
    table = np.full((len(languages), BUCKETS), 0.5)
    for k, language in enumerate(languages):
        own = counted[counted["lang"] == language]
        table[k, own["bucket"]] += own["n"]
    return LanguageModel(languages, np.log(table / table.sum(axis=1, keepdims=True)).astype(np.float32))


def language_mixtures(model: LanguageModel, texts: list[bytes], penalty: float) -> np.ndarray:
    """Share of every language in each text (from ``letters_of``); rows add up to one.

    Languages outside a text's chosen set have share zero; a text without letters has no
    languages at all.
    """
    shares = np.zeros((len(texts), len(model.languages)))
    some = [k for k, data in enumerate(texts) if data]
    if not some or not model.languages:
        return shares
    grams = [gram_buckets(texts[k]) for k in some]
    sizes = np.array([len(g) for g in grams])
    pieces = -(-sizes // SEGMENT_GRAMS)
    first = np.cumsum(pieces) - pieces  # first segment of each text
    own = np.repeat(np.arange(len(some)), pieces)
    starts = np.repeat(np.cumsum(sizes) - sizes, pieces) + SEGMENT_GRAMS * (np.arange(len(own)) - first[own])
    buckets = np.concatenate(grams)
    likely = np.stack([np.add.reduceat(row[buckets], starts) for row in model.scores], axis=1).astype(np.float64)
    weight = np.diff(np.append(starts, len(buckets))) / sizes[own]

    def fit(allowed: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Shares and log-likelihood when each text may use its allowed languages."""
        share = allowed / allowed.sum(axis=1, keepdims=True)
        for _ in range(EM_STEPS):
            with np.errstate(divide="ignore"):
                joint = likely + np.log(share)[own]
            top = joint.max(axis=1, keepdims=True)
            joint = np.exp(joint - top)
            total = joint.sum(axis=1, keepdims=True)
            share = np.add.reduceat(joint / total * weight[:, None], first)
            if allowed.sum() == len(allowed):
                break
        return share, np.add.reduceat((top + np.log(total))[:, 0], first)

    free, _ = fit(np.ones((len(some), len(model.languages))))
    rank = np.argsort(np.argsort(-free, axis=1, kind="stable"), axis=1)
    chosen, best = fit((rank < 1).astype(float))
    best -= penalty
    for count in range(2, len(model.languages) + 1):
        # One more language can only pay where it has a share in the free fit.
        open_ = (free > 1e-6).sum(axis=1) >= count
        if not open_.any():
            break
        share, score = fit((rank < count).astype(float))
        score = score - penalty * count
        better = open_ & (score > best)
        chosen[better], best[better] = share[better], score[better]
    shares[some] = chosen
    return shares


def predict_languages(docs_text: Column, model: LanguageModel, penalty: float = 10.0) -> Column:
    """Struct ``lang_pred``, ``score`` and ``languages`` for a text column.

    ``languages`` is the chosen set, largest share first; ``lang_pred`` is its first and
    ``score`` that language's share.  A text that is null or has no letter is ``und`` with
    score 0 and no languages.  ``penalty`` is the log-likelihood that each further language
    must gain.
    """

    @F.arrow_udf("lang_pred string, score double, languages array<string>")
    def predict(texts: pa.Array) -> pa.Array:
        names, scores, sets = [], [], []
        for group in _groups(texts):
            for share in language_mixtures(model, group, penalty):
                order = [k for k in np.argsort(-share, kind="stable") if share[k] > 0]
                sets.append([model.languages[k] for k in order])
                names.append(sets[-1][0] if order else UNDETERMINED)
                scores.append(min(1.0, float(share[order[0]])) if order else 0.0)
        return pa.StructArray.from_arrays(
            [pa.array(names, pa.string()), pa.array(scores, pa.float64()), pa.array(sets, pa.list_(pa.string()))],
            names=["lang_pred", "score", "languages"],
        )

    return predict.asNondeterministic()(docs_text)


def _groups(texts: pa.Array) -> Iterator[list[bytes]]:
    group, size = [], 0
    for text in texts:
        group.append(letters_of(text.as_py()))
        size += len(group[-1])
        if size > BYTES_AT_ONCE:
            yield group
            group, size = [], 0
    if group:
        yield group


def held_out(doc_id: Column) -> Column:
    """Whether a document is kept out of learning: a quarter of all ids, by their CRC-32."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % 4 == 2, F.lit(False))


def identify_languages(docs: DataFrame, penalty: float = 10.0) -> DataFrame:
    """``doc_id``, ``held_out``, ``lang_pred``, ``score`` and ``languages`` for each row.

    Learns from ``text`` and ``lang`` of the documents that are not held out, and predicts
    all of them from ``text`` alone.  Without any labelled text everything is ``und``.
    Repeated rows are predicted alike; other columns are left out.
    """
    model = learn_languages(docs.where(~held_out(F.col("doc_id"))))
    return docs.select(
        "doc_id", held_out(F.col("doc_id")).alias("held_out"), predict_languages(F.col("text"), model, penalty).alias("p")
    ).select("doc_id", "held_out", "p.*")
