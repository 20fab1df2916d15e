"""Alignment of two tokenizers over a collection, and how often their tokens meet.

A byte-level BPE and a sentencepiece model cut the same text differently.  Places where tokens
of both end cut a text into groups.  Two tokens are linked where their bytes overlap.  A first
pass over the documents finds all linked pairs of token ids.  A minimal perfect hash numbers
the distinct pairs, so their counts fit in plain vectors, which are added up in a tree.  A
second pass aligns the documents again and looks up the count of every link.

Both tokenizers start new tokens at a space after a letter, digit or sign.  So texts are cut
there, and within a batch each distinct cut piece is encoded and aligned once.
"""

from __future__ import annotations

import hashlib
import json
import re
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from abodeflow.llm.byte_bpe import SPLIT_PATTERN
from abodeflow.llm.perfect_hash import PerfectHash
from abodeflow.llm.sums import tree_sum
from abodeflow.sources.workspace import written

# A space that starts a new token in both tokenizers, whatever surrounds it.
CUT = re.compile(r"(?<=[!-~\w]) (?=[\s\S])")
CLOSED = re.compile(r"[!-~\w]\Z")
# Text aligned at once in a task, and pieces encoded at once.
TEXT_BYTES = 8 << 20
PIECES = 1 << 15
# Pairs hashed in one task, and pairs whose counts a task holds at once.
SECTION_PAIRS = 1 << 19
PAIRS_AT_ONCE = 1 << 22


def byte_level_tokens(path: str) -> list[bytes]:
    """The bytes of each id of a byte-level BPE vocabulary in JSON, special tokens left out.
    Ids must follow the order of merges, so that they serve as ranks."""
    with open(path, encoding="utf-8") as file:
        model = json.load(file)
    special = {t["id"] for t in model["added_tokens"]}
    # Visible characters of Latin-1 stand for their own byte, the others count up from U+0100.
    visible = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    hidden = [b for b in range(256) if b not in set(visible)]
    byte_of = {chr(b): b for b in visible} | {chr(256 + k): b for k, b in enumerate(hidden)}
    vocabulary = model["model"]["vocab"]
    merged = [vocabulary["".join(m.split(" ") if isinstance(m, str) else m)] for m in model["model"]["merges"]]
    if merged != sorted(merged):
        raise ValueError(f"The ids in {path} do not follow the order of merges")
    ids = {i: bytes(map(byte_of.__getitem__, token)) for token, i in vocabulary.items() if i not in special}
    if sorted(ids) != list(range(len(ids))):
        raise ValueError(f"The ids in {path} have gaps")
    return [ids[i] for i in range(len(ids))]


class _Codes(dict):
    """Numbers cut pieces as they come: twice the number, plus one if a space after the piece
    need not start a new token."""

    def __missing__(self, piece: str) -> int:
        self[piece] = code = 2 * len(self) + (not CLOSED.search(piece))
        return code


def _per_piece(values: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Sums of consecutive values, up to each end."""
    return np.diff(np.concatenate([[0], np.cumsum(values)])[np.concatenate([[0], ends])])


@dataclass
class Aligned:
    """Documents as numbers of distinct pieces, and what each piece consists of."""

    documents: list[np.ndarray | None]  # None where the tokens don't give back the text
    n_a: np.ndarray
    n_b: np.ndarray
    n_groups: np.ndarray
    n_links: np.ndarray
    links: np.ndarray  # the pair of ids of each link, piece after piece
    groups: list[bytes]  # ``a1,a2|b1;a3|b2,b3;``


class TokenizerPair:
    """Tokenizer A, by the bytes of its ranks, and tokenizer B, a serialised sentencepiece
    model that puts a space before each text.  No string in a text is a special token."""

    def __init__(self, a_tokens: list[bytes], b_model: bytes):
        self.a_tokens, self.b_model = a_tokens, b_model

    def __reduce__(self):
        return TokenizerPair, (self.a_tokens, self.b_model)

    @cached_property
    def encode_a(self):
        ranks = {token: rank for rank, token in enumerate(self.a_tokens)}
        return tiktoken.Encoding("a", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}).encode_ordinary

    @cached_property
    def b(self) -> sentencepiece.SentencePieceProcessor:
        return sentencepiece.SentencePieceProcessor(model_proto=self.b_model)

    @cached_property
    def b_tokens(self) -> list[bytes]:
        pieces = self.b.id_to_piece(list(range(len(self.b))))
        if any(re.search("[^▁]▁", piece) for piece in pieces):
            raise ValueError("Tokenizer B has tokens that go on after a space")
        return [bytes([int(p[3:5], 16)]) if self.b.is_byte(i) else p.replace("▁", " ").encode() for i, p in enumerate(pieces)]

    @cached_property
    def widths(self) -> tuple[np.ndarray, np.ndarray]:
        return tuple(np.fromiter(map(len, tokens), dtype=np.int64) for tokens in (self.a_tokens, self.b_tokens))

    @cached_property
    def numerals(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Ids as decimal text with room for a sign behind: all bytes, starts and sizes."""
        texts = [b"%d," % i for i in range(max(len(self.a_tokens), len(self.b_tokens)))]
        sizes = np.fromiter(map(len, texts), dtype=np.int64)
        return np.frombuffer(b"".join(texts), np.uint8), np.cumsum(sizes) - sizes, sizes

    def align(self, texts: pa.Array) -> Aligned:
        known, documents = _Codes(), []
        for text in texts.to_pylist():
            pieces = text.split(" ") if text else []
            codes = np.fromiter(map(known.__getitem__, pieces), dtype=np.int64, count=len(pieces))
            if len(codes) and (codes[:-1] & 1).any() or pieces and not pieces[-1]:
                pieces = CUT.split(text)
                codes = np.fromiter(map(known.__getitem__, pieces), dtype=np.int64, count=len(pieces))
            documents.append(codes >> 1)
        pieces = list(known)
        blocks = [self._aligned_pieces(pieces[k : k + PIECES]) for k in range(0, max(1, len(pieces)), PIECES)]
        exact, *numbers, groups = zip(*blocks)
        exact = np.concatenate(exact)
        return Aligned([d if exact[d].all() else None for d in documents], *map(np.concatenate, numbers), list(chain.from_iterable(groups)))

    def _aligned_pieces(self, pieces: list[str]) -> tuple:
        """Whether B's tokens give back each piece, then what ``Aligned`` holds of it."""
        a, b = [self.encode_a(" " + piece) for piece in pieces], self.b.encode(pieces, num_threads=1)
        token = self.b_tokens.__getitem__
        exact = np.array([b"".join(map(token, ids)) == b" " + piece.encode() for ids, piece in zip(b, pieces)], dtype=bool)
        for k in np.flatnonzero(~exact):
            a[k], b[k] = [], []
        n_a, n_b = (np.fromiter(map(len, ids), dtype=np.int64, count=len(ids)) for ids in (a, b))
        a, b = (np.fromiter(chain.from_iterable(ids), dtype=np.int64) for ids in (a, b))
        # All pieces in a row: the bytes at which tokens of A, of B, of either and of both end.
        a_ends, b_ends = np.cumsum(self.widths[0][a]), np.cumsum(self.widths[1][b])
        is_a, is_b = np.zeros((2, 1 + (a_ends[-1] if len(a) else 0)), dtype=bool)
        is_a[a_ends], is_b[b_ends] = True, True
        ends, both = np.flatnonzero(is_a | is_b), np.flatnonzero(is_a & is_b)
        piece_ends = np.concatenate([[0], a_ends])[np.cumsum(n_a)]
        # Between one end and the next lies the overlap of one token of A with one of B.
        at_a, at_b = np.cumsum(is_a[ends]) - is_a[ends], np.cumsum(is_b[ends]) - is_b[ends]
        links = a[at_a] << 32 | b[at_b]
        n_links, n_groups = (np.diff(np.searchsorted(e, np.concatenate([[0], piece_ends]), "right")) for e in (ends, both))
        return exact, n_a, n_b, n_groups, n_links, links, self._group_texts(a, b, a_ends, b_ends, both, n_a + n_b)

    def _group_texts(self, a, b, a_ends, b_ends, both, n_tokens) -> list[bytes]:
        group_a, group_b = np.searchsorted(both, a_ends), np.searchsorted(both, b_ends)
        a_upto, b_upto = np.searchsorted(a_ends, both, "right"), np.searchsorted(b_ends, both, "right")
        tokens, signs = np.empty((2, len(a) + len(b)), dtype=np.int64)
        for ids, place, last, sign in (
            (a, np.arange(len(a)) + np.concatenate([[0], b_upto])[group_a], both[group_a] == a_ends, "|"),
            (b, np.arange(len(b)) + a_upto[group_b], both[group_b] == b_ends, ";"),
        ):
            tokens[place], signs[place] = ids, np.where(last, ord(sign), ord(","))
        data, starts, sizes = self.numerals
        sizes, starts = sizes[tokens], starts[tokens]
        ends = np.cumsum(sizes)
        text = data[np.repeat(starts - ends + sizes, sizes) + np.arange(ends[-1] if len(ends) else 0)]
        text[ends - 1] = signs
        text, cuts = text.tobytes(), np.concatenate([[0], ends])[np.concatenate([[0], np.cumsum(n_tokens)])].tolist()
        return [text[k:m] for k, m in zip(cuts, cuts[1:])]


def text_parts(texts: pa.Array) -> Iterator[pa.Array]:
    """Consecutive parts of about ``TEXT_BYTES``; a longer text is a part by itself."""
    part = np.cumsum(pc.fill_null(pc.binary_length(texts), 0).to_numpy(zero_copy_only=False).astype(np.int64)) // TEXT_BYTES
    cuts = [0, *(np.flatnonzero(np.diff(part)) + 1).tolist(), len(texts)]
    return (texts[k:m] for k, m in zip(cuts, cuts[1:]))


@dataclass
class PairCounts:
    """Counts of the pairs in some sections, and each B id's highest count of all sections."""

    sections: int
    hashes: dict[int, tuple[PerfectHash, int]]  # by section, with the place of its first pair
    pairs: np.ndarray
    counts: np.ndarray | None = None
    highest: np.ndarray | None = None

    def places(self, pairs: np.ndarray) -> np.ndarray:
        """Where each pair's count is; -1 for pairs that are not here."""
        found, own = np.full(len(pairs), -1, dtype=np.int64), section_of(pairs >> 32, pairs & 0xFFFFFFFF, self.sections)
        for section, (hashed, first) in self.hashes.items():
            here = np.flatnonzero(own == section)
            number = hashed.numbers(pairs[here])
            same = self.pairs[np.maximum(number, 0) + first] == pairs[here]
            found[here] = np.where(same & (number >= 0), number + first, -1)
        return found


def section_of(a, b, sections: int):
    """The section of a pair of ids, of columns or arrays."""
    return (a * 40503 + b) % sections


def linked_pairs(documents: DataFrame, tokenizers: TokenizerPair) -> DataFrame:
    """Linked pairs of ids with how often they are linked, added up within parts of texts."""
    shared = documents.sparkSession.sparkContext.broadcast(tokenizers)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for texts in chain.from_iterable(text_parts(batch.column(0)) for batch in batches):
            found = shared.value.align(texts)
            whole = [d for d in found.documents if d is not None]
            times = np.bincount(np.concatenate([np.zeros(0, np.int64), *whole]), minlength=len(found.n_links))
            pairs, at = np.unique(found.links, return_inverse=True)
            n = np.bincount(at, weights=np.repeat(times, found.n_links), minlength=len(pairs)).astype(np.int64)
            yield pa.record_batch({"a": pairs[n > 0] >> 32, "b": pairs[n > 0] & 0xFFFFFFFF, "n": n[n > 0]})

    return documents.select("text").mapInArrow(count, "a long, b long, n long")


def hash_sections(linked: DataFrame) -> tuple[DataFrame, int]:
    """A minimal perfect hash of the distinct pairs of each section, with the pairs in the
    order of their numbers, and the number of sections."""
    distinct = written(linked.select("a", "b").distinct(), "token_pairs")
    sections = distinct.count() // SECTION_PAIRS + 1

    def build(pairs: pa.Table) -> pa.Table:
        keys = pairs["a"].to_numpy() << 32 | pairs["b"].to_numpy()
        hashed = PerfectHash.of(keys)
        ordered = np.empty_like(keys)
        ordered[hashed.numbers(keys)] = keys
        return pa.table({"section": pairs["section"][:1], "sizes": pa.array([hashed.sizes], pa.list_(pa.int64())),
                         "words": pa.array([hashed.words.tobytes()], pa.binary()), "pairs": pa.array([ordered.tobytes()], pa.binary())})

    by_section = distinct.withColumn("section", section_of(F.col("a"), F.col("b"), sections)).groupBy("section")
    return written(by_section.applyInArrow(build, "section long, sizes array<long>, words binary, pairs binary"), "pair_hashes"), sections


def count_pairs(linked: DataFrame, hashes: DataFrame, sections: int, part: range) -> PairCounts:
    """Corpus-wide counts of the pairs in some sections."""
    rows = hashes.where(F.col("section").between(part.start, part.stop - 1)).orderBy("section").collect()
    pairs = [np.frombuffer(row.pairs, dtype=np.int64) for row in rows]
    firsts = np.cumsum([0, *map(len, pairs)]).tolist()
    found = PairCounts(sections, {row.section: (PerfectHash(row.sizes, np.frombuffer(row.words, "<u8")), first) for row, first in zip(rows, firsts)},
                       np.concatenate([np.zeros(0, np.int64), *pairs]))
    shared = linked.sparkSession.sparkContext.broadcast(found)

    def dense(batches: Iterator[pa.RecordBatch]) -> np.ndarray:
        counts = np.zeros(firsts[-1], dtype=np.int64)
        for batch in batches:
            a, b, n = (column.to_numpy() for column in batch.columns)
            places = shared.value.places(a << 32 | b)
            if (places < 0).any():
                raise LookupError("A linked pair is missing among the hashed ones")
            np.add.at(counts, places, n)
        return counts

    own = linked.where(section_of(F.col("a"), F.col("b"), sections).between(part.start, part.stop - 1))
    total = tree_sum(own, dense, [8, 1])
    shared.destroy()
    found.counts = np.zeros(0, np.int64) if total is None else total
    return found


def look_up(documents: DataFrame, tokenizers: TokenizerPair, counts: PairCounts) -> DataFrame:
    """Aligns each text and adds what its links have in ``counts`` to ``n_best`` and
    ``count_sum``."""
    context = documents.sparkSession.sparkContext
    shared, known = context.broadcast(tokenizers), context.broadcast(counts)
    measures = ("n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum")

    def measured(texts: pa.Array) -> pa.Array:
        found, table = shared.value.align(texts), known.value
        places = table.places(found.links)
        count = np.where(places < 0, 0, np.append(table.counts, 0)[places])
        best = (places >= 0) & (count == table.highest[found.links & 0xFFFFFFFF])
        ends = np.cumsum(found.n_links)
        pieces = np.column_stack([found.n_a, found.n_b, found.n_groups, found.n_links, _per_piece(best, ends), _per_piece(count, ends)])
        sums, digests = np.zeros((len(texts), len(measures)), dtype=np.int64), []
        for k, document in enumerate(found.documents):
            if document is None or not len(document):
                digests.append("")
                continue
            sums[k] = pieces[document].sum(axis=0)
            digests.append(hashlib.sha256(b"".join(map(found.groups.__getitem__, document.tolist()))[:-1]).hexdigest())
        return pa.StructArray.from_arrays([*map(pa.array, sums.T), pa.array(digests, pa.string())], [*measures, "groups_sha256"])

    @F.arrow_udf(", ".join(f"{m} long" for m in measures) + ", groups_sha256 string")
    def measure(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays(map(measured, text_parts(texts)))

    earlier = {m: F.col(m) for m in ("n_best", "count_sum")}
    aligned = documents.withColumn("_aligned", measure("text"))
    return aligned.select("doc_id", "text", *[(F.col(f"_aligned.{m}") + earlier.get(m, F.lit(0))).alias(m) for m in measures], "_aligned.groups_sha256")


def align_tokenizers(documents: DataFrame, tokenizers: TokenizerPair) -> DataFrame:
    """How the tokens of A and B meet in each document.

    One row a document: ``doc_id``, tokens of A and B (``n_a``, ``n_b``), ``n_groups``,
    ``n_links``, ``n_best`` (links whose pair is the most frequent one of its B id, ties
    included), ``count_sum`` (counts of all links' pairs) and ``groups_sha256``, the digest of
    all groups as text.  A null or empty text, or one that B's tokens don't give back exactly,
    has zeros and an empty digest, and no part in the counts.  Repeated rows all count.  Other
    columns of ``documents`` are not read.

    Counts of up to ``PAIRS_AT_ONCE`` pairs are looked up at once; with more distinct pairs
    than that, the documents are read again for each further part.
    """
    linked = written(linked_pairs(documents, tokenizers), "linked_pairs")
    hashes, sections = hash_sections(linked)
    step = PAIRS_AT_ONCE // SECTION_PAIRS
    parts = [range(k, min(k + step, sections)) for k in range(0, sections, step)]
    highest, counted = np.zeros(len(tokenizers.b_tokens), dtype=np.int64), None
    for part in parts:
        counted = count_pairs(linked, hashes, sections, part)
        np.maximum.at(highest, counted.pairs & 0xFFFFFFFF, counted.counts)
    found = documents.select("doc_id", "text", F.lit(0).alias("n_best"), F.lit(0).alias("count_sum"))
    for k, part in enumerate(parts):
        counts = counted if len(parts) == 1 else count_pairs(linked, hashes, sections, part)
        counts.highest = highest
        found = look_up(found if k == 0 else written(found, "partly_counted"), tokenizers, counts)
    return found.drop("text")
