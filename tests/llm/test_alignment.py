"""Alignment of two tokenizers against token-by-token brute force.  All texts are made up."""

from __future__ import annotations

import hashlib
import os
import random
from collections import Counter

import numpy as np
import pytest
import sentencepiece
import tokenizers

from abodeflow.llm import alignment
from abodeflow.llm.alignment import TokenizerPair, align_tokenizers, byte_level_tokens
from abodeflow.llm.perfect_hash import PerfectHash

DOCS = "doc_id long, text string, n_a string"  # the last name clashes


def vocabulary(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


@pytest.fixture(scope="module")
def pair():
    with open(vocabulary("piece_bpe_32k.model"), "rb") as file:
        return TokenizerPair(byte_level_tokens(vocabulary("byte_bpe_50k.json")), file.read())


def made_up_documents() -> list[tuple]:
    draw = random.Random(8)
    signs = " \t\n\r\x1c\x85\xa0　​▁abéz1's<>漢😀\x00_½ "
    words = ["the", "training", "naïve", "tokens,", "42", "don't", "<s>", "<|endoftext|>", "\n\nA"]
    rows = [(k, "".join(draw.choices(signs, k=draw.randrange(12)))) for k in range(150)]
    rows += [(200 + k, " ".join(draw.choices(words, k=draw.randrange(1, 30)))) for k in range(60)]
    rows += [(300, None), (301, ""), (302, " "), (303, "the  end "), (304, "a▁b"), (305, "ab" * 30000), (None, "the end"), rows[-1], rows[-1]]
    return [(i, t, "x") for i, t in rows]


def tokens_of(text: str, a, b) -> tuple[list, list]:
    """Ids and bytes of both tokenizers' tokens, by their own libraries."""
    encoded, pieces = a.encode(" " + text, add_special_tokens=False), b.encode(text)
    known = byte_level_tokens(vocabulary("byte_bpe_50k.json"))
    names = [b.id_to_piece(i) for i in pieces]
    return ([(i, known[i]) for i in encoded.ids],
            [(i, bytes([int(n[3:5], 16)]) if b.is_byte(i) else n.replace("▁", " ").encode()) for i, n in zip(pieces, names)])


def brute_force(rows: list[tuple]) -> list[tuple]:
    a = tokenizers.Tokenizer.from_file(vocabulary("byte_bpe_50k.json"))
    a.encode_special_tokens = True
    b = sentencepiece.SentencePieceProcessor(model_file=vocabulary("piece_bpe_32k.model"))
    found, counts = [], Counter()
    for doc_id, text, _ in rows:
        own_a, own_b = tokens_of(text, a, b) if text else ([], [])
        if any(b"".join(t for _, t in own) != (" " + (text or "")).encode() for own in (own_a, own_b)):
            own_a = own_b = []
        owners = [[k for k, (_, t) in enumerate(own) for _ in t] for own in (own_a, own_b)]  # the token of each byte
        links = [(own_a[i][0], own_b[j][0]) for i, j in dict.fromkeys(zip(*owners))]
        groups, since = [], (0, 0)
        for k in range(1, len(owners[0]) + 1):
            last = k == len(owners[0])
            if last or (owners[0][k] != owners[0][k - 1] and owners[1][k] != owners[1][k - 1]):
                upto = (len(own_a), len(own_b)) if last else (owners[0][k], owners[1][k])
                groups.append("|".join(",".join(str(i) for i, _ in own[s:u]) for own, s, u in zip((own_a, own_b), since, upto)))
                since = upto
        counts.update(links)
        found.append((doc_id, len(own_a), len(own_b), groups, links))
    best = Counter()
    for (_, b_id), n in counts.items():
        best[b_id] = max(best[b_id], n)
    return [(i, n_a, n_b, len(groups), len(links), sum(counts[p] == best[p[1]] for p in links), sum(counts[p] for p in links),
             hashlib.sha256(";".join(groups).encode()).hexdigest() if groups else "") for i, n_a, n_b, groups, links in found]


@pytest.mark.parametrize("at_once, section", [(1 << 22, 1 << 19), (2048, 512)])
def test_alignment_equals_brute_force(spark, pair, monkeypatch, at_once, section):
    """Also with so little room that pairs are counted and looked up in several parts."""
    monkeypatch.setattr(alignment, "PAIRS_AT_ONCE", at_once)
    monkeypatch.setattr(alignment, "SECTION_PAIRS", section)
    rows = made_up_documents()
    got = [tuple(r) for r in align_tokenizers(spark.createDataFrame(rows, DOCS).repartition(3), pair).collect()]
    assert sorted(got, key=repr) == sorted(brute_force(rows), key=repr)


def test_no_documents(spark, pair):
    assert align_tokenizers(spark.createDataFrame([], DOCS), pair).collect() == []
    assert [tuple(r) for r in align_tokenizers(spark.createDataFrame([(1, None, "x")], DOCS), pair).collect()] == [(1, 0, 0, 0, 0, 0, 0, "")]


@pytest.mark.parametrize("n", [0, 1, 2, 500, 30000])
def test_perfect_hash(n):
    keys = np.unique(np.random.default_rng(n).integers(0, 1 << 48, n))
    assert sorted(PerfectHash.of(keys).numbers(keys)) == list(range(len(keys)))
