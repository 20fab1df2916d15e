"""Byte-level BPE token ids from a ranked vocabulary, and back to bytes.

The vocabulary is written out as a sentencepiece BPE model: every byte stands for one
character, a piece's score is its negative rank, and nothing is normalised, so merging the
best-scored pair first is merging the lowest rank first.  Texts are split into pre-tokens,
each encoded by itself; ids decode by looking up their bytes.
"""

from __future__ import annotations

import base64
import struct
from functools import cache

import numpy as np
import pyarrow as pa
import regex
import sentencepiece
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

# A byte's stand-in character: U+0100 to U+01FF, none of which sentencepiece treats apart.
BYTE_CHARACTERS = [chr(256 + b) for b in range(256)]
# What the store of encoded pre-tokens may take, and what an entry takes besides its content.
KNOWN_BYTES = 48 << 20
ENTRY_BYTES = 200
IDS_AT_ONCE = 1 << 18


def load_ranks(path: str) -> list[bytes]:
    """Token bytes in rank order from a rank file: one base64 token and its rank a line."""
    with open(path, "rb") as lines:
        ranks = {int(rank): base64.b64decode(token) for token, rank in map(bytes.split, lines)}
    if sorted(ranks) != list(range(len(ranks))):
        raise ValueError(f"The ranks in {path} are not 0, 1, 2, ... without gaps")
    return [ranks[k] for k in range(len(ranks))]


def sentencepiece_model(tokens: list[bytes]) -> bytes:
    """The vocabulary as a serialised sentencepiece model whose ids are the ranks."""
    unknown = len(tokens)
    pieces = [_field(1, "".join(map(BYTE_CHARACTERS.__getitem__, t)).encode()) + _float(2, -k) for k, t in enumerate(tokens)]
    pieces.append(_field(1, b"<unk>") + _float(2, 0) + _number(3, 2))
    trainer = _number(3, 2) + _number(4, len(pieces)) + _number(40, unknown) + b"".join(_number(k, -1) for k in (41, 42, 43))
    normaliser = _field(1, b"identity") + b"".join(_number(k, 0) for k in (3, 4, 5))
    return b"".join(_field(1, p) for p in pieces) + _field(2, trainer) + _field(3, normaliser)


def _varint(value: int) -> bytes:
    value &= (1 << 64) - 1
    out = bytearray()
    while value > 127:
        out.append(value & 127 | 128)
        value >>= 7
    return bytes([*out, value])


def _number(field: int, value: int) -> bytes:
    return _varint(field << 3) + _varint(value)


def _float(field: int, value: float) -> bytes:
    return _varint(field << 3 | 5) + struct.pack("<f", value)


def _field(field: int, value: bytes) -> bytes:
    return _varint(field << 3 | 2) + _varint(len(value)) + value


class PreTokenIds(dict):
    """The ids of each pre-token as little-endian 32-bit numbers.  New ones are encoded when
    they are first asked for; past ``KNOWN_BYTES`` the store starts anew."""

    def __init__(self, model: bytes):
        super().__init__()
        self.size = 0
        self.encode = sentencepiece.SentencePieceProcessor(model_proto=model).encode

    def __missing__(self, pre_token: str) -> bytes:
        mapped = "".join(map(BYTE_CHARACTERS.__getitem__, pre_token.encode("utf-8", "surrogatepass")))
        ids = np.array(self.encode(mapped), dtype="<i4").tobytes()
        self.size += ENTRY_BYTES + 4 * len(pre_token) + len(ids)
        if self.size > KNOWN_BYTES:
            self.clear()
            self.size = 0
        else:
            self[pre_token] = ids
        return ids


@cache
def _pre_token_ids(model: bytes) -> PreTokenIds:
    return PreTokenIds(model)


class Decoder:
    """Turns ids back into bytes by looking all of them up at once."""

    def __init__(self, tokens: list[bytes]):
        self.data = np.frombuffer(b"".join(tokens), dtype=np.uint8)
        self.sizes = np.fromiter(map(len, tokens), dtype=np.int64, count=len(tokens))
        self.starts = np.cumsum(self.sizes) - self.sizes

    def decode(self, ids: np.ndarray) -> bytes:
        if len(ids) and not 0 <= ids.min() <= ids.max() < len(self.sizes):
            raise ValueError("An id is outside the vocabulary")
        return b"".join(self._bytes_of(ids[k : k + IDS_AT_ONCE]) for k in range(0, len(ids), IDS_AT_ONCE))

    def _bytes_of(self, ids: np.ndarray) -> bytes:
        sizes = self.sizes[ids]
        ends = np.cumsum(sizes)
        return self.data[np.repeat(self.starts[ids] - ends + sizes, sizes) + np.arange(ends[-1])].tobytes()


def _list_array(rows: list[bytes]) -> pa.ListArray:
    offsets = np.cumsum([0, *map(len, rows)]) // 4
    return pa.ListArray.from_arrays(pa.array(offsets, type=pa.int32()), pa.array(np.frombuffer(b"".join(rows), dtype="<i4")))


def encode_bpe(spark: SparkSession, text: Column, tokens: list[bytes], pattern: str = SPLIT_PATTERN) -> Column:
    """Token ids of a text column as ``array<int>``.

    Every match of ``pattern`` is encoded separately, and no string is special.  Null and
    empty texts have no ids.
    """
    model = spark.sparkContext.broadcast(sentencepiece_model(tokens))
    split = regex.compile(pattern).findall

    @F.arrow_udf("array<int>")
    def encode(texts: pa.Array) -> pa.Array:
        ids = _pre_token_ids(model.value)
        return _list_array([b"".join(map(ids.__getitem__, split(text.as_py() or ""))) for text in texts])

    return encode.asNondeterministic()(text)


def round_trip_bpe(spark: SparkSession, text: Column, tokens: list[bytes], pattern: str = SPLIT_PATTERN) -> Column:
    """``ids`` of a text column, as by ``encode_bpe``, and the bytes they decode to, as by
    ``decode_bpe``, in one struct and one Python stage.  Null has no ids and no bytes."""
    model, decoder = spark.sparkContext.broadcast(sentencepiece_model(tokens)), spark.sparkContext.broadcast(Decoder(tokens))
    split = regex.compile(pattern).findall

    @F.arrow_udf("ids array<int>, decoded binary")
    def both(texts: pa.Array) -> pa.Array:
        ids, decode = _pre_token_ids(model.value), decoder.value.decode
        rows = [b"".join(map(ids.__getitem__, split(text.as_py() or ""))) for text in texts]
        decoded = pa.array((decode(np.frombuffer(row, dtype="<i4")) for row in rows), type=pa.binary())
        return pa.StructArray.from_arrays([_list_array(rows), decoded], ["ids", "decoded"])

    return both.asNondeterministic()(text)


def decode_bpe(spark: SparkSession, ids: Column, tokens: list[bytes]) -> Column:
    """The bytes that token ids stand for.  Null gives null; an id outside the vocabulary
    is an error."""
    decoder = spark.sparkContext.broadcast(Decoder(tokens))

    @F.arrow_udf("binary")
    def decode(rows: pa.Array) -> pa.Array:
        texts = decoder.value
        return pa.array([None if row.values is None else texts.decode(row.values.to_numpy()) for row in rows], type=pa.binary())

    return decode.asNondeterministic()(ids)
