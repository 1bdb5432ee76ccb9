"""Byte-level BPE encoding and decoding with a sentencepiece model built from a vocabulary.

A rank file lists byte strings with their merge ranks. From it a sentencepiece
BPE model is serialised directly: each byte becomes one character, each byte
string a piece whose score is its negative rank, and the text is not
normalised. Sentencepiece then merges the pair with the highest score first,
which is the pair with the lowest rank. Texts are cut into pre-tokens, each
encoded on its own; decoding looks the bytes of every id up again.
"""

from __future__ import annotations

import base64
import struct
from array import array
from collections.abc import Iterator

import pyarrow as pa
import sentencepiece
from pyspark.sql import Column
from pyspark.sql import functions as F

from callmeter.llm.common import PRETOKENS, CachedEncoder

# Each byte is written as the character this far above it, clear of control
# characters and white space.
_BYTE_BASE = 0x100
_CHARACTERS = {b: _BYTE_BASE + b for b in range(256)}

# Piece types and the model type of sentencepiece's format.
_NORMAL, _UNKNOWN, _BPE = 1, 2, 2


def read_ranks(path: str) -> list[bytes]:
    """Byte strings of a rank file in the order of their ranks, which must run from 0 without gaps."""
    ranks: dict[int, bytes] = {}
    with open(path, "rb") as lines:
        for line in lines:
            if line.strip():
                token, rank = line.split()
                ranks[int(rank)] = base64.b64decode(token)
    return [ranks[k] for k in range(len(ranks))]


def as_characters(token: bytes) -> str:
    return token.decode("latin-1").translate(_CHARACTERS)


def _varint(n: int) -> bytes:
    out = bytearray()
    while n > 0x7F:
        out.append(n & 0x7F | 0x80)
        n >>= 7
    out.append(n)
    return bytes(out)


def _field(number: int, value: int | float | bytes) -> bytes:
    """One field of a protocol buffer message: an integer, a 32-bit float or bytes."""
    if isinstance(value, float):
        return _varint(number << 3 | 5) + struct.pack("<f", value)
    if isinstance(value, int):
        return _varint(number << 3) + _varint(value)
    return _varint(number << 3 | 2) + _varint(len(value)) + value


def build_model(vocabulary: list[bytes]) -> bytes:
    """A serialised sentencepiece BPE model whose piece ids are the ranks of ``vocabulary``.

    The unknown piece that the format demands follows the last rank; as all
    256 bytes must be in the vocabulary, it is never used.
    """
    pieces = [_field(1, as_characters(token).encode()) + _field(2, float(-rank)) + _field(3, _NORMAL)
              for rank, token in enumerate(vocabulary)]
    pieces.append(_field(1, b"<unk>") + _field(2, 0.0) + _field(3, _UNKNOWN))
    trainer = _field(3, _BPE) + _field(4, len(pieces)) + _field(40, len(vocabulary))
    normalizer = _field(1, b"identity") + _field(3, 0) + _field(4, 0) + _field(5, 0)
    return b"".join(_field(1, p) for p in pieces) + _field(2, trainer) + _field(3, normalizer)


class ByteBpe:
    """Encodes texts to ids and ids to bytes with the model of one vocabulary."""

    def __init__(self, vocabulary: list[bytes], model: bytes, pattern: str = PRETOKENS):
        self.vocabulary = vocabulary
        self.ranks = {token: rank for rank, token in enumerate(vocabulary)}
        self.processor = sentencepiece.SentencePieceProcessor(model_proto=model)
        self.encode = CachedEncoder(self._encode_pretokens, pattern)

    def _encode_pretokens(self, pretokens: list[str]) -> list[bytes]:
        raw = [p.encode() for p in pretokens]
        merged = iter(self.processor.encode([as_characters(p) for p in raw if p not in self.ranks], num_threads=1))
        return [array("i", (self.ranks[p],) if p in self.ranks else next(merged)).tobytes() for p in raw]

    def decode(self, ids: list[int]) -> bytes:
        return b"".join(map(self.vocabulary.__getitem__, ids))


def encode_text(text: Column, vocabulary: list[bytes], pattern: str = PRETOKENS) -> Column:
    """The ids of each whole text as ``array<int>``; empty for null and empty texts.

    There are no special tokens: text that looks like one is ordinary text.
    The model travels with the tasks, so executors need no copy of the file.
    """
    model = build_model(vocabulary)

    @F.arrow_udf("array<int>")
    def encode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        bpe = ByteBpe(vocabulary, model, pattern)
        for texts in batches:
            yield from bpe.encode.lists(texts)

    return encode.asNondeterministic()(text)


def encode_and_decode(text: Column, vocabulary: list[bytes], pattern: str = PRETOKENS) -> Column:
    """Each whole text's ids and the bytes they decode to, as ``struct<ids: array<int>, decoded: binary>``.

    One Python worker does both, a few texts at a time, so that a task needs no
    second worker and no second copy of the ids. Null and empty texts give empty values.
    """
    model = build_model(vocabulary)

    @F.arrow_udf("struct<ids:array<int>,decoded:binary>")
    def convert(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        bpe = ByteBpe(vocabulary, model, pattern)
        for texts in batches:
            for ids in bpe.encode.lists(texts):
                decoded = pa.array([bpe.decode(x.values.to_numpy().tolist()) for x in ids], type=pa.binary())
                yield pa.StructArray.from_arrays([ids, decoded], names=["ids", "decoded"])

    return convert.asNondeterministic()(text)


def decode_ids(ids: Column, vocabulary: list[bytes]) -> Column:
    """The UTF-8 bytes that each list of ids stands for; empty for null and empty lists."""

    @F.arrow_udf("binary")
    def decode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for lists in batches:
            yield pa.array([b"".join(map(vocabulary.__getitem__, x.values.to_numpy().tolist())) if x.is_valid else b""
                            for x in lists], type=pa.binary())

    return decode(ids)
