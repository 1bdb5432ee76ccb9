"""Table access and batch helpers shared by the corpus operators."""

from __future__ import annotations

import re
import string
from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame, SparkSession

from callmeter.session import scratch_location


_BATCH_ROWS = "spark.sql.execution.arrow.maxRecordsPerBatch"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """The table ``name`` in ``folder``.

    Texts are long: unless the session says otherwise, Python workers get them in
    batches of 1,000 rows, since Spark and the worker each hold whole batches.
    """
    if spark.conf.get(_BATCH_ROWS, None) is None:
        spark.conf.set(_BATCH_ROWS, 1000)
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def saved(df: DataFrame, purpose: str) -> DataFrame:
    """Write ``df`` as Parquet to the shared checkpoint folder and read it back.

    Later steps start from the stored rows, so a lost executor costs no
    recomputation of what came before.
    """
    path = scratch_location(df.sparkSession, purpose)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def int_lists(lists: list[bytes]) -> pa.Array:
    """An ``array<int>`` column from rows of packed little-endian 32-bit integers."""
    offsets = np.zeros(len(lists) + 1, dtype=np.int32)
    np.cumsum([len(x) // 4 for x in lists], out=offsets[1:])
    values = np.frombuffer(b"".join(lists), dtype="<i4")
    return pa.ListArray.from_arrays(pa.array(offsets), pa.array(values, type=pa.int32()))


#: Pre-tokens of byte-level BPE: contractions, words, numbers, symbols and white space.
PRETOKENS = (r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+"""
             r"""| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+""")

_SLICE_BYTES = 4_000_000  # bytes of texts encoded at a time

#: Splits at spaces that don't follow other white space.
_CUTS = re.compile(r"(?<!\s)(?= )").split

#: A space and letters, the commonest pre-token.
_WORD = re.compile(r" [A-Za-zÀ-ÖØ-öø-ʯ]+").fullmatch

_LETTER, _STOP = np.zeros((2, 256), dtype=bool)
_LETTER[list(string.ascii_letters.encode())] = True
_STOP[list(b'\n!"),.:;?]')] = True

#: White space outside ASCII, its UTF-8 bytes read as one number.
_WIDE_SPACES = np.array([int.from_bytes(chr(c).encode()) for c in range(0x80, 0xD800) if chr(c).isspace()])


def slices(sizes: np.ndarray, limit: int) -> Iterator[slice]:
    """Consecutive rows with ``sizes`` of about ``limit`` together, one row at least."""
    start, total = 0, np.cumsum(sizes)
    while start < len(sizes):
        before = total[start - 1] if start else 0
        end = max(start + 1, int(np.searchsorted(total, before + limit, side="right")))
        yield slice(start, end)
        start = end


def _piece_offsets(data: np.ndarray, texts: np.ndarray) -> np.ndarray:
    """Where the pieces of texts begin in their UTF-8 bytes, and the end; ``texts`` are the offsets of the texts.

    A piece begins with each text, at a space that doesn't follow other white
    space, and at a punctuation mark or line break after an ASCII letter.
    """
    begins = np.zeros(len(data) + 1, dtype=bool)
    begins[1:-1] = _LETTER[data[:-1]] & _STOP[data[1:]]
    at = np.flatnonzero(data[1:] == 0x20) + 1
    before = data[at - 1]
    begins[at[(before > 0x20) & (before < 0x80)]] = True
    at = at[before >= 0x80]
    last = data[at - 2].astype(np.int32) << 8 | data[at - 1]
    begins[at[~np.isin(last, _WIDE_SPACES) & ~np.isin(data[at - 3].astype(np.int32) << 16 | last, _WIDE_SPACES)]] = True
    begins[texts] = True
    return np.flatnonzero(begins).astype(np.int32)


class CachedEncoder:
    """Encodes texts to packed little-endian 32-bit ids, each distinct piece of them once.

    No pre-token runs from a visible character into a following space, nor from
    a letter into punctuation, so texts can be cut there and the pieces encoded
    on their own. A run of white space is never cut: it can be one token.
    Pieces repeat far more often than texts: Arrow finds the distinct ones, most
    of them are in a cache, and only new ones are split by ``pattern``.
    ``encode`` turns a list of new pre-tokens into their ids. When the cache
    holds more than ``capacity`` entries, only those used last are kept.
    ``pattern`` must take a space and the letters after it as one pre-token.
    """

    def __init__(self, encode: Callable[[list[str]], Iterable[bytes]], pattern: str = PRETOKENS,
                 capacity: int = 60_000):
        self.encode, self.capacity = encode, capacity
        self.split = regex.compile(pattern).findall
        self.known: dict[str, bytes] = {}  # pieces and pre-tokens

    def _of_pieces(self, pieces: list[str]) -> list[bytes]:
        known = self.known
        new = {p for p in pieces if p not in known}
        split = {p: self.split(p) for p in new if not _WORD(p)}
        pretokens = list(new - split.keys() | {t for ts in split.values() for t in ts if t not in known})
        known.update(zip(pretokens, self.encode(pretokens)))
        known.update([(p, b"".join([known[t] for t in ts])) for p, ts in split.items()])
        ids = [known[p] for p in pieces]
        if len(known) > self.capacity:
            self.known = dict(zip(pieces, ids))
        return ids

    def __call__(self, text: str | None) -> bytes:
        return b"".join(self._of_pieces(_CUTS(text or "")))

    def _of_texts(self, texts: pa.Array, end: bytes) -> pa.Array:
        _, offsets, data = texts.buffers()
        offsets = np.frombuffer(offsets, dtype=np.int32)[texts.offset:texts.offset + len(texts) + 1]
        data = np.frombuffer(data or b"", dtype=np.uint8)[offsets[0]:offsets[-1]]
        offsets = offsets - offsets[0]
        at = _piece_offsets(data, offsets)
        pieces = pa.StringArray.from_buffers(len(at) - 1, pa.py_buffer(at), pa.py_buffer(data)).dictionary_encode()
        ids = self._of_pieces(pieces.dictionary.to_numpy(zero_copy_only=False).tolist())
        # The end of each text is one more piece.
        ends = np.searchsorted(at, offsets)
        order = np.insert(pieces.indices.to_numpy(), ends[1:], len(ids))
        found = int_lists([*ids, end]).take(pa.array(order))
        return pa.ListArray.from_arrays(found.offsets.take(pa.array(ends + np.arange(len(ends)))), found.values)

    def lists(self, texts: pa.Array, end: bytes = b"") -> Iterator[pa.Array]:
        """Arrays of id lists for ``texts``, each list followed by ``end``.

        Only the ids of a few megabytes of texts are held at a time, however many ``texts`` there are.
        """
        texts = texts.cast(pa.string()).fill_null("")
        sizes = pc.binary_length(texts).to_numpy(zero_copy_only=False)
        for part in slices(sizes, _SLICE_BYTES) if len(texts) else [slice(0, 0)]:
            yield self._of_texts(texts[part], end) if len(texts) else int_lists([])
