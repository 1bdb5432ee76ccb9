"""Token alignment between two tokenizers, and how firmly their ids belong together.

Both tokenizers cut the same bytes: a space and the text. Where a token of each
ends at the same byte, the id lists are cut into groups that stand for the same
text. Inside a group, tokens whose bytes overlap are linked. Counted over all
texts, the links show which ids of the two vocabularies correspond.

Neither vocabulary may join a visible character and a following space in one
token; both then cut before every space that follows a visible character, so
texts are aligned piece by piece and each new piece only once.
"""

from __future__ import annotations

import json
import re
from collections.abc import Iterator
from itertools import chain, compress, count
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from callmeter.llm.common import PRETOKENS, saved
from callmeter.llm.token_files import byte_characters

_SPACE = "▁"  # how sentencepiece writes a space
_CUTS = re.compile(r" (?<!\s )").split
_ID_BITS = 32  # a link is one number: the first id above these bits, the second below
_TEXTS = 200  # texts aligned before their results are handed on
_ROWS = 1000  # rows whose links are counted or scored at a time


class Alignment(NamedTuple):
    """Token and group counts of a text, its groups as text and its links as packed numbers."""

    n_a: int = 0
    n_b: int = 0
    n_groups: int = 0
    groups: str = ""
    links: bytes = b""


class Aligner:
    """Aligns a byte-level BPE tokenizer (its JSON text) with a sentencepiece model (its bytes)."""

    def __init__(self, tokenizer: str, model: bytes, capacity: int = 200_000):
        from sentencepiece import SentencePieceProcessor
        from tokenizers import Tokenizer

        first = Tokenizer.from_str(tokenizer)
        self.characters = byte_characters()
        as_byte = {chr(c): b for b, c in self.characters.items()}
        self.space = chr(self.characters[ord(" ")])
        special = {t["id"] for t in json.loads(tokenizer).get("added_tokens", [])}
        self.merge = first.model.tokenize
        self.a_bytes = {k: bytes(map(as_byte.__getitem__, t)) for t, k in first.get_vocab().items() if k not in special}
        self.second = SentencePieceProcessor(model_proto=model)
        pieces = [self.second.id_to_piece(k) for k in range(self.second.get_piece_size())]
        self.b_bytes = [bytes([int(p[3:5], 16)]) if self.second.is_byte(k) else p.replace(_SPACE, " ").encode()
                        for k, p in enumerate(pieces)]
        self.a_sizes = np.zeros(max(self.a_bytes) + 1, dtype=np.int64)
        self.a_sizes[list(self.a_bytes)] = [len(t) for t in self.a_bytes.values()]
        self.b_sizes = np.array([len(t) for t in self.b_bytes])
        self.lone_space = self.second.piece_to_id(_SPACE)
        if any(re.search(r"\S ", t.decode("utf-8", "replace")) for t in (*self.a_bytes.values(), *self.b_bytes)):
            raise ValueError("a token joins a visible character and a following space")
        self.split, self.capacity = regex.compile(PRETOKENS).findall, capacity
        self.known: dict[str, Alignment | None] = {}  # by the piece without its leading space

    def _first_ids(self, piece: str) -> list[int]:
        if piece.isascii() and piece[1:].isalpha():
            return [t.id for t in self.merge(self.space + piece[1:])]
        pretokens = self.split(piece)
        return [t.id for p in pretokens for t in self.merge(p.encode().decode("latin-1").translate(self.characters))]

    def _align(self, pieces: list[str], b_lists: list[list[int]]) -> Iterator[Alignment | None]:
        """The alignment of each piece, or None where a tokenizer changes its bytes.

        All pieces are aligned at once, as if they were one text: their ends are shared.
        """
        raw, a_lists = [p.encode() for p in pieces], [self._first_ids(p) for p in pieces]
        intact = [b"".join(map(self.a_bytes.__getitem__, a)) == b"".join(map(self.b_bytes.__getitem__, b)) == r
                  for a, b, r in zip(a_lists, b_lists, raw)]
        a_ids = np.fromiter(chain.from_iterable(compress(a_lists, intact)), dtype=np.int64)
        b_ids = np.fromiter(chain.from_iterable(compress(b_lists, intact)), dtype=np.int64)
        a_ends, b_ends = np.cumsum(self.a_sizes[a_ids]), np.cumsum(self.b_sizes[b_ids])
        a_index, b_index = dict(zip(a_ends.tolist(), count(1))), dict(zip(b_ends.tolist(), count(1)))
        shared = sorted(a_index.keys() & b_index.keys())
        a_to = np.fromiter(map(a_index.__getitem__, shared), dtype=np.int64, count=len(shared))
        b_to = np.fromiter(map(b_index.__getitem__, shared), dtype=np.int64, count=len(shared))
        # Groups as text: the first tokenizer's ids of each group, then the second's.
        a_group, b_group = np.searchsorted(a_to, np.arange(len(a_ids)), "right"), np.searchsorted(b_to, np.arange(len(b_ids)), "right")
        ids, marks = np.zeros(len(a_ids) + len(b_ids), dtype=np.int64), np.full(len(a_ids) + len(b_ids), ",")
        ids[np.arange(len(a_ids)) + np.concatenate([[0], b_to])[a_group]] = a_ids
        ids[np.arange(len(b_ids)) + a_to[b_group]] = b_ids
        marks[a_to + np.concatenate([[0], b_to])[:-1] - 1] = "|"
        marks[a_to + b_to - 1] = ";"
        written = [f"{k}{m}" for k, m in zip(ids.tolist(), marks.tolist())]
        # Between two neighbouring ends of either kind lies exactly one token of each: a linked pair.
        edges = np.union1d(a_ends, b_ends)
        links = a_ids[np.searchsorted(a_ends, edges)] << _ID_BITS | b_ids[np.searchsorted(b_ends, edges)]
        ends = np.cumsum(np.fromiter(map(len, compress(raw, intact)), dtype=np.int64))
        groups, edge = np.searchsorted(shared, ends) + 1, np.searchsorted(edges, ends) + 1
        bounds = zip(*(np.concatenate([[0], x]).tolist() for x in (a_to[groups - 1], b_to[groups - 1], groups, edge)))
        a, b, g, e = next(bounds)
        for whole in intact:
            if not whole:
                yield None
                continue
            a_next, b_next, g_next, e_next = next(bounds)
            yield Alignment(a_next - a, b_next - b, g_next - g, "".join(written[a + b:a_next + b_next])[:-1],
                            links[e:e_next].tobytes())
            a, b, g, e = a_next, b_next, g_next, e_next

    def __call__(self, texts: list[str | None]) -> list[Alignment]:
        """The alignment of each whole text; empty for null and empty texts and for texts that a tokenizer changes."""
        split = [self._pieces(t) if t else [] for t in texts]
        met = set(chain.from_iterable(split))
        new = [p for p in met if p not in self.known]
        if len(self.known) + len(new) > self.capacity:
            self.known.clear()
            new = list(met)
        encoded = [ids if piece else [self.lone_space] for piece, ids in zip(new, self.second.encode(new, num_threads=1))]
        self.known.update(zip(new, self._align([" " + p for p in new], encoded)))
        return [self._joined([self.known[p] for p in pieces]) for pieces in split]

    @staticmethod
    def _pieces(text: str) -> list[str]:
        """The pieces of a space and ``text``, each without its leading space."""
        first, *rest = _CUTS(" " + text)
        return [first[1:], *rest] if first else rest

    @staticmethod
    def _joined(parts: list[Alignment | None]) -> Alignment:
        if not parts or None in parts:
            return Alignment()
        n_a, n_b, n_groups, groups, links = zip(*parts)
        return Alignment(sum(n_a), sum(n_b), sum(n_groups), ";".join(groups), b"".join(links))


def align_texts(text: Column, tokenizer: str, model: bytes) -> Column:
    """How two tokenizers cut each whole text, as a struct.

    ``tokenizer`` is the JSON text of a byte-level BPE tokenizer, ``model`` a
    sentencepiece model; both read a space and the text, without special tokens.
    ``n_a``, ``n_b`` and ``n_groups`` count tokens and groups; ``groups`` lists them
    as ``a1,a2|b1;a3|b2``. ``links`` holds a number for each pair of ids whose tokens
    overlap (see :func:`linked_ids`), ``times`` how many such tokens there are. Null
    and empty texts, and texts whose bytes a tokenizer changes, have no tokens.
    """
    fields = [("n_a", pa.int64()), ("n_b", pa.int64()), ("n_groups", pa.int64()), ("groups", pa.string())]

    @F.arrow_udf("struct<n_a:bigint,n_b:bigint,n_groups:bigint,groups:string,links:array<bigint>,times:array<int>>")
    def align(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        of = Aligner(tokenizer, model)
        for texts in batches:
            # A few texts at a time, so that a batch is never held as Python objects.
            for start in range(0, len(texts), _TEXTS) or [0]:
                found = of(texts[start:start + _TEXTS].to_pylist())
                columns = [pa.array([getattr(f, name) for f in found], type=kind) for name, kind in fields]
                counted = [np.unique(np.frombuffer(f.links, dtype="<i8"), return_counts=True) for f in found]
                ends = pa.array(np.cumsum([0, *(len(links) for links, _ in counted)], dtype=np.int32))
                columns += [pa.ListArray.from_arrays(ends, pa.array(np.concatenate([np.zeros(0, kind), *(c[k] for c in counted)],
                                                                                   dtype=kind, casting="unsafe")))
                            for k, kind in enumerate((np.int64, np.int32))]
                yield pa.StructArray.from_arrays(columns, names=[*(name for name, _ in fields), "links", "times"])

    return align.asNondeterministic()(text)


def linked_ids(aligned: DataFrame) -> DataFrame:
    """Which ids are linked over all rows of ``aligned``, and how often.

    Returns (link, a_id, b_id, n, is_best): ``is_best`` marks the pairs with the
    highest count of their ``b_id``, ties included. Counted per batch of rows
    before the shuffle, so frequent pairs cost no more than rare ones.
    """

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, len(batch), _ROWS):
                links, times = (batch.column(k)[start:start + _ROWS].flatten().to_numpy() for k in (0, 1))
                known, at = np.unique(links, return_inverse=True)
                n = np.bincount(at, weights=times, minlength=len(known)).astype(np.int64)
                yield pa.RecordBatch.from_arrays([pa.array(known), pa.array(n)], ["link", "n"])

    counts = saved(aligned.select("links", "times").mapInArrow(counted, "link bigint, n bigint").groupBy("link").agg(
        F.sum("n").alias("n")).select(
        "link", F.shiftright("link", _ID_BITS).cast("int").alias("a_id"),
        F.col("link").bitwiseAND(F.lit((1 << _ID_BITS) - 1)).cast("int").alias("b_id"), "n"), "linked-ids")
    return (counts.join(counts.groupBy("b_id").agg(F.max("n").alias("most")), "b_id")
            .select("link", "a_id", "b_id", "n", (F.col("n") == F.col("most")).alias("is_best")))


def score_links(aligned: DataFrame, counts: DataFrame, most_pairs: int = 4_000_000) -> DataFrame:
    """Replace ``links`` and ``times`` of ``aligned`` by ``n_links``, ``n_best`` and ``count_sum``.

    ``n_links`` counts a row's links, ``n_best`` those that ``counts`` marks as best;
    ``count_sum`` adds up the counts of all. Up to ``most_pairs`` pairs are sent to
    every task as a sorted table (17 bytes each); more are joined. ``aligned`` should
    be a stored table.
    """
    if counts.count() > most_pairs:
        return _joined_scores(aligned, counts)
    table = counts.select("link", "n", "is_best").toArrow().sort_by("link")
    known, n, is_best = (table[c].to_numpy() for c in ("link", "n", "is_best"))

    @F.arrow_udf("struct<n_links:bigint,n_best:bigint,count_sum:bigint>")
    def score(batches: Iterator[tuple[pa.Array, pa.Array]]) -> Iterator[pa.Array]:
        for links, times in batches:
            for start in range(0, len(links), _ROWS) or [0]:
                part, many = links[start:start + _ROWS], times[start:start + _ROWS].flatten().to_numpy().astype(np.int64)
                at = np.searchsorted(known, part.flatten().to_numpy())
                ends = np.concatenate([[0], np.cumsum(part.value_lengths().to_numpy())])
                sums = [np.diff(np.concatenate([[0], np.cumsum(v)])[ends]) for v in (many, many * is_best[at], many * n[at])]
                yield pa.StructArray.from_arrays([pa.array(s) for s in sums], names=["n_links", "n_best", "count_sum"])

    others = [c for c in aligned.columns if c not in ("links", "times")]
    return aligned.select(*others, score("links", "times").alias("_score")).select(*others, "_score.*")


def _joined_scores(aligned: DataFrame, counts: DataFrame) -> DataFrame:
    """As :func:`score_links`, by a join of numbered rows."""
    rows = saved(aligned.withColumn("_row", F.monotonically_increasing_id()), "aligned-rows")
    links = rows.select("_row", F.explode(F.arrays_zip("links", "times")).alias("_link")).select("_row", "_link.*").withColumnRenamed("links", "link")
    sums = links.join(counts, "link").groupBy("_row").agg(
        F.sum("times").alias("n_links"), F.sum(F.when(F.col("is_best"), F.col("times")).otherwise(0)).alias("n_best"),
        F.sum(F.col("times") * F.col("n")).alias("count_sum"))
    return (rows.drop("links", "times").join(sums, "_row", "left").drop("_row")
            .fillna(0, ["n_links", "n_best", "count_sum"]))
