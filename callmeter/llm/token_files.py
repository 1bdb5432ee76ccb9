"""Token ids in compressed binary files.

Ids are written with a canonical Huffman code of limited length, made from
their counts over all documents. A document is a block of its own that starts
at a byte boundary, with the bit offset of every ``CHECKPOINT``-th id beside
it, so that a reader can start at any of them and decode many stretches side
by side with one lookup table.

A file holds the blocks of consecutive documents and ends with its index: code
lengths, then document ids, lengths and checkpoints as an Arrow stream, the
length of both and ``MAGIC``.
"""

from __future__ import annotations

import struct
import uuid
import zlib
from array import array
from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from callmeter.llm.common import CachedEncoder, saved, slices
from callmeter.sinks.files import open_filesystem, qualified_folder

MAGIC = b"HUFTOK01"
CHECKPOINT = 512
_SLICE = 400_000  # ids encoded or decoded at a time

_BLOCKS = pa.schema([("doc_id", pa.int64()), ("n_tokens", pa.int64()), ("n_bytes", pa.int64()),
                     ("checkpoints", pa.list_(pa.int64()))])


def byte_characters() -> dict[int, int]:
    """The character that byte-level vocabularies write for each byte: itself if visible, else one from 256 on."""
    visible = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    hidden = [b for b in range(256) if b not in visible]
    return {b: b for b in visible} | {b: 256 + k for k, b in enumerate(hidden)}


def tokenize(text: Column, tokenizer: str, end_id: int | None = None) -> Column:
    """Ids of each whole text as ``array<int>`` by a byte-level BPE tokenizer, given as its JSON text.

    Special tokens are neither added nor recognised inside texts. ``end_id`` is
    appended to every text; null and empty texts have no other id.
    """
    end = b"" if end_id is None else struct.pack("<i", end_id)

    @F.arrow_udf("array<int>")
    def ids(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        from tokenizers import Tokenizer

        merge = Tokenizer.from_str(tokenizer).model.tokenize
        characters = np.array([c for _, c in sorted(byte_characters().items())], dtype="<u2")

        def merged(pretokens: list[str]) -> Iterator[bytes]:
            _, offsets, data = pa.array(pretokens, type=pa.string()).buffers()
            written = characters[np.frombuffer(data or b"", dtype=np.uint8)].tobytes().decode("utf-16-le")
            for a, b in pairwise(np.frombuffer(offsets, dtype=np.int32)[:len(pretokens) + 1].tolist()):
                yield array("i", [t.id for t in merge(written[a:b])]).tobytes()

        encode = CachedEncoder(merged)
        for texts in batches:
            yield from encode.lists(texts, end)

    return ids.asNondeterministic()(text)


def code_lengths(counts: np.ndarray, max_bits: int) -> np.ndarray:
    """Huffman code length of each symbol, at most ``max_bits``; 0 for symbols that never occur.

    Package-merge: at every level, pairs of the level below are merged with the
    symbols in order of weight. The cheapest 2n - 2 entries of the last level
    are followed back; each time a symbol is among them, its code grows by one.
    """
    symbols = np.flatnonzero(counts)
    lengths = np.zeros(len(counts), dtype=np.uint8)
    if len(symbols) < 2:
        lengths[symbols] = 1
        return lengths
    symbols = symbols[np.argsort(counts[symbols], kind="stable")]
    weights = counts[symbols].astype(np.float64)
    levels, entries = [], weights
    for _ in range(max_bits):
        is_symbol = np.ones(len(weights), dtype=bool) if not levels else from_symbols
        levels.append(is_symbol)
        pairs = entries[: len(entries) // 2 * 2].reshape(-1, 2).sum(axis=1)
        merged = np.concatenate([weights, pairs])
        order = np.argsort(merged, kind="stable")
        entries, from_symbols = merged[order], order < len(weights)
    take, out = 2 * len(symbols) - 2, np.zeros(len(symbols), dtype=np.uint8)
    for is_symbol in reversed(levels):
        chosen = int(is_symbol[:take].sum())
        out[:chosen] += 1
        take = 2 * (take - chosen)
    lengths[symbols] = out
    return lengths


class HuffmanCode:
    """The canonical code that a table of code lengths defines."""

    def __init__(self, lengths: np.ndarray):
        self.lengths = lengths
        self.max_bits = int(lengths.max(initial=1))
        self.symbols = np.flatnonzero(lengths)
        self.symbols = self.symbols[np.argsort(lengths[self.symbols], kind="stable")]
        spans = np.int64(1) << (self.max_bits - lengths[self.symbols].astype(np.int64))
        self.spans = spans
        self.codes = np.zeros(len(lengths), dtype=np.int64)
        self.codes[self.symbols] = (np.cumsum(spans) - spans) // spans

    def encode(self, ids: np.ndarray, sizes: np.ndarray) -> tuple[bytes, np.ndarray, np.ndarray]:
        """Blocks of consecutive documents with ``sizes`` ids each.

        Returns the bytes of all blocks, the bytes of each, and the bit at which
        each id starts within its block.
        """
        bits = self.lengths[ids].astype(np.int64)
        ends = np.concatenate([[0], np.cumsum(bits)])
        firsts = np.concatenate([[0], np.cumsum(sizes)])
        n_bytes = (np.diff(ends[firsts]) + 7) // 8
        within = ends[:-1] - np.repeat(ends[firsts[:-1]], sizes)
        at = within + 8 * np.repeat(np.cumsum(n_bytes) - n_bytes, sizes)
        word = self.codes[ids] << (32 - bits - (at & 7))
        total, first = int(n_bytes.sum()), at >> 3
        out = np.zeros(total + 4)
        for k in range(4):
            out[k:] += np.bincount(first, weights=(word >> (24 - 8 * k)) & 255, minlength=total + 4)[: total + 4 - k]
        return out[:total].astype(np.uint8).tobytes(), n_bytes, within

    def decoder(self):
        """A function from (bytes, bit offsets, counts) to the ids that start at each offset, in order."""
        table = np.repeat(self.symbols, self.spans).astype(np.int32)
        table = np.concatenate([table, np.zeros((1 << self.max_bits) - len(table), dtype=np.int32)])
        lengths, drop = self.lengths.astype(np.int64), 32 - self.max_bits

        def decode(data: bytes, offsets: np.ndarray, counts: np.ndarray) -> np.ndarray:
            raw = np.frombuffer(data + bytes(4), dtype=np.uint8).astype(np.int64)
            order = np.argsort(-counts, kind="stable")
            at, left = offsets[order].copy(), counts[order]
            target = (np.cumsum(counts) - counts)[order]
            out = np.zeros(int(counts.sum()), dtype=np.int32)
            for step in range(int(counts.max(initial=0))):
                live = int(np.searchsorted(-left, -step, side="left"))
                here = at[:live]
                byte = here >> 3
                word = raw[byte] << 24 | raw[byte + 1] << 16 | raw[byte + 2] << 8 | raw[byte + 3]
                ids = table[((word << (here & 7)) & 0xFFFFFFFF) >> drop]
                out[target[:live] + step] = ids
                at[:live] += lengths[ids]
            return out

        return decode


def count_ids(tokens: DataFrame) -> np.ndarray:
    """How often each id occurs in the ``ids`` of all rows; as many numbers as the largest id needs."""

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(0, dtype=np.int64)
        for batch in batches:
            part = np.bincount(batch.column(0).flatten().to_numpy(zero_copy_only=False))
            if len(part) > len(total):
                total = np.pad(total, (0, len(part) - len(total)))
            total[: len(part)] += part
        ids = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(ids), pa.array(total[ids])], ["id", "n"])

    rows = (tokens.select("ids").mapInArrow(counted, "id bigint, n bigint")
            .groupBy("id").agg(F.sum("n").alias("n")).collect())
    counts = np.zeros(max([r.id for r in rows], default=-1) + 1, dtype=np.int64)
    for row in rows:
        counts[row.id] = row.n
    return counts


def _range_bounds(tokens: DataFrame, n: int) -> np.ndarray:
    """Values of ``doc_id`` that cut the rows into ``n`` ranges of about the same size."""
    shares = [k / n for k in range(1, n)]
    found = tokens.select(F.percentile_approx("doc_id", shares, 100 * n)).first()[0] if shares else None
    return np.array(found or [], dtype=np.int64)


def _in_ranges(tokens: DataFrame, n: int, width: int) -> DataFrame:
    """The rows (doc_id, ids) in ``n`` partitions that ascend by ``doc_id``, sorted by both.

    Ids are packed into ``width`` bytes each, the highest first: so they sort
    like the lists, and less has to be shuffled.
    """
    bounds = _range_bounds(tokens, n)

    def packed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            doc_ids, lists = batch.columns
            # Rows without a document id sort first.
            place = np.searchsorted(bounds, doc_ids.fill_null(np.iinfo(np.int64).min).to_numpy())
            ids = lists.flatten().to_numpy(zero_copy_only=False).astype(">u4").view(np.uint8).reshape(-1, 4)
            ends = np.cumsum(lists.value_lengths().fill_null(0).to_numpy(zero_copy_only=False)) * width
            offsets = np.concatenate([[0], ends]).astype(np.int32)
            data = pa.py_buffer(ids[:, 4 - width:].tobytes())
            yield pa.RecordBatch.from_arrays(
                [pa.array(place, type=pa.int32()), doc_ids,
                 pa.BinaryArray.from_buffers(pa.binary(), len(lists), [None, pa.py_buffer(offsets), data])],
                names=["place", "doc_id", "ids"])

    return (tokens.mapInArrow(packed, "place int, doc_id bigint, ids binary").repartitionById(n, F.col("place"))
            .select("doc_id", "ids").sortWithinPartitions("doc_id", "ids"))


def _encoded(batches: Iterator[pa.RecordBatch], lengths: np.ndarray,
             width: int) -> Iterator[tuple[pa.RecordBatch, bytes]]:
    """The documents (doc_id, ids of ``width`` bytes) of ``batches`` as index rows and the bytes of their blocks."""
    code = HuffmanCode(lengths)
    for batch in batches:
        packed = batch.column(1)
        _, offsets, data = packed.buffers()
        firsts = np.frombuffer(offsets, dtype=np.int32)[packed.offset:packed.offset + len(packed) + 1].astype(np.int64)
        raw = np.frombuffer(data or b"", dtype=np.uint8)[firsts[0]:firsts[-1]].reshape(-1, width)
        firsts = (firsts - firsts[0]) // width
        sizes, ids = np.diff(firsts), np.zeros((len(raw), 4), dtype=np.uint8)
        ids[:, 4 - width:] = raw
        ids = ids.view(">u4").ravel().astype(np.int32)
        for part in slices(sizes, _SLICE):
            size = sizes[part]
            data, n_bytes, within = code.encode(ids[firsts[part.start]:firsts[part.stop]], size)
            starts = firsts[part.start:part.stop] - firsts[part.start]
            marks = [within[s:s + n:CHECKPOINT] for s, n in zip(starts, size)]
            yield pa.RecordBatch.from_arrays([batch.column(0)[part], pa.array(size), pa.array(n_bytes),
                                              pa.array(marks, type=pa.list_(pa.int64()))], schema=_BLOCKS), data


def write_token_files(tokens: DataFrame, folder: str, tokens_per_file: int = 8_000_000,
                      max_bits: int = 18) -> DataFrame:
    """Write the ``ids`` of each row of ``tokens`` (doc_id, ids) to files in ascending ``doc_id`` order.

    ``tokens`` is read more than once and should be a stored table. Returns one
    row per file: (position, path, n_documents, n_tokens), positions ascending
    with the documents. Rows without a ``doc_id`` come first; rows with
    equal ids follow their tokens. A document without ids has an empty
    block. An empty table gives no files.
    """
    folder = qualified_folder(tokens.sparkSession, folder)
    counts = count_ids(tokens)
    bits = max(max_bits, int(np.count_nonzero(counts)).bit_length())
    lengths = code_lengths(counts, bits)
    width = max(1, -(-(len(counts) - 1).bit_length() // 8))

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        filesystem, base = open_filesystem(folder)
        position, index, out = TaskContext.get().partitionId(), [], None
        path = f"{base.rstrip('/')}/tokens-{position:06d}.bin"
        temporary = f"{path}.{uuid.uuid4().hex}.tmp"
        for rows, data in _encoded(batches, lengths, width):
            if out is None:
                filesystem.create_dir(base, recursive=True)
                out = filesystem.open_output_stream(temporary)
            index.append(rows)
            out.write(data)
        if out is None:
            return
        table = pa.Table.from_batches(index)
        sink = pa.BufferOutputStream()
        with pa.ipc.new_stream(sink, _BLOCKS) as stream:
            stream.write_table(table)
        code, blocks = zlib.compress(lengths.tobytes()), sink.getvalue().to_pybytes()
        out.write(code + blocks + struct.pack("<QQ", len(code), len(blocks)) + MAGIC)
        out.close()
        filesystem.move(temporary, path)
        yield pa.RecordBatch.from_pylist([{"position": position, "path": path, "n_documents": table.num_rows,
                                           "n_tokens": sum(table["n_tokens"].to_pylist())}])

    files = max(1, -(-int(counts.sum()) // tokens_per_file))
    return saved(_in_ranges(tokens.select(F.col("doc_id").cast("bigint"), "ids"), files, width)
                 .mapInArrow(write, "position bigint, path string, n_documents bigint, n_tokens bigint"), "token-files")


def read_token_files(spark: SparkSession, folder: str, files: DataFrame) -> DataFrame:
    """The documents in ``files`` (as returned by the writer): (doc_id, start, ids).

    ``start`` is the number of ids in all documents before this one.
    """
    folder = qualified_folder(spark, folder)

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        filesystem, _ = open_filesystem(folder)
        for row in (r for batch in batches for r in batch.to_pylist()):
            with filesystem.open_input_file(row["path"]) as file:
                yield from _read_file(file, row["start"])

    n = max(1, files.count())
    starts = files.withColumn("start", F.coalesce(
        F.sum("n_tokens").over(Window.orderBy("position").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)))
    return starts.select("path", "start").repartition(n).mapInArrow(read, "doc_id bigint, start bigint, ids array<int>")


def _read_file(file: pa.NativeFile, start: int) -> Iterator[pa.RecordBatch]:
    size, tail = file.size(), 16 + len(MAGIC)
    n_code, n_blocks, magic = struct.unpack(f"<QQ{len(MAGIC)}s", file.read_at(tail, size - tail))
    if magic != MAGIC:
        raise ValueError("not a token file")
    footer = file.read_at(n_code + n_blocks, size - tail - n_code - n_blocks)
    decode = HuffmanCode(np.frombuffer(zlib.decompress(footer[:n_code]), dtype=np.uint8)).decoder()
    table = pa.ipc.open_stream(footer[n_code:]).read_all().combine_chunks()
    sizes, n_bytes = table["n_tokens"].to_numpy(), table["n_bytes"].to_numpy()
    firsts = np.cumsum(n_bytes) - n_bytes
    starts = start + np.cumsum(sizes) - sizes
    for part in slices(sizes, _SLICE):
        at, size = firsts[part], sizes[part]
        data = file.read_at(int(n_bytes[part].sum()), int(at[0]))
        checkpoints = table["checkpoints"][part].combine_chunks()
        marks = checkpoints.value_lengths().to_numpy()
        offsets = checkpoints.flatten().to_numpy() + 8 * np.repeat(at - at[0], marks)
        # Every stretch has CHECKPOINT ids but the last of its document.
        counts = np.full(len(offsets), CHECKPOINT, dtype=np.int64)
        lasts = np.cumsum(marks)[marks > 0] - 1
        counts[lasts] = size[marks > 0] - CHECKPOINT * (marks[marks > 0] - 1)
        ids = decode(data, offsets, counts)
        edges = np.concatenate([[0], np.cumsum(size)]).astype(np.int32)
        yield pa.RecordBatch.from_arrays([table["doc_id"][part].combine_chunks(), pa.array(starts[part]),
                                          pa.ListArray.from_arrays(pa.array(edges), pa.array(ids))],
                                         names=["doc_id", "start", "ids"])
