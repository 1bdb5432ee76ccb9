"""Removing lines that many documents share.

Lines are normalised, hashed and exploded; the number of distinct documents
per hash decides which lines are shared. Each document is then put together
again from its remaining lines in their order. Only hashes and document ids
travel through the counting, and a line that a third of all documents hold is
combined before it is shuffled.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

_RESULT = "struct<text:string,n_lines:bigint,n_dropped:bigint>"


def line_keys(text: bytes | None, min_chars: int) -> list[bytes | None]:
    """Hash of each line without outer ASCII white space and ASCII case; None for short lines.

    A line is short when fewer than ``min_chars`` code points remain.
    """
    keys: list[bytes | None] = []
    for line in (text or b"").lower().split(b"\n"):
        line = line.strip()
        short = len(line) < min_chars or (not line.isascii() and len(line.decode()) < min_chars)
        keys.append(None if short else hashlib.blake2b(line, digest_size=16).digest())
    return keys


def _keys_of(min_chars: int):
    @F.arrow_udf("array<binary>")
    def keys(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            yield pa.array([[k for k in dict.fromkeys(line_keys(t.as_py(), min_chars)) if k] for t in texts],
                           type=pa.list_(pa.binary()))

    return keys


def _without_lines(min_chars: int):
    @F.arrow_udf(_RESULT)
    def rebuild(batches: Iterator[tuple[pa.Array, pa.Array]]) -> Iterator[pa.Array]:
        for texts, drops in batches:
            rows = []
            for text, drop in zip(texts, drops):
                raw, dropped = text.as_py() or b"", set(drop.as_py() or ())
                lines = raw.split(b"\n")
                kept = lines
                if dropped:
                    kept = [x for x, k in zip(lines, line_keys(raw, min_chars)) if k not in dropped]
                rows.append({"text": b"\n".join(kept).decode(), "n_lines": len(lines),
                             "n_dropped": len(lines) - len(kept)})
            yield pa.array(rows, type=pa.struct([("text", pa.string()), ("n_lines", pa.int64()),
                                                 ("n_dropped", pa.int64())]))

    return rebuild.asNondeterministic()


def remove_shared_lines(documents: DataFrame, min_documents: int = 3, min_chars: int = 20) -> DataFrame:
    """Add ``deduplicated``: each text without the lines it shares with many documents.

    ``documents`` has ``doc_id`` and ``text``; its other columns are kept. A
    line found in at least ``min_documents`` documents stays only in the one
    with the largest ``doc_id``, with all its repeats there. Lines of fewer
    than ``min_chars`` code points always stay. The new struct holds ``text``,
    ``n_lines`` (before dropping) and ``n_dropped``.

    A null or empty text is one empty line. Rows with the same ``doc_id`` count
    as one document; rows without one keep all lines and count nowhere.
    """
    lines = (documents.where(F.col("doc_id").isNotNull())
             .select(F.col("doc_id").alias("doc"), F.explode(_keys_of(min_chars)(F.col("text").cast("binary")))
                     .alias("line")).distinct())
    shared = (lines.groupBy("line").agg(F.count("*").alias("n"), F.max("doc").alias("keeper"))
              .where(F.col("n") >= min_documents).select("line", "keeper"))
    drops = (lines.join(shared, "line").where(F.col("doc") != F.col("keeper"))
             .groupBy("doc").agg(F.collect_list("line").alias("drop")))
    joined = documents.alias("d").join(drops.alias("x"), F.col("d.doc_id") == F.col("x.doc"), "left")
    return joined.select("d.*", _without_lines(min_chars)(
        F.col("d.text").cast("binary"), F.col("x.drop")).alias("deduplicated"))


def without_shared_lines(documents: DataFrame, min_documents: int = 3, min_chars: int = 20) -> DataFrame:
    """All rows of ``documents`` with shared lines taken out of ``text``; ``n_chars``, if there, follows the text."""
    others = F.struct(*[F.col(c) for c in documents.columns if c not in ("doc_id", "text")] or [F.lit(None)])
    cleaned = remove_shared_lines(documents.select("doc_id", "text", others.alias("others")), min_documents, min_chars)
    columns = {"doc_id": F.col("doc_id"), "text": F.col("deduplicated.text"),
               "n_chars": F.length("deduplicated.text").cast("bigint")}
    return cleaned.select(*[columns.get(c, F.col("others")[c]).alias(c) for c in documents.columns])
