"""Writing and reading web archives (WARC 1.1, one gzip member per record).

The reader goes through an archive from front to back: each gzip member is
decompressed piece by piece, the header says how long the block is, and the
digests in the header are checked against what was read. Memory is bounded by
one record. The writer stores a payload that several pages share once and lets
the other pages refer to it.
"""

from __future__ import annotations

import base64
import datetime as dt
import hashlib
import re
import uuid
import zlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from callmeter.llm.common import saved
from callmeter.sinks.files import open_filesystem, qualified_folder

_CHUNK = 1 << 20  # compressed bytes read at a time
_BATCH = 16 << 20  # payload bytes handed to Spark at a time
_RECORD_ID = "<urn:page:%s>"
_SAME_PAYLOAD = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"

RECORDS = ("record_id string, record_type string, target_uri string, date string, refers_to string, "
           "payload_bytes bigint, payload_digest string, payload binary")


def sha1_label(data: bytes) -> str:
    return "sha1:" + base64.b32encode(hashlib.sha1(data).digest()).decode()


def make_record(page_id: int | None, url: str | None, payload: bytes, digest: str, size: int,
                refers_to: int | None, date: str) -> bytes:
    """One compressed record: a response, or a revisit if ``refers_to`` names the page with the payload."""
    block = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n" % size
    fields = [("WARC-Type", "response" if refers_to is None else "revisit"),
              ("WARC-Record-ID", _RECORD_ID % ("" if page_id is None else page_id)), ("WARC-Date", date)]
    if url:
        fields.append(("WARC-Target-URI", re.sub(r"[\x00-\x20\x7f]", lambda m: f"%{ord(m[0]):02X}", url)))
    if refers_to is None:
        block += payload
    else:
        fields += [("WARC-Refers-To", _RECORD_ID % refers_to), ("WARC-Profile", _SAME_PAYLOAD)]
    fields += [("WARC-Payload-Digest", digest), ("WARC-Block-Digest", sha1_label(block)),
               ("Content-Type", "application/http; msgtype=response"), ("Content-Length", str(len(block)))]
    header = "WARC/1.1\r\n" + "".join(f"{k}: {v}\r\n" for k, v in fields) + "\r\n"
    packer = zlib.compressobj(wbits=31)
    return packer.compress(header.encode() + block + b"\r\n\r\n") + packer.flush()


def write_archives(pages: DataFrame, folder: str, min_revisit_bytes: int = 1000,
                   file_bytes: int = 1 << 30, date: dt.datetime | None = None) -> DataFrame:
    """Write one record per row of ``pages`` (page_id, url, html); returns (path, records) per archive.

    The payload is the page's html in UTF-8; a null html is an empty payload. Of
    pages with equal payloads of at least ``min_revisit_bytes``, the one with
    the largest ``page_id`` holds the payload and the others are revisits that
    refer to it. Pages without an id are always stored in full, and so are all
    rows that repeat the largest id. A new archive is begun after ``file_bytes``.
    Every attempt of a task names its archives anew, so attempts never overwrite each
    other's records: only archives in the returned table count.
    """
    folder = qualified_folder(pages.sparkSession, folder)
    stamp = (date or dt.datetime.now(dt.timezone.utc)).strftime("%Y-%m-%dT%H:%M:%SZ")
    payload = F.coalesce(F.col("html").cast("binary"), F.lit(b""))
    known = pages.select("page_id", "url", payload.alias("payload")).withColumn("digest", F.unhex(F.sha1("payload")))
    digests = known.where(F.length("payload") >= min_revisit_bytes).select("page_id", "digest")
    shared = (digests.groupBy("digest").agg(F.min("page_id").alias("least"), F.max("page_id").alias("refers_to"))
              .where(F.col("least") < F.col("refers_to")).select("digest", "refers_to"))
    revisits = (digests.join(shared, "digest").where(F.col("page_id") < F.col("refers_to"))
                .select("page_id", "digest", "refers_to").distinct())

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        filesystem, base = open_filesystem(folder)
        out, number, records, size, temporary = None, 0, 0, 0, ""
        attempt = uuid.uuid4().hex[:12]

        def finish() -> pa.RecordBatch:
            path = f"{base.rstrip('/')}/pages-{TaskContext.get().partitionId():06d}-{number:04d}-{attempt}.warc.gz"
            out.close()
            filesystem.move(temporary, path)
            return pa.RecordBatch.from_pylist([{"path": path, "records": records}])

        for batch in batches:
            for page_id, url, html, digest, refers_to in zip(*batch.columns):
                if out is None:
                    filesystem.create_dir(base, recursive=True)
                    temporary = f"{base.rstrip('/')}/{uuid.uuid4().hex}.tmp"
                    out = filesystem.open_output_stream(temporary)
                data = html.as_py()
                label = "sha1:" + base64.b32encode(digest.as_py()).decode()
                record = make_record(page_id.as_py(), url.as_py(), data, label, len(data), refers_to.as_py(), stamp)
                out.write(record)
                records, size = records + 1, size + len(record)
                if size >= file_bytes:
                    yield finish()
                    out, number, records, size = None, number + 1, 0, 0
        if out is not None:
            yield finish()

    return saved(known.join(revisits, ["page_id", "digest"], "left")
                 .select("page_id", "url", "payload", "digest", "refers_to")
                 .mapInArrow(write, "path string, records bigint"), "archive-files")


class ArchiveError(ValueError):
    """An archive is cut short, malformed, or doesn't match its digests."""


class _Member:
    """Decompressed bytes of one gzip member, read only as far as asked for."""

    def __init__(self, stream, rest: bytes):
        self.stream, self.rest, self.inflater, self.data = stream, rest, zlib.decompressobj(wbits=31), b""

    def _more(self) -> bool:
        if self.inflater.eof:
            return False
        source = self.inflater.unconsumed_tail or self.rest or self.stream.read(_CHUNK)
        if not source:
            raise ArchiveError("the last record is cut short")
        self.rest = b""
        self.data += self.inflater.decompress(source, _CHUNK)
        return True

    def until(self, mark: bytes) -> bytes:
        while mark not in self.data:
            if not self._more():
                raise ArchiveError("a record has no complete header")
        head, _, self.data = self.data.partition(mark)
        return head

    def take(self, n: int) -> bytes:
        parts, missing = [], n
        while missing:
            if not self.data and not self._more():
                raise ArchiveError("a block is shorter than its header says")
            parts.append(self.data[:missing])
            self.data = self.data[missing:]
            missing -= len(parts[-1])
        return b"".join(parts)

    def close(self) -> bytes:
        """Skip what is left of the member; returns compressed bytes that follow it."""
        while self._more():
            self.data = b""
        return self.inflater.unused_data


def _fields(lines: bytes) -> dict[str, str]:
    pairs = (line.partition(":") for line in lines.decode("utf-8", "replace").split("\r\n")[1:])
    return {name.strip().lower(): value.strip() for name, _, value in pairs}


def _sha1_hex(label: str) -> str:
    """The hexadecimal digest in a label, which archives write in base 32 or hexadecimal."""
    value = label.partition(":")[2]
    try:
        return (bytes.fromhex(value) if len(value) == 40 else base64.b32decode(value, casefold=True)).hex()
    except ValueError:
        raise ArchiveError(f"{label} is no SHA-1 digest") from None


def _digest_matches(label: str | None, data: bytes) -> bool:
    return not label or not label.lower().startswith("sha1:") or _sha1_hex(label) == hashlib.sha1(data).hexdigest()


def read_records(stream) -> Iterator[dict]:
    """The records of one archive, in order. Raises :class:`ArchiveError` where it is damaged.

    The payload is the block without its HTTP header. A revisit has none of its
    own, so its size and digest are those that its headers give for the original
    (no digest if that isn't SHA-1).
    """
    rest = stream.read(_CHUNK)
    while rest:
        member = _Member(stream, rest)
        header = member.until(b"\r\n\r\n")
        if not header.startswith(b"WARC/"):
            raise ArchiveError("a record doesn't begin with its version")
        fields = _fields(header)
        if not fields.get("content-length", "").isdecimal():
            raise ArchiveError(f"record {fields.get('warc-record-id')} doesn't say how long it is")
        block = member.take(int(fields["content-length"]))
        rest = member.close() or stream.read(_CHUNK)
        kind, label = fields.get("warc-type"), fields.get("warc-payload-digest")
        http, payload = b"", block
        if fields.get("content-type", "").startswith("application/http"):
            http, _, payload = block.partition(b"\r\n\r\n")
        revisit = kind == "revisit"
        if not _digest_matches(fields.get("warc-block-digest"), block) or not (
                revisit or _digest_matches(label, payload)):
            raise ArchiveError(f"record {fields.get('warc-record-id')} doesn't match its digest")
        digest = hashlib.sha1(payload).hexdigest()
        if revisit:
            digest = _sha1_hex(label) if (label or "").lower().startswith("sha1:") else None
        yield {"record_id": fields.get("warc-record-id"), "record_type": kind,
               "target_uri": fields.get("warc-target-uri"), "date": fields.get("warc-date"),
               "refers_to": fields.get("warc-refers-to"),
               "payload_bytes": int(_fields(http).get("content-length", 0)) if revisit else len(payload),
               "payload_digest": digest, "payload": None if revisit else payload}


def read_archives(archives: DataFrame) -> DataFrame:
    """The records of all archives whose location is in column ``path``, one task per archive.

    Columns are those of ``RECORDS``; ``payload`` is null for revisits. An empty
    table or an empty file gives no records.
    """
    kinds = pa.schema([(c.split()[0], {"bigint": pa.int64(), "binary": pa.binary()}.get(c.split()[1], pa.string()))
                       for c in RECORDS.split(", ")])

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for path in (p for batch in batches for p in batch.column(0).to_pylist()):
            filesystem, inside = open_filesystem(path)
            rows, size = [], 0
            with filesystem.open_input_stream(inside, compression=None) as stream:
                for record in read_records(stream):
                    rows.append(record)
                    size += len(record["payload"] or b"")
                    if size >= _BATCH or len(rows) >= 10_000:
                        yield pa.RecordBatch.from_pylist(rows, schema=kinds)
                        rows, size = [], 0
            yield pa.RecordBatch.from_pylist(rows, schema=kinds)

    return archives.select("path").repartition(max(1, archives.count())).mapInArrow(read, RECORDS)


def page_of(record_id: str) -> F.Column:
    """The page id in a column of record ids made by the writer."""
    return F.expr(f"try_cast(regexp_extract({record_id}, '<urn:page:(-?[0-9]*)>', 1) as bigint)")
