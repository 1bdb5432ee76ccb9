"""Finding benchmark passages in documents with Wu-Manber search over words.

Benchmark items are cut into windows of consecutive words. The search looks
at the last two words of the current position: a shift table says how far the
position can move because no window holds those words later; where the shift
is zero, the pair selects a bucket of windows, narrowed by their first word,
and a direct comparison confirms an occurrence. Most of a clean document is
skipped, close to a window at a time.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from callmeter.llm.common import saved

# Maps ASCII capitals to small letters and ASCII characters other than letters
# and digits to a space; bytes of non-ASCII characters stay as they are.
_FOLD = bytes(b if b >= 0x80 or chr(b).isalnum() else 0x20 for b in range(256)).lower()

_MATCH = "struct<n_words:bigint,spans:array<bigint>,items:array<string>>"


def fold_words(text: bytes | None) -> list[bytes]:
    """Words of a UTF-8 text: runs of ASCII letters and digits and non-ASCII characters."""
    return (text or b"").translate(_FOLD).split()


class WindowSearch:
    """Wu-Manber search for word windows that all have the same length."""

    def __init__(self, length: int, windows: dict[tuple, set]):
        self.length = length
        self.block = min(2, length)
        self.skip = length - self.block + 1
        self.shift: dict[tuple, int] = {}
        self.buckets: dict[tuple, dict[bytes, list]] = {}
        for window, items in windows.items():
            for end in range(self.block, length + 1):
                block = window[end - self.block:end]
                self.shift[block] = min(self.shift.get(block, self.skip), length - end)
            self.buckets.setdefault(window[-self.block:], {}).setdefault(window[0], []).append(
                (window, items))

    def occurrences(self, words: list[bytes]) -> Iterator[tuple[int, set]]:
        """Start of each occurrence of a window, with the items it belongs to."""
        shift, skip, block, length = self.shift, self.skip, self.block, self.length
        end = length
        while end <= len(words):
            suffix = tuple(words[end - block:end])
            step = shift.get(suffix, skip)
            if step:
                end += step
                continue
            start = end - length
            for window, items in self.buckets[suffix].get(words[start], ()):
                if tuple(words[start:end]) == window:
                    yield start, items
            end += 1


def build_searches(items: list[tuple], window: int) -> list[WindowSearch]:
    """Searches for the windows of (item id, UTF-8 text) pairs, one per window length."""
    by_length: dict[int, dict[tuple, set]] = {}
    for item, text in items:
        words = fold_words(text)
        length = min(window, len(words))
        for start in range(len(words) - length + 1 if length else 0):
            found = by_length.setdefault(length, {}).setdefault(tuple(words[start:start + length]), set())
            if item is not None:
                found.add(item)
    return [WindowSearch(length, windows) for length, windows in by_length.items()]


def merge_spans(spans: list[tuple[int, int]]) -> list[int]:
    """Disjoint ascending spans covering ``spans``, as start, end, start, end, ..."""
    out: list[int] = []
    for start, end in sorted(spans):
        if out and start <= out[-1]:
            out[-1] = max(out[-1], end)
        else:
            out += [start, end]
    return out


def _match_block(items: list[tuple], window: int):
    @F.arrow_udf(_MATCH)
    def match(batches: Iterator[tuple[pa.Array, pa.Array, pa.Array]]) -> Iterator[pa.Array]:
        searches = build_searches(items, window)
        for texts, earlier_spans, earlier_items in batches:
            rows = []
            for text, spans, found in zip(texts, earlier_spans, earlier_items):
                words = fold_words(text.as_py())
                hits = spans.as_py() or []
                hits = list(zip(hits[::2], hits[1::2]))
                names = set(found.as_py() or ())
                for search in searches:
                    for start, owners in search.occurrences(words):
                        hits.append((start, start + search.length))
                        names |= owners
                rows.append({"n_words": len(words), "spans": merge_spans(hits), "items": sorted(names)})
            yield pa.array(rows, type=pa.struct([("n_words", pa.int64()), ("spans", pa.list_(pa.int64())),
                                                 ("items", pa.list_(pa.string()))]))

    return match.asNondeterministic()


def find_benchmark_passages(documents: DataFrame, benchmark: DataFrame, window: int = 10,
                            block_chars: int = 2_000_000) -> DataFrame:
    """Add ``benchmark_match`` to each row of ``documents``: words of the text that repeat a benchmark.

    ``documents`` has a column ``text``, ``benchmark`` has ``item_id`` and
    ``text``; other columns of ``documents`` are kept. Words compare without
    punctuation and without ASCII case. A passage is ``window`` consecutive
    words of an item, or the whole item if it is shorter. The new struct holds
    ``n_words``, ``spans`` (first word and end of each covered stretch, in
    turn) and ``items`` (ids of the items found, sorted as strings).

    Null and empty texts have no words and match nothing, on either side. Hits
    of an item without an id count, but name no item. Repeated benchmark rows
    count once.

    The tasks hold the benchmark in memory, at most about ``block_chars``
    characters at a time: a larger benchmark is searched in several passes,
    each adding to what the passes before it found.
    """
    items = (benchmark.where(F.length("text") > 0)
             .select(F.col("item_id").cast("string").alias("item"), F.col("text").cast("binary").alias("text"))
             .distinct())
    total = items.agg(F.sum(F.length("text"))).first()[0] or 0
    passes = max(1, -(-total // block_chars))
    found = documents.withColumn("benchmark_match", F.lit(None).cast(_MATCH))
    for k in range(passes):
        part = items.where(F.pmod(F.xxhash64("item", "text"), F.lit(passes)) == k)
        held = [(row.item, bytes(row.text)) for row in part.collect()]
        if k:
            found = saved(found, "benchmark-pass")
        found = found.withColumn("benchmark_match", _match_block(held, window)(
            F.col("text").cast("binary"), F.col("benchmark_match.spans"), F.col("benchmark_match.items")))
    return found


def covered_words() -> F.Column:
    """Number of words inside the spans of ``benchmark_match``."""
    spans = F.col("benchmark_match.spans")
    return F.aggregate(F.transform(spans, lambda x, i: F.when(i % 2 == 0, -x).otherwise(x)),
                       F.lit(0).cast("bigint"), lambda a, x: a + x)


def drop_contaminated(documents: DataFrame, benchmark: DataFrame, window: int = 10) -> DataFrame:
    """The rows of ``documents`` whose text repeats no benchmark passage, columns unchanged."""
    rows = documents.select("text", F.struct("*").alias("row"))
    return (find_benchmark_passages(rows, benchmark, window)
            .where(F.size("benchmark_match.spans") == 0).select("row.*"))
