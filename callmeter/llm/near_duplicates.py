"""Near-duplicate documents by an inverted join of MinHash signatures.

1. Texts with the same set of word shingles form a class, kept as one row.
2. Each class gets a signature of ``COORDINATES`` minima. Two sets that are
   similar enough agree in at least T coordinates (T is chosen so that fewer
   than one such pair in 100,000 is missed).
3. Classes are posted under coordinate-value pairs. Two classes that agree in
   T coordinates must meet under one of the first COORDINATES - T + 1 of them,
   in any order that all classes share; so only that prefix is posted, rarest
   values first, and values that very many texts have are skipped.
4. Under each pair, every class is first compared with the smallest id there.
   That joins large groups of near copies without listing all their pairs.
   What is still apart after this is then compared in full. Collisions are
   counted inside the join, on signatures packed into a few integers, and
   parities of the sets rule out pairs that differ in too many shingles.
5. Candidates with enough collisions are confirmed on their full shingle sets,
   and the confirmed links are joined to components.
"""

from __future__ import annotations

import hashlib
import math
from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from callmeter.llm.common import saved, slices
from callmeter.operators.components import connected_components

COORDINATES = 32
_BUCKETS = 1 << 16  # size of the table that estimates how common a value is
_MISSED = 1e-5
_SEEDS = np.random.default_rng(7).integers(0, 1 << 63, size=(2, COORDINATES), dtype=np.uint64)
_FACTORS, _OFFSETS = _SEEDS[0] | np.uint64(1), _SEEDS[1]
_PACKED = COORDINATES // 8
_PARITIES = 512
_SLICE_BYTES = 250_000  # bytes of texts split into words at a time


def match_threshold(similarity: float) -> int:
    """Largest number of collisions that all but ``_MISSED`` of the pairs this similar reach."""
    below = 0.0
    for t in range(COORDINATES + 1):
        below += math.comb(COORDINATES, t) * similarity ** t * (1 - similarity) ** (COORDINATES - t)
        if below > _MISSED:
            return max(t, 1)
    return COORDINATES


def _word_hashes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the words of UTF-8 texts, one text after the other, and how many each text has."""
    lowered = pc.ascii_lower(texts.cast(options=pc.CastOptions(pa.string(), allow_invalid_utf8=True)).fill_null(""))
    trimmed = pc.ascii_trim_whitespace(lowered)
    lists = pc.ascii_split_whitespace(trimmed)
    # A text without words is split into one empty word.
    counts = np.where(pc.binary_length(trimmed).to_numpy() > 0, lists.value_lengths().to_numpy(), 0)
    words = lists.flatten()
    words = words.filter(pc.greater(pc.binary_length(words), 0)).dictionary_encode()
    distinct = words.dictionary.cast(pa.binary()).to_numpy(zero_copy_only=False)
    hashes = np.frombuffer(b"".join(map(xxhash.xxh64_digest, distinct)), dtype=">u8").astype(np.uint64)
    return hashes[words.indices.to_numpy()], counts


def _shingles(words: np.ndarray, size: int) -> np.ndarray:
    """Sorted hashes of the distinct runs of ``size`` words, or of the whole text if it has fewer."""
    if not len(words):
        return words
    size = min(size, len(words))
    count = len(words) - size + 1
    mixed = words[:count].copy()
    for k in range(1, size):
        mixed = (mixed ^ (mixed >> np.uint64(31))) * np.uint64(0x9E3779B97F4A7C15) + words[k:k + count]
    mixed.sort()
    return mixed[np.append(True, mixed[1:] != mixed[:-1])]


def shingle_sets(texts: pa.Array, size: int) -> Iterator[list[np.ndarray]]:
    """Sorted 64-bit hashes of the distinct ``size``-word shingles of each UTF-8 text.

    Words are separated by ASCII white space and compare without ASCII case. A
    text with fewer words has its whole word sequence as its only shingle.
    A quarter of a megabyte of texts is taken at a time; each distinct word of it
    is hashed once.
    """
    lengths = pc.fill_null(pc.binary_length(texts), 0).to_numpy()
    for part in slices(lengths, _SLICE_BYTES):
        words, counts = _word_hashes(texts[part])
        ends = np.cumsum(counts)
        yield [_shingles(words[end - count:end], size) for end, count in zip(ends, counts)]


def signatures(sets: list[np.ndarray]) -> np.ndarray:
    """A row per set: one 32-bit minimum per coordinate, with the coordinate's number above it."""
    sizes = np.array([len(s) for s in sets])
    filled = sizes > 0
    least = np.full((len(sets), COORDINATES), (1 << 32) - 1, dtype=np.uint64)
    if filled.any():
        shingles, starts = np.concatenate(sets), (np.cumsum(sizes) - sizes)[filled]
        for k in range(COORDINATES):
            least[filled, k] = np.minimum.reduceat(shingles * _FACTORS[k] + _OFFSETS[k], starts) >> np.uint64(32)
    return (np.arange(COORDINATES, dtype=np.uint64) << np.uint64(32)) | least


def bit_planes(keys: np.ndarray) -> np.ndarray:
    """The last 8 bits of the minima of signatures, as 64-bit integers: all first bits, then all second bits and so on."""
    bits = np.unpackbits(keys.astype(np.uint8)[:, :, None], axis=2)
    return np.packbits(bits.transpose(0, 2, 1).reshape(len(keys), -1), axis=1).view(np.int64)


def parities(shingles: np.ndarray) -> np.ndarray:
    """``_PARITIES`` bits, each telling whether an odd number of shingles fall to it.

    A shingle that only one of two sets has changes one bit at most, so two sets
    differ in at least as many shingles as bits.
    """
    falls = np.bincount((shingles >> np.uint64(8)).astype(np.int64) & (_PARITIES - 1), minlength=_PARITIES)
    return np.packbits((falls & 1).astype(np.uint8)).view(np.int64)


def _profile(size: int):
    kind = pa.struct([("n", pa.int64()), ("set_id", pa.binary()), ("keys", pa.list_(pa.int64())),
                      ("packed", pa.list_(pa.int64())),
                      ("parities", pa.list_(pa.int64()))])

    @F.arrow_udf("struct<n:bigint,set_id:binary,keys:array<bigint>,packed:array<bigint>,parities:array<bigint>>")
    def profile(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            rows = []
            for sets in shingle_sets(texts, size):
                keys = signatures(sets)
                rows += [{
                    "n": len(shingles), "set_id": hashlib.blake2b(shingles.tobytes(), digest_size=16).digest(),
                    "keys": own, "packed": packed, "parities": parities(shingles)}
                    for shingles, own, packed in zip(sets, keys.astype(np.int64), bit_planes(keys))]
            yield pa.array(rows, type=kind)

    return profile.asNondeterministic()


def _rarest(counts: np.ndarray, length: int):
    """The ``length`` keys of a signature whose values are rarest by ``counts``."""

    @F.arrow_udf("array<bigint>")
    def rarest(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for signatures in batches:
            keys = signatures.flatten().to_numpy(zero_copy_only=False).reshape(-1, COORDINATES)
            common = counts[keys % _BUCKETS]
            order = np.lexsort((keys, common), axis=1)[:, :length]
            chosen = np.take_along_axis(keys, order, axis=1)
            offsets = np.arange(len(keys) + 1, dtype=np.int32) * length
            yield pa.ListArray.from_arrays(pa.array(offsets), pa.array(chosen.ravel()))

    return rarest


def collisions(a: Column, b: Column) -> Column:
    """Number of coordinates in which two signatures agree, by their ``bit_planes``.

    Each plane is read twice at most: a join's condition is one Java method, and
    above 8,000 bytes of code that isn't compiled but interpreted for every pair.
    """
    differ = F.lit(0).cast("bigint")
    for k in range(_PACKED):
        differ = differ.bitwiseOR(a[k].bitwiseXOR(b[k]))
    either_half = differ.bitwiseOR(F.shiftrightunsigned(differ, 32)).bitwiseAND(F.lit((1 << COORDINATES) - 1))
    return F.lit(COORDINATES) - F.bit_count(either_half)


def _similar(percent: int, size: int):
    @F.arrow_udf("boolean")
    def similar(batches: Iterator[tuple[pa.Array, pa.Array]]) -> Iterator[pa.Array]:
        for left, right in batches:
            out = []
            for x, y in zip(*(chain.from_iterable(shingle_sets(texts, size)) for texts in (left, right))):
                common = len(np.intersect1d(x, y, assume_unique=True))
                out.append(100 * common >= percent * (len(x) + len(y) - common))
            yield pa.array(out, type=pa.bool_())

    return similar.asNondeterministic()


def _confirmed(pairs: DataFrame, documents: DataFrame, percent: int, size: int) -> DataFrame:
    """The (a, b) of ``pairs`` whose texts are similar enough by their full shingle sets."""
    texts = documents.select(F.col("doc_id").alias("id"), F.col("text").cast("binary").alias("text"))
    left = pairs.join(texts.select(F.col("id").alias("a"), F.col("text").alias("text_a")), "a")
    both = left.join(texts.select(F.col("id").alias("b"), F.col("text").alias("text_b")), "b")
    return both.where(_similar(percent, size)("text_a", "text_b")).select("a", "b")


def near_duplicate_groups(documents: DataFrame, shingle_words: int = 5, percent: int = 80) -> DataFrame:
    """One row per row of ``documents``: the group of near duplicates its text belongs to.

    ``documents`` has an integer ``doc_id`` and ``text``. Two documents are
    linked when their sets of ``shingle_words``-word shingles have at least
    ``percent`` hundredths of their union in common, and grouped when a chain
    of links joins them. Returns (doc_id, n_shingles, component_id, kept):
    the size of the set, the smallest ``doc_id`` of the group, and whether the
    row has that id.

    Null, empty and blank texts have no shingles and are groups of one. Rows
    without a ``doc_id`` are never linked, have no ``component_id`` and are
    kept. A repeated ``doc_id`` is judged row by row.
    """
    least = match_threshold(percent / 100)
    profiles = saved(
        documents.select("doc_id", _profile(shingle_words)(F.col("text").cast("binary")).alias("p"))
        .select("doc_id", "p.*"), "near-duplicate-signatures")
    classes = saved(
        profiles.where(F.col("doc_id").isNotNull() & (F.col("n") > 0))
        .groupBy("set_id").agg(F.min(F.struct("doc_id", "n", "keys", "packed", "parities")).alias("c"))
        .select("set_id", F.col("c.doc_id").alias("id"), "c.n", "c.keys", "c.packed", "c.parities"), "near-duplicate-classes")

    counts = np.zeros(_BUCKETS, dtype=np.int64)
    for row in (classes.select(F.explode("keys").alias("key"))
                .groupBy(F.pmod("key", F.lit(_BUCKETS)).alias("bucket")).count().toLocalIterator()):
        counts[row["bucket"]] = row["count"]
    prefix = _rarest(counts, COORDINATES - least + 1)
    postings = saved(classes.select("id", F.explode(prefix("keys")).alias("key")), "near-duplicate-postings")

    # Every class against the smallest id under the same key. Keys of a single class link nothing and end here.
    hubs = (postings.groupBy("key").agg(F.min("id").alias("hub"), F.max("id").alias("last"))
            .where(F.col("hub") < F.col("last")).select("key", "hub"))
    shared = saved(postings.join(hubs, "key"), "near-duplicate-shared-postings")
    met = shared.where(F.col("hub") < F.col("id")).select(F.col("hub").alias("a"), F.col("id").alias("b")).distinct()
    ends = classes.select("id", "n", "packed", "parities")
    starred = saved(met.join(ends.toDF("a", "n_a", "packed_a", "parities_a"), "a")
                    .join(ends.toDF("b", "n_b", "packed_b", "parities_b"), "b")
                    .where(may_match(percent, least)).select("a", "b"), "near-duplicate-candidates")
    links = saved(_confirmed(starred, documents, percent, shingle_words), "near-duplicate-links")
    groups = connected_components(links)

    # Classes that share a key but are still in different groups, without the candidates already refuted.
    grouped = (ends.join(groups.withColumnRenamed("node", "id"), "id", "left")
               .withColumn("component", F.coalesce("component", "id")))
    placed = shared.join(grouped.select("id", "component"), "id")
    mixed = (placed.groupBy("key").agg(F.min("component").alias("low"), F.max("component").alias("high"))
             .where(F.col("low") < F.col("high")).select("key"))
    apart = saved(shared.select("key", "id").join(mixed, "key").join(grouped, "id"), "near-duplicate-rest")
    a, b = (apart.select("key", *[F.col(c).alias(f"{c}_{side}") for c in ("id", "n", "packed", "parities", "component")])
            for side in "ab")
    rest = (a.join(b, "key").where((F.col("component_a") < F.col("component_b")) & may_match(percent, least))
            .select(F.least("id_a", "id_b").alias("a"), F.greatest("id_a", "id_b").alias("b")).distinct()
            .join(starred, ["a", "b"], "left_anti"))
    more = saved(_confirmed(rest, documents, percent, shingle_words), "near-duplicate-links")
    if not more.isEmpty():
        groups = connected_components(links.union(more))

    named = (classes.select("set_id", "id").join(groups.withColumnRenamed("node", "id"), "id", "left")
             .select("set_id", F.coalesce("component", "id").alias("component")))
    return (profiles.select("doc_id", "n", "set_id").join(named, "set_id", "left")
            .withColumn("component_id", F.when(F.col("doc_id").isNotNull(), F.coalesce("component", "doc_id")))
            .select("doc_id", F.col("n").alias("n_shingles"), "component_id",
                    F.coalesce(F.col("doc_id") == F.col("component_id"), F.lit(True)).alias("kept")))


def may_match(percent: int, least: int) -> Column:
    """Whether a pair can be linked, by the sizes, parities and signatures in columns ending in _a and _b."""
    sizes = 100 * F.least("n_a", "n_b") >= percent * F.greatest("n_a", "n_b")
    apart = F.lit(0)
    for k in range(_PARITIES // 64):
        apart = apart + F.bit_count(F.col("parities_a")[k].bitwiseXOR(F.col("parities_b")[k]))
    few_differ = (100 + percent) * apart <= (100 - percent) * (F.col("n_a") + F.col("n_b"))
    return sizes & few_differ & (collisions(F.col("packed_a"), F.col("packed_b")) >= least)


def keep_one_of_each_group(documents: DataFrame, shingle_words: int = 5, percent: int = 80) -> DataFrame:
    """The rows of ``documents`` with the smallest ``doc_id`` of their group; columns unchanged.

    Of rows that repeat a ``doc_id`` one stays. Rows without one all stay.
    """
    groups = saved(near_duplicate_groups(documents, shingle_words, percent)
                   .select(F.col("doc_id").alias("judged"), "kept").where(F.col("judged").isNotNull()),
                   "near-duplicate-groups")
    dropped = groups.where(~F.col("kept")).select("judged").distinct()
    rest = documents.join(dropped, documents["doc_id"] == dropped["judged"], "left_anti")
    if groups.groupBy("judged").count().where("count > 1").isEmpty():
        return rest
    return (rest.where(F.col("doc_id").isNotNull()).dropDuplicates(["doc_id"])
            .union(rest.where(F.col("doc_id").isNull())))
