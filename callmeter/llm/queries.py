"""The corpus operators applied to a folder of tables.

Every function takes the session and a folder with ``documents``, ``labels``,
``benchmark``, ``pages`` and ``conversations`` as Parquet, works on whole
tables and returns one row per document, page or conversation. Functions that
need a tokenizer look for its files in ``tokenizer_dir``, by default the folder
that the environment variable TOKENIZER_DIR names.
"""

from __future__ import annotations

import os
import zlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from callmeter.llm import (alignment, byte_bpe, chat_tree, decontamination, html_text, line_dedup, manifest,
                           near_duplicates, quality_rules, secret_scan, token_files, toxicity, warc)
from callmeter.llm.common import read_table, saved
from callmeter.session import scratch_location

END_OF_TEXT = 2  # id written after every document in token files


def _tokenizer_path(tokenizer_dir: str | None, name: str) -> str:
    return os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], name)


def multilingual_vocabulary(tokenizer_dir: str | None = None) -> list[bytes]:
    return byte_bpe.read_ranks(_tokenizer_path(tokenizer_dir, "byte_bpe_multi_50k.tiktoken"))


def _joined(array: Column) -> Column:
    return F.concat_ws(",", array.cast("array<string>"))


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Probability of each toxicity category per document, and whether it is toxic."""
    return toxicity.score_toxicity(read_table(spark, folder, "documents"), read_table(spark, folder, "labels"))


def document_secrets(spark: SparkSession, folder: str) -> DataFrame:
    """Secrets per document: counts and digest of the known shapes, and all spans as kind:start:end."""
    found = secret_scan.find_secrets(read_table(spark, folder, "documents"))

    def text(spans: Column) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    def count(kind: str) -> Column:
        return F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("bigint")

    return found.select(
        "doc_id", count("assign").alias("n_assign"), count("access").alias("n_access"), count("hex").alias("n_hex"),
        F.sha2(text(F.filter("spans", lambda s: s["kind"] != "novel")), 256).alias("base_sha256"),
        text(F.col("spans")).alias("spans"))


def document_encoding(spark: SparkSession, folder: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Digests of each document's token ids and of the bytes they decode to."""
    vocabulary = multilingual_vocabulary(tokenizer_dir)
    encoded = read_table(spark, folder, "documents").select(
        "doc_id", byte_bpe.encode_and_decode(F.col("text"), vocabulary).alias("encoded"))
    return (encoded.select("doc_id", "encoded.*")
            .select("doc_id", F.size("ids").cast("bigint").alias("n_tokens"),
                    F.sha2(_joined(F.col("ids")), 256).alias("ids_sha256"),
                    F.sha2("decoded", 256).alias("decoded_sha256")))


def document_contamination(spark: SparkSession, folder: str) -> DataFrame:
    """Words of each document that repeat a benchmark passage, and the items they come from."""
    found = decontamination.find_benchmark_passages(
        read_table(spark, folder, "documents").select("doc_id", "text"), read_table(spark, folder, "benchmark"))
    items = F.col("benchmark_match.items")
    return found.select(
        "doc_id", F.col("benchmark_match.n_words").alias("n_words"), decontamination.covered_words().alias("n_hit"),
        F.size(items).cast("bigint").alias("n_items"), F.sha2(F.array_join(items, ","), 256).alias("items_sha256"),
        (F.size("benchmark_match.spans") > 0).alias("contaminated"))


def document_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Lines of each document before and after shared lines are dropped, and a digest of what is left."""
    cleaned = line_dedup.remove_shared_lines(read_table(spark, folder, "documents").select("doc_id", "text"))
    return cleaned.select("doc_id", "deduplicated.n_lines", "deduplicated.n_dropped",
                          F.sha2("deduplicated.text", 256).alias("kept_sha256"))


def document_groups(spark: SparkSession, folder: str) -> DataFrame:
    """The group of near duplicates of each document, by 2-word shingles."""
    return near_duplicates.near_duplicate_groups(read_table(spark, folder, "documents"), shingle_words=2)


def document_token_files(spark: SparkSession, folder: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Write all documents to token files, read them back and return each one's place and checksum."""
    with open(_tokenizer_path(tokenizer_dir, "byte_bpe_50k.json"), encoding="utf-8") as file:
        tokenizer = file.read()
    tokens = saved(read_table(spark, folder, "documents").select(
        "doc_id", token_files.tokenize(F.col("text"), tokenizer, END_OF_TEXT).alias("ids")), "token-ids")
    target = scratch_location(spark, "token-files")
    files = token_files.write_token_files(tokens, target)

    @F.arrow_udf("bigint")
    def checksum(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for lists in batches:
            flat, ends = lists.flatten().to_numpy(), lists.value_lengths().to_numpy().cumsum()
            data = memoryview(flat.astype("<u4").tobytes())
            starts = [0, *ends[:-1]]
            yield pa.array([zlib.crc32(data[4 * a:4 * b]) for a, b in zip(starts, ends)], type=pa.int64())

    return token_files.read_token_files(spark, target, files).select(
        "doc_id", "start", F.size("ids").cast("bigint").alias("n_tokens"), checksum("ids").alias("ids_crc32"))


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Text measures of each document and whether the quality rules keep it."""
    return quality_rules.judge_quality(
        read_table(spark, folder, "documents"), read_table(spark, folder, "labels")).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept")


def page_archives(spark: SparkSession, folder: str) -> DataFrame:
    """Write all pages to web archives, read them back and return each page's record."""
    archives = warc.write_archives(read_table(spark, folder, "pages"), scratch_location(spark, "archives"))
    return warc.read_archives(archives).select(
        warc.page_of("record_id").alias("page_id"), "payload_bytes", "payload_digest", "record_type",
        warc.page_of("refers_to").alias("refers_to"))


def verified_documents(documents: DataFrame) -> DataFrame:
    """Each document's place in the dataset manifest, and whether the copy in ``received`` is intact."""
    found = manifest.dataset_manifest(documents)
    return found.select(
        "doc_id", "leaf", "subroot", "root", manifest.proof_digest(F.col("path")).alias("proof_sha256"),
        manifest.fold(F.col("received_leaf"), F.col("path")).alias("folded_root")).withColumn(
        "verified", F.col("folded_root") == F.col("root"))


def document_alignment(spark: SparkSession, folder: str, tokenizer_dir: str | None = None) -> DataFrame:
    """How two tokenizers cut each document into common groups, and how common its links are in the corpus."""
    with open(_tokenizer_path(tokenizer_dir, "byte_bpe_50k.json"), encoding="utf-8") as file:
        tokenizer = file.read()
    with open(_tokenizer_path(tokenizer_dir, "piece_bpe_32k.model"), "rb") as file:
        model = file.read()
    aligned = read_table(spark, folder, "documents").select(
        "doc_id", alignment.align_texts(F.col("text"), tokenizer, model).alias("aligned")).select("doc_id", "aligned.*")
    stored = saved(aligned.select(
        "doc_id", "n_a", "n_b", "n_groups", "links", "times",
        F.when(F.col("n_groups") > 0, F.sha2("groups", 256)).otherwise("").alias("groups_sha256")), "aligned-documents")
    return alignment.score_links(stored, alignment.linked_ids(stored))


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """The main text of each page."""
    return (read_table(spark, folder, "pages").select("page_id", "url", html_text.extract_text(F.col("html")).alias("text"))
            .withColumn("n_chars", F.length("text").cast("bigint")))
