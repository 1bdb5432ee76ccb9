"""Cleaning a document corpus for language-model training, stage by stage.

Each stage takes the session, the documents that the stage before it kept, and
the folder of tables; it works on all of them. ``run`` stores the result of every
stage, so that a stopped run loses one stage at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from callmeter.llm.byte_bpe import encode_and_decode
from callmeter.llm.common import read_table, saved
from callmeter.llm.decontamination import drop_contaminated
from callmeter.llm.line_dedup import without_shared_lines
from callmeter.llm.near_duplicates import keep_one_of_each_group
from callmeter.llm.queries import multilingual_vocabulary
from callmeter.llm.toxicity import drop_toxic


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the toxicity chain doesn't reject."""
    return drop_toxic(docs, read_table(spark, sf_dir, "labels"))


def remove_shared_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents, without the lines that many of them share."""
    return without_shared_lines(docs)


def remove_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near duplicates."""
    return keep_one_of_each_group(docs)


def remove_benchmark_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that repeat no benchmark passage."""
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of each document; fails if they don't decode to its text."""
    vocabulary = multilingual_vocabulary()
    encoded = docs.select("doc_id", "text", encode_and_decode(F.col("text"), vocabulary).alias("encoded"))
    decoded = encoded.select("doc_id", "text", "encoded.*")
    intact = F.assert_true(F.col("decoded") == F.coalesce(F.col("text"), F.lit("")).cast("binary"),
                           "a text was changed by encoding")
    return decoded.select("doc_id", F.size("ids").alias("n_tokens"), F.when(intact.isNull(), F.col("ids")).alias("ids"))


STAGES = [
    ("toxicity", remove_toxic),
    ("line_dedup", remove_shared_lines),
    ("near_duplicates", remove_near_duplicates),
    ("decontamination", remove_benchmark_passages),
    ("encoding", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents in ``sf_dir`` and return the encoded corpus."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = saved(stage(spark, docs, sf_dir), f"corpus-{name}")
    return docs
