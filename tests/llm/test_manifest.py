"""The dataset manifest against a recursive version."""

import hashlib
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from callmeter.llm import manifest
from callmeter.llm.queries import verified_documents


def sha(text):
    return hashlib.sha256(text.encode()).hexdigest()


def leaf_of(row):
    return sha("".join("-" if v is None else f"{len(str(v).encode())}:{v}" for v in row))


def tree(nodes, arity):
    """Root of ``nodes`` and the siblings on each node's way to it."""
    proofs = [[] for _ in nodes]
    level = [(digest, [k]) for k, digest in enumerate(nodes)]
    while len(level) > 1:
        above = []
        for start in range(0, len(level), arity):
            run = level[start:start + arity]
            for k, (_, members) in enumerate(run):
                for m in members:
                    proofs[m] += [d for j, (d, _) in enumerate(run) if j != k]
            above.append((sha("".join(d for d, _ in run)), [m for _, members in run for m in members]))
        level = above
    return level[0][0], proofs


def expected(rows, arity):
    groups = defaultdict(list)
    for row in rows:
        groups[row[2]].append(row)
    order = sorted(groups, key=lambda lang: (lang is not None, (lang or "").encode()))
    trees = {}
    for lang in order:
        ranked = sorted(groups[lang], key=lambda r: (r[0] is not None, r[0] or 0, leaf_of(r)))
        trees[lang] = (ranked, *tree([leaf_of(r) for r in ranked], arity))
    root, above = tree([trees[lang][1] for lang in order], arity)
    return sorted((str(r[0]), leaf_of(r), trees[lang][1], root, sha("".join(proof + above[k])))
                  for k, lang in enumerate(order) for r, proof in zip(trees[lang][0], trees[lang][2]))


KIND = "doc_id bigint, source string, lang string, n_chars int, text string, tree string, number string"


def rows_of(n):
    return ([(k, f"s{k % 3}", "en", k, f"text {k}") for k in range(n)]
            + [(1000 + k, None, "dé", None, "é" * k) for k in range(5)]
            + [(7, "a", None, 1, None), (None, "a", None, 1, ""), (None, None, None, None, None), (8, "b", "", 2, "x"),
               (9, "c", "d", 3, "repeated"), (9, "c", "d", 3, "repeated"), (9, "c", "d", 3, "other")])


@pytest.mark.parametrize("arity,n", [(2, 37), (3, 28), (4, 17)])
def test_manifest_equals_recursive_version(spark, arity, n):
    rows = rows_of(n)
    docs = spark.createDataFrame([(*r, "clash", "clash") for r in rows], KIND).repartition(4)
    found = manifest.dataset_manifest(docs, arity).withColumn("folded", manifest.fold(F.col("leaf"), F.col("path")))
    got = found.select("doc_id", "leaf", "subroot", "root", manifest.proof_digest(F.col("path")), "folded").collect()
    assert sorted((str(r[0]), *r[1:5]) for r in got) == expected(rows, arity)
    assert all(r.folded == r.root for r in got)


def test_changed_copies_are_found(spark):
    docs = spark.createDataFrame([(*r, "clash", "clash") for r in rows_of(12)], KIND)
    received = F.struct("doc_id", "source", "lang", (F.col("n_chars") + 1).alias("n_chars"), "text")
    # Every third copy is changed on purpose.
    checked = verified_documents(docs.withColumn("received", F.when(F.col("doc_id") % 3 == 0, received)))
    for row in checked.collect():
        changed = row.doc_id is not None and row.doc_id % 3 == 0 and row.doc_id < 1000
        assert row.verified == (not changed) == (row.folded_root == row.root)


def test_manifest_of_few_rows(spark):
    docs = spark.createDataFrame([(1, "a", "en", 1, "x", None, None)], KIND)
    (row,) = manifest.dataset_manifest(docs).collect()
    assert row.leaf == row.subroot == row.root == leaf_of((1, "a", "en", 1, "x")) and row.path == []
    assert manifest.dataset_manifest(docs.limit(0)).count() == 0
