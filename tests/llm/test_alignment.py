"""Token alignment against a byte-by-byte version over whole texts."""

import os
from collections import Counter
from itertools import accumulate

import pytest
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from callmeter.llm import alignment
from callmeter.llm.common import saved
from callmeter.llm.queries import document_alignment
from callmeter.llm.token_files import byte_characters
from tests.llm.rows import ODD_TEXTS, documents

TEXTS = [*ODD_TEXTS, "▁ is not a space", " leading", "trailing ", "  ", "Name:     Smith", "naïve façade, 12.5% 🙂🙂",
         "<s> <unk> <0x41> <|endoftext|>", "a\x00b﻿​z \x1c x", "co-operation's unbelievable   antidisestablishment"]


@pytest.fixture(scope="module")
def tokenizers():
    folder = os.environ["TOKENIZER_DIR"]
    with open(os.path.join(folder, "byte_bpe_50k.json"), encoding="utf-8") as a:
        with open(os.path.join(folder, "piece_bpe_32k.model"), "rb") as b:
            return a.read(), b.read()


def expected(tokenizers):
    """Per text: the groups as text and all linked id pairs, found by comparing every pair of tokens."""
    first, second = Tokenizer.from_str(tokenizers[0]), SentencePieceProcessor(model_proto=tokenizers[1])
    first.encode_special_tokens = True
    as_byte = {chr(c): b for b, c in byte_characters().items()}
    out = []
    for text in TEXTS:
        a = first.encode(" " + text, add_special_tokens=False).ids if text else []
        b = second.encode(text) if text else []
        a_bytes = [bytes(as_byte[c] for c in first.id_to_token(k)) for k in a]
        b_bytes = [bytes([int(second.id_to_piece(k)[3:5], 16)]) if second.is_byte(k)
                   else second.id_to_piece(k).replace("▁", " ").encode() for k in b]
        if not text or not b"".join(a_bytes) == b"".join(b_bytes) == (" " + text).encode():
            out.append(("", [], 0, 0))
            continue
        spans = []
        for parts in (a_bytes, b_bytes):
            ends = list(accumulate(map(len, parts)))
            spans.append(list(zip([0, *ends], ends)))
        links, j = [], 0
        for i, (start, end) in enumerate(spans[0]):
            while spans[1][j][1] <= start:
                j += 1
            links += [(a[i], b[k]) for k in range(j, min(len(b), j + 40)) if spans[1][k][0] < end and spans[1][k][1] > start]
        shared = {e for _, e in spans[0]} & {e for _, e in spans[1]}
        groups, i, j = [], 0, 0
        for at in sorted(shared):
            a_part, b_part = [], []
            while i < len(a) and spans[0][i][1] <= at:
                a_part.append(str(a[i]))
                i += 1
            while j < len(b) and spans[1][j][1] <= at:
                b_part.append(str(b[j]))
                j += 1
            groups.append(",".join(a_part) + "|" + ",".join(b_part))
        out.append((";".join(groups), links, len(a), len(b)))
    return out


def test_alignment(spark, tokenizers):
    want = expected(tokenizers)
    aligned = saved(documents(spark, TEXTS).repartition(3).select(
        "doc_id", alignment.align_texts(F.col("text"), *tokenizers).alias("t")).select("doc_id", "t.*"), "test-aligned")
    for row in aligned.collect():
        groups, links, n_a, n_b = want[row.doc_id]
        assert (row.groups, row.n_a, row.n_b) == (groups, n_a, n_b), TEXTS[row.doc_id]
        assert {(x >> 32, x & 0xFFFFFFFF): n for x, n in zip(row.links, row.times)} == Counter(links)
        assert row.n_groups == (groups.count(";") + 1 if groups else 0)
    counts = alignment.linked_ids(aligned)
    total = Counter(pair for _, links, *_ in want for pair in links)
    most = Counter()
    for (_, b), n in total.items():
        most[b] = max(most[b], n)
    assert {(r.a_id, r.b_id): (r.n, r.is_best) for r in counts.collect()} == {
        p: (n, n == most[p[1]]) for p, n in total.items()}
    for way in (4_000_000, 0):
        scores = {r.doc_id: (r.n_links, r.n_best, r.count_sum) for r in alignment.score_links(aligned, counts, way).collect()}
        assert scores == {k: (len(links), sum(total[p] == most[p[1]] for p in links), sum(total[p] for p in links))
                          for k, (_, links, *_) in enumerate(want)}


def test_empty_table(spark, tokenizers, scratch_dir):
    documents(spark, TEXTS).limit(0).write.parquet(f"{scratch_dir}/documents.parquet")
    assert document_alignment(spark, scratch_dir).collect() == []
