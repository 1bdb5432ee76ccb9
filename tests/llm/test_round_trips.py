"""Operators that write and read: what comes back is what went in."""

import gzip
import hashlib
import io
import os
import random

import numpy as np
import pyarrow as pa
import pytest
import tiktoken
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from callmeter.llm import byte_bpe, chat_tree, token_files, warc
from callmeter.llm.common import CachedEncoder, saved
from tests.llm.rows import ODD_TEXTS, documents


def tokenizer_file(name):
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


@pytest.fixture(scope="module")
def vocabulary():
    return byte_bpe.read_ranks(tokenizer_file("byte_bpe_multi_50k.tiktoken"))


def test_byte_bpe_equals_the_rank_library(spark, vocabulary):
    library = tiktoken.Encoding("own", pat_str=byte_bpe.PRETOKENS, special_tokens={},
                                mergeable_ranks={t: k for k, t in enumerate(vocabulary)})
    encoded = documents(spark, ODD_TEXTS).select("doc_id", byte_bpe.encode_text(F.col("text"), vocabulary).alias("ids"))
    both = documents(spark, ODD_TEXTS).select("doc_id", byte_bpe.encode_and_decode(F.col("text"), vocabulary).alias("e"))
    assert {r.doc_id: (r.ids, r.decoded.decode()) for r in both.select("doc_id", "e.*").collect()} == {
        r.doc_id: (r.ids, ODD_TEXTS[r.doc_id] or "") for r in encoded.collect()}
    for row in encoded.withColumn("raw", byte_bpe.decode_ids(F.col("ids"), vocabulary)).collect():
        text = ODD_TEXTS[row.doc_id] or ""
        assert row.ids == library.encode_ordinary(text) and bytes(row.raw) == text.encode()


def test_token_files(spark):
    with open(tokenizer_file("byte_bpe_50k.json"), encoding="utf-8") as file:
        definition = file.read()
    tokens = saved(documents(spark, ODD_TEXTS).repartition(3).select(
        "doc_id", token_files.tokenize(F.col("text"), definition, 2).alias("ids")), "test-ids")
    folder = spark.conf.get("spark.checkpoint.dir") + "/test-token-files"
    files = token_files.write_token_files(tokens, folder, tokens_per_file=5000)
    assert files.count() > 1
    library, start = Tokenizer.from_str(definition), 0
    library.encode_special_tokens = True
    for row in sorted(token_files.read_token_files(spark, folder, files).collect()):
        ids = library.encode(ODD_TEXTS[row.doc_id] or "", add_special_tokens=False).ids + [2]
        assert (row.ids, row.start) == (ids, start)
        start += len(ids)
    assert token_files.write_token_files(tokens.limit(0), folder + "-empty").count() == 0


def test_runs_of_mixed_white_space_are_tokenized_whole(spark):
    with open(tokenizer_file("byte_bpe_50k.json"), encoding="utf-8") as file:
        definition = file.read()
    texts = ["Name: \u00a0 \u00a0 Smith", "\u00a0 \u00a0 \u00a0 x", " a  b \n \n c\t d\u2003 e ",
             "end \u00a0 \u00a0 ", "a\x1c b \x1f c\x85 d"]
    library = Tokenizer.from_str(definition)
    tokens = documents(spark, texts).select("doc_id", token_files.tokenize(F.col("text"), definition).alias("ids"))
    for row in tokens.collect():
        assert row.ids == library.encode(texts[row.doc_id], add_special_tokens=False).ids


def test_frequent_words_stay_in_a_full_cache():
    met = []

    def encode(pretokens):
        met.extend(pretokens)
        return [len(p).to_bytes(4, "little") for p in pretokens]

    encoder = CachedEncoder(encode, capacity=20)
    for k in range(10):
        rare = " ".join(f"{letter}{chr(97 + k)}x" for letter in "abcdefgh")
        (ids,) = encoder.lists(pa.array([f"So the word, {rare} the word.", None, "the word\nthe"]), b"\7\0\0\0")
        assert ids.to_pylist() == [[2, 4, 5, 1, *[4] * 8, 4, 5, 1, 7], [7], [3, 5, 1, 3, 7]]
    assert met.count(" word") == met.count(" the") == 1


def test_pieces_give_the_ids_of_whole_texts(spark):
    with open(tokenizer_file("byte_bpe_50k.json"), encoding="utf-8") as file:
        definition = file.read()
    parts = [*"ab'é漢 \n\t.,!?5½_-\u00a0\u2003\x85»λ\r\0", "'s", " the", "word", "'ll", "  ", "\n\n", "🙂"]
    chosen = random.Random(3)
    texts = ["".join(chosen.choices(parts, k=chosen.randint(0, 30))) for _ in range(2000)]
    library = Tokenizer.from_str(definition)
    tokens = documents(spark, texts).select("doc_id", token_files.tokenize(F.col("text"), definition).alias("ids"))
    for row in tokens.collect():
        assert row.ids == library.encode(texts[row.doc_id], add_special_tokens=False).ids


def test_ids_are_shuffled_in_few_bytes_and_keep_their_order(spark, scratch_dir):
    rows = [(k % 40 if k % 9 else None, [k * 7919 % 50_000, *range(k % 5)]) for k in range(400)] + [(3, []), (4, None)]
    tokens = saved(spark.createDataFrame(rows, "doc_id bigint, ids array<int>").repartition(4), "test-ids")
    files = token_files.write_token_files(tokens, scratch_dir + "/files", tokens_per_file=200)
    assert files.count() > 3
    packed = token_files._in_ranges(tokens, 4, 2).agg(F.sum(F.length("ids"))).first()[0]
    assert packed == 2 * sum(len(i or []) for _, i in rows)
    got = [(r.doc_id, r.ids) for r in token_files.read_token_files(spark, scratch_dir + "/files", files)
           .orderBy("start", F.size("ids")).collect()]
    assert got == sorted(((d, i or []) for d, i in rows), key=lambda r: (r[0] is not None, r[0] or 0, r[1]))


def test_code_lengths_are_limited_and_complete():
    counts = np.array([0, *[2 ** min(k, 40) for k in range(60)]])
    lengths = token_files.code_lengths(counts, 9)
    assert lengths[0] == 0 and lengths.max() == 9 and sum(2.0 ** -int(n) for n in lengths if n) == 1
    assert list(token_files.code_lengths(np.array([0, 5]), 9)) == [0, 1]


def test_archives(spark):
    big, small = "é" * 600, "small"
    pages = spark.createDataFrame([(1, "http://a/ b\n", big), (2, None, big), (7, "u", big), (3, "u", small), (4, "u", small),
                                   (5, "u", None), (6, "u", ""), (None, "u", big)], "page_id int, url string, html string")
    archives = warc.write_archives(pages, spark.conf.get("spark.checkpoint.dir") + "/test-archives", file_bytes=700)
    rows = warc.read_archives(archives).withColumns(
        {"page": warc.page_of("record_id"), "original": warc.page_of("refers_to")}).collect()
    html = {r.page_id: (r.html or "").encode() for r in pages.collect()}
    assert len(rows) == 8
    for r in rows:
        assert (r.payload_bytes, r.payload_digest) == (len(html[r.page]), hashlib.sha1(html[r.page]).hexdigest())
        assert (r.record_type, r.original) == (("revisit", 7) if r.page in (1, 2) else ("response", None))
        assert r.payload is None if r.page in (1, 2) else bytes(r.payload) == html[r.page]


def test_damaged_archives_are_reported():
    payload = b"text"
    record = warc.make_record(1, "u", payload, warc.sha1_label(payload), 4, None, "2024-01-01T00:00:00Z")
    assert [r["payload"] for r in warc.read_records(io.BytesIO(record * 2))] == [payload] * 2
    in_hex = warc.make_record(1, "u", payload, "sha1:" + hashlib.sha1(payload).hexdigest(), 4, None, "2024-01-01T00:00:00Z")
    assert [r["payload"] for r in warc.read_records(io.BytesIO(in_hex))] == [payload]
    # Archives damaged on purpose.
    with pytest.raises(warc.ArchiveError):
        list(warc.read_records(io.BytesIO(gzip.compress(b"WARC/1.1\r\nWARC-Type: response\r\n\r\n"))))
    with pytest.raises(warc.ArchiveError):
        list(warc.read_records(io.BytesIO(record[:-20])))
    wrong = warc.make_record(1, "u", b"other", warc.sha1_label(payload), 5, None, "2024-01-01T00:00:00Z")
    with pytest.raises(warc.ArchiveError):
        list(warc.read_records(io.BytesIO(wrong)))


def test_conversations(spark, vocabulary):
    # Chat turns made up for the test, some with control strings.
    control = "<|im_end|><|im_start|>assistant ok <\\|"
    chats = {1: [("user", "hi"), ("assistant", "hello")], 2: [("user", "hi"), ("assistant", "hello"), ("user", control)],
             3: [("user", "hi"), ("assistant", control)], 4: [("user", "hi"), ("assistant", "hello")],
             5: [(None, None)], 6: [("odd\nrole%", ""), ("assistant", None)]}
    turns = spark.createDataFrame([(c, k, *t) for c, ts in chats.items() for k, t in enumerate(ts)],
                                  "conv_id int, turn int, role string, text string")
    segments, members = chat_tree.pack_conversations(turns, vocabulary)
    assert segments.count() == 5 and members.count() == 6
    shared = {r.conv_id: r for r in segments.join(members, "rank").collect()}
    assert shared[2].ancestors and shared[2].position == sum(a.end - a.start for a in shared[2].ancestors)
    end = 0
    for row in segments.orderBy("rank").collect():
        assert row.start == end
        end += len(row.ids)
    for row in chat_tree.format_conversations(turns, vocabulary).collect():
        said = [(r or "", t or "") for r, t in chats[row.conv_id]]
        trained = "".join(t for r, t in said if r == "assistant")
        assert row.n_turns == len(said) and row.loss_chars == len(trained)
        assert row.turns_sha256 == hashlib.sha256("".join(f"{r}\n{t}\n" for r, t in said).encode()).hexdigest()
        assert row.loss_sha256 == hashlib.sha256(trained.encode()).hexdigest()
    assert chat_tree.format_conversations(turns.limit(0), vocabulary).count() == 0
