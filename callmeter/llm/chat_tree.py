"""Conversations packed as a prefix tree, with shared first turns emitted once.

Conversations that begin with the same turns share the tokens of those turns.
In depth-first order, each distinct conversation adds one segment: the turns
that no conversation before it has. A segment says which earlier stretches of
tokens are its ancestors, so a model can be trained on the packed tokens with
attention limited to a token's own conversation.

Turns are written as ``<|im_start|>role``, a new line, the text and
``<|im_end|>``. Control strings inside texts get a backslash after the ``<``,
which reading takes away again.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from callmeter.llm.byte_bpe import ByteBpe, build_model
from callmeter.llm.common import saved
from callmeter.operators.ordering import number_rows

START, END = "<|im_start|>", "<|im_end|>\n"
_RANKS_PER_SUM = 1 << 12

_SEGMENT = pa.struct([("ids", pa.list_(pa.int32())), ("turn_ends", pa.list_(pa.int64())),
                      ("loss", pa.list_(pa.int64()))])


def escape(text: str | None) -> str:
    return re.sub(r"<(\\*)\|", r"<\\\1|", text or "")


def unescape(text: str) -> str:
    return re.sub(r"<\\(\\*)\|", r"<\1|", text)


def _escape_role(role: str | None) -> str:
    return escape((role or "").replace("%", "%25").replace("\n", "%0A"))


def _unescape_role(role: str) -> str:
    return unescape(role).replace("%0A", "\n").replace("%25", "%")


def read_turns(formatted: str) -> list[tuple[str, str]]:
    """(role, text) of each turn in a formatted conversation."""
    turns = (turn[len(START):].partition("\n") for turn in formatted.split(END)[:-1])
    return [(_unescape_role(role), unescape(text)) for role, _, text in turns]


def _paths(turns: Column) -> Column:
    """For each conversation, a digest per turn of everything up to that turn."""

    @F.arrow_udf("array<binary>")
    def paths(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for conversations in batches:
            rows = []
            for said in conversations.to_pylist():
                digest, path = b"", []
                for turn in said:
                    role, text = (turn["role"] or "").encode(), (turn["text"] or "").encode()
                    digest = hashlib.blake2b(digest + b"%d:" % len(role) + role + text, digest_size=16).digest()
                    path.append(digest)
                rows.append(path)
            yield pa.array(rows, type=pa.list_(pa.binary()))

    return paths(turns)


def _segments(vocabulary: list[bytes], trained_role: str):
    model = build_model(vocabulary)

    @F.arrow_udf("struct<ids:array<int>,turn_ends:array<bigint>,loss:array<bigint>>")
    def segments(batches: Iterator[tuple[pa.Array, pa.Array]]) -> Iterator[pa.Array]:
        from array import array

        bpe = ByteBpe(vocabulary, model)
        for conversations, shared in batches:
            rows = []
            for turns, known in zip(conversations.to_pylist(), shared.to_pylist()):
                ids, ends, loss = array("i"), [], []
                for turn in turns[known:]:
                    ids.frombytes(bpe.encode(f"{START}{_escape_role(turn['role'])}\n"))
                    begin = len(ids)
                    ids.frombytes(bpe.encode(escape(turn["text"])))
                    if turn["role"] == trained_role:
                        loss += [begin, len(ids)]
                    ids.frombytes(bpe.encode(END))
                    ends.append(len(ids))
                rows.append({"ids": ids.tolist(), "turn_ends": ends, "loss": loss})
            yield pa.array(rows, type=_SEGMENT)

    return segments.asNondeterministic()


def pack_conversations(turns: DataFrame, vocabulary: list[bytes],
                       trained_role: str = "assistant") -> tuple[DataFrame, DataFrame]:
    """Pack ``turns`` (conv_id, turn, role, text) into segments; returns (segments, members).

    ``segments`` has a row per distinct conversation: ``rank`` (its place in
    depth-first order), ``start`` (of its tokens among all tokens), ``ids``,
    ``turn_ends`` (tokens up to the end of each turn), ``loss`` (start and end
    of each text of ``trained_role``, in turn), ``position`` (position id of
    its first token; the others count on), and ``ancestors``: (rank, start,
    end) of the token stretches before its own that its tokens may attend to.
    ``members`` names the ``rank`` of every ``conv_id``.

    Turns are ordered by ``turn``, then role and text, nulls first; repeated
    rows are turns of their own. Null roles and texts are empty. Rows without a
    ``conv_id`` form one conversation. A conversation must fit into memory.
    """
    whole = turns.groupBy("conv_id").agg(F.sort_array(F.collect_list(F.struct("turn", "role", "text"))).alias("turns"))
    conversations = saved(whole.select("conv_id", "turns", _paths(F.col("turns")).alias("path"))
                          .withColumn("leaf", F.element_at("path", -1)), "conversations")
    ranked = saved(number_rows(conversations.select("leaf", "path").dropDuplicates(["leaf"]), [F.col("path")], "rank"),
                   "conversation-ranks")

    # A turn belongs to the first conversation that has it.
    steps = ranked.select("rank", F.posexplode("path").alias("depth", "node"))
    owners = steps.groupBy("node").agg(F.min("rank").alias("owner"))
    runs = saved(steps.join(owners, "node").groupBy("rank", "owner")
                 .agg(F.min("depth").alias("first"), F.max("depth").alias("last")), "conversation-runs")

    own = runs.where("rank = owner").select("rank", "first")
    texts = conversations.select("leaf", "turns").dropDuplicates(["leaf"])
    tokens = saved(ranked.select("rank", "leaf").join(own, "rank").join(texts, "leaf")
                   .select("rank", "first", _segments(vocabulary, trained_role)("turns", "first").alias("s"))
                   .select("rank", "first", "s.*"), "conversation-tokens")
    placed = _with_starts(tokens.select("rank", "first", "turn_ends", F.size("ids").cast("bigint").alias("n")))

    starts = placed.select(F.col("rank").alias("owner"), "start", "turn_ends", F.col("first").alias("offset"))
    ancestors = (runs.where("rank != owner").join(starts, "owner")
                 .withColumn("stretch", F.struct(F.col("owner").alias("rank"), "start", (
                     F.col("start") + F.get("turn_ends", F.col("last") - F.col("offset"))).alias("end")))
                 .groupBy("rank").agg(F.sort_array(F.collect_list("stretch")).alias("ancestors")))
    none = F.array().cast("array<struct<rank:bigint,start:bigint,end:bigint>>")
    segments = (tokens.join(placed.select("rank", "start"), "rank").join(ancestors, "rank", "left")
                .withColumn("ancestors", F.coalesce("ancestors", none))
                .withColumn("position", F.aggregate("ancestors", F.lit(0).cast("bigint"),
                                                    lambda n, a: n + a["end"] - a["start"]))
                .select("rank", "start", "position", "ids", "turn_ends", "loss", "ancestors"))
    return segments, conversations.select("conv_id", "leaf").join(ranked.select("leaf", "rank"), "leaf").drop("leaf")


def _with_starts(sizes: DataFrame) -> DataFrame:
    """Add ``start``, the sum of ``n`` over all smaller ranks, by sums over ranges of ranks."""
    sizes = sizes.withColumn("range", F.floor(F.col("rank") / _RANKS_PER_SUM))
    before = Window.orderBy("range").rowsBetween(Window.unboundedPreceding, -1)
    ranges = (sizes.groupBy("range").agg(F.sum("n").alias("total"))
              .select("range", F.coalesce(F.sum("total").over(before), F.lit(0)).alias("base")))
    within = Window.partitionBy("range").orderBy("rank").rowsBetween(Window.unboundedPreceding, -1)
    return (sizes.withColumn("inner", F.coalesce(F.sum("n").over(within), F.lit(0))).join(ranges, "range")
            .withColumn("start", F.col("base") + F.col("inner")).drop("range", "inner", "base"))


def _pieces(vocabulary: list[bytes]):
    kind = pa.struct([("text", pa.string()), ("loss", pa.list_(pa.string()))])

    @F.arrow_udf("struct<text:string,loss:array<string>>")
    def pieces(batches: Iterator[tuple[pa.Array, pa.Array, pa.Array]]) -> Iterator[pa.Array]:
        def decode(ids: list[int]) -> str:
            return b"".join(map(vocabulary.__getitem__, ids)).decode()

        for tokens, losses, lengths in batches:
            rows = []
            for ids, loss, length in zip(tokens, losses.to_pylist(), lengths.to_pylist()):
                ids = ids.as_py()[:length]
                rows.append({"text": decode(ids), "loss": [
                    unescape(decode(ids[a:b])) for a, b in zip(loss[::2], loss[1::2]) if b <= length]})
            yield pa.array(rows, type=kind)

    return pieces.asNondeterministic()


def unpack_conversations(segments: DataFrame, vocabulary: list[bytes]) -> DataFrame:
    """Read each distinct conversation back from ``segments``: (rank, formatted, trained).

    ``formatted`` is the text of the tokens that the last token of the segment
    may attend to, ``trained`` the list of texts under the loss mask.
    """
    segments = saved(segments, "conversation-segments")
    tokens = segments.select(F.col("rank").alias("source"), "ids", "loss")
    own = segments.select("rank", F.col("rank").alias("source"), "start", F.size("ids").cast("bigint").alias("length"))
    inherited = (segments.select("rank", F.explode("ancestors").alias("a"))
                 .select("rank", F.col("a.rank").alias("source"), "a.start", (F.col("a.end") - F.col("a.start")).alias("length")))
    read = (own.union(inherited).join(tokens, "source")
            .select("rank", "start", _pieces(vocabulary)("ids", "loss", "length").alias("piece")))
    ordered = F.sort_array(F.collect_list(F.struct("start", "source_piece")))
    return (read.withColumnRenamed("piece", "source_piece").groupBy("rank").agg(ordered.alias("p"))
            .select("rank", F.array_join(F.transform("p", lambda x: x["source_piece"]["text"]), "").alias("formatted"),
                    F.flatten(F.transform("p", lambda x: x["source_piece"]["loss"])).alias("trained")))


def conversation_digests(formatted: Column, trained: Column) -> Column:
    """Counts and digests that tell whether a conversation came back whole.

    ``turns_sha256`` covers role, new line, text and new line of every turn,
    ``loss_sha256`` the texts under the loss mask with nothing between them.
    """

    @F.arrow_udf("struct<n_turns:bigint,turns_sha256:string,loss_chars:bigint,loss_sha256:string,formatted_chars:bigint>")
    def digests(batches: Iterator[tuple[pa.Array, pa.Array]]) -> Iterator[pa.Array]:
        for texts, losses in batches:
            rows = []
            for text, loss in zip(texts.to_pylist(), losses.to_pylist()):
                turns, joined = read_turns(text), "".join(loss)
                lines = "".join(f"{role}\n{said}\n" for role, said in turns)
                rows.append((len(turns), hashlib.sha256(lines.encode()).hexdigest(), len(joined),
                             hashlib.sha256(joined.encode()).hexdigest(), len(text)))
            columns = list(zip(*rows)) or [()] * 5
            kinds = [pa.int64(), pa.string(), pa.int64(), pa.string(), pa.int64()]
            yield pa.StructArray.from_arrays(
                [pa.array(c, type=k) for c, k in zip(columns, kinds)],
                names=["n_turns", "turns_sha256", "loss_chars", "loss_sha256", "formatted_chars"])

    return digests.asNondeterministic()(formatted, trained)


def format_conversations(turns: DataFrame, vocabulary: list[bytes], trained_role: str = "assistant") -> DataFrame:
    """Pack all conversations, read them back and return one row of counts and digests per ``conv_id``."""
    segments, members = pack_conversations(turns, vocabulary, trained_role)
    digests = unpack_conversations(segments, vocabulary).select(
        "rank", conversation_digests(F.col("formatted"), F.col("trained")).alias("d"))
    return members.join(digests, "rank").select("conv_id", "d.*")
