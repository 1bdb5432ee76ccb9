"""Secrets in texts: known shapes, and strings that are new to their surroundings.

Known shapes are found by pattern. Besides them, every key, dotted token or
password near a word such as "password" is compressed with zstandard, primed
with the text around it and with the identifiers that stand near such words in
many documents. Names and placeholders are then nearly free; a string that still
costs about as much as a random one over the same alphabet is reported. Rare words
are told from keys by their pairs of letters, which are those of the texts around.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Callable, Iterable, Iterator
from itertools import compress, pairwise

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from callmeter.llm.common import saved

#: Known shapes in order: an assignment to a telling name, an access key id, a long hexadecimal string.
ASSIGNMENT = re.compile(r"""(?ai)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""")
ACCESS_KEY = re.compile(r"AKIA[A-Z0-9]{16,}")
HEXADECIMAL = re.compile(r"(?<![0-9a-f])[0-9a-f]{24,}")
KINDS = ("assign", "access", "hex", "novel")

_SENSITIVE = re.compile(r"(?ai)passw|secret|token|api_?key|credential|private|auth|bearer|signature")
#: Keys, and tokens of several keys joined by dots.
_KEY = re.compile(r"(?<![A-Za-z0-9+/_-])[A-Za-z0-9+/_-]{8,}(?:\.[A-Za-z0-9+/_-]{8,})*={0,2}")
_VISIBLE = re.compile(r"[!#-&(-\[\]-_a-~]{8,}")  # up to white space, a quote or a backslash
_FIELD = re.compile(r"[A-Za-z_][A-Za-z0-9_-]*[:=]+")
_PUNCTUATION = re.compile(r"[!#$%&*?@^|~]")
#: What addresses, lists, assignments and expressions hold, unlike passwords.
_STRUCTURE = re.compile(r"://|[A-Za-z_]{2}[=:]|[,;]|&&|\|\||[=!<>+*-]=|->|::")
_BRACKETS = ("()", "[]", "{}", "<>")
_JOINT = re.compile(r"""["'\\]*(?:[\r\n]+[\x20\t]*)?["'\\]*""")  # between the lines of one string
_IDENTIFIER = re.compile(r"[A-Za-z_]{4,}")
_LETTERS = re.compile(r"[A-Za-z]{4,}")
_WORD = re.compile(r"[A-Z]?[a-z]{3,}|[A-Z]{4,}")
#: Digits and letters, with those of hexadecimal numbers apart.
_ALPHABETS = [frozenset(x) for x in ("0123456789", "abcdef", "ghijklmnopqrstuvwxyz", "ABCDEF", "GHIJKLMNOPQRSTUVWXYZ")]
_ALPHANUMERIC = frozenset().union(*_ALPHABETS)
_SYMBOLS = re.compile(r"[^A-Za-z0-9]+")
_SHORTEST = 8  # letters and digits that a secret has besides known names
#: Dates, repeated characters and counted digits, as in placeholders.
_PLAIN = re.compile(r"(?:19|20)[0-9]{2}[-/_]?[01][0-9][-/_]?[0-3][0-9]|(.)\1{3,}|0?12345?6?7?8?9?0?")
_REACH = 60  # characters between a sensitive word and a candidate
_AROUND = 200  # characters of surrounding text on either side

_SPANS = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64())]))
_CONTEXTS = pa.list_(pa.struct([("start", pa.int64()), ("value", pa.string()), ("around", pa.string())]))


def known_spans(text: str) -> list[tuple[str, int, int]]:
    """(kind, start, end) of each known shape, by code points, leftmost and not overlapping within a kind."""
    found = [("assign", *m.span()) for m in ASSIGNMENT.finditer(text) if len(m[2]) >= 6]
    found += [("access", *m.span()) for m in ACCESS_KEY.finditer(text)]
    return found + [("hex", *m.span()) for m in HEXADECIMAL.finditer(text)]


def _is_password(value: str) -> bool:
    """Whether punctuation in ``value`` belongs to it and doesn't part it into names, as in code or addresses."""
    return (_PUNCTUATION.search(value) is not None and _STRUCTURE.search(value) is None
            and any(c.isdigit() for c in value) and not any(a in value and b in value for a, b in _BRACKETS))


def strings(text: str) -> Iterator[tuple[int, int]]:
    """(start, end) of everything in ``text`` that may be a key, token or password."""
    for run in _VISIBLE.finditer(text):
        field = _FIELD.match(text, *run.span())
        start = field.end() if field else run.start()
        password = text[start:run.end()].rstrip(".,;:)]}>")
        if len(password) >= _SHORTEST and _is_password(password):
            yield start, start + len(password)
        else:
            yield from (m.span() for m in _KEY.finditer(text, *run.span()))


def candidates(text: str) -> Iterator[tuple[int, str, str]]:
    """(start, value, surrounding text) of strings near a sensitive word, on either side of it.

    A string that only line breaks or quotes part from one near such a word
    belongs to it, so that a key of many lines is found to its end.
    """
    words = [m.span() for m in _SENSITIVE.finditer(text)]
    found = list(strings(text)) if words else []
    near, word = [], 0
    for start, end in found:
        while word < len(words) and words[word][1] < start - _REACH:
            word += 1
        near.append(word < len(words) and words[word][0] <= end + _REACH)
    joined = [_JOINT.fullmatch(text, a[1], b[0]) is not None for a, b in pairwise(found)]
    for k, together in enumerate(joined):
        near[k + 1] |= near[k] and together
    for k in reversed(range(len(joined))):
        near[k] |= near[k + 1] and joined[k]
    for start, end in compress(found, near):
        value = text[start:end]
        around = text[max(0, start - _AROUND):start] + " " + text[end:end + _AROUND]
        yield start, value, around.replace(value, " ")


def random_cost(value: str) -> float:
    """Bytes that a random string of the same length and kinds of characters needs."""
    kinds = sum(len(kind) for kind in _ALPHABETS if not kind.isdisjoint(value))
    return len(value) * math.log2(kinds + len(set(value) - _ALPHANUMERIC)) / 8


def _scan():
    @F.arrow_udf("struct<spans:array<struct<kind:string,start:bigint,end:bigint>>,"
                 "near:array<struct<start:bigint,value:string,around:string>>>")
    def scan(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            spans, near = [], []
            for text in texts.to_pylist():
                known = known_spans(text or "")
                spans.append([{"kind": k, "start": a, "end": b} for k, a, b in known])
                # A short string inside a known shape is reported as that alone.
                near.append([{"start": a, "value": v, "around": c} for a, v, c in candidates(text or "") if len(v) >= 16
                             or not any(start <= a and a + len(v) <= end for _, start, end in known)])
            yield pa.StructArray.from_arrays([pa.array(spans, type=_SPANS), pa.array(near, type=_CONTEXTS)],
                                             names=["spans", "near"])

    return scan.asNondeterministic()


def names(text: str) -> set[str]:
    """Identifiers in ``text`` and the words they are made of, of 4 letters or more."""
    return {*_IDENTIFIER.findall(text), *_WORD.findall(text)}


def count_letter_pairs(near: DataFrame) -> dict[str, int]:
    """How often each letter follows another, or begins a word, in the texts around candidates."""

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pairs = Counter()
        for batch in batches:
            for row in batch.column(0).to_pylist():
                for word in _WORD.findall(" ".join([c["around"] for c in row])):
                    pairs.update(map("".join, pairwise(" " + word.lower())))
        yield pa.RecordBatch.from_arrays([pa.array(pairs.keys(), pa.string()), pa.array(pairs.values(), pa.int64())],
                                         ["pair", "n"])

    rows = near.select("near").mapInArrow(counted, "pair string, n bigint").groupBy("pair").agg(F.sum("n").alias("n"))
    return {row["pair"]: row["n"] for row in rows.collect()}  # 27 x 26 at most


def word_test(pairs: dict[str, int]) -> Callable[[list[str]], bool]:
    """Whether strings of letters are likelier to be words, by their ``pairs``, than to be random."""
    firsts = Counter()
    for pair, n in pairs.items():
        firsts[pair[0]] += n

    def are_words(strings: list[str]) -> bool:
        return sum(math.log(26 * (pairs.get(a + b, 0) + 1) / (firsts[a] + 26))
                   for x in strings for a, b in pairwise(" " + x.lower())) > 0

    return are_words


def unnamed(value: str, known: Iterable[str], are_words: Callable[[list[str]], bool]) -> str:
    """The letters and digits of ``value`` outside ``known`` names, words and placeholders."""
    for name in sorted(known, key=len, reverse=True):
        value = value.replace(name, " ")
    value = _PLAIN.sub(" ", _SENSITIVE.sub(" ", value))
    if are_words(_LETTERS.findall(value)):
        value = _LETTERS.sub(" ", value)
    return _SYMBOLS.sub("", value)


def _names(field: str):
    @F.arrow_udf("array<string>")
    def found(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for contexts in batches:
            yield pa.array([sorted(set().union(*[names(c[field]) for c in row or ()])) for row in contexts.to_pylist()],
                           type=pa.list_(pa.string()))

    return found


def _judge(least_share: float, pairs: dict[str, int]):
    @F.arrow_udf("array<struct<kind:string,start:bigint,end:bigint>>")
    def judge(batches: Iterator[tuple[pa.Array, pa.Array]]) -> Iterator[pa.Array]:
        import zstandard

        are_words = word_test(pairs)

        def cost(value: str, around: str, known: list[str]) -> int:
            # Zstandard finds what stands last in a dictionary most cheaply.
            inside = " ".join([w for w in known if w in value])
            primed = zstandard.ZstdCompressionDict(f"{around} {inside} ".encode(),
                                                   dict_type=zstandard.DICT_TYPE_RAWCONTENT)
            packer = zstandard.ZstdCompressor(level=3, dict_data=primed, write_content_size=False)
            return len(packer.compress(value.encode())) - len(packer.compress(b""))

        def is_novel(c: dict, known: list[str]) -> bool:
            if len(unnamed(c["value"], known, are_words)) < _SHORTEST:
                return False
            return cost(c["value"], c["around"], known) >= least_share * random_cost(c["value"])

        for contexts, known in batches:
            yield pa.array([[{"kind": "novel", "start": c["start"], "end": c["start"] + len(c["value"])}
                             for c in row if is_novel(c, words or [])]
                            for row, words in zip(contexts.to_pylist(), known.to_pylist())], type=_SPANS)

    return judge.asNondeterministic()


def find_secrets(documents: DataFrame, least_share: float = 0.8, min_documents: int = 5) -> DataFrame:
    """(doc_id, spans) for each row of ``documents`` (doc_id, text); spans are (kind, start, end).

    Positions are code points, ``end`` exclusive, in order of start and then of
    ``KINDS``. Kinds may overlap. A ``novel`` string costs at least
    ``least_share`` of what a random one would. Names found near sensitive words
    in ``min_documents`` documents or more are known. Null and empty texts have
    no spans.
    """
    scanned = saved(documents.select("doc_id", F.monotonically_increasing_id().alias("row"), _scan()("text").alias("s"))
                    .select("doc_id", "row", "s.*"), "secret-scan")
    near = scanned.where(F.size("near") > 0)
    known = (near.select(F.explode(_names("around")("near")).alias("name"))
             .groupBy("name").count().where(F.col("count") >= min_documents).select("name"))
    inside = (near.select("row", F.explode(_names("value")("near")).alias("name")).join(known, "name")
              .groupBy("row").agg(F.sort_array(F.collect_list("name")).alias("known")))
    novel = _judge(least_share, count_letter_pairs(near))("near", "known")
    judged = near.join(inside, "row", "left").select("doc_id", F.concat("spans", novel).alias("spans"))
    found = scanned.where(F.size("near") == 0).select("doc_id", "spans").union(judged)
    rank = F.create_map(*[x for k, kind in enumerate(KINDS) for x in (F.lit(kind), F.lit(k))])
    ordered = F.array_sort(F.transform("spans", lambda s: F.struct(
        s["start"].alias("start"), rank[s["kind"]].alias("rank"), s["end"].alias("end"), s["kind"].alias("kind"))))
    return found.select("doc_id", F.transform(ordered, lambda s: F.struct(
        s["kind"].alias("kind"), s["start"].alias("start"), s["end"].alias("end"))).alias("spans"))
