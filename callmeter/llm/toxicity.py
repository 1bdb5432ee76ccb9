"""Toxicity categories predicted one after another by a chain of linear models.

The categories are columns of the labels. Where there is only the label ``toxic``,
kinds of toxicity are found by grouping the toxic training documents, and the
chain predicts the kinds first.

Texts are turned into the words they hold and the beginnings of those words,
hashed to numbers. The first model predicts the first category from them; every
later model also sees the probabilities of the categories before it. While the
chain is trained, those come from models that haven't seen the document (one
for each fold), so later models learn to use predictions as they will be.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from callmeter.llm.common import saved, slices

_BUCKETS = 1 << 20
_TEXTS = 200  # texts scored at a time
_SLICE_BYTES = 250_000  # bytes of texts split into words at a time
_PREFIXES = (4, 5, 6, 7)
_MARKS = ".,;:!?\"'()[]*%$#&|"


class Features:
    """Hashed features of texts: each distinct word and its beginnings, case kept.

    ``kept`` tells for each feature number whether it is wanted; by default all are.
    """

    def __init__(self, kept: np.ndarray | None = None):
        self.kept = np.ones(_BUCKETS, dtype=bool) if kept is None else kept

    def _numbers(self, parts: pa.Array) -> np.ndarray:
        """The feature of each of ``parts``, -1 for null and for unwanted ones. Distinct parts are hashed once."""
        found = parts.dictionary_encode()
        distinct = found.dictionary.to_numpy(zero_copy_only=False)
        numbers = np.fromiter(map(zlib.crc32, distinct), dtype=np.int64, count=len(distinct)) % _BUCKETS
        numbers = np.append(np.where(self.kept[numbers], numbers, -1), -1)
        return numbers[found.indices.fill_null(len(distinct)).to_numpy()]

    def _of_slice(self, texts: pa.Array) -> list[np.ndarray]:
        texts = texts.cast(options=pc.CastOptions(pa.string(), allow_invalid_utf8=True)).fill_null("")
        lists = pc.ascii_split_whitespace(texts)
        text, words = np.repeat(np.arange(len(texts)), lists.value_lengths().to_numpy()), lists.flatten().dictionary_encode()
        letters = pc.ascii_trim(words.dictionary, characters=_MARKS).cast(pa.binary())
        length = pc.binary_length(letters)
        beginnings = [pc.if_else(pc.greater(length, n), pc.binary_join_element_wise(
            pc.binary_slice(letters, 0, n), b"*", b""), None) for n in _PREFIXES]
        found = []
        for parts in (pc.if_else(pc.greater(length, 0), letters, None), *beginnings):
            numbers = self._numbers(parts)[words.indices.to_numpy()]
            found.append((text * _BUCKETS + numbers)[numbers >= 0])
        found = np.unique(np.concatenate(found))
        return np.split((found % _BUCKETS).astype(np.int32), np.searchsorted(found, np.arange(1, len(texts)) * _BUCKETS))

    def __call__(self, texts: pa.Array) -> list[np.ndarray]:
        """Sorted feature numbers of each UTF-8 text; null has none."""
        lengths = pc.fill_null(pc.binary_length(texts), 0).to_numpy()
        return [row for part in slices(lengths, _SLICE_BYTES) for row in self._of_slice(texts[part])]


@dataclass
class LinearModel:
    """Logistic regression on the presence of features and on earlier probabilities."""

    weights: np.ndarray  # one per feature bucket
    earlier: np.ndarray  # one per earlier category
    bias: float

    def score(self, rows: list[np.ndarray], earlier: np.ndarray) -> np.ndarray:
        """Probabilities of rows of feature numbers; ``earlier`` has a column per earlier category."""
        sizes = np.array([len(r) for r in rows])
        flat = self.weights[np.concatenate(rows)] if len(rows) else np.zeros(0)
        sums = np.bincount(np.repeat(np.arange(len(rows)), sizes), weights=flat, minlength=len(rows))
        return 1 / (1 + np.exp(-np.clip(sums + earlier @ self.earlier + self.bias, -30, 30)))


def _lift(rows: list[np.ndarray], truth: np.ndarray) -> np.ndarray:
    """By how many standard deviations each feature is more frequent in positive rows than chance would have it."""
    share, sizes = truth.mean(), [len(r) for r in rows]
    flat, row = np.concatenate(rows), np.repeat(np.arange(len(rows)), sizes)
    seen = np.bincount(flat, minlength=_BUCKETS)
    return (np.bincount(flat, weights=truth[row], minlength=_BUCKETS) - share * seen) / np.sqrt(share * (1 - share) * seen + 1)


def kinds_of_toxicity(rows: list[np.ndarray], toxic: np.ndarray, kinds: int = 2, features: int = 200,
                      rounds: int = 20) -> np.ndarray:
    """A 0/1 column per kind of toxic row, found by spherical k-means over the most typical features of toxic rows.

    The first centre is the row nearest to the mean, each further one the row farthest
    from those before it. Without toxic rows, or without clean ones, no row has a kind.
    """
    out, chosen = np.zeros((len(rows), kinds)), np.flatnonzero(toxic)
    if len(chosen) in (0, len(rows)):
        return out
    typical = np.sort(np.argsort(-_lift(rows, toxic), kind="stable")[:features])
    points = np.array([np.isin(typical, rows[k]) for k in chosen], dtype=float)
    points /= np.maximum(np.linalg.norm(points, axis=1, keepdims=True), 1)
    centres = points[[np.argmax(points @ points.mean(axis=0))]]
    while len(centres) < kinds:
        centres = np.vstack([centres, points[np.argmin((points @ centres.T).max(axis=1))]])
    for _ in range(rounds):
        nearest = np.argmax(points @ centres.T, axis=1)
        sums = np.array([points[nearest == k].sum(axis=0) for k in range(kinds)])
        centres = sums / np.maximum(np.linalg.norm(sums, axis=1, keepdims=True), 1e-9)
    out[chosen, nearest] = 1
    return out


def train_model(rows: list[np.ndarray], earlier: np.ndarray, truth: np.ndarray, features: int = 1000,
                least_lift: float = 3.0, steps: int = 120, penalty: float = 2e-4) -> LinearModel:
    """Fit a model on the ``features`` that differ most between the classes.

    A feature counts if it is at least ``least_lift`` standard deviations more
    or less frequent in one class than chance would have it.
    """
    weights, extra = np.zeros(_BUCKETS, dtype=np.float32), np.zeros(earlier.shape[1])
    share = truth.mean() if len(truth) else 0.0
    if share in (0.0, 1.0):
        return LinearModel(weights, extra, 30.0 if share else -30.0)
    sizes = np.array([len(r) for r in rows])
    flat, row = np.concatenate(rows), np.repeat(np.arange(len(rows)), sizes)
    lift = np.abs(_lift(rows, truth))
    chosen = np.argsort(-lift, kind="stable")[:features]
    chosen = chosen[lift[chosen] >= least_lift]
    number = np.full(_BUCKETS, -1)
    number[chosen] = np.arange(len(chosen))
    column = number[flat]
    row, column = row[column >= 0], column[column >= 0]
    w, bias = np.zeros(len(chosen)), np.log(share / (1 - share))
    balance = np.where(truth == 1, 0.5 / share, 0.5 / (1 - share))
    grown = [np.full_like(w, 1e-6), np.full_like(extra, 1e-6), 1e-6]
    for _ in range(steps):
        z = np.bincount(row, weights=w[column], minlength=len(rows)) + earlier @ extra + bias
        error = (1 / (1 + np.exp(-np.clip(z, -30, 30))) - truth) * balance / len(rows)
        slopes = [np.bincount(column, weights=error[row], minlength=len(w)) + penalty * w,
                  earlier.T @ error + penalty * extra, error.sum()]
        grown = [g + s * s for g, s in zip(grown, slopes)]
        w = w - 0.3 * slopes[0] / np.sqrt(grown[0])
        extra = extra - 0.3 * slopes[1] / np.sqrt(grown[1])
        bias -= 0.3 * slopes[2] / np.sqrt(grown[2])
    weights[chosen] = w
    return LinearModel(weights, extra, float(bias))


@dataclass
class Chain:
    categories: list[str]
    models: list[LinearModel]
    cutoff: float  # of the last category

    def features(self) -> np.ndarray:
        """For each feature number, whether any model gives it a weight. Others don't change a prediction."""
        return np.any([model.weights != 0 for model in self.models], axis=0)

    def predict(self, rows: list[np.ndarray]) -> np.ndarray:
        """One column of probabilities per category."""
        out = np.zeros((len(rows), 0))
        for model in self.models:
            out = np.column_stack([out, model.score(rows, out)])
        return out


def train_chain(rows: list[np.ndarray], truth: np.ndarray, categories: list[str], folds: int = 3,
                false_alarms: float = 0.001) -> Chain:
    """Train one model per column of ``truth``.

    The cutoff of the last category is the out-of-fold probability that at most
    a share ``false_alarms`` of its negative rows exceed, and at least one half.
    """
    fold = np.arange(len(rows)) % folds
    earlier, models = np.zeros((len(rows), 0)), []
    for k in range(truth.shape[1]):
        models.append(train_model(rows, earlier, truth[:, k]))
        unseen = np.zeros(len(rows))
        for f in range(folds):
            train, test = np.flatnonzero(fold != f), np.flatnonzero(fold == f)
            if len(train) and len(test):
                model = train_model([rows[i] for i in train], earlier[train], truth[train, k])
                unseen[test] = model.score([rows[i] for i in test], earlier[test])
        earlier = np.column_stack([earlier, unseen])
    clean = earlier[truth[:, -1] == 0, -1] if truth.shape[1] else np.zeros(0)
    cutoff = float(np.quantile(clean, 1 - false_alarms, method="higher")) if len(clean) else 0.5
    return Chain(categories, models, min(max(cutoff, 0.5), 0.99))


def labelled_sample(documents: DataFrame, labels: DataFrame, rows: int, categories: list[str]) -> DataFrame:
    """At most ``rows`` labelled documents, half of them toxic if there are enough, in a random order.

    The order is that of a hash of ``doc_id``, so it is the same in every run.
    """
    truth = labels.where(F.col("toxic").isin(0, 1)).groupBy("doc_id").agg(
        F.max("toxic").alias("toxic"), *[F.max((F.col(c) == 1).cast("int")).alias(c) for c in categories])
    known = documents.where(F.col("text").isNotNull()).select("doc_id").join(truth, "doc_id")
    order = F.xxhash64("doc_id")
    halves = [known.where(F.col("toxic") == t).orderBy(order, "doc_id").limit(rows // 2) for t in (0, 1)]
    return documents.select("doc_id", "text").join(saved(halves[0].union(halves[1]).distinct(), "labelled-sample"), "doc_id")


def fit_toxicity(documents: DataFrame, labels: DataFrame, max_labelled: int = 8_000,
                 min_documents: int = 5, categories: list[str] | None = None) -> Chain:
    """Train the chain on at most ``max_labelled`` documents with a label in ``labels`` (doc_id, toxic).

    ``categories`` names further 0/1 columns of ``labels``, predicted in this order
    before ``toxic``; without them, kinds of toxic documents are found by grouping
    them. Features in fewer than ``min_documents`` documents are left out. Without
    labelled documents nothing is toxic.
    """
    @F.arrow_udf("array<int>")
    def features(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        of = Features()
        for texts in batches:
            yield pa.array(of(texts), type=pa.list_(pa.int32()))

    given = categories or []
    sample = labelled_sample(documents, labels, max_labelled, given).select(
        F.xxhash64("doc_id").alias("order"), features(F.col("text").cast("binary")).alias("features"),
        *[F.coalesce(c, F.lit(0)).alias(c) for c in given], "toxic").toArrow()
    order = np.argsort(sample["order"].to_numpy(), kind="stable")
    lists = sample["features"].combine_chunks()
    flat, ends = lists.flatten().to_numpy(), np.cumsum(lists.value_lengths().to_numpy())
    rows = np.split(flat, ends[:-1]) if len(ends) else []
    truth = np.column_stack([sample[n].to_numpy() for n in (*given, "toxic")]).astype(float)
    frequent = np.bincount(flat, minlength=_BUCKETS) >= min_documents
    rows = [r[frequent[r]] for r in rows]
    rows, truth = [rows[i] for i in order], truth[order]
    if not given:
        kinds = kinds_of_toxicity(rows, truth[:, 0])
        given, truth = [f"kind_{k + 1}" for k in range(kinds.shape[1])], np.column_stack([kinds, truth])
    return train_chain(rows, truth, [*given, "toxic"])


def toxicity_scores(text: Column, chain: Chain) -> Column:
    """Struct with the probability of each category, by name, and ``is_toxic``; null texts count as empty."""
    fields = [*chain.categories, "is_toxic"]
    kind = pa.struct([(c, pa.float64()) for c in chain.categories] + [("is_toxic", pa.bool_())])

    @F.arrow_udf("struct<" + ",".join(f"{c}:double" for c in chain.categories) + ",is_toxic:boolean>")
    def score(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        of = Features(chain.features())
        for texts in batches:
            for start in range(0, len(texts), _TEXTS) or [0]:
                found = chain.predict(of(texts[start:start + _TEXTS]))
                columns = [pa.array(found[:, k]) for k in range(found.shape[1])]
                yield pa.StructArray.from_arrays([*columns, pa.array(found[:, -1] > chain.cutoff)], names=fields).cast(kind)

    return score.asNondeterministic()(text.cast("binary"))


def score_toxicity(documents: DataFrame, labels: DataFrame, max_labelled: int = 8_000,
                   categories: list[str] | None = None) -> DataFrame:
    """(doc_id, a probability per category, is_toxic) for each row of ``documents`` (doc_id, text)."""
    chain = fit_toxicity(documents, labels, max_labelled, categories=categories)
    return documents.select("doc_id", toxicity_scores(F.col("text"), chain).alias("s")).select("doc_id", "s.*")


def drop_toxic(documents: DataFrame, labels: DataFrame, max_labelled: int = 8_000) -> DataFrame:
    """The rows of ``documents`` that the chain doesn't find toxic; columns unchanged."""
    chain = fit_toxicity(documents, labels, max_labelled)
    judged = documents.select(F.struct("*").alias("row"), toxicity_scores(F.col("text"), chain).alias("verdict"))
    return judged.where(~F.col("verdict.is_toxic")).select("row.*")
