"""Quality rules whose cutoffs carry a guarantee against rejecting good documents.

Texts are measured with built-in functions only. For each stratum (a language,
for example) and each measure, labelled good documents decide the cutoff: one
half of them proposes candidates, the other half is the holdout on which every
candidate is tested. A cutoff is accepted when the exact binomial bound on the
share of good documents it rejects stays within the allowed risk, at a
confidence corrected for the number of tests. The strictest accepted cutoff
applies; without one, the measure rejects nothing in that stratum.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from callmeter.llm.common import saved

#: What the rules look at, as SQL over the counts; larger values are worse.
MEASURES = {
    "symbols_per_word": "n_symbols / greatest(n_words, 1)",
    "repeated_words": "n_repeat_words / greatest(n_words, 1)",
    "repeated_lines": "n_dup_lines / greatest(n_lines, 1)",
    "chars_per_word": "word_chars / greatest(n_words, 1)",
    "capital_share": "n_capitals / greatest(word_chars, 1)",
}

#: Candidate cutoffs, as shares of the good documents that lie at or below them.
CANDIDATES = [0.9, 0.95, 0.98, 0.99, 0.995, 0.999, 1.0]


def _let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body(value)`` with ``value`` computed once, however often ``body`` uses it."""
    return F.transform(F.array(value), body)[0]


def _occurrences(text: Column, characters: str) -> Column:
    """Number of characters of ``text`` that a regular expression for one character matches."""
    return (F.size(F.split(text, characters)) - 1).cast("bigint")


def repeated_word_count(words: Column) -> Column:
    """Number of words inside 3-word windows that occur at least twice in the array ``words``.

    Each window becomes one number, its hash above its position. Sorted, equal
    windows are neighbours; where hashes agree, the words are compared.
    """

    def covered(starts: Column) -> Column:
        """Words in 3-word windows at the ascending positions ``starts``."""
        steps = F.transform(starts, lambda x, k: F.coalesce(F.least(F.get(starts, k + 1) - x, F.lit(3)), F.lit(3)))
        return F.aggregate(steps, F.lit(0), lambda a, x: a + x)

    def counted(w: Column, n: Column, bits: Column) -> Column:
        def window(i: Column) -> Column:
            digest = F.xxhash64(F.get(w, i), F.get(w, i + 1), F.get(w, i + 2))
            return F.call_function("shiftleft", digest, bits).bitwiseOR(i)

        def repeated(order: Column, mask: Column) -> Column:
            def start(j: Column) -> Column:
                return F.get(order, j).bitwiseAND(mask).cast("int")

            def same_hash(j: Column) -> Column:
                return F.call_function("shiftrightunsigned", F.get(order, j).bitwiseXOR(F.get(order, j + 1)), bits) == 0

            def same_words(j: Column) -> Column:
                return F.forall(F.array(*map(F.lit, range(3))),
                                lambda k: F.get(w, start(j) + k) == F.get(w, start(j + 1) + k))

            twins = F.filter(F.filter(F.sequence(F.lit(0), n - 2), same_hash), same_words)
            starts = _let(twins, lambda t: F.concat(F.transform(t, start), F.transform(t, lambda j: start(j + 1))))
            return _let(F.sort_array(F.array_distinct(starts)), covered)

        mask = F.call_function("shiftleft", F.lit(1).cast("bigint"), bits) - 1
        order = F.sort_array(F.transform(F.sequence(F.lit(0), n - 1), window))
        return F.when(n < 2, 0).otherwise(_let(order, lambda o: _let(mask, lambda m: repeated(o, m))))

    return _let(words, lambda w: _let(F.size(w) - 2, lambda n: _let(
        F.length(F.bin(n)), lambda bits: counted(w, n, bits)))).cast("bigint")


def measure_texts(documents: DataFrame, *keep: str) -> DataFrame:
    """The columns ``keep`` and the counts the rules are made of, per row of ``documents``.

    Words are separated by ASCII white space. ``n_words``, ``word_chars`` (code
    points in words), ``n_symbols``, ``n_capitals`` (A-Z), ``n_lines`` (lines
    with a word), ``n_dup_lines`` (those equal to an earlier line) and
    ``n_repeat_words`` (words in 3-word windows that occur twice or more). A
    null text counts as empty: all zero.
    """
    text = F.coalesce(F.col("text"), F.lit(""))
    words = F.array_remove(F.split(text, r"[\x20\x09-\x0D]+"), "")
    lines = F.filter(F.split(text, "\n"), lambda x: x.rlike(r"[^\x20\x09-\x0D]"))
    measured = documents.select(
        *keep, _let(words, lambda w: F.struct(F.size(w).cast("bigint").alias("n_words"),
                                              F.length(F.concat_ws("", w)).cast("bigint").alias("word_chars"),
                                              repeated_word_count(w).alias("n_repeat_words"))).alias("w"),
        _let(lines, lambda x: F.struct(F.size(x).cast("bigint").alias("n_lines"),
                                       (F.size(x) - F.size(F.array_distinct(x))).cast("bigint").alias("n_dup_lines")))
        .alias("x"),
        _occurrences(text, "[#*$%&|<>]").alias("n_symbols"), _occurrences(text, "[A-Z]").alias("n_capitals"))
    return measured.select(*keep, "w.*", "x.*", "n_symbols", "n_capitals")


def binomial_tail(k: Column, n: Column, risk: float) -> Column:
    """P(X <= k) for X of ``n`` trials with probability ``risk``, summed in logarithms."""
    odds = F.lit(risk / (1 - risk))
    first = n * F.log(F.lit(1 - risk))
    start = F.struct(first.alias("term"), first.alias("total"))

    def add(acc: Column, i: Column) -> Column:
        term = acc["term"] + F.log((n - i + 1) / i * odds)
        high, low = F.greatest(acc["total"], term), F.least(acc["total"], term)
        return F.struct(term.alias("term"), (high + F.log1p(F.exp(low - high))).alias("total"))

    steps = F.when(k > 0, F.sequence(F.lit(1).cast("bigint"), k)).otherwise(F.array().cast("array<bigint>"))
    return F.exp(F.aggregate(steps, start, add, lambda acc: acc["total"]))


def running_counts(rows: DataFrame) -> DataFrame:
    """(stratum, measure, value, n, upto, part) for each distinct value of the measures in ``rows``.

    ``n`` rows of the stratum have a value, ``upto`` of them one at or below
    ``value``. Values are summed by ranges (``part``), so that a large stratum
    is spread over many tasks.
    """
    values = (rows.unpivot("stratum", list(MEASURES), "measure", "value").where("value is not null")
              .groupBy("stratum", "measure", "value").count())
    ranged = saved(values.repartitionByRange("stratum", "measure", "value")
                   .withColumn("part", F.spark_partition_id()), "measure-values")
    group = Window.partitionBy("stratum", "measure")
    parts = (ranged.groupBy("stratum", "measure", "part").agg(F.sum("count").alias("rows"))
             .select("stratum", "measure", "part", F.sum("rows").over(group).alias("n"),
                     (F.sum("rows").over(group.orderBy("part")) - F.col("rows")).alias("before")))
    within = Window.partitionBy("stratum", "measure", "part").orderBy("value")
    return (ranged.withColumn("within", F.sum("count").over(within)).join(parts, ["stratum", "measure", "part"])
            .select("stratum", "measure", "value", "n", (F.col("before") + F.col("within")).alias("upto"), "part"))


def propose_cutoffs(rows: DataFrame) -> DataFrame:
    """Per stratum, the exact percentiles ``CANDIDATES`` of each measure as an array ``<measure>_at``."""

    def at(share: float) -> Column:
        place = F.lit(share) * (F.col("n") - 1)
        low, high = (F.min(F.when(F.col("upto") > side(place), F.col("value"))) for side in (F.floor, F.ceil))
        return F.struct(low.alias("low"), high.alias("high"))

    def between(x: Column, share: float) -> Column:
        place = F.lit(share) * (F.col("n") - 1)
        return F.when(x["low"] == x["high"], x["low"]).otherwise(
            (F.ceil(place) - place) * x["low"] + (place - F.floor(place)) * x["high"])

    found = running_counts(rows).groupBy("stratum", "measure", "n").agg(
        *[at(share).alias(f"at_{i}") for i, share in enumerate(CANDIDATES)])
    cutoffs = found.select("stratum", "measure", F.array(
        *[between(F.col(f"at_{i}"), share) for i, share in enumerate(CANDIDATES)]).alias("at"))
    return cutoffs.groupBy("stratum").agg(
        *[F.first(F.when(F.col("measure") == m, F.col("at")), ignorenulls=True).alias(f"{m}_at") for m in MEASURES])


def select_cutoffs(good: DataFrame, risk: float = 0.05, error: float = 0.05) -> DataFrame:
    """One row per ``stratum`` of ``good`` with a cutoff per measure; null where none is safe.

    ``good`` has ``doc_id``, ``stratum`` and the measures of labelled good
    documents. With probability 1 - ``error``, the rules together reject at
    most a share ``risk`` of the good documents in every stratum. The risk is
    divided among the measures, the error among all tests.
    """
    half = F.pmod(F.xxhash64("doc_id"), F.lit(2))
    share = risk / len(MEASURES)
    proposals = propose_cutoffs(good.where(half == 0))
    held = good.where(half == 1).join(F.broadcast(proposals), "stratum")  # one row per stratum
    rejected = saved(held.groupBy("stratum").agg(F.count("*").alias("n"), *[
        F.sum((F.col(m) > F.col(f"{m}_at")[i]).cast("bigint")).alias(f"{m}_{i}")
        for m in MEASURES for i in range(len(CANDIDATES))], *[F.first(f"{m}_at").alias(f"{m}_at") for m in MEASURES]),
        "cutoff-tests")
    level = error / max(1, rejected.count() * len(MEASURES) * len(CANDIDATES))

    def strictest(m: str) -> Column:
        safe = [F.when((F.col(f"{m}_{i}") < share * F.col("n"))
                       & (binomial_tail(F.col(f"{m}_{i}"), F.col("n"), share) <= level), F.col(f"{m}_at")[i])
                for i in range(len(CANDIDATES))]
        return F.least(*safe)

    return rejected.select("stratum", *[strictest(m).alias(f"{m}_cutoff") for m in MEASURES])


def judge_quality(documents: DataFrame, labels: DataFrame, stratum: str = "lang", risk: float = 0.05,
                  error: float = 0.05) -> DataFrame:
    """One row per row of ``documents`` with its measures and verdict.

    ``documents`` has ``doc_id``, ``text`` and the column ``stratum`` names;
    ``labels`` has ``doc_id`` and ``quality``, 1 for good documents. A text
    fails the base rules (``base_failed``) with fewer than 50 words, or when
    more than half of its words are in repeated windows. Of the rest, ``kept``
    is false where a measure exceeds its cutoff for the stratum.

    Rows without a stratum form one of their own. Repeated labels count once;
    labels without a document, or with a null quality, don't count. Without
    enough labels no cutoff is safe and only the base rules apply. Good
    documents that fail the base rules don't take part in the choice.
    """
    measured = saved(
        measure_texts(documents.select("doc_id", "text", F.coalesce(F.col(stratum).cast("string"), F.lit(""))
                                       .alias("stratum")), "doc_id", "stratum")
        .withColumn("base_failed", (F.col("n_words") < 50) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words")))
        .withColumns({name: F.expr(sql) for name, sql in MEASURES.items()}), "text-measures")
    good = measured.where(~F.col("base_failed")).join(labels.where("quality = 1").select("doc_id"), "doc_id", "left_semi")
    cutoffs = select_cutoffs(good, risk, error)
    exceeded = F.lit(False)
    for m in MEASURES:
        exceeded = exceeded | F.coalesce(F.col(m) > F.col(f"{m}_cutoff"), F.lit(False))
    return (measured.join(cutoffs, "stratum", "left")
            .withColumn("kept", ~F.col("base_failed") & ~exceeded)
            .drop(*[f"{m}_cutoff" for m in MEASURES]))
