"""Parsing raw call files into typed call rows.

A feed line reads ``date_api_call,commerce_id,ask_status,is_related``. Lines
lose one trailing carriage return and a leading byte-order mark; blank lines
and the header are skipped. A data line must split into exactly four comma
fields; a field wrapped in double quotes loses them. The time is parsed
strictly (see :func:`callmeter.functions.time.parse_call_time`); empty id or
status means NULL; ``is_related`` is '1', '0', or empty / 'NULL' for NULL.
Anything else is rejected with a reason and kept for quarantine.

All of it is column expressions, so parsing runs inside whole-stage code
generation with no Python on the executors.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from callmeter.functions.time import parse_call_time

HEADER = "date_api_call,commerce_id,ask_status,is_related"

ACCEPTED = "accepted"
REJECTED = "rejected"
HEADER_LINE = "header"
BLANK_LINE = "blank"


def clean_line(line: Column) -> Column:
    """Drop one trailing carriage return, then a leading byte-order mark."""
    no_cr = F.when(line.endswith("\r"), F.substring(line, F.lit(1), F.length(line) - 1)).otherwise(line)
    return F.when(no_cr.startswith("\ufeff"), F.substring(no_cr, 2, 1 << 30)).otherwise(no_cr)


def unquote(field: Column) -> Column:
    """Remove one pair of double quotes wrapping the whole field."""
    quoted = (F.length(field) >= 2) & field.startswith('"') & field.endswith('"')
    inner = F.substring(field, F.lit(2), F.length(field) - 2)
    return F.when(quoted, inner).otherwise(field)


def raw_time_text(clean: Column) -> Column:
    """The text before the first comma (the whole line if none), unquoted."""
    return unquote(F.substring_index(clean, ",", 1))


def parse_lines(feed: DataFrame) -> DataFrame:
    """Classify and parse every feed row.

    Adds ``line_kind`` ('header', 'blank', 'accepted' or 'rejected'),
    ``reject_reason`` and the typed call columns, NULL unless accepted.
    """
    clean = clean_line(F.col("line"))
    fields = F.split(F.col("_clean"), ",", -1)

    def field(i: int) -> Column:
        return F.col(f"_f{i}")

    rel = field(3)
    staged = (feed.withColumn("_clean", clean)
              .withColumn("_fields", fields)
              .select("*", *[unquote(F.get(F.col("_fields"), i)).alias(f"_f{i}") for i in range(4)])
              .withColumn("_time", parse_call_time(field(0)))
              .withColumn("_rel_ok", rel.isin("1", "0", "", "NULL")))
    kind = (F.when(F.trim(F.col("_clean")) == "", F.lit(BLANK_LINE))
            .when(F.col("_clean") == HEADER, F.lit(HEADER_LINE))
            .when((F.size("_fields") == 4) & F.col("_time").isNotNull() & F.col("_rel_ok"),
                  F.lit(ACCEPTED))
            .otherwise(F.lit(REJECTED)))
    reason = (F.when(F.size("_fields") != 4, F.lit("field_count"))
              .when(F.col("_time").isNull(), F.lit("bad_time"))
              .when(~F.col("_rel_ok"), F.lit("bad_is_related")))
    accepted = F.col("line_kind") == ACCEPTED
    parsed = (staged.withColumn("line_kind", kind)
              .withColumn("reject_reason", F.when(F.col("line_kind") == REJECTED, reason))
              .withColumn("date_api_call", F.when(accepted, F.col("_time")))
              .withColumn("commerce_id", F.when(accepted, F.nullif(field(1), F.lit(""))))
              .withColumn("ask_status", F.when(accepted, F.nullif(field(2), F.lit(""))))
              .withColumn("is_related", F.when(accepted & rel.isin("0", "1"), rel.cast("int")))
              .drop("_clean", "_fields", "_f0", "_f1", "_f2", "_f3", "_time", "_rel_ok"))
    # The parsed row passes through a one-element generator. A later filter on
    # line_kind then stays above it instead of being rewritten into the whole
    # parse expression and evaluated a second time below the parse.
    return parsed.select(F.inline(F.array(F.struct(*parsed.columns))))


def call_times(feed: DataFrame) -> DataFrame:
    """Per non-blank, non-header row: raw_time text, parsed call_time and valid flag."""
    clean = clean_line(F.col("line"))
    rows = feed.withColumn("_clean", clean).where(
        (F.trim(F.col("_clean")) != "") & (F.col("_clean") != HEADER))
    return rows.select(
        "feed_file", "line_no",
        raw_time_text(F.col("_clean")).alias("raw_time"),
    ).withColumn("call_time", parse_call_time(F.col("raw_time"))).withColumn(
        "valid", F.col("call_time").isNotNull())


def first_deliveries(feed: DataFrame) -> DataFrame:
    """One row per (feed_file, line_no): a file delivered twice counts once.

    The earliest ``received_at`` wins. Rows equal in file and line number
    are copies of one line, so the line text is part of the grouping key and
    the aggregate stays a hash aggregate whose partial step collapses the
    copies before the shuffle.
    """
    return (feed.groupBy("feed_file", "line_no", "line")
            .agg(F.min("received_at").alias("received_at"))
            .select("feed_file", "line_no", "received_at", "line"))


INGESTED = ["feed_file", "line_no", "received_at", "date_api_call", "commerce_id", "ask_status", "is_related"]
QUARANTINE = ["feed_file", "line_no", "received_at", "line", "reject_reason"]


def ingest(feed: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Accepted call rows and quarantined lines, once per (feed_file, line_no)."""
    return split_lines(parse_lines(first_deliveries(feed)))


def split_lines(parsed: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The accepted call rows and the quarantined lines among parsed ones."""
    accepted = parsed.where(F.col("line_kind") == ACCEPTED).select(*INGESTED)
    rejected = parsed.where(F.col("line_kind") == REJECTED).select(*QUARANTINE)
    return accepted, rejected
