"""Call-time functions: period filter, billing month and strict time parsing.

Times are ``TIMESTAMP_NTZ`` wall-clock values. Months are taken through
``DATE`` so the session time zone can never move a call between months.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from callmeter.config import BillingPeriod


def ntz(text: str) -> Column:
    """A TIMESTAMP_NTZ literal from 'YYYY-MM-DD HH:MM:SS' text, free of any zone."""
    return F.lit(text).cast("timestamp_ntz")


def in_period(ts: Column, period: BillingPeriod) -> Column:
    """``start <= ts < end``; NULL times are outside every period."""
    return (ts >= ntz(period.start_text)) & (ts < ntz(period.end_text))


def billing_month(ts: Column) -> Column:
    """First day of the calendar month of the stored wall-clock time."""
    return F.trunc(F.to_date(ts), "MM")


def wall_micros(ts: Column) -> Column:
    """Microseconds since 1970 of a wall-clock time, free of any time zone."""
    minutes = (F.datediff(F.to_date(ts), F.lit("1970-01-01").cast("date")).cast("bigint") * 1440
               + F.hour(ts) * 60 + F.minute(ts))
    return minutes * 60_000_000 + (F.date_part(F.lit("SECOND"), ts) * 1_000_000).cast("bigint")


def month_label(month: Column) -> Column:
    """A month date as 'YYYY-MM' text."""
    return F.date_format(month, "yyyy-MM")


# Accepted call-time text: a date, optionally followed by ' ' or 'T' and a
# time with zero to six fraction digits. Zone suffixes are not accepted.
CALL_TIME_PATTERN = r"\A\d{4}-\d{2}-\d{2}(?:[ T]\d{2}:\d{2}:\d{2}(?:\.\d{1,6})?)?\z"


def parse_call_time(text: Column) -> Column:
    """Strictly parse call-time text into TIMESTAMP_NTZ; NULL when not a real time.

    The text must match :data:`CALL_TIME_PATTERN` exactly and name a real
    calendar date and time (seconds 0-59); a date alone means midnight. Once
    the pattern has matched, every part sits at a fixed position, so the
    parts are cut out with substrings rather than further regular
    expressions.
    """
    matched = F.coalesce(text.rlike(CALL_TIME_PATTERN), F.lit(False))
    has_time = F.length(text) > 10

    def number(pos: int, size: int) -> Column:
        return F.substring(text, pos, size).try_cast("int")

    hour = F.when(has_time, number(12, 2)).otherwise(F.lit(0))
    minute = F.when(has_time, number(15, 2)).otherwise(F.lit(0))
    second = F.when(has_time, number(18, 2)).otherwise(F.lit(0))
    fraction = F.when(F.length(text) > 19, F.rpad(F.substring(text, 21, 6), 6, "0")).otherwise(F.lit("000000"))
    seconds = F.concat(F.lpad(second.cast("string"), 2, "0"), F.lit("."), fraction).try_cast("decimal(8,6)")
    stamp = F.try_make_timestamp_ntz(number(1, 4), number(6, 2), number(9, 2), hour, minute, seconds)
    valid = matched & (hour < 24) & (minute < 60) & (second < 60)
    return F.when(valid, stamp)
