"""Parsing and conversion of epoch milliseconds. Dates are UTC regardless of the session time zone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MINUTE_MS = 60_000
DAY_MS = 86_400_000
YEAR_2000_MS = 946_684_800_000
YEAR_2100_MS = 4_102_444_800_000


def is_plausible_time(ms: Column) -> Column:
    """Check whether a timestamp is in the years 2000 to 2099, which excludes reset clocks and microsecond values."""
    return (ms >= YEAR_2000_MS) & (ms < YEAR_2100_MS)


def time_bucket(ms: Column | str, width_ms: int) -> Column:
    """Return the index of the time bucket containing `ms`. It is non-decreasing in time and never overflows."""
    return F.call_function("div", ms, F.lit(width_ms))


def round_down(ms: Column, width_ms: int) -> Column:
    return ms - F.pmod(ms, F.lit(width_ms))


def utc_day(ms: Column | str) -> Column:
    """Convert epoch milliseconds to a UTC date. Only valid from 1970 onwards."""
    return F.date_from_unix_date(time_bucket(ms, DAY_MS).cast("int"))


def plausible_day(ms: Column) -> Column:
    """Return the UTC date, or null if the timestamp is implausible."""
    return F.when(is_plausible_time(ms), utc_day(ms))


def utc_time(ms: Column) -> Column:
    """Convert epoch milliseconds to a timestamp_ntz in UTC."""
    return (
        F.lit("1970-01-01").cast("timestamp_ntz")
        + F.expr("INTERVAL '0.001' SECOND") * ms
    )


def epoch_ms(timestamp: Column) -> Column:
    """Convert a timestamp_ntz in UTC to epoch milliseconds, rounding down."""
    day = timestamp.cast("date")
    second_of_day = (timestamp - day.cast("timestamp_ntz")).cast("decimal(11,6)")
    return F.unix_date(day).cast("bigint") * DAY_MS + (second_of_day * 1000).cast(
        "bigint"
    )


def parse_digits_ms(text: Column | str) -> Column:
    """Parse 1 to 18 digits as epoch milliseconds, ignoring surrounding spaces. Return null for other input."""
    digits = F.trim(text)
    return F.when(digits.rlike(r"\A[0-9]{1,18}\z"), digits.try_cast("bigint"))


def parse_datetime_ms(text: Column | str) -> Column:
    """Parse a UTC datetime formatted like '2024-03-09 17:05:00.250' to epoch milliseconds, or null if invalid."""
    trimmed = F.trim(text)
    well_formed = trimmed.rlike(
        r"\A[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}\.[0-9]{3}\z"
    )
    return F.when(
        well_formed, F.unix_millis(F.concat(trimmed, F.lit("Z")).try_cast("timestamp"))
    )


def parse_exact_ms(text: Column | str) -> Column:
    """Parse an integer in canonical decimal form, ignoring surrounding spaces. Return null for other input.

    '01000' and '1.0E3' return null, so comparing the result with a number is equivalent to a string
    comparison. However, the join key is only 8 bytes, and invalid values such as 'n/a' never reach the shuffle.
    """
    digits = F.trim(text)
    return F.when(
        digits.rlike(r"\A(?:0|-?[1-9][0-9]{0,18})\z"), digits.try_cast("bigint")
    )
