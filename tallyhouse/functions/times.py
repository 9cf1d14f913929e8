"""Timestamp parsing, bucketing and formatting.

All helpers use UTC regardless of the session time zone, so results are identical on any
cluster. Strings are validated against the supported formats before casting, because a plain
cast also accepts inputs such as a time without a date, which it resolves to the current day.
"""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F

TEN_MINUTES = timedelta(minutes=10)
HOUR = timedelta(hours=1)
DAY = timedelta(days=1)

_DATE_PATTERN = r"(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}"
_HOUR_MINUTE_PATTERN = r"[0-9]{2}:[0-9]{2}"
_SECOND_PATTERN = r":[0-9]{2}(?:\.[0-9]++)?"
_OFFSET_PATTERN = r"(?:Z|[+-][0-9]{2}(?::?[0-9]{2})?)"
_MONTH_FIRST_PATTERN = r"([0-9]{2})/([0-9]{2})/((?!0000)[0-9]{4})"


def parse_instant(text: Column) -> Column:
    """Parse an ISO-8601 timestamp, assuming UTC if it has no offset. Return null if invalid."""
    return _normalize_timestamp_text(text, "T").try_cast("timestamp")


def parse_date_or_instant(text: Column, *, month_first: bool = False) -> Column:
    """Parse like `parse_instant`, also accepting a space separator or a date only (as midnight).

    If ``month_first`` is set, MM/dd/yyyy dates are also accepted.
    """
    normalized = _normalize_timestamp_text(text, "[T ]").when(
        _matches_pattern(text, _DATE_PATTERN), F.concat(text, F.lit("T00:00:00Z"))
    )
    if month_first:
        normalized = normalized.when(
            _matches_pattern(text, _MONTH_FIRST_PATTERN),
            F.regexp_replace(text, _MONTH_FIRST_PATTERN, "$3-$1-$2T00:00:00Z"),
        )
    return normalized.try_cast("timestamp")


def _matches_pattern(text: Column, pattern: str) -> Column:
    return text.rlike(rf"^{pattern}\z")


def _normalize_timestamp_text(text: Column, separator: str) -> Column:
    """Fill in missing seconds and UTC offset, returning null if the string is not a timestamp."""
    base_pattern = _DATE_PATTERN + separator + _HOUR_MINUTE_PATTERN
    return (
        F.when(
            _matches_pattern(text, base_pattern + _SECOND_PATTERN + _OFFSET_PATTERN),
            text,
        )
        .when(
            _matches_pattern(text, base_pattern + _SECOND_PATTERN),
            F.concat(text, F.lit("Z")),
        )
        .when(
            _matches_pattern(text, base_pattern + _OFFSET_PATTERN),
            F.regexp_replace(text, f"^({base_pattern})", "$1:00"),
        )
        .when(_matches_pattern(text, base_pattern), F.concat(text, F.lit(":00Z")))
    )


def floor_time(timestamp: Column, interval: timedelta) -> Column:
    """Round a timestamp down to a multiple of ``interval`` since the Unix epoch."""
    seconds = F.unix_seconds(timestamp)
    return F.timestamp_seconds(seconds - F.pmod(seconds, int(interval.total_seconds())))


def shift_time(timestamp: Column, delta: timedelta) -> Column:
    """Shift a timestamp by a fixed duration, unaffected by daylight saving transitions."""
    return F.timestamp_micros(
        F.unix_micros(timestamp) + delta // timedelta(microseconds=1)
    )


def utc_date(timestamp: Column) -> Column:
    """Return the UTC calendar date of a timestamp."""
    days = F.floor(F.unix_seconds(timestamp) / DAY.total_seconds())
    return F.date_from_unix_date(days.cast("int"))


def to_utc_ntz(timestamp: Column) -> Column:
    """Convert a timestamp to a ``timestamp_ntz`` holding its UTC wall-clock time."""
    epoch = F.lit("1970-01-01").cast("timestamp_ntz")
    return F.timestamp_add("MICROSECOND", F.unix_micros(timestamp), epoch)


def from_utc_ntz(timestamp_ntz: Column) -> Column:
    """Convert a ``timestamp_ntz`` to a timestamp, interpreting it as UTC."""
    return F.concat(timestamp_ntz.cast("string"), F.lit("Z")).cast("timestamp")


def format_utc_timestamp(timestamp: Column) -> Column:
    """Format a timestamp in UTC like ``2023-12-29T08:05:09Z``, adding microseconds if nonzero."""
    datetime_text = to_utc_ntz(F.timestamp_seconds(F.unix_seconds(timestamp))).cast(
        "string"
    )
    micros = F.pmod(F.unix_micros(timestamp), 1_000_000)
    fraction = F.when(micros != 0, F.lpad(micros.cast("string"), 6, "0"))
    return F.concat(
        F.concat_ws(".", F.translate(datetime_text, " ", "T"), fraction), F.lit("Z")
    )


def date_to_key(date: Column) -> Column:
    """Convert a date to a yyyyMMdd integer key."""
    return F.year(date) * 10_000 + F.month(date) * 100 + F.dayofmonth(date)


def date_from_key(date_key: Column) -> Column:
    """Convert a yyyyMMdd integer key to a date."""
    return F.make_date(
        F.floor(date_key / 10_000), F.floor(date_key / 100) % 100, date_key % 100
    )


def full_years_between(start_date: Column, end_date: Column) -> Column:
    """Return the number of full calendar years between two dates, truncated toward zero."""
    return ((date_to_key(end_date) - date_to_key(start_date)) / 10_000).cast("int")
