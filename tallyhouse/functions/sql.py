"""DuckDB equivalents of the parsing helpers, for the reference SQL that jobs are tested against."""

from __future__ import annotations

_DATE_PATTERN = r"\d{4}-\d\d-\d\d"
_TIME_PATTERN = r"([01]\d|2[0-3]):\d\d(:[0-5]\d(\.\d+)?)?"
_OFFSET_PATTERN = r"(Z|[+-]\d\d(:?\d\d)?)"


def parse_money_sql(text: str) -> str:
    """Build SQL to parse plain or scientific notation as DECIMAL(15, 2), or null on failure."""
    number_pattern = r" *[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)? *"
    return f"""CASE WHEN regexp_full_match({text}, '{number_pattern}')
                    THEN try_cast(trim({text}) AS DECIMAL(15, 2)) END"""


def parse_timestamp_sql(
    text: str, *, lenient: bool = False, month_first: bool = False
) -> str:
    """Build SQL to parse a TIMESTAMPTZ. ``lenient`` allows a space separator or date-only input."""
    datetime_pattern = _DATE_PATTERN + ("[T ]" if lenient else "T") + _TIME_PATTERN
    naive_pattern = (
        f"{datetime_pattern}|{_DATE_PATTERN}" if lenient else datetime_pattern
    )
    month_first_clause = rf"""WHEN regexp_full_match({text}, '\d\d/\d\d/\d{{4}}')
                   THEN try_strptime({text}, '%m/%d/%Y') AT TIME ZONE 'UTC'"""
    return f"""CASE WHEN regexp_full_match({text}, '{datetime_pattern}{_OFFSET_PATTERN}')
                    THEN try_cast({text} AS TIMESTAMPTZ)
                    WHEN regexp_full_match({text}, '{naive_pattern}')
                    THEN try_cast({text} AS TIMESTAMP) AT TIME ZONE 'UTC'
                    {month_first_clause if month_first else ""} END"""


def email_key_sql(email: str) -> str:
    """Build SQL to normalize an email address for matching."""
    return f"CASE WHEN contains({email}, '@') THEN lower(trim({email}, ' ')) END"


def floor_time_sql(timestamp: str, minutes: int) -> str:
    """Build SQL to round a timestamp down to a multiple of ``minutes`` since the Unix epoch."""
    return f"to_timestamp(floor(epoch({timestamp}) / {minutes * 60}) * {minutes * 60})"
