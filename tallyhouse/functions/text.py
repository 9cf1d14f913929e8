"""String helpers for names, contact details and boolean flags."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

# Prepended to the visible suffix of a masked identifier.
MASK_PREFIX = "***-**-"

# Accepted boolean strings, in lowercase.
TRUE_WORDS = ("true", "t", "1")
FALSE_WORDS = ("false", "f", "0")


def strip(text: Column) -> Column:
    """Strip leading and trailing Unicode whitespace; ``trim`` only removes ASCII spaces."""
    return F.regexp_replace(text, r"(?U)^\s++|(?<!\s)\s++\z", "")


def is_blank(text: Column) -> Column:
    """Check whether a string is null, empty or only spaces."""
    return text.isNull() | (F.trim(text) == "")


def capitalize(text: Column) -> Column:
    """Uppercase the first character and lowercase the rest, including any later words."""
    return F.concat(F.upper(F.substring(text, 1, 1)), F.lower(F.substr(text, F.lit(2))))


def map_value(text: Column, mapping: Mapping[str, object]) -> Column:
    """Look up ``text`` in a small constant mapping, returning null if there is no exact match."""
    if not mapping:
        return F.lit(None)
    map_col = F.create_map(
        *(F.lit(part) for entry in mapping.items() for part in entry)
    )
    return F.try_element_at(map_col, text)


def given_name_first() -> Column:
    """Format a name as ``first_name last_name``, returning null if either part is null."""
    return F.concat("first_name", F.lit(" "), "last_name")


def family_name_first() -> Column:
    """Format a name as ``last_name, first_name``, returning null if either part is null."""
    return F.concat("last_name", F.lit(", "), "first_name")


def mask_identifier(token: Column) -> Column:
    """Mask all but the last four characters, preserving nulls."""
    return F.concat(F.lit(MASK_PREFIX), F.right(token, F.lit(4)))


def parse_flag(text: Column) -> Column:
    """Parse a case-insensitive boolean. Null or blank is false; unrecognized values are null."""
    normalized = F.lower(F.trim(text))
    return F.when(normalized.isin(*TRUE_WORDS), True).when(
        is_blank(text) | normalized.isin(*FALSE_WORDS), False
    )


def email_key(email: Column) -> Column:
    """Normalize an email address for matching, returning null if it has no ``@``."""
    return F.when(email.contains("@"), F.lower(F.trim(email)))


def phone_key(phone: Column) -> Column:
    """Extract a phone number's digits, or null if there are fewer than seven or all are zero."""
    digits = F.regexp_replace(phone, "[^0-9]+", "")
    return F.when(digits.rlike("^(?=0*+[1-9])[0-9]{7}"), digits)
