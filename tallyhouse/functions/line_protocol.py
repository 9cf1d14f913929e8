"""Serialize time-series points to line protocol: ``measurement,tag=a field=1i nanoseconds``."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F


def text_field(value: Column) -> Column:
    """Format a quoted string field, escaping backslashes and double quotes."""
    return F.concat(F.lit('"'), _escape(value, '\\"'), F.lit('"'))


def integer_field(value: Column) -> Column:
    """Format an integer field with the ``i`` suffix."""
    return F.concat(value.cast("string"), F.lit("i"))


def decimal_field(value: Column) -> Column:
    """Format a float field from a decimal to avoid scientific notation and floating-point error."""
    return value.cast("string")


def build_series_key(measurement: str, tags: Mapping[str, Column]) -> Column:
    """Join the measurement and its tags, sorted by key. Omit unsupported null and empty tags."""
    pairs = [
        F.when(tags[key] != "", F.concat(F.lit(f"{key}="), _escape(tags[key], ", =")))
        for key in sorted(tags)
    ]
    return F.concat_ws(",", F.lit(measurement), *pairs)


def format_point(
    series_key: Column, fields: Mapping[str, Column], timestamp: Column
) -> Column:
    """Build one line from a `build_series_key` result and formatted fields, skipping null ones."""
    pairs = [F.concat(F.lit(f"{key}="), fields[key]) for key in sorted(fields)]
    nanoseconds = (F.unix_micros(timestamp).cast("decimal(20,0)") * 1000).cast("string")
    line = F.concat_ws(" ", series_key, F.concat_ws(",", *pairs), nanoseconds)
    return F.replace(
        F.replace(line, F.lit("\n"), F.lit(r"\n")), F.lit("\r"), F.lit(r"\r")
    )


def _escape(value: Column, characters: str) -> Column:
    for character in characters:
        value = F.replace(value, F.lit(character), F.lit("\\" + character))
    return value
