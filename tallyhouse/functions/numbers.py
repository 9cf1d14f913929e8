"""Numeric helpers for monetary amounts: parsing, exact sums, safe division and percentiles."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

MONEY = DecimalType(15, 2)
TOTAL = DecimalType(25, 2)

# The relative rank error of an approximate percentile is at most 1 / PERCENTILE_ACCURACY.
PERCENTILE_ACCURACY = 2000

_NUMBER_PATTERN = (
    r"^ *+[+-]?(?:[0-9]++(?:\.[0-9]*+)?|\.[0-9]++)(?:[eE][+-]?[0-9]++)? *+\z"
)
_INTEGER_PATTERN = r"^ *+[+-]?[0-9]++ *+\z"


def parse_money(text: Column, exact: Column | None = None) -> Column:
    """Parse a numeric string as `MONEY`, rounding half away from zero.

    Accepts scientific notation and surrounding spaces. Returns null for NaN, infinity,
    separators, suffixes and overflow. A non-null ``exact`` is used as the pre-parsed value.
    """
    # Check the magnitude as a double first: rescaling 1e-999999999 as a decimal would hang.
    magnitude = F.abs(text.try_cast("double"))
    value = (
        text.try_cast(MONEY)
        if exact is None
        else F.coalesce(exact, text.try_cast(MONEY))
    )
    value = F.when(magnitude < 0.001, F.lit(0).cast(MONEY)).when(
        magnitude < 1e14, value
    )
    return F.when(text.rlike(_NUMBER_PATTERN), value)


def parse_integer(text: Column) -> Column:
    """Parse an optionally signed integer, returning null for anything else, including fractions."""
    return F.when(text.rlike(_INTEGER_PATTERN), text.try_cast("int"))


def total(amount: Column | str) -> Column:
    """Return the exact sum of monetary amounts, or null if there are no non-null values."""
    return F.sum(amount).cast(TOTAL)


def sum_or_zero(amount: Column | str) -> Column:
    """Return the exact sum of monetary amounts, or zero if there are no non-null values."""
    return zero_if_null(F.sum(amount)).cast(TOTAL)


def zero_if_null(value: Column | str) -> Column:
    """Replace null with zero."""
    return F.coalesce(value, F.lit(0))


def safe_divide(dividend: Column, divisor: Column) -> Column:
    """Divide as doubles, returning null if the divisor is zero."""
    return F.try_divide(dividend.cast("double"), divisor.cast("double"))


def approx_percentiles(col_name: str, *percentiles: int) -> list[Column]:
    """Estimate percentiles, named like ``p50``, from one bounded sketch without interpolation."""
    estimates = F.percentile_approx(
        col_name, [p / 100 for p in percentiles], PERCENTILE_ACCURACY
    )
    return [estimates[index].alias(f"p{p}") for index, p in enumerate(percentiles)]
