"""Transaction count, total and average measures, named consistently across reports."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from tallyhouse.functions.numbers import zero_if_null, safe_divide, total


def count_and_total(count_col: str = "transaction_count") -> tuple[Column, Column]:
    """Return aggregates for the row count and ``total_amount``, the sum of ``amount`` as stored."""
    return F.count("*").alias(count_col), total("amount").alias("total_amount")


def rolled_up_count_and_total(
    count_col: str = "transaction_count",
) -> tuple[Column, Column]:
    """Roll up pre-aggregated counts and totals, treating null counts as zero."""
    return zero_if_null(F.sum(count_col)).alias(count_col), total("total_amount").alias(
        "total_amount"
    )


def average_amount(count_col: str = "transaction_count") -> Column:
    """Return ``total_amount`` divided by the count column."""
    return safe_divide(F.col("total_amount"), F.col(count_col))
