"""Seed data for the date and transaction type dimensions."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.plans.warehouse import schema
from tallyhouse.sources.tables import local_table

CALENDAR_YEARS = 5

# Transaction types seeded into every warehouse: (type_code, type_name, category, is_fraud_risk).
STANDARD_TYPES = (
    ("DEP", "Deposit", "Credit", False),
    ("WDL", "Withdrawal", "Debit", False),
    ("TRF", "Transfer", "Debit", True),
    ("PMT", "Payment", "Debit", False),
    ("FEE", "Fee", "Debit", False),
    ("INT", "Interest", "Credit", False),
)

_SUNDAY, _SATURDAY = 0, 6


def build_missing_days(
    dates: DataFrame, as_of: date, after_id: int, years: int = CALENDAR_YEARS
) -> DataFrame:
    """Build the rows missing from ``dates`` for the ``years`` years ending on ``as_of``.

    Surrogate keys are assigned in date order, starting at ``after_id + 1``.
    """
    end_date = F.lit(as_of)
    days = dates.sparkSession.range(0, 1, numPartitions=1).select(
        F.explode(F.sequence(F.add_months(end_date, -12 * years), end_date)).alias(
            "full_date"
        )
    )
    weekday = F.dayofweek("full_date") - 1
    return _with_new_ids(
        days.join(dates, "full_date", "left_anti"), "date_id", after_id
    ).select(
        "date_id",
        "full_date",
        F.dayofmonth("full_date").alias("day"),
        F.month("full_date").alias("month"),
        F.quarter("full_date").alias("quarter"),
        F.year("full_date").alias("year"),
        weekday.alias("day_of_week"),
        weekday.isin(_SUNDAY, _SATURDAY).alias("is_weekend"),
        F.lit(False).alias("is_holiday"),
    )


def build_missing_types(types: DataFrame, after_id: int) -> DataFrame:
    """Build rows for the standard type codes missing from ``types``, with keys after ``after_id``."""
    standard_types = local_table(
        types.sparkSession, STANDARD_TYPES, schema.TYPES.schema[1:]
    )
    missing_types = standard_types.join(types, "type_code", "left_anti")
    return _with_new_ids(missing_types, "transaction_type_id", after_id)


def _with_new_ids(df: DataFrame, id_column: str, after_id: int) -> DataFrame:
    """Assign sequential surrogate keys to seed rows in sort order.

    Collecting into a single array is safe because the input is at most a few years of dates.
    """
    sorted_seeds = df.agg(
        F.sort_array(F.collect_list(F.struct(*df.columns))).alias("seeds")
    )
    return sorted_seeds.select(F.posexplode("seeds").alias("position", "seed")).select(
        (F.col("position").cast("bigint") + (after_id + 1)).alias(id_column), "seed.*"
    )
