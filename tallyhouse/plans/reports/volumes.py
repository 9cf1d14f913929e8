"""Transaction volume reports over time and across the branch network.

Amounts are summed as stored, regardless of sign or category. A transaction is excluded from a
report if its foreign key has no match in a dimension that the report joins.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallyhouse.functions.measures import (
    average_amount,
    count_and_total,
    rolled_up_count_and_total,
)
from tallyhouse.functions.numbers import TOTAL, safe_divide
from tallyhouse.plans.warehouse.star import Period, Star


def daily_volume(star: Star, period: Period) -> DataFrame:
    """Return the count, total and average amount for each day that has transactions."""
    return (
        star.activity_by_day(period)
        .groupBy("full_date")
        .agg(*rolled_up_count_and_total())
        .withColumn("avg_amount", average_amount())
        .orderBy("full_date")
    )


def daily_volume_by_type(star: Star) -> DataFrame:
    """Return the transaction count and total per day and type name, over the full history."""
    return (
        star.with_type(star.dated_transactions())
        .groupBy("full_date", "type_name")
        .agg(*count_and_total())
        .orderBy("full_date", F.desc("total_amount"), "type_name")
    )


def monthly_trends(star: Star, period: Period) -> DataFrame:
    """Return monthly totals per type name, with a running total that does not reset each year."""
    running_window = Window.partitionBy("type_name").orderBy("year", "month")
    return (
        star.with_type(star.activity_by_day(period))
        .groupBy("year", "month", "type_name")
        .agg(*rolled_up_count_and_total())
        .withColumn(
            "running_total", F.sum("total_amount").over(running_window).cast(TOTAL)
        )
        .orderBy("year", "month", F.desc("total_amount"), "type_name")
    )


def regional_patterns(star: Star, period: Period) -> DataFrame:
    """Return quarterly volume per region and category, with the average amount per active day."""
    group_cols = ["region", "quarter", "year", "category"]
    daily_totals = (
        star.with_type(star.with_branch(star.activity_by_day(period)))
        .groupBy(*group_cols, "date_id")
        .agg(*rolled_up_count_and_total())
    )
    avg_daily_amount = safe_divide(F.sum("total_amount"), F.count("*"))
    return (
        daily_totals.groupBy(*group_cols)
        .agg(*rolled_up_count_and_total(), avg_daily_amount.alias("avg_daily_amount"))
        .orderBy(
            F.asc_nulls_last("region"),
            "year",
            "quarter",
            F.desc("total_amount"),
            "category",
        )
    )


def regional_subtotals(star: Star, period: Period) -> DataFrame:
    """Return volume and distinct accounts per branch, rolled up to state, region and bank level.

    ``grain`` distinguishes subtotal rows from branches with a null region or state. The rollup
    expands each input row into four, so the input is pre-aggregated by branch and account.
    """
    by_branch_account = star.dated_transactions(period).groupBy(
        "branch_id", "account_id"
    )
    grain = (
        F.when(F.grouping("region") == 1, "bank")
        .when(F.grouping("state") == 1, "region")
        .when(F.grouping("branch_code") == 1, "state")
        .otherwise("branch")
    )
    rollup_cols = ["region", "state", "branch_code"]
    return (
        star.with_branch(by_branch_account.agg(*count_and_total()))
        .rollup(*rollup_cols)
        .agg(
            grain.alias("grain"),
            *rolled_up_count_and_total(),
            F.count_distinct("account_id").alias("account_count"),
        )
        .select(
            "grain", *rollup_cols, "transaction_count", "total_amount", "account_count"
        )
    )
