"""Account reports: balances, activity and statements."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions.measures import count_and_total, rolled_up_count_and_total
from tallyhouse.functions.numbers import TOTAL, total
from tallyhouse.functions.text import given_name_first
from tallyhouse.operators.distribution import summarize_distribution
from tallyhouse.operators.ordering import (
    running_max,
    running_sum,
    with_running_aggregates,
)
from tallyhouse.plans.reports.weighting import balance_totals
from tallyhouse.plans.warehouse.star import Period, Star, signed_amount

DORMANT_AFTER_DAYS = 180


def balance_distribution(star: Star, as_of: date) -> DataFrame:
    """Return count, mean, exact median, min and max of open account balances per account type."""
    balances = star.open_accounts.join(star.balances_on(as_of), "account_id")
    return (
        summarize_distribution(balances, "account_type", "balance")
        .select(
            "account_type",
            F.col("count").alias("account_count"),
            *(
                F.col(stat).alias(f"{stat}_balance")
                for stat in ("avg", "median", "min", "max")
            ),
        )
        .orderBy(F.desc("avg_balance"), "account_type")
    )


def dormant_accounts(
    star: Star, as_of: date, days: int = DORMANT_AFTER_DAYS
) -> DataFrame:
    """Return open accounts inactive for more than ``days`` days, or with no dated transactions."""
    last_activity = (
        star.active_days()
        .groupBy("account_id")
        .agg(F.max("full_date").alias("last_transaction_date"))
    )
    return (
        star.account_holders()
        .where(F.col("close_date").isNull())
        .join(star.balances_on(as_of), "account_id")
        .join(last_activity, "account_id", "left")
        .select(
            "account_number",
            "account_type",
            given_name_first().alias("customer_name"),
            "last_transaction_date",
            F.datediff(F.lit(as_of), "last_transaction_date").alias("days_inactive"),
            F.col("balance").alias("current_balance"),
        )
        .where(F.col("days_inactive").isNull() | (F.col("days_inactive") > days))
        .orderBy(F.desc("current_balance"), "account_number")
    )


def account_type_monthly(star: Star, period: Period) -> DataFrame:
    """Aggregate open accounts, their balances and same-day transactions by month and account type.

    An account is active in a month if it has a snapshot in that month. Transactions on days
    without a snapshot are excluded, and balances are summed over all snapshot days of the month.
    """
    daily_keys = ["account_id", "year", "month", "date_id"]
    daily_activity = (
        star.dated_transactions(period).groupBy(*daily_keys).agg(*count_and_total())
    )
    # Repartition by account so the daily and monthly aggregations and the join share one shuffle.
    monthly_account_totals = (
        star.dated_balances(period)
        .select(*daily_keys, "balance")
        .unionByName(daily_activity, allowMissingColumns=True)
        .repartition("account_id")
        .groupBy(*daily_keys)
        .agg(*rolled_up_count_and_total(), F.max("balance").alias("balance"))
        .where(F.col("balance").isNotNull())
        .groupBy("account_id", "year", "month")
        .agg(*rolled_up_count_and_total(), *balance_totals("total_balance"))
    )
    return (
        monthly_account_totals.join(star.open_accounts, "account_id")
        .groupBy("year", "month", "account_type")
        .agg(
            F.count("*").alias("active_accounts"),
            *rolled_up_count_and_total(),
            total("total_balance").alias("total_balance"),
            total("total_balance_once").alias("total_balance_once"),
        )
        .orderBy("year", "month", F.desc_nulls_first("total_amount"), "account_type")
    )


def account_statement(star: Star) -> DataFrame:
    """Return each account's dated transactions with line numbers and a running net amount."""
    statement_lines = (
        star.with_type(star.dated_transactions(), "left")
        .where(F.col("account_id").isNotNull())
        .select(
            "transaction_id",
            "account_id",
            "full_date",
            signed_amount().alias("signed_amount"),
        )
    )
    return with_running_aggregates(
        statement_lines,
        ["account_id"],
        ["full_date", "transaction_id"],
        earlier_lines=running_sum(F.lit(1)),
        earlier_net=running_sum(F.col("signed_amount")),
        previous_date=running_max(F.col("full_date")),
    ).select(
        "transaction_id",
        "account_id",
        "full_date",
        (F.col("earlier_lines") + 1).alias("line_no"),
        "signed_amount",
        (F.col("earlier_net") + F.col("signed_amount"))
        .cast(TOTAL)
        .alias("running_net"),
        F.datediff("full_date", "previous_date").alias("days_since_previous"),
    )
