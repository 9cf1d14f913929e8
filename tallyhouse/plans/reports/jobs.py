"""Report jobs. ``data_dir`` is a published warehouse or a directory of star schema tables.

``as_of`` is the reporting date: current balances come from snapshots on that exact date.
"""

from __future__ import annotations

from datetime import date
from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.plans.reports import (
    accounts,
    branches,
    customers,
    estimates,
    risk,
    standard,
    volumes,
)
from tallyhouse.plans.warehouse.star import DEFAULT_AS_OF, Period, Star
from tallyhouse.session import work_folder

_YEAR = Period.years(DEFAULT_AS_OF)
_TWO_YEARS = Period.years(DEFAULT_AS_OF, 2)


def warehouse_report_run(
    spark: SparkSession,
    data_dir: str,
    target: str | None = None,
    as_of: date = DEFAULT_AS_OF,
    detail_period: Period | None = None,
    trend_period: Period | None = None,
) -> DataFrame:
    """Publish the twelve standard reports for one date and return their row counts.

    By default, detail reports cover the calendar year of ``as_of`` and trends add the prior year.
    """
    return standard.publish_reports(
        Star.open(spark, data_dir),
        target or work_folder(spark, "reports"),
        as_of,
        detail_period or Period.years(as_of),
        trend_period or Period.years(as_of, 2),
    )


def daily_volume(
    spark: SparkSession, data_dir: str, period: Period = _YEAR
) -> DataFrame:
    """Return the transaction count, total and average amount per day."""
    return volumes.daily_volume(Star.open(spark, data_dir), period)


def daily_volume_by_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the transaction count and total per day and type over the full history."""
    return volumes.daily_volume_by_type(Star.open(spark, data_dir))


def monthly_trends(
    spark: SparkSession, data_dir: str, period: Period = _TWO_YEARS
) -> DataFrame:
    """Return monthly totals per transaction type, with a running total."""
    return volumes.monthly_trends(Star.open(spark, data_dir), period)


def regional_patterns(
    spark: SparkSession, data_dir: str, period: Period = _TWO_YEARS
) -> DataFrame:
    """Return quarterly credit and debit volume per region."""
    return volumes.regional_patterns(Star.open(spark, data_dir), period)


def regional_subtotals(
    spark: SparkSession, data_dir: str, period: Period = _YEAR
) -> DataFrame:
    """Roll up volume and distinct accounts at branch, state, region and bank level."""
    return volumes.regional_subtotals(Star.open(spark, data_dir), period)


def top_customers(spark: SparkSession, data_dir: str, limit: int = 50) -> DataFrame:
    """Return the top customers by transaction total."""
    return customers.top_customers(Star.open(spark, data_dir), limit)


def customer_portfolio(
    spark: SparkSession, data_dir: str, as_of: date = DEFAULT_AS_OF, limit: int = 100
) -> DataFrame:
    """Return the top customers by current balance."""
    return customers.customer_portfolio(Star.open(spark, data_dir), as_of, limit)


def cross_sell(
    spark: SparkSession,
    data_dir: str,
    as_of: date = DEFAULT_AS_OF,
    min_balance: Decimal = customers.CROSS_SELL_BALANCE,
) -> DataFrame:
    """Return customers with a single product type and a balance above ``min_balance``."""
    return customers.cross_sell(Star.open(spark, data_dir), as_of, min_balance)


def segment_value(
    spark: SparkSession, data_dir: str, as_of: date = DEFAULT_AS_OF
) -> DataFrame:
    """Return average activity and balance per customer in each segment."""
    return customers.segment_value(Star.open(spark, data_dir), as_of)


def lifetime_value(
    spark: SparkSession, data_dir: str, as_of: date = DEFAULT_AS_OF, limit: int = 100
) -> DataFrame:
    """Rank customers by lifetime transaction total, with their tenure and annual value."""
    return customers.lifetime_value(Star.open(spark, data_dir), as_of, limit)


def customer_overview(
    spark: SparkSession, data_dir: str, as_of: date = DEFAULT_AS_OF
) -> DataFrame:
    """Return one row per customer summarizing accounts, balances and transactions."""
    return customers.customer_overview(Star.open(spark, data_dir), as_of)


def branch_performance(
    spark: SparkSession, data_dir: str, as_of: date = DEFAULT_AS_OF
) -> DataFrame:
    """Aggregate transactions, distinct customers and balances by branch."""
    return branches.branch_performance(Star.open(spark, data_dir), as_of)


def branch_top_customers(
    spark: SparkSession, data_dir: str, period: Period = _YEAR, limit: int = 10
) -> DataFrame:
    """Return each branch's top customers and their share of its transaction total."""
    return branches.branch_top_customers(Star.open(spark, data_dir), period, limit)


def balance_distribution(
    spark: SparkSession, data_dir: str, as_of: date = DEFAULT_AS_OF
) -> DataFrame:
    """Return count, mean, exact median, min and max of current balances per account type."""
    return accounts.balance_distribution(Star.open(spark, data_dir), as_of)


def dormant_accounts(
    spark: SparkSession,
    data_dir: str,
    as_of: date = DEFAULT_AS_OF,
    days: int = accounts.DORMANT_AFTER_DAYS,
) -> DataFrame:
    """Return open accounts without a recent transaction, with their balances."""
    return accounts.dormant_accounts(Star.open(spark, data_dir), as_of, days)


def account_type_monthly(
    spark: SparkSession, data_dir: str, period: Period = _YEAR
) -> DataFrame:
    """Aggregate accounts, same-day transactions and balances by account type and month."""
    return accounts.account_type_monthly(Star.open(spark, data_dir), period)


def account_statement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each account's numbered statement lines with a running net amount."""
    return accounts.account_statement(Star.open(spark, data_dir))


def suspicious_activity(
    spark: SparkSession,
    data_dir: str,
    as_of: date = DEFAULT_AS_OF,
    days: int = risk.RECENT_DAYS,
    threshold: Decimal = risk.LARGE_AMOUNT,
) -> DataFrame:
    """Return recent transactions that exceed ``threshold`` or have a fraud-risk type."""
    return risk.suspicious_activity(Star.open(spark, data_dir), as_of, days, threshold)


def debits_over_available_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return debits that exceed the last known available balance."""
    return risk.debits_over_available_balance(Star.open(spark, data_dir))


def approx_balance_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate balance percentiles per account type and snapshot date."""
    return estimates.estimate_balance_percentiles(Star.open(spark, data_dir))


def approx_branch_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct accounts and customers per branch and quarter."""
    return estimates.estimate_branch_customers(Star.open(spark, data_dir))


def approx_active_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct active accounts over trailing 1-, 7- and 30-day windows for each date."""
    return estimates.active_accounts(Star.open(spark, data_dir))
