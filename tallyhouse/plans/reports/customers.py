"""Customer value reports: transaction totals, balances and products.

Transactions are pre-aggregated by account, and accounts by customer, before each join. This
avoids join skew from settlement accounts and customers with very many accounts.
"""

from __future__ import annotations

from datetime import date
from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions.measures import rolled_up_count_and_total
from tallyhouse.functions.numbers import (
    TOTAL,
    zero_if_null,
    safe_divide,
    total,
    sum_or_zero,
)
from tallyhouse.functions.text import family_name_first, given_name_first
from tallyhouse.functions.times import full_years_between
from tallyhouse.operators.joins import broadcast_if_small
from tallyhouse.plans.reports.weighting import balance_totals
from tallyhouse.plans.warehouse.star import Star

CROSS_SELL_BALANCE = Decimal(10_000)


def top_customers(star: Star, limit: int = 50) -> DataFrame:
    """Return the top customers by transaction total, with a subtotal for fraud-risk types."""
    risky_amount = F.when(F.col("is_fraud_risk"), F.col("total_amount"))
    customer_totals = (
        star.with_type(star.activity_by_account())
        .groupBy("account_id")
        .agg(*rolled_up_count_and_total(), F.sum(risky_amount).alias("risky_amount"))
        .join(star.accounts, "account_id")
        .groupBy("customer_id")
        .agg(
            *rolled_up_count_and_total(),
            sum_or_zero("risky_amount").alias("risky_amount"),
        )
    )
    return (
        _customers_with_name(star, given_name_first())
        .join(customer_totals, "customer_id")
        .orderBy(F.desc("total_amount"), "customer_id")
        .limit(limit)
    )


def customer_portfolio(star: Star, as_of: date, limit: int = 100) -> DataFrame:
    """Return the top customers by total balance on ``as_of``, across open and closed accounts."""
    customer_balances = (
        star.accounts.join(star.balances_on(as_of), "account_id")
        .groupBy("customer_id")
        .agg(
            F.count("*").alias("account_count"), total("balance").alias("total_balance")
        )
    )
    return (
        _customers_with_name(star, family_name_first())
        .join(customer_balances, "customer_id")
        .orderBy(F.desc("total_balance"), "customer_id")
        .limit(limit)
    )


def cross_sell(
    star: Star, as_of: date, min_balance: Decimal = CROSS_SELL_BALANCE
) -> DataFrame:
    """Return customers whose open accounts share one type and total more than ``min_balance``."""
    single_type = F.when(
        F.min("account_type") == F.max("account_type"), F.min("account_type")
    )
    candidates = (
        star.open_accounts.join(star.balances_on(as_of), "account_id")
        .groupBy("customer_id")
        .agg(
            single_type.alias("current_products"),
            F.count("*").alias("account_count"),
            total("balance").alias("total_balance"),
        )
        .where(
            F.col("current_products").isNotNull()
            & (F.col("total_balance") > min_balance)
        )
    )
    return (
        _customers_with_name(star, given_name_first())
        .join(candidates, "customer_id")
        .orderBy(F.desc("total_balance"), "customer_id")
    )


def segment_value(star: Star, as_of: date) -> DataFrame:
    """Return average activity and balance per customer in each segment.

    Customers without transactions count as zero in ``avg_transactions`` and are excluded from
    ``avg_amount``.
    """
    customer_count = F.count("*")
    return (
        _activity_and_balances(star, as_of)
        .groupBy("segment")
        .agg(
            customer_count.alias("customer_count"),
            safe_divide(F.sum("transaction_count"), customer_count).alias(
                "avg_transactions"
            ),
            safe_divide(F.sum("total_amount"), F.count("total_amount")).alias(
                "avg_amount"
            ),
            safe_divide(F.sum("current_balance"), customer_count).alias("avg_balance"),
            total("current_balance").alias("total_balance"),
            total("current_balance_once").alias("total_balance_once"),
        )
        .orderBy(F.desc("total_balance"), "segment")
    )


def lifetime_value(star: Star, as_of: date, limit: int = 100) -> DataFrame:
    """Rank customers by lifetime transaction total, with their tenure and annual value.

    Customers without transactions have a null ``lifetime_value`` and sort first.
    """
    tenure_years = full_years_between(F.col("customer_since"), F.lit(as_of))
    return (
        _activity_and_balances(star, as_of)
        .select(
            "customer_id",
            given_name_first().alias("customer_name"),
            "customer_since",
            F.col("transaction_count").alias("lifetime_transactions"),
            F.col("total_amount").alias("lifetime_value"),
            "current_balance",
            "current_balance_once",
            tenure_years.alias("years_as_customer"),
            safe_divide(F.col("total_amount"), tenure_years).alias("annual_value"),
        )
        .orderBy(F.desc_nulls_first("lifetime_value"), "customer_id")
        .limit(limit)
    )


def customer_overview(star: Star, as_of: date) -> DataFrame:
    """Return one row per customer with products, ``as_of`` balance and all-time activity."""
    date_lookup = star.dates.select(
        F.col("date_id").alias("transaction_date_id"), "full_date"
    )
    activity = (
        star.with_type(star.transactions, "left")
        .join(broadcast_if_small(date_lookup), "transaction_date_id", "left")
        .groupBy("account_id")
        .agg(
            F.count("*").alias("transaction_count"),
            F.sum(F.when(F.col("category") == "Credit", F.col("amount"))).alias(
                "credit_amount"
            ),
            F.sum(F.when(F.col("category") == "Debit", F.col("amount"))).alias(
                "debit_amount"
            ),
            F.count_if("is_suspicious").alias("flagged_count"),
            F.max("full_date").alias("last_transaction_date"),
        )
    )
    open_account_type = F.when(F.col("close_date").isNull(), F.col("account_type"))
    customer_metrics = (
        star.accounts.join(star.balances_on(as_of), "account_id", "left")
        .join(activity, "account_id", "left")
        .groupBy("customer_id")
        .agg(
            F.count(open_account_type).alias("open_accounts"),
            F.array_join(F.sort_array(F.collect_set(open_account_type)), ", ").alias(
                "products"
            ),
            F.sum("balance").alias("total_balance"),
            F.sum("transaction_count").alias("transaction_count"),
            F.sum("credit_amount").alias("credit_amount"),
            F.sum("debit_amount").alias("debit_amount"),
            F.sum("flagged_count").alias("flagged_count"),
            F.max("last_transaction_date").alias("last_transaction_date"),
        )
    )
    return star.customers.join(customer_metrics, "customer_id", "left").select(
        "customer_id",
        "segment",
        zero_if_null("open_accounts").alias("open_accounts"),
        F.when(F.col("open_accounts") > 0, F.col("products")).alias("products"),
        zero_if_null("total_balance").cast(TOTAL).alias("total_balance"),
        zero_if_null("transaction_count").alias("transaction_count"),
        zero_if_null("credit_amount").cast(TOTAL).alias("credit_amount"),
        zero_if_null("debit_amount").cast(TOTAL).alias("debit_amount"),
        zero_if_null("flagged_count").alias("flagged_count"),
        "last_transaction_date",
    )


def _customers_with_name(star: Star, name_expr: Column) -> DataFrame:
    return star.customers.select(
        "customer_id", name_expr.alias("customer_name"), "segment"
    )


def _activity_and_balances(star: Star, as_of: date) -> DataFrame:
    """Aggregate activity and balances by customer for accounts with a snapshot on ``as_of``."""
    activity = (
        star.activity_by_account()
        .groupBy("account_id")
        .agg(*rolled_up_count_and_total())
    )
    return (
        star.accounts.join(star.balances_on(as_of), "account_id")
        .join(activity, "account_id", "left")
        .groupBy("customer_id")
        .agg(*rolled_up_count_and_total(), *balance_totals("current_balance"))
        .join(star.customers, "customer_id")
    )
