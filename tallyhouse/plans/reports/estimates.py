"""Approximate percentiles and distinct counts over the full history, using fixed-size sketches."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions.numbers import zero_if_null, approx_percentiles
from tallyhouse.plans.warehouse.star import Star

# HyperLogLog (HLL) sketches use 2**13 registers, for a standard error of about one percent.
HLL_LG_CONFIG_K = 13

ACTIVITY_WINDOW_DAYS = (1, 7, 30)


def estimate_balance_percentiles(star: Star) -> DataFrame:
    """Estimate p50, p90 and p99 of open account balances per day and account type."""
    return (
        star.dated_balances()
        .join(star.open_accounts, "account_id")
        .groupBy("full_date", "account_type")
        .agg(
            F.count("*").alias("account_count"),
            *approx_percentiles("balance", 50, 90, 99),
        )
    )


def estimate_branch_customers(star: Star) -> DataFrame:
    """Estimate distinct accounts and customers per branch and quarter.

    The customer lookup already needs one row per branch, quarter and account, so the account
    count is a plain row count and needs no sketch.
    """
    group_keys = ["branch_id", "year", "quarter"]
    return (
        star.with_branch(star.dated_transactions())
        .groupBy(*group_keys, "account_id")
        .agg(F.count("*").alias("transaction_count"))
        .join(star.accounts.select("account_id", "customer_id"), "account_id")
        .groupBy(*group_keys)
        .agg(
            F.sum("transaction_count").alias("transaction_count"),
            F.count("*").alias("approx_accounts"),
            F.hll_sketch_estimate(_hll_sketch("customer_id")).alias("approx_customers"),
        )
    )


def active_accounts(star: Star) -> DataFrame:
    """Estimate distinct active accounts over trailing 1-, 7- and 30-day windows for each date.

    Transactions are scanned once to build daily HLL sketches, which are merged for each window.
    """
    sketches = (
        star.dated_transactions()
        .where(F.col("account_id").isNotNull())
        .groupBy("full_date")
        .agg(
            F.count("*").alias("transactions"),
            _hll_sketch("account_id").alias("accounts"),
        )
    )
    day_offset = F.col("age")
    estimates = {
        f"active_{window_days}d": F.hll_sketch_estimate(
            F.hll_union_agg(F.when(day_offset < window_days, F.col("accounts")), True)
        )
        for window_days in ACTIVITY_WINDOW_DAYS
    }
    rolling_counts = (
        sketches.withColumn(
            "age", F.explode(F.sequence(F.lit(0), F.lit(max(ACTIVITY_WINDOW_DAYS) - 1)))
        )
        .groupBy(F.date_add("full_date", day_offset).alias("full_date"))
        .agg(
            F.sum(F.when(day_offset == 0, F.col("transactions"))).alias(
                "transaction_count"
            ),
            *(estimate.alias(name) for name, estimate in estimates.items()),
        )
    )
    return star.dates.join(rolling_counts, "full_date", "left").select(
        "full_date",
        *(zero_if_null(name).alias(name) for name in ["transaction_count", *estimates]),
    )


def _hll_sketch(column: str) -> Column:
    return F.hll_sketch_agg(column, HLL_LG_CONFIG_K)
