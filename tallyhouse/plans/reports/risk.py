"""Risk reports that flag transactions for review."""

from __future__ import annotations

from datetime import date
from decimal import Decimal

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions.numbers import TOTAL
from tallyhouse.functions.text import given_name_first
from tallyhouse.operators.joins import as_of_join
from tallyhouse.plans.warehouse.star import Period, Star

LARGE_AMOUNT = Decimal(10_000)
RECENT_DAYS = 30


def suspicious_activity(
    star: Star, as_of: date, days: int = RECENT_DAYS, threshold: Decimal = LARGE_AMOUNT
) -> DataFrame:
    """Return recent transactions with a fraud-risk type or a signed amount above ``threshold``."""
    recent_txns = star.with_type(star.dated_transactions(Period.trailing(as_of, days)))
    suspicious_txns = recent_txns.where(
        F.col("is_fraud_risk") | (F.col("amount") > threshold)
    )
    return (
        star.with_branch(star.with_holder(suspicious_txns))
        .select(
            "transaction_id",
            "full_date",
            "account_number",
            given_name_first().alias("customer_name"),
            "type_name",
            "amount",
            "balance_after",
            "branch_name",
        )
        .orderBy(F.desc("amount"), "transaction_id")
    )


def debits_over_available_balance(star: Star) -> DataFrame:
    """Return debits that exceed the available balance in the account's latest prior snapshot."""
    since_first_snapshot = Period(min(star.snapshot_days(), default=date.max), date.max)
    debits = (
        star.with_type(star.dated_transactions(since_first_snapshot))
        .where((F.col("category") == "Debit") & (F.col("amount") > 0))
        .where(F.col("account_id").isNotNull())
        .select("transaction_id", "account_id", "full_date", "amount")
    )
    available_balances = (
        star.dated_balances()
        .where(F.col("available_balance").isNotNull())
        .withColumn("snapshot_date", F.col("full_date"))
        .select("account_id", "full_date", "snapshot_date", "available_balance")
    )
    return (
        as_of_join(
            debits,
            available_balances,
            "account_id",
            "full_date",
            row_id="transaction_id",
        )
        .where(F.col("amount") > F.col("available_balance"))
        .withColumn(
            "shortfall", (F.col("amount") - F.col("available_balance")).cast(TOTAL)
        )
    )
