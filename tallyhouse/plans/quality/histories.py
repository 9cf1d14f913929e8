"""Account history checks: snapshot gaps, unreconciled balances, overdrafts and duplicate postings.

Windows are partitioned by account and hold at most two rows per calendar day, so a high-volume
account cannot overload a task through data skew.
"""

from __future__ import annotations

from bisect import bisect_left
from datetime import date

from pyspark.sql import DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from tallyhouse.functions.numbers import TOTAL, zero_if_null
from tallyhouse.operators.joins import broadcast_if_small
from tallyhouse.plans.warehouse.star import Period, Star, signed_amount
from tallyhouse.sources.tables import local_table


def find_snapshot_gaps(star: Star) -> DataFrame:
    """Find ranges of missing snapshot dates between an account's consecutive snapshots.

    A snapshot date is a day on which any account has a snapshot.
    """
    days = star.snapshot_days()
    snapshot_calendar = local_table(
        star.spark,
        zip(days, range(len(days)), [None, *days], [*days[1:], None]),
        "full_date date, position int, date_before date, date_after date",
    )
    return (
        star.dated_balances()
        .join(broadcast_if_small(snapshot_calendar), "full_date")
        .select(
            "account_id",
            F.lag("date_after").over(_account_date_window()).alias("first_missing"),
            F.col("date_before").alias("last_missing"),
            (
                F.col("position") - F.lag("position").over(_account_date_window()) - 1
            ).alias("missing_dates"),
        )
        .where(F.col("missing_dates") > 0)
    )


def reconcile_balances(star: Star) -> DataFrame:
    """Find balance changes between consecutive snapshots that do not match net transactions.

    The net amount between two snapshots is the difference in the account's running total,
    which avoids a range join on dates.
    """
    snapshots = star.dated_balances().select("account_id", "full_date", "balance")
    closing_balances = (
        snapshots.unionByName(_net_per_snapshot_day(star), allowMissingColumns=True)
        .withColumn(
            "net_so_far", zero_if_null(F.sum("net").over(_account_date_window()))
        )
        .where(F.col("balance").isNotNull())
    )
    balance_change = F.col("balance") - F.lag("balance").over(_account_date_window())
    net_amount = F.col("net_so_far") - F.lag("net_so_far").over(_account_date_window())
    return (
        closing_balances.select(
            "account_id",
            "full_date",
            F.lag("full_date").over(_account_date_window()).alias("previous_date"),
            balance_change.cast(TOTAL).alias("balance_change"),
            net_amount.cast(TOTAL).alias("net_amount"),
        )
        .withColumn(
            "difference", (F.col("balance_change") - F.col("net_amount")).cast(TOTAL)
        )
        .where(F.col("difference") != 0)
    )


def find_negative_balance_periods(star: Star) -> DataFrame:
    """Find periods of consecutive negative balances per account; missing days do not end a period.

    Snapshots are grouped into periods by the next date with a non-negative balance.
    """
    descending_window = Window.partitionBy("account_id").orderBy(F.desc("full_date"))
    next_recovery = F.min(F.when(F.col("balance") >= 0, F.col("full_date"))).over(
        descending_window
    )
    measures = {
        "start_date": F.min("full_date"),
        "end_date": F.max("full_date"),
        "snapshot_count": F.count("*"),
        "lowest_balance": F.min("balance"),
    }
    return (
        star.dated_balances()
        .withColumn("recovered_on", next_recovery)
        .where(F.col("balance") < 0)
        .groupBy("account_id", "recovered_on")
        .agg(*(measure.alias(name) for name, measure in measures.items()))
        .select("account_id", *measures, "recovered_on")
    )


def find_duplicate_postings(star: Star) -> DataFrame:
    """Find transactions with different ids but the same account, reference and signed amount."""
    surplus = F.col("amount") * (F.col("posting_count") - 1)
    return (
        star.transactions.where(
            F.col("account_id").isNotNull() & (F.col("reference_number") != "")
        )
        .groupBy("account_id", "reference_number", "amount")
        .agg(
            F.count("*").alias("posting_count"),
            F.min("transaction_id").alias("first_transaction_id"),
            F.max("transaction_id").alias("last_transaction_id"),
        )
        .where(F.col("posting_count") > 1)
        .withColumn("surplus_amount", surplus.cast(TOTAL))
    )


def _net_per_snapshot_day(star: Star) -> DataFrame:
    """Sum signed amounts by account and the first snapshot date on or after each transaction.

    Transactions before the first or after the last snapshot cannot be reconciled and are skipped.
    """
    days = star.snapshot_days()
    snapshot_period = Period(min(days, default=date.max), max(days, default=date.min))
    closing_dates = local_table(
        star.spark,
        [(day, days[bisect_left(days, day)]) for day in snapshot_period.days()],
        "full_date date, closing_date date",
    )
    return (
        star.with_type(star.dated_transactions(snapshot_period))
        .where(F.col("account_id").isNotNull())
        .join(broadcast_if_small(closing_dates), "full_date")
        .groupBy("account_id", F.col("closing_date").alias("full_date"))
        .agg(F.sum(signed_amount()).alias("net"))
    )


def _account_date_window() -> WindowSpec:
    return Window.partitionBy("account_id").orderBy("full_date")
