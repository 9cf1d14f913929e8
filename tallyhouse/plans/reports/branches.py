"""Branch reports: performance and top customers."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallyhouse.functions.measures import count_and_total, rolled_up_count_and_total
from tallyhouse.functions.numbers import safe_divide
from tallyhouse.plans.reports.weighting import balance_totals
from tallyhouse.plans.warehouse.star import Period, Star


def branch_performance(star: Star, as_of: date) -> DataFrame:
    """Aggregate transactions, distinct customers and ``as_of`` balances by branch name and region.

    A transaction is attributed to the branch where it was made, and is included only if its
    account has a snapshot on ``as_of``.
    """
    account_activity = (
        star.with_branch(star.activity_by_account())
        .groupBy("branch_name", "region", "account_id")
        .agg(*rolled_up_count_and_total())
    )
    account_balances = star.accounts.join(star.balances_on(as_of), "account_id")
    return (
        account_activity.join(account_balances, "account_id")
        .groupBy("branch_name", "region")
        .agg(
            *rolled_up_count_and_total(),
            F.count_distinct("customer_id").alias("customer_count"),
            *balance_totals("total_deposits"),
        )
        .orderBy(F.desc("total_amount"), "branch_name", "region")
    )


def branch_top_customers(star: Star, period: Period, limit: int = 10) -> DataFrame:
    """Return each branch's top customers by amount in ``period`` and their share of its total.

    Spark applies the rank limit in every task before the shuffle, which avoids sending all of a
    large branch's customers to a single partition.
    """
    customer_totals = (
        star.dated_transactions(period)
        .where(F.col("branch_id").isNotNull())
        .groupBy("branch_id", "account_id")
        .agg(*count_and_total())
        .join(star.accounts.select("account_id", "customer_id"), "account_id")
        .groupBy("branch_id", "customer_id")
        .agg(*rolled_up_count_and_total())
        .join(star.customers.select("customer_id"), "customer_id")
    )
    # Both uses of customer_totals read the same columns, so Spark computes the shared subplan once.
    branch_totals = (
        customer_totals.groupBy("branch_id")
        .agg(*rolled_up_count_and_total())
        .where(F.col("transaction_count") > 0)
        .select("branch_id", F.col("total_amount").alias("branch_total"))
    )
    rank_window = Window.partitionBy("branch_id").orderBy(
        F.desc("total_amount"), "customer_id"
    )
    top_ranked = customer_totals.withColumn(
        "customer_rank", F.row_number().over(rank_window)
    ).where(F.col("customer_rank") <= limit)
    return star.with_branch(top_ranked.join(branch_totals, "branch_id")).select(
        "branch_id",
        "customer_id",
        "branch_name",
        "customer_rank",
        "transaction_count",
        "total_amount",
        safe_divide(F.col("total_amount"), F.col("branch_total")).alias("branch_share"),
    )
