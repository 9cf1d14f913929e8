"""Backfill daily account balances by forward-filling days without a snapshot."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallyhouse.plans.warehouse.star import Period, Star
from tallyhouse.sources.store import TableStore
from tallyhouse.sources.tables import Table

DAILY_BALANCES = Table(
    "daily_account_balances",
    """account_id bigint, full_date date, balance decimal(15,2),
       source_date date COMMENT 'The day of the snapshot that the balance comes from',
       is_carried boolean""",
    "One balance per account and day, without gaps",
    partition_by="full_date",
    sort_by=["account_id"],
)


def forward_fill_balances(star: Star, period: Period) -> DataFrame:
    """Return each account's latest known balance for each day of ``period``, up to its close date.

    A snapshot is valid until the account's next one. Snapshot dates before the period are clamped
    to its start, which reduces history to one row per account before the window function runs.
    """
    snapshots = (
        star.dated_balances(Period.until(period.end))
        .groupBy(
            "account_id",
            F.greatest("full_date", F.lit(period.start)).alias("first_day"),
        )
        .agg(
            F.max("full_date").alias("source_date"),
            F.max_by("balance", "full_date").alias("balance"),
        )
    )
    next_start = F.lead("first_day").over(
        Window.partitionBy("account_id").orderBy("first_day")
    )
    return (
        snapshots.join(star.accounts.select("account_id", "close_date"), "account_id")
        .withColumn(
            "last_day",
            F.least(F.date_sub(next_start, 1), "close_date", F.lit(period.end)),
        )
        .where(F.col("first_day") <= F.col("last_day"))
        .withColumn("full_date", F.explode(F.sequence("first_day", "last_day")))
        .withColumn("is_carried", F.col("source_date") < F.col("full_date"))
        .select(*DAILY_BALANCES.columns)
    )


def store_daily_balances(target: TableStore, star: Star, period: Period) -> None:
    """Overwrite the daily balance partitions in ``period``, leaving other partitions unchanged."""
    balances = DAILY_BALANCES.gather(forward_fill_balances(star, period))
    with target.load() as load:
        load.replace_partitions(DAILY_BALANCES, balances, period.days())
