"""Star schema table access, plus the filters and joins shared across jobs."""

from __future__ import annotations

from collections.abc import Callable
from datetime import date, timedelta
from functools import cache
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from tallyhouse.config import ConfigError
from tallyhouse.functions.numbers import MONEY
from tallyhouse.operators.joins import broadcast_if_small, lookup_join
from tallyhouse.plans.warehouse import schema
from tallyhouse.sources.store import Snapshot, TableStore
from tallyhouse.sources.tables import Table, read_table

# Default reporting date for jobs.
DEFAULT_AS_OF = date(2023, 12, 31)


class Period(NamedTuple):
    """An inclusive date range."""

    start: date
    end: date

    def __str__(self) -> str:
        return f"{self.start}/{self.end}"

    @classmethod
    def years(cls, as_of: date, count: int = 1) -> Period:
        """Return ``count`` full calendar years, ending with the year that contains ``as_of``."""
        return cls(date(as_of.year - count + 1, 1, 1), date(as_of.year, 12, 31))

    @classmethod
    def month_of(cls, day: date) -> Period:
        """Return the calendar month that contains ``day``."""
        month_start = day.replace(day=1)
        return cls(
            month_start,
            (month_start + timedelta(days=31)).replace(day=1) - timedelta(days=1),
        )

    @classmethod
    def trailing(cls, end: date, days: int) -> Period:
        """Return the period covering ``end`` and the preceding ``days`` days."""
        return cls(end - timedelta(days=days), end)

    @classmethod
    def until(cls, end: date) -> Period:
        """Return the period covering all dates up to and including ``end``."""
        return cls(date.min, end)

    def days(self) -> list[date]:
        """Return every date in the period in ascending order."""
        return [
            self.start + timedelta(days=n)
            for n in range((self.end - self.start).days + 1)
        ]

    def holds(self, date_column: Column) -> Column:
        """Return a predicate that is true when ``date_column`` is within the period."""
        return date_column.between(
            F.expr(f"DATE '{self.start}'"), F.expr(f"DATE '{self.end}'")
        )


class Star:
    """The star schema's tables as DataFrames, opened lazily on first access."""

    def __init__(self, spark: SparkSession, reader: Callable[[Table], DataFrame]):
        self.spark = spark
        self.table = cache(reader)
        self._day_keys = cache(self._read_day_keys)

    @classmethod
    def open(cls, spark: SparkSession, path: str) -> Star:
        """Open a published warehouse or a directory of ``<table>.parquet`` datasets."""
        snapshot = TableStore(spark, path).snapshot()
        if schema.DATES in snapshot:
            return cls.of(snapshot)
        return cls(spark, lambda table: read_table(spark, path, table))

    @classmethod
    def of(cls, snapshot: Snapshot) -> Star:
        """Create a `Star` backed by a warehouse snapshot."""

        def read_from_snapshot(table: Table) -> DataFrame:
            if table not in snapshot:
                raise ConfigError(
                    f"{snapshot.root} has no {table.name}; run the warehouse setup"
                )
            return snapshot.read(schema.with_storage_layout(table))

        return cls(snapshot.spark, read_from_snapshot)

    @property
    def dates(self) -> DataFrame:
        return self.table(schema.DATES)

    @property
    def branches(self) -> DataFrame:
        return self.table(schema.BRANCHES)

    @property
    def types(self) -> DataFrame:
        return self.table(schema.TYPES)

    @property
    def customers(self) -> DataFrame:
        return self.table(schema.CUSTOMERS)

    @property
    def accounts(self) -> DataFrame:
        return self.table(schema.ACCOUNTS)

    @property
    def transactions(self) -> DataFrame:
        return self.table(schema.TRANSACTIONS).drop("month_key")

    @property
    def balances(self) -> DataFrame:
        return self.table(schema.BALANCES).drop("month_key")

    @property
    def open_accounts(self) -> DataFrame:
        """Accounts without a close date. Account status is ignored because it can be stale."""
        return self.accounts.where(F.col("close_date").isNull())

    def dated_transactions(self, period: Period | None = None) -> DataFrame:
        """Return transactions inner-joined to the date dimension."""
        return self._dated(schema.TRANSACTIONS, period)

    def dated_balances(self, period: Period | None = None) -> DataFrame:
        """Return balance snapshots with an ``account_id``, inner-joined to the date dimension."""
        return self._dated(schema.BALANCES, period).where(
            F.col("account_id").isNotNull()
        )

    def balances_on(self, day: date) -> DataFrame:
        """Return ``account_id`` and ``balance`` for ``day``, without forward-filling."""
        return self.dated_balances(Period(day, day)).select("account_id", "balance")

    def activity_by_day(self, period: Period) -> DataFrame:
        """Return measures to aggregate by date attributes, branch or type; see `_as_measures`."""
        return _as_measures(self.dated_transactions(period))

    def activity_by_account(self) -> DataFrame:
        """Return all-time measures to aggregate by account, branch or type; see `_as_measures`."""
        return _as_measures(self.transactions)

    def active_days(self) -> DataFrame:
        """Return ``account_id`` and ``full_date`` rows including each account's last active date."""
        return self.dated_transactions()

    def snapshot_days(self) -> list[date]:
        """Return the sorted distinct balance snapshot dates, bounded by the date dimension's size."""
        days = self.dated_balances().select("full_date").distinct()
        return sorted(day for (day,) in days.collect())

    def with_type(self, df: DataFrame, how: str = "inner") -> DataFrame:
        """Join the transaction type dimension."""
        return df.join(broadcast_if_small(self.types), "transaction_type_id", how)

    def with_branch(self, df: DataFrame, how: str = "inner") -> DataFrame:
        """Join the branch dimension on each row's own ``branch_id``."""
        return df.join(broadcast_if_small(self.branches), "branch_id", how)

    def with_holder(self, transactions: DataFrame, how: str = "inner") -> DataFrame:
        """Enrich transactions with account and customer columns.

        The two dimensions are joined first, so transactions are shuffled at most once. Join types
        and branches afterwards so that only their keys go through the shuffle.
        """
        holders = self.account_holders(how).withColumnRenamed(
            "branch_id", "home_branch_id"
        )
        return lookup_join(
            transactions, holders, "account_id", row_id="transaction_id", how=how
        )

    def account_holders(self, how: str = "inner") -> DataFrame:
        """Return accounts joined to the customer dimension."""
        return lookup_join(
            self.accounts, self.customers, "customer_id", row_id="account_id", how=how
        )

    def _dated(self, table: Table, period: Period | None) -> DataFrame:
        facts = self.table(table).withColumnRenamed(schema.DATE_KEYS[table], "date_id")
        days = self.dates
        if period:
            facts = self._skip_other_days(facts, period)
            days = days.where(period.holds(F.col("full_date")))
        return facts.drop("month_key").join(broadcast_if_small(days), "date_id")

    def _skip_other_days(self, facts: DataFrame, period: Period) -> DataFrame:
        """Add literal filters for ``period`` to enable predicate pushdown and partition pruning.

        A join condition alone is not pushed down to the scan.
        """
        date_keys = self._day_keys(period)
        if not date_keys:
            return facts.where(F.lit(False))
        date_ids = [row.date_id for row in date_keys]
        facts = facts.where(F.col("date_id").between(min(date_ids), max(date_ids)))
        if "month_key" in facts.columns:
            # Include the undated partition: a date key unmatched at write time may exist by now.
            months = {schema.UNDATED_MONTH, *(row.month_key for row in date_keys)}
            facts = facts.where(F.col("month_key").isin(*sorted(months)))
        return facts

    def _read_day_keys(self, period: Period) -> list[Row]:
        """Collect the date and month keys for ``period``, at most one row per day."""
        days = self.dates.where(period.holds(F.col("full_date")))
        return days.select("date_id", month_key().alias("month_key")).collect()


def _as_measures(transactions: DataFrame) -> DataFrame:
    """Add the additive measures ``transaction_count`` (always 1) and ``total_amount``.

    Reports that only sum these measures also work on pre-aggregated input.
    """
    measures = {"transaction_count": F.lit(1), "total_amount": F.col("amount")}
    return transactions.withColumns(measures)


def month_key() -> Column:
    """Return the date dimension's ``year`` and ``month`` as a yyyyMM integer."""
    return F.col("year") * 100 + F.col("month")


def with_month_key(facts: DataFrame, date_key: str, dates: DataFrame) -> DataFrame:
    """Add the ``month_key`` partition column to ``facts``."""
    month_lookup = dates.select(
        F.col("date_id").alias(date_key), month_key().alias("month_key")
    )
    joined = facts.join(broadcast_if_small(month_lookup), date_key, "left")
    return joined.fillna({"month_key": schema.UNDATED_MONTH})


def signed_amount() -> Column:
    """Return ``amount`` for credits, ``-amount`` for debits and zero otherwise."""
    return (
        F.when(F.col("category") == "Credit", F.col("amount"))
        .when(F.col("category") == "Debit", -F.col("amount"))
        .otherwise(F.lit(0).cast(MONEY))
    )
