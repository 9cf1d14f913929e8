"""The materialized monthly summary of transactions by type."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions.measures import (
    average_amount,
    count_and_total,
    rolled_up_count_and_total,
)
from tallyhouse.plans.warehouse import schema
from tallyhouse.plans.warehouse.star import Star
from tallyhouse.sources.store import Load
from tallyhouse.sources.tables import Table

MONTHLY_SUMMARY = Table(
    "mv_monthly_transaction_summary",
    """year int, month int, type_name string, transaction_count bigint,
       total_amount decimal(25,2), avg_amount double""",
    "Transactions per month and type name, kept current by the loads",
)

_GROUP_COLUMNS = ("year", "month", "type_name")


def monthly_summary(star: Star) -> DataFrame:
    """Compute the transaction count, total and average amount per month and type name.

    Transactions without a matching date or type are excluded.
    """
    return (
        star.with_type(star.dated_transactions())
        .groupBy(*_GROUP_COLUMNS)
        .agg(*count_and_total())
        .withColumn("avg_amount", average_amount())
    )


def refresh_summary(load: Load, star: Star) -> None:
    """Fully refresh the summary table from ``star``."""
    load.replace(MONTHLY_SUMMARY, monthly_summary(star))


def add_to_summary(
    load: Load, new_facts: DataFrame, old_facts: DataFrame | None = None
) -> None:
    """Incrementally update the summary by adding ``new_facts`` and subtracting ``old_facts``.

    No other facts are read. This is a no-op if the summary table does not exist.
    """
    if MONTHLY_SUMMARY not in load:
        return
    subtotals = load.read(MONTHLY_SUMMARY).unionByName(
        _summarize_facts(new_facts, load)
    )
    if old_facts is not None:
        negated_measures = {
            name: -F.col(name) for name in ("transaction_count", "total_amount")
        }
        subtotals = subtotals.unionByName(
            _summarize_facts(old_facts, load).withColumns(negated_measures)
        )
    totals = (
        subtotals.groupBy(*_GROUP_COLUMNS)
        .agg(*rolled_up_count_and_total())
        .where("transaction_count > 0")
    )
    load.replace(MONTHLY_SUMMARY, totals.withColumn("avg_amount", average_amount()))


def _summarize_facts(facts: DataFrame, load: Load) -> DataFrame:
    def read_table(table: Table) -> DataFrame:
        return facts if table is schema.TRANSACTIONS else load.read(table)

    return monthly_summary(Star(load.spark, read_table))
