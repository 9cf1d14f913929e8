"""SCD Type 2 history of customer segment and risk level, which the dimension overwrites."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions.measures import count_and_total
from tallyhouse.functions.numbers import zero_if_null, sum_or_zero
from tallyhouse.functions.times import from_utc_ntz
from tallyhouse.operators.joins import lookup_join
from tallyhouse.operators.ordering import (
    last_per_key,
    with_row_number,
    running_max,
    with_running_aggregates,
)
from tallyhouse.plans.warehouse import feeds, schema
from tallyhouse.plans.warehouse.star import Star
from tallyhouse.session import materialize
from tallyhouse.sources.tables import Table

SEGMENT_HISTORY = Table(
    "customer_segment_history",
    """customer_id bigint NOT NULL, version_no bigint NOT NULL, segment string, risk_level string,
       valid_from timestamp COMMENT 'Included; null since the beginning',
       valid_to timestamp COMMENT 'Excluded; null while the version is in force'""",
    "One row per stretch of time in which a customer kept one segment and risk level",
    unique=[["customer_id", "version_no"]],
)

_TRACKED = ("segment", "risk_level")
_MIN_EPOCH_MICROS = -(2**63)


def build_segment_history(customers: DataFrame, changes: DataFrame) -> DataFrame:
    """Build `SEGMENT_HISTORY` from the stored ``customers`` and their subsequent ``changes``.

    Timestamp ties are broken by the highest ``change_id``. A change that modifies neither tracked
    column does not create a new version.
    """
    valid_changes = feeds.validate_changes(changes, customers, schema.CUSTOMERS).where(
        "reason IS NULL"
    )
    valid_changes = valid_changes.select(
        "customer_id", *feeds.VERSION_COLUMNS, *_TRACKED
    )
    states = (
        last_per_key(valid_changes, ["customer_id", "changed_at"], ["change_id"])
        .unionByName(
            customers.select("customer_id", *_TRACKED), allowMissingColumns=True
        )
        .select("customer_id", *_TRACKED, F.col("changed_at").alias("valid_from"))
        .withColumn("moment", _to_epoch_micros(F.col("valid_from")))
    )
    tracked_values = F.struct(*_TRACKED).alias("values")
    previous_state = running_max(F.struct("moment", tracked_values))
    version_starts = with_running_aggregates(
        materialize(states, "states"),
        ["customer_id"],
        ["moment"],
        previous=previous_state,
    ).where(~F.col("previous.values").eqNullSafe(tracked_values))
    versions = with_row_number(
        materialize(version_starts, "versions"),
        "version_no",
        ["moment"],
        keys=["customer_id"],
    )
    version_ends = versions.select(
        "customer_id",
        (F.col("version_no") - 1).alias("version_no"),
        F.col("valid_from").alias("valid_to"),
    )
    return versions.join(version_ends, ["customer_id", "version_no"], "left")


def with_turnover(versions: DataFrame, star: Star) -> DataFrame:
    """Add the count and total of transactions processed while each stored version was valid.

    The as-of join unions versions and transactions into one timeline per customer, which avoids
    joining each transaction to every version. Transactions of customers with no changes are
    pre-aggregated.
    """
    change_flags = versions.groupBy("customer_id").agg(
        (F.count("valid_from") > 0).alias("has_changed")
    )
    accounts = star.accounts.select("account_id", "customer_id")
    owners = materialize(
        lookup_join(accounts, change_flags, "customer_id", row_id="account_id"),
        "owners",
    )
    transactions = star.transactions.where(F.col("processed_at").isNotNull())
    event_time = _to_epoch_micros(
        F.when(F.col("has_changed"), from_utc_ntz(F.col("processed_at")))
    )
    transaction_totals = (
        lookup_join(transactions, owners, "account_id", row_id="transaction_id")
        .groupBy("customer_id", event_time.alias("moment"))
        .agg(*count_and_total())
    )
    timeline = (
        versions.select(
            "customer_id",
            _to_epoch_micros(F.col("valid_from")).alias("moment"),
            "version_no",
        )
        .unionByName(
            materialize(transaction_totals, "postings"), allowMissingColumns=True
        )
        .withColumn("is_posting", F.col("version_no").isNull())
    )
    active_version = running_max(F.col("version_no"))
    turnover = (
        with_running_aggregates(
            timeline, ["customer_id"], ["moment", "is_posting"], in_force=active_version
        )
        .groupBy(
            "customer_id", F.coalesce("version_no", "in_force").alias("version_no")
        )
        .agg(
            zero_if_null(F.sum("transaction_count")).alias("transaction_count"),
            sum_or_zero("total_amount").alias("total_amount"),
        )
    )
    return versions.join(turnover, ["customer_id", "version_no"])


def _to_epoch_micros(timestamp: Column) -> Column:
    return F.coalesce(F.unix_micros(timestamp), F.lit(_MIN_EPOCH_MICROS))
