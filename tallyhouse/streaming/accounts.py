"""Per-account streaming views: latest balance, bursts, sessions and suspicious activity.

There can be billions of accounts and an event may be days late, so no per-account state is kept
on the executors. Each micro-batch is reduced to partial aggregates that can be merged in any order.
"""

from __future__ import annotations

from datetime import timedelta
from decimal import Decimal
from functools import partial

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallyhouse.functions.measures import count_and_total, rolled_up_count_and_total
from tallyhouse.functions.text import given_name_first
from tallyhouse.functions.times import floor_time, shift_time
from tallyhouse.operators.joins import lookup_join_batch, filter_by_batch_keys
from tallyhouse.operators.ordering import last_per_key
from tallyhouse.plans.reports.risk import LARGE_AMOUNT
from tallyhouse.plans.warehouse.star import Star
from tallyhouse.session import cached
from tallyhouse.sources.store import Load
from tallyhouse.sources.tables import Table
from tallyhouse.streaming.consumers import MergingConsumer, StoreConsumer
from tallyhouse.streaming.events import accepted_events
from tallyhouse.streaming.hours import event_hour, read_time_range

SLOT = timedelta(minutes=5)
SESSION_GAP = timedelta(minutes=30)
BURST_EVENTS = 5

# The event type that is treated as a fraud risk.
RISKY_TYPE = "transfer"

ACCOUNT_SLOTS = Table(
    "account_slots",
    """account_id string, slot_start timestamp, event_count bigint, total_amount decimal(25,2),
       max_amount decimal(15,2), event_hour bigint""",
    "What each batch brought for an account in a five-minute slot",
    partition_by="event_hour",
    sort_by=["slot_start"],
)


def _merge_latest_balances(rows: DataFrame) -> DataFrame:
    return (
        rows.groupBy("account_id")
        .agg(
            F.max(F.struct("balance_time", "message_id", "account_balance")).alias(
                "latest"
            ),
            F.sum("event_count").alias("event_count"),
        )
        .select("account_id", "latest.*", "event_count")
    )


def _merge_sessions(pieces: DataFrame) -> DataFrame:
    """Merge each account's partial sessions that are at most `SESSION_GAP` apart."""
    window = Window.partitionBy("account_id").orderBy("session_start")
    prev_end = F.max("last_event_time").over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    within_gap = F.col("session_start") <= shift_time(prev_end, SESSION_GAP)
    return (
        pieces.withColumn(
            "opens_at", F.when(within_gap, None).otherwise(F.col("session_start"))
        )
        .withColumn("session_start", F.max("opens_at").over(window))
        .groupBy("account_id", "session_start")
        .agg(
            F.max("last_event_time").alias("last_event_time"),
            *rolled_up_count_and_total("event_count"),
            F.sum("failed_count").alias("failed_count"),
        )
    )


class LatestBalances(MergingConsumer):
    """Maintains each account's latest reported balance, by event time rather than arrival time."""

    table = Table(
        "latest_balances",
        """account_id string, account_balance decimal(15,2), balance_time timestamp,
           message_id bigint, event_count bigint""",
        unique=[["account_id"]],
        merge=_merge_latest_balances,
    )

    def transform(self, messages: DataFrame) -> DataFrame:
        balance_events = accepted_events(messages).dropna(
            subset=["account_id", "account_balance"]
        )
        return balance_events.withColumns(
            {"balance_time": F.col("transaction_date"), "event_count": F.lit(1)}
        ).select(*self.table.columns)


class AccountBursts(StoreConsumer):
    """Detects sliding windows in which an account has at least ``min_events`` events.

    Windows are ten minutes long and slide by five. Each batch recomputes only the windows its
    events fall into, using pre-aggregated slots (at most 288 per account per day).
    """

    table = Table(
        "account_bursts",
        """account_id string, window_start timestamp, event_count bigint,
           total_amount decimal(25,2), max_amount decimal(15,2)""",
        unique=[["account_id", "window_start"]],
        merge=partial(
            last_per_key, keys=["account_id", "window_start"], order=["event_count"]
        ),
    )

    def __init__(
        self, spark: SparkSession, folder: str, min_events: int = BURST_EVENTS
    ):
        super().__init__(spark, folder)
        self.min_events = min_events

    def transform(self, messages: DataFrame) -> DataFrame:
        return _assign_time_slots(messages).select("account_id", "slot_start", "amount")

    def apply(self, load: Load, batch: DataFrame) -> None:
        slot_totals = batch.groupBy("account_id", "slot_start").agg(
            *count_and_total("event_count"), F.max("amount").alias("max_amount")
        )
        with cached(slot_totals.select("*", event_hour("slot_start"))) as slots:
            slots_in_range = read_time_range(
                load, ACCOUNT_SLOTS, slots, SLOT, "slot_start"
            )
            existing_slots = filter_by_batch_keys(
                slots_in_range, slots, ["account_id"]
            ).withColumn("is_new", F.lit(False))
            window_starts = F.array(
                shift_time(F.col("slot_start"), -SLOT), F.col("slot_start")
            )
            windows = (
                existing_slots.unionByName(slots.withColumn("is_new", F.lit(True)))
                .withColumn("window_start", F.explode(window_starts))
                .groupBy("account_id", "window_start")
                .agg(
                    *rolled_up_count_and_total("event_count"),
                    F.max("max_amount").alias("max_amount"),
                    F.bool_or("is_new").alias("is_touched"),
                )
            )
            is_burst = F.col("is_touched") & (F.col("event_count") >= self.min_events)
            load.append(self.table, windows.where(is_burst))
            load.append(ACCOUNT_SLOTS, ACCOUNT_SLOTS.gather(slots))
        for table in (self.table, ACCOUNT_SLOTS):
            load.compact(table)


class AccountSessions(MergingConsumer):
    """Sessionizes each account's events. Inactivity longer than `SESSION_GAP` ends a session.

    A slot is shorter than the session gap, so pre-aggregating by slot still gives exact sessions.
    A late event that bridges two sessions is just another partial session and merges them.
    """

    table = Table(
        "account_sessions",
        """account_id string, session_start timestamp, last_event_time timestamp,
           event_count bigint, total_amount decimal(25,2), failed_count bigint""",
        unique=[["account_id", "session_start"]],
        merge=_merge_sessions,
    )

    def transform(self, messages: DataFrame) -> DataFrame:
        value_columns = ["transaction_date", "amount", "transaction_status"]
        return _assign_time_slots(messages).select(
            "account_id", "slot_start", *value_columns
        )

    def apply(self, load: Load, batch: DataFrame) -> None:
        partial_sessions = batch.groupBy("account_id", "slot_start").agg(
            F.min("transaction_date").alias("session_start"),
            F.max("transaction_date").alias("last_event_time"),
            *count_and_total("event_count"),
            F.count_if(F.col("transaction_status") == "failed").alias("failed_count"),
        )
        super().apply(load, partial_sessions)


class SuspiciousEvents(StoreConsumer):
    """Emits an alert for each transfer or large amount, enriched with the account holder if known.

    The ``warehouse`` is reopened for each batch, so new accounts are picked up without a restart.
    """

    table = Table(
        "suspicious_events",
        """message_id bigint, transaction_id string, transaction_date timestamp,
           account_number string, amount decimal(15,2), reason string,
           customer_id bigint, customer_name string, risk_level string""",
    )

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        warehouse: str,
        threshold: Decimal = LARGE_AMOUNT,
    ):
        super().__init__(spark, folder)
        self.warehouse = warehouse
        self.threshold = threshold

    def transform(self, messages: DataFrame) -> DataFrame:
        is_risky = F.col("transaction_type") == RISKY_TYPE
        is_large = F.col("amount") > self.threshold
        reason = (
            F.when(is_risky & is_large, "both")
            .when(is_risky, "risky_type")
            .otherwise("large_amount")
        )
        flagged_events = accepted_events(messages).where(is_risky | is_large)
        return flagged_events.select(
            "message_id",
            "transaction_id",
            "transaction_date",
            F.col("account_id").alias("account_number"),
            "amount",
            reason.alias("reason"),
        )

    def apply(self, load: Load, batch: DataFrame) -> None:
        star = Star.open(self.spark, self.warehouse)
        accounts = star.accounts.select(
            "account_number", F.col("customer_id").alias("owner_id")
        )
        customers = star.customers.withColumns(
            {"owner_id": F.col("customer_id"), "customer_name": given_name_first()}
        )
        with (
            cached(batch),
            cached(
                lookup_join_batch(
                    batch, accounts, "account_number", row_id="message_id"
                )
            ) as with_owner_id,
        ):
            alerts = lookup_join_batch(
                with_owner_id, customers, "owner_id", row_id="message_id"
            )
            load.append(self.table, alerts)
        load.compact(self.table)


def _assign_time_slots(messages: DataFrame) -> DataFrame:
    events = accepted_events(messages).where(F.col("account_id").isNotNull())
    return events.withColumn("slot_start", floor_time(F.col("transaction_date"), SLOT))
