"""Matching of pending transactions to their final status events."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.functions.times import DAY, HOUR, shift_time
from tallyhouse.operators.joins import filter_by_batch_keys
from tallyhouse.operators.ordering import running_min, with_running_aggregates
from tallyhouse.session import cached
from tallyhouse.sources.store import Load
from tallyhouse.sources.tables import Table
from tallyhouse.streaming.consumers import MergingConsumer
from tallyhouse.streaming.events import accepted_events, event_date
from tallyhouse.streaming.hours import event_hour, hourly_table, read_time_range

# Statuses that settle a pending transaction. Timestamp ties are broken alphabetically.
FINAL_STATUSES = ("completed", "failed")

STATUS_EVENTS = hourly_table(
    "status_events",
    """message_id bigint, transaction_id string, account_id string, transaction_date timestamp,
       transaction_status string""",
    "Pending and final events so far, for partners that arrive in later batches",
)

_TRANSACTION_KEYS = ["transaction_id", "account_id"]


def _get_earliest_outcomes(rows: DataFrame) -> DataFrame:
    group_keys = ["message_id", *_TRANSACTION_KEYS, "pending_time", "event_date"]
    return rows.groupBy(*group_keys).agg(F.min("settled").alias("settled"))


class PendingOutcomes(MergingConsumer):
    """Matches each pending event to its transaction's earliest final event within a timeout.

    ``patience`` is the timeout, measured in event time. The two events may arrive in either
    order and with any delay. A stream-stream join would need a watermark, which drops late
    matches and emits unresolved rows only after the watermark has passed.
    """

    table = Table(
        "pending_outcomes",
        """message_id bigint, transaction_id string, account_id string, pending_time timestamp,
           event_date date, settled struct<time: timestamp, status: string>""",
        partition_by="event_date",
        merge=_get_earliest_outcomes,
    )

    def __init__(self, spark: SparkSession, folder: str, patience: timedelta = HOUR):
        if patience > DAY:
            raise ValueError("patience must be at most a day")
        super().__init__(spark, folder)
        self.patience = patience

    def transform(self, messages: DataFrame) -> DataFrame:
        status = F.col("transaction_status")
        has_join_keys = (
            F.col("transaction_id").isNotNull() & F.col("account_id").isNotNull()
        )
        return (
            accepted_events(messages)
            .where(
                (status == "pending") | (status.isin(*FINAL_STATUSES) & has_join_keys)
            )
            .withColumn("event_hour", event_hour())
            .select(*STATUS_EVENTS.columns)
        )

    def apply(self, load: Load, batch: DataFrame) -> None:
        with cached(batch):
            history = read_time_range(load, STATUS_EVENTS, batch, self.patience)
            matches = filter_by_batch_keys(
                history, batch, _TRANSACTION_KEYS, row_id="message_id"
            )
            with cached(batch.unionByName(matches)) as related_events:
                super().apply(load, self._settle(related_events))
            load.append(STATUS_EVENTS, STATUS_EVENTS.gather(batch))
        load.compact(STATUS_EVENTS)

    def result(self) -> DataFrame:
        outcomes = super().result()
        return outcomes.select(
            "message_id",
            *_TRANSACTION_KEYS,
            "pending_time",
            F.coalesce("settled.status", F.lit("unresolved")).alias("outcome"),
            F.col("settled.time").alias("outcome_time"),
        )

    def _settle(self, events: DataFrame) -> DataFrame:
        """Find each pending event's outcome using a running minimum in reverse time order.

        This processes each event once, whereas a join would pair every pending event of a
        transaction with every one of its final events.
        """
        ts = F.col("transaction_date")
        status = F.col("transaction_status")
        timeline = events.withColumns(
            {"backwards": -F.unix_micros(ts), "is_pending": status == "pending"}
        )
        outcome = F.when(
            ~F.col("is_pending"), F.struct(ts.alias("time"), status.alias("status"))
        )
        order_by = ["backwards", "is_pending", "message_id"]
        within_timeout = F.col("next.time") <= shift_time(ts, self.patience)
        return (
            with_running_aggregates(
                timeline, _TRANSACTION_KEYS, order_by, next=running_min(outcome)
            )
            .where("is_pending")
            .withColumns(
                {"pending_time": ts, "settled": F.when(within_timeout, F.col("next"))}
            )
            .withColumn("event_date", event_date())
        )
