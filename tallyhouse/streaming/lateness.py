"""Tracking of late events that arrive after their dashboard window has closed."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.functions.numbers import sum_or_zero
from tallyhouse.functions.times import TEN_MINUTES, floor_time, shift_time
from tallyhouse.session import cached
from tallyhouse.sources.store import Load
from tallyhouse.sources.tables import Table
from tallyhouse.streaming.consumers import MergingConsumer
from tallyhouse.streaming.events import accepted_events, event_ddl

LATE_EVENTS = Table(
    "late_events",
    f"message_id bigint, arrived_at timestamp, {event_ddl()}",
    "Events that arrived after their window had closed",
)


def _aggregate_window_totals(rows: DataFrame) -> DataFrame:
    return rows.groupBy("window_start").agg(
        F.sum("on_time_count").alias("on_time_count"),
        sum_or_zero("on_time_amount").alias("on_time_amount"),
        F.sum("late_count").alias("late_count"),
        sum_or_zero("late_amount").alias("late_amount"),
    )


class LateArrivals(MergingConsumer):
    """Counts on-time and late events per ten-minute window and stores late events separately.

    An event is late if it arrives more than ``grace`` after the end of its window. A watermark
    would make lateness depend on the other data read so far, and would silently drop the event.
    """

    table = Table(
        "arrival_counts",
        """window_start timestamp, on_time_count bigint, on_time_amount decimal(25,2),
           late_count bigint, late_amount decimal(25,2)""",
        merge=_aggregate_window_totals,
    )

    def __init__(
        self, spark: SparkSession, folder: str, grace: timedelta = TEN_MINUTES
    ):
        super().__init__(spark, folder)
        self.grace = grace

    def transform(self, messages: DataFrame) -> DataFrame:
        window_start = floor_time(F.col("transaction_date"), TEN_MINUTES)
        is_late = F.col("arrived_at") > shift_time(
            window_start, TEN_MINUTES + self.grace
        )
        return accepted_events(messages).select(
            window_start.alias("window_start"),
            (~is_late).cast("bigint").alias("on_time_count"),
            F.when(~is_late, F.col("amount")).alias("on_time_amount"),
            is_late.cast("bigint").alias("late_count"),
            F.when(is_late, F.col("amount")).alias("late_amount"),
            F.when(is_late, F.struct(*LATE_EVENTS.columns)).alias("late_event"),
        )

    def apply(self, load: Load, batch: DataFrame) -> None:
        with cached(batch):
            late_events = batch.where(F.col("late_event").isNotNull()).select(
                "late_event.*"
            )
            load.append(LATE_EVENTS, late_events)
            load.compact(LATE_EVENTS)
            super().apply(load, batch)
