"""Row-level consumers that write parsed events, enriched events, JSON or rejected messages."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.sources.tables import Table
from tallyhouse.streaming import events
from tallyhouse.streaming.consumers import FileConsumer, QuarantiningConsumer


class ParsedEvents(QuarantiningConsumer):
    """Stores every event with its sixteen typed fields."""

    table = Table(
        "events", f"message_id bigint, arrived_at timestamp, {events.event_ddl()}"
    )

    def transform(self, messages: DataFrame) -> DataFrame:
        return events.decode(messages)


class RejectedMessages(FileConsumer):
    """Stores only the invalid messages, each with its rejection reason."""

    table = events.REJECTED_MESSAGES

    def transform(self, messages: DataFrame) -> DataFrame:
        return events.decode(messages).where(F.col("reason").isNotNull())


class EnrichedEvents(FileConsumer):
    """Stores each event's standardized description, merchant and country."""

    table = Table(
        "enriched_events",
        """message_id bigint, transaction_id string, description string, merchant_id string,
           location_city string, location_country string""",
    )

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        cities: Mapping[str, str] = events.CITY_COUNTRIES,
    ):
        super().__init__(spark, folder)
        self.cities = cities

    def transform(self, messages: DataFrame) -> DataFrame:
        return events.enrich(events.accepted_events(messages), self.cities)


class EventJsonExport(FileConsumer):
    """Appends every event to JSON Lines files using the sixteen-field producer schema."""

    table = Table("event_lines", "value string", format="text")

    def transform(self, messages: DataFrame) -> DataFrame:
        return events.accepted_events(messages).select(
            events.event_json().alias("value")
        )

    def result(self) -> DataFrame:
        """Parse the exported lines, keeping the timestamp as a string and adding a key count."""
        lines = super().result()
        return lines.select(
            F.from_json("value", events.event_ddl(transaction_date="string")).alias(
                "event"
            ),
            F.size(F.json_object_keys("value")).alias("key_count"),
        ).select("event.*", "key_count")
