"""Event deduplication for a transport with at-least-once delivery."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.operators.joins import filter_by_batch_keys
from tallyhouse.session import cached
from tallyhouse.sources.store import Load, Snapshot
from tallyhouse.sources.tables import Table
from tallyhouse.streaming.consumers import StoreConsumer
from tallyhouse.streaming.events import EVENT_FIELDS, accepted_events, event_ddl
from tallyhouse.streaming.hours import event_hour, hourly_table, read_time_range


class DeduplicatedEvents(StoreConsumer):
    """Deduplicates events by payload rather than by ID, since distinct events can share an ID."""

    table = hourly_table("unique_events", f"{event_ddl()}, payload_digest binary")

    def transform(self, messages: DataFrame) -> DataFrame:
        return accepted_events(messages).select(
            *EVENT_FIELDS, payload_digest(), event_hour()
        )

    def apply(self, load: Load, batch: DataFrame) -> None:
        with cached(batch):
            delivered_digests = find_delivered_digests(batch, load, self.table)
            load.append(
                self.table,
                self.table.gather(deduplicate_events(batch, delivered_digests)),
            )
        load.compact(self.table)

    def result(self) -> DataFrame:
        return super().result().select(*EVENT_FIELDS)


def payload_digest() -> Column:
    """Return the SHA-256 digest of the full payload, used as the deduplication key."""
    return F.unhex(F.sha2("payload", 256)).alias("payload_digest")


def find_delivered_digests(
    events: DataFrame, snapshot: Snapshot, table: Table
) -> DataFrame:
    """Return the payload digests in the cached ``events`` that already exist in ``table``.

    A redelivery keeps its original event time however late it arrives, so only the batch's time
    ranges are scanned. Deduplication state lives in the table itself, not on the executors.
    """
    candidates = read_time_range(snapshot, table, events)
    return filter_by_batch_keys(
        candidates.select("payload_digest"), events, ["payload_digest"]
    )


def deduplicate_events(events: DataFrame, delivered_digests: DataFrame) -> DataFrame:
    """Return one row per payload whose digest is not in ``delivered_digests``.

    Duplicates are combined map-side, before the shuffle.
    """
    return events.dropDuplicates(["payload_digest"]).join(
        delivered_digests, "payload_digest", "left_anti"
    )
