"""Load completed streaming events into the warehouse's transaction fact table."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.functions.text import map_value
from tallyhouse.functions.times import to_utc_ntz
from tallyhouse.operators.joins import broadcast_if_small, lookup_join_batch
from tallyhouse.operators.ordering import with_row_number
from tallyhouse.plans.warehouse import live_ids
from tallyhouse.plans.warehouse.star import Star, with_month_key
from tallyhouse.plans.warehouse.summary import add_to_summary
from tallyhouse.plans.warehouse.upsert import FACTS
from tallyhouse.session import cached
from tallyhouse.sources.store import Load
from tallyhouse.streaming.consumers import StoreConsumer
from tallyhouse.streaming.events import (
    REJECTED_MESSAGES,
    decode,
    event_date,
    quarantine_columns,
)
from tallyhouse.streaming.hours import event_hour, hourly_table
from tallyhouse.streaming.redeliveries import (
    find_delivered_digests,
    deduplicate_events,
    payload_digest,
)

# The warehouse's type code for each event type.
TYPE_CODES = {
    "deposit": "CSHIN",
    "withdrawal": "CSHOUT",
    "transfer": "WIRE",
    "payment": "CARD",
}


class FactLoad(StoreConsumer):
    """Appends one fact row per distinct completed event to the warehouse in ``folder``.

    Unmatched dimension keys are left null. Malformed messages and zero amounts, which the fact
    table does not allow, are quarantined. IDs are allocated from the `live_ids` range.
    """

    table = hourly_table(
        "posted_events",
        "payload_digest binary, transaction_date timestamp",
        "The live events that have become facts",
    )

    def __init__(
        self, spark: SparkSession, folder: str, codes: Mapping[str, str] = TYPE_CODES
    ):
        super().__init__(spark, folder)
        self.codes = codes

    def transform(self, messages: DataFrame) -> DataFrame:
        is_completed = F.col("transaction_status") == "completed"
        zero_amount_reason = F.when(F.col("amount") == 0, "zero_amount")
        return (
            decode(messages)
            .where(is_completed | F.col("reason").isNotNull())
            .withColumn("reason", F.coalesce("reason", zero_amount_reason))
            .select(
                *quarantine_columns(),
                payload_digest(),
                "transaction_date",
                event_date(),
                event_hour(),
                F.col("account_id").alias("account_number"),
                F.col("branch").alias("branch_name"),
                map_value(F.col("transaction_type"), self.codes).alias("type_code"),
                "amount",
                F.col("account_balance").alias("balance_after"),
                F.col("transaction_id").alias("reference_number"),
                to_utc_ntz(F.col("transaction_date")).alias("processed_at"),
            )
        )

    def apply(self, load: Load, batch: DataFrame) -> None:
        with cached(batch):
            load.append(REJECTED_MESSAGES, batch.where(F.col("reason").isNotNull()))
            events = batch.where(F.col("reason").isNull())
            seen_digests = find_delivered_digests(events, load, self.table)
            with cached(
                deduplicate_events(
                    _lookup_dimension_keys(events, Star.of(load)), seen_digests
                )
            ) as new_facts:
                last_id = live_ids.reserve_ids(load, new_facts.count())
                order_by = ["processed_at", "payload_digest"]
                load.append(
                    FACTS,
                    with_row_number(
                        new_facts, "transaction_id", order_by, after=last_id
                    ),
                )
                load.append(
                    self.table, self.table.gather(new_facts.select(*self.table.columns))
                )
                add_to_summary(load, new_facts)
        for table in (FACTS, self.table, REJECTED_MESSAGES):
            load.compact(table)

    def result(self) -> DataFrame:
        """Return the fact rows loaded by this job."""
        snapshot = self.store.snapshot()
        return Star.of(snapshot).transactions.where(live_ids.is_live_id(snapshot))


def _lookup_dimension_keys(events: DataFrame, star: Star) -> DataFrame:
    """Populate every fact column except the ID. Duplicate branch names use the lowest branch ID."""
    accounts = star.accounts.select("account_number", "account_id")
    dates = star.dates.select("full_date", "date_id").toDF(
        "event_date", "transaction_date_id"
    )
    types = star.types.select("type_code", "transaction_type_id")
    branches = star.branches.groupBy("branch_name").agg(
        F.min("branch_id").alias("branch_id")
    )
    joined = (
        lookup_join_batch(events, accounts, "account_number", row_id="message_id")
        .join(broadcast_if_small(dates), "event_date", "left")
        .join(broadcast_if_small(types), "type_code", "left")
        .join(broadcast_if_small(branches), "branch_name", "left")
        .withColumns(
            {"teller_id": F.lit(None).cast("bigint"), "is_suspicious": F.lit(False)}
        )
    )
    facts = with_month_key(joined, "transaction_date_id", star.dates)
    return facts.select(*FACTS.columns[1:], *FactLoad.table.columns)
