"""Nightly upsert of staged transactions and corrections into the transaction fact table."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.operators.joins import filter_by_batch_keys, unseen
from tallyhouse.operators.merging import find_rows_to_replace, write_changes
from tallyhouse.operators.ordering import last_per_key
from tallyhouse.plans.warehouse import live_ids, schema, staging
from tallyhouse.plans.warehouse.star import Star, with_month_key
from tallyhouse.plans.warehouse.summary import add_to_summary
from tallyhouse.session import cached, run_concurrently
from tallyhouse.sources.store import Load, Snapshot, TableStore
from tallyhouse.sources.tables import Table

FACTS = schema.with_storage_layout(schema.TRANSACTIONS)

APPLIED_CHANGES = Table(
    "applied_changes",
    """transaction_id bigint, staged_at timestamp, stage_id bigint,
       old_month int COMMENT 'Where the replaced fact was stored; null for an insert',
       new_month int""",
    "Every staged row that was written to the facts",
)

_VERSION = ("staged_at", "stage_id")


def merge_staged(
    warehouse: TableStore, staged: DataFrame, strict: bool = False
) -> None:
    """Upsert valid staged rows into the fact table and quarantine invalid ones.

    The latest valid row per transaction is applied unless a newer version was already applied, so
    batches can be merged individually, combined, replayed or out of order. The fact, quarantine
    and monthly summary tables are published atomically. New rows are appended, and only files
    containing an updated row are rewritten. Rows that use the ID of a live fact are rejected.
    """
    with warehouse.load() as load:
        star = Star.of(load)
        with cached(
            staging.validate(staged, star, live_ids.is_live_id(load))
        ) as validated:
            if strict:
                staging.require_valid(validated)
            rejected = staging.rejected_rows(validated)
            quarantined = load.read(staging.REJECTED_STAGED)
            load.append(
                staging.REJECTED_STAGED, unseen(rejected, quarantined, ["stage_id"])
            )

            valid_rows = validated.where("is_valid").select(*staging.STAGED.columns)
            latest_versions = _get_latest_versions(valid_rows, load)
            with cached(
                with_month_key(latest_versions, "transaction_date_id", star.dates)
            ) as changes:
                _upsert_changes(load, changes)


def facts_with_actions(snapshot: Snapshot) -> DataFrame:
    """Return the transaction facts with their merge ``action``: inserted, updated or kept."""
    action = F.when(F.bool_or(F.col("old_month").isNull()), "inserted").otherwise(
        "updated"
    )
    actions = (
        snapshot.read(APPLIED_CHANGES)
        .groupBy("transaction_id")
        .agg(action.alias("action"))
    )
    facts = Star.of(snapshot).transactions
    return facts.join(actions, "transaction_id", "left").fillna({"action": "kept"})


def _get_latest_versions(valid_rows: DataFrame, load: Load) -> DataFrame:
    """Return the latest valid row per transaction, if it is newer than every applied version."""
    applied_versions = (
        filter_by_batch_keys(load.read(APPLIED_CHANGES), valid_rows, ["transaction_id"])
        .groupBy("transaction_id")
        .agg(F.max(F.struct(*_VERSION)).alias("applied"))
    )
    return (
        last_per_key(valid_rows, ["transaction_id"], _VERSION)
        .join(applied_versions, "transaction_id", "left")
        .where(F.col("applied").isNull() | (F.struct(*_VERSION) > F.col("applied")))
        .drop("applied")
    )


def _upsert_changes(load: Load, changes: DataFrame) -> None:
    """Upsert ``changes`` into the facts, append them to the change log and update the summary."""
    replaced_rows = find_rows_to_replace(load, FACTS, changes, "transaction_id")
    old_months = replaced_rows.select(
        "transaction_id", F.col("month_key").alias("old_month")
    )
    new_versions = changes.withColumnRenamed("month_key", "new_month")
    writes = [
        partial(write_changes, load, FACTS, changes, replaced_rows, "transaction_id"),
        partial(
            load.append,
            APPLIED_CHANGES,
            new_versions.join(old_months, "transaction_id", "left"),
        ),
        partial(add_to_summary, load, changes, replaced_rows),
    ]
    run_concurrently(load.spark, lambda write: write(), writes)
