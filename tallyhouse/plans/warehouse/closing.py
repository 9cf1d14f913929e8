"""End-of-day processing: merge the change feeds for master data and closing balances."""

from __future__ import annotations

from collections.abc import Mapping
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.operators.joins import (
    broadcast_if_small,
    lookup_join_batch,
    filter_by_batch_keys,
)
from tallyhouse.operators.merging import find_rows_to_replace, write_changes
from tallyhouse.operators.ordering import last_per_key
from tallyhouse.operators.stacking import union_by_name
from tallyhouse.plans.warehouse import feeds, schema, setup
from tallyhouse.plans.warehouse.star import with_month_key
from tallyhouse.session import materialize, run_concurrently
from tallyhouse.sources.store import Load, Snapshot, TableStore
from tallyhouse.sources.tables import Table

CHANGE_LOG = Table(
    "change_log",
    """table_name string, change_id bigint, changed_at timestamp, row_id bigint,
       action string COMMENT 'inserted, updated, superseded or refused',
       reason string, refused_row string COMMENT 'A refused change as it came, in JSON',
       closed_on date""",
    "What became of every change; the refused ones are its quarantine",
    partition_by="closed_on",
)

# Stages run in foreign key dependency order; tables within a stage are merged concurrently.
_MERGE_STAGES = (
    (schema.BRANCHES, schema.CUSTOMERS),
    (schema.ACCOUNTS,),
    (schema.BALANCES,),
)


def close_day(
    warehouse: TableStore, changes: Mapping[Table, DataFrame], day: date
) -> None:
    """Add ``day`` to the date dimension and merge each table's ``changes`` in one atomic load.

    For each id, the latest change that passes `feeds.validate_changes` is upserted, unless a newer
    one was already applied. Accounts must reference an existing customer, and balances an existing
    account and a date up to ``day``; null references are allowed. Only files containing updated
    rows are rewritten, and rerunning a day applies only changes that are not yet logged.
    """
    with warehouse.load() as load:
        setup.add_days(load, day, years=0)

        def merge(table: Table) -> DataFrame | None:
            logged = load.read(CHANGE_LOG, [day]).where(
                F.col("table_name") == table.name
            )
            pending = changes[table].join(logged, "change_id", "left_anti")
            pending = (
                materialize(pending, "changes")
                if CHANGE_LOG in load
                else changes[table]
            )
            return None if pending.isEmpty() else _merge_feed(load, table, pending, day)

        results = [
            log
            for stage in _MERGE_STAGES
            for log in run_concurrently(load.spark, merge, stage)
        ]
        if logs := [log for log in results if log is not None]:
            load.append(
                CHANGE_LOG, union_by_name(logs).withColumn("closed_on", F.lit(day))
            )


def get_change_outcomes(snapshot: Snapshot, day: date) -> DataFrame:
    """Return the outcome of each change received for ``day``."""
    log = snapshot.read(CHANGE_LOG, [day])
    return log.select("table_name", "change_id", "row_id", "action", "reason")


def _merge_feed(load: Load, table: Table, changes: DataFrame, day: date) -> DataFrame:
    """Merge a change feed into ``table`` and return its change log entries."""
    key = table.columns[0]
    target = schema.with_storage_layout(table)
    validated = feeds.validate_changes(
        _resolve_foreign_keys(load, table, changes, day), load.read(target), table
    )
    upserts = materialize(
        _get_latest_changes(load, table, validated.where("reason IS NULL")), "winners"
    )
    rows_to_replace = find_rows_to_replace(load, target, upserts, key)
    write_changes(load, target, upserts, rows_to_replace, key)

    applied_actions = upserts.join(
        rows_to_replace.select(key, "file"), key, "left"
    ).select(
        "change_id",
        F.nvl2("file", F.lit("updated"), F.lit("inserted")).alias("applied"),
    )
    return validated.join(applied_actions, "change_id", "left").select(
        F.lit(table.name).alias("table_name"),
        *feeds.VERSION_COLUMNS,
        F.col(key).alias("row_id"),
        F.nvl2("reason", F.lit("refused"), F.nvl("applied", F.lit("superseded"))).alias(
            "action"
        ),
        "reason",
        F.nvl2("reason", F.to_json(F.struct(*changes.columns)), F.lit(None)).alias(
            "refused_row"
        ),
    )


def _get_latest_changes(
    load: Load, table: Table, valid_changes: DataFrame
) -> DataFrame:
    """Return the latest change per id, if it is newer than all previously applied changes."""
    key = table.columns[0]
    version = F.struct(*feeds.VERSION_COLUMNS)
    logged = load.read(CHANGE_LOG).where(F.col("table_name") == table.name)
    logged = logged.where("reason IS NULL").withColumnRenamed("row_id", key)
    applied = filter_by_batch_keys(
        logged, valid_changes, [key], row_id="change_id"
    ).groupBy(key)
    return (
        last_per_key(valid_changes, [key], feeds.VERSION_COLUMNS)
        .join(applied.agg(F.max(version).alias("applied")), key, "left")
        .where(F.col("applied").isNull() | (version > F.col("applied")))
        .drop("applied")
    )


def _resolve_foreign_keys(
    load: Load, table: Table, changes: DataFrame, day: date
) -> DataFrame:
    """Derive any missing target columns and set ``reason`` for unmatched foreign keys."""
    if table is schema.ACCOUNTS:
        return _flag_unknown_keys(load, changes, schema.CUSTOMERS, "unknown_customer")
    if table is not schema.BALANCES:
        return changes
    dates = load.read(schema.DATES).where(F.col("full_date") <= day)
    date_lookup = dates.select(F.col("full_date").alias("balance_date"), "date_id")
    is_unknown_date = F.col("balance_date").isNotNull() & F.col("date_id").isNull()
    resolved = (
        _flag_unknown_keys(load, changes, schema.ACCOUNTS, "unknown_account")
        .join(broadcast_if_small(date_lookup), "balance_date", "left")
        .withColumn(
            "reason", F.coalesce("reason", F.when(is_unknown_date, "unknown_date"))
        )
    )
    return with_month_key(resolved, "date_id", dates)


def _flag_unknown_keys(
    load: Load, changes: DataFrame, dimension: Table, reason: str
) -> DataFrame:
    key = dimension.columns[0]
    dimension_keys = load.read(dimension).select(key, F.lit(True).alias("is_known"))
    is_unknown = F.col(key).isNotNull() & F.col("is_known").isNull()
    joined = lookup_join_batch(changes, dimension_keys, key, row_id="change_id")
    return joined.select(*changes.columns, F.when(is_unknown, reason).alias("reason"))
