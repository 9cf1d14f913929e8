"""Warehouse jobs. Each reads the tables in ``data_dir`` and returns a result DataFrame.

``target`` is the warehouse to write to. If omitted, the job writes to a new working directory.
"""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.config import get_config_section
from tallyhouse.plans.quality.rules import QUALITY_CHECKS
from tallyhouse.plans.warehouse import (
    backfill,
    catalog,
    closing,
    export,
    feeds,
    history,
    nightly,
    schema,
    setup,
    staging,
    upsert,
    views,
)
from tallyhouse.plans.warehouse.star import DEFAULT_AS_OF, Period, Star
from tallyhouse.plans.warehouse.summary import MONTHLY_SUMMARY, refresh_summary
from tallyhouse.session import work_folder
from tallyhouse.sources.documents import FolderCollection, MongoCollection
from tallyhouse.sources.store import TableStore, open_store
from tallyhouse.sources.tables import Table, read_table
from tallyhouse.sources.topics import topic_from_config

_NEXT_DAY = DEFAULT_AS_OF + timedelta(days=1)


def warehouse_setup(
    spark: SparkSession,
    data_dir: str,
    target: str | None = None,
    as_of: date = DEFAULT_AS_OF,
) -> DataFrame:
    """Create the warehouse with seed data, views, summary and rules, and list its objects."""
    warehouse = open_store(spark, target, "warehouse")
    setup.set_up(warehouse, Star.open(spark, data_dir), as_of)
    return setup.register_objects(warehouse)


def calendar_extension(
    spark: SparkSession,
    data_dir: str,
    target: str | None = None,
    as_of: date = date(2024, 12, 31),
) -> DataFrame:
    """Extend the date dimension to a new reporting date, preserving existing keys and holidays."""
    warehouse = setup.open_warehouse(spark, data_dir, target, [schema.DATES])
    setup.extend_calendar(warehouse, as_of)
    return warehouse.read(schema.DATES)


def warehouse_day_close(
    spark: SparkSession,
    data_dir: str,
    target: str | None = None,
    as_of: date = _NEXT_DAY,
) -> DataFrame:
    """Merge the master data and closing balance feeds, and return the outcome of each change.

    An empty warehouse is initialized from the tables in ``data_dir``.
    """
    warehouse = setup.open_warehouse(spark, data_dir, target, schema.STAR_TABLES)
    closing.close_day(warehouse, _read_change_feeds(spark, data_dir), as_of)
    return closing.get_change_outcomes(warehouse.snapshot(), as_of)


def warehouse_nightly_run(
    spark: SparkSession,
    data_dir: str,
    target: str | None = None,
    as_of: date = _NEXT_DAY,
) -> DataFrame:
    """Run the nightly pipeline and return fact counts by month, type and origin.

    The stages are end-of-day close, live event ingestion, staged row merge, summary refresh,
    quality checks and reports. An empty warehouse is initialized from the tables in ``data_dir``.
    """
    warehouse = setup.open_warehouse(spark, data_dir, target, schema.STAR_TABLES)
    messages = topic_from_config(spark, data_dir).stream(from_start=True)
    staged = read_table(spark, data_dir, staging.STAGED)
    nightly.run_nightly_pipeline(
        warehouse, _read_change_feeds(spark, data_dir), messages, staged, as_of
    )
    return nightly.facts_by_origin(warehouse.snapshot())


def customer_segment_history(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Write the customer segment and risk level history, and return it with totals per version."""
    star = Star.open(spark, data_dir)
    store = open_store(spark, target, "history")
    changes = read_table(spark, data_dir, feeds.FEEDS[schema.CUSTOMERS])
    with store.load() as load:
        load.replace(
            history.SEGMENT_HISTORY,
            history.build_segment_history(star.customers, changes),
        )
    return history.with_turnover(store.read(history.SEGMENT_HISTORY), star)


def warehouse_sql_catalog(
    spark: SparkSession,
    data_dir: str,
    target: str | None = None,
    as_of: date = DEFAULT_AS_OF,
) -> DataFrame:
    """Register the warehouse catalog in a new session and list every column available to SQL.

    Any objects missing from ``target`` are first created from ``data_dir``.
    """
    warehouse = open_store(spark, target, "warehouse")
    setup.set_up(warehouse, Star.open(spark, data_dir), as_of)
    session = spark.newSession()
    column_stats = catalog.describe_columns(
        session, catalog.register_catalog(session, warehouse.root)
    )
    return spark.createDataFrame(column_stats.toArrow(), column_stats.schema)


def masked_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Register and return the customer view with the sensitive identifier masked."""
    return views.register_view(Star.open(spark, data_dir), views.CUSTOMER_VIEW)


def transaction_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Register and return the denormalized view of transactions with all their dimensions."""
    return views.register_view(Star.open(spark, data_dir), views.TRANSACTION_VIEW)


def warehouse_query(spark: SparkSession, data_dir: str, sql: str) -> DataFrame:
    """Run a SQL query against the tables and views of the warehouse at ``data_dir``.

    If the warehouse is fully initialized, they stay registered for the rest of the session.
    """
    snapshot = TableStore(spark, data_dir).snapshot()
    if not all(
        table in snapshot
        for table in (*schema.STAR_TABLES, MONTHLY_SUMMARY, QUALITY_CHECKS)
    ):
        return views.run_sql(Star.open(spark, data_dir), sql)
    catalog.register_catalog(spark, data_dir)
    return spark.sql(sql)


def monthly_summary_refresh(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Rebuild the monthly summary table from all transactions."""
    warehouse = open_store(spark, target, "warehouse")
    with warehouse.load() as load:
        refresh_summary(load, Star.open(spark, data_dir))
    return warehouse.read(MONTHLY_SUMMARY)


def conform_staged_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cast staged rows to the fact table schema without dropping any rows."""
    conformed = staging.conform(read_table(spark, data_dir, staging.STAGED))
    return conformed.select("stage_id", *schema.TRANSACTIONS.columns)


def validate_staged_transactions(
    spark: SparkSession, data_dir: str, target: str | None = None, strict: bool = False
) -> DataFrame:
    """Split staged rows into valid and quarantined sets, and return per-row validation results."""
    store = open_store(spark, target, "staging")
    staged = read_table(spark, data_dir, staging.STAGED)
    staging.split_staged(staged, Star.open(spark, data_dir), store, strict)
    snapshot = store.snapshot()
    result_cols = ["stage_id", "transaction_id", "is_valid", "failed_rules"]
    valid = snapshot.read(staging.VALID_STAGED).withColumns(
        {"is_valid": F.lit(True), "failed_rules": F.lit("")}
    )
    rejected = snapshot.read(staging.REJECTED_STAGED).withColumn(
        "is_valid", F.lit(False)
    )
    return valid.select(*result_cols).unionByName(rejected.select(*result_cols))


def fact_transactions_upsert(
    spark: SparkSession, data_dir: str, target: str | None = None, strict: bool = False
) -> DataFrame:
    """Upsert staged rows into the fact table, and return each fact with its merge action.

    A warehouse without facts is initialized from those in ``data_dir``.
    """
    warehouse = setup.open_warehouse(spark, data_dir, target, schema.POSTING_TABLES)
    upsert.merge_staged(warehouse, read_table(spark, data_dir, staging.STAGED), strict)
    return upsert.facts_with_actions(warehouse.snapshot())


def monthly_summary_incremental(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Merge staged rows and return the incrementally updated monthly summary."""
    warehouse = setup.open_warehouse(spark, data_dir, target, schema.POSTING_TABLES)
    with warehouse.load() as load:
        if MONTHLY_SUMMARY not in load:
            refresh_summary(load, Star.of(load))
    upsert.merge_staged(warehouse, read_table(spark, data_dir, staging.STAGED))
    return warehouse.read(MONTHLY_SUMMARY)


def daily_snapshot_backfill(
    spark: SparkSession,
    data_dir: str,
    target: str | None = None,
    as_of: date = DEFAULT_AS_OF,
) -> DataFrame:
    """Backfill daily account balances for the month containing ``as_of``."""
    warehouse = open_store(spark, target, "warehouse")
    month = Period.month_of(as_of)
    backfill.store_daily_balances(warehouse, Star.open(spark, data_dir), month)
    return warehouse.snapshot().read(backfill.DAILY_BALANCES, month.days())


def document_collection_export(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Overwrite a collection with one nested document per transaction, and read it back.

    Documents are written to MongoDB if the ``collection`` config section is set, and otherwise to
    ``target/documents`` as JSON Lines.
    """
    if config := get_config_section(spark, "collection"):
        collection = MongoCollection(spark, config, export.DOCUMENT_DDL)
    else:
        output_dir = target or work_folder(spark, "collection")
        collection = FolderCollection(spark, output_dir, export.DOCUMENT_DDL)
    collection.replace(export.build_transaction_documents(Star.open(spark, data_dir)))
    return export.flatten_documents(collection.read())


def _read_change_feeds(spark: SparkSession, data_dir: str) -> dict[Table, DataFrame]:
    return {
        table: read_table(spark, data_dir, feed) for table, feed in feeds.FEEDS.items()
    }
