"""Initialize a warehouse from source tables and extend its date dimension."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.operators.ordering import get_max_id
from tallyhouse.operators.stacking import count_rows_per_table, union_by_name
from tallyhouse.plans.quality import constraints, rules
from tallyhouse.plans.warehouse import catalog, schema, seeds
from tallyhouse.plans.warehouse.star import Star, with_month_key
from tallyhouse.plans.warehouse.summary import (
    MONTHLY_SUMMARY,
    add_to_summary,
    refresh_summary,
)
from tallyhouse.session import run_concurrently
from tallyhouse.sources.store import Load, TableStore, open_store
from tallyhouse.sources.tables import Table


def set_up(warehouse: TableStore, source: Star, as_of: date) -> None:
    """Publish any missing tables, seed rows, monthly summary and data quality rules.

    Source tables are first validated against not-null and unique constraints. Existing tables
    are not overwritten, so the setup is idempotent.
    """
    with warehouse.load() as load:
        missing_tables = [table for table in schema.STAR_TABLES if table not in load]
        constraints.enforce_keys(
            {table: source.table(table) for table in missing_tables}
        )
        copy_tables(load, source, missing_tables)

        star = Star.of(load)
        max_date_id = _max_key(star, schema.DATES)
        max_type_id = _max_key(star, schema.TYPES)
        _append_if_not_empty(
            load, schema.DATES, seeds.build_missing_days(star.dates, as_of, max_date_id)
        )
        _append_if_not_empty(
            load, schema.TYPES, seeds.build_missing_types(star.types, max_type_id)
        )

        if MONTHLY_SUMMARY not in load:
            refresh_summary(load, star)
        if rules.QUALITY_CHECKS not in load:
            rules.add_rules(load, rules.STANDARD_RULES)


def open_warehouse(
    spark: SparkSession,
    data_dir: str,
    root: str | None,
    required_tables: Sequence[Table],
) -> TableStore:
    """Open the warehouse at ``root``, or a new one, and copy in any missing ``required_tables``."""
    warehouse = open_store(spark, root, "warehouse")
    with warehouse.load() as load:
        copy_tables(load, Star.open(spark, data_dir), required_tables)
    return warehouse


def copy_tables(load: Load, source: Star, tables: Sequence[Table]) -> None:
    """Copy ``tables`` from ``source`` with their rows unchanged, skipping existing tables."""
    dates = load.read(schema.DATES) if schema.DATES in load else source.dates

    def copy_table(table: Table) -> None:
        df = source.table(table).select(*table.columns)
        if table in schema.DATE_KEYS:
            df = schema.with_storage_layout(table).gather(
                with_month_key(df, schema.DATE_KEYS[table], dates)
            )
        load.replace(schema.with_storage_layout(table), df)

    run_concurrently(
        load.spark, copy_table, [table for table in tables if table not in load]
    )


def extend_calendar(warehouse: TableStore, as_of: date) -> None:
    """Append missing dates for the five years ending on ``as_of``; existing rows are unchanged."""
    with warehouse.load() as load:
        add_days(load, as_of, after_id=get_max_id(load.read(schema.DATES), "date_id"))


def add_days(
    load: Load,
    as_of: date,
    years: int = seeds.CALENDAR_YEARS,
    after_id: int | None = None,
) -> None:
    """Append missing dates for the ``years`` years ending on ``as_of``.

    New dates get unused keys by default. With an explicit ``after_id``, existing facts may already
    reference the new keys. Those facts then resolve to a date and are added to the summary.
    """
    after_id = _max_key(Star.of(load), schema.DATES) if after_id is None else after_id
    missing_days = seeds.build_missing_days(
        load.read(schema.DATES), as_of, after_id, years
    )
    if not missing_days.isEmpty():
        load.append(schema.DATES, missing_days)
        undated_facts = load.read(
            schema.with_storage_layout(schema.TRANSACTIONS), [schema.UNDATED_MONTH]
        )
        add_to_summary(
            load, undated_facts.where(F.col("transaction_date_id") > after_id)
        )


def register_objects(warehouse: TableStore) -> DataFrame:
    """Register every table and view for Spark SQL and return their row counts."""
    spark = warehouse.spark
    object_kinds = catalog.register_catalog(spark, warehouse.root)
    objects = {(name, kind): spark.table(name) for name, kind in object_kinds.items()}
    return count_rows_per_table(objects, "object_name", "object_kind")


def _max_key(star: Star, dimension: Table) -> int:
    """Return the maximum of a dimension's primary key and the foreign keys that reference it.

    Foreign keys are included so that new seed rows cannot accidentally match orphaned facts.
    """
    key_columns = [(dimension, dimension.columns[0])]
    key_columns += [
        (fk.table, fk.column) for fk in schema.FOREIGN_KEYS if fk.dimension is dimension
    ]
    keys = union_by_name(
        star.table(table).select(F.col(column).alias("key"))
        for table, column in key_columns
    )
    return get_max_id(keys, "key")


def _append_if_not_empty(load: Load, table: Table, df: DataFrame) -> None:
    if not df.isEmpty():
        load.append(table, df)
