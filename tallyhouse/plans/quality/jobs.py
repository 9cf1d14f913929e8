"""Data quality jobs. Each reads the tables in ``data_dir`` and returns its findings."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.operators.stacking import union_by_name
from tallyhouse.plans.mart.inputs import SOURCE_CUSTOMERS, read_source_documents
from tallyhouse.plans.quality import constraints, histories, profile, rules
from tallyhouse.plans.warehouse import schema
from tallyhouse.plans.warehouse.staging import STAGED
from tallyhouse.plans.warehouse.star import Star
from tallyhouse.sources.store import open_store
from tallyhouse.sources.tables import read_table


def quality_check_run(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Run the quality rules stored in ``target`` and record each outcome there."""
    warehouse = open_store(spark, target, "warehouse")
    rules.run_rules(warehouse, Star.open(spark, data_dir))
    return warehouse.read(rules.QUALITY_CHECKS).select(
        "check_id", "check_name", "severity", "violation_count", "last_result"
    )


def quality_failing_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the rows that violate the standard quality rules, for remediation."""
    return rules.find_failing_rows(Star.open(spark, data_dir))


def value_constraint_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Audit every star schema table for missing required values, over-long text and zero amounts."""
    star = Star.open(spark, data_dir)
    return union_by_name(
        constraints.audit_values(table, star.table(table))
        for table in schema.STAR_TABLES
    )


def duplicate_key_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count duplicates in the star schema's primary and natural keys, and in its source ids."""
    star = Star.open(spark, data_dir)
    keys = [
        (table, star.table(table), key)
        for table in schema.STAR_TABLES
        for key in table.unique
    ]
    keys += [
        (STAGED, read_table(spark, data_dir, STAGED), ["transaction_id"]),
        (
            SOURCE_CUSTOMERS,
            read_table(spark, data_dir, SOURCE_CUSTOMERS),
            ["customer_id"],
        ),
    ]
    return union_by_name(
        constraints.audit_key(table, df, key) for table, df, key in keys
    )


def foreign_key_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count nulls and orphans in every foreign key of the star schema and the staging table."""
    star = Star.open(spark, data_dir)
    staged = read_table(spark, data_dir, STAGED)
    keys = [(key, star.table(key.table)) for key in schema.FOREIGN_KEYS]
    keys += [(key._replace(table=STAGED), staged) for key in schema.TRANSACTION_KEYS]
    return union_by_name(
        constraints.audit_foreign_key(key, df, star.table(key.dimension))
        for key, df in keys
    )


def document_field_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile transaction document fields: types, frequency, and first and last seen times."""
    return profile.profile_fields(read_source_documents(spark, data_dir))


def snapshot_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find ranges of snapshot dates that are missing from an account's balance history."""
    return histories.find_snapshot_gaps(Star.open(spark, data_dir))


def balance_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find balance changes that do not reconcile with the account's transactions."""
    return histories.reconcile_balances(Star.open(spark, data_dir))


def negative_balance_spells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the duration and lowest balance of each negative balance period."""
    return histories.find_negative_balance_periods(Star.open(spark, data_dir))


def duplicate_postings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find transactions that were posted more than once under different ids."""
    return histories.find_duplicate_postings(Star.open(spark, data_dir))
