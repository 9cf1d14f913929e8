"""Database-style constraint checks: required values, lengths, unique keys and foreign keys."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions.numbers import zero_if_null
from tallyhouse.operators.stacking import union_by_name
from tallyhouse.plans.warehouse.schema import TRANSACTIONS, ForeignKey
from tallyhouse.sources.tables import Table


class ConstraintError(ValueError):
    """Raised when rows violate a constraint of their target table."""


class _ValueRule(NamedTuple):
    column: str
    name: str
    broken: Column


def audit_values(table: Table, df: DataFrame) -> DataFrame:
    """Return one row per value rule of a table with its violation count, using a single scan."""
    rules = _required_rules(table) + [
        _ValueRule(column, f"at most {limit} characters", F.length(column) > limit)
        for column, limit in table.max_lengths.items()
    ]
    if table is TRANSACTIONS:
        rules.append(_ValueRule("amount", "not zero", F.col("amount") == 0))
    return _count_violations(table, df, rules)


def audit_key(table: Table, df: DataFrame, key: Sequence[str]) -> DataFrame:
    """Return one row of duplicate counts for ``key``. Rows with a null in the key are skipped."""
    occurrences = F.col("copies")
    return (
        df.dropna(subset=list(key))
        .groupBy(*key)
        .agg(F.count("*").alias("copies"))
        .agg(
            F.lit(table.name).alias("table_name"),
            F.lit(",".join(key)).alias("key_columns"),
            zero_if_null(F.sum(occurrences)).alias("checked_rows"),
            F.count_if(occurrences > 1).alias("duplicate_keys"),
            zero_if_null(F.sum(occurrences - 1)).alias("surplus_rows"),
        )
    )


def audit_foreign_key(
    key: ForeignKey, df: DataFrame, dimension: DataFrame
) -> DataFrame:
    """Return one row counting a foreign key's nulls (allowed) and orphans (violations).

    Rows are pre-aggregated by key value, so only distinct values are joined to the dimension.
    """
    key_counts = df.groupBy(F.col(key.column).alias("value")).agg(
        F.count("*").alias("uses")
    )
    dimension_keys = dimension.select(F.col(key.dimension.columns[0]).alias("known"))
    is_orphan = F.col("value").isNotNull() & F.col("known").isNull()
    return key_counts.join(
        dimension_keys, F.col("value") == F.col("known"), "left"
    ).agg(
        F.lit(key.table.name).alias("table_name"),
        F.lit(key.column).alias("column_name"),
        zero_if_null(F.sum("uses")).alias("row_count"),
        zero_if_null(F.sum(F.when(F.col("value").isNull(), F.col("uses")))).alias(
            "null_rows"
        ),
        zero_if_null(F.sum(F.when(is_orphan, F.col("uses")))).alias("orphan_rows"),
        F.count_if(is_orphan).alias("orphan_keys"),
        (F.count_if(is_orphan) == 0).alias("passed"),
    )


def enforce_keys(tables: Mapping[Table, DataFrame]) -> None:
    """Raise `ConstraintError` listing all not-null and unique key violations, if there are any."""
    findings = []
    for table, df in tables.items():
        findings.append(
            _count_violations(table, df, _required_rules(table))
            .where(~F.col("passed"))
            .select(
                F.format_string("%s.%s has nulls", "table_name", "column_name").alias(
                    "text"
                )
            )
        )
        findings += [
            audit_key(table, df, key)
            .where(F.col("duplicate_keys") > 0)
            .select(
                F.format_string("%s repeats (%s)", "table_name", "key_columns").alias(
                    "text"
                )
            )
            for key in table.unique
        ]
    errors = (
        sorted(row.text for row in union_by_name(findings).collect())
        if findings
        else []
    )
    if errors:
        raise ConstraintError("; ".join(errors))


def _required_rules(table: Table) -> list[_ValueRule]:
    return [
        _ValueRule(column, "required", F.col(column).isNull())
        for column in table.required
    ]


def _count_violations(
    table: Table, df: DataFrame, rules: Sequence[_ValueRule]
) -> DataFrame:
    counts = [
        F.struct(
            F.lit(rule.column).alias("column_name"),
            F.lit(rule.name).alias("rule"),
            F.count_if(rule.broken).alias("violation_count"),
        )
        for rule in rules
    ]
    return (
        df.agg(F.array(*counts).alias("counts"))
        .select(F.lit(table.name).alias("table_name"), F.inline("counts"))
        .withColumn("passed", F.col("violation_count") == 0)
    )
