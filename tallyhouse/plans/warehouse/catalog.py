"""Expose warehouse tables and views to Spark SQL as session-scoped temporary views."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.functions.times import to_utc_ntz
from tallyhouse.operators.stacking import union_by_name
from tallyhouse.plans.quality.rules import QUALITY_CHECKS
from tallyhouse.plans.warehouse import schema, views
from tallyhouse.plans.warehouse.star import Star
from tallyhouse.plans.warehouse.summary import MONTHLY_SUMMARY
from tallyhouse.sources.store import TableStore

_TABLES = (*schema.STAR_TABLES, MONTHLY_SUMMARY)


def register_catalog(spark: SparkSession, root: str) -> dict[str, str]:
    """Register all tables and views of the warehouse at ``root`` and return their kinds by name.

    No data is copied. The temporary views are pinned to the snapshot that was current at
    registration; call this again to refresh them to the latest one.
    """
    star = Star.of(TableStore(spark, root).snapshot())
    for table in _TABLES:
        star.table(table).select(*table.columns).createOrReplaceTempView(table.name)
    last_run = to_utc_ntz(F.col("last_run")).alias("last_run")
    star.table(QUALITY_CHECKS).select(
        "check_id", "check_name", "check_query", "severity", last_run, "last_result"
    ).createOrReplaceTempView(QUALITY_CHECKS.name)
    for name in views.VIEWS:
        views.register_view(star, name)
    table_names = [table.name for table in (*_TABLES, QUALITY_CHECKS)]
    return dict.fromkeys(table_names, "table") | dict.fromkeys(views.VIEWS, "view")


def describe_columns(spark: SparkSession, kinds: dict[str, str]) -> DataFrame:
    """Return the position, data type, row count and non-null count of each object's columns."""
    return union_by_name(
        _describe_object(spark.table(name), name, kind) for name, kind in kinds.items()
    )


def _describe_object(df: DataFrame, name: str, kind: str) -> DataFrame:
    column_stats = [
        F.struct(
            F.lit(name).alias("object_name"),
            F.lit(column).alias("column_name"),
            F.lit(kind).alias("object_kind"),
            F.lit(position).alias("column_no"),
            F.lit(data_type).alias("data_type"),
            F.count("*").alias("row_count"),
            F.count(column).alias("filled_count"),
        )
        for position, (column, data_type) in enumerate(df.dtypes, start=1)
    ]
    return df.agg(F.array(*column_stats).alias("columns")).select(F.inline("columns"))
