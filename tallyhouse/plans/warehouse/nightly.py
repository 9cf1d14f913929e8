"""Nightly warehouse pipeline, from master data merges to report publishing.

Each stage commits atomically and skips completed work, so an interrupted run can be resumed by
rerunning the pipeline.
"""

from __future__ import annotations

from collections.abc import Mapping
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions.measures import count_and_total, rolled_up_count_and_total
from tallyhouse.functions.numbers import zero_if_null
from tallyhouse.operators.joins import broadcast_if_small
from tallyhouse.plans.quality.rules import run_rules
from tallyhouse.plans.reports.standard import publish_reports
from tallyhouse.plans.warehouse import closing, live_ids, upsert
from tallyhouse.plans.warehouse.star import Period, Star
from tallyhouse.plans.warehouse.summary import refresh_summary
from tallyhouse.sources.store import Snapshot, TableStore
from tallyhouse.sources.tables import Table
from tallyhouse.streaming.fact_load import FactLoad


def run_nightly_pipeline(
    warehouse: TableStore,
    changes: Mapping[Table, DataFrame],
    messages: DataFrame,
    staged: DataFrame,
    day: date,
) -> None:
    """Close ``day``, ingest live events, merge staged rows, then summarize, validate and report.

    Reports are written to ``reports/<day>`` under the warehouse root. Data quality violations are
    recorded but do not fail the run.
    """
    closing.close_day(warehouse, changes, day)
    with warehouse.load() as load:
        live_ids.skip_pending_ids(load, staged)
    FactLoad(warehouse.spark, warehouse.root).run(messages)
    upsert.merge_staged(warehouse, staged)
    with warehouse.load() as load:
        refresh_summary(load, Star.of(load))
    star = Star.of(warehouse.snapshot())
    run_rules(warehouse, star)
    publish_reports(
        star, f"{warehouse.root}/reports", day, Period.years(day), Period.years(day, 2)
    )


def facts_by_origin(snapshot: Snapshot) -> DataFrame:
    """Count all, streamed, staged and orphaned facts by month and type, keeping unmatched keys."""
    star = Star.of(snapshot)
    group_cols = ["year", "month", "type_name"]
    dates = star.dates.withColumnRenamed("date_id", "transaction_date_id")
    known_accounts = star.accounts.select("account_id", F.lit(True).alias("is_known"))
    orphan_count = F.when(F.col("is_known").isNull(), F.col("transaction_count"))
    return (
        star.with_type(upsert.facts_with_actions(snapshot), "left")
        .join(broadcast_if_small(dates), "transaction_date_id", "left")
        .groupBy(*group_cols, "account_id")
        .agg(
            *count_and_total(),
            F.count_if(live_ids.is_live_id(snapshot)).alias("streamed"),
            F.count_if(F.col("action") != "kept").alias("staged"),
        )
        .join(known_accounts, "account_id", "left")
        .groupBy(*group_cols)
        .agg(
            *rolled_up_count_and_total(),
            F.sum("streamed").alias("streamed_count"),
            F.sum("staged").alias("staged_count"),
            zero_if_null(F.sum(orphan_count)).alias("orphan_count"),
        )
    )
