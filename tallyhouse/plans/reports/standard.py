"""Generate and publish the twelve standard reports for a reporting date."""

from __future__ import annotations

from datetime import date
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tallyhouse.functions.measures import count_and_total
from tallyhouse.operators.joins import broadcast_if_small
from tallyhouse.operators.stacking import count_rows_per_table
from tallyhouse.plans.reports import accounts, branches, customers, risk, volumes
from tallyhouse.plans.warehouse.star import Period, Star
from tallyhouse.session import materialize, run_concurrently
from tallyhouse.sources import exports

_BRANCH_AND_TYPE = ("branch_id", "transaction_type_id")


class _PreaggregatedStar(Star):
    """A star schema with facts pre-aggregated by day and by account for reuse across reports.

    Results are only valid for the ``as_of`` date and within the ``period`` it was built with.
    """

    def __init__(self, star: Star, as_of: date, period: Period):
        super().__init__(star.spark, star.table)
        dates = star.dates.select(
            F.col("date_id").alias("transaction_date_id"), "full_date"
        )
        facts = star.transactions.join(
            broadcast_if_small(dates), "transaction_date_id", "left"
        )
        by_day = star.dated_transactions(period).groupBy(
            "date_id", "full_date", "year", "quarter", "month", *_BRANCH_AND_TYPE
        )
        by_account = facts.groupBy("account_id", *_BRANCH_AND_TYPE)
        aggregates = [
            by_day.agg(*count_and_total()),
            by_account.agg(*count_and_total(), F.max("full_date").alias("full_date")),
            star.balances_on(as_of),
        ]
        self._by_day, self._by_account, self._balances = run_concurrently(
            star.spark, lambda df: materialize(df, "report-input"), aggregates
        )

    def activity_by_day(self, period: Period) -> DataFrame:
        return self._by_day.where(period.holds(F.col("full_date")))

    def activity_by_account(self) -> DataFrame:
        return self._by_account

    def active_days(self) -> DataFrame:
        return self._by_account

    def balances_on(self, day: date) -> DataFrame:
        return self._balances


def publish_reports(
    star: Star,
    output_dir: str,
    as_of: date,
    detail_period: Period,
    trend_period: Period,
) -> DataFrame:
    """Write each report to ``output_dir/<as_of>/<report>`` and return the written row counts.

    All reports for a date are published together and overwrite any previous output for that date.
    """
    bounds = [*detail_period, *trend_period]
    star = _PreaggregatedStar(star, as_of, Period(min(bounds), max(bounds)))
    reports = {
        "daily_volume": partial(volumes.daily_volume, star, detail_period),
        "top_customers": partial(customers.top_customers, star),
        "balance_distribution": partial(accounts.balance_distribution, star, as_of),
        "branch_performance": partial(branches.branch_performance, star, as_of),
        "suspicious_activity": partial(risk.suspicious_activity, star, as_of),
        "segment_value": partial(customers.segment_value, star, as_of),
        "monthly_trends": partial(volumes.monthly_trends, star, trend_period),
        "lifetime_value": partial(customers.lifetime_value, star, as_of),
        "dormant_accounts": partial(accounts.dormant_accounts, star, as_of),
        "account_type_monthly": partial(
            accounts.account_type_monthly, star, detail_period
        ),
        "regional_patterns": partial(volumes.regional_patterns, star, trend_period),
        "cross_sell": partial(customers.cross_sell, star, as_of),
    }
    with exports.replacing(star.spark, output_dir, as_of.isoformat()) as staging_dir:

        def write_report(name: str) -> StructType:
            df = reports[name]()
            df.write.parquet(f"{staging_dir}/{name}")
            return df.schema

        schemas = run_concurrently(star.spark, write_report, reports)

    published = {
        (name, as_of): star.spark.read.schema(schema).parquet(
            f"{output_dir}/{as_of}/{name}"
        )
        for name, schema in zip(reports, schemas, strict=True)
    }
    return count_rows_per_table(published, "report_name", "as_of")
