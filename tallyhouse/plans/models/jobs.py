"""Model jobs. ``data_dir`` is a published warehouse or a directory of star schema tables."""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.plans.models import (
    dormancy,
    forecast,
    habits,
    limits,
    segments,
    suspicion,
)
from tallyhouse.plans.reports.accounts import DORMANT_AFTER_DAYS
from tallyhouse.plans.warehouse.star import DEFAULT_AS_OF, Period, Star

# By default each model predicts the period that ends on the reporting date, so that its
# predictions can be compared with actuals.
_LATEST_YEAR = Period.years(DEFAULT_AS_OF)
_LATEST_FOUR_WEEKS = Period.trailing(DEFAULT_AS_OF, forecast.DEFAULT_HORIZON_DAYS - 1)
_DORMANCY_CUTOFF = DEFAULT_AS_OF - timedelta(days=DORMANT_AFTER_DAYS)


def amount_outlier_limits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive a large-amount limit for each transaction type by trimming outliers."""
    return limits.compute_outlier_limits(Star.open(spark, data_dir))


def customer_behaviour_clusters(
    spark: SparkSession,
    data_dir: str,
    as_of: date = DEFAULT_AS_OF,
    clusters: int = segments.DEFAULT_SEGMENTS,
) -> DataFrame:
    """Cluster customers into segments by transaction behaviour."""
    return segments.cluster_customers(Star.open(spark, data_dir), as_of, clusters)


def suspicious_transaction_model(
    spark: SparkSession, data_dir: str, since: date = _LATEST_YEAR.start
) -> DataFrame:
    """Train on earlier fraud flags and score the transactions on or after ``since``."""
    return suspicion.compute_suspicion_scores(Star.open(spark, data_dir), since)


def dormancy_model(
    spark: SparkSession,
    data_dir: str,
    cutoff: date = _DORMANCY_CUTOFF,
    days: int = DORMANT_AFTER_DAYS,
    training_cutoffs: int = dormancy.DEFAULT_TRAINING_CUTOFFS,
) -> DataFrame:
    """Predict which open accounts will have no transaction in the days after ``cutoff``.

    The model is trained on every account at each of ``training_cutoffs`` earlier dates.
    """
    return dormancy.predict_dormancy(
        Star.open(spark, data_dir), cutoff, days, training_cutoffs
    )


def daily_volume_forecast(
    spark: SparkSession, data_dir: str, period: Period = _LATEST_FOUR_WEEKS
) -> DataFrame:
    """Forecast each branch's daily transaction count and return it with the actual count."""
    return forecast.forecast_branch_counts(Star.open(spark, data_dir), period)


def unusual_transaction_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank transactions by how far they deviate from their account's usual behaviour."""
    return habits.rank_anomalous_transactions(Star.open(spark, data_dir))
