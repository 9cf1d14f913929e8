"""Predict which open accounts will become dormant."""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions.numbers import zero_if_null
from tallyhouse.plans.models.scorecard import Features, fit_scorecard, log_scale
from tallyhouse.plans.reports.accounts import DORMANT_AFTER_DAYS
from tallyhouse.plans.warehouse.star import Star
from tallyhouse.session import materialize

DEFAULT_TRAINING_CUTOFFS = 4

_LOOKBACK_DAYS = (90, 365)


def predict_dormancy(
    star: Star,
    cutoff: date,
    horizon_days: int = DORMANT_AFTER_DAYS,
    training_cutoffs: int = DEFAULT_TRAINING_CUTOFFS,
) -> DataFrame:
    """Predict the probability of dormancy for each account open at ``cutoff``.

    Dormancy means no transactions in the next ``horizon_days``. The model is trained on
    ``training_cutoffs`` earlier cutoffs, ``horizon_days`` apart, whose outcomes were known by
    ``cutoff``; each contributes one labelled row per account. ``went_dormant`` is the observed
    outcome and is never used as a feature.
    """
    cutoffs = [
        cutoff - timedelta(days=horizon_days * step)
        for step in range(training_cutoffs + 1)
    ]
    histories = (
        star.dated_transactions()
        .groupBy("account_id")
        .agg(
            F.array(*(_history_as_of(day, horizon_days) for day in cutoffs)).alias(
                "histories"
            )
        )
    )
    is_open = (F.col("open_date") <= F.col("cutoff")) & (
        F.col("close_date").isNull() | (F.col("close_date") > F.col("cutoff"))
    )
    samples = materialize(
        star.accounts.join(histories, "account_id", "left")
        .select("*", F.posexplode(F.lit(cutoffs)).alias("step", "cutoff"))
        .where(is_open)
        .withColumn("history", F.col("histories")[F.col("step")])
        .select("account_id", "account_type", "open_date", "cutoff", "history.*"),
        "dormancy",
    )

    features = _build_features()
    went_dormant = zero_if_null("upcoming") == 0
    model = fit_scorecard(
        samples.where(F.col("cutoff") < cutoff), went_dormant, features
    )
    return samples.where(F.col("cutoff") == cutoff).select(
        "account_id",
        went_dormant.alias("went_dormant"),
        model.probability(features).alias("score"),
    )


def _history_as_of(cutoff: date, horizon_days: int) -> Column:
    """Aggregate an account's activity relative to ``cutoff``. All cutoffs share a single scan."""
    age_days = F.datediff(F.lit(cutoff), "full_date")
    return F.struct(
        F.min(F.when(age_days >= 0, age_days)).alias("quiet_days"),
        F.count_if(age_days >= 0).alias("lifetime"),
        *(
            F.count_if(age_days.between(0, days - 1)).alias(f"last_{days}")
            for days in _LOOKBACK_DAYS
        ),
        F.count_if(age_days.between(-horizon_days, -1)).alias("upcoming"),
    )


def _build_features() -> Features:
    days_open = F.datediff("cutoff", "open_date")
    days_inactive = F.coalesce("quiet_days", days_open)
    last_year_count = zero_if_null("last_365")
    return Features(
        numeric={
            "quiet": log_scale(days_inactive),
            "age": log_scale(days_open),
            "lifetime": log_scale(zero_if_null("lifetime")),
            "last_quarter": log_scale(zero_if_null("last_90")),
            "last_year": log_scale(last_year_count),
            # Expected transactions while inactive: a gap is a stronger signal for a busy account.
            "missed": log_scale(last_year_count * days_inactive / 365),
        },
        categorical={"account_type": F.lower("account_type")},
    )
