"""Suspicious transaction classifier trained on historical fraud flags."""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.plans.models.scorecard import Features, fit_scorecard, log_scale
from tallyhouse.plans.warehouse.star import Period, Star

_NIGHT_END_HOUR = 6


def compute_suspicion_scores(star: Star, since: date) -> DataFrame:
    """Train on transactions before ``since`` and predict fraud flag probabilities from then on."""
    features = _build_features()
    training_df = _enrich_transactions(star, Period.until(since - timedelta(days=1)))
    model = fit_scorecard(training_df, F.col("is_suspicious"), features)
    return _enrich_transactions(star, Period(since, date.max)).select(
        "transaction_id",
        "full_date",
        "is_suspicious",
        model.probability(features).alias("score"),
    )


def _enrich_transactions(star: Star, period: Period) -> DataFrame:
    return star.with_type(
        star.with_holder(star.dated_transactions(period), "left"), "left"
    )


def _build_features() -> Features:
    hour = F.hour("processed_at")
    return Features(
        numeric={
            "size": log_scale(F.abs("amount")),
            "risky_type": F.col("is_fraud_risk"),
            "at_night": hour < _NIGHT_END_HOUR,
            "away_from_home": F.col("branch_id") != F.col("home_branch_id"),
        },
        categorical={
            "type": F.col("type_code"),
            "risk_level": F.lower("risk_level"),
            "segment": F.lower("segment"),
        },
    )
