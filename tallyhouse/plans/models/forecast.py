"""Forecast each branch's daily transaction count.

A single branch has too little volume to estimate weekly seasonality, so the bank-wide total is
forecast and allocated top-down. The full history is used, exponentially weighted with the
half-lives below.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Mapping
from datetime import date, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions.numbers import zero_if_null, safe_divide
from tallyhouse.plans.warehouse.star import Period, Star
from tallyhouse.session import materialize

DEFAULT_HORIZON_DAYS = 28

SEASONALITY_HALF_LIFE_DAYS = 365
SHARE_HALF_LIFE_DAYS = 90
LEVEL_HALF_LIFE_DAYS = 21


def forecast_branch_counts(star: Star, period: Period) -> DataFrame:
    """Return the out-of-sample forecast and actual count for each branch and day of ``period``."""
    transactions = star.with_branch(star.dated_transactions(Period.until(period.end)))
    branch_counts = materialize(
        transactions.groupBy("branch_id", "full_date").agg(
            F.count("*").alias("actual_count")
        ),
        "branch-days",
    )
    history = branch_counts.where(F.col("full_date") < period.start)
    daily_totals = dict(history.groupBy("full_date").sum("actual_count").collect())
    forecast = forecast_bank_counts(daily_totals, period)

    age_days = F.datediff(F.lit(period.start), "full_date")
    weighted_count = F.sum(
        F.col("actual_count") * F.pow(0.5, age_days / SHARE_HALF_LIFE_DAYS)
    )
    weighted_total = _decayed_sum(
        daily_totals.get, daily_totals, period.start, SHARE_HALF_LIFE_DAYS
    )
    branch_shares = history.groupBy("branch_id").agg(
        safe_divide(weighted_count, F.lit(weighted_total)).alias("share")
    )
    return (
        star.branches.join(branch_shares, "branch_id", "left")
        .select(
            "branch_id",
            "share",
            F.posexplode(F.lit(forecast)).alias("offset", "bank_count"),
        )
        .withColumn("full_date", F.date_add(F.lit(period.start), "offset"))
        .join(branch_counts, ["branch_id", "full_date"], "left")
        .select(
            "branch_id",
            "full_date",
            zero_if_null("actual_count").alias("actual_count"),
            (zero_if_null("share") * F.col("bank_count")).alias("forecast_count"),
        )
    )


def forecast_bank_counts(
    daily_totals: Mapping[date, int], period: Period
) -> list[float]:
    """Forecast bank-wide daily counts as weekday mean x month-end lift x recent level."""
    first_day = min(daily_totals, default=period.start)
    history_days = Period(first_day, period.start - timedelta(days=1)).days()

    def estimate_factor(
        days: list[date], expected: Callable[[date], float], half_life: int
    ) -> float:
        """Return the exponentially weighted ratio of actual to expected counts over ``days``."""
        actual = _decayed_sum(
            lambda day: daily_totals.get(day, 0), days, period.start, half_life
        )
        baseline = _decayed_sum(expected, days, period.start, half_life)
        return actual / baseline if baseline else 1.0

    mean = sum(daily_totals.values()) / max(len(history_days), 1)
    regular_days = [day for day in history_days if not _is_month_end(day)]
    days_by_weekday = [
        [day for day in regular_days if day.weekday() == weekday]
        for weekday in range(7)
    ]
    weekday_means = [
        mean * estimate_factor(days, lambda _: mean, SEASONALITY_HALF_LIFE_DAYS)
        for days in days_by_weekday
    ]
    month_ends = [day for day in history_days if _is_month_end(day)]
    month_end_lift = estimate_factor(
        month_ends, lambda day: weekday_means[day.weekday()], SEASONALITY_HALF_LIFE_DAYS
    )

    def get_seasonal_baseline(day: date) -> float:
        return weekday_means[day.weekday()] * (
            month_end_lift if _is_month_end(day) else 1.0
        )

    level = estimate_factor(history_days, get_seasonal_baseline, LEVEL_HALF_LIFE_DAYS)
    return [level * get_seasonal_baseline(day) for day in period.days()]


def _decayed_sum(
    get_value: Callable[[date], float],
    days: Iterable[date],
    as_of: date,
    half_life: int,
) -> float:
    return sum(
        get_value(day) * 0.5 ** ((as_of - day).days / half_life) for day in sorted(days)
    )


def _is_month_end(day: date) -> bool:
    return (day + timedelta(days=1)).day == 1
