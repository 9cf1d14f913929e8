"""Detect spikes and outages in ten-minute transaction counts using a rolling z-score."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions.numbers import zero_if_null, safe_divide
from tallyhouse.functions.times import TEN_MINUTES, floor_time
from tallyhouse.session import materialize

DEFAULT_LOOKBACK = 12
DEFAULT_DEVIATIONS = 3.0

_WINDOW_SECONDS = int(TEN_MINUTES.total_seconds())


def count_events_by_window(events_df: DataFrame) -> DataFrame:
    """Return ``transaction_count`` per ``window_start``, matching the volume dashboard."""
    window_start = floor_time(F.col("transaction_date"), TEN_MINUTES).alias(
        "window_start"
    )
    return events_df.groupBy(window_start).agg(F.count("*").alias("transaction_count"))


def detect_trend_anomalies(
    volume_df: DataFrame,
    lookback: int = DEFAULT_LOOKBACK,
    z_threshold: float = DEFAULT_DEVIATIONS,
) -> DataFrame:
    """Score each window in the range of ``volume_df`` against the previous ``lookback`` windows.

    Missing windows are zero-filled so that outages are detected. Each count is exploded into the
    later windows whose lookback includes it, avoiding a single-partition sort of the series.
    """
    window_index = F.floor(F.unix_seconds("window_start") / _WINDOW_SECONDS).alias(
        "number"
    )
    counts_df = volume_df.select(
        window_index, F.col("transaction_count").alias("events")
    )
    counts_df = materialize(counts_df, "windows")
    min_index, max_index = counts_df.agg(F.min("number"), F.max("number")).first()
    if min_index is None:
        min_index, max_index = 0, -1
    all_windows_df = volume_df.sparkSession.range(min_index, max_index + 1).toDF(
        "number"
    )
    series_df = all_windows_df.join(counts_df, "number", "left")

    offset = F.col("ahead")
    # Exact integer sums keep the variance at exactly zero when all counts are equal.
    prior_count = F.when(offset > 0, zero_if_null("events").cast("decimal(18,0)"))
    numerator = F.sum(prior_count * prior_count) * lookback - F.sum(
        prior_count
    ) * F.sum(prior_count)
    variance = safe_divide(numerator, F.lit(lookback * (lookback - 1)))
    has_full_lookback = F.count(prior_count) == lookback
    trend_df = (
        series_df.withColumn("ahead", F.explode(F.sequence(F.lit(0), F.lit(lookback))))
        .withColumn("number", F.col("number") + offset)
        .where(F.col("number") <= max_index)
        .groupBy(
            F.timestamp_seconds(F.col("number") * _WINDOW_SECONDS).alias("window_start")
        )
        .agg(
            zero_if_null(F.sum(F.when(offset == 0, F.col("events")))).alias(
                "transaction_count"
            ),
            F.when(
                has_full_lookback, safe_divide(F.sum(prior_count), F.lit(lookback))
            ).alias("trend_mean"),
            F.when(has_full_lookback, F.sqrt(variance)).alias("trend_stddev"),
        )
    )
    z_score = safe_divide(
        F.col("transaction_count") - F.col("trend_mean"), F.col("trend_stddev")
    )
    return trend_df.withColumns(
        {
            "z_score": z_score,
            "is_anomaly": F.coalesce(F.abs(z_score) > z_threshold, F.lit(False)),
        }
    )
