"""Exact median, count, mean, min and max of monetary values, for groups of any size."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyhouse.functions.numbers import zero_if_null, safe_divide

_BUCKETS_PER_LOG_UNIT = 1000


def summarize_distribution(df: DataFrame, key: str, value_col: str) -> DataFrame:
    """Compute ``count``, ``avg``, ``min``, ``max`` and ``median`` for each non-null ``key``.

    Spark's ``percentile`` holds every value of a group in one task's memory. Instead, values
    are counted in log-scale buckets of width 0.001, at most about 60,000 for the money type.
    Only the distinct values in the one or two buckets containing the median are then sorted.
    """
    amount = F.col(value_col)
    frequency = F.col("copies")
    bucket = F.floor(F.signum(amount) * F.log1p(F.abs(amount)) * _BUCKETS_PER_LOG_UNIT)
    # Non-nullable join keys let both uses below share one computation of this DataFrame.
    value_counts = (
        df.where(F.col(key).isNotNull() & amount.isNotNull())
        .groupBy(key, value_col)
        .agg(F.count("*").alias("copies"))
        .withColumn("band", zero_if_null(bucket))
    )

    key_window = Window.partitionBy(key)
    median_buckets = (
        value_counts.groupBy(key, "band")
        .agg(
            F.sum(frequency).alias("size"),
            F.sum(amount * frequency).alias("total"),
            F.min(amount).alias("min"),
            F.max(amount).alias("max"),
        )
        .withColumns(
            {
                "below": F.sum("size").over(key_window.orderBy("band")) - F.col("size"),
                "count": F.sum("size").over(key_window),
                "avg": safe_divide(
                    F.sum("total").over(key_window), F.sum("size").over(key_window)
                ),
                "min": F.min("min").over(key_window),
                "max": F.max("max").over(key_window),
            }
        )
        .where(_contains_median(F.col("size")))
    )

    cumulative_count = F.sum(frequency).over(
        Window.partitionBy(key, "band").orderBy(value_col)
    )
    return (
        value_counts.join(median_buckets, [key, "band"])
        .withColumn("below", F.col("below") + cumulative_count - frequency)
        .where(_contains_median(frequency))
        .groupBy(key, "count", "avg", "min", "max")
        .agg(F.avg(amount).cast("double").alias("median"))
    )


def _contains_median(size: Column) -> Column:
    """Check whether a range of ``size`` sorted values has at most half its group on each side."""
    count_below = F.col("below")
    total_count = F.col("count")
    return (2 * count_below <= total_count) & (2 * (count_below + size) >= total_count)
