"""Large-amount limits per transaction type, computed by iterative sigma clipping."""

from __future__ import annotations

import math
from collections.abc import Mapping
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.plans.warehouse.star import Star
from tallyhouse.session import materialize
from tallyhouse.sources.tables import local_table

OUTLIER_STDDEVS = 3
MAX_PASSES = 10

_LIMITS_DDL = """
    transaction_type_id bigint, type_code string, kept_count bigint, removed_count bigint,
    rounds int, mean_amount double, stddev_amount double, upper_limit double
"""

# Exclusive upper bound on the absolute value of any amount, in cents.
_MAX_ABS_CENTS = 10**15


class _Moments(NamedTuple):
    """Exact integer count, sum and sum of squares of amounts in cents."""

    count: int
    total: int
    squares: int

    @property
    def scatter(self) -> int:
        """The population variance times the square of the count."""
        return self.count * self.squares - self.total**2

    def usual_range(self) -> tuple[int, int]:
        """Return inclusive bounds in cents: the mean +/- `OUTLIER_STDDEVS` standard deviations."""
        margin = math.isqrt(OUTLIER_STDDEVS**2 * self.scatter)
        return (
            -((margin - self.total) // self.count),
            (self.total + margin) // self.count,
        )

    def without(self, removed: _Moments) -> _Moments:
        return _Moments(
            *(value - delta for value, delta in zip(self, removed, strict=True))
        )


def compute_outlier_limits(star: Star, max_passes: int = MAX_PASSES) -> DataFrame:
    """Compute each type's mean, standard deviation and upper limit after three-sigma clipping.

    The fact table is scanned once and aggregated to counts per type and amount. Each pass then
    aggregates only the outliers that it removes, and collects one row per type to the driver.
    """
    cents = (F.col("amount") * 100).cast("bigint").alias("cents")
    amount_counts = (
        star.with_type(star.transactions)
        .groupBy("transaction_type_id", "amount")
        .count()
    )
    amounts = materialize(
        amount_counts.select("transaction_type_id", cents, "count"), "amounts"
    )

    initial = _compute_moments(amounts)
    inliers = dict(initial)
    passes = dict.fromkeys(initial, 0)
    ranges = dict.fromkeys(initial, (-_MAX_ABS_CENTS, _MAX_ABS_CENTS))
    for _ in range(max_passes):
        narrowed = {
            key: _intersect_ranges(ranges[key], inliers[key].usual_range())
            for key in ranges
        }
        removed = _compute_moments(
            amounts.where(_in_ranges(ranges) & ~_in_ranges(narrowed))
        )
        if not removed:
            break
        for key, outliers in removed.items():
            inliers[key] = inliers[key].without(outliers)
            passes[key] += 1
        ranges = {key: narrowed[key] for key in removed}

    type_codes = dict(star.types.select("transaction_type_id", "type_code").collect())
    rows = []
    for key, moments in sorted(inliers.items()):
        mean = moments.total / moments.count / 100
        stddev = math.sqrt(moments.scatter) / moments.count / 100
        counts = (moments.count, initial[key].count - moments.count, passes[key])
        rows.append(
            (
                key,
                type_codes[key],
                *counts,
                mean,
                stddev,
                mean + OUTLIER_STDDEVS * stddev,
            )
        )
    return local_table(star.spark, rows, _LIMITS_DDL)


def _intersect_ranges(
    first: tuple[int, int], second: tuple[int, int]
) -> tuple[int, int]:
    return max(first[0], second[0]), min(first[1], second[1])


def _in_ranges(ranges: Mapping[int, tuple[int, int]]) -> Column:
    predicates = [
        f"transaction_type_id = {key} AND cents BETWEEN {low} AND {high}"
        for key, (low, high) in ranges.items()
    ]
    return F.expr(" OR ".join(predicates) or "false")


def _compute_moments(amounts: DataFrame) -> dict[int, _Moments]:
    """Compute moments per type, summing squares in high and low parts to avoid decimal overflow."""
    cents = F.col("cents").cast("decimal(15,0)")
    frequency = F.col("count").cast("decimal(18,0)")
    square = cents * cents
    aggregates = amounts.groupBy("transaction_type_id").agg(
        F.sum("count"),
        F.sum(cents * frequency),
        F.sum(F.call_function("div", square, F.lit(_MAX_ABS_CENTS)) * frequency),
        F.sum(square % _MAX_ABS_CENTS * frequency),
    )
    return {
        key: _Moments(count, int(total), int(high) * _MAX_ABS_CENTS + int(low))
        for key, count, total, high, low in aggregates.collect()
    }
