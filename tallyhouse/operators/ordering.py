"""Order-dependent operators: deduplication by key, running aggregates and gapless row numbers.

A plain window sorts all rows of a key in one task. Here, hot keys are range-partitioned into
blocks that are sorted independently, then combined with the aggregate of the preceding blocks.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Callable, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType

from tallyhouse.functions.numbers import zero_if_null
from tallyhouse.operators.landmarks import MAX_SPLIT_POINTS, sample_split_points


class RunningAggregate(NamedTuple):
    """A mergeable aggregate: its input, aggregate function and combiner for partial results."""

    value: Column
    aggregate: Callable[[Column | str], Column]
    combine: Callable[[Column, Column], Column]


def running_sum(value: Column) -> RunningAggregate:
    """Define a sum over the preceding rows, zero if there are none."""
    return RunningAggregate(
        value, F.sum, lambda left, right: zero_if_null(left) + zero_if_null(right)
    )


def running_min(value: Column) -> RunningAggregate:
    """Define a minimum over the preceding rows, null if there are none."""
    return RunningAggregate(value, F.min, F.least)


def running_max(value: Column) -> RunningAggregate:
    """Define a maximum over the preceding rows, null if there are none."""
    return RunningAggregate(value, F.max, F.greatest)


def first_per_key(
    rows: DataFrame, keys: Sequence[str], order: Sequence[Column | str]
) -> DataFrame:
    """Return the first row per key by ``order``. Each task shuffles only one row per key."""
    return _select_row_per_key(rows, keys, order, F.min_by)


def last_per_key(
    rows: DataFrame, keys: Sequence[str], order: Sequence[Column | str]
) -> DataFrame:
    """Return the last row per key by ``order``. Each task shuffles only one row per key."""
    return _select_row_per_key(rows, keys, order, F.max_by)


def nulls_last(*columns: str) -> list[Column]:
    """Build sort expressions that order ``columns`` ascending with nulls last."""
    return [expr for name in columns for expr in (F.col(name).isNull(), F.col(name))]


def with_running_aggregates(
    rows: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    **aggregates: RunningAggregate,
) -> DataFrame:
    """Add running aggregates over each key's preceding rows, excluding the current row.

    ``order`` is ascending and must be unique within a key. With no ``keys``, the aggregates span
    the whole table. ``rows`` is shuffled once but read three times, so persist or cache it first
    if it is expensive to compute.
    """
    blocks_df = assign_range_blocks(rows, keys, order)
    block_keys = [*keys, "_block"]
    preceding_blocks = _preceding_rows_frame(
        Window.partitionBy(*keys).orderBy("_block")
    )
    # There are at most two blocks per split point, which bounds this window and the broadcast.
    block_prefix_df = (
        blocks_df.where("_is_cut")
        .groupBy(*block_keys)
        .agg(
            *(
                spec.aggregate(spec.value).alias(name)
                for name, spec in aggregates.items()
            )
        )
        .withColumns(
            {
                name: spec.aggregate(name).over(preceding_blocks)
                for name, spec in aggregates.items()
            }
        )
        .toDF(*(f"_carried_{name}" for name in [*block_keys, *aggregates]))
    )
    preceding_rows = _preceding_rows_frame(
        Window.partitionBy(*block_keys).orderBy(*order)
    )
    within_block_df = blocks_df.withColumns(
        {
            name: spec.aggregate(spec.value).over(preceding_rows)
            for name, spec in aggregates.items()
        }
    )
    join_condition = [
        F.col(name).eqNullSafe(F.col(f"_carried_{name}")) for name in block_keys
    ]
    joined_df = within_block_df.join(
        F.broadcast(block_prefix_df), join_condition, "left"
    )
    return joined_df.select(
        *rows.columns,
        *(
            spec.combine(F.col(f"_carried_{name}"), F.col(name)).alias(name)
            for name, spec in aggregates.items()
        ),
    )


def with_row_number(
    rows: DataFrame,
    output_col: str,
    order: Sequence[str],
    *,
    keys: Sequence[str] = (),
    after: int = 0,
) -> DataFrame:
    """Add gapless row numbers as ``output_col``, by ``order`` and starting at ``after + 1``."""
    counted_df = with_running_aggregates(
        rows, keys, order, _earlier=running_sum(F.lit(1))
    )
    return counted_df.withColumn(output_col, F.col("_earlier") + (after + 1)).drop(
        "_earlier"
    )


def get_max_id(rows: DataFrame, id_col: str) -> int:
    """Return the maximum value of ``id_col``, or zero for an empty table."""
    return rows.agg(F.max(id_col)).first()[0] or 0


def assign_range_blocks(
    rows: DataFrame, keys: Sequence[str], order: Sequence[str]
) -> DataFrame:
    """Add ``_block``, the number of hot-key split points that sort at or before each row.

    Keys too small to be worth splitting stay in block 0, with ``_is_cut`` false.
    """
    sort_key = F.struct(*keys, *order)
    key_hash = F.xxhash64(F.lit(0), *keys)
    split_points = (
        sample_split_points(rows, [*keys, *order])
        .orderBy(*keys, *order)
        .select(key_hash, F.to_json(sort_key))
        .take(MAX_SPLIT_POINTS)
    )
    hot_keys = {
        key
        for key, count in Counter(key for key, _ in split_points).items()
        if count > 1
    }
    boundaries = [point for key, point in split_points if key in hot_keys]
    boundaries_type = ArrayType(rows.select(*keys, *order).schema)

    blocks_df = rows.withColumn("_is_cut", key_hash.isin(list(hot_keys))).withColumns(
        {"_position": F.when(F.col("_is_cut"), sort_key), "_block": F.lit(0)}
    )
    # Binary search, unrolled into one projection per bit so that it runs as generated code.
    for bit in reversed(range(len(boundaries).bit_length())):
        pivots = F.from_json(
            F.lit(f"[{','.join(boundaries[2**bit - 1 :: 2 ** (bit + 1)])}]"),
            boundaries_type,
        )
        is_upper_half = F.get(pivots, F.col("_block")) <= F.col("_position")
        blocks_df = blocks_df.withColumn(
            "_block", F.col("_block") * 2 + F.when(is_upper_half, 1).otherwise(0)
        )
    return blocks_df.drop("_position")


def _select_row_per_key(
    rows: DataFrame,
    keys: Sequence[str],
    order: Sequence[Column | str],
    agg_func: Callable,
) -> DataFrame:
    value_struct = F.struct(*(name for name in rows.columns if name not in keys))
    deduplicated_df = rows.groupBy(*keys).agg(
        agg_func(value_struct, F.struct(*order)).alias("_picked")
    )
    return deduplicated_df.select(*keys, "_picked.*").select(*rows.columns)


def _preceding_rows_frame(window: WindowSpec) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, -1)
