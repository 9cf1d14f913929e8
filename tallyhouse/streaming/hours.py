"""Event tables partitioned by hour and sorted by event time, for efficient time-range reads.

Without this pruning, every micro-batch would scan all of the day's data so far, and the daily
cost would grow quadratically with event volume.
"""

from __future__ import annotations

from datetime import timedelta
from itertools import pairwise

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions.times import (
    HOUR,
    date_to_key,
    floor_time,
    shift_time,
    utc_date,
)
from tallyhouse.sources.store import Snapshot
from tallyhouse.sources.tables import Table

# Maximum number of time ranges per read. Above this limit, the closest ranges are merged.
_MAX_TIME_RANGES = 64


def hourly_table(name: str, ddl: str, comment: str = "") -> Table:
    """Define an hourly partitioned table. Rows need ``transaction_date`` and `event_hour`."""
    ddl = f"{ddl}, event_hour bigint COMMENT 'yyyyMMddHH in UTC'"
    return Table(
        name, ddl, comment, partition_by="event_hour", sort_by=["transaction_date"]
    )


def event_hour(time_column: str = "transaction_date") -> Column:
    """Return the hourly partition key, as yyyyMMddHH in UTC."""
    event_time = F.col(time_column)
    hour_of_day = F.floor(F.pmod(F.unix_seconds(event_time), 86_400) / 3600)
    return (date_to_key(utc_date(event_time)).cast("bigint") * 100 + hour_of_day).alias(
        "event_hour"
    )


def read_time_range(
    snapshot: Snapshot,
    table: Table,
    batch: DataFrame,
    margin: timedelta = timedelta(0),
    time_column: str = "transaction_date",
) -> DataFrame:
    """Read all stored rows within ``margin`` of any timestamp in ``batch``.

    The result may include some rows outside that margin. ``batch`` should be cached.
    """
    if table not in snapshot:
        return snapshot.read(table)
    earliest, latest = (
        shift_time(F.col(time_column), margin * sign) for sign in (-1, 1)
    )
    first_hour, last_hour = (
        F.unix_seconds(floor_time(ts, HOUR)) for ts in (earliest, latest)
    )
    hour = F.col("hour")
    time_ranges = (
        batch.withColumn(
            "hour", F.explode(F.sequence(first_hour, last_hour, F.lit(3600)))
        )
        .withColumn("hour", F.timestamp_seconds(hour))
        .groupBy(event_hour("hour"))
        .agg(
            F.min(F.unix_micros(F.greatest(earliest, hour))).alias("start"),
            F.max(F.unix_micros(F.least(latest, shift_time(hour, HOUR)))).alias("end"),
        )
        .collect()
    )
    predicates = [
        f"{time_column} BETWEEN timestamp_micros({start}) AND timestamp_micros({end})"
        for start, end in _coalesce_ranges(
            sorted((row.start, row.end) for row in time_ranges)
        )
    ]
    pruned_df = snapshot.read(table, [row.event_hour for row in time_ranges])
    return pruned_df.where(" OR ".join(predicates) or "false")


def _coalesce_ranges(ranges: list[tuple[int, int]]) -> list[tuple[int, int]]:
    """Merge sorted ranges into at most ``_MAX_TIME_RANGES``, preserving the widest gaps."""
    if not ranges:
        return []
    gaps = [(end, start) for (_, end), (start, _) in pairwise(ranges) if start > end]
    widest_gaps = sorted(
        sorted(gaps, key=lambda gap: gap[0] - gap[1])[: _MAX_TIME_RANGES - 1]
    )
    bounds = [
        ranges[0][0],
        *(bound for gap in widest_gaps for bound in gap),
        ranges[-1][1],
    ]
    return list(zip(bounds[::2], bounds[1::2], strict=True))
