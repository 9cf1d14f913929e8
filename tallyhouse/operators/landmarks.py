"""Split points: a small sample of rows that approximates a table's key distribution.

A key with a third of the rows gets about a third of the split points, which tells joins and
windows how many ways to split it. Split points affect only partitioning, never results.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

MAX_SPLIT_POINTS = 16_384

_SPLIT_POINTS_PER_TASK = 4
_ROWS_PER_CANDIDATE = 64


def sample_split_points(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Uniformly sample up to `MAX_SPLIT_POINTS` rows of ``columns``, which should be a unique key.

    Sampling is hash-based, so a retried task selects the same rows.
    """
    row = F.struct(*columns)
    row_hash = F.xxhash64(*columns)
    bucket = F.pmod(F.xxhash64(row_hash), _get_split_point_count(df.sparkSession))
    return (
        df.where(F.pmod(row_hash, _ROWS_PER_CANDIDATE) == 0)
        .groupBy(bucket)
        .agg(F.min_by(row, row_hash).alias("landmark"))
        .select("landmark.*")
    )


def _get_split_point_count(spark: SparkSession) -> int:
    num_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    num_tasks = max(num_partitions, spark.sparkContext.defaultParallelism, 16)
    return min(num_tasks * _SPLIT_POINTS_PER_TASK, MAX_SPLIT_POINTS)
