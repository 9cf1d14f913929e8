"""Joins that broadcast only after a size check, and otherwise salt hot keys.

Tables that grow with the data are checked against ``spark.sql.autoBroadcastJoinThreshold``.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce
from operator import or_

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallyhouse.operators.landmarks import sample_split_points

# Well above the on-disk size of any calendar, branch or type dimension.
FIXED_TABLE_BYTES = 16 * 1024 * 1024

_KEY_OVERHEAD_BYTES = 8


def broadcast_if_small(df: DataFrame) -> DataFrame:
    """Add a broadcast hint to a fixed-size table, such as the calendar, if it is small enough.

    These tables have so few keys that a shuffle join on them would always be skewed.
    """
    return F.broadcast(df) if estimate_input_bytes(df) <= FIXED_TABLE_BYTES else df


def is_broadcastable(df: DataFrame) -> bool:
    """Check whether the total input size of ``df`` is within the session's broadcast threshold."""
    return estimate_input_bytes(df) <= _get_broadcast_threshold(df.sparkSession)


def lookup_join(
    df: DataFrame, lookup_df: DataFrame, key: str, *, row_id: str, how: str = "inner"
) -> DataFrame:
    """Join a possibly skewed ``df`` to ``lookup_df``, which has one row per ``key``.

    A small lookup table is broadcast. Otherwise, one scan of the join key detects hot keys.
    Their rows are salted by ``row_id``, and the matching lookup row is replicated per salt.
    ``how`` is inner, left, left_semi or left_anti.
    """
    if is_broadcastable(lookup_df):
        return df.join(F.broadcast(lookup_df), key, how)
    return _salted_join(df, lookup_df, [key], row_id, how)


def lookup_join_batch(
    batch_df: DataFrame, lookup_df: DataFrame, key: str, *, row_id: str
) -> DataFrame:
    """Run a left `lookup_join` on a cached batch, shuffling only the matching lookup rows."""
    pruned_df = (
        lookup_df
        if is_broadcastable(lookup_df)
        else filter_by_batch_keys(lookup_df, batch_df, [key])
    )
    return lookup_join(batch_df, pruned_df, key, row_id=row_id, how="left")


def as_of_join(
    df: DataFrame, history_df: DataFrame, key: str, date_col: str, *, row_id: str
) -> DataFrame:
    """Give each row the other columns of its key's latest ``history`` row before its ``day``.

    ``history`` has at most one row per key and day. Both sides are laid on one timeline, so a
    row meets one history row rather than all of them. Hot keys are salted as in `lookup`.
    """
    value_cols = [name for name in history_df.columns if name not in (key, date_col)]
    entries_df = history_df.select(key, date_col, F.struct(*value_cols).alias("_entry"))
    salted_df, replicated_df = _salt_hot_keys(df, entries_df, [key], row_id)
    is_history_row = F.col("_entry").isNotNull()
    date_window = Window.partitionBy(key, "_salt").orderBy(date_col, is_history_row)
    running_window = date_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    return (
        salted_df.unionByName(replicated_df, allowMissingColumns=True)
        .withColumn("_latest", F.last("_entry", ignorenulls=True).over(running_window))
        .where(~is_history_row)
        .select(*df.columns, "_latest.*")
    )


def select_distinct_keys(batch_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return a batch's distinct keys, with a broadcast hint if they fit within the threshold.

    Matching a small batch against a large stored table then needs a scan but no shuffle. The
    size check evaluates ``batch_df``, so cache it first.
    """
    keys_df = batch_df.select(*keys).distinct()
    return F.broadcast(keys_df) if _can_broadcast_keys(batch_df, keys) else keys_df


def filter_by_batch_keys(
    stored_df: DataFrame,
    batch_df: DataFrame,
    keys: Sequence[str],
    *,
    row_id: str | None = None,
) -> DataFrame:
    """Return the rows of ``stored_df`` whose key occurs in the cached ``batch_df``.

    Pass ``row_id`` if stored keys are not unique, so that hot keys are salted.
    """
    if estimate_input_bytes(stored_df) == 0:
        return stored_df
    keys_df = batch_df.select(*keys).distinct()
    if _can_broadcast_keys(batch_df, keys):
        return stored_df.join(F.broadcast(keys_df), list(keys), "left_semi")
    if row_id:
        return _salted_join(stored_df, keys_df, list(keys), row_id, "left_semi")
    return stored_df.join(keys_df, list(keys), "left_semi")


def unseen(batch_df: DataFrame, stored_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the rows of the cached ``batch_df`` whose key is not in ``stored_df``."""
    if estimate_input_bytes(stored_df) == 0:
        return batch_df
    return batch_df.join(
        filter_by_batch_keys(stored_df, batch_df, keys), list(keys), "left_anti"
    )


def _salted_join(
    df: DataFrame, lookup_df: DataFrame, keys: list[str], row_id: str, how: str
) -> DataFrame:
    salted_df, replicated_df = _salt_hot_keys(df, lookup_df, keys, row_id)
    return salted_df.join(replicated_df, [*keys, "_salt"], how).drop("_salt")


def _salt_hot_keys(
    df: DataFrame, lookup_df: DataFrame, keys: list[str], row_id: str
) -> tuple[DataFrame, DataFrame]:
    """Add ``_salt`` to both join sides. A hot key gets one salt value per sampled split point."""
    salt_counts = (
        sample_split_points(df, [*keys, row_id])
        .groupBy(keys)
        .agg(F.count("*").alias("_salts"))
    )
    hot_key_counts = salt_counts.where(F.col("_salts") > 1)
    # Collect the hot keys so both sides use the same set. The split point count bounds its size.
    hot_keys = F.broadcast(
        df.sparkSession.createDataFrame(hot_key_counts.toArrow(), hot_key_counts.schema)
    )

    num_salts = F.coalesce("_salts", F.lit(1))
    row_hash = F.xxhash64(row_id)
    # Null keys never match, so they can be spread across all partitions.
    has_null_key = reduce(or_, (F.col(key).isNull() for key in keys))
    salt = F.when(has_null_key, row_hash).otherwise(F.pmod(row_hash, num_salts))
    all_salts = F.explode(F.sequence(F.lit(0), num_salts - 1))
    salted_df = df.join(hot_keys, keys, "left").withColumn("_salt", salt)
    replicated_df = (
        lookup_df.dropna(subset=keys)
        .join(hot_keys, keys, "left")
        .withColumn("_salt", all_salts)
    )
    return salted_df.drop("_salts"), replicated_df.drop("_salts")


def _can_broadcast_keys(batch_df: DataFrame, keys: Sequence[str]) -> bool:
    key_bytes = F.octet_length(F.concat_ws("", *keys)) + _KEY_OVERHEAD_BYTES
    return (batch_df.agg(F.sum(key_bytes)).first()[0] or 0) <= _get_broadcast_threshold(
        batch_df.sparkSession
    )


def _get_broadcast_threshold(spark: SparkSession) -> int:
    return spark._jconf.autoBroadcastJoinThreshold()


def estimate_input_bytes(df: DataFrame) -> int:
    """Sum the sizes of a plan's inputs, an upper bound on its output unless rows fan out.

    Spark estimates a join's size as the product of its sides, so a join of two small dimensions
    would appear large. A source of unknown size is treated as very large.
    """
    leaves = df._jdf.queryExecution().analyzed().collectLeaves()
    return sum(int(leaves.apply(i).stats().sizeInBytes()) for i in range(leaves.size()))
