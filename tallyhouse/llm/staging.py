"""Helpers for materialising intermediate results and joining them back to their documents."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import AbstractContextManager, contextmanager

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallyhouse.operators.joins import broadcast_if_small, is_broadcastable
from tallyhouse.session import materialize, overriding, work_folder
from tallyhouse.sources import files

_SAMPLE_HASH_RANGE = 2**53
_OVERSAMPLING_FACTOR = 2


def eager_shuffle_cleanup(spark: SparkSession) -> AbstractContextManager[None]:
    """Return a context manager in which Spark deletes shuffle files as each write completes."""
    return overriding(
        spark, {"spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"}
    )


def store(rows: DataFrame, purpose: str) -> DataFrame:
    """Materialise ``rows`` in the shared work directory, where they survive executor loss."""
    with eager_shuffle_cleanup(rows.sparkSession):
        return materialize(rows, purpose)


@contextmanager
def stored_briefly(rows: DataFrame, purpose: str) -> Iterator[DataFrame]:
    """Materialise ``rows`` like `store`, deleting the temporary directory on exit."""
    spark = rows.sparkSession
    temp_dir = work_folder(spark, purpose)
    try:
        with eager_shuffle_cleanup(spark):
            rows.write.parquet(temp_dir)
        yield spark.read.schema(rows.schema).parquet(temp_dir)
    finally:
        file_system, path = files.resolve_path(spark, temp_dir)
        file_system.delete(path, True)


def with_row_id(rows: DataFrame) -> DataFrame:
    """Add a unique ``row`` id to distinguish duplicates. It is stable only once materialised."""
    return rows.withColumn("row", F.monotonically_increasing_id())


def store_with_row_id(rows: DataFrame, purpose: str) -> DataFrame:
    """Add row ids using `with_row_id`, then `store` the result."""
    return store(with_row_id(rows), purpose)


def document_key() -> Column:
    """Return a deterministic document join key: ``doc_id`` and a hash of ``text``.

    Keys match even when the id is null. Documents that share a text but not an id get different
    keys, so duplicate texts do not skew the join.
    """
    return F.struct("doc_id", F.xxhash64("text").alias("text_hash"))


def with_document_key(docs: DataFrame) -> DataFrame:
    """Return each row as a ``key`` and a ``document`` struct, avoiding column name collisions."""
    return docs.select(document_key().alias("key"), F.struct("*").alias("document"))


def hint_build_side(df: DataFrame) -> DataFrame:
    """Mark a narrow, materialised DataFrame as the hash join build side to avoid sorting texts.

    If it is under the broadcast threshold it is broadcast, which also avoids shuffling the texts.
    """
    return F.broadcast(df) if is_broadcastable(df) else df.hint("shuffle_hash")


def bounded_sample(
    rows: DataFrame,
    key_col: str,
    stratum_col: str,
    budget: int,
    weight: Column | int = 1,
) -> DataFrame:
    """Sample keys by hash, one row per key, until each stratum's weight reaches ``budget``.

    Each stratum's sampled weight is less than the budget plus one row's weight. A stratum within
    the budget keeps every key. Adds ``stratum_rows``, the stratum's row count before sampling.
    """
    weighted = rows.select(
        F.struct("*").alias("content"),
        F.col(stratum_col).alias("stratum"),
        F.lit(weight).alias("weight"),
        (
            F.pmod(F.xxhash64(key_col), F.lit(_SAMPLE_HASH_RANGE)) / _SAMPLE_HASH_RANGE
        ).alias("draw"),
    )
    totals = weighted.groupBy("stratum").agg(
        F.sum("weight").alias("total"), F.count("*").alias("stratum_rows")
    )
    window = Window.partitionBy("stratum").orderBy("draw")
    return (
        weighted.join(broadcast_if_small(store(totals, "strata")), "stratum")
        .where(F.col("draw") * F.col("total") <= _OVERSAMPLING_FACTOR * budget)
        .groupBy("stratum", "stratum_rows", "draw")
        .agg(F.min("content").alias("content"), F.max("weight").alias("weight"))
        .withColumn("before", F.sum("weight").over(window) - F.col("weight"))
        .where(F.col("before") < budget)
        .select("content.*", "stratum_rows")
    )
