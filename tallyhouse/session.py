"""Spark session setup and utilities for intermediate data."""

from __future__ import annotations

import tempfile
import threading
import uuid
from collections.abc import Callable, Iterable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

from tallyhouse.config import ConfigError

Item = TypeVar("Item")
Result = TypeVar("Result")

# These settings do not affect results. UTC only controls how timestamps are displayed.
SESSION_DEFAULTS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
}

# Let AQE coalesce cached plans; otherwise a small result writes one file per shuffle partition.
_CACHE_SETTINGS = {"spark.sql.optimizer.canChangeCachedPlanOutputPartitioning": "true"}

_settings_lock = threading.RLock()


def build_session(
    app_name: str, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session with ``settings``, applying library defaults to unset keys."""
    # Capturing the Python call site of every expression slows down query plan construction.
    options = {
        "spark.python.sql.dataFrameDebugging.enabled": "false",
        **(settings or {}),
    }
    spark = SparkSession.builder.appName(app_name).config(map=options).getOrCreate()
    for key, value in SESSION_DEFAULTS.items():
        if spark.conf.get(key, None) is None:
            spark.conf.set(key, value)
    return spark


def is_local(spark: SparkSession) -> bool:
    """Return whether Spark is running in local mode."""
    master = spark.sparkContext.master
    return master == "local" or master.startswith("local[")


def work_folder(spark: SparkSession, prefix: str) -> str:
    """Return a unique scratch path under ``spark.checkpoint.dir``, accessible to all executors.

    The setting is optional only in local mode, which falls back to a temporary directory.
    """
    sc = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if not root:
        if not is_local(spark):
            raise ConfigError(
                "set spark.checkpoint.dir to a folder that all executors share"
            )
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="tallyhouse-"))
        root = sc.getCheckpointDir()
    return f"{root.rstrip('/')}/tallyhouse/{prefix}-{uuid.uuid4().hex}"


def materialize(rows: DataFrame, prefix: str) -> DataFrame:
    """Write ``rows`` to a scratch directory as Parquet and read them back.

    This truncates the lineage, survives executor loss and gives downstream joins accurate size
    statistics.
    """
    spark = rows.sparkSession
    scratch_dir = work_folder(spark, prefix)
    rows.write.parquet(scratch_dir)
    return spark.read.schema(rows.schema).parquet(scratch_dir)


def apply_settings(spark: SparkSession, settings: Mapping[str, str | None]) -> None:
    """Update the session config. A value of None resets the key to its default."""
    for key, value in settings.items():
        if value is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, value)


@contextmanager
def overriding(spark: SparkSession, settings: Mapping[str, str]) -> Iterator[None]:
    """Briefly override tuning settings while Spark captures them, and restore them on exit."""
    with _settings_lock:
        original_settings = {key: spark.conf.get(key, None) for key in settings}
        try:
            apply_settings(spark, settings)
            yield
        finally:
            apply_settings(spark, original_settings)


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist ``rows`` until the context exits. Lost partitions are recomputed from lineage."""
    with overriding(rows.sparkSession, _CACHE_SETTINGS):
        rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()


def run_concurrently(
    spark: SparkSession,
    action: Callable[[Item], Result],
    items: Iterable[Item],
    workers: int = 6,
) -> list[Result]:
    """Run independent Spark actions in a thread pool so small jobs do not leave cores idle."""
    with ThreadPoolExecutor(workers) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action), item)
            for item in items
        ]
        return [future.result() for future in futures]
