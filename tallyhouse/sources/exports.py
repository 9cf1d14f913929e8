"""Exports for external consumers, each in a plain directory containing only the latest version.

An export is written to a staging directory and then renamed into place. The previous version is
archived under ``_replaced``, which Spark readers ignore and a retention policy can clean up::

    folder/<name>/                  current export
    folder/_drafts/<name>-<id>/     in-progress or failed exports
    folder/_replaced/<name>-<id>/   previous exports
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession

from tallyhouse.config import ConfigError
from tallyhouse.sources import files

_EXPORT_MARKER = "_EXPORT"


@contextmanager
def replacing(spark: SparkSession, folder: str, name: str) -> Iterator[str]:
    """Yield a staging path that is renamed to ``folder/name`` if the block succeeds.

    If ``folder/name`` exists but is not a previous export, raise `ConfigError` and leave it intact.
    """
    target = f"{folder}/{name}"
    export_id = f"{name}-{uuid.uuid4().hex}"
    if files.exists(spark, target) and not files.exists(
        spark, f"{target}/{_EXPORT_MARKER}"
    ):
        raise ConfigError(
            f"{target} is not an export of this library; choose another target"
        )
    staging_dir = f"{folder}/_drafts/{export_id}"
    yield staging_dir
    files.write_bytes(spark, f"{staging_dir}/{_EXPORT_MARKER}", b"")
    if files.exists(spark, target):
        files.rename(spark, target, f"{folder}/_replaced/{export_id}")
    files.rename(spark, staging_dir, target)
