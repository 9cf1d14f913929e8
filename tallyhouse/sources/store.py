"""Atomic multi-table commits on plain files.

Every write goes to a new directory. A load is committed by renaming a small manifest, which lists
each table's directories, into place. Readers never see a partial load, and an interrupted load
can safely be rerun::

    root/_manifests/0000000007.json
    root/<table>/load=<generation>-<id>/[<partition column>=<value>/]part-*.parquet

Files are never overwritten or deleted. Each root is intended for one writer at a time; where
renames are atomic, the second of two concurrent writers fails instead of overwriting the first.
"""

from __future__ import annotations

import copy
import json
import uuid
from collections import defaultdict
from collections.abc import Collection, Iterable, Iterator
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.config import ConfigError
from tallyhouse.session import work_folder
from tallyhouse.sources import files
from tallyhouse.sources.tables import Table, local_table

COMPACTION_FAN_IN = 16


class ConcurrentLoadError(RuntimeError):
    """Raised when another writer commits first. The failed load is not visible and can be rerun."""


class Snapshot:
    """A view of a store's tables at one manifest version."""

    def __init__(self, spark: SparkSession, root: str, version: int, manifest: dict):
        self.spark = spark
        self.root = root
        self.version = version
        self.manifest = manifest

    @property
    def progress(self) -> dict:
        """JSON progress metadata committed with the data, such as the last completed batch."""
        return self.manifest["progress"]

    def __contains__(self, table: Table) -> bool:
        return table.name in self.manifest["tables"]

    def read(self, table: Table, partitions: Iterable | None = None) -> DataFrame:
        """Read a table, optionally pruned to the given partition values; empty if never written."""
        paths = self.parts(table)
        if partitions is not None:
            selected_partitions = _partition_names(table, partitions)
            paths = [
                path for path in paths if _partition_of(path) in selected_partitions
            ]
        return self.read_parts(table, paths)

    def read_with_files(self, table: Table) -> DataFrame:
        """Read a table with a ``file`` column of relative paths, as accepted by `read_parts`."""
        if not self.parts(table):
            return self.read(table).withColumn("file", F.lit(None).cast("string"))
        depth = 3 if table.partition_by else 2
        file_col = F.substring_index("_metadata.file_path", "/", -depth).alias("file")
        return self._scan(table, self.parts(table)).select(*table.columns, file_col)

    def read_parts(self, table: Table, paths: Collection[str]) -> DataFrame:
        """Read a subset of a table's `parts`, or individual files within them."""
        df = (
            self._scan(table, paths)
            if paths
            else local_table(self.spark, [], table.schema)
        )
        return (table.merge(df) if table.merge else df).selectExpr(*table.columns)

    def parts(self, table: Table) -> list[str]:
        """Return the relative paths of the immutable directories and files that make up a table."""
        if table not in self:
            return []
        entry = self.manifest["tables"][table.name]
        if entry["schema"] != table.schema.simpleString():
            raise ConfigError(
                f"{self.root} already holds a {table.name} with other columns"
            )
        return entry["folders"]

    def _scan(self, table: Table, paths: Collection[str]) -> DataFrame:
        base_path = f"{self.root}/{table.name}"
        reader = self.spark.read.schema(table.schema).option("basePath", base_path)
        return reader.load([f"{base_path}/{path}" for path in paths], table.format)


class Load(Snapshot):
    """A transaction whose changes are committed together. Reads include its uncommitted writes.

    Each task writes one file per table partition it has rows for. If rows span many partitions,
    rebalance them with `Table.gather` first to avoid small files.
    """

    def append(self, table: Table, df: DataFrame) -> DataFrame:
        """Append ``df`` to a table, creating the table if needed, and return the written rows."""
        new_paths = self._write(table, df)
        self._switch(table, [], new_paths)
        return self.read_parts(table, new_paths)

    def replace(self, table: Table, df: DataFrame) -> None:
        """Overwrite the entire table with ``df``."""
        self._switch(table, self.parts(table), self._write(table, df))

    def replace_partitions(
        self, table: Table, df: DataFrame, partitions: Iterable = ()
    ) -> None:
        """Overwrite the partitions present in ``df`` and truncate any others in ``partitions``."""
        new_paths = self._write(table, df)
        overwritten = _partition_names(table, partitions) | set(
            map(_partition_of, new_paths)
        )
        old_paths = [
            path for path in self.parts(table) if _partition_of(path) in overwritten
        ]
        self._switch(table, old_paths, new_paths)

    def replace_files(
        self, table: Table, df: DataFrame, old_files: Collection[str]
    ) -> None:
        """Replace ``old_files`` with ``df``, keeping the other files in their directories."""
        folders = {file.rpartition("/")[0] for file in old_files} & set(
            self.parts(table)
        )
        existing_files = {
            f"{folder}/{name}"
            for folder in folders
            for name in files.list_names(
                self.spark, f"{self.root}/{table.name}/{folder}"
            )
        }
        new_paths = sorted(existing_files.difference(old_files)) + self._write(
            table, df
        )
        self._switch(table, folders.union(old_files), new_paths)

    def compact(self, table: Table) -> None:
        """Compact small appends once a partition has accumulated enough of them.

        Only directories of the same compaction generation are merged, so each row is rewritten
        a logarithmic number of times over the lifetime of a stream.
        """
        tiers = defaultdict(list)
        for path in self.parts(table):
            tiers[_generation_of(path), _partition_of(path)].append(path)
        full_tiers = [tier for tier in tiers.values() if len(tier) >= COMPACTION_FAN_IN]
        candidates = [path for tier in full_tiers for path in tier]
        if not candidates:
            return
        generation = min(map(_generation_of, candidates))
        old_paths = {path for path in candidates if _generation_of(path) == generation}
        df = self.read_parts(table, sorted(old_paths))
        new_paths = self._write(table, table.gather(df), generation + 1)
        self._switch(table, old_paths, new_paths)

    def _write(self, table: Table, df: DataFrame, generation: int = 0) -> list[str]:
        folder = f"load={generation}-{uuid.uuid4().hex}"
        path = f"{self.root}/{table.name}/{folder}"
        partition_by = [table.partition_by] if table.partition_by else []
        df = table.conform(df)
        if table.sort_by:
            df = df.sortWithinPartitions(*partition_by, *table.sort_by)
        df.write.save(
            path, table.format, partitionBy=partition_by, **table.write_options
        )
        if not partition_by:
            return [folder]
        return [
            f"{folder}/{name}" for name in sorted(files.list_names(self.spark, path))
        ]

    def _switch(
        self, table: Table, old_paths: Iterable[str], new_paths: list[str]
    ) -> None:
        """Replace ``old_paths`` with ``new_paths`` in the table's manifest entry."""
        retained_paths = sorted(set(self.parts(table)).difference(old_paths))
        self.manifest["tables"][table.name] = {
            "comment": table.comment,
            "declaration": " ".join(table.ddl.split()),
            "schema": table.schema.simpleString(),
            "folders": retained_paths + new_paths,
        }


class TableStore:
    """A directory of tables whose changes are committed together."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self._manifests = f"{self.root}/_manifests"
        self._known_version = 0

    def snapshot(self) -> Snapshot:
        """Return a snapshot of the latest committed version, isolated from later commits."""
        version = self._latest_version()
        manifest = {"tables": {}, "progress": {}}
        if version:
            manifest = json.loads(
                files.read_text(self.spark, self._manifest_path(version))
            )
        return Snapshot(self.spark, self.root, version, manifest)

    def read(self, table: Table) -> DataFrame:
        """Read a table's latest version. Use one `snapshot` for consistent multi-table reads."""
        return self.snapshot().read(table)

    @contextmanager
    def load(self) -> Iterator[Load]:
        """Yield a `Load` and commit it on exit. Nothing is committed if the block raises."""
        base = self.snapshot()
        load = Load(
            self.spark, self.root, base.version + 1, copy.deepcopy(base.manifest)
        )
        yield load
        if load.manifest == base.manifest:
            return
        try:
            text = json.dumps(load.manifest, indent=1)
            files.publish_text(
                self.spark, self._manifests, _manifest_name(load.version), text
            )
        except FileExistsError as error:
            raise ConcurrentLoadError(f"{self.root} changed during the load") from error

    def unused_folders(self) -> list[str]:
        """List directories from superseded or uncommitted loads, for a retention policy to delete.

        They are safe to delete once all loads and readers started before this call have finished.
        """
        tables = self.snapshot().manifest["tables"]
        referenced = {
            f"{name}/{folder}" for name in tables for folder in tables[name]["folders"]
        }
        referenced |= {path.rpartition("/")[0] for path in referenced}
        candidates = []
        for name in files.list_names(self.spark, self.root):
            for load in files.list_names(self.spark, f"{self.root}/{name}"):
                if load.startswith("load="):
                    entries = files.list_names(self.spark, f"{self.root}/{name}/{load}")
                    partitions = [
                        f"{name}/{load}/{entry}" for entry in entries if "=" in entry
                    ]
                    candidates += partitions or [f"{name}/{load}"]
        return [
            f"{self.root}/{path}"
            for path in sorted(candidates)
            if path not in referenced
        ]

    def _latest_version(self) -> int:
        """Find the latest version by exponential search, relying on versions being contiguous."""
        version = self._known_version
        if not version:
            any_manifest = next(
                files.list_names(self.spark, self._manifests), _manifest_name(0)
            )
            version = int(any_manifest.removesuffix(".json"))
        step = 1
        while step:
            if files.exists(self.spark, self._manifest_path(version + step)):
                version, step = version + step, step * 2
            else:
                step //= 2
        self._known_version = version
        return version

    def _manifest_path(self, version: int) -> str:
        return f"{self._manifests}/{_manifest_name(version)}"


def open_store(spark: SparkSession, root: str | None, purpose: str) -> TableStore:
    """Open the store at ``root``, or an empty store in a scratch directory if no root is given."""
    return TableStore(spark, root or work_folder(spark, purpose))


def partition_values(df: DataFrame, *columns: Column | str) -> list[str]:
    """Return the distinct non-null partition values (days or months) across ``columns``.

    Values are returned as strings because Spark supports dates outside Python's range.
    """
    values_df = (
        df.select(F.explode(F.array(*columns)).alias("value")).dropna().distinct()
    )
    return [
        value for (value,) in values_df.select(F.col("value").cast("string")).collect()
    ]


def _manifest_name(version: int) -> str:
    return f"{version:010d}.json"


def _partition_names(table: Table, values: Iterable) -> set[str]:
    return {f"{table.partition_by}={value}" for value in values}


def _partition_of(folder: str) -> str:
    return next((name for name in folder.split("/")[1:] if "=" in name), "")


def _generation_of(folder: str) -> int:
    return int(folder.removeprefix("load=").partition("-")[0])
