"""Tests for atomic multi-table commits in ``TableStore``."""

from __future__ import annotations

from dataclasses import replace
from pathlib import Path

import pytest

from tallyhouse.config import ConfigError
from tallyhouse.operators.merging import find_rows_to_replace, write_changes
from tallyhouse.sources import store as store_module
from tallyhouse.sources.store import ConcurrentLoadError, TableStore
from tallyhouse.sources.tables import Table, local_table
from tests.builders import collect_tuples

NOTES = Table(
    "notes", "note varchar(9) NOT NULL COMMENT 'What was said'", "Things said"
)
MONTHS = Table("months", "value bigint, month int", partition_by="month")


def notes(spark, *texts):
    return local_table(spark, [(text,) for text in texts], NOTES.schema)


def months(spark, *rows):
    return local_table(spark, rows, MONTHS.schema)


def test_unwritten_table_is_empty_with_declared_schema(store):
    (field,) = store.read(NOTES).schema
    assert field.dataType.simpleString() == "string"
    assert field.metadata == {"comment": "What was said"}
    assert store.read(NOTES).isEmpty()
    assert (NOTES.required, NOTES.max_lengths) == (["note"], {"note": 9})


def test_load_commits_all_tables_atomically(spark, store):
    with store.load() as load:
        load.append(NOTES, notes(spark, "a"))
        load.append(MONTHS, months(spark, (1, 1)))
        assert collect_tuples(load.read(NOTES)) == [("a",)]
        assert store.snapshot().version == 0
    snapshot = TableStore(spark, store.root).snapshot()
    assert (
        collect_tuples(snapshot.read(NOTES)),
        collect_tuples(snapshot.read(MONTHS)),
    ) == ([("a",)], [(1, 1)])


def test_failed_load_commits_nothing_and_orphan_files_are_reported(spark, store):
    with store.load() as load:
        load.append(NOTES, notes(spark, "kept"))
    with pytest.raises(KeyError), store.load() as load:
        load.replace(NOTES, notes(spark, "lost"))
        load.progress["step"] = 2
        raise KeyError
    assert collect_tuples(store.read(NOTES)) == [("kept",)]
    assert store.snapshot().progress == {}
    (orphan_dir,) = store.unused_folders()
    assert collect_tuples(spark.read.parquet(orphan_dir)) == [("lost",)]


def test_replace_preserves_snapshot_isolation_and_existing_files(spark, store):
    with store.load() as load:
        load.replace(NOTES, notes(spark, "old"))
    old_snapshot = store.snapshot()
    old_files = set(Path(store.root).rglob("*"))
    with store.load() as load:
        load.replace(NOTES, notes(spark, "new"))
    assert (
        collect_tuples(old_snapshot.read(NOTES)),
        collect_tuples(store.read(NOTES)),
    ) == ([("old",)], [("new",)])
    assert old_files < set(Path(store.root).rglob("*"))


def test_replace_rejects_schema_mismatch(spark, store):
    with store.load() as load:
        load.append(NOTES, notes(spark, "kept"))
    with pytest.raises(ConfigError, match="other columns"), store.load() as load:
        load.replace(Table("notes", MONTHS.ddl), months(spark, (1, 1)))
    assert collect_tuples(store.read(NOTES)) == [("kept",)]


def test_concurrent_load_that_commits_second_fails(spark, store):
    with pytest.raises(ConcurrentLoadError), store.load() as slow_load:
        slow_load.append(NOTES, notes(spark, "slow"))
        with TableStore(spark, store.root).load() as quick_load:
            quick_load.append(NOTES, notes(spark, "quick"))
    assert collect_tuples(store.read(NOTES)) == [("quick",)]


def test_latest_version_is_found_after_old_manifests_expire(spark, store):
    for step in range(1, 24):
        with store.load() as load:
            load.progress["step"] = step
        assert TableStore(spark, store.root).snapshot().progress == {"step": step}
    for manifest in sorted(Path(store.root, "_manifests").glob("0*.json"))[:9]:
        manifest.unlink()
    assert TableStore(spark, store.root).snapshot().version == 23


def test_replace_partitions_preserves_other_partitions(spark, store):
    with store.load() as load:
        load.append(MONTHS, months(spark, (10, 1), (20, 2), (30, 3)))
    with store.load() as load:
        load.replace_partitions(MONTHS, months(spark, (21, 2), (40, 4)), partitions=[3])
    assert sorted(collect_tuples(store.read(MONTHS))) == [(10, 1), (21, 2), (40, 4)]
    assert collect_tuples(store.snapshot().read(MONTHS, [2, 3])) == [(21, 2)]
    assert sorted(Path(folder).name for folder in store.unused_folders()) == [
        "month=2",
        "month=3",
    ]


def test_compaction_preserves_totals_and_skips_unchanged_partitions(
    spark, store, monkeypatch
):
    monkeypatch.setattr(store_module, "COMPACTION_FAN_IN", 3)

    def sum_by_month(df):
        return df.groupBy("month").sum("value").toDF("month", "value")

    with store.load() as load:
        load.append(MONTHS, months(spark, (100, 2)))
    unchanged_partition_files = store.snapshot().read(MONTHS, [2]).inputFiles()
    for _ in range(10):
        with store.load() as load:
            load.append(MONTHS, months(spark, (1, 1)))
            load.compact(replace(MONTHS, merge=sum_by_month))
    assert sorted(collect_tuples(store.read(MONTHS))) == [(1, 1), (9, 1), (100, 2)]
    assert store.snapshot().read(MONTHS, [2]).inputFiles() == unchanged_partition_files
    assert sorted(collect_tuples(store.read(replace(MONTHS, merge=sum_by_month)))) == [
        (10, 1),
        (100, 2),
    ]


def test_upsert_rewrites_only_files_with_matched_rows(spark, store):
    with store.load() as load:
        initial_df = months(spark, (1, 1), (2, 1), (3, 1), (4, 1)).repartitionByRange(
            2, "value"
        )
        load.append(MONTHS, initial_df)

    def upsert_and_count_rewritten_files(*changes):
        files_before = set(store.read(MONTHS).inputFiles())
        with store.load() as load:
            changes_df = months(spark, *changes)
            write_changes(
                load,
                MONTHS,
                changes_df,
                find_rows_to_replace(load, MONTHS, changes_df, "value"),
                "value",
            )
        return len(files_before - set(store.read(MONTHS).inputFiles()))

    assert [
        upsert_and_count_rewritten_files((5, 1)),
        upsert_and_count_rewritten_files((1, 2)),
    ] == [0, 1]
    assert store.unused_folders() == []
    assert upsert_and_count_rewritten_files((3, 2)) == 1
    assert sorted(collect_tuples(store.read(MONTHS))) == [
        (1, 2),
        (2, 1),
        (3, 2),
        (4, 1),
        (5, 1),
    ]
    assert len(store.unused_folders()) == 1
