"""Copy-on-write upserts that rewrite only the affected files of a stored table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.operators.joins import select_distinct_keys
from tallyhouse.session import materialize
from tallyhouse.sources.store import Load
from tallyhouse.sources.tables import Table


def find_rows_to_replace(
    load: Load, table: Table, changes: DataFrame, key: str
) -> DataFrame:
    """Return stored rows whose unique ``key`` is in the cached ``changes``, with their ``file``.

    The key range is pushed down to the scan, so no rows are read if all ids exceed the stored ones.
    """
    min_key, max_key = changes.agg(F.min(key), F.max(key)).first()
    in_range_df = load.read_with_files(table).where(
        F.col(key).between(F.lit(min_key), F.lit(max_key))
    )
    return materialize(
        in_range_df.join(select_distinct_keys(changes, [key]), key, "left_semi"),
        "replaced",
    )


def write_changes(
    load: Load, table: Table, changes: DataFrame, replaced: DataFrame, key: str
) -> None:
    """Append ``changes`` and rewrite the affected files without the ``replaced`` rows."""
    affected_files = [file for (file,) in replaced.select("file").distinct().collect()]
    output_df = changes.select(*table.columns)
    if affected_files:
        unchanged_df = load.read_parts(table, affected_files).join(
            select_distinct_keys(replaced, [key]), key, "left_anti"
        )
        output_df = output_df.unionByName(unchanged_df)
    load.replace_files(table, table.gather(output_df), affected_files)
