"""Unions of DataFrames with matching columns, and per-table row counts."""

from __future__ import annotations

from collections.abc import Iterable, Mapping
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def union_by_name(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union one or more DataFrames by column name, keeping duplicates."""
    return reduce(DataFrame.unionByName, dfs)


def count_rows_per_table(
    tables: Mapping[tuple, DataFrame], *label_columns: str
) -> DataFrame:
    """Return one row per table, with the labels from its mapping key and its ``row_count``."""
    return union_by_name(
        df.agg(*map(F.lit, labels), F.count("*")).toDF(*label_columns, "row_count")
        for labels, df in tables.items()
    )
