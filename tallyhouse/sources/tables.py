"""Table definitions and helpers for reading them from a Parquet data directory."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Mapping, Sequence
from dataclasses import dataclass, field
from functools import cached_property

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StringType, StructField, StructType, VarcharType

from tallyhouse.config import ConfigError
from tallyhouse.sources import files

ROW_GROUP_BYTES = 128 * 1024 * 1024

_MIN_BYTES_PER_TASK = 128 * 1024


@dataclass(frozen=True, eq=False)
class Table:
    """A table's schema, constraints and storage layout.

    ``ddl`` defines the columns in SQL. Files cannot enforce ``NOT NULL``, ``VARCHAR(n)`` or the
    ``unique`` keys, so loads and audits validate these constraints using this definition.

    A table with ``merge`` is merge-on-read: it stores partial rows, which that order-independent
    function combines into one row per key on every read through a table store.
    """

    name: str
    ddl: str
    comment: str = ""
    unique: Sequence[Sequence[str]] = ()
    partition_by: str | None = None
    sort_by: Sequence[str] = ()
    format: str = "parquet"
    write_options: Mapping[str, str] = field(default_factory=dict)
    merge: Callable[[DataFrame], DataFrame] | None = None

    @cached_property
    def _declared(self) -> StructType:
        return StructType.fromDDL(self.ddl)

    @cached_property
    def schema(self) -> StructType:
        """The storage schema: nullable columns and unbounded strings, with comments preserved."""
        return StructType(
            [
                StructField(
                    column.name,
                    (
                        StringType()
                        if column.name in self.max_lengths
                        else column.dataType
                    ),
                    metadata=column.metadata,
                )
                for column in self._declared
            ]
        )

    @property
    def columns(self) -> list[str]:
        """The column names, in order."""
        return self._declared.fieldNames()

    @property
    def required(self) -> list[str]:
        """The names of the ``NOT NULL`` columns."""
        return [column.name for column in self._declared if not column.nullable]

    @property
    def max_lengths(self) -> dict[str, int]:
        """The maximum character length of each ``VARCHAR`` column."""
        return {
            column.name: column.dataType.length
            for column in self._declared
            if isinstance(column.dataType, VarcharType)
        }

    def conform(self, df: DataFrame) -> DataFrame:
        """Conform ``df`` to this table's columns, types and comments."""
        return df.to(self.schema)

    def gather(self, df: DataFrame) -> DataFrame:
        """Rebalance ``df`` so small partitions are written as one file and large ones are split."""
        return df.hint("rebalance", *([self.partition_by] if self.partition_by else []))


def table_path(data_dir: str, table: Table) -> str:
    """Return the path of a table's Parquet file or directory under ``data_dir``."""
    if not data_dir:
        raise ConfigError(f"no data folder was given to read {table.name} from")
    return f"{data_dir}/{table.name}.parquet"


def read_table(spark: SparkSession, data_dir: str, table: Table) -> DataFrame:
    """Read a table from ``data_dir`` using its declared schema."""
    return spark.read.schema(table.schema).parquet(table_path(data_dir, table))


def repartition_for_parsing(df: DataFrame, location: str, id_column: str) -> DataFrame:
    """Repartition ``df`` if its source at ``location`` has too few splits to use available cores.

    Parsing text costs far more than shuffling it. Large inputs already have enough splits and
    are returned unchanged.
    """
    spark = df.sparkSession
    file_count, size_bytes = files.count_and_size(spark, location)
    num_splits = max(file_count, size_bytes // ROW_GROUP_BYTES, 1)
    num_partitions = min(
        spark.sparkContext.defaultParallelism, size_bytes // _MIN_BYTES_PER_TASK
    )
    return (
        df.repartition(num_partitions, id_column)
        if num_partitions > 2 * num_splits
        else df
    )


def local_table(
    spark: SparkSession, rows: Iterable[Sequence], schema: StructType | str
) -> DataFrame:
    """Create a small DataFrame that has size statistics and is scanned without Python workers."""
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    records = [dict(zip(schema.fieldNames(), row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )
