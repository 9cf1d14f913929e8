"""Run vectorised code in Spark tasks, slicing Arrow batches to bound worker memory."""

from __future__ import annotations

import io
import threading
import zipfile
from collections.abc import Callable, Iterable, Iterator, Sequence
from contextlib import AbstractContextManager
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tallyhouse.llm.arrays import find_run_offsets
from tallyhouse.session import overriding, work_folder
from tallyhouse.sources import files

SLICE_BYTES = 2 * 1024 * 1024

Columns = Sequence[pa.Array | np.ndarray]

_ROW_OVERHEAD_BYTES = 256
_LIBRARY_ARCHIVE = "tallyhouse-library.zip"

_LIBRARY_UPLOAD_LOCK = threading.Lock()


def valid_utf8_text() -> Column:
    """Return the ``text`` column with invalid UTF-8 replaced, as Arrow requires."""
    return F.make_valid_utf8(F.col("text").cast("string")).alias("text")


def limit_arrow_batch_size(spark: SparkSession) -> AbstractContextManager[None]:
    """Return a context manager that limits its actions' Arrow batches to about `SLICE_BYTES`.

    Spark's default batches reach 64 MB, and a task holds several off-heap copies of each.
    """
    return overriding(
        spark, {"spark.sql.execution.arrow.maxBytesPerBatch": str(SLICE_BYTES)}
    )


def map_texts(
    docs: DataFrame,
    func: Callable[[pa.Array], Columns],
    schema: str,
    keep_cols: Sequence[Column | str],
    slice_bytes: int = SLICE_BYTES,
) -> DataFrame:
    """Return one row per document: ``keep_cols`` followed by the output of ``func`` on its text."""
    fields = [*docs.select(*keep_cols).schema, *StructType.fromDDL(schema)]
    input_df = docs.select(*keep_cols, valid_utf8_text()).toDF(
        *(f"kept_{n}" for n in range(len(keep_cols))), "text"
    )

    def process_batch(batch: pa.RecordBatch) -> Columns:
        return [*batch.columns[:-1], *func(batch["text"])]

    return map_slices(input_df, process_batch, StructType(fields), slice_bytes)


def map_slices(
    df: DataFrame,
    func: Callable[[pa.RecordBatch], Columns],
    schema: StructType | str,
    slice_bytes: int = SLICE_BYTES,
) -> DataFrame:
    """Apply ``func`` to batch slices of about ``slice_bytes``, each with at least one row."""
    return _map_in_arrow(
        df, lambda batches: map(func, _iter_slices(batches, slice_bytes)), schema
    )


def map_groups(
    df: DataFrame,
    keys: Sequence[str],
    func: Callable[[pa.RecordBatch, np.ndarray], Columns],
    schema: str,
    order: Sequence[str] = (),
    num_partitions: int | None = None,
) -> DataFrame:
    """Apply ``func`` to batches of complete groups, passing each batch and its group offsets.

    Unlike `applyInArrow`, this has no per-group call overhead. ``keys`` must be integer columns,
    and the caller must ensure that each group fits in a task's memory.
    """

    def process_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[Columns]:
        for batch in _iter_complete_groups(_iter_slices(batches, SLICE_BYTES), keys):
            yield func(batch, _find_group_offsets(batch, keys))

    # An explicit count stops Spark from coalescing partitions that are small but costly to process.
    partitioned = df.repartition(
        num_partitions or get_shuffle_partitions(df.sparkSession), *keys
    )
    return _map_in_arrow(
        partitioned.sortWithinPartitions(*keys, *order), process_partition, schema
    )


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the session's configured number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def _map_in_arrow(
    df: DataFrame,
    func: Callable[[Iterable[pa.RecordBatch]], Iterable[Columns]],
    schema: StructType | str,
) -> DataFrame:
    with _LIBRARY_UPLOAD_LOCK:
        _ship_library(df.sparkSession)
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    arrow_schema = to_arrow_schema(schema)

    def to_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for columns in func(batches):
            yield pa.RecordBatch.from_arrays(list(columns), schema=arrow_schema)

    return df.mapInArrow(to_batches, schema)


def _iter_slices(
    batches: Iterable[pa.RecordBatch], slice_bytes: int
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        row_sizes = sum(
            map(_estimate_row_bytes, batch.columns),
            np.full(len(batch), _ROW_OVERHEAD_BYTES),
        )
        for start, end in pairwise(
            find_run_offsets(np.cumsum(row_sizes) // slice_bytes)
        ):
            yield batch.slice(start, end - start)


def _estimate_row_bytes(column: pa.Array) -> np.ndarray | int:
    if column.type in (pa.string(), pa.large_string(), pa.binary(), pa.large_binary()):
        return pc.binary_length(column).fill_null(0).to_numpy()
    return column.nbytes // max(len(column), 1)


def _iter_complete_groups(
    slices: Iterable[pa.RecordBatch], keys: Sequence[str]
) -> Iterator[pa.RecordBatch]:
    buffer = []
    for batch in slices:
        last_group_start = _find_group_offsets(batch, keys)[-2]
        is_same_group = not buffer or all(
            buffer[-1][key][-1] == batch[key][-1] for key in keys
        )
        if last_group_start or not is_same_group:
            yield pa.concat_batches([*buffer, batch.slice(0, last_group_start)])
            buffer = []
        buffer.append(batch.slice(last_group_start))
    if buffer:
        yield pa.concat_batches(buffer)


def _find_group_offsets(batch: pa.RecordBatch, keys: Sequence[str]) -> np.ndarray:
    return find_run_offsets(*(batch[key].to_numpy() for key in keys))


def _ship_library(spark: SparkSession) -> None:
    """Send this library to the workers once, so that it need not be installed on them."""
    sc = spark.sparkContext
    if any(name.endswith(_LIBRARY_ARCHIVE) for name in sc.listFiles):
        return
    package_dir = Path(__file__).parents[1]
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w") as archive:
        for module in sorted(package_dir.rglob("*.py")):
            archive.writestr(
                str(module.relative_to(package_dir.parent)), module.read_bytes()
            )
    archive_path = f"{work_folder(spark, 'library')}/{_LIBRARY_ARCHIVE}"
    files.write_bytes(spark, archive_path, buffer.getvalue())
    sc.addPyFile(files.qualify_uri(spark, archive_path))
