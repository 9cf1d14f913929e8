"""Split documents into contiguous, size-balanced shards using only built-in Spark functions.

Documents are range-partitioned by id. A prefix sum of partition sizes gives each partition's
starting offset, and a running sum within it gives each document's global byte offset. The total
byte range is then split into equal intervals. Planning shuffles only ids and sizes.
"""

from __future__ import annotations

from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyhouse.config import ConfigError
from tallyhouse.llm.staging import (
    hint_build_side,
    document_key,
    with_document_key,
    store,
    store_with_row_id,
)
from tallyhouse.operators.ordering import with_row_number
from tallyhouse.sources.tables import local_table

# Each record stores an eight-byte length in addition to its text.
RECORD_OVERHEAD_BYTES = 8


def plan_shards(docs: DataFrame, num_shards: int) -> DataFrame:
    """Assign each row of ``docs`` a zero-based ``shard`` and ``slot`` within it, in id order.

    A document goes to the shard containing its byte midpoint, so shard sizes differ from the
    mean by at most the size of the largest document. The result also has ``doc_id``, ``size``,
    ``text_crc32``, the global ``byte_offset`` and the ``key`` that `write_shards` joins on.

    Null text is treated as empty. Null ids sort first, ties on id are broken by text hash, and
    duplicate rows get consecutive positions. Few or very long documents can leave a shard empty.
    Other columns are ignored, and empty input returns no rows.
    """
    if num_shards < 1:
        raise ConfigError("there must be at least one shard")
    content = F.coalesce("text", F.lit("")).cast("binary")
    doc_sizes = docs.select(
        document_key().alias("key"),
        (F.length(content).cast("long") + RECORD_OVERHEAD_BYTES).alias("size"),
        F.crc32(content).alias("text_crc32"),
    )
    # Materialise partition ids so the sampled ranges stay stable across later steps and retries.
    partitioned = store_with_row_id(doc_sizes, "sizes").repartitionByRange("key", "row")
    partitioned = store(
        partitioned.withColumn("part", F.spark_partition_id()), "ranges"
    )
    partition_offsets, total_bytes = _compute_partition_offsets(partitioned)

    window = Window.partitionBy("part").orderBy("key", "row")
    assignments = (
        partitioned.join(F.broadcast(partition_offsets), "part")
        .withColumns(
            {
                "byte_offset": F.col("bytes_before")
                + F.sum("size").over(window)
                - F.col("size"),
                "position": F.col("rows_before") + F.row_number().over(window),
            }
        )
        .withColumn("shard", _shard_by_midpoint(num_shards, total_bytes))
    )
    shard_starts = assignments.groupBy("shard").agg(F.min("position").alias("first"))
    return assignments.join(F.broadcast(shard_starts), "shard").select(
        "key.doc_id",
        "size",
        "text_crc32",
        "shard",
        (F.col("position") - F.col("first")).alias("slot"),
        "byte_offset",
        "key",
    )


def write_shards(docs: DataFrame, plan: DataFrame, output_dir: str) -> None:
    """Write one Parquet file per shard to a new ``output_dir``.

    Files contain ``slot`` and ``document``, sorted by slot. Rows with the same id and text each
    fill one of the slots planned for their key.
    """
    (
        _join_to_slots(
            with_document_key(docs),
            store(plan.select("key", "shard", "slot"), "places"),
        )
        .select("shard", "slot", "document")
        .repartition("shard")
        .sortWithinPartitions("shard", "slot")
        .write.parquet(output_dir, partitionBy="shard")
    )


def _join_to_slots(docs: DataFrame, slots: DataFrame) -> DataFrame:
    """Join ``docs`` to ``slots`` one-to-one on key, using row numbers to pair duplicate keys."""
    duplicate_keys = store(
        slots.groupBy("key").count().where("count > 1").select("key"), "repeated"
    )
    if duplicate_keys.isEmpty():
        return docs.join(hint_build_side(slots), "key")
    unique_key_slots = store(
        slots.join(hint_build_side(duplicate_keys), "key", "left_anti"), "places"
    )
    duplicate_key_slots = store(
        slots.join(hint_build_side(duplicate_keys), "key", "left_semi"), "places"
    )
    duplicate_docs = store_with_row_id(
        docs.join(hint_build_side(duplicate_keys), "key", "left_semi"), "twins"
    )
    matched_duplicates = with_row_number(
        duplicate_docs, "rank", ["row"], keys=["key"]
    ).join(
        with_row_number(duplicate_key_slots, "rank", ["shard", "slot"], keys=["key"]),
        ["key", "rank"],
    )
    return docs.join(hint_build_side(unique_key_slots), "key").unionByName(
        matched_duplicates.drop("row", "rank")
    )


def _compute_partition_offsets(partitioned: DataFrame) -> tuple[DataFrame, int]:
    """Return each partition's starting byte and row offsets, and the total size in bytes."""
    totals = sorted(
        partitioned.groupBy("part").agg(F.sum("size"), F.count("*")).collect()
    )
    *bytes_before, total_bytes = accumulate((size for _, size, _ in totals), initial=0)
    *rows_before, _ = accumulate((count for _, _, count in totals), initial=0)
    offsets = zip(
        (partition_id for partition_id, _, _ in totals),
        bytes_before,
        rows_before,
        strict=True,
    )
    schema = "part int, bytes_before long, rows_before long"
    return local_table(partitioned.sparkSession, offsets, schema), total_bytes


def _shard_by_midpoint(num_shards: int, total_bytes: int) -> Column:
    twice_midpoint = (2 * F.col("byte_offset") + F.col("size")).cast("decimal(25,0)")
    return F.call_function(
        "div", twice_midpoint * num_shards, F.lit(2 * total_bytes or 1)
    ).cast("int")
