"""The transaction topic, backed by either Kafka or durable file storage."""

from __future__ import annotations

from collections.abc import Mapping
from typing import Protocol

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from tallyhouse.config import get_config_section
from tallyhouse.operators.ordering import first_per_key
from tallyhouse.sources import files
from tallyhouse.sources.tables import ROW_GROUP_BYTES, Table, table_path
from tallyhouse.sources.text_files import ANY_FILE_AGE, with_line_numbers

DEFAULT_TOPIC = "finance"
DEFAULT_RESEND_HORIZON = "1 hour"
BATCH_BYTES_PER_CORE = 256 * 1024 * 1024

MESSAGES = Table(
    "stream_messages",
    "message_id bigint, source_file string, arrived_at timestamp, payload string",
    "Raw lines as they reach the topic",
)

_FILE_BATCH_LIMITS = {"maxFilesPerTrigger", "maxBytesPerTrigger"}
_FILE_HEADER = "file"
_LINE_HEADER = "line"
_OFFSET_BITS = 48


class Topic(Protocol):
    """Interface for publishing raw lines and consuming them as `MESSAGES` rows."""

    name: str

    def stream(self, from_start: bool = False) -> DataFrame:
        """Read messages as a stream; ``from_start`` begins at the earliest retained message."""

    def history(self) -> DataFrame:
        """Read all retained messages as a batch DataFrame."""

    def publisher(self, df: DataFrame) -> DataStreamWriter:
        """Return a stream writer that publishes lines from `stream_spool`."""


class FolderTopic:
    """A topic backed by Parquet files. Publishing is exactly-once and consumers skip no messages.

    ``options`` are Spark file source options, such as ``maxFilesPerTrigger``. With ``spread``, a
    single small file is repartitioned across all cores so it is not decoded on just one. A
    directory is never repartitioned, since it grows and each micro-batch is already split by file.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        name: str = DEFAULT_TOPIC,
        options: Mapping[str, str] | None = None,
        spread: bool = True,
    ):
        self.spark = spark
        self.path = path
        self.name = name
        self.options = {**ANY_FILE_AGE, **(options or {})}
        self.spread = spread

    def stream(self, from_start: bool = False) -> DataFrame:
        location = self.path
        if files.is_file(self.spark, location):
            # The file stream source only accepts directories and glob patterns.
            folder, _, name = location.rpartition("/")
            location = f"{folder}/{{{name}}}"
        reader = self.spark.readStream.schema(MESSAGES.schema).options(**self.options)
        return self._messages(reader.parquet(location))

    def history(self) -> DataFrame:
        return self._messages(
            self.spark.read.schema(MESSAGES.schema).parquet(self.path)
        )

    def publisher(self, df: DataFrame) -> DataStreamWriter:
        messages_df = df.select(
            "source_file", F.current_timestamp().alias("arrived_at"), "payload"
        )
        return messages_df.writeStream.format("parquet").option("path", self.path)

    def _messages(self, raw_df: DataFrame) -> DataFrame:
        """Fill in missing message IDs from the file name and row index, which act as an offset."""
        file_base = F.shiftrightunsigned(F.xxhash64("_metadata.file_name"), 2)
        message_id = F.coalesce("message_id", file_base + F.col("_metadata.row_index"))
        messages_df = raw_df.withColumn("message_id", message_id)
        cores = self.spark.sparkContext.defaultParallelism
        if self.spread and files.is_file(self.spark, self.path):
            _, size_bytes = files.count_and_size(self.spark, self.path)
            if size_bytes < cores * ROW_GROUP_BYTES // 2:
                return messages_df.repartition(cores, "message_id")
        return messages_df


class KafkaTopic:
    """A Kafka topic. Requires Spark's Kafka connector on the classpath.

    Task and batch retries resend records, so each record carries its source file and line number,
    which readers use to deduplicate within ``dedup_window``. Identical payloads from different
    lines are preserved. ``options`` are connector options, such as ``maxOffsetsPerTrigger``.
    """

    def __init__(
        self,
        spark: SparkSession,
        servers: str,
        name: str = DEFAULT_TOPIC,
        options: Mapping[str, str] | None = None,
        dedup_window: str = DEFAULT_RESEND_HORIZON,
    ):
        self.spark = spark
        self.name = name
        self.resend_horizon = dedup_window
        self.options = {"kafka.bootstrap.servers": servers, **(options or {})}

    def stream(self, from_start: bool = False) -> DataFrame:
        starting_offsets = "earliest" if from_start else "latest"
        options = {
            "startingOffsets": starting_offsets,
            **self.options,
            **self._subscription(),
        }
        raw_df = self.spark.readStream.format("kafka").options(**options).load()
        # Watermark on processing time so that no record is dropped as late data.
        return from_kafka_records(
            raw_df.withColumns(
                {"identity": _deduplication_key(), "read_at": F.current_timestamp()}
            )
            .withWatermark("read_at", self.resend_horizon)
            .dropDuplicatesWithinWatermark(["identity"])
        )

    def history(self) -> DataFrame:
        options = {
            "startingOffsets": "earliest",
            **self._connection(),
            **self._subscription(),
        }
        raw_df = self.spark.read.format("kafka").options(**options).load()
        keyed_df = raw_df.withColumn("identity", _deduplication_key())
        return from_kafka_records(
            first_per_key(keyed_df, ["identity"], ["timestamp", "partition", "offset"])
        )

    def publisher(self, df: DataFrame) -> DataStreamWriter:
        def write_batch(batch_df: DataFrame, batch_id: int) -> None:
            records_df = to_kafka_records(with_line_numbers(batch_df, "source_file"))
            records_df.write.format("kafka").options(
                topic=self.name, **self._connection()
            ).save()

        return df.writeStream.foreachBatch(write_batch)

    def _connection(self) -> dict[str, str]:
        return {
            key: value
            for key, value in self.options.items()
            if key.startswith("kafka.")
        }

    def _subscription(self) -> dict[str, str]:
        return {"subscribe": self.name, "includeHeaders": "true"}


def topic_from_config(
    spark: SparkSession, data_dir: str, paced: bool = True, decoded: bool = True
) -> Topic:
    """Create a topic from the ``topic`` config section.

    Uses Kafka if ``servers`` is set, otherwise ``path`` or the message table in ``data_dir``.
    All keys other than these, ``name`` and ``resendHorizon`` are passed as source options.

    For file-backed topics, ``paced`` rate-limits a large backlog to micro-batches that fit in the
    cache and are cheap to retry. If ``decoded`` is false, messages are not repartitioned for
    decoding.
    """
    options = get_config_section(spark, "topic")
    name = options.pop("name", DEFAULT_TOPIC)
    path = options.pop("path", None)
    if servers := options.pop("servers", None):
        dedup_window = options.pop("resendHorizon", DEFAULT_RESEND_HORIZON)
        return KafkaTopic(spark, servers, name, options, dedup_window)
    if not paced:
        options = {
            key: value
            for key, value in options.items()
            if key not in _FILE_BATCH_LIMITS
        }
    elif not options.keys() & _FILE_BATCH_LIMITS:
        cores = spark.sparkContext.defaultParallelism
        options["maxBytesPerTrigger"] = str(cores * BATCH_BYTES_PER_CORE)
    return FolderTopic(
        spark, path or table_path(data_dir, MESSAGES), name, options, decoded
    )


def to_kafka_records(lines_df: DataFrame) -> DataFrame:
    """Convert lines to Kafka records.

    The file name goes in a header because using it as the key would create a hot partition.
    """
    headers = [
        F.struct(
            F.lit(key).alias("key"),
            F.col(name).cast("string").cast("binary").alias("value"),
        )
        for key, name in ((_FILE_HEADER, "source_file"), (_LINE_HEADER, "line_no"))
    ]
    return lines_df.select(
        F.col("payload").cast("binary").alias("value"),
        F.array(*headers).alias("headers"),
    )


def from_kafka_records(records_df: DataFrame) -> DataFrame:
    """Convert Kafka records to `MESSAGES` rows, deriving the ID from the partition and offset."""
    partition_base = F.shiftleft(F.col("partition").cast("bigint"), _OFFSET_BITS)
    return records_df.select(
        (partition_base + F.col("offset")).alias("message_id"),
        _get_header(_FILE_HEADER).alias("source_file"),
        F.col("timestamp").alias("arrived_at"),
        F.coalesce(F.col("value").cast("string"), F.lit("")).alias("payload"),
    )


def _deduplication_key() -> Column:
    """Build a key from the line and file headers, or offset and partition for other producers."""
    line_key = F.concat(
        _get_header(_LINE_HEADER), F.lit(" of "), _get_header(_FILE_HEADER)
    )
    return F.coalesce(line_key, F.concat_ws(" in ", "offset", "partition"))


def _get_header(key: str) -> Column:
    matching = F.filter("headers", lambda header: header["key"] == key)
    return F.get(matching, 0)["value"].cast("string")
