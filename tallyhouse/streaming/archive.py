"""Archive the topic as raw text and replay the archive into a typed event history."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from tallyhouse.functions.measures import count_and_total
from tallyhouse.functions.times import TEN_MINUTES, floor_time, format_utc_timestamp
from tallyhouse.plans.warehouse.star import Period
from tallyhouse.session import cached
from tallyhouse.sources.store import TableStore
from tallyhouse.sources.tables import Table, local_table
from tallyhouse.streaming.consumers import FileConsumer
from tallyhouse.streaming.events import EVENT_FIELDS, decode, event_date, event_ddl

EVENT_HISTORY = Table(
    "event_history",
    f"{event_ddl()}, event_date date",
    "Archived events under the UTC date on which they happened",
    partition_by="event_date",
    sort_by=["transaction_date"],
)

UNREADABLE_LINES = Table(
    "unreadable_lines",
    "bucket_start timestamp, reason string, payload string",
    "Archived lines that are no events",
)

# Partition values use the ISO-8601 basic format, which needs no escaping: 20231229T081000Z.
_BUCKET_FORMAT = "yyyyMMdd'T'HHmmssX"
# Line readers strip a BOM from the start of a file, so payloads that begin with one are written
# to a separate partition next to their bucket's and read back in wholetext mode.
_BYTE_ORDER_MARK = "\ufeff"
_BOM_SUFFIX = "-marked"


class RawArchive(FileConsumer):
    """Writes raw payloads as uncompressed text, partitioned into ten-minute arrival buckets.

    With ``by_source``, each bucket is also partitioned by spool file, so lines can be traced back
    to their source.
    """

    table = Table("archive", "value string, bucket string", format="text")

    def __init__(self, spark: SparkSession, folder: str, by_source: bool = False):
        super().__init__(spark, folder)
        self._subfolders = ["source_file"] if by_source else []

    def transform(self, messages: DataFrame) -> DataFrame:
        bucket = F.translate(
            format_utc_timestamp(floor_time(F.col("arrived_at"), TEN_MINUTES)), "-:", ""
        )
        has_bom = F.col("payload").startswith(_BYTE_ORDER_MARK)
        bucket = F.concat(bucket, F.when(has_bom, _BOM_SUFFIX).otherwise(""))
        lines = messages.select("payload", bucket.alias("bucket"), *self._subfolders)
        # Rebalance so a small bucket becomes one file and a large one is split across tasks.
        return lines.hint("rebalance", "bucket", *self._subfolders)

    def writer(self, messages: DataFrame) -> DataStreamWriter:
        sink = self._sink(self.transform(messages)).option("compression", "none")
        return sink.partitionBy("bucket", *self._subfolders)

    def result(self) -> DataFrame:
        ddl = ", ".join(
            [self.table.ddl, *(f"{name} string" for name in self._subfolders)]
        )
        # Partition columns cannot be discovered until the first line has been written.
        has_lines = "bucket" in self.spark.read.text(self.path).columns
        lines = self._lines(ddl) if has_lines else local_table(self.spark, [], ddl)
        bucket = F.replace(F.col("bucket"), F.lit(_BOM_SUFFIX))
        return lines.select(
            F.to_timestamp(bucket, _BUCKET_FORMAT).alias("bucket_start"),
            F.col("value").alias("payload"),
            *self._subfolders,
        )

    def _lines(self, ddl: str) -> DataFrame:
        has_bom = F.col("bucket").endswith(_BOM_SUFFIX)
        bom_files = (
            self.spark.read.schema(ddl).text(self.path, wholetext=True).where(has_bom)
        )
        bom_lines = bom_files.withColumn(
            "value", F.explode(F.array_remove(F.split("value", "\n"), ""))
        )
        return self._stored(ddl).where(~has_bom).unionByName(bom_lines)


def replay(lines: DataFrame, history: TableStore, period: Period | None = None) -> None:
    """Decode archived lines and overwrite the history partitions for their event dates.

    ``lines`` should be the whole archive even when ``period`` limits the dates to overwrite,
    since an event can arrive days late.
    """
    is_valid = F.col("reason").isNull()
    decoded = decode(lines).select(
        *EVENT_FIELDS,
        event_date(),
        "bucket_start",
        "reason",
        F.when(~is_valid, F.col("payload")).alias("payload"),
    )
    if period:
        decoded = decoded.where(~is_valid | period.holds(F.col("event_date")))
    with cached(decoded), history.load() as load:
        load.replace_partitions(EVENT_HISTORY, decoded.where(is_valid))
        load.replace(
            UNREADABLE_LINES, UNREADABLE_LINES.gather(decoded.where(~is_valid))
        )


def history_summary(history: TableStore) -> DataFrame:
    """Return the event count, total amount and time range per date and transaction type."""
    return (
        history.read(EVENT_HISTORY)
        .groupBy("event_date", "transaction_type")
        .agg(
            *count_and_total("event_count"),
            F.min("transaction_date").alias("first_time"),
            F.max("transaction_date").alias("last_time"),
        )
    )
