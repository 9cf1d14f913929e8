"""Base classes for streaming jobs. Each job keeps its checkpoint and output under one folder.

Writes to that folder are exactly-once: stopping a job at any point and restarting it on the
same folder neither loses nor duplicates a message.
"""

from __future__ import annotations

import logging
import time
from abc import ABC, abstractmethod

from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from tallyhouse.sources.store import Load, TableStore
from tallyhouse.sources.tables import Table
from tallyhouse.streaming.events import REJECTED_MESSAGES, quarantine_columns

logger = logging.getLogger(__name__)

_POLL_SECONDS = 1


class Consumer(ABC):
    """A checkpointed streaming job whose main output is ``table``."""

    table: Table

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder.rstrip("/")

    @abstractmethod
    def writer(self, messages: DataFrame) -> DataStreamWriter:
        """Build the stream writer with the job's transformation and sink."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the output written so far. Safe to read while the job is running."""

    def is_finished(self) -> bool:
        """Return whether the job should stop consuming messages."""
        return False

    def check(self, at_end: bool = False) -> None:
        """Raise if input is missing. Polled while the job runs, then called with ``at_end``."""

    def start(self, messages: DataFrame, interval: str | None = None) -> StreamingQuery:
        """Trigger a micro-batch every ``interval``; if unset, process the backlog and stop."""
        trigger = {"processingTime": interval} if interval else {"availableNow": True}
        checkpoint = f"{self.folder}/_checkpoints/{self.table.name}"
        return (
            self.writer(messages)
            .trigger(**trigger)
            .start(checkpointLocation=checkpoint)
        )

    def run(
        self,
        messages: DataFrame,
        interval: str | None = None,
        restarts: int = 0,
        pause_seconds: float = 30,
    ) -> None:
        """Start the job and await termination, restarting on failure up to ``restarts`` times."""
        for restarts_left in range(restarts, -1, -1):
            query = self.start(messages, interval)
            try:
                finished = False
                while not query.awaitTermination(_POLL_SECONDS) and not finished:
                    self.check()
                    finished = self.is_finished()
                self.check(at_end=True)
                return
            except StreamingQueryException:
                if not restarts_left:
                    raise
                logger.exception(
                    "%s failed and resumes in %s s", self.table.name, pause_seconds
                )
            finally:
                query.stop()
            time.sleep(pause_seconds)


class FileConsumer(Consumer):
    """Appends the output of a stateless transformation to ``table`` using Spark's file sink."""

    @abstractmethod
    def transform(self, messages: DataFrame) -> DataFrame:
        """Transform messages into the rows to write."""

    @property
    def path(self) -> str:
        """The output directory."""
        return f"{self.folder}/{self.table.name}"

    def writer(self, messages: DataFrame) -> DataStreamWriter:
        return self._sink(self.transform(messages).select(*self.table.columns))

    def result(self) -> DataFrame:
        return self._stored(self.table.ddl)

    def _sink(self, df: DataFrame) -> DataStreamWriter:
        return df.writeStream.format(self.table.format).option("path", self.path)

    def _stored(self, ddl: str) -> DataFrame:
        return self.spark.read.schema(ddl).load(self.path, self.table.format)


class QuarantiningConsumer(FileConsumer):
    """Writes valid rows to ``route=accepted`` and rejected rows to ``route=quarantine``.

    `transform` returns all decoded messages. A single sink writes both partitions, so each
    payload is decoded once and the two outputs always cover the same input.
    """

    def writer(self, messages: DataFrame) -> DataStreamWriter:
        route = F.when(F.col("reason").isNull(), "accepted").otherwise("quarantine")
        data_columns = [
            name for name in self.table.columns if name not in REJECTED_MESSAGES.columns
        ]
        df = self.transform(messages).select(
            *quarantine_columns(), *data_columns, route.alias("route")
        )
        return self._sink(df).partitionBy("route")

    def result(self) -> DataFrame:
        return self._route("accepted", self.table.ddl)

    def result_with_source(self) -> DataFrame:
        """Return the accepted rows, each with the ``source_file`` of its message."""
        return self._route("accepted", f"{self.table.ddl}, source_file string")

    def quarantined(self) -> DataFrame:
        """Return the rejected messages."""
        return self._route("quarantine", REJECTED_MESSAGES.ddl)

    def _route(self, route: str, ddl: str) -> DataFrame:
        return (
            self._stored(f"{ddl}, route string")
            .where(F.col("route") == route)
            .drop("route")
        )


class StoreConsumer(Consumer):
    """Commits each micro-batch to a table store together with its batch ID."""

    output_mode = "append"

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        self.store = TableStore(spark, folder)

    @abstractmethod
    def transform(self, messages: DataFrame) -> DataFrame:
        """Build the streaming DataFrame whose micro-batches are passed to `apply`."""

    @abstractmethod
    def apply(self, load: Load, batch: DataFrame) -> None:
        """Write one micro-batch. All writes to ``load`` are committed atomically."""

    def writer(self, messages: DataFrame) -> DataStreamWriter:
        df = self.transform(messages)
        return df.writeStream.outputMode(self.output_mode).foreachBatch(self.publish)

    def result(self) -> DataFrame:
        return self.store.read(self.table)

    def publish(self, batch: DataFrame, batch_id: int) -> None:
        """Apply a batch idempotently, skipping a replay of the last committed batch."""
        progress_key = f"{self.table.name}.batch"
        with self.store.load() as load:
            last_batch_id = load.progress.get(progress_key, -1)
            if batch_id > last_batch_id:
                self.apply(load, batch)
                load.progress[progress_key] = batch_id
            elif batch_id == last_batch_id:
                # Spark's state store only advances if the batch is evaluated.
                batch.write.format("noop").mode("append").save()
            else:
                raise RuntimeError(
                    f"the checkpoint in {self.folder} is older than its tables"
                )


class MergingConsumer(StoreConsumer):
    """Maintains a merge-on-read table whose ``merge`` gives every reader one row per key.

    Each batch appends its own merged rows, so write cost scales with the changes rather than the
    table size, and a key can be updated however late its message arrives. Appends are compacted
    as they accumulate.
    """

    def apply(self, load: Load, batch: DataFrame) -> None:
        load.append(self.table, self.table.merge(batch))
        load.compact(self.table)
