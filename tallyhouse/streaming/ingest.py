"""Streaming ingestion from spool files to the topic, then to the archive, points and quarantine."""

from __future__ import annotations

import time
from contextlib import ExitStack

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from tallyhouse.functions.numbers import MONEY, sum_or_zero
from tallyhouse.operators.stacking import union_by_name
from tallyhouse.sources.text_files import require_readable_spool, stream_spool
from tallyhouse.sources.topics import MESSAGES, Topic, topic_from_config
from tallyhouse.streaming.archive import RawArchive
from tallyhouse.streaming.consumers import Consumer
from tallyhouse.streaming.points import TransactionPoints

_POLL_INTERVAL_SECONDS = 60


class SpoolForwarder(Consumer):
    """Publishes the raw lines in ``spool`` to the topic, each with its source file name.

    ``topic`` defaults to the configured topic, falling back to a message table in ``folder`` so
    that any other streaming job can use ``folder`` as its data directory. An unreadable file is
    never skipped: it fails the job once the backlog is processed, or within a minute.
    """

    table = MESSAGES

    def __init__(
        self, spark: SparkSession, spool: str, folder: str, topic: Topic | None = None
    ):
        super().__init__(spark, folder)
        self.spool = spool
        self.topic = topic or topic_from_config(spark, self.folder)
        self._checked_at = time.monotonic()

    def check(self, at_end: bool = False) -> None:
        if at_end or time.monotonic() - self._checked_at > _POLL_INTERVAL_SECONDS:
            require_readable_spool(self.spark, self.spool)
            self._checked_at = time.monotonic()

    def writer(self, messages: DataFrame) -> DataStreamWriter:
        return self.topic.publisher(messages)

    def result(self) -> DataFrame:
        topic_name = F.lit(self.topic.name).alias("topic")
        return self.topic.history().select(topic_name, "source_file", "payload")


class StreamingPipeline:
    """Starts and stops all stages of the ingestion pipeline together.

    Each stage has its own checkpoint, so it resumes independently after a restart.
    """

    def __init__(
        self, spark: SparkSession, spool: str, folder: str, topic: Topic | None = None
    ):
        self.spark = spark
        self.spool = spool
        self.forwarder = SpoolForwarder(spark, spool, folder, topic)
        self.archive = RawArchive(spark, folder, by_source=True)
        self.points = TransactionPoints(spark, folder)

    def run(self, interval: str | None = None) -> None:
        """Trigger every ``interval`` until any stage ends; if unset, drain the spool and stop."""
        with ExitStack() as stack:

            def start_stage(stage: Consumer, source: DataFrame) -> StreamingQuery:
                query = stage.start(source, interval)
                stack.callback(query.stop)
                return query

            spool_query = start_stage(
                self.forwarder, stream_spool(self.spark, self.spool)
            )
            if not interval:
                spool_query.awaitTermination()
            messages = self.forwarder.topic.stream(from_start=True)
            queries = [
                spool_query,
                start_stage(self.archive, messages),
                start_stage(self.points, messages),
            ]
            should_stop = any if interval else all
            while not should_stop([query.awaitTermination(1) for query in queries]):
                self.forwarder.check()
            self.forwarder.check(at_end=True)

    def line_counts(self) -> DataFrame:
        """Count each stage's lines per spool file. No data was lost if the counts reconcile."""
        null_amount = F.lit(None).cast("double").alias("amount")
        stages = {
            "topic_count": self.forwarder.result().select("source_file", null_amount),
            "archived_count": self.archive.result().select("source_file", null_amount),
            "point_count": self.points.result_with_source().select(
                "source_file", "amount"
            ),
            "rejected_count": self.points.quarantined().select(
                "source_file", null_amount
            ),
        }
        lines = union_by_name(
            df.withColumn("stage", F.lit(name)) for name, df in stages.items()
        )
        return lines.groupBy("source_file").agg(
            *(F.count_if(F.col("stage") == name).alias(name) for name in stages),
            sum_or_zero(F.col("amount").cast(MONEY)).alias("point_amount"),
        )
