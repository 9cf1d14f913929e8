"""Deliver the topic's events as data points to a remote time-series service."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.config import require_settings, get_config_section
from tallyhouse.functions.numbers import zero_if_null
from tallyhouse.functions.times import HOUR, floor_time
from tallyhouse.session import cached
from tallyhouse.sources import files
from tallyhouse.sources.point_service import BulkWriter, FolderEndpoint, HttpEndpoint
from tallyhouse.sources.store import Load
from tallyhouse.sources.tables import Table
from tallyhouse.streaming.consumers import MergingConsumer
from tallyhouse.streaming.events import REJECTED_MESSAGES, decode, quarantine_columns
from tallyhouse.streaming.points import AMOUNT_KEYS, with_amount_line, with_point_line

DEFAULT_BUCKET = "finance"

_SERVICE_KEYS = ("url", "org", "bucket", "token")


def _points_per_outcome(rows: DataFrame) -> DataFrame:
    by_outcome = rows.groupBy("hour_start", "refusal", "refused_line")
    return by_outcome.agg(F.sum("points").alias("points"))


class PointDelivery(MergingConsumer):
    """Sends one point per event from the executors and logs the delivery outcomes.

    A batch is committed only once every request has received a response. An outage that exhausts
    the retries fails the job, which resumes from that batch on restart. Lines rejected by the
    service are recorded in the log and do not block the others.
    """

    table = Table(
        "delivery_log",
        "hour_start timestamp, refusal string, refused_line string, points bigint",
        merge=_points_per_outcome,
    )

    def __init__(
        self, spark: SparkSession, folder: str, service: BulkWriter | None = None
    ):
        """Use ``service`` if given, else the ``points`` config, else an outbox folder."""
        super().__init__(spark, folder)
        self.outbox = f"{self.folder}/outbox/{DEFAULT_BUCKET}"
        self.service = service or BulkWriter(self._configured_endpoint())

    def lines(self, messages: DataFrame) -> DataFrame:
        """Decode the messages and add the ``line`` to send for each."""
        return with_point_line(decode(messages))

    def transform(self, messages: DataFrame) -> DataFrame:
        hour = floor_time(F.col("transaction_date"), HOUR).alias("hour_start")
        return self.lines(messages).select(*quarantine_columns(), hour, "line")

    def apply(self, load: Load, batch: DataFrame) -> None:
        with cached(batch):
            load.append(REJECTED_MESSAGES, batch.where(F.col("reason").isNotNull()))
            load.compact(REJECTED_MESSAGES)
            points = batch.where("reason IS NULL").select(
                "message_id", "hour_start", "line"
            )
            refused_line = F.when(F.col("refusal").isNotNull(), F.col("line"))
            outcomes = self.service.deliver(points).withColumns(
                {"refused_line": refused_line, "points": F.lit(1)}
            )
            super().apply(load, outcomes)

    def result(self) -> DataFrame:
        """Return the delivered and rejected point counts per UTC hour of event time."""
        is_delivered = F.col("refusal").isNull()
        return (
            self.store.read(self.table)
            .groupBy("hour_start")
            .agg(
                zero_if_null(F.sum(F.when(is_delivered, F.col("points")))).alias(
                    "delivered_points"
                ),
                zero_if_null(F.sum(F.when(~is_delivered, F.col("points")))).alias(
                    "refused_points"
                ),
            )
        )

    def refused_lines(self) -> DataFrame:
        """Return the lines rejected by the service, with its error responses."""
        return super().result().where(F.col("refusal").isNotNull())

    def outbox_lines(self) -> DataFrame:
        """Return the ``bucket`` and ``line`` of every point written to the fallback outbox."""
        lines = self.spark.read.text(self.outbox)
        return lines.select(
            F.lit(DEFAULT_BUCKET).alias("bucket"), F.col("value").alias("line")
        )

    def _configured_endpoint(self) -> HttpEndpoint | FolderEndpoint:
        if settings := get_config_section(self.spark, "points"):
            require_settings(settings, "points", *_SERVICE_KEYS)
            return HttpEndpoint(*(settings[key] for key in _SERVICE_KEYS))
        files.make_folder(self.spark, self.outbox)
        return FolderEndpoint(files.to_pyarrow_uri(self.spark, self.outbox))


class AmountPointDelivery(PointDelivery):
    """Delivers lightweight amount points, which only need the producers' short message format."""

    table = replace(PointDelivery.table, name="amount_delivery_log")

    def lines(self, messages: DataFrame) -> DataFrame:
        return with_amount_line(decode(messages, AMOUNT_KEYS))
