"""Preview a limited number of messages from the topic in small batches."""

from __future__ import annotations

from datetime import datetime
from itertools import groupby

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallyhouse.sources.console import show_preview
from tallyhouse.sources.store import Load
from tallyhouse.sources.tables import Table
from tallyhouse.streaming.consumers import StoreConsumer
from tallyhouse.streaming.events import decode

DEFAULT_BATCH_SIZE = 20
DEFAULT_CAP = 500


class CappedConsumer(StoreConsumer):
    """Consume and preview the first ``cap`` messages arriving at or after ``start``, then stop.

    Malformed messages count toward the cap. Batches of ``batch_size`` are assigned by sequence
    number, so they are independent of Spark's micro-batch boundaries, provided the topic
    delivers messages in arrival order.
    """

    table = Table(
        "taken_messages",
        """message_id bigint, sequence_no int, batch_no int, accepted boolean,
           transaction_id string, amount decimal(15,2)""",
    )

    def __init__(
        self,
        spark: SparkSession,
        output_dir: str,
        start: datetime,
        batch_size: int = DEFAULT_BATCH_SIZE,
        cap: int = DEFAULT_CAP,
    ):
        super().__init__(spark, output_dir)
        self.start_time = start
        self.batch_size = batch_size
        self.cap = cap

    def transform(self, messages_df: DataFrame) -> DataFrame:
        return messages_df.where(F.col("arrived_at") >= F.lit(self.start_time))

    def is_finished(self) -> bool:
        return self.store.snapshot().progress.get("taken", 0) >= self.cap

    def apply(self, load: Load, batch_df: DataFrame) -> None:
        consumed_count = load.progress.get("taken", 0)
        if consumed_count >= self.cap:
            return
        # Each task keeps only its earliest messages, so row_number sees at most ``cap`` rows.
        order_columns = ["arrived_at", "message_id"]
        earliest_df = batch_df.orderBy(*order_columns).limit(self.cap - consumed_count)
        sequence_no = (
            F.row_number().over(Window.orderBy(*order_columns)) + consumed_count
        )
        is_valid = F.col("reason").isNull()
        numbered_df = decode(earliest_df.withColumn("sequence_no", sequence_no)).select(
            "message_id",
            "sequence_no",
            F.ceil(F.col("sequence_no") / self.batch_size)
            .cast("int")
            .alias("batch_no"),
            is_valid.alias("accepted"),
            F.when(is_valid, F.col("transaction_id")).alias("transaction_id"),
            F.when(is_valid, F.col("amount")).alias("amount"),
        )
        rows = sorted(
            load.append(self.table, numbered_df).collect(),
            key=lambda row: row.sequence_no,
        )
        for batch_no, batch_rows in groupby(rows, key=lambda row: row.batch_no):
            show_preview(f"Batch {batch_no}", list(batch_rows))
        load.progress["taken"] = consumed_count + len(rows)
