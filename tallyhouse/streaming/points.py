"""Conversion of events to time-series points, always using event time rather than arrival time."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions import line_protocol
from tallyhouse.functions.numbers import safe_divide
from tallyhouse.functions.times import HOUR, floor_time
from tallyhouse.operators.decoding import evaluate_once
from tallyhouse.sources.tables import Table
from tallyhouse.streaming.consumers import MergingConsumer, QuarantiningConsumer
from tallyhouse.streaming.events import (
    EVENT_FIELDS,
    accepted_events,
    decode,
    event_date,
    event_ddl,
)

# Measurement name and tag columns for transaction points. All other event columns are fields.
TRANSACTION_MEASUREMENT = "finance_transaction_data"
TAGS = ("transaction_id", "account_id", "transaction_type", "currency", "branch")
FIELDS = tuple(name for name in EVENT_FIELDS if name not in TAGS)

# Measurement name for amount points, and the only payload keys they require.
AMOUNT_MEASUREMENT = "transactions"
AMOUNT_KEYS = ("transaction_type", "amount", "transaction_date")

_FIELD_FORMATS = {
    "amount": line_protocol.decimal_field,
    "account_balance": line_protocol.decimal_field,
    "customer_age": line_protocol.integer_field,
}


class TransactionPoints(QuarantiningConsumer):
    """Stores one point with five tags and eleven fields per event."""

    table = Table(
        "transaction_points",
        "message_id bigint, measurement string, point_time timestamp, "
        + "".join(f"tag_{name} string, " for name in TAGS)
        + event_ddl(
            FIELDS, amount="double", account_balance="double", transaction_date="string"
        ),
    )

    def transform(self, messages: DataFrame) -> DataFrame:
        return decode(messages).withColumns(
            {
                "measurement": F.lit(TRANSACTION_MEASUREMENT),
                "point_time": F.col("transaction_date"),
                **{f"tag_{name}": F.col(name) for name in TAGS},
                "amount": F.col("amount").cast("double"),
                "account_balance": F.col("account_balance").cast("double"),
                "transaction_date": F.col("text.transaction_date"),
            }
        )


class AmountPoints(QuarantiningConsumer):
    """Stores one amount point per message, tagged by type. Also accepts short-form payloads."""

    table = Table(
        "amount_points",
        """message_id bigint, measurement string, tag_type string, amount double,
           point_time timestamp""",
    )

    def transform(self, messages: DataFrame) -> DataFrame:
        return _as_amount_points(decode(messages, AMOUNT_KEYS)).withColumns(
            {
                "measurement": F.lit(AMOUNT_MEASUREMENT),
                "amount": F.col("amount").cast("double"),
            }
        )


def _get_latest_points(rows: DataFrame) -> DataFrame:
    point_keys = ["tag_type", "point_time", "event_date"]
    return (
        rows.groupBy(*point_keys)
        .agg(
            F.max(F.struct("arrived_at", "message_id", "amount")).alias("winner"),
            F.sum("write_count").alias("write_count"),
        )
        .select(*point_keys, "winner.*", "write_count")
    )


class LatestAmountPoints(MergingConsumer):
    """Upserts points by type and timestamp, keeping the latest arrival like a time-series store."""

    table = Table(
        "latest_amount_points",
        """tag_type string, point_time timestamp, event_date date, arrived_at timestamp,
           message_id bigint, amount decimal(15,2), write_count bigint""",
        unique=[["tag_type", "point_time"]],
        partition_by="event_date",
        merge=_get_latest_points,
    )

    def transform(self, messages: DataFrame) -> DataFrame:
        points = _as_amount_points(accepted_events(messages, AMOUNT_KEYS))
        updates = points.select(
            "*", event_date("point_time"), F.lit(1).alias("write_count")
        )
        return updates.select(*self.table.columns)

    def result(self) -> DataFrame:
        points = super().result()
        return points.select(
            "tag_type", "point_time", "amount", "message_id", "write_count"
        )


def with_point_line(events: DataFrame) -> DataFrame:
    """Add a ``line`` column with each decoded event's transaction point in line protocol."""
    series_key = line_protocol.build_series_key(
        TRANSACTION_MEASUREMENT, {name: F.col(name) for name in TAGS}
    )
    values = {name: F.col(name) for name in FIELDS}
    values["transaction_date"] = F.col("text.transaction_date")
    fields = {
        name: _FIELD_FORMATS.get(name, line_protocol.text_field)(value)
        for name, value in values.items()
    }
    # Evaluate the series key separately, or the generated code is too large for the JVM to compile.
    line = line_protocol.format_point(
        F.col("series"), fields, F.col("transaction_date")
    )
    return (
        evaluate_once(events, series=series_key).withColumn("line", line).drop("series")
    )


def with_amount_line(events: DataFrame) -> DataFrame:
    """Add a ``line`` column with each decoded event's amount point in line protocol."""
    series_key = line_protocol.build_series_key(
        AMOUNT_MEASUREMENT, {"type": F.col("transaction_type")}
    )
    fields = {"amount": line_protocol.decimal_field(F.col("amount"))}
    line = line_protocol.format_point(series_key, fields, F.col("transaction_date"))
    return events.withColumn("line", line)


def downsample_amounts_hourly(messages: DataFrame) -> DataFrame:
    """Aggregate amount points to count, min, max, mean, first and last per type and UTC hour."""
    sort_key = F.struct("point_time", "message_id")
    return (
        _as_amount_points(accepted_events(messages, AMOUNT_KEYS))
        .groupBy("tag_type", floor_time(F.col("point_time"), HOUR).alias("hour_start"))
        .agg(
            F.count("*").alias("point_count"),
            F.min("amount").alias("min_amount"),
            F.max("amount").alias("max_amount"),
            safe_divide(F.sum("amount"), F.count("*")).alias("avg_amount"),
            F.min_by("amount", sort_key).alias("first_amount"),
            F.max_by("amount", sort_key).alias("last_amount"),
        )
    )


def _as_amount_points(events: DataFrame) -> DataFrame:
    return events.withColumnsRenamed(
        {"transaction_type": "tag_type", "transaction_date": "point_time"}
    )
