"""Test data builders. All names, contact details and payloads are synthetic."""

from __future__ import annotations

import json
from collections.abc import Iterator, Mapping, Sequence
from contextlib import AbstractContextManager, contextmanager
from datetime import UTC, date, datetime
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema

from tallyhouse.config import PREFIX
from tallyhouse.plans.warehouse.star import Star
from tallyhouse.session import apply_settings
from tallyhouse.sources.tables import Table, local_table
from tallyhouse.sources.topics import MESSAGES
from tests.comparison import collect_spark_rows

ABSENT = object()

# Disable automatic broadcasting so that joins use the same strategy as on large datasets.
NO_BROADCAST_CONF = {"spark.sql.autoBroadcastJoinThreshold": "-1"}

# A time zone with a half-hour offset and DST. Results must not depend on the session time zone.
NON_UTC_TIMEZONE_CONF = {"spark.sql.session.timeZone": "America/St_Johns"}

_DEFAULT_EVENT = {
    "transaction_id": "T1",
    "account_id": "A1",
    "transaction_type": "payment",
    "amount": 12.5,
    "currency": "EUR",
    "transaction_date": "2023-12-30T10:00:00Z",
    "description": "lunch",
    "branch": "North",
    "customer_age": 30,
    "customer_gender": "Other",
    "account_balance": 100,
    "transaction_channel": "online",
    "transaction_status": "completed",
    "merchant_id": None,
    "location_city": "Drunmoor",
    "location_country": "Kelmark",
}


def utc_timestamp(text: str) -> datetime:
    return datetime.fromisoformat(text).replace(tzinfo=UTC)


def to_json(values: Mapping) -> str:
    """Serialize a mapping to JSON, omitting keys whose value is `ABSENT`."""
    fields = {key: value for key, value in values.items() if value is not ABSENT}
    return json.dumps(fields, ensure_ascii=False)


def payload(**overrides) -> str:
    """Build a JSON payload from a valid default event and the given field overrides."""
    return to_json({**_DEFAULT_EVENT, **overrides})


def make_message_rows(
    payloads: Sequence[str], first_id: int = 1, arrived: str = "2023-12-30T10:00:05"
) -> list[dict]:
    return [
        {
            "message_id": n,
            "source_file": "feed.json",
            "arrived_at": utc_timestamp(arrived),
            "payload": p,
        }
        for n, p in enumerate(payloads, first_id)
    ]


def make_calendar_row(date_id: int, day: date) -> dict:
    return {
        "date_id": date_id,
        "full_date": day,
        "day": day.day,
        "month": day.month,
        "quarter": (day.month + 2) // 3,
        "year": day.year,
        "day_of_week": day.isoweekday() % 7,
        "is_weekend": day.isoweekday() > 5,
        "is_holiday": (day.month, day.day) == (1, 1),
    }


def make_dataframe(
    spark: SparkSession, table: Table, rows: Sequence[Mapping]
) -> DataFrame:
    """Create a DataFrame with the table's schema, filling missing columns with null."""
    return spark.createDataFrame(_to_arrow_table(table, rows), table.schema)


def make_star(spark: SparkSession, tables: Mapping[Table, Sequence[Mapping]]) -> Star:
    return Star(
        spark, lambda table: make_dataframe(spark, table, tables.get(table, []))
    )


def write_tables(data_dir: Path, tables: Mapping[Table, Sequence[Mapping]]) -> str:
    """Append one Parquet file to each of the given tables in ``data_dir``."""
    for table, rows in tables.items():
        table_dir = data_dir / f"{table.name}.parquet"
        table_dir.mkdir(parents=True, exist_ok=True)
        pq.write_table(_to_arrow_table(table, rows), table_dir / ".draft")
        (table_dir / ".draft").rename(
            table_dir / f"part-{len(list(table_dir.iterdir())):03d}.parquet"
        )
    return str(data_dir)


def evaluate_expression(
    spark: SparkSession, expr: Column, values: Sequence, data_type: str = "string"
) -> list:
    """Evaluate an expression over the ``value`` column for each item in ``values``."""
    input_df = local_table(spark, [(value,) for value in values], f"value {data_type}")
    return [
        row["result"]
        for row in collect_spark_rows(input_df.select(expr.alias("result")))
    ]


def collect_tuples(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect rows as plain tuples, preserving the DataFrame's order."""
    return [
        tuple(row.values()) for row in collect_spark_rows(df.select(*columns or "*"))
    ]


@contextmanager
def settings(spark: SparkSession, values: Mapping[str, str]) -> Iterator[None]:
    """Temporarily override session settings, restoring them on exit."""
    original_values = {key: spark.conf.get(key, None) for key in values}
    apply_settings(spark, values)
    try:
        yield
    finally:
        apply_settings(spark, original_values)


def override_library_settings(
    spark: SparkSession, values: Mapping[str, str]
) -> AbstractContextManager:
    """Temporarily override library settings, given keys without the library prefix."""
    return settings(spark, {PREFIX + key: value for key, value in values.items()})


def publish_messages(data_dir: Path, payloads: Sequence[str], **kwargs) -> str:
    """Publish payloads as one new file in the file-based topic under ``data_dir``."""
    return write_tables(data_dir, {MESSAGES: make_message_rows(payloads, **kwargs)})


def _to_arrow_table(table: Table, rows: Sequence[Mapping]) -> pa.Table:
    return pa.Table.from_pylist(list(rows), to_arrow_schema(table.schema))
