"""Decoding raw messages into typed transaction events. Works on streams and tables alike."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions.numbers import parse_integer
from tallyhouse.functions.text import capitalize, map_value
from tallyhouse.functions.times import format_utc_timestamp, parse_instant, utc_date
from tallyhouse.operators.decoding import (
    evaluate_once,
    parse_money_field,
    build_string_schema,
    with_json_object,
    with_missing_key_flag,
)
from tallyhouse.sources.tables import Table

# The sixteen fields of an event, in the producers' order, with the types they are read as.
EVENT_TYPES = {
    "transaction_id": "string",
    "account_id": "string",
    "transaction_type": "string",
    "amount": "decimal(15,2)",
    "currency": "string",
    "transaction_date": "timestamp",
    "description": "string",
    "branch": "string",
    "customer_age": "int",
    "customer_gender": "string",
    "account_balance": "decimal(15,2)",
    "transaction_channel": "string",
    "transaction_status": "string",
    "merchant_id": "string",
    "location_city": "string",
    "location_country": "string",
}
EVENT_FIELDS = tuple(EVENT_TYPES)

# The country of each city that the bank operates in.
CITY_COUNTRIES = {
    "Port Velmar": "Ostrevia",
    "Quillhaven": "Ostrevia",
    "Drunmoor": "Kelmark",
    "Tessavik": "Norvane",
    "Ilmarosa": "Zandoria",
}

# The event types that involve a merchant.
MERCHANT_TYPES = ("payment", "transfer")

REJECTED_MESSAGES = Table(
    "rejected_messages",
    "message_id bigint, source_file string, arrived_at timestamp, reason string, payload string",
    "Quarantined messages, unchanged, with the first reason why they are no event",
)


def event_ddl(fields: Sequence[str] = EVENT_FIELDS, **other_types: str) -> str:
    """Event fields as a column list, some of them with another type."""
    types = {**EVENT_TYPES, **other_types}
    return ", ".join(f"{name} {types[name]}" for name in fields)


def decode(messages: DataFrame, fields: Sequence[str] = EVENT_FIELDS) -> DataFrame:
    """Add the typed ``fields`` of each payload, their original ``text`` and a ``reason``.

    The reason is null for an event: one JSON object that has all ``fields`` as keys, a readable
    amount and a readable time. Other values may be null, and further keys are ignored.
    """
    decoded = with_json_object(
        messages, "text", F.col("payload"), build_string_schema(fields)
    )
    checked = evaluate_once(
        with_missing_key_flag(decoded, "payload", "text", fields),
        amount=parse_money_field("payload", "text", "amount"),
        transaction_date=parse_instant(F.col("text.transaction_date")),
    )
    reason = (
        F.when(F.col("text").isNull(), "not_object")
        .when(F.col("lacks_key"), "missing_key")
        .when(F.col("amount").isNull(), "bad_amount")
        .when(F.col("transaction_date").isNull(), "bad_time")
    )
    typed = {
        "amount": F.col("amount"),
        "transaction_date": F.col("transaction_date"),
        "customer_age": parse_integer(F.col("text.customer_age")),
        "account_balance": parse_money_field("payload", "text", "account_balance"),
    }
    values = [typed.get(name, F.col(f"text.{name}")).alias(name) for name in fields]
    return checked.select(*messages.columns, *values, "text", reason.alias("reason"))


def accepted_events(
    messages: DataFrame, fields: Sequence[str] = EVENT_FIELDS
) -> DataFrame:
    """The decoded messages that are events, repeated and late ones included."""
    return decode(messages, fields).where(F.col("reason").isNull()).drop("reason")


def quarantine_columns() -> list[Column | str]:
    """The columns of `REJECTED_MESSAGES` over decoded rows. Events shed their payload."""
    payload = F.when(F.col("reason").isNotNull(), F.col("payload")).alias("payload")
    return ["message_id", "source_file", "arrived_at", "reason", payload]


def event_date(time_column: str = "transaction_date") -> Column:
    """The UTC day under which event-level tables store a row."""
    return utc_date(F.col(time_column)).alias("event_date")


def enrich(events: DataFrame, cities: Mapping[str, str] = CITY_COUNTRIES) -> DataFrame:
    """Standardize the description, take the country from the city and drop stray merchants.

    A city that ``cities`` does not list keeps the country that the event states.
    """
    kind = F.col("transaction_type")
    amount = F.col("amount").cast("string")
    description = F.concat(
        capitalize(kind), F.lit(" of "), amount, F.lit(" "), "currency"
    )
    country = map_value(F.col("location_city"), cities)
    return events.withColumns(
        {
            "description": description,
            "merchant_id": F.when(kind.isin(*MERCHANT_TYPES), F.col("merchant_id")),
            "location_country": F.coalesce(country, "location_country"),
        }
    )


def event_json() -> Column:
    """An event in the producers' form: all sixteen keys, null or not, and the time as UTC text."""
    time_text = format_utc_timestamp(F.col("transaction_date")).alias(
        "transaction_date"
    )
    values = [
        time_text if name == "transaction_date" else name for name in EVENT_FIELDS
    ]
    return F.to_json(F.struct(*values), {"ignoreNullFields": "false"})
