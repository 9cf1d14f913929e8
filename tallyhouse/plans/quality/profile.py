"""Field and type profiling for schemaless document collections."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import MapType, StringType

from tallyhouse.operators.decoding import with_json_object

_JSON_STRING = r'"((?:[^"\\]++|\\.)*+)"'
_STRING_MARKER = "s"

# JSON type by the first character of a decoded value. Numbers and null are handled separately.
_TYPE_BY_FIRST_CHARACTER = {
    _STRING_MARKER: "string",
    "t": "boolean",
    "f": "boolean",
    "[": "array",
    "{": "object",
}


def profile_fields(documents: DataFrame) -> DataFrame:
    """Return the frequency and first and last seen times per top-level key and JSON type.

    Decoding values as text loses the quotes that distinguish ``"12"`` from ``12``, so every string
    is first prefixed with a marker. For duplicate keys in one object, the last value is used.
    """
    marked_json = F.regexp_replace("body", _JSON_STRING, f'"{_STRING_MARKER}$1"')
    decoded = with_json_object(
        documents, "fields", marked_json, MapType(StringType(), StringType())
    )
    entries = decoded.select(
        "inserted_at",
        F.reverse(F.map_keys("fields")).alias("keys"),
        F.reverse(F.map_values("fields")).alias("values"),
    ).withColumn("key", F.explode(F.array_distinct("keys")))
    last_value = F.element_at(
        "values", F.array_position("keys", F.col("key")).cast("int")
    )
    return (
        entries.withColumn("value", last_value)
        .groupBy(
            F.substr(F.col("key"), F.lit(2)).alias("field_name"),
            _json_type(F.col("value")).alias("json_type"),
        )
        .agg(
            F.count("*").alias("doc_count"),
            F.try_divide(F.count("*"), F.lit(documents.count())).alias("doc_share"),
            F.min("inserted_at").alias("first_seen"),
            F.max("inserted_at").alias("last_seen"),
        )
    )


def _json_type(value: Column) -> Column:
    json_type = F.when(value.isNull(), "null")
    for prefix, type_name in _TYPE_BY_FIRST_CHARACTER.items():
        json_type = json_type.when(value.startswith(prefix), type_name)
    return json_type.otherwise("number")
