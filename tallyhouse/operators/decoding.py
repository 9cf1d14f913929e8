"""Strict, single-pass decoding of JSON text columns."""

from __future__ import annotations

import secrets
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DataType, StringType, StructField, StructType

from tallyhouse.functions.numbers import MONEY, parse_money

_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "columnNameOfCorruptRecord": "malformed",
}

# Random token, so that a payload cannot guess or spoof it.
_SENTINEL = f"s{secrets.token_hex(8)}"

# Matches doubles that may need rounding: more than two decimal places, or scientific notation.
_INEXACT_DOUBLE_PATTERN = r"^-?[0-9]++\.(?:[0-9]{3,}+|[0-9]++E-?[0-9]++)\z"


def evaluate_once(df: DataFrame, **columns: Column) -> DataFrame:
    """Add expensive columns so that downstream filters do not recompute them.

    Predicate pushdown inlines a projected expression at every reference in the filter. The
    optimizer never pushes a filter on a generator's output, so the generator acts as a barrier.
    """
    values = F.struct(*(column.alias(name) for name, column in columns.items()))
    return df.select("*", F.inline(F.array(values)))


def build_string_schema(field_names: Sequence[str]) -> StructType:
    """Build a schema that reads every field as a string, regardless of its JSON type.

    Nested values remain JSON text, so each value can be cast individually later.
    """
    return StructType([StructField(name, StringType()) for name in field_names])


def with_json_object(
    df: DataFrame, output_col: str, text: Column, schema: DataType
) -> DataFrame:
    """Parse ``text`` into ``output_col``, which is null unless it is exactly one JSON object.

    ``from_json`` ignores content after the first value and partially parses truncated input. To
    detect this, the text is wrapped in an array under a random key, followed by a sentinel
    object. With trailing content, truncation or input that closes the array itself, the sentinel
    is no longer the second and last element.
    """
    sentinel_key = schema[0].name if isinstance(schema, StructType) else "seal"
    wrapped = F.concat(
        F.lit(f'{{"{_SENTINEL}":['),
        text,
        F.lit(f',{{"{sentinel_key}":"{_SENTINEL}"}}]}}'),
    )
    envelope_schema = (
        StructType().add(_SENTINEL, ArrayType(schema)).add("malformed", "string")
    )
    values = F.col("_envelope")[_SENTINEL]
    is_valid = (
        F.col("_envelope.malformed").isNull()
        & (F.size(values) == 2)
        & (F.get(values, 1)[sentinel_key] == _SENTINEL)
    )
    return (
        evaluate_once(
            df, _envelope=F.from_json(wrapped, envelope_schema, _STRICT_JSON_OPTIONS)
        )
        .withColumn(output_col, F.when(is_valid, values[0]))
        .drop("_envelope")
    )


def parse_money_field(json_col: str, parsed_col: str, key: str) -> Column:
    """Parse field ``key`` as money, given the raw JSON column and its parsed form.

    An unquoted number is converted to a string via a double, which can change how a tie rounds.
    The few values that may be affected are re-parsed from the raw JSON as decimals.
    """
    value = F.col(parsed_col)[key]
    decimal_value = F.from_json(
        json_col, StructType().add(key, MONEY), _STRICT_JSON_OPTIONS
    )[key]
    return parse_money(
        value, F.when(value.rlike(_INEXACT_DOUBLE_PATTERN), decimal_value)
    )


def is_object_field(json_col: str, parsed_col: str, key: str) -> Column:
    """Check whether field ``key`` is a JSON object rather than a string that looks like one.

    Such a string must escape its quotes, so JSON without backslashes is not re-parsed.
    """
    as_object = F.from_json(
        json_col,
        StructType().add(key, build_string_schema([_SENTINEL])),
        _STRICT_JSON_OPTIONS,
    )[key]
    has_no_escapes = ~F.col(json_col).contains("\\")
    return F.col(parsed_col)[key].startswith("{") & (
        has_no_escapes | as_object.isNotNull()
    )


def with_missing_key_flag(
    df: DataFrame, json_col: str, parsed_col: str, keys: Sequence[str]
) -> DataFrame:
    """Add ``lacks_key``, which is true if the object in ``json_col`` is missing any of ``keys``.

    ``parsed_col`` cannot distinguish a missing key from a null value, and re-parsing to list the
    keys is slow. In an object without escapes or nesting, the substring ``"key":`` can only be
    that key, which gives a fast path for the common case of a single null.
    """
    null_key_exprs = ", ".join(
        f"""if({parsed_col}.{key} IS NULL, '"{key}":', '')""" for key in keys
    )
    null_keys = F.col("_null_keys")
    has_escapes_or_nesting = F.col(json_col).contains("\\") | F.substr(
        json_col, F.lit(2)
    ).contains("{")
    needs_reparse = (null_keys != "") & (
        ~F.col(json_col).contains(null_keys) | has_escapes_or_nesting
    )
    missing_keys = F.array_except(F.lit(list(keys)), F.json_object_keys(json_col))
    null_keys_df = df.withColumn("_null_keys", F.expr(f"concat({null_key_exprs})"))
    return evaluate_once(
        null_keys_df, lacks_key=needs_reparse & (F.size(missing_keys) > 0)
    ).drop("_null_keys")
