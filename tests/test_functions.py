"""Tests for column expressions on common parsing edge cases. All input strings are synthetic."""

from __future__ import annotations

import csv
import io
from datetime import date, datetime
from decimal import ROUND_HALF_UP, Decimal

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tallyhouse.functions import line_protocol, numbers, text, times
from tests.builders import evaluate_expression, utc_timestamp

few_examples = settings(max_examples=5, deadline=None, database=None, derandomize=True)


def check(spark, column_fn, cases, data_type="string"):
    results = evaluate_expression(
        spark, column_fn(F.col("value")), list(cases), data_type
    )
    assert dict(zip(cases, results, strict=True)) == cases


def test_parse_money_accepts_only_in_range_numeric_strings(spark):
    valid = {
        "0": "0",
        "-5": "-5",
        "1e3": "1000",
        " +.5 ": ".5",
        "7.": "7",
        "1.5E2": "150",
    }
    rounding = {
        "1.005": "1.01",
        "-1.005": "-1.01",
        "1.00499999999999999999": "1",
        "0.005": ".01",
    }
    extremes = {
        "9999999999999.99": "9999999999999.99",
        "1e-999999999": "0",
        "0e999999999": "0",
    }
    malformed = [
        None,
        "",
        " ",
        "NaN",
        "inf",
        "1,000",
        "12d",
        "1 2",
        "0x10",
        "١٢",
        "1\n",
        ".",
    ]
    out_of_range = ["1e13", "9999999999999.995", "1e999999999", "9" * 400]
    cases = {
        key: Decimal(value) for key, value in (valid | rounding | extremes).items()
    }
    check(spark, numbers.parse_money, cases | dict.fromkeys(malformed + out_of_range))


@few_examples
@given(st.lists(st.decimals(-(10**12), 10**12, places=4), min_size=50, max_size=50))
def test_parse_money_matches_decimal_half_up_rounding(spark, values):
    expected = [value.quantize(Decimal("0.01"), ROUND_HALF_UP) for value in values]
    assert (
        evaluate_expression(
            spark, numbers.parse_money(F.col("value")), list(map(str, values))
        )
        == expected
    )


def test_parse_integer(spark):
    cases = {
        "42": 42,
        " -1 ": -1,
        "007": 7,
        "4.5": None,
        "n/a": None,
        "2147483648": None,
    }
    check(spark, numbers.parse_integer, cases)


@pytest.mark.usefixtures("foreign_zone")
def test_parse_instant_normalizes_to_utc(spark):
    valid = {
        "2024-01-01T23:00:00-05:00": "2024-01-02T04:00:00",
        "2024-01-01T10:00:00+0530": "2024-01-01T04:30:00",
        "2024-01-01T10:00+01": "2024-01-01T09:00:00",
        "2024-01-01T10:00": "2024-01-01T10:00:00",
        "2023-03-12T02:30:00": "2023-03-12T02:30:00",
        "2024-02-29T00:00:00.1234569Z": "2024-02-29T00:00:00.123456",
    }
    malformed = [
        None,
        "",
        "now",
        "10:00:00",
        "2024-01-01",
        "2024-01-01 10:00:00",
        "2024-1-1T1:00",
    ]
    out_of_range = [
        "2023-02-29T00:00:00Z",
        "2024-01-01T24:00:00Z",
        "0000-01-01T00:00:00Z",
    ]
    cases = {key: utc_timestamp(value) for key, value in valid.items()}
    check(spark, times.parse_instant, cases | dict.fromkeys(malformed + out_of_range))


@pytest.mark.usefixtures("foreign_zone")
def test_parse_date_or_instant_accepts_dates_and_space_separators(spark):
    cases = {
        "2024-01-02": utc_timestamp("2024-01-02"),
        "2024-01-02 03:04:05": utc_timestamp("2024-01-02T03:04:05"),
        "2024-02-30": None,
        "2024": None,
        "13/01/2024": None,
    }
    check(spark, times.parse_date_or_instant, cases | {"01/02/2024": None})
    check(
        spark,
        lambda value: times.parse_date_or_instant(value, month_first=True),
        cases | {"01/02/2024": utc_timestamp("2024-01-02")},
    )


@pytest.mark.usefixtures("foreign_zone")
def test_utc_conversions_ignore_session_time_zone(spark):
    iso_strings = [
        "2023-03-12T02:39:59.999999",
        "1969-12-31T23:59:59.500000",
        "2023-11-05T04:00:00",
    ]
    timestamps = [utc_timestamp(iso_string) for iso_string in iso_strings]
    value = F.col("value")

    def evaluate(expression):
        return evaluate_expression(spark, expression, timestamps, "timestamp")

    assert evaluate(times.utc_date(value)) == [
        timestamp.date() for timestamp in timestamps
    ]
    assert evaluate(times.to_utc_ntz(value)) == list(
        map(datetime.fromisoformat, iso_strings)
    )
    assert evaluate(times.from_utc_ntz(times.to_utc_ntz(value))) == timestamps
    assert evaluate(times.format_utc_timestamp(value)) == [
        f"{iso_string}Z" for iso_string in iso_strings
    ]
    assert evaluate(times.floor_time(value, times.TEN_MINUTES)) == [
        utc_timestamp(start)
        for start in ("2023-03-12T02:30", "1969-12-31T23:50", "2023-11-05T04:00")
    ]


def test_full_years_between_counts_only_completed_years(spark):
    cases = {
        date(2020, 2, 29): 0,
        date(2020, 2, 28): 1,
        date(2021, 12, 1): 0,
        date(2022, 2, 28): -1,
        None: None,
    }
    end_date = F.lit(date(2021, 2, 28))
    check(
        spark,
        lambda start_date: times.full_years_between(start_date, end_date),
        cases,
        "date",
    )


def test_text_cleaning(spark):
    check(spark, text.strip, {"\t a  b  \n": "a  b", " \t": "", None: None})
    check(
        spark, text.capitalize, {"wIRE OUT": "Wire out", "é": "É", "": "", None: None}
    )
    check(
        spark,
        text.mask_identifier,
        {"abcdé😀": "***-**-cdé😀", "a": "***-**-a", None: None},
    )
    check(
        spark,
        text.parse_flag,
        {" T ": True, "0": False, " ": False, None: False, "yes": None},
    )


def test_contact_keys_are_null_for_placeholders(spark):
    check(
        spark, text.email_key, {" A@B.example ": "a@b.example", "n/a": None, None: None}
    )
    check(
        spark,
        text.phone_key,
        {"(000) 000-1": "0000001", "000-0000": None, "123456": None},
    )


def test_line_protocol_escapes_special_characters_and_omits_missing_values(spark):
    value = F.col("value")
    null_string = F.lit(None).cast("string")
    series_key = line_protocol.build_series_key(
        "m", {"z": value, "empty": F.lit(""), "a": F.lit("1")}
    )
    fields = {
        "text": line_protocol.text_field(value),
        "absent": line_protocol.text_field(null_string),
        "age": line_protocol.integer_field(F.lit(-3)),
        "cost": line_protocol.decimal_field(F.lit(Decimal("0.00"))),
    }
    line = line_protocol.format_point(
        series_key, fields, F.lit(utc_timestamp("2300-01-01T00:00:00.000001"))
    )
    assert evaluate_expression(spark, line, ['a, b="c"\\\n']) == [
        r'm,a=1,z=a\,\ b\="c"\\n age=-3i,cost=0.00,text="a, b=\"c\"\\\n" 10413792000000001000'
    ]
