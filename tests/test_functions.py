"""Tests for column expressions. All malformed lines and messages are synthetic."""

import hashlib
from datetime import UTC, date, datetime
from decimal import Decimal

import pytest
from pyspark.sql.functions import col, transform
from pyspark.sql.types import DecimalType

from tests.support import make_timestamp, day, create_df
from varve.functions import dates, formats, ids, money, text


def assert_maps(spark, data_type, expression, expected):
    df = create_df(spark, f"value {data_type}", *[(value,) for value in expected])
    assert dict(df.select("value", expression(col("value"))).collect()) == expected


@pytest.mark.parametrize(
    "value",
    [
        None,
        "",
        "2024-11-4",
        "20241104",
        " 2024-11-04",
        "2024-11-04\n",
        "2024-02-30",
        datetime(2024, 11, 4),
    ],
)
def test_rejects_invalid_business_dates(value):
    with pytest.raises(ValueError):
        dates.as_date(value)


@pytest.mark.parametrize(
    "value",
    [None, "2024-11-04", "2024-11-04 25:00:00", datetime(2024, 11, 4, tzinfo=UTC)],
)
def test_rejects_invalid_run_timestamps(value):
    with pytest.raises(ValueError):
        dates.as_time(value)


def test_dates_are_parsed_strictly(spark):
    invalid_dates = [
        "2023-02-29",
        "2024-2-9",
        "2024-02-29\n",
        "2024-02-29 00:00:00",
        "0000-01-01",
        "today",
        None,
    ]
    assert_maps(
        spark,
        "string",
        dates.parse_date,
        {"2024-02-29": date(2024, 2, 29), **dict.fromkeys(invalid_dates)},
    )


def test_timestamps_in_dst_gap_are_not_shifted(spark):
    dst_gap_time = make_timestamp("03-10 02:30:00.25")
    assert_maps(
        spark,
        "timestamp_ntz",
        dates.start_of_hour,
        {dst_gap_time: make_timestamp("03-10 02:00"), None: None},
    )
    formatted = {
        dst_gap_time: "2024-03-10 02:30:00.250000",
        make_timestamp("10-01 08:05"): "2024-10-01 08:05:00.000000",
    }
    assert_maps(spark, "timestamp_ntz", dates.format_time, formatted)


def test_seconds_between_floors_positive_and_negative_intervals(spark):
    start = dates.literal(make_timestamp("03-10 01:00"))
    lags = {
        make_timestamp("03-10 04:00:00.9"): 10800,
        make_timestamp("03-10 00:59:59.999999"): -1,
        make_timestamp("03-10 01:00"): 0,
    }
    assert_maps(
        spark, "timestamp_ntz", lambda end: dates.seconds_between(start, end), lags
    )


def test_entity_and_version_ids_are_md5_hashes_of_keys(spark):
    df = create_df(spark, "a bigint, b string, since date", (1, None, day("10-01")))
    ids_df = df.select(
        ids.entity_id(["a"]),
        ids.version_id(["a"], df.schema["since"]),
        ids.entity_id(["b", "a"]),
    )
    assert tuple(ids_df.first()) == (
        hashlib.md5(b"1").hexdigest().upper(),
        hashlib.md5(b"1|2024-10-01").hexdigest(),
        hashlib.md5(b"|1").hexdigest().upper(),
    )


def test_parse_amount_uses_half_even_rounding(spark):
    amounts = {
        "2.345": "2.34",
        "2.355": "2.36",
        "-2.34500": "-2.34",
        "2.345" + "0" * 60 + "1": "2.35",
        "2.354" + "9" * 60: "2.35",
        "0" * 50 + "7": "7.00",
        "9999999999999999.994": "9999999999999999.99",
    }
    invalid_amounts = [
        "9999999999999999.995",
        "9" * 50,
        "1e3",
        "+1",
        ".5",
        "1,5",
        "NaN",
        " 1",
    ]
    expected = {
        **{raw: Decimal(rounded) for raw, rounded in amounts.items()},
        **dict.fromkeys(invalid_amounts),
    }
    assert_maps(
        spark,
        "string",
        lambda value: money.parse_amount(value, DecimalType(18, 2)),
        expected,
    )


def test_csv_lines_are_split_strictly(spark):
    long_text = 'a"' * 50_000
    expected = {
        'a,"b,""c""",': ["a", 'b,"c"', None],
        '"", \\ ,"\\"': [None, " \\ ", "\\"],
        ',,"' + long_text.replace('"', '""') + '"': [None, None, long_text],
        **dict.fromkeys(["", "a,b", "a,b,c,d", 'a,b,"c', 'a,"b"x,c']),
    }
    assert_maps(
        spark,
        "string",
        lambda line: transform(formats.split_csv_line(line, 3), formats.csv_text),
        expected,
    )


def test_is_json_object_accepts_only_one_complete_object(spark):
    valid = ["{}", ' {"a": [1, {"b": null}]}\n', '{"a":1,"a":2}']
    invalid = [
        None,
        "",
        "[]",
        "null",
        "{",
        '{"a":1}x',
        "{}]",
        "{}}",
        "{},{}",
        '{},"b":{}',
        "{'a':1}",
        '{"a":NaN}',
    ]
    invalid += ['{"a":1,}', '{"a":"\\x"}', '{"a":01}']
    assert_maps(
        spark,
        "string",
        formats.is_json_object,
        {body: body in valid for body in valid + invalid},
    )


def test_normalizes_emails_and_mobile_numbers(spark):
    emails = {
        " A@Example.com ": "a@example.com",
        "Ä@x\t": "Ä@x\t",
        "x@y.INVALID ": None,
        " ": None,
    }
    assert_maps(spark, "string", text.comparable_email, emails)
    assert_maps(
        spark,
        "string",
        text.comparable_mobile,
        {"+1 (555) 0100": "15550100", "٣": None, None: None},
    )


def test_one_line_keeps_carriage_returns(spark):
    assert_maps(spark, "string", text.one_line, {"a\r\nb\nc": "a\r, b, c", None: None})
