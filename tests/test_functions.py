from datetime import date, datetime, timedelta, timezone
from decimal import Decimal

import pytest
from pyspark.sql import functions as F
from pyspark.sql.types import (
    BooleanType,
    DecimalType,
    LongType,
    StringType,
    TimestampNTZType,
)

from dimwright import DimensionSpec, dimension_spec, register_dimension
from dimwright.functions import times
from dimwright.functions.casts import parse_strictly
from dimwright.functions.contacts import normalize_email, normalize_phone
from tests.helpers import create_df


def assert_expression_results(spark, data_type, expression, expected):
    df = create_df(spark, [(value,) for value in expected], f"value {data_type}")
    assert dict(df.select("value", expression(F.col("value"))).collect()) == expected


def test_epoch_second_rounds_down_and_ignores_session_timezone(spark):
    dst_gap_timestamp = datetime(2024, 3, 10, 2, 30, 0, 900_000)
    expected = {
        datetime(1969, 12, 31, 23, 59, 59, 500_000): -1,
        dst_gap_timestamp: 1710037800,
        None: None,
    }
    assert_expression_results(spark, "timestamp_ntz", times.epoch_second, expected)


def test_epoch_micros_round_trip_is_lossless(spark):
    timestamps = [
        datetime.min,
        datetime(1969, 12, 31, 23, 59, 59, 999_999),
        datetime(2024, 3, 10, 2, 30),
        datetime.max,
    ]
    expected = {ts: ts for ts in timestamps}
    assert_expression_results(
        spark,
        "timestamp_ntz",
        lambda col: times.from_epoch_micros(times.epoch_micros(col)),
        expected,
    )


def test_to_naive_utc_converts_timezone_aware_datetime():
    assert times.to_naive_utc(
        datetime(2024, 6, 3, tzinfo=timezone(timedelta(hours=9)))
    ) == datetime(2024, 6, 2, 15)


def test_parse_day_partition_accepts_only_valid_dates(spark):
    invalid = [
        "20230229",
        "20241301",
        "2024063",
        "202406030",
        "20240603\n",
        " 20240603",
        "2024-6-3",
        "00000101",
        "",
    ]
    assert_expression_results(
        spark,
        "string",
        times.parse_day_partition,
        {"20240229": date(2024, 2, 29), **dict.fromkeys(invalid)},
    )


def test_parse_strictly_accepts_only_valid_longs(spark):
    valid = {
        "+7": 7,
        "-0": 0,
        "0" * 30 + "1": 1,
        str(2**63 - 1): 2**63 - 1,
        str(-(2**63)): -(2**63),
    }
    invalid = [
        "",
        " 7",
        "7\n",
        "7.0",
        "1,000",
        "1e3",
        "٣",
        "+",
        "NULL",
        str(2**63),
        None,
    ]
    assert_expression_results(
        spark,
        "string",
        lambda col: parse_strictly(col, LongType()),
        valid | dict.fromkeys(invalid),
    )


def test_parse_strictly_accepts_only_valid_timestamps(spark):
    valid = {
        "0001-01-01": datetime.min,
        "1582-10-10": datetime(1582, 10, 10),
        "2024-03-10T02:30:00.5": datetime(2024, 3, 10, 2, 30, 0, 500_000),
        "9999-12-31 23:59:59.999999": datetime.max,
    }
    invalid_dates = [
        "",
        "2024",
        "2024-6-1",
        "2023-02-29",
        "0000-01-01",
        "2024-06-01\n",
        "2024-06-01 ",
    ]
    invalid_times = [
        "10:20",
        "24:00:00",
        "10:60:00",
        "23:59:60",
        "10:20:30.",
        "10:20:30.1234567",
        "10:20:30Z",
    ]
    invalid = dict.fromkeys(
        [*invalid_dates, *(f"2024-06-01 {time}" for time in invalid_times)]
    )
    assert_expression_results(
        spark,
        "string",
        lambda col: parse_strictly(col, TimestampNTZType()),
        valid | invalid,
    )


def test_parse_strictly_rejects_lossy_decimal_and_boolean_casts(spark):
    expected_decimals = {"12.5": Decimal("12.50"), "12.345": None, "1000": None}
    assert_expression_results(
        spark,
        "string",
        lambda col: parse_strictly(col, DecimalType(5, 2)),
        expected_decimals,
    )
    assert_expression_results(
        spark,
        "string",
        lambda col: parse_strictly(col, BooleanType()),
        {"true": True, "yes": None},
    )


def test_email_and_phone_normalization_uses_ascii_rules(spark):
    # The email addresses and phone numbers are synthetic test data.
    emails = {
        " A@Made.TEST ": "a@made.test",
        "É@made.test": "É@made.test",
        "\ta@b": "\ta@b",
        "a@@b": None,
        "none": None,
    }
    assert_expression_results(spark, "string", normalize_email, emails)
    assert_expression_results(
        spark,
        "string",
        normalize_phone,
        {"+999 (0) 12-3": "9990123", "n/a": None, "٣": None, "": None},
    )


def test_dimension_registration_and_lookup_by_name():
    riders_spec = register_dimension(
        DimensionSpec("riders", "rider_id", {"rider_id": LongType()})
    )
    assert dimension_spec("riders") is riders_spec
    with pytest.raises(ValueError, match="unknown dimension 'rider'"):
        dimension_spec("rider")
    with pytest.raises(ValueError, match="already registered"):
        register_dimension(
            DimensionSpec("riders", "rider_id", {"rider_id": StringType()})
        )


def test_dimension_spec_rejects_missing_key_and_reserved_columns():
    with pytest.raises(ValueError, match="no column id"):
        DimensionSpec("broken", "id", {"name": StringType()})
    with pytest.raises(ValueError, match="reserved name row_effective"):
        DimensionSpec(
            "broken", "id", {"id": StringType(), "row_effective": StringType()}
        )
