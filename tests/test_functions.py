"""Boundary-value tests for column expressions."""

import math
from datetime import UTC, datetime, timedelta

from pyspark.ml.feature import Bucketizer
from pyspark.sql.functions import col

from skyhail.functions.flights import delay_class, is_long_delay, known_class, route_key
from skyhail.functions.numbers import parse_number
from skyhail.functions.times import (
    clock_minutes,
    parse_utc,
    reverse_timestamp,
    utc_day,
    utc_hour,
)
from tests.building import NOON, make_df
from tests.comparing import collect_rows


def apply_column_function(spark, function, data_type: str, values) -> list:
    df = make_df(spark, f"x {data_type}", [(value,) for value in values])
    return [result for (result,) in collect_rows(df.select(function(col("x"))))]


def test_exactly_forty_minutes_is_delayed_but_not_long_delay(spark):
    assert apply_column_function(spark, delay_class, "double", [39.9, 40.0, 40.1]) == [
        0.0,
        1.0,
        1.0,
    ]
    assert apply_column_function(
        spark, is_long_delay, "double", [39.9, 40.0, 40.1]
    ) == [False, False, True]


def test_invalid_delays_have_null_class_and_are_not_long(spark):
    invalid_delays = [-0.5, None, math.nan, math.inf]
    assert (
        apply_column_function(spark, delay_class, "double", invalid_delays)
        == [None] * 4
    )
    assert not any(
        apply_column_function(spark, is_long_delay, "double", invalid_delays)
    )


def test_delay_class_matches_bucketizer(spark):
    delays_df = make_df(
        spark, "delay double", [(minutes / 2,) for minutes in range(200)]
    )
    bucketizer = Bucketizer(
        splits=[0, 40, math.inf], inputCol="delay", outputCol="bucket"
    )
    assert (
        bucketizer.transform(delays_df)
        .where(col("bucket") == delay_class("delay"))
        .count()
        == 200
    )


def test_known_class_accepts_only_zero_and_one(spark):
    values = [0.0, 1.0, 0.5, math.nan, None]
    assert apply_column_function(spark, known_class, "double", values) == [
        0.0,
        1.0,
        None,
        None,
        None,
    ]


def test_route_key_propagates_null_and_does_not_normalize_codes(spark):
    routes_df = make_df(
        spark, "origin string, dest string", [("a ", "B"), ("", ""), (None, "B")]
    )
    assert collect_rows(routes_df.select(route_key())) == [("a _B",), ("_",), (None,)]


def test_parse_number_accepts_only_decimal_notation(spark):
    valid_cases = {"-73.5": -73.5, "+1.": 1.0, ".5": 0.5, "1e2": 100.0, " 7 ": 7.0}
    invalid_inputs = [
        "",
        "n/a",
        "NaN",
        "Infinity",
        "1e999",
        "1.5f",
        "0x1p3",
        "1,5",
        None,
    ]
    assert apply_column_function(spark, parse_number, "string", valid_cases) == list(
        valid_cases.values()
    )
    assert apply_column_function(spark, parse_number, "string", invalid_inputs) == [
        None
    ] * len(invalid_inputs)


def test_timestamps_are_parsed_strictly_as_utc(spark):
    invalid_inputs = [
        "2031-02-30 12:00:00",
        "2031-03-01 24:00:00",
        "2031-03-01",
        "2031-3-1 12:00:00",
        "",
    ]
    assert apply_column_function(
        spark, parse_utc, "string", ["2031-03-01 12:00:00"]
    ) == [NOON]
    assert apply_column_function(spark, parse_utc, "string", invalid_inputs) == [
        None
    ] * len(invalid_inputs)


def test_hour_and_day_use_utc_including_before_epoch(spark):
    timestamps = [
        NOON + timedelta(hours=11.99),
        datetime(1969, 12, 31, 23, 59, 59, 5, tzinfo=UTC),
    ]
    assert apply_column_function(spark, utc_hour, "timestamp", timestamps) == [23, 23]
    assert apply_column_function(spark, utc_day, "timestamp", timestamps) == [1, 31]


def test_reverse_timestamp_sorts_newest_first(spark):
    older, newer = apply_column_function(
        spark, reverse_timestamp, "timestamp", [NOON, NOON + timedelta(1)]
    )
    assert newer < older == str(2**63 - 1 - int(NOON.timestamp()) * 1000)


def test_clock_minutes_converts_hhmm_to_minutes_since_midnight(spark):
    assert apply_column_function(spark, clock_minutes, "int", [0, 59, 100, 2400]) == [
        0,
        59,
        60,
        1440,
    ]
