"""Tests for the accuracy of approximate delay percentiles."""

import math
import random

import pytest
from skyhail.reports.delays import percentiles_by_carrier
from tests.building import make_df
from tests.comparing import collect_rows

PREDICTION_SCHEMA = "label double, forecast double"


def test_percentile_rank_error_is_within_tolerance(spark):
    num_rows = 60_000
    delays_df = spark.range(num_rows).selectExpr(
        "'big'", f"double(id * 7 % {num_rows})"
    )
    edge_case_rows = [
        (None, -4.0),
        ("big", math.nan),
        ("big", math.inf),
        ("unmeasured", None),
    ]
    flights_df = make_df(
        spark, "carrier string, depdelay double", edge_case_rows
    ).union(delays_df)
    result_df = percentiles_by_carrier(flights_df)
    stats_by_carrier = {carrier: stats for carrier, *stats in collect_rows(result_df)}
    assert stats_by_carrier.keys() == {"big", None}
    assert stats_by_carrier[None] == [1, -4.0, -4.0, -4.0]
    valid_count, *percentiles = stats_by_carrier["big"]
    assert valid_count == num_rows
    assert percentiles == pytest.approx(
        [0.5 * num_rows, 0.9 * num_rows, 0.99 * num_rows], abs=num_rows / 1000
    )
