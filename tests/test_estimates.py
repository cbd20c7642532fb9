"""Tests that approximate queries stay within their stated error bounds."""

import pytest
from skyhail.plans import delays, network
from skyhail.plans.dataset_sql import FLIGHT_EDGES, edges_between_airports, pagerank
from skyhail.reports.delays import PERCENTILE_ACCURACY
from tests.comparing import collect_rows, run_sql


def test_approx_percentiles_are_within_rank_error(spark, data_dir):
    query = "SELECT carrier, list(depdelay) FROM flights WHERE isfinite(depdelay) GROUP BY carrier"
    carrier_delays = dict(collect_rows(run_sql(query, data_dir)))
    actual = collect_rows(delays.delay_percentiles_by_carrier(spark, data_dir))
    assert {row[:2] for row in actual} == {
        (name, len(values)) for name, values in carrier_delays.items()
    }
    for carrier, count, *percentiles in actual:
        tolerance = count / PERCENTILE_ACCURACY + 1
        for quantile, value in zip((0.5, 0.9, 0.99), percentiles, strict=True):
            rank = sum(delay < value for delay in carrier_delays[carrier])
            assert (
                rank - tolerance
                <= quantile * count
                <= rank + carrier_delays[carrier].count(value) + tolerance
            )
            assert value in carrier_delays[carrier]


def test_converged_pagerank_approximates_high_iteration_reference(spark, data_dir):
    reference_sql = pagerank(edges_between_airports(FLIGHT_EDGES), iterations=80)
    expected = dict(collect_rows(run_sql(f"SELECT * FROM {reference_sql}", data_dir)))
    actual = dict(collect_rows(network.airport_pagerank_converged(spark, data_dir)))
    assert actual == pytest.approx(expected, rel=0.015)
