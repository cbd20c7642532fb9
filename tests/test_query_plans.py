"""Tests for physical plans: predicate pushdown, column pruning and shuffle counts."""

import re

import pytest

from skyhail.plans import delays, ingest, itineraries, network, pickups
from tests.comparing import get_physical_plan

PUSHED_FILTERS = {
    delays.flights_departing_at_ten: "EqualTo(crsdephour,10)",
    delays.top_delayed_destinations: "GreaterThan(depdelay,40.0)",
    ingest.flights_after_june: "GreaterThan(month,6)",
    network.long_haul_worst_delays: "GreaterThan(dist,1500.0)",
    network.origin_delay_by_hour: "EqualTo(origin,QFEN)",
    itineraries.one_stop_itineraries: "EqualTo(src,QLUM)",
    itineraries.same_day_connections: "EqualTo(dst,QVEN)",
}

# Expected scan columns for queries that scan once and shuffle only partial aggregates.
SINGLE_PASS_COLUMNS = {
    delays.delay_report_job: {"line_text"},
    delays.top_delayed_routes: {"origin", "dest", "depdelay"},
    delays.forecast_confusion_metrics: {"depdelay", "pred_rf"},
    network.airport_degrees: {"origin", "dest"},
    pickups.earliest_pickup_counts: {"dt", "lat", "lon"},
}


def parametrize_queries(queries):
    return pytest.mark.parametrize(
        "query", list(queries), ids=lambda query: query.__name__
    )


def count_shuffles(plan: str) -> int:
    return len(re.findall(r"\bExchange ", plan))


@parametrize_queries(PUSHED_FILTERS)
def test_filter_is_pushed_down_to_scan(spark, data_dir, query):
    assert PUSHED_FILTERS[query] in get_physical_plan(query(spark, data_dir))


@parametrize_queries(SINGLE_PASS_COLUMNS)
def test_plan_has_one_column_pruned_scan_and_one_shuffle(spark, data_dir, query):
    plan = get_physical_plan(query(spark, data_dir))
    [read_schema] = re.findall(r"ReadSchema: struct<(.*)>", plan)
    assert set(re.findall(r"(\w+):", read_schema)) == SINGLE_PASS_COLUMNS[query]
    assert count_shuffles(plan) == 1 and "partial_" in plan
