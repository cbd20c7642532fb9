"""Tests that every query expressible in SQL matches its reference SQL run in DuckDB."""

import pytest

from skyhail.plans import (
    delays,
    delays_sql,
    ingest,
    ingest_sql,
    itineraries,
    itineraries_sql,
    network,
    network_sql,
    pickups,
    pickups_sql,
    streams,
    streams_sql,
)
from tests.comparing import assert_matches_sql, run_sql

SQL_BY_QUERY = {
    delays.delay_report_job: delays_sql.DELAYS_BY_DIMENSION,
    delays.delayed_flights_by_route: delays_sql.DELAYED_FLIGHTS_BY_ROUTE,
    delays.flights_departing_at_ten: delays_sql.FLIGHTS_DEPARTING_AT_TEN,
    delays.carrier_delay_summary: delays_sql.DELAYS_BY_CARRIER,
    delays.weekday_delay_summary: delays_sql.DELAYS_BY_WEEKDAY,
    delays.hourly_delay_summary: delays_sql.DELAYS_BY_HOUR,
    delays.top_delayed_destinations: delays_sql.MOST_DELAYED_DESTINATIONS,
    delays.top_delayed_routes: delays_sql.MOST_DELAYED_ROUTES,
    delays.longest_departure_delays: delays_sql.LONGEST_DEPARTURE_DELAYS,
    delays.delay_buckets_by_origin: delays_sql.DELAY_CLASSES_BY_ORIGIN,
    delays.describe_flight_measures: delays_sql.MEASURE_STATISTICS,
    delays.label_delayed_flights: delays_sql.FLIGHT_LABELS,
    delays.forecast_report_job: delays_sql.FORECASTS_BY_DIMENSION,
    delays.forecast_confusion_metrics: delays_sql.FORECAST_CONFUSION,
    delays.forecast_vs_actual_by_origin: delays_sql.FORECASTS_AGAINST_OUTCOMES,
    delays.forecast_auc: delays_sql.FORECAST_ROC_AREA,
    ingest.read_flight_json: ingest_sql.TYPED_FLIGHT_LINES,
    ingest.read_pickup_csv: ingest_sql.TYPED_PICKUP_LINES,
    ingest.rejected_flight_lines: ingest_sql.REJECTED_FLIGHT_LINES,
    ingest.flight_schema_check: ingest_sql.FLIGHT_FIELD_CHECKS,
    ingest.infer_airport_schema: ingest_sql.AIRPORT_FIELD_TYPES,
    ingest.flight_load_reconciliation: ingest_sql.LOAD_EFFECTS_BY_FILE,
    ingest.flight_table_load_job: ingest_sql.LOADED_FLIGHT_TABLE,
    ingest.flight_table_export_job: ingest_sql.PUBLISHED_CONTROL_TOTALS,
    ingest.flights_by_key_prefix: ingest_sql.FLIGHTS_IN_KEY_RANGE,
    ingest.flights_after_june: ingest_sql.FLIGHTS_AFTER_JUNE,
    ingest.read_origin_folder: ingest_sql.FLIGHTS_OF_CHOSEN_ORIGINS,
    ingest.export_flights_by_date: ingest_sql.FLIGHTS_IN_DATE_ORDER,
    network.graph_summary: network_sql.NETWORK_SIZE,
    network.airport_degrees: network_sql.AIRPORT_DEGREES,
    network.busiest_airports: network_sql.BUSIEST_AIRPORTS,
    network.flight_triplets: network_sql.FLIGHT_TRIPLETS,
    network.route_edges: network_sql.RANKED_ROUTES,
    network.long_haul_worst_delays: network_sql.WORST_LONG_HAUL_DELAYS,
    network.longest_routes: network_sql.LONGEST_ROUTES,
    network.worst_routes: network_sql.WORST_ROUTES,
    network.worst_route_hours: network_sql.WORST_ROUTE_HOURS,
    network.origin_delay_by_destination: network_sql.LATENESS_BY_DESTINATION,
    network.origin_delay_by_hour: network_sql.LATEST_HOURS,
    network.airport_outbound_delay: network_sql.WORST_OUTBOUND_DELAYS,
    network.airport_pagerank: network_sql.AIRPORT_RANKS,
    network.route_transition_weights: network_sql.TRANSITION_WEIGHTS,
    network.airport_triangles: network_sql.AIRPORT_TRIANGLES,
    network.hops_to_landmarks: network_sql.HOPS_TO_LANDMARKS,
    network.route_graph_job: network_sql.DELIVERED_AIRPORT_STANDINGS,
    network.load_then_rank_airports: network_sql.RANKS_BEFORE_AND_AFTER_DELIVERY,
    itineraries.route_search_job: itineraries_sql.AIRPORT_REACH_AND_RANK,
    itineraries.routes_without_return: itineraries_sql.TRIPS_WITHOUT_RETURN,
    itineraries.airport_pairs_without_return: itineraries_sql.PAIRS_WITHOUT_RETURN,
    itineraries.one_stop_itineraries: itineraries_sql.FIRST_ONE_STOP_ITINERARIES,
    itineraries.delayed_connections: itineraries_sql.LATE_CONNECTIONS,
    itineraries.same_day_connections: itineraries_sql.SAME_DAY_CONNECTIONS,
    itineraries.timed_connections: itineraries_sql.TIMED_CONNECTIONS,
    itineraries.network_connection_counts: itineraries_sql.CONNECTION_COUNTS,
    itineraries.shortest_itineraries: itineraries_sql.SHORTEST_WAYS,
    itineraries.shortest_itinerary_flights: itineraries_sql.SHORTEST_ITINERARY_FLIGHTS,
    itineraries.shortest_itineraries_without_carrier: itineraries_sql.SHORTEST_WAYS_WITHOUT_CARRIER,
    itineraries.flyable_itineraries_job: itineraries_sql.FLYABLE_ITINERARY_COUNTS,
    itineraries.path_pattern_search: itineraries_sql.ONWARD_TRIPS_AFTER_LATE_FLIGHTS,
    pickups.pickup_bases: pickups_sql.BASES,
    pickups.assign_pickup_clusters: pickups_sql.PICKUPS_WITH_CLUSTER,
    pickups.pickups_by_cluster_base: pickups_sql.COUNTS_BY_CLUSTER_AND_BASE,
    pickups.pickups_by_hour_cluster: pickups_sql.COUNTS_BY_HOUR_AND_CLUSTER,
    pickups.earliest_pickup_counts: pickups_sql.EARLIEST_COUNTS,
    pickups.hourly_pickup_windows: pickups_sql.HOURLY_WINDOWS,
    pickups.export_clustered_pickups: pickups_sql.PICKUPS_IN_TIME_ORDER,
    streams.earliest_topic_messages: streams_sql.EARLIEST_MESSAGES,
    streams.stream_parse_flights: streams_sql.DECODED_FLIGHT_MESSAGES,
    streams.stream_rejected_pickups: streams_sql.REJECTED_PICKUP_MESSAGES,
    streams.stream_cluster_pickups_job: streams_sql.PICKUP_TABLE,
    streams.pickup_report_job: streams_sql.PICKUP_TABLE_COUNTS,
    streams.cluster_key_range_hours: streams_sql.FIRST_CLUSTER_HOURS,
    streams.find_cluster_pickups: streams_sql.PICKUP_LOOKUPS,
    streams.stream_live_pickup_counts_job: streams_sql.LIVE_PICKUP_COUNTS,
    streams.stream_hourly_cluster_counts: streams_sql.HOURLY_MESSAGE_COUNTS,
    streams.report_during_stream: streams_sql.COUNTS_AFTER_EACH_INSTALMENT,
}

parametrize_sql_queries = pytest.mark.parametrize(
    "query", SQL_BY_QUERY, ids=lambda query: query.__name__
)


@parametrize_sql_queries
def test_matches_sql_on_sample_dataset(spark, data_dir, query):
    assert_matches_sql(query(spark, data_dir), SQL_BY_QUERY[query], data_dir)


@parametrize_sql_queries
def test_matches_sql_on_edge_cases_with_large_data_settings(
    spark, odd_data_dir, as_if_huge, query
):
    assert_matches_sql(query(spark, odd_data_dir), SQL_BY_QUERY[query], odd_data_dir)


@parametrize_sql_queries
def test_reference_sql_returns_rows_on_edge_cases(odd_data_dir, query):
    assert run_sql(SQL_BY_QUERY[query], odd_data_dir).num_rows > 0
