"""Graph metrics and ranking queries for the route network."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from skyhail.graph import paths
from skyhail.graph.network import compute_degrees
from skyhail.graph.pagerank import (
    CONVERGENCE_TOLERANCE,
    pagerank,
    compute_transition_weights,
)
from skyhail.graph.triangles import count_triangles
from skyhail.jobs.flight_table import create_table
from skyhail.jobs.network import load_and_compare_ranks, report_network
from skyhail.operators.ordering import get_top_n
from skyhail.plans.dataset import (
    load_flight_edges,
    load_history_graph,
    get_table_path,
    create_work_paths,
)
from skyhail.reports import routes


def graph_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the route graph: size, distance and delay statistics, and dangling edges."""
    return routes.summarize_network(load_history_graph(spark, data_dir))


def airport_degrees(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the in-degree, out-degree and total degree of each airport."""
    return compute_degrees(load_flight_edges(spark, data_dir))


def busiest_airports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top three airports by arrivals and the top three by departures."""
    return routes.busiest_airports(load_flight_edges(spark, data_dir))


def flight_triplets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each flight to the attributes of its origin and destination airports."""
    edge_columns = [
        f"edge.{name}" for name in ("id", "carrier", "src", "dst", "delay", "dist")
    ]
    airport_columns = [
        f"{endpoint}.{name} AS {endpoint}_{name}"
        for endpoint in ("src", "dst")
        for name in ("city", "state", "country")
    ]
    return (
        load_history_graph(spark, data_dir)
        .triplets()
        .selectExpr(*edge_columns, *airport_columns)
    )


def route_edges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one weighted edge per route, ranked by flight count."""
    return routes.ranked_routes(load_flight_edges(spark, data_dir))


def long_haul_worst_delays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five longest departure delays among flights over 1500 miles."""
    return routes.worst_long_haul_delays(load_flight_edges(spark, data_dir))


def longest_routes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the four longest routes by distance."""
    return routes.longest_routes(load_flight_edges(spark, data_dir))


def worst_routes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five routes with the highest mean departure delay."""
    return routes.worst_routes(load_flight_edges(spark, data_dir))


def worst_route_hours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five (route, scheduled hour) pairs with the highest mean delay."""
    return routes.worst_routes(load_flight_edges(spark, data_dir), "crsdephour")


def origin_delay_by_destination(
    spark: SparkSession, data_dir: str, origin: str = "QBRE"
) -> DataFrame:
    """Compute the mean delay of late departures from ``origin``, by destination."""
    return routes.lateness_by_destination(load_flight_edges(spark, data_dir), origin)


def origin_delay_by_hour(
    spark: SparkSession, data_dir: str, origin: str = "QFEN"
) -> DataFrame:
    """Return the top five scheduled hours by mean delay of late departures from ``origin``."""
    return routes.most_delayed_hours(load_flight_edges(spark, data_dir), origin)


def airport_outbound_delay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five airports with the highest mean departure delay."""
    return get_top_n(
        routes.outbound_delays(load_history_graph(spark, data_dir)), 5, "avg_delay"
    )


def airport_pagerank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each airport's PageRank after ten iterations."""
    graph = load_history_graph(spark, data_dir)
    ranks_df = graph.with_vertex(pagerank(graph), "id", "airport")
    return ranks_df.select("id", "airport.city", "pagerank")


def airport_pagerank_converged(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each airport's PageRank, iterating until convergence."""
    return pagerank(
        load_history_graph(spark, data_dir),
        iterations=None,
        tolerance=CONVERGENCE_TOLERANCE,
    )


def route_transition_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each flight's and each route's share of the departures from its origin."""
    return compute_transition_weights(load_history_graph(spark, data_dir))


def airport_triangles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the triangles in the route graph that include each airport."""
    return count_triangles(load_history_graph(spark, data_dir))


def hops_to_landmarks(
    spark: SparkSession, data_dir: str, landmarks: tuple[str, ...] = ("QFEN", "QDUN")
) -> DataFrame:
    """Compute the shortest path length, in hops, from every airport to each landmark airport."""
    return paths.compute_landmark_distances(
        load_history_graph(spark, data_dir), landmarks
    )


def route_graph_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each airport's degrees, mean delay and PageRank from the raw JSON files."""
    flights_path = get_table_path(data_dir, "flight_lines")
    airports_path = get_table_path(data_dir, "airport_lines")
    return report_network(spark, flights_path, airports_path)["airports"]


def load_then_rank_airports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each airport's departures and PageRank before and after an incremental load."""
    [table_path] = create_work_paths(spark, "table")
    create_table(spark, get_table_path(data_dir, "flight_legs"), table_path)
    input_path = get_table_path(data_dir, "flight_lines")
    airports_path = get_table_path(data_dir, "airports")
    return load_and_compare_ranks(spark, input_path, table_path, airports_path)["ranks"]
