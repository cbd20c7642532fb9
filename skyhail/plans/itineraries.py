"""Queries that search the flight schedule graph for paths, connections and patterns."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from skyhail.functions.flights import is_long_delay
from skyhail.graph import connections, patterns
from skyhail.graph.network import RouteGraph
from skyhail.jobs.network import (
    count_flyable_itineraries,
    build_itinerary_reports,
    search_network,
)
from skyhail.plans.dataset import load_schedule_graph, get_table_path
from skyhail.session import map_concurrently

# Query parameters: origin, connecting hub, destination, a farther destination, excluded carrier.
START = "QLUM"
HUB = "QCOR"
GOAL = "QVEN"
FAR_GOAL = "QWIS"
EXCLUDED_CARRIER = "ZU3"

# Shortest-path searches, as (origin, destination, max legs).
SEARCHES = ((START, GOAL, 1), (START, GOAL, 2), (START, HUB, 2))
MAX_ITINERARIES = 4


def route_search_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each airport's hop count to ``GOAL``, open triad count and PageRank."""
    legs_path = get_table_path(data_dir, "flight_legs")
    airports_path = get_table_path(data_dir, "airports")
    return search_network(spark, legs_path, airports_path, START, GOAL)["airports"]


def routes_without_return(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find two-hop paths whose last airport has no direct route back to the first."""
    return connections.find_open_triads(load_schedule_graph(spark, data_dir))


def airport_pairs_without_return(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find airport pairs connected via one stop with no direct return flight, with their cities."""
    return connections.pairs_without_return(load_schedule_graph(spark, data_dir))


def one_stop_itineraries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first four one-stop itineraries from ``START`` to ``GOAL``."""
    graph = load_schedule_graph(spark, data_dir)
    return connections.find_first_one_stop_connections(
        graph, START, GOAL, MAX_ITINERARIES
    )


def delayed_connections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find same-day connections via ``HUB`` where both flights arrived over 40 minutes late."""
    return connections.late_connections(
        load_schedule_graph(spark, data_dir), START, GOAL, HUB
    )


def same_day_connections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find same-day connections without ``EXCLUDED_CARRIER``, using raw HHMM arithmetic."""
    return connections.find_same_day_connections(
        _load_graph_without_carrier(spark, data_dir), START, GOAL
    )


def timed_connections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find same-day connections with a layover of more than 60 elapsed minutes."""
    graph = load_schedule_graph(spark, data_dir)
    return connections.find_same_day_connections(graph, START, GOAL, true_minutes=True)


def network_connection_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the feasible connections per airport and day."""
    return connections.count_connections(load_schedule_graph(spark, data_dir))


def shortest_itineraries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all shortest paths, by number of legs, for each search."""
    return _run_searches(spark, data_dir, "ways")


def shortest_itinerary_flights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first four itineraries for each search, with one row per flight."""
    return _run_searches(spark, data_dir, "flights")


def shortest_itineraries_without_carrier(
    spark: SparkSession, data_dir: str
) -> DataFrame:
    """Find the shortest paths of up to three legs to ``FAR_GOAL`` without ``EXCLUDED_CARRIER``."""
    graph = _load_graph_without_carrier(spark, data_dir)
    return build_itinerary_reports(graph, START, FAR_GOAL, 3, MAX_ITINERARIES)["ways"]


def flyable_itineraries_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count flyable itineraries per shortest path to each airport, without ``EXCLUDED_CARRIER``."""
    legs_path = get_table_path(data_dir, "flight_legs")
    airports_path = get_table_path(data_dir, "airports")
    return count_flyable_itineraries(
        spark, legs_path, airports_path, START, EXCLUDED_CARRIER
    )["ways"]


def path_pattern_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find late flights with a same-day onward flight to an airport with no direct flight that day.

    The pattern has a named, an anonymous and a negated edge, with per-edge, cross-edge and vertex
    predicates.
    """
    matches_df = patterns.find(
        load_schedule_graph(spark, data_dir),
        "(home)-[late]->(stop); (stop)-[]->(onward); !(home)-[]->(onward)",
        where={"late": is_long_delay("arrdelay")},
        same=["fldate"],
        among="home != onward",
    )
    return matches_df.selectExpr(
        "late.id AS late_id",
        "late.fldate",
        "late.arrdelay",
        "home.id AS home",
        "stop.id AS stop",
        "onward.id AS onward",
        "onward.city AS onward_city",
    )


def _load_graph_without_carrier(spark: SparkSession, data_dir: str) -> RouteGraph:
    return load_schedule_graph(spark, data_dir).filter_edges(
        col("carrier") != EXCLUDED_CARRIER
    )


def _run_searches(spark: SparkSession, data_dir: str, report: str) -> DataFrame:
    graph = load_schedule_graph(spark, data_dir).prepared()

    def run_search(search: tuple[str, str, int]) -> DataFrame:
        col_names = ("from_id", "to_id", "max_legs")
        search_cols = [
            lit(value).alias(name)
            for name, value in zip(col_names, search, strict=True)
        ]
        return build_itinerary_reports(graph, *search, MAX_ITINERARIES)[report].select(
            *search_cols, "*"
        )

    return reduce(DataFrame.union, map_concurrently(spark, run_search, SEARCHES))
