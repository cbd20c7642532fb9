"""Reports on traffic, distance and delays by route and airport.

``edges`` holds flights with the graph column names src, dst and delay. NaN and infinite values are
treated as missing, and ranking ties are broken by the remaining columns in order.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count_if, desc, expr

from skyhail.functions.flights import is_long_delay
from skyhail.functions.numbers import exceeds, finite_or_null, is_finite, zero_if_null
from skyhail.graph.network import RouteGraph, compute_degrees
from skyhail.operators.joins import lookup_join
from skyhail.operators.ordering import get_first_n_per_group, add_row_number, get_top_n

ROUTE_KEYS = ("src", "dst")

# Exclusive thresholds for medium- and long-haul flights (miles) and late departures (minutes).
MEDIUM_HAUL_MILES = 800
LONG_HAUL_MILES = 1500
LATE_THRESHOLD_MINUTES = 1


def summarize_network(graph: RouteGraph) -> DataFrame:
    """Return one row of summary statistics, including the count of flights with an unknown airport."""
    route_stats = graph.edges.groupBy(*ROUTE_KEYS).agg(
        F.count("*").alias("flights"),
        F.min(finite_or_null("dist")).alias("min_dist"),
        F.max(finite_or_null("delay")).alias("max_delay"),
        count_if(exceeds("dist", MEDIUM_HAUL_MILES)).alias("over_800"),
        count_if(exceeds("delay", 0)).alias("with_delay"),
    )
    for endpoint in ROUTE_KEYS:
        known_airports = graph.vertices.selectExpr(
            f"id AS {endpoint}", f"true AS {endpoint}_known"
        )
        route_stats = lookup_join(
            route_stats, known_airports, [endpoint], "left", graph.vertices_are_small
        )
    totals = route_stats.agg(
        zero_if_null(F.sum("flights")).alias("flight_count"),
        expr("count(src, dst) AS routes"),
        zero_if_null(expr("sum(IF(src_known AND dst_known, 0, flights))")).alias(
            "dangling"
        ),
        F.min("min_dist").alias("min_dist"),
        F.max("max_delay").alias("max_delay"),
        zero_if_null(F.sum("over_800")).alias("over_800"),
        zero_if_null(F.sum("with_delay")).alias("with_delay"),
    )
    return totals.select(
        graph.vertices.agg(F.count("*")).scalar().alias("airport_count"), "*"
    )


def busiest_airports(edges: DataFrame, count: int = 3) -> DataFrame:
    """Return the top airports by inbound flight count and by outbound flight count."""
    traffic = compute_degrees(edges).selectExpr(
        "id",
        "stack(2, 'in', in_degree, 'out', out_degree) AS (direction, flight_count)",
    )
    nonzero_traffic = traffic.where("flight_count > 0")
    top_airports = get_first_n_per_group(
        nonzero_traffic, ["direction"], [desc("flight_count"), "id"], count
    )
    return top_airports.select("direction", "place", "id", "flight_count")


def route_counts(edges: DataFrame) -> DataFrame:
    """Count flights per route, excluding those with a null src or dst."""
    return (
        edges.dropna(subset=ROUTE_KEYS)
        .groupBy(*ROUTE_KEYS)
        .agg(F.count("*").alias("flight_count"))
    )


def ranked_routes(edges: DataFrame) -> DataFrame:
    """Rank all routes by descending flight count."""
    return add_row_number(
        route_counts(edges), [desc("flight_count"), *ROUTE_KEYS], "route_rank"
    )


def most_frequent_routes(edges: DataFrame, count: int) -> DataFrame:
    """Return the routes with the most flights."""
    return get_top_n(route_counts(edges), count, "flight_count")


def most_often_delayed_routes(edges: DataFrame, count: int = 5) -> DataFrame:
    """Return the routes with the most flights delayed by more than 40 minutes."""
    return most_frequent_routes(edges.where(is_long_delay("delay")), count)


def longest_routes(edges: DataFrame, count: int = 4) -> DataFrame:
    """Return the longest routes by distance."""
    valid_edges = edges.dropna(subset=ROUTE_KEYS).where(is_finite("dist"))
    return get_top_n(
        valid_edges.groupBy(*ROUTE_KEYS).agg(F.max("dist").alias("max_dist")),
        count,
        "max_dist",
    )


def mean_delays(edges: DataFrame, *keys: str) -> DataFrame:
    """Compute the mean delay per group, omitting groups with no finite delay."""
    return (
        edges.where(is_finite("delay"))
        .groupBy(*keys)
        .agg(avg("delay").alias("avg_delay"))
    )


def worst_routes(edges: DataFrame, *extra_keys: str, count: int = 5) -> DataFrame:
    """Return the routes with the highest mean delay, optionally also grouped by ``extra_keys``."""
    keys = [*ROUTE_KEYS, *extra_keys]
    return get_top_n(mean_delays(edges.dropna(subset=keys), *keys), count, "avg_delay")


def worst_long_haul_delays(edges: DataFrame, count: int = 5) -> DataFrame:
    """Return the most delayed flights among those longer than 1500 miles."""
    long_haul = edges.where(exceeds("dist", LONG_HAUL_MILES) & is_finite("delay"))
    return get_top_n(
        long_haul.select("id", "carrier", *ROUTE_KEYS, "dist", "delay"), count, "delay"
    )


def late_departures(edges: DataFrame, origin: str) -> DataFrame:
    """Return the flights that departed ``origin`` more than a minute late."""
    return edges.where(
        (col("src") == origin) & exceeds("delay", LATE_THRESHOLD_MINUTES)
    )


def lateness_by_destination(edges: DataFrame, origin: str) -> DataFrame:
    """Compute the mean delay of late departures from ``origin`` per destination."""
    return mean_delays(late_departures(edges, origin), *ROUTE_KEYS)


def most_delayed_hours(edges: DataFrame, origin: str, count: int = 5) -> DataFrame:
    """Return the scheduled hours with the highest mean delay among late departures from ``origin``."""
    return get_top_n(
        mean_delays(late_departures(edges, origin), "crsdephour"), count, "avg_delay"
    )


def outbound_delays(graph: RouteGraph, delay_col: str = "delay") -> DataFrame:
    """Compute each airport's mean outbound delay by aggregating messages sent to source vertices."""
    return graph.aggregate_messages(
        avg("msg").alias("avg_delay"), to_src=finite_or_null(f"edge.{delay_col}")
    )
