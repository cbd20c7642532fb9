"""Jobs that build the route graph, rank its airports and search it."""

from __future__ import annotations

from collections.abc import Callable
from functools import cache

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    count,
    desc,
    max_by,
    posexplode,
    struct,
    try_divide,
)

from skyhail.functions.numbers import finite_or_null
from skyhail.graph import connections, paths, patterns
from skyhail.graph.network import RouteGraph, flights_to_edges, compute_degrees
from skyhail.graph.pagerank import (
    CONVERGENCE_TOLERANCE,
    pagerank,
    compute_transition_weights,
)
from skyhail.graph.triangles import count_open_triads, count_triangles
from skyhail.jobs.flight_table import load_delivery
from skyhail.jobs.results import Reports
from skyhail.operators.lineage import checkpoint, stage
from skyhail.reports import routes
from skyhail.schemas import DATED_FLIGHT, LEG, select_fields
from skyhail.session import map_concurrently
from skyhail.sources.airports import describe_fields, read_airports, read_vertices
from skyhail.sources.flights import read_flights
from skyhail.sources.tables import read_table

EDGE_FIELDS = select_fields(
    DATED_FLIGHT, "_id", "carrier", "origin", "dest", "crsdephour", "depdelay", "dist"
)


def load_route_graph(
    spark: SparkSession,
    table_path: str,
    airports_path: str,
    avoid_carrier: str | None = None,
) -> RouteGraph:
    """Build the route graph from the keyed flight table and airport reference data.

    Setting ``avoid_carrier`` also filters out flights with a null carrier.
    """
    graph = RouteGraph(
        read_vertices(spark, airports_path), read_table(spark, table_path, LEG)
    )
    return (
        graph
        if avoid_carrier is None
        else graph.filter_edges(col("carrier") != avoid_carrier)
    )


def inspect_airports(spark: SparkSession, airports_path: str) -> Reports:
    """Infer the schema of an airport JSON file and load the airports with it."""
    airports = read_airports(spark, airports_path)
    return Reports(fields=lambda: describe_fields(airports), airports=lambda: airports)


def report_network(
    spark: SparkSession,
    flights_path: str,
    airports_path: str,
    origin: str | None = None,
) -> Reports:
    """Report each airport's traffic, PageRank and mean delay from flight and airport JSON files.

    Departure delays are broken down for ``origin``, by default the airport with most departures.
    """
    edges = flights_to_edges(read_flights(spark, flights_path, EDGE_FIELDS))
    route_stats = edges.groupBy("src", "dst").agg(
        count("*").alias("flights"),
        count(finite_or_null("delay")).alias("measured"),
        F.sum(finite_or_null("delay")).alias("total_delay"),
    )
    graph = RouteGraph(
        read_vertices(spark, airports_path), checkpoint(route_stats), weight="flights"
    )
    degrees = compute_degrees(graph.edges, graph.weight).drop("degree")

    def build_airport_report() -> DataFrame:
        mean_delay = try_divide(F.sum("total_delay"), F.sum("measured")).alias(
            "avg_delay"
        )
        delays = graph.legs.groupBy(col("src").alias("id")).agg(mean_delay)
        airport_metrics = (
            pagerank(graph).join(degrees, "id", "left").join(delays, "id", "left")
        )
        return airport_metrics.fillna(0, ["in_degree", "out_degree"]).select(
            "id", "in_degree", "out_degree", "avg_delay", "pagerank"
        )

    @cache
    def resolve_origin() -> str | None:
        busiest_airport = degrees.agg(max_by("id", struct("out_degree", "id")))
        return origin or busiest_airport.first()[0]

    # Stage the edges so that the remaining reports parse the files only once.
    get_staged_edges = cache(lambda: stage(edges))
    return Reports(
        airports=build_airport_report,
        most_frequent_routes=lambda: routes.most_frequent_routes(get_staged_edges(), 4),
        **_build_route_reports(get_staged_edges, resolve_origin),
    )


def measure_network(
    spark: SparkSession,
    table_path: str,
    airports_path: str,
    landmark: list[str] | None = None,
) -> Reports:
    """Compute connectivity metrics for the airports of the keyed flight table.

    Distances are the minimum number of flights from every airport to each ``landmark``.
    """
    graph = load_route_graph(spark, table_path, airports_path)
    return Reports(
        settled_ranks=lambda: pagerank(
            graph, iterations=None, tolerance=CONVERGENCE_TOLERANCE
        ),
        route_weights=lambda: compute_transition_weights(graph),
        triangles=lambda: count_triangles(graph),
        distances=lambda: paths.compute_distance_maps(graph, landmark or []),
        daily_connections=lambda: connections.count_connections(graph),
        pairs_without_return=lambda: connections.pairs_without_return(graph),
    )


def search_network(
    spark: SparkSession, table_path: str, airports_path: str, start: str, goal: str
) -> Reports:
    """Rank the airports of the keyed flight table and find itineraries between two of them."""
    graph = load_route_graph(spark, table_path, airports_path)

    def build_airport_report() -> DataFrame:
        prepared_graph = graph.prepared()
        metric_fns = [
            lambda: paths.compute_landmark_distances(prepared_graph, [goal]).drop(
                "landmark"
            ),
            lambda: count_open_triads(prepared_graph),
            lambda: pagerank(prepared_graph),
        ]
        airport_metrics = graph.vertices.select("id", col("city").alias("city"))
        for metric_df in map_concurrently(
            spark, lambda metric_fn: metric_fn(), metric_fns
        ):
            airport_metrics = airport_metrics.join(metric_df, "id", "left")
        return airport_metrics

    return Reports(
        airports=build_airport_report,
        degrees=lambda: compute_degrees(graph.routes, "flight_count").orderBy(
            desc("degree"), "id"
        ),
        outbound_delays=lambda: routes.outbound_delays(graph, "depdelay"),
        most_frequent_routes=lambda: routes.most_frequent_routes(graph.legs, 10),
        direct_flights=lambda: connections.direct_flights(graph, start, goal),
        one_stop_itineraries=lambda: connections.find_first_one_stop_connections(
            graph, start, goal, 4
        ),
        late_connections=lambda: connections.late_connections(graph, start, goal),
        **_build_route_reports(lambda: flights_to_edges(graph.edges), lambda: start),
    )


def find_itineraries(
    spark: SparkSession,
    table_path: str,
    airports_path: str,
    start: str,
    goal: str,
    max_legs: int = 3,
    avoid_carrier: str | None = None,
    listed: int = 4,
) -> Reports:
    """Find all shortest paths between two airports and list the legs of the first itineraries."""
    graph = load_route_graph(spark, table_path, airports_path, avoid_carrier)
    return build_itinerary_reports(graph, start, goal, max_legs, listed)


def build_itinerary_reports(
    graph: RouteGraph, start: str, goal: str, max_legs: int, listed: int
) -> Reports:
    """Report shortest paths (``ways``) and the ``flights`` of the first ``listed`` itineraries."""
    shortest_paths = paths.find_shortest_paths(
        graph, paths.is_airport(start), paths.is_airport(goal), max_legs
    )
    path_col = array_join("stops", ">").alias("path")

    def build_flights_report() -> DataFrame:
        itineraries = paths.itineraries(graph, shortest_paths, listed)
        legs = itineraries.select(
            path_col,
            array_join("flights.id", ">").alias("itinerary"),
            posexplode("flights").alias("earlier_legs", "flight"),
        )
        return legs.selectExpr(
            "path", "itinerary", "earlier_legs + 1 AS leg", "flight.*"
        )

    return Reports(
        ways=lambda: shortest_paths.select(path_col, "legs", "itineraries"),
        flights=build_flights_report,
    )


def count_flyable_itineraries(
    spark: SparkSession,
    table_path: str,
    airports_path: str,
    start: str,
    avoid_carrier: str | None = None,
    max_legs: int = 3,
    change_minutes: int = connections.MIN_LAYOVER_MINUTES,
) -> Reports:
    """Find the shortest paths from one airport to all others and count feasible itineraries.

    An itinerary is feasible if it stays within one day and all layovers exceed ``change_minutes``.
    """
    graph = load_route_graph(spark, table_path, airports_path, avoid_carrier)
    itinerary_counts = connections.find_feasible_itineraries(
        graph, start, max_legs, change_minutes
    )
    return Reports(
        ways=lambda: itinerary_counts.selectExpr(
            "element_at(stops, -1) AS to_id",
            "array_join(stops, '>') AS path",
            "size(stops) - 1 AS legs",
            "flyable",
            "flyable_days",
        )
    )


def find_connections(
    spark: SparkSession,
    table_path: str,
    airports_path: str,
    start: str,
    goal: str,
    avoid_carrier: str | None = None,
    true_minutes: bool = False,
) -> Reports:
    """Find same-day one-stop connections between two airports with enough layover time.

    Scheduled times are compared as HHMM numbers, or as times of day if ``true_minutes`` is set.
    """
    graph = load_route_graph(spark, table_path, airports_path, avoid_carrier)
    return Reports(
        connections=lambda: connections.find_same_day_connections(
            graph, start, goal, true_minutes
        )
    )


def find_pattern(
    spark: SparkSession,
    table_path: str,
    airports_path: str,
    pattern: str,
    where: dict[str, str] | None = None,
    same: list[str] | None = None,
    having: str | None = None,
    among: str | None = None,
) -> Reports:
    """Find all matches of a pattern of flights, such as "(a)-[out]->(b); !(b)-[]->(a)".

    ``where`` holds SQL conditions on single airports or flights by name, ``same`` the flight
    columns in which all flights of a match agree, ``among`` a condition on its airport codes, such
    as "a != b", and ``having`` a condition on a whole match.
    """
    graph = load_route_graph(spark, table_path, airports_path)
    return Reports(
        matches=lambda: patterns.find(graph, pattern, where, same or (), having, among)
    )


def load_and_compare_ranks(
    spark: SparkSession, flights_path: str, table_path: str, airports_path: str
) -> Reports:
    """Load flight files into the keyed table and compare airport PageRank before and after."""
    airports = read_vertices(spark, airports_path)
    edge_schema = select_fields(LEG, "src", "dst")
    edges_before = read_table(spark, table_path, edge_schema)
    load_delivery(spark, flights_path, table_path)
    snapshots = {
        "before": edges_before,
        "after": read_table(spark, table_path, edge_schema),
    }

    def compute_ranks(snapshot_name: str) -> DataFrame:
        graph = RouteGraph(airports, snapshots[snapshot_name])
        return (
            pagerank(graph)
            .join(compute_degrees(graph.routes, "flight_count"), "id", "left")
            .selectExpr(
                "id",
                f"coalesce(out_degree, 0) AS departures_{snapshot_name}",
                f"pagerank AS pagerank_{snapshot_name}",
            )
        )

    def compare_ranks() -> DataFrame:
        ranks_before, ranks_after = map_concurrently(spark, compute_ranks, snapshots)
        return ranks_before.join(ranks_after, "id").select(
            "id",
            "departures_before",
            "departures_after",
            "pagerank_before",
            "pagerank_after",
        )

    return Reports(ranks=compare_ranks)


def _build_route_reports(
    get_edges: Callable[[], DataFrame], origin: Callable[[], str | None]
) -> dict[str, Callable[[], DataFrame]]:
    """Build reports on the longest and most delayed routes, and on delays from one origin."""
    return {
        "longest_routes": lambda: routes.longest_routes(get_edges()),
        "most_often_delayed_routes": lambda: routes.most_often_delayed_routes(
            get_edges()
        ),
        "worst_routes": lambda: routes.worst_routes(get_edges()),
        "worst_route_hours": lambda: routes.worst_routes(get_edges(), "crsdephour"),
        "worst_long_haul_delays": lambda: routes.worst_long_haul_delays(get_edges()),
        "lateness_by_destination": lambda: routes.lateness_by_destination(
            get_edges(), origin()
        ),
        "latest_hours": lambda: routes.most_delayed_hours(get_edges(), origin()),
    }
