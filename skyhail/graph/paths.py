"""Breadth-first search for hop distances, shortest paths and flight itineraries.

The number of flight combinations grows exponentially with path length, so the search labels
vertices with distances, follows only routes that get one hop closer, and counts combinations by
multiplying flight counts. Individual flights are joined last, and only on request.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from itertools import count

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    col,
    collect_list,
    explode,
    lit,
    map_from_entries,
    sort_array,
    struct,
    when,
)

from skyhail.graph.network import RouteGraph
from skyhail.operators.joins import fan_out_join, lookup_join, repeated_join
from skyhail.operators.lineage import checkpoint
from skyhail.operators.ordering import get_first_n_per_group

MAX_LEGS = 10


def is_airport(code: str) -> Column:
    """Return a vertex predicate that matches the given airport code."""
    return col("id") == code


def compute_landmark_distances(
    graph: RouteGraph, landmarks: Sequence[str]
) -> DataFrame:
    """Compute the hop distance from each vertex ``id`` to each ``landmark``; null if unreachable.

    Landmarks that are not vertices of the graph are ignored.
    """
    goals = graph.vertices.where(col("id").isin(list(landmarks)))
    distances = _reverse_bfs(graph, goals.selectExpr("id", "id AS landmark"))
    id_type = graph.vertices.schema["id"].dataType.simpleString()
    landmark_ids = lit([row.id for row in goals.select("id").collect()]).cast(
        f"array<{id_type}>"
    )
    pairs = graph.vertices.select("id", explode(landmark_ids).alias("landmark"))
    return pairs.join(distances, ["id", "landmark"], "left")


def compute_distance_maps(graph: RouteGraph, landmarks: Sequence[str]) -> DataFrame:
    """Compute ``distances``, a map from reachable landmark to hop count, for each vertex ``id``."""
    entry = when(col("hops").isNotNull(), struct("landmark", "hops"))
    distances = map_from_entries(sort_array(collect_list(entry)))
    return (
        compute_landmark_distances(graph, landmarks)
        .groupBy("id")
        .agg(distances.alias("distances"))
    )


def find_shortest_paths(
    graph: RouteGraph, start: Column | str, goal: Column | str, max_legs: int = MAX_LEGS
) -> DataFrame:
    """Find all shortest paths from a ``start`` vertex to a ``goal`` vertex.

    Both are vertex predicates. Returns ``stops``, ``legs`` and ``itineraries``, the number of
    flight combinations along the path; reading a count that overflows 64 bits raises an error.
    The result is empty if the shortest path is longer than ``max_legs``.
    """
    if max_legs < 1:
        raise ValueError("max_legs must be at least 1")
    goals = graph.vertices.where(goal).selectExpr("id", "0 AS landmark")

    def filter_starts(df: DataFrame) -> DataFrame:
        return graph.ending_at(df, "id", start)

    distances = _reverse_bfs(
        graph,
        goals,
        max_legs,
        until=lambda frontier: not filter_starts(frontier).isEmpty(),
    )
    [(num_legs,)] = filter_starts(distances).agg(F.min("hops")).collect()
    paths = filter_starts(distances).selectExpr(
        "array(id) AS stops", "id AS src", "1L AS itineraries"
    )
    for remaining_hops in reversed(range(num_legs or 0)):
        next_vertices = distances.where(col("hops") == remaining_hops).selectExpr(
            "id AS dst"
        )
        next_routes = lookup_join(
            graph.routes, next_vertices, ["dst"], "left_semi", graph.vertices_are_small
        )
        paths = fan_out_join(
            paths, next_routes, ["src"], graph.routes_are_small
        ).selectExpr(
            "array_append(stops, dst) AS stops",
            "dst AS src",
            "try_multiply(itineraries, flight_count) AS itineraries",
        )
        if remaining_hops and not graph.routes_are_small:
            # Checkpoint because a salted join reads its input twice.
            paths = checkpoint(paths)
    overflow_error = (
        "raise_error('more itineraries than 64 bits can count: ' || string(stops))"
    )
    count_expr = f"coalesce(itineraries, {overflow_error}) AS itineraries"
    return paths.selectExpr("stops", "size(stops) - 1 AS legs", count_expr)


def iter_paths_by_length(
    graph: RouteGraph, start: Column | str, max_legs: int
) -> Iterator[DataFrame]:
    """Yield the shortest paths from ``start`` to all other airports, one DataFrame per path length.

    Rows contain ``stops``, ``before`` (all but the last stop) and the last leg's ``src``/``dst``.
    """
    if max_legs < 1:
        raise ValueError("max_legs must be at least 1")
    paths = graph.vertices.where(start).selectExpr("array(id) AS stops", "id AS dst")
    visited = paths.select("dst")
    for _ in range(max_legs):
        next_routes = lookup_join(
            graph.routes, visited, ["dst"], "left_anti", graph.vertices_are_small
        )
        prefixes = paths.selectExpr("stops AS before", "dst AS src")
        extended_paths = fan_out_join(
            prefixes, next_routes.select("src", "dst"), ["src"], graph.routes_are_small
        )
        paths = checkpoint(
            extended_paths.withColumn("stops", array_append("before", col("dst")))
        )
        yield paths
        if paths.isEmpty():
            return
        visited = visited.union(paths.select("dst").distinct())


def itineraries(
    graph: RouteGraph, paths: DataFrame, limit: int | None = None
) -> DataFrame:
    """Expand the output of ``find_shortest_paths`` to ``stops`` and ``flights``, an array of edges.

    With a ``limit``, return the first itineraries ordered by stops and then by flight ids. Only
    the first ``limit`` flights of each route can appear, so the rest are dropped before joining.
    """
    paths = checkpoint(
        paths.select("stops").orderBy("stops").limit(limit) if limit else paths
    )
    [(num_legs,)] = paths.selectExpr("max(size(stops)) - 1").collect()
    path_routes = paths.selectExpr(
        "inline(arrays_zip(stops, slice(stops, 2, size(stops)))) AS (src, dst)"
    ).distinct()
    flights = graph.edges.selectExpr("src", "dst", "struct(*) AS flight")
    flights = lookup_join(flights, path_routes, ["src", "dst"], "left_semi")
    if limit:
        flights = get_first_n_per_group(
            flights, ["src", "dst"], ["flight.id"], limit
        ).drop("place")
    flights = checkpoint(flights)

    empty_flights = array().cast(
        f"array<{flights.schema['flight'].dataType.simpleString()}>"
    )
    itineraries_df = paths.select("stops", empty_flights.alias("flights"))
    for leg in range(num_legs or 0):
        keyed_df = itineraries_df.selectExpr(
            "*", f"stops[{leg}] AS src", f"stops[{leg + 1}] AS dst"
        )
        itineraries_df = fan_out_join(keyed_df, flights, ["src", "dst"]).selectExpr(
            "stops", "array_append(flights, flight) AS flights"
        )
        if limit:
            itineraries_df = itineraries_df.orderBy("stops", "flights.id").limit(limit)
        if leg + 1 < num_legs:
            itineraries_df = checkpoint(itineraries_df)
    return itineraries_df


def _reverse_bfs(
    graph: RouteGraph,
    goals: DataFrame,
    max_hops: int | None = None,
    until: Callable[[DataFrame], bool] = lambda frontier: False,
) -> DataFrame:
    """Run BFS backwards from (id, landmark) rows and return every (id, landmark, hops) reached.

    Each iteration joins only the frontier, the newly discovered vertices, with the routes.
    """
    distances = goals.withColumn("hops", lit(0))
    links = graph.routes.select("src", "dst")
    with repeated_join(links, ["dst"], graph.routes_are_small) as join:
        for hops in count() if max_hops is None else range(max_hops):
            frontier = distances.where(col("hops") == hops)
            if frontier.isEmpty() or until(frontier):
                break
            predecessors = join(frontier.withColumnRenamed("id", "dst"))
            candidates = distances.union(
                predecessors.selectExpr("src", "landmark", "hops + 1")
            )
            distances = checkpoint(
                candidates.groupBy("id", "landmark").agg(F.min("hops").alias("hops"))
            )
    return distances
