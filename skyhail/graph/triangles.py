"""Triangle and open triad counts for the route graph.

Enumerating a hub's neighbour pairs is quadratic in its degree. Instead, each edge is assigned to
its lower-degree endpoint, and triangles are found by intersecting two such adjacency lists
(Suri and Vassilvitskii, "Counting triangles and the curse of the last reducer", 2011). With m
edges, no list is longer than sqrt(2m), regardless of skew.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, expr

from skyhail.graph.network import RouteGraph, compute_degrees
from skyhail.operators.joins import lookup_join
from skyhail.operators.lineage import checkpoint


def count_triangles(graph: RouteGraph) -> DataFrame:
    """Count ``triangles`` per vertex ``id``, ignoring direction, duplicate edges and self-loops."""
    third_vertices_expr = (
        "array_intersect(concat(low_out, low_in), concat(high_out, high_in))"
    )
    return _sum_per_vertex(
        graph,
        "triangles",
        _count_triangle_vertices(
            _orient_edges_with_neighbours(graph), third_vertices_expr
        ),
    )


def count_open_triads(graph: RouteGraph) -> DataFrame:
    """Count ``open_trips`` per vertex ``id``: its two-hop paths with no direct route back.

    The count is the number of two-hop paths (a sum of out-degrees) minus those that end at the
    origin or at a vertex with a route to it. The open triads themselves are never materialized.
    """
    routes = graph.routes.select("src", "dst")
    can_broadcast = graph.routes_are_small
    out_degrees = (
        routes.groupBy("src")
        .agg(count("*").alias("onward"), expr("count_if(src = dst) AS loops"))
        .withColumnRenamed("src", "dst")
    )
    reversed_routes = routes.selectExpr(
        "dst AS src", "src AS dst", "true AS has_return"
    )
    first_hops = lookup_join(
        routes, reversed_routes, ["src", "dst"], "left", can_broadcast
    )
    first_hops = lookup_join(first_hops, out_degrees, ["dst"], small=can_broadcast)

    # If src -> dst has a return route, the round trip is closed. If dst also has a self-loop, so
    # are src -> dst -> dst (subtracted from src) and dst -> dst -> src (subtracted from dst).
    path_counts = first_hops.selectExpr(
        """stack(2, src, onward - IF(has_return, 1 + IF(src = dst, 0, loops), 0),
                    dst, -IF(has_return AND src != dst, loops, 0)) AS (id, amount)"""
    )
    third_vertices_expr = """concat(IF(upward, array_intersect(high_out, low_in), array()),
                               IF(downward, array_intersect(high_in, low_out), array()))"""
    cycle_corrections = _count_triangle_vertices(
        _orient_edges_with_neighbours(graph), third_vertices_expr
    ).selectExpr("id", "-amount")
    return _sum_per_vertex(graph, "open_trips", path_counts.union(cycle_corrections))


def _orient_edges_with_neighbours(graph: RouteGraph) -> DataFrame:
    """Return one row per adjacent vertex pair, oriented ``low`` to ``high`` by degree, then id.

    ``upward`` and ``downward`` flag the directions in which a route exists. For each endpoint,
    ``*_out`` and ``*_in`` list its higher-ranked out-neighbours and in-neighbours.
    """
    undirected_edges = checkpoint(
        graph.routes.where("src != dst")
        .selectExpr(
            "least(src, dst) AS src",
            "greatest(src, dst) AS dst",
            "src < dst AS forward",
        )
        .groupBy("src", "dst")
        .agg(expr("any(forward) AS forward"), expr("any(NOT forward) AS backward"))
    )
    degrees = compute_degrees(undirected_edges)
    edges_with_degrees = undirected_edges
    for endpoint in ("src", "dst"):
        endpoint_degrees = degrees.selectExpr(
            f"id AS {endpoint}", f"degree AS {endpoint}_degree"
        )
        edges_with_degrees = lookup_join(
            edges_with_degrees,
            endpoint_degrees,
            [endpoint],
            small=graph.vertices_are_small,
        )
    oriented_edges = edges_with_degrees.selectExpr(
        """inline(array(IF(src_degree <= dst_degree,
             named_struct('low', src, 'high', dst, 'upward', forward, 'downward', backward),
             named_struct('low', dst, 'high', src, 'upward', backward, 'downward', forward))))"""
    )
    adjacency_lists = checkpoint(
        oriented_edges.groupBy("low").agg(
            expr("collect_list(struct(high, upward, downward)) AS links"),
            expr("collect_list(IF(upward, high, NULL)) AS low_out"),
            expr("collect_list(IF(downward, high, NULL)) AS low_in"),
        )
    )
    edges = adjacency_lists.selectExpr("low", "low_out", "low_in", "inline(links)")
    high_neighbours = adjacency_lists.selectExpr(
        "low AS high", "low_out AS high_out", "low_in AS high_in"
    )
    return lookup_join(edges, high_neighbours, ["high"])


def _count_triangle_vertices(edges: DataFrame, third_vertices_expr: str) -> DataFrame:
    """Return an (id, amount) row with an amount of 1 for each vertex of each triangle."""
    triangles = edges.selectExpr(
        "low", "high", f"explode({third_vertices_expr}) AS third"
    )
    return triangles.selectExpr(
        "explode(array(low, high, third)) AS id", "1L AS amount"
    )


def _sum_per_vertex(graph: RouteGraph, output_col: str, counts: DataFrame) -> DataFrame:
    zero_counts = graph.vertices.selectExpr("id", "0L AS amount")
    return (
        zero_counts.union(counts).groupBy("id").agg(F.sum("amount").alias(output_col))
    )
