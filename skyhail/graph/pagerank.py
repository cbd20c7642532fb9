"""PageRank for airports, with routes weighted by flight count."""

from __future__ import annotations

from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, expr

from skyhail.graph.network import RouteGraph
from skyhail.operators.joins import lookup_join, repeated_join
from skyhail.operators.lineage import checkpoint

# Defaults for the probability of jumping to a random airport and the number of iterations.
RESET_PROBABILITY = 0.15
ITERATIONS = 10

# Once no rank changes by more than t, the relative error of every rank is at most t / reset, or
# twice that after normalization. This value keeps the error below 1.5%.
CONVERGENCE_TOLERANCE = 0.001

# Number of iterations that run as one Spark query when there is no convergence check.
CHECKPOINT_INTERVAL = 5


def compute_transition_weights(graph: RouteGraph) -> DataFrame:
    """Compute each route's per-flight and total share of the departures from its origin."""
    departures = graph.routes.groupBy("src").agg(
        F.sum("flight_count").alias("departures")
    )
    return lookup_join(
        graph.routes, departures, ["src"], small=graph.routes_are_small
    ).selectExpr(
        "src",
        "dst",
        "flight_count",
        "1 / departures AS edge_weight",
        "flight_count / departures AS route_weight",
    )


def pagerank(
    graph: RouteGraph,
    iterations: int | None = ITERATIONS,
    tolerance: float | None = None,
    reset: float = RESET_PROBABILITY,
) -> DataFrame:
    """Compute the ``pagerank`` of each vertex ``id``, normalized to sum to the vertex count.

    Ranks start at 1. Each flight contributes an equal share of its origin's rank, and dangling
    vertices (no departures) contribute nothing. Stops after ``iterations``, or when no rank
    changes by more than ``tolerance``; either may be None, but not both.
    """
    if not 0 < reset <= 1:
        raise ValueError("reset must be above 0 and at most 1")
    if not (iterations >= 1 if iterations is not None else tolerance and tolerance > 0):
        raise ValueError("give at least one iteration, or else a positive tolerance")
    # Self-loops keep every vertex in the next iteration, even if it has no incoming flights.
    self_loops = graph.vertices.selectExpr(
        "id AS src", "id AS dst", "double(NULL) AS route_weight"
    )
    links = checkpoint(
        compute_transition_weights(graph).select(*self_loops.columns).union(self_loops)
    )
    next_rank = expr(
        f"{reset!r}D + {1 - reset!r}D * coalesce(sum(rank * route_weight), 0)"
    )
    previous_rank = expr("max(IF(route_weight IS NULL, rank, NULL)) AS previous")

    ranks = graph.vertices.selectExpr("id", "1D AS rank")
    with repeated_join(
        links, ["src"], graph.routes_are_small and graph.vertices_are_small
    ) as join:
        for iteration in count(1) if iterations is None else range(1, iterations + 1):
            contributions = join(ranks.selectExpr("id AS src", "rank"))
            ranks = contributions.groupBy(expr("dst AS id")).agg(
                next_rank.alias("rank"), previous_rank
            )
            if (
                tolerance
                or iteration % CHECKPOINT_INTERVAL == 0
                or iteration == iterations
            ):
                ranks = checkpoint(ranks)
            if (
                tolerance
                and ranks.where(expr("abs(rank - previous)") > tolerance).isEmpty()
            ):
                break
    [(mean_rank,)] = ranks.agg(avg("rank")).collect()
    return ranks.select("id", (col("rank") / (mean_rank or 1.0)).alias("pagerank"))
