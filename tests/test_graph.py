"""Compare graph algorithms to brute force on a random multigraph with self-loops and dangling edges."""

import math
import random
from collections import Counter
from contextlib import contextmanager
from itertools import combinations, pairwise, product
from unittest.mock import patch

import numpy as np
import pytest
from pyspark.errors import SparkRuntimeException
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, spark_partition_id

from skyhail.graph import connections, paths, patterns
from skyhail.graph.network import RouteGraph
from skyhail.graph.pagerank import CONVERGENCE_TOLERANCE, pagerank
from skyhail.graph.triangles import count_open_triads, count_triangles
from skyhail.operators.joins import repeated_join
from skyhail.schemas import SchemaMismatchError
from tests.building import make_df
from tests.comparing import assert_same_rows, get_physical_plan, collect_rows

VERTICES = "abcdefghij"
_rng = random.Random(11)
_endpoints = [
    *((_rng.choice("aabcdefgh"), _rng.choice("aabcdefgi")) for _ in range(30)),
    "aa",
]
EDGES = [
    (f"f{number:02}", src, dst, number % 3)
    for number, (src, dst) in enumerate(_endpoints)
]
DANGLING_EDGES = [
    ("x1", "a", "unknown", 0),
    ("x2", "unknown", "b", 0),
    ("x3", None, "a", 0),
]
ROUTE_COUNTS = Counter((src, dst) for _, src, dst, _ in EDGES)


def build_graph(spark, vertices, edges) -> RouteGraph:
    return RouteGraph(
        make_df(spark, "id string", [(vertex,) for vertex in vertices]),
        make_df(spark, "id string, src string, dst string, day int", edges),
    )


@pytest.fixture
def graph(spark):
    return build_graph(spark, VERTICES, EDGES + DANGLING_EDGES)


def shortest_walks(sources: str, targets: str, max_legs: int) -> list[tuple[str, ...]]:
    for num_legs in range(max_legs + 1):
        walks = [
            walk
            for walk in product(sources, *[VERTICES] * num_legs)
            if walk[-1] in targets
            and all(hop in ROUTE_COUNTS for hop in pairwise(walk))
        ]
        if walks:
            return walks
    return []


def test_graph_rejects_missing_required_columns(spark):
    with pytest.raises(SchemaMismatchError):
        RouteGraph(spark.range(1), spark.range(1))


def test_ten_iteration_pagerank_with_parallel_edges_and_sink_vertex(spark):
    edges = [
        (None, src, dst, 0) for src, dst in ["12", "12", "13", "23", "31", "34", "51"]
    ]
    ranks = dict(collect_rows(pagerank(build_graph(spark, "12345", edges))))
    expected = [1.2197989048, 1.0036257027, 1.5109370998, 0.9600423735, 0.3055959192]
    assert [ranks[vertex] for vertex in "12345"] == pytest.approx(expected, abs=1e-9)


def test_converged_pagerank_matches_linear_system_solution(graph):
    adjacency = np.array(
        [[ROUTE_COUNTS[src, dst] for src in VERTICES] for dst in VERTICES]
    )
    transition = adjacency / np.maximum(adjacency.sum(axis=0), 1)
    solution = np.linalg.solve(
        np.eye(len(VERTICES)) - 0.85 * transition, np.full(len(VERTICES), 0.15)
    )
    ranks = dict(
        collect_rows(pagerank(graph, iterations=None, tolerance=CONVERGENCE_TOLERANCE))
    )
    assert [ranks[vertex] for vertex in VERTICES] == pytest.approx(
        solution / solution.mean(), rel=0.01
    )
    assert sum(ranks.values()) == pytest.approx(len(VERTICES))


@pytest.mark.parametrize(
    "settings", [{"iterations": None}, {"iterations": 0}, {"reset": 0}]
)
def test_pagerank_rejects_non_terminating_settings(graph, settings):
    with pytest.raises(ValueError):
        pagerank(graph, **settings)


def test_triangle_count_ignores_direction_parallel_edges_and_self_loops(graph):
    undirected_edges = {frozenset(route) for route in ROUTE_COUNTS}
    triangle_counts = Counter(
        vertex
        for triple in combinations(VERTICES, 3)
        if all(frozenset(pair) in undirected_edges for pair in combinations(triple, 2))
        for vertex in triple
    )
    assert triangle_counts
    assert_same_rows(
        count_triangles(graph),
        [(vertex, triangle_counts[vertex]) for vertex in VERTICES],
    )


def test_open_triad_counts_match_brute_force(graph):
    triad_counts = Counter(
        a
        for (a, b), (via, c) in product(ROUTE_COUNTS, ROUTE_COUNTS)
        if b == via and c != a and (c, a) not in ROUTE_COUNTS
    )
    expected = [(vertex, triad_counts[vertex]) for vertex in VERTICES]
    assert_same_rows(count_open_triads(graph.collapsed()), expected)


def test_distances_follow_edge_direction_on_long_chain(spark):
    chain = "abcdefghijkl"
    graph = build_graph(
        spark, chain, [(None, src, dst, 0) for src, dst in pairwise(chain)]
    )
    distances = dict(
        collect_rows(paths.compute_distance_maps(graph, ["b", "k", "unknown"]))
    )
    assert distances["a"] == [("b", 1), ("k", 10)]
    assert distances["k"] == [("k", 0)]
    assert distances["l"] == []


def test_aggregate_messages_sends_to_both_edge_endpoints(graph):
    aggregated_df = graph.aggregate_messages(
        F.sum("msg"), to_src=col("edge.day"), to_dst=lit(100)
    )
    expected = Counter()
    for _, src, dst, day in EDGES:
        expected[src] += day
        expected[dst] += 100
    assert_same_rows(aggregated_df, list(expected.items()))


@pytest.mark.parametrize(
    ("starts", "goals", "max_legs"),
    [
        ("h", "i", 4),
        ("h", "i", 1),
        ("bh", "fi", 4),
        ("a", "a", 2),
        ("a", "j", 4),
        ("", "a", 2),
    ],
)
def test_shortest_paths_match_brute_force(graph, starts, goals, max_legs):
    is_start, is_goal = (col("id").isin(list(ids)) for ids in (starts, goals))
    expected = [
        (
            list(walk),
            len(walk) - 1,
            math.prod(ROUTE_COUNTS[hop] for hop in pairwise(walk)),
        )
        for walk in shortest_walks(starts, goals, max_legs)
    ]
    assert_same_rows(
        paths.find_shortest_paths(graph, is_start, is_goal, max_legs), expected
    )


@pytest.mark.parametrize("limit", [None, 5])
def test_itineraries_enumerate_all_flight_combinations_per_path(spark, limit):
    routes = ["ab", "ab", "ac", "bd", "bd", "cd", "de", "de", "ba"]
    edges = [
        (f"f{9 - number}", src, dst, 0) for number, (src, dst) in enumerate(routes)
    ]
    graph = build_graph(spark, "abcde", edges)
    paths_df = paths.find_shortest_paths(
        graph, paths.is_airport("a"), paths.is_airport("e")
    )
    expected = sorted(
        (list(walk), [flight_id for flight_id, *_ in itinerary])
        for walk in ("abde", "acde")
        for itinerary in product(edges, repeat=3)
        if [edge[1:3] for edge in itinerary] == list(pairwise(walk))
    )
    assert len(expected) == 10
    result_df = paths.itineraries(graph, paths_df, limit).select("stops", "flights.id")
    assert_same_rows(result_df, expected[:limit])


def test_itinerary_count_overflow_raises_instead_of_returning_null(spark):
    routes = [(src, dst, 3_000_000) for src, dst in pairwise("abcd")]
    edges_df = make_df(spark, "src string, dst string, flights bigint", routes)
    graph = RouteGraph(
        make_df(spark, "id string", [(vertex,) for vertex in "abcd"]),
        edges_df,
        "flights",
    )
    assert (
        paths.find_shortest_paths(graph, "id = 'a'", "id = 'c'").first().itineraries
        == 9 * 10**12
    )
    with pytest.raises(SparkRuntimeException, match="more itineraries than 64 bits"):
        paths.find_shortest_paths(graph, "id = 'a'", "id = 'd'").collect()


@pytest.mark.parametrize(
    ("module", "loop", "frontiers"),
    [
        (
            "paths",
            lambda graph: paths.compute_landmark_distances(graph, ["s0"]),
            [1, 1, 399],
        ),
        ("pagerank", lambda graph: pagerank(graph, iterations=1), [401]),
    ],
)
def test_iterations_join_only_frontier_and_mitigate_hub_skew(
    spark, on_eight_tasks, module, loop, frontiers
):
    spokes = [f"s{number}" for number in range(400)]
    edges = [
        (None, *endpoints, 0)
        for spoke in spokes
        for endpoints in (("hub", spoke), (spoke, "hub"))
    ]
    graph = build_graph(spark, ["hub", *spokes], edges)
    frontier_sizes = []
    hub_rows_per_task = Counter()

    @contextmanager
    def spy_repeated_join(links, on, small):
        def spy_join(frontier_df):
            frontier_sizes.append(frontier_df.count())
            joined_df = join(frontier_df).select(*on, spark_partition_id())
            hub_rows_per_task.update(
                task for vertex, task in collect_rows(joined_df) if vertex == "hub"
            )
            return join(frontier_df)

        with repeated_join(links, on, small) as join:
            yield spy_join

    with patch(f"skyhail.graph.{module}.repeated_join", spy_repeated_join):
        loop(graph)
    assert frontier_sizes == frontiers
    assert max(hub_rows_per_task.values()) < 0.6 * hub_rows_per_task.total()


def test_feasible_itineraries_match_brute_force(spark, at_any_size):
    rng = random.Random(2)
    times = [0, 100, 200, 201, 559, 700, 1015, 1130, 1500, 2000, 2400]
    legs = [
        (
            *route,
            rng.choice(["day", "day", "night", None]),
            *rng.choices([*times, 2500], k=2),
        )
        for route in ["ab", "ac", "bd", "cd", "de", "ef", "ba", "bb", "bc"] * 50
    ] + [("a", "g", None, 100, 200)]
    graph = RouteGraph(
        make_df(spark, "id string", [(vertex,) for vertex in VERTICES]),
        make_df(
            spark,
            "src string, dst string, fldate string, crsdeptime int, crsarrtime int",
            legs,
        ),
    )

    def is_valid_connection(inbound: tuple, outbound: tuple) -> bool:
        arrival, departure = (
            time // 100 * 60 + time % 100 for time in (inbound[4], outbound[3])
        )
        return (
            inbound[2] == outbound[2]
            and inbound[4] >= inbound[3]
            and departure > arrival + 60
        )

    valid_legs = [leg for leg in legs if leg[2] and max(leg[3:]) <= 2400]
    expected = []
    for path in ("ab", "ac", "ag", "abd", "acd", "abde", "acde"):
        candidates = product(
            *([leg for leg in valid_legs if leg[:2] == hop] for hop in pairwise(path))
        )
        days = [
            trip[0][2]
            for trip in candidates
            if all(map(is_valid_connection, trip, trip[1:]))
        ]
        expected.append((list(path), len(days), len(set(days))))
    assert expected[-1][1] and not expected[2][1]
    assert_same_rows(connections.find_feasible_itineraries(graph, "a", 3), expected)
    assert not collect_rows(connections.find_feasible_itineraries(graph, "unknown", 3))


def test_negated_edges_and_id_filters_apply_before_fan_out_join(graph):
    matches_df = patterns.find(
        graph, "(a)-[x]->(b); (b)-[]->(c); !(a)-[]->(c)", among="a != c"
    )
    joins = [
        line for line in get_physical_plan(matches_df).splitlines() if "Join" in line
    ]
    assert "Inner" in joins[0] and "LeftAnti" in joins[1] and "NOT (a#" in joins[2]
    expected = [
        (x, c)
        for (x, a, b, _), c in product(EDGES, VERTICES)
        if (b, c) in ROUTE_COUNTS and (a, c) not in ROUTE_COUNTS and a != c
    ]
    assert_same_rows(matches_df.selectExpr("x.id AS x", "c.id AS c"), expected)


def test_single_named_edge_pattern_returns_triplets(graph):
    assert_same_rows(patterns.find(graph, "(a)-[e]->(b)"), graph.triplets())


def test_pattern_with_vertex_edge_and_match_filters(graph, at_any_size):
    matches_df = patterns.find(
        graph,
        "(a)-[x]->(b); (b)-[y]->(c); (d)-[]->(c); !(c)-[]->(a)",
        where={"a": "id < 'g'", "y": col("day") > 0},
        having="x.day <= y.day AND d.id != b.id",
    )
    expected = [
        (x, y, d)
        for (x, a, b, x_day), (y, via, c, y_day), d in product(EDGES, EDGES, VERTICES)
        if b == via and (d, c) in ROUTE_COUNTS and (c, a) not in ROUTE_COUNTS
        if a < "g" and y_day > 0 and x_day <= y_day and d != b
    ]
    assert expected
    assert_same_rows(
        matches_df.selectExpr("x.id AS x", "y.id AS y", "d.id AS d"), expected
    )


def test_pattern_with_self_loop_and_same_day_return(graph):
    matches_df = patterns.find(
        graph, "(a)-[]->(a); (a)-[out]->(b); (b)-[]->(a)", same=["day"]
    )
    route_days = {(src, dst, day) for _, src, dst, day in EDGES}
    expected = [
        (out,) for out, a, b, day in EDGES if {(a, a, day), (b, a, day)} <= route_days
    ]
    assert expected
    assert_same_rows(matches_df.select("out.id"), expected)


@pytest.mark.parametrize(
    "pattern",
    [
        "",
        "(a)->(b)",
        "(a)-[a]->(b)",
        "!(a)-[]->(b)",
        "(a)-[]->(b); !(b)-[named]->(a)",
        "(a)-[]->(b); (c)-[]->(d)",
    ],
)
def test_rejects_malformed_and_disconnected_patterns(graph, pattern):
    with pytest.raises(ValueError):
        patterns.find(graph, pattern)
