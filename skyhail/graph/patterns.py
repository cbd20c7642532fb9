"""Motif finding on the route graph, such as "a to b, b to c, and no flight from c to a"."""

from __future__ import annotations

import re
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, struct

from skyhail.graph.network import RouteGraph
from skyhail.operators.joins import fan_out_join, fits_broadcast, lookup_join
from skyhail.operators.lineage import checkpoint

Condition = Column | str

HOP_REGEX = re.compile(r"(!?)\(([A-Za-z]\w*)\)-\[([A-Za-z]\w*)?\]->\(([A-Za-z]\w*)\)")


@dataclass(frozen=True, eq=False)
class Hop:
    """A pattern edge from vertex ``src`` to vertex ``dst`` that satisfies ``where``.

    A hop with a ``name`` produces one match per matching edge. An anonymous hop only requires that
    such an edge exists, and a ``forbidden`` (negated) hop requires that none exists.
    """

    src: str
    dst: str
    name: str | None = None
    forbidden: bool = False
    where: Condition | None = None


def parse_hops(pattern: str) -> list[Hop]:
    """The hops of a pattern in arrow notation: ``(a)-[ab]->(b); (b)-[]->(c); !(c)-[]->(a)``."""
    terms = [HOP_REGEX.fullmatch(term.strip()) for term in pattern.split(";")]
    if not all(terms):
        raise ValueError(
            f"expected terms like (a)-[name]->(b) or !(a)-[]->(b), not {pattern!r}"
        )
    return [Hop(term[2], term[4], term[3], forbidden=bool(term[1])) for term in terms]


def find(
    graph: RouteGraph,
    pattern: str | Sequence[Hop],
    where: Mapping[str, Condition] | None = None,
    same: Sequence[str] = (),
    having: Condition | None = None,
    among: Condition | None = None,
) -> DataFrame:
    """Return all matches of a pattern, with one struct column per vertex and per named hop.

    ``where`` maps vertex or hop names to filters that are applied before any join. ``same`` lists
    edge columns that must be equal across all hops of a match; they become join keys. ``among``
    is a predicate on vertex ids, such as ``a != c``, applied before flights are joined. ``having``
    is a predicate on any of the result columns. Different names may match the same vertex.
    """
    hops = parse_hops(pattern) if isinstance(pattern, str) else list(pattern)
    matches = match_ids(graph, hops, where, same, among, with_vertices=True)
    vertex_structs = {
        name: col(_vertex_struct_name(name)) for name in _get_vertex_names(hops)
    }
    output_cols = dict.fromkeys(
        name for hop in hops for name in (hop.src, hop.name, hop.dst) if name
    )
    matches = matches.withColumns(vertex_structs).select(*output_cols)
    return matches if having is None else matches.where(having)


def match_ids(
    graph: RouteGraph,
    hops: Sequence[Hop],
    where: Mapping[str, Condition] | None = None,
    same: Sequence[str] = (),
    among: Condition | None = None,
    with_vertices: bool = False,
) -> DataFrame:
    """Match a pattern like ``find``, but return only the id in each vertex column.

    Hops are joined in the order given, so each must share a vertex with an earlier hop, and a
    forbidden hop must share both. Constraints that can eliminate a match are evaluated first, on
    distinct airports and ``same`` values; the flights of named hops are then joined to the
    remaining rows. Fan-out joins are distributed across tasks to avoid skew from hub airports.
    """
    where = where or {}
    _validate_hops(hops, where)
    defer_flight_joins = among is not None or not all(hop.name for hop in hops)
    matches, deferred_flights = None, []
    for index, hop in enumerate(hops):
        candidates = _get_candidate_edges(graph, hop, where, same)
        if hop.name and defer_flight_joins:
            deferred_flights.append(candidates)
            candidates = checkpoint(candidates.drop(hop.name).distinct())
        new_vertices = [
            name
            for name in _get_vertex_names([hop])
            if name not in _get_vertex_names(hops[:index])
        ]
        for vertex in new_vertices if with_vertices else []:
            candidates = graph.with_vertex(
                candidates, vertex, _vertex_struct_name(vertex)
            )
        if matches is None:
            matches = candidates
            continue
        if _needs_flight_edges(hop, same) or with_vertices:
            can_broadcast = hop.name not in candidates.columns and fits_broadcast(
                candidates
            )
        else:
            can_broadcast = graph.routes_are_small
        matches = _join_candidates(
            matches, candidates, can_broadcast, hop.forbidden, is_costly=index > 1
        )
    if among is not None:
        matches = matches.where(among)
    for flights in deferred_flights:
        matches = _join_candidates(matches, flights, fits_broadcast(flights))
    return matches.drop(*(f"_same_{column}" for column in same))


def _join_candidates(
    matches: DataFrame,
    candidates: DataFrame,
    can_broadcast: bool,
    forbidden: bool = False,
    is_costly: bool = True,
) -> DataFrame:
    if is_costly and not can_broadcast:
        # A salted join reads its input twice, so checkpoint to avoid recomputing earlier joins.
        matches = checkpoint(matches)
    join_keys = [name for name in candidates.columns if name in matches.columns]
    if join_keys == candidates.columns:
        return lookup_join(
            matches,
            candidates,
            join_keys,
            "anti" if forbidden else "semi",
            can_broadcast,
        )
    return fan_out_join(matches, candidates, join_keys, can_broadcast)


def _vertex_struct_name(vertex: str) -> str:
    """Return the name of the struct column that holds a vertex's attributes."""
    return f"_vertex_{vertex}"


def _needs_flight_edges(hop: Hop, same: Sequence[str]) -> bool:
    """Return whether a hop needs flight-level edges rather than aggregated routes."""
    return bool(hop.name or same) or hop.where is not None


def _get_candidate_edges(
    graph: RouteGraph, hop: Hop, where: Mapping[str, Condition], same: Sequence[str]
) -> DataFrame:
    """Return the edges that can match ``hop``, with endpoints aliased to its vertex names."""
    conditions = [
        condition
        for condition in (hop.where, where.get(hop.name))
        if condition is not None
    ]
    needs_flights = _needs_flight_edges(hop, same)
    edges = graph.edges if needs_flights else graph.routes
    for condition in [*conditions, *(col(column).isNotNull() for column in same)]:
        edges = edges.where(condition)
    if hop.src == hop.dst:
        edges = edges.where("src = dst")
    for endpoint, vertex in (("src", hop.src), ("dst", hop.dst)):
        if needs_flights or vertex in where:
            edges = graph.ending_at(edges, endpoint, where.get(vertex))

    column_by_alias = {
        hop.src: "src",
        hop.dst: "dst",
        **{f"_same_{column}": column for column in same},
    }
    key_cols = [col(column).alias(alias) for alias, column in column_by_alias.items()]
    if hop.name:
        return edges.select(*key_cols, struct("*").alias(hop.name))
    return (
        checkpoint(edges.select(*key_cols).distinct())
        if needs_flights
        else edges.select(*key_cols)
    )


def _get_vertex_names(hops: Sequence[Hop]) -> list[str]:
    return list(dict.fromkeys(name for hop in hops for name in (hop.src, hop.dst)))


def _validate_hops(hops: Sequence[Hop], where: Mapping[str, Condition]) -> None:
    if not hops:
        raise ValueError("a pattern needs at least one hop")
    names = [*_get_vertex_names(hops), *(hop.name for hop in hops if hop.name)]
    if len({name.lower() for name in names}) < len(names):
        raise ValueError(f"every vertex and hop needs a name of its own: {names}")
    if unknown := set(where) - set(names):
        raise ValueError(
            f"conditions on {sorted(unknown)}, which the pattern does not name"
        )
    for index, hop in enumerate(hops):
        endpoints = {hop.src, hop.dst}
        bound_vertices = set(_get_vertex_names(hops[:index]))
        if hop.forbidden and (hop.name or not endpoints <= bound_vertices):
            raise ValueError(
                "a forbidden hop has no name and joins vertices of earlier hops"
            )
        if bound_vertices and not endpoints & bound_vertices:
            raise ValueError(
                f"the hop from {hop.src} to {hop.dst} touches no earlier hop"
            )
