"""A directed multigraph backed by vertex and edge DataFrames."""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count, inline, struct

from skyhail.operators.joins import fits_broadcast, lookup_join
from skyhail.operators.lineage import checkpoint
from skyhail.schemas import EDGE_COLUMN_MAPPING, SchemaMismatchError


def flights_to_edges(flights: DataFrame) -> DataFrame:
    """Rename flight columns to match the edge schema: id, src, dst and delay."""
    return flights.withColumnsRenamed({**EDGE_COLUMN_MAPPING, "depdelay": "delay"})


def compute_degrees(edges: DataFrame, weight: str | None = None) -> DataFrame:
    """Compute the in-degree, out-degree and total degree of each endpoint. A self-loop adds 2.

    ``weight`` names a column with the number of parallel edges that each row represents.
    """
    weight_expr = weight or "1L"
    endpoints = edges.selectExpr(
        f"stack(2, dst, {weight_expr}, 0L, src, 0L, {weight_expr}) AS (id, arriving, leaving)"
    )
    return (
        endpoints.where("id IS NOT NULL")
        .groupBy("id")
        .agg(F.sum("arriving").alias("in_degree"), F.sum("leaving").alias("out_degree"))
        .withColumn("degree", col("in_degree") + col("out_degree"))
    )


class RouteGraph:
    """A graph of vertices with a unique ``id`` and edges from ``src`` to ``dst``.

    Extra columns, parallel edges and self-loops are allowed. Edges with an endpoint missing from
    ``vertices`` stay in ``edges`` but are excluded from paths and ranks. ``weight`` names an edge
    column with the number of parallel edges that each row represents.
    """

    def __init__(
        self, vertices: DataFrame, edges: DataFrame, weight: str | None = None
    ):
        if "id" not in vertices.columns or not {"src", "dst"} <= set(edges.columns):
            raise SchemaMismatchError(
                "vertices need the column id, and edges src and dst"
            )
        self.vertices = vertices
        self.edges = edges
        self.weight = weight

    @cached_property
    def vertices_are_small(self) -> bool:
        """Whether the vertices are small enough to broadcast; computed once."""
        return fits_broadcast(self.vertices)

    @cached_property
    def routes_are_small(self) -> bool:
        """Whether the routes are small enough to broadcast; computed once."""
        return fits_broadcast(self.routes)

    @cached_property
    def legs(self) -> DataFrame:
        """The edges whose endpoints both exist in ``vertices``."""
        return self._between_vertices(self.edges)

    @cached_property
    def routes(self) -> DataFrame:
        """The legs aggregated to one row per (src, dst) with a ``flight_count``; computed once."""
        flight_count = F.sum(self.weight) if self.weight else count("*")
        route_counts = self.edges.groupBy("src", "dst").agg(
            flight_count.alias("flight_count")
        )
        return checkpoint(self._between_vertices(route_counts))

    def prepared(self) -> RouteGraph:
        """Eagerly compute the routes and size checks so that concurrent searches can share them."""
        _ = self.vertices_are_small, self.routes_are_small
        return self

    def filter_edges(self, condition: Column | str) -> RouteGraph:
        """Return a graph with only the edges that satisfy ``condition``."""
        return RouteGraph(self.vertices, self.edges.where(condition), self.weight)

    def collapsed(self) -> RouteGraph:
        """Return a graph with one weighted edge per route."""
        return RouteGraph(self.vertices, self.routes, "flight_count")

    def ending_at(
        self, df: DataFrame, id_col: str, condition: Column | str | None = None
    ) -> DataFrame:
        """Keep the rows whose ``id_col`` references a vertex that satisfies ``condition``."""
        matching_vertices = (
            self.vertices if condition is None else self.vertices.where(condition)
        )
        vertex_ids = matching_vertices.select(col("id").alias(id_col))
        return lookup_join(
            df, vertex_ids, [id_col], "left_semi", self.vertices_are_small
        ).select(*df.columns)

    def with_vertex(self, df: DataFrame, id_col: str, output_col: str) -> DataFrame:
        """Join the vertex in ``id_col`` as the struct ``output_col``, dropping unmatched rows."""
        lookup_df = self.vertices.select(
            col("id").alias(id_col), struct("*").alias(output_col)
        )
        return lookup_join(df, lookup_df, [id_col], small=self.vertices_are_small)

    def triplets(self) -> DataFrame:
        """Return each leg with both of its vertices, as the structs src, edge and dst."""
        df = self.edges.selectExpr("src AS _from", "dst AS _to", "struct(*) AS edge")
        df = self.with_vertex(self.with_vertex(df, "_from", "src"), "_to", "dst")
        return df.select("src", "edge", "dst")

    def aggregate_messages(
        self,
        *aggregates: Column,
        to_src: Column | None = None,
        to_dst: Column | None = None,
    ) -> DataFrame:
        """Send messages from each leg to its endpoints and aggregate the ``msg`` column per vertex.

        Messages are expressions over a triplet. Null messages are dropped, and vertices that
        receive no messages are omitted.
        """
        message_structs = [
            struct(col(f"{endpoint}.id"), message.alias("msg"))
            for endpoint, message in (("src", to_src), ("dst", to_dst))
            if message is not None
        ]
        if not message_structs:
            raise ValueError("give a value for to_src, to_dst or both")
        messages = (
            self.triplets()
            .select(inline(array(*message_structs)))
            .where("msg IS NOT NULL")
        )
        return messages.groupBy("id").agg(*aggregates)

    def _between_vertices(self, edges: DataFrame) -> DataFrame:
        return self.ending_at(self.ending_at(edges, "src"), "dst")
