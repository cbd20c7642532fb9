"""Connected components by alternating large-star and small-star steps (Kiveris et al., 2014)."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, coalesce, col, count, posexplode, when

from skyhail.operators.joins import shuffled_lookup_join
from skyhail.operators.lineage import checkpoint


def component_roots(edges_df: DataFrame) -> DataFrame:
    """Map each non-root ``node`` to its ``root``, the smallest node in its connected component.

    ``edges_df`` has distinct rows of ``high`` and ``low``, with high > low. Both steps preserve the
    components and never increase the edge count, and even a long chain converges to a star in a few
    iterations. The joins are salted to handle skew, since one root may end up with most of the
    edges, and none of them sends edges through the driver.
    """
    edges_df = checkpoint(edges_df)
    while not _is_star_forest(edges_df):
        edges_df = checkpoint(_small_star(checkpoint(_large_star(edges_df))))
    return edges_df.select(col("high").alias("node"), col("low").alias("root"))


def _get_min_neighbours(edges_df: DataFrame, name: str) -> DataFrame:
    return edges_df.groupBy(col("high").alias(name)).agg(F.min("low").alias("least"))


def _large_star(edges_df: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of its neighbourhood."""
    joined_df = shuffled_lookup_join(
        edges_df, _get_min_neighbours(edges_df, "low"), ["low"], "left"
    )
    return joined_df.select("high", coalesce("least", "low").alias("low"))


def _small_star(edges_df: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to its minimum neighbour."""
    joined_df = shuffled_lookup_join(
        edges_df, _get_min_neighbours(edges_df, "high"), ["high"]
    )
    high = when(col("low") == col("least"), col("high")).otherwise(col("low"))
    return joined_df.select(high.alias("high"), col("least").alias("low")).distinct()


def _is_star_forest(edges_df: DataFrame) -> bool:
    """Return whether every node that has a smaller neighbour has degree 1."""
    endpoints_df = edges_df.select(
        posexplode(array("low", "high")).alias("is_high", "node")
    )
    degrees_df = endpoints_df.groupBy("node").agg(
        F.max("is_high").alias("is_high"), count("*").alias("n")
    )
    return not degrees_df.where("is_high = 1 AND n > 1").count()
