"""Ride pickup reports by location and time. Hours and days are in UTC."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, desc, expr, struct, window

from skyhail.functions.numbers import zero_if_null
from skyhail.functions.times import utc_day, utc_hour
from skyhail.ml.locations import LocationModel, filter_valid_coordinates
from skyhail.operators.breakdowns import aggregate_grouping_sets
from skyhail.operators.joins import lookup_join
from skyhail.operators.lineage import checkpoint
from skyhail.operators.ordering import add_descending_rank


def with_time_parts(pickups: DataFrame) -> DataFrame:
    """Add ``pickup_day`` (day of the month) and ``pickup_hour`` columns."""
    return pickups.withColumns(
        {"pickup_day": utc_day("dt"), "pickup_hour": utc_hour("dt")}
    )


def counts(pickups: DataFrame, *keys: str) -> DataFrame:
    """Compute ``pickup_count`` by ``keys``, which may include ``pickup_day`` and ``pickup_hour``."""
    return with_time_parts(pickups).groupBy(*keys).agg(count("*").alias("pickup_count"))


def count_by_descending(pickups: DataFrame, *keys: str) -> DataFrame:
    """Count pickups by ``keys``, sorted by count in descending order."""
    return counts(pickups, *keys).orderBy(desc("pickup_count"), *keys)


def count_by_grouping_sets(
    pickups: DataFrame, grouping_sets: Mapping[str, Sequence[str]]
) -> DataFrame:
    """Count pickups for several grouping sets in one scan, with each set's name in ``report``."""
    aggregates = [count("*").alias("pickup_count")]
    counts_df = aggregate_grouping_sets(
        with_time_parts(pickups), grouping_sets, aggregates, "report"
    )
    keys = [
        key
        for key in ("pickup_day", "pickup_hour", "base", "cid")
        if key in counts_df.columns
    ]
    return counts_df.select("report", *keys, "pickup_count")


def distinct_bases(pickups: DataFrame) -> DataFrame:
    """Return the distinct dispatching bases."""
    return pickups.select("base").distinct()


def by_cluster_and_base(clustered_df: DataFrame) -> DataFrame:
    """Count pickups by cluster and base, with per-cluster totals."""
    return _with_group_total(
        checkpoint(counts(clustered_df, "cid", "base")), "cid", "cluster_pickups"
    )


def by_hour_and_cluster(clustered_df: DataFrame) -> DataFrame:
    """Count pickups by hour and cluster, with per-hour totals and a global rank."""
    ranked_df = add_descending_rank(
        counts(clustered_df, "pickup_hour", "cid"), "pickup_count", "busy_rank"
    )
    return _with_group_total(ranked_df, "pickup_hour", "hour_pickups").select(
        "pickup_hour", "cid", "pickup_count", "hour_pickups", "busy_rank"
    )


def earliest_counts(clustered_df: DataFrame, n: int = 100) -> DataFrame:
    """Return the first ``n`` pickup counts by timestamp and cluster; null timestamps sort first."""
    return counts(clustered_df, "dt", "cid").orderBy("dt", "cid").limit(n)


def count_by_hourly_window(clustered_df: DataFrame) -> DataFrame:
    """Count batch or streaming pickups by one-hour window and cluster, skipping null timestamps."""
    windowed_df = clustered_df.groupBy(window("dt", "1 hour"), "cid").count()
    return windowed_df.selectExpr(
        "window.start AS window_start",
        "window.end AS window_end",
        "cid",
        "count AS pickup_count",
    )


def compute_cluster_costs(model: LocationModel, pickups: DataFrame) -> DataFrame:
    """Compute each cluster's pickup count and ``cost`` (sum of squared distances to its center)."""
    squared_distance = expr("(lat - clat) * (lat - clat) + (lon - clon) * (lon - clon)")
    totals_df = (
        model.assign(filter_valid_coordinates(pickups))
        .groupBy("cid")
        .agg(count("*").alias("pickup_count"), F.sum(squared_distance).alias("cost"))
    )
    return join_totals_to_centers(model, totals_df)


def join_totals_to_centers(model: LocationModel, *totals_dfs: DataFrame) -> DataFrame:
    """Left join each totals DataFrame to the cluster centers on ``cid``, filling nulls with 0."""
    centers_df = model.table(totals_dfs[0].sparkSession)
    for totals_df in totals_dfs:
        zero_filled_columns = {
            name: zero_if_null(name) for name in totals_df.columns if name != "cid"
        }
        centers_df = centers_df.join(totals_df, "cid", "left").withColumns(
            zero_filled_columns
        )
    return centers_df


def _with_group_total(counts_df: DataFrame, key: str, output_column: str) -> DataFrame:
    """Add the total ``pickup_count`` per ``key``, which is a cluster id or an hour of the day.

    The totals are small enough to broadcast: at most one row per cluster center, or 25 rows (24
    hours plus null). Wrapping the join key in a struct makes the join null-safe.
    """
    keyed_df = counts_df.withColumn("_group", struct(key))
    totals_df = keyed_df.groupBy("_group").agg(
        F.sum("pickup_count").alias(output_column)
    )
    return lookup_join(keyed_df, totals_df, ["_group"], small=True).drop("_group")
