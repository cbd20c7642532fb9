"""Batch queries that cluster and aggregate pickups."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from skyhail.jobs.pickups import (
    EXPORTED_PICKUP,
    cluster_pickup_files,
    export_clustered,
    fit_locations,
)
from skyhail.ml.locations import filter_valid_coordinates
from skyhail.plans.dataset import (
    load_location_model,
    table,
    get_table_path,
    create_work_paths,
)
from skyhail.reports import pickups


def pickup_bases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distinct dispatching bases."""
    return pickups.distinct_bases(table(spark, data_dir, "pickups"))


def fit_pickup_centers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit ten k-means cluster centers and report their coverage of all pickups."""
    return fit_locations(spark, get_table_path(data_dir, "pickups"))["coverage"]


def pickup_clustering_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign the CSV pickups to clusters using a model fitted on a 70% training split."""
    [model_path] = create_work_paths(spark, "model")
    return cluster_pickup_files(
        spark, get_table_path(data_dir, "pickup_lines"), model_path
    )["pickups"]


def assign_pickup_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every stored pickup with its nearest cluster and that cluster's center."""
    return load_location_model(spark, data_dir).assign(
        table(spark, data_dir, "pickups")
    )


def pickups_by_cluster_base(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count pickups by cluster and base, with per-cluster totals."""
    return pickups.by_cluster_and_base(_load_clustered_pickups(spark, data_dir))


def pickups_by_hour_cluster(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count and rank pickups by hour of day and cluster, with per-hour totals."""
    return pickups.by_hour_and_cluster(_load_clustered_pickups(spark, data_dir))


def earliest_pickup_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count pickups by timestamp and cluster and return the earliest 100 groups."""
    return pickups.earliest_counts(_load_clustered_pickups(spark, data_dir))


def hourly_pickup_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count stored pickups by cluster and one-hour tumbling window."""
    return pickups.count_by_hourly_window(_load_clustered_pickups(spark, data_dir))


def export_clustered_pickups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export clustered pickups to JSON in time order and read them back with line positions."""
    [output_path] = create_work_paths(spark, "export")
    pickups_path = get_table_path(data_dir, "pickups")
    model_path = get_table_path(data_dir, "centers")
    exported_df = export_clustered(spark, pickups_path, model_path, output_path)[
        "exported"
    ]
    return exported_df.select("line_position", *EXPORTED_PICKUP.names)


def _load_clustered_pickups(spark: SparkSession, data_dir: str) -> DataFrame:
    return load_location_model(spark, data_dir).assign(
        filter_valid_coordinates(table(spark, data_dir, "pickups"))
    )
