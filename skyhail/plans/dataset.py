"""Loaders for a dataset directory, which contains one ``<name>.parquet`` per feed."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from skyhail import folders, schemas
from skyhail.graph.network import RouteGraph, flights_to_edges
from skyhail.ml.locations import LocationModel

TABLES = {
    "flights": schemas.FLIGHT,
    "flight_legs": schemas.LEG,
    "flight_lines": schemas.LINE,
    "flight_forecasts": schemas.FORECAST_WITH_PROBABILITY,
    "flight_messages": schemas.MESSAGE,
    "airports": schemas.AIRPORT,
    "airport_lines": schemas.LINE,
    "pickups": schemas.PICKUP,
    "pickup_lines": schemas.LINE,
    "pickup_messages": schemas.MESSAGE,
    "centers": schemas.CENTER,
}


def get_table_path(data_dir: str, table_name: str) -> str:
    """Return the Parquet path of a dataset table."""
    return folders.join_path(data_dir, f"{table_name}.parquet")


def table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read a dataset table and validate it against its declared schema."""
    return schemas.conform_to_schema(
        spark.read.parquet(get_table_path(data_dir, table_name)), TABLES[table_name]
    )


def load_flight_edges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the flight history as graph edges."""
    return flights_to_edges(table(spark, data_dir, "flights"))


def load_history_graph(spark: SparkSession, data_dir: str) -> RouteGraph:
    """Load a graph with airports as vertices and historical flights as edges."""
    return RouteGraph(
        table(spark, data_dir, "airports"), load_flight_edges(spark, data_dir)
    )


def load_schedule_graph(spark: SparkSession, data_dir: str) -> RouteGraph:
    """Load a graph with airports as vertices and the keyed table's dated flights as edges."""
    return RouteGraph(
        table(spark, data_dir, "airports"), table(spark, data_dir, "flight_legs")
    )


def load_location_model(spark: SparkSession, data_dir: str) -> LocationModel:
    """Load the location model from the dataset's stored cluster centers."""
    return LocationModel.load(spark, get_table_path(data_dir, "centers"))


def create_work_paths(spark: SparkSession, *names: str) -> list[str]:
    """Return output paths for one query run, under a new scratch directory on shared storage."""
    scratch_dir = folders.create_scratch_dir(spark, names[0])
    return [folders.join_path(scratch_dir, name) for name in names]
