"""Queries that parse input files, load them into the keyed flight table and export that table."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from skyhail.jobs import flight_table
from skyhail.jobs.network import inspect_airports
from skyhail.operators.lineage import checkpoint
from skyhail.operators.ordering import add_row_number
from skyhail.plans.dataset import table, get_table_path, create_work_paths
from skyhail.reports.loads import reconcile_load
from skyhail.schemas import EDGE_COLUMN_MAPPING, FLIGHT, LEG, PICKUP
from skyhail.sources import flights, pickups
from skyhail.sources.exports import export_json, read_export_in_order
from skyhail.sources.lines import drop_headers
from skyhail.sources.partitioned import (
    read_partitioned,
    unregister_partitioned_table,
    write_partitioned,
)
from skyhail.sources.tables import read_table


def read_flight_json(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each input line into a typed row, keeping malformed lines as rows with null fields."""
    parsed_df = flights.parse_lines(table(spark, data_dir, "flight_lines"))
    return parsed_df.withColumnsRenamed(EDGE_COLUMN_MAPPING).select(
        "line_no", "readable", *LEG.names
    )


def read_pickup_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each non-header CSV line into a typed row, with nulls for malformed values."""
    parsed_df = pickups.parse_lines(
        drop_headers(table(spark, data_dir, "pickup_lines"))
    )
    is_complete = " AND ".join(f"{col_name} IS NOT NULL" for col_name in PICKUP.names)
    return parsed_df.selectExpr("line_no", *PICKUP.names, f"{is_complete} AS complete")


def rejected_flight_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the input lines that cannot be loaded to a quarantine directory and read them back."""
    [quarantine_path] = create_work_paths(spark, "quarantine")
    rejected_df = flights.get_rejected_lines(table(spark, data_dir, "flight_lines"))
    return flight_table.quarantine_rejected_lines(rejected_df, quarantine_path).read()


def flight_schema_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count valid, missing and mistyped values per JSON field of the input batch."""
    return flights.profile_field_validity(table(spark, data_dir, "flight_lines"))


def infer_airport_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the inferred type and non-null count of each field in the airport JSON file."""
    return inspect_airports(spark, get_table_path(data_dir, "airport_lines"))["fields"]


def flight_load_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count inserted, replaced and rejected records per input file."""
    return reconcile_load(
        table(spark, data_dir, "flight_lines"), table(spark, data_dir, "flight_legs")
    )


def flight_table_load_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the input batch into the keyed flight table and return the resulting table."""
    [table_path] = create_work_paths(spark, "table")
    flight_table.create_table(
        spark, get_table_path(data_dir, "flight_legs"), table_path
    )
    flight_table.load_delivery(
        spark, get_table_path(data_dir, "flight_lines"), table_path
    )
    return read_table(spark, table_path, LEG)


def flight_table_export_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load and publish a new keyed table, returning control totals for it and both exports."""
    table_path, output_path = create_work_paths(spark, "table", "published")
    table_name = f"flights_by_origin_{uuid.uuid4().hex}"
    input_path = get_table_path(data_dir, "flight_lines")
    try:
        reports = flight_table.load_and_publish(
            spark, input_path, table_path, output_path, table_name
        )
        return checkpoint(reports["control_totals"])
    finally:
        unregister_partitioned_table(spark, table_name)


def flights_by_key_prefix(
    spark: SparkSession, data_dir: str, prefix: str = "QALD_QBRE_"
) -> DataFrame:
    """Return the flights whose key starts with a route prefix, numbered in key order."""
    matching_df = table(spark, data_dir, "flight_legs").where(
        col("id").startswith(prefix)
    )
    return add_row_number(matching_df, ["id"], "key_position")


def flights_after_june(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the stored flights from the second half of the year."""
    return table(spark, data_dir, "flight_legs").where("month > 6")


def read_origin_folder(
    spark: SparkSession, data_dir: str, origins: tuple[str, ...] = ("QALD", "QWIS")
) -> DataFrame:
    """Write all flights partitioned by origin and read back the partitions for ``origins``."""
    [output_path] = create_work_paths(spark, "by_origin")
    write_partitioned(table(spark, data_dir, "flights"), output_path, "origin")
    return read_partitioned(spark, output_path, FLIGHT, "origin", origins)


def export_flights_by_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the keyed flight table as JSON sorted by date and read it back in line order."""
    [output_path] = create_work_paths(spark, "export")
    export_json(
        table(spark, data_dir, "flight_legs"), output_path, flight_table.DATE_ORDER
    )
    return read_export_in_order(spark, output_path, LEG)
