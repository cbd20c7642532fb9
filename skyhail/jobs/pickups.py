"""Batch jobs that cluster pickups and report on the keyed table of clustered pickups."""

from __future__ import annotations

from functools import cache, partial

from pyspark.sql import SparkSession
from pyspark.sql.functions import col

from skyhail.jobs.results import Reports
from skyhail.ml.locations import LocationModel, filter_valid_coordinates
from skyhail.operators.lineage import stage
from skyhail.operators.sampling import TRAIN, with_train_test_split
from skyhail.reports import pickups
from skyhail.schemas import (
    BIGINT,
    CLUSTERED_PICKUP,
    MESSAGE_ORDER,
    PICKUP,
    build_schema,
    select_fields,
)
from skyhail.sources.exports import export_json, read_export_in_order
from skyhail.sources.keyed import KeyedTable, TableLayout
from skyhail.sources.lines import read_lines, drop_headers
from skyhail.sources.pickups import parse_lines
from skyhail.sources.tables import read_table, read_with_positions

# Row keys are <cluster>_<reverse timestamp>, so each cluster is one key range, sorted newest first.
PICKUP_TABLE = TableLayout(CLUSTERED_PICKUP, key=("_id",), version=MESSAGE_ORDER)

# Inclusive upper bound for the row keys of cluster 0.
FIRST_CLUSTER_END_KEY = "1"

EXPORTED_PICKUP = build_schema(PICKUP, cid=BIGINT)

TABLE_REPORT_GROUPINGS = {
    "all": [],
    "cluster": ["cid"],
    "hour_cluster": ["pickup_hour", "cid"],
    "day_hour_cluster": ["pickup_day", "pickup_hour", "cid"],
}


def cluster_pickup_files(
    spark: SparkSession, pickups_path: str, model_path: str
) -> Reports:
    """Fit and save the location model from pickup CSV files, and report on the training set."""
    parsed_df = stage(parse_lines(read_lines(spark, pickups_path)).drop("line_text"))
    split_df = with_train_test_split(
        filter_valid_coordinates(parsed_df).drop("file_name"), identity=["line_no"]
    )
    is_training = col("split") == TRAIN
    model = LocationModel.fit(split_df.where(is_training))
    model.save(spark, model_path)
    clustered_df = model.assign(split_df)
    train_df = clustered_df.where(is_training)
    return Reports(
        pickups=lambda: clustered_df,
        bases=lambda: pickups.distinct_bases(drop_headers(parsed_df)),
        centers=lambda: model.table(spark),
        by_cluster=lambda: pickups.count_by_descending(train_df, "cid"),
        by_cluster_and_base=lambda: pickups.count_by_descending(
            train_df, "cid", "base"
        ),
        by_hour=lambda: pickups.count_by_descending(train_df, "pickup_hour"),
        by_hour_and_cluster=lambda: pickups.count_by_descending(
            train_df, "pickup_hour", "cid"
        ),
    )


def fit_locations(
    spark: SparkSession, table_path: str, model_path: str | None = None
) -> Reports:
    """Fit the location model on 70% of a pickup table and evaluate it on the full table."""
    pickups_df = read_with_positions(
        spark, table_path, select_fields(PICKUP, "lat", "lon")
    )
    model = LocationModel.fit(
        with_train_test_split(pickups_df).where(col("split") == TRAIN)
    )
    if model_path:
        model.save(spark, model_path)
    return Reports(coverage=lambda: pickups.compute_cluster_costs(model, pickups_df))


def export_clustered(
    spark: SparkSession,
    table_path: str,
    model_path: str,
    output_path: str,
    single_file: bool = False,
) -> Reports:
    """Assign a cluster to each pickup and export the result as JSON Lines, sorted by time."""
    valid_df = filter_valid_coordinates(read_table(spark, table_path, PICKUP))
    clustered_df = LocationModel.load(spark, model_path).assign(valid_df)
    export_json(
        clustered_df.select(*EXPORTED_PICKUP.names),
        output_path,
        PICKUP.names,
        single_file,
    )
    return Reports(
        exported=lambda: read_export_in_order(spark, output_path, EXPORTED_PICKUP)
    )


def report_pickups(spark: SparkSession, table_path: str) -> Reports:
    """Report the busiest clusters, hours and days of the keyed pickup table.

    A stream may be writing concurrently, so all reports read the snapshot taken at job start.
    """
    table = open_pickup_table(spark, table_path)
    read_snapshot = partial(table.read, ["_id", "dt", "cid"], table.versions.current())
    get_snapshot = cache(read_snapshot)
    in_first_cluster = col("_id") <= FIRST_CLUSTER_END_KEY
    return Reports(
        counts=lambda: pickups.count_by_grouping_sets(
            get_snapshot(), TABLE_REPORT_GROUPINGS
        ),
        by_hour=lambda: pickups.count_by_descending(get_snapshot(), "pickup_hour"),
        by_hour_and_cluster=lambda: pickups.count_by_descending(
            get_snapshot(), "pickup_hour", "cid"
        ),
        earliest_counts=lambda: pickups.earliest_counts(get_snapshot()),
        first_cluster_hours=lambda: pickups.count_by_descending(
            read_snapshot(keys=in_first_cluster), "pickup_hour", "cid"
        ),
    )


def open_pickup_table(spark: SparkSession, table_path: str) -> KeyedTable:
    """Open the keyed pickup table for reading. It must exist and match its declared schema."""
    if not KeyedTable.exists(spark, table_path):
        raise FileNotFoundError(f"no keyed table at {table_path}")
    return KeyedTable(spark, table_path, PICKUP_TABLE)
