"""Reconciliation reports for flight loads and for copies of the flight table."""

from __future__ import annotations

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, expr, lit, max_by, min_by, when

from skyhail.operators.lineage import stage
from skyhail.schemas import DATED_FLIGHT, select_fields
from skyhail.sources.flights import has_id, parse_lines


def reconcile_load(lines: DataFrame, existing_df: DataFrame) -> DataFrame:
    """Count upsert outcomes per input file against a keyed table with the ids in ``existing_df``.

    Each line is rejected, inserts a new id or replaces a row. An accepted line counts as
    ``surviving`` unless a later line overwrites it. The first line of a new id is the insert and
    the last line of any id wins, so one aggregation by id determines both without applying the
    lines in order.
    """
    parsed_df = parse_lines(lines, select_fields(DATED_FLIGHT, "_id"))
    accepted_id = when(has_id(), col("_id")).alias("id")
    incoming_df = stage(parsed_df.select("file_name", "line_no", accepted_id))
    line_outcomes_df = incoming_df.selectExpr(
        "file_name", "IF(id IS NULL, 'rejected', 'accepted') AS effect"
    )
    id_outcomes_df = (
        incoming_df.where("id IS NOT NULL")
        .groupBy("id")
        .agg(
            min_by("file_name", "line_no").alias("first_file"),
            max_by("file_name", "line_no").alias("last_file"),
        )
        .join(existing_df.selectExpr("id", "true AS is_stored"), "id", "left")
        .selectExpr(
            "stack(2, first_file, IF(is_stored, NULL, 'inserted'), last_file, 'surviving')"
        )
    )
    outcomes = ("rejected", "accepted", "inserted", "surviving")
    return (
        line_outcomes_df.union(id_outcomes_df)
        .groupBy("file_name")
        .agg(
            *(count_if(col("effect") == outcome).alias(outcome) for outcome in outcomes)
        )
        .selectExpr(
            "file_name",
            "rejected + accepted AS line_count",
            "rejected",
            "inserted",
            "accepted - inserted AS replaced",
            "surviving",
        )
    )


def compute_control_totals(copies: Mapping[str, DataFrame]) -> DataFrame:
    """Compute control totals by origin for each copy of the flight table; they should match.

    Null and empty origins are grouped together because output partitioned by origin cannot
    distinguish them.
    """
    tagged_dfs = [
        df.select(
            lit(name).alias("output_name"),
            expr("nullif(src, '') AS src"),
            "fldate",
            "depdelay",
        )
        for name, df in copies.items()
    ]
    return (
        reduce(DataFrame.union, tagged_dfs)
        .groupBy("output_name", "src")
        .agg(
            count("*").alias("flight_count"),
            F.min("fldate").alias("first_fldate"),
            F.max("fldate").alias("last_fldate"),
            F.sum("depdelay").alias("total_depdelay"),
        )
    )
