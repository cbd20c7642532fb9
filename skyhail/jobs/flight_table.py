"""Jobs that validate flight files, load them into the keyed table and publish that table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count

from skyhail import folders
from skyhail.jobs.results import Reports
from skyhail.operators.lineage import stage
from skyhail.reports.loads import compute_control_totals, reconcile_load
from skyhail.schemas import LEG, REJECTED_LINE, select_fields
from skyhail.sources import flights
from skyhail.sources.exports import export_json, read_export
from skyhail.sources.keyed import KeyedTable, TableLayout
from skyhail.sources.lines import read_lines
from skyhail.sources.partitioned import write_partitioned
from skyhail.sources.tables import read_table

FLIGHT_TABLE = TableLayout(LEG, key=("id",))
QUARANTINE_TABLE = TableLayout(REJECTED_LINE, key=("file_name", "line_no", "line_text"))
DATE_ORDER = ("fldate", "id")


def create_table(spark: SparkSession, legs_path: str, table_path: str) -> Reports:
    """Create a keyed flight table from stored flights whose ids are unique."""
    table = KeyedTable(spark, table_path, FLIGHT_TABLE)
    table.create(read_table(spark, legs_path, LEG))
    return Reports(row_count=lambda: table.read(["id"]).agg(count("*").alias("rows")))


def check_delivery(spark: SparkSession, flights_path: str, table_path: str) -> Reports:
    """Validate flight files against the schema and preview their effect on the keyed table."""
    lines = read_lines(spark, flights_path)
    return Reports(
        effects=lambda: reconcile_load(
            lines, read_table(spark, table_path, select_fields(LEG, "id"))
        ),
        fields=lambda: flights.profile_field_validity(lines),
        rejected=lambda: flights.get_rejected_lines(lines),
    )


def load_delivery(
    spark: SparkSession,
    flights_path: str,
    table_path: str,
    quarantine_path: str | None = None,
) -> Reports:
    """Upsert flight JSON files into the keyed flight table, keeping the last line per id.

    Invalid lines are added to the quarantine table at ``quarantine_path``, by default ``_rejected``
    under the table path. The table is updated in one final commit, so the job is safe to retry.
    """
    table = KeyedTable(spark, table_path, FLIGHT_TABLE)
    previous_version = table.versions.current()
    lines = stage(flights.validate_lines(read_lines(spark, flights_path)))
    rejected = flights.filter_rejected(lines)
    quarantine_rejected_lines(
        rejected, quarantine_path or folders.join_path(table_path, "_rejected")
    )
    table.upsert(
        lines.where("reason IS NULL").select("line_no", *LEG.names), arrival=["line_no"]
    )

    def build_row_counts() -> DataFrame:
        dfs_by_metric = {
            "rows_before": table.read(["id"], as_of=previous_version),
            "lines_delivered": lines,
            "lines_rejected": rejected,
            "rows_after": table.read(["id"]),
        }
        count_cols = [
            df.agg(count("*")).scalar().alias(name)
            for name, df in dfs_by_metric.items()
        ]
        return spark.range(1).select(*count_cols)

    return Reports(row_counts=build_row_counts, rejected=lambda: rejected)


def quarantine_rejected_lines(rejected: DataFrame, quarantine_path: str) -> KeyedTable:
    """Upsert rejected lines into a quarantine table, so existing lines are not duplicated."""
    quarantine = KeyedTable(rejected.sparkSession, quarantine_path, QUARANTINE_TABLE)
    quarantine.upsert(rejected)
    return quarantine


def publish_table(
    spark: SparkSession,
    table_path: str,
    output_path: str,
    table_name: str = "flights_by_origin",
    single_file: bool = False,
) -> Reports:
    """Publish the flight table as a catalog table partitioned by origin and as date-sorted JSON."""
    legs = read_table(spark, table_path, LEG)
    by_origin_path, by_date_path = (
        folders.join_path(output_path, name) for name in ("by_origin", "by_date")
    )
    write_partitioned(legs, by_origin_path, "src", table_name)
    export_json(legs, by_date_path, DATE_ORDER, single_file)

    def build_control_totals() -> DataFrame:
        partitioned = spark.table(table_name)
        exported = read_export(spark, by_date_path, LEG)
        return compute_control_totals(
            {"keyed": legs, "partitioned": partitioned, "json": exported}
        )

    return Reports(control_totals=build_control_totals)


def load_and_publish(
    spark: SparkSession,
    flights_path: str,
    table_path: str,
    output_path: str,
    table_name: str = "flights_by_origin",
) -> Reports:
    """Load flight JSON files into the keyed table, then publish it by origin and by date."""
    load_reports = load_delivery(spark, flights_path, table_path)
    publish_reports = publish_table(spark, table_path, output_path, table_name)
    return Reports(
        control_totals=lambda: publish_reports["control_totals"],
        row_counts=lambda: load_reports["row_counts"],
    )
