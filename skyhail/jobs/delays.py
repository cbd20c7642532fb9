"""Jobs that report on delays and on delay forecasts."""

from __future__ import annotations

from collections.abc import Callable
from functools import cache, partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, desc

from skyhail.functions.flights import delay_class
from skyhail.jobs.results import Reports
from skyhail.operators.lineage import checkpoint
from skyhail.reports import delays, forecasts
from skyhail.schemas import FORECAST
from skyhail.sources.catalog import register_temp_view
from skyhail.sources.flights import read_flights
from skyhail.sources.tables import read_table


def report_delays(
    spark: SparkSession,
    flights_path: str,
    view: str = "classified_flights",
    cached: bool = False,
) -> Reports:
    """Report departure delays in flight JSON files by carrier, airport, route, weekday and hour.

    The flights, with their delay class in ``delayed``, are registered as the temp view ``view``.
    """
    classified = read_flights(spark, flights_path).withColumn(
        "delayed", delay_class("depdelay")
    )
    flights = register_temp_view(classified, view, cached)
    totals = delays.summarize_by_dimension(flights)
    return Reports(
        delays=lambda: totals,
        **_split_reports_by_dimension(totals, desc("over_40")),
        longest_delays=lambda: delays.longest_delays(flights),
        most_delayed_destinations=lambda: delays.most_delayed_destinations(flights),
    )


def report_forecasts(spark: SparkSession, table_path: str) -> Reports:
    """Report forecasts and their accuracy from a keyed table or a table partitioned by origin."""
    predictions = read_table(spark, table_path, FORECAST)
    totals = forecasts.by_every_dimension(predictions)
    return Reports(
        forecasts=lambda: totals,
        **_split_reports_by_dimension(totals, desc("pred_rf"), desc("flight_count")),
        against_outcome=lambda: forecasts.confusion_counts_by_origin(predictions),
        by_outcome=lambda: forecasts.pivot_by_origin_and_label(predictions),
        confusion=lambda: forecasts.compute_confusion_metrics(
            forecasts.with_true_labels(predictions)
        ),
    )


def _split_reports_by_dimension(
    totals: DataFrame, *sort_cols: Column
) -> dict[str, Callable[[], DataFrame]]:
    """Split ``totals`` into one sorted report per dimension, computing the totals only once."""
    get_checkpointed_totals = cache(lambda: checkpoint(totals))

    def build_report(dimension: str) -> DataFrame:
        dimension_totals = (
            get_checkpointed_totals()
            .where(col("dimension") == dimension)
            .drop("dimension")
        )
        return dimension_totals.withColumnRenamed("dim_value", dimension).orderBy(
            *sort_cols, dimension
        )

    return {
        f"by_{dimension}": partial(build_report, dimension)
        for dimension in delays.DIMENSIONS
    }
