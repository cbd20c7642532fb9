"""Queries on departure delays and stored delay forecasts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from skyhail.jobs.delays import report_delays, report_forecasts
from skyhail.plans.dataset import table, get_table_path
from skyhail.reports import delays, forecasts


def delay_report_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute counts and mean delays of input flights by carrier, airport, route, day and hour."""
    return report_delays(spark, get_table_path(data_dir, "flight_lines"))["delays"]


def delayed_flights_by_route(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count input flights labeled as delayed per route, using SQL on the delay report's view."""
    report_delays(
        spark, get_table_path(data_dir, "flight_lines"), view="delivered_flights"
    )
    return spark.sql("""SELECT origin, dest, count(*) AS delayed_flights
           FROM delivered_flights WHERE delayed = 1 GROUP BY origin, dest""")


def flights_departing_at_ten(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the flights with a scheduled departure hour of 10."""
    return table(spark, data_dir, "flights").where("crsdephour = 10")


def carrier_delay_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the flight count, mean delay and long-delay counts per carrier."""
    return delays.by_carrier(table(spark, data_dir, "flights"))


def weekday_delay_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the days of the week by mean delay."""
    return delays.summarize_by_weekday(table(spark, data_dir, "flights"))


def hourly_delay_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize delays by scheduled departure hour."""
    return delays.by_hour(table(spark, data_dir, "flights"))


def top_delayed_destinations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the three destinations with the most delays over 40 minutes."""
    return delays.most_delayed_destinations(table(spark, data_dir, "flights"))


def top_delayed_routes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five routes with the most delays over 40 minutes."""
    return delays.most_delayed_routes(table(spark, data_dir, "flights"))


def longest_departure_delays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five longest departure delays."""
    return delays.longest_delays(table(spark, data_dir, "flights"))


def delay_buckets_by_origin(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count delayed, on-time and unclassified departures per origin."""
    return delays.count_by_delay_class(table(spark, data_dir, "flights"), "origin")


def describe_flight_measures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute summary statistics for distance, delays and scheduled duration."""
    return delays.describe(table(spark, data_dir, "flights"))


def delay_percentiles_by_carrier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute delay percentiles per carrier to help choose the delay threshold."""
    return delays.percentiles_by_carrier(table(spark, data_dir, "flights"))


def label_delayed_flights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each flight's route key and its departure and arrival delay labels."""
    return delays.with_labels(table(spark, data_dir, "flights"))


def forecast_report_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count delayed and on-time predictions by hour, airport, route, weekday and carrier."""
    return report_forecasts(spark, get_table_path(data_dir, "flight_forecasts"))[
        "forecasts"
    ]


def forecast_confusion_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate stored forecasts: normalized confusion matrix, precision, recall, F1, accuracy."""
    return forecasts.compute_confusion_metrics(
        forecasts.with_true_labels(table(spark, data_dir, "flight_forecasts"))
    )


def forecast_vs_actual_by_origin(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cross-tabulate predicted and true labels per origin."""
    return forecasts.confusion_counts_by_origin(
        table(spark, data_dir, "flight_forecasts")
    )


def forecast_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the exact ROC AUC of the stored delay probabilities."""
    labeled_df = forecasts.with_true_labels(table(spark, data_dir, "flight_forecasts"))
    return forecasts.compute_roc_auc(labeled_df, "prob_rf")
