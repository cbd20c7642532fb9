"""Summaries of stored delay predictions and their evaluation against actual outcomes."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, count_if

from skyhail.functions.flights import (
    DELAYED,
    ON_TIME,
    delay_class,
    known_class,
    route_key,
)
from skyhail.operators.breakdowns import aggregate_by_dimension
from skyhail.operators.lineage import checkpoint
from skyhail.operators.metrics import confusion_metrics, roc_area
from skyhail.reports.delays import DIMENSIONS


def with_true_labels(predictions: DataFrame) -> DataFrame:
    """Add the ground-truth ``label`` and set ``pred_rf`` to null where it is not a valid class."""
    class_columns = {
        "label": delay_class("depdelay"),
        "pred_rf": known_class("pred_rf"),
    }
    return predictions.withColumns(class_columns)


def by_every_dimension(predictions: DataFrame) -> DataFrame:
    """Count flights per predicted class, overall and by carrier, airport, route, weekday and hour."""
    aggregates = [count("*").alias("flight_count"), count("pred_rf").alias("forecasts")]
    labelled_df = with_true_labels(predictions).withColumn("route", route_key())
    return aggregate_by_dimension(
        labelled_df, DIMENSIONS, aggregates, within=["pred_rf"]
    )


def confusion_counts_by_origin(predictions: DataFrame) -> DataFrame:
    """Count predictions and labels by origin, predicted class and true class."""
    return (
        with_true_labels(predictions)
        .groupBy("origin", "pred_rf", "label")
        .agg(count("pred_rf").alias("forecasts"), count("label").alias("labelled"))
    )


def pivot_by_origin_and_label(predictions: DataFrame) -> DataFrame:
    """Count unscored, predicted-delayed and predicted-on-time flights by origin and true class."""
    prediction = col("pred_rf")
    return (
        with_true_labels(predictions)
        .groupBy("origin", "label")
        .agg(
            count("*").alias("flight_count"),
            count_if(prediction.isNull()).alias("unscored"),
            count_if(prediction == DELAYED).alias("predicted_delayed"),
            count_if(prediction == ON_TIME).alias("predicted_on_time"),
        )
    )


def compute_confusion_metrics(labelled_df: DataFrame) -> DataFrame:
    """Compute confusion matrix metrics for ``pred_rf`` vs. ``label``, with on time as positive."""
    metrics_df = confusion_metrics(labelled_df, "label", "pred_rf", positive=ON_TIME)
    column_renames = {name: f"{name}_on_time" for name in ("precision", "recall", "f1")}
    return metrics_df.withColumnsRenamed(column_renames)


def compute_roc_auc(labelled_df: DataFrame, probability_column: str) -> DataFrame:
    """Compute the exact ROC AUC of a delay probability column and the row count of each class."""
    return roc_area(labelled_df, probability_column, "label").toDF(
        "delayed", "not_delayed", "auc"
    )


def evaluate_model(scored_df: DataFrame) -> DataFrame:
    """Return one row of metrics for the held-out flights, checkpointed to avoid rescoring."""
    scored_df = checkpoint(scored_df.select("label", "prob_delayed", "pred_rf"))
    auc = compute_roc_auc(scored_df, "prob_delayed").select("auc").scalar()
    return compute_confusion_metrics(scored_df).select(
        col("total").alias("test_rows"),
        auc.alias("auc"),
        "accuracy",
        "precision_on_time",
        "recall_on_time",
        "f1_on_time",
    )
