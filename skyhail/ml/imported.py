"""Scoring with an externally trained delay classifier saved in Spark ML format."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.ml import PipelineModel, Transformer
from pyspark.sql import DataFrame, SparkSession

from skyhail import folders
from skyhail.functions.flights import DELAY_THRESHOLD_MINUTES, route_key
from skyhail.ml.forest import DelayModel, with_forecasts
from skyhail.schemas import FLIGHT_JSON_NAMES


@dataclass(frozen=True)
class ImportedModel:
    """Fitted stages that read the schedule columns and ``orig_dest``, and end in a classifier."""

    stages: tuple[Transformer, ...]
    threshold: float = DELAY_THRESHOLD_MINUTES

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> ImportedModel:
        """Load a saved ``PipelineModel``, or the best model of a ``CrossValidatorModel``.

        Any stage that derives the label is dropped, because the delay is unknown at inference
        time. The remaining stages use ``handleInvalid="keep"`` where supported, so invalid values
        cannot fail a streaming query.
        """
        best_model_path = folders.join_path(path, "bestModel")
        stages = PipelineModel.load(
            best_model_path if folders.exists(spark, best_model_path) else path
        ).stages
        label_col = stages[-1].getLabelCol()
        inference_stages = [
            stage for stage in stages if not _has_output_column(stage, label_col)
        ]
        for stage in inference_stages:
            if stage.hasParam("handleInvalid"):
                stage.set(stage.handleInvalid, "keep")
        return cls(tuple(inference_stages))

    def score(self, flights: DataFrame) -> DataFrame:
        """Add ``prob_delayed`` and ``pred_rf`` to a batch or a stream, as ``DelayModel`` does."""
        input_df = flights.withColumn("orig_dest", route_key()).withColumnsRenamed(
            FLIGHT_JSON_NAMES
        )
        scored_df = PipelineModel(list(self.stages)).transform(input_df)
        return with_forecasts(
            scored_df, flights.columns, self.stages[-1].getProbabilityCol()
        )


def load_classifier(spark: SparkSession, path: str) -> DelayModel | ImportedModel:
    """Load the delay classifier at ``path``, in either this library's format or Spark ML's."""
    is_imported = folders.exists(spark, folders.join_path(path, "metadata"))
    return (ImportedModel if is_imported else DelayModel).load(spark, path)


def _has_output_column(stage: Transformer, column: str) -> bool:
    return stage.hasParam("outputCol") and stage.getOrDefault("outputCol") == column
