"""Streaming jobs that decode flight messages and score them with the saved delay model.

Invalid messages go to a quarantine directory, by default ``_rejected`` under the output path.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from skyhail.functions.flights import delay_class
from skyhail.ml.forest import DelayModel
from skyhail.ml.imported import ImportedModel, load_classifier
from skyhail.schemas import (
    BOOLEAN,
    FLIGHT,
    MESSAGE,
    MESSAGE_ORDER,
    SCORED_FLIGHT,
    build_schema,
    select_fields,
)
from skyhail.sources.flights import parse_messages, rejection_reason
from skyhail.sources.keyed import KeyedTable, TableLayout
from skyhail.streaming import sinks
from skyhail.streaming.running import TriggerConfig, StreamingJob
from skyhail.streaming.topics import open_topic

SCORED_FLIGHT_TABLE = TableLayout(SCORED_FLIGHT, key=("_id",), version=MESSAGE_ORDER)

DECODED_FLIGHT = build_schema(
    select_fields(MESSAGE, "msg_partition", "msg_offset", "msg_time"),
    readable=BOOLEAN,
    **{field.name: field.dataType for field in FLIGHT},
)


def decode_flights(
    spark: SparkSession,
    topic: str,
    output_path: str,
    pace: TriggerConfig = TriggerConfig(),
) -> StreamingJob:
    """Append every flight message as a typed row with its partition, offset and timestamp."""
    decoded = parse_messages(open_topic(topic).stream(spark, pace)).select(
        *DECODED_FLIGHT.names
    )
    return StreamingJob(lambda: sinks.append_to_parquet(decoded, output_path, pace))


def score_into_table(
    spark: SparkSession,
    topic: str,
    model_path: str,
    table_path: str,
    quarantine_path: str | None = None,
    pace: TriggerConfig = TriggerConfig(),
) -> StreamingJob:
    """Score flight messages and upsert them into a keyed table, keeping the latest per id."""
    table = KeyedTable(spark, table_path, SCORED_FLIGHT_TABLE)
    model = load_classifier(spark, model_path)
    parsed = _parse_with_reject_reason(
        open_topic(topic).stream(spark, pace), needs_id=True
    )
    table.create_if_missing()

    def upsert_batch(flights: DataFrame, _: int) -> None:
        table.upsert(
            _score_and_label(flights, model).select(
                *SCORED_FLIGHT_TABLE.stored_schema.names
            )
        )

    return StreamingJob(
        lambda: sinks.write_with_quarantine(
            parsed, upsert_batch, table_path, quarantine_path, pace
        )
    )


def score_into_folders(
    spark: SparkSession,
    topic: str,
    model_path: str,
    output_path: str,
    quarantine_path: str | None = None,
    pace: TriggerConfig = TriggerConfig(),
) -> StreamingJob:
    """Score flight messages and append each micro-batch to Parquet, partitioned by origin."""
    model = load_classifier(spark, model_path)
    parsed = _parse_with_reject_reason(
        open_topic(topic).stream(spark, pace), needs_id=False
    )

    def write_batch(flights: DataFrame, batch_id: int) -> None:
        scored = _score_and_label(flights, model).select(*SCORED_FLIGHT.names)
        sinks.append_batch(scored, batch_id, output_path, "origin")

    return StreamingJob(
        lambda: sinks.write_with_quarantine(
            parsed, write_batch, output_path, quarantine_path, pace
        )
    )


def _score_and_label(
    flights: DataFrame, model: DelayModel | ImportedModel
) -> DataFrame:
    return model.score(flights).withColumn(
        "label", delay_class("depdelay", model.threshold)
    )


def _parse_with_reject_reason(messages: DataFrame, needs_id: bool) -> DataFrame:
    reason = rejection_reason(col("msg_value").cast("string"), needs_id)
    return parse_messages(messages).withColumn("reason", reason)
