"""Jobs that publish, inspect and archive topic messages."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat_ws,
    current_timestamp,
    expr,
    lit,
    octet_length,
    timestamp_millis,
)

from skyhail.functions.numbers import zero_if_null
from skyhail.functions.times import reverse_timestamp
from skyhail.jobs.results import Reports
from skyhail.operators.ordering import add_row_number
from skyhail.schemas import MESSAGE_ORDER
from skyhail.sources.lines import read_lines, drop_headers
from skyhail.streaming.running import TriggerConfig, StreamingJob
from skyhail.streaming.sinks import append_to_parquet
from skyhail.streaming.topics import decode_messages, open_topic


def publish_flights(spark: SparkSession, flights_path: str, topic: str) -> Reports:
    """Publish each raw line of flight JSON files as one message."""
    lines = read_lines(spark, flights_path).withColumn("msg_time", current_timestamp())
    open_topic(topic).publish(_lines_to_messages(lines, col("line_text")))
    return Reports()


def publish_pickups(spark: SparkSession, pickups_path: str, topic: str) -> Reports:
    """Publish pickup CSV lines without their headers, appending a reverse timestamp to each.

    The timestamp becomes part of the pickup's key, so each line gets a unique millisecond, in line
    order and later than all previous runs. For large inputs, timestamps run into the future.
    """
    target_topic = open_topic(topic)
    lines = drop_headers(read_lines(spark, pickups_path))
    min_line_no, max_line_no, count = lines.agg(
        F.min("line_no"), F.max("line_no"), F.count("*")
    ).first()
    if count and max_line_no - min_line_no < 2 * count:
        # Reuse the line numbers when they have few gaps to avoid a sort.
        lines = lines.withColumn("place", col("line_no") - min_line_no + 1)
        count = max_line_no - min_line_no + 1
    else:
        lines = add_row_number(lines, ["line_no"], "place")
    msg_time = timestamp_millis(
        col("place") + (target_topic.reserve_times(spark, count) - 1)
    )
    value = concat_ws(",", "line_text", reverse_timestamp("msg_time"))
    target_topic.publish(
        _lines_to_messages(lines.withColumn("msg_time", msg_time), value)
    )
    return Reports()


def inspect_topic(spark: SparkSession, topic: str, first: int = 20) -> Reports:
    """Report per-partition statistics for a topic, and its earliest messages as text."""
    messages = open_topic(topic).read(spark)

    def get_earliest_messages() -> DataFrame:
        sort_cols = MESSAGE_ORDER.names
        decoded = decode_messages(messages).select(*sort_cols, "key_text", "value_text")
        return decoded.orderBy(*sort_cols).limit(first)

    def compute_partition_stats() -> DataFrame:
        return messages.groupBy("msg_partition").agg(
            F.count("*").alias("messages"),
            F.min("msg_offset").alias("first_offset"),
            F.max("msg_offset").alias("last_offset"),
            expr(
                "max(msg_offset) - min(msg_offset) - (count(*) - 1) AS missing_offsets"
            ),
            zero_if_null(F.sum(octet_length("msg_value"))).alias("value_bytes"),
        )

    return Reports(partitions=compute_partition_stats, earliest=get_earliest_messages)


def archive_topic(
    spark: SparkSession,
    topic: str,
    archive_path: str,
    pace: TriggerConfig = TriggerConfig(),
) -> StreamingJob:
    """Archive every message, valid or not, exactly once. The archive can be read as a topic."""
    messages = open_topic(topic).stream(spark, pace)
    return StreamingJob(lambda: append_to_parquet(messages, archive_path, pace))


def _lines_to_messages(lines: DataFrame, value: Column) -> DataFrame:
    return lines.select(
        col("line_no").alias("sequence"),
        lit(None).cast("binary").alias("msg_key"),
        value.cast("binary").alias("msg_value"),
        "msg_time",
    )
