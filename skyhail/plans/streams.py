"""Queries that run a streaming job over the dataset's messages and return its output."""

from __future__ import annotations

import uuid
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, substring_index

from skyhail.jobs import flight_streams, messaging, pickup_streams
from skyhail.jobs.classifier import train_classifier
from skyhail.jobs.delays import report_forecasts
from skyhail.jobs.pickups import fit_locations, open_pickup_table, report_pickups
from skyhail.operators.lineage import checkpoint
from skyhail.plans.dataset import table, get_table_path, create_work_paths
from skyhail.schemas import SCORED_FLIGHT
from skyhail.session import map_concurrently
from skyhail.sources.catalog import unregister_table
from skyhail.sources.keyed import KeyedTable
from skyhail.sources.partitioned import read_partitioned
from skyhail.streaming.replay import replay
from skyhail.streaming.running import TriggerConfig
from skyhail.streaming.sinks import read_quarantine
from skyhail.streaming.topics import FolderTopic, decode_messages

# Runs until stopped, polling frequently so new messages are processed right away.
LOW_LATENCY_TRIGGER = TriggerConfig(interval="50 milliseconds")

# Processes one minimal micro-batch on startup, then idles until the query is stopped.
SINGLE_SMALL_BATCH_TRIGGER = TriggerConfig(interval="365 days", max_bytes=1)


def publish_flights_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish every raw flight line to a topic and return the decoded messages."""
    [topic_path] = create_work_paths(spark, "flights")
    messaging.publish_flights(
        spark, get_table_path(data_dir, "flight_lines"), topic_path
    )
    messages = decode_messages(FolderTopic(topic_path).read(spark))
    return messages.select(
        "topic", "msg_partition", "msg_offset", "key_text", "value_text"
    )


def publish_pickups_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the pickup lines to a topic and return the messages, split at the last comma."""
    [topic_path] = create_work_paths(spark, "pickups")
    messaging.publish_pickups(
        spark, get_table_path(data_dir, "pickup_lines"), topic_path
    )
    messages = decode_messages(FolderTopic(topic_path).read(spark))
    return messages.withColumn(
        "rdt", substring_index("value_text", ",", -1)
    ).selectExpr(
        "topic",
        "key_text",
        "left(value_text, length(value_text) - length(rdt) - 1) AS payload",
        "rdt",
        "msg_time",
    )


def earliest_topic_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Preview the pickup topic by returning its 20 earliest messages as text."""
    return messaging.inspect_topic(spark, get_table_path(data_dir, "pickup_messages"))[
        "earliest"
    ]


def stream_parse_flights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each flight message into a typed row with its partition and offset."""
    [output_path] = create_work_paths(spark, "decoded")
    flight_streams.decode_flights(
        spark, get_table_path(data_dir, "flight_messages"), output_path
    ).wait()
    return spark.read.schema(flight_streams.DECODED_FLIGHT).parquet(output_path)


def stream_score_flights_upsert_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score flight messages, upsert them into a keyed table and return its rows."""
    model_path, table_path = create_work_paths(spark, "model", "table")
    train_classifier(spark, get_table_path(data_dir, "flights"), model_path)
    topic_path = get_table_path(data_dir, "flight_messages")
    flight_streams.score_into_table(spark, topic_path, model_path, table_path).wait()
    return KeyedTable.open(spark, table_path).read()


def stream_score_flights_folder_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score flight messages, write them partitioned by origin and read them back."""
    model_path, output_path = create_work_paths(spark, "model", "scored")
    train_classifier(spark, get_table_path(data_dir, "flights"), model_path)
    topic_path = get_table_path(data_dir, "flight_messages")
    flight_streams.score_into_folders(spark, topic_path, model_path, output_path).wait()
    return read_partitioned(spark, output_path, SCORED_FLIGHT, "origin")


def flights_train_stream_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train, publish and score, then compare predictions with true labels by origin."""
    model_path, topic_path, output_path = create_work_paths(
        spark, "model", "flights", "scored"
    )
    train_classifier(spark, get_table_path(data_dir, "flights"), model_path)
    messaging.publish_flights(
        spark, get_table_path(data_dir, "flight_lines"), topic_path
    )
    flight_streams.score_into_folders(spark, topic_path, model_path, output_path).wait()
    return report_forecasts(spark, output_path)["by_outcome"]


def stream_rejected_pickups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the quarantined pickup messages with their rejection reasons."""
    output_path, quarantine_path = create_work_paths(spark, "screened", "quarantine")
    topic_path = get_table_path(data_dir, "pickup_messages")
    pickup_streams.screen_pickups(
        spark, topic_path, output_path, quarantine_path
    ).wait()
    return read_quarantine(spark, quarantine_path).drop("msg_time", "msg_value")


def stream_cluster_pickups_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster pickup messages, upsert them into a keyed table and return its rows."""
    return open_pickup_table(spark, _stream_into_pickup_table(spark, data_dir)).read()


def pickup_report_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows of the keyed pickup table overall and by cluster, hour and day."""
    return report_pickups(spark, _stream_into_pickup_table(spark, data_dir))["counts"]


def cluster_key_range_hours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count pickups per hour in the key range of the first cluster."""
    return report_pickups(spark, _stream_into_pickup_table(spark, data_dir))[
        "first_cluster_hours"
    ]


def find_cluster_pickups(
    spark: SparkSession, data_dir: str, cid: int = 9, base: str = "D41385"
) -> DataFrame:
    """Look up the first pickups in key order: unfiltered, by cluster, and by base and key prefix."""
    pickup_table = open_pickup_table(spark, _stream_into_pickup_table(spark, data_dir))
    key = col("_id")
    lookups = {
        "any": pickup_table.find(limit=5),
        "cluster": pickup_table.find(keys=key.startswith(f"{cid}_")),
        "base_and_prefix": pickup_table.find(
            col("base") == base, keys=key.startswith(str(cid))
        ),
    }
    result_dfs = [
        df.select(lit(name).alias("lookup"), "*") for name, df in lookups.items()
    ]
    return reduce(DataFrame.union, result_dfs)


def pickups_train_stream_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a model and stream pickups through it, then count messages and table rows per cluster."""
    model_path, table_path = create_work_paths(spark, "model", "table")
    fit_locations(spark, get_table_path(data_dir, "pickups"), model_path)
    topic_path = get_table_path(data_dir, "pickup_messages")
    pickup_streams.cluster_into_table(spark, topic_path, model_path, table_path).wait()
    return pickup_streams.audit_pickup_table(spark, topic_path, model_path, table_path)[
        "clusters"
    ]


def pickups_publish_stream_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill the CSV files through a topic, then count messages and table rows per cluster."""
    topic_path, table_path = create_work_paths(spark, "pickups", "table")
    input_path = get_table_path(data_dir, "pickup_lines")
    model_path = get_table_path(data_dir, "centers")
    messaging.publish_pickups(spark, input_path, topic_path)
    pickup_streams.cluster_into_table(spark, topic_path, model_path, table_path).wait()
    return pickup_streams.audit_pickup_table(spark, topic_path, model_path, table_path)[
        "clusters"
    ]


def stream_live_pickup_counts_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Query the catalog table for counts by cluster, hour, day and base while its stream runs."""
    [output_path] = create_work_paths(spark, "live")
    topic_path = get_table_path(data_dir, "pickup_messages")
    model_path = get_table_path(data_dir, "centers")
    table_name = f"live_pickups_{uuid.uuid4().hex}"
    try:
        with pickup_streams.cluster_into_named_table(
            spark, topic_path, model_path, output_path, table_name, LOW_LATENCY_TRIGGER
        ) as job:
            job.catch_up()
            return checkpoint(
                pickup_streams.count_live_pickups(spark, table_name)["counts"]
            )
    finally:
        unregister_table(spark, table_name)


def stream_hourly_cluster_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count pickup messages by cluster and one-hour window and return the stored counts."""
    [table_path] = create_work_paths(spark, "table")
    topic_path = get_table_path(data_dir, "pickup_messages")
    model_path = get_table_path(data_dir, "centers")
    pickup_streams.count_hourly(spark, topic_path, model_path, table_path).wait()
    return KeyedTable.open(spark, table_path).read()


def stream_republish_pickups_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Republish each pickup's latitude to a second topic keyed by base and return its messages."""
    [target_path] = create_work_paths(spark, "pickups_by_base")
    pickup_streams.republish_by_base(
        spark, get_table_path(data_dir, "pickup_messages"), target_path
    ).wait()
    messages = decode_messages(FolderTopic(target_path).read(spark))
    return messages.selectExpr(
        "topic", "key_text", "value_text", "double(value_text) AS lat"
    )


def stream_restart_progress(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stop two consumers with a backlog, restart them and summarize their output per partition."""

    def consume_with_restart(feed: str) -> DataFrame:
        topic_path, archive_path = create_work_paths(spark, "topic", "archive")
        list(
            replay(table(spark, data_dir, feed), FolderTopic(topic_path), instalments=2)
        )
        with messaging.archive_topic(
            spark, topic_path, archive_path, SINGLE_SMALL_BATCH_TRIGGER
        ) as first_run:
            first_run.wait_for_first_batch()
        messaging.archive_topic(spark, topic_path, archive_path).wait()
        partition_stats_df = messaging.inspect_topic(spark, archive_path)["partitions"]
        return partition_stats_df.select(lit(feed).alias("feed"), "*")

    feeds = ("flight_messages", "pickup_messages")
    return reduce(DataFrame.union, map_concurrently(spark, consume_with_restart, feeds))


def report_during_stream(
    spark: SparkSession, data_dir: str, instalments: int = 3
) -> DataFrame:
    """Return snapshots of pickup counts by hour and cluster, taken while the stream is running.

    Messages are replayed in ``instalments`` batches. Each report's query is built once its batch
    is committed, and evaluated while the stream is already writing the next batch.
    """
    topic_path, table_path = create_work_paths(spark, "topic", "table")
    reports = []
    replay_batches = replay(
        table(spark, data_dir, "pickup_messages"), FolderTopic(topic_path), instalments
    )
    batch_number = next(replay_batches)
    model_path = get_table_path(data_dir, "centers")
    with pickup_streams.cluster_into_table(
        spark, topic_path, model_path, table_path, pace=LOW_LATENCY_TRIGGER
    ) as job:
        while batch_number:
            job.catch_up()
            report_df = report_pickups(spark, table_path)["by_hour_and_cluster"]
            tagged_df = report_df.select(lit(batch_number).alias("instalment"), "*")
            batch_number = next(replay_batches, None)
            reports.append(checkpoint(tagged_df))
    return reduce(DataFrame.union, reports)


def _stream_into_pickup_table(spark: SparkSession, data_dir: str) -> str:
    [table_path] = create_work_paths(spark, "table")
    topic_path = get_table_path(data_dir, "pickup_messages")
    model_path = get_table_path(data_dir, "centers")
    pickup_streams.cluster_into_table(spark, topic_path, model_path, table_path).wait()
    return table_path
