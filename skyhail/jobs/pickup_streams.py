"""Streaming jobs that parse pickup messages, assign clusters and write the results to sinks."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count, expr

from skyhail.jobs.pickups import PICKUP_TABLE, open_pickup_table
from skyhail.jobs.results import Reports
from skyhail.ml.locations import LocationModel
from skyhail.reports.pickups import (
    count_by_grouping_sets,
    count_by_hourly_window,
    join_totals_to_centers,
)
from skyhail.schemas import (
    BIGINT,
    CLUSTERED_PICKUP,
    MESSAGE_ORDER,
    PICKUP,
    TIMESTAMP,
    build_schema,
)
from skyhail.session import clone_session
from skyhail.sources.keyed import KeyedTable, TableLayout
from skyhail.sources.pickups import parse_valid_pickups, parse_messages
from skyhail.streaming import sinks
from skyhail.streaming.running import TriggerConfig, StreamingJob
from skyhail.streaming.topics import open_topic

HOURLY_COUNT_TABLE = TableLayout(
    build_schema(
        window_start=TIMESTAMP, window_end=TIMESTAMP, cid=BIGINT, pickup_count=BIGINT
    ),
    key=("window_start", "cid"),
)

# Counts are partially aggregated before the shuffle and a year of state is under 100,000 rows, so
# one state store can serve many cores. Each additional store writes another file per micro-batch.
CORES_PER_STATE_STORE = 50
MIN_STATE_STORES = 4

LIVE_REPORT_GROUPINGS = {
    "cluster": ["cid"],
    "hour": ["pickup_hour"],
    "hour_cluster": ["pickup_hour", "cid"],
    "day_cluster": ["pickup_day", "cid"],
    "base_cluster": ["base", "cid"],
}


def enrich_pickups(messages: DataFrame, model: LocationModel) -> DataFrame:
    """Parse valid batch or streaming messages and add their cluster id, centroid and row key."""
    return _with_cluster(parse_valid_pickups(messages), model)


def screen_pickups(
    spark: SparkSession,
    topic: str,
    output_path: str,
    quarantine_path: str | None = None,
    pace: TriggerConfig = TriggerConfig(),
) -> StreamingJob:
    """Parse pickup messages, append the valid ones to the output path and quarantine the rest."""
    parsed = parse_messages(open_topic(topic).stream(spark, pace))

    def write_batch(valid_pickups: DataFrame, batch_id: int) -> None:
        output_df = valid_pickups.select(*MESSAGE_ORDER.names, *PICKUP.names, "rdt")
        sinks.append_batch(output_df, batch_id, output_path)

    return StreamingJob(
        lambda: sinks.write_with_quarantine(
            parsed, write_batch, output_path, quarantine_path, pace
        )
    )


def cluster_into_table(
    spark: SparkSession,
    topic: str,
    model_path: str,
    table_path: str,
    quarantine_path: str | None = None,
    pace: TriggerConfig = TriggerConfig(),
) -> StreamingJob:
    """Assign pickup messages to clusters and upsert them into the keyed pickup table."""
    table = KeyedTable(spark, table_path, PICKUP_TABLE)
    model = LocationModel.load(spark, model_path)
    clustered = _with_cluster(
        parse_messages(open_topic(topic).stream(spark, pace)), model
    )
    table.create_if_missing()

    def upsert_batch(valid_pickups: DataFrame, _: int) -> None:
        table.upsert(valid_pickups.select(*PICKUP_TABLE.stored_schema.names))

    return StreamingJob(
        lambda: sinks.write_with_quarantine(
            clustered, upsert_batch, table_path, quarantine_path, pace
        )
    )


def audit_pickup_table(
    spark: SparkSession, topic: str, model_path: str, table_path: str
) -> Reports:
    """Reconcile a topic's valid message counts with the table's row counts, per cluster."""
    model = LocationModel.load(spark, model_path)
    topic_pickups = enrich_pickups(open_topic(topic).read(spark), model)
    stored_pickups = open_pickup_table(spark, table_path).read(["cid"])
    totals = [
        df.groupBy("cid").agg(count("*").alias(name))
        for name, df in (("messages", topic_pickups), ("stored", stored_pickups))
    ]
    return Reports(clusters=lambda: join_totals_to_centers(model, *totals))


def cluster_into_named_table(
    spark: SparkSession,
    topic: str,
    model_path: str,
    output_path: str,
    table_name: str = "live_pickups",
    pace: TriggerConfig = TriggerConfig(),
) -> StreamingJob:
    """Append clustered pickups to a catalog table that can be queried while the stream runs."""
    enriched = enrich_pickups(
        open_topic(topic).stream(spark, pace), LocationModel.load(spark, model_path)
    )
    output_df = enriched.select(*CLUSTERED_PICKUP.names)
    return StreamingJob(
        lambda: sinks.append_to_named_table(output_df, table_name, output_path, pace)
    )


def count_live_pickups(
    spark: SparkSession, table_name: str = "live_pickups"
) -> Reports:
    """Count the pickups currently in a catalog table by cluster, hour, day and base."""
    pickups = spark.table(table_name)
    return Reports(
        counts=lambda: count_by_grouping_sets(pickups, LIVE_REPORT_GROUPINGS)
    )


def count_hourly(
    spark: SparkSession,
    topic: str,
    model_path: str,
    table_path: str,
    late_limit: str | None = None,
    pace: TriggerConfig = TriggerConfig(),
) -> StreamingJob:
    """Maintain a keyed table of pickup counts per cluster and one-hour tumbling window.

    By default, every message counts in its event-time window however late it arrives. A
    ``late_limit`` such as '7 days' sets a watermark, which bounds state by closing older windows.
    """
    num_state_stores = max(
        MIN_STATE_STORES, spark.sparkContext.defaultParallelism // CORES_PER_STATE_STORE
    )
    stream_session = clone_session(
        spark, {"spark.sql.shuffle.partitions": str(num_state_stores)}
    )
    table = KeyedTable(stream_session, table_path, HOURLY_COUNT_TABLE)
    pickups = enrich_pickups(
        open_topic(topic).stream(stream_session, pace),
        LocationModel.load(stream_session, model_path),
    )
    counts = count_by_hourly_window(
        pickups.withWatermark("dt", late_limit) if late_limit else pickups
    )
    return StreamingJob(lambda: sinks.upsert_into(counts, table, pace))


def republish_by_base(
    spark: SparkSession,
    topic: str,
    target_topic: str,
    progress_path: str | None = None,
    pace: TriggerConfig = TriggerConfig(),
) -> StreamingJob:
    """Publish each valid pickup's latitude, keyed by its base, to the target topic."""
    keyed_messages = parse_valid_pickups(
        open_topic(topic).stream(spark, pace)
    ).withColumns(
        {"msg_key": expr("binary(base)"), "msg_value": expr("binary(string(lat))")}
    )
    return StreamingJob(
        lambda: open_topic(target_topic).forward(keyed_messages, pace, progress_path)
    )


def _with_cluster(pickups: DataFrame, model: LocationModel) -> DataFrame:
    return model.assign(pickups).withColumn("_id", expr("concat(cid, '_', rdt)"))
