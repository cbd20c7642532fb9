"""Tests for publishing lines as messages and converting messages to and from Kafka records."""

import time
from datetime import timedelta
from itertools import pairwise

import pytest

from skyhail.jobs import messaging
from skyhail.plans import streams
from skyhail.plans.dataset import table
from skyhail.plans.dataset_sql import PICKUP_DATA_LINES
from skyhail.schemas import MESSAGE
from skyhail.streaming.running import TriggerConfig
from skyhail.streaming.topics import (
    FolderTopic,
    decode_messages,
    from_kafka,
    open_topic,
    to_kafka,
)
from tests.building import (
    NOON,
    make_df,
    make_message,
    make_messages_df,
    write_table,
    write_text,
)
from tests.comparing import assert_same_rows, collect_rows, run_sql


def test_flight_lines_round_trip_unchanged(spark, odd_data_dir):
    published_df = streams.publish_flights_job(spark, odd_data_dir)
    expected_df = table(spark, odd_data_dir, "flight_lines").selectExpr(
        "'flights'", "NULL", "line_text"
    )
    assert_same_rows(
        published_df.select("topic", "key_text", "value_text"), expected_df
    )
    assert (
        published_df.select("msg_partition", "msg_offset").distinct().count()
        == expected_df.count()
    )


def test_offsets_increase_in_line_order_across_runs(spark, tmp_path):
    topic_path = str(tmp_path / "topic")
    for name, values in {"first": range(40), "second": range(40, 80)}.items():
        messaging.publish_flights(
            spark, write_text(tmp_path / name, values), topic_path
        )
    published_df = decode_messages(FolderTopic(topic_path).read(spark)).selectExpr(
        "int(value_text)", "msg_offset"
    )
    values, offsets = zip(*sorted(collect_rows(published_df)), strict=True)
    assert values == tuple(range(80))
    assert all(earlier < later for earlier, later in pairwise(offsets))


def test_publish_pickups_skips_headers_and_appends_reverse_timestamp(
    spark, odd_data_dir
):
    published_df = streams.publish_pickups_job(spark, odd_data_dir)
    expected = run_sql(
        f"SELECT 'pickups', NULL, line_text FROM {PICKUP_DATA_LINES}", odd_data_dir
    )
    assert_same_rows(published_df.select("topic", "key_text", "payload"), expected)
    timestamp_sums_df = published_df.selectExpr(
        "bigint(rdt) + unix_millis(msg_time)"
    ).distinct()
    assert collect_rows(timestamp_sums_df) == [(2**63 - 1,)]


@pytest.mark.parametrize("step", [1, 2**40])
def test_timestamps_strictly_increase_across_lines_and_runs(spark, tmp_path, step):
    topic_path = str(tmp_path / "topic")
    start_ms = time.time_ns() // 1_000_000
    lines_df = spark.range(30_000).selectExpr(
        f"id * {step} AS line_no", "'file' AS file_name", "string(id) AS line_text"
    )
    input_path = write_table(lines_df, tmp_path / "lines.parquet")
    for _ in range(2):
        messaging.publish_pickups(spark, input_path, topic_path)
    published_df = decode_messages(FolderTopic(topic_path).read(spark))
    timestamps, values = zip(
        *sorted(
            collect_rows(published_df.selectExpr("unix_millis(msg_time)", "value_text"))
        )
    )
    assert (
        len(set(timestamps)) == len(timestamps)
        and start_ms <= timestamps[0] < timestamps[-1] < start_ms + 10**6
    )
    expected_ids = [*range(1, 30_000)] * 2
    assert list(values) == [
        f"{n},{2**63 - 1 - ts}" for n, ts in zip(expected_ids, timestamps, strict=True)
    ]


def test_kafka_topic_reserves_non_overlapping_timestamp_ranges(spark):
    first_start, second_start = (
        open_topic("kafka://one:9092/rides").reserve_times(spark, 10**9) for _ in "12"
    )
    assert second_start == first_start + 10**9


def test_backfill_loses_no_pickups_to_key_collisions(spark, odd_data_dir):
    report_df = streams.pickups_publish_stream_report(spark, odd_data_dir)
    assert all(
        sent_count == stored_count > 0
        for *_, sent_count, stored_count in collect_rows(report_df)
    )


def test_append_rejects_streaming_sink_directory(spark, tmp_path):
    messages_df = make_messages_df(spark, [make_message(0, "text")])
    archive_path = str(tmp_path / "archive")
    messaging.archive_topic(
        spark, write_table(messages_df, tmp_path / "topic"), archive_path
    ).wait()
    with pytest.raises(ValueError, match="a stream writes"):
        FolderTopic(archive_path).append(messages_df)


def test_kafka_topic_reads_from_earliest_offset_and_tolerates_data_loss():
    topic = open_topic("kafka://one:9092,two:9092/flights")
    assert topic.read_options() == {
        "kafka.bootstrap.servers": "one:9092,two:9092",
        "subscribe": "flights",
        "startingOffsets": "earliest",
        "failOnDataLoss": "false",
        "includeHeaders": "true",
    }


def test_kafka_topic_requires_name_and_checkpoint_location(spark):
    with pytest.raises(ValueError):
        open_topic("kafka://one:9092")
    with pytest.raises(ValueError, match="progress"):
        open_topic("kafka://one:9092/name").forward(
            make_messages_df(spark, []), TriggerConfig()
        )


def test_kafka_records_round_trip_through_messages(spark):
    kafka_schema = """key binary, value binary, topic string, partition int, offset bigint,
                 timestamp timestamp, timestampType int,
                 headers array<struct<key: string, value: binary>>"""
    messages_df = from_kafka(
        make_df(spark, kafka_schema, [(b"k", b"v", "feed", 3, 2**40, NOON, 0, None)])
    )
    assert messages_df.schema == MESSAGE
    assert collect_rows(messages_df) == [(2**40, 3, "feed", b"k", b"v", NOON, 0)]
    [(key, value, headers)] = collect_rows(to_kafka(messages_df))
    record_with_broker_timestamp = (
        key,
        value,
        "feed",
        3,
        2**40,
        NOON - timedelta(days=1),
        0,
        headers,
    )
    assert_same_rows(
        from_kafka(make_df(spark, kafka_schema, [record_with_broker_timestamp])),
        messages_df,
    )
