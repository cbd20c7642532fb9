"""Tests that streaming jobs write the same rows regardless of batch size, stops and restarts.

The malformed messages in this module are synthetic test data.
"""

import shutil
from collections import Counter
from datetime import timedelta
from functools import partial
from pathlib import Path
from unittest.mock import patch

import pytest
from pyspark.errors import StreamingQueryException

from skyhail.jobs import flight_streams, messaging, pickup_streams
from skyhail.jobs.delays import report_forecasts
from skyhail.plans import ingest, streams
from skyhail.plans.dataset_sql import (
    VALID_PICKUP_MESSAGES,
    PARSED_FLIGHT_LINES,
    delay_class,
)
from skyhail.plans.streams_sql import DECODED_FLIGHT_MESSAGES
from skyhail.schemas import CLUSTERED_PICKUP, FLIGHT
from skyhail.session import session_settings
from skyhail.sources.tables import open_table
from skyhail.streaming import sinks
from skyhail.streaming.running import TriggerConfig, StreamingJob
from skyhail.streaming.topics import FolderTopic, decode_messages
from tests.building import (
    NOON,
    make_flight_json,
    make_message,
    make_messages_df,
    write_centers,
    write_table,
)
from tests.comparing import (
    assert_matches_sql,
    assert_same_rows,
    find_nearest_center,
    collect_rows,
    run_sql,
)

ONE_FILE_PER_BATCH = TriggerConfig(max_bytes=1)
HOUR = timedelta(hours=1)

# Three batches per feed. The second contains a late message that must not overwrite a newer one.
PICKUP_BATCHES = [
    [
        make_message(5, "2031-03-01 12:10:00,10.0,20.0,new,700", minute=9),
        make_message(6, "2031-03-01 12:20:00,14.0,21.0,,700"),
        make_message(9, None),
    ],
    [
        make_message(2**40, "2031-03-01 12:30:00,10.1,20.0,old,700", minute=1),
        make_message(0, "2031-03-01 12:00:00,north,20.0,b,1", partition=3),
    ],
    [
        make_message(
            1, "2031-02-01 12:59:59,14.0,21.0,revised,700", minute=2, partition=3
        ),
        make_message(2, "sometime,10.0,22.0,b,5", partition=3),
    ],
]
FLIGHT_BATCHES = [
    [
        make_message(
            0, make_flight_json(_id="a", crsdephour=20, depdelay=40), minute=9
        ),
        make_message(1, "{cut"),
    ],
    [
        make_message(4, make_flight_json(_id="a", crsdephour=6)),
        make_message(5, make_flight_json(_id=None, dist=None)),
    ],
    [
        make_message(
            8, make_flight_json(_id="b", origin="Qü", dist="far", depdelay=-1)
        ),
        make_message(9, None),
    ],
]


@pytest.fixture
def centers(spark, tmp_path):
    return write_centers(spark, tmp_path)


@pytest.fixture(params=["in_one_batch", "with_a_crash"])
def consume(request, spark, tmp_path):
    """Run ``job(spark, topic, *inputs, output)`` over the batches and return its output path."""

    def run_job(job, batches, *inputs) -> str:
        topic_path = tmp_path / "topic"
        output_path = tmp_path / "output"
        *earlier_batches, last_batch = batches
        for batch in earlier_batches:
            write_table(make_messages_df(spark, batch), topic_path)
        if request.param == "with_a_crash":
            job(
                spark,
                str(topic_path),
                *inputs,
                str(output_path),
                pace=ONE_FILE_PER_BATCH,
            ).wait()
            delete_last_commits(output_path)
        write_table(make_messages_df(spark, last_batch), topic_path)
        job(spark, str(topic_path), *inputs, str(output_path)).wait()
        return str(output_path)

    return run_job


def delete_last_commits(output_path: Path) -> None:
    """Simulate a crash after the second batch is written but before its checkpoint commit."""
    commit_files = list(output_path.glob("**/_progress/commits/1"))
    assert commit_files
    for commit_file in commit_files:
        commit_file.unlink()
        commit_file.with_name(".1.crc").unlink()


def read_quarantined_rows(spark, output_path: str) -> list[tuple]:
    quarantine_df = sinks.read_quarantine(
        spark, sinks.get_default_quarantine_path(output_path)
    )
    return sorted(collect_rows(quarantine_df.select("msg_offset", "reason")))


def test_pickup_table_keeps_latest_message_per_key(spark, consume, centers):
    output_path = consume(pickup_streams.cluster_into_table, PICKUP_BATCHES, centers)
    stored_df = open_table(spark, output_path).select("_id", "base", "clon")
    expected = [("0_700", "new", 20.0), ("9_700", "revised", 21.0), ("1_5", "b", 22.0)]
    assert_same_rows(stored_df, expected)
    assert read_quarantined_rows(spark, output_path) == [
        (0, "bad_position"),
        (9, "no_value"),
    ]


def test_hourly_counts_include_late_messages(spark, consume, centers):
    output_path = consume(pickup_streams.count_hourly, PICKUP_BATCHES, centers)
    hourly_counts = [(NOON, 0, 2), (NOON, 9, 1), (NOON.replace(month=2), 9, 1)]
    assert_same_rows(
        open_table(spark, output_path),
        [(start, start + HOUR, *rest) for start, *rest in hourly_counts],
    )


def test_valid_pickups_are_republished_exactly_once(spark, consume):
    output_path = consume(pickup_streams.republish_by_base, PICKUP_BATCHES)
    actual_df = decode_messages(FolderTopic(output_path).read(spark)).selectExpr(
        "key_text", "double(value_text)"
    )
    expected = {"new": 10.0, "": 14.0, "old": 10.1, "revised": 14.0, "b": 10.0}
    assert_same_rows(actual_df, list(expected.items()))


def test_validation_routes_each_message_to_either_output_or_quarantine(spark, consume):
    output_path = consume(pickup_streams.screen_pickups, PICKUP_BATCHES)
    valid_df = open_table(spark, output_path).select("msg_offset")
    assert_same_rows(valid_df, [(1,), (2,), (5,), (6,), (2**40,)])
    assert read_quarantined_rows(spark, output_path) == [
        (0, "bad_position"),
        (9, "no_value"),
    ]


def test_flight_messages_are_decoded_exactly_once(spark, consume):
    output_path = consume(flight_streams.decode_flights, FLIGHT_BATCHES)
    actual_df = open_table(spark, output_path).select("msg_offset", "readable")
    assert_same_rows(
        actual_df, [(offset, offset not in (1, 9)) for offset in (0, 1, 4, 5, 8, 9)]
    )


def test_append_batch_splits_skewed_partition_and_coalesces_small_partition(
    spark, tmp_path
):
    origin_expr = "IF(id % 100 = 0, 'small', 'hot') AS origin"
    input_df = spark.range(0, 30_000, numPartitions=4).selectExpr(
        origin_expr, "hash(id) AS n"
    )
    input_df.write.parquet(str(tmp_path / "input"))
    stream_df = spark.readStream.schema(input_df.schema).parquet(
        str(tmp_path / "input")
    )
    output_path = str(tmp_path / "out")
    write_batch = partial(sinks.append_batch, path=output_path, column="origin")
    with session_settings(
        spark, {"spark.sql.adaptive.advisoryPartitionSizeInBytes": "50k"}
    ):
        writer = TriggerConfig().writer(
            stream_df, sinks.get_checkpoint_path(output_path)
        )
        writer.foreachBatch(write_batch).start().awaitTermination()
    assert len(list(tmp_path.glob("out/batch=0/origin=hot/*.parquet"))) > 1
    assert len(list(tmp_path.glob("out/batch=0/origin=small/*.parquet"))) == 1


def test_hourly_counts_run_in_isolated_session(spark, tmp_path, centers):
    topic_path = write_table(
        make_messages_df(spark, PICKUP_BATCHES[0]), tmp_path / "topic"
    )
    table_path = str(tmp_path / "table")
    conf_key = "spark.sql.shuffle.partitions"
    with patch.object(spark.conf, "set", wraps=spark.conf.set) as mock_conf_set:
        pickup_streams.count_hourly(spark, topic_path, centers, table_path).wait()
    assert conf_key not in [call.args[0] for call in mock_conf_set.call_args_list]
    state_store_dirs = list(tmp_path.glob("table/_progress/state/0/[0-9]*"))
    assert len(state_store_dirs) == pickup_streams.MIN_STATE_STORES


def test_watermark_drops_late_messages_for_expired_windows(spark, tmp_path, centers):
    table_path = str(tmp_path / "table")
    for batch in PICKUP_BATCHES:
        topic_path = write_table(make_messages_df(spark, batch), tmp_path / "topic")
        pickup_streams.count_hourly(
            spark, topic_path, centers, table_path, late_limit="7 days"
        ).wait()
    assert_same_rows(
        open_table(spark, table_path).drop("window_end"), [(NOON, 0, 2), (NOON, 9, 1)]
    )


def test_named_table_shows_new_rows_while_stream_is_active(spark, tmp_path, centers):
    topic_path = write_table(make_messages_df(spark, []), tmp_path / "topic")
    job_args = (
        topic_path,
        centers,
        str(tmp_path / "live"),
        "growing_table",
        streams.LOW_LATENCY_TRIGGER,
    )
    count_sql = "SELECT count(*), count(cid) FROM growing_table"
    with pickup_streams.cluster_into_named_table(spark, *job_args) as job:
        row_counts = collect_rows(spark.sql(count_sql))
        for batch in PICKUP_BATCHES:
            write_table(make_messages_df(spark, batch), tmp_path / "topic")
            job.catch_up()
            row_counts += collect_rows(spark.sql(count_sql))
        assert job.is_active
    assert (
        row_counts == [(count, count) for count in (0, 2, 3, 5)] and not job.is_active
    )


def test_named_table_receives_each_pickup_exactly_once(spark, consume, centers):
    consume(pickup_streams.cluster_into_named_table, PICKUP_BATCHES, centers)
    assert spark.table("live_pickups").columns == CLUSTERED_PICKUP.names
    assert spark.table("live_pickups").count() == 5


def test_restarted_consumers_process_all_messages_in_every_partition(
    spark, odd_data_dir
):
    expected_sql = " UNION ALL ".join(
        f"""SELECT '{feed}' AS feed, msg_partition, count(*) AS messages,
                   min(msg_offset) AS first_offset, max(msg_offset) AS last_offset,
                   last_offset - first_offset + 1 - messages AS missing_offsets,
                   coalesce(sum(octet_length(msg_value)), 0)::BIGINT AS value_bytes
            FROM {feed} GROUP BY msg_partition"""
        for feed in ("flight_messages", "pickup_messages")
    )
    assert_matches_sql(
        streams.stream_restart_progress(spark, odd_data_dir), expected_sql, odd_data_dir
    )


def test_republished_topic_contains_latitude_of_every_valid_pickup(spark, odd_data_dir):
    published_df = streams.stream_republish_pickups_job(spark, odd_data_dir)
    expected_sql = (
        f"SELECT 'pickups_by_base', base, lat, lat FROM {VALID_PICKUP_MESSAGES}"
    )
    actual_df = published_df.selectExpr(
        "topic", "key_text", "double(value_text)", "lat"
    )
    assert_same_rows(actual_df, run_sql(expected_sql, odd_data_dir))


@pytest.mark.parametrize(
    "query", [streams.stream_live_pickup_counts_job, ingest.flight_table_export_job]
)
def test_query_leaves_catalog_unchanged(spark, odd_data_dir, query):
    tables_before = collect_rows(spark.sql("SHOW TABLES"))
    assert collect_rows(query(spark, odd_data_dir))
    assert_same_rows(spark.sql("SHOW TABLES"), tables_before)


def test_consumer_stops_with_backlog_and_resumes_from_own_checkpoint(spark, tmp_path):
    for batch in PICKUP_BATCHES:
        topic_path = write_table(make_messages_df(spark, batch), tmp_path / "topic")
    first_archive = str(tmp_path / "first")
    second_archive = str(tmp_path / "second")
    with messaging.archive_topic(
        spark, topic_path, first_archive, streams.SINGLE_SMALL_BATCH_TRIGGER
    ) as job:
        job.wait_for_first_batch()
    assert_same_rows(
        FolderTopic(first_archive).read(spark),
        make_messages_df(spark, PICKUP_BATCHES[0]),
    )
    for archive in (second_archive, first_archive, first_archive):
        messaging.archive_topic(spark, topic_path, archive).wait()
        assert_same_rows(
            FolderTopic(archive).read(spark), FolderTopic(topic_path).read(spark)
        )


def test_single_file_can_be_read_as_topic(spark, tmp_path):
    topic_path = write_table(
        make_messages_df(spark, PICKUP_BATCHES[0]), tmp_path / "topic"
    )
    [part_file] = Path(topic_path).glob("*.parquet")
    file_path = shutil.copy(part_file, part_file.with_name("one, of two.parquet"))
    messaging.archive_topic(spark, str(file_path), str(tmp_path / "archive")).wait()
    assert FolderTopic(str(tmp_path / "archive")).read(spark).count() == len(
        PICKUP_BATCHES[0]
    )


def test_job_stops_all_queries_when_one_fails(spark, tmp_path):
    topic_path = write_table(
        make_messages_df(spark, PICKUP_BATCHES[0]), tmp_path / "topic"
    )
    trigger = streams.LOW_LATENCY_TRIGGER
    healthy_df = FolderTopic(topic_path).stream(spark, trigger)
    failing_df = healthy_df.selectExpr("int(raise_error('made up')) AS never")
    job = StreamingJob(
        lambda: sinks.append_to_parquet(healthy_df, str(tmp_path / "sound"), trigger),
        lambda: sinks.append_to_parquet(failing_df, str(tmp_path / "failing"), trigger),
    )
    with pytest.raises(StreamingQueryException):
        job.wait()
    assert not job.is_active


def build_has_features_sql(origin_col: str = "origin", dest_col: str = "dest") -> str:
    numeric_sum_expr = (
        "dofw + crsdephour + crsdeptime + crsarrtime + crselapsedtime + dist"
    )
    return (
        f"(carrier || {origin_col} || {dest_col} || ({numeric_sum_expr}) IS NOT NULL)"
    )


def assert_delayed_flights_have_higher_positive_rate(scored_df) -> None:
    positive_rates = dict(collect_rows(scored_df.groupBy("label").avg("pred_rf")))
    assert positive_rates[1.0] > positive_rates[0.0]


def test_scoring_upsert_job_matches_sql_on_sample_dataset(spark, data_dir):
    scored_df = streams.stream_score_flights_upsert_job(spark, data_dir)
    expected_sql = f"""
        SELECT {", ".join(FLIGHT.names)}, {delay_class("depdelay")} AS label,
               {build_has_features_sql()} AS scored
        FROM ({DECODED_FLIGHT_MESSAGES}) WHERE _id <> ''
        QUALIFY row_number() OVER (
            PARTITION BY _id ORDER BY msg_time DESC, msg_partition DESC, msg_offset DESC) = 1"""
    actual_df = scored_df.selectExpr(
        "* EXCEPT (pred_rf)", "pred_rf IS NOT NULL AS scored"
    )
    assert_matches_sql(actual_df, expected_sql, data_dir)
    assert_delayed_flights_have_higher_positive_rate(scored_df)


def test_scoring_folder_job_matches_sql_on_sample_dataset(spark, data_dir):
    scored_df = streams.stream_score_flights_folder_job(spark, data_dir)
    expected_sql = f"""
        SELECT * EXCLUDE (msg_partition, msg_offset, msg_time, readable)
                 REPLACE (nullif(origin, '') AS origin),
               {delay_class("depdelay")} AS label, {build_has_features_sql()} AS scored
        FROM ({DECODED_FLIGHT_MESSAGES}) WHERE readable"""
    actual_df = scored_df.selectExpr(
        "* EXCEPT (pred_rf)", "pred_rf IS NOT NULL AS scored"
    )
    assert_matches_sql(actual_df, expected_sql, data_dir)
    assert_delayed_flights_have_higher_positive_rate(scored_df)


def test_flight_pipeline_counts_reconcile_on_edge_cases(spark, odd_data_dir):
    report_df = streams.flights_train_stream_report(spark, odd_data_dir)
    expected_sql = f"""
        SELECT nullif(src, '') AS origin, {delay_class("depdelay")} AS label,
               count(*) AS flight_count,
               count(*) FILTER (NOT {build_has_features_sql("src", "dst")}) AS unscored,
               count(*) FILTER ({build_has_features_sql("src", "dst")}) AS scored
        FROM {PARSED_FLIGHT_LINES} WHERE readable GROUP BY ALL"""
    scored_expr = "predicted_delayed + predicted_on_time AS scored"
    assert_matches_sql(
        report_df.selectExpr(*report_df.columns[:4], scored_expr),
        expected_sql,
        odd_data_dir,
    )


def test_pickup_pipeline_counts_reconcile_on_edge_cases(spark, odd_data_dir):
    report_rows = collect_rows(streams.pickups_train_stream_report(spark, odd_data_dir))
    centers = sorted(row[:3] for row in report_rows)
    valid_rows = collect_rows(
        run_sql(f"SELECT lat, lon, rdt FROM {VALID_PICKUP_MESSAGES}", odd_data_dir)
    )
    keys = [
        (find_nearest_center(position, centers), rdt) for *position, rdt in valid_rows
    ]
    sent_counts, stored_counts = (
        Counter(center for center, _ in row_keys) for row_keys in (keys, set(keys))
    )
    assert len(centers) == 10
    assert_same_rows(
        report_rows,
        [(*center, sent_counts[center], stored_counts[center]) for center in centers],
    )
