"""Tests that size-aware and salted joins match a plain join and mitigate key skew."""

from collections import Counter

import pytest
from pyspark.sql.functions import spark_partition_id

from skyhail.operators.joins import (
    BROADCAST_LIMIT_CONFIG_KEY,
    MIN_ROWS_PER_TASK_CONFIG_KEY,
    fan_out_join,
    fits_broadcast,
    lookup_join,
    salted_join,
)
from skyhail.session import session_settings
from skyhail.streaming.running import TriggerConfig
from skyhail.streaming.sinks import append_to_parquet
from tests.building import make_df, write_table
from tests.comparing import assert_same_rows, get_physical_plan, collect_rows

LEFT_ROWS = [
    *[("hot", 0)] * 40,
    *(("hot", n) for n in range(40)),
    ("a", 1),
    ("b", 2),
    (None, 3),
]
RIGHT_ROWS = [
    ("hot", 1),
    ("hot", 1),
    *(("a", n) for n in range(60)),
    ("c", 4),
    (None, 5),
]


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_matches_plain_join(spark, on_eight_tasks, how):
    left_df = make_df(spark, "k string, x int", LEFT_ROWS)
    right_df = make_df(spark, "k string, y int", RIGHT_ROWS)
    assert_same_rows(
        salted_join(left_df, right_df, ["k"], how), left_df.join(right_df, "k", how)
    )


def test_salted_join_of_empty_inputs_is_empty(spark, as_if_huge):
    empty_df = make_df(spark, "k string", [])
    assert salted_join(empty_df, empty_df, ["k"]).isEmpty()


@pytest.mark.parametrize("small", [False, True])
def test_fan_out_join_distributes_hot_key_across_tasks(spark, on_eight_tasks, small):
    left_df = spark.range(300).selectExpr("IF(id < 100, -1, id) AS k", "id AS x")
    joined_df = fan_out_join(left_df, left_df.withColumnRenamed("x", "y"), ["k"], small)
    rows_per_task = Counter(collect_rows(joined_df.select(spark_partition_id())))
    assert rows_per_task.total() == 100 * 100 + 200
    assert max(rows_per_task.values()) < rows_per_task.total() / 2


def test_broadcast_size_estimate_includes_strings_and_nested_values(spark):
    long_text = "x" * 2000
    with session_settings(spark, {BROADCAST_LIMIT_CONFIG_KEY: "1000"}):
        assert fits_broadcast(make_df(spark, "`odd.name` string", [("x",), (None,)]))
        assert not fits_broadcast(make_df(spark, "text string", [(long_text,)]))
        assert not fits_broadcast(
            make_df(spark, "texts array<string>", [([long_text],)])
        )


def test_lookup_is_broadcast_only_within_size_limit(spark, as_if_huge):
    df = make_df(spark, "k string, x int", LEFT_ROWS)
    lookup_df = make_df(spark, "k string", [("a",)])
    assert "BroadcastHashJoin [k#" not in get_physical_plan(
        lookup_join(df, lookup_df, ["k"])
    )
    with session_settings(spark, {BROADCAST_LIMIT_CONFIG_KEY: "1000"}):
        assert "BroadcastHashJoin [k#" in get_physical_plan(
            lookup_join(df, lookup_df, ["k"])
        )


def test_stream_join_with_large_lookup_distributes_hot_key(
    spark, on_eight_tasks, tmp_path
):
    df = make_df(spark, "k string, x int", LEFT_ROWS)
    lookup_df = make_df(spark, "k string", [("hot",)])
    stream_df = spark.readStream.schema(df.schema).parquet(
        write_table(df, tmp_path / "in")
    )
    joined_df = lookup_join(stream_df, lookup_df, ["k"]).withColumn(
        "task", spark_partition_id()
    )
    append_to_parquet(
        joined_df, str(tmp_path / "out"), TriggerConfig()
    ).awaitTermination()
    output_df = spark.read.parquet(str(tmp_path / "out"))
    assert_same_rows(output_df.drop("task"), df.where("k = 'hot'"))
    assert output_df.select("task").distinct().count() > 3


def test_salted_join_supports_nested_map_columns(spark, as_if_huge):
    df = spark.range(30).selectExpr(
        "0 AS key", "struct(map('id', id) AS tags) AS details"
    )
    joined_df = salted_join(df, spark.range(1).selectExpr("0 AS key"), ["key"])
    assert sorted(row.details.tags["id"] for row in joined_df.collect()) == list(
        range(30)
    )


@pytest.mark.parametrize(
    ("how", "ids"), [("semi", range(20)), ("left_anti", range(20, 30))]
)
def test_semi_and_anti_joins_shuffle_each_side_once(spark, as_if_huge, how, ids):
    df = spark.range(30).selectExpr(
        "struct(id, -id AS b, 0 AS c) AS row", "id DIV 20 AS key"
    )
    with session_settings(spark, {MIN_ROWS_PER_TASK_CONFIG_KEY: "30"}):
        joined_df = salted_join(df, spark.range(1).toDF("key"), ["key"], how)
    projected_df = joined_df.select("row.*").select("id", "b")
    assert get_physical_plan(projected_df).count("Exchange hashpartitioning") == 2
    assert_same_rows(projected_df, [(n, -n) for n in ids])
