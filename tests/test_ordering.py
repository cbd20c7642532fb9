"""Tests for row numbers, ranks and running totals, checked against plain Python."""

import random
from collections import Counter
from itertools import accumulate

from pyspark.sql.functions import spark_partition_id

from skyhail.operators import ordering
from tests.building import make_df
from tests.comparing import assert_same_rows, get_physical_plan, collect_rows

VALUES = [*[5] * 40, *random.Random(1).choices(range(-20, 20), k=80)]


def create_int_df(spark, values=VALUES):
    return make_df(spark, "x int", [(value,) for value in values])


def test_row_numbers_are_consecutive(spark, at_any_size):
    numbered_df = ordering.add_row_number(create_int_df(spark), ["x"], "place")
    assert_same_rows(
        numbered_df, [(x, row_number) for row_number, x in enumerate(sorted(VALUES), 1)]
    )
    assert "SinglePartition" not in get_physical_plan(numbered_df)


def test_running_total_sums_preceding_rows(spark, at_any_size):
    amounts_df = make_df(spark, "step int, amount int", list(enumerate(VALUES)))
    totals_df = ordering.add_running_total(
        amounts_df, ["step"], "amount", "before"
    ).drop("amount")
    assert_same_rows(totals_df, list(enumerate(accumulate(VALUES[:-1], initial=0))))
    assert "SinglePartition" not in get_physical_plan(totals_df)


def test_rank_is_equal_for_ties_and_null_for_nulls(spark, at_any_size):
    ranked_df = ordering.add_descending_rank(
        create_int_df(spark, [*VALUES, None]), "x", "rank"
    )
    expected = [(x, 1 + sum(other > x for other in VALUES)) for x in VALUES]
    assert_same_rows(ranked_df, [*expected, (None, None)])


def test_row_number_handles_empty_input(spark, at_any_size):
    assert ordering.add_row_number(create_int_df(spark, []), ["x"], "place").isEmpty()


def test_balanced_sort_spreads_duplicate_rows_across_partitions(spark, on_eight_tasks):
    duplicates_df = spark.range(0, 800, numPartitions=8).selectExpr("id DIV 800 AS x")
    partition_sizes = Counter(
        collect_rows(
            ordering.sort_balanced(duplicates_df, ["x"]).select(spark_partition_id())
        )
    )
    assert max(partition_sizes.values()) <= 200


def test_top_n_breaks_ties_by_remaining_columns_with_nulls_last(spark):
    df = make_df(
        spark, "name string, n int", [(None, 2), ("b", 2), ("a", 2), ("z", 3), ("y", 1)]
    )
    assert collect_rows(ordering.get_top_n(df, 3, "n")) == [
        ("z", 3),
        ("a", 2),
        ("b", 2),
    ]


def test_first_n_per_group_applies_limit_before_shuffle(spark):
    df = spark.range(100).selectExpr("id % 2 AS parity", "id")
    first_n_df = ordering.get_first_n_per_group(df, ["parity"], ["id"], 2)
    assert_same_rows(first_n_df, [(0, 0, 1), (0, 2, 2), (1, 1, 1), (1, 3, 2)])
    assert "row_number(), 2, Partial" in get_physical_plan(first_n_df)


def test_latest_per_key_keeps_entire_row_including_nulls(spark):
    rows = [("a", 1, "old"), ("a", 2, None), (None, 1, "x"), (None, 3, "y")]
    latest_df = ordering.get_latest_per_key(
        make_df(spark, "k string, t int, v string", rows), ["k"], ["t"]
    )
    assert_same_rows(latest_df, [("a", 2, None), (None, 3, "y")])
