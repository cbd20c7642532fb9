"""Tests that KeyedTable keeps key-value semantics across upsert batches and failures."""

import random
from itertools import pairwise
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import SparkRuntimeException
from pyspark.sql.functions import col

from skyhail.operators.joins import BROADCAST_LIMIT_CONFIG_KEY
from skyhail.schemas import INT, STRING, SchemaMismatchError, build_schema
from skyhail.session import session_settings
from skyhail.sources.keyed import MAX_FOLDERS, KeyedTable, TableLayout
from skyhail.sources.tables import read_table, read_with_positions
from tests.building import make_df, write_table
from tests.comparing import assert_same_rows, get_physical_plan, collect_rows

UNVERSIONED_LAYOUT = TableLayout(build_schema(k=STRING, v=INT), key=("k",))
VERSIONED_LAYOUT = TableLayout(
    UNVERSIONED_LAYOUT.schema, key=("k",), version=build_schema(t=INT)
)


@pytest.fixture
def table(spark, tmp_path):
    return KeyedTable(spark, str(tmp_path / "table"), UNVERSIONED_LAYOUT)


def upsert(table: KeyedTable, *rows: tuple) -> None:
    table.upsert(make_df(table.spark, table.layout.stored_schema, rows))


def test_repeated_upserts_match_dict_and_respect_folder_limit(table):
    rng, expected = random.Random(3), {}
    for _ in range(MAX_FOLDERS + 3):
        keys = rng.sample(["a", "A", "a ", "é", "", None, *"bcdefg"], 4)
        batch = {key: rng.choice([None, rng.randrange(99)]) for key in keys}
        upsert(table, *batch.items())
        expected |= batch
    assert len(table.versions.current().paths) <= MAX_FOLDERS
    assert_same_rows(table.read(), list(expected.items()))

    table.compact()
    assert_same_rows(table.read(), list(expected.items()))
    assert "Exchange" not in get_physical_plan(table.read())


def test_upsert_deduplicates_batch_by_latest_arrival(spark, table):
    df = make_df(
        spark, "k string, v int, line int", [("a", 1, 2), ("a", None, 3), ("a", 9, 1)]
    )
    table.upsert(df, arrival=["line"])
    assert collect_rows(table.read()) == [("a", None)]


def test_older_version_does_not_overwrite_newer_version(spark, tmp_path, at_any_size):
    table = KeyedTable(spark, str(tmp_path), VERSIONED_LAYOUT)
    upsert(table, ("a", 1, 5), ("b", 1, 5), ("c", 1, 5))
    upsert(table, ("a", 2, 4), ("b", 2, 5), ("c", 2, 6))
    assert_same_rows(table.read(), [("a", 1), ("b", 2), ("c", 2)])


def test_small_delta_is_read_without_shuffling_base_table(spark, table):
    table.create(spark.range(20_000).selectExpr("string(id) AS k", "int(id) AS v"))
    upsert(table, ("7", -1), ("new", -2))
    df = table.read()
    assert "LeftAnti, BuildRight" in get_physical_plan(df)
    assert df.count() == 20_001
    assert_same_rows(df.where("v < 1 OR k = '7'"), [("0", 0), ("7", -1), ("new", -2)])


def test_filters_are_pushed_down_with_large_delta(table, as_if_huge):
    upsert(table, ("a", 1), ("b", 1), (None, 1))
    upsert(table, ("b", 2), (None, 2), ("c", 1))
    filtered_df = table.read().where("v = 1")
    assert_same_rows(filtered_df, [("a", 1), ("c", 1)])
    assert get_physical_plan(filtered_df).count("EqualTo(v,1)") >= 2


def test_find_returns_current_rows_and_pushes_down_key_ranges(table):
    upsert(table, ("9_b", 1), ("9_a", 1), ("10_a", 1), ("9_c", 1))
    upsert(table, ("9_a", 2))
    assert collect_rows(table.find("v = 1", limit=2)) == [("10_a", 1), ("9_b", 1)]
    range_df = table.find(col("k").startswith("9"), limit=1)
    assert collect_rows(range_df) == [("9_a", 2)]
    assert "StringStartsWith(k,9)" in get_physical_plan(range_df)


def test_upsert_writes_files_with_disjoint_key_ranges(spark, table, on_eight_tasks):
    table.upsert(spark.range(4000).selectExpr("string(hash(id)) AS k", "int(id) AS v"))
    files = sorted(Path(table.path).glob("*/*.parquet"))
    keys_per_file = [pq.read_table(file)["k"].to_pylist() for file in files]
    assert len(files) == 8 and all(
        max(prev) < min(curr) for prev, curr in pairwise(keys_per_file)
    )


def test_large_delta_merges_only_overlapping_keys(spark, tmp_path):
    table = KeyedTable(spark, str(tmp_path), VERSIONED_LAYOUT)
    for start in (0, 1999):
        df = spark.range(start, start + 2000)
        table.upsert(
            df.selectExpr("string(id) AS k", f"{start} AS v", f"{-start} AS t")
        )
    with session_settings(spark, {BROADCAST_LIMIT_CONFIG_KEY: "1000"}):
        df, range_df = table.read(), table.read(keys="k LIKE '199%'")
    assert "LeftAnti, BuildRight" in get_physical_plan(
        df
    ) and "LeftSemi, BuildRight" in get_physical_plan(df)
    assert dict(collect_rows(df.groupBy("v").count())) == {0: 2000, 1999: 1999}
    assert get_physical_plan(range_df).count(
        "StringStartsWith(k,199)"
    ) == get_physical_plan(range_df).count("FileScan")
    assert_same_rows(range_df, df.where("k LIKE '199%'"))


def test_reads_have_snapshot_isolation(table):
    upsert(table, ("a", 1))
    snapshot_df = table.read()
    upsert(table, ("a", 2))
    table.compact()
    assert collect_rows(snapshot_df) == [("a", 1)]
    assert len(table.versions.unused_folders()) == 2


def test_failed_upsert_leaves_table_unchanged(spark, table):
    upsert(table, ("a", 1))
    failing_df = spark.range(9).selectExpr(
        "'a' AS k", "int(IF(id = 8, raise_error('lost'), 2)) AS v"
    )
    with pytest.raises(SparkRuntimeException, match="lost"):
        table.upsert(failing_df)
    assert collect_rows(table.read()) == [("a", 1)]


def test_rejects_mismatched_schema_key_or_existing_data(spark, table, tmp_path):
    upsert(table, ("a", 1))
    plain_parquet_path = write_table(table.read(), tmp_path / "plain")
    for path, layout in [
        (table.path, TableLayout(build_schema(k=STRING, v=STRING), key=("k",))),
        (table.path, TableLayout(UNVERSIONED_LAYOUT.schema, key=("v",))),
        (plain_parquet_path, UNVERSIONED_LAYOUT),
    ]:
        with pytest.raises(SchemaMismatchError):
            KeyedTable(spark, path, layout)
    with pytest.raises(SchemaMismatchError):
        table.upsert(make_df(spark, "k string", [("a",)]))
    with pytest.raises(FileExistsError):
        table.create(table.read())
    with pytest.raises(FileNotFoundError):
        KeyedTable.open(spark, plain_parquet_path)


def test_table_is_readable_before_first_upsert(spark, table):
    table.create_if_missing()
    assert read_table(spark, table.path, UNVERSIONED_LAYOUT.schema).isEmpty()


def test_rows_differing_only_by_key_get_distinct_positions(spark, table):
    upsert(table, ("a", 1), ("b", 1))
    assert (
        read_with_positions(spark, table.path, build_schema(v=INT)).distinct().count()
        == 2
    )
