"""Tests for text input, origin-partitioned tables, sorted exports and the checkpoint directory."""

import gzip
import json
import math
from datetime import timedelta
from pathlib import Path
from types import SimpleNamespace
from unittest.mock import patch

import pytest

from skyhail import folders
from skyhail.operators.lineage import checkpoint, stage
from skyhail.schemas import INT, PICKUP, STRING, SchemaMismatchError, build_schema
from skyhail.session import session_settings
from skyhail.sources.airports import read_vertices
from skyhail.sources.catalog import register_external_table, register_temp_view
from skyhail.sources.exports import export_json, read_export, read_export_in_order
from skyhail.sources.lines import read_lines, drop_headers
from skyhail.sources.partitioned import read_partitioned, write_partitioned
from skyhail.sources.tables import open_table, read_table, read_with_positions
from skyhail.sources.versions import MANIFESTS_PER_FOLDER, Version, VersionedFolder
from tests.building import NOON, make_df, write_text
from tests.comparing import assert_same_rows, collect_rows

ORIGIN_SCHEMA = build_schema(origin=STRING, n=INT)
ORIGIN_CODES = [
    "QALD",
    "qald",
    "QALD ",
    "007",
    "a/b=c%*",
    "..",
    "__OTHER__",
    "Qü🛫",
    "Q" * 300,
]
ORIGIN_CODES += [
    "Qü",
    "Q" * 65,
    "%" * 90,
    "tab\t",
    "nul\0",
    "__HIVE_DEFAULT_PARTITION__",
]
ORIGIN_ROWS = [(code, number) for number, code in enumerate(ORIGIN_CODES)]


def test_lines_are_numbered_across_files_splits_and_compression(
    spark, tmp_path, at_any_size
):
    first_file_lines = [
        f"line {number} " + "x" * (number % 40) for number in range(300)
    ]
    write_text(tmp_path / "a.txt", first_file_lines)
    write_text(tmp_path / "b empty.txt", [])
    (tmp_path / "c.txt.gz").write_bytes(gzip.compress(b"packed\n\nsame\r\nsame"))
    with session_settings(spark, {"spark.sql.files.maxPartitionBytes": "2000"}):
        lines_df = read_lines(spark, str(tmp_path))
    expected_lines = [*first_file_lines, "packed", "", "same", "same"]
    assert_same_rows(lines_df.drop("file_name"), list(enumerate(expected_lines, 1)))
    body_df = drop_headers(lines_df).select("line_text")
    assert_same_rows(
        body_df, [(text,) for text in [*first_file_lines[1:], "", "same", "same"]]
    )


def test_read_lines_preserves_bytes_without_staging(spark, tmp_path):
    (tmp_path / "odd.txt").write_bytes(b"first\n\xff\xfe\n")
    checkpoint_dir = Path(spark.conf.get(folders.CHECKPOINT_DIR_CONFIG_KEY))
    staged_before = set(checkpoint_dir.glob("*-stage-*"))
    lines_df = read_lines(spark, str(tmp_path)).selectExpr(
        "line_no", "binary(line_text)"
    )
    assert collect_rows(lines_df) == [(1, b"first"), (2, b"\xff\xfe")]
    assert set(checkpoint_dir.glob("*-stage-*")) == staged_before


def test_read_vertices_preserves_all_airport_fields(spark, tmp_path):
    airports = [
        {"id": "A", "City": "Upper", "time zone": "UTC", "iata-code": "AAA", "a.b": 1},
        {"id": "B", "city": "lower", "ID": "other", "city_2": "own"},
    ]
    vertices_df = read_vertices(
        spark, write_text(tmp_path / "a.json", map(json.dumps, airports))
    )
    rows = sorted(vertices_df.toArrow().to_pylist(), key=lambda row: row["id"])
    populated_fields = [
        {name: value for name, value in row.items() if value} for row in rows
    ]
    assert populated_fields == [
        airports[0],
        {"id": "B", "city_3": "lower", "ID_2": "other", "city_2": "own"},
    ]


def test_origin_codes_round_trip_as_partition_values(spark, tmp_path):
    path = str(tmp_path)
    write_partitioned(
        make_df(spark, ORIGIN_SCHEMA, [*ORIGIN_ROWS, ("", -1), (None, -2)]),
        path,
        "origin",
    )
    expected = [*ORIGIN_ROWS, (None, -1), (None, -2)]
    assert_same_rows(read_partitioned(spark, path, ORIGIN_SCHEMA, "origin"), expected)
    assert_same_rows(
        read_with_positions(spark, path, ORIGIN_SCHEMA).drop("position"), expected
    )
    assert open_table(spark, path).columns == ["n", "origin"]
    for code, number in ORIGIN_ROWS:
        assert collect_rows(
            read_partitioned(spark, path, ORIGIN_SCHEMA, "origin", [code])
        ) == [(code, number)]
    with pytest.raises(SchemaMismatchError):
        read_table(spark, path, build_schema(ORIGIN_SCHEMA, absent=INT))


@pytest.mark.parametrize("column", ORIGIN_SCHEMA.names)
def test_externally_written_partitions_keep_declared_types(spark, tmp_path, column):
    make_df(spark, ORIGIN_SCHEMA, [("007", 3)]).write.parquet(
        str(tmp_path / "table"), partitionBy=column
    )
    assert collect_rows(read_table(spark, str(tmp_path / "table"), ORIGIN_SCHEMA)) == [
        ("007", 3)
    ]


def test_read_partitioned_prunes_unselected_partitions(spark, tmp_path):
    write_partitioned(
        make_df(spark, ORIGIN_SCHEMA, ORIGIN_ROWS), str(tmp_path), "origin"
    )
    [file] = read_partitioned(
        spark, str(tmp_path), ORIGIN_SCHEMA, "origin", ["QALD", "QNO"]
    ).inputFiles()
    assert "/origin=QALD/" in file
    assert read_partitioned(
        spark, str(tmp_path), ORIGIN_SCHEMA, "origin", ["QNO"]
    ).isEmpty()


def test_skewed_partition_is_written_by_multiple_tasks(spark, tmp_path):
    df = spark.range(30_000).selectExpr(
        "IF(id < 30, 'cold', 'hot') AS origin", "hash(id) AS n"
    )
    with session_settings(
        spark, {"spark.sql.adaptive.advisoryPartitionSizeInBytes": "50k"}
    ):
        write_partitioned(df, str(tmp_path), "origin")
    assert len(list(tmp_path.glob("*/origin=hot/*.parquet"))) > 1
    assert read_table(spark, str(tmp_path), ORIGIN_SCHEMA).count() == 30_000


def test_write_partitioned_overwrites_output_and_catalog_table(spark, tmp_path):
    for row in [("old", 1), ("new", 2)]:
        write_partitioned(
            make_df(spark, ORIGIN_SCHEMA, [row]),
            str(tmp_path),
            "origin",
            "replaced_table",
        )
    assert collect_rows(read_table(spark, str(tmp_path), ORIGIN_SCHEMA)) == [("new", 2)]
    assert collect_rows(spark.sql("SELECT origin, n FROM replaced_table")) == [
        ("new", 2)
    ]
    assert collect_rows(spark.sql("SHOW PARTITIONS replaced_table")) == [
        ("origin=new",)
    ]


def test_catalog_table_exposes_declared_columns_and_original_codes(spark, tmp_path):
    for _ in range(2):
        write_partitioned(
            make_df(spark, ORIGIN_SCHEMA, ORIGIN_ROWS),
            str(tmp_path),
            "origin",
            "coded_table",
        )
    assert spark.table("coded_table").columns == ["n", "origin"]
    for code, number in ORIGIN_ROWS:
        result_df = spark.sql("SELECT n FROM coded_table WHERE origin = ?", [code])
        assert collect_rows(result_df) == [(number,)]
    assert list(tmp_path.glob(f"*/origin={'Q' * 65}"))


def test_external_table_cannot_replace_managed_table(spark, tmp_path):
    spark.range(1).write.saveAsTable("managed_table")
    with pytest.raises(ValueError, match="is taken"):
        register_external_table(spark, "managed_table", str(tmp_path), ORIGIN_SCHEMA)
    assert spark.table("managed_table").count() == 1


def test_temp_view_can_be_cached_and_replaced(spark):
    register_temp_view(spark.range(1), "rebound_view", cache=True)
    assert spark.catalog.isCached("rebound_view")
    register_temp_view(spark.range(2), "rebound_view")
    assert collect_rows(spark.sql("SELECT count(*) FROM rebound_view")) == [(2,)]


@pytest.mark.parametrize("single_file", [False, True])
def test_export_is_globally_sorted_in_file_name_order(
    spark, tmp_path, as_if_huge, single_file
):
    df = spark.range(200).selectExpr("id * 37 % 200 AS n")
    with patch.object(
        spark.conf, "set", side_effect=AssertionError("a setting was changed")
    ):
        files = sorted(
            Path(export_json(df, str(tmp_path), ["n"], single_file)).glob("*.json")
        )
    assert (len(files) == 1) == single_file
    exported_values = [
        json.loads(line)["n"]
        for file in files
        for line in file.read_text().splitlines()
    ]
    assert exported_values == list(range(200))
    reloaded_df = read_export_in_order(spark, str(tmp_path), df.schema)
    assert_same_rows(reloaded_df, [(n, n + 1) for n in range(200)])


def test_export_preserves_edge_cases_and_writes_non_finite_as_null(spark, tmp_path):
    edge_case_row = (
        NOON + timedelta(microseconds=7),
        0.1 + 0.2,
        -1e-300,
        'line\nbreak "é"',
    )
    df = make_df(
        spark, PICKUP, [edge_case_row, (None, math.nan, math.inf, ""), (None,) * 4]
    )
    export_json(df, str(tmp_path), ["dt"])
    expected = [edge_case_row, (None, None, None, ""), (None,) * 4]
    assert_same_rows(read_export(spark, str(tmp_path), PICKUP), expected)


def test_failed_write_is_not_published(spark, tmp_path):
    output = VersionedFolder(spark, str(tmp_path))
    with output.replacing() as committed_path:
        folders.ensure_dir(spark, committed_path)
    with pytest.raises(RuntimeError), output.replacing() as failed_path:
        folders.ensure_dir(spark, failed_path)
        raise RuntimeError
    assert (output.resolve(), output.unused_folders()) == (
        committed_path,
        [failed_path],
    )


def test_latest_version_is_found_across_manifest_folders(spark, tmp_path):
    output = VersionedFolder(spark, str(tmp_path))
    last_version_in_folder = output.publish(Version(MANIFESTS_PER_FOLDER - 2), [])
    # Simulate the empty folder left by a writer that crashes just before writing the next manifest.
    (tmp_path / "_versions" / "0000001").mkdir()
    assert output.current() == last_version_in_folder
    assert output.publish(last_version_in_folder, []) == output.current()


def test_concurrent_writer_that_commits_second_fails(spark, tmp_path):
    output = VersionedFolder(spark, str(tmp_path))
    with pytest.raises(
        FileExistsError
    ), output.replacing(), output.replacing() as committed_path:
        pass
    assert output.resolve() == committed_path


def test_intermediate_results_use_configured_checkpoint_dir(spark):
    checkpoint_dir = spark.conf.get(folders.CHECKPOINT_DIR_CONFIG_KEY)
    checkpoints_before = set(Path(checkpoint_dir).glob("*/*/rdd-*"))
    checkpointed_df = checkpoint(spark.range(3))
    assert set(Path(checkpoint_dir).glob("*/*/rdd-*")) - checkpoints_before
    assert all(checkpoint_dir in file for file in stage(checkpointed_df).inputFiles())


def test_cluster_does_not_fall_back_to_local_checkpoint_dir():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match=folders.CHECKPOINT_DIR_CONFIG_KEY):
        folders.get_shared_dir(SimpleNamespace(conf={}, sparkContext=context))
