"""End-to-end tests that run the CLI jobs in sequence on text input files."""

import json

import pytest

from skyhail.cli import COMMANDS, build_parser, main
from skyhail.sources.tables import open_table
from tests.building import make_flight_json, write_centers, write_text
from tests.comparing import assert_same_rows, collect_rows

DELAYED_FIELDS = {"depdelay": 50, "arrdelay": 45}
FIRST_FILE_LINES = [
    make_flight_json(_id="ab", origin="A", dest="B"),
    make_flight_json(
        _id="bc",
        origin="B",
        dest="C",
        carrier="ZB",
        crsdeptime=1200,
        dist=2000,
        **DELAYED_FIELDS,
    ),
    # Intentionally malformed JSON.
    '{"_id": "cut',
]
SECOND_FILE_LINES = [
    make_flight_json(_id="ab", origin="A", dest="B", crsdephour=6, **DELAYED_FIELDS),
    make_flight_json(_id="ba", origin="B", dest="A", crsdephour=20),
]


@pytest.fixture
def run(spark, tmp_path_factory):
    """Return a function that runs a batch command and loads its saved reports by name."""

    def run_command(*args) -> dict:
        reports_dir = tmp_path_factory.mktemp("reports")
        main([*map(str, args), "--reports", str(reports_dir)])
        return {
            path.name: open_table(spark, str(path)) for path in reports_dir.iterdir()
        }

    return run_command


@pytest.fixture(scope="module")
def files(tmp_path_factory):
    input_dir = tmp_path_factory.mktemp("files")
    write_text(input_dir / "flights" / "1.json", FIRST_FILE_LINES)
    write_text(input_dir / "flights" / "2.json", SECOND_FILE_LINES)
    airports = [{"id": code, "City": f"{code}ton"} for code in "ABCC"]
    write_text(input_dir / "airports.json", map(json.dumps, airports))
    pickups = [
        f"2031-03-01 1{n % 2}:00:00,{10 + n % 5},{20 + n / 50},D{n % 3}"
        for n in range(40)
    ]
    write_text(
        input_dir / "pickups.csv", ["dt,lat,lon,base", *pickups, "sometime,n/a,20,D9"]
    )
    return input_dir


@pytest.fixture(scope="module")
def flight_table(spark, files):
    main(["load-delivery", str(files / "flights"), str(files / "table")])
    return files / "table"


@pytest.mark.parametrize("command", COMMANDS)
def test_every_command_prints_help(command, capsys):
    with pytest.raises(SystemExit) as exc_info:
        main([command, "--help"])
    assert exc_info.value.code == 0 and command in capsys.readouterr().out


def test_repeated_options_keep_their_types():
    options = ["--threshold", "15", "--keep-share", "0.25", "--threshold", "60"]
    parsed = build_parser().parse_args(
        ["compare-thresholds", "flights", "models", *options]
    )
    assert (parsed.threshold, parsed.keep_share) == ([15, 60], [0.25])


def test_report_delays_prints_reports_and_registers_view(spark, files, capsys):
    main(["report-delays", str(files / "flights"), "--view", "reported", "--cached"])
    stdout = capsys.readouterr().out
    for report in (
        "by_carrier",
        "by_route",
        "longest_delays",
        "most_delayed_destinations",
    ):
        assert f"== {report}" in stdout
    assert collect_rows(spark.sql("SELECT count(*), sum(delayed) FROM reported")) == [
        (4, 2.0)
    ]


def test_incremental_load_is_idempotent_and_matches_full_load(
    spark, run, files, flight_table
):
    for name in ("1.json", "2.json", "2.json"):
        reports = run("load-delivery", files / "flights" / name, files / "stepwise")
    assert collect_rows(reports["row_counts"]) == [(3, 2, 0, 3)]
    full_load_df = open_table(spark, str(flight_table))
    assert_same_rows(open_table(spark, str(files / "stepwise")), full_load_df)
    assert run("compact-table", files / "stepwise")["unused_folders"].count() == 3
    result_df = run(
        "find-rows", files / "stepwise", "--where", "depdelay = 50", "--limit", 1
    )["rows"]
    assert collect_rows(result_df.select("id")) == [("ab",)]


def test_rejected_rows_persist_across_loads_without_duplicates(
    spark, run, files, tmp_path
):
    for name in ("1.json", "2.json", "1.json"):
        run("load-delivery", files / "flights" / name, tmp_path / "table")
        rejected_df = open_table(spark, str(tmp_path / "table" / "_rejected"))
        assert collect_rows(rejected_df.select("line_no", "line_text")) == [
            (3, FIRST_FILE_LINES[2])
        ]


def test_check_delivery_reports_dry_run_results(run, files, flight_table):
    reports = run("check-delivery", files / "flights", flight_table)
    assert_same_rows(
        reports["effects"].drop("file_name"), [(3, 1, 0, 2, 1), (2, 0, 0, 2, 2)]
    )
    assert collect_rows(reports["rejected"].select("line_no", "reason")) == [
        (3, "not_object")
    ]


def test_published_outputs_have_matching_control_totals(
    spark, run, flight_table, tmp_path
):
    options = ["--table-name", "published", "--single-file"]
    totals_df = run("publish-flight-table", flight_table, tmp_path, *options)[
        "control_totals"
    ]
    assert_same_rows(totals_df.select("src", "flight_count"), [("A", 1), ("B", 2)] * 3)
    assert collect_rows(spark.sql("SELECT id FROM published WHERE src = 'A'")) == [
        ("ab",)
    ]


def test_query_tables_runs_sql_on_keyed_table(run, flight_table):
    query = "SELECT src, max(dist) AS longest FROM legs GROUP BY src"
    result_df = run("query-tables", query, "--view", f"legs={flight_table}")["rows"]
    assert_same_rows(result_df, [("A", 700.0), ("B", 2000.0)])


def test_report_network_summarizes_traffic_and_delays(run, files):
    reports = run(
        "report-network", files / "flights", files / "airports.json", "--origin", "A"
    )
    expected_traffic = [("A", 1, 2, 25.0), ("B", 2, 2, 25.0), ("C", 1, 0, None)]
    assert_same_rows(reports["airports"].drop("pagerank"), expected_traffic)
    assert collect_rows(reports["lateness_by_destination"]) == [("A", "B", 50.0)]
    assert collect_rows(reports["worst_long_haul_delays"].select("id")) == [("bc",)]
    assert all(report.count() for report in reports.values())


def test_search_network_finds_one_stop_connections(run, files, flight_table):
    reports = run("search-network", flight_table, files / "airports.json", "A", "C")
    expected = [("A", "Aton", 2, 1), ("B", "Bton", 1, 0), ("C", "Cton", 0, 0)]
    assert_same_rows(reports["airports"].drop("pagerank"), expected)
    assert reports["direct_flights"].isEmpty()
    assert collect_rows(reports["lateness_by_destination"]) == [("A", "B", 50.0)]
    for name in ("one_stop_itineraries", "late_connections"):
        assert collect_rows(reports[name].select("first_id", "second_id")) == [
            ("ab", "bc")
        ]


def test_measure_network_reports_distances_and_open_triads(run, files, flight_table):
    landmarks = ["--landmark", "A", "--landmark", "C"]
    reports = run("measure-network", flight_table, files / "airports.json", *landmarks)
    distances = {
        airport: dict(hops) for airport, hops in collect_rows(reports["distances"])
    }
    assert distances == {"A": {"A": 0, "C": 2}, "B": {"A": 1, "C": 1}, "C": {"C": 0}}
    assert collect_rows(reports["pairs_without_return"]) == [
        ("A", "C", "Aton", "Cton", 1)
    ]


def test_true_minutes_rejects_short_layover_across_hour_boundary(
    run, files, flight_table
):
    args = ["find-connections", flight_table, files / "airports.json", "A", "C"]
    assert collect_rows(run(*args)["connections"]) == [("ab", "bc", "B", "2031-03-01")]
    assert run(*args, "--true-minutes")["connections"].isEmpty()


def test_run_query_resolves_query_by_name(run, odd_data_dir):
    assert (
        run("run-query", "longest_routes", odd_data_dir)["longest_routes"].count() == 4
    )
    with pytest.raises(ValueError, match="longest_routes"):
        run("run-query", "unknown", odd_data_dir)


def test_find_itineraries_with_and_without_excluded_carrier(run, files, flight_table):
    args = ["find-itineraries", flight_table, files / "airports.json", "A", "C"]
    reports = run(*args)
    assert collect_rows(reports["ways"]) == [("A>B>C", 2, 1)]
    assert_same_rows(reports["flights"].select("leg", "id"), [(1, "ab"), (2, "bc")])
    assert all(
        report.isEmpty() for report in run(*args, "--avoid-carrier", "ZB").values()
    )


def test_find_pattern_returns_motif_matches(run, files, flight_table):
    pattern_args = [
        "(a)-[out]->(b); !(b)-[]->(a)",
        "--where",
        "out=dist >= 100",
        "--same",
        "fldate",
    ]
    matches_df = run(
        "find-pattern", flight_table, files / "airports.json", *pattern_args
    )["matches"]
    assert collect_rows(matches_df.select("out.id", "b.City")) == [("bc", "Cton")]


def test_cluster_pickup_files_reports_on_training_split(run, files, tmp_path):
    reports = run("cluster-pickup-files", files / "pickups.csv", tmp_path)
    assert [reports[name].count() for name in ("pickups", "centers")] == [40, 10]
    assert_same_rows(reports["bases"], [("D0",), ("D1",), ("D2",), ("D9",)])
    train_count = reports["pickups"].where("split = 'train'").count()
    for name in ("by_cluster", "by_cluster_and_base", "by_hour", "by_hour_and_cluster"):
        assert collect_rows(reports[name].selectExpr("sum(pickup_count)")) == [
            (train_count,)
        ]


def test_pickup_streaming_pipeline_end_to_end(spark, run, files, tmp_path):
    topic_path = str(tmp_path / "topic")
    table_path = str(tmp_path / "table")
    model_path = write_centers(spark, tmp_path)
    for _ in range(2):
        run("publish-pickups", files / "pickups.csv", topic_path)
    main(
        [
            "stream-cluster-into-table",
            topic_path,
            model_path,
            table_path,
            "--max-bytes",
            "1",
        ]
    )
    assert run("inspect-topic", topic_path, "--first", 100)["earliest"].count() == 82
    reports = run("report-pickups", table_path)
    assert reports["counts"].where("report = 'all'").first().pickup_count == 80
    assert_same_rows(reports["first_cluster_hours"], [(10, 0, 22), (11, 0, 20)])
    assert_same_rows(reports["by_hour"], [(10, 40), (11, 40)])
