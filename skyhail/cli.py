"""Command-line interface with one subcommand per job, generated from the job's signature."""

from __future__ import annotations

import argparse
import inspect
from collections.abc import Callable, Sequence
from dataclasses import fields
from types import NoneType, UnionType
from typing import get_args, get_origin

from skyhail.jobs import (
    classifier,
    delays,
    flight_streams,
    flight_table,
    messaging,
    network,
    pickup_streams,
    pickups,
    tables,
)
from skyhail.jobs.results import Reports
from skyhail.plans.named import run_query
from skyhail.session import build_session
from skyhail.streaming.running import TriggerConfig, StreamingJob

Commands = dict[str, Callable[..., Reports | StreamingJob]]

COMMANDS: Commands = {
    "report-delays": delays.report_delays,
    "report-forecasts": delays.report_forecasts,
    "tune-classifier": classifier.tune_classifier,
    "train-classifier": classifier.train_classifier,
    "compare-thresholds": classifier.compare_thresholds,
    "try-arrival-classifier": classifier.try_arrival_classifier,
    "score-flight-table": classifier.score_table,
    "check-delivery": flight_table.check_delivery,
    "create-flight-table": flight_table.create_table,
    "load-delivery": flight_table.load_delivery,
    "publish-flight-table": flight_table.publish_table,
    "load-and-publish": flight_table.load_and_publish,
    "inspect-airports": network.inspect_airports,
    "report-network": network.report_network,
    "measure-network": network.measure_network,
    "search-network": network.search_network,
    "find-itineraries": network.find_itineraries,
    "count-flyable-itineraries": network.count_flyable_itineraries,
    "find-connections": network.find_connections,
    "find-pattern": network.find_pattern,
    "load-and-compare-ranks": network.load_and_compare_ranks,
    "cluster-pickup-files": pickups.cluster_pickup_files,
    "fit-locations": pickups.fit_locations,
    "export-clustered-pickups": pickups.export_clustered,
    "report-pickups": pickups.report_pickups,
    "publish-flights": messaging.publish_flights,
    "publish-pickups": messaging.publish_pickups,
    "inspect-topic": messaging.inspect_topic,
    "archive-topic": messaging.archive_topic,
    "stream-decode-flights": flight_streams.decode_flights,
    "stream-score-into-table": flight_streams.score_into_table,
    "stream-score-into-folders": flight_streams.score_into_folders,
    "stream-screen-pickups": pickup_streams.screen_pickups,
    "stream-cluster-into-table": pickup_streams.cluster_into_table,
    "stream-cluster-into-named-table": pickup_streams.cluster_into_named_table,
    "stream-count-hourly": pickup_streams.count_hourly,
    "stream-republish-by-base": pickup_streams.republish_by_base,
    "count-live-pickups": pickup_streams.count_live_pickups,
    "audit-pickup-table": pickup_streams.audit_pickup_table,
    "query-tables": tables.query_tables,
    "find-rows": tables.find_rows,
    "compact-table": tables.compact_table,
    "run-query": run_query,
}


def build_parser(
    jobs: Commands = COMMANDS, program: str = "skyhail"
) -> argparse.ArgumentParser:
    """Build an argument parser with one subcommand per job."""
    parser = argparse.ArgumentParser(prog=program, description="Run one job on Spark.")
    parser.add_argument("--master", help="Spark master; leave out under spark-submit")
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="command")
    for name, job in jobs.items():
        description = inspect.getdoc(job).replace("``", "")
        summary = description.splitlines()[0].replace("%", "%%")
        subparser = subparsers.add_parser(name, help=summary, description=description)
        signature = inspect.signature(job, eval_str=True)
        for parameter in signature.parameters.values():
            if parameter.name not in ("spark", "pace"):
                _add_parameter(subparser, parameter)
        if "pace" in signature.parameters:
            _add_rate_limit_options(subparser)
        else:
            _add_report_options(subparser)
    return parser


def main(
    argv: Sequence[str] | None = None,
    jobs: Commands = COMMANDS,
    program: str = "skyhail",
) -> None:
    """Run one job: print or save a batch job's reports, or wait for a streaming job to finish."""
    args = vars(build_parser(jobs, program).parse_args(argv))
    name = args.pop("command")
    spark = build_session(f"{program} {name}", args.pop("master"))
    if "interval" in args:
        trigger = TriggerConfig(
            **{field.name: args.pop(field.name) for field in fields(TriggerConfig)}
        )
        jobs[name](spark, **args, pace=trigger).wait()
        return

    reports_path = args.pop("reports")
    num_rows = args.pop("rows")
    reports = jobs[name](spark, **args)
    if reports_path:
        reports.save(reports_path)
    else:
        reports.show(num_rows)


class _KeyValueAction(argparse.Action):
    """Collect repeated NAME=VALUE options into a dictionary."""

    def __call__(self, parser, namespace, text, option_string=None) -> None:
        name, separator, value = text.partition("=")
        if not separator:
            parser.error(f"{option_string} takes NAME=VALUE, not {text!r}")
        existing = getattr(namespace, self.dest) or {}
        setattr(namespace, self.dest, {**existing, name.strip(): value})


def _add_parameter(
    subparser: argparse.ArgumentParser, parameter: inspect.Parameter
) -> None:
    """Add a job parameter as a positional argument if it is required, otherwise as an option."""
    if parameter.default is parameter.empty:
        subparser.add_argument(parameter.name)
        return
    param_type = parameter.annotation
    if isinstance(param_type, UnionType):
        [param_type] = [
            member for member in get_args(param_type) if member is not NoneType
        ]
    option_kwargs = {
        bool: {"action": "store_true"},
        list: {"action": "append", "help": "may be repeated"},
        dict: {
            "action": _KeyValueAction,
            "metavar": "NAME=VALUE",
            "help": "may be repeated",
        },
    }.get(
        get_origin(param_type) or param_type,
        {"type": param_type, "help": "default: %(default)s"},
    )
    if get_origin(param_type) is list:
        [option_kwargs["type"]] = get_args(param_type)
    flag = "--" + parameter.name.replace("_", "-")
    subparser.add_argument(flag, default=parameter.default, **option_kwargs)


def _add_rate_limit_options(subparser: argparse.ArgumentParser) -> None:
    subparser.add_argument(
        "--interval",
        help="keep running with this time between batches, such as '10 seconds'",
    )
    subparser.add_argument(
        "--max-bytes", type=int, help="largest batch from a folder topic"
    )
    subparser.add_argument(
        "--max-messages", type=int, help="largest batch from a Kafka topic"
    )


def _add_report_options(subparser: argparse.ArgumentParser) -> None:
    subparser.add_argument(
        "--reports", metavar="FOLDER", help="save the reports in full as Parquet"
    )
    subparser.add_argument(
        "--rows", type=int, default=20, help="otherwise, rows to print of each"
    )
