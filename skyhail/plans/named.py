"""Registry for looking up and running this package's queries by name."""

from __future__ import annotations

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from skyhail.jobs.results import Reports
from skyhail.plans import (
    classifier,
    delays,
    ingest,
    itineraries,
    network,
    pickups,
    streams,
)

Query = Callable[[SparkSession, str], DataFrame]


def get_query_registry() -> dict[str, Query]:
    """Return all queries, keyed by function name."""
    return {
        name: query
        for module in (
            delays,
            ingest,
            network,
            itineraries,
            pickups,
            classifier,
            streams,
        )
        for name, query in vars(module).items()
        if inspect.isfunction(query) and inspect.getmodule(query) is module
        if not name.startswith("_")
    }


def run_query(spark: SparkSession, name: str, data_dir: str) -> Reports:
    """Run a named query on a directory of Parquet tables; raise ValueError for an unknown name."""
    queries = get_query_registry()
    if name not in queries:
        raise ValueError(
            f"no query is called {name}; there are {', '.join(sorted(queries))}"
        )
    return Reports(**{name: lambda: queries[name](spark, data_dir)})
