"""The result type returned by batch jobs."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Mapping
from functools import cache

from pyspark.sql import DataFrame

from skyhail import folders
from skyhail.sources.versions import VersionedFolder


class Reports(Mapping[str, DataFrame]):
    """A mapping of report names to lazily built DataFrames, with the primary report first."""

    def __init__(self, **builders: Callable[[], DataFrame]):
        self._builders = {name: cache(builder) for name, builder in builders.items()}

    def __getitem__(self, name: str) -> DataFrame:
        return self._builders[name]()

    def __contains__(self, name: object) -> bool:
        return name in self._builders

    def __iter__(self) -> Iterator[str]:
        return iter(self._builders)

    def __len__(self) -> int:
        return len(self._builders)

    def show(self, num_rows: int = 20) -> None:
        """Print the first ``num_rows`` rows of every report."""
        for name, report_df in self.items():
            print(f"== {name}")
            report_df.show(num_rows, truncate=60)

    def save(self, path: str) -> None:
        """Write every report in full, replacing the Parquet output at ``<path>/<name>``."""
        for name, report_df in self.items():
            output = VersionedFolder(
                report_df.sparkSession, folders.join_path(path, name)
            )
            with output.replacing() as version_path:
                report_df.write.parquet(version_path)
