"""Merge-on-read Parquet tables with one row per key, written by upserts.

An upsert does not rewrite the table. It deduplicates its input by key and publishes it as a new
directory sorted by key, so write cost scales with the input and key lookups skip most files.
Directories are merged at read time, and the newest ones are compacted once too many accumulate.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, field
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import broadcast, col, lit, struct
from pyspark.sql.types import StructType

from skyhail import folders
from skyhail.operators.joins import get_broadcast_limit, fits_broadcast
from skyhail.operators.lineage import checkpoint
from skyhail.operators.ordering import get_latest_per_key
from skyhail.schemas import SchemaMismatchError, validate_columns
from skyhail.sources.versions import Version, VersionedFolder

# Up to this many directories are merged on read; above it, an upsert triggers compaction.
MAX_FOLDERS = 8


@dataclass(frozen=True)
class TableLayout:
    """The schema, primary key and version columns of a keyed table.

    For each key, the row with the highest ``version`` column values is retained, regardless of
    write order. Ties are resolved in favour of the latest write. Version columns are stored but
    hidden from readers.
    """

    schema: StructType
    key: tuple[str, ...]
    version: StructType = field(default_factory=StructType)

    @property
    def stored_schema(self) -> StructType:
        return StructType([*self.schema, *self.version])

    def to_json(self) -> dict:
        return {
            "schema": self.schema.jsonValue(),
            "key": list(self.key),
            "version": self.version.jsonValue(),
        }

    @classmethod
    def from_json(cls, data: dict) -> TableLayout:
        schema, version = (
            StructType.fromJson(data[name]) for name in ("schema", "version")
        )
        return cls(schema, tuple(data["key"]), version)


class KeyedTable:
    """A keyed table stored at ``path``, created on first write.

    Raises ``SchemaMismatchError`` if the path contains anything other than a table with this layout.
    """

    def __init__(self, spark: SparkSession, path: str, layout: TableLayout):
        self.spark = spark
        self.path = path
        self.layout = layout
        self.versions = VersionedFolder(spark, path)
        self._check_stored_layout()

    @staticmethod
    def exists(spark: SparkSession, path: str) -> bool:
        """Return whether a keyed table has been published at ``path``."""
        return "layout" in VersionedFolder(spark, path).current().details

    @classmethod
    def open(cls, spark: SparkSession, path: str) -> KeyedTable:
        """Open an existing table using its stored layout."""
        metadata = VersionedFolder(spark, path).current().details
        if "layout" not in metadata:
            raise FileNotFoundError(f"no keyed table at {path}")
        return cls(spark, path, TableLayout.from_json(metadata["layout"]))

    def create(self, df: DataFrame) -> None:
        """Create the table from ``df``. Keys are assumed to be unique, which avoids a shuffle."""
        if self.versions.current().number:
            raise FileExistsError(f"there is a table at {self.path} already")
        validate_columns(df.schema, self.layout.stored_schema, "the initial data")
        self._publish(Version(), 0, df)

    def create_if_missing(self) -> None:
        """Publish an empty table if none exists, so readers can open it before the first upsert."""
        if not self.versions.current().number:
            self.versions.publish(Version(), [], layout=self.layout.to_json(), bytes=[])

    def upsert(self, df: DataFrame, arrival: Sequence[str] = ()) -> None:
        """Insert rows with new keys and replace the entire row for existing keys.

        ``arrival`` names extra columns that order the rows within this batch and are not stored.
        Repeating the last upsert is idempotent, so an interrupted job can safely be rerun.
        """
        layout = self.layout
        validate_columns(
            df.drop(*arrival).schema, layout.stored_schema, "the upserted data"
        )
        latest_df = get_latest_per_key(
            df, layout.key, [*layout.version.names, *arrival] or layout.key
        )
        current = self.versions.current()
        sorted_df = latest_df.drop(*arrival).orderBy(*layout.key)
        current = self._publish(current, len(current.paths), sorted_df)
        if len(current.paths) > MAX_FOLDERS:
            self._compact(current, _find_compaction_start(current.details["bytes"]))

    def compact(self) -> None:
        """Compact the table into one directory sorted by key, so that reads need no merge."""
        self._compact(self.versions.current(), 0)

    def read(
        self,
        columns: Sequence[str] | None = None,
        as_of: Version | None = None,
        keys: Column | str | None = None,
    ) -> DataFrame:
        """Read a snapshot of the current or ``as_of`` version, unaffected by later writes.

        Pass ``columns`` to avoid scanning and shuffling unneeded columns. ``keys`` is a predicate on
        the key columns only, pushed down to skip files in each directory before the merge.
        """
        columns = list(columns or self.layout.schema.names)
        required_columns = list(
            dict.fromkeys([*self.layout.key, *columns, *self.layout.version.names])
        )
        return self._merge(
            as_of or self.versions.current(), 0, required_columns, keys
        ).select(*columns)

    def find(
        self,
        condition: Column | str | None = None,
        limit: int = 10,
        keys: Column | str | None = None,
    ) -> DataFrame:
        """Return the first ``limit`` rows, in key order, that match ``condition`` and ``keys``."""
        matching_df = self.read(keys=keys).where(
            "true" if condition is None else condition
        )
        return matching_df.orderBy(*self.layout.key).limit(limit)

    def _check_stored_layout(self) -> None:
        current = self.versions.current()
        if "layout" in current.details:
            stored_layout = TableLayout.from_json(current.details["layout"])
            description = f"the table at {self.path}"
            validate_columns(
                stored_layout.stored_schema, self.layout.stored_schema, description
            )
            if stored_layout.key != self.layout.key:
                raise SchemaMismatchError(
                    f"{description} is keyed by {stored_layout.key}, not {self.layout.key}"
                )
        elif current.number or self.versions.holds_other_data():
            raise SchemaMismatchError(
                f"{self.path} holds something other than a keyed table"
            )

    def _publish(self, current: Version, num_retained: int, df: DataFrame) -> Version:
        """Publish the first ``num_retained`` directories of ``current`` plus a new one with ``df``."""
        path = self.versions.new_path()
        df.write.parquet(path)
        sizes = [
            *current.details.get("bytes", [])[:num_retained],
            folders.get_size_bytes(self.spark, path),
        ]
        paths = [*current.paths[:num_retained], path]
        return self.versions.publish(
            current, paths, layout=self.layout.to_json(), bytes=sizes
        )

    def _compact(self, current: Version, start: int) -> None:
        if len(current.paths) - start > 1:
            merged_df = self._merge(current, start, self.layout.stored_schema.names)
            self._publish(current, start, merged_df.orderBy(*self.layout.key))

    def _merge(
        self,
        version: Version,
        start: int,
        columns: list[str],
        keys: Column | str | None = None,
    ) -> DataFrame:
        """Merge the directories of ``version`` from index ``start`` onward into one row per key.

        Only conflicting keys are deduplicated, and if they fit in a broadcast no other rows are
        shuffled. For small change sets, every changed key is treated as a conflict; otherwise a
        key-only scan finds the duplicates.
        """
        reader = self.spark.read.schema(self.layout.stored_schema)
        key_cols = list(self.layout.key)
        paths = version.paths[start:]
        key_filter = "true" if keys is None else keys
        if len(paths) <= 1:
            return reader.parquet(*paths).where(key_filter).select(*columns)

        def deduplicate(df: DataFrame) -> DataFrame:
            return get_latest_per_key(
                df, key_cols, [*self.layout.version.names, "_write"]
            )

        def select_keys(df: DataFrame) -> DataFrame:
            return df.select(struct(*key_cols).alias("_key"))

        base_df, *delta_dfs = (
            reader.parquet(path)
            .where(key_filter)
            .select(*columns, lit(write_index).alias("_write"))
            for write_index, path in enumerate(paths)
        )
        changes_df = reduce(DataFrame.union, delta_dfs)
        join_condition = struct(*key_cols) == col("_key")
        combined_df = base_df.union(changes_df)
        changed_bytes = sum(version.details["bytes"][start + 1 :])
        if changed_bytes < get_broadcast_limit(self.spark) and fits_broadcast(
            changes_df.select(*key_cols)
        ):
            conflict_keys = broadcast(select_keys(changes_df))
            non_conflicting_df = base_df.join(
                conflict_keys, join_condition, "left_anti"
            )
            if self.layout.version:
                resolved_df = deduplicate(
                    base_df.join(conflict_keys, join_condition, "left_semi").union(
                        changes_df
                    )
                )
            else:
                resolved_df = (
                    deduplicate(changes_df) if len(delta_dfs) > 1 else changes_df
                )
        else:
            duplicates = checkpoint(
                combined_df.groupBy(*key_cols).count().where("count > 1")
            )
            conflict_keys = select_keys(
                broadcast(duplicates) if fits_broadcast(duplicates) else duplicates
            )
            non_conflicting_df = combined_df.join(
                conflict_keys, join_condition, "left_anti"
            )
            resolved_df = deduplicate(
                combined_df.join(conflict_keys, join_condition, "left_semi")
            )
        return non_conflicting_df.union(resolved_df).drop("_write")


def _find_compaction_start(sizes: Sequence[int]) -> int:
    """Return the index of the oldest directory that is no larger than all newer ones combined.

    Compacting from that index leaves geometrically decreasing directory sizes, so both the number
    of directories and the write amplification grow only logarithmically.
    """
    candidates = (
        index for index, size in enumerate(sizes) if size <= sum(sizes[index + 1 :])
    )
    return next(candidates, len(sizes))
