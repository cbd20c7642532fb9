"""Versioned outputs, replaced by publishing a new version instead of overwriting in place.

Overwriting a directory in place destroys the old output before the new one exists, and breaks any
job that is reading it. Instead, data is written to a new subdirectory, and a small numbered
manifest then lists the subdirectories that make up the output::

    output/_versions/0000000/002.json
    output/data-<id>/part-*.parquet

A failed write publishes nothing, and a reader stays on the version it opened. Nothing is ever
deleted; ``unused_folders`` lists candidates for a retention policy. Assumes a single writer.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Iterator, Mapping, Sequence
from contextlib import contextmanager
from dataclasses import dataclass, field

from pyspark.sql import SparkSession

from skyhail import folders

# A stream publishes a version per batch. Sharding manifests keeps the latest one fast to find.
MANIFESTS_PER_FOLDER = 1000


@dataclass(frozen=True)
class Version:
    """A snapshot of an output. Version 0 means the output has never been published."""

    number: int = 0
    paths: tuple[str, ...] = ()
    details: Mapping[str, object] = field(default_factory=dict)


class VersionedFolder:
    """Reads and publishes versions of the output at ``path``."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path
        self._manifests = folders.join_path(path, "_versions")

    def current(self) -> Version:
        """Return the latest published version."""
        manifest_path = self._newest_manifest()
        if manifest_path is None:
            return Version()
        manifest = json.loads(folders.read_text_file(self.spark, manifest_path))
        paths = tuple(
            folders.join_path(self.path, dir_name) for dir_name in manifest["folders"]
        )
        return Version(manifest["number"], paths, manifest["details"])

    def resolve(self) -> str:
        """Return the current data path of a single-directory output, falling back to ``path``."""
        [path] = self.current().paths or [self.path]
        return path

    def new_path(self) -> str:
        """Return a unique path for a new data subdirectory."""
        return folders.join_path(self.path, f"data-{uuid.uuid4().hex}")

    def publish(
        self, after: Version, paths: Sequence[str], **details: object
    ) -> Version:
        """Publish the version following ``after``. Fails if another writer already published it."""
        number = after.number + 1
        dir_names = [path.rsplit("/", 1)[-1] for path in paths]
        manifest = json.dumps(
            {"number": number, "folders": dir_names, "details": details}
        )
        shard, index = divmod(number, MANIFESTS_PER_FOLDER)
        manifest_path = folders.join_path(
            self._manifests, f"{shard:07}", f"{index:03}.json"
        )
        folders.write_text_file_atomic(self.spark, manifest_path, manifest)
        return Version(number, tuple(paths), details)

    @contextmanager
    def replacing(self, **details: object) -> Iterator[str]:
        """Yield a path to write to, and publish it as the entire output if the block succeeds."""
        base_version = self.current()
        path = self.new_path()
        yield path
        self.publish(base_version, [path], **details)

    def unused_folders(self) -> list[str]:
        """List subdirectories of superseded versions and of failed or in-progress writes."""
        active_paths = set(self.current().paths)
        names = folders.list_matching_names(
            self.spark, folders.join_path(self.path, "data-*")
        )
        return [
            path
            for name in names
            if (path := folders.join_path(self.path, name)) not in active_paths
        ]

    def holds_other_data(self) -> bool:
        """Return whether ``path`` is a file, or a directory with non-hidden, unversioned data."""
        names = folders.list_matching_names(
            self.spark, folders.join_path(self.path, "[!_.]*")
        )
        has_unversioned_data = any(not name.startswith("data-") for name in names)
        return has_unversioned_data or folders.is_file(self.spark, self.path)

    def _newest_manifest(self) -> str | None:
        shards = folders.list_matching_names(
            self.spark, folders.join_path(self._manifests, "[0-9]*")
        )
        for shard in reversed(shards):
            shard_dir = folders.join_path(self._manifests, shard)
            if name := folders.get_last_matching_name(
                self.spark, folders.join_path(shard_dir, "*.json")
            ):
                return folders.join_path(shard_dir, name)
        return None
