"""Helpers for Hadoop-compatible file systems and the cluster's shared scratch directory."""

from __future__ import annotations

import re
import tempfile
import uuid

from pyspark.sql import SparkSession

CHECKPOINT_DIR_CONFIG_KEY = "spark.checkpoint.dir"


def _get_fs_and_path(spark: SparkSession, path: str):
    """Return the Hadoop ``FileSystem`` and ``Path`` objects for ``path``."""
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def join_path(path: str, *parts: str) -> str:
    """Append path components to ``path``."""
    return "/".join([path.rstrip("/"), *parts])


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists at ``path``."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.exists(hadoop_path)


def is_file(spark: SparkSession, path: str) -> bool:
    """Return whether ``path`` is a file."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.isFile(hadoop_path)


def is_stream_output(spark: SparkSession, path: str) -> bool:
    """Whether a stream writes the folder, so that readers see only the files in its log."""
    return exists(spark, join_path(path, "_spark_metadata"))


def has_glob_match(spark: SparkSession, pattern: str) -> bool:
    """Return whether any file or directory matches a glob pattern."""
    fs, hadoop_path = _get_fs_and_path(spark, pattern)
    return bool(fs.globStatus(hadoop_path))


def list_matching_names(spark: SparkSession, pattern: str) -> list[str]:
    """List the names of the files and directories that match a glob pattern, in sorted order."""
    fs, hadoop_path = _get_fs_and_path(spark, pattern)
    return [status.getPath().getName() for status in fs.globStatus(hadoop_path) or []]


def get_last_matching_name(spark: SparkSession, pattern: str) -> str | None:
    """Return the name of the last sorted glob match, without fetching the others from the JVM."""
    fs, hadoop_path = _get_fs_and_path(spark, pattern)
    matches = fs.globStatus(hadoop_path)
    return matches[len(matches) - 1].getPath().getName() if matches else None


def to_glob_pattern(spark: SparkSession, path: str) -> str:
    """Convert a file path to a glob that file stream sources accept; leave other paths as is."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    if not fs.isFile(hadoop_path):
        return path
    escaped_name = re.sub(r"([\\*?\[\]{},])", r"\\\1", hadoop_path.getName())
    return join_path(
        fs.makeQualified(hadoop_path).getParent().toString(), "{" + escaped_name + "}"
    )


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return ``path`` as an absolute path that includes its file system scheme."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.makeQualified(hadoop_path).toString()


def get_size_bytes(spark: SparkSession, path: str) -> int:
    """Return the size of a file, or the recursive size of a directory, in bytes."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.getContentSummary(hadoop_path).getLength()


def ensure_dir(spark: SparkSession, path: str) -> None:
    """Create a directory and its parents if they do not exist."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    fs.mkdirs(hadoop_path)


def supports_unicode_names(spark: SparkSession, path: str) -> bool:
    """Return whether ``path`` supports non-ASCII file names (locale-dependent on local disks)."""
    fs, _ = _get_fs_and_path(spark, path)
    is_local = fs.getUri().getScheme() == "file"
    return not is_local or spark._jvm.System.getProperty("sun.jnu.encoding") == "UTF-8"


def commit_temp_path(spark: SparkSession, temp_path: str, path: str) -> None:
    """Rename a temporary file or directory to its final path, which must not exist."""
    (fs, source), (_, target) = _get_fs_and_path(spark, temp_path), _get_fs_and_path(
        spark, path
    )
    if fs.exists(target) or not fs.rename(source, target):
        raise FileExistsError(path)


def read_text_file(spark: SparkSession, path: str) -> str:
    """Read the contents of a small text file."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    stream = fs.open(hadoop_path)
    try:
        return bytes(stream.readAllBytes()).decode()
    finally:
        stream.close()


def write_text_file_atomic(spark: SparkSession, path: str, text: str) -> None:
    """Atomically create a small text file. The file must not already exist."""
    temp_path = f"{path}.{uuid.uuid4().hex}.draft"
    fs, hadoop_path = _get_fs_and_path(spark, temp_path)
    stream = fs.create(hadoop_path, False)
    try:
        stream.write(text.encode())
    finally:
        stream.close()
    commit_temp_path(spark, temp_path, path)


def get_shared_dir(spark: SparkSession) -> str:
    """The scratch space that every executor can reach, as named by ``spark.checkpoint.dir``.

    Only a session on a single machine may go without the setting and use a temporary folder.
    """
    sc = spark.sparkContext
    configured_dir = (
        spark.conf.get(CHECKPOINT_DIR_CONFIG_KEY, None) or sc.getCheckpointDir()
    )
    if configured_dir:
        return configured_dir
    if not re.fullmatch(r"local(-cluster)?(\[.*\])?", sc.master):
        raise RuntimeError(
            f"set {CHECKPOINT_DIR_CONFIG_KEY} to a folder that all executors share"
        )
    return tempfile.gettempdir()


def create_scratch_dir(spark: SparkSession, label: str) -> str:
    """Create a uniquely named subdirectory of the shared directory that is deleted on exit."""
    path = join_path(get_shared_dir(spark), f"skyhail-{label}-{uuid.uuid4().hex}")
    fs, hadoop_path = _get_fs_and_path(spark, path)
    fs.mkdirs(hadoop_path)
    fs.deleteOnExit(hadoop_path)
    return path
