"""Parquet datasets partitioned by a string column, such as the origin airport.

Partition values come from external input and are not always valid directory names. Rows with an
invalid value go to a shared overflow partition and keep the original value in an extra column, so
that they neither fail the job nor get altered. Null and empty values go to Spark's default
partition and are read back as null.
"""

from __future__ import annotations

from collections.abc import Sequence
from contextlib import AbstractContextManager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, lit, octet_length, regexp_count, when
from pyspark.sql.types import StructType

from skyhail import folders
from skyhail.schemas import STRING, build_schema
from skyhail.session import session_settings, get_shuffle_parallelism
from skyhail.sources.catalog import (
    register_external_table,
    register_view,
    quoted,
    unregister_table,
    quote_table_name,
)
from skyhail.sources.versions import VersionedFolder

OVERFLOW_PARTITION = "__OTHER__"
# Streaming output is partitioned by this column, with one directory per micro-batch.
BATCH_COLUMN = "batch"

MAX_NAME_BYTES = 255
# In directory names, Spark escapes these characters as %XX and writes null as NULL_PARTITION.
ESCAPED_CHAR_PATTERN = r"""[\x01-\x1F"#%'*/:=?\\\x7F{\[\]^]"""
NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"

# Opening a file has a fixed cost regardless of its size, so keep small writes parallel too.
WRITE_SETTINGS = {"spark.sql.adaptive.coalescePartitions.minPartitionSize": "1k"}
LISTING_TASKS_SETTING = "spark.sql.sources.parallelPartitionDiscovery.parallelism"


def write_partition_dirs(df: DataFrame, output_dir: str, column: str) -> None:
    """Write ``df`` to the new directory ``output_dir``, partitioned by ``column``.

    The rebalance hint sends each small partition to one task and splits skewed ones across tasks,
    which avoids both many small files and a single oversized file.
    """
    spark = df.sparkSession
    partition_value = col(column)
    is_overflow = _is_invalid_partition_value(
        column, folders.supports_unicode_names(spark, output_dir)
    )
    partition_exprs = {
        column: when(is_overflow, OVERFLOW_PARTITION).otherwise(partition_value),
        _overflow_column(column): when(is_overflow, partition_value),
    }
    with session_settings(spark, WRITE_SETTINGS):
        df.withColumns(partition_exprs).hint("rebalance", column).write.partitionBy(
            column
        ).parquet(output_dir)


def write_partitioned(
    df: DataFrame, path: str, column: str, table_name: str | None = None
) -> None:
    """Overwrite the output at ``path`` with ``df``, optionally registering it in the catalog.

    ``table_name`` always exposes the columns of ``df`` with the original partition values. If any
    value overflows, it is a view that restores them from the backing table ``<table_name>_stored``.
    """
    spark = df.sparkSession
    with VersionedFolder(spark, path).replacing() as output_dir:
        write_partition_dirs(df, output_dir, column)
    if not table_name:
        return
    unregister_partitioned_table(spark, table_name)
    if not folders.exists(
        spark, folders.join_path(output_dir, f"{column}={OVERFLOW_PARTITION}")
    ):
        register_external_table(spark, table_name, output_dir, df.schema, column)
        return
    backing_table = _backing_table_name(table_name)
    partition_col = quoted(column)
    register_external_table(
        spark, backing_table, output_dir, _storage_schema(df.schema, column), column
    )
    data_cols = "".join(f"{quoted(name)}, " for name in df.columns if name != column)
    # Use UNION ALL rather than a single expression so that partition pruning still applies.
    view_sql = f"""
        SELECT {data_cols}{partition_col} FROM {quote_table_name(backing_table)} WHERE NOT {partition_col} <=> '{OVERFLOW_PARTITION}'
        UNION ALL
        SELECT {data_cols}{quoted(_overflow_column(column))} FROM {quote_table_name(backing_table)}
        WHERE {partition_col} = '{OVERFLOW_PARTITION}'"""
    register_view(spark, table_name, view_sql)


def unregister_partitioned_table(spark: SparkSession, table_name: str) -> None:
    """Drop the catalog entries created by ``write_partitioned``, keeping the data files."""
    unregister_table(spark, table_name)
    unregister_table(spark, _backing_table_name(table_name))


def read_partitioned(
    spark: SparkSession,
    path: str,
    schema: StructType,
    column: str,
    values: Sequence[str] | None = None,
) -> DataFrame:
    """Read partitioned batch or streaming output, pruning partitions to ``values`` if given.

    The explicit schema prevents values such as '007' from being inferred as numbers.
    """
    root = VersionedFolder(spark, path).resolve()
    reader = spark.read.schema(_storage_schema(schema, column))
    original_value = coalesce(_overflow_column(column), column)
    if values is None:
        with _limit_listing_parallelism(spark):
            df = reader.parquet(root)
    else:
        paths = _prune_partition_paths(spark, root, column, values)
        df = reader.option("basePath", root).parquet(*paths)
        df = df.where(
            col(column).isin(*values, OVERFLOW_PARTITION)
            & original_value.isin([*values])
        )
    return df.withColumn(column, original_value).select(*schema.names)


def read_parquet(
    spark: SparkSession, path: str, string_columns: Sequence[str] = ()
) -> DataFrame:
    """Read partitioned or unpartitioned Parquet, inferring the schema from its files.

    Partition values are read as strings if this module wrote them or their column is in
    ``string_columns``; otherwise Spark infers their type.
    """
    root = VersionedFolder(spark, path).resolve()
    with _limit_listing_parallelism(spark):
        df = spark.read.parquet(root)
    # Spark puts the innermost partition column last.
    column = df.columns[-1]
    has_overflow_column = _overflow_column(column) in df.columns
    is_string_partition = column in string_columns and folders.has_glob_match(
        spark, folders.join_path(root, "*=*")
    )
    if not (has_overflow_column or is_string_partition):
        return df
    data_schema = df.drop(column, _overflow_column(column)).schema
    return read_partitioned(
        spark, root, build_schema(data_schema, **{column: STRING}), column
    )


def _is_invalid_partition_value(column: str, supports_unicode: bool) -> Column:
    value = col(column)
    escaped_bytes = octet_length(value) + 2 * regexp_count(
        value, lit(ESCAPED_CHAR_PATTERN)
    )
    return (
        (escaped_bytes > MAX_NAME_BYTES - len(f"{column}=".encode()))
        | value.rlike(r"\x00" if supports_unicode else r"[^\x01-\x7F]")
        | value.isin(OVERFLOW_PARTITION, NULL_PARTITION)
    )


def _overflow_column(column: str) -> str:
    return f"{column}_overflow"


def _backing_table_name(table_name: str) -> str:
    return f"{table_name}_stored"


def _storage_schema(schema: StructType, column: str) -> StructType:
    return build_schema(schema, **{_overflow_column(column): STRING})


def _limit_listing_parallelism(spark: SparkSession) -> AbstractContextManager[None]:
    """Cap file listing tasks. Spark's default of one per directory costs more than the listing."""
    return session_settings(
        spark, {LISTING_TASKS_SETTING: str(get_shuffle_parallelism(spark))}
    )


def _prune_partition_paths(
    spark: SparkSession, root: str, column: str, values: Sequence[str]
) -> list[str]:
    """Return the partition directories for ``values``, so that other partitions are not listed.

    Falls back to the root for streaming output and for values that may be escaped or overflow.
    """
    dir_names = sorted({f"{column}={value}" for value in values})
    all_alphanumeric = all(value.isascii() and value.isalnum() for value in values)
    within_length_limit = all(len(name) <= MAX_NAME_BYTES for name in dir_names)
    if folders.is_stream_output(spark, root) or not (
        all_alphanumeric and within_length_limit
    ):
        return [root]
    paths = [folders.join_path(root, name) for name in dir_names]
    return [path for path in paths if folders.exists(spark, path)] or [root]
