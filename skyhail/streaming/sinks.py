"""Streaming sinks with exactly-once semantics across restarts and failures.

Each output stores its consumer's checkpoint in ``<output>/_progress``. Two consumers therefore
never share a checkpoint by accident, and a new output starts from the earliest message.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, make_valid_utf8
from pyspark.sql.streaming import StreamingQuery

from skyhail import folders
from skyhail.schemas import REJECTED_MESSAGE
from skyhail.sources.catalog import register_view, quoted
from skyhail.sources.keyed import KeyedTable
from skyhail.sources.partitioned import BATCH_COLUMN, write_partition_dirs
from skyhail.sources.tables import create_local_df
from skyhail.streaming.running import TriggerConfig


def get_checkpoint_path(output_path: str) -> str:
    """Return the checkpoint location of the query that writes to ``output_path``."""
    return folders.join_path(output_path, "_progress")


def get_default_quarantine_path(output_path: str) -> str:
    """Return the path for rejected input, used when a job does not specify one."""
    return folders.join_path(output_path, "_rejected")


def append_to_parquet(
    stream_df: DataFrame, path: str, trigger: TriggerConfig
) -> StreamingQuery:
    """Append to Parquet. Spark logs the files of each committed batch; readers see only those."""
    return (
        trigger.writer(stream_df, get_checkpoint_path(path))
        .format("parquet")
        .start(path)
    )


def append_batch(
    rows: DataFrame, number: int, path: str, column: str | None = None
) -> None:
    """Write a batch to ``<path>/batch=<number>``, partitioned by ``column`` if given.

    The directory is renamed into place only once complete, so a retried batch is safely skipped.
    """
    spark = rows.sparkSession
    batch_path = folders.join_path(path, f"{BATCH_COLUMN}={number}")
    if folders.exists(spark, batch_path):
        return
    temp_path = folders.join_path(path, f"_draft-{uuid.uuid4().hex}")
    if column:
        write_partition_dirs(rows, temp_path, column)
    else:
        rows.write.parquet(temp_path)
    folders.commit_temp_path(spark, temp_path, batch_path)


def append_to_named_table(
    stream_df: DataFrame, name: str, path: str, trigger: TriggerConfig
) -> StreamingQuery:
    """Append to Parquet and register a view through which SQL always sees all committed batches.

    A catalog table would cache the file listing from its first query, so ``name`` is a view over
    the directory instead. An initial empty batch provides the view's schema.
    """
    spark = stream_df.sparkSession
    append_batch(create_local_df(spark, [], stream_df.schema), -1, path)
    columns = ", ".join(map(quoted, stream_df.columns))
    qualified_path = folders.qualify_path(spark, path)
    register_view(
        spark, name, f"SELECT {columns} FROM parquet.{quoted(qualified_path)}"
    )
    writer = trigger.writer(stream_df, get_checkpoint_path(path))
    return writer.foreachBatch(
        lambda batch_df, batch_id: append_batch(batch_df, batch_id, path)
    ).start()


def upsert_into(
    stream_df: DataFrame, table: KeyedTable, trigger: TriggerConfig
) -> StreamingQuery:
    """Upsert each batch into ``table``. For an aggregation, only updated groups are written.

    Idempotent: a batch that is reprocessed after a restart upserts the same rows.
    """
    table.create_if_missing()
    writer = trigger.writer(stream_df, get_checkpoint_path(table.path)).outputMode(
        "update"
    )
    return writer.foreachBatch(lambda batch_df, _: table.upsert(batch_df)).start()


def write_with_quarantine(
    parsed_df: DataFrame,
    write_batch: Callable[[DataFrame, int], None],
    output_path: str,
    quarantine_path: str | None,
    trigger: TriggerConfig,
) -> StreamingQuery:
    """Route valid and rejected messages to separate outputs, reading and parsing each batch once.

    Messages with a rejection ``reason`` are quarantined as both text and raw bytes. The rest are
    passed with the batch ID to ``write_batch``, which must be idempotent.
    """
    quarantine_path = quarantine_path or get_default_quarantine_path(output_path)
    folders.ensure_dir(parsed_df.sparkSession, quarantine_path)
    value_text = make_valid_utf8(col("msg_value").cast("string"))

    def route_batch(batch_df: DataFrame, batch_id: int) -> None:
        batch_df.persist()
        try:
            write_batch(batch_df.where("reason IS NULL"), batch_id)
            rejected_df = batch_df.where("reason IS NOT NULL").withColumn(
                "value_text", value_text
            )
            append_batch(
                rejected_df.select(*REJECTED_MESSAGE.names), batch_id, quarantine_path
            )
        finally:
            batch_df.unpersist()

    return (
        trigger.writer(parsed_df, get_checkpoint_path(output_path))
        .foreachBatch(route_batch)
        .start()
    )


def read_quarantine(spark: SparkSession, path: str) -> DataFrame:
    """Read the rejected messages from a quarantine directory."""
    return spark.read.schema(REJECTED_MESSAGE).parquet(path).drop(BATCH_COLUMN)
