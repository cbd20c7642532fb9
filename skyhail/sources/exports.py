"""Sorted JSON-lines exports for consumers outside Spark."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, from_json, spark_partition_id
from pyspark.sql.types import StructType

from skyhail.functions.numbers import finite_or_null
from skyhail.operators.ordering import SortOrder
from skyhail.schemas import DOUBLE
from skyhail.session import get_shuffle_parallelism
from skyhail.sources.lines import read_lines
from skyhail.sources.versions import VersionedFolder

# Timestamps are written in UTC with microsecond precision.
JSON_OPTIONS = {"timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX", "timeZone": "UTC"}

# Spark pads part file numbers to five digits; any more files would not sort correctly by name.
MAX_FILES = 100_000


def export_json(
    df: DataFrame, path: str, order: SortOrder, single_file: bool = False
) -> str:
    """Overwrite the export at ``path`` and return the directory containing its files.

    The output is range-partitioned and sorted, so reading files in name order preserves row order.
    With ``single_file``, one task sorts and writes everything, which only suits small exports.
    JSON does not support NaN or infinity, so they are written as null.
    """
    spark = df.sparkSession
    finite_cols = {
        field.name: finite_or_null(field.name)
        for field in df.schema
        if field.dataType == DOUBLE
    }
    num_partitions = (
        1 if single_file else min(get_shuffle_parallelism(spark), MAX_FILES)
    )
    # Salt with the source partition ID so that identical rows can span several range partitions.
    salted_df = df.withColumns({**finite_cols, "_source": spark_partition_id()})
    sorted_df = salted_df.repartitionByRange(
        num_partitions, *order, "_source"
    ).sortWithinPartitions(*order)
    with VersionedFolder(spark, path).replacing() as output_dir:
        sorted_df.drop("_source").write.options(
            **JSON_OPTIONS, maxRecordsPerFile=0
        ).json(output_dir)
    return output_dir


def read_export(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read the current export. Row order is not guaranteed."""
    return spark.read.schema(schema).json(VersionedFolder(spark, path).resolve())


def read_export_in_order(
    spark: SparkSession, path: str, schema: StructType
) -> DataFrame:
    """Read the current export and add ``line_position``, the 1-based line number across its files."""
    lines = read_lines(spark, VersionedFolder(spark, path).resolve())
    parsed_df = lines.select(from_json("line_text", schema).alias("row"), "line_no")
    return parsed_df.select("row.*", col("line_no").alias("line_position"))
