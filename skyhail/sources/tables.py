"""Readers for stored tables in any supported layout."""

from __future__ import annotations

from collections.abc import Iterable, Sequence

import pyarrow as pa
from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import struct
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from skyhail.schemas import STRING, conform_to_schema
from skyhail.sources.keyed import KeyedTable
from skyhail.sources.partitioned import read_parquet
from skyhail.sources.versions import VersionedFolder


def open_table(spark: SparkSession, path: str) -> DataFrame:
    """Read a keyed table, partitioned directory or plain Parquet with its stored schema."""
    if KeyedTable.exists(spark, path):
        return KeyedTable.open(spark, path).read()
    return read_parquet(spark, path)


def read_table(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read a stored table and conform it to ``schema``. Raises if a column is missing."""
    if KeyedTable.exists(spark, path):
        table = KeyedTable.open(spark, path)
        stored_columns = table.layout.schema.names
        return conform_to_schema(
            table.read([name for name in schema.names if name in stored_columns]),
            schema,
        )
    string_columns = [field.name for field in schema if field.dataType == STRING]
    try:
        return conform_to_schema(read_parquet(spark, path, string_columns), schema)
    except AnalysisException as error:
        if error.getCondition() != "UNABLE_TO_INFER_SCHEMA":
            raise
        # The directory has no data files yet, e.g. because a stream has just started.
        return spark.read.schema(schema).parquet(VersionedFolder(spark, path).resolve())


def read_with_positions(
    spark: SparkSession, path: str, schema: StructType
) -> DataFrame:
    """Like ``read_table``, but add a ``position`` column that uniquely identifies each row.

    Random sampling that includes this column treats duplicate rows independently, so a split
    keeps its proportions even if duplicates of one row make up much of the table.
    """
    if KeyedTable.exists(spark, path):
        table = KeyedTable.open(spark, path)
        df = table.read().withColumn("position", struct(*table.layout.key))
        return conform_to_schema(df, StructType([*schema, df.schema["position"]]))
    position = struct("_metadata.file_name", "_metadata.row_index")
    return read_table(spark, path, schema).withColumn("position", position)


def create_local_df(
    spark: SparkSession, rows: Iterable[Sequence], schema: StructType
) -> DataFrame:
    """Create a small DataFrame, e.g. of model metadata, that needs no Python worker."""
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )
