"""Helpers for registering tables and views in the Spark catalog."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from skyhail import folders

# Table comment that identifies the catalog tables and views created by this library.
MANAGED_TABLE_MARKER = "Published by skyhail"


def register_temp_view(df: DataFrame, name: str, cache: bool = False) -> DataFrame:
    """Create or replace a temporary view of ``df`` and return it.

    Set ``cache`` when several queries read the view and it is expensive to compute, e.g. parsed JSON.
    """
    df.createOrReplaceTempView(name)
    if cache:
        df.sparkSession.catalog.cacheTable(name)
    return df.sparkSession.table(name)


def register_external_table(
    spark: SparkSession,
    name: str,
    path: str,
    schema: StructType,
    partition_column: str | None = None,
) -> None:
    """Register a Parquet directory as the external table ``name``."""
    unregister_table(spark, name)
    partition_clause = (
        f"PARTITIONED BY (`{partition_column}`)" if partition_column else ""
    )
    spark.sql(
        f"CREATE TABLE IDENTIFIER(:name) ({schema.toNullable().toDDL()})"
        f" USING parquet {partition_clause} LOCATION :path COMMENT '{MANAGED_TABLE_MARKER}'",
        args={"name": name, "path": folders.qualify_path(spark, path)},
    )
    if partition_column:
        spark.catalog.recoverPartitions(name)


def register_view(spark: SparkSession, name: str, sql: str) -> None:
    """Register ``name`` as a catalog view. Spark re-resolves its SQL for every query that uses it."""
    unregister_table(spark, name)
    spark.sql(
        f"CREATE VIEW {quote_table_name(name)} COMMENT '{MANAGED_TABLE_MARKER}' AS {sql}"
    )


def unregister_table(spark: SparkSession, name: str) -> None:
    """Drop a table or view registered by this library, keeping its data files.

    Raises ``ValueError`` for any other table or view, because dropping it could delete its data.
    """
    if spark.catalog.tableExists(name):
        table = spark.catalog.getTable(name)
        if table.description != MANAGED_TABLE_MARKER:
            raise ValueError(f"{name} is taken by another table or a view")
        spark.sql(
            f"DROP {'VIEW' if table.tableType == 'VIEW' else 'TABLE'} {quote_table_name(name)}"
        )


def quote_table_name(name: str) -> str:
    """Quote an optionally database-qualified table name for use in SQL."""
    return ".".join(map(quoted, name.split(".")))


def quoted(word: str) -> str:
    """Quote a column name or path as a single SQL identifier."""
    return "`" + word.replace("`", "``") + "`"
