"""Generic query and maintenance jobs for stored tables."""

from __future__ import annotations

from pyspark.sql import SparkSession

from skyhail.jobs.results import Reports
from skyhail.schemas import STRING, build_schema
from skyhail.sources.catalog import register_temp_view
from skyhail.sources.keyed import KeyedTable
from skyhail.sources.tables import open_table, create_local_df


def query_tables(
    spark: SparkSession, sql: str, view: dict[str, str] | None = None
) -> Reports:
    """Run a SQL query over stored tables, even while streams are writing to them.

    ``view`` maps the view names in the query to the paths of keyed tables or Parquet folders.
    """
    for name, path in (view or {}).items():
        register_temp_view(open_table(spark, path), name)
    result_df = spark.sql(sql)
    return Reports(rows=lambda: result_df)


def find_rows(
    spark: SparkSession,
    table_path: str,
    where: str | None = None,
    limit: int = 10,
    keys: str | None = None,
) -> Reports:
    """Return the first rows of a keyed table that match a SQL predicate, in key order.

    ``keys`` is a predicate on the key only, used for file pruning.
    """
    return Reports(
        rows=lambda: KeyedTable.open(spark, table_path).find(where, limit, keys)
    )


def compact_table(spark: SparkSession, table_path: str) -> Reports:
    """Compact a keyed table into one sorted folder and list the folders it no longer references.

    Do not run this concurrently with other writers. The listed folders can be deleted once all
    readers of earlier versions have finished.
    """
    table = KeyedTable.open(spark, table_path)
    table.compact()
    unused_folder_rows = [(path,) for path in table.versions.unused_folders()]
    return Reports(
        unused_folders=lambda: create_local_df(
            spark, unused_folder_rows, build_schema(path=STRING)
        )
    )
