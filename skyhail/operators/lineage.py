"""Avoid recomputation: across jobs by materializing, within a task with an optimizer barrier."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import array, inline, struct

from skyhail import folders


def checkpoint(df: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``df`` to the cluster's shared storage.

    The result preserves its partitions and their row order, and survives executor loss.
    """
    sc = df.sparkSession.sparkContext
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(folders.create_scratch_dir(df.sparkSession, "checkpoints"))
    return df.checkpoint()


def stage(df: DataFrame) -> DataFrame:
    """Materialize ``df`` as Parquet in the cluster's shared storage and read it back.

    Prefer this to a checkpoint for large, wide tables, since readers benefit from column pruning.
    """
    path = folders.join_path(
        folders.create_scratch_dir(df.sparkSession, "stage"), "rows"
    )
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def pin_partitioning(df: DataFrame) -> DataFrame:
    """Freeze the partitioning of ``df`` without materializing it.

    Spark otherwise recomputes file splits for every query from the current config and core count.
    """
    spark = df.sparkSession
    return DataFrame(
        spark._jsparkSession.createDataFrame(df._jdf.rdd(), df._jdf.schema()), spark
    )


def prevent_filter_pushdown(df: DataFrame, *columns: str) -> DataFrame:
    """Prevent downstream filters from re-evaluating expensive ``columns``.

    Spark pushes a filter below a projection by inlining the projected expression, which would
    parse a line again for every predicate on it. A filter cannot be pushed below the generator
    that produces its column, so a single-row generator serves as a barrier.
    """
    other_cols = [name for name in df.columns if name not in columns]
    return df.select(*other_cols, inline(array(struct(*columns)))).select(*df.columns)
