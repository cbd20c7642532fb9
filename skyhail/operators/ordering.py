"""Global row numbers, ranks and running totals without a single-partition window.

The table is range-partitioned, sorted and checkpointed, which fixes the partition bounds. Each
partition is then processed independently, using one offset: the total of all earlier partitions.
"""

from __future__ import annotations

from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    col,
    count,
    desc,
    expr,
    lit,
    max_by,
    monotonically_increasing_id,
    spark_partition_id,
    struct,
    when,
)

from skyhail.operators.joins import lookup_join
from skyhail.operators.lineage import checkpoint

SortOrder = Sequence[Column | str]

# monotonically_increasing_id() stores a row's index within its partition in the lower 33 bits.
PARTITION_OFFSET_MASK = (1 << 33) - 1


def get_top_n(df: DataFrame, n: int, measure: str) -> DataFrame:
    """Return the top ``n`` rows by ``measure``, breaking ties by the other columns, nulls last."""
    tiebreakers = [asc_nulls_last(name) for name in df.columns if name != measure]
    return df.orderBy(desc(measure), *tiebreakers).limit(n)


def get_first_n_per_group(
    df: DataFrame,
    keys: Sequence[str],
    order_by: SortOrder,
    n: int,
    output_col: str = "place",
) -> DataFrame:
    """Return the first ``n`` rows of each group, numbered from 1 in ``output_col``.

    Spark applies the limit within each input partition before the shuffle, so a group shuffles at
    most ``n`` rows per partition regardless of its size.
    """
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return df.withColumn(output_col, row_number).where(col(output_col) <= n)


def get_latest_per_key(
    df: DataFrame, keys: Sequence[str], order_by: SortOrder
) -> DataFrame:
    """Deduplicate by ``keys``, keeping the row with the greatest ``order_by`` values.

    Uses an aggregate rather than a window, so a hot key's rows are combined before the shuffle.
    """
    value_cols = [name for name in df.columns if name not in keys]
    latest = max_by(struct(*value_cols), struct(*order_by)).alias("_newest")
    return df.groupBy(*keys).agg(latest).select(*keys, "_newest.*").select(*df.columns)


def sort_balanced(df: DataFrame, order_by: SortOrder) -> DataFrame:
    """Sort globally, spreading even identical rows across partitions to avoid skew."""
    tagged_df = df.withColumn("_source", spark_partition_id())
    return tagged_df.orderBy(*order_by, "_source").drop("_source")


def add_row_number(df: DataFrame, order_by: SortOrder, output_col: str) -> DataFrame:
    """Add a consecutive, 1-based bigint row number following ``order_by``."""
    return _numbered(_sort_and_tag_partitions(df, order_by), output_col)


def add_running_total(
    df: DataFrame, order_by: SortOrder, value_col: str, output_col: str
) -> DataFrame:
    """Add the sum of the integer ``value_col`` over all earlier rows in a unique ``order_by``."""
    sorted_df = _sort_and_tag_partitions(df, order_by)
    window = (
        Window.partitionBy("_range")
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    local_total = F.sum(value_col).over(window) - col(value_col)
    return sorted_df.withColumn(
        output_col, _partition_offset(sorted_df, F.sum(value_col)) + local_total
    ).drop("_range")


def add_descending_rank(df: DataFrame, measure: str, output_col: str) -> DataFrame:
    """Add the descending rank of ``measure``, with gaps after ties; null if the measure is null."""
    sorted_df = _sort_and_tag_partitions(df, [desc(measure)])
    if _is_single_partition(sorted_df):
        rank = F.rank().over(Window.partitionBy("_range").orderBy(desc(measure)))
        return sorted_df.withColumn(
            output_col, when(col(measure).isNotNull(), rank)
        ).drop("_range")
    # Ties may span partitions, so each row looks up the minimum row number for its value.
    numbered_df = _numbered(sorted_df, "_place")
    ranks_df = numbered_df.groupBy(measure).agg(
        F.min("_place").cast("int").alias(output_col)
    )
    return lookup_join(sorted_df, ranks_df, [measure], "left").select(
        *df.columns, output_col
    )


def _sort_and_tag_partitions(df: DataFrame, order_by: SortOrder) -> DataFrame:
    return checkpoint(
        sort_balanced(df, order_by).withColumn("_range", spark_partition_id())
    )


def _is_single_partition(sorted_df: DataFrame) -> bool:
    """Return whether Spark found the sorted table small enough for a single partition."""
    return sorted_df.rdd.getNumPartitions() <= 1


def _numbered(sorted_df: DataFrame, output_col: str) -> DataFrame:
    local_row_number = (
        monotonically_increasing_id().bitwiseAND(PARTITION_OFFSET_MASK) + 1
    )
    return sorted_df.withColumn(
        output_col, _partition_offset(sorted_df, count("*")) + local_row_number
    ).drop("_range")


def _partition_offset(sorted_df: DataFrame, agg_expr: Column) -> Column:
    """Return the sum of ``agg_expr`` over all partitions preceding each row's partition."""
    if _is_single_partition(sorted_df):
        return lit(0)
    partition_totals = dict(sorted_df.groupBy("_range").agg(agg_expr).collect())
    preceding_totals = (
        partition_totals.get(index, 0)
        for index in range(max(partition_totals, default=0))
    )
    offsets_sql = ", ".join(
        f"{offset}L" for offset in accumulate(preceding_totals, initial=0)
    )
    return expr(f"array({offsets_sql})[_range]")
