"""Skew-resistant equi-joins using broadcasting and key salting."""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    ceil,
    col,
    count_if,
    explode,
    explode_outer,
    expr,
    lit,
    pmod,
    sequence,
    spark_partition_id,
    when,
    xxhash64,
)
from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    MapType,
    StringType,
    StructField,
    StructType,
    VariantType,
)

from skyhail.functions.numbers import zero_if_null
from skyhail.operators.lineage import checkpoint
from skyhail.session import get_shuffle_parallelism

BROADCAST_LIMIT_CONFIG_KEY = "spark.skyhail.broadcastLimitBytes"
DEFAULT_BROADCAST_LIMIT_BYTES = 32 * 1024 * 1024

MIN_ROWS_PER_TASK_CONFIG_KEY = "spark.skyhail.minJoinRowsPerTask"
DEFAULT_MIN_ROWS_PER_TASK = 200_000
STREAM_SALT_BUCKETS = 16
# Salt buckets are hashed to tasks, so several small buckets balance better than one per task.
SALT_BUCKETS_PER_TASK = 4

# Spark's per-row and per-field cost in a hash table, excluding variable-length data.
ROW_OVERHEAD_BYTES = 32
FIELD_BYTES = 8


def fits_broadcast(df: DataFrame) -> bool:
    """Scan ``df`` and return whether its estimated size is below the broadcast limit."""
    [(size_bytes,)] = df.agg(estimate_memory_bytes(df)).collect()
    return size_bytes < get_broadcast_limit(df.sparkSession)


def get_broadcast_limit(spark: SparkSession) -> int:
    """Return the in-memory size in bytes at or above which a table is not broadcast."""
    return int(
        spark.conf.get(BROADCAST_LIMIT_CONFIG_KEY, str(DEFAULT_BROADCAST_LIMIT_BYTES))
    )


def estimate_memory_bytes(df: DataFrame) -> Column:
    """Return an aggregate expression estimating the uncompressed hash table size of ``df``."""
    size_exprs = [f"count(*) * {ROW_OVERHEAD_BYTES + FIELD_BYTES * len(df.columns)}"]
    for field in df.schema:
        quoted_name = "`" + field.name.replace("`", "``") + "`"
        if isinstance(field.dataType, (StringType, BinaryType)):
            size_exprs.append(f"coalesce(sum(octet_length({quoted_name})), 0)")
        elif isinstance(field.dataType, (ArrayType, MapType, StructType, VariantType)):
            # Every nested value takes at least one character of JSON text.
            size_exprs.append(
                f"coalesce(sum(octet_length(to_json({quoted_name}))), 0) * {FIELD_BYTES}"
            )
    return expr(" + ".join(size_exprs))


def lookup_join(
    df: DataFrame,
    lookup_df: DataFrame,
    on: Sequence[str],
    how: str = "inner",
    small: bool | None = None,
) -> DataFrame:
    """Join ``df`` to a table with unique keys, broadcasting it if it fits and salting otherwise.

    Pass ``small`` to reuse a ``fits_broadcast`` result for this table or a superset of it.
    A stream's hot keys cannot be detected in advance, so all of its keys are salted.
    """
    if fits_broadcast(lookup_df) if small is None else small:
        return df.join(broadcast(lookup_df), list(on), how)
    if df.isStreaming:
        salted_df = df.withColumn(
            "_slice", pmod(F.hash(*df.columns), lit(STREAM_SALT_BUCKETS))
        )
        all_salts = explode(sequence(lit(0), lit(STREAM_SALT_BUCKETS - 1)))
        return salted_df.join(
            lookup_df.withColumn("_slice", all_salts), [*on, "_slice"], how
        ).drop("_slice")
    return salted_join(df, lookup_df, on, how)


def shuffled_lookup_join(
    df: DataFrame, lookup_df: DataFrame, on: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Run a salted ``lookup_join`` that never sends either table through the driver.

    Without the merge hint, Spark would broadcast a table whose compressed files look small.
    """
    df, lookup_df, num_tasks = _salt_join_inputs(df, lookup_df, on, how)
    join_keys = [*on, "_slice"] if num_tasks > 1 else list(on)
    return df.join(lookup_df.hint("merge"), join_keys, how).drop("_slice")


def fan_out_join(
    df: DataFrame, partners: DataFrame, on: Sequence[str], small: bool = False
) -> DataFrame:
    """Inner join the distinct rows of ``df`` to ``partners``, where each may have many matches.

    If ``small`` is set, ``partners`` is broadcast and ``df`` is repartitioned across all cores
    regardless of the join key. Otherwise the join is salted.
    """
    if not small:
        return salted_join(df, partners, on)
    repartitioned_df = df.repartition(
        df.sparkSession.sparkContext.defaultParallelism, *df.columns
    )
    return repartitioned_df.join(broadcast(partners), list(on))


def salted_join(
    left: DataFrame, right: DataFrame, on: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Run an inner, left, semi or anti join, salting hot keys to balance the load across tasks.

    A first pass estimates the rows each key will produce. Spark's own skew handling considers
    only input bytes, so it misses keys with few input rows but a large fan-out. A key that exceeds
    the average task load is split into salt buckets: its larger side (always the left in non-inner
    joins) is distributed across them and the other side is replicated to each. There are fewer
    such keys than tasks, which bounds the size of the broadcast hot key list.
    """
    left, right, num_tasks = _salt_join_inputs(left, right, on, how)
    if num_tasks <= 1:
        return left.join(right, list(on), how)

    join_keys = [*on, "_slice"]
    # Semi and anti joins never fan out, and Spark would push them below the repartition.
    if not how.endswith(("semi", "anti")):
        left = left.repartition(num_tasks, *join_keys)
        right = right.repartition(num_tasks, *join_keys)
    return left.join(right, join_keys, how).drop("_slice")


@contextmanager
def repeated_join(
    partners: DataFrame, on: Sequence[str], small: bool
) -> Iterator[Callable[[DataFrame], DataFrame]]:
    """Prepare materialized ``partners`` for repeated inner joins and yield the join function.

    If ``small`` is set, ``partners`` is broadcast. Otherwise its hot keys are salted and it is
    cached with the join's partitioning, so each join shuffles only the other side.
    """
    if small:
        yield lambda df: df.join(broadcast(partners), list(on))
        return
    num_tasks = get_shuffle_parallelism(partners.sparkSession)
    join_keys = [*on, "_slice"]
    load_ratio = col("count") * num_tasks / max(partners.count(), num_tasks)
    hot_key_counts = (
        partners.groupBy(xxhash64(*on).alias("_key")).count().where(load_ratio > 1)
    )
    hot_keys = checkpoint(
        hot_key_counts.select(
            "_key", ceil(load_ratio * SALT_BUCKETS_PER_TASK).alias("_slices")
        )
    )
    salted_df = _add_salt(partners, on, hot_keys, lit(True)).repartition(
        num_tasks, *join_keys
    )
    salted_df = salted_df.sortWithinPartitions(*join_keys).persist()

    def join(df: DataFrame) -> DataFrame:
        replicated_df = _add_salt(df, on, hot_keys, lit(False)).repartition(
            num_tasks, *join_keys
        )
        return replicated_df.join(salted_df, join_keys).drop("_slice")

    try:
        yield join
    finally:
        salted_df.unpersist()


def _salt_join_inputs(
    left: DataFrame, right: DataFrame, on: Sequence[str], how: str
) -> tuple[DataFrame, DataFrame, int]:
    """Return both sides and the task count, adding a ``_slice`` salt if the count exceeds one."""
    spark = left.sparkSession
    key_loads = checkpoint(_compute_key_loads(left, right, on))
    [(total_load,)] = key_loads.agg(zero_if_null(F.sum("load"))).collect()
    min_load = int(
        spark.conf.get(MIN_ROWS_PER_TASK_CONFIG_KEY, str(DEFAULT_MIN_ROWS_PER_TASK))
    )
    num_tasks = min(get_shuffle_parallelism(spark), math.ceil(total_load / min_load))
    if num_tasks <= 1:
        return left, right, num_tasks

    num_buckets = ceil(col("load") / (total_load / num_tasks))
    split_left = col("left_rows") >= col("right_rows") if how == "inner" else lit(True)
    hot_keys = key_loads.where(num_buckets > 1).select(
        "_key", num_buckets.alias("_slices"), split_left.alias("_deal_left")
    )
    left = _add_salt(left, on, hot_keys, col("_deal_left"))
    right = _add_salt(right, on, hot_keys, ~col("_deal_left"))
    return left, right, num_tasks


def _compute_key_loads(
    left: DataFrame, right: DataFrame, on: Sequence[str]
) -> DataFrame:
    """Return each hashed key's row count per side and its load (input plus output rows)."""
    key_hash = xxhash64(*on).alias("_key")
    keys_df = left.select(key_hash, lit(True).alias("is_left")).union(
        right.select(key_hash, lit(False))
    )
    counts_df = keys_df.groupBy("_key").agg(
        count_if("is_left").alias("left_rows"),
        count_if(~col("is_left")).alias("right_rows"),
    )
    load = expr("double(left_rows) * right_rows + left_rows + right_rows")
    return counts_df.withColumn("load", load)


def _add_salt(
    df: DataFrame, on: Sequence[str], hot_keys: DataFrame, is_split_side: Column
) -> DataFrame:
    """Add the salt column ``_slice``, which is 0 for keys that are not hot.

    A hot key's row goes to one bucket if ``is_split_side``, and is otherwise replicated to all.
    """
    # The salt is independent of row order, so task retries are deterministic. Including the
    # partition ID spreads out exact duplicate rows.
    hashable_cols = map(_to_hashable, df.schema)
    salt = pmod(xxhash64(spark_partition_id(), *hashable_cols), col("_slices"))
    salts = (
        when(col("_slices").isNull(), array(lit(0)))
        .when(is_split_side, array(salt))
        .otherwise(sequence(lit(0), col("_slices") - 1))
    )
    tagged_df = df.withColumn("_key", xxhash64(*on)).join(
        broadcast(hot_keys), "_key", "left"
    )
    # Spark drops a generator's input by position, which pruning an earlier struct would shift.
    salts_df = tagged_df.select(salts.alias("_listed"), *df.columns)
    return salts_df.select(*df.columns, explode_outer("_listed").alias("_slice"))


def _to_hashable(field: StructField) -> Column:
    """Return the column, cast to string if it holds a map or variant, which Spark cannot hash."""
    is_unhashable = any(
        type_name in field.dataType.simpleString() for type_name in ("map<", "variant")
    )
    return col(field.name).cast("string") if is_unhashable else col(field.name)
