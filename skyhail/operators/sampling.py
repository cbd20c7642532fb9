"""Deterministic, hash-based train/test splits and sampling.

Each row's random value is a seeded hash of its identifying columns. Unlike ``randomSplit`` and
``sampleBy``, this needs no sort and does not depend on partitioning, so a different cluster size
or a task retry never changes a row's assignment. Rows that are equal in those columns get the
same value; include a row number to sample duplicates independently.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, lit, shiftrightunsigned, when, xxhash64

TRAIN, TEST = "train", "test"

# Default training fraction and seed for the train/test split.
TRAIN_FRACTION = 0.7
SPLIT_SEED = 5043

DOUBLE_PRECISION_BITS = 53


def hash_uniform(identity: Sequence[Column | str], seed: int) -> Column:
    """Return a uniform value in [0, 1) determined only by the ``identity`` columns and the seed."""
    hash_bits = shiftrightunsigned(
        xxhash64(lit(seed), *identity), 64 - DOUBLE_PRECISION_BITS
    )
    return hash_bits / float(1 << DOUBLE_PRECISION_BITS)


def with_train_test_split(
    df: DataFrame,
    identity: Sequence[Column | str] | None = None,
    train_fraction: float = TRAIN_FRACTION,
    seed: int = SPLIT_SEED,
) -> DataFrame:
    """Add a ``split`` column: 'train' with probability ``train_fraction``, otherwise 'test'."""
    is_train = hash_uniform(identity or df.columns, seed) < train_fraction
    return df.withColumn("split", when(is_train, TRAIN).otherwise(TEST))


def stratified_sample(
    df: DataFrame,
    stratum: Column,
    fractions: Mapping[object, float],
    seed: int,
    identity: Sequence[Column | str] | None = None,
) -> DataFrame:
    """Sample each row with its stratum's probability in ``fractions``, dropping unlisted strata."""
    cases = [
        when(stratum == value, float(fraction)) for value, fraction in fractions.items()
    ]
    return df.where(
        hash_uniform(identity or df.columns, seed) < coalesce(*cases, lit(0.0))
    )
