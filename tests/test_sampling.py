"""Tests that train/test splits are deterministic."""

import math

from skyhail.operators.sampling import with_train_test_split
from skyhail.plans.dataset import table
from tests.comparing import collect_rows


def is_within_sampling_error(successes: int, trials: int, probability: float) -> bool:
    return abs(successes - probability * trials) <= 4 * math.sqrt(
        probability * (1 - probability) * trials
    )


def test_split_depends_on_seed_but_not_partitioning(spark):
    df = spark.range(500)
    split_rows = sorted(collect_rows(with_train_test_split(df)))
    assert split_rows == sorted(collect_rows(with_train_test_split(df.repartition(3))))
    assert split_rows != sorted(collect_rows(with_train_test_split(df, seed=1)))
