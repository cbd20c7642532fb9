"""Grouping-set aggregations that need only one scan and one shuffle."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, grouping_id, when

OVERALL_LABEL = "all"


def aggregate_grouping_sets(
    df: DataFrame,
    grouping_sets: Mapping[str, Sequence[str]],
    measures: Sequence[Column],
    label_col: str,
) -> DataFrame:
    """Aggregate by each named grouping set. The sets must be distinct.

    The result has the set's name in ``label_col``, then every grouping column (null where the
    set does not include it), then the measures.
    """
    group_cols = list(
        dict.fromkeys(name for keys in grouping_sets.values() for name in keys)
    )
    grouped = df.groupingSets(
        [list(keys) for keys in grouping_sets.values()], *group_cols
    )
    aggregated_df = grouped.agg(grouping_id().alias("_grouping"), *measures)

    def get_grouping_id(keys: Sequence[str]) -> int:
        return sum(
            1 << bit
            for bit, name in enumerate(reversed(group_cols))
            if name not in keys
        )

    label_cases = [
        when(col("_grouping") == get_grouping_id(keys), name)
        for name, keys in grouping_sets.items()
    ]
    return aggregated_df.select(coalesce(*label_cases).alias(label_col), "*").drop(
        "_grouping"
    )


def aggregate_by_dimension(
    df: DataFrame,
    dimensions: Sequence[str],
    measures: Sequence[Column],
    within: Sequence[str] = (),
) -> DataFrame:
    """Aggregate overall and by each dimension separately, always grouping by ``within`` as well.

    Rows are labeled with ``dimension`` and ``dim_value`` (the value cast to a string). Both are
    'all' in the overall rows.
    """
    grouping_sets = {
        OVERALL_LABEL: within,
        **{name: [name, *within] for name in dimensions},
    }
    aggregated_df = aggregate_grouping_sets(df, grouping_sets, measures, "dimension")
    dim_value = coalesce(
        when(col("dimension") == OVERALL_LABEL, OVERALL_LABEL),
        *(col(name).cast("string") for name in dimensions),
    )
    other_cols = [
        name for name in aggregated_df.columns if name not in ("dimension", *dimensions)
    ]
    return aggregated_df.select("dimension", dim_value.alias("dim_value"), *other_cols)
