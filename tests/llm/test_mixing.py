"""Test Pfair source mixing against a slot-by-slot reference scheduler and check its lag bound."""

import math
from collections import Counter
from fractions import Fraction

import pytest

from skyhail.llm.mixing import (
    mix_sources,
    build_period_schedule,
    schedule_sources,
    to_integer_shares,
)
from skyhail.llm.queries import SOURCE_WEIGHTS
from tests.building import make_df
from tests.comparing import assert_same_rows, get_physical_plan, collect_rows
from tests.llm.corpora import has_python_operator, with_conflicting_columns

SIZES = {"hot": 900, "b": 101, "c": 60, None: 50, "unweighted": 9, "off": 9, "tiny": 1}
WEIGHTS = {
    "hot": 0.55,
    "b": 0.25,
    "c": 0.15,
    None: 0.05,
    "off": 0,
    "tiny": 1,
    "absent": 1,
}
ROWS = list(enumerate(Counter(SIZES).elements()))


def make_sources_df(spark, rows):
    return make_df(spark, "doc_id long, source string", rows).repartition(3)


def earliest_deadline_first(shares: list[int], num_slots: int) -> list[int]:
    weights = [Fraction(share, sum(shares)) for share in shares]
    slot_counts = Counter()
    schedule = []
    for slot in range(num_slots):
        _, source_idx = min(
            (math.ceil((slot_counts[source_idx] + 1) / weight), source_idx)
            for source_idx, weight in enumerate(weights)
            if math.floor(slot_counts[source_idx] / weight) <= slot
        )
        slot_counts[source_idx] += 1
        schedule.append(source_idx)
    return schedule


@pytest.mark.parametrize("shares", [[1], [3, 2], [20] + [1] * 17, [97, 41, 13, 7, 2]])
def test_source_lag_stays_below_one_block(spark, shares):
    schedule = [
        source_idx
        for _, source_idx, _ in sorted(
            collect_rows(build_period_schedule(spark, shares))
        )
    ]
    assert schedule == earliest_deadline_first(shares, sum(shares))
    for num_slots in range(len(schedule) + 1):
        slot_counts = Counter(schedule[:num_slots])
        lags = [
            Fraction(share * num_slots, len(schedule)) - slot_counts[n]
            for n, share in enumerate(shares)
        ]
        assert max(map(abs, lags)) < 1


def test_blocks_follow_schedule_until_source_is_exhausted(spark, at_any_size):
    result_df = schedule_sources(
        with_conflicting_columns(make_sources_df(spark, ROWS)), WEIGHTS, block_rows=3
    )
    rows = result_df.collect()
    assert sorted(row[:2] for row in rows) == ROWS and not has_python_operator(
        get_physical_plan(result_df)
    )
    selected_rows = sorted(
        (row for row in rows if row.selected), key=lambda row: row.position
    )
    assert [row.position for row in selected_rows] == list(range(len(selected_rows)))
    assert all(row.release <= row.slot < row.deadline for row in selected_rows)

    sources = ["hot", "b", "c", None, "tiny"]
    remaining = dict(SIZES)
    expected = []
    for source in (
        sources[n] for n in earliest_deadline_first([11, 5, 3, 1, 20], len(ROWS))
    ):
        if not remaining[source] and source != "tiny":
            break
        expected += [source] * min(3, remaining[source])
        remaining[source] -= min(3, remaining[source])
    assert [row.source for row in selected_rows] == expected
    unscheduled_sources = {row.source for row in rows if row.slot is None}
    assert unscheduled_sources == {"unweighted", "off"}


@pytest.mark.parametrize("rare_rows", [3, 4])
def test_rare_source_is_included_without_truncating_mix(spark, rare_rows):
    sizes = Counter(dict.fromkeys(SOURCE_WEIGHTS, 500) | {"src19": rare_rows})
    docs_df = make_sources_df(spark, list(enumerate(sizes.elements())))
    source_counts = Counter(
        source for _, source in collect_rows(mix_sources(docs_df, SOURCE_WEIGHTS))
    )
    assert (source_counts["src0"], source_counts["src19"]) == (
        500,
        rare_rows,
    ), source_counts.total()


def test_zero_scarcity_enforces_proportions(spark):
    docs_df = make_sources_df(spark, list(enumerate("a" * 200 + "b" * 200 + "ccc")))
    mixed_df = mix_sources(docs_df, {"c": 1, "a": 1, "b": 1}, scarcity=0)
    assert "".join(source for _, source in collect_rows(mixed_df)) == "cccaaaabbbb"


@pytest.mark.parametrize("weights", [{"a": 1, "off": 0}, {"off": 0}])
def test_with_unnamed_includes_all_rows_of_unlisted_sources(spark, weights):
    rows = list(
        enumerate(Counter({"a": 201, None: 17, "stray": 1, "off": 5}).elements())
    )
    mixed_df = mix_sources(make_sources_df(spark, rows), weights, with_unnamed=True)
    assert_same_rows(mixed_df, [row for row in rows if row[1] != "off"])


def test_mix_depends_on_seed_but_not_partitioning(spark, request):
    baseline = collect_rows(schedule_sources(make_sources_df(spark, ROWS), WEIGHTS))
    assert set(baseline) != set(
        collect_rows(schedule_sources(make_sources_df(spark, ROWS), WEIGHTS, seed=1))
    )
    request.getfixturevalue("as_if_huge")
    assert_same_rows(
        schedule_sources(make_sources_df(spark, ROWS[::-1]).coalesce(1), WEIGHTS),
        baseline,
    )


def test_mix_preserves_columns_and_schedule_order(spark, at_any_size):
    docs_df = with_conflicting_columns(
        make_sources_df(spark, [*ROWS, (None, "b"), (None, "b"), (0, "hot")])
    )
    mixed_df = mix_sources(docs_df, WEIGHTS)
    expected_df = (
        schedule_sources(docs_df, WEIGHTS).where("selected").orderBy("position")
    )
    assert mixed_df.columns == docs_df.columns
    assert [row[:2] for row in collect_rows(mixed_df)] == [
        row[:2] for row in collect_rows(expected_df)
    ]


def test_empty_input_or_weights_select_no_rows(spark):
    assert not collect_rows(schedule_sources(make_sources_df(spark, []), WEIGHTS))
    [row] = schedule_sources(make_sources_df(spark, [(1, "a")]), {}).collect()
    assert (row.selected, row.slot, row.weight) == (False, None, None)
    assert not collect_rows(mix_sources(make_sources_df(spark, [(1, "a")]), {}))


def test_weights_reduce_to_smallest_integer_shares():
    assert to_integer_shares([0.5, 0.3, 0.2]) == [5, 3, 2] and to_integer_shares(
        [4, 6]
    ) == [2, 3]
    assert to_integer_shares([math.pi, 1, 1e-9], max_period=100) == [76, 24, 1]


def test_rejects_negative_weights(spark):
    with pytest.raises(ValueError, match="not negative"):
        schedule_sources(make_sources_df(spark, ROWS), {"hot": -1})
