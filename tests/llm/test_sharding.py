"""Test that shards are balanced by byte size and that the slot map is rebalanced correctly."""

import zlib
from collections import Counter, defaultdict

import pytest

from skyhail.llm.sharding import (
    SlotMap,
    assign_shards,
    balance_slot_owners,
    measure_records,
    rebalance,
    write_shards,
)
from skyhail.sources.tables import open_table
from tests.comparing import assert_same_rows, collect_rows
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    random_text,
    with_conflicting_columns,
)

TEXTS = (
    [random_text(n, n % 90) for n in range(2000)]
    + [random_text(0, 40)] * 1000
    + [random_text(1, 8000)]
)
ROWS = [
    *enumerate(TEXTS + EDGE_CASE_TEXTS),
    (None, "a"),
    (None, None),
    (5, TEXTS[5]),
    (5, "other"),
]


@pytest.fixture(scope="module")
def records(spark):
    return measure_records(with_conflicting_columns(make_documents_df(spark, ROWS)))


def get_shard_sizes(assigned_df) -> Counter:
    return Counter(dict(collect_rows(assigned_df.groupBy("shard").sum("size"))))


def test_rows_get_unique_positions_in_balanced_shards(records, tmp_path):
    assigned_df = assign_shards(records, rebalance(records, str(tmp_path), 6))
    encoded = [(doc_id, (text or "").encode()) for doc_id, text in ROWS]
    expected = [(doc_id, len(text) + 8, zlib.crc32(text)) for doc_id, text in encoded]
    assert_same_rows(assigned_df.select("doc_id", "size", "text_crc32"), expected)
    positions = defaultdict(list)
    for shard, position in collect_rows(assigned_df.select("shard", "position")):
        positions[shard].append(position)
    assert sorted(positions) == list(range(6))
    assert all(
        sorted(shard_positions) == list(range(len(shard_positions)))
        for shard_positions in positions.values()
    )
    shard_sizes = get_shard_sizes(assigned_df).values()
    assert max(shard_sizes) < 1.01 * min(shard_sizes)


def test_adding_shard_moves_only_its_share_of_slots(spark, records, tmp_path):
    initial_map = rebalance(records, str(tmp_path), 6)
    assert rebalance(records, str(tmp_path), 6) == initial_map
    expanded_map = rebalance(records, str(tmp_path), 7)
    assert (initial_map.version, expanded_map.version) == (1, 2) and SlotMap.load(
        spark, str(tmp_path)
    ) == expanded_map
    changed_owners = [
        new
        for old, new in zip(initial_map.owners, expanded_map.owners, strict=True)
        if old != new
    ]
    assert len(changed_owners) < len(initial_map.owners) / 7
    shard_sizes = get_shard_sizes(assign_shards(records, expanded_map)).values()
    assert len(shard_sizes) == 7 and max(shard_sizes) < 1.01 * min(shard_sizes)


def test_slots_of_removed_shard_are_redistributed():
    assert balance_slot_owners([5, 5, 4, 4, 0], [0, 1, 2, 2, 2], 2) == (0, 1, 0, 1, 0)


def test_oversized_slot_gets_dedicated_shard():
    assert balance_slot_owners([100, 1, 1, 1, 1], [0] * 5, 3).count(0) == 1


def test_written_shards_contain_assigned_rows(spark, records, tmp_path):
    slot_map = rebalance(records, str(tmp_path / "map"), 4)
    write_shards(
        with_conflicting_columns(make_documents_df(spark, ROWS)),
        slot_map,
        str(tmp_path / "shards"),
    )
    written_df = open_table(spark, str(tmp_path / "shards"))
    assert_same_rows(written_df.select("row.doc_id", "row.text"), ROWS)
    assigned_df = assign_shards(records, slot_map).select("doc_id", "shard")
    assert_same_rows(written_df.select("row.doc_id", "shard"), assigned_df)


def test_empty_input_produces_valid_slot_map(spark, tmp_path):
    empty_df = measure_records(make_documents_df(spark, []))
    slot_map = rebalance(empty_df, str(tmp_path), 4)
    assert set(slot_map.owners) == {0, 1, 2, 3} and not collect_rows(
        assign_shards(empty_df, slot_map)
    )


def test_rejects_more_shards_than_slots(records, tmp_path):
    with pytest.raises(ValueError, match="cannot fill"):
        rebalance(records, str(tmp_path), 9, virtual_slots=8)
