"""Partition documents into size-balanced shards using a fixed set of virtual slots.

Each document hashes to one of several thousand virtual slots, and that assignment is stable. A
small persisted map assigns each slot to a shard. When the corpus or shard count changes,
rebalancing reassigns a few slots and publishes a new version of the map. Documents in all other
slots keep their shard.
"""

from __future__ import annotations

from bisect import bisect_left, insort
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    crc32,
    lit,
    octet_length,
    pmod,
    row_number,
    when,
    xxhash64,
)

from skyhail.llm.columns import bigint_array_literal, text_or_empty, row_struct
from skyhail.operators.lineage import stage
from skyhail.sources.versions import VersionedFolder

NUM_SHARDS = 24
NUM_VIRTUAL_SLOTS = 8192
# Bytes per record in addition to its text.
RECORD_OVERHEAD_BYTES = 8
# Rebalancing stops once the largest and smallest shards differ by at most this fraction of the mean.
BALANCE_TOLERANCE = 0.005


@dataclass(frozen=True)
class SlotMap:
    """A published version of the mapping from virtual slots to shards."""

    version: int
    shards: int
    owners: tuple[int, ...]

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> SlotMap | None:
        """Load the latest version from ``path``, or return None if none exists."""
        latest = VersionedFolder(spark, path).current()
        if not latest.number:
            return None
        return cls(
            latest.number, latest.details["shards"], tuple(latest.details["owners"])
        )

    def place(self, records: DataFrame) -> DataFrame:
        """Add ``virtual_slot`` and ``shard`` columns derived from ``record_hash``."""
        slot = _virtual_slot(len(self.owners))
        shard = bigint_array_literal(self.owners)[slot].cast("int")
        return records.withColumns({"virtual_slot": slot, "shard": shard})


def measure_records(docs: DataFrame) -> DataFrame:
    """Return doc_id, size, text_crc32 and record_hash for each document in a single scan.

    The size is the UTF-8 byte length of the full text (0 if null) plus ``RECORD_OVERHEAD_BYTES``.
    Other columns are ignored.
    """
    size = octet_length(text_or_empty()).cast("long") + RECORD_OVERHEAD_BYTES
    checksum = crc32(text_or_empty().cast("binary")).alias("text_crc32")
    return stage(docs.select("doc_id", size.alias("size"), checksum, _record_hash()))


def rebalance(
    records: DataFrame,
    path: str,
    num_shards: int,
    virtual_slots: int = NUM_VIRTUAL_SLOTS,
    tolerance: float = BALANCE_TOLERANCE,
) -> SlotMap:
    """Create or update the slot map at ``path`` from the output of ``measure_records``.

    An existing map keeps its virtual slot count. A new version is published only if the map changes.
    """
    spark = records.sparkSession
    folder = VersionedFolder(spark, path)
    current_version = folder.current()
    current_map = SlotMap.load(spark, path)
    owners = current_map.owners if current_map else [None] * virtual_slots
    if not 0 < num_shards <= len(owners):
        raise ValueError(f"{len(owners)} virtual slots cannot fill {num_shards} shards")
    bytes_by_slot = dict(
        records.groupBy(_virtual_slot(len(owners))).agg(F.sum("size")).collect()
    )
    slot_sizes = [bytes_by_slot.get(slot, 0) for slot in range(len(owners))]
    new_owners = balance_slot_owners(slot_sizes, owners, num_shards, tolerance)
    if current_map and (new_owners, num_shards) == (
        current_map.owners,
        current_map.shards,
    ):
        return current_map
    new_version = folder.publish(
        current_version, [], shards=num_shards, owners=new_owners
    )
    return SlotMap(new_version.number, num_shards, new_owners)


def balance_slot_owners(
    slot_sizes: Sequence[int],
    owners: Sequence[int | None],
    num_shards: int,
    tolerance: float = BALANCE_TOLERANCE,
) -> tuple[int, ...]:
    """Reassign slots until the shards are approximately equal in size.

    Slots without a valid owner are assigned to the least-loaded shard, largest first, or
    round-robin if they are empty. Slots are then moved from overloaded shards to the least-loaded
    one as long as that reduces the imbalance.
    """
    owners, loads, shard_slots = (
        list(owners),
        [0] * num_shards,
        [[] for _ in range(num_shards)],
    )

    def assign_slot(slot: int, shard: int) -> None:
        owners[slot] = shard
        loads[shard] += slot_sizes[slot]
        if slot_sizes[slot]:
            insort(shard_slots[shard], (slot_sizes[slot], slot))

    def find_least_loaded_shard() -> int:
        return loads.index(min(loads))

    unassigned_slots = []
    for slot, owner in enumerate(owners):
        if owner is not None and owner < num_shards:
            assign_slot(slot, owner)
        else:
            unassigned_slots.append(slot)
    for slot in sorted(unassigned_slots, key=lambda slot: -slot_sizes[slot]):
        assign_slot(
            slot, find_least_loaded_shard() if slot_sizes[slot] else slot % num_shards
        )

    allowed_gap = tolerance * sum(slot_sizes) / num_shards
    while True:
        target = find_least_loaded_shard()
        gaps = [
            (loads[shard] - loads[target], shard)
            for shard in range(num_shards)
            if shard_slots[shard]
        ]
        gaps = [
            (gap, shard)
            for gap, shard in gaps
            if gap > max(allowed_gap, shard_slots[shard][0][0])
        ]
        if not gaps:
            return tuple(owners)
        gap, source = max(gaps)
        size, slot = shard_slots[source].pop(
            max(0, bisect_left(shard_slots[source], (gap // 2 + 1,)) - 1)
        )
        loads[source] -= size
        assign_slot(slot, target)


def assign_shards(records: DataFrame, slot_map: SlotMap) -> DataFrame:
    """Return doc_id, size, text_crc32, shard, position and virtual_slot for each measured record.

    Positions are zero-based and contiguous within a shard, ordered by virtual slot and then by id.
    Row numbers are computed per virtual slot, so no task holds an entire shard. Identical texts
    with different ids are distributed independently. Rows with the same id share a virtual slot and
    get adjacent positions, and rows with a null id are hashed by text. Empty input returns no rows.
    """
    assigned = slot_map.place(records)
    running_count = F.sum("count").over(
        Window.partitionBy("shard").orderBy("virtual_slot")
    )
    slot_counts = assigned.groupBy("shard", "virtual_slot").count()
    slot_offsets = slot_counts.select(
        "virtual_slot", (running_count - col("count")).alias("start")
    )
    slot_window = Window.partitionBy("virtual_slot").orderBy(
        "doc_id", "text_crc32", "size"
    )
    position = (col("start") + row_number().over(slot_window) - 1).alias("position")
    return assigned.join(broadcast(slot_offsets), "virtual_slot").select(
        "doc_id", "size", "text_crc32", "shard", position, "virtual_slot"
    )


def write_shards(docs: DataFrame, slot_map: SlotMap, path: str) -> None:
    """Publish the documents as Parquet partitioned by shard, with all input columns nested in ``row``.

    Spark splits large shards across multiple tasks and files.
    """
    assigned = slot_map.place(docs.select(row_struct(), _record_hash())).drop(
        "record_hash"
    )
    with VersionedFolder(docs.sparkSession, path).replacing(
        map_version=slot_map.version
    ) as output_path:
        assigned.hint("rebalance", "shard").write.partitionBy("shard").parquet(
            output_path
        )


def _record_hash() -> Column:
    id_hash = xxhash64(col("doc_id").cast("string"))
    text_hash = xxhash64(text_or_empty())
    return (
        when(col("doc_id").isNull(), text_hash).otherwise(id_hash).alias("record_hash")
    )


def _virtual_slot(virtual_slots: int) -> Column:
    return pmod("record_hash", lit(virtual_slots)).cast("int")
