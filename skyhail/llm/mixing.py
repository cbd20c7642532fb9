"""Interleave sources in target proportions using a proportionally fair (Pfair) schedule.

Each source is shuffled by a seeded hash and split into blocks of documents. Block j (zero-based) of
a source with weight w is released at slot floor(j / w) and due before slot ceil((j + 1) / w). Each
slot is assigned to the released block with the earliest deadline. After any number of slots, every
source with blocks remaining is therefore less than one block away from its exact share.

Weights are converted to integer shares of a period, after which the schedule repeats. Only one
period is computed, from the weights alone, and each document's slot is derived from its rank.
"""

from __future__ import annotations

import math
from collections.abc import Mapping
from fractions import Fraction
from itertools import accumulate
from statistics import median_low

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_min,
    array_repeat,
    broadcast,
    call_function,
    coalesce,
    col,
    least,
    lit,
    posexplode,
    row_number,
    shiftright,
    struct,
    transform,
    when,
    xxhash64,
)

from skyhail.llm.columns import (
    index_range,
    bigint_array_literal,
    let,
    create_literal_table,
    row_struct,
)
from skyhail.operators.joins import lookup_join
from skyhail.operators.lineage import checkpoint
from skyhail.session import get_shuffle_parallelism

BLOCK_ROWS = 4
SEED = 42
MAX_PERIOD = 10_000
SCARCITY_THRESHOLD = 0.1

Weights = Mapping[str | None, float]


def schedule_sources(
    docs: DataFrame,
    weights: Weights,
    block_rows: int = BLOCK_ROWS,
    seed: int = SEED,
    with_unnamed: bool = False,
    scarcity: float = SCARCITY_THRESHOLD,
) -> DataFrame:
    """Return each row's doc_id, source, weight, block, release, deadline, slot, position, selected.

    The mix ends at the first slot whose source is exhausted; a partial last block counts as a
    regular block. Documents before that slot are ``selected`` and have consecutive positions
    starting at 0; the rest are surplus. ``weight`` is the source's share of the slots.

    A source that lasts less than ``scarcity`` times as long as the median source does not end the
    mix: all of its documents are used and its later slots are skipped. With ``scarcity`` set to 0,
    the proportions are enforced no matter how little of the corpus is selected.

    The key None sets the weight of the null source. If ``with_unnamed`` is set, sources missing
    from ``weights`` are scheduled as a single source, weighted to spread their documents over the
    whole mix. Otherwise they are not selected and have a null schedule, like zero-weight sources.

    Text content does not affect the schedule. Null ids and duplicate rows are treated as regular
    documents, and rows with the same id get adjacent ranks. Other columns are ignored, and empty
    input gives empty output.
    """
    mix_args = weights, block_rows, seed, with_unnamed, scarcity
    scheduled = _assign_slots(docs.select("doc_id", "source"), *mix_args)
    return scheduled.select("row.*", *scheduled.drop("row").columns)


def mix_sources(
    docs: DataFrame,
    weights: Weights,
    block_rows: int = BLOCK_ROWS,
    seed: int = SEED,
    with_unnamed: bool = False,
    scarcity: float = SCARCITY_THRESHOLD,
) -> DataFrame:
    """Return the rows selected by ``schedule_sources``, with all columns, ordered by position.

    The end of the mix depends only on counts, so nearly all surplus rows are filtered out before
    any shuffle.
    """
    mix = _assign_slots(
        docs, weights, block_rows, seed, with_unnamed, scarcity, skip_surplus=True
    )
    return mix.where("selected").orderBy("position").select("row.*")


def to_integer_shares(weights: list[float], max_period: int = MAX_PERIOD) -> list[int]:
    """Return the smallest integers proportional to the positive ``weights``.

    If their sum would exceed ``max_period``, the weights are rounded to that many shares instead,
    with at least one share each.
    """
    exact_weights = [Fraction(str(weight)) for weight in weights]
    total = sum(exact_weights)
    period = min(
        math.lcm(*((weight / total).denominator for weight in exact_weights)),
        max_period,
    )
    shares = [max(1, round(weight / total * period)) for weight in exact_weights]
    divisor = math.gcd(*shares)
    return [share // divisor for share in shares]


def build_period_schedule(spark: SparkSession, shares: list[int]) -> DataFrame:
    """Build one period of the earliest-deadline-first schedule, with one row per slot.

    ``lane`` is an index into ``shares``, ``turn`` is the block's index within its lane, and
    ``offset`` is its slot within the period. Ties go to the lower lane.
    """
    period = sum(shares)
    share_by_lane = bigint_array_literal(shares or [1])

    def schedule_slot(state: Column, slot: Column) -> Column:
        def next_block(num_served: Column, lane: Column) -> Column:
            release, deadline = _release_and_deadline(
                num_served.cast("long"), share_by_lane[lane], period
            )
            return when(
                release <= slot, struct(deadline.alias("due"), lane.alias("lane"))
            )

        def update_state(next_lane: Column) -> Column:
            served = transform(
                state.served, lambda n, lane: n + (lane == next_lane).cast("int")
            )
            return _scheduler_state(served, array_append(state.lanes, next_lane))

        return let(array_min(transform(state.served, next_block)).lane, update_state)

    initial_state = _scheduler_state(array_repeat(lit(0), len(shares)), array())
    lanes = aggregate(index_range(lit(period)), initial_state, schedule_slot).lanes
    slots = spark.range(1, numPartitions=1).select(
        posexplode(lanes).alias("offset", "lane")
    )
    block_index = row_number().over(Window.partitionBy("lane").orderBy("offset")) - 1
    return slots.withColumn("turn", block_index)


def _scheduler_state(served: Column, lanes: Column) -> Column:
    return struct(served, lanes).cast("struct<served: array<int>, lanes: array<int>>")


def _release_and_deadline(
    block: Column, share: Column, period: int
) -> tuple[Column, Column]:
    """Return the release time and deadline of a block."""
    return _int_div(block * period, share), _int_div(
        (block + 1) * period + share - 1, share
    )


def _int_div(dividend: Column, divisor: Column | int) -> Column:
    return call_function("div", dividend, lit(divisor))


class _PeriodicSchedule:
    """Column expressions for the repeating schedule of lanes with the given ``shares``."""

    def __init__(self, spark: SparkSession, shares: list[int]) -> None:
        entries = sorted(
            build_period_schedule(spark, shares)
            .select("lane", "turn", "offset")
            .collect()
        )
        self.period = sum(shares)
        self.shares = bigint_array_literal(shares)
        self._offsets = bigint_array_literal([offset for _, _, offset in entries])
        self._firsts = bigint_array_literal([0, *accumulate(shares)])

    def slot(self, lane: Column, block: Column) -> Column:
        """Return the slot assigned to the given block of a lane."""
        index = (self._firsts[lane] + block % self.shares[lane]).cast("int")
        return _int_div(block, self.shares[lane]) * self.period + self._offsets[index]

    def rows_before(
        self, slot: Column, lane_sizes: list[int], block_rows: int
    ) -> Column:
        """Count the rows scheduled before ``slot``, given each lane's total row count."""
        size_by_lane = bigint_array_literal(lane_sizes)

        def add_lane_rows(acc: Column, lane: Column) -> Column:
            # A lane's served block count is its exact share of the slots, rounded down or up.
            min_served = _int_div(slot * self.shares[lane], self.period)
            num_served = min_served + (self.slot(lane, min_served) < slot).cast("long")
            return acc + least(num_served * block_rows, size_by_lane[lane])

        return aggregate(
            index_range(lit(len(lane_sizes))), lit(0).cast("long"), add_lane_rows
        )


def _assign_slots(
    docs: DataFrame,
    weights: Weights,
    block_rows: int,
    seed: int,
    with_unnamed: bool,
    scarcity: float,
    skip_surplus: bool = False,
) -> DataFrame:
    if block_rows < 1 or not all(0 <= weight < math.inf for weight in weights.values()):
        raise ValueError(
            "blocks need a row at least, and weights must be finite and not negative"
        )
    if not 0 <= scarcity <= 1:
        raise ValueError("the scarcity must be from 0 to 1")
    spark = docs.sparkSession
    configured_weights = list(weights.values())
    rows = _assign_random_buckets(docs, list(weights), seed)
    bucket_counts = checkpoint(rows.groupBy("source", "bucket").count())
    row_counts = dict(bucket_counts.groupBy("source").agg(F.sum("count")).collect())
    block_counts = {
        source: -(-num_rows // block_rows) for source, num_rows in row_counts.items()
    }

    source_weights, limiting_sources = _resolve_weights(
        configured_weights, block_counts, with_unnamed, scarcity
    )
    schedule = _PeriodicSchedule(
        spark, to_integer_shares(list(source_weights.values())) or [1]
    )
    lanes = [
        (i, source, block_counts[source], source in limiting_sources)
        for i, source in enumerate(source_weights)
    ]
    lanes = create_literal_table(
        spark, lanes, "lane int, source int, blocks bigint, ends boolean"
    )
    lane = col("lane")
    block = col("block")
    slot = col("slot")
    [(end_slot,)] = (
        lanes.where("ends").agg(F.min(schedule.slot(lane, col("blocks")))).collect()
    )

    offsets = _compute_bucket_offsets(bucket_counts)
    lanes = broadcast(lanes.select("source", "lane"))
    if skip_surplus:
        first_slot = schedule.slot(lane, _int_div(col("start"), block_rows))
        rows = _filter_to_bucket_limits(
            rows, offsets.join(lanes, "source").where(first_slot < lit(end_slot))
        )

    ranked = _rank_within_source(rows, offsets).join(lanes, "source", "left")
    ranked = ranked.withColumn(
        "block", when(lane.isNotNull(), _int_div(col("rank"), block_rows))
    )
    release, deadline = _release_and_deadline(
        block, schedule.shares[lane], schedule.period
    )
    rows_before = schedule.rows_before(
        slot, [row_counts[source] for source in source_weights], block_rows
    )
    return ranked.withColumn("slot", schedule.slot(lane, block)).select(
        "row",
        (schedule.shares[lane] / schedule.period).alias("weight"),
        "block",
        release.alias("release"),
        deadline.alias("deadline"),
        "slot",
        when(slot.isNotNull(), rows_before + col("rank") % block_rows).alias(
            "position"
        ),
        coalesce(slot < lit(end_slot), lit(False)).alias("selected"),
    )


def _resolve_weights(
    configured_weights: list[float],
    block_counts: dict[int, int],
    with_unnamed: bool,
    scarcity: float,
) -> tuple[dict[int, float], set[int]]:
    """Return each source's effective weight and the sources that end the mix when exhausted."""
    weights = {
        i: weight
        for i, weight in enumerate(configured_weights)
        if weight > 0 and i in block_counts
    }
    durations = {
        source: block_counts[source] / weight for source, weight in weights.items()
    }
    min_duration = scarcity * median_low(durations.values() or [0])
    limiting_sources = {
        source for source, duration in durations.items() if duration >= min_duration
    }
    if with_unnamed and (unnamed_id := len(configured_weights)) in block_counts:
        weights[unnamed_id] = block_counts[unnamed_id] / min(
            (durations[source] for source in limiting_sources), default=1
        )
    return weights, limiting_sources or set(weights)


def _null_safe_join_key(name: Column) -> Column:
    """Wrap a name in a struct join key. Null fields compare equal, so the null source joins too."""
    return struct(name.cast("string").alias("name")).alias("name")


def _assign_random_buckets(
    docs: DataFrame, source_names: list[str | None], seed: int
) -> DataFrame:
    """Add a random sort key (``lot``) to each row, and a ``bucket`` that range-partitions the keys.

    ``source`` is replaced by its index in ``source_names``; unlisted sources share the next index.
    """
    source_ids = create_literal_table(
        docs.sparkSession, enumerate(source_names), "source int, name string"
    )
    sort_key = xxhash64(lit(seed), "doc_id")
    bucket = shiftright(
        shiftright(sort_key, 32) * get_shuffle_parallelism(docs.sparkSession), 32
    )
    join_key = _null_safe_join_key(col("source"))
    source_id = coalesce("source", lit(len(source_names)))
    return (
        docs.select(
            row_struct(), join_key, sort_key.alias("lot"), bucket.alias("bucket")
        )
        .join(
            broadcast(source_ids.select("source", _null_safe_join_key(col("name")))),
            "name",
            "left",
        )
        .select("row", source_id.alias("source"), "lot", "bucket")
    )


def _compute_bucket_offsets(bucket_counts: DataFrame) -> DataFrame:
    """Return each bucket's ``start``: the rank of its first row within the source."""
    running_total = F.sum("count").over(Window.partitionBy("source").orderBy("bucket"))
    return bucket_counts.select(
        "source", "bucket", (running_total - col("count")).alias("start")
    )


def _filter_to_bucket_limits(rows: DataFrame, buckets: DataFrame) -> DataFrame:
    """Keep each source's rows up to its last entry in ``buckets``. Broadcasts a row per weight."""
    limits = broadcast(buckets.groupBy("source").agg(F.max("bucket").alias("last")))
    return rows.join(limits, "source").where(col("bucket") <= col("last")).drop("last")


def _rank_within_source(rows: DataFrame, offsets: DataFrame) -> DataFrame:
    """Add each row's ``rank`` by ``lot`` within its source, distributing each source over tasks."""
    # Break ties on the same id by row content, so ranks are deterministic across task retries.
    sort_keys = "lot", xxhash64(col("row").cast("string"))
    row_num = row_number().over(
        Window.partitionBy("source", "bucket").orderBy(*sort_keys)
    )
    joined = lookup_join(
        rows.withColumn("place", row_num), offsets, ["source", "bucket"], "left"
    )
    return joined.select(
        "row", "source", (col("start") + col("place") - 1).alias("rank")
    )
