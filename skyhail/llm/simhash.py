"""SimHash near-duplicate detection, using a grid index over per-segment bit counts.

Each fingerprint is split into segments, and the popcount of each segment is one coordinate of a
point. Flipping a bit moves the point by one step, so the Manhattan distance between two points is a
lower bound on their Hamming distance. Each point is indexed under all grid cells within half the
maximum distance, so points within range share a cell. An equi-join on the cell generates candidate
pairs, which are verified by exact Hamming distance.

Fingerprints are deduplicated before the join, so any number of exact duplicates is a single point.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_count,
    coalesce,
    col,
    concat_ws,
    count,
    explode,
    expr,
    first,
    lower,
    lpad,
    struct,
    xxhash64,
)

from skyhail.llm.batches import (
    WordBatch,
    counts_to_offsets,
    concat_ranges,
    slice_text_batches,
)
from skyhail.llm.columns import (
    select_id_and_text,
    bigint_array_literal,
    text_or_empty,
    row_struct,
)
from skyhail.llm.components import component_roots
from skyhail.operators.joins import lookup_join, shuffled_lookup_join
from skyhail.operators.lineage import stage

FINGERPRINT_BITS = 64
SHINGLE_WORDS = 3
MAX_HAMMING_DISTANCE = 2
# With two bits per segment, about 1 in 10^10 pairs of unrelated fingerprints becomes a candidate.
NUM_SEGMENTS = 32

SLICE_BYTES = 1 << 20


def find_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_HAMMING_DISTANCE,
    num_segments: int = NUM_SEGMENTS,
) -> DataFrame:
    """Return doc_id, the hex fingerprint and component_id for each row.

    Fingerprints within Hamming distance ``max_distance`` are linked, and component_id is the
    minimum id in the resulting connected component.

    Texts are ASCII-lowercased and never truncated. A text shorter than a shingle counts as one
    shingle. Null and empty texts have fingerprint zero and are matched like any other. Duplicate
    rows are preserved, and sharing an id does not link rows. A row with a null id gets the minimum
    id in its component, or null if there is none. Other columns are ignored. Empty input returns
    no rows.
    """
    components = _assign_components(docs, shingle_words, max_distance, num_segments)
    return components.select(
        "member.doc_id",
        lower(lpad(F.hex("fingerprint"), FINGERPRINT_BITS // 4, "0")).alias(
            "fingerprint"
        ),
        col("leader.doc_id").alias("component_id"),
    )


def drop_near_copies(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_HAMMING_DISTANCE,
    num_segments: int = NUM_SEGMENTS,
) -> DataFrame:
    """Keep the row with the minimum id in each ``find_near_duplicates`` component, with all columns.

    Ties between rows with the same id and text are broken arbitrarily. Texts are not shuffled if
    the duplicates' keys are small enough to broadcast; otherwise a salted join is used.
    """
    components = _assign_components(docs, shingle_words, max_distance, num_segments)
    is_leader = F.max(col("member") == col("leader")).alias("leads")
    members = components.groupBy(_join_key(col("member"))).agg(
        is_leader, count("*").alias("count")
    )
    duplicates = stage(members.where(~col("leads") | (col("count") > 1)))
    keyed_docs = docs.select(
        row_struct(), _join_key(_member_key(xxhash64(text_or_empty())))
    )
    deduplicated = lookup_join(
        keyed_docs, duplicates.select("key"), ["key"], "anti"
    ).select("row")
    duplicate_leader_keys = duplicates.where("leads").select("key")
    if not duplicate_leader_keys.isEmpty():
        leader_rows = lookup_join(keyed_docs, duplicate_leader_keys, ["key"], "semi")
        deduplicated = deduplicated.union(
            leader_rows.groupBy("key").agg(first("row")).drop("key")
        )
    return deduplicated.select("row.*")


def fingerprint_documents(
    docs: DataFrame, shingle_words: int = SHINGLE_WORDS
) -> DataFrame:
    """Return doc_id, text_hash and the SimHash ``fingerprint`` (a bigint) for each row."""
    if shingle_words < 1:
        raise ValueError("a shingle needs a word at least")

    def fingerprint_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in slice_text_batches(batches, SLICE_BYTES):
            fingerprints = pa.array(_compute_fingerprints(batch["text"], shingle_words))
            yield batch.drop_columns("text").append_column("fingerprint", fingerprints)

    texts = select_id_and_text(docs).withColumn("text_hash", xxhash64("text"))
    return texts.mapInArrow(
        fingerprint_batches, "doc_id long, text_hash long, fingerprint long"
    )


def find_similar_fingerprint_pairs(
    fingerprints: DataFrame,
    max_distance: int = MAX_HAMMING_DISTANCE,
    num_segments: int = NUM_SEGMENTS,
) -> DataFrame:
    """Return all (``high``, ``low``) pairs of distinct fingerprints within ``max_distance`` bits.

    The number of cells per point grows as ``num_segments`` to the power of half the distance, so
    distances above 2 are cheaper with fewer segments.
    """
    if num_segments not in (2, 4, 8, 16, 32) or max_distance < 0:
        raise ValueError(
            "segments must be 2, 4, 8, 16 or 32, and the distance not negative"
        )
    points = (
        fingerprints.select("fingerprint")
        .distinct()
        .withColumn("cell", _grid_cell(num_segments))
    )
    high_cells = _explode_neighbour_cells(points, max_distance // 2, num_segments).toDF(
        "high", "cell"
    )
    low_cells = _explode_neighbour_cells(
        points, (max_distance + 1) // 2, num_segments
    ).toDF("low", "cell")
    is_within_distance = bit_count(col("high").bitwiseXOR(col("low"))) <= max_distance
    # Force a sort-merge join: Spark's size estimate assumes one cell per point, so it would
    # otherwise broadcast all the exploded cells.
    candidates = high_cells.join(low_cells.hint("merge"), "cell")
    pairs = candidates.where((col("high") > col("low")) & is_within_distance)
    return pairs.select("high", "low").distinct()


def _assign_components(
    docs: DataFrame, shingle_words: int, max_distance: int, num_segments: int
) -> DataFrame:
    """Return each row's fingerprint, ``member`` key and ``leader`` (its component's minimum member).

    Every table here grows with the corpus, so none is broadcast: it would have to fit on the driver.
    """
    fingerprints = stage(fingerprint_documents(docs, shingle_words))
    fingerprints = fingerprints.select("fingerprint", _member_key(col("text_hash")))
    roots = component_roots(
        find_similar_fingerprint_pairs(fingerprints, max_distance, num_segments)
    )
    fingerprint_groups = stage(
        fingerprints.groupBy("fingerprint")
        .agg(F.min("member").alias("first"), count("*").alias("members"))
        .join(
            roots.withColumnRenamed("node", "fingerprint").hint("merge"),
            "fingerprint",
            "left",
        )
        .withColumn("component", coalesce("root", "fingerprint"))
    )
    leaders = stage(
        fingerprint_groups.groupBy("component")
        .agg(F.min("first").alias("leader"), F.sum("members").alias("members"))
        .where(col("members") > 1)
        .drop("members")
    )
    leader_lookup = shuffled_lookup_join(
        fingerprint_groups.select("fingerprint", "component"), leaders, ["component"]
    )
    components = shuffled_lookup_join(
        fingerprints, stage(leader_lookup.drop("component")), ["fingerprint"], "left"
    )
    return components.withColumn("leader", coalesce("leader", "member"))


def _member_key(text_hash: Column) -> Column:
    """Build a row key that tolerates null or duplicate ids. It sorts by id, with nulls last."""
    doc_id = col("doc_id").cast("long")
    fields = (
        doc_id.isNull().alias("nameless"),
        doc_id.alias("doc_id"),
        text_hash.alias("text_hash"),
    )
    return struct(*fields).alias("member")


def _join_key(member: Column) -> Column:
    """Serialize a member key as a string join key.

    Spark would cast a struct key to match the stored one, which causes an extra shuffle.
    """
    return concat_ws(":", member.doc_id, member.text_hash).alias("key")


def _grid_cell(num_segments: int) -> Column:
    """Encode the per-segment popcounts as the digits of a single cell id."""
    segment_bits = FINGERPRINT_BITS // num_segments
    digits = (
        f"bit_count(shiftright(fingerprint, {axis * segment_bits}) & {(1 << segment_bits) - 1}L)"
        f" * {(segment_bits + 1) ** axis}L"
        for axis in range(num_segments)
    )
    return expr(" + ".join(digits))


def _explode_neighbour_cells(
    points: DataFrame, radius: int, num_segments: int
) -> DataFrame:
    """Explode each fingerprint into one row per cell within Manhattan distance ``radius``."""
    radix = FINGERPRINT_BITS // num_segments + 1
    cell_offsets = [0] + [
        sign * radix**axis for axis in range(num_segments) for sign in (-1, 1)
    ]
    coordinate = f"(cell DIV abs(move)) % {radix} + sign(move)"
    in_bounds = expr(
        f"CASE move WHEN 0 THEN true ELSE {coordinate} BETWEEN 0 AND {radix - 1} END"
    )
    for step in range(radius):
        neighbours = points.withColumn(
            "move", explode(bigint_array_literal(cell_offsets))
        ).where(in_bounds)
        neighbours = neighbours.select(
            "fingerprint", (col("cell") + col("move")).alias("cell")
        )
        points = neighbours.distinct() if step else neighbours
    return points


def _compute_fingerprints(texts: pa.Array, shingle_words: int) -> np.ndarray:
    """Compute each text's SimHash: a bit is set if it is set in over half of the shingle hashes."""
    words = WordBatch.of(pc.ascii_lower(texts))
    shingle_lengths = np.minimum(words.counts, shingle_words)
    shingle_counts = np.where(
        shingle_lengths > 0, words.counts - shingle_lengths + 1, 0
    )
    hashes = words.run_hashes(
        concat_ranges(words.bounds[:-1], shingle_counts),
        np.repeat(shingle_lengths, shingle_counts),
    )

    has_words = shingle_counts > 0
    starts = counts_to_offsets(shingle_counts)[:-1][has_words]
    thresholds = shingle_counts[has_words] // 2
    fingerprints = np.zeros(len(texts), np.uint64)
    for bit in range(FINGERPRINT_BITS):
        votes = np.add.reduceat((hashes >> bit) & 1, starts)
        fingerprints[has_words] |= (votes > thresholds).astype(np.uint64) << bit
    return fingerprints.view(np.int64)
