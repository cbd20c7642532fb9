"""Partition the bigrams (adjacent word pairs) of a corpus into buckets, identified by ``cell``.

Words are encoded as 64-bit codes: a fixed number of the most frequent use their frequency rank,
and all others use their hash. A bigram is partitioned by its larger code, which is its rarer word.
This avoids skew: a frequent word's bigrams spread over all cells, while a rare word is seldom
needed in more than one.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import accumulate

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_repeat,
    arrays_zip,
    col,
    flatten,
    inline,
    zip_with,
)

from skyhail.llm.batches import (
    to_list_array,
    find_run_starts,
    slice_text_batches,
    find_word_spans,
)
from skyhail.llm.hashing import hash_spans, avalanche
from skyhail.operators.lineage import stage
from skyhail.session import get_shuffle_parallelism

MAX_RANKED_WORDS = 1 << 19
TOKENS_PER_CELL = 2_500_000
SLICE_BYTES = 4 << 20

# Sentinel hash for the end-of-text token.
END_TOKEN_HASH = (1 << 63) - 1
# A word of up to this many bytes can be packed into a 64-bit integer along with its length.
SHORT_WORD_BYTES = 7

PAIR_COLUMNS = ("context", "word", "count")


@dataclass(frozen=True)
class PairPartitioner:
    """Encodes and partitions the bigrams of a corpus. ``texts`` has doc_id, text and held_out.

    ASCII letters are lowercased. The end-of-text token also serves as the context of a text's
    first word. Per-cell results for a word or a document are merged in one of ``homes`` reduce
    partitions. Every cell may write to every one of them, so their number depends only on the
    corpus size and the core count.
    """

    texts: DataFrame
    ranked: Broadcast
    cells: int
    homes: int

    @classmethod
    def of(
        cls,
        texts: DataFrame,
        cell_tokens: int = TOKENS_PER_CELL,
        ranked_words: int = MAX_RANKED_WORDS,
    ) -> PairPartitioner:
        """Count all words and broadcast the hashes of up to ``ranked_words`` most frequent ones."""
        spark = texts.sparkSession
        token_counts = stage(_count_tokens(texts))
        # Safe to collect: n tokens have fewer than sqrt(2n) distinct frequencies.
        histogram = sorted(token_counts.groupBy("uses").count().collect(), reverse=True)
        total_tokens = sum(frequency * num_words for frequency, num_words in histogram)
        cumulative_words = accumulate(num_words for _, num_words in histogram)
        excluded_freqs = (
            row.uses
            for row, n in zip(histogram, cumulative_words, strict=True)
            if n > ranked_words
        )
        top_words = token_counts.where(col("uses") > next(excluded_freqs, 0)).toArrow()
        hashes = top_words.sort_by([("uses", "descending"), ("hash", "ascending")])[
            "hash"
        ].to_numpy()
        min_partitions = math.ceil(total_tokens / cell_tokens)
        num_cells = max(min_partitions, get_shuffle_parallelism(spark))
        num_reducers = max(min_partitions, spark.sparkContext.defaultParallelism)
        return cls(texts, spark.sparkContext.broadcast(hashes), num_cells, num_reducers)

    def deal(self, per_document: bool) -> DataFrame:
        """Return context, word, count, held_out and cell, plus doc_id if ``per_document``.

        Identical bigrams are pre-aggregated into one row within each slice of a task's input.
        """
        packed_df = self.bundles(per_document)
        metadata_cols = [
            flatten(zip_with(name, "run", array_repeat)).alias(name)
            for name in packed_df.drop("cell", "run", *PAIR_COLUMNS).columns
        ]
        return packed_df.select(
            inline(arrays_zip(*PAIR_COLUMNS, *metadata_cols)), "cell"
        )

    def bundles(self, per_document: bool) -> DataFrame:
        """Return the bigram counts packed into array columns, with one row per slice and cell.

        With one row per bigram, row overhead would dominate shuffle size and, even more, run time.
        Bigrams with the same held_out and doc_id are contiguous, so those columns are run-length
        encoded, with the lengths in ``run``.
        """
        ranked_hashes, num_cells = self.ranked, self.cells

        def count_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            rank_index = pd.Index(ranked_hashes.value)
            for batch in slice_text_batches(batches, SLICE_BYTES):
                yield from _count_pairs(
                    batch, rank_index, num_cells, per_document
                ).to_batches()
                # Arrow would otherwise retain the slice's memory for the lifetime of the worker.
                pa.default_memory_pool().release_unused()

        pair_ddl = "context array<long>, word array<long>, count array<int>"
        doc_id_ddl = ", doc_id array<long>" if per_document else ""
        run_ddl = f"held_out array<boolean>{doc_id_ddl}, run array<int>"
        return self.texts.mapInArrow(
            count_partition, f"cell int, {pair_ddl}, {run_ddl}"
        )


class CodeIndex:
    """Index over distinct word codes. Most tokens have a rank, so they skip the hash table."""

    def __init__(self, codes: np.ndarray) -> None:
        self._by_rank = np.full(MAX_RANKED_WORDS + 1, -1)
        self._by_rank[np.minimum(codes, MAX_RANKED_WORDS)] = np.arange(len(codes))
        self._by_hash = pd.Index(codes)

    def positions(self, codes: np.ndarray) -> np.ndarray:
        """Return the position of each code, or -1 if it is not in the index."""
        indices = self._by_rank.take(codes, mode="clip")
        hashed_idx = np.flatnonzero(codes >= MAX_RANKED_WORDS)
        indices[hashed_idx] = self._by_hash.get_indexer(codes[hashed_idx])
        return indices


def get_distinct_codes(*arrays: np.ndarray) -> np.ndarray:
    """Return the sorted distinct codes across all arrays."""
    seen = np.zeros(MAX_RANKED_WORDS + 1, bool)
    for codes in arrays:
        seen[np.minimum(codes, MAX_RANKED_WORDS)] = True
    hashes = pd.unique(
        np.concatenate([codes[codes >= MAX_RANKED_WORDS] for codes in arrays])
    )
    return np.append(np.flatnonzero(seen[:-1]), np.sort(hashes))


def hash_partition_keys(keys: np.ndarray, num_partitions: int) -> np.ndarray:
    """Hash 64-bit keys uniformly to partition IDs in ``[0, num_partitions)``."""
    return (avalanche(keys.view(np.uint64)) % num_partitions).astype(
        np.min_scalar_type(num_partitions)
    )


def pack_rows_by_group(
    table: pa.Table, group_col: str, group_ids: np.ndarray
) -> pa.Table:
    """Return one row per group, with its ID in ``group_col`` and its rows as array columns."""
    if (group_ids[1:] < group_ids[:-1]).any():
        order = group_ids.argsort(kind="stable")
        table, group_ids = table.take(order), group_ids[order]
    starts = find_run_starts(group_ids)
    sizes = np.diff(starts, append=len(group_ids))
    arrays = (to_list_array(column.combine_chunks(), sizes) for column in table.columns)
    return pa.table(
        [group_ids[starts].astype(np.int32), *arrays], [group_col, *table.column_names]
    )


def unpack_rows(packed: pa.Table | pa.RecordBatch, *columns: str) -> pa.Table:
    """Flatten equal-length array columns into one row per element."""
    return pa.table({name: pc.list_flatten(packed[name]) for name in columns})


def _tokens(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the distinct token hashes, each token's index into them, and token counts per text.

    Words are deduplicated by integer key, which is much faster than comparing strings. A long
    word's key is its hash with the lowest bit set. A short word's key holds its bytes in the high
    bits and twice its length in the low byte, so each distinct short word is hashed only once.
    """
    data, starts, stops, text_offsets = find_word_spans(pc.ascii_lower(texts))
    lengths = (stops - starts).view(np.uint64)
    keys = np.ndarray(len(data), "<u8", np.pad(data, (0, 8)), strides=1)[starts]
    keys <<= 64 - (np.minimum(lengths, SHORT_WORD_BYTES) << 3)
    keys |= lengths << 1
    long_idx = np.flatnonzero(lengths > SHORT_WORD_BYTES)
    keys[long_idx] = hash_spans(data, starts[long_idx], stops[long_idx]) | 1

    token_ids, hashes = pd.factorize(keys, size_hint=len(keys) // 4)
    short_idx = np.flatnonzero(hashes & 1 == 0)
    key_bytes = hashes.view(np.uint8)
    ends = 8 * short_idx + 8
    hashes[short_idx] = hash_spans(
        key_bytes, ends - key_bytes[8 * short_idx] // 2, ends
    )
    token_ids = np.insert(token_ids, text_offsets[1:], len(hashes))
    return (
        np.append((hashes >> 1).view(np.int64), END_TOKEN_HASH),
        token_ids,
        np.diff(text_offsets) + 1,
    )


def _count_tokens(texts: DataFrame) -> DataFrame:
    """Return each token's ``hash`` and frequency (``uses``), exploding only after the shuffle."""
    num_partitions = get_shuffle_parallelism(texts.sparkSession)

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_text_batches(batches, SLICE_BYTES):
            hashes, token_ids, _ = _tokens(batch["text"])
            counts = pa.table(
                {"hash": hashes, "count": np.bincount(token_ids).astype(np.int32)}
            )
            yield from pack_rows_by_group(
                counts, "home", hash_partition_keys(hashes, num_partitions)
            ).to_batches()

    packed_df = texts.select("text").mapInArrow(
        count_partition, "home int, hash array<long>, count array<int>"
    )
    exploded_df = packed_df.repartition(num_partitions, "home").select(
        "home", inline(arrays_zip("hash", "count"))
    )
    return (
        exploded_df.groupBy("home", "hash")
        .agg(F.sum("count").alias("uses"))
        .drop("home")
    )


def _count_pairs(
    batch: pa.RecordBatch, rank_index: pd.Index, num_cells: int, per_document: bool
) -> pa.Table:
    hashes, token_ids, lengths = _tokens(batch["text"])
    ranks = rank_index.get_indexer(hashes)
    codes, code_indices = np.unique(
        np.where(ranks < 0, hashes, ranks), return_inverse=True
    )
    word_ids = code_indices[token_ids]

    metadata = batch.select(["held_out", "doc_id"] if per_document else ["held_out"])
    dict_indices = (
        metadata.columns[-1].dictionary_encode(null_encoding="encode").indices
    )
    _, first_rows, group_ids = np.unique(
        dict_indices, return_index=True, return_inverse=True
    )
    bits = len(codes).bit_length()
    shape = (len(first_rows), 1 << bits, 1 << bits)
    mask = (1 << bits) - 1
    keys = np.ravel_multi_index(
        (np.repeat(group_ids, lengths), np.roll(word_ids, 1), word_ids), shape
    )
    keys, counts = np.unique(keys, return_counts=True)

    cell_ids = hash_partition_keys(codes, num_cells)[
        np.maximum(keys >> bits & mask, keys & mask)
    ]
    order = cell_ids.argsort(kind="stable")
    keys = keys[order]
    counts = counts.astype(np.int32)[order]
    cell_ids = cell_ids[order]
    pairs = pa.table(
        [codes[keys >> bits & mask], codes[keys & mask], counts], PAIR_COLUMNS
    )
    starts = find_run_starts(cell_ids, keys >> 2 * bits)
    runs = pa.table(metadata).take(first_rows[keys[starts] >> 2 * bits])
    runs = runs.append_column(
        "run", pa.array(np.diff(starts, append=len(keys)), pa.int32())
    )
    pairs = pack_rows_by_group(pairs, "cell", cell_ids)
    runs = pack_rows_by_group(runs, "cell", cell_ids[starts])
    return pa.table(
        pairs.columns + runs.columns[1:], pairs.column_names + runs.column_names[1:]
    )
