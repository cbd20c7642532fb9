"""Exact substring deduplication with sharded Aho-Corasick automata.

Documents are hash-partitioned into shards of a few megabytes, which is the only shuffle of the
corpus. Each shard builds automata for just the recurring phrases it contains, so the work stays
linear in the corpus size regardless of how many phrases recur. Four steps reuse that shuffle:

1. Each word window selects an anchor, its sub-phrase with the minimum hash (a minimizer). Identical
   windows have the same anchor and adjacent windows usually share one, so counting anchors prunes
   most windows cheaply.
2. Windows with a recurring anchor are counted by a 96-bit key. This confirms which are duplicates
   and locates the first occurrence of each.
3. The shard with the first occurrence extracts its text once, and a join distributes it to every
   shard that needs it.
4. Each shard compiles its passages into automata and scans all its documents. Text is removed only
   on an exact word-for-word match with an earlier passage.

Each shard emits each distinct anchor and window only once. This limits skew: even a passage that
appears in every document produces just one row per shard for its key.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import partial
from operator import itemgetter

import ahocorasick
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import Column, DataFrame, GroupedData, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    bit_or,
    col,
    count,
    expr,
    first,
    lit,
    octet_length,
    pmod,
    struct,
    xxhash64,
)

from skyhail.llm.batches import (
    WordBatch,
    to_binary_array,
    to_list_array,
    concat_ranges,
    find_run_starts,
)
from skyhail.llm.columns import select_id_and_text
from skyhail.llm.hashing import avalanche
from skyhail.session import get_shuffle_parallelism

WINDOW_WORDS = 20
SHARD_BYTES = 4 << 20
# An automaton uses about 60 bytes per word. It scans a state's transitions linearly, so each word
# is mapped to one letter of a small alphabet.
AUTOMATON_WORDS = 1 << 20
ALPHABET_SIZE = 16

# Passages are extracted in tiles of this many windows, one per bit of the tile's mask.
TILE_SIZE = 64

RESULT_SCHEMA = (
    "doc_id long, n_words long, n_removed long, "
    "removed array<struct<start: long, stop: long>>, text string"
)


def remove_repeated_passages(
    docs: DataFrame,
    window_words: int = WINDOW_WORDS,
    shard_bytes: int = SHARD_BYTES,
    automaton_words: int = AUTOMATON_WORDS,
) -> DataFrame:
    """Return each row's doc_id, n_words, n_removed, ``removed`` word spans and remaining ``text``.

    A word is removed if it is part of a window of ``window_words`` consecutive words that also
    starts earlier, either in a document with a smaller id or in the same document. Windows are
    matched against the original input. The remaining words are joined with single spaces.

    Null and empty texts have no words, and long texts are never truncated. Null ids sort last. Rows
    with the same id are ordered by text, so a duplicate row's passages are kept only in its first
    copy. Other columns are ignored. Empty input returns no rows.
    """
    if not 0 < window_words <= automaton_words:
        raise ValueError("a window needs a word at least, and an automaton a window")
    texts = select_id_and_text(docs)
    [(total_bytes,)] = texts.agg(F.sum(octet_length("text") + 8)).collect()
    num_shards = max(
        math.ceil((total_bytes or 0) / shard_bytes),
        2 * get_shuffle_parallelism(docs.sparkSession),
    )
    corpus = _ShardedCorpus(texts, num_shards, window_words)
    requests = _build_window_requests(corpus, _find_recurring_anchors(corpus))
    remove_matches = partial(_remove_matches, automaton_words=automaton_words)
    return corpus.meet(_fetch_passages(corpus, requests), remove_matches, RESULT_SCHEMA)


@dataclass(frozen=True)
class _ShardedCorpus:
    """Documents partitioned by shard. Every step uses the same shuffle, so Spark runs it once."""

    texts: DataFrame
    shards: int
    window: int

    def shard_of(self, id_col: str) -> Column:
        return pmod(xxhash64(id_col), lit(self.shards)).cast("int")

    def by_shard(self) -> GroupedData:
        return self.texts.withColumn("shard", self.shard_of("doc_id")).groupBy("shard")

    def meet(self, df: DataFrame, func: Callable, schema: str) -> DataFrame:
        """Cogroup the corpus with ``df`` by shard and apply ``func`` to each group."""
        window = self.window
        cogrouped = self.by_shard().cogroup(df.groupBy("shard"))
        return cogrouped.applyInArrow(
            lambda docs, rows: func(_Shard.of(docs, window), rows), schema
        )


def _find_recurring_anchors(corpus: _ShardedCorpus) -> DataFrame:
    """Return each shard's anchors whose windows may occur more than once in the corpus."""
    window = corpus.window
    anchors = corpus.by_shard().applyInArrow(
        lambda docs: _list_anchors(_Shard.of(docs, window), docs["shard"][0]),
        "shard int, anchor long, repeats boolean",
    )
    is_recurring = col("repeats") | (count("*").over(Window.partitionBy("anchor")) > 1)
    return (
        anchors.withColumn("recurs", is_recurring)
        .where("recurs")
        .select("shard", "anchor")
    )


def _build_window_requests(corpus: _ShardedCorpus, anchors: DataFrame) -> DataFrame:
    """Return the ``shard`` and ``offset`` of each recurring window's first occurrence.

    There is one row per window and ``reader``, a shard that contains a later occurrence.
    """
    windows = (
        corpus.meet(anchors, _list_windows, "hash long, details long, doc_id long")
        .repartition("hash")
        .selectExpr(
            "hash",
            "details & 4294967295 AS tag",
            "doc_id",
            "int(shiftrightunsigned(details, 33)) AS offset",
            "getbit(details, 32) = 1 AS repeats",
        )
    )
    location = struct("doc_id", "offset")
    window_spec = Window.partitionBy("hash", "tag").orderBy(
        asc_nulls_last("doc_id"), "offset"
    )
    first_location = first(location).over(
        window_spec.rowsBetween(Window.unboundedPreceding, 0)
    )
    duplicates = windows.withColumn("first", first_location).where(
        col("repeats") | (location != col("first"))
    )
    source_shard = corpus.shard_of("first.doc_id")
    reader_shard = corpus.shard_of("doc_id")
    return duplicates.select(
        source_shard.alias("shard"), reader_shard.alias("reader"), "first.offset"
    )


def _fetch_passages(corpus: _ShardedCorpus, requests: DataFrame) -> DataFrame:
    """Return the text tiles for each reader ``shard``, with a ``mask`` of its requested windows."""
    tiles = (
        requests.repartition("shard", "reader", expr(f"offset DIV {TILE_SIZE}"))
        .groupBy("shard", "reader", expr(f"offset DIV {TILE_SIZE} AS tile"))
        .agg(expr(f"bit_or(shiftleft(1L, offset % {TILE_SIZE})) AS mask"))
        # The join below implies this filter. Applying it to both branches lets them share a shuffle.
        .where("shard IS NOT NULL AND tile IS NOT NULL")
    )
    requested_tiles = tiles.groupBy("shard", "tile").agg(bit_or("mask").alias("mask"))
    passages = corpus.meet(
        requested_tiles,
        _extract_passages,
        "shard int, tile long, start long, passage string",
    )
    return tiles.join(passages, ["shard", "tile"]).selectExpr(
        "reader AS shard",
        "reader = shard AS is_own",
        "tile",
        "mask",
        "start",
        "passage",
    )


@dataclass(frozen=True)
class _Shard:
    """A shard's documents in corpus order. Windows are identified by word offset in the shard."""

    doc_ids: pa.Array
    words: WordBatch
    window: int

    @classmethod
    def of(cls, docs: pa.Table, window: int) -> _Shard:
        docs = docs.sort_by([("doc_id", "ascending"), ("text", "ascending")])
        return cls(docs["doc_id"].combine_chunks(), WordBatch.of(docs["text"]), window)

    def windows(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the offset, anchor and hash of every window."""
        word_hashes = self.words.hashes()
        offsets = self.words.window_starts(self.window)
        anchor_words = math.ceil(0.4 * self.window)
        phrase_hashes = avalanche(
            _rolling_reduce(word_hashes, anchor_words, _extend_hash)
        )
        anchors = _rolling_reduce(
            phrase_hashes, self.window - anchor_words + 1, np.minimum
        )
        window_hashes = _rolling_reduce(word_hashes, self.window, _extend_hash)
        return (
            offsets,
            anchors[offsets].view(np.int64),
            window_hashes[offsets].view(np.int64),
        )

    def document_at(self, offsets: np.ndarray) -> np.ndarray:
        return self.words.bounds.searchsorted(offsets, "right") - 1


def _rolling_reduce(values: np.ndarray, length: int, combine: Callable) -> np.ndarray:
    """Reduce each sliding window of ``length`` values from left to right."""
    num_windows = max(len(values) - length + 1, 0)
    acc = values[:num_windows].copy()
    for step in range(1, length):
        combine(acc, values[step : step + num_windows], out=acc)
    return acc


def _extend_hash(so_far: np.ndarray, following: np.ndarray, out: np.ndarray) -> None:
    np.multiply(so_far, np.uint64(0x9E3779B97F4A7C15), out=out)
    out += following


def _list_anchors(shard: _Shard, shard_id: pa.Scalar) -> pa.Table:
    """Return a shard's distinct anchors, flagging those with a window that repeats in the shard."""
    _, anchors, hashes = shard.windows()
    distinct_anchors = pc.unique(anchors[find_run_starts(anchors)])
    sorted_hashes = np.sort(hashes)
    is_repeated = pc.is_in(
        hashes, pa.array(sorted_hashes[1:][sorted_hashes[1:] == sorted_hashes[:-1]])
    )
    has_repeats = pc.is_in(distinct_anchors, pa.array(anchors).filter(is_repeated))
    return pa.table(
        {
            "shard": pa.repeat(shard_id, len(distinct_anchors)),
            "anchor": distinct_anchors,
            "repeats": has_repeats,
        }
    )


def _list_windows(shard: _Shard, recurring: pa.Table) -> pa.Table:
    """Return the first occurrence in the shard of each distinct window with a recurring anchor.

    This is the largest shuffle, so rows are emitted in corpus order, which compresses best.
    ``details`` bit-packs the offset, whether the window repeats in this shard, and the low 32 bits
    of its anchor.
    """
    offsets, anchors, hashes = shard.windows()
    candidates = np.flatnonzero(pc.is_in(anchors, recurring["anchor"]))
    _, first_indices, counts = np.unique(
        hashes[candidates], return_index=True, return_counts=True
    )
    order = np.argsort(first_indices)
    first_indices = candidates[first_indices[order]]
    is_repeated = counts[order] > 1
    return pa.table(
        {
            "hash": hashes[first_indices],
            "details": (2 * offsets[first_indices] + is_repeated) << 32
            | anchors[first_indices] & 0xFFFFFFFF,
            "doc_id": shard.doc_ids.take(shard.document_at(offsets[first_indices])),
        }
    )


def _unpack_tile_masks(tiles: pa.Table) -> np.ndarray:
    """Unpack the bitmasks into a boolean matrix with one row per tile and one column per window."""
    return (tiles["mask"].to_numpy()[:, None] >> np.arange(TILE_SIZE) & 1).astype(bool)


def _extract_passages(shard: _Shard, tiles: pa.Table) -> pa.Table:
    """Return each tile's text from its first to its last requested window, and its start offset."""
    is_requested = _unpack_tile_masks(tiles)
    skip_before = is_requested.argmax(axis=1)
    skip_after = is_requested[:, ::-1].argmax(axis=1)
    starts = tiles["tile"].to_numpy() * TILE_SIZE + skip_before
    lengths = TILE_SIZE - skip_before - skip_after + shard.window - 1
    passages = shard.words.joined(concat_ranges(starts, lengths), lengths)
    return pa.table(
        {
            "shard": tiles["shard"],
            "tile": tiles["tile"],
            "start": starts,
            "passage": passages,
        }
    )


def _find_duplicate_offsets(
    shard: _Shard, passages: pa.Table, automaton_words: int
) -> Iterator[np.ndarray]:
    """Yield the offsets of all matches of the requested windows, excluding first occurrences."""
    phrases = WordBatch.of(passages["passage"])
    window = shard.window
    passage_indices, bit = np.nonzero(_unpack_tile_masks(passages))
    tile, passage_starts, is_local = (
        passages[n].to_numpy()[passage_indices] for n in ("tile", "start", "is_own")
    )
    starts = phrases.bounds[passage_indices] + tile * TILE_SIZE + bit - passage_starts
    source_offsets = np.where(is_local, tile * TILE_SIZE + bit, -1)

    encoded = pa.concat_arrays(
        [phrases.values(), shard.words.values()]
    ).dictionary_encode()
    phrase_word_ids, corpus_word_ids = np.split(
        encoded.indices.to_numpy(), [len(phrases)]
    )
    # Words absent from all phrases come last in the dictionary and map to one reserved letter.
    in_phrases = corpus_word_ids <= phrase_word_ids.max(initial=-1)
    corpus_letters = _encode_as_letters(
        np.where(in_phrases, corpus_word_ids % ALPHABET_SIZE, ALPHABET_SIZE)
    )
    phrase_letters = _encode_as_letters(phrase_word_ids % ALPHABET_SIZE)
    batch_size = automaton_words // window
    for batch_offset in range(0, len(starts), batch_size):
        pattern_starts = starts[batch_offset : batch_offset + batch_size]
        automaton = ahocorasick.Automaton()
        for start in pattern_starts.tolist():
            automaton.add_word(phrase_letters[start : start + window], None)
        automaton.make_automaton()
        ends = np.fromiter(map(itemgetter(0), automaton.iter(corpus_letters)), np.int64)
        ends = ends[shard.document_at(ends) == shard.document_at(ends - window + 1)]

        packed_patterns = _pack_window_words(phrase_word_ids, pattern_starts, window)
        for offsets in np.split(
            ends - window + 1, range(batch_size, len(ends), batch_size)
        ):
            matches = pc.index_in(
                _pack_window_words(corpus_word_ids, offsets, window), packed_patterns
            )
            pattern_indices = matches.fill_null(-1).to_numpy()
            yield offsets[
                (pattern_indices >= 0)
                & (offsets != source_offsets[batch_offset + pattern_indices])
            ]


def _encode_as_letters(codes: np.ndarray) -> str:
    return (codes + ord("a")).astype(np.uint8).tobytes().decode()


def _pack_window_words(
    word_ids: np.ndarray, starts: np.ndarray, window: int
) -> pa.Array:
    """Pack each window's word ids into a single binary value for exact comparison."""
    rows = sliding_window_view(word_ids, window)[starts]
    return to_binary_array(rows, np.arange(len(rows) + 1) * window * word_ids.itemsize)


def _remove_matches(
    shard: _Shard, passages: pa.Table, automaton_words: int
) -> pa.Table:
    words, num_docs = shard.words, len(shard.doc_ids)
    coverage_deltas = np.zeros(len(words) + 1, np.int32)
    for offsets in _find_duplicate_offsets(shard, passages, automaton_words):
        coverage_deltas[offsets] += 1
        coverage_deltas[offsets + shard.window] -= 1
    is_removed = np.cumsum(coverage_deltas[:-1], dtype=np.int32) > 0

    removed_offsets = np.flatnonzero(is_removed)
    doc_indices = shard.document_at(removed_offsets)
    run_starts = find_run_starts(
        doc_indices, removed_offsets - np.arange(len(removed_offsets))
    )
    starts = removed_offsets[run_starts] - words.bounds[doc_indices[run_starts]]
    stops = starts + np.diff(run_starts, append=len(removed_offsets))
    spans = pa.StructArray.from_arrays([starts, stops], ["start", "stop"])
    n_removed = np.bincount(doc_indices, minlength=num_docs)
    return pa.table(
        {
            "doc_id": shard.doc_ids,
            "n_words": words.counts,
            "n_removed": n_removed,
            "removed": to_list_array(
                spans, np.bincount(doc_indices[run_starts], minlength=num_docs)
            ),
            "text": words.joined(np.flatnonzero(~is_removed), words.counts - n_removed),
        }
    )
