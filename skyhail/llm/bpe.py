"""Byte-level BPE encoding and decoding, using recursive DuckDB queries within each Spark partition.

A word starts as one row per byte. Each iteration joins the rows to the merge table and merges each
word's leftmost lowest-ranked pair, until no mergeable pairs remain. Decoding joins token ids to
their bytes and aggregates them in order. Each distinct word is encoded once per partition, and no
shuffle is needed.
"""

from __future__ import annotations

from bisect import bisect_left
from collections.abc import Callable, Iterator
from itertools import accumulate, chain

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, make_valid_utf8

from skyhail.llm.batches import (
    SPACE_BYTE,
    to_binary_array,
    to_list_array,
    concat_ranges,
    split_by_size,
    slice_text_batches,
)
from skyhail.llm.columns import select_id_and_text
from skyhail.llm.hashing import get_bytes_and_offsets
from skyhail.llm.vocabulary import SPLIT_PATTERN, Vocabulary

SLICE_BYTES = 6 << 20
WORD_CACHE_BYTES = 16 << 20
MERGE_BATCH_SIZE = 1 << 18
DECODE_BATCH_SIZE = 1 << 17
# Each merge costs one iteration, so words longer than this are encoded in overlapping windows.
WINDOW_BYTES = 256
WINDOW_BATCH_SIZE = 256

PACKED_ID_DTYPE = np.dtype("<u4")

# Each row stores the next token, so pairs are found without a self-join. The right-hand row of the
# selected pair becomes the merged token. Rank, start and stop are packed into 21 bits each.
BPE_MERGE_SQL = """
WITH RECURSIVE parts(word, start, stop, token, next_token, done) AS (
    SELECT word, start, start + 1, token, next_token, false FROM letters
    UNION ALL (
        WITH lowest AS (
            SELECT word, min((rank::BIGINT << 42) | (start::BIGINT << 21) | stop) AS packed
            FROM parts JOIN merges USING (token, next_token)
            GROUP BY word
        ), pair AS (
            SELECT word, (packed >> 42)::INT AS rank,
                ((packed >> 21) & 2097151)::INT AS start, (packed & 2097151)::INT AS stop
            FROM lowest
        )
        SELECT part.word,
            if(part.start = pair.stop, pair.start, part.start),
            part.stop,
            if(part.start = pair.stop, pair.rank, part.token),
            if(part.stop = pair.start, pair.rank, part.next_token),
            pair.word IS NULL
        FROM parts part LEFT JOIN pair ON part.word = pair.word
        WHERE NOT part.done AND part.start IS DISTINCT FROM pair.start
    )
)
SELECT word, token FROM parts WHERE done ORDER BY word, start
"""

DECODE_TOKENS_SQL = """
SELECT document, unhex(string_agg(digits, '' ORDER BY place)) AS decoded
FROM encoded JOIN tokens USING (token)
GROUP BY document
"""


def encode_documents(docs_df: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Return doc_id and the token ``ids`` of each row's full text, without special tokens.

    Null text is treated as empty and produces no ids. Texts and words can be any length. Rows are
    encoded independently, so null doc_ids and duplicate rows are preserved. Other columns are
    ignored, and empty input produces empty output.
    """

    def encode_batches(
        codec: BpeCodec, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        for batch in slice_text_batches(batches, SLICE_BYTES):
            ids = _unpack_ids(codec.encode(batch["text"]))
            yield pa.record_batch({"doc_id": batch["doc_id"], "ids": ids})

    return _map_with_codec(
        _sanitize_utf8(docs_df),
        vocabulary,
        encode_batches,
        "doc_id long, ids array<int>",
    )


def decode_documents(encoded_df: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Return doc_id and the ``decoded`` bytes of each row's token ``ids``.

    Null lists, null token ids and out-of-vocabulary ids decode to empty bytes.
    """

    def decode_batches(
        codec: BpeCodec, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.drop_columns("ids").append_column(
                "decoded", codec.decode(batch["ids"])
            )

    ids_df = encoded_df.select(
        col("doc_id").cast("long"), col("ids").cast("array<int>")
    )
    return _map_with_codec(
        ids_df, vocabulary, decode_batches, "doc_id long, decoded binary"
    )


def encode_and_decode(docs_df: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Encode and decode in one pass, returning doc_id, ids, packed_ids and the ``decoded`` bytes.

    ``packed_ids`` holds the ids as little-endian uint32, the format training data loaders read.
    """

    def round_trip_batches(
        codec: BpeCodec, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        for batch in slice_text_batches(batches, SLICE_BYTES):
            packed_ids = codec.encode(batch["text"])
            ids = _unpack_ids(packed_ids)
            columns = [batch["doc_id"], ids, packed_ids, codec.decode(ids)]
            yield pa.record_batch(columns, ["doc_id", "ids", "packed_ids", "decoded"])

    schema = "doc_id long, ids array<int>, packed_ids binary, decoded binary"
    return _map_with_codec(
        _sanitize_utf8(docs_df), vocabulary, round_trip_batches, schema
    )


def build_merge_table(vocabulary: Vocabulary) -> pa.Table:
    """Return every token pair whose concatenation is also a token, with the merged token's rank."""
    ranks = vocabulary.ranks
    merges = [
        (ranks[token[:split_at]], ranks[token[split_at:]], rank)
        for token, rank in ranks.items()
        for split_at in range(1, len(token))
        if token[:split_at] in ranks and token[split_at:] in ranks
    ]
    columns = np.array(merges, np.int32).reshape(-1, 3).T
    return pa.table(list(columns), ["token", "next_token", "rank"])


def _sanitize_utf8(docs_df: DataFrame) -> DataFrame:
    """Select doc_id and text, replacing invalid UTF-8 with the Unicode replacement character."""
    return select_id_and_text(docs_df).withColumn("text", make_valid_utf8("text"))


def _map_with_codec(
    df: DataFrame, vocabulary: Vocabulary, process_batches: Callable, schema: str
) -> DataFrame:
    vocabulary_broadcast = df.sparkSession.sparkContext.broadcast(
        (vocabulary.ranks, vocabulary.pattern, build_merge_table(vocabulary))
    )

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        first_batch = next(batches, None)
        if first_batch is None:
            return
        with duckdb.connect(config={"threads": 1, "temp_directory": ""}) as database:
            yield from process_batches(
                BpeCodec(database, *vocabulary_broadcast.value),
                chain([first_batch], batches),
            )

    return df.mapInArrow(process_partition, schema)


def _unpack_ids(packed_ids: pa.Array) -> pa.Array:
    data, offsets = get_bytes_and_offsets(packed_ids)
    return to_list_array(data.view("<i4"), np.diff(offsets) // PACKED_ID_DTYPE.itemsize)


def _encode_distinct_parts(
    parts: pa.Array, group_offsets: np.ndarray, encode: Callable[[pa.Array], pa.Array]
) -> pa.Array:
    """Encode each distinct part once and concatenate the results for each group.

    ``group_offsets`` holds the group boundaries as byte offsets into ``parts``.
    """
    dict_array = parts.dictionary_encode()
    packed_ids, offsets = get_bytes_and_offsets(
        encode(dict_array.dictionary).take(dict_array.indices)
    )
    return to_binary_array(
        packed_ids, offsets[get_bytes_and_offsets(parts)[1].searchsorted(group_offsets)]
    )


class BpeCodec:
    """A per-partition BPE codec, backed by a DuckDB connection and a cache of encoded words."""

    def __init__(
        self,
        database: duckdb.DuckDBPyConnection,
        ranks: dict[bytes, int],
        pattern: str,
        merges: pa.Table,
    ):
        self._database = database
        self._split = regex.compile(pattern).findall
        self._byte_ids = np.array(
            [ranks[bytes([byte])] for byte in range(256)], np.int32
        )
        self._lengths = dict(zip(ranks.values(), map(len, ranks), strict=True))
        self._has_sure_cuts = pattern == SPLIT_PATTERN
        ids = pa.array(ranks.values(), pa.int32())
        hex_tokens = pa.array(map(bytes.hex, ranks))
        # A word in the vocabulary encodes to its own token, even if no merge sequence produces it.
        packed_ids = (
            rank.to_bytes(PACKED_ID_DTYPE.itemsize, "little") for rank in ranks.values()
        )
        self._tokens = pa.table({"word": list(ranks), "packed": list(packed_ids)})
        self._known = self._tokens
        database.from_arrow(pa.table({"token": ids, "digits": hex_tokens})).create(
            "tokens"
        )
        database.from_arrow(merges).create("merges")

    def encode(self, texts: pa.Array) -> pa.Array:
        """Encode each text to packed token ids."""
        data, text_offsets = get_bytes_and_offsets(texts.cast(pa.binary()))
        pieces = to_binary_array(
            data, np.sort(np.append(text_offsets, self._sure_cuts(data)))
        )
        return _encode_distinct_parts(pieces, text_offsets, self._encode_pieces)

    def decode(self, ids: pa.Array) -> pa.Array:
        """Decode each list of token ids to bytes."""
        token_rows = pa.table(
            {"document": pc.list_parent_indices(ids), "token": ids.flatten()}
        )
        decoded_parts = [[] for _ in range(len(ids))]
        for start in range(0, len(token_rows), DECODE_BATCH_SIZE):
            batch = token_rows.slice(start, DECODE_BATCH_SIZE)
            positions = pa.array(np.arange(len(batch), dtype=np.int32))
            self._database.register("encoded", batch.append_column("place", positions))
            for doc_index, decoded in self._database.execute(
                DECODE_TOKENS_SQL
            ).fetchall():
                decoded_parts[doc_index].append(decoded)
        return pa.array(map(b"".join, decoded_parts), pa.binary())

    def _sure_cuts(self, data: np.ndarray) -> np.ndarray:
        """Return safe split points: offsets where the pattern always splits, regardless of context.

        For the default pattern, these are spaces after visible ASCII or a two-byte letter.
        """
        ends_visible_char = (data > SPACE_BYTE) & (data < 0x7F)
        ends_visible_char[1:] |= (data[:-1] >= 0xC3) & (data[:-1] < 0xE0)
        return (
            np.flatnonzero(
                ends_visible_char[:-1] & (data[1:] == SPACE_BYTE) & self._has_sure_cuts
            )
            + 1
        )

    def _encode_pieces(self, pieces: pa.Array) -> pa.Array:
        """Pre-tokenize pieces into words and encode them.

        Adjacent pieces separated by a safe split point are handled in a single regex call.
        """
        data, piece_offsets = get_bytes_and_offsets(pieces)
        segments = to_binary_array(
            data,
            piece_offsets[~np.isin(piece_offsets, self._sure_cuts(data), kind="table")],
        )
        texts = segments.view(pa.string()).to_pylist()
        words = pa.array(
            list(chain.from_iterable(map(self._split, texts))), pa.binary()
        )
        if len(get_bytes_and_offsets(words)[0]) != len(data):
            raise ValueError("the split pattern must match every character of a text")
        return _encode_distinct_parts(words, piece_offsets, self._encode_words)

    def _encode_words(self, words: pa.Array) -> pa.Array:
        if self._known.nbytes > WORD_CACHE_BYTES:
            self._known = self._tokens
        cache_indices = (
            pc.index_in(words, self._known["word"]).fill_null(-1).to_numpy().copy()
        )
        lengths = pc.binary_length(words).to_numpy()
        short_misses = np.flatnonzero((cache_indices < 0) & (lengths <= WINDOW_BYTES))
        long_misses = np.flatnonzero((cache_indices < 0) & (lengths > WINDOW_BYTES))
        batch_ranges = split_by_size(lengths[short_misses], MERGE_BATCH_SIZE)
        packed_ids = [
            self._contract(words.take(short_misses[start:stop]))
            for start, stop in batch_ranges
        ]
        packed_ids.append(
            pa.array(
                map(self._contract_long, words.take(long_misses).to_pylist()),
                pa.binary(),
            )
        )

        cache_misses = np.append(short_misses, long_misses)
        cache_indices[cache_misses] = len(self._known) + np.arange(len(cache_misses))
        new_entries = pa.table(
            {"word": words.take(cache_misses), "packed": pa.concat_arrays(packed_ids)}
        )
        self._known = pa.concat_tables([self._known, new_entries]).combine_chunks()
        return self._known["packed"].take(cache_indices).combine_chunks()

    def _contract(self, words: pa.Array) -> pa.Array:
        """Apply BPE merges with the recursive query and return the packed ids of each word."""
        data, offsets = get_bytes_and_offsets(words)
        tokens = self._byte_ids[data]
        lengths = np.diff(offsets)
        starts = concat_ranges(0, lengths).astype(np.int32)
        byte_columns = {
            "word": np.repeat(np.arange(len(words), dtype=np.int32), lengths),
            "start": starts,
            "token": tokens,
            "next_token": pa.array(np.roll(tokens, -1), mask=np.roll(starts, -1) == 0),
        }
        self._database.register("letters", pa.table(byte_columns))
        merged = self._database.execute(BPE_MERGE_SQL).fetchnumpy()
        offsets = (
            merged["word"].searchsorted(np.arange(len(words) + 1))
            * PACKED_ID_DTYPE.itemsize
        )
        return to_binary_array(merged["token"].astype(PACKED_ID_DTYPE), offsets)

    def _contract_long(self, word: bytes) -> bytes:
        """Encode a long word in overlapping windows and splice the results at shared tokens.

        The result is exact: a token sequence is the BPE encoding of its bytes if every adjacent
        pair is the encoding of its own bytes, and here each adjacent pair comes from one window.
        If a window has no shared token, windowing restarts from a token boundary, with wider
        windows if necessary.
        """
        tokens: list[tuple[int, int]] = []
        encoded_bytes, overlap = 0, WINDOW_BYTES // 2
        while encoded_bytes < len(word):
            prev_encoded_bytes = encoded_bytes
            num_stable_tokens = bisect_left(tokens, (encoded_bytes - overlap,))
            resume_offset = tokens[num_stable_tokens - 1][0] if num_stable_tokens else 0
            starts = range(resume_offset, len(word), overlap)[:WINDOW_BATCH_SIZE]
            windows = [word[start : start + 2 * overlap] for start in starts]
            encoded_windows = self._contract(pa.array(windows)).to_pylist()
            for start, window, packed_ids in zip(
                starts, windows, encoded_windows, strict=True
            ):
                ids = np.frombuffer(packed_ids, PACKED_ID_DTYPE).tolist()
                token_starts = accumulate(
                    map(self._lengths.get, ids[:-1]), initial=start
                )
                if not _splice_window_tokens(
                    tokens, list(zip(token_starts, ids, strict=True))
                ):
                    break
                encoded_bytes = start + len(window)
            if encoded_bytes <= prev_encoded_bytes:
                overlap *= 2
        return np.array([token for _, token in tokens], PACKED_ID_DTYPE).tobytes()


def _splice_window_tokens(
    tokens: list[tuple[int, int]], window_tokens: list[tuple[int, int]]
) -> bool:
    """Splice ``window_tokens`` into ``tokens`` in place at their first shared (start, id) pair.

    Returns whether the splice succeeded.
    """
    if window_tokens[0][0] == 0:
        tokens[:] = window_tokens
        return True
    for window_index, token in enumerate(window_tokens):
        splice_index = bisect_left(tokens, token)
        if tokens[splice_index : splice_index + 1] == [token]:
            tokens[splice_index:] = window_tokens[window_index:]
            return True
    return False
