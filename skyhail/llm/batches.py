"""Splitting texts into words inside a task, a whole Arrow array at a time."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from skyhail.llm.hashing import get_bytes_and_offsets, hash_spans

SPACE_BYTE = 0x20


@dataclass(frozen=True)
class WordBatch:
    """The words of several texts as bytes, each followed by one space.

    Word j starts at offsets[j], and text i has the words from bounds[i] to bounds[i + 1].
    """

    data: np.ndarray
    offsets: np.ndarray
    bounds: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array | pa.ChunkedArray) -> WordBatch:
        """Split texts without nulls at ASCII white space."""
        data, edges, in_word = _get_bytes_and_word_mask(texts)
        follows_word = np.roll(in_word, 1)
        ends = np.flatnonzero(follows_word & ~in_word)
        kept = in_word | follows_word
        spaced = data.copy()
        spaced[ends] = SPACE_BYTE
        spaced = spaced[kept]
        offsets = np.append(0, np.flatnonzero(spaced == SPACE_BYTE) + 1)
        return cls(spaced, offsets, ends.searchsorted(edges))

    def __len__(self) -> int:
        return len(self.offsets) - 1

    @property
    def counts(self) -> np.ndarray:
        """The number of words in each text."""
        return np.diff(self.bounds)

    def values(self) -> pa.Array:
        """Each word with its space."""
        return to_binary_array(self.data, self.offsets)

    def hashes(self) -> np.ndarray:
        """The XXH64 of each word."""
        return hash_spans(self.data, self.offsets[:-1], self.offsets[1:] - 1)

    def run_hashes(self, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        """The XXH64 of runs of one or more words, joined by single spaces."""
        return hash_spans(
            self.data, self.offsets[starts], self.offsets[starts + lengths] - 1
        )

    def window_starts(self, length: int) -> np.ndarray:
        """Where each run of ``length`` words starts that lies within one text."""
        return concat_ranges(self.bounds[:-1], np.maximum(self.counts - length + 1, 0))

    def joined(self, chosen: np.ndarray, counts: np.ndarray) -> pa.Array:
        """Texts that take the given numbers of the ``chosen`` words in turn."""
        data, offsets = get_bytes_and_offsets(self.values().take(chosen))
        spaced = to_binary_array(data, offsets[counts_to_offsets(counts)])
        return pc.binary_slice(spaced, 0, -1).view(pa.string())


def find_word_spans(
    texts: pa.Array,
) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """The words of ``Words.of`` left in place: bytes, starts, stops and the bounds of each text."""
    data, edges, in_word = _get_bytes_and_word_mask(texts)
    starts, stops = np.flatnonzero(np.diff(in_word, prepend=False)).reshape(-1, 2).T
    return data, starts, stops, stops.searchsorted(edges)


def to_binary_array(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """The spans of bytes between ``offsets``, without a copy."""
    buffers = [None, pa.py_buffer(offsets.astype(np.int32)), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)


def to_list_array(values: pa.Array | np.ndarray, counts: np.ndarray) -> pa.ListArray:
    """Lists that take the given numbers of values in turn."""
    return pa.ListArray.from_arrays(
        pa.array(counts_to_offsets(counts), pa.int32()), values
    )


def counts_to_offsets(counts: np.ndarray) -> np.ndarray:
    """Zero, and then the running totals."""
    return np.concatenate([[0], np.cumsum(counts, dtype=np.int64)])


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The numbers of several ranges, one range after the other."""
    bounds = counts_to_offsets(lengths)
    return np.repeat(starts - bounds[:-1], lengths) + np.arange(bounds[-1])


def find_run_starts(*keys: np.ndarray) -> np.ndarray:
    """Where each run of rows that are equal in all ``keys`` starts."""
    is_start = np.ones(len(keys[0]), bool)
    is_start[1:] = np.logical_or.reduce([key[1:] != key[:-1] for key in keys])
    return np.flatnonzero(is_start)


def split_by_size(sizes: np.ndarray, limit: int) -> Iterator[tuple[int, int]]:
    """Cut rows into spans that exceed ``limit`` in total size by less than their last row."""
    cuts = find_run_starts(counts_to_offsets(sizes)[:-1] // limit).tolist()
    return pairwise([*cuts, len(sizes)])


def slice_text_batches(
    batches: Iterable[pa.RecordBatch], limit: int
) -> Iterator[pa.RecordBatch]:
    """Cut batches to about ``limit`` bytes of ``text``, which bounds the memory of a task."""
    for batch in batches:
        for start, stop in split_by_size(
            pc.binary_length(batch["text"]).to_numpy(), limit
        ):
            yield batch[start:stop]


def _get_bytes_and_word_mask(
    texts: pa.Array | pa.ChunkedArray,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The bytes of texts with a space after each, their bounds, and which bytes are in a word."""
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    data, edges = get_bytes_and_offsets(
        pc.binary_join_element_wise(texts.cast(pa.string()), "", " ")
    )
    return data, edges, (data != SPACE_BYTE) & (data - 0x09 > 0x0D - 0x09)
