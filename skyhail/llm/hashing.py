"""Vectorized 64-bit hashing of arrays within a Spark task."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import xxhash

# Matches the seed of Spark's built-in xxhash64, so both produce the same hashes.
SEED = 42

# The five primes from the XXH64 specification, and the input length at which it uses stripes.
PRIME_1 = np.uint64(0x9E3779B185EBCA87)
PRIME_2 = np.uint64(0xC2B2AE3D27D4EB4F)
PRIME_3 = np.uint64(0x165667B19E3779F9)
PRIME_4 = np.uint64(0x85EBCA77C2B2AE63)
PRIME_5 = np.uint64(0x27D4EB2F165667C5)
STRIPE_BYTES = 32

# Small enough for one batch's arrays to fit in the CPU cache.
HASH_BATCH_SIZE = 1 << 14


def get_bytes_and_offsets(strings: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the data buffer and zero-based offsets of an Arrow string array with no nulls."""
    if not len(strings):
        return np.zeros(0, np.uint8), np.zeros(1, np.int32)
    _, offset_buffer, data = strings.buffers()
    offsets = np.frombuffer(
        offset_buffer, np.int32, len(strings) + 1, 4 * strings.offset
    )
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def hash_spans(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Return the unsigned XXH64 hash of each byte span.

    An xxhash call costs several times as much as hashing a word, so short spans use NumPy instead.
    """
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    lanes = np.ndarray(len(data) + 1, "<u8", padded, strides=1)
    hashes = np.empty(len(starts), np.uint64)
    for batch_start in range(0, len(starts), HASH_BATCH_SIZE):
        batch = slice(batch_start, batch_start + HASH_BATCH_SIZE)
        hashes[batch] = _hash_short_spans(
            lanes, starts[batch].astype(int), ends[batch].astype(int)
        )
    long_indices = np.flatnonzero(ends - starts >= STRIPE_BYTES)
    view = memoryview(padded)
    spans = zip(starts[long_indices].tolist(), ends[long_indices].tolist(), strict=True)
    digests = (xxhash.xxh64_intdigest(view[start:end], SEED) for start, end in spans)
    hashes[long_indices] = np.fromiter(digests, np.uint64, len(long_indices))
    return hashes


def avalanche(values: np.ndarray) -> np.ndarray:
    """Mix the bits of unsigned 64-bit integers with the final avalanche step of XXH64."""
    values = (values ^ (values >> 33)) * PRIME_2
    values = (values ^ (values >> 29)) * PRIME_3
    return values ^ (values >> 32)


def _hash_short_spans(
    lanes: np.ndarray, offsets: np.ndarray, ends: np.ndarray
) -> np.ndarray:
    """Compute XXH64 for spans shorter than a stripe. ``lanes[i]`` holds the 8 bytes at offset i."""
    state = (ends - offsets).astype(np.uint64) + (PRIME_5 + np.uint64(SEED))
    for width in (8, 8, 8, 4, 1, 1, 1):
        rows = np.flatnonzero(ends - offsets >= width)
        lane, acc = lanes[offsets[rows]], state[rows]
        if width == 8:
            acc = (
                _rotate_left(acc ^ _rotate_left(lane * PRIME_2, 31) * PRIME_1, 27)
                * PRIME_1
            )
            state[rows] = acc + PRIME_4
        elif width == 4:
            state[rows] = (
                _rotate_left(acc ^ (lane & 0xFFFFFFFF) * PRIME_1, 23) * PRIME_2
                + PRIME_3
            )
        else:
            state[rows] = _rotate_left(acc ^ (lane & 0xFF) * PRIME_5, 11) * PRIME_1
        offsets[rows] += width
    return avalanche(state)


def _rotate_left(values: np.ndarray, bits: int) -> np.ndarray:
    return (values << bits) | (values >> (64 - bits))
