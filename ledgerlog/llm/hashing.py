"""Vectorized hashing of short strings and n-grams."""

import numpy as np
import xxhash

# Matches the seed of Spark's xxhash64, so both produce the same hash for a string.
SEED = 42

# The five XXH64 primes, and the input length at which it switches to stripe processing.
_PRIME_1 = np.uint64(0x9E3779B185EBCA87)
_PRIME_2 = np.uint64(0xC2B2AE3D27D4EB4F)
_PRIME_3 = np.uint64(0x165667B19E3779F9)
_PRIME_4 = np.uint64(0x85EBCA77C2B2AE63)
_PRIME_5 = np.uint64(0x27D4EB2F165667C5)
_STRIPE_BYTES = 32


def sliding_uint64(data: np.ndarray, byte_order: str = "<") -> np.ndarray:
    """Return the 64-bit integer at each byte offset, zero-padding past the end of the data."""
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    return np.ndarray(len(data) + 1, f"{byte_order}u8", padded, strides=1)


def _rotate_left(values: np.ndarray, bits: int) -> np.ndarray:
    return (values << bits) | (values >> (64 - bits))


def avalanche(values: np.ndarray) -> np.ndarray:
    """Apply the XXH64 finalizer, so that each input bit affects all 64 output bits."""
    values = (values ^ (values >> 33)) * _PRIME_2
    values = (values ^ (values >> 29)) * _PRIME_3
    return values ^ (values >> 32)


def xxh64(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Compute XXH64 of each slice of ``data``: vectorized if short, one at a time if long."""
    lanes = sliding_uint64(data)
    lengths = ends - starts
    hashes = lengths.astype(np.uint64) + (_PRIME_5 + np.uint64(SEED))
    is_long = lengths >= _STRIPE_BYTES
    short_lengths = np.where(is_long, 0, lengths).astype(np.uint8)
    for offset in (0, 8, 16):
        idx = np.flatnonzero(short_lengths >= offset + 8)
        lane = _rotate_left(lanes[starts[idx] + offset] * _PRIME_2, 31) * _PRIME_1
        hashes[idx] = _rotate_left(hashes[idx] ^ lane, 27) * _PRIME_1 + _PRIME_4
    idx = np.flatnonzero((short_lengths & 4) > 0)
    lane = (lanes[ends[idx] - (short_lengths[idx] & 7)] & 0xFFFFFFFF) * _PRIME_1
    hashes[idx] = _rotate_left(hashes[idx] ^ lane, 23) * _PRIME_2 + _PRIME_3
    for remaining in (3, 2, 1):
        idx = np.flatnonzero((short_lengths & 3) >= remaining)
        hashes[idx] = (
            _rotate_left(hashes[idx] ^ (data[ends[idx] - remaining] * _PRIME_5), 11)
            * _PRIME_1
        )
    hashes = avalanche(hashes)

    view = memoryview(data)
    slices = zip(memoryview(starts[is_long]), memoryview(ends[is_long]))
    digests = (xxhash.xxh64_intdigest(view[start:end], SEED) for start, end in slices)
    hashes[is_long] = np.fromiter(digests, np.uint64)
    return hashes


def gram_hashes(values: np.ndarray, gram: int) -> np.ndarray:
    """Hash every n-gram of length ``gram``, in about log2(``gram``) passes."""
    hashes, width = (values + _PRIME_5) * _PRIME_1, 1
    while width < gram:
        step = min(width, gram - width)
        hashes = (_rotate_left(hashes[:-step], 27) + hashes[step:]) * _PRIME_2
        width += step
    return hashes ^ (hashes >> 32)
