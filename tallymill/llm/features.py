"""Feature hashing of whole texts into n-gram counts for the classifiers."""

from collections.abc import Callable, Iterable, Iterator

import numpy as np

# The indices and values of a hashed vector's non-zero buckets.
SparseVector = tuple[np.ndarray, np.ndarray]

_CHUNK_CHARS = 1 << 18
_HASH_MULTIPLIER = np.uint32(0x9E3779B1)


def code_points(text: str) -> np.ndarray:
    """Return a text as an array of Unicode code points."""
    return np.frombuffer(text.encode("utf-32-le"), np.uint32)


def ngram_hashes(symbols: np.ndarray, max_order: int) -> Iterator[np.ndarray]:
    """Yield an array of 32-bit n-gram hashes for each n from 1 to `max_order`."""
    hashes = symbols * _HASH_MULTIPLIER
    for order in range(1, max_order):
        yield hashes
        hashes = (
            (hashes[:-1] >> 15) ^ hashes[:-1] ^ symbols[order:]
        ) * _HASH_MULTIPLIER
    yield hashes


def count_hashed_features(
    text: str, hash_fn: Callable[[str], Iterable[np.ndarray]], bits: int
) -> SparseVector:
    """Count a text's features in `2 ** bits` hash buckets.

    Very long texts are hashed in chunks to bound memory use, which splits n-grams at chunk boundaries.
    """

    def hash_to_buckets(chunk: str) -> np.ndarray:
        return np.concatenate(list(hash_fn(chunk))) >> (32 - bits)

    if len(text) <= _CHUNK_CHARS:
        return np.unique(hash_to_buckets(text), return_counts=True)
    chunks = (
        text[start : start + _CHUNK_CHARS]
        for start in range(0, len(text), _CHUNK_CHARS)
    )
    counts = sum(
        np.bincount(hash_to_buckets(chunk), minlength=1 << bits) for chunk in chunks
    )
    nonzero_buckets = np.flatnonzero(counts)
    return nonzero_buckets, counts[nonzero_buckets]
