"""Word tokenization and 64-bit hashing of words and n-grams."""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import xxhash

# The increment and the two multipliers of the SplitMix64 generator.
GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)
_MULTIPLIERS = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)


def lower_words(text: bytes) -> list[bytes]:
    """Lowercase the ASCII letters in UTF-8 text and split it on ASCII whitespace."""
    return text.lower().split()


def hash_words(words: Sequence[bytes]) -> np.ndarray:
    """Return the hash of each word."""
    return np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words))


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a uint64 bijection where each input bit affects all bits."""
    values = (values ^ (values >> 30)) * _MULTIPLIERS[0]
    values = (values ^ (values >> 27)) * _MULTIPLIERS[1]
    return values ^ (values >> 31)


def ngram_hashes(word_hashes: np.ndarray, max_n: int) -> Iterator[np.ndarray]:
    """Yield an array of n-gram hashes, in text order, for each n from 1 to ``max_n``."""
    hashes = word_hashes
    yield hashes
    for offset in range(1, max_n):
        hashes = (hashes[:-1] ^ (hashes[:-1] >> 29)) * GOLDEN_GAMMA + word_hashes[
            offset:
        ]
        yield hashes
