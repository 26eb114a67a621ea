"""Character n-grams of many texts at once, as hashed feature numbers."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np

from tallyflow.llm.textarrays import RollingHash

_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32


def hashed_ngrams(data: np.ndarray, offsets: np.ndarray, lengths: tuple[int, ...],
                  bits: int, codes: np.ndarray = _LOWER) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For each length, the feature of the n-gram at every byte, below ``2**bits``, and whether that
    n-gram lies within one text. ``codes`` maps bytes first, by default A-Z to lower case."""
    rolling = RollingHash(codes[data])
    left = np.repeat(offsets[1:], np.diff(offsets)) - np.arange(len(data))
    for length in lengths:
        features = rolling.all_of_length(length)
        features ^= np.uint64(length)
        features *= np.uint64(0xD6E8FEB86659FD93)
        features ^= features >> np.uint64(32)
        features *= np.uint64(0xD6E8FEB86659FD93)
        yield (features >> np.uint64(64 - bits)).astype(np.int32), left[:len(features)] >= length
