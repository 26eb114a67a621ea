"""Sets of word shingles as 64-bit hashes."""

from __future__ import annotations

import numpy as np

from tallyflow.llm.textarrays import SLICE_TEXTS, RollingHash, mixed

_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32
_IS_SPACE = np.zeros(256, bool)
_IS_SPACE[[0x20, *range(0x09, 0x0E)]] = True
_TEXT_BITS = SLICE_TEXTS.bit_length() - 1


def word_hashes(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the words of consecutive texts and the number of words before each text.

    A word is a run of bytes other than ASCII white space, with A-Z in lower case.
    """
    inside = np.zeros(len(data) + 1, bool)
    inside[:-1] = ~_IS_SPACE[data]
    opens, closes = inside.copy(), inside.copy()
    opens[1:] &= ~inside[:-1]
    bounds = offsets[(offsets > 0) & (offsets < len(data))]
    opens[bounds] = inside[bounds]
    starts = np.flatnonzero(opens)
    closes = ~inside
    closes[1:] &= inside[:-1]
    closes[0] = False
    closes[bounds] |= inside[bounds - 1]
    ends = np.flatnonzero(closes)
    return mixed(RollingHash(_LOWER[data]).between(starts, ends)), np.searchsorted(starts, offsets)


def shingle_sets(data: np.ndarray, offsets: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Distinct shingles of ``size`` words of each text, sorted within it, and the offsets of the
    texts among them. A text with fewer words has one shingle, all its words; one without words has
    none. The hashes keep 54 bits: two shingles of one text of a million are confused with a
    probability below one in ten thousand."""
    words, before = word_hashes(data, offsets)
    counts = np.diff(before)
    rows = np.repeat(np.arange(len(counts)), counts)
    places = np.arange(len(words)) - before[rows]
    short = counts[rows] < size
    taken = np.where(short, places == 0, places <= counts[rows] - size)
    at = np.flatnonzero(taken)
    width = np.minimum(size, counts[rows[at]])
    padded = np.concatenate([words, np.zeros(size, np.uint64)])
    hashes = np.zeros(len(at), np.uint64)
    for k in range(size):
        hashes = mixed(hashes + np.where(k < width, padded[at + k], np.uint64(k)))
    keys = (rows[at].astype(np.uint64) << np.uint64(64 - _TEXT_BITS)) | (hashes >> np.uint64(_TEXT_BITS))
    keys.sort()
    if len(keys):
        keys = keys[np.concatenate([[True], keys[1:] != keys[:-1]])]
    found = np.searchsorted(keys >> np.uint64(64 - _TEXT_BITS), np.arange(len(counts) + 1))
    return keys & np.uint64((1 << (64 - _TEXT_BITS)) - 1), found
