"""Hashes of words and of runs of words, by numpy."""

from __future__ import annotations

import numpy as np
from xxhash import xxh3_64_intdigest

_U = np.uint64
_BASE = 0x9E3779B97F4A7C15


def mixed(h: np.ndarray) -> np.ndarray:
    """Spread the bits of each hash."""
    h = (h ^ (h >> _U(32))) * _U(0xD6E8FEB86659FD93)
    return h ^ (h >> _U(29))


def word_hashes(text: bytes) -> np.ndarray:
    """One hash for each word of ``text``; ASCII white space parts words."""
    words = text.split()
    return np.fromiter(map(xxh3_64_intdigest, words), np.uint64, len(words))


def runs(words: np.ndarray, length: int) -> np.ndarray:
    """Hash of each run of ``length`` words, in order; none if the text is shorter."""
    if len(words) < length:
        return words[:0]
    whole, size = None, 0
    doubled, step = words, 1
    while True:
        if length & step:
            if whole is None:
                whole = doubled
            else:  # the part that is longer comes first
                whole = doubled[: len(whole) - step] * _U(pow(_BASE, size, 2**64)) + whole[step:]
            size += step
        if step * 2 > length:
            return mixed(whole)
        doubled = doubled[:-step] * _U(pow(_BASE, step, 2**64)) + doubled[step:]
        step *= 2
