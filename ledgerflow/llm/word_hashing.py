"""Hashes of words and word shingles, computed on whole byte arrays.

Words are runs of bytes other than space, tab, line feed, vertical tab, form
feed and carriage return.  A word's hash is a polynomial over random 64-bit
values of its bytes; folding the case of A-Z costs nothing, as both cases
then have the same value.
"""

from __future__ import annotations

import re
from functools import lru_cache

import numpy as np

SPACE = re.compile(rb"[\x20\x09-\x0D]")
SEGMENT = 1 << 20
_SHIFT = np.uint64(32)


def mix(x: np.ndarray) -> np.ndarray:
    """Spreads the bits of 64-bit values (a bijection)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def constants(n: int, seed: int) -> np.ndarray:
    """``n`` odd 64-bit constants, the same in every process."""
    steps = np.arange(1, n + 1, dtype=np.uint64) + np.uint64(seed << 20)
    return mix(steps * np.uint64(0x9E3779B97F4A7C15)) | np.uint64(1)


_IS_SPACE = np.zeros(256, bool)
_IS_SPACE[[9, 10, 11, 12, 13, 32]] = True
_EXACT = constants(256, 1)
_FOLDED = _EXACT.copy()
_FOLDED[ord("A"):ord("Z") + 1] = _EXACT[ord("a"):ord("z") + 1]
_PLACES = constants(16, 2)


@lru_cache(maxsize=2)
def _powers(n: int) -> np.ndarray:
    base = np.full(n, 0xD6E8FEB86659FD93, np.uint64)
    base[0] = 1
    return np.multiply.accumulate(base)


def word_hashes(text: bytes, fold: bool = True) -> np.ndarray:
    """One hash for each word, in order; ``fold`` ignores the case of A-Z.
    Long texts are hashed in segments that end at white space."""
    values, found, at = _FOLDED if fold else _EXACT, [], 0
    while at < len(text):
        cut = SPACE.search(text, at + SEGMENT) if len(text) - at > SEGMENT else None
        end = cut.start() if cut else len(text)
        part = np.frombuffer(text, np.uint8, end - at, at)
        at = end
        held = np.flatnonzero(~_IS_SPACE[part])
        if not len(held):
            continue
        first = np.flatnonzero(np.diff(held, prepend=-2) > 1)
        lengths = np.diff(first, append=len(held))
        place = np.arange(len(held)) - np.repeat(first, lengths)
        longest = 1 << int(lengths.max() - 1).bit_length()
        found.append(mix(np.add.reduceat(values[part[held]] * _powers(max(longest, 1024))[place], first)))
    return np.concatenate(found) if found else np.zeros(0, np.uint64)


def words_per_line(text: bytes) -> np.ndarray:
    """How many words each line has; lines end at line feeds."""
    text = np.frombuffer(text, np.uint8)
    held = ~_IS_SPACE[text]
    held[1:] &= ~held[:-1]
    starts = np.flatnonzero(held)
    return np.diff(np.searchsorted(starts, np.flatnonzero(text == 10)), prepend=0, append=len(starts))


def shingle_hashes(words: np.ndarray, n: int = 5) -> np.ndarray:
    """One hash for each run of ``n`` words, in order; a shorter sequence of
    words is one shingle as a whole, and no words have none."""
    if not len(words):
        return words
    width = min(n, len(words))
    count = len(words) - width + 1
    total = np.full(count, width, np.uint64)
    for k in range(width):
        total += words[k:k + count] * _PLACES[k]
    return mix(total)


def minimum_hashes(items: np.ndarray, functions: np.ndarray) -> np.ndarray:
    """The smallest 32-bit value of ``items`` under each hash function."""
    lowest = np.full(len(functions), 0xFFFFFFFF, np.uint64)
    for at in range(0, len(items), 4096):
        block = items[at:at + 4096, None] * functions
        np.minimum(lowest, (block >> _SHIFT).min(axis=0), out=lowest)
    return lowest
