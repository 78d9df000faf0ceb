"""Hashes of words and fixed-length strings at every position of a text, in numpy.

A prefix sum of ``table[byte] * BASE**position`` (modulo 2**64) gives the hash of
any substring by one subtraction, so all of a text's substrings of one length are
hashed in a few passes over its bytes.
"""

from __future__ import annotations

import functools

import numpy as np

BASE = 0x9E3779B97F4A7C15
INVERSE = pow(BASE, -1, 2**64)
_TABLE = np.random.default_rng(7).integers(1, 2**64, 256, dtype=np.uint64) | np.uint64(1)


@functools.lru_cache(maxsize=2)
def _powers(base: int, count: int) -> np.ndarray:
    out = np.ones(count, np.uint64)
    filled = 1
    while filled < count:
        more = min(filled, count - filled)
        out[filled : filled + more] = out[:more] * np.uint64(pow(base, filled, 2**64))
        filled += more
    return out


def _powers_for(base: int, count: int) -> np.ndarray:
    return _powers(base, 1 << max(16, int(count).bit_length()))[:count]


def mixed(x: np.ndarray) -> np.ndarray:
    """``x`` (uint64) with every output bit depending on every input bit."""
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return x ^ (x >> np.uint64(32))


def prefix_hashes(data: np.ndarray) -> np.ndarray:
    """For bytes of length n, n + 1 running hashes."""
    out = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(_TABLE[data] * _powers_for(BASE, len(data)), out=out[1:])
    return out


def substring_hashes(prefixes: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Hashes of the substrings [start, end)."""
    return mixed((prefixes[ends] - prefixes[starts]) * _powers_for(INVERSE, len(prefixes))[starts])


def fixed_length_hashes(prefixes: np.ndarray, length: int) -> np.ndarray:
    """Hashes of all substrings of ``length`` bytes, by start."""
    count = len(prefixes) - length
    return mixed((prefixes[length:] - prefixes[:count]) * _powers_for(INVERSE, count))


_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32
_IN_WORD = np.zeros(256, bool)
_IN_WORD[[*range(48, 58), *range(65, 91), *range(97, 123), *range(128, 256)]] = True


def word_hashes(text: str) -> np.ndarray:
    """A hash per word: a run of ASCII letters, digits and non-ASCII characters, ASCII case ignored."""
    data = np.frombuffer(text.encode(), np.uint8)
    edges = np.diff(_IN_WORD[data].astype(np.int8), prepend=0, append=0)
    return substring_hashes(prefix_hashes(_LOWER[data]), np.flatnonzero(edges == 1), np.flatnonzero(edges == -1))


def shingle_hashes(text: str, words: int) -> np.ndarray:
    """The sorted distinct hashes of all runs of ``words`` words; a shorter text is one run."""
    each = word_hashes(text)
    if not len(each):
        return each
    words = min(words, len(each))
    count = len(each) - words + 1
    total = np.zeros(count, np.uint64)
    for i in range(words):
        total += each[i : i + count] * np.uint64(pow(BASE, i + 1, 2**64))
    return np.unique(mixed(total))
