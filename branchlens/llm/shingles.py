"""Fingerprints of word shingles and MinHash signatures, with numpy inside tasks."""

from __future__ import annotations

import numpy as np

_MASK = (1 << 64) - 1
_PIECE = 1 << 21


def _odd_constants(seed: int, count: int) -> np.ndarray:
    return np.random.default_rng(seed).integers(0, 1 << 63, count, dtype=np.uint64) * np.uint64(2) + np.uint64(1)


_BYTE_CODES = _odd_constants(11, 256)
_BYTE_CODES[65:91] = _BYTE_CODES[97:123]  # A-Z count as a-z
_IS_SPACE = np.zeros(256, dtype=bool)
_IS_SPACE[[32, *range(9, 14)]] = True
_BASE = 0x9E3779B97F4A7C15
_powers = np.array([1], dtype=np.uint64)


def _powers_to(n: int) -> np.ndarray:
    global _powers
    if len(_powers) < n:
        steps = np.full(max(n, 256), _BASE, dtype=np.uint64)
        steps[0] = 1
        _powers = np.cumprod(steps, dtype=np.uint64)
    return _powers


def mix(h: np.ndarray) -> np.ndarray:
    """Spread 64-bit values evenly (the finalizer of MurmurHash3)."""
    h = h ^ (h >> np.uint64(33))
    h = h * np.uint64(0xFF51AFD7ED558CCD)
    h = h ^ (h >> np.uint64(33))
    h = h * np.uint64(0xC4CEB9FE1A85EC53)
    return h ^ (h >> np.uint64(33))


def word_hashes(text: bytes) -> np.ndarray:
    """A 64-bit hash of each word of ``text``, in order; words are runs without ASCII white space, A-Z as a-z."""
    data = np.frombuffer(text, dtype=np.uint8)
    out, at = [], 0
    while at < len(data):
        end = min(len(data), at + _PIECE)
        while end < len(data) and not _IS_SPACE[data[end]]:  # a piece ends at white space
            end += 1
        piece = data[at:end]
        at = end
        inside = ~_IS_SPACE[piece]
        edge = np.diff(inside.view(np.int8), prepend=0, append=0)
        starts, ends = np.flatnonzero(edge == 1), np.flatnonzero(edge == -1)
        if not len(starts):
            continue
        lengths = ends - starts
        first = np.concatenate(([0], np.cumsum(lengths)[:-1]))
        place = np.arange(int(lengths.sum())) - np.repeat(first, lengths)
        terms = _BYTE_CODES[piece[inside]] * _powers_to(int(lengths.max()))[place]
        out.append(mix(np.add.reduceat(terms, first) + lengths.astype(np.uint64)))
    return np.concatenate(out) if out else np.empty(0, dtype=np.uint64)


def shingle_set(text: bytes | None, words: int) -> np.ndarray:
    """Sorted distinct hashes of the runs of ``words`` words; a shorter text is one shingle, an empty one has none."""
    w = word_hashes(text or b"")
    if not len(w):
        return w
    k = min(words, len(w))
    total = np.full(len(w) - k + 1, k, dtype=np.uint64)
    for i, c in enumerate(_odd_constants(23, k)):
        total += w[i : len(w) - k + 1 + i] * c
    return np.unique(mix(total))


def signature(shingles: np.ndarray, size: int) -> np.ndarray:
    """MinHash signature: for each of ``size`` hash functions the smallest value over the set, as 32 bits."""
    a, b = _odd_constants(37, size)[:, None], _odd_constants(41, size)[:, None]
    low = np.full(size, _MASK, dtype=np.uint64)
    for i in range(0, len(shingles), 4096):
        np.minimum(low, (a * shingles[None, i : i + 4096] + b).min(axis=1), out=low)
    return (low >> np.uint64(32)).astype(np.uint32)
