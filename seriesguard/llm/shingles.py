"""Sets of word n-grams as sorted 64-bit hashes, and what is derived from them."""

from __future__ import annotations

from functools import lru_cache
from math import exp, factorial, sqrt

import numpy as np

U64 = np.uint64
_SPACE = np.zeros(256, bool)
_SPACE[[9, 10, 11, 12, 13, 32]] = True
_BYTE = np.random.default_rng(17).integers(0, 2**64, 256, U64)
_BYTE[65:91] = _BYTE[97:123]  # A-Z count as a-z
_STEP = 0x9E3779B97F4A7C15
_CHUNK = 1 << 19  # bytes hashed at once, unless one text is longer


def mix(x: np.ndarray) -> np.ndarray:
    """Scatters the bits of 64-bit numbers, each to a number of its own."""
    x = (x ^ (x >> U64(30))) * U64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> U64(27))) * U64(0x94D049BB133111EB)
    return x ^ (x >> U64(31))


@lru_cache(maxsize=2)
def _powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    up, down = np.full(n, _STEP, U64), np.full(n, pow(_STEP, -1, 2**64), U64)
    up[0] = down[0] = 1
    return np.cumprod(up), np.cumprod(down)


def _word_hashes(text: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Start and hash of every word of a byte array that ends in white space."""
    up, down = _powers(1 << max(20, int(len(text)).bit_length()))
    inside = ~_SPACE[text]
    edge = np.flatnonzero(np.diff(inside, prepend=False))
    start, stop = edge[::2], edge[1::2]
    sums = np.zeros(len(text) + 1, U64)
    np.cumsum(_BYTE[text] * up[: len(text)], out=sums[1:])
    return start, mix((sums[stop] - sums[start]) * down[start] + (stop - start).astype(U64))


def shingle_sets(texts: list[bytes], width: int) -> list[np.ndarray]:
    """The sorted distinct hashes of each text's n-grams of ``width`` words.

    A text with fewer words has its whole sequence as the only one; a text
    without words has none.
    """
    sets: list[np.ndarray] = []
    at = 0
    while at < len(texts):
        end, size = at, 0
        while end < len(texts) and (end == at or size + len(texts[end]) < _CHUNK):
            size += len(texts[end]) + 1
            end += 1
        part = texts[at:end]
        start, words = _word_hashes(np.frombuffer(b" ".join(part) + b" ", np.uint8))
        firsts = np.searchsorted(start, np.cumsum([0, *(len(t) + 1 for t in part)]))
        odd = [U64(pow(_STEP, i + 3, 2**64)) for i in range(width)]
        whole = np.zeros(max(0, len(words) - width + 1), U64)
        for i in range(width):
            whole += words[i : i + len(whole)] * odd[i]
        whole = mix(whole)
        for a, b in zip(firsts[:-1].tolist(), firsts[1:].tolist()):
            if b - a >= width:
                sets.append(np.unique(whole[a : b - width + 1]))
            else:
                short = sum((int(words[a + i]) * int(odd[i]) for i in range(b - a)), b - a) % 2**64
                sets.append(mix(np.array([short] if b > a else [], U64)))
        at = end
    return sets


def similar(common: int, a: int, b: int, percent: int) -> bool:
    """Whether ``common`` of two sets of sizes ``a`` and ``b`` is at least ``percent`` % of their union."""
    return 100 * common >= percent * (a + b - common)


@lru_cache(maxsize=4096)
def _band_of(n: int) -> tuple[int, int]:
    """Lowest and highest size of the band that ``n`` lies in; bands grow by two fifths."""
    low = 1
    while (high := max(low, low * 7 // 5)) < n:
        low = high + 1
    return low, high


@lru_cache(maxsize=4096)
def _cuts(low: int, high: int, percent: int) -> tuple[np.ndarray, int, int]:
    """How sets are cut whose larger partner has ``low`` to ``high`` members:
    the borders of the groups, the members that a full group has at least, and
    how many lesser groups a set may have.

    Similar sets differ in at most ``most`` members, so of ``most + 1 + spare``
    groups at least ``spare + 1`` are equal.
    """
    most = 2 * high * (100 - percent) // (100 + percent)
    if not most:
        return np.zeros(0, U64), 1, 0
    for full in (4, 3, 2, 1):
        spare = 0
        for _ in range(6):
            load = low / (most + 1 + spare)
            lesser = (most + 1 + spare) * exp(-load) * sum(load**i / factorial(i) for i in range(full))
            spare = int(lesser + 3 * sqrt(lesser))
        if spare <= most // 4 or full == 1:
            break
    spare = min(spare, most)
    groups = most + 1 + spare
    return np.array([i * 2**64 // groups for i in range(1, groups)], U64), full, spare


def signatures(members: np.ndarray, percent: int) -> np.ndarray:
    """Hashes of which any two different sets of at least ``percent`` % similarity share one.

    The members are cut into groups by their hash, into more groups than similar
    sets can differ in. Each signature is that of one group's members. Groups of
    few members, which unlike sets may share, count only where a set has many.
    """
    n = len(members)
    found = []
    scattered = np.zeros(n + 1, U64)
    np.cumsum(mix(members + U64(_STEP)), out=scattered[1:])
    low, high = _band_of(n) if n else (1, 0)
    while n and low <= n * 100 // percent:
        borders, full, spare = _cuts(low, high, percent)
        at = np.concatenate([[0], np.searchsorted(members, borders), [n]])
        groups = np.arange(len(at) - 1, dtype=U64) + U64(high << 32)
        marks = mix(scattered[at[1:]] - scattered[at[:-1]] + mix(groups))
        counts = np.diff(at)
        found.append(marks if (counts < full).sum() > spare else marks[counts >= full])
        low, high = _band_of(high + 1)
    return np.concatenate(found) if found else np.zeros(0, U64)


def odd_groups(members: np.ndarray, groups: int = 2048) -> np.ndarray:
    """Which of ``groups`` groups have an odd number of members, as bits in 64-bit numbers.

    Two sets differ in at least as many members as these bits differ.
    """
    counts = np.bincount((members % U64(groups)).astype(np.int64), minlength=groups)
    return np.packbits((counts & 1).astype(bool)).view(np.int64)


def many_odd_groups(members: np.ndarray, least: int = 2048) -> np.ndarray:
    """``odd_groups`` in as many groups, a power of two, as a set of more than ``least`` members needs; else nothing.

    In fewer groups, the differences of two large sets cancel out. The exclusive or of both halves is
    what half as many groups give, so sets of different sizes can be compared.
    """
    n = len(members)
    return odd_groups(members, 1 << n.bit_length()) if n > least else np.zeros(0, np.int64)


def count_vector(members: np.ndarray, groups: int) -> np.ndarray:
    """How many members fall into each of ``groups`` groups."""
    return np.bincount((members % U64(groups)).astype(np.int64), minlength=groups)
