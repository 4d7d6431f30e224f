"""A run-length grammar of a sequence of numbers, built by recompression.

Levels alternate. A block level replaces each run of one symbol by a single
symbol. A pair level puts every symbol on the left or the right side and replaces
each neighbouring left-right pair. What becomes of a symbol depends only on its
nearest neighbours, so equal parts of the sequence get equal symbols but for their
ends, and the longest common extension of two places is found by climbing the levels
while the symbols agree and descending where they don't.
"""

from __future__ import annotations

from dataclasses import dataclass
from itertools import count

import numpy as np


@dataclass
class Level:
    symbols: np.ndarray
    up: np.ndarray  # for each symbol, its place on the next level
    first: np.ndarray  # for each place on the next level, its first symbol here; one more at the end
    right: np.ndarray | None  # on a pair level, which symbols are on the right side


def _renamed(symbols: np.ndarray, first: np.ndarray, second: np.ndarray, at: np.ndarray, names: int) -> int:
    """Gives each distinct (first, second) a new name and writes it at ``at``; returns the next free name."""
    pairs, which = np.unique(first * (second.max(initial=0) + 1) + second, return_inverse=True)
    symbols[at] = names + which
    return names + len(pairs)


class Grammar:
    """``sequence`` holds numbers from 0; its first and last one must occur nowhere else."""

    def __init__(self, sequence: np.ndarray):
        self.levels: list[Level] = []
        symbols, names = sequence.astype(np.int64), int(sequence.max()) + 1
        for attempt in count():
            if len(np.unique(symbols)) == len(symbols):
                break
            starts = np.flatnonzero(np.concatenate(([True], symbols[1:] != symbols[:-1])))
            if len(starts) < len(symbols):
                lengths = np.diff(starts, append=len(symbols))
                blocks, long = symbols[starts], np.flatnonzero(lengths > 1)
                names = _renamed(blocks, blocks[long], lengths[long], long, names)
                self._add(symbols, starts, None)
                symbols = blocks
            # A symbol's side is a bit of its hash; another one in each attempt.
            mixed = (symbols.astype(np.uint64) + np.uint64(attempt)) * np.uint64(0x9E3779B97F4A7C15)
            right = (mixed >> np.uint64(40)) & np.uint64(1) == 1
            pairs = np.flatnonzero(~right[:-1] & right[1:])
            if len(pairs):
                kept = np.ones(len(symbols), bool)
                kept[pairs + 1] = False
                merged = symbols.copy()
                names = _renamed(merged, symbols[pairs], symbols[pairs + 1], pairs, names)
                self._add(symbols, np.flatnonzero(kept), right)
                symbols = merged[kept]

    def _add(self, symbols: np.ndarray, starts: np.ndarray, right: np.ndarray | None) -> None:
        marks = np.zeros(len(symbols), np.int64)
        marks[starts] = 1
        self.levels.append(Level(symbols, np.cumsum(marks) - 1, np.append(starts, len(symbols)), right))

    def extensions(self, a: np.ndarray, b: np.ndarray, forward: bool = True) -> np.ndarray:
        """How many symbols from places ``a`` and ``b`` on agree, ``a`` and ``b`` included.

        ``a < b`` throughout; with ``forward`` false, counted to the left.
        """
        step = 1 if forward else -1
        start, a, b = a, a.copy(), b.copy()
        height = np.full(len(a), len(self.levels))
        climbing = np.arange(len(a))

        def same_block(level: Level, of: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
            """What is left of the blocks at ``a`` and ``b`` in the direction of the search."""
            if forward:
                return level.first[level.up[a[of]] + 1] - a[of], level.first[level.up[b[of]] + 1] - b[of]
            return a[of] - level.first[level.up[a[of]]] + 1, b[of] - level.first[level.up[b[of]]] + 1

        for number, level in enumerate(self.levels):
            agree = level.symbols[a[climbing]] == level.symbols[b[climbing]]
            height[climbing[~agree]] = number
            climbing = climbing[agree]
            if level.right is None:
                of_a, of_b = same_block(level, climbing)
                less = np.minimum(of_a, of_b)
                a[climbing] += step * less
                b[climbing] += step * less
                height[climbing[of_a != of_b]] = number
                climbing = climbing[of_a == of_b]
            else:
                # Such a symbol may lie in the middle of a pair at one place only; behind it both are at a border.
                inner = climbing[level.right[a[climbing]] == forward]
                a[inner] += step
                b[inner] += step
            a[climbing], b[climbing] = level.up[a[climbing]], level.up[b[climbing]]
        for number in range(len(self.levels) - 1, -1, -1):
            level, down = self.levels[number], np.flatnonzero(height > number)
            if forward:
                a[down], b[down] = level.first[a[down]], level.first[b[down]]
            else:
                a[down], b[down] = level.first[a[down] + 1] - 1, level.first[b[down] + 1] - 1
            down = down[level.symbols[a[down]] == level.symbols[b[down]]]
            more = np.minimum(*same_block(level, down)) if level.right is None else 1
            a[down] += step * more
            b[down] += step * more
        return (a - start) * step
