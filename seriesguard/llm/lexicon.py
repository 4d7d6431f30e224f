"""A minimal acyclic transducer from words to token ids, in flat arrays.

States with equal endings are one state, so suffixes are shared. Each arc also
carries how many words sort before those behind it; the sum along a word's path
is the word's number, under which its ids are stored. All arrays lie in one
file, which readers map into memory.
"""

from __future__ import annotations

import numpy as np

LONGEST_WORD = 64  # bytes; longer words are merged when they occur


def compile_lexicon(ids_of: dict[bytes, list[int]], path: str) -> None:
    """Writes the transducer of ``ids_of``; words over ``LONGEST_WORD`` bytes are left out."""
    words = sorted(w for w in ids_of if 0 < len(w) <= LONGEST_WORD)
    states: dict[tuple, int] = {}
    behind: list[int] = []  # words behind each state

    def state(low: int, high: int, depth: int) -> int:
        ends = low < high and len(words[low]) == depth
        arcs, at = [], low + ends
        while at < high:
            byte, end = words[at][depth], at
            while end < high and words[end][depth] == byte:
                end += 1
            arcs.append((byte, state(at, end, depth + 1)))
            at = end
        key = (ends, tuple(arcs))
        if key not in states:
            states[key] = len(states)
            behind.append(high - low)
        return states[key]

    start = state(0, len(words), 0)
    keys, targets, outputs, final = [], [], [], []
    for (ends, arcs), number in states.items():
        final.append(ends)
        before = int(ends)
        for byte, target in arcs:
            keys.append(number * 256 + byte)
            targets.append(target)
            outputs.append(before)
            before += behind[target]
    ids = [ids_of[w] for w in words]
    offsets = np.cumsum([0, *map(len, ids)])
    parts = [keys, targets, outputs, final, offsets, [i for x in ids for i in x]]
    head = [start, *map(len, parts)]
    with open(path, "wb") as out:
        np.concatenate([np.asarray(p, np.int64) for p in (head, *parts)]).tofile(out)


class Lexicon:
    """Looks up many words at once in a file of ``compile_lexicon``."""

    def __init__(self, path: str):
        flat = np.memmap(path, np.int64, "r")
        self.start, ends = int(flat[0]), 7 + np.cumsum(flat[1:7])
        parts = [flat[a:b] for a, b in zip([7, *ends[:-1]], ends)]
        self.keys, self.targets, self.outputs, self.final, self.offsets, self.ids = parts

    def find(self, words: list[bytes]) -> list[np.ndarray | None]:
        """The ids of each word, or None for a word that isn't in the lexicon."""
        found: list[np.ndarray | None] = [None] * len(words)
        if not words or not len(self.keys):
            return found
        lengths = np.fromiter(map(len, words), np.int64, len(words))
        starts = np.cumsum(lengths) - lengths
        text = np.frombuffer(b"".join(words), np.uint8)
        live = np.flatnonzero((lengths > 0) & (lengths <= LONGEST_WORD))
        at, number, depth = np.full(len(live), self.start), np.zeros(len(live), np.int64), 0
        while len(live):
            key = at * 256 + text[starts[live] + depth]
            arc = np.minimum(np.searchsorted(self.keys, key), len(self.keys) - 1)
            known = self.keys[arc] == key
            live, arc, number = live[known], arc[known], number[known]
            at, number, depth = self.targets[arc], number + self.outputs[arc], depth + 1
            done = lengths[live] == depth
            for i, n in zip(live[done & (self.final[at] == 1)].tolist(), number[done & (self.final[at] == 1)].tolist()):
                found[i] = self.ids[self.offsets[n] : self.offsets[n + 1]]
            live, at, number = live[~done], at[~done], number[~done]
        return found
