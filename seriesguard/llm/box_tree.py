"""A packed R-tree over count vectors, to find pairs of sets that may be alike.

The common members of two sets are at most the sum of the smaller counts, group
by group. For two boxes, the sum over their upper corners bounds all pairs in
them, so whole boxes are ruled out at once.
"""

from __future__ import annotations

import numpy as np

LEAF = 32


def _packed(points: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """An order that puts like points together: slabs by size, each by its most varied count."""
    order = np.argsort(sizes, kind="stable")
    slab = LEAF * max(1, round((len(order) / LEAF) ** 0.5))
    for at in range(0, len(order), slab):
        part = order[at : at + slab]
        order[at : at + slab] = part[np.argsort(points[part, points[part].var(axis=0).argmax()], kind="stable")]
    return order


def _forest(found: np.ndarray, labels: np.ndarray) -> np.ndarray:
    """The rows (two ends and their distance) that connect the same labels with the fewest, closest pairs."""
    found = found[np.argsort(found[:, 2], kind="stable")]
    ends = np.unique(labels, return_inverse=True)[1][found[:, :2]]
    _, closest = np.unique(ends.min(axis=1) * len(labels) + ends.max(axis=1), return_index=True)
    closest.sort()
    above = list(range(len(labels)))

    def top(x: int) -> int:
        while above[x] != x:
            above[x] = x = above[above[x]]
        return x

    kept = []
    for row, (a, b) in zip(closest.tolist(), ends[closest].tolist()):
        a, b = top(a), top(b)
        if a != b:
            above[a] = b
            kept.append(row)
    return found[kept]


def candidate_pairs(
    points: np.ndarray, odd: np.ndarray, labels: np.ndarray, percent: int, closest: bool = False,
    sides: np.ndarray | None = None,
) -> np.ndarray:
    """The pairs that ``search`` finds."""
    return search(points, odd, labels, percent, closest, sides)[0]


def search(
    points: np.ndarray, odd: np.ndarray, labels: np.ndarray, percent: int, closest: bool = False,
    sides: np.ndarray | None = None,
) -> tuple[np.ndarray, bool]:
    """Pairs of rows with different labels that may reach ``percent`` % similarity.

    ``points`` has a row of group counts for each set, whose sum is its size, and
    ``odd`` a row of parity bits, of which two sets differ in no more than in
    members. Every pair that does reach the similarity is returned; with
    ``closest``, only the closest ones that connect the same labels, which are
    fewer than the labels. With ``sides``, rows of one side aren't compared. The second
    result tells whether these are all pairs that may reach the similarity.
    """
    given, sizes = labels, points.sum(axis=1)
    if sides is None:
        sides = np.arange(len(points))
        order = _packed(points, sizes)
    else:
        parts = [np.flatnonzero(sides == s) for s in np.unique(sides)]
        order = np.concatenate([np.zeros(0, np.int64), *(p[_packed(points[p], sizes[p])] for p in parts)])
    points, odd, sizes, labels, sides = points[order], odd[order], sizes[order], labels[order], sides[order]
    starts = np.arange(0, len(points), LEAF)
    ranges = [(np.minimum.reduceat(x, starts), np.maximum.reduceat(x, starts)) for x in (labels, sides)]
    levels = [(np.maximum.reduceat(points, starts), np.minimum.reduceat(sizes, starts))]
    while len(levels[-1][0]) > 1:
        top, least = levels[-1]
        at = np.arange(0, len(top), LEAF)
        levels.append((np.maximum.reduceat(top, at), np.minimum.reduceat(least, at)))
    found, seen = [np.zeros((0, 3), np.int64)], 0
    for leaf in range(len(starts)):
        corner, smallest = levels[0][0][leaf], levels[0][1][leaf]
        nodes = np.arange(len(levels[-1][0]))
        for depth in range(len(levels) - 1, -1, -1):
            top, least = levels[depth]
            bound = np.minimum(top[nodes], corner).sum(axis=1)
            nodes = nodes[(100 + percent) * bound >= percent * (least[nodes] + smallest)]
            if depth:
                nodes = (nodes[:, None] * LEAF + np.arange(LEAF)).ravel()
                nodes = nodes[nodes < len(levels[depth - 1][0])]
        mine = np.arange(leaf * LEAF, min(len(points), (leaf + 1) * LEAF))
        for low, high in ranges:  # two leaves of one label, or of one side, have no pair
            nodes = nodes[(low[nodes] != high[leaf]) | (high[nodes] != low[leaf])]
        for other in nodes[nodes >= leaf]:
            theirs = np.arange(other * LEAF, min(len(points), (other + 1) * LEAF))
            common = np.minimum(points[mine][:, None], points[theirs][None]).sum(axis=2)
            near = (100 + percent) * common >= percent * (sizes[mine][:, None] + sizes[theirs][None])
            near &= (labels[mine][:, None] != labels[theirs][None]) & (mine[:, None] < theirs[None])
            near &= sides[mine][:, None] != sides[theirs][None]
            a, b = (side[i] for side, i in zip((mine, theirs), np.nonzero(near)))
            differing = np.bitwise_count(odd[a] ^ odd[b]).sum(axis=1, dtype=np.int64)
            both = sizes[a] + sizes[b]
            near = (100 + percent) * differing <= (100 - percent) * both
            found.append(np.column_stack([order[a], order[b], (differing << 20) // np.maximum(both, 1)])[near])
            seen += len(found[-1])
        if closest:
            found = [_forest(np.concatenate(found), given)]
    pairs = np.concatenate(found)[:, :2]
    return pairs, len(pairs) == seen
