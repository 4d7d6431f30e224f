"""A robust-pruned neighbour graph over unit vectors, searched by range."""

from __future__ import annotations

import numpy as np

DEGREE = 24
NEAREST, FAR = 40, 24  # candidates of a vector's list: the nearest, and seeded others
LONG = 8  # places of a list that only seeded candidates get, so no group of copies is cut off
SLACK = 1.2  # a candidate is dropped if a kept one is this much nearer to it
BEAM = 12
MARGIN = 0.05  # vectors this far below the threshold are still gone through


def build(vectors: np.ndarray, seed: int = 5) -> list[np.ndarray]:
    """Each vector's neighbours: a pruned list of its own, in which no vector stands
    for another, and those that list it, so that every vector can be reached."""
    n = len(vectors)
    lists = np.full((n, DEGREE), -1, np.int64)
    far = np.random.default_rng(seed).integers(0, n, (n, FAR))
    for at in range(0, n, 512):
        near = vectors[at : at + 512] @ vectors.T
        near[np.arange(len(near)), np.arange(at, at + len(near))] = -2
        top = np.argpartition(-near, min(NEAREST, n - 1), axis=1)[:, :NEAREST]
        for i, row in enumerate(top, at):
            found = np.unique(np.concatenate([row, far[i]]))
            found = found[found != i]
            away = 1 - near[i - at, found]
            found = found[np.argsort(away, kind="stable")]
            away, among = np.sort(away, kind="stable"), 1 - vectors[found] @ vectors[found].T
            kept, open_ = 0, np.ones(len(found), bool)
            for places, allowed in ((DEGREE - LONG, open_), (DEGREE, np.isin(found, far[i]))):
                open_ &= allowed
                while kept < places and open_.any():
                    j = int(open_.argmax())
                    lists[i, kept] = found[j]
                    kept += 1
                    open_ &= SLACK * among[j] > away
                    open_[j] = False
    a, b = np.repeat(np.arange(n), DEGREE), lists.ravel()
    a, b = a[b >= 0], b[b >= 0]
    a, b = np.divmod(np.unique(np.concatenate([a * n + b, b * n + a])), n)
    return np.split(b, np.searchsorted(a, np.arange(1, n)))


def within(
    vectors: np.ndarray, lists: list[np.ndarray], queries: np.ndarray, own: np.ndarray, least: float
) -> tuple[np.ndarray, np.ndarray]:
    """(query, vector) pairs found at a cosine of ``least`` or more.

    The search walks greedily from the medoid, and from the query's ``own``
    place if it is in the graph (else -1), keeping each query's best candidates;
    then it goes on from everything found near the wanted range. A query whose
    best candidates are all there is in a dense group, and compared with all vectors.
    """
    sizes = np.array([len(x) for x in lists])
    starts, flat = np.cumsum(sizes) - sizes, np.concatenate(lists)
    n, start = len(vectors), int((vectors @ vectors.mean(axis=0)).argmax())
    seen = np.zeros((len(queries), n), bool)
    done = np.zeros((len(queries), n), bool)
    score = np.full((len(queries), n), -2.0)
    rows = np.arange(len(queries))
    best = np.full((len(queries), BEAM), -1)
    best[:, 0] = start
    best[:, 1] = np.where(own == start, -1, own)
    for column in (0, 1):
        q = rows[best[:, column] >= 0]
        v = best[q, column]
        seen[q, v], score[q, v] = True, np.einsum("ij,ij->i", queries[q], vectors[v])

    def look(of: np.ndarray, nodes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Scores the unseen neighbours of ``nodes`` for the queries ``of``."""
        done[of, nodes] = True
        many = sizes[nodes]
        at = np.arange(many.sum()) + np.repeat(starts[nodes] - np.cumsum(many) + many, many)
        q, v = np.repeat(of, many), flat[at]
        new = ~seen[q, v]
        q, v = np.divmod(np.unique(q[new] * n + v[new]), n)
        seen[q, v] = True
        for at in range(0, len(q), 1 << 16):
            part = slice(at, at + (1 << 16))
            score[q[part], v[part]] = np.einsum("ij,ij->i", queries[q[part]], vectors[v[part]])
        return q, v

    while True:
        fresh = (best >= 0) & ~done[rows[:, None], best]
        live = np.flatnonzero(fresh.any(axis=1))
        if not len(live):
            break
        q, v = look(live, best[live, fresh[live].argmax(axis=1)])
        first = np.searchsorted(q, live)
        place = np.arange(len(q)) - first[np.searchsorted(live, q)]
        new = np.full((len(queries), place.max(initial=0) + 1), -1)
        new[q, place] = v
        both = np.concatenate([best[live], new[live]], axis=1)
        scores = np.where(both >= 0, score[live[:, None], both], -3.0)
        best[live] = np.take_along_axis(both, np.argsort(-scores, axis=1, kind="stable")[:, :BEAM], 1)
    in_group = np.flatnonzero((np.where(best >= 0, score[rows[:, None], best], -3.0) >= least - MARGIN).all(axis=1))
    score[in_group], done[in_group] = queries[in_group] @ vectors.T, True
    q, v = np.nonzero((score >= least - MARGIN) & ~done)
    while len(q):
        q, v = look(q, v)
        near = score[q, v] >= least - MARGIN
        q, v = q[near], v[near]
    return np.nonzero(score >= least)
