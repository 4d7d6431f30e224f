"""Finds stretches of words that repeat with a period, and takes the repeats out.

A run is a stretch of at least ``LEAST`` words and at least four periods that can't
be made longer. Its period is the smallest one. A run of period q covers at least
two whole steps of 2q words from a multiple of 2q on, so for every q only those places
are candidates, about n log n in all. Most fail when a few of their words are
compared. How far the others reach to both sides is asked of a grammar of the words,
see ``recompression``.
"""

from __future__ import annotations

from collections.abc import Iterator
from fractions import Fraction
from functools import lru_cache
from hashlib import sha256

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from seriesguard.llm.common import utf8
from seriesguard.llm.recompression import Grammar
from seriesguard.session import ship_package

LEAST, PERIODS = 6, 4
WORDS = 1 << 18  # words of several documents that share a grammar; a longer document has its own
GRID = 1 << 15  # words; candidates of shorter documents are worked out once

Runs = list[tuple[int, int, int]]  # start, length, period


def _checked(period: np.ndarray) -> np.ndarray:
    """How many words from a candidate on surely equal those a period later."""
    return np.maximum(LEAST - 3 * period, period)


def _candidates(n: int, low: int, high: int) -> tuple[np.ndarray, np.ndarray]:
    """Places and periods from ``low`` to below ``high`` for ``n`` words."""
    period = np.arange(low, high)
    many = np.maximum((n - period - _checked(period)) // (2 * period) + 1, 0)
    periods = np.repeat(period, many)
    nth = np.arange(len(periods)) - np.repeat(np.cumsum(many) - many, many)
    return 2 * periods * nth, periods


@lru_cache(1)
def _short_grid() -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """All candidates within ``GRID`` words by the number of words that they need."""
    at, period = _candidates(GRID, 1, GRID // PERIODS + 1)
    need = np.maximum(at + period + _checked(period), PERIODS * period)
    order = np.argsort(need, kind="stable")
    return at[order], period[order], need[order]


def _grids(n: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    if n <= GRID:
        at, period, need = _short_grid()
        end = np.searchsorted(need, n, "right")
        yield at[:end], period[:end]
        return
    low = 1
    while low <= n // PERIODS:  # in parts of about 2**22 candidates
        high = min(n // PERIODS + 1, low + max(1, low * (1 << 22) // n))
        yield _candidates(n, low, high)
        low = high


def _likely(words: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Candidates whose first, middle and last checked word equal those a period later."""
    found = []
    for at, period in _grids(len(words)):
        last = _checked(period) - 1
        for of_last in (0, 2, 1):
            place = at + (last // of_last if of_last else 0)
            agree = words[place] == words[place + period]
            at, period, last = at[agree], period[agree], last[agree]
        found.append((at, period))
    return tuple(np.concatenate(x) for x in zip(*found))


def find_runs(documents: list[np.ndarray]) -> list[Runs]:
    """Each document's runs by start, then period. Documents are given as numbers of words, from 0."""
    runs: list[Runs] = [[] for _ in documents]
    likely = {k: c for k, words in enumerate(documents) if len(words) >= LEAST and len((c := _likely(words))[0])}
    if not likely:
        return runs
    # Between documents stand numbers that occur once, so nothing extends across them.
    border = max(int(documents[k].max()) for k in likely) + 1
    parts, offsets, length = [[border]], {}, 1
    for n, k in enumerate(likely, 1):
        offsets[k] = length
        parts += [documents[k], [border + n]]
        length += len(documents[k]) + 1
    grammar = Grammar(np.concatenate(parts))
    at = np.concatenate([likely[k][0] + offsets[k] for k in likely])
    period = np.concatenate([likely[k][1] for k in likely])
    owner = np.repeat(list(likely), [len(likely[k][0]) for k in likely])
    end = at + period + grammar.extensions(at, at + period)
    start = at - grammar.extensions(at - 1, at + period - 1, forward=False)
    enough = end - start >= np.maximum(LEAST, PERIODS * period)
    # A run is found from several places, and by multiples of its period with the same ends; the smallest counts.
    found = np.stack([owner, start, end, period])[:, enough]
    found = found[:, np.lexsort(found[::-1])]
    new = np.any(found[:3, 1:] != found[:3, :-1], axis=0)
    for k, s, e, q in found[:, np.concatenate((found[0, :1] >= 0, new))].T.tolist():
        runs[k].append((s - offsets[k], e - s, q))
    return [sorted(r, key=lambda r: (r[0], r[2])) for r in runs]


def collapsed(words: list[bytes], runs: Runs) -> list[bytes]:
    """The words without those that a run repeats after its first period."""
    if not runs:
        return words
    change = np.zeros(len(words) + 1, np.int64)
    for start, length, period in runs:
        change[start + period] += 1
        change[start + length] -= 1
    return [words[i] for i in np.flatnonzero(np.cumsum(change[:-1]) == 0).tolist()]


def _described(words: list[bytes], runs: Runs) -> tuple:
    best = max(runs, key=lambda r: (Fraction(r[1], r[2]), -r[0], -r[2]), default=None)
    listed = "".join(f"{start},{length},{period}\n" for start, length, period in runs)
    return (
        len(runs), *(best or (None,) * 3), best and 1000 * best[1] // best[2],
        sha256(listed.encode()).hexdigest(), b" ".join(collapsed(words, runs)),
    )


def repeated_runs(docs: DataFrame) -> DataFrame:
    """One row per document: ``doc_id``, ``n_runs``, the run with most periods (``start``,
    ``length``, ``period``, ``exponent_milli``), ``runs_sha256`` of the list of runs and
    ``collapsed``, the text without the repeats, words joined by one space.

    ``docs`` has ``doc_id`` and ``text``; other columns don't matter. A missing or empty text
    has no words and no runs. Of runs with equally many periods the first counts. Repeated rows
    are described each. An empty table gives an empty one. A task holds one document, or some
    short ones, at a time.
    """
    ship_package(docs.sparkSession)

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, texts = batch["doc_id"], batch["bytes"]
            at = 0
            while at < len(texts):
                numbers: dict[bytes, int] = {}
                begin, words, n = at, [], 0
                while at < len(texts) and (n < WORDS or at == begin):
                    words.append(texts[at].as_py().split())
                    n += len(words[-1])
                    at += 1
                coded = [np.fromiter((numbers.setdefault(w, len(numbers)) for w in t), np.int64, len(t)) for t in words]
                rows = zip(*map(_described, words, find_runs(coded)))
                kinds = [pa.int64()] * 5 + [pa.string(), pa.binary()]
                yield pa.RecordBatch.from_arrays([ids.slice(begin, at - begin), *map(pa.array, rows, kinds)], names=names)

    names = ["doc_id", "n_runs", "start", "length", "period", "exponent_milli", "runs_sha256", "collapsed"]
    kinds = [dict(docs.dtypes)["doc_id"], *["long"] * 5, "string", "binary"]
    rows = docs.select(docs["doc_id"].alias("doc_id"), utf8(docs["text"]).alias("bytes"))
    described = rows.mapInArrow(describe, ", ".join(map(" ".join, zip(names, kinds))))
    return described.withColumn("collapsed", F.col("collapsed").cast("string"))
