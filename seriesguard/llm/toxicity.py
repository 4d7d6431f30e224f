"""Finds toxic passages as maximum-scoring segments of a text's words.

A word's score is the log-odds that a text with it is toxic, against the rate
of toxic texts, less a drift. The odds are counted over labelled texts with a
Dirichlet prior at the common rate, for whole words and for stems of 4 to 9
bytes that a word goes beyond, so unseen forms of a known stem count; the best
of them holds. All other words score ``-DRIFT``. A linear scan finds every maximal segment of
positive score. By extreme-value statistics, the best score among ``n`` words
of clean text exceeds ``s`` about ``n * exp(-scale * s)`` times, so a segment
counts with ``scale * s - log(n)``, its surprise, where that is above zero. A
logistic curve over a text's summed surprise, the summed score of all its
segments and its length gives the probability that it is toxic; the length
tells many weak hits in a short text from those that any long text has.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from math import exp, log, log1p

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from seriesguard.llm.common import settled, table, utf8
from seriesguard.llm.learning import fit_logistic, labelled_documents
from seriesguard.session import ship_package

STEMS = range(4, 10)
MARKS = b".,;:!?\"'()"
DRIFT = 1.0
PRIOR = 10.0  # texts that the Dirichlet prior is worth
LEAST_TEXTS = 3  # toxic texts that a word or stem must occur in to be scored
LABELLED_TEXTS = 10_000  # most labelled texts that the model is fitted on
CACHED_WORDS = 1 << 18


def units(word: bytes) -> list[bytes]:
    """What a word is counted as: itself without marks around it, and its stems, which end in a star."""
    word = word.strip(MARKS)
    return [word, *(word[:n] + b"*" for n in STEMS if len(word) > n)]


class WordScores(dict):
    """Scores of words above zero, looked up once a word; others are 0."""

    def __init__(self, of_units: dict[bytes, float]):
        super().__init__()
        self.of_units = of_units

    def __missing__(self, word: bytes) -> float:
        if len(self) >= CACHED_WORDS:
            self.clear()
        score = max(0.0, *(self.of_units.get(u, 0.0) for u in units(word)))
        self[word] = score
        return score


def segments(hits: Iterable[tuple[int, float]]) -> list[tuple[int, int, float]]:
    """All maximal scoring segments as (first word, last word, score), in order.

    ``hits`` are the positions and scores of words above zero; each word between
    two hits scores ``-DRIFT``.
    """
    found: list[tuple[int, int, float, float]] = []  # first, last, total before, total after
    total, at = 0.0, -1
    for i, score in hits:
        total -= DRIFT * (i - at - 1)
        first, before = i, total
        total, at = total + score, i
        while True:
            j = len(found) - 1
            while j >= 0 and found[j][2] >= before:
                j -= 1
            if j < 0 or found[j][3] >= total:
                found.append((first, i, before, total))
                break
            first, before = found[j][0], found[j][2]
            del found[j:]
    return [(a, b, after - before) for a, b, before, after in found]


@dataclass
class ToxicityModel:
    of_units: dict[bytes, float]
    scale: float
    curve: list[float]  # weights of ``evidence`` and the intercept

    def passages(self, text: bytes, scores: WordScores) -> tuple[int, list[tuple[int, int, float, float]]]:
        """Number of words, and (first word, last word, score, surprise) of every maximal segment."""
        words = text.lower().split()
        hits = [(i, s) for i, s in enumerate(map(scores.__getitem__, words)) if s]
        floor = log(max(1, len(words)))
        return len(words), [(a, b, s, max(0.0, self.scale * s - floor)) for a, b, s in segments(hits)]

    def evidence(self, text: bytes, scores: WordScores) -> list[float]:
        n, found = self.passages(text, scores)
        return [log1p(sum(x for *_, x in found)), log1p(sum(s for _, _, s, _ in found)), log1p(n)]

    def probability(self, text: bytes, scores: WordScores) -> float:
        odds = sum(w * x for w, x in zip(self.curve, [*self.evidence(text, scores), 1.0]))
        return 1 / (1 + exp(-max(-40.0, min(40.0, odds))))


def _texts_with(units_of_interest: set[bytes] | None):
    """Counts, for each unit, the texts that hold it; under the empty unit, all words."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        texts: Counter = Counter()
        for batch in batches:
            for text in batch["bytes"].to_pylist():
                words = text.lower().split()
                found = {u for w in set(words) for u in units(w)} - {b""}
                texts.update(found if units_of_interest is None else found & units_of_interest)
                texts[b""] += len(words)
        rows = list(texts.items())
        for at in range(0, len(rows), 100_000):
            unit, n = zip(*rows[at : at + 100_000])
            yield pa.RecordBatch.from_arrays([pa.array(unit, pa.binary()), pa.array(n, pa.int64())], ["unit", "n"])

    return count


def _counts(sample: DataFrame, units_of_interest: set[bytes] | None, least: int) -> dict[bytes, int]:
    counts = sample.mapInArrow(_texts_with(units_of_interest), "unit binary, n long").groupBy("unit").agg(F.sum("n").alias("n"))
    return {bytes(r["unit"]): r["n"] for r in counts.where((F.col("n") >= least) | (F.length("unit") == 0)).collect()}


def _scale(frequencies: list[tuple[float, float]]) -> float:
    """The extreme-value scale: the positive root of ``sum(p * exp(x * s)) = 1`` over clean words."""
    rest = 1 - sum(p for p, _ in frequencies)
    low, high = 1e-3, 3.0
    for _ in range(50):
        x = (low + high) / 2
        if rest * exp(-x * DRIFT) + sum(p * exp(x * s) for p, s in frequencies) < 1:
            low = x
        else:
            high = x
    return low


def fit(docs: DataFrame, labels: DataFrame, most: int = LABELLED_TEXTS) -> ToxicityModel:
    """A model from at most ``most`` labelled documents.

    ``docs`` has ``doc_id`` and ``text``, ``labels`` has ``doc_id`` and ``toxic``.
    Without labels, or with one class only, every text gets the smoothed rate.
    """
    ship_package(docs.sparkSession)
    sample = settled(
        labelled_documents(docs, labels, "toxic", most).select(utf8(docs["text"]).alias("bytes"), "wanted")
    )
    classes = {r["wanted"]: r["count"] for r in sample.groupBy("wanted").count().collect()}
    toxic, clean = classes.get(1, 0), classes.get(0, 0)
    rate = (toxic + 0.5) / (toxic + clean + 1)
    in_toxic = _counts(sample.where("wanted = 1").select("bytes"), None, LEAST_TEXTS)
    in_toxic.pop(b"", None)
    in_clean = _counts(sample.where("wanted = 0").select("bytes"), set(in_toxic), 1)
    clean_words = max(1, in_clean.pop(b"", 0))
    of_units = {}
    for unit, n in in_toxic.items():
        share = (n + PRIOR * rate) / (n + in_clean.get(unit, 0) + PRIOR)
        if (score := log(share / (1 - share)) - log(rate / (1 - rate)) - DRIFT) > 0:
            of_units[unit] = score
    frequencies = [(in_clean[u] / clean_words, s) for u, s in of_units.items() if u in in_clean and not u.endswith(b"*")]
    model = ToxicityModel(of_units, _scale(frequencies), [])
    evidence = _per_text(model, "array<double>", model.evidence)
    pairs = sample.select(evidence("bytes").alias("x"), "wanted").toPandas()
    x = np.array(pairs["x"].tolist(), float).reshape(len(pairs), 3)
    model.curve = fit_logistic(x, pairs["wanted"].to_numpy(float)).tolist()
    return model


def _per_text(model: ToxicityModel, kind: str, value):
    @F.arrow_udf(kind)
    def of(texts: pa.Array) -> pa.Array:
        scores = WordScores(model.of_units)
        return pa.array([value(t or b"", scores) for t in texts.to_pylist()])

    return of


def toxicity(text: Column, model: ToxicityModel) -> Column:
    """The probability, 0 to 1, that a text is toxic; a missing text counts as empty."""
    return _per_text(model, "double", model.probability)(utf8(text))


def toxic_passages(text: Column, model: ToxicityModel) -> Column:
    """The toxic passages of a text: first word, last word and surprise of each, in order."""

    def found(text: bytes, scores: WordScores) -> list[dict]:
        return [{"first": a, "last": b, "surprise": x} for a, b, _, x in model.passages(text, scores)[1] if x > 0]

    return _per_text(model, "array<struct<first:int,last:int,surprise:double>>", found)(utf8(text))


def without_toxic(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """The rows of ``docs`` that are less likely toxic than not."""
    return docs.where(toxicity(docs["text"], fit(docs, _training(labels))) < 0.5)


def _held_out(doc_id: Column) -> Column:
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % 5 == 0, F.lit(False))


def _training(labels: DataFrame) -> DataFrame:
    return labels.where(~_held_out(labels["doc_id"]))


def score_toxicity(spark: SparkSession, tables: str) -> DataFrame:
    """Every document's toxicity; one id in five is held out from learning."""
    docs = table(spark, tables, "documents").select("doc_id", "text")
    model = fit(docs, _training(table(spark, tables, "labels")))
    scored = docs.select("doc_id", _held_out(docs["doc_id"]).alias("held_out"), toxicity(docs["text"], model).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))
