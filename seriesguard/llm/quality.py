"""Judges documents by co-training two views: the text, and what describes the page.

The text view sees the make-up of the text: repeated words, variety, capitals,
digits and marks. The page view sees its language, source, size and layout.
Each view has a logistic classifier, fitted on labelled documents. Over some
rounds, each classifier labels the unlabelled documents that it is surest of,
for the other to learn from. At the end, both views' log-odds are calibrated
together on labelled documents that took no part, and score all documents.

The classifiers are fitted on bounded samples, ``LABELLED`` and ``UNLABELLED``
documents; every document is scored.
"""

from __future__ import annotations

from dataclasses import dataclass
from operator import eq
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from seriesguard.llm.common import seeded, table, utf8
from seriesguard.llm.learning import fit_logistic, labelled_documents, log_odds, sigmoid
from seriesguard.session import ship_package

LABELLED = 10_000
UNLABELLED = 10_000
ROUNDS = 4
SURE_SHARE = 0.05  # of the unlabelled documents, labelled by each view in a round
LANG_BINS, SOURCE_BINS = 8, 32

_KIND = np.zeros(256, np.int64)  # 0 other, 1 capital, 2 digit, 3 mark, 4 space, 5 small letter
_KIND[65:91], _KIND[97:123], _KIND[48:58] = 1, 5, 2
_KIND[[9, 10, 11, 12, 13, 32]] = 4
_KIND[[c for c in range(33, 127) if not chr(c).isalnum()]] = 3


def text_view(text: bytes) -> list[float]:
    """Shares in the text, stretched so that a tenth counts nearly as much as the whole."""
    words = text.split()
    n = max(1, len(words))
    kinds = np.bincount(_KIND[np.frombuffer(text, np.uint8)], minlength=6) / max(1, len(text))
    marks = sum(1 for w in words if not w.strip(b"|*#%$&!~=_-+<>/\\^")) / n
    repeats = sum(map(eq, words, words[1:])) / n
    shares = np.array([repeats, 1 - len(set(words)) / n, kinds[1], kinds[2], kinds[3], marks, text.count(b"\n") / n])
    return [*np.tanh(8 * shares), repeats, kinds[1], kinds[3], float(not words)]


def page_view(text: bytes, lang: str | None, source: str | None) -> list[float]:
    """Language and source as hashed switches, then size and layout."""
    lines, words = text.count(b"\n") + 1, max(1, len(text.split()))
    row = [0.0] * (LANG_BINS + SOURCE_BINS)
    row[crc32((lang or "").encode()) % LANG_BINS] = 1.0
    row[LANG_BINS + crc32((source or "").encode()) % SOURCE_BINS] = 1.0
    size = np.log1p([len(text), lines, len(text) / lines]) / 10
    return [*row, *size, min(4.0, len(text) / words / 8)]


@dataclass
class QualityModel:
    text: np.ndarray
    page: np.ndarray
    both: np.ndarray  # weights of the two views' log-odds, and the intercept

    def scores(self, text_rows: np.ndarray, page_rows: np.ndarray) -> np.ndarray:
        return sigmoid(log_odds(_views(self, text_rows, page_rows), self.both))


def _views(m: QualityModel, text_rows: np.ndarray, page_rows: np.ndarray) -> np.ndarray:
    return np.column_stack([np.clip(log_odds(text_rows, m.text), -12, 12), np.clip(log_odds(page_rows, m.page), -12, 12)])


def co_train(views: list[np.ndarray], y: np.ndarray, pool: list[np.ndarray], rounds: int = ROUNDS) -> QualityModel:
    """``views`` and ``pool`` hold the text rows and the page rows of labelled and
    unlabelled documents. Every fourth labelled row is kept for the calibration."""
    kept = np.arange(len(y)) % 4 == 3
    learn = ~kept if len(np.unique(y[~kept])) == len(np.unique(y)) else np.ones(len(y), bool)
    known = [(v[learn], y[learn]) for v in views]
    fits = [fit_logistic(x, t) for x, t in known]
    free = np.ones(len(pool[0]), bool)
    rate = float(y.mean()) if len(y) else 0.5
    for _ in range(rounds if len(np.unique(y)) == 2 else 0):
        taught = []
        for view, weights in enumerate(fits):
            at = np.flatnonzero(free)
            odds = log_odds(pool[view][at], weights)
            order = at[np.argsort(odds, kind="stable")]
            each = int(SURE_SHARE * len(pool[0]))
            low, high = min(len(order), round(each * (1 - rate))), min(len(order), round(each * rate))
            sure = np.concatenate([order[:low], order[len(order) - high :]])
            says = (log_odds(pool[view][sure], weights) > 0).astype(float)
            odd = np.abs(log_odds(pool[view][sure], weights)) > 2.2  # surer than nine in ten
            taught.append((sure[odd], says[odd]))
            free[sure[odd]] = False
        for view, (rows, says) in enumerate(reversed(taught)):
            x, t = known[view]
            known[view] = (np.concatenate([x, pool[view][rows]]), np.concatenate([t, says]))
        fits = [fit_logistic(x, t) for x, t in known]
    model = QualityModel(fits[0], fits[1], np.array([0.0, 0.0, 0.0]))
    check = kept if len(np.unique(y[kept])) == 2 else np.ones(len(y), bool)
    model.both = fit_logistic(_views(model, views[0][check], views[1][check]), y[check], ridge=0.1)
    return model


def _view_rows(docs: DataFrame) -> Column:
    @F.arrow_udf("struct<text:array<double>,page:array<double>>")
    def views(texts: pa.Array, langs: pa.Array, sources: pa.Array) -> pa.Array:
        rows = zip(texts.to_pylist(), langs.to_pylist(), sources.to_pylist())
        kind = pa.struct([("text", pa.list_(pa.float64())), ("page", pa.list_(pa.float64()))])
        return pa.array([{"text": text_view(t or b""), "page": page_view(t or b"", a, b)} for t, a, b in rows], kind)

    return views(*_arguments(docs))


def _arguments(docs: DataFrame) -> list[Column]:
    return [utf8(docs["text"]), docs["lang"].cast("string"), docs["source"].cast("string")]


def fit(docs: DataFrame, labels: DataFrame, labelled: int = LABELLED, unlabelled: int = UNLABELLED) -> QualityModel:
    """A model from at most ``labelled`` labelled and ``unlabelled`` other documents.

    ``docs`` has ``doc_id``, ``text``, ``lang`` and ``source``; ``labels`` has
    ``doc_id`` and ``quality``, 1 for good. Without labels every document gets
    even odds; with one class only, that class's smoothed rate.
    """
    ship_package(docs.sparkSession)
    others = (
        docs.select("doc_id").where("doc_id is not null").join(labels.select("doc_id"), "doc_id", "left_anti")
        .orderBy(seeded(5, F.col("doc_id")), "doc_id").limit(unlabelled)
        .select("doc_id", F.lit(-1).alias("quality"))
    )
    sample = labelled_documents(docs, labels, "quality", labelled).unionByName(
        labelled_documents(docs, others, "quality", unlabelled)
    )
    rows = sample.select("doc_id", "wanted", _view_rows(sample).alias("v"))
    found = rows.select("doc_id", "wanted", "v.text", "v.page").toPandas().sort_values(["doc_id"], kind="stable")
    if not (found["wanted"] >= 0).any():
        width = len(text_view(b"")), len(page_view(b"", None, None))
        return QualityModel(np.zeros(width[0] + 1), np.zeros(width[1] + 1), np.zeros(3))
    text, page, y = np.stack(found["text"]), np.stack(found["page"]), found["wanted"].to_numpy(float)
    return co_train([text[y >= 0], page[y >= 0]], y[y >= 0], [text[y < 0], page[y < 0]])


def quality(docs: DataFrame, model: QualityModel) -> Column:
    """The probability that a row of ``docs`` is a good document. Missing values count as empty."""

    @F.arrow_udf("double")
    def score(texts: pa.Array, langs: pa.Array, sources: pa.Array) -> pa.Array:
        rows = list(zip(texts.to_pylist(), langs.to_pylist(), sources.to_pylist()))
        if not rows:
            return pa.array([], pa.float64())
        text = np.array([text_view(t or b"") for t, _, _ in rows])
        return pa.array(model.scores(text, np.array([page_view(t or b"", a, b) for t, a, b in rows])))

    return score(*_arguments(docs))


def good_documents(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """The rows of ``docs`` that are at least as likely good as not."""
    return docs.where(quality(docs, fit(docs, labels)) >= 0.5)


def judge_quality(spark: SparkSession, tables: str) -> DataFrame:
    """Every document's quality score, and whether it is kept."""
    docs = table(spark, tables, "documents")
    model = fit(docs, table(spark, tables, "labels"))
    return docs.select("doc_id", quality(docs, model).alias("score")).withColumn("kept", F.col("score") >= 0.5)
