"""Small logistic models and the labelled samples that they are fitted on."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from seriesguard.llm.common import seeded


def labelled_documents(docs: DataFrame, labels: DataFrame, label: str, most: int, seed: int = 3) -> DataFrame:
    """Rows of ``docs`` with their ``label`` as column ``wanted`` (0 or 1), of at most ``most`` labelled ids.

    The ids are the first by a seeded draw. An id labelled more than once takes
    its largest label; a missing label counts as none. A column of ``docs`` that has one of the
    names used here isn't returned.
    """
    docs = docs.drop("wanted", "labelled_id")
    ids = (
        labels.where(labels["doc_id"].isNotNull() & labels[label].isNotNull())
        .groupBy(labels["doc_id"].alias("labelled_id"))
        .agg(F.max(labels[label]).cast("int").alias("wanted"))
        .orderBy(seeded(seed, F.col("labelled_id")), "labelled_id")
        .limit(most)
    )
    return docs.join(F.broadcast(ids), docs["doc_id"] == ids["labelled_id"]).drop("labelled_id")


def sigmoid(x: np.ndarray) -> np.ndarray:
    return 1.0 / (1.0 + np.exp(-np.clip(x, -40, 40)))


def fit_logistic(x: np.ndarray, y: np.ndarray, ridge: float = 1.0, steps: int = 30) -> np.ndarray:
    """Weights, the intercept last, by Newton's method with an L2 penalty on all but the intercept.

    With one class only, the intercept alone gives that class's smoothed odds.
    """
    x1 = np.column_stack([x, np.ones(len(y))])
    w = np.zeros(x1.shape[1])
    rate = (y.sum() + 0.5) / (len(y) + 1.0)
    w[-1] = np.log(rate / (1 - rate))
    if len(np.unique(y)) < 2:
        return w
    penalty = np.full(len(w), ridge)
    penalty[-1] = 1e-6
    for _ in range(steps):
        p = sigmoid(x1 @ w)
        curvature = (x1 * (p * (1 - p))[:, None]).T @ x1 + np.diag(penalty + 1e-9)
        step = np.linalg.solve(curvature, x1.T @ (y - p) - penalty * w)
        w += step * min(1.0, 5.0 / (np.abs(step).max() + 1e-12))
        if np.abs(step).max() < 1e-6:
            break
    return w


def log_odds(x: np.ndarray, w: np.ndarray) -> np.ndarray:
    return x @ w[:-1] + w[-1]
