"""Forecasts of hourly temperatures from the readings before each hour.

One linear model serves all series. It predicts the change from the last hour with a
mean, from the last two changes, the distance to the mean of the last day and the hour
of day. Its sums are one grouped aggregate, so only a few dozen numbers reach the
driver, however many series there are.
"""

from __future__ import annotations

from math import pi

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from seriesguard.functions.columns import utc_hour_of_day
from seriesguard.operators.stats import resample_mean
from seriesguard.spec import KEY, RANGE_BOUNDS, VALUE

LEARNED_PERCENT = 80  # of all hours, the earliest ones
DAY_ROWS = 24
STEEPEST = 4.0  # degrees; faults change faster than weather and shouldn't shape the model
RIDGE = 1e-3
FEATURES = ("one", "change", "change_before", "from_day", "sin_1", "cos_1", "sin_2", "cos_2")


def plausible_hours(clean: DataFrame) -> DataFrame:
    """Hourly means of the plausible temperatures."""
    low, high = RANGE_BOUNDS[VALUE]
    return resample_mean(clean.where(F.col(VALUE).between(low, high)))


def _bounded(c: Column) -> Column:
    return F.greatest(F.least(F.coalesce(c, F.lit(0.0)), F.lit(STEEPEST)), F.lit(-STEEPEST))


def hourly_features(hourly: DataFrame) -> DataFrame:
    """Each hour that has an earlier one, with ``previous`` (the mean of the nearest earlier hour) and the model's features.

    Hours of a series are bounded by its time span, so one window for each series is safe.
    """
    w = Window.partitionBy(KEY).orderBy("bucket_start")
    before = [F.lag("mean", i).over(w) for i in (1, 2, 3)]
    last_day = F.avg("mean").over(w.rowsBetween(-DAY_ROWS, -1))
    angle = utc_hour_of_day("bucket_start") * F.lit(2 * pi / 24)
    return hourly.select(
        KEY, "bucket_start", "mean", before[0].alias("previous"), F.lit(1.0).alias("one"),
        _bounded(before[0] - before[1]).alias("change"), _bounded(before[1] - before[2]).alias("change_before"),
        _bounded(last_day - before[0]).alias("from_day"), F.sin(angle).alias("sin_1"), F.cos(angle).alias("cos_1"),
        F.sin(2 * angle).alias("sin_2"), F.cos(2 * angle).alias("cos_2"),
    ).where(F.col("previous").isNotNull())


def first_test_hour(hourly: DataFrame, percent: int = LEARNED_PERCENT):
    """The first clock hour that at least ``percent`` % of all series' hours precede, NULL if none does.

    Hours are counted before they are put in order, so the window holds one row for each clock hour.
    """
    counts = hourly.groupBy("bucket_start").agg(F.count(F.lit(1)).alias("n"))
    in_order = Window.orderBy("bucket_start")
    upto = counts.select("bucket_start", "n", F.sum("n").over(in_order).alias("upto"))
    total = F.sum("n").over(Window.partitionBy())
    late = upto.withColumn("total", total).where(100 * (F.col("upto") - F.col("n")) >= percent * F.col("total"))
    return late.agg(F.unix_micros(F.min("bucket_start")).alias("at")).first()["at"]


def fit(features: DataFrame) -> list[float]:
    """The model's weights, one for each feature; zeros if there is nothing to learn from."""
    change = _bounded(F.col("mean") - F.col("previous"))
    sums = [F.sum(F.col(a) * F.col(b)) for i, a in enumerate(FEATURES) for b in FEATURES[i:]]
    row = features.agg(F.count(F.lit(1)), *sums, *[F.sum(F.col(a) * change) for a in FEATURES]).first()
    n, size = row[0], len(FEATURES)
    if not n:
        return [0.0] * size
    products = np.zeros((size, size))
    products[np.triu_indices(size)] = row[1 : 1 + len(sums)]
    products = products + np.triu(products, 1).T + RIDGE * n * np.eye(size)
    # Sums may differ in their last bits between runs; rounded weights don't.
    return np.linalg.solve(products, np.array(row[1 + len(sums) :], float)).round(6).tolist()


def forecast_hours(features: DataFrame, first_test: int | None) -> DataFrame:
    """``forecast`` and ``previous`` of each hour from ``first_test`` (microseconds) on, by a model of the hours before it."""
    at, start = F.unix_micros("bucket_start"), F.lit(first_test).cast("long")
    weights = fit(features.where(at < start))
    change = sum((F.col(f) * F.lit(w) for f, w in zip(FEATURES, weights)), F.lit(0.0))
    return features.where(at >= start).select(
        KEY, "bucket_start", "mean", "previous", (F.col("previous") + change).alias("forecast")
    )


def forecast_errors(forecasts: DataFrame) -> DataFrame:
    """One row: the average error of the forecasts beside that of repeating the hour before."""
    return forecasts.agg(
        F.count(F.lit(1)).alias("n_hours"), F.avg(F.abs(F.col("mean") - F.col("forecast"))).alias("forecast_error"),
        F.avg(F.abs(F.col("mean") - F.col("previous"))).alias("previous_error"),
    )
