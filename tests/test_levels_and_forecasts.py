"""Breaks in level, recall by grain and hourly forecasts, on series that the tests make up."""

from __future__ import annotations

import math
import random

import pytest
from conftest import series
from pyspark.sql import functions as F

from seriesguard import jobs
from seriesguard.operators.forecast import first_test_hour, fit, forecast_errors, forecast_hours, hourly_features
from seriesguard.operators.neighbours import trend_breaks
from seriesguard.plans.detection import materialize


def hours(spark, rows):
    return spark.createDataFrame(rows, "station_id string, h int, mean double").select(
        "station_id", F.timestamp_seconds(F.col("h") * 3600).alias("bucket_start"), "mean")


def test_a_moved_sensor_breaks_away_on_its_day(spark):
    rng = random.Random(4)
    rows = [(s, h, math.sin(h / 4) * 8 + rng.gauss(0, 0.1) + (2.5 if s == "a" and h >= 12 * 24 else 0))
            for s in "abcd" for h in range(20 * 24) if not (s == "a" and 30 <= h < 40)]  # 14 hours of the second day are left
    pairs = spark.createDataFrame([(a, b) for a in "abcd" for b in "abcd" if a != b], "station_id string, neighbour string")
    found = {r.station_id: r for r in trend_breaks(hours(spark, rows), pairs).collect()}
    assert found["a"].n_days == 19 and str(found["a"].break_date) == "1970-01-13"
    assert found["a"].shift == pytest.approx(2.5, abs=0.1)
    assert found["a"].strength > 17 and all(abs(found[s].shift) < 0.2 for s in "bcd")


def test_forecasts_follow_the_daily_course(spark):
    rng = random.Random(6)
    rows = [(s, h, 10 * i + 6 * math.sin(h * math.pi / 12) + rng.gauss(0, 0.2)) for i, s in enumerate("abc") for h in range(400)]
    rows += [("new", 390, 5.0), ("new", 399, 6.0)]
    hourly = hours(spark, rows)
    start = first_test_hour(hourly)
    assert start == 321 * 3_600_000_000  # 963 of 1,202 hours are earlier
    got = forecast_hours(hourly_features(hourly), start)
    assert got.count() == 3 * 79 + 1 and got.where("forecast IS NULL OR isnan(forecast)").count() == 0
    errors = forecast_errors(got).first()
    assert errors.forecast_error < 0.5 * errors.previous_error
    later = hours(spark, [(s, h, m + (50 if h == 399 else 0)) for s, h, m in rows])
    same = forecast_hours(hourly_features(later), start)
    assert same.join(got.withColumnRenamed("forecast", "f"), ["station_id", "bucket_start"]).where("abs(forecast - f) > 1e-9").count() == 0


def test_nothing_to_learn_from_or_to_forecast(spark):
    empty = hours(spark, [])
    assert first_test_hour(empty) is None and fit(hourly_features(empty)) == [0.0] * 8
    assert forecast_hours(hourly_features(empty), None).count() == 0


def test_forecasts_beat_the_hour_before_on_weather(spark, data_dir):
    errors = forecast_errors(jobs.forecast_temperature(spark, f"{data_dir}/sf0.01")).first()
    assert errors.n_hours > 2000 and errors.forecast_error <= 0.9 * errors.previous_error
