"""Stuck sensors, holes in a history and departures from neighbours: worked by
hand, at chunk borders, and against brute force."""

from __future__ import annotations

import math
import random
import re
from itertools import groupby

import pytest
from conftest import series
from pyspark.sql import functions as F

from seriesguard.operators.cleaning import number_series
from seriesguard.operators.gaps import history_gaps, reading_intervals
from seriesguard.operators.neighbours import nearest_stations, neighbour_check, placed_stations
from seriesguard.operators.repair import repair_series
from seriesguard.operators.series import equal_runs, nearest_rows
from seriesguard.operators.stats import exact_quantile


def runs(df, **kwargs):
    found = equal_runs(df, "temperature", 18, **kwargs)
    return sorted((r.first_ts.minute + 60 * r.first_ts.hour, r.n_rows, r.temperature) for r in found.collect())


def test_eighteen_equal_readings_are_a_run_and_seventeen_are_not(spark):
    assert runs(series(spark, [5] + [7] * 18 + [5])) == [(10 * 60 + 10, 18, 7.0)]
    assert runs(series(spark, [5] + [7] * 17 + [5])) == []
    assert runs(series(spark, [0.0, -0.0] * 9)) == [(10 * 60, 18, 0.0)]
    assert runs(series(spark, [7] * 10 + [-999.9] + [7] * 10)) == []


@pytest.mark.parametrize("chunk_rows", [7, 8, 25, 1000])
def test_runs_go_on_across_chunks(spark, chunk_rows):
    # One run covers several chunks, one ends and one begins at a border, and one lies inside a chunk.
    values = [1] * 3 + [7] * 24 + [2] * 23 + [3] + [4] * 19 + [9, 4]
    want = [(10 * 60 + 3, 24, 7.0), (10 * 60 + 27, 23, 2.0), (10 * 60 + 51, 19, 4.0)]
    assert runs(series(spark, values, step_minutes=1), chunk_rows=chunk_rows) == want


def instants(spark, minutes, station="S1"):
    rows = spark.createDataFrame([(station, float(m)) for m in minutes], "station_id string, m double")
    return number_series(rows.select("station_id", F.timestamp_micros((F.col("m") * 60e6).cast("long")).alias("ts")))


@pytest.mark.parametrize("chunk_rows", [2, 3, 1000])
def test_holes_are_found_also_between_chunks(spark, chunk_rows):
    stepped = reading_intervals(instants(spark, [600, 610, 620, 650, 660]), chunk_rows=chunk_rows)
    found = [tuple(r)[3:] for r in history_gaps(stepped).collect()]
    assert found == [(30 * 60_000_000, 600e6, 2)]


def test_short_series_and_slight_delays_have_no_holes(spark):
    assert history_gaps(reading_intervals(instants(spark, [0, 500]))).count() == 0
    assert history_gaps(reading_intervals(instants(spark, [0]))).count() == 0
    assert history_gaps(reading_intervals(instants(spark, [0, 10, 20, 35]))).count() == 0  # exactly 1.5 intervals
    (hole,) = history_gaps(reading_intervals(instants(spark, [0, 10, 20, 35.1]))).collect()
    assert hole.n_missing == 1


@pytest.mark.parametrize("q", [0.0, 0.5, 0.99, 1.0])
def test_exact_quantile_of_long_and_short_series(spark, q):
    rng = random.Random(3)
    sets = {"long": [rng.lognormvariate(0, 3) for _ in range(30_001)], "even": [rng.random() for _ in range(4_000)],
            "ties": [float(rng.randrange(3)) for _ in range(5_000)], "short": [3.0, 1.0], "one": [4.0]}
    df = spark.createDataFrame([(k, v) for k, vs in sets.items() for v in [*vs, None]], "station_id string, v double")
    got = {r.station_id: r.quantile for r in exact_quantile(df, "v", q).collect()}
    assert got.keys() == sets.keys()
    for name, values in sets.items():
        ordered, at = sorted(values), q * (len(values) - 1)
        low, high = ordered[math.floor(at)], ordered[math.ceil(at)]
        assert got[name] == pytest.approx(low + (at - math.floor(at)) * (high - low), rel=1e-12)


def far(a, b):
    """The angle between two places, from their positions in space."""
    def at(lat, lon):
        return math.cos(math.radians(lat)) * math.cos(math.radians(lon)), math.cos(math.radians(lat)) * math.sin(math.radians(lon)), math.sin(math.radians(lat))
    return math.dist(at(*a), at(*b))


def test_nearest_stations_equal_brute_force(spark):
    rng = random.Random(8)
    places = [(rng.uniform(-90, 90), rng.uniform(-180, 180)) for _ in range(60)]
    places += [(50 + rng.gauss(0, 0.01), 20 + rng.gauss(0, 0.01)) for _ in range(60)]  # a city
    places += [(89.9, 0.0), (89.9, 180.0), (-90.0, 3.0), (-90.0, -77.0)]
    places += [(10.0, 179.9), (10.0, -179.9), (10.0, 180.0), (10.0, -180.0)]
    places += [(-33.0, 151.0)] * 9  # one mast with many sensors
    stations = spark.createDataFrame([(f"S{i:03}", *p) for i, p in enumerate(places)], "station_id string, latitude double, longitude double")
    got = {}
    for r in nearest_stations(stations).orderBy("rank").collect():
        got.setdefault(r.station_id, []).append(r.neighbour)
    for i, a in enumerate(places):
        others = sorted((round(far(a, b), 12), f"S{j:03}") for j, b in enumerate(places) if i != j)
        assert got[f"S{i:03}"] == [name for _, name in others[:5]]


def test_equally_far_stations_tie_by_name_across_the_date_line(spark):
    rows = [("m", 0.0, 180.0), ("b", 0.0, 179.9), ("a", 0.0, -179.9), ("x", 95.0, 0.0), ("y", None, 0.0), ("z", float("nan"), 1.0)]
    placed = placed_stations(spark.createDataFrame(rows, "station_id string, latitude double, longitude double"))
    assert placed.count() == 3
    near = [r.neighbour for r in nearest_stations(placed, 1).orderBy("station_id").collect()]
    assert near == ["m", "m", "a"]


def test_a_fault_stands_out_against_neighbours(spark):
    weather = [math.sin(h / 4) * 8 for h in range(60)]
    rows = [(s, h, w + (6 if s == "a" and h == 30 else 0.1 * ((h * 7 + ord(s)) % 5))) for s in "abcd" for h, w in enumerate(weather)]
    rows.append(("d", 99, 1.0))
    hourly = spark.createDataFrame(rows, "station_id string, h int, mean double").select(
        "station_id", F.timestamp_seconds(F.col("h") * 3600).alias("bucket_start"), "mean")
    pairs = spark.createDataFrame([(a, b) for a in "abcd" for b in "abcd" if a != b], "station_id string, neighbour string")
    got = neighbour_check(hourly, pairs).collect()
    assert len(got) == len(rows)
    assert [(r.station_id, r.bucket_start.hour) for r in got if r.neighbour_anom] == [("a", 6)]
    (alone,) = [r for r in got if r.n_neighbours == 0]
    assert alone.station_id == "d" and alone.neighbour_median is alone.diff is alone.diff_z is None


@pytest.mark.parametrize("chunk_rows", [2, 3, 1000])
def test_replaced_values_lie_on_a_line_between_good_ones(spark, chunk_rows):
    values = [99.0, 10.0, 70.0, 5.0, 5.0, 5.0, 5.0, 22.0, 60.0, 1.0]
    votes = [0, 1, 0, 2, 3, 4, 5, 0, 1, 2]
    rows = series(spark, values).join(spark.createDataFrame(list(enumerate(votes)), "pos long, votes int"), "pos")
    got = [r.repaired for r in repair_series(rows, chunk_rows=chunk_rows).orderBy("ts").collect()]
    assert got == pytest.approx([10, 10, 12, 14, 16, 18, 20, 22, 60, 60])
    (none,) = repair_series(series(spark, [-999.9]).withColumn("votes", F.lit(0))).collect()
    assert none.replaced and none.repaired is None


def test_short_runs_across_chunk_borders_are_whole(spark):
    values = [float(v) for v in (1, 1, 2, 3, 3, 3, 3, 4, 5, 5, 6, 7, 7, 8, 9, 9)]
    for min_rows in (1, 2, 3):
        expected = sorted((v, n) for v, n in ((v, len(list(g))) for v, g in groupby(values)) if n >= min_rows)
        for chunk_rows in (2, 3, 5, 100):
            runs = equal_runs(series(spark, values), "temperature", min_rows, chunk_rows=chunk_rows).collect()
            assert sorted((r.temperature, r.n_rows) for r in runs) == expected, (min_rows, chunk_rows)


def test_no_window_reaches_ahead_over_the_readings(spark):
    rows = spark.createDataFrame([("a", 0, 1.0)], "station_id string, pos long, v double")
    text = nearest_rows(rows, F.col("v") > 0, F.struct("v"))._jdf.queryExecution().executedPlan().toString()
    assert "Window" in text and not re.search(r"pos#\w+ ASC NULLS FIRST, specifiedwindowframe\(RowFrame, currentrow\S+ unboundedfollowing", text)
