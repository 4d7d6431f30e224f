from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from conftest import series
from seriesguard.operators import detectors, stats
from seriesguard.operators.series import step_and_rolling
from seriesguard.plans import detection
from seriesguard.plans.scoring import score_series


def col(df, name, order="ts"):
    return [r[name] for r in df.orderBy(order).collect()]


def test_rolling_warm_up(spark):
    z = col(detectors.rolling_zscore(series(spark, range(1, 11))), "roll_z")
    assert z[:8] == [None] * 8
    assert z[8:] == pytest.approx([1.460593, 1.486301], abs=1e-6)


def test_rolling_cannot_flag_too_early_and_first_possible_flag(spark):
    early = detectors.rolling_zscore(series(spark, [10] * 9 + [20]))
    assert col(early, "roll_z")[-1] == pytest.approx(2.846050, abs=1e-6)
    assert not any(col(early, "rollz_anom"))
    first = detectors.rolling_zscore(series(spark, [10] * 10 + [20]))
    assert col(first, "roll_z")[-1] == pytest.approx(3.015113, abs=1e-6)
    assert col(first, "rollz_anom")[-1] is True


def test_ceiling_global_and_rolling(spark):
    s = series(spark, [10] * 17 + [20])
    rz = col(detectors.rolling_zscore(s), "roll_z")
    gz = col(detectors.global_zscore(s), "global_z")
    assert rz[-1] == pytest.approx(4.006938, abs=1e-6) and gz[-1] == pytest.approx(4.006938, abs=1e-6)
    assert all(v is None for v in rz[:-1])
    jumps = detectors.sudden_jumps(detectors.step_change(s))
    assert col(jumps, "threshold")[0] == pytest.approx(8.4)
    assert sum(col(jumps, "jump_anom")) == 1


def test_flat_series_flags_nothing(spark):
    scored = score_series(series(spark, [10] * 30))
    row = scored.agg(*[F.count_if(F.col(c)).alias(c) for c in ("globalz_anom", "rollz_anom", "iqr_anom", "jump_anom")]).first()
    assert tuple(row) == (0, 0, 0, 0)
    assert scored.where(F.col("roll_z").isNotNull() | F.col("global_z").isNotNull()).count() == 0


def test_iqr_fences_interpolate(spark):
    s = series(spark, [1, 2, 3, 10])
    f = stats.iqr_fences(s).first()
    assert (f.q1, f.q3, f.lower, f.upper) == pytest.approx((1.75, 4.75, -2.75, 9.25))
    assert col(detectors.iqr_outliers(s), "iqr_anom") == [False, False, False, True]


def test_threshold_rounds_halves_to_even(spark):
    df = spark.createDataFrame([(1.015,), (0.125,), (8.345,)], "q double")
    from seriesguard.functions.columns import rint2

    assert [r[0] for r in df.select(rint2("q")).collect()] == pytest.approx([1.01, 0.12, 8.35])


def test_resample_drops_empty_hours(spark):
    t0 = dt.datetime(2024, 3, 1, 10, tzinfo=dt.timezone.utc)
    df = spark.createDataFrame(
        [("S1", t0, 1.0), ("S1", t0 + dt.timedelta(minutes=50), 3.0), ("S1", t0 + dt.timedelta(hours=3), 5.0)],
        "station_id string, ts timestamp, temperature double",
    )
    got = [(r.bucket_start.hour, r.mean, r.n_rows) for r in stats.resample_mean(df).orderBy("bucket_start").collect()]
    assert got == [(10, 2.0, 2), (13, 5.0, 1)]


def test_hourly_zscore_ceiling(spark):
    t0 = dt.datetime(2024, 3, 1, 0, tzinfo=dt.timezone.utc)
    means = [10.0] * 5 + [1000.0]
    h = spark.createDataFrame(
        [("S1", t0 + dt.timedelta(hours=i), m, 1) for i, m in enumerate(means)],
        "station_id string, bucket_start timestamp, mean double, n_rows bigint",
    )
    z3 = detectors.hourly_zscore(h, k=3.0).orderBy("bucket_start").collect()
    assert z3[-1].hourly_z == pytest.approx(2.041241, abs=1e-6) and not z3[-1].hourly_anom
    assert detectors.hourly_zscore(h, k=1.8).orderBy("bucket_start").collect()[-1].hourly_anom


def test_histogram_bins(spark):
    s = series(spark, [0, 1, 2, 10])
    h = detection.value_histogram(s, stats.iqr_fences(s), bins=5).orderBy("bin").collect()
    assert [r.n for r in h] == [2, 1, 0, 0, 1]
    flat = detection.value_histogram(series(spark, [3, 3]), stats.iqr_fences(series(spark, [3, 3])), bins=30)
    assert flat.count() == 30 and flat.agg(F.sum("n")).first()[0] == 2


@pytest.mark.parametrize("chunk_rows", [20, 64, 1000])
def test_chunked_windows_equal_whole_series(spark, small_tables, chunk_rows):
    from seriesguard.operators.cleaning import clean_readings
    from pyspark.sql import Window

    clean = clean_readings(spark.read.parquet(f"{small_tables}/readings.parquet"))
    chunked = step_and_rolling(clean, "temperature", 18, 9, chunk_rows=chunk_rows)
    w = Window.partitionBy("station_id").orderBy("ts")
    f = w.rowsBetween(-17, 0)
    enough = F.count("temperature").over(f) >= 9
    whole = clean.select(
        "station_id",
        "ts",
        (F.col("temperature") - F.lag("temperature").over(w)).alias("rate"),
        F.when(enough, F.avg("temperature").over(f)).alias("roll_mean"),
        F.when(enough, F.stddev_samp("temperature").over(f)).alias("roll_std"),
        (F.row_number().over(w) - 1).alias("pos"),
    )
    a = chunked.select("station_id", "ts", "pos", "rate", "roll_mean", "roll_std")
    joined = a.join(whole, ["station_id", "ts"])
    assert joined.count() == clean.count() == a.count()
    diff = joined.where(
        (a["pos"] != whole["pos"])
        | ~a["rate"].eqNullSafe(whole["rate"])
        | (F.abs(F.coalesce(a["roll_mean"] - whole["roll_mean"], F.lit(0.0))) > 1e-9)
        | (F.abs(F.coalesce(a["roll_std"] - whole["roll_std"], F.lit(0.0))) > 1e-9)
        | (a["roll_mean"].isNull() != whole["roll_mean"].isNull())
    )
    assert diff.count() == 0
