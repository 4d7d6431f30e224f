"""Outlier detectors over clean series.

Every score that cannot be defined (warm-up rows, the first step, a flat
window, a one-row series) is NULL, never NaN, and every flag is a non-NULL
boolean: an undefined score is never flagged. Comparisons are strict.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from seriesguard.functions.columns import flag, safe_ratio, utc_hour_of_day
from seriesguard.operators.series import DEFAULT_CHUNK_ROWS, step_and_rolling, trailing
from seriesguard.operators.stats import iqr_fences, jump_threshold, series_moments
from seriesguard.spec import DEFAULTS, KEY, POS, TS, VALUE


def exceeds(score: str | Column, k: float) -> Column:
    s = F.col(score) if isinstance(score, str) else score
    return flag(F.abs(s) > F.lit(k))


def step_change(clean: DataFrame, value: str = VALUE, keys=KEY, pos: str = POS,
                chunk_rows: int = DEFAULT_CHUNK_ROWS) -> DataFrame:
    """Add ``rate``: value minus the previous clean value of the series (NULL
    on the first row); not divided by elapsed time."""
    return trailing(
        clean,
        lambda w: {"rate": F.col(value) - F.lag(value, 1).over(w)},
        lookback=1,
        keys=keys,
        pos=pos,
        chunk_rows=chunk_rows,
    )


def rolling_stats(
    clean: DataFrame,
    value: str = VALUE,
    window: int = DEFAULTS.roll_window,
    min_rows: int = DEFAULTS.roll_min_rows,
    keys=KEY,
    pos: str = POS,
    with_rate: bool = False,
    chunk_rows: int = DEFAULT_CHUNK_ROWS,
) -> DataFrame:
    """Add trailing ``roll_mean`` and ``roll_std`` over ``window`` rows,
    current row included, defined from ``min_rows`` rows on."""
    return step_and_rolling(clean, value, window, min_rows, keys, pos, with_rate=with_rate,
                            chunk_rows=chunk_rows)


def rolling_band(rolled: DataFrame, k: float = DEFAULTS.roll_k) -> DataFrame:
    """Add ``lower`` and ``upper``: roll_mean minus and plus k roll_std."""
    m, s = F.col("roll_mean"), F.col("roll_std")
    return rolled.withColumn("lower", m - F.lit(k) * s).withColumn("upper", m + F.lit(k) * s)


def rolling_z(value: str = VALUE, flat: float = DEFAULTS.flat_std) -> Column:
    return safe_ratio(F.col(value) - F.col("roll_mean"), "roll_std", flat)


def rolling_zscore(
    clean: DataFrame, value: str = VALUE, k: float = DEFAULTS.roll_k, keys=KEY, pos: str = POS,
    window: int = DEFAULTS.roll_window, min_rows: int = DEFAULTS.roll_min_rows,
) -> DataFrame:
    """Add ``roll_z`` and ``rollz_anom`` (|roll_z| > k)."""
    rolled = rolling_stats(clean, value, window, min_rows, keys, pos)
    return rolled.withColumn("roll_z", rolling_z(value)).withColumn("rollz_anom", exceeds("roll_z", k))


def global_zscore(clean: DataFrame, value: str = VALUE, k: float = DEFAULTS.global_k, keys=KEY,
                  flat: float = DEFAULTS.flat_std) -> DataFrame:
    """Add ``global_z`` against the series mean and sample deviation, and
    ``globalz_anom``."""
    m = series_moments(clean, value, keys).select(keys, "mean", "std")
    return (
        clean.join(m, on=keys, how="left")
        .withColumn("global_z", safe_ratio(F.col(value) - F.col("mean"), "std", flat))
        .withColumn("globalz_anom", exceeds("global_z", k))
        .drop("mean", "std")
    )


def iqr_outliers(clean: DataFrame, value: str = VALUE, m: float = DEFAULTS.fence_multiplier, keys=KEY) -> DataFrame:
    """Add ``iqr_anom``: value strictly outside the series' fences."""
    f = iqr_fences(clean, value, keys, m).select(keys, "lower", "upper")
    v = F.col(value)
    return (
        clean.join(f, on=keys, how="left")
        .withColumn("iqr_anom", flag((v < F.col("lower")) | (v > F.col("upper"))))
        .drop("lower", "upper")
    )


def sudden_jumps(stepped: DataFrame, q: float = DEFAULTS.jump_quantile, keys=KEY) -> DataFrame:
    """Add ``threshold`` and ``jump_anom``: |rate| strictly above the series'
    rounded q-quantile of |rate|."""
    t = jump_threshold(stepped, keys, q).select(keys, "threshold")
    return stepped.join(t, on=keys, how="left").withColumn(
        "jump_anom", flag(F.abs("rate") > F.col("threshold"))
    )


def hourly_zscore(
    hourly: DataFrame,
    k: float = DEFAULTS.hourly_k,
    window: int = DEFAULTS.hourly_window,
    min_rows: int = DEFAULTS.hourly_min_rows,
    keys=KEY,
    flat: float = DEFAULTS.flat_std,
) -> DataFrame:
    """Rolling z-score of hourly means against the hour and up to
    ``window - 1`` previous non-empty hours (rows, not clock hours).

    Hourly rows per series are bounded by the time span, not by the reading
    rate, so one window per series is safe here.
    """
    w = Window.partitionBy(keys).orderBy("bucket_start").rowsBetween(-(window - 1), 0)
    enough = F.count("mean").over(w) >= F.lit(min_rows)
    return (
        hourly.withColumn("h_mean", F.when(enough, F.avg("mean").over(w)))
        .withColumn("h_std", F.when(enough, F.stddev_samp("mean").over(w)))
        .withColumn("hourly_z", safe_ratio(F.col("mean") - F.col("h_mean"), "h_std", flat))
        .withColumn("hourly_anom", exceeds("hourly_z", k))
    )


def hour_of_day_zscore(clean: DataFrame, value: str = VALUE, k: float = DEFAULTS.global_k, keys=KEY,
                       ts: str = TS, flat: float = DEFAULTS.flat_std) -> DataFrame:
    """Add ``hour_of_day``, ``hod_z`` and ``hod_anom``: the z-score against all
    readings of the same series at the same UTC hour of day."""
    ks = [keys] if isinstance(keys, str) else list(keys)
    x = clean.withColumn("hour_of_day", utc_hour_of_day(ts))
    m = x.groupBy(*ks, "hour_of_day").agg(F.avg(value).alias("_m"), F.stddev_samp(value).alias("_s"))
    return (
        x.join(m, on=[*ks, "hour_of_day"], how="left")
        .withColumn("hod_z", safe_ratio(F.col(value) - F.col("_m"), "_s", flat))
        .withColumn("hod_anom", exceeds("hod_z", k))
        .drop("_m", "_s")
    )
