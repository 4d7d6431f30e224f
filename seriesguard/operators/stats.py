"""Per-series statistics. Each is one grouped aggregate with map-side partial
aggregation; results are one row per series and are joined back, never
collected.

Exact quantiles use Spark's ``percentile``, which interpolates linearly at
position p*(n-1) and keeps a count per distinct value, so its buffer grows
with the distinct values of a series (bounded for two-decimal sensor values).
The ``approx_*`` forms use ``percentile_approx`` for unbounded value sets.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from seriesguard.functions.columns import day_bucket, hour_start, nan_to_null, rint2
from seriesguard.spec import DEFAULTS, KEY, RANGE_BOUNDS, TS, VALUE

APPROX_ACCURACY = 10_000


def series_moments(df: DataFrame, value: str = VALUE, keys=KEY) -> DataFrame:
    """Count, mean and sample standard deviation per series."""
    return df.groupBy(keys).agg(
        F.count(value).alias("n_rows"),
        F.avg(value).alias("mean"),
        F.stddev_samp(value).alias("std"),
    )


def _fences(q1, q3, m: float):
    iqr = q3 - q1
    return iqr, q1 - F.lit(m) * iqr, q3 + F.lit(m) * iqr


def iqr_fences(df: DataFrame, value: str = VALUE, keys=KEY, m: float = DEFAULTS.fence_multiplier) -> DataFrame:
    """Exact quartiles (linear interpolation), IQR and outlier fences per series."""
    q = df.groupBy(keys).agg(F.percentile(value, [0.25, 0.75]).alias("_q"))
    q1, q3 = F.col("_q")[0], F.col("_q")[1]
    iqr, lo, hi = _fences(q1, q3, m)
    return q.select(keys, q1.alias("q1"), q3.alias("q3"), iqr.alias("iqr"), lo.alias("lower"), hi.alias("upper"))


# The sketch returns a value of rank p*n or above, within n/accuracy; asked for
# a little less than p, it stays within a hundredth of n for short series too.
RANK_SLACK = 0.009


def _sketched_quantiles(df: DataFrame, value, keys, ps: list[float], accuracy: int) -> DataFrame:
    """Per series: count and, for each p, a value of the series whose rank is
    near p*n, from a mergeable sketch of bounded size."""
    v = F.col(value) if isinstance(value, str) else value
    asked = [p - RANK_SLACK for p in ps]
    found = df.select(keys, v.alias("_v")).where(F.col("_v").isNotNull()).groupBy(keys).agg(
        F.count(F.lit(1)).alias("n"), F.percentile_approx("_v", asked, accuracy).alias("_sketch")
    )
    return found.select(keys, "n", *[F.col("_sketch")[i].alias(f"_q{i}") for i in range(len(ps))])


SMALL_SERIES = 2_000  # values; ordered as a whole
BRACKET = 0.002  # of the values, on either side of a wanted quantile


def exact_quantile(df: DataFrame, value: str, q: float, keys=KEY, name: str = "quantile") -> DataFrame:
    """The exact q-quantile per series (linear interpolation at position q*(n-1)) for
    any number of distinct values.

    A mergeable sketch first tells between which two values the quantile lies. Values below
    are only counted, and only those between are ordered: about one in 250 of a long series.
    """
    v = df.select(keys, F.col(value).cast("double").alias("_v")).where(F.col("_v").isNotNull())
    asked = [max(q - BRACKET, 0.0), min(q + BRACKET, 1.0)]
    sketch = v.groupBy(keys).agg(
        F.count(F.lit(1)).alias("_n"), F.percentile_approx("_v", asked, APPROX_ACCURACY).alias("_b"),
        F.min("_v").alias("_min"), F.max("_v").alias("_max"),
    )
    short = F.col("_n") <= SMALL_SERIES
    at = F.lit(q) * (F.col("_n") - 1)
    sketch = sketch.select(
        keys, at.alias("_at"), F.when(short, F.col("_min")).otherwise(F.col("_b")[0]).alias("_lo"),
        F.when(short, F.col("_max")).otherwise(F.col("_b")[1]).alias("_hi"),
    )
    near = v.join(sketch, on=keys).where(F.col("_v") <= F.col("_hi"))
    counts = near.groupBy(keys, "_at", F.when(F.col("_v") >= F.col("_lo"), F.col("_v")).alias("_v")).agg(
        F.count(F.lit(1)).alias("_same")
    )
    upto = F.sum("_same").over(Window.partitionBy(keys).orderBy(F.asc_nulls_first("_v")))
    placed = counts.withColumn("_upto", upto).withColumn("_before", F.col("_upto") - F.col("_same"))
    low, high = F.floor("_at"), F.ceil("_at")

    def value_at(rank):
        return F.max(F.when((F.col("_before") <= rank) & (rank < F.col("_upto")), F.col("_v")))

    ends = placed.groupBy(keys, "_at").agg(value_at(low).alias("_low"), value_at(high).alias("_high"))
    between = (F.col("_at") - low) * (F.col("_high") - F.col("_low"))
    return ends.select(keys, (F.col("_low") + between).alias(name))


def approx_iqr_fences(
    df: DataFrame,
    value: str = VALUE,
    keys=KEY,
    m: float = DEFAULTS.fence_multiplier,
    accuracy: int = APPROX_ACCURACY,
) -> DataFrame:
    """Quartiles that are values of the series whose ranks lie near 0.25n and
    0.75n, with IQR and
    fences; memory is bounded per series."""
    q = _sketched_quantiles(df, value, keys, [0.25, 0.75], accuracy)
    q1, q3 = F.col("_q0"), F.col("_q1")
    iqr, lo, hi = _fences(q1, q3, m)
    return q.select(
        keys, F.col("n").alias("n_rows"), q1.alias("q1"), q3.alias("q3"), iqr.alias("iqr"),
        lo.alias("lower"), hi.alias("upper"),
    )


def jump_threshold(stepped: DataFrame, keys=KEY, q: float = DEFAULTS.jump_quantile) -> DataFrame:
    """The q-quantile of the absolute step, rounded to two decimals (halves to
    even); NULL when a series has no step."""
    a = F.abs("rate")
    return stepped.groupBy(keys).agg(
        F.count(a).alias("n_steps"), rint2(F.percentile(a, q)).alias("threshold")
    )


def approx_jump_threshold(
    stepped: DataFrame, keys=KEY, q: float = DEFAULTS.jump_quantile, accuracy: int = APPROX_ACCURACY
) -> DataFrame:
    """Jump threshold from an absolute step whose rank lies within n/accuracy
    of q*n (exact nearest rank for short series), rounded to two decimals."""
    ranked = _sketched_quantiles(stepped, F.abs("rate"), keys, [q], accuracy)
    counted = stepped.groupBy(keys).agg(F.count("rate").alias("n_steps"))
    return counted.join(ranked, on=keys, how="left").select(keys, "n_steps", rint2(F.col("_q0")).alias("threshold"))


def series_statistics(
    stepped: DataFrame,
    value: str = VALUE,
    keys=KEY,
    m: float = DEFAULTS.fence_multiplier,
    q: float = DEFAULTS.jump_quantile,
) -> DataFrame:
    """Moments, fences and jump threshold of every series in one aggregate,
    so the scored table is read once for all of them."""
    a = F.abs("rate")
    s = stepped.groupBy(keys).agg(
        F.count(value).alias("n_rows"),
        F.avg(value).alias("mean"),
        F.stddev_samp(value).alias("std"),
        F.percentile(value, [0.25, 0.75]).alias("_q"),
        F.count(a).alias("n_steps"),
        rint2(F.percentile(a, q)).alias("threshold"),
    )
    q1, q3 = F.col("_q")[0], F.col("_q")[1]
    iqr, lo, hi = _fences(q1, q3, m)
    return s.select(
        keys,
        "n_rows",
        "mean",
        "std",
        q1.alias("q1"),
        q3.alias("q3"),
        iqr.alias("iqr"),
        lo.alias("lower"),
        hi.alias("upper"),
        "n_steps",
        "threshold",
    )


def resample_mean(df: DataFrame, value: str = VALUE, keys=KEY, ts: str = TS) -> DataFrame:
    """Mean and count per UTC clock hour that holds a reading; no gap filling."""
    return df.groupBy(keys, hour_start(ts).alias("bucket_start")).agg(
        F.avg(value).alias("mean"), F.count(value).alias("n_rows")
    )


def noise_profile(stepped: DataFrame, hourly: DataFrame, keys=KEY, value: str = VALUE) -> DataFrame:
    """Sample deviation and median absolute step of the raw and hourly series.

    ``stepped`` carries the raw step ``rate``; the hourly step is taken over
    consecutive non-empty hours, whose number per series is bounded by its
    time span, so a whole-series window is safe there.
    """
    raw = stepped.groupBy(keys).agg(
        F.lit("raw").alias("grain"),
        F.count(value).alias("n_values"),
        F.stddev_samp(value).alias("std"),
        F.median(F.abs("rate")).alias("median_step"),
    )
    w = Window.partitionBy(keys).orderBy("bucket_start")
    h = hourly.withColumn("_step", F.abs(F.col("mean") - F.lag("mean", 1).over(w)))
    hourly_p = h.groupBy(keys).agg(
        F.lit("hourly").alias("grain"),
        F.count("mean").alias("n_values"),
        F.stddev_samp("mean").alias("std"),
        F.median("_step").alias("median_step"),
    )
    return raw.unionByName(hourly_p)


def daily_weather(clean: DataFrame, stations: DataFrame, ts: str = TS) -> DataFrame:
    """Each registered station's weather by calendar day in its own time zone (UTC if it names none).

    Each measurement counts where it is plausible, whatever the reading's others are.
    """
    known = list(clean.sparkSession.sparkContext._jvm.java.time.ZoneId.getAvailableZoneIds())
    zones = stations.select(KEY, F.when(F.col("local_tz").isin(known), F.col("local_tz")).alias("_zone"))
    # The instant moved by the zone's offset has the local date as its UTC date, whatever the session's zone.
    moved = F.from_utc_timestamp(F.col(ts), F.coalesce("_zone", F.lit("UTC")))
    day = F.date_from_unix_date(day_bucket(moved).cast("int"))

    def usable(name: str):
        low, high = RANGE_BOUNDS.get(name, (None, None))
        v = nan_to_null(name)
        inside = F.lit(True)
        if low is not None:
            inside = inside & (v >= low)
        if high is not None:
            inside = inside & (v <= high)
        return F.when(inside, v)

    return clean.join(zones, on=KEY).groupBy(KEY, day.alias("day")).agg(
        F.count(F.lit(1)).alias("n_readings"),
        F.min(usable("temperature")).alias("temperature_min"), F.max(usable("temperature")).alias("temperature_max"),
        F.avg(usable("temperature")).alias("temperature_mean"), F.avg(usable("humidity")).alias("humidity_mean"),
        F.avg(usable("pressure")).alias("pressure_mean"), F.max(usable("wind_speed")).alias("wind_speed_max"),
        F.sum(usable("rain_mm")).alias("rain_mm"),
    )
