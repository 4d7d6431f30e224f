"""Cleaning: raw landed readings to one clean series per station.

The steps run in a fixed order, because the order decides which delivery of
an instant survives: parse the instant, drop incomplete rows, keep the first
complete delivery per (station, instant), number the rows in time order.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from seriesguard.functions.columns import flag, is_missing, nan_to_null, parse_instant
from seriesguard.operators.series import BUCKET, cluster_by_bucket, number_series, with_bucket
from seriesguard.spec import KEY, MEASUREMENTS, POS, RANGE_BOUNDS, TS, VALUE

ARRIVAL = ("batch_id", "line_no")
CLEAN_COLUMNS = (KEY, TS, POS, *MEASUREMENTS)


def parse_timestamps(df: DataFrame, text: str = "timestamp", ts: str = TS) -> DataFrame:
    """Add ``ts``, the UTC instant of the timestamp text (NULL if unparseable)."""
    return df.withColumn(ts, parse_instant(text))


def drop_incomplete(df: DataFrame, ts: str = TS, value: str = VALUE) -> DataFrame:
    """Keep rows with an instant and a value that is neither NULL nor NaN."""
    return df.where(F.col(ts).isNotNull() & ~is_missing(value))


def dedupe_first(
    df: DataFrame,
    keys: Sequence[str] | str = KEY,
    ts: str = TS,
    arrival: Sequence[str] = ARRIVAL,
    by_day: bool = True,
) -> DataFrame:
    """One row per (keys, ts): the one that arrived first by ``arrival``.

    Rows are clustered by (keys, UTC day) so that the numbering that follows
    reuses this shuffle; the day bucket column is kept for it. Without ``by_day``,
    rows that a join has brought together by (keys, ts) stay where they are.
    """
    ks = [keys] if isinstance(keys, str) else list(keys)
    clustered = cluster_by_bucket(df, ks, ts) if by_day else with_bucket(df, ts)
    first = Window.partitionBy(*ks, BUCKET, ts).orderBy(*arrival)
    return (
        clustered.withColumn("_arrival_rank", F.row_number().over(first))
        .where(F.col("_arrival_rank") == 1)
        .drop("_arrival_rank")
    )


def clean(
    df: DataFrame,
    keys: Sequence[str] | str = KEY,
    ts: str = TS,
    value: str = VALUE,
    arrival: Sequence[str] = ARRIVAL,
    text: str = "timestamp",
) -> DataFrame:
    """Parse, drop incomplete rows, de-duplicate and number; keeps all columns."""
    parsed = parse_timestamps(df, text, ts)
    first = dedupe_first(drop_incomplete(parsed, ts, value), keys, ts, arrival)
    return number_series(first, keys, ts)


def clean_readings(readings: DataFrame, keep=None, columns: Sequence[str] = MEASUREMENTS,
                   with_valid: bool = False) -> DataFrame:
    """Each station's clean series: station_id, ts, pos and the measurements in ``columns``.

    ``with_valid`` adds the range check's result, which needs measurements that the
    series itself then needn't carry. ``keep``, when given, stores the rows once
    before they are numbered (for example ``plans.detection.materialize``).
    """
    first = dedupe_first(drop_incomplete(parse_timestamps(readings)))
    if with_valid:
        first = validate_ranges(first)
    named = [*columns, *(["valid"] if with_valid else [])]
    return number_series(first.select(KEY, TS, BUCKET, *named), keep=keep).select(KEY, TS, POS, *named)


def valid_column(value_bounds: dict | None = None):
    """True exactly when every checked measurement lies within its inclusive
    bounds; a NULL or NaN measurement makes the row invalid."""
    bounds = value_bounds or RANGE_BOUNDS
    cond = None
    for name, (lo, hi) in bounds.items():
        x = nan_to_null(name)
        c = x.between(lo, hi) if hi is not None else x >= F.lit(lo)
        cond = c if cond is None else cond & c
    return flag(cond)


def validate_ranges(clean_df: DataFrame) -> DataFrame:
    """Add ``valid``; removes no row."""
    return clean_df.withColumn("valid", valid_column())


def count_out_of_range(valid_df: DataFrame, keys=KEY) -> DataFrame:
    """Clean rows and invalid rows per series."""
    return valid_df.groupBy(keys).agg(
        F.count(F.lit(1)).alias("n_rows"), F.count_if(~F.col("valid")).alias("n_invalid")
    )


def coverage(clean_df: DataFrame, keys=KEY, ts: str = TS) -> DataFrame:
    """Row count, first and last instant and span in microseconds per series."""
    return (
        clean_df.groupBy(keys)
        .agg(
            F.count(F.lit(1)).alias("n_rows"),
            F.min(ts).alias("first_ts"),
            F.max(ts).alias("last_ts"),
        )
        .withColumn("span_us", F.unix_micros("last_ts") - F.unix_micros("first_ts"))
    )


def cleaning_audit(readings: DataFrame, keys=KEY, value: str = VALUE) -> DataFrame:
    """How many raw rows each cleaning rule removed per station, and how many
    instants were delivered with disagreeing values.

    n_raw = n_no_instant + n_no_value + n_duplicate + n_clean.
    """
    parsed = parse_timestamps(readings)
    raw = parsed.groupBy(keys).agg(
        F.count(F.lit(1)).alias("n_raw"),
        F.count_if(F.col(TS).isNull()).alias("n_no_instant"),
        F.count_if(F.col(TS).isNotNull() & is_missing(value)).alias("n_no_value"),
    )
    per_instant = (
        drop_incomplete(parsed)
        .groupBy(keys, TS)
        .agg(
            F.count(F.lit(1)).alias("_deliveries"),
            (F.min(value) < F.max(value)).alias("_conflict"),
        )
    )
    kept = per_instant.groupBy(keys).agg(
        F.sum(F.col("_deliveries") - 1).alias("n_duplicate"),
        F.count(F.lit(1)).alias("n_clean"),
        F.count_if("_conflict").alias("n_conflicting"),
    )
    return raw.join(kept, on=keys, how="left").select(
        keys,
        "n_raw",
        "n_no_instant",
        "n_no_value",
        F.coalesce("n_duplicate", F.lit(0)).cast("bigint").alias("n_duplicate"),
        F.coalesce("n_clean", F.lit(0)).cast("bigint").alias("n_clean"),
        F.coalesce("n_conflicting", F.lit(0)).cast("bigint").alias("n_conflicting"),
    )
