"""Holes in a series: stretches of time in which readings are missing."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from seriesguard.operators.series import DEFAULT_CHUNK_ROWS, trailing
from seriesguard.operators.stats import exact_quantile
from seriesguard.spec import KEY, POS, TS

HOLE = 1.5  # usual intervals between two readings, for a hole


def reading_intervals(numbered: DataFrame, keys=KEY, ts: str = TS, pos: str = POS,
                      chunk_rows: int = DEFAULT_CHUNK_ROWS) -> DataFrame:
    """``after_ts``, ``before_ts`` and ``gap_us`` for each two consecutive readings."""
    pairs = trailing(
        numbered.select(keys, ts, pos), lambda w: {"after_ts": F.lag(ts).over(w)}, lookback=1, keys=keys, pos=pos,
        chunk_rows=chunk_rows,
    )
    return pairs.where(F.col("after_ts").isNotNull()).select(
        keys, "after_ts", F.col(ts).alias("before_ts"), (F.unix_micros(ts) - F.unix_micros("after_ts")).alias("gap_us")
    )


def history_gaps(intervals: DataFrame, keys=KEY) -> DataFrame:
    """Each hole with the station's usual interval (the exact median) and the number of missing readings.

    ``intervals`` is read three times, so give a stored table for a long history.
    """
    usual = exact_quantile(intervals, "gap_us", 0.5, keys, "interval_us")
    missing = F.floor(F.col("gap_us") / F.col("interval_us") + 0.5) - 1
    return (
        intervals.join(F.broadcast(usual), on=keys)
        .where(F.col("gap_us") > F.lit(HOLE) * F.col("interval_us"))
        .select(keys, "after_ts", "before_ts", "gap_us", "interval_us", missing.cast("bigint").alias("n_missing"))
    )
