"""Series layout: positions and trailing row windows that never place a whole
series in one task.

A plain ``Window.partitionBy(key).orderBy(ts)`` sorts each series in a single
task, so one station holding a third of all rows would hold a third of the
job. Instead:

* ``number_series`` ranks rows inside (series, UTC day) buckets, sums the
  bucket sizes per series into offsets over the small bucket table, and adds
  them back: ``pos = offset(day) + rank within day``.
* ``trailing`` cuts each series into fixed chunks of ``chunk_rows`` positions,
  copies the last ``lookback`` rows of every chunk into the next one, applies
  the row window per (series, chunk) and drops the copies. The result equals
  the window over the whole series because the frame never reaches further
  back than ``lookback`` rows.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from seriesguard.functions.columns import day_bucket
from seriesguard.spec import KEY, POS, TS

BUCKET = "_bucket"
CHUNK = "_chunk"
DEFAULT_CHUNK_ROWS = 1 << 20


def _keys(keys) -> list[str]:
    return [keys] if isinstance(keys, str) else list(keys)


def with_bucket(df: DataFrame, ts: str = TS) -> DataFrame:
    """Add the UTC day bucket of ``ts`` used to co-locate a series' rows."""
    if BUCKET in df.columns:
        return df
    return df.withColumn(BUCKET, day_bucket(ts))


def cluster_by_bucket(df: DataFrame, keys=KEY, ts: str = TS) -> DataFrame:
    """Hash-partition rows by (keys, day), the layout shared by de-duplication
    and numbering so that both run after a single shuffle."""
    df = with_bucket(df, ts)
    return df.repartition(*_keys(keys), BUCKET)


def number_series(df: DataFrame, keys=KEY, ts: str = TS, pos: str = POS, keep=None) -> DataFrame:
    """Add ``pos``: the 0-based rank of ``ts`` within its series.

    ``df`` must hold one row per (keys, ts). Each task sorts at most one day
    of one series; the per-day counts form a small table whose running sum
    per series gives each day's first position. With ``keep`` (a function that
    stores a table and returns it) the rows are stored with their rank in the
    day, so neither the counts nor later reads sort them again.
    """
    ks = _keys(keys)
    df = with_bucket(df, ts)
    in_day = Window.partitionBy(*ks, BUCKET).orderBy(ts)
    ranked = df.withColumn("_rank", F.row_number().over(in_day) - 1)
    if keep is not None:
        df = ranked = keep(ranked)
    days = df.groupBy(*ks, BUCKET).agg(F.count(F.lit(1)).alias("_n_day"))
    before = Window.partitionBy(*ks).orderBy(BUCKET).rowsBetween(Window.unboundedPreceding, -1)
    offsets = days.select(
        *ks, BUCKET, F.coalesce(F.sum("_n_day").over(before), F.lit(0)).alias("_offset")
    )
    return (
        ranked.join(offsets, on=[*ks, BUCKET], how="inner")
        .withColumn(pos, (F.col("_offset") + F.col("_rank")).cast("bigint"))
        .drop("_rank", "_offset", BUCKET)
    )


def trailing(
    df: DataFrame,
    columns: Callable[[Window], dict[str, Column]],
    lookback: int,
    keys=KEY,
    pos: str = POS,
    chunk_rows: int = DEFAULT_CHUNK_ROWS,
) -> DataFrame:
    """Add window columns whose frames reach at most ``lookback`` rows back.

    ``columns(w)`` receives the series window ordered by ``pos`` and returns
    the new columns; frames must stay within ``rowsBetween(-lookback, 0)``
    (``lag`` up to ``lookback`` included).
    """
    if lookback >= chunk_rows:
        raise ValueError("lookback must be smaller than chunk_rows")
    ks = _keys(keys)
    p = F.col(pos)
    own = F.floor(p / F.lit(chunk_rows))
    halo = F.pmod(p, F.lit(chunk_rows)) >= F.lit(chunk_rows - lookback)
    spread = df.withColumn(
        CHUNK, F.explode(F.when(halo, F.array(own, own + 1)).otherwise(F.array(own)))
    )
    w = Window.partitionBy(*ks, CHUNK).orderBy(pos)
    out = spread.select("*", *[c.alias(n) for n, c in columns(w).items()])
    return out.where(F.col(CHUNK) == own).drop(CHUNK)


def rolling_frame(w: Window, n: int) -> Window:
    """The trailing frame of ``n`` rows, current row included."""
    return w.rowsBetween(-(n - 1), 0)


def rolling_columns(value: str, window: int, min_rows: int, prefix: str = "roll",
                    with_rate: bool = True) -> Callable[[Window], dict[str, Column]]:
    """Step from the previous row and trailing mean / sample deviation, for ``trailing``.
    Rolling values are NULL until ``min_rows`` rows are in the frame."""

    def cols(w: Window) -> dict[str, Column]:
        frame = rolling_frame(w, window)
        enough = F.count(value).over(frame) >= F.lit(min_rows)
        out = {}
        if with_rate:
            out["rate"] = F.col(value) - F.lag(value, 1).over(w)
        out[f"{prefix}_mean"] = F.when(enough, F.avg(value).over(frame))
        out[f"{prefix}_std"] = F.when(enough, F.stddev_samp(value).over(frame))
        return out

    return cols


def step_and_rolling(
    df: DataFrame,
    value: str,
    window: int,
    min_rows: int,
    keys=KEY,
    pos: str = POS,
    prefix: str = "roll",
    with_rate: bool = True,
    chunk_rows: int = DEFAULT_CHUNK_ROWS,
) -> DataFrame:
    """Add the ``rolling_columns`` in one window pass."""
    cols = rolling_columns(value, window, min_rows, prefix, with_rate)
    return trailing(df, cols, lookback=window - 1, keys=keys, pos=pos, chunk_rows=chunk_rows)



def equal_runs(df: DataFrame, value: str, min_rows: int, keys=KEY, ts: str = TS, pos: str = POS,
               chunk_rows: int = DEFAULT_CHUNK_ROWS) -> DataFrame:
    """Longest stretches of consecutive rows with the same ``value``, of ``min_rows`` rows or more:
    first and last instant, ``n_rows`` and the value.

    Runs are found within chunks of ``chunk_rows`` positions. Only those that touch a
    chunk's border can go on in the next one; they form a small table, at most two rows
    for each chunk, in which neighbours with the same value are joined.
    """
    ks = _keys(keys)
    chunk = F.floor(F.col(pos) / F.lit(chunk_rows))

    def islands(rows: DataFrame, within: list, starts) -> DataFrame:
        """``rows`` with ``_run``, which counts up at each row that ``starts`` a run."""
        w = Window.partitionBy(*within).orderBy("_from")
        begins = rows.withColumn("_new", F.coalesce(starts(w), F.lit(True)).cast("int"))
        return begins.withColumn("_run", F.sum("_new").over(w.rowsBetween(Window.unboundedPreceding, 0)))

    def joined(rows: DataFrame, within: list) -> DataFrame:
        return rows.groupBy(*within, "_run").agg(
            F.min("_from").alias("_from"), F.max("_to").alias("_to"), F.min("_first").alias("_first"),
            F.max("_last").alias("_last"), F.sum("_n").alias("_n"), F.min(value).alias(value),
        )

    rows = df.select(
        *ks, chunk.alias(CHUNK), F.col(pos).alias("_from"), F.col(pos).alias("_to"), F.col(ts).alias("_first"),
        F.col(ts).alias("_last"), F.lit(1).cast("long").alias("_n"), value,
    )
    at_border = (F.col("_from") % chunk_rows == 0) | ((F.col("_to") + 1) % chunk_rows == 0)
    stretches = islands(rows, [*ks, CHUNK], lambda w: F.col(value) != F.lag(value).over(w))
    if min_rows > 1:
        # Most readings differ from both neighbours. They go before runs are put together, which would hold each as a run.
        next_new = F.lead("_new", 1, 1).over(Window.partitionBy(*ks, CHUNK).orderBy("_from"))
        stretches = stretches.withColumn("_alone", F.col("_new") + next_new == 2).where(~F.col("_alone") | at_border)
    in_chunk = joined(stretches, [*ks, CHUNK])
    # Runs inside a chunk are complete: short ones are dropped, and long ones stay in their chunk.
    found = in_chunk.where(at_border | (F.col("_n") >= min_rows)).drop("_run").withColumn(
        CHUNK, F.when(~at_border, F.col(CHUNK))
    )
    across = islands(
        found, [*ks, CHUNK],
        lambda w: (F.col(value) != F.lag(value).over(w)) | (F.col("_from") != F.lag("_to").over(w) + 1),
    )
    return joined(across, [*ks, CHUNK]).where(F.col("_n") >= min_rows).select(
        *ks, F.col("_first").alias("first_ts"), F.col("_last").alias("last_ts"), F.col("_n").alias("n_rows"), value
    )


def nearest_rows(df: DataFrame, good: Column, row: Column, keys=KEY, pos: str = POS,
                 chunk_rows: int = DEFAULT_CHUNK_ROWS) -> DataFrame:
    """Add ``earlier`` and ``later``: ``row`` of the nearest good rows before and after each row
    (its own where it is good), NULL if there is none, however far they are.

    Within a chunk of positions a window finds them. What a chunk lacks comes from a table
    of the first and last good row of each chunk.
    """
    ks = _keys(keys)
    chunked = df.withColumn(CHUNK, F.floor(F.col(pos) / F.lit(chunk_rows))).withColumn("_row", F.when(good, row))
    ends = chunked.where(F.col("_row").isNotNull()).groupBy(*ks, CHUNK).agg(
        F.min_by("_row", pos).alias("_first"), F.max_by("_row", pos).alias("_last")
    )
    chunks = chunked.select(*ks, CHUNK).distinct().join(ends, on=[*ks, CHUNK], how="left")
    of_series = Window.partitionBy(*ks).orderBy(CHUNK)
    around = chunks.select(
        *ks, CHUNK,
        F.last("_last", True).over(of_series.rowsBetween(Window.unboundedPreceding, -1)).alias("_before"),
        F.first("_first", True).over(of_series.rowsBetween(1, Window.unboundedFollowing)).alias("_after"),
    )
    # Both look back, one of them from the end: a frame that reaches ahead is read anew for every row.
    w = Window.partitionBy(*ks, CHUNK)
    earlier = F.last("_row", True).over(w.orderBy(pos).rowsBetween(Window.unboundedPreceding, 0))
    later = F.last("_row", True).over(w.orderBy(F.desc(pos)).rowsBetween(Window.unboundedPreceding, 0))
    found = chunked.withColumn("earlier", earlier).withColumn("later", later).join(around, on=[*ks, CHUNK])
    return (
        found.withColumn("earlier", F.coalesce("earlier", "_before")).withColumn("later", F.coalesce("later", "_after"))
        .drop(CHUNK, "_row", "_before", "_after")
    )
