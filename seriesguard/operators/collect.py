"""Collector steps: clean the endpoint pulls and merge them into the stored
history, where a stored row always beats a newly pulled one.

Merging is an anti-join on (station, instant) followed by an append, so a
rerun with the same pulls adds nothing and nothing stored is rewritten.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from seriesguard.functions.columns import nan_to_null
from seriesguard.operators.cleaning import dedupe_first, drop_incomplete, parse_timestamps
from seriesguard.operators.series import BUCKET, number_series
from seriesguard.sources.endpoint import flatten_records
from seriesguard.spec import KEY, MEASUREMENTS, POS, TS

PULL_ARRIVAL = ("fetch_id", "pos")
HISTORY_COLUMNS = (KEY, TS, *MEASUREMENTS)


def complete_pull_rows(responses: DataFrame, limit: int | None = None) -> DataFrame:
    """Records of the 'ok' pulls with an instant and a value: station_id,
    fetch_id, pos, ts and the measurements, repeats included. With ``limit``,
    only so many latest records of each pull count."""
    rows = parse_timestamps(flatten_records(responses))
    if limit is not None:
        latest = Window.partitionBy("fetch_id", KEY).orderBy(F.col(TS).desc_nulls_last(), "pos")
        rows = rows.withColumn("_nth", F.row_number().over(latest)).where(F.col("_nth") <= limit).drop("_nth")
    return drop_incomplete(rows)


def clean_pulls(responses: DataFrame, limit: int | None = None) -> DataFrame:
    """New rows: one per (station, instant) over all pulls, the least
    (fetch_id, position) winning."""
    return dedupe_first(complete_pull_rows(responses, limit), KEY, TS, PULL_ARRIVAL).drop(BUCKET)


def appended_rows(stored: DataFrame, new: DataFrame) -> DataFrame:
    """New rows whose (station, instant) the stored history lacks."""
    return new.join(stored.select(KEY, TS), on=[KEY, TS], how="left_anti")


def merge_history(stored: DataFrame, new: DataFrame) -> DataFrame:
    """Stored rows plus the new instants they lack; one row per instant."""
    return stored.select(*HISTORY_COLUMNS).unionByName(
        appended_rows(stored, new).select(*HISTORY_COLUMNS)
    )


def merged_instants(stored: DataFrame, new: DataFrame) -> DataFrame:
    """The (station, instant) pairs of the merged history."""
    return stored.select(KEY, TS).union(new.select(KEY, TS)).distinct()


def latest_usable_pull(responses: DataFrame, limit: int | None = None) -> DataFrame:
    """Per station, the cleaned records of its usable pull with the highest
    fetch_id (a pull is usable when one record survives cleaning). Arrival
    order within the pull is the array position."""
    rows = complete_pull_rows(responses, limit)
    latest = rows.groupBy(KEY).agg(F.max("fetch_id").alias("fetch_id"))
    chosen = rows.join(latest, on=[KEY, "fetch_id"], how="left_semi")
    first = Window.partitionBy(KEY, "fetch_id", TS).orderBy("pos")
    return (
        chosen.withColumn("_r", F.row_number().over(first))
        .where(F.col("_r") == 1)
        .select(KEY, "fetch_id", TS, *MEASUREMENTS)
    )


def load_series(stored_clean: DataFrame, responses: DataFrame) -> DataFrame:
    """Each station's series from the stored history when it has rows, else
    from its latest usable pull, numbered in time order."""
    pulled = latest_usable_pull(responses).join(
        stored_clean.select(KEY).distinct(), on=KEY, how="left_anti"
    )
    from_pull = number_series(pulled.drop("fetch_id"), KEY, TS).select(KEY, TS, POS, *MEASUREMENTS)
    return stored_clean.select(KEY, TS, POS, *MEASUREMENTS).unionByName(from_pull)


def collect_summary(stored: DataFrame, new: DataFrame) -> DataFrame:
    """Per station of the merged history: instants pulled, stored, appended,
    the history size and its time span."""
    added = appended_rows(stored, new)
    hist = stored.select(KEY, TS, F.lit(1).alias("_s"), F.lit(0).alias("_a")).unionByName(
        added.select(KEY, TS, F.lit(0).alias("_s"), F.lit(1).alias("_a"))
    )
    h = hist.groupBy(KEY).agg(
        F.sum("_s").cast("bigint").alias("n_stored"),
        F.sum("_a").cast("bigint").alias("n_appended"),
        F.count(F.lit(1)).alias("n_history"),
        F.min(TS).alias("first_ts"),
        F.max(TS).alias("last_ts"),
    )
    pulled = new.groupBy(KEY).agg(F.count(F.lit(1)).alias("n_pulled"))
    return h.join(pulled, on=KEY, how="left").select(
        KEY,
        F.coalesce("n_pulled", F.lit(0).cast("bigint")).alias("n_pulled"),
        "n_stored",
        "n_appended",
        "n_history",
        "first_ts",
        "last_ts",
        (F.unix_micros("last_ts") - F.unix_micros("first_ts")).alias("span_us"),
    )


ADDED_BY = "added_by"


def replayed_history(stored: DataFrame, pulled: DataFrame) -> DataFrame:
    """The history after all pulls, applied one by one in ``fetch_id`` order, with ``added_by``:
    the pull that added the row, NULL for rows stored before.

    ``pulled`` has the complete rows of the pulls (``complete_pull_rows``). Existing rows never
    change, so an instant is added by the first pull that delivers it unless it is stored, and
    the history after any pull is a filter on this table, see ``history_after``.
    """
    first = dedupe_first(pulled, KEY, TS, PULL_ARRIVAL)
    added = appended_rows(stored, first).select(*HISTORY_COLUMNS, F.col("fetch_id").alias(ADDED_BY))
    return stored.select(*HISTORY_COLUMNS, F.lit(None).cast("long").alias(ADDED_BY)).unionByName(added)


def history_after(history: DataFrame, fetch_id: int) -> DataFrame:
    """The history as it was after the pull ``fetch_id`` had been applied."""
    return history.where(F.col(ADDED_BY).isNull() | (F.col(ADDED_BY) <= fetch_id)).select(*HISTORY_COLUMNS)


def replay_steps(history: DataFrame, pulled: DataFrame) -> DataFrame:
    """For each pull with complete rows, the instants it added and the station's history size after it."""
    counts = history.groupBy(KEY, ADDED_BY).agg(F.count(F.lit(1)).alias("n"))
    pulls = pulled.select(KEY, F.col("fetch_id").alias(ADDED_BY)).distinct().withColumn("n", F.lit(0).cast("long"))
    steps = counts.unionByName(pulls).groupBy(KEY, ADDED_BY).agg(F.sum("n").alias("n_new"))
    upto = Window.partitionBy(KEY).orderBy(F.asc_nulls_first(ADDED_BY)).rowsBetween(Window.unboundedPreceding, 0)
    sized = steps.withColumn("n_history", F.sum("n_new").over(upto))
    return sized.where(F.col(ADDED_BY).isNotNull()).select(F.col(ADDED_BY).alias("fetch_id"), KEY, "n_new", "n_history")


def revised_readings(stored: DataFrame, pulled: DataFrame) -> DataFrame:
    """Stored values that the service has since revised or supplied: one row per measurement.

    Of an instant that several pulls delivered, the last arrival counts. A missing value
    (NULL or NaN) revises nothing.
    """
    last = Window.partitionBy(KEY, TS).orderBy(*[F.desc(c) for c in PULL_ARRIVAL])
    served = pulled.withColumn("_nth", F.row_number().over(last)).where(F.col("_nth") == 1)

    def values(df: DataFrame, name: str) -> DataFrame:
        return df.select(KEY, TS, F.struct(*[nan_to_null(m).alias(m) for m in MEASUREMENTS]).alias(name))

    both = values(served, "_served").join(values(stored, "_stored"), on=[KEY, TS])
    pairs = F.array(*[
        F.struct(F.lit(m).alias("measurement"), F.col(f"_stored.{m}").alias("stored"), F.col(f"_served.{m}").alias("served"))
        for m in MEASUREMENTS
    ])
    changed = F.col("served").isNotNull() & (F.col("stored").isNull() | (F.col("stored") != F.col("served")))
    return both.select(KEY, TS, F.inline(pairs)).where(changed)
