"""A series for later analyses, with impossible and anomalous values replaced."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from seriesguard.operators.series import DEFAULT_CHUNK_ROWS, nearest_rows
from seriesguard.spec import DEFAULTS, KEY, RANGE_BOUNDS, TS, VALUE


def repair_series(voted: DataFrame, high: int = DEFAULTS.high_votes, value: str = VALUE,
                  chunk_rows: int = DEFAULT_CHUNK_ROWS) -> DataFrame:
    """``repaired``: the value itself, or where it is ``replaced`` the one on the straight line in time
    between the nearest readings that aren't.

    Replaced are readings with ``high`` or more votes and those outside the value's range. With a
    good reading on one side only its value is taken, and without any the result is NULL.
    """
    low, top = RANGE_BOUNDS[value]
    replaced = (F.col("votes") >= F.lit(high)) | ~F.col(value).between(low, top)
    rows = voted.withColumn("replaced", replaced)
    near = nearest_rows(
        rows, ~F.col("replaced"), F.struct(F.unix_micros(TS).alias("at"), F.col(value).alias("v")), chunk_rows=chunk_rows
    )
    before, after = F.col("earlier"), F.col("later")
    share = (F.unix_micros(TS) - before["at"]) / (after["at"] - before["at"])
    line = before["v"] + share * (after["v"] - before["v"])
    repaired = F.when(~F.col("replaced"), F.col(value)).otherwise(F.coalesce(line, before["v"], after["v"]))
    return near.select(KEY, TS, value, "votes", "replaced", repaired.alias("repaired"))
