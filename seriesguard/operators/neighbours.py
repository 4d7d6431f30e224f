"""A station's nearest neighbours on the globe, and readings that depart from theirs.

The search puts stations into the cells of cubic grids around the globe, each twice as
fine as the one before, so neither the poles nor the date line need care. The finest
cell that holds a station and enough others bounds how far its neighbours can be, and
only the cells within that distance are searched. No station is compared with all.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from seriesguard.functions.columns import day_bucket, flag, is_missing, safe_ratio
from seriesguard.spec import DEFAULTS, KEY

NEIGHBOURS = 5
FINEST = 22  # grid whose cells measure 3 m
AXES = ("_x", "_y", "_z")


def placed_stations(stations: DataFrame) -> DataFrame:
    """Stations with usable coordinates: key, latitude and longitude."""
    lat, lon = F.col("latitude"), F.col("longitude")
    usable = ~is_missing(lat) & ~is_missing(lon) & lat.between(-90, 90) & lon.between(-180, 180)
    return stations.where(usable).select(KEY, "latitude", "longitude")


def _distance(lat_a: Column, lon_a: Column, lat_b: Column, lon_b: Column) -> Column:
    """Grows with the great-circle distance: the haversine of the angle between two places.

    Differences are rounded to 1e-9 degrees (a tenth of a millimetre), so equal ones tie on both sides of the date line.
    """
    across = F.abs(lon_a - lon_b)
    d_lon = F.radians(F.round(F.least(across, 360 - across), 9))
    d_lat = F.radians(F.round(F.abs(lat_a - lat_b), 9))
    def width(lat: Column) -> Column:
        return F.when(F.abs(lat) < 90, F.cos(F.radians(lat))).otherwise(0.0)  # a pole is one place, whatever its longitude

    return F.pow(F.sin(d_lat / 2), 2) + width(lat_a) * width(lat_b) * F.pow(F.sin(d_lon / 2), 2)


def _cell(axis: str, level) -> Column:
    """Cells of level 0 are as wide as the globe's radius times two; each level halves them."""
    return F.floor(F.col(axis) * F.pow(F.lit(2.0), level - F.lit(1)))


def nearest_stations(placed: DataFrame, n: int = NEIGHBOURS) -> DataFrame:
    """``neighbour`` and ``rank`` of the ``n`` stations nearest to each one, ties in order of station id.

    ``placed`` has one row per station. With fewer stations, all others are neighbours.
    """
    lat, lon = F.radians("latitude"), F.radians("longitude")
    at = placed.select(
        KEY, "latitude", "longitude", (F.cos(lat) * F.cos(lon)).alias("_x"), (F.cos(lat) * F.sin(lon)).alias("_y"),
        F.sin(lat).alias("_z"),
    )
    levels = at.withColumn("_level", F.explode(F.sequence(F.lit(0), F.lit(FINEST))))
    cells = levels.select("*", *[_cell(a, F.col("_level")).alias(f"{a}_cell") for a in AXES])
    in_cell = ["_level", *(f"{a}_cell" for a in AXES)]
    # Of stations at the very same place, only the first can be anyone's neighbours.
    same_place = Window.partitionBy(*in_cell, "latitude", "longitude").orderBy(KEY)
    candidates = cells.withColumn("_nth", F.row_number().over(same_place)).where(F.col("_nth") <= n + 1)
    enough = cells.groupBy(*in_cell).agg(F.count(F.lit(1)).alias("_n")).where(F.col("_n") > n)
    # The n others lie within a cell's diagonal, which is less than the width of two cells.
    finest = cells.join(enough, on=in_cell).groupBy(KEY).agg(F.max("_level").alias("_found"))
    searches = at.join(finest, on=KEY, how="left").withColumn(
        "_level", F.greatest(F.coalesce("_found", F.lit(0)) - 1, F.lit(0))
    )
    for a in AXES:
        own = _cell(a, F.col("_level"))
        searches = searches.withColumn(f"{a}_cell", F.explode(F.array(own - 1, own, own + 1)))
    of = candidates.select(
        *in_cell, F.col(KEY).alias("neighbour"), F.col("latitude").alias("_lat"), F.col("longitude").alias("_lon")
    )
    pairs = searches.join(of, on=in_cell).where(F.col(KEY) != F.col("neighbour")).select(
        KEY, "neighbour", _distance(F.col("latitude"), F.col("longitude"), F.col("_lat"), F.col("_lon")).alias("_far")
    )
    nearest = Window.partitionBy(KEY).orderBy("_far", "neighbour")
    return pairs.withColumn("rank", F.row_number().over(nearest)).where(F.col("rank") <= n).select(KEY, "neighbour", "rank")


def neighbour_check(hourly: DataFrame, neighbours: DataFrame, k: float = DEFAULTS.global_k,
                    flat: float = DEFAULTS.flat_std) -> DataFrame:
    """Compare each hourly mean with the median of the neighbours' means in the same hour.

    ``diff_z`` tells how unusual the difference is for the station, and ``neighbour_anom`` flags it
    beyond ``k``. Hours in which no neighbour has a mean stay, with NULL. ``hourly`` is read twice.
    """
    means = hourly.select(KEY, "bucket_start", "mean")
    theirs = (
        neighbours.select(F.col(KEY).alias("_of"), F.col("neighbour").alias(KEY))
        .join(means, on=KEY)
        .groupBy(F.col("_of").alias(KEY), "bucket_start")
        .agg(F.count(F.lit(1)).cast("int").alias("n_neighbours"), F.median("mean").alias("neighbour_median"))
    )
    compared = means.join(theirs, on=[KEY, "bucket_start"], how="left").withColumn(
        "diff", F.col("mean") - F.col("neighbour_median")
    )
    usual = compared.groupBy(KEY).agg(F.avg("diff").alias("_m"), F.stddev_samp("diff").alias("_s"))
    z = safe_ratio(F.col("diff") - F.col("_m"), "_s", flat)
    return compared.join(usual, on=KEY).select(
        KEY, "bucket_start", "mean", F.coalesce("n_neighbours", F.lit(0)).alias("n_neighbours"), "neighbour_median", "diff",
        z.alias("diff_z"), flag(F.abs(z) > k).alias("neighbour_anom"),
    )


def trend_breaks(hourly: DataFrame, neighbours: DataFrame, min_hours: int = 18, flat: float = DEFAULTS.flat_std) -> DataFrame:
    """When each station's level broke away from its neighbours', and by how much.

    Each day's offset from the neighbours is the median over all hours and neighbours, less what is
    usual for the pair. Of all ways to split a station's days in two, that with the greatest
    ``strength`` (days times squared mean z-score, of both sides) gives ``break_date`` and ``shift``.
    Days with offsets in fewer than ``min_hours`` hours don't count. ``hourly`` is read twice.
    """
    means = hourly.select(KEY, "bucket_start", "mean")
    theirs = means.select(F.col(KEY).alias("neighbour"), "bucket_start", F.col("mean").alias("_theirs"))
    both = neighbours.select(KEY, "neighbour").join(means, on=KEY).join(theirs, on=["neighbour", "bucket_start"])
    apart = F.col("mean") - F.col("_theirs")
    # A pair has one row for each common hour, so its window is bounded by the time span.
    offsets = both.select(
        KEY, "bucket_start", day_bucket("bucket_start").cast("int").alias("_day"),
        (apart - F.median(apart).over(Window.partitionBy(KEY, "neighbour"))).alias("_offset"),
    )
    days = offsets.groupBy(KEY, "_day").agg(
        F.median("_offset").alias("_offset"), F.size(F.collect_set("bucket_start")).alias("_hours")
    ).where(F.col("_hours") >= min_hours)
    station = Window.partitionBy(KEY)
    in_order = station.orderBy("_day")
    upto = in_order.rowsBetween(Window.unboundedPreceding, 0)
    scored = days.select(
        KEY, "_day", "_offset", F.count(F.lit(1)).over(station).alias("n_days"), F.avg("_offset").over(station).alias("_mean"),
        F.stddev_samp("_offset").over(station).alias("_s"), F.lead("_day").over(in_order).alias("_next"),
        F.row_number().over(in_order).alias("_k"),
    ).where(F.col("_s") >= flat).withColumn("_apart", F.col("_offset") - F.col("_mean"))
    j = F.col("n_days") - F.col("_k")
    splits = (
        scored.withColumn("_early", F.sum("_apart").over(upto)).withColumn("_late", F.sum("_apart").over(station) - F.col("_early"))
        .where(F.col("_next").isNotNull())
        .withColumn("_strength", (F.pow("_early", F.lit(2)) / F.col("_k") + F.pow("_late", F.lit(2)) / j) / F.pow("_s", F.lit(2)))
        .withColumn("_shift", F.col("_late") / j - F.col("_early") / F.col("_k"))
        .withColumn("strength", F.max("_strength").over(station))
    )
    ties = splits.where(F.col("_strength") >= F.col("strength") * (1 - 1e-9))
    return ties.groupBy(KEY, "n_days", "strength").agg(F.min(F.struct("_next", "_shift")).alias("_first")).select(
        KEY, "n_days", F.date_from_unix_date("_first._next").alias("break_date"), F.col("_first._shift").alias("shift"), "strength"
    )
