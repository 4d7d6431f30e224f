"""Laws across operators: approximate quantiles stay within their rank
tolerance, and a series' results do not depend on the other series."""

from __future__ import annotations

from pyspark.sql import functions as F

from seriesguard.operators import cleaning, detectors, stats
from seriesguard.plans.scoring import SCORE_COLUMNS, score_series


def _clean(spark, tables):
    return cleaning.clean_readings(spark.read.parquet(f"{tables}/readings.parquet"))


def _rank_ok(values, v, p, tol=0.01):
    # Below 50 values a rank within 0.01 n of p n may not exist; the nearest rank is allowed then.
    n = len(values)
    slack = max(tol * n, 0.5)
    target = min(max(p * n, 1.0), float(n))
    below = sum(1 for x in values if x < v)
    equal = sum(1 for x in values if x == v)
    return equal > 0 and below + 1 - slack <= target <= below + equal + slack


def test_approx_quartiles_within_rank_tolerance(spark, small_tables):
    clean = _clean(spark, small_tables)
    values = {}
    for r in clean.select("station_id", "temperature").collect():
        values.setdefault(r.station_id, []).append(r.temperature)
    for r in stats.approx_iqr_fences(clean).collect():
        vs = values[r.station_id]
        assert r.n_rows == len(vs)
        assert _rank_ok(vs, r.q1, 0.25) and _rank_ok(vs, r.q3, 0.75)
        assert abs(r.lower - (r.q1 - 1.5 * (r.q3 - r.q1))) <= 1e-9 * max(1.0, abs(r.lower))


def test_approx_jump_threshold_within_rank_tolerance(spark, small_tables):
    stepped = detectors.step_change(_clean(spark, small_tables))
    steps = {}
    for r in stepped.where(F.col("rate").isNotNull()).select("station_id", "rate").collect():
        steps.setdefault(r.station_id, []).append(abs(r.rate))
    for r in stats.approx_jump_threshold(stepped).collect():
        vs = steps.get(r.station_id, [])
        assert r.n_steps == len(vs)
        if not vs:
            assert r.threshold is None
            continue
        # The threshold is a step value rounded to two decimals.
        candidates = [v for v in vs if abs(round(v * 100) / 100 - r.threshold) <= 0.006]
        assert any(_rank_ok(vs, v, 0.99) for v in candidates)


def test_a_series_is_scored_alone_as_among_others(spark, small_tables):
    clean = _clean(spark, small_tables)
    station = clean.groupBy("station_id").count().orderBy(F.desc("count")).first().station_id
    together = score_series(clean).where(F.col("station_id") == station).select(*SCORE_COLUMNS)
    alone = score_series(clean.where(F.col("station_id") == station)).select(*SCORE_COLUMNS)
    assert together.exceptAll(alone).count() == 0 and alone.exceptAll(together).count() == 0
