from __future__ import annotations

import datetime as dt
import math

from pyspark.sql import functions as F

from seriesguard.operators import cleaning
from seriesguard.spec import READINGS_SCHEMA

UTC = dt.timezone.utc


def raw(spark, rows):
    """Raw readings made up for the test: (station, text, temperature, batch, line)."""
    full = [(s, t, v, 50.0, 1000.0, 1.0, None, None, None, b, n) for s, t, v, b, n in rows]
    return spark.createDataFrame(full, READINGS_SCHEMA)


def test_instant_forms(spark):
    texts = [
        "2025-02-03T12:20:00+02:00",
        "2025-02-03T10:20:00Z",
        "2025-02-03 10:20:00",
        "2025-02-03T10:20:00.5+00:00",
        "2025-02-03T11:20:00.123456+01:00",
        "2025-02-30T10:00:00Z",
        "31/01/2025 10:20",
        "2025/02/11 07:40:00",
        "   ",
        "",
        "NaT",
        None,
        "2025-13-41T25:61:00Z",
        " 2025-02-03T10:20:00Z",
        "2025-02-03T10:20:00.1234567Z",
    ]
    df = spark.createDataFrame([(t,) for t in texts], "timestamp string")
    got = [r.ts for r in cleaning.parse_timestamps(df).collect()]
    want = dt.datetime(2025, 2, 3, 10, 20, tzinfo=UTC)
    as_utc = [g.replace(tzinfo=UTC) if g is not None else None for g in got]
    assert as_utc[0] == want and as_utc[1] == want and as_utc[2] == want
    assert as_utc[3] == want.replace(microsecond=500000)
    assert as_utc[4] == want.replace(microsecond=123456)
    assert all(g is None for g in got[5:])


def test_cleaning_rules_worked_by_hand(spark):
    rows = [
        ("S1", "2024-03-01T10:10:00Z", 12.0, 1, 0),
        ("S1", "2024-03-01T10:00:00Z", None, 1, 1),
        ("S1", "2024-03-01T12:00:00+02:00", 11.0, 1, 2),
        ("S1", "2024-03-01T10:10:00Z", 99.0, 1, 3),
        ("S1", "junk", 13.0, 1, 4),
        ("S1", "2024-03-01 10:20:00", 75.0, 1, 5),
        ("S1", "2024-03-01T10:30:00Z", float("nan"), 1, 6),
    ]
    clean = cleaning.validate_ranges(cleaning.clean_readings(raw(spark, rows)))
    got = sorted((r.pos, r.temperature, r.valid) for r in clean.collect())
    assert got == [(0, 11.0, True), (1, 12.0, True), (2, 75.0, False)]


def test_first_complete_delivery_wins_and_exact_repeats_count_once(spark):
    rows = [
        ("S1", "2024-03-01T10:00:00Z", None, 1, 0),
        ("S1", "2024-03-01T10:00:00Z", 5.0, 2, 0),
        ("S1", "2024-03-01T10:00:00Z", 5.0, 2, 0),
        ("S1", "2024-03-01T10:00:00Z", 6.0, 3, 0),
        ("S1 ", "2024-03-01T10:00:00Z", 7.0, 1, 0),
    ]
    r = raw(spark, rows)
    first = cleaning.dedupe_first(cleaning.drop_incomplete(cleaning.parse_timestamps(r)))
    got = sorted((x.station_id, x.batch_id, x.temperature) for x in first.collect())
    assert got == [("S1", 2, 5.0), ("S1 ", 1, 7.0)]
    audit = {x.station_id: x for x in cleaning.cleaning_audit(r).collect()}
    a = audit["S1"]
    assert (a.n_raw, a.n_no_instant, a.n_no_value, a.n_duplicate, a.n_clean, a.n_conflicting) == (4, 0, 1, 2, 1, 1)
    assert a.n_raw == a.n_no_instant + a.n_no_value + a.n_duplicate + a.n_clean


def test_validation_bounds_inclusive_and_missing_invalid(spark):
    base = {"temperature": 10.0, "humidity": 50.0, "pressure": 1000.0, "wind_speed": 1.0}
    cases = []
    for name, lo, hi in [("temperature", -50.0, 60.0), ("humidity", 0.0, 100.0), ("pressure", 870.0, 1085.0)]:
        cases += [({**base, name: lo}, True), ({**base, name: hi}, True)]
        cases += [({**base, name: lo - 0.01}, False), ({**base, name: hi + 0.01}, False)]
    cases += [({**base, "wind_speed": 0.0}, True), ({**base, "wind_speed": -0.01}, False)]
    cases += [({**base, "humidity": None}, False), ({**base, "wind_speed": float("nan")}, False)]
    df = spark.createDataFrame(
        [(i, c["temperature"], c["humidity"], c["pressure"], c["wind_speed"]) for i, (c, _) in enumerate(cases)],
        "i int, temperature double, humidity double, pressure double, wind_speed double",
    )
    got = {r.i: r.valid for r in df.withColumn("valid", cleaning.valid_column()).collect()}
    assert [got[i] for i in range(len(cases))] == [ok for _, ok in cases]


def test_clean_does_not_depend_on_row_order(spark, small_tables):
    r = spark.read.parquet(f"{small_tables}/readings.parquet")
    a = cleaning.clean_readings(r)
    b = cleaning.clean_readings(r.repartition(7).orderBy(F.rand(3)))
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0
    assert not any(math.isnan(x.temperature) for x in a.collect())
