from __future__ import annotations

import datetime as dt
import json
import os

import pytest
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from seriesguard.operators import collect
from seriesguard.session import new_location
from seriesguard.sources import endpoint, files
from seriesguard.spec import READINGS_SCHEMA

REC = {"timestamp": "2024-03-01T10:00:00.250000+00:00", "temperature": 11.5, "humidity": 70, "pressure": 1012,
       "wind_speed": 3.2, "wind_direction": 180, "rain_mm": 0, "cloud_cover": 40}


def responses_from_files(spark, folder, bodies):
    """Saved endpoint responses written to files by the test, then read as rows."""
    rows = []
    for i, (status, body) in enumerate(bodies):
        path = os.path.join(folder, f"pull-{i}.json")
        if body is not None:
            with open(path, "w") as fh:
                fh.write(body)
        text = open(path).read() if body is not None else None
        rows.append((i + 1, "S1", dt.datetime(2024, 3, 1, 12, i, tzinfo=dt.timezone.utc), 500, status, text))
    return spark.createDataFrame(
        rows, "fetch_id bigint, station_id string, requested_at timestamp, limit_requested int, http_status int, body string"
    )


@pytest.fixture()
def pulls(spark, tmp_path):
    second = dict(REC, timestamp="2024-03-01T10:10:00.250000Z", temperature=float("nan"))
    missing = {k: v for k, v in REC.items() if k != "cloud_cover"}
    missing["timestamp"] = "2024-03-01T10:20:00.250000+00:00"
    bodies = [
        (200, json.dumps({"station_id": "S1", "records": [REC, second]}).replace("NaN", "NaN")),
        (200, json.dumps([missing, REC])),
        (200, json.dumps({"records": []})),
        (200, '{"records": [{"timestamp": "2024-03-01T10:30:00Z", "temper'),
        (401, json.dumps({"message": "Unauthorized"})),
        (504, None),
    ]
    return responses_from_files(spark, str(tmp_path), bodies)


def test_outcomes_and_records(pulls):
    got = {r.fetch_id: (r.outcome, r.n_records) for r in endpoint.endpoint_scan(pulls).collect()}
    assert got == {1: ("ok", 2), 2: ("ok", 2), 3: ("empty", 0), 4: ("malformed", 0), 5: ("http_error", 0),
                   6: ("http_error", 0)}
    flat = endpoint.flatten_records(pulls).orderBy("fetch_id", "pos").collect()
    assert [(r.fetch_id, r.pos) for r in flat] == [(1, 0), (1, 1), (2, 0), (2, 1)]
    assert flat[1].temperature != flat[1].temperature
    assert flat[2].cloud_cover is None and flat[2].humidity == 70.0


def test_merge_keeps_stored_rows_and_is_idempotent(spark, pulls):
    new = collect.clean_pulls(pulls)
    assert sorted(r.ts.minute for r in new.collect()) == [0, 20]
    stored = new.where(F.minute("ts") == 0).withColumn("temperature", F.lit(99.0))
    merged = collect.merge_history(stored, new)
    once = {r.ts.minute: r.temperature for r in merged.collect()}
    assert once == {0: 99.0, 20: 11.5}
    twice = collect.merge_history(merged, new)
    assert twice.count() == merged.count()


def test_append_rerun_adds_nothing(spark, pulls):
    location = new_location(spark, "history-test")
    new = collect.clean_pulls(pulls).select(*collect.HISTORY_COLUMNS)
    files.write_history(new.limit(0), location)
    assert files.append_history(spark, location, new) == 2
    assert files.append_history(spark, location, new) == 0
    assert files.read_history(spark, location).count() == 2


def test_history_has_one_file_for_each_short_date(spark):
    location = new_location(spark, "history-test")
    at = F.timestamp_seconds(F.lit(1_709_287_200) + F.col("id") * 3600)
    values = [F.lit(1.0).alias(c) for c in collect.HISTORY_COLUMNS[2:]]
    rows = spark.range(0, 240, 1, 6).select(F.lit("S1").alias("station_id"), at.alias("ts"), *values).repartition(6)
    files.write_history(rows, location)
    stored = spark.read.parquet(location)
    assert stored.count() == 240
    assert len(stored.inputFiles()) == stored.select("date").distinct().count() == 11


def test_object_store_needs_bucket_and_location(spark):
    with pytest.raises(ValueError, match="bucket"):
        files.read_object_store(spark, "", "history/readings.csv")
    with pytest.raises(ValueError, match="location"):
        files.read_object_store(spark, "my-bucket", None)


def test_csv_round_trip_keeps_text_and_values(spark):
    rows = [
        ("S1 ", "2024-03-01T10:00:00Z", 1.5, float("nan"), None, 0.1 + 0.2, None, None, None, 7, 0),
        ("S1", "   ", -999.9, 100.4, 1013.2, -1.0, 90.0, 0.0, 40.0, 7, 1),
        ("s2", "n/a", None, None, None, None, None, None, None, 8, 0),
    ]
    df = spark.createDataFrame(rows, READINGS_SCHEMA)
    location = new_location(spark, "csv-test")
    files.write_csv(df, location)
    back = files.read_csv(spark, location)
    assert back.exceptAll(df).count() == 0 and df.exceptAll(back).count() == 0
    narrow = files.read_csv(spark, location, StructType([*READINGS_SCHEMA.fields, StructField("extra", StringType())]))
    assert narrow.where(F.col("extra").isNotNull()).count() == 0


def test_csv_files_with_another_column_order_are_refused(spark, tmp_path):
    (tmp_path / "a.csv").write_text("station_id,temperature,humidity\nS1,20.5,60\n")
    assert files.read_csv(spark, str(tmp_path)).select("temperature", "humidity").first()[:] == (20.5, 60.0)
    (tmp_path / "b.csv").write_text("station_id,humidity,temperature\nS1,60,20.5\n")
    with pytest.raises(Exception, match="header"):
        files.read_csv(spark, str(tmp_path)).collect()


def pull(spark, bodies, asked=500):
    """Saved pulls made up for the test, one for each body."""
    rows = [(i, "S1", asked, 200, b) for i, b in enumerate(bodies)]
    return spark.createDataFrame(rows, "fetch_id long, station_id string, limit_requested int, http_status int, body string").withColumn(
        "requested_at", F.current_timestamp()
    )


def minutes(first, last):
    return json.dumps([dict(REC, timestamp=f"2024-03-01T{m // 60:02d}:{m % 60:02d}:00+00:00") for m in range(first, last)])


def test_limit_keeps_the_latest_records(spark):
    rows = collect.clean_pulls(pull(spark, [minutes(0, 300)]), limit=100)
    assert rows.count() == 100 and rows.agg(F.min(F.hour("ts") * 60 + F.minute("ts"))).first()[0] == 200


def test_shape_is_judged_apart_from_the_fields(spark):
    """Bodies made up for the test: odd fields cost a value, broken JSON costs the pull."""
    good = json.dumps(REC)
    bodies = [
        json.dumps({"records": [dict(REC, temperature="n/a")]}), "\n" + json.dumps([REC]), '{"records":[1,2]}',
        f"[{good}] and more", f"[{good}", '{"message":"x"}', '{"records":[]}',
    ]
    got = [(r.outcome, r.n_records) for r in endpoint.endpoint_scan(pull(spark, bodies)).orderBy("fetch_id").collect()]
    assert got == [("ok", 1), ("ok", 1), ("ok", 2), ("malformed", 0), ("malformed", 0), ("malformed", 0), ("empty", 0)]
    first = endpoint.flatten_records(pull(spark, bodies[:1])).first()
    assert first.temperature is None and first.timestamp == REC["timestamp"]


def test_instant_text_ends_where_it_ends(spark):
    from seriesguard.functions.columns import parse_instant

    texts = spark.createDataFrame([("2025-02-03 10:20:00\n",), ("2025-02-03 10:20:00",)], "t string")
    assert [r[0] is None for r in texts.select(parse_instant("t")).collect()] == [True, False]


def test_text_like_a_number_token_and_repeated_names_leave_a_body_valid(spark, tmp_path):
    # Made-up bodies.
    bodies = [
        (200, '{"records": [{"timestamp": "2024-03-01T10:00:00Z", "temperature": 1.5, "note": "was: NaN, now 1.5"}]}'),
        (200, '[{"timestamp": "2024-03-01T10:10:00Z", "temperature": 1.0, "temperature": 2.5}]'),
        (200, '[{"temperature": NaN , "timestamp": "was: NaN, lost"}]'),
    ]
    got = responses_from_files(spark, str(tmp_path), bodies)
    assert [r.outcome for r in endpoint.endpoint_scan(got).orderBy("fetch_id").collect()] == ["ok"] * 3
    flat = endpoint.flatten_records(got).orderBy("fetch_id").collect()
    assert [r.temperature for r in flat[:2]] == [1.5, 2.5] and flat[2].temperature != flat[2].temperature
    assert flat[2].timestamp == "was: NaN, lost"


def test_the_history_after_each_pull_can_be_read_back(spark, tmp_path):
    bodies = [(200, minutes(5, 8)), (200, minutes(0, 0)), (200, minutes(3, 9)), (200, minutes(6, 7)), (401, "{}"), (200, minutes(0, 12))]
    pulled = collect.complete_pull_rows(responses_from_files(spark, str(tmp_path), bodies))
    stored = collect.clean_pulls(responses_from_files(spark, str(tmp_path), [(200, minutes(4, 6))]))
    history = collect.replayed_history(stored, pulled)
    steps = [tuple(r) for r in collect.replay_steps(history, pulled).orderBy("fetch_id").collect()]
    assert steps == [(1, "S1", 2, 4), (3, "S1", 2, 6), (4, "S1", 0, 6), (6, "S1", 6, 12)]
    for fetch_id, _, _, n in steps:
        assert collect.history_after(history, fetch_id).count() == n
    assert collect.history_after(history, 0).count() == 2


def test_only_the_last_served_value_revises_a_stored_one(spark, tmp_path):
    def at(minute, **values):
        return dict(REC, timestamp=f"2024-03-01T10:{minute:02}:00Z", **values)

    stored = collect.clean_pulls(responses_from_files(spark, str(tmp_path), [
        (200, json.dumps([at(0, rain_mm=None), at(1), at(2, humidity=0.0)]))]))
    served = collect.complete_pull_rows(responses_from_files(spark, str(tmp_path), [
        (200, json.dumps([at(0, temperature=1.0), at(1), at(5)])),
        (200, json.dumps([at(0, temperature=2.0), at(0, temperature=3.0, pressure=None), at(2, humidity=-0.0)])),
    ]))
    got = {(r.ts.minute, r.measurement): (r.stored, r.served) for r in collect.revised_readings(stored, served).collect()}
    assert got == {(0, "temperature"): (11.5, 3.0), (0, "rain_mm"): (None, 0.0)}
