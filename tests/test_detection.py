"""Properties of the five-detector results, whose forest part has no fixed
values: the rule part is exact, votes count the flags, the forest flags the
top two percent, and the report and its preview agree."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from seriesguard import jobs
from seriesguard.plans import detection
from seriesguard.session import new_location
from seriesguard.spec import DETECTORS


@pytest.fixture(scope="module")
def voted(spark, small_tables):
    return detection.detect(jobs.clean_series(spark, small_tables))


def test_votes_count_the_flags(voted):
    flags = sum(F.col(d).cast("int") for d in DETECTORS)
    assert voted.where(F.col("votes") != flags).count() == 0
    assert voted.where(F.col("anomaly_any") != (F.col("votes") > 0)).count() == 0
    bad_tier = voted.where(
        ((F.col("votes") == 0) & (F.col("tier") != "none"))
        | ((F.col("votes") == 1) & (F.col("tier") != "candidate"))
        | ((F.col("votes") >= 2) & (F.col("tier") != "anomaly"))
    )
    assert bad_tier.count() == 0


def test_forest_flags_two_percent_per_station(voted):
    per = voted.groupBy("station_id").agg(
        F.count(F.lit(1)).alias("n"),
        F.count_distinct("iso_score").alias("nd"),
        F.count_if("iso_anom").alias("k"),
        F.min("iso_score").alias("lo"),
        F.max("iso_score").alias("hi"),
    ).collect()
    for r in per:
        expected = r.n - 1 - int(0.98 * (r.n - 1))
        assert r.k <= expected
        if r.nd == r.n:
            assert r.k == expected
        assert 0 < r.lo <= r.hi <= 1


def test_report_holds_every_rule_flag_and_preview_is_its_head(spark, voted):
    report = detection.anomaly_report(voted)
    rules = voted.where(F.col("rule_votes") >= 1).select("station_id", "ts")
    assert rules.join(report, ["station_id", "ts"], "left_anti").count() == 0
    only_forest = report.join(voted.select("station_id", "ts", "rule_votes"), ["station_id", "ts"]).where(
        F.col("rule_votes") == 0
    )
    assert only_forest.where(~F.col("iso_anom") | (F.col("votes") != 1)).count() == 0
    top = detection.top_anomalies(report).collect()
    by_station = {}
    for r in report.orderBy("station_id", F.desc("votes"), "ts").collect():
        by_station.setdefault(r.station_id, []).append(r.ts)
    for r in top:
        assert by_station[r.station_id][r.rank - 1] == r.ts


def test_method_and_consensus_counts(voted):
    methods = detection.method_counts(voted).collect()
    stations = voted.select("station_id").distinct().count()
    assert len(methods) == 5 * stations
    assert {(r.method, r.ordinal) for r in methods} == {(d, i + 1) for i, d in enumerate(DETECTORS)}
    for r in detection.consensus_counts(voted).collect():
        assert r.n_any_rules <= r.n_any and r.n_high_rules <= r.n_high


def test_detection_input_prefers_object_store_then_history(spark, small_tables):
    from seriesguard.session import new_location, work_root
    from seriesguard.sources import files

    history = jobs.detection_input(spark, small_tables)
    bucket = work_root(spark).rstrip("/")
    key = new_location(spark, "store")[len(bucket) + 1:]
    files.write_csv(spark.read.parquet(f"{small_tables}/readings.parquet"), files.object_uri(bucket, key, "file"))
    stored = jobs.detection_input(spark, small_tables, bucket=bucket, key=key, scheme="file")
    assert stored.exceptAll(history).count() == 0 and history.exceptAll(stored).count() == 0


def test_report_files_return_text_and_numbers_as_they_were(spark):
    # Made-up station ids with spaces, a comma and quotes.
    names = [" S1 ", "S1", 'a "b", c', "é", "s1"]
    at = "timestamp_micros(1738578039552686 + i)"
    flags = ", ".join(f"i % 2 = 0 as {d}" for d in DETECTORS)
    rows = spark.createDataFrame([(n, i) for i, n in enumerate(names * 20)], "station_id string, i int").selectExpr(
        "station_id", f"{at} as ts", "i / 3.0D as temperature", "if(i < 9, null, 0.1D + 0.2D) as rate", "cast(null as double) as roll_z",
        "i % 3 + 1 as votes", *flags.split(", "))
    location = new_location(spark, "report")
    detection.write_report(rows.repartition(7), location)
    spark.conf.set("spark.sql.files.maxPartitionBytes", "500")  # several parts for each file
    try:
        got = detection.read_report(spark, location).orderBy("line").collect()
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
    want = sorted(rows.collect(), key=lambda r: (-r.votes, r.station_id.encode(), r.ts))
    assert [r.line for r in got] == list(range(1, 101))
    assert [tuple(r)[1:2] + tuple(r)[3:] for r in got] == [tuple(r)[:1] + tuple(r)[2:] for r in want]
    assert got[0].timestamp.startswith("2025-02-03 10:20:39.5") and got[0].timestamp.endswith("+00:00")
