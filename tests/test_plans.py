"""Physical plans keep the properties the operators rely on at scale."""

from __future__ import annotations

import re

from seriesguard.operators import cleaning, detectors
from seriesguard.operators.stats import series_statistics
from seriesguard.plans import detection
from seriesguard.plans.scoring import flag_readings, score_series
from seriesguard.session import READ_SIZE_CONF, TASK_SIZE_CONF, bound_tasks
from seriesguard.spec import VALUE


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def window_specs(text: str) -> list[str]:
    return re.findall(r"windowspecdefinition\(([^)]*)\)", text)


def test_no_whole_series_window_over_readings(spark, small_tables):
    r = spark.read.parquet(f"{small_tables}/readings.parquet")
    scored = score_series(cleaning.clean_readings(r))
    specs = window_specs(plan_text(scored))
    assert specs
    assert all("_chunk" in s or "_bucket" in s for s in specs), specs


def test_top_k_is_limited_before_the_shuffle(spark, small_tables):
    r = spark.read.parquet(f"{small_tables}/readings.parquet")
    jumps = detection.largest_jumps(detectors.step_change(cleaning.clean_readings(r)))
    text = plan_text(jumps)
    assert "WindowGroupLimit" in text and "Partial" in text


def test_scan_reads_only_needed_columns(spark, small_tables):
    r = spark.read.parquet(f"{small_tables}/readings.parquet")
    counts = cleaning.coverage(cleaning.clean_readings(r))
    text = plan_text(counts)
    schemas = re.findall(r"ReadSchema: struct<([^>]*)>", counts._jdf.queryExecution().explainString(
        spark._jvm.org.apache.spark.sql.execution.ExplainMode.fromString("formatted")))
    assert schemas and all("humidity" not in s and "line_no" in s for s in schemas), schemas
    assert "FileScan" in text


def test_readings_stay_in_place_for_the_statistics_of_their_series(spark, small_tables):
    rolled = detection.materialize(detectors.rolling_stats(cleaning.clean_readings(spark.read.parquet(f"{small_tables}/readings.parquet")), with_rate=True))
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    rows = session.read.parquet(*rolled.inputFiles())
    text = plan_text(flag_readings(rows, series_statistics(rows, VALUE)))
    assert "BroadcastHashJoin" in text and "SortMergeJoin" not in text


def test_tasks_are_bounded_unless_the_session_says_otherwise(spark):
    session = spark.newSession()
    session.conf.unset(TASK_SIZE_CONF)
    bound_tasks(session)
    assert session.conf.get(TASK_SIZE_CONF) == "16m"
    session.conf.set(TASK_SIZE_CONF, "32m")
    bound_tasks(session)
    assert session.conf.get(TASK_SIZE_CONF) == "32m"


def test_reading_tasks_are_bounded_unless_the_session_says_otherwise(spark):
    session = spark.newSession()
    session.conf.unset(READ_SIZE_CONF)
    bound_tasks(session)
    assert session.conf.get(READ_SIZE_CONF) == "16m"
    session.conf.set(READ_SIZE_CONF, "32m")
    bound_tasks(session)
    assert session.conf.get(READ_SIZE_CONF) == "32m"
