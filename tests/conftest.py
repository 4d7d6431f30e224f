"""Shared fixtures: one local session for the whole run, and the folder of
test tables from TEST_DATA_DIR."""

from __future__ import annotations

import os
import tempfile

import pytest

from seriesguard.session import build_session


@pytest.fixture(scope="session")
def spark():
    work = tempfile.mkdtemp(prefix="seriesguard-tests-")
    s = build_session(
        "local[4]",
        **{
            "spark.sql.shuffle.partitions": "8",
            "spark.ui.showConsoleProgress": "false",
            "spark.checkpoint.dir": work,
            "spark.sql.session.timeZone": "UTC",
        },
    )
    s.sparkContext.setLogLevel("ERROR")
    yield s


@pytest.fixture(scope="session")
def data_dir():
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def small_tables(data_dir):
    return os.path.join(data_dir, "sf0.001")


@pytest.fixture(scope="session")
def odd_tables(data_dir):
    path = os.path.join(data_dir, "odd")
    if not os.path.isdir(path):
        pytest.skip("no odd tables")
    return path


def series(spark, values, key="S1", start="2024-03-01 10:00:00", step_minutes=10):
    """A clean series built by the test: one row per value, evenly spaced."""
    import datetime as dt

    t0 = dt.datetime.fromisoformat(start).replace(tzinfo=dt.timezone.utc)
    rows = [
        (key, t0 + dt.timedelta(minutes=step_minutes * i), i, float(v), 50.0, 1000.0, 1.0, None, None, None)
        for i, v in enumerate(values)
    ]
    return spark.createDataFrame(
        rows,
        "station_id string, ts timestamp, pos bigint, temperature double, humidity double, pressure double, "
        "wind_speed double, wind_direction double, rain_mm double, cloud_cover double",
    )
