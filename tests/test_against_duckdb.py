"""Every deterministic job equals an independent DuckDB statement of it."""

from __future__ import annotations

import pytest

from seriesguard import jobs
from seriesguard.plans.duckdb_statements import STATEMENTS
from seriesguard.testing import compare, duckdb_frame, spark_frame

# Statements whose job lives with its staged input, outside the library.
STAGED = {"csv_scan", "object_store_scan"} | {n for n in STATEMENTS if n.startswith("stream_")}
LIBRARY_JOBS = sorted(n for n in STATEMENTS if n not in STAGED)


@pytest.mark.parametrize("name", LIBRARY_JOBS)
def test_small_tables(spark, small_tables, name):
    job = getattr(jobs, name)
    problems = compare(spark_frame(job(spark, small_tables)), duckdb_frame(STATEMENTS[name], small_tables))
    assert not problems, problems


@pytest.mark.parametrize("name", LIBRARY_JOBS)
def test_odd_tables(spark, odd_tables, name):
    job = getattr(jobs, name)
    problems = compare(spark_frame(job(spark, odd_tables)), duckdb_frame(STATEMENTS[name], odd_tables))
    assert not problems, problems
