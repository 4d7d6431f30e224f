"""Comparison of a query result with a DuckDB statement of it, as multisets
of rows with a tolerance on doubles; used by the tests."""

from __future__ import annotations

import math
from datetime import date

import duckdb
import numpy as np
import pandas as pd
from pyspark.sql import DataFrame

TABLES = ("readings", "responses", "stations")


def duckdb_frame(sql: str, tables_dir: str) -> pd.DataFrame:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{tables_dir.rstrip('/')}/{t}.parquet')")
    return con.execute(sql).df()


def spark_frame(df: DataFrame) -> pd.DataFrame:
    return df.toPandas()


def _norm_value(v):
    if v is None or v is pd.NA or v is pd.NaT or (isinstance(v, float) and math.isnan(v)):
        return ("null",)
    if isinstance(v, (date, np.datetime64)):  # instants and days
        t = pd.Timestamp(v)
        if t.tzinfo is not None:
            t = t.tz_convert("UTC").tz_localize(None)
        return ("ts", t.value // 1000)
    if isinstance(v, (bool, np.bool_)):
        return ("b", bool(v))
    if isinstance(v, (int, np.integer)):
        return ("n", float(v))
    if isinstance(v, (float, np.floating)):
        return ("n", float(v))
    return ("s", str(v))


def _rows(pdf: pd.DataFrame, columns: list[str]) -> list[tuple]:
    out = []
    for rec in pdf[columns].itertuples(index=False, name=None):
        out.append(tuple(_norm_value(v) for v in rec))
    return out


def _sort_key(row: tuple):
    return tuple((k[0], round(k[1], 6)) if k[0] == "n" else k for k in row)


def _close(a, b, rel: float, abs_tol: float) -> bool:
    if a[0] != b[0]:
        return False
    if a[0] == "n":
        return math.isclose(a[1], b[1], rel_tol=rel, abs_tol=abs_tol)
    return a == b


def compare(actual: pd.DataFrame, expected: pd.DataFrame, rel: float = 1e-9, abs_tol: float = 1e-9) -> list[str]:
    """Differences between two results as a list of messages (empty if equal)."""
    problems = []
    if list(actual.columns) != list(expected.columns):
        problems.append(f"columns differ: {list(actual.columns)} vs {list(expected.columns)}")
        common = [c for c in actual.columns if c in set(expected.columns)]
    else:
        common = list(actual.columns)
    if len(actual) != len(expected):
        problems.append(f"row counts differ: {len(actual)} vs {len(expected)}")
    a = sorted(_rows(actual, common), key=_sort_key)
    e = sorted(_rows(expected, common), key=_sort_key)
    bad = 0
    for ra, re_ in zip(a, e):
        if not all(_close(x, y, rel, abs_tol) for x, y in zip(ra, re_)):
            bad += 1
            if bad <= 3:
                problems.append(f"row differs: {ra} vs {re_}")
    if bad:
        problems.append(f"{bad} rows differ")
    return problems
