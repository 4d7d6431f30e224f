"""What the operators share: reading tables, cutting lineage, text as bytes."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from seriesguard.session import work_root

# A word is a run of bytes other than space, tab, line feed, vertical tab,
# form feed and carriage return.
WORD = r"[^\x20\x09-\x0D]+"


def table(spark: SparkSession, tables: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables.rstrip('/')}/{name}.parquet")


def settled(df: DataFrame) -> DataFrame:
    """The same rows, computed once and kept in the session's checkpoint folder.

    Later steps read the stored rows, so a lost executor costs no recomputation
    and values don't depend on when they are read.
    """
    if df.sparkSession.sparkContext.getCheckpointDir() is None:
        work_root(df.sparkSession)
    return df.checkpoint()


def utf8(column: Column) -> Column:
    """The text's UTF-8 bytes; a missing text has none."""
    return F.coalesce(column.cast("binary"), F.lit("").cast("binary"))


def seeded(seed: int, *columns: Column) -> Column:
    """A repeatable 64-bit draw for a row."""
    return F.xxhash64(F.lit(seed), *columns)
