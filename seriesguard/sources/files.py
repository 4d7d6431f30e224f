"""Stored history and its file forms: the partitioned history table, CSV
histories with a header, object-store locations and the mirror copy.

Every reader declares its schema; nothing is inferred.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from seriesguard.operators.collect import appended_rows
from seriesguard.session import exists, new_location
from seriesguard.spec import KEY, MEASUREMENTS, MICROS_PER_DAY, READINGS_SCHEMA, TS

DATE = "date"
# Stored history: one row per (station, instant), partitioned by UTC date.
HISTORY_SCHEMA = T.StructType(
    [T.StructField(KEY, T.StringType()), T.StructField(TS, T.TimestampType())]
    + [T.StructField(m, T.DoubleType()) for m in MEASUREMENTS]
)

# CSV text must round-trip exactly: keep blanks and spaces in text columns, and double the quotes.
CSV_TEXT = {"ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false", "escape": '"'}
CSV_WRITE_OPTIONS = {
    **CSV_TEXT,
    "header": "true",
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
}
CSV_READ_OPTIONS = {
    **CSV_TEXT,
    "header": "true",
    "mode": "PERMISSIVE",
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
}


def reading_date(ts: str = TS):
    """UTC calendar date of an instant, independent of the session zone."""
    return F.date_from_unix_date(F.floor(F.unix_micros(F.col(ts)) / F.lit(MICROS_PER_DAY)).cast("int"))


def together_by_date(dated: DataFrame) -> DataFrame:
    """The rows of a date brought to one task, or to several if they are many.

    Otherwise each task would write a file for each date, so a longer history would get ever more small files.
    """
    return dated.hint("rebalance", DATE)


def write_history(df: DataFrame, location: str, mode: str = "errorifexists") -> None:
    """Write history rows partitioned by UTC reading date. What a location holds is never overwritten."""
    together_by_date(df.withColumn(DATE, reading_date())).write.mode(mode).partitionBy(DATE).parquet(location)


def read_history(spark: SparkSession, location: str, schema: T.StructType = HISTORY_SCHEMA) -> DataFrame:
    """The stored history under its declared schema (empty when nothing is stored)."""
    full = T.StructType(list(schema.fields) + [T.StructField(DATE, T.DateType())])
    return spark.read.schema(full).parquet(location).drop(DATE)


def append_missing(spark: SparkSession, location: str, new: DataFrame) -> DataFrame:
    """Append the rows of ``new`` whose (station, instant) is not stored yet and
    return them; stored files are never rewritten, and a location without a
    history gets one. Only the dates that ``new`` covers are read. ``new`` is read
    more than once, so give a stored table if it is costly."""
    add = new = new.select(*HISTORY_SCHEMA.names)
    if exists(spark, location):
        first, last = new.agg(F.min(reading_date()), F.max(reading_date())).first()
        stored = spark.read.schema(T.StructType([*HISTORY_SCHEMA.fields, T.StructField(DATE, T.DateType())])).parquet(location)
        in_range = stored.where(F.col(DATE).between(F.lit(first), F.lit(last))).drop(DATE)
        # Cut the plan from the stored files before appending next to them.
        add = _materialized(spark, appended_rows(in_range, new).select(*new.columns))
    write_history(add, location, mode="append")
    return add


def append_history(spark: SparkSession, location: str, new: DataFrame) -> int:
    """As ``append_missing``, returning the number of rows appended."""
    return append_missing(spark, location, new).count()


def _materialized(spark: SparkSession, df: DataFrame) -> DataFrame:
    staging = new_location(spark, "append-staging")
    df.write.parquet(staging)
    return spark.read.parquet(staging)


def write_csv(df: DataFrame, location: str, mode: str = "overwrite") -> None:
    """Write rows as CSV files with a header row."""
    df.write.mode(mode).options(**CSV_WRITE_OPTIONS).csv(location)


def read_csv(spark: SparkSession, location: str, schema=READINGS_SCHEMA) -> DataFrame:
    """Read CSV files with a header under a declared schema, matching columns
    by header name: columns of the files that the schema lacks are ignored,
    and schema columns the files lack are NULL. Values are read as text and
    cast to the declared types; text that is not a value becomes NULL. All files
    must have the columns in the same order: reading a file with another header
    fails instead of mixing up its columns."""
    header = spark.read.options(**CSV_READ_OPTIONS).csv(location).schema
    raw = spark.read.options(**CSV_READ_OPTIONS, enforceSchema="false").schema(header).csv(location)
    present = set(raw.columns)
    cols = [
        (F.col(f"`{f.name}`").try_cast(f.dataType) if f.name in present else F.lit(None).cast(f.dataType)).alias(
            f.name
        )
        for f in schema.fields
    ]
    return raw.select(*cols)


def numbered_csv(spark: SparkSession, location: str, schema: str) -> DataFrame:
    """The rows of CSV files with a header, with ``line`` from 1 through all files in order of their names.

    Rows are numbered within each part of a file that a task reads, after the rows of
    all parts before it. So no task needs more than its own part.
    """
    part = ["_file", "_start"]
    read = spark.read.options(**CSV_TEXT, header="true").schema(schema).csv(location)
    rows = read.select(
        F.col("_metadata.file_name").alias("_file"), F.col("_metadata.file_block_start").alias("_start"),
        F.monotonically_increasing_id().alias("_read"), *read.columns,
    )
    counts = rows.groupBy(*part).agg(F.count(F.lit(1)).alias("_n"))
    before = F.sum("_n").over(Window.orderBy(*part).rowsBetween(Window.unboundedPreceding, -1))
    offsets = counts.select(*part, F.coalesce(before, F.lit(0)).alias("_before"))
    within = F.row_number().over(Window.partitionBy(*part).orderBy("_read"))
    return rows.withColumn("_within", within).join(offsets, on=part).select(
        (F.col("_before") + F.col("_within")).alias("line"), *read.columns
    )


def object_uri(bucket: str | None, key: str | None, scheme: str = "s3a") -> str:
    """URI of an object-store location; fails naming the missing setting."""
    if not bucket:
        raise ValueError("object store bucket is not configured (bucket is empty)")
    if not key:
        raise ValueError("object store location is not configured (key is empty)")
    return f"{scheme}://{bucket.rstrip('/')}/{key.lstrip('/')}"


def read_object_store(spark: SparkSession, bucket: str | None, key: str | None, scheme: str = "s3a",
                      schema=READINGS_SCHEMA) -> DataFrame:
    """Read a CSV history from an object store; the read is distributed over
    the files and splits under the location."""
    return read_csv(spark, object_uri(bucket, key, scheme), schema)


def mirror(df: DataFrame, location: str) -> DataFrame:
    """Replace whatever the mirror location holds with ``df`` and return what
    it now holds."""
    df.write.mode("overwrite").parquet(location)
    return df.sparkSession.read.parquet(location)

