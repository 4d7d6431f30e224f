"""Endpoint responses: classify each saved pull and unpack its records.

A usable body is a JSON object holding a ``records`` array, or a bare JSON
array of records. The bare token NaN is read as a number. A body that isn't
valid JSON as a whole is malformed.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from seriesguard.spec import KEY, MEASUREMENTS, RECORD_SCHEMA

OK, EMPTY, MALFORMED, HTTP_ERROR = "ok", "empty", "malformed", "http_error"


def records_column(body: str = "body") -> Column:
    """The records array of a body, NULL when the body is not usable JSON.

    The shape is judged apart from the fields: one that doesn't fit its type is
    NULL and costs neither its record nor the pull. Only a body that isn't valid
    as it stands is read with its NaN tokens as text.
    """

    def parsed(text: Column) -> Column:
        # In brackets, text that follows a valid value makes the whole invalid.
        return F.try_parse_json(F.concat(F.lit("["), text, F.lit("]")))

    quoted = F.regexp_replace(F.col(body), r'((?<!\\)"\s*:\s*)NaN(\s*[,}])', '$1"NaN"$2')
    whole = F.coalesce(parsed(F.col(body)), parsed(quoted))
    alone = F.size(F.try_variant_get(whole, "$", "array<variant>")) == 1
    listed = F.when(
        alone,
        F.coalesce(
            F.try_variant_get(whole, "$[0].records", "array<variant>"), F.try_variant_get(whole, "$[0]", "array<variant>")
        ),
    )
    return F.transform(
        listed,
        lambda r: F.struct(
            *[F.try_variant_get(r, f"$.{f.name}", f.dataType.simpleString()).alias(f.name) for f in RECORD_SCHEMA.fields]
        ),
    )


def with_records(responses: DataFrame) -> DataFrame:
    """Add ``records`` and ``outcome`` (ok, empty, malformed, http_error).

    A record that names a field twice has its last value; Spark's parser must be told so.
    """
    responses.sparkSession.conf.set("spark.sql.variant.allowDuplicateKeys", "true")
    r = responses.withColumn(
        "records", F.when(F.col("http_status") == 200, records_column("body"))
    )
    outcome = (
        F.when(F.col("http_status") != 200, F.lit(HTTP_ERROR))
        .when(F.col("records").isNull(), F.lit(MALFORMED))
        .when(F.size("records") == 0, F.lit(EMPTY))
        .otherwise(F.lit(OK))
    )
    return r.withColumn("outcome", outcome)


def endpoint_scan(responses: DataFrame) -> DataFrame:
    """One row per pull with its outcome and number of records."""
    r = with_records(responses)
    n = F.when(F.col("outcome").isin(OK, EMPTY), F.size("records")).otherwise(F.lit(0))
    return r.select(
        "fetch_id", KEY, "requested_at", "http_status", "outcome", n.cast("int").alias("n_records")
    )


def flatten_records(responses: DataFrame) -> DataFrame:
    """One typed row per record of every 'ok' pull, ``pos`` being the
    record's 0-based position in its array (its arrival order).

    Unusable pulls have no records array (NULL) or an empty one, so they
    yield no row. The rows are selected on the generated position rather
    than on the outcome, which keeps the JSON parsing in the stage that
    follows any repartitioning instead of being pushed into the scan.
    """
    r = with_records(responses)
    exploded = r.select("fetch_id", KEY, F.posexplode_outer("records").alias("pos", "rec"))
    return exploded.where(F.col("pos").isNotNull()).select(
        "fetch_id",
        F.col("pos").cast("int").alias("pos"),
        KEY,
        F.col("rec.timestamp").alias("timestamp"),
        *[F.col(f"rec.{m}").alias(m) for m in MEASUREMENTS],
    )


def pull_status(stations: DataFrame, responses: DataFrame) -> DataFrame:
    """Per registered station: pulls by outcome, records delivered, and the
    last usable pull."""
    scan = endpoint_scan(responses)
    ok = F.col("outcome") == OK
    per = scan.groupBy(KEY).agg(
        F.count(F.lit(1)).alias("n_pulls"),
        F.count_if(ok).alias("n_ok"),
        F.count_if(F.col("outcome") == EMPTY).alias("n_empty"),
        F.count_if(F.col("outcome") == MALFORMED).alias("n_malformed"),
        F.count_if(F.col("outcome") == HTTP_ERROR).alias("n_http_error"),
        F.sum(F.when(ok, F.col("n_records"))).alias("n_records"),
        F.max(F.when(ok, F.struct("requested_at", "fetch_id", "n_records"))).alias("_last"),
    )
    zero = F.lit(0).cast("bigint")
    return stations.select(KEY).join(per, on=KEY, how="left").select(
        KEY,
        F.coalesce("n_pulls", zero).alias("n_pulls"),
        F.coalesce("n_ok", zero).alias("n_ok"),
        F.coalesce("n_empty", zero).alias("n_empty"),
        F.coalesce("n_malformed", zero).alias("n_malformed"),
        F.coalesce("n_http_error", zero).alias("n_http_error"),
        F.coalesce(F.col("n_records").cast("bigint"), zero).alias("n_records"),
        F.col("_last.requested_at").alias("last_ok_at"),
        F.col("_last.n_records").alias("last_ok_records"),
    )
