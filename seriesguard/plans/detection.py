"""The detection job: score every clean reading with five detectors, vote,
and derive the report and the tables behind each chart.

The scored table is the one intermediate that every report reads; the job
writes it once to the shared folder (``materialize``) so the forest and the
window passes are not recomputed per report, and so a lost executor costs
only the unfinished stage.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from seriesguard.operators import forest as iso
from seriesguard.operators.detectors import hourly_zscore
from seriesguard.operators.stats import iqr_fences, resample_mean, series_statistics
from seriesguard.plans.scoring import flag_readings, rolled_series, rule_votes
from seriesguard.session import new_location
from seriesguard.sources.files import CSV_TEXT, numbered_csv
from seriesguard.sources.versions import Versions
from seriesguard.spec import DEFAULTS, DETECTORS, KEY, RULE_DETECTORS, TS, VALUE, Params

REPORT_COLUMNS = (KEY, TS, VALUE, "rate", "roll_z", "votes", *DETECTORS)
REPORT_FILE_SCHEMA = (
    f"{KEY} string, timestamp string, {VALUE} double, rate double, roll_z double, votes int, "
    + ", ".join(f"{d} boolean" for d in DETECTORS)
)
TIER_NONE, TIER_CANDIDATE, TIER_ANOMALY = "none", "candidate", "anomaly"
# Timestamp text of the written report, e.g. 2025-02-03 10:20:39.552686+00:00.
REPORT_TS_FORMAT = "yyyy-MM-dd HH:mm:ss.SSSSSSxxx"


def materialize(df: DataFrame, name: str = "table") -> DataFrame:
    """Write ``df`` as parquet under the shared folder and read it back."""
    spark = df.sparkSession
    location = new_location(spark, name)
    df.write.parquet(location)
    return spark.read.parquet(location)


def isolation_scored(scored: DataFrame, params: Params = DEFAULTS, n_trees: int = iso.N_TREES,
                     max_samples: int = iso.MAX_SAMPLES) -> DataFrame:
    """``scored`` plus ``iso_score``: a forest per series fitted on the
    series' own feature rows and applied to every row."""
    feats = iso.forest_features(scored)
    forest = iso.fit_forest(feats, KEY, n_trees, max_samples, params.seed)
    return iso.score_forest(feats, forest).drop(*iso.FEATURES)


def vote(flagged: DataFrame) -> DataFrame:
    """Add ``votes`` (true flags among the five) and ``anomaly_any``."""
    return flagged.withColumn("votes", rule_votes(*DETECTORS)).withColumn(
        "anomaly_any", F.col("votes") > F.lit(0)
    )


def tier(votes: str = "votes", high: int = DEFAULTS.high_votes):
    v = F.col(votes)
    return (
        F.when(v >= F.lit(high), F.lit(TIER_ANOMALY))
        .when(v >= F.lit(1), F.lit(TIER_CANDIDATE))
        .otherwise(F.lit(TIER_NONE))
    )


def detect(clean: DataFrame, params: Params = DEFAULTS, keep: bool = True) -> DataFrame:
    """Every clean reading with its scores, the five flags, votes and tier.

    With ``keep`` the window pass and the forest's scores are stored once, and so is what is
    known of each series: its statistics and the cut of its scores. The many reads that
    follow only join that small table.
    """
    store = materialize if keep else (lambda df, name: df)
    rolled = store(rolled_series(clean, params), "rolled")
    scored = store(isolation_scored(rolled, params), "iso-scored")
    stats = series_statistics(rolled, VALUE, KEY, params.fence_multiplier, params.jump_quantile)
    of_series = store(stats.join(iso.isolation_cut(scored, KEY, params.contamination), on=KEY, how="left"), "series")
    flagged = flag_readings(scored, of_series, params).withColumn("iso_anom", iso.above_cut())
    return vote(flagged.drop("iso_cut")).withColumn("tier", tier("votes", params.high_votes))


def anomaly_report(voted: DataFrame, min_votes: int = DEFAULTS.report_min_votes) -> DataFrame:
    """Readings with at least ``min_votes`` votes (the delivered report)."""
    return voted.where(F.col("votes") >= F.lit(min_votes)).select(*REPORT_COLUMNS)


def write_report(report: DataFrame, location: str) -> None:
    """Write the report as CSV with a header, most votes first, then by
    station and time; timestamps are UTC text with microseconds and offset."""
    (
        report.orderBy(F.desc("votes"), KEY, TS)
        .withColumnRenamed(TS, "timestamp")
        .write.options(**CSV_TEXT, header="true", timestampFormat=REPORT_TS_FORMAT, timeZone="UTC")
        .csv(location)
    )


def read_report(spark: SparkSession, location: str) -> DataFrame:
    """The report as its files hold it, with ``line``, its place in them: timestamps are text."""
    return numbered_csv(spark, location, REPORT_FILE_SCHEMA)


def top_per_series(df: DataFrame, order, n: int, rank: str = "rank") -> DataFrame:
    """The first ``n`` rows of each series by ``order``; Spark applies the
    limit per map partition before the shuffle, so a long series sends at
    most ``n`` rows per partition."""
    w = Window.partitionBy(KEY).orderBy(*order)
    return df.withColumn(rank, F.row_number().over(w)).where(F.col(rank) <= F.lit(n))


def top_anomalies(report: DataFrame, n: int = DEFAULTS.preview_rows) -> DataFrame:
    """Per series, the first ``n`` report rows: most votes first, then time."""
    ranked = top_per_series(report, [F.desc("votes"), F.asc(TS)], n)
    return ranked.select(KEY, F.col("rank").cast("int"), *[c for c in REPORT_COLUMNS if c != KEY])


def largest_jumps(stepped: DataFrame, n: int = DEFAULTS.top_jumps) -> DataFrame:
    """The ``n`` largest absolute steps of each series, earlier first on ties."""
    steps = stepped.where(F.col("rate").isNotNull()).select(KEY, TS, "rate", F.abs("rate").alias("abs_rate"))
    ranked = top_per_series(steps, [F.desc("abs_rate"), F.asc(TS)], n)
    return ranked.select(KEY, F.col("rank").cast("int"), TS, "rate", "abs_rate")


def method_counts(voted: DataFrame, detectors=DETECTORS) -> DataFrame:
    """Rows flagged per detector and series, in detector order, zeros kept."""
    counts = voted.groupBy(KEY).agg(*[F.count_if(F.col(d)).alias(d) for d in detectors])
    pairs = F.array(
        *[F.struct(F.lit(d).alias("method"), F.lit(i + 1).alias("ordinal"), F.col(d).alias("n_flagged"))
          for i, d in enumerate(detectors)]
    )
    return counts.select(KEY, F.inline(pairs))


def consensus_counts(voted: DataFrame, high: int = DEFAULTS.high_votes) -> DataFrame:
    """Per series, rows with one or more and with ``high`` or more votes, for
    all five detectors and for the four rule detectors."""
    r = rule_votes(*RULE_DETECTORS)
    return voted.groupBy(KEY).agg(
        F.count_if(F.col("votes") >= 1).alias("n_any"),
        F.count_if(F.col("votes") >= F.lit(high)).alias("n_high"),
        F.count_if(r >= 1).alias("n_any_rules"),
        F.count_if(r >= F.lit(high)).alias("n_high_rules"),
    )


def band_timeline(voted: DataFrame, k: float = DEFAULTS.roll_k) -> DataFrame:
    """Value, rolling mean, k-sigma band and tier of every reading."""
    m, s = F.col("roll_mean"), F.col("roll_std")
    return voted.select(
        KEY, TS, VALUE, "roll_mean", (m - F.lit(k) * s).alias("lower"), (m + F.lit(k) * s).alias("upper"), "tier"
    )


def vote_timeline(voted: DataFrame) -> DataFrame:
    """Value and number of agreeing detectors of every reading."""
    return voted.select(KEY, TS, VALUE, "votes")


def jump_timeline(scored: DataFrame) -> DataFrame:
    """Signed step, the series' jump threshold and the jump flag per reading."""
    return scored.select(KEY, TS, "rate", "threshold", (-F.col("threshold")).alias("neg_threshold"), "jump_anom")


def value_histogram(clean: DataFrame, fences: DataFrame, bins: int = DEFAULTS.hist_bins,
                    value: str = VALUE) -> DataFrame:
    """Equal-width bins from the least to the greatest value of each series
    (widened by 0.5 on both sides when they are equal), all bins present,
    the last bin closed; with the series' IQR fences."""
    rng = clean.groupBy(KEY).agg(F.min(value).alias("_lo"), F.max(value).alias("_hi"))
    flat = F.col("_lo") == F.col("_hi")
    rng = rng.select(
        KEY,
        F.when(flat, F.col("_lo") - 0.5).otherwise(F.col("_lo")).alias("_lo"),
        F.when(flat, F.col("_hi") + 0.5).otherwise(F.col("_hi")).alias("_hi"),
    ).withColumn("_w", (F.col("_hi") - F.col("_lo")) / F.lit(bins))
    b = F.least(F.floor((F.col(value) - F.col("_lo")) / F.col("_w")) + 1, F.lit(bins)).cast("int")
    counts = clean.select(KEY, value).join(rng, on=KEY).groupBy(KEY, b.alias("bin")).agg(
        F.count(F.lit(1)).alias("n")
    )
    grid = rng.select(KEY, "_lo", "_w", F.explode(F.sequence(F.lit(1), F.lit(bins))).alias("bin"))
    return (
        grid.join(counts, on=[KEY, "bin"], how="left")
        .join(fences.select(KEY, F.col("lower").alias("fence_lo"), F.col("upper").alias("fence_hi")), on=KEY)
        .select(
            KEY,
            "bin",
            (F.col("_lo") + (F.col("bin") - 1) * F.col("_w")).alias("left"),
            (F.col("_lo") + F.col("bin") * F.col("_w")).alias("right"),
            F.coalesce("n", F.lit(0).cast("bigint")).alias("n"),
            "fence_lo",
            "fence_hi",
        )
    )


def hourly_scored(clean: DataFrame, params: Params = DEFAULTS) -> DataFrame:
    """Hourly means with their rolling z-score and flag."""
    return hourly_zscore(resample_mean(clean), params.hourly_k, params.hourly_window, params.hourly_min_rows)


def raw_vs_hourly(clean: DataFrame, hourly: DataFrame) -> DataFrame:
    """Both grains on one time axis; hourly rows carry their flag."""
    raw = clean.select(KEY, F.lit("raw").alias("grain"), TS, F.col(VALUE).alias("value"),
                       F.lit(None).cast("boolean").alias("flag"))
    hour = hourly.select(KEY, F.lit("hourly").alias("grain"), F.col("bucket_start").alias(TS),
                         F.col("mean").alias("value"), F.col("hourly_anom").alias("flag"))
    return raw.unionByName(hour)


def station_scorecard(scored_with_stats: DataFrame, hourly: DataFrame, high: int = DEFAULTS.high_votes) -> DataFrame:
    """One summary row per series: coverage, validity, statistics, thresholds
    and rule-detector counts."""
    r = F.col("rule_votes")
    per = scored_with_stats.groupBy(KEY).agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.min(TS).alias("first_ts"),
        F.max(TS).alias("last_ts"),
        F.count_if(~F.col("valid")).alias("n_invalid"),
        F.first("mean").alias("mean"),
        F.first("std").alias("std"),
        F.first("lower").alias("lower"),
        F.first("upper").alias("upper"),
        F.first("threshold").alias("jump_threshold"),
        *[F.count_if(F.col(d)).alias(n) for d, n in zip(RULE_DETECTORS, ("n_globalz", "n_rollz", "n_iqr", "n_jump"))],
        F.count_if(r >= 1).alias("n_any_rules"),
        F.count_if(r >= F.lit(high)).alias("n_high_rules"),
    )
    h = hourly.groupBy(KEY).agg(F.count_if("hourly_anom").alias("n_hourly_anom"))
    return per.join(h, on=KEY, how="left").withColumn(
        "n_hourly_anom", F.coalesce("n_hourly_anom", F.lit(0).cast("bigint"))
    )


@dataclass
class DetectionRun:
    """What one detection run delivers: the report, and tables by name."""

    voted: DataFrame
    report: DataFrame
    tables: dict[str, DataFrame]


def run_detection(clean: DataFrame, location: str | None = None, params: Params = DEFAULTS) -> DetectionRun:
    """Validate, score and vote, and build the report, the counts and every chart table.

    With a ``location``, a new version of the outputs is published there (see ``sources.versions``):
    the report as CSV under ``report``, and each table as Parquet under its name. Until all
    are written, readers get those of the last run.
    """
    voted = detect(clean, params)
    report = anomaly_report(voted, params.report_min_votes)
    tables = {
        "out_of_range": voted.groupBy(KEY).agg(
            F.count(F.lit(1)).alias("n_rows"), F.count_if(~F.col("valid")).alias("n_invalid")
        ),
        "method_counts": method_counts(voted),
        "consensus_counts": consensus_counts(voted, params.high_votes),
        "largest_jumps": largest_jumps(voted, params.top_jumps),
        "band_timeline": band_timeline(voted, params.roll_k),
        "vote_timeline": vote_timeline(voted),
        "value_histogram": value_histogram(voted, voted.select(KEY, "lower", "upper").distinct(), params.hist_bins),
        "jump_timeline": jump_timeline(voted),
        "raw_vs_hourly": raw_vs_hourly(voted, hourly_scored(voted, params)),
    }
    if location:
        versions = Versions(clean.sparkSession, location)
        folder = versions.new()
        write_report(report, f"{folder}/report")
        for name, rows in tables.items():
            rows.write.parquet(f"{folder}/{name}")
        versions.publish(folder)
    return DetectionRun(voted, report, tables)


def delivered(spark: SparkSession, location: str) -> DataFrame:
    """Per station, what the current outputs at ``location`` hold: counts as stored, and rows of each output."""
    folder = Versions(spark, location).current()
    if folder is None:
        raise FileNotFoundError(f"no detection run has been published at {location}")

    def stored(name: str) -> DataFrame:
        return spark.read.parquet(f"{folder}/{name}")

    counts = stored("out_of_range").select(KEY, "n_invalid").join(stored("consensus_counts").select(KEY, "n_any", "n_high"), on=KEY)
    outputs = {"report": read_report(spark, f"{folder}/report")} | {
        column: stored(name) for column, name in {
            "largest_jumps": "largest_jumps", "band": "band_timeline", "votes": "vote_timeline", "histogram": "value_histogram",
            "jumps": "jump_timeline", "methods": "method_counts", "raw_hourly": "raw_vs_hourly",
        }.items()
    }
    for name, rows in outputs.items():
        counts = counts.join(rows.groupBy(KEY).agg(F.count(F.lit(1)).alias(f"{name}_rows")), on=KEY, how="left")
    return counts.na.fill(0, [f"{name}_rows" for name in outputs]).select(
        KEY, "report_rows", "n_any", "n_high", "n_invalid", *[f"{name}_rows" for name in outputs if name != "report"]
    )
