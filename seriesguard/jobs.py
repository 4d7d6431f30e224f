"""Ready-to-run jobs over a folder of tables.

Each function takes a session and the folder holding the tables
(``readings``, ``responses``, ``stations`` as ``<name>.parquet``) and returns
the job's result as a DataFrame. Jobs that store tables write them under the
shared folder named by ``spark.checkpoint.dir``.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from seriesguard.operators import cleaning, collect, detectors, forecast, forest, gaps, neighbours, stats
from seriesguard.operators.evaluation import compare_detectors as compare
from seriesguard.operators.evaluation import evaluate, inject_spikes, sweep
from seriesguard.operators.evaluation import grain_recall as recall_by_grain
from seriesguard.operators.repair import repair_series as repair
from seriesguard.operators.series import equal_runs
from seriesguard.plans import collection, detection
from seriesguard.plans.scoring import rule_report, score_series
from seriesguard.session import bound_tasks, exists, new_location
from seriesguard.sources import endpoint, files
from seriesguard.spec import DEFAULTS, KEY, MEASUREMENTS, POS, TS, VALUE


def table(spark: SparkSession, tables: str, name: str) -> DataFrame:
    bound_tasks(spark)
    return spark.read.parquet(f"{tables.rstrip('/')}/{name}.parquet")


def readings(spark: SparkSession, tables: str) -> DataFrame:
    return table(spark, tables, "readings")


def responses(spark: SparkSession, tables: str) -> DataFrame:
    return table(spark, tables, "responses")


def clean_rows(spark: SparkSession, tables: str) -> DataFrame:
    """The clean readings as a lazy plan, without positions: a job that reads them
    once scans only the columns it needs and stores nothing."""
    parsed = cleaning.parse_timestamps(readings(spark, tables))
    return cleaning.dedupe_first(cleaning.drop_incomplete(parsed))


def clean_series(spark: SparkSession, tables: str, columns: Sequence[str] = (VALUE,), with_valid: bool = False) -> DataFrame:
    """The clean series with positions: ``columns``, and with ``with_valid`` the range
    check's result. Only these are stored, once, in the shared folder, as most jobs
    below read the series several times."""
    return cleaning.clean_readings(readings(spark, tables), detection.materialize, columns, with_valid)


# Cleaning -----------------------------------------------------------------


def clean_readings(spark: SparkSession, tables: str) -> DataFrame:
    return clean_series(spark, tables, MEASUREMENTS)


def parse_timestamps(spark: SparkSession, tables: str) -> DataFrame:
    return cleaning.parse_timestamps(readings(spark, tables)).select(KEY, "batch_id", "line_no", "timestamp", TS)


def drop_incomplete(spark: SparkSession, tables: str) -> DataFrame:
    parsed = cleaning.parse_timestamps(readings(spark, tables))
    return cleaning.drop_incomplete(parsed).select(KEY, "batch_id", "line_no", TS, VALUE)


def dedupe_first(spark: SparkSession, tables: str) -> DataFrame:
    parsed = cleaning.parse_timestamps(readings(spark, tables))
    first = cleaning.dedupe_first(cleaning.drop_incomplete(parsed))
    return first.select(KEY, TS, "batch_id", "line_no", VALUE)


def validate_ranges(spark: SparkSession, tables: str) -> DataFrame:
    return cleaning.validate_ranges(clean_rows(spark, tables)).select(KEY, TS, "valid")


def count_out_of_range(spark: SparkSession, tables: str) -> DataFrame:
    return cleaning.count_out_of_range(cleaning.validate_ranges(clean_rows(spark, tables)))


def coverage(spark: SparkSession, tables: str) -> DataFrame:
    return cleaning.coverage(clean_rows(spark, tables))


def cleaning_audit(spark: SparkSession, tables: str) -> DataFrame:
    return cleaning.cleaning_audit(readings(spark, tables))


# Statistics and windows ---------------------------------------------------


def series_moments(spark: SparkSession, tables: str) -> DataFrame:
    return stats.series_moments(clean_rows(spark, tables))


def iqr_fences(spark: SparkSession, tables: str) -> DataFrame:
    return stats.iqr_fences(clean_rows(spark, tables))


def approx_iqr_fences(spark: SparkSession, tables: str) -> DataFrame:
    return stats.approx_iqr_fences(clean_rows(spark, tables))


def step_change(spark: SparkSession, tables: str) -> DataFrame:
    return detectors.step_change(clean_series(spark, tables)).select(KEY, TS, "rate")


def jump_threshold(spark: SparkSession, tables: str) -> DataFrame:
    return stats.jump_threshold(detectors.step_change(clean_series(spark, tables)))


def approx_jump_threshold(spark: SparkSession, tables: str) -> DataFrame:
    return stats.approx_jump_threshold(detectors.step_change(clean_series(spark, tables)))


def rolling_stats(spark: SparkSession, tables: str) -> DataFrame:
    return detectors.rolling_stats(clean_series(spark, tables)).select(KEY, TS, "roll_mean", "roll_std")


def rolling_band(spark: SparkSession, tables: str) -> DataFrame:
    rolled = detectors.rolling_band(detectors.rolling_stats(clean_series(spark, tables)))
    return rolled.select(KEY, TS, VALUE, "roll_mean", "lower", "upper")


def resample_mean(spark: SparkSession, tables: str) -> DataFrame:
    return stats.resample_mean(clean_rows(spark, tables))


def daily_weather(spark: SparkSession, tables: str) -> DataFrame:
    return stats.daily_weather(clean_rows(spark, tables), table(spark, tables, "stations"))


def noise_profile(spark: SparkSession, tables: str) -> DataFrame:
    clean = clean_series(spark, tables)
    return stats.noise_profile(detectors.step_change(clean), stats.resample_mean(clean))


def stuck_sensors(spark: SparkSession, tables: str) -> DataFrame:
    """Sensors that repeat one temperature for as long as the rolling window or longer."""
    runs = equal_runs(clean_series(spark, tables), VALUE, DEFAULTS.roll_window)
    return runs.select(KEY, "first_ts", "last_ts", F.col("n_rows").alias("n_readings"), VALUE)


def hourly_and_neighbours(spark: SparkSession, tables: str) -> tuple[DataFrame, DataFrame]:
    """The hourly means of all placed stations, and each one's nearest neighbours."""
    hourly = detection.materialize(stats.resample_mean(clean_rows(spark, tables)), "hourly")
    placed = neighbours.placed_stations(table(spark, tables, "stations")).join(hourly, on=KEY, how="left_semi")
    placed = detection.materialize(placed, "placed")
    return hourly.join(placed, on=KEY, how="left_semi"), neighbours.nearest_stations(placed)


def neighbour_check(spark: SparkSession, tables: str) -> DataFrame:
    """Hours in which a station departs from its nearest neighbours far more than it usually does."""
    return neighbours.neighbour_check(*hourly_and_neighbours(spark, tables))


def trend_breaks(spark: SparkSession, tables: str) -> DataFrame:
    """When each station's level broke away from its neighbours', as after moving a sensor."""
    return neighbours.trend_breaks(*hourly_and_neighbours(spark, tables))


def forecast_temperature(spark: SparkSession, tables: str) -> DataFrame:
    """Forecasts of the last fifth of all hourly temperatures. The average errors of the forecasts and of
    repeating the hour before are written beside them, to ``errors`` in the run's folder."""
    hourly = detection.materialize(forecast.plausible_hours(clean_rows(spark, tables)), "hourly")
    features = detection.materialize(forecast.hourly_features(hourly), "features")
    location = new_location(spark, "forecast")
    forecast.forecast_hours(features, forecast.first_test_hour(hourly)).write.parquet(f"{location}/hours")
    forecasts = spark.read.parquet(f"{location}/hours")
    forecast.forecast_errors(forecasts).write.parquet(f"{location}/errors")
    return forecasts


# Detectors ------------------------------------------------------------------


def global_zscore(spark: SparkSession, tables: str) -> DataFrame:
    return detectors.global_zscore(clean_rows(spark, tables)).select(KEY, TS, "global_z", "globalz_anom")


def rolling_zscore(spark: SparkSession, tables: str) -> DataFrame:
    return detectors.rolling_zscore(clean_series(spark, tables)).select(KEY, TS, "roll_z", "rollz_anom")


def iqr_outliers(spark: SparkSession, tables: str) -> DataFrame:
    return detectors.iqr_outliers(clean_rows(spark, tables)).select(KEY, TS, "iqr_anom")


def sudden_jumps(spark: SparkSession, tables: str) -> DataFrame:
    stepped = detectors.step_change(clean_series(spark, tables))
    return detectors.sudden_jumps(stepped).select(KEY, TS, "rate", "threshold", "jump_anom")


def hourly_zscore(spark: SparkSession, tables: str) -> DataFrame:
    h = detection.hourly_scored(clean_rows(spark, tables))
    return h.select(KEY, "bucket_start", "mean", "hourly_z", "hourly_anom")


def hour_of_day_zscore(spark: SparkSession, tables: str) -> DataFrame:
    h = detectors.hour_of_day_zscore(clean_rows(spark, tables))
    return h.select(KEY, TS, "hour_of_day", "hod_z", "hod_anom")


def score_readings(spark: SparkSession, tables: str) -> DataFrame:
    from seriesguard.plans.scoring import score_readings as scored

    return scored(clean_series(spark, tables, with_valid=True), keep=detection.materialize)


def rule_anomaly_report(spark: SparkSession, tables: str) -> DataFrame:
    return rule_report(score_series(clean_series(spark, tables), keep=detection.materialize))


# Isolation forest -------------------------------------------------------------


def forest_features(spark: SparkSession, tables: str) -> DataFrame:
    stepped = detectors.step_change(clean_series(spark, tables))
    return forest.forest_features(stepped).select(KEY, TS, *forest.FEATURES)


def stored_features(spark: SparkSession, tables: str) -> DataFrame:
    """The forest's inputs, stored once, as fitting and scoring read them several times."""
    stepped = detectors.step_change(clean_series(spark, tables))
    return detection.materialize(forest.forest_features(stepped).select(KEY, TS, POS, *forest.FEATURES), "features")


def isolation_forest_fit(spark: SparkSession, tables: str) -> DataFrame:
    return forest.fit_forest(stored_features(spark, tables))


def isolation_scores(spark: SparkSession, tables: str) -> DataFrame:
    feats = stored_features(spark, tables)
    fitted = forest.fit_forest(feats)
    return forest.score_forest(feats, fitted).select(KEY, TS, "iso_score")


def isolation_outliers(spark: SparkSession, tables: str) -> DataFrame:
    scored = detection.materialize(isolation_scores(spark, tables), "iso-scores")
    return forest.isolation_outliers(scored).select(KEY, TS, "iso_score", "iso_anom")


# Consensus and reports ------------------------------------------------------------


def voted(spark: SparkSession, tables: str) -> DataFrame:
    return detection.detect(clean_series(spark, tables))


def consensus_votes(spark: SparkSession, tables: str) -> DataFrame:
    from seriesguard.spec import DETECTORS

    return voted(spark, tables).select(KEY, TS, *DETECTORS, "votes", "anomaly_any")


def confidence_tiers(spark: SparkSession, tables: str) -> DataFrame:
    return voted(spark, tables).select(KEY, TS, "votes", "tier")


def repair_series(spark: SparkSession, tables: str) -> DataFrame:
    """Each reading with a temperature that later analyses can rely on."""
    return repair(voted(spark, tables).select(KEY, TS, POS, VALUE, "votes"))


def detection_input(spark: SparkSession, tables: str, bucket: str | None = None, key: str | None = None,
                    scheme: str = "s3a") -> DataFrame:
    """The series the detection job scores, by the first source available:
    the object-store history when a bucket or key is given, else the stored
    history (``readings``), else each station's latest usable pull."""
    if bucket or key:
        raw = files.read_object_store(spark, bucket, key, scheme)
        return cleaning.clean_readings(raw, detection.materialize, (VALUE,), with_valid=True)
    if exists(spark, f"{tables.rstrip('/')}/readings.parquet"):
        return clean_series(spark, tables, with_valid=True)
    pulled = cleaning.validate_ranges(collect.latest_usable_pull(responses(spark, tables)))
    return cleaning.number_series(pulled.select(KEY, TS, VALUE, "valid"), keep=detection.materialize)


def detect_anomalies(spark: SparkSession, tables: str) -> DataFrame:
    """The detection job: the report of every reading with a vote. The report (CSV,
    in report order), the counts, the largest steps and the chart tables are
    also written to a folder of their own under the shared folder."""
    clean = detection_input(spark, tables)
    run = detection.run_detection(clean, new_location(spark, "detection"))
    return run.report


def write_report_csv(spark: SparkSession, tables: str) -> DataFrame:
    """The report as its CSV files hold it, line by line."""
    location = new_location(spark, "report")
    detection.write_report(detection.anomaly_report(voted(spark, tables)), location)
    return detection.read_report(spark, location)


def publish_detection_run(spark: SparkSession, tables: str) -> DataFrame:
    """Publishes one detection run's outputs and shows per station what was delivered."""
    location = new_location(spark, "detection")
    detection.run_detection(detection_input(spark, tables), location)
    return detection.delivered(spark, location)


def top_anomalies(spark: SparkSession, tables: str) -> DataFrame:
    return detection.top_anomalies(detection.anomaly_report(voted(spark, tables)))


def method_counts(spark: SparkSession, tables: str) -> DataFrame:
    return detection.method_counts(voted(spark, tables))


def consensus_counts(spark: SparkSession, tables: str) -> DataFrame:
    return detection.consensus_counts(voted(spark, tables))


def largest_jumps(spark: SparkSession, tables: str) -> DataFrame:
    return detection.largest_jumps(detectors.step_change(clean_series(spark, tables)))


def band_timeline(spark: SparkSession, tables: str) -> DataFrame:
    return detection.band_timeline(voted(spark, tables))


def vote_timeline(spark: SparkSession, tables: str) -> DataFrame:
    return detection.vote_timeline(voted(spark, tables))


def jump_timeline(spark: SparkSession, tables: str) -> DataFrame:
    return detection.jump_timeline(score_series(clean_series(spark, tables), keep_stats=True, keep=detection.materialize))


def value_histogram(spark: SparkSession, tables: str) -> DataFrame:
    clean = detection.materialize(clean_rows(spark, tables).select(KEY, VALUE), "values")
    return detection.value_histogram(clean, stats.iqr_fences(clean))


def raw_vs_hourly(spark: SparkSession, tables: str) -> DataFrame:
    clean = detection.materialize(clean_rows(spark, tables).select(KEY, TS, VALUE), "values")
    return detection.raw_vs_hourly(clean, detection.hourly_scored(clean))


def station_scorecard(spark: SparkSession, tables: str) -> DataFrame:
    clean = clean_series(spark, tables, with_valid=True)
    scored = score_series(clean, keep_stats=True, keep=detection.materialize)
    return detection.station_scorecard(scored, detection.hourly_scored(clean))


# Evaluation -------------------------------------------------------------------


def inject_spikes_table(spark: SparkSession, tables: str) -> DataFrame:
    return inject_spikes(clean_series(spark, tables))


def evaluate_detector(spark: SparkSession, tables: str) -> DataFrame:
    return evaluate(inject_spikes(clean_series(spark, tables)), DEFAULTS.roll_k)


def evaluate_sensitivity(spark: SparkSession, tables: str) -> DataFrame:
    return sweep(inject_spikes(clean_series(spark, tables)), DEFAULTS.sweep_ks)


def compare_detectors(spark: SparkSession, tables: str) -> DataFrame:
    """Recall and false alarms of all five detectors and their vote on the same injected spikes."""
    injected = inject_spikes(clean_series(spark, tables))
    spiked = detection.materialize(injected.select(KEY, TS, POS, F.col("spiked").alias(VALUE), "is_injected"), "spiked")
    return compare(detection.detect(spiked))


def grain_recall(spark: SparkSession, tables: str) -> DataFrame:
    """Whether raw readings or hourly means show more faults of a given length."""
    return recall_by_grain(clean_series(spark, tables), detection.materialize)


# Collection -------------------------------------------------------------------


def endpoint_scan(spark: SparkSession, tables: str) -> DataFrame:
    return endpoint.endpoint_scan(responses(spark, tables))


def flatten_records(spark: SparkSession, tables: str) -> DataFrame:
    return endpoint.flatten_records(responses(spark, tables))


def station_pull_status(spark: SparkSession, tables: str) -> DataFrame:
    return endpoint.pull_status(table(spark, tables, "stations"), responses(spark, tables))


def collect_history(spark: SparkSession, tables: str) -> DataFrame:
    """Store the clean history, run the collector in append mode over the
    saved pulls, mirror the result, and return the stored history."""
    location = new_location(spark, "history")
    files.write_history(clean_rows(spark, tables).select(*collect.HISTORY_COLUMNS), location)
    run = collection.run_collector(
        spark,
        responses=responses(spark, tables),
        history_location=location,
        mirror_location=new_location(spark, "history-mirror"),
    )
    return run.history.select(KEY, TS, *MEASUREMENTS)


def append_new_readings(spark: SparkSession, tables: str) -> DataFrame:
    """Runs the collector on a history that holds the clean readings and returns the rows it appended."""
    location = new_location(spark, "history")
    files.write_history(clean_rows(spark, tables).select(*collect.HISTORY_COLUMNS), location)
    run = collection.run_collector(spark, responses(spark, tables), location)
    return run.added.select(KEY, TS, *MEASUREMENTS)


def replace_history_latest_pull(spark: SparkSession, tables: str) -> DataFrame:
    run = collection.run_collector(
        spark,
        responses=responses(spark, tables),
        history_location=new_location(spark, "history"),
        append=False,
    )
    return run.history.select(KEY, "fetch_id", TS, *MEASUREMENTS)


def collect_summary(spark: SparkSession, tables: str) -> DataFrame:
    stored = detection.materialize(clean_rows(spark, tables).select(KEY, TS), "instants")
    return collect.collect_summary(stored, collect.clean_pulls(responses(spark, tables)))


def history_gaps(spark: SparkSession, tables: str) -> DataFrame:
    """Holes that repeated collection left in the merged history, and how many readings each lacks."""
    merged = collect.merged_instants(clean_rows(spark, tables), collect.clean_pulls(responses(spark, tables)))
    numbered = cleaning.number_series(merged, keep=detection.materialize)
    return gaps.history_gaps(detection.materialize(gaps.reading_intervals(numbered), "intervals"))


def load_readings(spark: SparkSession, tables: str) -> DataFrame:
    return collect.load_series(clean_series(spark, tables, MEASUREMENTS), responses(spark, tables))


def mirror_history(spark: SparkSession, tables: str) -> DataFrame:
    return files.mirror(clean_series(spark, tables, MEASUREMENTS), new_location(spark, "mirror"))


def replay_pulls_history(spark: SparkSession, tables: str) -> DataFrame:
    """Applies the pulls one at a time and reports what each run added. The history is kept
    with the pull that added each row, so its state after any run can be read back."""
    pulled = detection.materialize(collect.complete_pull_rows(responses(spark, tables)), "pulled")
    stored = detection.materialize(clean_rows(spark, tables).select(*collect.HISTORY_COLUMNS), "start")
    history = detection.materialize(collect.replayed_history(stored, pulled), "replayed")
    return collect.replay_steps(history, pulled)


def revised_readings(spark: SparkSession, tables: str) -> DataFrame:
    """Stored values that the service has since revised or supplied."""
    return collect.revised_readings(clean_rows(spark, tables), collect.complete_pull_rows(responses(spark, tables)))


def history_rule_report(spark: SparkSession, tables: str) -> DataFrame:
    """Collect the pulls into the stored history, then report the four rule
    detectors over the merged history, renumbered in time order."""
    history = collect_history(spark, tables)
    merged = cleaning.number_series(history.select(KEY, TS, VALUE))  # stored already
    return rule_report(score_series(merged, keep=lambda rolled, name: detection.materialize(rolled.drop(POS), name)))

