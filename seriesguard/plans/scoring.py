"""The scored series that every report reads.

One trailing-window pass gives the step and the rolling statistics, one
grouped aggregate gives every per-series statistic, and a single join on the
series key brings them back. The statistics are broadcast, so the readings
aren't shuffled for them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from seriesguard.functions.columns import flag, safe_ratio
from seriesguard.operators.cleaning import validate_ranges
from seriesguard.operators.detectors import exceeds, rolling_z
from seriesguard.operators.series import step_and_rolling
from seriesguard.operators.stats import series_statistics
from seriesguard.spec import DEFAULTS, KEY, POS, RANGE_BOUNDS, TS, VALUE, Params

SCORE_COLUMNS = (
    KEY, TS, POS, VALUE, "valid", "rate", "global_z", "roll_mean", "roll_std", "roll_z",
    "globalz_anom", "rollz_anom", "iqr_anom", "jump_anom", "rule_votes",
)
STATISTICS = ("n_rows", "mean", "std", "q1", "q3", "iqr", "lower", "upper", "n_steps", "threshold")


def rule_votes(*flags: str):
    total = None
    for f in flags:
        c = F.col(f).cast("int")
        total = c if total is None else total + c
    return total


def rolled_series(clean: DataFrame, params: Params = DEFAULTS, value: str = VALUE, keys=KEY) -> DataFrame:
    """Every clean row with its step and rolling statistics, and ``valid`` if ``clean``
    has it or the measurements for it."""
    if "valid" not in clean.columns and set(RANGE_BOUNDS) <= set(clean.columns):
        clean = validate_ranges(clean)
    return step_and_rolling(clean, value, params.roll_window, params.roll_min_rows, keys)


def flag_readings(rolled: DataFrame, stats: DataFrame, params: Params = DEFAULTS, value: str = VALUE,
                  keys=KEY) -> DataFrame:
    """Add the statistics of the row's series, both z-scores, the four rule flags and their votes."""
    p, v = params, F.col(value)
    return (
        rolled.join(F.broadcast(stats), on=keys, how="left")  # one row for each series
        .withColumn("global_z", safe_ratio(v - F.col("mean"), "std", p.flat_std))
        .withColumn("roll_z", rolling_z(value, p.flat_std))
        .withColumn("globalz_anom", exceeds("global_z", p.global_k))
        .withColumn("rollz_anom", exceeds("roll_z", p.roll_k))
        .withColumn("iqr_anom", flag((v < F.col("lower")) | (v > F.col("upper"))))
        .withColumn("jump_anom", flag(F.abs("rate") > F.col("threshold")))
        .withColumn("rule_votes", rule_votes("globalz_anom", "rollz_anom", "iqr_anom", "jump_anom"))
    )


def score_series(clean: DataFrame, params: Params = DEFAULTS, value: str = VALUE, keys=KEY,
                 keep_stats: bool = False, keep=None) -> DataFrame:
    """Every clean row with step, global and rolling statistics, the four rule
    flags and their vote count.

    With ``keep_stats`` the per-series statistics stay as columns (mean, std,
    q1, q3, lower, upper, threshold, n_rows, n_steps) for reports that show them.
    ``keep(df, name)``, when given, stores the window pass before it is read
    twice (for example ``plans.detection.materialize``).
    """
    rolled = rolled_series(clean, params, value, keys)
    if keep is not None:
        rolled = keep(rolled, "rolled")
    stats = series_statistics(rolled, value, keys, params.fence_multiplier, params.jump_quantile)
    scored = flag_readings(rolled, stats, params, value, keys)
    return scored if keep_stats else scored.drop(*STATISTICS)


def score_readings(clean: DataFrame, params: Params = DEFAULTS, keep=None) -> DataFrame:
    """The scored series with its fixed column set."""
    return score_series(clean, params, keep=keep).select(*SCORE_COLUMNS)


def rule_report(scored: DataFrame, keys=KEY) -> DataFrame:
    """Rows flagged by at least one of the four rule detectors."""
    return scored.where(F.col("rule_votes") >= 1).select(
        keys, TS, VALUE, "rate", "roll_z", F.col("rule_votes").alias("votes"),
        "globalz_anom", "rollz_anom", "iqr_anom", "jump_anom",
    )
