"""Column names, schemas and default parameters shared by every operator.

Every operator works per series. A series is identified by the key columns
(``station_id`` by default) and ordered by the instant column ``ts``.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import types as T

KEY = "station_id"
TS = "ts"
POS = "pos"
VALUE = "temperature"

# Measurements a reading carries, in their stored order.
MEASUREMENTS = (
    "temperature",
    "humidity",
    "pressure",
    "wind_speed",
    "wind_direction",
    "rain_mm",
    "cloud_cover",
)

# Inclusive plausibility bounds of the range check (None = unbounded side).
RANGE_BOUNDS = {
    "temperature": (-50.0, 60.0),
    "humidity": (0.0, 100.0),
    "pressure": (870.0, 1085.0),
    "wind_speed": (0.0, None),
}

# Raw landed readings as the collector stores them.
READINGS_SCHEMA = T.StructType(
    [
        T.StructField("station_id", T.StringType()),
        T.StructField("timestamp", T.StringType()),
        *[T.StructField(m, T.DoubleType()) for m in MEASUREMENTS],
        T.StructField("batch_id", T.LongType()),
        T.StructField("line_no", T.IntegerType()),
    ]
)

# One record inside an endpoint response body.
RECORD_SCHEMA = T.StructType(
    [T.StructField("timestamp", T.StringType())]
    + [T.StructField(m, T.DoubleType()) for m in MEASUREMENTS]
)

MICROS_PER_HOUR = 3_600_000_000
MICROS_PER_DAY = 86_400_000_000

# Detector names in their fixed report order.
DETECTORS = ("globalz_anom", "rollz_anom", "iqr_anom", "jump_anom", "iso_anom")
RULE_DETECTORS = DETECTORS[:4]


@dataclass(frozen=True)
class Params:
    """Detection parameters; the defaults are those of the detection job."""

    roll_window: int = 18
    roll_min_rows: int = 9
    roll_k: float = 3.0
    global_k: float = 3.0
    jump_quantile: float = 0.99
    fence_multiplier: float = 1.5
    contamination: float = 0.02
    seed: int = 42
    high_votes: int = 2
    report_min_votes: int = 1
    hourly_window: int = 6
    hourly_min_rows: int = 3
    hourly_k: float = 3.0
    flat_std: float = 1e-9
    hist_bins: int = 30
    top_jumps: int = 5
    preview_rows: int = 10
    n_inject: int = 12
    spike_low: float = 4.0
    spike_high: float = 8.0
    sweep_ks: tuple = field(default=(2.0, 2.5, 3.0, 3.5, 4.0))


DEFAULTS = Params()
