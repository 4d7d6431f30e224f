"""Scalar column helpers. All are built-in Spark expressions, so they stay
inside whole-stage code generation."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from seriesguard.spec import MICROS_PER_DAY, MICROS_PER_HOUR

# Accepted instant text: date, 'T' or one space, time with an optional
# fraction of up to six digits, then an optional 'Z' or +HH:mm / -HH:mm.
INSTANT_PATTERN = r"^\d{4}-\d{2}-\d{2}[T ]\d{2}:\d{2}:\d{2}(\.\d{1,6})?(Z|[+-]\d{2}:\d{2})?\z"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_instant(text) -> Column:
    """Instant of a timestamp text, converted to UTC; NULL for any other text.

    Text without an offset is read as UTC regardless of the session zone.
    Impossible dates such as 30 February give NULL through ``try_cast``.
    """
    t = _col(text)
    zoned = (F.substring(t, -1, 1) == F.lit("Z")) | F.substring(t, -6, 1).isin("+", "-")
    explicit = F.when(zoned, t).otherwise(F.concat(t, F.lit("Z")))
    return F.when(t.rlike(INSTANT_PATTERN), explicit.try_cast("timestamp"))


def nan_to_null(c) -> Column:
    """The same double with NaN turned into NULL."""
    return F.nanvl(_col(c), F.lit(None).cast("double"))


def is_missing(c) -> Column:
    """True for NULL or NaN."""
    x = _col(c)
    return x.isNull() | F.isnan(x)


def safe_ratio(num, den, min_den: float = 1e-9) -> Column:
    """num / den, NULL when den is NULL or below ``min_den`` (a flat window)."""
    d = _col(den)
    return F.when(d >= F.lit(min_den), _col(num) / d)


def flag(c) -> Column:
    """A boolean that is never NULL: NULL counts as false."""
    return F.coalesce(_col(c), F.lit(False))


def uniform(*parts) -> Column:
    """A repeatable uniform draw in [0, 1) from the hash of the given columns.

    The draw depends only on the values, never on partitioning or order.
    """
    h = F.xxhash64(*[_col(p) if not isinstance(p, (int, float)) else F.lit(p) for p in parts])
    return F.shiftrightunsigned(h, 11).cast("double") / F.lit(float(1 << 53))


def epoch_micros(ts) -> Column:
    return F.unix_micros(_col(ts))


def hour_start(ts) -> Column:
    """Start of the UTC clock hour holding ``ts``; independent of the session zone."""
    us = epoch_micros(ts)
    return F.timestamp_micros(us - F.pmod(us, F.lit(MICROS_PER_HOUR)))


def utc_hour_of_day(ts) -> Column:
    """UTC hour of day, 0 to 23; independent of the session zone."""
    return F.pmod(F.floor(epoch_micros(ts) / F.lit(MICROS_PER_HOUR)), F.lit(24)).cast("int")


def day_bucket(ts) -> Column:
    """Days since the epoch (UTC) of ``ts``: a time bucket of bounded size per series."""
    return F.floor(epoch_micros(ts) / F.lit(MICROS_PER_DAY))


def rint2(c) -> Column:
    """Round to two decimals with halves to even, in double arithmetic."""
    return F.rint(_col(c) * F.lit(100.0)) / F.lit(100.0)
