"""Timestamp parsing against a plain-Python statement of the same rule, on
generated texts: valid instants in every accepted form, shifted offsets,
impossible dates and corrupted text (all made up by the test)."""

from __future__ import annotations

import datetime as dt
import re

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from seriesguard.operators.cleaning import parse_timestamps

FORM = re.compile(
    r"(\d{4})-(\d{2})-(\d{2})[T ](\d{2}):(\d{2}):(\d{2})(?:\.(\d{1,6}))?(Z|[+-]\d{2}:\d{2})?"
)


def reference(text):
    """UTC instant of the text, or None."""
    if text is None:
        return None
    m = FORM.fullmatch(text)
    if not m:
        return None
    y, mo, d, h, mi, s, frac, zone = m.groups()
    try:
        local = dt.datetime(int(y), int(mo), int(d), int(h), int(mi), int(s),
                            int((frac or "0").ljust(6, "0")))
    except ValueError:
        return None
    offset = dt.timedelta(0)
    if zone and zone != "Z":
        sign = 1 if zone[0] == "+" else -1
        offset = sign * dt.timedelta(hours=int(zone[1:3]), minutes=int(zone[4:6]))
    return local - offset


@st.composite
def texts(draw):
    base = draw(st.datetimes(min_value=dt.datetime(2000, 1, 1), max_value=dt.datetime(2040, 12, 31)))
    sep = draw(st.sampled_from(["T", " "]))
    digits = draw(st.integers(0, 6))
    frac = "" if digits == 0 else "." + f"{base.microsecond:06d}"[:digits]
    zone = draw(st.sampled_from(["", "Z", "+00:00", "+01:00", "+02:00", "-05:30", "+14:00"]))
    text = base.strftime(f"%Y-%m-%d{sep}%H:%M:%S") + frac + zone
    damage = draw(st.sampled_from(["none", "none", "none", "month", "day", "hour", "cut", "space", "seven"]))
    if damage == "month":
        text = text[:5] + draw(st.sampled_from(["13", "00", "99"])) + text[7:]
    elif damage == "day":
        text = text[:8] + draw(st.sampled_from(["30", "31", "32", "00"])) + text[10:]
    elif damage == "hour":
        text = text[:11] + draw(st.sampled_from(["24", "25", "99"])) + text[13:]
    elif damage == "cut":
        text = text[: draw(st.integers(0, len(text) - 1))]
    elif damage == "space":
        text = " " + text
    elif damage == "seven":
        text = base.strftime(f"%Y-%m-%d{sep}%H:%M:%S") + ".1234567" + zone
    return text


@settings(max_examples=4, deadline=None, suppress_health_check=list(HealthCheck))
@given(st.lists(texts(), min_size=150, max_size=150))
def test_parse_matches_reference(spark, batch):
    df = spark.createDataFrame([(t,) for t in batch], "timestamp string")
    got = [r.ts for r in parse_timestamps(df).collect()]
    for text, value in zip(batch, got):
        want = reference(text)
        have = None if value is None else value.replace(tzinfo=None)
        assert have == want, (text, have, want)
