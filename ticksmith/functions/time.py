"""Column expressions for epoch-aligned windows and timestamp text.

All helpers are built-in Spark expressions, so they stay inside whole-stage
code generation.  Windows are half-open ``[start, start + width)`` and
aligned to the Unix epoch; a window is identified by its integer index
``floor(epoch_micros / width_micros)``.
"""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS_PER_SECOND = 1_000_000
MILLI = 1_000


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def width_micros(seconds: float) -> int:
    us = round(seconds * MICROS_PER_SECOND)
    if us <= 0:
        raise ValueError(f"window width must be positive, got {seconds} s")
    return us


def bar_index(ts, width_s: float) -> Column:
    """Index of the epoch-aligned window holding ``ts`` (floor division)."""
    us = F.unix_micros(_col(ts))
    w = F.lit(width_micros(width_s))
    return F.floor(F.try_divide(us - F.pmod(us, w), w)).cast("long")


def window_start(index, width_s: float) -> Column:
    return F.timestamp_micros(_col(index) * F.lit(width_micros(width_s)))


def window_end(index, width_s: float) -> Column:
    return F.timestamp_micros((_col(index) + 1) * F.lit(width_micros(width_s)))


def window_last_milli(index, width_s: float) -> Column:
    """Window end minus one millisecond: the stamp of fills and index values."""
    return F.timestamp_micros((_col(index) + 1) * F.lit(width_micros(width_s)) - F.lit(MILLI))


def epoch_index(moment: str | datetime, width_s: float) -> int:
    """Window index of a fixed instant given as ISO text or a datetime."""
    return to_micros(moment) // width_micros(width_s)


def to_micros(moment: str | datetime) -> int:
    if isinstance(moment, str):
        moment = datetime.fromisoformat(moment.replace("Z", "+00:00"))
    if moment.tzinfo is None:
        moment = moment.replace(tzinfo=timezone.utc)
    delta = moment - datetime(1970, 1, 1, tzinfo=timezone.utc)
    return (delta.days * 86_400 + delta.seconds) * MICROS_PER_SECOND + delta.microseconds


def ts_literal(moment: str | datetime) -> Column:
    return F.timestamp_micros(F.lit(to_micros(moment)))


def parse_iso_utc(text) -> Column:
    """ISO-8601 text to a timestamp; zone-less text is UTC; bad text is null.

    Accepts a ``T`` or a space before the time, ``Z`` or a numeric offset, and
    up to nine fraction digits (cut to microseconds).  Needs a UTC session.
    """
    return F.trim(_col(text)).try_cast("timestamp")


def has_zone(text) -> Column:
    """True when ISO text names its zone (``Z`` or ``+hh:mm`` / ``-hh:mm``)."""
    return F.trim(_col(text)).rlike(r"(Z|z|[+-]\d\d:?\d\d)$")


def parse_iso_local(text, zone: str) -> Column:
    """ISO text to UTC; text without a zone is wall-clock time in ``zone``."""
    c = F.trim(_col(text))
    parsed = c.try_cast("timestamp")
    return F.when(has_zone(c), parsed).otherwise(F.to_utc_timestamp(parsed, zone))


def epoch_nanos(text, zone: str) -> Column:
    """ISO text as whole nanoseconds since the epoch, in decimal digits; bad text is null.

    Timestamps hold microseconds only, so the fraction is read from the text.
    Text without a zone is wall-clock time in ``zone``.
    """
    fraction = F.rpad(F.regexp_extract(_col(text), r"\.(\d{1,9})", 1), 9, "0").cast("decimal(9,0)")
    seconds = F.unix_seconds(parse_iso_local(text, zone)).cast("decimal(20,0)")
    return (seconds * F.lit(10**9).cast("decimal(10,0)") + fraction).cast("decimal(30,0)").cast("string")
