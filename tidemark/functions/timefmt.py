"""Time conversions that do not depend on the session time zone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Largest |epoch seconds| whose microseconds still fit a 64-bit timestamp.
_MAX_EPOCH_SECONDS = 9_223_372_036_854


def seconds_ts(epoch_s: Column) -> Column:
    """Epoch seconds to a timestamp; null when outside the timestamp range."""
    return F.when(epoch_s.between(-_MAX_EPOCH_SECONDS, _MAX_EPOCH_SECONDS), F.timestamp_seconds(epoch_s))


def millis_ts(epoch_ms: Column) -> Column:
    """Epoch milliseconds to a timestamp; null when outside the timestamp range."""
    return F.when(epoch_ms.between(-_MAX_EPOCH_SECONDS * 1000, _MAX_EPOCH_SECONDS * 1000), F.timestamp_millis(epoch_ms))


def parse_utc(text: Column, pattern: str) -> Column:
    """Parse wall-clock text as UTC; null when it is not a real date-time."""
    return F.try_to_timestamp(F.concat(text, F.lit(" +0000")), F.lit(pattern + " Z"))


def utc_text(ts: Column) -> Column:
    """Render a timestamp as UTC text like 2025-03-03 00:05:00, whatever the session zone.

    The text is built from epoch seconds; local wall time would be ambiguous in the
    hour in which clocks go back.
    """
    since = F.make_dt_interval(secs=F.unix_seconds(ts).cast("decimal(18,6)"))
    return (F.lit("1970-01-01 00:00:00").cast("timestamp_ntz") + since).cast("string")
