"""Time expressions on epoch-millisecond columns.

All computations are integer arithmetic on milliseconds, so results never depend on the
session time zone: a UTC day is ``floor(ms / 86400000)`` and window text is rendered from
a zone-less timestamp.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MS_PER_SECOND = 1000
MS_PER_MINUTE = 60 * MS_PER_SECOND
MS_PER_HOUR = 60 * MS_PER_MINUTE
MS_PER_DAY = 24 * MS_PER_HOUR

# Text formats of the report table: window bounds with milliseconds, emission stamp
# without them.
WINDOW_TEXT_FORMAT = "yyyy-MM-dd HH:mm:ss.SSS"
EMISSION_TEXT_FORMAT = "yyyy-MM-dd HH:mm:ss"

def _epoch_ntz() -> Column:
    return F.lit("1970-01-01 00:00:00").cast("timestamp_ntz")

def col_(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c

def floor_to(ms: Column | str, size_ms: int, offset_ms: int = 0) -> Column:
    """Start of the fixed-size bucket holding ``ms``, counted from the epoch plus offset."""
    m = col_(ms) - F.lit(offset_ms)
    return m - F.pmod(m, F.lit(size_ms)) + F.lit(offset_ms)

def ms_to_ts(ms: Column | str) -> Column:
    """Epoch milliseconds as a timestamp (an instant, shown in UTC by the session)."""
    return F.timestamp_millis(col_(ms))

def ts_to_ms(ts: Column | str) -> Column:
    """Timestamp to epoch milliseconds, truncating sub-millisecond digits."""
    return F.unix_millis(col_(ts))

def utc_day(ms: Column | str) -> Column:
    """UTC calendar date of an epoch-millisecond value."""
    return F.date_from_unix_date(F.floor(col_(ms) / F.lit(MS_PER_DAY)).cast("int"))

def utc_text(ms: Column | str, pattern: str = WINDOW_TEXT_FORMAT) -> Column:
    """Render epoch milliseconds as UTC text whatever the session time zone is."""
    ntz = F.timestamp_add("MILLISECOND", col_(ms), _epoch_ntz())
    return F.date_format(ntz, pattern)

def emission_text() -> Column:
    """The current time as ``yyyy-MM-dd HH:mm:ss`` UTC text (the report's systemTime)."""
    return utc_text(F.unix_millis(F.current_timestamp()), EMISSION_TEXT_FORMAT)

def parse_utc_text(text: Column | str) -> Column:
    """Inverse of :func:`utc_text` for ``yyyy-MM-dd HH:mm:ss[.SSS]``: epoch milliseconds."""
    ntz = F.to_timestamp_ntz(col_(text))
    return F.timestamp_diff("MILLISECOND", _epoch_ntz(), ntz)
