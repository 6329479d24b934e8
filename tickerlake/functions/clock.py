"""UTC date and timestamp helpers. Arithmetic on epoch seconds keeps them independent of the session time zone."""

from pyspark.sql import Column
from pyspark.sql import functions as F

HOUR_SECONDS = 3_600
DAY_SECONDS = 86_400

# 9999-12-31 23:59:59 UTC.
MAX_EPOCH_SECONDS = 253_402_300_799


def is_valid_epoch(seconds: Column) -> Column:
    """Check that epoch seconds are positive and in the supported range. The feed sends 0 for "unknown"."""
    return seconds.between(1, MAX_EPOCH_SECONDS)


def epoch_timestamp(seconds: Column) -> Column:
    """Convert epoch seconds to a timestamp, or null if before 1970 or after 9999."""
    return F.when(seconds.between(0, MAX_EPOCH_SECONDS), F.timestamp_seconds(seconds))


def epoch_day(seconds: Column) -> Column:
    """Convert epoch seconds to a UTC date, or null if before 1970 or after 9999."""
    return F.when(seconds.between(0, MAX_EPOCH_SECONDS), _epoch_to_date(seconds))


def utc_day(timestamp: Column | str) -> Column:
    """Return the UTC date of a timestamp."""
    return _epoch_to_date(F.unix_seconds(timestamp))


def hour_start(seconds: Column) -> Column:
    """Convert epoch seconds to a timestamp truncated to the UTC hour."""
    return F.timestamp_seconds(F.floor(seconds / HOUR_SECONDS) * HOUR_SECONDS)


def _epoch_to_date(seconds: Column) -> Column:
    return F.date_from_unix_date(F.floor(seconds / DAY_SECONDS).cast("int"))
