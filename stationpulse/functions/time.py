"""Epoch-second conversions that do not depend on the session time zone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Epoch seconds of 0001-01-01T00:00:00Z and 9999-12-31T23:59:59Z: the range of
# instants a timestamp can hold.
MIN_EPOCH_SECONDS = -62135596800
MAX_EPOCH_SECONDS = 253402300799

SECONDS_PER_DAY = 86400


def in_timestamp_range(seconds: Column) -> Column:
    """True when epoch seconds fall inside years 1 to 9999 UTC."""
    return seconds.between(F.lit(MIN_EPOCH_SECONDS), F.lit(MAX_EPOCH_SECONDS))


def utc_date(seconds: Column) -> Column:
    """UTC calendar date of epoch seconds; null outside years 1 to 9999."""
    day = F.floor(seconds / F.lit(SECONDS_PER_DAY)).cast("int")
    return F.when(in_timestamp_range(seconds), F.date_from_unix_date(day))


def utc_timestamp(seconds: Column) -> Column:
    """Epoch seconds as a TIMESTAMP (an instant); null outside years 1 to 9999."""
    return F.when(in_timestamp_range(seconds), F.timestamp_seconds(seconds))


def epoch_seconds(ts: Column) -> Column:
    """Whole epoch seconds of a timestamp, the fraction dropped (toward -inf)."""
    return F.floor(F.unix_micros(ts) / F.lit(1_000_000)).cast("bigint")


def epoch_seconds_exact(ts: Column) -> Column:
    """Epoch seconds of a timestamp as a double, keeping the fraction."""
    return F.unix_micros(ts) / F.lit(1_000_000.0)


def epoch_millis(ts: Column) -> Column:
    return F.unix_millis(ts)
