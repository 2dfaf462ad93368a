"""Zone-free arithmetic on TIMESTAMP_NTZ columns.

Feed times carry no zone, so every calculation here reads them as UTC wall
clock values and never consults the session time zone.
"""

from pyspark.sql import Column, functions as F


def _epoch() -> Column:
    return F.lit("1970-01-01 00:00:00").cast("timestamp_ntz")


def epoch_micros(ts: Column) -> Column:
    """Microseconds since 1970-01-01 00:00:00 of a zone-less timestamp."""
    return F.timestamp_diff("MICROSECOND", _epoch(), ts)


def epoch_seconds(ts: Column) -> Column:
    """Whole seconds since the epoch, rounded down (also before 1970)."""
    return F.floor(epoch_micros(ts) / F.lit(1_000_000)).cast("long")


def from_epoch_seconds(seconds: Column) -> Column:
    """Zone-less timestamp of a number of whole seconds since the epoch."""
    return F.timestamp_add("SECOND", seconds, _epoch())


def floor_to(ts: Column, unit_seconds: int) -> Column:
    """Cut a zone-less timestamp down to a multiple of ``unit_seconds``."""
    secs = epoch_seconds(ts)
    return from_epoch_seconds(F.floor(secs / F.lit(unit_seconds)).cast("long") * F.lit(unit_seconds))
