"""Event-time helpers."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def epoch_ms(c: Column | str) -> Column:
    """A timestamp as epoch milliseconds (bigint)."""
    return F.unix_millis(F.col(c) if isinstance(c, str) else c)


def utc_hour(ts: Column) -> Column:
    """Hours since the epoch (UTC), whatever the session time zone."""
    return F.floor(F.unix_millis(ts) / F.lit(3_600_000)).cast("long")


def utc_day(ts: Column) -> Column:
    """Days since the epoch (UTC), whatever the session time zone."""
    return F.floor(F.unix_millis(ts) / F.lit(86_400_000)).cast("long")
