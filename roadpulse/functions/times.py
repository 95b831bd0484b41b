"""Calendar expressions in UTC, whatever the session's time zone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

DAY_US = 86_400_000_000


def utc_date(timestamp: Column) -> Column:
    """The UTC date of an instant."""
    return F.date_from_unix_date(F.floor(F.unix_micros(timestamp) / DAY_US).cast("int"))


def day_start_micros(day: Column) -> Column:
    """Epoch microseconds at which a UTC date begins."""
    return F.unix_date(day).cast("long") * DAY_US
