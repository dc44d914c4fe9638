"""Calendar helpers that give the same answer in every session time zone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def utc_date(ts: Column | str) -> Column:
    """The UTC calendar date of an instant; time of day is dropped."""
    c = F.col(ts) if isinstance(ts, str) else ts
    wall = F.convert_timezone(F.current_timezone(), F.lit("UTC"), c.cast("timestamp_ntz"))
    return F.to_date(wall)


def month_start(d: Column | str) -> Column:
    """First day of the calendar month of a date, as a date."""
    c = F.col(d) if isinstance(d, str) else d
    return F.trunc(c, "month")
