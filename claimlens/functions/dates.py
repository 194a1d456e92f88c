"""Date helpers of the scoring and monitoring jobs."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def scoring_date_label(as_of: Column) -> Column:
    """The day before ``as_of`` as ``YYYY_MM_DD`` (the scored file's suffix)."""
    return F.date_format(F.date_sub(as_of, 1), "yyyy_MM_dd")


def batch_timestamp(begin: Column, offset_days: Column) -> Column:
    """``begin`` plus ``offset_days`` days, as a timestamp without time zone."""
    return (F.to_timestamp_ntz(F.date_format(begin, "yyyy-MM-dd HH:mm:ss"))
            + F.make_dt_interval(offset_days))


def midnight(day: Column) -> Column:
    """A date at 00:00 as a timestamp without time zone."""
    return day.cast("timestamp_ntz")
