"""Arithmetic on ``timestamp_ntz`` values, independent of the session time zone."""

from datetime import datetime, timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F

DAY_SECONDS = timedelta(days=1).total_seconds()


def moment(at: datetime) -> Column:
    """Convert a wall-clock datetime to a ``timestamp_ntz`` literal."""
    return F.lit(at.isoformat()).cast("timestamp_ntz")


def seconds_between(start: Column, end: Column) -> Column:
    """Return the elapsed time from ``start`` to ``end`` in fractional seconds."""
    return (end - start).cast("decimal(20,6)").cast("double")


def hour_start(at: Column) -> Column:
    """Truncate a timestamp to the hour."""
    return at.cast("date").cast("timestamp_ntz") + F.make_dt_interval(hours=F.hour(at))


def week_start(at: Column) -> Column:
    """Return the date of the Monday that starts the timestamp's week."""
    day = at.cast("date")
    return F.date_sub(day, F.weekday(day))


def freshness_status(age_seconds: Column) -> Column:
    """Classify data freshness: ``pass`` up to one day old, ``warn`` up to two, ``error`` if older or null."""
    return (
        F.when(age_seconds <= DAY_SECONDS, "pass")
        .when(age_seconds <= 2 * DAY_SECONDS, "warn")
        .otherwise("error")
    )
