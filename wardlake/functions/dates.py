"""Date arithmetic on wall-clock timestamps, independent of the session time zone."""

from datetime import date, timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F

SECONDS_PER_DAY = 86_400


def _to_date(timestamp: Column | str) -> Column:
    return (F.col(timestamp) if isinstance(timestamp, str) else timestamp).cast("date")


def timestamp_ntz_literal(value: date) -> Column:
    """Build a `timestamp_ntz` literal; a date is interpreted as midnight."""
    return F.lit(value.isoformat()).cast("timestamp_ntz")


def month_start(timestamp: Column | str) -> Column:
    """Truncate a date or timestamp to the first day of its month."""
    return F.trunc(_to_date(timestamp), "month")


def year_month(timestamp: Column | str) -> Column:
    """Return the month as a `yyyyMM` integer, or 0 for null. Used as the table partition key."""
    day = _to_date(timestamp)
    return F.coalesce(F.year(day) * 100 + F.month(day), F.lit(0))


def seconds_between(start: Column, end: Column) -> Column:
    """Return the elapsed seconds as an exact decimal, treating every day as 24 hours."""
    return (end - start).cast("decimal(18,6)")


def epoch_micros(timestamp: Column) -> Column:
    """Return wall-clock microseconds since the Unix epoch."""
    elapsed = timestamp - timestamp_ntz_literal(date(1970, 1, 1))
    return F.call_function("div", elapsed, F.lit(timedelta(microseconds=1)))
